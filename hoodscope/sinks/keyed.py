"""Upserts and deletes on plain Parquet, for incrementally maintained tables."""

import json
import uuid
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hoodscope.functions.times import to_day, to_period_index
from hoodscope.operators.frames import empty_frame, materialize, union_all
from hoodscope.operators.joins import join_null_safe
from hoodscope.operators.sieve import sift
from hoodscope.sources.filesystem import Location


class KeyedTable:
    """A single-writer, merge-on-read table with one row per key.

    A merge writes only the changed rows to a new delta directory, then commits by creating a small numbered file that
    lists the active directories. A job that fails before committing leaves the table unchanged. The commit also stores
    the job's ``progress``, so progress and data are updated atomically. After ``max_changes`` merges the deltas are
    compacted to keep reads cheap. The whole table is rewritten only once the deltas reach half the size of the base.
    Obsolete directories are not deleted.

    By default, the last write for a key wins. With ``version`` columns, the highest version wins regardless of merge
    order, so a job can upsert late-arriving rows without reading the table first.

    If the key includes a ``time`` column, rows are partitioned into 32-day periods and sorted by day and key within
    each partition, so lookups can skip days that were not requested.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        max_changes: int = 16,
        time: str | None = None,
        version: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self._time = time
        self._version = version
        self.key = list(key)
        self._root = Location(spark, path)
        self._schema = StructType.fromDDL(schema)
        self._max_changes = max_changes
        self._known_commit = 0

    def exists(self) -> bool:
        return self._last_commit()["number"] > 0

    def progress(self, name: str, default: Any = None) -> Any:
        """Return the last committed progress value for ``name``."""
        return self._last_commit()["progress"].get(name, default)

    def read(self, *, reused: bool = False) -> DataFrame:
        """Return a snapshot of the table. Later commits do not affect the returned DataFrame.

        Only the deltas and the base rows they may replace are shuffled. Finding those rows takes a second scan. If the
        result is ``reused`` by several actions, that part is materialized eagerly, so each action scans only once.
        """
        base, *deltas = self._layers()
        if not deltas:
            return self._latest([base])
        candidates, unchanged = sift(base, union_all(deltas), self.key)
        resolved = self._latest([candidates, *deltas])
        return union_all(
            [self._latest([unchanged]), materialize(resolved) if reused else resolved]
        )

    def lookup(
        self,
        keys_df: DataFrame,
        columns: Sequence[str] | None = None,
        days: DataFrame | None = None,
    ) -> DataFrame:
        """Return the rows that match ``keys_df`` on the full key, or on the given key ``columns``.

        For a table with a ``time`` column, the single-column DataFrame ``days`` limits the scan. Its distinct dates
        are few enough to collect to the driver. Only stored rows that may match are shuffled.
        """
        columns, layers = columns or self.key, self._layers()
        if days is not None and self.exists():
            requested_days = (
                days.select(to_day(days[0]), to_period_index(days[0]))
                .distinct()
                .collect()
            )
            period_filter = F.col("period").isin(
                sorted({period for _, period in requested_days})
            )
            day_filter = F.expr(
                f"_day IN ({', '.join(f'DATE {str(day)!r}' for day, _ in requested_days) or 'NULL'})"
            )
            layers = [layer.filter(period_filter & day_filter) for layer in layers]
        keys_df = keys_df.select(*columns)
        candidate_layers = [sift(layer, keys_df, columns)[0] for layer in layers]
        return self._latest(
            [
                join_null_safe(layer, keys_df, columns, "left_semi")
                for layer in candidate_layers
            ]
        )

    def plus(self, increments: DataFrame) -> DataFrame:
        """Return ``increments`` summed with the stored totals for the same keys, without updating the table."""
        if not self.exists():
            return increments
        increments = materialize(increments)
        totals = [
            F.sum(name).alias(name)
            for name in self._schema.names
            if name not in self.key
        ]
        return (
            increments.unionByName(self.lookup(increments))
            .groupBy(*self.key)
            .agg(*totals)
        )

    def replace(
        self, df: DataFrame, *, in_day_ranges: bool = False, **progress: Any
    ) -> None:
        """Overwrite the table. Set ``in_day_ranges`` to skip the shuffle if ``df`` is range-partitioned by day."""
        self._commit(
            df.select(*self._schema.names),
            progress,
            earlier=[],
            in_day_ranges=in_day_ranges,
        )

    def merge(self, upserts: DataFrame, **progress: Any) -> None:
        """Upsert rows by key. ``upserts`` must not contain duplicate keys."""
        self._add_changes(upserts.select(*self._schema.names), progress)

    def rewrite(self, old_df: DataFrame, new_df: DataFrame, **progress: Any) -> None:
        """Replace the stored rows ``old_df`` with ``new_df``, writing only the inserts, updates and deletes."""
        if not self.exists():
            self.replace(new_df, **progress)
            return
        key = F.struct(*self.key).alias("key")
        row = F.struct(*self._schema.names)
        old, new = F.col("old"), F.col("new")
        joined = old_df.select(key, row.alias("old")).join(
            new_df.select(key, row.alias("new")), "key", "full"
        )
        changed = joined.filter(~old.eqNullSafe(new)).withColumn(
            "row", F.coalesce(new, old)
        )
        self._add_changes(
            changed.select("row.*", F.when(new.isNull(), True).alias("_deleted")),
            progress,
        )

    def _add_changes(self, changes: DataFrame, progress: dict[str, Any]) -> None:
        self._commit(changes, progress, earlier=self._last_commit()["folders"])
        base, *deltas = self._last_commit()["folders"]
        if len(deltas) < self._max_changes:
            return
        if (
            2 * sum((self._root / folder).size() for folder in deltas)
            < (self._root / base).size()
        ):
            self._commit(self._last_changes(self._layers()[1:]), {}, earlier=[base])
        else:
            self.replace(self.read())

    def _layers(self) -> list[DataFrame]:
        """Return one DataFrame per active directory, oldest first."""
        schema = StructType(list(self._schema)).add("_deleted", "boolean")
        if self._time:
            schema = schema.add("_day", "date").add("period", "long")
        folders = [
            f"{self._root.path}/{name}" for name in self._last_commit()["folders"]
        ]
        return [self.spark.read.schema(schema).parquet(path) for path in folders] or [
            empty_frame(self.spark, schema)
        ]

    def _latest(self, layers: list[DataFrame]) -> DataFrame:
        """Return the latest row for each key, dropping keys whose latest row is a tombstone."""
        return (
            self._last_changes(layers)
            .filter(F.col("_deleted").isNull())
            .drop("_deleted")
        )

    def _last_changes(self, layers: list[DataFrame]) -> DataFrame:
        df = union_all(
            layer.withColumn("_layer", F.lit(index))
            for index, layer in enumerate(layers)
        )
        if len(layers) > 1:
            latest_layer = (
                F.max_by("_layer", F.struct(*self._version, "_layer"))
                if self._version
                else F.max("_layer")
            )
            df = df.withColumn(
                "_last", latest_layer.over(Window.partitionBy(*self.key))
            ).filter("_layer = _last")
        return df.select(*self._schema.names, "_deleted")

    def _last_commit(self) -> dict[str, Any]:
        """Return the latest commit. Commit numbers have no gaps, so exponential search avoids listing them all."""
        step = 1
        while step:
            if self._commit_file(self._known_commit + step).exists():
                self._known_commit += step
                step *= 2
            else:
                step //= 2
        if not self._known_commit:
            return {"number": 0, "folders": [], "progress": {}}
        return json.loads(self._commit_file(self._known_commit).read_text())

    def _commit_file(self, commit_number: int) -> Location:
        return self._root / f"commits/{commit_number:010d}.json"

    def _commit(
        self,
        df: DataFrame,
        progress: dict[str, Any],
        earlier: Sequence[str],
        in_day_ranges: bool = False,
    ) -> None:
        last_commit = self._last_commit()
        commit_number = last_commit["number"] + 1
        folder = f"data/{commit_number:010d}-{uuid.uuid4().hex}"
        writer = df.write
        if self._time:
            dated = df.withColumns(
                {"_day": to_day(self._time), "period": to_period_index(self._time)}
            )
            partitioned = (
                dated if in_day_ranges else dated.hint("rebalance", F.col("period"))
            )
            writer = partitioned.sortWithinPartitions(
                "period", "_day", *self.key
            ).write.partitionBy("period")
        writer.parquet(f"{self._root.path}/{folder}")
        commit = {
            "number": commit_number,
            "folders": [*earlier, folder],
            "progress": {**last_commit["progress"], **progress},
        }
        self._commit_file(commit_number).create_text(json.dumps(commit))
