"""Nightly job that unpacks the archives, stores a dated snapshot and refreshes the serving tables."""

import logging
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from hoodscope.jobs.serving import CONTROL_COLUMNS, refresh_tables
from hoodscope.jobs.steps import side_by_side, with_one_retry
from hoodscope.operators.frames import discarding_steps, materialize, union_all
from hoodscope.schemas import PERMIT_COLUMNS
from hoodscope.session import get_parallelism
from hoodscope.sinks.dated import DatePartitionedTable
from hoodscope.sinks.keyed import KeyedTable
from hoodscope.sinks.targets import FolderTarget, Target
from hoodscope.sources.archives import read_archives, unpack_archives
from hoodscope.sources.json_lines import read_checkins, read_listings
from hoodscope.sources.register_files import typed_records

logger = logging.getLogger(__name__)

_RUN_TYPES = {
    "snapshot_date": "date",
    "archives": "bigint",
    "failed_archives": "bigint",
    "published": "boolean",
    **{f"{table}_rows": "bigint" for table in CONTROL_COLUMNS},
}


@dataclass(frozen=True)
class NightlyRefresh:
    """Refresh the serving tables from dated paths under ``archives_path``. ``store`` holds the job's own tables."""

    spark: SparkSession
    archives_path: str
    listings_path: str
    checkins_path: str
    store: str
    target: Target
    retry_delay_seconds: float = 300

    @cached_property
    def register(self) -> DatePartitionedTable:
        """Nightly snapshots of the register."""
        return DatePartitionedTable(
            self.spark, f"{self.store}/register", "snapshot_date"
        )

    @cached_property
    def failed_archives(self) -> DatePartitionedTable:
        """Archives that produced no records, with the failure reason."""
        return DatePartitionedTable(
            self.spark, f"{self.store}/failed_archives", "snapshot_date"
        )

    @cached_property
    def runs(self) -> KeyedTable:
        """Run log with one row per completed date. It is written last, so a date without a row is still pending."""
        schema = ", ".join(
            f"{name} {data_type}" for name, data_type in _RUN_TYPES.items()
        )
        return KeyedTable(self.spark, f"{self.store}/runs", schema, ["snapshot_date"])

    @discarding_steps()
    def catch_up(self, run_date: date = date.max) -> DataFrame:
        """Process all snapshots from the first pending date through ``run_date``, and return the ``runs`` table.

        A date becomes pending again when one of its archives is added or replaced. Later dates are reprocessed even
        if complete, so the serving tables end up with the latest snapshot. Files without a date in their path are
        skipped and recorded in the ``undated_files`` table under ``store``.

        The dumps are parsed once, for the first published date, and reused for the remaining dates in the run.
        """
        archives, file_metadata = self._find_archives()
        undated = file_metadata.filter(F.col("snapshot_date").isNull()).select(
            "file_name", F.lit("no_date").alias("failure")
        )
        FolderTarget(self.spark, self.store).replace("undated_files", undated)
        pending = {}
        for night, fingerprint in sorted(_fingerprint_archives(file_metadata).items()):
            if night <= run_date and (
                pending or self.runs.progress(night.isoformat()) != fingerprint
            ):
                pending[night] = fingerprint
        with ExitStack() as cache_stack:
            for night, fingerprint in pending.items():
                self._run(
                    night,
                    archives,
                    fingerprint,
                    cache_stack if len(pending) > 1 else None,
                )
        return self.runs.read()

    @discarding_steps()
    def run(self, night: date) -> None:
        """Land one snapshot and publish it if any of its archives is readable. Each step is retried once on failure."""
        archives, file_metadata = self._find_archives()
        self._run(night, archives, _fingerprint_archives(file_metadata).get(night))

    def _find_archives(self) -> tuple[DataFrame, DataFrame]:
        """Return the archives and their metadata. Finding empty archives scans all dates, so it is done only once."""
        archives = read_archives(self.spark, self.archives_path)
        is_empty = F.col("length").isNull()
        file_metadata = materialize(
            archives.drop("content").coalesce(get_parallelism(self.spark))
        )
        return (
            union_all([archives.filter(~is_empty), file_metadata.filter(is_empty)]),
            file_metadata,
        )

    @discarding_steps()
    def _run(
        self,
        night: date,
        archives: DataFrame,
        fingerprint: int | None,
        cache_stack: ExitStack | None = None,
    ) -> None:
        counts = with_one_retry(
            lambda: self._land(night, archives), self.retry_delay_seconds
        )
        run_summary = {
            "snapshot_date": night,
            **counts.asDict(),
            "published": counts.failed_archives < counts.archives,
        }
        if run_summary["published"]:
            run_summary |= with_one_retry(
                lambda: self._publish(night, cache_stack), self.retry_delay_seconds
            )
        values = [
            F.lit(run_summary.get(name)).cast(data_type).alias(name)
            for name, data_type in _RUN_TYPES.items()
        ]
        self.runs.merge(
            self.spark.range(1, numPartitions=1).select(*values),
            **{night.isoformat(): fingerprint},
        )
        logger.info("Finished the night: %s", run_summary)

    def _land(self, night: date, archives: DataFrame) -> Row:
        unpacked = unpack_archives(archives.filter(F.col("snapshot_date") == night))
        side_by_side(
            self.spark,
            lambda: self.register.replace_days(typed_records(unpacked.lines), [night]),
            lambda: self.failed_archives.replace_days(unpacked.failures, [night]),
        )
        counts = F.count("*").alias("archives"), F.count("failure").alias(
            "failed_archives"
        )
        return unpacked.outcomes.agg(*counts).first()

    def _publish(self, night: date, cache_stack: ExitStack | None) -> dict[str, int]:
        business = read_listings(self.spark, self.listings_path)
        checkin = read_checkins(self.spark, self.checkins_path)
        permit_rows = self.register.read([night]).select(*PERMIT_COLUMNS)
        table_stats = refresh_tables(
            business, checkin, permit_rows, self.target, kept=cache_stack
        )
        return {
            f"{row.table_name}_rows": row.row_count for row in table_stats.collect()
        }


def _fingerprint_archives(archives: DataFrame) -> dict[date, int]:
    """Hash the archive names, sizes and modification times for each snapshot date, without opening the files."""
    by_date = archives.dropna(subset=["snapshot_date"]).groupBy("snapshot_date")
    return dict(
        by_date.agg(F.bit_xor(F.xxhash64("file_name", "length", "modified"))).collect()
    )
