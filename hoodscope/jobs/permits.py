"""Maintain one current row per permit from the nightly full snapshots."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoodscope.schemas import PERMIT_SCHEMA, PERMIT_COLUMNS, to_ddl
from hoodscope.session import new_scratch_path
from hoodscope.sinks.keyed import KeyedTable
from hoodscope.sources.tables import read_table

_PERMIT_STATE_SCHEMA = f"{to_ddl(PERMIT_SCHEMA, city_id='bigint')}, nights array<date>"


def upsert_permits(
    snapshots: DataFrame, store_path: str, nights_per_commit: int = 7
) -> KeyedTable:
    """Upsert new or changed snapshots into the permit table. Snapshots may arrive out of order or in parts.

    Each permit tracks its distinct snapshot dates to avoid double counting. Commits record a fingerprint of each
    snapshot as last merged, used only to skip unchanged ones. A corrected snapshot overwrites the values of permits
    last seen on that date. A backlog is committed in batches of dates, so a failure loses only the current batch.
    """
    table = KeyedTable(
        snapshots.sparkSession,
        f"{store_path}/current_permits",
        _PERMIT_STATE_SCHEMA,
        ["permit_number"],
    )
    merged_fingerprints = table.progress("nights", {})
    fingerprints = (
        snapshots.groupBy("snapshot_date")
        .agg(F.count("*"), _content_checksum())
        .collect()
    )
    pending = sorted(
        (night, fingerprint)
        for night, *fingerprint in fingerprints
        if merged_fingerprints.get(night.isoformat()) != fingerprint
    )
    for start in range(0, len(pending), nights_per_commit):
        batch = dict(pending[start : start + nights_per_commit])
        merged_fingerprints |= {
            night.isoformat(): fingerprint for night, fingerprint in batch.items()
        }
        batch_df = snapshots.filter(F.col("snapshot_date").isin(list(batch)))
        incoming = batch_df.select(
            *PERMIT_COLUMNS, F.array("snapshot_date").alias("nights")
        )
        existing = table.lookup(batch_df.select("permit_number").distinct())
        table.merge(
            _merge_latest_permits(incoming, existing), nights=merged_fingerprints
        )
    return table


def current_permits(table: KeyedTable) -> DataFrame:
    """Read the permit table, setting ``active`` to false for permits missing from the latest merged snapshot."""
    latest_date = max(
        map(date.fromisoformat, table.progress("nights", {})), default=None
    )
    return table.read().select(
        *PERMIT_COLUMNS,
        F.array_min("nights").alias("first_seen"),
        F.array_max("nights").alias("last_seen"),
        F.size("nights").cast("bigint").alias("nights_seen"),
        (F.array_max("nights") == F.lit(latest_date)).alias("active"),
    )


def _content_checksum() -> Column:
    """Sum the row hashes over all permit columns. Spark's hashes skip nulls, so null indicators are hashed too."""
    hashes = F.xxhash64(*PERMIT_COLUMNS, *map(F.isnull, PERMIT_COLUMNS))
    return F.sum(hashes.cast("decimal(38,0)")).cast("string")


def _merge_latest_permits(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return each permit's latest values and all its snapshot dates. ``incoming`` takes precedence on equal dates."""
    versions = incoming.withColumn("is_fresh", F.lit(True)).unionByName(
        existing.withColumn("is_fresh", F.lit(False))
    )
    combined = versions.groupBy("permit_number").agg(
        F.max_by(
            F.struct(*PERMIT_COLUMNS[1:]), F.struct(F.array_max("nights"), "is_fresh")
        ).alias("newest"),
        F.array_distinct(F.flatten(F.collect_set("nights"))).alias("nights"),
    )
    return combined.select("permit_number", "newest.*", "nights")


def upsert_permits_query(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Return the last known state of every permit, including those removed from the register."""
    snapshots = read_table(spark, folder, "restaurant_snapshot")
    return current_permits(
        upsert_permits(snapshots, store or new_scratch_path(spark, "permits"))
    )
