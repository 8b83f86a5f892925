"""Nightly snapshot tables for the register and for the comparison of ratings and grades."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoodscope.plans.inputs import get_snapshot
from hoodscope.plans.matching.review import grade_review
from hoodscope.session import new_scratch_path
from hoodscope.sinks.dated import DatePartitionedTable, collect_distinct_dates
from hoodscope.sources.tables import read_table, read_tables


def store_snapshots(snapshots: DataFrame, store_path: str) -> DatePartitionedTable:
    """Deduplicate ``snapshots`` and overwrite their date partitions, leaving other partitions untouched."""
    table = DatePartitionedTable(
        snapshots.sparkSession, f"{store_path}/snapshots", "snapshot_date"
    )
    table.replace_days(
        snapshots.distinct(), collect_distinct_dates(snapshots, "snapshot_date")
    )
    return table


def build_snapshot_calendar(snapshots: DataFrame) -> DataFrame:
    """Return statistics for every date from the first snapshot to the last, including dates with no snapshot."""
    daily_stats = snapshots.groupBy("snapshot_date").agg(
        F.lit(True).alias("stored"),
        F.count("*").alias("permits"),
        F.count("current_grade").alias("graded"),
        F.sum("current_demerits").alias("total_demerits"),
    )
    date_range = snapshots.agg(
        F.sequence(F.min("snapshot_date"), F.max("snapshot_date")).alias("days")
    )
    calendar = date_range.select(F.explode("days").alias("snapshot_date"))
    return calendar.join(daily_stats, "snapshot_date", "left").fillna(0).fillna(False)


def backfill_grade_review(
    business: DataFrame,
    snapshots: DataFrame,
    store_path: str,
    start_date: date = date.min,
    end_date: date = date.max,
) -> DatePartitionedTable:
    """Rebuild the ``grade_review`` partitions from ``start_date`` through ``end_date`` using a single join."""
    reviews = DatePartitionedTable(
        business.sparkSession, f"{store_path}/grade_review", "snapshot_date"
    )
    dates = [
        night
        for night in collect_distinct_dates(snapshots, "snapshot_date")
        if start_date <= night <= end_date
    ]
    snapshots_in_range = snapshots.filter(F.col("snapshot_date").isin(dates))
    reviews.replace_days(
        grade_review(business, snapshots_in_range, keep=["snapshot_date"]), dates
    )
    return reviews


def dated_snapshot_query(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Write all snapshots, rewrite the latest to simulate a rerun, and return the snapshot calendar."""
    snapshots = read_table(spark, folder, "restaurant_snapshot")
    store = store or new_scratch_path(spark, "snapshots")
    store_snapshots(snapshots, store)
    return build_snapshot_calendar(
        store_snapshots(get_snapshot(snapshots), store).read()
    )


def backfill_grade_review_query(
    spark: SparkSession,
    folder: str,
    store: str | None = None,
    first: date = date.min,
    last: date = date.max,
) -> DataFrame:
    """Backfill the ratings and grades, and aggregate the stored rows by snapshot date and grade."""
    business, snapshots = read_tables(spark, folder, "business", "restaurant_snapshot")
    reviews = backfill_grade_review(
        business, snapshots, store or new_scratch_path(spark, "backfill"), first, last
    ).read()
    return reviews.groupBy("snapshot_date", "current_grade").agg(
        F.count("*").alias("row_count"),
        F.avg("stars").alias("avg_stars"),
        F.avg("current_demerits").alias("avg_demerits"),
    )
