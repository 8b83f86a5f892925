"""Gaps between consecutive check-ins, for statistics beyond the mean such as the maximum and percentiles."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hoodscope.functions.categories import distinct_categories
from hoodscope.functions.times import (
    SECONDS_PER_HOUR,
    to_period_index,
    seconds_between,
    estimate_max_timestamps,
)
from hoodscope.operators.frames import repeat_rows
from hoodscope.operators.ordered import exact_percentiles, with_running_aggregates
from hoodscope.operators.skew import ROWS_PER_KEY, HotKeys
from hoodscope.plans.inputs import (
    NEIGHBORHOOD_KEY,
    count_checkins,
    checkin_events,
    estimate_checkin_partitions,
    listings,
    neighborhood_key,
)
from hoodscope.sources.tables import read_table, read_tables

GAP_PERCENTILES = {"p50_seconds": 50, "p90_seconds": 90, "p99_seconds": 99}


def checkin_gaps(
    checkin: DataFrame,
    business_lookup: DataFrame | None = None,
    rows_per_key: int = ROWS_PER_KEY,
) -> DataFrame:
    """Number each business's check-ins chronologically and add the previous timestamp and the gap in seconds.

    If ``business_lookup`` (one row per business) is given, keep only those businesses and add its columns.
    """
    raw_checkins = checkin.select("business_id", "date").filter(
        F.col("business_id").isNotNull()
    )
    hot_keys = HotKeys.of(
        raw_checkins,
        ["business_id"],
        rows_per_key,
        weight=estimate_max_timestamps("date"),
    )
    if business_lookup is None:
        ordered = hot_keys.route(
            raw_checkins, ordinary=_order_with_single_window, hot=_order_by_time_bucket
        )
    else:
        ordered = hot_keys.route(
            raw_checkins,
            ordinary=lambda df: _order_with_single_window(df).join(
                business_lookup, "business_id"
            ),
            hot=lambda df: hot_keys.join_hot(
                _order_by_time_bucket(df), business_lookup
            ),
        )
    return ordered.withColumn(
        "gap_seconds", seconds_between("previous_time", "checkin_time")
    )


def business_checkin_interval(checkin: DataFrame) -> DataFrame:
    """Return the first and last check-in and the mean and maximum gap in hours per business, listed or not."""
    return (
        checkin_gaps(checkin)
        .groupBy("business_id")
        .agg(
            F.count("*").alias("checkins"),
            F.min("checkin_time").alias("first_checkin"),
            F.max("checkin_time").alias("last_checkin"),
            (F.avg("gap_seconds") / SECONDS_PER_HOUR).alias("avg_gap_hours"),
            (F.max("gap_seconds") / SECONDS_PER_HOUR).alias("max_gap_hours"),
        )
    )


def checkin_gap_percentiles(business: DataFrame, checkin: DataFrame) -> DataFrame:
    """Compute the exact median and upper percentiles of each neighborhood's pooled gaps."""
    gaps = checkin_gaps(checkin, listings(business, *neighborhood_key())).filter(
        F.col("previous_time").isNotNull()
    )
    return exact_percentiles(
        gaps, NEIGHBORHOOD_KEY, "gap_seconds", GAP_PERCENTILES
    ).withColumnRenamed("count", "gaps")


def approx_gap_quantiles(
    business: DataFrame, checkin: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Approximate the gap percentiles per category, with a relative rank error of at most ``1 / accuracy``.

    Only a small mergeable sketch per category and task is shuffled, regardless of how many gaps a category has.
    """
    business_categories = listings(business, distinct_categories().alias("categories"))
    gaps = checkin_gaps(checkin, business_categories).filter(
        F.col("previous_time").isNotNull()
    )
    quantiles = F.percentile_approx(
        "gap_seconds", [percent / 100 for percent in GAP_PERCENTILES.values()], accuracy
    )
    return (
        gaps.select(F.explode("categories").alias("category"), "gap_seconds")
        .groupBy("category")
        .agg(
            F.count("*").alias("gaps"),
            *[
                F.get(quantiles, index).alias(name)
                for index, name in enumerate(GAP_PERCENTILES)
            ]
        )
    )


def _order_with_single_window(checkin: DataFrame) -> DataFrame:
    """Order check-ins for non-hot keys. Rows are shuffled before their timestamp lists are exploded."""
    business_window = Window.partitionBy("business_id").orderBy("checkin_time")
    return checkin_events(
        checkin.repartition(estimate_checkin_partitions(checkin), "business_id")
    ).select(
        "business_id",
        F.row_number().over(business_window).cast("bigint").alias("seq"),
        "checkin_time",
        F.lag("checkin_time").over(business_window).alias("previous_time"),
    )


def _order_by_time_bucket(checkin: DataFrame) -> DataFrame:
    """Order check-ins for hot keys.

    Equal timestamps are aggregated first, so a task sorts at most one row per second of a time bucket.
    """
    timestamp_counts = with_running_aggregates(
        count_checkins(checkin, "checkin_time"),
        keys=["business_id"],
        order=["checkin_time"],
        block=to_period_index("checkin_time"),
        earlier=(F.sum, "checkins"),
        moment_before=(F.max, "checkin_time"),
    )
    return repeat_rows(timestamp_counts, "checkins", "copy_no").select(
        "business_id",
        (F.coalesce("earlier", F.lit(0)) + F.col("copy_no")).alias("seq"),
        "checkin_time",
        F.when(F.col("copy_no") > 1, F.col("checkin_time"))
        .otherwise(F.col("moment_before"))
        .alias("previous_time"),
    )


def checkin_gaps_query(spark: SparkSession, folder: str) -> DataFrame:
    """Return each check-in with the time since the previous one, as input for custom statistics."""
    return checkin_gaps(read_table(spark, folder, "checkin"))


def business_checkin_interval_query(spark: SparkSession, folder: str) -> DataFrame:
    """Report the mean and maximum time between check-ins for each business."""
    return business_checkin_interval(read_table(spark, folder, "checkin"))


def checkin_gap_percentiles_query(spark: SparkSession, folder: str) -> DataFrame:
    """Report exact gap percentiles per neighborhood, which are robust to outliers."""
    return checkin_gap_percentiles(*read_tables(spark, folder, "business", "checkin"))


def approx_gap_quantiles_query(
    spark: SparkSession, folder: str, **options
) -> DataFrame:
    """Report gap percentiles per category, approximated because categories form the largest groups."""
    return approx_gap_quantiles(
        *read_tables(spark, folder, "business", "checkin"), **options
    )
