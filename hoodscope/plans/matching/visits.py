"""Compare check-ins with inspections to measure whether posted grades affect traffic."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoodscope.functions.columns import total
from hoodscope.functions.text import lowercase_columns, normalize_grade
from hoodscope.operators.frames import materialize
from hoodscope.operators.joins import join_null_safe, tiled_join
from hoodscope.operators.ordered import with_as_of_aggregates
from hoodscope.operators.skew import ROWS_PER_KEY, HotKeys
from hoodscope.plans.inputs import checkin_events
from hoodscope.plans.matching.keys import (
    MATCH_KEY,
    get_keyed_listings,
    get_keyed_permits,
)
from hoodscope.plans.register.history import inspection_history
from hoodscope.sources.tables import read_tables


def checkins_by_grade(
    business: DataFrame, checkin: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Count check-ins at listings with a permit, by city and the grade in effect at check-in time.

    The grade comes from the latest inspection of any matching permit, with ties broken by the smallest permit number.
    It is null before the first known inspection. Each check-in is counted once, however many permits match.
    """
    permits_df = get_keyed_permits(snapshots).dropna(subset=MATCH_KEY)
    listings_df = get_keyed_listings(business, *lowercase_columns("city"))
    matched = materialize(
        join_null_safe(
            listings_df,
            permits_df.select(*MATCH_KEY).distinct(),
            MATCH_KEY,
            "left_semi",
        )
    )
    grade_history = (
        inspection_history(snapshots)
        .join(permits_df, "permit_number")
        .groupBy(*MATCH_KEY, F.col("inspected_at").alias("time"))
        .agg(
            F.min_by(F.struct("inspected_at", "grade"), "permit_number").alias(
                "posting"
            )
        )
    )
    checkin_counts = materialize(_count_checkins_by_timestamp(matched, checkin))
    graded_checkins = with_as_of_aggregates(
        checkin_counts,
        materialize(grade_history),
        MATCH_KEY,
        "time",
        inclusive=True,
        posted=(F.max, "posting"),
    )
    return graded_checkins.groupBy("city", F.col("posted.grade").alias("grade")).agg(
        F.sum("checkins").alias("checkins"),
        F.count_distinct("business_id").alias("businesses"),
    )


def checkins_around_inspection(
    business: DataFrame,
    checkin: DataFrame,
    snapshots: DataFrame,
    span: timedelta = timedelta(days=30),
) -> DataFrame:
    """Count check-ins within ``span`` before and after the permit's latest inspection, per listing-permit pair.

    Both counts are differences of the listing's running total at the three window boundaries, which avoids joining
    check-ins to permits. ``complete`` indicates whether the post-inspection window had ended by the snapshot date.
    """
    inspection_cols = normalize_grade("current_grade").alias("grade"), F.col(
        "date_current"
    ).alias("inspected_at")
    permits_df = get_keyed_permits(
        snapshots, *inspection_cols, "snapshot_date"
    ).dropna()
    is_complete = F.col("inspected_at") + span <= F.col("snapshot_date").cast(
        "timestamp_ntz"
    )
    output_cols = ["business_id", "permit_number", "grade", "inspected_at"]
    matches = tiled_join(get_keyed_listings(business), permits_df, MATCH_KEY)
    pairs = materialize(matches.select(*output_cols, is_complete.alias("complete")))
    boundaries = pairs.withColumn("mark", F.explode(F.lit([-1, 0, 1])))
    boundaries = boundaries.withColumn(
        "time", F.col("inspected_at") + F.lit(span) * F.col("mark")
    )
    checkin_counts = materialize(
        _count_checkins_by_timestamp(pairs.select("business_id").distinct(), checkin)
    )
    running_totals = with_as_of_aggregates(
        boundaries,
        checkin_counts,
        ["business_id"],
        "time",
        inclusive=False,
        so_far=(F.sum, "checkins"),
    )
    start_total, inspection_total, end_total = (
        total(F.when(F.col("mark") == offset, F.col("so_far"))) for offset in (-1, 0, 1)
    )
    window_counts = running_totals.groupBy(*pairs.columns).agg(
        (inspection_total - start_total).alias("checkins_before"),
        (end_total - inspection_total).alias("checkins_after"),
    )
    return window_counts.select(
        *output_cols, "checkins_before", "checkins_after", "complete"
    )


def _count_checkins_by_timestamp(
    businesses: DataFrame, checkin: DataFrame
) -> DataFrame:
    """Count ``checkins`` per business and ``time``. ``businesses`` must have one row per business.

    Other businesses are filtered out before timestamps are exploded. The skew-aware join keeps a hot key's rows
    from being shuffled to a single task.
    """
    raw_checkins = checkin.select("business_id", "date").filter(
        F.col("business_id").isNotNull()
    )
    matched = HotKeys.of(raw_checkins, ["business_id"], ROWS_PER_KEY).join(
        raw_checkins, businesses
    )
    events = checkin_events(matched, *businesses.drop("business_id").columns)
    return events.groupBy(*businesses.columns, F.col("checkin_time").alias("time")).agg(
        F.count("*").alias("checkins")
    )


def checkins_by_grade_query(spark: SparkSession, folder: str) -> DataFrame:
    """Count check-ins by city and the grade in effect to show how many customers visit low-graded businesses."""
    return checkins_by_grade(
        *read_tables(spark, folder, "business", "checkin", "restaurant_snapshot")
    )


def checkins_around_inspection_query(
    spark: SparkSession, folder: str, **options
) -> DataFrame:
    """Count check-ins in the month before and after an inspection to show whether customers react to it."""
    inputs = read_tables(spark, folder, "business", "checkin", "restaurant_snapshot")
    return checkins_around_inspection(*inputs, **options)
