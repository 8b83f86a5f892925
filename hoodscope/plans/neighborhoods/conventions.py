"""Measure how the dashboard's existing calculation conventions affect its reported metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoodscope.functions.columns import total
from hoodscope.functions.times import SECONDS_PER_HOUR
from hoodscope.operators.frames import union_all
from hoodscope.plans.checkins.pace import (
    DASHBOARD_UNIT_SECONDS,
    avg_checkin,
    avg_checkin_clean,
)
from hoodscope.plans.inputs import NEIGHBORHOOD_KEY, neighborhood_key, get_snapshot
from hoodscope.plans.matching.keys import (
    MATCH_KEY,
    graded,
    filter_by_state,
    get_keyed_listings,
    match_key,
    strict_match_key,
)
from hoodscope.sources.tables import read_tables


def convention_impact(
    business: DataFrame, checkin: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Compare current (``shown``) and ``clean`` mean check-in gaps and rating/grade row counts per neighborhood.

    The dashboard's gap is converted to actual hours, so any remaining difference is due to weighting by categories.
    """
    graded_snapshot = graded(get_snapshot(snapshots))
    dashboard_listings = filter_by_state(business).select(
        *neighborhood_key(), *strict_match_key("name", "postal_code")
    )
    clean_permits = graded_snapshot.select(
        "permit_number", *match_key("restaurant_name", "zip_code")
    ).distinct()
    metric_dfs = [
        avg_checkin(business, checkin).withColumnRenamed("avg_hour", "shown_gap"),
        avg_checkin_clean(business, checkin),
        _count_join_pairs(
            dashboard_listings,
            graded_snapshot.select(*strict_match_key("restaurant_name", "zip_code")),
            "shown_grade_rows",
        ),
        _count_join_pairs(
            get_keyed_listings(business, *neighborhood_key()),
            clean_permits,
            "clean_grade_rows",
        ),
    ]
    return (
        union_all(metric_dfs)
        .groupBy(*NEIGHBORHOOD_KEY)
        .agg(
            (F.max("shown_gap") * DASHBOARD_UNIT_SECONDS / SECONDS_PER_HOUR).alias(
                "shown_gap_hours"
            ),
            F.max("avg_hour").alias("clean_gap_hours"),
            *[
                total(name).alias(name)
                for name in ("shown_grade_rows", "clean_grade_rows")
            ],
        )
    )


def _count_join_pairs(
    listings_df: DataFrame, permits_df: DataFrame, output_col: str
) -> DataFrame:
    """Compute join cardinality per neighborhood and match key by multiplying row counts, which avoids join fan-out."""
    permit_counts = permits_df.groupBy(*MATCH_KEY).agg(F.count("*").alias("partners"))
    key_counts = (
        listings_df.groupBy(*NEIGHBORHOOD_KEY, *MATCH_KEY)
        .count()
        .join(permit_counts, MATCH_KEY)
    )
    return key_counts.select(
        *NEIGHBORHOOD_KEY, (F.col("count") * F.col("partners")).alias(output_col)
    )


def convention_impact_query(spark: SparkSession, folder: str) -> DataFrame:
    """Report how each neighborhood's metrics would change if the dashboard switched to the clean tables."""
    return convention_impact(
        *read_tables(spark, folder, "business", "checkin", "restaurant_snapshot")
    )
