"""The neighborhood profile table and the treemap rollup used to navigate to it."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoodscope.functions.categories import (
    amenity_counts,
    amenity_flags,
    distinct_categories,
)
from hoodscope.operators.frames import union_all
from hoodscope.operators.joins import join_null_safe
from hoodscope.plans.checkins.pace import avg_checkin_clean
from hoodscope.plans.inputs import NEIGHBORHOOD_KEY, listings, neighborhood_key
from hoodscope.plans.matching.keys import (
    MATCH_KEY,
    aggregate_graded_permits,
    hygiene_metrics,
    get_keyed_listings,
)
from hoodscope.sources.tables import read_table, read_tables

# Minimum number of businesses for a neighborhood to be ranked, scored or compared.
MIN_BUSINESSES = 5

_ROLLUP_COLUMNS = ("state", "city", "postal_code", "category")


def amenity_profile(business: DataFrame) -> DataFrame:
    """Aggregate business, bar, restaurant and salon counts, mean stars and total reviews per neighborhood."""
    listings_df = listings(
        business, *neighborhood_key(), *amenity_flags(), "stars", "review_count"
    )
    return listings_df.groupBy(*NEIGHBORHOOD_KEY).agg(
        F.count("*").alias("businesses"), *amenity_counts(), *_rating_metrics()
    )


def with_hygiene(
    profile: DataFrame, business: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Add the count, grade A share and mean demerits of each neighborhood's matched graded permits to ``profile``."""
    match_keys = (
        get_keyed_listings(business, *neighborhood_key()).drop("business_id").distinct()
    )
    hygiene = (
        match_keys.join(aggregate_graded_permits(snapshots), MATCH_KEY)
        .groupBy(*NEIGHBORHOOD_KEY)
        .agg(*hygiene_metrics())
    )
    return join_null_safe(profile, hygiene, NEIGHBORHOOD_KEY, "left").select(
        *profile.columns,
        F.coalesce("graded_permits", F.lit(0)).alias("graded_permits"),
        (F.col("grade_a_permits") / F.col("graded_permits")).alias("grade_a_share"),
        "avg_demerits",
    )


def neighborhood_profile(
    business: DataFrame, checkin: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Combine amenity, rating, check-in gap and inspection metrics. Each source is aggregated before the join."""
    checkin_gaps = avg_checkin_clean(business, checkin).withColumnRenamed(
        "avg_hour", "avg_gap_hours"
    )
    return with_hygiene(
        join_null_safe(
            amenity_profile(business), checkin_gaps, NEIGHBORHOOD_KEY, "left"
        ),
        business,
        snapshots,
    )


def treemap_rollup(business: DataFrame) -> DataFrame:
    """Roll up counts and ratings overall and by state, city, postal code and category, with each node's parent share.

    A listing can have several categories, so upper levels are aggregated from listings to avoid double counting.
    """
    listings_df = listings(
        business, *neighborhood_key(), "stars", "review_count", "categories"
    )
    metrics = [F.count("*").alias("businesses"), *_rating_metrics()]
    geo_depth = len(NEIGHBORHOOD_KEY) - F.bit_count(F.grouping_id())
    geo_nodes = listings_df.rollup(*_ROLLUP_COLUMNS[:-1]).agg(
        geo_depth.alias("depth"), *metrics
    )
    leaves = (
        listings_df.withColumn("category", F.explode(distinct_categories()))
        .groupBy(*_ROLLUP_COLUMNS)
        .agg(*metrics)
    )
    nodes = union_all(
        [geo_nodes, leaves.withColumn("depth", F.lit(len(_ROLLUP_COLUMNS)))]
    )

    depth = F.col("depth")
    path = F.array(*_ROLLUP_COLUMNS[:-1])
    parents = geo_nodes.select(
        F.slice(path, 1, depth).alias("parent"),
        F.col("businesses").alias("parent_businesses"),
    )
    children = nodes.withColumn(
        "parent", F.when(depth > 0, F.slice(path, 1, depth - 1))
    )
    return join_null_safe(children, parents, ["parent"], "left").select(
        F.get(F.lit(["all", *_ROLLUP_COLUMNS]), depth).alias("level"),
        *(*_ROLLUP_COLUMNS, "businesses", "avg_stars", "total_reviews"),
        (F.col("businesses") / F.col("parent_businesses")).alias("share_of_parent"),
    )


def _rating_metrics() -> list[Column]:
    return [
        F.avg("stars").alias("avg_stars"),
        F.sum("review_count").alias("total_reviews"),
    ]


def neighborhood_profile_query(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize amenities, ratings, check-in activity and hygiene per neighborhood, for choosing where to live."""
    return neighborhood_profile(
        *read_tables(spark, folder, "business", "checkin", "restaurant_snapshot")
    )


def treemap_rollup_query(spark: SparkSession, folder: str) -> DataFrame:
    """Return every treemap node, from the grand total down to each category within a postal code."""
    return treemap_rollup(read_table(spark, folder, "business"))
