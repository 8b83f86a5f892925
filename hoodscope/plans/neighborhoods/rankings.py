"""Neighborhood rankings by individual metric, weighted score and Pareto frontier."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoodscope.functions.categories import (
    AMENITIES,
    match_amenities,
    distinct_categories,
)
from hoodscope.functions.columns import round_for_comparison
from hoodscope.operators.frames import materialize
from hoodscope.operators.joins import join_null_safe
from hoodscope.operators.ordered import with_running_aggregates, top_k
from hoodscope.operators.skyline import skyline
from hoodscope.plans.inputs import NEIGHBORHOOD_KEY, listings, neighborhood_key
from hoodscope.plans.neighborhoods.profile import (
    MIN_BUSINESSES,
    amenity_profile,
    with_hygiene,
)
from hoodscope.sources.tables import read_table, read_tables

DEFAULT_METRICS = (*AMENITIES, "avg_stars")
DEFAULT_WEIGHTS = {
    "restaurants": 3,
    "bars": 1,
    "salons": 1,
    "avg_stars": 3,
    "grade_a_share": 2,
}


def rank_neighborhoods(
    profile: DataFrame,
    metrics: Sequence[str] = DEFAULT_METRICS,
    within: Sequence[str] = ("state", "city"),
    places: int = 5,
) -> DataFrame:
    """Return the top ``places`` neighborhoods for each of ``metrics``, partitioned by the ``within`` columns."""
    remaining_keys = [name for name in NEIGHBORHOOD_KEY if name not in within]
    order_by = [
        round_for_comparison("metric_value").desc(),
        *map(F.asc_nulls_last, remaining_keys),
    ]
    ranked = top_k(
        _unpivot_metrics(profile, metrics), [*within, "metric"], order_by, places
    )
    return ranked.select(*within, "metric", "rank", *remaining_keys, "metric_value")


def neighborhood_score(
    profile: DataFrame, weights: Mapping[str, float] = DEFAULT_WEIGHTS
) -> DataFrame:
    """Score each neighborhood from 0 to 100 as the weighted mean of its percentile ranks within its state.

    The percentile rank is the share of neighborhoods with a lower value, counting ties as half. Missing metrics
    are excluded along with their weights.
    """
    partition_keys = ["state", "metric"]
    values = materialize(
        _unpivot_metrics(profile, list(weights)).withColumn(
            "metric_value", round_for_comparison("metric_value")
        )
    )
    value_counts = values.groupBy(*partition_keys, "metric_value").agg(
        F.count("*").alias("equal")
    )
    # Values are rounded to nine decimals, so a bucket of width 0.001 holds at most a million distinct values.
    value_counts = with_running_aggregates(
        value_counts,
        partition_keys,
        ["metric_value"],
        F.floor(F.col("metric_value") * 1000),
        lower=(F.sum, "equal"),
    )
    value_counts = join_null_safe(
        value_counts, values.groupBy(*partition_keys).count(), partition_keys
    )
    percentile_rank = (F.coalesce("lower", F.lit(0)) + F.col("equal") / 2) / F.col(
        "count"
    )
    weight = F.map_from_arrays(F.lit(list(weights)), F.lit(list(weights.values())))[
        F.col("metric")
    ]
    score = 100 * F.try_divide(F.sum(weight * percentile_rank), F.sum(weight))
    joined = join_null_safe(values, value_counts, [*partition_keys, "metric_value"])
    return joined.groupBy(*NEIGHBORHOOD_KEY).agg(
        F.count("*").cast("int").alias("measures"), score.alias("score")
    )


def neighborhood_tradeoffs(business: DataFrame) -> DataFrame:
    """Return each city's Pareto-optimal neighborhoods by amenity count, mean stars and category variety."""
    listings_df = listings(
        business,
        *neighborhood_key(),
        "stars",
        (F.size(match_amenities()) > 0).alias("is_amenity")
    )
    eligible = (
        listings_df.groupBy(*NEIGHBORHOOD_KEY)
        .agg(
            F.count("*").alias("businesses"),
            F.count_if("is_amenity").alias("amenities"),
            F.avg("stars").alias("avg_stars"),
        )
        .filter(
            (F.col("businesses") >= MIN_BUSINESSES) & F.col("avg_stars").isNotNull()
        )
    )
    categories = business.select(
        *neighborhood_key(), F.explode(distinct_categories()).alias("category")
    )
    category_counts = categories.groupBy(*NEIGHBORHOOD_KEY).agg(
        F.count_distinct("category").alias("variety")
    )
    candidates = join_null_safe(
        eligible, category_counts, NEIGHBORHOOD_KEY, "left"
    ).fillna(0, ["variety"])
    candidates = materialize(
        candidates.withColumn("rating", round_for_comparison("avg_stars"))
    )
    pareto_frontier = skyline(
        candidates,
        ["state", "city"],
        count="amenities",
        level="variety",
        score="rating",
    )
    return pareto_frontier.select(
        *NEIGHBORHOOD_KEY, "amenities", "avg_stars", "variety"
    )


def _unpivot_metrics(profile: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Unpivot to one row per neighborhood and non-null ``metric``, excluding neighborhoods below ``MIN_BUSINESSES``."""
    eligible = profile.filter(F.col("businesses") >= MIN_BUSINESSES)
    wide_df = eligible.select(
        *NEIGHBORHOOD_KEY, *[F.col(metric).cast("double") for metric in metrics]
    )
    return wide_df.unpivot(
        list(NEIGHBORHOOD_KEY), list(metrics), "metric", "metric_value"
    ).dropna(subset=["metric_value"])


def rank_neighborhoods_query(
    spark: SparkSession,
    folder: str,
    metrics: Sequence[str] = DEFAULT_METRICS,
    within: Sequence[str] = ("state", "city"),
    places: int = 5,
) -> DataFrame:
    """Return each city's top neighborhoods for each metric."""
    return rank_neighborhoods(
        amenity_profile(read_table(spark, folder, "business")), metrics, within, places
    )


def neighborhood_score_query(
    spark: SparkSession, folder: str, weights: Mapping[str, float] = DEFAULT_WEIGHTS
) -> DataFrame:
    """Compute a composite score per neighborhood from the user's metric weights."""
    business, snapshots = read_tables(spark, folder, "business", "restaurant_snapshot")
    return neighborhood_score(
        with_hygiene(amenity_profile(business), business, snapshots), weights
    )


def neighborhood_tradeoffs_query(spark: SparkSession, folder: str) -> DataFrame:
    """Return each city's Pareto-optimal neighborhoods as a shortlist that requires no metric weights."""
    return neighborhood_tradeoffs(read_table(spark, folder, "business"))
