"""Compare customer ratings with inspection results, pre-aggregating each side by match key to avoid join fan-out."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoodscope.functions.text import normalize_text, lowercase_columns, normalize_grade
from hoodscope.plans.inputs import listings
from hoodscope.plans.matching.keys import (
    MATCH_KEY,
    graded,
    aggregate_graded_permits,
    hygiene_metrics,
    get_keyed_listings,
    get_keyed_permits,
)
from hoodscope.sources.tables import read_tables

_MIN_PAIRS = 3
_EPSILON = 1e-9


def rating_by_grade(business: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Count matched pairs, listings and permits per health grade, and average stars and demerits over the pairs."""
    listing_totals = (
        get_keyed_listings(business, "stars")
        .groupBy(*MATCH_KEY)
        .agg(
            F.count("*").alias("listings"),
            F.sum("stars").alias("star_sum"),
            F.count("stars").alias("star_count"),
        )
    )
    joined = listing_totals.join(
        aggregate_graded_permits(
            snapshots, normalize_grade("current_grade").alias("grade")
        ),
        MATCH_KEY,
    )
    listing_count = F.col("listings")
    permit_count = F.col("graded_permits")

    def weighted_mean(metric: str, match_count: Column) -> Column:
        weight = match_count.cast("double")
        return F.try_divide(
            F.sum(F.col(f"{metric}_sum") * weight),
            F.sum(F.col(f"{metric}_count") * weight),
        )

    return joined.groupBy("grade").agg(
        F.sum(listing_count * permit_count).alias("pairs"),
        F.sum(listing_count).alias("businesses"),
        F.sum(permit_count).alias("permits"),
        weighted_mean("star", permit_count).alias("avg_stars"),
        weighted_mean("demerit", listing_count).alias("avg_demerits"),
    )


def stars_demerits_correlation(business: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Compute the Pearson correlation and slope of demerits on stars over matched pairs, per city and overall."""
    listings_df = get_keyed_listings(business, "stars", *lowercase_columns("city"))
    permits_df = graded(
        get_keyed_permits(snapshots, "current_grade", "current_demerits")
    )
    moments = _aggregate_moments(listings_df, "stars", "x", "city").join(
        _aggregate_moments(permits_df, "current_demerits", "y"), MATCH_KEY
    )
    x, y = F.col("x"), F.col("y")
    pair_count = F.sum(x["n"] * y["n"])
    sum_x = F.sum(x["sum"] * y["n"])
    sum_y = F.sum(y["sum"] * x["n"])
    stats = moments.rollup("city").agg(
        F.when(F.grouping("city") == 0, "city").otherwise("all").alias("scope"),
        pair_count.alias("pairs"),
        (pair_count * F.sum(x["sum"] * y["sum"]) - sum_x * sum_y).alias("xy"),
        (pair_count * F.sum(x["squares"] * y["n"]) - sum_x * sum_x).alias("xx"),
        (pair_count * F.sum(y["squares"] * x["n"]) - sum_y * sum_y).alias("yy"),
        (
            (F.min(x["low"]) < F.max(x["high"])) & (F.min(y["low"]) < F.max(y["high"]))
        ).alias("both_vary"),
    )

    def normalize_covariance(denominator: Column) -> Column:
        ratio = F.when(
            F.col("both_vary") & (F.col("pairs") >= _MIN_PAIRS),
            F.try_divide("xy", denominator),
        )
        return F.when(F.abs(ratio) < _EPSILON, 0.0).otherwise(ratio)

    return stats.select(
        *("scope", "city", "pairs"),
        normalize_covariance(F.sqrt(F.col("xx") * F.col("yy"))).alias("correlation"),
        normalize_covariance(F.col("xx")).alias("demerits_per_star"),
    )


def chain_scorecard(
    business: DataFrame, snapshots: DataFrame, min_locations: int = 3
) -> DataFrame:
    """Aggregate ratings and hygiene per name with at least ``min_locations`` listings, counting each permit once."""
    locations = listings(
        business,
        normalize_text("name").alias("chain"),
        *lowercase_columns("state"),
        "stars",
    ).dropna(subset=["chain"])
    chains = locations.groupBy("chain").agg(
        F.count("*").alias("locations"),
        F.count_distinct("state").alias("states"),
        F.avg("stars").alias("avg_stars"),
    )
    matched = aggregate_graded_permits(snapshots).join(
        get_keyed_listings(business).select(*MATCH_KEY).distinct(), MATCH_KEY
    )
    hygiene = matched.groupBy(F.trim("match_name").alias("chain")).agg(
        *hygiene_metrics()
    )
    scorecard = chains.filter(F.col("locations") >= min_locations).join(
        hygiene, "chain", "left"
    )
    return scorecard.fillna(0, ["graded_permits", "grade_a_permits"])


def _aggregate_moments(
    df: DataFrame, value_col: str, output_col: str, *group_cols: str
) -> DataFrame:
    """Aggregate count, sum, sum of squares, min and max into struct ``output_col`` by match key and ``group_cols``."""
    value = F.col(value_col).cast("double")
    moments = F.struct(
        F.count("*").alias("n"),
        F.sum(value).alias("sum"),
        F.sum(value * value).alias("squares"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
    )
    return (
        df.filter(value.isNotNull())
        .groupBy(*MATCH_KEY, *group_cols)
        .agg(moments.alias(output_col))
    )


def rating_by_grade_query(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean stars and demerits per health grade to show whether ratings reflect hygiene."""
    return rating_by_grade(
        *read_tables(spark, folder, "business", "restaurant_snapshot")
    )


def stars_demerits_correlation_query(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the correlation between stars and demerits, per city and overall."""
    return stars_demerits_correlation(
        *read_tables(spark, folder, "business", "restaurant_snapshot")
    )


def chain_scorecard_query(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Summarize stars and hygiene per chain to evaluate a brand across its locations."""
    return chain_scorecard(
        *read_tables(spark, folder, "business", "restaurant_snapshot"), **options
    )
