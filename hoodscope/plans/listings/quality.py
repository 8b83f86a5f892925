"""Data quality checks for issues that split neighborhoods or drop businesses, and city name standardization."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoodscope.functions.categories import normalize_categories, distinct_categories
from hoodscope.functions.geo import has_valid_coordinates
from hoodscope.functions.text import (
    normalize_postal_code,
    empty_to_null,
    normalize_text,
    is_blank,
    lowercase_columns,
)
from hoodscope.operators.joins import join_null_safe
from hoodscope.operators.ordered import top_k
from hoodscope.plans.inputs import listings
from hoodscope.sources.tables import read_table


def listing_quality_report(business: DataFrame) -> DataFrame:
    """Count listings, duplicate rows and failures of each data quality check per state."""
    checks = {
        "no_city": is_blank("city"),
        "no_postal_code": is_blank("postal_code"),
        "no_categories": is_blank("categories"),
        "bad_coordinates": ~has_valid_coordinates(),
        "bad_stars": F.col("stars").isNull() | ~F.col("stars").between(1, 5),
        "repeated_category": F.array_size(normalize_categories())
        > F.array_size(distinct_categories()),
    }
    flags = [condition.alias(name) for name, condition in checks.items()]
    row_counts = business.groupBy(
        "business_id", *lowercase_columns("state"), *flags
    ).count()
    return row_counts.groupBy("state").agg(
        F.count("*").alias("listings"),
        F.sum(F.col("count") - 1).alias("repeated_rows"),
        *[F.count_if(name).alias(name) for name in checks],
    )


def canonical_city_names(business: DataFrame) -> DataFrame:
    """Standardize each listing's city to the most frequent spelling in its state and postal code.

    Ties are broken alphabetically. A listing without a state or postal code keeps its own normalized spelling.
    """
    group_keys = ["state", "postal_code"]
    listings_df = listings(
        business,
        "city",
        normalize_text("state").alias("state"),
        empty_to_null(normalize_postal_code("postal_code")).alias("postal_code"),
    ).withColumn("spelling", normalize_text("city"))
    spelling_counts = (
        listings_df.groupBy(*group_keys, F.col("spelling").alias("commonest"))
        .count()
        .dropna()
    )
    top_spellings = top_k(
        spelling_counts, group_keys, [F.desc("count"), "commonest"], 1
    ).select(*group_keys, "commonest")
    canonical = F.coalesce("commonest", "spelling")
    return join_null_safe(listings_df, top_spellings, group_keys, "left").select(
        "business_id",
        "city",
        canonical.alias("canonical_city"),
        (~canonical.eqNullSafe(F.col("spelling"))).alias("changed"),
    )


def listing_quality_report_query(spark: SparkSession, folder: str) -> DataFrame:
    """Report data quality issues per state to show what the serving tables drop or split."""
    return listing_quality_report(read_table(spark, folder, "business"))


def canonical_city_names_query(spark: SparkSession, folder: str) -> DataFrame:
    """Standardize city names per postal code so that typos do not split a neighborhood."""
    return canonical_city_names(read_table(spark, folder, "business"))
