"""Diagnose missing or ambiguous name and postal code matches, and resolve them with fuzzy and one-to-one matching."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoodscope.functions.categories import is_amenity
from hoodscope.functions.columns import total
from hoodscope.functions.geo import to_cartesian
from hoodscope.functions.text import normalize_text, lowercase_columns
from hoodscope.operators.assignment import pair_closest_first
from hoodscope.operators.edit_distance import fuzzy_match_texts
from hoodscope.operators.frames import materialize
from hoodscope.operators.joins import join_null_safe
from hoodscope.plans.matching.keys import (
    MATCH_KEY,
    graded,
    get_keyed_listings,
    get_keyed_permits,
)
from hoodscope.sources.tables import read_tables


def match_coverage(business: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Count bars and restaurants per city with no permit match, a one-to-one match or an ambiguous match."""
    needs_permit = (is_amenity("restaurants") | is_amenity("bars")).alias(
        "needs_permit"
    )
    listings_df = get_keyed_listings(business, *lowercase_columns("city"), needs_permit)
    listing_counts = listings_df.groupBy(*MATCH_KEY, "city", "needs_permit").count()
    permit_counts = (
        get_keyed_permits(snapshots, "current_grade")
        .groupBy(*MATCH_KEY)
        .agg(F.count("*").alias("permits"), F.count("current_grade").alias("grades"))
    )
    key_counts = (
        listing_counts.groupBy(*MATCH_KEY)
        .agg(F.sum("count").alias("claimants"))
        .join(permit_counts, MATCH_KEY)
    )
    count = F.col("count")
    pair_count = F.col("claimants") * F.col("permits")
    return (
        join_null_safe(
            listing_counts.filter("needs_permit"), key_counts, MATCH_KEY, "left"
        )
        .groupBy("city")
        .agg(
            total(count).alias("listings"),
            total(F.when(pair_count.isNull(), count)).alias("unmatched"),
            total(F.when(pair_count == 1, count)).alias("one_to_one"),
            total(F.when(pair_count > 1, count)).alias("ambiguous"),
            (total(F.when(F.col("grades") > 0, count)) / total(count)).alias(
                "graded_share"
            ),
        )
    )


def unmatched_permits(business: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return graded permits with no matching listing and a reason code: no_name, no_zip, other_zip or unknown_name."""
    output_cols = ["restaurant_name", "zip_code", "current_grade"]
    listings_df = get_keyed_listings(business)
    known_names = (
        listings_df.select("match_name").distinct().withColumn("is_known", F.lit(True))
    )
    reason = (
        F.when(F.col("restaurant_name").isNull(), "no_name")
        .when(F.col("zip_code").isNull(), "no_zip")
        .when(F.col("is_known"), "other_zip")
        .otherwise("unknown_name")
    )
    unmatched = _filter_unmatched_permits(
        graded(get_keyed_permits(snapshots, *output_cols)), listings_df
    )
    flagged = join_null_safe(unmatched, known_names, ["match_name"], "left")
    return flagged.select("permit_number", *output_cols, reason.alias("reason"))


def fuzzy_permit_match(
    business: DataFrame, snapshots: DataFrame, characters_per_edit: int = 5
) -> DataFrame:
    """Match each unmatched permit to the closest listing name in its postal code, within an edit distance threshold.

    Names are deduplicated on both sides before comparison. Ties are broken by the smallest business id.
    """
    listings_df = get_keyed_listings(business, "name")
    unmatched = _filter_unmatched_permits(
        get_keyed_permits(snapshots, "restaurant_name"), listings_df
    )
    unmatched = materialize(
        unmatched.withColumn("query", normalize_text("restaurant_name"))
    )
    first_listing = F.min(F.struct("business_id", "name")).alias("listing")
    names = materialize(
        listings_df.groupBy("match_code", normalize_text("name").alias("text")).agg(
            first_listing
        )
    )
    candidates = fuzzy_match_texts(
        unmatched, names, ["match_code"], characters_per_edit
    ).join(names, ["match_code", "text"])
    best_matches = candidates.groupBy("match_code", "query").agg(
        F.min(F.struct("edits", "listing.*")).alias("best")
    )
    matched = join_null_safe(unmatched, best_matches, ["match_code", "query"])
    return matched.select(
        "permit_number",
        "best.business_id",
        "restaurant_name",
        "best.name",
        "best.edits",
    )


def one_to_one_permit_match(business: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Greedily match listings and graded permits one-to-one within each match key, nearest pairs first."""
    listings_df = get_keyed_listings(business, "stars", *to_cartesian())
    permits_df = graded(get_keyed_permits(snapshots, "current_grade", *to_cartesian()))
    pairs = pair_closest_first(
        listings_df.withColumnRenamed("business_id", "id"),
        permits_df.withColumnRenamed("permit_number", "id"),
        MATCH_KEY,
    )
    return (
        pairs.toDF("business_id", "permit_number", "distance_m")
        .join(listings_df.select("business_id", "stars"), "business_id")
        .join(permits_df.select("permit_number", "current_grade"), "permit_number")
        .select("business_id", "permit_number", "distance_m", "stars", "current_grade")
    )


def _filter_unmatched_permits(
    permits_df: DataFrame, listings_df: DataFrame
) -> DataFrame:
    return join_null_safe(
        permits_df,
        listings_df.select(*MATCH_KEY).dropna().distinct(),
        MATCH_KEY,
        "left_anti",
    )


def match_coverage_query(spark: SparkSession, folder: str) -> DataFrame:
    """Report permit match coverage for bars and restaurants to show how reliable each city's grades are."""
    return match_coverage(
        *read_tables(spark, folder, "business", "restaurant_snapshot")
    )


def unmatched_permits_query(spark: SparkSession, folder: str) -> DataFrame:
    """List graded permits missing from the dashboard, each with a reason code."""
    return unmatched_permits(
        *read_tables(spark, folder, "business", "restaurant_snapshot")
    )


def fuzzy_permit_match_query(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Fuzzy match permits to listings by name to recover matches that the exact join misses."""
    return fuzzy_permit_match(
        *read_tables(spark, folder, "business", "restaurant_snapshot"), **options
    )


def one_to_one_permit_match_query(spark: SparkSession, folder: str) -> DataFrame:
    """Assign one permit per listing by distance to resolve many-to-many matches between a chain's locations."""
    return one_to_one_permit_match(
        *read_tables(spark, folder, "business", "restaurant_snapshot")
    )
