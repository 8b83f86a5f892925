"""Neighborhood characteristics: overrepresented categories, top-rated businesses and similar neighborhoods."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoodscope.functions.categories import match_amenities, distinct_categories
from hoodscope.functions.columns import round_for_comparison
from hoodscope.operators.cosine import find_top_k_similar
from hoodscope.operators.joins import join_null_safe
from hoodscope.operators.ordered import top_k
from hoodscope.plans.inputs import NEIGHBORHOOD_KEY, listings, neighborhood_key
from hoodscope.plans.neighborhoods.profile import MIN_BUSINESSES
from hoodscope.sources.tables import read_table


def neighborhood_specialties(
    business: DataFrame, places: int = 3, min_businesses: int = 3
) -> DataFrame:
    """Return each neighborhood's top categories by location quotient (local share of listings over state share)."""
    listings_df = listings(business, *neighborhood_key(), "categories")
    category_counts = _count_by_category(listings_df)
    neighborhood_sizes = listings_df.groupBy(*NEIGHBORHOOD_KEY).agg(
        F.count("*").alias("size")
    )
    candidates = category_counts.filter(F.col("businesses") >= min_businesses)
    for totals, join_keys in (
        (neighborhood_sizes, NEIGHBORHOOD_KEY),
        (
            category_counts.groupBy("state", "category").agg(
                F.sum("businesses").alias("state_businesses")
            ),
            ["state", "category"],
        ),
        (
            neighborhood_sizes.groupBy("state").agg(F.sum("size").alias("state_size")),
            ["state"],
        ),
    ):
        candidates = join_null_safe(candidates, totals, join_keys)
    location_quotient = (F.col("businesses") / F.col("size")) / (
        F.col("state_businesses") / F.col("state_size")
    )
    order_by = [round_for_comparison("concentration").desc(), "category"]
    ranked = top_k(
        candidates.withColumn("concentration", location_quotient),
        NEIGHBORHOOD_KEY,
        order_by,
        places,
    )
    return ranked.select(
        *NEIGHBORHOOD_KEY, "rank", "category", "businesses", "concentration"
    )


def top_businesses(business: DataFrame, places: int = 3) -> DataFrame:
    """Return each neighborhood's top-rated bars, restaurants and salons, breaking ties by highest review count."""
    output_cols = ["name", "stars", "review_count"]
    amenity = F.explode(match_amenities()).alias("amenity")
    rated_listings = listings(
        business.dropna(subset=["stars"]), *neighborhood_key(), *output_cols, amenity
    )
    order_by = [F.desc("stars"), F.desc_nulls_last("review_count"), "business_id"]
    ranked = top_k(rated_listings, [*NEIGHBORHOOD_KEY, "amenity"], order_by, places)
    return ranked.select(
        *NEIGHBORHOOD_KEY, "amenity", "rank", "business_id", *output_cols
    )


def similar_neighborhoods(business: DataFrame, places: int = 5) -> DataFrame:
    """Find each neighborhood's closest matches in other cities by cosine similarity of listing counts per category."""
    listings_df = listings(
        business.filter(F.size(distinct_categories()) > 0),
        *neighborhood_key(),
        "categories",
    )
    eligible = (
        listings_df.groupBy(*NEIGHBORHOOD_KEY)
        .count()
        .filter(F.col("count") >= MIN_BUSINESSES)
    )
    features = join_null_safe(
        _count_by_category(listings_df), eligible, NEIGHBORHOOD_KEY, "left_semi"
    ).select(
        F.to_json(F.array(*NEIGHBORHOOD_KEY)).alias("id"),
        F.to_json(F.array("city", "state")).alias("group"),
        F.col("category").alias("feature"),
        F.col("businesses").alias("weight"),
    )
    key, other_key = (F.from_json(name, "array<string>") for name in ("id", "other_id"))
    return find_top_k_similar(features, places).select(
        *[key[i].alias(name) for i, name in enumerate(NEIGHBORHOOD_KEY)],
        "rank",
        *[
            other_key[i].alias(f"other_{name}")
            for i, name in enumerate(NEIGHBORHOOD_KEY)
        ],
        "similarity",
    )


def _count_by_category(listings_df: DataFrame) -> DataFrame:
    exploded = listings_df.withColumn("category", F.explode(distinct_categories()))
    return exploded.groupBy(*NEIGHBORHOOD_KEY, "category").agg(
        F.count("*").alias("businesses")
    )


def neighborhood_specialties_query(
    spark: SparkSession, folder: str, **options
) -> DataFrame:
    """Return the three most overrepresented categories in each neighborhood relative to its state."""
    return neighborhood_specialties(read_table(spark, folder, "business"), **options)


def top_businesses_query(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Return the top three bars, restaurants and salons per neighborhood for the treemap drill-down."""
    return top_businesses(read_table(spark, folder, "business"), **options)


def similar_neighborhoods_query(
    spark: SparkSession, folder: str, **options
) -> DataFrame:
    """Return the five most similar neighborhoods in other cities, for users who are relocating."""
    return similar_neighborhoods(read_table(spark, folder, "business"), **options)
