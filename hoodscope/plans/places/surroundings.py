"""Grid aggregations and proximity queries over business listings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoodscope.functions.categories import AMENITIES, amenity_counts, amenity_flags
from hoodscope.functions.geo import POINT_COLUMNS, has_valid_coordinates, to_cartesian
from hoodscope.functions.text import normalize_postal_code, is_blank
from hoodscope.operators.frames import materialize
from hoodscope.operators.joins import join_null_safe
from hoodscope.operators.proximity import find_nearest_target, aggregate_within_radius
from hoodscope.plans.inputs import listings
from hoodscope.sources.tables import read_table


def map_cells(business: DataFrame, zooms: Sequence[int] = (1, 16, 256)) -> DataFrame:
    """Aggregate amenity counts and mean stars per grid cell at each resolution in ``zooms`` (cells per degree)."""
    geolocated = listings(
        business.filter(has_valid_coordinates()),
        "latitude",
        "longitude",
        "stars",
        *amenity_flags(),
    )
    zoom = F.col("cells_per_degree")
    return (
        geolocated.withColumn("cells_per_degree", F.explode(F.lit(list(zooms))))
        .groupBy(
            zoom,
            F.floor(F.col("latitude") * zoom).cast("int").alias("cell_y"),
            F.floor(F.col("longitude") * zoom).cast("int").alias("cell_x"),
        )
        .agg(
            F.count("*").alias("businesses"),
            *amenity_counts(),
            F.avg("stars").alias("avg_stars"),
        )
    )


def walkable_amenities(business: DataFrame, walk_m: float = 500) -> DataFrame:
    """Count the other bars, restaurants and salons within ``walk_m`` of each listing with valid coordinates.

    The result also includes the distance to the nearest other restaurant.
    """
    geolocated = materialize(
        listings(
            business.filter(has_valid_coordinates()), *to_cartesian(), *amenity_flags()
        )
    )
    nearby_columns = {amenity: f"{amenity}_near" for amenity in AMENITIES}
    amenities = (
        geolocated.filter(F.greatest(*AMENITIES))
        .groupBy(*POINT_COLUMNS)
        .agg(*amenity_counts())
    )
    aggregations = dict.fromkeys(nearby_columns.values(), F.sum)
    has_restaurant = F.col(nearby_columns["restaurants"]) > 0
    nearby_counts = aggregate_within_radius(
        geolocated,
        amenities.withColumnsRenamed(nearby_columns),
        walk_m,
        aggregations,
        next_site=has_restaurant,
    )
    colocated_counts = amenities.select(
        *POINT_COLUMNS, F.col("restaurants").alias("restaurants_here")
    )
    point_counts = nearby_counts.join(colocated_counts, list(POINT_COLUMNS), "left")

    counts_excluding_self = [
        (F.coalesce(nearby_columns[name], F.lit(0)) - F.col(name).cast("int")).alias(
            name
        )
        for name in AMENITIES
    ]
    has_colocated_restaurant = F.col("restaurants_here") > F.col("restaurants").cast(
        "int"
    )
    nearest_distance = (
        F.when(has_colocated_restaurant, 0.0)
        .otherwise(F.col("distance_m"))
        .alias("nearest_restaurant_m")
    )
    return join_null_safe(geolocated, point_counts, POINT_COLUMNS, "left").select(
        "business_id", *counts_excluding_self, nearest_distance
    )


def fill_postal_codes(business: DataFrame, max_distance_m: int = 1000) -> DataFrame:
    """Impute each missing postal code from the nearest listing within ``max_distance_m`` that has one."""
    is_missing_code = is_blank("postal_code")
    recipients = listings(business.filter(is_missing_code), *to_cartesian())
    postal_code = normalize_postal_code("postal_code").alias("postal_code")
    donors = listings(
        business.filter(~is_missing_code & has_valid_coordinates()),
        postal_code,
        *to_cartesian(),
    )
    nearest_donors = find_nearest_target(
        recipients.dropna(),
        donors.withColumnRenamed("business_id", "id"),
        max_distance_m,
    )
    imputed = nearest_donors.join(
        donors.select(F.col("business_id").alias("nearest_id"), "postal_code"),
        "nearest_id",
    )
    return join_null_safe(recipients, imputed, POINT_COLUMNS, "left").select(
        "business_id",
        "postal_code",
        F.col("nearest_id").alias("donor_id"),
        "distance_m",
    )


def map_cells_query(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Aggregate amenities and stars per grid cell for map rendering, at three zoom levels by default."""
    return map_cells(read_table(spark, folder, "business"), **options)


def walkable_amenities_query(spark: SparkSession, folder: str, **options) -> DataFrame:
    """What can be reached on foot from each listing, whichever postal code it lies in."""
    return walkable_amenities(read_table(spark, folder, "business"), **options)


def fill_postal_codes_query(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Impute missing postal codes so that those listings are included in neighborhood aggregates."""
    return fill_postal_codes(read_table(spark, folder, "business"), **options)
