"""Repair of invalid or missing listing coordinates."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hoodscope.functions.geo import has_valid_coordinates
from hoodscope.functions.text import (
    normalize_postal_code,
    empty_to_null,
    normalize_text,
)
from hoodscope.operators.joins import join_null_safe
from hoodscope.plans.inputs import listings
from hoodscope.sources.tables import read_table

_AREA_KEY = ["state", "level", "area"]
_STATE_LEVEL = 2
_CELLS_PER_DEGREE = 16


def repair_coordinates(
    business: DataFrame,
    tolerance_degrees: float = 1.0,
    state_tolerance_degrees: float = 10.0,
) -> DataFrame:
    """Validate and repair each listing's coordinates against its area, recording the method in ``repair``.

    An area's center is the mean position in its densest grid cells, which makes it robust to outliers. It is valid
    only if those cells each contain multiple listings and lie close together. A listing is compared with the center
    of its postal code, falling back to its city and then its state. The first candidate within the tolerance is
    used: unchanged (``none``), ``swapped``, or with the center's signs (``signed``). If none qualifies, the
    ``area_center`` is imputed, except at state level. Otherwise the coordinates are kept and marked ``unchecked``.
    """
    areas = F.array(
        empty_to_null(normalize_postal_code("postal_code")),
        normalize_text("city"),
        F.lit(""),
    )
    normalized = listings(
        business,
        normalize_text("state").alias("state"),
        areas.alias("areas"),
        "latitude",
        "longitude",
    )
    listing_areas = normalized.select(
        "*", F.posexplode("areas").alias("level", "area")
    ).drop("areas")
    is_local = F.col("level") < _STATE_LEVEL
    tolerance = F.when(is_local, tolerance_degrees).otherwise(state_tolerance_degrees)
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    center_latitude = F.col("center_latitude")
    center_longitude = F.col("center_longitude")

    def build_candidate(
        repair: str, new_latitude: Column, new_longitude: Column
    ) -> Column:
        return F.struct(
            new_latitude.alias("latitude"),
            new_longitude.alias("longitude"),
            F.lit(repair).alias("repair"),
        )

    def keep_if_within_tolerance(candidate: Column) -> Column:
        within_tolerance = [
            F.abs(offset) <= tolerance
            for offset in (
                candidate["latitude"] - center_latitude,
                candidate["longitude"] - center_longitude,
            )
        ]
        return F.when(within_tolerance[0] & within_tolerance[1], candidate)

    candidates = [
        build_candidate("none", latitude, longitude),
        build_candidate("swapped", longitude, latitude),
        build_candidate(
            "signed",
            F.abs(latitude) * F.signum(center_latitude),
            F.abs(longitude) * F.signum(center_longitude),
        ),
        F.when(
            is_local, build_candidate("area_center", center_latitude, center_longitude)
        ),
    ]
    best_candidate = F.coalesce(
        *map(keep_if_within_tolerance, candidates),
        build_candidate("unchecked", latitude, longitude),
    )
    with_centers = join_null_safe(
        listing_areas,
        _compute_area_centers(listing_areas, tolerance),
        _AREA_KEY,
        "left",
    )
    most_specific_repair = F.min_by(
        best_candidate, F.struct(center_latitude.isNull(), "level")
    ).alias("chosen")
    return (
        with_centers.groupBy("business_id")
        .agg(most_specific_repair)
        .select("business_id", "chosen.*")
    )


def _compute_area_centers(listing_areas: DataFrame, tolerance: Column) -> DataFrame:
    axes = ("latitude", "longitude")
    cell_columns = {
        f"{axis}_cell": F.floor(F.col(axis) * _CELLS_PER_DEGREE) for axis in axes
    }
    geolocated = (
        listing_areas.filter(has_valid_coordinates())
        .dropna(subset=_AREA_KEY)
        .withColumns(cell_columns)
    )
    cells = geolocated.groupBy(*_AREA_KEY, *cell_columns).agg(
        F.count("*").alias("listings"), *[F.avg(axis).alias(axis) for axis in axes]
    )
    rank = F.rank().over(Window.partitionBy(*_AREA_KEY).orderBy(F.desc("listings")))
    densest_cells = (
        cells.filter(F.col("listings") > 1)
        .withColumn("rank", rank)
        .filter(F.col("rank") == 1)
    )
    spread = F.greatest(*[F.max(axis) - F.min(axis) for axis in axes]).alias("spread")
    centers = densest_cells.groupBy(*_AREA_KEY).agg(
        spread, *[F.avg(axis).alias(f"center_{axis}") for axis in axes]
    )
    return centers.filter(F.col("spread") <= tolerance).drop("spread")


def repair_coordinates_query(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Repair swapped, unsigned and missing coordinates so that listings can be mapped."""
    return repair_coordinates(read_table(spark, folder, "business"), **options)
