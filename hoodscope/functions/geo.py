"""Geospatial coordinate and distance helpers.

Locations are represented as Earth-centered Cartesian points ``(x, y, z)`` in metres. The Euclidean (chord) distance
between two points increases monotonically with their great-circle distance, needs no per-pair trigonometry, and has
no discontinuity at the poles or the antimeridian.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0
MAX_DISTANCE_M = math.pi * EARTH_RADIUS_M
POINT_COLUMNS = ("x", "y", "z")


def has_valid_coordinates() -> Column:
    """Return whether ``latitude`` and ``longitude`` are in range and not the (0, 0) placeholder; never null."""
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    in_range = latitude.between(-90, 90) & longitude.between(-180, 180)
    return F.coalesce(in_range & ((latitude != 0) | (longitude != 0)), F.lit(False))


def to_cartesian() -> list[Column]:
    """Convert ``latitude`` and ``longitude`` to ``x``, ``y`` and ``z`` columns; null for invalid coordinates."""
    latitude, longitude = (
        F.radians(F.col(name).cast("double")) for name in ("latitude", "longitude")
    )
    radius = F.when(has_valid_coordinates(), EARTH_RADIUS_M)
    return [
        (radius * F.cos(latitude) * F.cos(longitude)).alias("x"),
        (radius * F.cos(latitude) * F.sin(longitude)).alias("y"),
        (radius * F.sin(latitude)).alias("z"),
    ]


def distance_to_chord(distance_m: float) -> float:
    """Convert a great-circle distance to a chord length, in metres."""
    return (
        2
        * EARTH_RADIUS_M
        * math.sin(min(distance_m, MAX_DISTANCE_M) / (2 * EARTH_RADIUS_M))
    )


def chord_to_distance(chord_m: Column) -> Column:
    """Convert a chord length to a great-circle distance, in metres."""
    return (
        2 * EARTH_RADIUS_M * F.asin(F.least(chord_m / (2 * EARTH_RADIUS_M), F.lit(1.0)))
    )


def round_to_metres(distance_m: Column) -> Column:
    return F.floor(distance_m + 0.5).cast("int")
