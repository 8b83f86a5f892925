"""Spatial clustering and duplicate detection for business listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoodscope.functions.geo import POINT_COLUMNS, has_valid_coordinates, to_cartesian
from hoodscope.functions.text import normalize_text
from hoodscope.operators.components import with_component
from hoodscope.operators.edit_distance import (
    assign_one_edit_groups,
    find_one_edit_candidates,
)
from hoodscope.operators.frames import materialize
from hoodscope.operators.joins import join_null_safe
from hoodscope.operators.ordered import top_k
from hoodscope.operators.proximity import (
    nearby_area_ids,
    clique_cell_id,
    links_within,
    aggregate_within_radius,
)
from hoodscope.plans.inputs import listings
from hoodscope.sources.tables import read_table


def commercial_districts(
    business: DataFrame, radius_m: float = 100, min_listings: int = 5
) -> DataFrame:
    """Cluster listings into shopping and dining districts using DBSCAN.

    A ``core`` listing has at least ``min_listings`` listings, itself included, within ``radius_m``. Core listings
    within that radius of each other form a district, identified by its minimum core id. A non-core listing near a
    core is an ``edge`` (border point) of the neighboring district with the lowest id. The rest are ``isolated``.
    """
    geolocated = listings(business.filter(has_valid_coordinates()), *to_cartesian())
    points = geolocated.groupBy(*POINT_COLUMNS).agg(
        F.count("*").alias("listings"), F.min("business_id").alias("id")
    )
    points = materialize(_flag_core_points(materialize(points), radius_m, min_listings))

    core_points = points.filter("is_core")
    non_core_points = points.filter(~F.col("is_core"))
    core_points = with_component(core_points, "id", links_within(core_points, radius_m))
    border_points = non_core_points.join(
        aggregate_within_radius(
            non_core_points, core_points, radius_m, {"component": F.min}
        ),
        list(POINT_COLUMNS),
    )
    members = materialize(
        core_points.unionByName(border_points).withColumnRenamed(
            "component", "district_id"
        )
    )
    district_sizes = members.groupBy("district_id").agg(
        F.sum("listings").alias("district_size")
    )

    role = (
        F.when(F.col("is_core"), "core")
        .when(~F.col("is_core"), "edge")
        .otherwise("isolated")
    )
    with_districts = join_null_safe(
        geolocated,
        join_null_safe(members, district_sizes, ["district_id"]),
        POINT_COLUMNS,
        "left",
    )
    return with_districts.select(
        "business_id", role.alias("role"), "district_id", "district_size"
    )


def duplicate_listings(business: DataFrame, radius_m: float = 50) -> DataFrame:
    """Find groups of duplicate listings and select the most reviewed in each as the canonical record.

    Two listings match if they lie within ``radius_m`` and their names have an edit distance of at most one. Each
    group is a connected component of these matches. Comparisons are blocked by area, so similar names in other
    areas generate no candidate pairs.
    """
    geolocated = business.filter(has_valid_coordinates())
    normalized = geolocated.select(
        "business_id",
        normalize_text("name").alias("text"),
        "review_count",
        *to_cartesian()
    ).dropna(subset="text")
    with_areas = normalized.withColumn("area", F.explode(nearby_area_ids(radius_m)))
    candidates = materialize(find_one_edit_candidates(with_areas, by=["area"]))
    with_name_groups = join_null_safe(
        candidates, assign_one_edit_groups(candidates, by=["area"]), ["area", "text"]
    )
    candidate_points = materialize(
        with_name_groups.select(
            F.col("business_id").alias("id"), "family", *POINT_COLUMNS
        )
    )
    edges = links_within(candidate_points, radius_m, by=["family"])
    members = with_component(listings(candidates, "review_count"), "business_id", edges)
    group_sizes = (
        members.groupBy("component")
        .agg(F.count("*").alias("group_size"))
        .filter(F.col("group_size") > 1)
    )
    canonical = top_k(
        members, ["component"], [F.desc_nulls_last("review_count"), "business_id"], 1
    )
    duplicate_groups = group_sizes.join(
        canonical.select("component", F.col("business_id").alias("keep_id")),
        "component",
    )
    return join_null_safe(members, duplicate_groups, ["component"]).select(
        "business_id", "keep_id", "group_size"
    )


def _flag_core_points(
    points: DataFrame, radius_m: float, min_listings: int
) -> DataFrame:
    """Add ``is_core``. All points in a dense clique cell are core, so only sparse cells need a neighbor count."""
    with_cells = points.withColumn("clique", clique_cell_id(radius_m))
    sparse_cells = (
        with_cells.groupBy("clique")
        .agg(F.sum("listings").alias("size"))
        .filter(F.col("size") < min_listings)
    )
    sparse_points = join_null_safe(with_cells, sparse_cells, ["clique"], "left_semi")
    neighbor_counts = aggregate_within_radius(
        sparse_points,
        points.withColumnRenamed("listings", "around"),
        radius_m,
        {"around": F.sum},
    )
    is_core = F.col("around").isNull() | (F.col("around") >= min_listings)
    return points.join(neighbor_counts, list(POINT_COLUMNS), "left").select(
        *points.columns, is_core.alias("is_core")
    )


def commercial_districts_query(
    spark: SparkSession, folder: str, **options
) -> DataFrame:
    """Cluster businesses into districts by density, regardless of postal code boundaries."""
    return commercial_districts(read_table(spark, folder, "business"), **options)


def duplicate_listings_query(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Find duplicate listings that inflate business counts and map each to its canonical id."""
    return duplicate_listings(read_table(spark, folder, "business"), **options)
