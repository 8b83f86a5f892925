"""Exact geospatial radius and nearest-neighbor searches.

*Probes* are the query points and *targets* are the points searched. Both have the ``x``, ``y`` and ``z`` columns from
:func:`hoodscope.functions.geo.to_cartesian`. Rows with identical coordinates are first merged into one *site*. Space
is divided into a grid of cubic cells twice as wide as the search radius, so a probe has at most eight candidate cells.

A probe is compared with individual targets only if their cell contains at most ``crowd`` sites. Denser cells are
subdivided, and each subcell is summarized by its aggregates and bounding box. Most boxes lie entirely inside or
outside the radius and are resolved from that summary; only the rest are expanded, recursively. This avoids all-pairs
comparisons in dense regions without missing any matches.

With ``by``, only rows with equal values in those columns are matched.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from itertools import product
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoodscope.functions.geo import (
    POINT_COLUMNS,
    distance_to_chord,
    chord_to_distance,
    round_to_metres,
)
from hoodscope.operators.frames import materialize, union_all
from hoodscope.operators.joins import join_null_safe
from hoodscope.operators.ordered import Aggregate
from hoodscope.session import get_parallelism

SITES_PER_CELL = 512

_SPLITS_PER_AXIS = 4
_RADII_PER_AREA = 6
_MIN_CELL_SIZE_M = 1e-6


def aggregate_within_radius(
    probes: DataFrame,
    targets: DataFrame,
    radius_m: float,
    aggregations: Mapping[str, Aggregate],
    crowd: int = SITES_PER_CELL,
    next_site: Column | None = None,
) -> DataFrame:
    """Aggregate the named target columns (sum, min or max) for each probe site with targets within ``radius_m``.

    With ``next_site``, the same search also returns ``distance_m`` to the nearest other site in the radius that
    satisfies this predicate. It must hold for the aggregates of a group of sites if and only if it holds for at least
    one of those sites.
    """
    max_chord = distance_to_chord(radius_m)
    min_dist = F.col("near")
    max_dist = F.col("far")

    def resolve_boxes(boxes: DataFrame) -> DataFrame:
        if next_site is None:
            return boxes.withColumn("settled", max_dist <= max_chord)
        upper_bound = F.min(F.when(next_site & (min_dist > 0), max_dist)).over(
            Window.partitionBy(*POINT_COLUMNS)
        )
        may_contain_nearest = (
            next_site
            & (min_dist <= F.coalesce(upper_bound, min_dist))
            & (min_dist != max_dist)
        )
        return boxes.withColumn(
            "settled", (max_dist <= max_chord) & ~may_contain_nearest
        )

    matches = _search_within_radius(
        probes.select(*POINT_COLUMNS).distinct(),
        targets,
        max_chord,
        (),
        aggregations,
        resolve_boxes,
        crowd,
    )
    agg_exprs = _build_agg_exprs(aggregations)
    if next_site is not None:
        nearest_chord = F.min(F.when(next_site & (min_dist > 0), min_dist))
        agg_exprs.append(
            F.when(nearest_chord.isNotNull(), chord_to_distance(nearest_chord)).alias(
                "distance_m"
            )
        )
    return matches.groupBy(*POINT_COLUMNS).agg(*agg_exprs)


def find_nearest_target(
    probes: DataFrame,
    targets: DataFrame,
    radius_m: float,
    by: Sequence[str] = (),
    crowd: int = SITES_PER_CELL,
) -> DataFrame:
    """Find each probe site's nearest target within ``radius_m``, comparing distances rounded to whole metres.

    Returns ``distance_m``, ``nearest_id`` (the smallest ``id`` of the targets at that distance) and ``tied`` (whether
    those targets span multiple sites).
    """
    site_keys = [*by, *POINT_COLUMNS]
    min_dist_m, max_dist_m = (
        round_to_metres(chord_to_distance(F.col(chord))) for chord in ("near", "far")
    )

    def resolve_boxes(boxes: DataFrame) -> DataFrame:
        bounded = boxes.withColumn(
            "certain", F.min(max_dist_m).over(Window.partitionBy(*site_keys))
        )
        return bounded.filter(min_dist_m <= F.col("certain")).withColumn(
            "settled", min_dist_m == max_dist_m
        )

    sites = (
        targets.groupBy(*site_keys)
        .agg(F.min("id").alias("first_id"))
        .withColumn("last_id", F.col("first_id"))
    )
    id_aggs = {"first_id": F.min, "last_id": F.max}
    max_chord = distance_to_chord(radius_m) + 1
    matches = _search_within_radius(
        probes.select(*site_keys).distinct(),
        sites,
        max_chord,
        by,
        id_aggs,
        resolve_boxes,
        crowd,
        only_nearest=True,
    )
    first_match = F.min(F.struct("distance_m", "first_id"))
    last_match = F.max(F.struct(-F.col("distance_m"), "last_id"))
    return (
        matches.withColumn("distance_m", min_dist_m)
        .filter(F.col("distance_m") <= radius_m)
        .groupBy(*site_keys)
        .agg(
            first_match["distance_m"].alias("distance_m"),
            first_match["first_id"].alias("nearest_id"),
            (first_match["first_id"] != last_match["last_id"]).alias("tied"),
        )
    )


def clique_cell_id(radius_m: float) -> Column:
    """Return a point's cell id in a grid where any two points in the same cell are at most ``radius_m`` apart."""
    cell_size = 2 * distance_to_chord(radius_m) / _SPLITS_PER_AXIS
    return F.struct(
        *[F.floor(F.col(axis) / cell_size).alias(axis) for axis in POINT_COLUMNS]
    )


def nearby_area_ids(radius_m: float) -> Column:
    """Return the ids of the one to eight areas that a point lies in or near.

    An area is a cube a few radii wide. Two points at most ``radius_m`` apart always share the area that contains
    their midpoint.
    """
    margin = distance_to_chord(radius_m) / 2 + _MIN_CELL_SIZE_M
    area_size = 2 * margin * _RADII_PER_AREA
    index_bounds = [
        [F.floor((F.col(axis) + offset) / area_size) for offset in (-margin, margin)]
        for axis in POINT_COLUMNS
    ]
    return F.array_distinct(
        F.array(*[F.xxhash64(*corner) for corner in product(*index_bounds)])
    )


def links_within(
    points: DataFrame,
    radius_m: float,
    by: Sequence[str] = (),
    crowd: int = SITES_PER_CELL,
) -> DataFrame:
    """Build edges between ``id`` values with the same connected components as linking all pairs within ``radius_m``.

    Instead of one edge per nearby pair, this emits one from each point to its clique's representative (``head``) and
    one per pair of cliques within range. The edge count therefore grows only linearly with the number of points.
    """
    max_chord = distance_to_chord(radius_m)
    clique_keys = [*by, "clique"]
    members = points.select(
        *by, "id", *POINT_COLUMNS, clique_cell_id(radius_m).alias("clique")
    )
    representatives = members.groupBy(*clique_keys).agg(F.min("id").alias("head"))
    members = materialize(
        join_null_safe(members, representatives, clique_keys).drop("clique")
    )
    edge_keys = ["head", "other_head"]
    is_forward_edge = F.col("head") < F.col("other_head")

    # Boxes align with clique boundaries, so each box has a single representative.
    def resolve_boxes(boxes: DataFrame) -> DataFrame:
        boxes = boxes.filter(is_forward_edge).withColumn(
            "settled", F.col("far") <= max_chord
        )
        linked = boxes.filter("settled")
        return linked.unionByName(
            join_null_safe(
                boxes, linked.select(*edge_keys).distinct(), edge_keys, "left_anti"
            )
        )

    probes = members.select(*by, *POINT_COLUMNS, "head").distinct()
    targets = members.withColumnRenamed("head", "other_head")
    matches = _search_within_radius(
        probes, targets, max_chord, by, {"other_head": F.min}, resolve_boxes, crowd
    )
    return (
        matches.filter(is_forward_edge)
        .select(*edge_keys)
        .union(members.select("head", "id"))
    )


def _search_within_radius(
    probes: DataFrame,
    targets: DataFrame,
    reach: float,
    by: Sequence[str],
    aggregations: Mapping[str, Aggregate],
    resolve_boxes: Callable[[DataFrame], DataFrame],
    crowd: int,
    only_nearest: bool = False,
) -> DataFrame:
    """Join each probe to the aggregates of the sites and resolved boxes within chord distance ``reach``.

    The ``near`` column holds the chord distance to each match.

    ``resolve_boxes`` receives probe-box pairs with the minimum (``near``) and maximum (``far``) chord distance to the
    box. It prunes pairs that cannot affect the result and marks those that need no expansion as ``settled``.
    """
    cell_keys = [*by, "cell"]
    join_sites = _join_nearest_sites if only_nearest else _join_sites
    cell_size = 2 * reach
    probe_cells = _explode_candidate_cells(
        _repartition_probes(probes), reach, cell_size
    )
    sites = targets.groupBy(*by, *POINT_COLUMNS).agg(
        F.count("*").alias("rows"), *_build_agg_exprs(aggregations)
    )
    sites = materialize(sites.withColumn("cell", _cell(cell_size)))
    match_dfs = []
    extent = F.greatest(*[F.max(axis) - F.min(axis) for axis in POINT_COLUMNS]).alias(
        "extent"
    )
    while cell_size > _MIN_CELL_SIZE_M:
        dense_cells = (
            sites.groupBy(*cell_keys)
            .agg(F.count("*").alias("sites"), extent)
            .filter(F.col("sites") > crowd)
        )
        max_extent = dense_cells.agg(F.max("extent")).first()[0]
        if max_extent is None:
            break
        dense_cells = materialize(dense_cells.select(*cell_keys))
        match_dfs.append(
            join_sites(
                probe_cells,
                sites.join(dense_cells, cell_keys, "left_anti"),
                cell_keys,
                reach,
            )
        )
        cell_size = _next_cell_size(cell_size, max_extent)
        sites = materialize(
            sites.join(dense_cells, cell_keys, "left_semi").withColumn(
                "box", _cell(cell_size)
            )
        )
        boxes = materialize(
            resolve_boxes(
                _join_bounding_boxes(probe_cells, sites, cell_keys, reach, aggregations)
            )
        )
        match_dfs.append(boxes.filter("settled"))
        probe_cells = _repartition_probes(
            boxes.filter(~F.col("settled")).select(
                *probes.columns, F.col("box").alias("cell")
            )
        )
        sites = sites.withColumn("cell", F.col("box"))
    match_dfs.append(join_sites(probe_cells, sites, cell_keys, reach))
    return union_all(
        df.select(*probes.columns, *aggregations, "near") for df in match_dfs
    )


def _next_cell_size(cell_size: float, max_extent: float) -> float:
    """Return the cell size for the next subdivision, skipping sizes too large to split any dense cluster."""
    cell_size /= _SPLITS_PER_AXIS
    while cell_size > max(max_extent / 2, _MIN_CELL_SIZE_M):
        cell_size /= _SPLITS_PER_AXIS
    return cell_size


def _cell(cell_size: float) -> Column:
    return F.xxhash64(*[F.floor(F.col(axis) / cell_size) for axis in POINT_COLUMNS])


def _repartition_probes(probes: DataFrame) -> DataFrame:
    """Set the partition count explicitly, since probes cost far more to process than their size in bytes suggests."""
    return probes.repartition(get_parallelism(probes.sparkSession), *probes.columns)


def _explode_candidate_cells(
    probes: DataFrame, reach: float, cell_size: float
) -> DataFrame:
    cells = probes
    for axis in POINT_COLUMNS:
        min_index, max_index = (
            F.floor((F.col(axis) + offset) / cell_size) for offset in (-reach, reach)
        )
        cells = cells.withColumn(
            f"cell_{axis}", F.explode(F.sequence(min_index, max_index))
        )
    return cells.select(
        *probes.columns,
        F.xxhash64(*[f"cell_{axis}" for axis in POINT_COLUMNS]).alias("cell"),
    )


def _join_sites(
    searching: DataFrame, sites: DataFrame, cell: list[str], reach: float
) -> DataFrame:
    pairs = searching.join(
        sites.withColumnsRenamed({axis: f"site_{axis}" for axis in POINT_COLUMNS}), cell
    )
    distance = _euclidean_norm(
        [F.col(axis) - F.col(f"site_{axis}") for axis in POINT_COLUMNS]
    )
    return pairs.withColumn("near", distance).filter(F.col("near") <= reach)


def _join_nearest_sites(
    searching: DataFrame, sites: DataFrame, cell: list[str], reach: float
) -> DataFrame:
    """Join each probe to the sites in each cell that are at most one metre farther than the nearest one.

    Computing the distances twice is cheaper than sorting all pairs.
    """
    min_distances = (
        _join_sites(searching, sites, cell, reach)
        .groupBy(*searching.columns)
        .agg(F.min("near").alias("least"))
    )
    return _join_sites(min_distances, sites, cell, reach).filter(
        F.col("near") <= F.col("least") + 1
    )


def _join_bounding_boxes(
    searching: DataFrame,
    sites: DataFrame,
    cell: list[str],
    reach: float,
    aggregations: Mapping[str, Aggregate],
) -> DataFrame:
    boxes = sites.groupBy(*cell, "box").agg(
        *[F.min(axis).alias(f"low_{axis}") for axis in POINT_COLUMNS],
        *[F.max(axis).alias(f"high_{axis}") for axis in POINT_COLUMNS],
        *_build_agg_exprs(aggregations),
    )
    axis_offsets = [
        (F.col(f"low_{axis}") - F.col(axis), F.col(axis) - F.col(f"high_{axis}"))
        for axis in POINT_COLUMNS
    ]
    min_dist = _euclidean_norm(
        [F.greatest(below, above, F.lit(0.0)) for below, above in axis_offsets]
    )
    max_dist = _euclidean_norm([F.least(below, above) for below, above in axis_offsets])
    pairs = searching.join(boxes, cell).withColumns({"near": min_dist, "far": max_dist})
    return pairs.filter(F.col("near") <= reach).select(
        *searching.columns, "box", *aggregations, "near", "far"
    )


def _euclidean_norm(components: list[Column]) -> Column:
    return F.sqrt(reduce(add, [component * component for component in components]))


def _build_agg_exprs(aggregations: Mapping[str, Aggregate]) -> list[Column]:
    return [aggregate(name).alias(name) for name, aggregate in aggregations.items()]
