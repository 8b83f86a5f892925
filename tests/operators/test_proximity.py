"""Tests proximity searches against brute force in dense clusters, at a pole and across the antimeridian."""

from itertools import combinations
from random import Random
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from hoodscope.functions.geo import POINT_COLUMNS, to_cartesian
from hoodscope.operators import assignment
from hoodscope.operators.assignment import pair_closest_first
from hoodscope.operators.proximity import (
    links_within,
    find_nearest_target,
    aggregate_within_radius,
)
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.operators.brute_force import haversine_m, brute_force_components
from tests.rows import make_df

parametrize_cell_density = pytest.mark.parametrize(
    "crowd", [6, 10_000], ids=["crowded cells", "plain cells"]
)


def generate_coordinates(seed: int, count: int) -> dict[str, tuple[float, float]]:
    rng = Random(seed)
    samplers = [
        lambda: (36 + rng.uniform(0, 0.0004), -115 + rng.uniform(0, 0.0004)),
        lambda: (36 + rng.uniform(-0.005, 0.005), -115 + rng.uniform(-0.005, 0.005)),
        lambda: (36.0001, -115.0001),
        lambda: (
            -17 + rng.uniform(0, 0.003),
            rng.choice([-1, 1]) * (180 - rng.uniform(0, 0.002)),
        ),
        lambda: (90 - rng.uniform(0, 0.003), rng.uniform(-180, 180)),
    ]
    return {f"{seed}-{i}": rng.choice(samplers)() for i in range(count)} | {
        f"{seed}-far": (seed, 9.0)
    }


def make_points_df(spark, coords_by_id):
    df = make_df(
        spark,
        "id string, latitude double, longitude double",
        [(point_id, *coords) for point_id, coords in coords_by_id.items()],
    )
    return df.select("id", *to_cartesian())


PROBES = generate_coordinates(1, 120)
TARGETS = generate_coordinates(2, 200)


def join_probes(spark, sites_df):
    return (
        make_points_df(spark, PROBES)
        .join(sites_df, list(POINT_COLUMNS))
        .drop(*POINT_COLUMNS)
    )


@parametrize_cell_density
def test_aggregates_cover_exactly_the_targets_within_radius(spark, crowd):
    targets_df = make_points_df(spark, TARGETS).withColumns(
        {"count": F.lit(1), "first": F.col("id")}
    )
    result_df = aggregate_within_radius(
        make_points_df(spark, PROBES),
        targets_df,
        100,
        {"count": F.sum, "first": F.min},
        crowd,
    )
    neighbors = {
        probe: [
            target for target in TARGETS if haversine_m(coords, TARGETS[target]) <= 100
        ]
        for probe, coords in PROBES.items()
    }
    assert_same_rows(
        join_probes(spark, result_df),
        [(probe, len(ids), min(ids)) for probe, ids in neighbors.items() if ids],
    )


@parametrize_cell_density
@pytest.mark.parametrize("ending", ["", "7"], ids=["any target", "some targets"])
def test_next_site_excludes_probe_location(spark, crowd, ending):
    def build_expected_row(probe):
        distances = {
            target: haversine_m(PROBES[probe], coords)
            for target, coords in TARGETS.items()
            if haversine_m(PROBES[probe], coords) <= 100
        }
        eligible = [target for target in distances if target.endswith(ending)]
        min_distance = min(
            (
                distances[target]
                for target in eligible
                if TARGETS[target] != PROBES[probe]
            ),
            default=None,
        )
        return probe, len(distances), len(eligible), min_distance

    count_columns = {
        "count": F.lit(1),
        "wanted": F.col("id").endswith(ending).cast("int"),
    }
    targets_df = make_points_df(spark, TARGETS).withColumns(count_columns)
    aggregations = dict.fromkeys(count_columns, F.sum)
    result_df = aggregate_within_radius(
        make_points_df(spark, PROBES),
        targets_df,
        100,
        aggregations,
        crowd,
        next_site=F.col("wanted") > 0,
    )
    assert_same_rows(
        join_probes(spark, result_df),
        [row for row in map(build_expected_row, PROBES) if row[1]],
    )


@parametrize_cell_density
def test_nearest_target_breaks_ties_by_id(spark, crowd):
    def build_expected_row(probe):
        distances = {
            target: round(haversine_m(PROBES[probe], coords))
            for target, coords in TARGETS.items()
        }
        min_distance = min(distances.values())
        nearest = [
            target for target, distance in distances.items() if distance == min_distance
        ]
        return (
            probe,
            min_distance,
            min(nearest),
            len({TARGETS[target] for target in nearest}) > 1,
        )

    result_df = find_nearest_target(
        make_points_df(spark, PROBES), make_points_df(spark, TARGETS), 100, crowd=crowd
    )
    assert_same_rows(
        join_probes(spark, result_df),
        [row for row in map(build_expected_row, PROBES) if row[1] <= 100],
    )


@parametrize_cell_density
def test_links_preserve_connected_components_with_fewer_edges(spark, crowd):
    close_pairs = [
        (a, b)
        for a, b in combinations(TARGETS, 2)
        if haversine_m(TARGETS[a], TARGETS[b]) <= 80
    ]
    links = set(
        collect_sorted_rows(
            links_within(make_points_df(spark, TARGETS), 80, crowd=crowd)
        )
    )
    assert brute_force_components(TARGETS, links) == brute_force_components(
        TARGETS, close_pairs
    )
    assert len(links) < len(close_pairs) / 5


@pytest.mark.parametrize(
    "members_per_task", [45, 10_000], ids=["in passes", "in a task"]
)
def test_pairing_equals_brute_force_greedy_matching(spark, members_per_task):
    def generate_members(seed, count):
        coords_by_id = generate_coordinates(seed, count) | {
            f"{seed}-lost{i}": (None, None) for i in range(8)
        }
        unlocated_rows = [
            ("unlocated", f"{seed}-u{i}", None, None) for i in range(20 + seed)
        ]
        return [
            *[
                ("chain", point_id, *coords)
                for point_id, coords in coords_by_id.items()
            ],
            *unlocated_rows,
            (None, f"{seed}-no key", 1.0, 1.0),
        ]

    left_rows = generate_members(3, 30)
    right_rows = generate_members(4, 24)
    candidates = [
        (
            float("inf") if None in (*a, *b) else round(haversine_m(a, b)),
            left_id,
            right_id,
        )
        for left_key, left_id, *a in left_rows
        for right_key, right_id, *b in right_rows
        if left_key and left_key == right_key
    ]
    expected, matched_ids = [], set()
    for distance, *ids in sorted(candidates):
        if matched_ids.isdisjoint(ids):
            matched_ids.update(ids)
            expected.append((*ids, None if distance == float("inf") else distance))

    schema = "key string, id string, latitude double, longitude double"
    input_dfs = [
        make_df(spark, schema, rows).select("key", "id", *to_cartesian())
        for rows in (left_rows, right_rows)
    ]
    assert_same_rows(
        pair_closest_first(*input_dfs, ["key"], members_per_task), expected
    )


def test_many_sites_around_one_dense_site_are_paired_in_one_pass(spark):
    df = spark.range(30_000).selectExpr(
        "'chain' AS key", "lpad(id, 5, '0') AS id", "id AS n", "0.0 AS longitude"
    )
    input_dfs = [
        df.withColumn("latitude", 36 + F.col("n") * step).select(
            "key", "id", *to_cartesian()
        )
        for step in (1e-6, 0.0)
    ]
    with patch.object(
        assignment, "_certain_pairs", wraps=assignment._certain_pairs
    ) as certain_pairs_spy:
        pairs_df = pair_closest_first(*input_dfs, ["key"])
    assert certain_pairs_spy.call_count == 1
    assert_same_rows(
        pairs_df.groupBy(F.col("left_id") == F.col("right_id")).count(),
        [(True, 30_000)],
    )
