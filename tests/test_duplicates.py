"""Tests that blocking by location and name similarity narrows the duplicate search without losing matches."""

from itertools import combinations, product
from random import Random
from unittest.mock import patch

from hoodscope.functions.geo import to_cartesian
from hoodscope.operators.edit_distance import find_one_edit_candidates
from hoodscope.operators.proximity import nearby_area_ids
from hoodscope.plans.places import clusters
from tests.comparison import assert_same_rows
from tests.operators.brute_force import edits, haversine_m
from tests.rows import make_table_df, listing, make_df


def test_blocking_excludes_distant_listings_with_similar_names(spark):
    distant_rows = [
        listing(f"far{i}", name=f"Taco Hut {i}", latitude=30 + i / 50)
        for i in range(200)
    ]
    business_df = make_table_df(
        spark,
        "business",
        [*distant_rows, listing("first"), listing("twin", name="Taco Hutt")],
    )
    with patch.object(
        clusters, "links_within", wraps=clusters.links_within
    ) as links_within_spy:
        result_df = clusters.duplicate_listings(business_df)
    assert_same_rows(result_df, [("first", "first", 2), ("twin", "first", 2)])
    assert_same_rows(
        links_within_spy.call_args.args[0].select("id").distinct(),
        [("first",), ("twin",)],
    )


def test_strings_within_one_edit_are_always_candidates(spark):
    texts = [
        "".join(chars)
        for length in range(1, 7)
        for chars in product("a😀", repeat=length)
    ]
    pairs = [
        *[pair for pair in combinations(texts, 2) if edits(*pair) == 1],
        *zip(texts, texts),
    ]
    rows = [
        (pair_id, side, text)
        for pair_id, pair in enumerate(pairs)
        for side, text in enumerate(pair)
    ]
    input_df = make_df(
        spark,
        "pair int, side int, text string",
        [*rows, (-1, 0, "taco hut"), (-1, 1, "dive bar")],
    )
    assert_same_rows(find_one_edit_candidates(input_df, by=["pair"]), rows)


def test_nearby_points_share_an_area_id(spark):
    rng = Random(5)
    coordinates = [
        (36 + rng.uniform(0, 0.005), rng.uniform(0, 0.005)) for _ in range(400)
    ]
    coordinates += [
        (90 - rng.uniform(0, 0.002), rng.uniform(-180, 180)) for _ in range(200)
    ]
    points_df = make_df(spark, "latitude double, longitude double", coordinates).select(
        "*", *to_cartesian()
    )
    areas = {
        row[:2]: set(row[2])
        for row in points_df.select(
            "latitude", "longitude", nearby_area_ids(50)
        ).collect()
    }
    assert all(
        areas[a] & areas[b]
        for a, b in combinations(coordinates, 2)
        if haversine_m(a, b) <= 50
    )
