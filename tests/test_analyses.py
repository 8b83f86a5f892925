"""Hand-computed cases for the parameters and rules that the reference SQL hard-codes."""

from datetime import datetime

import pytest

from hoodscope.plans.discovery.questions import answer
from hoodscope.plans.matching.venues import standardize_addresses
from hoodscope.plans.neighborhoods.rankings import (
    neighborhood_score,
    rank_neighborhoods,
)
from hoodscope.plans.places.coordinates import repair_coordinates
from hoodscope.plans.register.history import snapshot_as_of
from hoodscope.plans.register.hygiene import low_grade_watchlist
from hoodscope.plans.register.lookup import lookup_establishments
from tests.comparison import assert_same_rows
from tests.rows import make_table_df, june, listing, permit, make_df


@pytest.fixture
def profile(spark):
    schema = "city string, state string, postal_code string, businesses bigint, bars bigint, avg_stars double"
    rows = [
        ("alder", "nv", "1", 9, 2, 4.0),
        ("birch", "nv", "2", 9, 7, None),
        ("tiny", "nv", "3", 4, 4, 5.0),
    ]
    return make_df(spark, schema, rows)


def test_ranks_by_selected_metric_within_state(profile):
    top_df = rank_neighborhoods(profile, metrics=["bars"], within=["state"], places=1)
    assert_same_rows(top_df, [("nv", "bars", 1, "birch", "2", 7.0)])


def test_score_excludes_null_metric_and_its_weight(profile):
    scores_df = neighborhood_score(profile, {"bars": 1.5, "avg_stars": 1}).select(
        "city", "measures", "score"
    )
    assert_same_rows(
        scores_df, [("alder", 2, (1.5 * 25 + 50) / 2.5), ("birch", 1, 75.0)]
    )


def test_snapshot_as_of_returns_latest_snapshot_on_or_before_date(spark):
    snapshots_df = make_table_df(
        spark,
        "restaurant_snapshot",
        [permit("gone", 2), permit("P1", 3), permit("later", 9)],
    )
    assert_same_rows(
        snapshot_as_of(snapshots_df, june(5)).select("permit_number", "age_days"),
        [("P1", 2)],
    )
    assert snapshot_as_of(snapshots_df, june(1)).isEmpty()


def test_lookup_accepts_only_indexed_attributes(spark):
    snapshots_df = make_table_df(
        spark,
        "restaurant_snapshot",
        [permit("P1", restaurant_name="CAFÉ "), permit("P2", pe=7)],
    )
    result_df = lookup_establishments(
        snapshots_df, {"cafes": {"restaurant_name": "cafe"}, "kind": {"pe": 7}}
    )
    assert_same_rows(
        result_df.select("lookup", "permit_number"), [("cafes", "P1"), ("kind", "P2")]
    )
    with pytest.raises(ValueError, match="search_text"):
        lookup_establishments(snapshots_df, {"text": {"search_text": "cafe"}})


def test_ad_hoc_query_table_names_are_case_insensitive(spark):
    inputs = spark.range(1), spark.range(2), spark.range(3)
    query = "SELECT count(*) FROM (TABLE Business UNION ALL TABLE CHECKIN UNION ALL TABLE restaurant)"
    assert_same_rows(answer(query, *inputs), [(6,)])


def test_address_variants_standardize_to_same_value(spark):
    rows = [
        listing("b1", address="10 North Oak Avenue, Suite 2"),
        listing("b2", address=""),
    ]
    business_df = make_table_df(spark, "business", rows)
    snapshot_rows = [
        permit("P1", 1, address="1 Old Rd"),
        permit("P1", 2, address="10 N. OAK AVE #2"),
    ]
    result_df = standardize_addresses(
        business_df, make_table_df(spark, "restaurant_snapshot", snapshot_rows)
    )
    expected = [
        ("b1", "10 n oak ave ste 2"),
        ("P1", "10 n oak ave ste 2"),
        ("b2", None),
    ]
    assert_same_rows(result_df.select("record_id", "standard_address"), expected)


def test_repairs_coordinates_using_listings_in_same_postal_code(spark):
    coordinates = {
        "swapped": (-115.2, 36.2),
        "signed": (36.3, 115.3),
        "area_center": (0.0, 0.0),
    }
    rows = [
        listing(name, latitude=lat, longitude=lon)
        for name, (lat, lon) in coordinates.items()
    ]
    rows += [
        listing("none"),
        listing("neighbor"),
        listing("unchecked", state=None, longitude=115.0),
    ]
    result_df = repair_coordinates(make_table_df(spark, "business", rows)).filter(
        "business_id = repair"
    )
    expected = [
        (36.0, -115.0),
        (36.2, -115.2),
        (36.3, -115.3),
        (36.0, -115.0),
        (36.0, 115.0),
    ]
    assert_same_rows(result_df.select("latitude", "longitude"), expected)


def test_low_grade_streak_resets_on_grade_a_but_not_on_status_code(spark):
    def make_inspections(number, grades):
        results = enumerate(grades, 1)
        return [
            permit(
                number, day, current_grade=grade, date_current=datetime(2019, 6, day)
            )
            for day, grade in results
        ]

    rows = (
        make_inspections("watched", "CABOX")
        + make_inspections("recovered", "BBBBA")
        + make_inspections("once", "BBBAC")
    )
    result_df = low_grade_watchlist(
        make_table_df(spark, "restaurant_snapshot", rows)
    ).drop("restaurant_name", "zip_code")
    assert_same_rows(result_df, [("watched", 2, datetime(2019, 6, 3), "X")])
