"""Tests with hand-computed expected results, to catch bugs shared by a query and its reference SQL."""

from datetime import datetime
from math import log

from hoodscope.jobs.curation import curate_listings
from hoodscope.plans.discovery.questions import sql_over_views_query
from hoodscope.plans.neighborhoods.conventions import convention_impact
from hoodscope.plans.places.coordinates import repair_coordinates
from hoodscope.plans.register.hygiene import inspection_posting_delay
from hoodscope.plans.register.search import search_establishments
from tests.comparison import assert_same_rows
from tests.jobs.town import CHECKINS, LISTINGS, PERMITS
from tests.rows import (
    checkins,
    make_daily_load,
    make_table_df,
    june,
    listing,
    permit,
    write_lake,
)


def test_posting_delay_excludes_prior_inspections_of_new_permits(spark):
    rows = [
        permit("known", 1, date_current=datetime(2019, 1, 1)),
        permit(
            "known",
            5,
            date_current=datetime(2019, 6, 2),
            date_previous=datetime(2019, 1, 1),
        ),
        permit(
            "new",
            5,
            date_current=datetime(2019, 2, 1),
            date_previous=datetime(2018, 1, 1),
        ),
    ]
    assert_same_rows(
        inspection_posting_delay(make_table_df(spark, "restaurant_snapshot", rows)),
        [(june(5), 1, 1, 3.0, 3, 2)],
    )


def test_repair_coordinates_requires_supporting_listings_for_area_center(spark):
    # Each case: ID, state, city, postal code, input coordinates, expected coordinates and repair status.
    cases = [
        ("good", "PA", "Elm", "1", (40.4, -80.0), (40.4, -80.0, "none")),
        ("swapped", "PA", "Elm", "1", (-80.0, 40.4), (40.4, -80.0, "swapped")),
        ("neighbor", "PA", "Elm", "2", (40.4, -80.0), (40.4, -80.0, "none")),
        ("missing", "PA", "Elm", "3", (None, None), (40.4, -80.0, "area_center")),
        ("unsigned", "PA", "Oak", "4", (40.0, 75.0), (40.0, -75.0, "signed")),
        ("far off", "PA", "Ash", "5", (0.0, 0.0), (0.0, 0.0, "unchecked")),
        ("one of two", "OH", "Fir", "6", (41.0, -82.0), (41.0, -82.0, "unchecked")),
        ("the other", "OH", "Fir", "6", (-82.0, 41.0), (-82.0, 41.0, "unchecked")),
    ]
    rows = [
        listing(
            business_id,
            state=state,
            city=city,
            postal_code=postal_code,
            latitude=coords[0],
            longitude=coords[1],
        )
        for business_id, state, city, postal_code, coords, _ in cases
    ]
    assert_same_rows(
        repair_coordinates(make_table_df(spark, "business", rows)),
        [(case[0], *case[-1]) for case in cases],
    )


def test_convention_impact_on_sample_town(spark):
    tables = {"business": LISTINGS, "checkin": CHECKINS, "restaurant_snapshot": PERMITS}
    assert_same_rows(
        convention_impact(
            *[make_table_df(spark, *table) for table in tables.items()]
        ).drop("state", "postal_code"),
        [
            ("alder", (2 * 2 + 6) / 5, (2 + 6 + 12) / 4, 4, 4),
            ("birch", None, None, 0, 1),
            ("elm", None, None, 0, 0),
        ],
    )


def test_sql_over_views_reads_all_snapshot_dates(spark, tmp_path):
    lake_dir = write_lake(
        tmp_path, restaurant_snapshot=[permit("P1", 1), permit("P1", 2)]
    )
    snapshot_dates_df = sql_over_views_query(
        spark, lake_dir, "SELECT snapshot_date FROM restaurant"
    )
    assert_same_rows(snapshot_dates_df, [(june(1),), (june(2),)])


def test_search_ranks_rare_terms_and_short_texts_higher(spark):
    texts = {"P1": "Joe’s CAFÉ", "P2": "cafe on the corner", "P3": "Café", "P4": None}
    snapshots_df = make_table_df(
        spark,
        "restaurant_snapshot",
        [permit(key, search_text=text) for key, text in texts.items()] * 2,
    )
    results_df = search_establishments(
        snapshots_df, ["café joe's", "pizza"], hits=2
    ).select("rank", "permit_number", "score")
    assert_same_rows(
        results_df, [(1, "P1", log(1 + 4) + log(1 + 4 / 3)), (2, "P3", log(1 + 4 / 3))]
    )


def test_curation_merges_daily_load_duplicate_with_swapped_coordinates(spark, store):
    duplicate = listing(
        "twin", name="Taco Hutt", city="Aldr", postal_code=None, review_count=99
    )
    checkin_ts = "2019-05-01 12:00:00"
    tables = {
        "business": [listing("first"), listing("other", name="Dive")],
        "business_json": make_daily_load(
            2, duplicate | {"latitude": -115.0, "longitude": 36.0}
        ),
        "checkin": [
            checkins("first", checkin_ts, checkin_ts),
            checkins("unlisted", checkin_ts),
        ],
        "checkin_json": make_daily_load(2, checkins("twin", checkin_ts)),
    }
    curated = curate_listings(
        *[make_table_df(spark, *table) for table in tables.items()], store
    )
    assert_same_rows(
        curated.read("listings").select(
            "business_id", "city", "postal_code", "latitude", "listings", "checkins"
        ),
        [
            ("twin", "alder", "89101", 36.0, 2, 2),
            ("other", "alder", "89101", 36.0, 1, 0),
        ],
    )
    assert_same_rows(
        curated.read("surviving_ids"),
        [("first", "twin"), ("twin", "twin"), ("other", "other")],
    )
    assert_same_rows(curated.read("checkins").select("business_id"), [("twin",)] * 2)
    assert_same_rows(
        curated.read("unlisted_checkins").select("business_id"), [("unlisted",)]
    )
