"""Tests that landing quarantines rejected rows and reruns overwrite only their dates. Invalid lines are synthetic."""

from datetime import datetime

from hoodscope.jobs.landing import land_checkins, land_listings, land_register
from hoodscope.jobs.snapshots import (
    backfill_grade_review,
    build_snapshot_calendar,
    store_snapshots,
)
from tests.comparison import assert_same_rows
from tests.rows import (
    checkins,
    make_daily_load,
    make_table_df,
    june,
    listing,
    make_line_rows,
    permit,
    make_register_lines,
)


def test_quarantine_retains_raw_listing_lines_until_date_is_reloaded(spark, store):
    invalid_lines = [
        '{"business_id": "b2"',
        '{"name": "No Id"}',
        '{"business_id": "b3", "stars": "4"}',
    ]
    lines = make_daily_load(1, listing("b1"), " ", *invalid_lines) + make_daily_load(
        2, listing("b4"), "[]"
    )
    landed = land_listings(make_table_df(spark, "business_json", lines), store)
    assert_same_rows(
        landed.quarantine.read([june(1)]).select("line_no", "status", "raw_text"),
        zip([3, 4, 5], ["malformed", "no_id", "bad_type"], invalid_lines),
    )

    landed = land_listings(
        make_table_df(spark, "business_json", make_daily_load(1, listing("b2"))), store
    )
    assert_same_rows(
        landed.rows.read().select("business_id", "load_date"),
        [("b2", june(1)), ("b4", june(2))],
    )
    assert_same_rows(landed.quarantine.read().select("raw_text"), [("[]",)])


def test_quarantines_invalid_timestamps_with_line_and_token_numbers(spark, store):
    lines = make_daily_load(
        1, checkins("b1", "n/a", "2019-05-01 10:00:00"), '{"business_id": "b1"}'
    )
    landed = land_checkins(make_table_df(spark, "checkin_json", lines), store)
    assert_same_rows(
        landed.rows.read().select("token_no", "checkin_time"),
        [(2, datetime(2019, 5, 1, 10))],
    )
    assert_same_rows(
        landed.quarantine.read().select("line_no", "token_no", "status", "raw_text"),
        [(1, 1, "bad_time", "n/a"), (2, None, "no_times", '{"business_id": "b1"}')],
    )


def test_register_records_are_accepted_or_quarantined_with_reason(spark, store):
    records = [
        permit("P1", pe="x", nciaa="yes"),
        permit("p1 "),
        permit("P1"),
        permit(None),
        permit("P2", city_id=7),
    ]
    lines = make_line_rows(
        "night.csv", make_register_lines(records), snapshot_date=june(1)
    )
    landed = land_register(make_table_df(spark, "restaurant_csv", lines), store)
    assert_same_rows(
        landed.rows.read().select("permit_number", "city_id"), [("P1", 0), ("P2", 7)]
    )
    assert_same_rows(
        landed.quarantine.read().select("line_no", "reason"),
        [
            (2, "pe:type,nciaa:length"),
            (4, "duplicate_key"),
            (5, "permit_number:not_null"),
        ],
    )


def test_reload_overwrites_snapshot_and_calendar_reports_missing_dates(spark, store):
    store_snapshots(
        make_table_df(
            spark,
            "restaurant_snapshot",
            [permit("P1", 3), permit("P2", 3), permit("P1", 1)],
        ),
        store,
    )
    snapshots = store_snapshots(
        make_table_df(
            spark, "restaurant_snapshot", [permit("P1", 3, current_grade=None)] * 2
        ),
        store,
    )
    expected = [
        (june(1), True, 1, 1, 3),
        (june(2), False, 0, 0, 0),
        (june(3), True, 1, 0, 3),
    ]
    assert_same_rows(build_snapshot_calendar(snapshots.read()), expected)


def test_backfill_overwrites_only_dates_in_range(spark, store):
    def make_snapshots_df(*grades):
        rows = [
            permit("P1", day, current_grade=grade)
            for day, grade in enumerate(grades, 1)
        ]
        return make_table_df(spark, "restaurant_snapshot", rows)

    business_df = make_table_df(spark, "business", [listing("b1")])
    backfill_grade_review(business_df, make_snapshots_df("A", "A", "A", "A"), store)
    stored_df = backfill_grade_review(
        business_df, make_snapshots_df("C", "C", None, "C"), store, june(2), june(3)
    ).read()
    assert_same_rows(
        stored_df.select("snapshot_date", "current_grade"),
        [(june(1), "A"), (june(2), "C"), (june(4), "A")],
    )
