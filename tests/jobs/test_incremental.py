"""Tests that incremental tables reach the same state after duplicate loads, out-of-order loads or interrupted runs."""

from datetime import datetime
from unittest.mock import patch

import pytest

from hoodscope.jobs.checkins import CheckinIntervalAggregator, merge_checkin_events
from hoodscope.jobs.listings import upsert_listings
from hoodscope.jobs.permits import current_permits, upsert_permits
from hoodscope.schemas import LISTING_COLUMNS
from hoodscope.sinks.keyed import KeyedTable
from tests.comparison import assert_same_rows
from tests.rows import (
    checkins,
    make_daily_load,
    make_table_df,
    june,
    listing,
    make_line_rows,
    permit,
)
from tests.stops import stopped_at_commit

LISTINGS_BEFORE = [
    listing("stays"),
    listing("moves", stars=2.0),
    listing("alone", city="Birch", categories="Bars"),
]
LISTINGS_AFTER = [
    listing("stays"),
    listing("moves", city=None),
    listing("alone", city="Birch", categories=None),
    listing("new"),
]
FIRST_LOAD = make_daily_load(1, listing("moves", stars=5.0), LISTINGS_AFTER[3])
SECOND_LOAD = make_daily_load(
    2, listing("moves", city="Elm"), LISTINGS_AFTER[1], LISTINGS_AFTER[2]
)


def timestamp_at_hour(hour: int) -> str:
    return str(datetime(2019, 5, 1, hour))


def test_older_load_does_not_overwrite_newer_listing(spark, store):
    business_df = make_table_df(spark, "business", LISTINGS_BEFORE)
    for lines in (SECOND_LOAD, FIRST_LOAD, FIRST_LOAD):
        table = upsert_listings(
            business_df, make_table_df(spark, "business_json", lines), store
        )
    assert_same_rows(
        table.read().select(*LISTING_COLUMNS),
        make_table_df(spark, "business", LISTINGS_AFTER),
    )


def test_upsert_does_not_read_stored_listings(spark, store):
    business_df = make_table_df(spark, "business", LISTINGS_BEFORE)
    lines_df = make_table_df(spark, "business_json", FIRST_LOAD + SECOND_LOAD)
    with patch.object(
        KeyedTable, "_layers", side_effect=AssertionError("the table was read")
    ):
        table = upsert_listings(business_df, lines_df, store)
    assert_same_rows(
        table.read().select(*LISTING_COLUMNS),
        make_table_df(spark, "business", LISTINGS_AFTER),
    )


def test_deduplicates_redelivered_checkins(spark, store):
    history_df = make_table_df(
        spark,
        "checkin",
        [checkins("b1", timestamp_at_hour(1), timestamp_at_hour(1), day=2)],
    )
    loads_by_day = {
        day: make_daily_load(
            day, checkins("b1", timestamp_at_hour(1), timestamp_at_hour(day))
        )
        for day in (3, 4)
    }
    with stopped_at_commit(2):
        merge_checkin_events(
            history_df, make_table_df(spark, "checkin_json", loads_by_day[4]), store
        )
    for day in (4, 3, 3):
        events = merge_checkin_events(
            history_df, make_table_df(spark, "checkin_json", loads_by_day[day]), store
        )
    expected = [(1, 2, 4), (3, 3, 3), (4, 4, 4)]
    assert_same_rows(
        events.read(),
        [
            ("b1", datetime(2019, 5, 1, hour), june(first_day), june(last_day))
            for hour, first_day, last_day in expected
        ],
    )


def test_checkin_backlog_reads_stored_events_once(spark, store):
    # The rows with a missing ID or timestamps, the invalid timestamp and the truncated line are synthetic.
    invalid_rows = [
        checkins(None, timestamp_at_hour(1)),
        checkins("b2"),
        checkins("b2") | {"date": None},
        checkins("b2", "n/a"),
    ]
    history_df = make_table_df(
        spark,
        "checkin",
        [
            checkins("b1", timestamp_at_hour(0), timestamp_at_hour(1), day=3),
            *invalid_rows,
        ]
        * 2,
    )
    redelivered_by_day = {
        day: checkins(
            "b1", timestamp_at_hour(1), timestamp_at_hour(9), timestamp_at_hour(day)
        )
        for day in (2, 4, 5)
    }
    lines = [
        line
        for day, row in redelivered_by_day.items()
        for line in make_daily_load(
            day, row, row, *invalid_rows, None, "", '{"business_id'
        )
    ]
    with patch.object(
        KeyedTable, "_layers", autospec=True, side_effect=KeyedTable._layers
    ) as read_spy:
        for _ in range(2):
            events = merge_checkin_events(
                history_df,
                make_table_df(
                    spark, "checkin_json", lines + make_daily_load(6, *invalid_rows)
                ),
                store,
            )
    expected = [(0, 3, 3), (1, 2, 5), (2, 2, 2), (4, 4, 4), (5, 5, 5), (9, 2, 5)]
    assert_same_rows(
        events.read(),
        [
            ("b1", datetime(2019, 5, 1, hour), june(first_day), june(last_day))
            for hour, first_day, last_day in expected
        ],
    )
    assert read_spy.call_count == 1


def test_interrupted_checkin_backlog_preserves_committed_days(spark, store):
    history_df = make_table_df(spark, "checkin", [])
    empty_df = make_table_df(spark, "checkin_json", [])
    lines_df = make_table_df(
        spark,
        "checkin_json",
        [
            line
            for day in (1, 2, 3)
            for line in make_daily_load(day, checkins("b1", timestamp_at_hour(1)))
        ],
    )
    with stopped_at_commit(3):
        merge_checkin_events(history_df, lines_df, store, days_per_commit=2)
    for load_df, last_day in [(empty_df, 2), (lines_df, 3)]:
        events = merge_checkin_events(history_df, load_df, store)
        assert_same_rows(
            events.read(), [("b1", datetime(2019, 5, 1, 1), june(1), june(last_day))]
        )


@pytest.mark.parametrize(
    "commit", [1, 2], ids=["before the spans", "between spans and means"]
)
def test_interval_aggregator_applies_late_checkins_once_without_history(
    spark, store, commit
):
    business_df = make_table_df(spark, "business", [listing("b1"), listing("b2")])
    CheckinIntervalAggregator(business_df, store).start_from(
        make_table_df(
            spark,
            "checkin",
            [checkins("b1", timestamp_at_hour(4), timestamp_at_hour(10))],
        )
    )
    first_load = make_daily_load(1, checkins("b1", timestamp_at_hour(1)))
    second_load = make_daily_load(
        2, checkins("b1", timestamp_at_hour(5)), checkins("b2", timestamp_at_hour(0))
    )

    aggregator = CheckinIntervalAggregator(business_df, store)
    with stopped_at_commit(commit):
        aggregator.apply_deliveries(make_table_df(spark, "checkin_json", first_load))
    for lines in (second_load, first_load + second_load, first_load + second_load):
        aggregator.apply_deliveries(make_table_df(spark, "checkin_json", lines))
    assert_same_rows(aggregator.read(), [("alder", "nv", "89101", 5, 3, 3.0)])


def test_permit_upsert_counts_each_snapshot_once_in_any_order(spark, store):
    newer_rows = [
        permit("P1", 3, current_grade="C"),
        permit("P1", 5, current_grade=None),
    ]
    older_rows = [permit("P1", 1), permit("gone", 1), permit("gone", 1)]
    with stopped_at_commit(2):
        upsert_permits(
            make_table_df(spark, "restaurant_snapshot", newer_rows),
            store,
            nights_per_commit=1,
        )
    for rows in (newer_rows, older_rows + newer_rows):
        table = upsert_permits(make_table_df(spark, "restaurant_snapshot", rows), store)
    columns = [
        "permit_number",
        "current_grade",
        "first_seen",
        "last_seen",
        "nights_seen",
        "active",
    ]
    expected = [
        ("P1", None, june(1), june(5), 3, True),
        ("gone", "A", june(1), june(1), 1, False),
    ]
    assert_same_rows(current_permits(table).select(columns), expected)


def test_corrected_snapshot_updates_values_without_overwriting_later_snapshot(
    spark, store
):
    later_row = permit("P2", 2, current_grade="X", previous_grade="X")
    for current, previous in [("A", "B"), ("C", None), (None, "C")]:
        snapshot_rows = [
            permit(permit_number, 1, current_grade=current, previous_grade=previous)
            for permit_number in ("P1", "P2")
        ]
        table = upsert_permits(
            make_table_df(spark, "restaurant_snapshot", [*snapshot_rows, later_row]),
            store,
        )
        actual_df = current_permits(table).select(
            "permit_number", "current_grade", "previous_grade", "nights_seen"
        )
        assert_same_rows(actual_df, [("P1", current, previous, 1), ("P2", "X", "X", 2)])


def test_partial_load_can_be_completed_and_rerun_commits_nothing(
    spark, store, tmp_path
):
    business_df = make_table_df(spark, "business", [listing("b1")])
    history_df = make_table_df(spark, "checkin", [])
    initial_load = make_daily_load(
        1, checkins("b1", timestamp_at_hour(1)), checkins("b1", timestamp_at_hour(2))
    )
    complete_load = initial_load + make_line_rows(
        "late.json", [checkins("b1", timestamp_at_hour(7))], load_date=june(1)
    )
    snapshot_rows = [permit("P1"), permit("P2")]

    def run_jobs(lines, permit_rows):
        lines = make_table_df(spark, "checkin_json", lines)
        aggregator = CheckinIntervalAggregator(business_df, store)
        aggregator.apply_deliveries(lines)
        table = upsert_permits(
            make_table_df(spark, "restaurant_snapshot", permit_rows), store
        )
        return (
            aggregator.read(),
            merge_checkin_events(history_df, lines, store).read(),
            current_permits(table),
        )

    run_jobs(initial_load[:1], snapshot_rows[:1])
    intervals_df, events_df, permits_df = run_jobs(complete_load, snapshot_rows)
    assert_same_rows(intervals_df, [("alder", "nv", "89101", 3, 3, 3.0)])
    assert events_df.count() == 3
    assert_same_rows(
        permits_df.select("permit_number", "nights_seen"), [("P1", 1), ("P2", 1)]
    )
    commits = set(tmp_path.rglob("commits/*"))
    run_jobs(complete_load, snapshot_rows)
    assert set(tmp_path.rglob("commits/*")) == commits
