"""Tests that streaming output is independent of arrival order, micro-batch boundaries and restarts.

The rows of the edge-case lake are split randomly across several files, each file is one micro-batch, and the first
run is interrupted mid-batch.
"""

from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from hoodscope.sinks.keyed import KeyedTable
from hoodscope.sources.tables import read_table, stream_table
from hoodscope.streaming.register import stream_grade_alerts, stream_grade_review
from tests.comparison import assert_same_rows
from tests.rows import make_arrow_table, checkins, make_table_df, june, listing, permit


@pytest.fixture
def arrive(spark, tmp_path):
    """Append one file to a lake table and return the table as a stream with one file per micro-batch."""

    def add_file(table_name, rows):
        table_dir = tmp_path / f"{table_name}.parquet"
        table_dir.mkdir(exist_ok=True)
        pq.write_table(
            make_arrow_table(table_name, rows),
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
        )
        return stream_table(spark, str(tmp_path), table_name, files_per_batch=1)

    return add_file


def test_late_snapshot_does_not_restore_pairs_removed_by_newer_snapshot(
    spark, arrive, store
):
    arrive("restaurant_snapshot", [permit("ended", 1), permit("P1", 1)])
    arrive("restaurant_snapshot", [permit("P1", 3, current_grade="B")])
    snapshot_stream = arrive(
        "restaurant_snapshot", [permit("ended", 2), permit("P1", 2)]
    )
    pairs_df = stream_grade_review(
        make_table_df(spark, "business", [listing("b1")]), snapshot_stream, store
    )
    assert_same_rows(
        pairs_df.select("permit_number", "current_grade", "snapshot_date"),
        [("P1", "B", june(3))],
    )


def test_late_snapshot_retracts_alert_and_emits_replacement(arrive, store):
    def run_batch(*rows):
        return stream_grade_alerts(arrive("restaurant_snapshot", rows), store).select(
            "snapshot_date", "new_grade"
        )

    assert_same_rows(
        run_batch(permit("P1", 1), permit("P1", 3, current_grade="B")), [(june(3), "B")]
    )
    assert_same_rows(run_batch(permit("P1", 2, current_grade="C")), [(june(2), "C")])


def test_in_order_snapshot_reads_only_latest_grades(arrive, store):
    arrive("restaurant_snapshot", [permit("P1", 1)])
    with patch.object(
        KeyedTable, "lookup", autospec=True, side_effect=KeyedTable.lookup
    ) as lookup_spy:
        alerts_df = stream_grade_alerts(
            arrive("restaurant_snapshot", [permit("P1", 2, current_grade="B")]), store
        )
    assert {call.args[0].path for call in lookup_spy.call_args_list} == {
        f"{store}/grade_alerts/latest"
    }
    assert_same_rows(alerts_df.select("old_grade", "new_grade"), [("A", "B")])
