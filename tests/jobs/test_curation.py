"""Tests that curation shuffles only the check-ins whose business ID is remapped."""

from datetime import datetime, timedelta
from functools import partial
from unittest.mock import patch

from pyspark.sql import DataFrameWriter

from hoodscope.jobs.checkins import merge_checkin_events
from hoodscope.jobs.curation import curate_listings
from hoodscope.operators.sieve import sift
from hoodscope.session import spark_setting
from tests.comparison import assert_same_rows
from tests.rows import checkins, make_daily_load, make_table_df, june, listing
from tests.shuffles import count_shuffled_rows


def test_each_checkin_pass_scans_history_once(spark, store):
    timestamps = [
        str(datetime(2019, 5, 1) + timedelta(minutes=offset)) for offset in range(3000)
    ]
    business_df = make_table_df(spark, "business", [listing("first"), listing("twin")])
    history_df = make_table_df(
        spark,
        "checkin",
        [checkins("first", *timestamps), checkins("twin", timestamps[0])],
    )
    lines_df = make_table_df(
        spark,
        "checkin_json",
        make_daily_load(
            2, checkins("first", timestamps[0]), checkins("unlisted", timestamps[0])
        ),
    )
    merge_checkin_events(history_df, lines_df, store)
    original_parquet = DataFrameWriter.parquet
    scan_counts = []
    shuffled_row_counts = []

    def parquet_spy(writer, path):
        plan = writer._df._jdf.queryExecution().sparkPlan().toString()
        if scan_count := plan.count("checkin_events/data/0000000001"):
            scan_counts.append(scan_count)
            shuffled_row_counts.append(count_shuffled_rows(writer._df))
        original_parquet(writer, path)

    untruncated_paths = spark_setting(
        spark, "spark.sql.maxMetadataStringLength", 10_000
    )
    with untruncated_paths, patch.object(DataFrameWriter, "parquet", parquet_spy):
        curate_listings(
            business_df,
            make_table_df(spark, "business_json", []),
            history_df,
            lines_df,
            store,
        )
    assert scan_counts == [1] * 4
    assert sum(shuffled_row_counts) < 100


def test_routes_checkins_correctly_with_edge_case_rows_and_saturated_filter(
    spark, store
):
    noon = datetime(2019, 5, 1, 12)
    one_pm = datetime(2019, 5, 1, 13)
    unlisted_ids = [f"unlisted {i}" for i in range(1000)]
    # The rows with a missing ID, missing name or invalid timestamp are synthetic.
    tables = {
        "business": [
            listing("first"),
            listing("twin"),
            listing("", name=None),
            listing(None, name="Dive"),
        ]
        * 2,
        "business_json": [],
        "checkin": [
            checkins(key, str(noon), "n/a")
            for key in ("first", "twin", "", None, *unlisted_ids)
        ]
        * 2,
        "checkin_json": make_daily_load(
            2,
            checkins("twin", str(noon), str(one_pm)),
            checkins(None, str(one_pm)),
            None,
        ),
    }
    with patch("hoodscope.jobs.curation.sift", partial(sift, blocks=1)):
        curated = curate_listings(
            *[make_table_df(spark, *table) for table in tables.items()], store
        )
    totals_df = curated.read("listings").select("business_id", "listings", "checkins")
    assert_same_rows(totals_df, [("first", 2, 3), ("", 1, 1)])
    assert_same_rows(
        curated.read("surviving_ids"),
        [("first", "first"), ("twin", "first"), ("", ""), (None, None)],
    )
    remapped_rows = [
        ("first", noon, june(1), june(2)),
        ("first", one_pm, june(2), june(2)),
    ]
    assert_same_rows(
        curated.read("checkins"),
        [(key, noon, june(1), june(1)) for key in ("first", "")] + remapped_rows,
    )
    assert_same_rows(
        curated.read("unlisted_checkins"),
        [(key, noon, june(1), june(1)) for key in unlisted_ids],
    )
