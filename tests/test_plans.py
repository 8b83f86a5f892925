"""Tests for the query plan properties that determine scalability on a large cluster."""

import re

import pytest
from pyspark.sql import functions as F

from hoodscope.catalog import get_table_queries
from hoodscope.jobs.snapshots import store_snapshots
from hoodscope.plans.checkins.gaps import checkin_gaps
from hoodscope.plans.inputs import listings
from hoodscope.plans.matching.comparisons import rating_by_grade
from hoodscope.plans.register.history import snapshot_as_of
from hoodscope.sources.tables import read_table
from hoodscope.sql import load_statements
from tests.comparison import assert_same_rows, create_lake_database
from tests.rows import make_table_df, june, listing, permit


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


@pytest.fixture
def query_plan(spark, lake, plan_of):
    return lambda name: plan_of(get_table_queries()[name](spark, lake))


@pytest.mark.parametrize(
    "name",
    [
        "category_pairs",
        "fuzzy_permit_match",
        "neighborhood_profile",
        "walkable_amenities",
    ],
)
def test_plan_uses_only_equi_joins_and_no_python_udfs(query_plan, name):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|MapIn", query_plan(name)
    )


def test_load_audit_scans_checkins_once(query_plan):
    assert (
        len(re.findall("ReadSchema: .*load_date", query_plan("checkin_load_audit")))
        == 1
    )


def test_ranking_applies_window_group_limit_before_shuffle(query_plan):
    assert re.search(r"row_number\(\), 3, Partial", query_plan("top_businesses"))


def test_reading_one_snapshot_prunes_other_partitions(spark, store, plan_of):
    table = store_snapshots(
        make_table_df(spark, "restaurant_snapshot", [permit("P1", 1), permit("P1", 3)]),
        store,
    )
    assert re.search(
        r"PartitionFilters: .*= 2019-06-01",
        plan_of(snapshot_as_of(table.read(), june(2))),
    )


@pytest.mark.parametrize("rows_per_key", [0, 100], ids=["all busy", "some busy"])
def test_splitting_skewed_keys_does_not_change_gaps(spark, awkward_lake, rows_per_key):
    expected = (
        create_lake_database(awkward_lake)
        .sql(load_statements()["checkin_gaps"])
        .to_arrow_table()
    )
    assert_same_rows(
        checkin_gaps(
            read_table(spark, awkward_lake, "checkin"), rows_per_key=rows_per_key
        ),
        expected,
    )


def test_listing_join_with_skewed_keys_matches_plain_join(spark, awkward_lake):
    checkin_df = read_table(spark, awkward_lake, "checkin")
    listings_df = listings(read_table(spark, awkward_lake, "business"), "city")
    result_df = checkin_gaps(checkin_df, listings_df, rows_per_key=100)
    assert_same_rows(
        result_df,
        checkin_gaps(checkin_df)
        .join(listings_df, "business_id")
        .select(*result_df.columns),
    )


def test_aggregates_ten_billion_matches_without_materializing_pairs(spark):
    def replicate_row(table_name, row, key):
        return make_table_df(spark, table_name, [row]).withColumn(
            key, F.explode(F.sequence(F.lit(1), F.lit(100_000)))
        )

    business_df = replicate_row("business", listing("b"), "business_id")
    snapshots_df = replicate_row("restaurant_snapshot", permit("P"), "permit_number")
    assert_same_rows(
        rating_by_grade(business_df, snapshots_df),
        [("A", 10**10, 100_000, 100_000, 4.0, 3.0)],
    )
