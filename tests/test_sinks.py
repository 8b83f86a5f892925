"""Tests for table sinks under reruns and failures."""

import re
from random import Random

import pytest

from hoodscope.schemas import ColumnSpec
from hoodscope.sinks.dated import DatePartitionedTable
from hoodscope.sinks.keyed import KeyedTable
from tests.comparison import assert_same_rows
from tests.rows import june, make_df
from tests.shuffles import count_shuffled_rows
from tests.stops import stopped_at_commit

DATED_SCHEMA = "value int, day date"
KEYED_SCHEMA = "name string, amount int"
COLUMN_SPECS = (ColumnSpec("name", max_length=5), ColumnSpec("amount", "int"))


def test_replace_days_overwrites_only_given_partitions(spark, store):
    table = DatePartitionedTable(spark, store, "day")
    table.replace_days(
        make_df(spark, DATED_SCHEMA, [(1, june(1)), (2, june(2)), (3, june(3))]),
        map(june, (1, 2, 3)),
    )
    table.replace_days(
        make_df(spark, DATED_SCHEMA, [(20, june(2))]), [june(2), june(3)]
    )

    reopened = DatePartitionedTable(spark, store, "day")
    assert reopened.days() == [june(1), june(2), june(3)]
    assert_same_rows(reopened.read(), [(1, june(1)), (20, june(2))])


def test_keyed_table_matches_reference_dict_across_compactions(spark, store):
    rng, expected = Random(1), {}
    table = KeyedTable(spark, store, KEYED_SCHEMA, ["name"], max_changes=3)
    for amount in range(6):
        merged_key, rewritten_key, deleted_key = rng.sample(
            ["a", "b", "c", "d", None], 3
        )
        table.merge(make_df(spark, KEYED_SCHEMA, [(merged_key, amount)]))
        existing_df = table.lookup(
            make_df(spark, "name string", [(rewritten_key,), (deleted_key,)])
        )
        table.rewrite(
            existing_df, make_df(spark, KEYED_SCHEMA, [(rewritten_key, amount)])
        )
        expected |= {merged_key: amount, rewritten_key: amount}
        expected.pop(deleted_key, None)
        assert_same_rows(table.read(), expected.items())
        keys_df = make_df(spark, "name string", [("a",), (None,)])
        assert_same_rows(
            table.lookup(keys_df),
            [row for row in expected.items() if row[0] in ("a", None)],
        )
    assert_same_rows(
        KeyedTable(spark, store, KEYED_SCHEMA, ["name"]).read(), expected.items()
    )


def test_small_changes_are_compacted_without_rewriting_base_file(spark, store):
    table = KeyedTable(spark, store, KEYED_SCHEMA, ["name"], max_changes=2)
    table.replace(
        spark.range(50_000, numPartitions=1).selectExpr(
            "string(id) AS name", "int(id) AS amount"
        )
    )
    (base_file,) = table.read().inputFiles()
    table.merge(make_df(spark, KEYED_SCHEMA, [("1", -1), ("2", -2)]))
    table.rewrite(
        make_df(spark, KEYED_SCHEMA, [("2", -2), ("3", 3)]),
        make_df(spark, KEYED_SCHEMA, [("new", 0)]),
    )

    files = table.read().inputFiles()
    assert base_file in files and len({path.rsplit("/", 1)[0] for path in files}) == 2
    assert_same_rows(
        table.read().filter("amount < 5"), [("0", 0), ("1", -1), ("4", 4), ("new", 0)]
    )


def test_merge_keeps_highest_version_before_and_after_compaction(spark, store):
    table = KeyedTable(
        spark, store, KEYED_SCHEMA, ["name"], max_changes=2, version=["amount"]
    )
    for amount, max_version in ((None, None), (5, 5), (3, 5), (4, 5), (6, 6)):
        table.merge(make_df(spark, KEYED_SCHEMA, [("a", amount)]))
        assert_same_rows(table.read(), [("a", max_version)])
        assert_same_rows(
            table.lookup(make_df(spark, "name string", [("a",)])), [("a", max_version)]
        )


def test_failed_merge_leaves_rows_and_progress_unchanged(spark, store):
    table = KeyedTable(spark, store, KEYED_SCHEMA, ["name"])
    table.merge(make_df(spark, KEYED_SCHEMA, [("a", 1)]), batch=1)
    with stopped_at_commit(1):
        table.merge(make_df(spark, KEYED_SCHEMA, [("a", 2)]), batch=2)
    assert table.progress("batch") == 1
    assert_same_rows(table.read(), [("a", 1)])


def test_lookup_by_day_prunes_partitions(spark, store, capsys):
    table = KeyedTable(
        spark, store, "id bigint, at timestamp_ntz", ["id", "at"], time="at"
    )
    df = spark.range(100).selectExpr(
        "id", "timestampadd(DAY, id, TIMESTAMP_NTZ '2019-01-01 12:00:00') AS at"
    )
    table.replace(df)
    result_df = table.lookup(df, days=df.filter("id = 70").select("at"))
    assert_same_rows(result_df, df.filter("id = 70"))
    result_df.explain("formatted")
    assert re.search(
        r"PartitionFilters: .*period.*\nPushedFilters: .*_day,2019-03-12",
        capsys.readouterr().out,
    )


def test_reads_and_lookups_do_not_shuffle_unchanged_rows(spark, store):
    table = KeyedTable(spark, store, "id bigint, amount int", ["id"])
    table.replace(spark.range(5000).selectExpr("id", "1 AS amount"))
    table.merge(spark.range(4995, 5005).selectExpr("id", "2 AS amount"))
    result_df = table.lookup(spark.range(4994, 4996))
    assert_same_rows(result_df, [(4994, 1), (4995, 2)])
    assert_same_rows(table.read().groupBy("amount").count(), [(1, 4995), (2, 10)])
    assert count_shuffled_rows(result_df) < 100
    assert count_shuffled_rows(table.read()) < 100
