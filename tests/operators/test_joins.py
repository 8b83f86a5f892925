"""Tests that the join operators match a plain join and distribute hot keys across partitions."""

import pytest

from hoodscope.operators.joins import join_null_safe, join_with_copies, tiled_join
from hoodscope.operators.skew import HotKeys
from hoodscope.session import spark_setting
from tests.comparison import assert_same_rows, max_partition_share
from tests.rows import make_df

LEFT_ROWS = [(key, i) for key in ("hot", "left only") for i in range(90)] + [
    ("hot", 0),
    ("cold", 1),
    (None, 3),
]
RIGHT_ROWS = [("hot", i) for i in range(70)] + [("cold", 1), ("cold", 1), (None, 3)]


def test_null_safe_join_matches_null_keys(spark):
    left_df = make_df(spark, "key string, a int", [(None, 1), ("x", 2)])
    right_df = make_df(spark, "key string, b int", [(None, 3)])
    assert_same_rows(
        join_null_safe(left_df, right_df, ["key"], "left"),
        [(None, 1, 3), ("x", 2, None)],
    )
    assert_same_rows(
        join_null_safe(left_df, right_df, ["key"], "left_anti"), [("x", 2)]
    )


@pytest.mark.parametrize("join", [tiled_join, join_with_copies])
def test_returns_each_matching_pair_once(spark, join):
    joined_df = join(
        make_df(spark, "key string, a int", LEFT_ROWS),
        make_df(spark, "key string, b int", RIGHT_ROWS),
        ["key"],
        8,
    )
    assert_same_rows(
        joined_df,
        [
            (key, a, b)
            for key, a in LEFT_ROWS
            for right_key, b in RIGHT_ROWS
            if key and key == right_key
        ],
    )


def test_tiled_join_distributes_hot_key_across_partitions(spark):
    joined_df = tiled_join(
        make_df(spark, "key string, a int", LEFT_ROWS),
        make_df(spark, "key string, b int", RIGHT_ROWS),
        ["key"],
        8,
    )
    assert max_partition_share(joined_df) < 1 / 4


def test_hot_key_lookup_join_avoids_partition_skew(spark):
    skewed_df = spark.range(0, 1600, numPartitions=8).selectExpr(
        "if(id % 10 = 0, id, 1) AS key", "id"
    )
    lookup_df = spark.range(1000).selectExpr("id AS key", "-id AS value")
    with spark_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        joined_df = HotKeys.of(skewed_df, ["key"], rows_per_key=100).join(
            skewed_df, lookup_df
        )
        assert_same_rows(joined_df, skewed_df.join(lookup_df, "key"))
        assert (
            max_partition_share(joined_df)
            < 1 / 4
            < max_partition_share(skewed_df.join(lookup_df, "key"))
        )
