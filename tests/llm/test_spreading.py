"""Tests that salted joins match plain joins while reducing skew, and that the Bloom filter has no false negatives."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from hoodscope.llm.spreading import (
    broadcast_bloom_filter,
    bloom_might_contain,
    bloom_prefilter,
    salted_join,
    with_group_aggregates,
)
from hoodscope.session import spark_setting
from tests.comparison import assert_same_rows, max_partition_share


@pytest.fixture
def rows(spark):
    return spark.range(6000).selectExpr("id", "if(id % 2 = 0, -1, id DIV 3) AS key")


def test_group_aggregates_match_window_function(rows):
    expected_df = rows.select(
        "key", "id", F.count("*").over(Window.partitionBy("key")).alias("n")
    ).filter("n != 2")
    assert_same_rows(
        with_group_aggregates(
            rows, ["key"], "id", F.count("*").alias("n"), where=F.col("n") != 2
        ),
        expected_df,
    )


def test_salted_join_matches_plain_join_and_reduces_skew(spark, rows):
    lookup_df = spark.range(-2, 2000).selectExpr("id DIV 2 AS key", "id AS value")
    joined_df = salted_join(rows, lookup_df, ["key"], "id", "left")
    assert_same_rows(joined_df, rows.join(lookup_df, "key", "left"))
    with spark_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        with spark_setting(spark, "spark.sql.adaptive.enabled", "false"):
            assert max_partition_share(joined_df) < 0.25


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(rows):
    members_df = rows.filter("id < 100").select(F.xxhash64("id"))
    assert sorted(
        row.id for row in bloom_prefilter(rows, F.xxhash64("id"), members_df).collect()
    ) == list(range(100))
    hashes = rows.orderBy("id").select(F.xxhash64("id")).toArrow()[0].to_numpy()
    assert bloom_might_contain(
        broadcast_bloom_filter(members_df).value, hashes
    ).nonzero()[0].tolist() == list(range(100))


def test_bloom_filter_stays_selective_with_millions_of_hashes(spark):
    members_df = spark.range(2_000_000).select(F.xxhash64("id"))
    non_members_df = spark.range(-100_000, 0).select(F.xxhash64("id").alias("hash"))
    false_positives = bloom_might_contain(
        broadcast_bloom_filter(members_df).value,
        non_members_df.toArrow()["hash"].to_numpy(),
    ).sum()
    assert (
        false_positives
        == bloom_prefilter(non_members_df, F.col("hash"), members_df).count()
        < 300
    )
