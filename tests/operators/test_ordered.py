"""Tests order-dependent operators against plain Python, with a null key and a hot key holding half of the rows."""

import math
from datetime import datetime, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from hoodscope.operators.ordered import (
    with_as_of_aggregates,
    exact_percentiles,
    with_row_number,
    with_running_aggregates,
    top_k,
)
from hoodscope.operators.skew import HotKeys
from hoodscope.session import spark_setting
from tests.comparison import assert_same_rows
from tests.rows import make_df

KEYS = ["hot", "hot", "hot", "a", "b", None]


def test_running_aggregates_carry_totals_across_blocks(spark):
    rng = Random(1)
    rows = [
        (rng.choice(KEYS), position, rng.choice([None, 1, 5, -2]))
        for position in range(200)
    ]
    result_df = with_running_aggregates(
        make_df(spark, "key string, place int, value int", rows),
        keys=["key"],
        order=["place"],
        block=F.floor(F.col("place") / 7),
        total=(F.sum, "value"),
        last_place=(F.max, "place"),
    )

    def build_expected_row(key, position, value):
        preceding_rows = [row for row in rows if row[0] == key and row[1] < position]
        values = [row[2] for row in preceding_rows if row[2] is not None]
        return (
            key,
            position,
            value,
            sum(values) if values else None,
            preceding_rows[-1][1] if preceding_rows else None,
        )

    assert_same_rows(result_df, [build_expected_row(*row) for row in rows])


@pytest.mark.parametrize("inclusive", [True, False])
@pytest.mark.parametrize(
    "rows_per_key", [0, 80, 1000], ids=["all hot", "one hot", "none hot"]
)
def test_as_of_aggregates_sum_history_before_each_row(spark, inclusive, rows_per_key):
    rng = Random(2)

    def generate_key_and_time():
        return rng.choice(KEYS), datetime(2019, 1, 1) + timedelta(
            days=9 * rng.randrange(25)
        )

    history = [
        (*key_and_time, rng.randrange(9))
        for key_and_time in dict.fromkeys(generate_key_and_time() for _ in range(60))
    ]
    rows = [generate_key_and_time() for _ in range(180)] + [
        ("unknown", datetime(2019, 5, 1))
    ]
    result_df = with_as_of_aggregates(
        make_df(spark, "key string, time timestamp_ntz", rows),
        make_df(spark, "key string, time timestamp_ntz, value int", history),
        *(["key"], "time", inclusive, rows_per_key),
        total=(F.sum, "value"),
    )

    def sum_as_of(key, time):
        values = [
            value
            for event_key, event_time, value in history
            if event_key == key
            and (event_time < time or inclusive and event_time == time)
        ]
        return sum(values) if values else None

    assert_same_rows(
        result_df, [(key, time, sum_as_of(key, time)) for key, time in rows]
    )


def test_row_numbers_are_consecutive_across_range_partitions(spark):
    rng = Random(3)
    rows = [(rng.choice(KEYS), value) for value in rng.sample(range(10_000), 400)]
    with spark_setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        result_df = with_row_number(
            make_df(spark, "key string, value int", rows), ["key"], ["value"], "place"
        )
    row_numbers = [
        sum(
            other_key == key and other_value <= value for other_key, other_value in rows
        )
        for key, value in rows
    ]
    assert_same_rows(
        result_df, [(*row, row_number) for row, row_number in zip(rows, row_numbers)]
    )


def test_top_k_keeps_all_rows_of_groups_smaller_than_k(spark):
    df = make_df(
        spark, "key string, value int", [("a", 1), ("a", 3), ("a", 2), (None, 9)]
    )
    assert_same_rows(
        top_k(df, ["key"], [F.desc("value")], 2),
        [("a", 3, 1), ("a", 2, 2), (None, 9, 1)],
    )


def test_exact_percentiles_match_nearest_rank_method(spark):
    rng = Random(4)
    rows = [
        (rng.choice(KEYS), rng.choice([0, 0, 63, 64, int(2 ** rng.uniform(0, 40))]))
        for _ in range(900)
    ]
    rows += [("single", 7), *[("hundred", value) for value in range(100)]]
    percentiles = {"p1": 1, "p50": 50, "median": 50, "p99": 99, "p100": 100}
    result_df = exact_percentiles(
        make_df(spark, "key string, value bigint", rows), ["key"], "value", percentiles
    )

    def build_expected_row(key):
        values = sorted(value for row_key, value in rows if row_key == key)
        return (
            key,
            len(values),
            *(
                values[math.ceil(len(values) * percentile / 100) - 1]
                for percentile in percentiles.values()
            ),
        )

    assert_same_rows(result_df, map(build_expected_row, {key for key, _ in rows}))


def test_detects_hot_keys_by_count_or_weight(spark):
    df = make_df(
        spark, "key string, size int", [*[(None, 1)] * 5, ("wide", 100), ("small", 1)]
    )

    def route_rows(*threshold_args):
        handlers = {
            route: lambda subset_df, route=route: subset_df.select(
                "key", F.lit(route).alias("way")
            )
            for route in ("ordinary", "hot")
        }
        return HotKeys.of(df, ["key"], *threshold_args).route(df, **handlers)

    assert_same_rows(
        route_rows(4),
        [*[(None, "hot")] * 5, ("wide", "ordinary"), ("small", "ordinary")],
    )
    assert_same_rows(
        route_rows(5, F.col("size")),
        [*[(None, "ordinary")] * 5, ("wide", "hot"), ("small", "ordinary")],
    )
    assert_same_rows(route_rows(5).select("way"), [("ordinary",)] * 7)
