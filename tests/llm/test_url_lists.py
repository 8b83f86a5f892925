"""Tests that captures are matched against the list entries valid at fetch time. All URLs are fictional."""

import pytest
from pyspark.sql import functions as F

from hoodscope.llm.url_lists import apply_dated_lists, build_validity_intervals
from tests.comparison import assert_same_rows

ENTRIES = [
    ("spam", "bad.example", "block", 10),
    ("spam", "bad.example", "block", 10),
    ("spam", "BAD.example.", "withdraw", 100),
    ("spam", "http://www.bad.example/", " Block", 400),
    ("fine", "bad.example/docs", "allow", 20),
    ("fine", "tie.example", "allow", 0),
    (None, "tie.example", "withdraw", 5),
    (None, "tie.example", "block", 5),
    ("legal", "ok.example/view?id=7", "block", -50),
    ("spam", None, "block", 0),
    ("spam", "ok.example", "block", None),
    ("spam", "ok.example", None, 0),
    ("spam", "ok.example", "frown", 0),
]
# URL, day, blocked, number of active entries, deciding pattern.
CAPTURES = [
    ("https://bad.example/", 9, False, 0, None),
    ("https://bad.example/", 10, True, 1, "bad.example"),
    ("https://bad.example/", 10, True, 1, "bad.example"),
    ("https://bad.example/", 100, False, 0, None),
    ("HTTP://user@A.B.Bad.Example:8080/x#top", 99, True, 1, "bad.example"),
    ("bad.example" + "/deep" * 50_000, 9000, True, 1, "bad.example"),
    ("https://notbad.example/bad.example", 50, False, 0, None),
    ("https://bad.example@ok.example/", 50, False, 0, None),
    ("https://www.bad.example//docs/a?x=1", 50, False, 2, "bad.example/docs"),
    ("https://bad.example/docs/a", 15, True, 1, "bad.example"),
    ("https://bad.example/docsearch", 50, True, 1, "bad.example"),
    ("https://tie.example", 4, False, 1, "tie.example"),
    ("https://tie.example", 5, True, 2, "tie.example"),
    ("https://ok.example/view?id=7#a", -1, True, 1, "ok.example/view?id=7"),
    ("https://ok.example/view?id=8", 1, False, 0, None),
    ("https://bad.example/", None, False, 0, None),
    (None, 50, False, 0, None),
    ("", 50, False, 0, None),
]


@pytest.fixture
def entries(spark):
    df = spark.createDataFrame(
        ENTRIES, "list_name string, pattern string, action string, day long"
    )
    return df.withColumn("effective_at", F.timestamp_seconds(F.col("day") * 86_400))


@pytest.fixture
def captures(spark):
    df = spark.createDataFrame(
        [capture[:2] for capture in CAPTURES], "url string, day long"
    )
    conflicting_columns = {
        name: F.lit("mine")
        for name in ("blocked", "pattern", "capture", "host", "at", "period")
    }
    return df.withColumns(
        {"fetched_at": F.timestamp_seconds(F.col("day") * 86_400)} | conflicting_columns
    )


def test_builds_validity_intervals_from_entries(entries):
    day_columns = [
        (F.unix_seconds(bound) / 86_400).cast("int")
        for bound in ("valid_from", "valid_to")
    ]
    assert_same_rows(
        build_validity_intervals(entries)
        .filter("list_name IN ('spam', '')")
        .select("pattern", "action", *day_columns),
        [
            ("bad.example", "block", 10, 100),
            ("bad.example", "block", 400, None),
            ("tie.example", "block", 5, None),
        ],
    )


@pytest.mark.parametrize("period_days", [1, 365])
def test_block_decisions_match_hand_computed_results(captures, entries, period_days):
    result_df = apply_dated_lists(captures, entries, period_days).filter(
        "capture = 'mine'"
    )
    assert_same_rows(
        result_df.select("url", "day", "blocked", "n_active", "pattern"), CAPTURES
    )


def test_empty_lists_block_nothing_and_empty_captures_return_no_rows(captures, entries):
    assert [
        row.blocked for row in apply_dated_lists(captures, entries.limit(0)).collect()
    ] == [False] * len(CAPTURES)
    assert apply_dated_lists(captures.limit(0), entries).collect() == []
