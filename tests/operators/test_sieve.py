"""Tests that `sift` preserves all rows and has no false negatives, even when the Bloom filter is saturated."""

import pytest

from hoodscope.operators.sieve import BLOCKS, sift
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.rows import make_df


@pytest.mark.parametrize("blocks", [1, 8, BLOCKS])
def test_candidates_include_every_match(spark, blocks):
    keys = [
        (None, None),
        ("a", None),
        (None, -1),
        *[(str(i % 7), i) for i in range(2000)],
    ]
    df = make_df(spark, "name string, number bigint", keys * 2)
    candidates_df, unmatched_df = sift(
        df,
        make_df(spark, "name string, number int", keys[:300]),
        ["name", "number"],
        blocks,
    )
    assert_same_rows(candidates_df.union(unmatched_df), keys * 2)
    assert set(keys[:300]).isdisjoint(collect_sorted_rows(unmatched_df))
    assert (candidates_df.count() == 600) == (blocks == BLOCKS)
