"""Tests that certified thresholds meet their risk guarantee and reject held-out low-quality documents."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from hoodscope.llm.quality import calibrate_thresholds, judge_quality
from hoodscope.llm.queries import read_corpus_table
from hoodscope.llm.risk_control import (
    SLACK_LEVELS,
    binomial_cdf,
    certify_strata,
    find_min_certified_slack,
)
from tests.comparison import assert_same_rows
from tests.llm.corpora import documents, generate_text


@pytest.mark.parametrize("successes, trials", [(0, 59), (3, 200), (40, 500), (10, 10)])
def test_binomial_cdf_matches_sum_of_pmf(successes, trials):
    terms = [
        math.comb(trials, count) * 0.05**count * 0.95 ** (trials - count)
        for count in range(successes + 1)
    ]
    assert binomial_cdf(successes, trials, 0.05) == pytest.approx(sum(terms))


def test_certifying_five_percent_risk_requires_59_good_rows():
    assert (
        find_min_certified_slack({0: 59}, 0.05, 0.05),
        find_min_certified_slack({0: 58}, 0.05, 0.05),
    ) == (0, SLACK_LEVELS)


def test_false_certification_rate_is_within_bound():
    """Severities are uniform, so a slack of s has a true rejection rate of 100 - s percent."""
    samples = np.random.default_rng(0).integers(1, SLACK_LEVELS + 1, (1000, 300))
    slacks = np.array(
        [
            find_min_certified_slack(Counter(sample.tolist()), 0.099, 0.1)
            for sample in samples
        ]
    )
    assert 0.02 < (slacks <= 90).mean() <= 0.1
    assert np.median(slacks) <= 94


def test_certifies_strata_separately_with_correction_and_pools_small_strata(spark):
    rows = (
        [("clean", 0)] * 200
        + [(None, 0)] * 150
        + [(None, 30)] * 50
        + [("a", 0)] * 60
        + [("b", 7)] * 60
    )
    strata_df = certify_strata(
        spark.createDataFrame(rows, "stratum string, severity int"), 0.05, 0.95
    )
    assert_same_rows(
        strata_df,
        [(False, "clean", 200, 0), (False, None, 200, 30), (True, None, 120, 7)],
    )


def test_accuracy_on_held_out_labels(spark, large_lake):
    docs_df, labels_df = (
        read_corpus_table(spark, large_lake, name) for name in ("documents", "labels")
    )
    thresholds = calibrate_thresholds(docs_df, labels_df.filter("doc_id % 2 = 0"))
    held_out_df = judge_quality(
        docs_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id"), thresholds
    ).filter("NOT base_failed")
    pass_rates = dict(
        held_out_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.05


def test_handles_edge_case_rows_and_labels(spark):
    # The uppercase texts are synthetic low-quality documents.
    rows = [
        (n, generate_text(n, 60).upper() if n < 40 else generate_text(n, 60))
        for n in range(200)
    ]
    labels = [(n, int(n >= 40)) for n in range(200)] + [
        (50, 0),
        (50, 1),
        (None, 0),
        (60, None),
        (999, 0),
    ]
    labels = spark.createDataFrame(labels, "doc_id long, quality int")
    docs_df = documents(spark, rows, "kept", "n_words", "good").withColumn(
        "lang", F.lit(None).cast("string")
    )
    edge_cases = [
        (1, None),
        (2, ""),
        (None, generate_text("x", 50)),
        (3, generate_text("x", 49)),
        *[(4, generate_text("x", 50).upper())] * 2,
    ]
    edge_cases_df = documents(spark, edge_cases, "kept", "n_words").withColumn(
        "lang", F.lit(None).cast("string")
    )
    assert_same_rows(
        judge_quality(edge_cases_df, calibrate_thresholds(docs_df, labels)).select(
            "doc_id", "base_failed", "kept", "failed_rules"
        ),
        [
            *[(n, True, False, []) for n in (1, 2, 3)],
            (None, False, True, []),
            *[(4, False, False, ["capitals"])] * 2,
        ],
    )
    unlabeled_df = judge_quality(
        edge_cases_df, calibrate_thresholds(docs_df, labels.limit(0))
    )
    assert all(row.kept != row.base_failed for row in unlabeled_df.collect())
