"""Calibrate a filter's strictness with a statistical guarantee on its false rejection rate.

Implements Learn then Test (Angelopoulos et al., 2021). A filter has ``SLACK_LEVELS`` slack levels, and a row's
severity is the minimum slack at which it passes. Each level has the null hypothesis "the false rejection rate exceeds
the limit", which is tested with an exact binomial test on held-out good rows.
"""

import math
from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoodscope.llm.batches import RecordBatches, ColumnBatches, apply_arrow_udf
from hoodscope.operators.frames import materialize
from hoodscope.operators.joins import join_null_safe

SLACK_LEVELS = 100


def binomial_cdf(successes: int, trials: int, probability: float) -> float:
    """Return the exact binomial probability ``P(X <= successes)``."""
    counts = np.arange(1, successes + 1)
    log_ratios = np.log((trials - counts + 1) / counts) + math.log(
        probability / (1 - probability)
    )
    log_terms = trials * math.log1p(-probability) + np.append(0, np.cumsum(log_ratios))
    return min(math.exp(np.logaddexp.reduce(log_terms)), 1.0)


def find_min_certified_slack(
    severity_counts: Mapping[int, int], max_rejection: float, alpha: float
) -> int:
    """Return the minimum certified slack, given good-row counts by severity; ``SLACK_LEVELS`` rejects nothing.

    Uses fixed-sequence testing from lenient to strict, stopping at the first failure. This controls the family-wise
    error rate at ``alpha`` without splitting it across levels.
    """
    trials = sum(severity_counts.values())
    n_rejected = 0
    for slack in reversed(range(SLACK_LEVELS)):
        n_rejected += severity_counts.get(slack + 1, 0)
        if (
            n_rejected > trials * max_rejection
            or binomial_cdf(n_rejected, trials, max_rejection) > alpha
        ):
            return slack + 1
    return 0


def certify_strata(
    good_df: DataFrame, max_rejection: float, confidence: float
) -> DataFrame:
    """Compute each stratum's certified ``slack`` from held-out good rows with ``stratum`` and ``severity`` columns.

    With probability ``confidence``, the false rejection rate is at most ``max_rejection`` in all strata at once:
    the error rate is split across strata (Bonferroni correction). Strata too small to certify are tested together
    as a single row marked ``pooled``, and the guarantee applies to them in aggregate.
    """
    counts_df = materialize(
        good_df.groupBy("stratum", "severity").agg(F.count("*").alias("n"))
    )
    sizes_df = counts_df.groupBy("stratum").agg(F.sum("n").alias("size"))
    min_sample_size = math.log(
        (1 - confidence) / max(sizes_df.count(), 1)
    ) / math.log1p(-max_rejection)
    is_pooled = F.col("size") < min_sample_size
    histogram = F.map_from_entries(F.collect_list(F.struct("severity", "n")))
    histograms_df = materialize(
        join_null_safe(counts_df, sizes_df, ["stratum"])
        .groupBy(
            is_pooled.alias("pooled"),
            F.when(~is_pooled, F.col("stratum")).alias("stratum"),
            "severity",
        )
        .agg(F.sum("n").alias("n"))
        .groupBy("pooled", "stratum")
        .agg(F.sum("n").alias("held_out"), histogram.alias("counts"))
    )
    alpha = (1 - confidence) / max(histograms_df.count(), 1)

    def certify_batches(batches: RecordBatches) -> ColumnBatches:
        for batch in batches:
            histograms = batch["counts"].to_pylist()
            yield {
                "slack": [
                    find_min_certified_slack(dict(counts), max_rejection, alpha)
                    for counts in histograms
                ]
            }

    slack = apply_arrow_udf(
        good_df.sparkSession, certify_batches, "slack int", counts=F.col("counts")
    )
    return materialize(histograms_df.select("pooled", "stratum", "held_out", slack))
