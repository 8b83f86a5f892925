"""Text quality rules with thresholds learned from labels and a guaranteed bound on the false rejection rate."""

import string
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoodscope.llm.arrays import GOLDEN_RATIO_64, interval_mask
from hoodscope.llm.batches import RecordBatches, ColumnBatches, iter_text_slices
from hoodscope.llm.corpus import Corpus, attach, quoted_col, columns_except
from hoodscope.llm.risk_control import SLACK_LEVELS, certify_strata
from hoodscope.llm.spreading import bloom_prefilter
from hoodscope.llm.words import Words, as_bytes
from hoodscope.operators.frames import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_NGRAM_SIZE = 3

# Signals are ratios, stored as fixed-point integers with this scale.
RATIO_SCALE = 1000
# Cost of rejecting a good document relative to keeping a bad one, used when proposing cutoffs.
GOOD_DOCUMENT_WEIGHT = 20

_SYMBOLS = "#*$%&|<>"
_CHARACTER_COUNTS = {
    "word_chars": bytes(
        byte
        for byte in range(256)
        if not bytes([byte]).isspace() and byte & 0xC0 != 0x80
    ),
    "n_symbols": _SYMBOLS.encode(),
    "n_punctuation": "".join(
        char for char in string.punctuation if char not in _SYMBOLS
    ).encode(),
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
}
METRIC_COLUMNS = (
    "n_words",
    *_CHARACTER_COUNTS,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

# Each rule is the (numerator, denominator) of a ratio that is high in low-quality text.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "punctuation": ("n_punctuation", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "digits": ("n_digits", "word_chars"),
    "short_words": ("n_words", "word_chars"),
    "long_words": ("word_chars - n_words", "word_chars"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
}


@dataclass(frozen=True)
class QualityThresholds:
    """The strictest ``cutoffs`` of the active rules, and the ``slack`` that relaxes them in each of the ``strata``."""

    cutoffs: Mapping[str, int]
    stratum_column: str
    strata: DataFrame
    pooled_slack: int


def compute_text_metrics(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add the ``METRIC_COLUMNS`` and a ``base_failed`` flag to every row.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. ``n_lines`` counts non-blank
    lines, and ``n_dup_lines`` those that duplicate an earlier line. ``n_repeat_words`` counts the words covered by
    any trigram that occurs more than once in the text. A text fails the base check if it has fewer than 50 words or
    more than half of them are in repeated trigrams.
    """
    schema = ", ".join(f"{name} long" for name in METRIC_COLUMNS)
    metrics_df = Corpus(docs, text_column=text_column).annotate(
        _compute_batch_metrics, schema
    )
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return metrics_df.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | too_repetitive
    )


def calibrate_thresholds(
    docs: DataFrame,
    labels: DataFrame,
    stratum_column: str = "lang",
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
    holdout_fraction: float = 0.7,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> QualityThresholds:
    """Learn thresholds from all labelled documents that pass the base check. ``labels`` has the id and a ``quality``.

    The training split proposes a cutoff per rule. The holdout split certifies how far the cutoffs must be relaxed in
    each stratum so that, with probability ``confidence``, the combined rules reject at most ``max_false_rejection``
    of the good documents in every stratum. Duplicate texts count once and fall in the same split.

    A quality of 0 is bad and any other value is good. Labels with a null id or quality are ignored, and conflicting
    labels resolve to good. Null is treated as a regular stratum. With too few labels, or none, nothing can be
    certified and the rules reject nothing.
    """
    if not all(
        0 < fraction < 1
        for fraction in (max_false_rejection, confidence, holdout_fraction)
    ):
        raise ValueError(
            "The false rejection, the confidence and the holdout share must lie between 0 and 1."
        )
    labels_df = labels.select(
        quoted_col(id_column).cast("long").alias("id"),
        (F.col("quality") != 0).alias("good"),
    )
    labels_df = labels_df.dropna().groupBy("id").agg(F.bool_or("good").alias("good"))
    texts_df = Corpus(docs, id_column, text_column).texts(
        quoted_col(stratum_column).cast("string").alias("stratum")
    )
    metrics_df = compute_text_metrics(
        bloom_prefilter(texts_df, F.xxhash64("id"), labels_df.select(F.xxhash64("id")))
    )
    examples_df = materialize(
        metrics_df.filter(~F.col("base_failed"))
        .join(labels_df, "id")
        .groupBy("version", "stratum", *METRIC_COLUMNS)
        .agg(F.bool_or("good").alias("good"))
    )

    is_holdout = F.pmod("version", F.lit(1000)) < 1000 * holdout_fraction
    cutoffs = _propose_cutoffs(examples_df.filter(~is_holdout))
    good_df = examples_df.filter(is_holdout & F.col("good")).select(
        "stratum", _severity(cutoffs).alias("severity")
    )
    strata_df = certify_strata(good_df, max_false_rejection, confidence)
    pooled_row = strata_df.filter("pooled").first()
    return QualityThresholds(
        cutoffs,
        stratum_column,
        strata_df,
        pooled_row["slack"] if pooled_row else SLACK_LEVELS,
    )


def judge_quality(
    docs: DataFrame, thresholds: QualityThresholds, text_column: str = "text"
) -> DataFrame:
    """Add the columns from :func:`compute_text_metrics`, plus ``failed_rules`` and ``kept``, to every row.

    A document is kept if it passes the base check and no signal exceeds its stratum's cutoff; ties pass. Strata with
    few or no labels use the pooled cutoffs. Null or empty text has no words and fails the base check. Each row is
    evaluated independently and in full, regardless of length or duplicates. Empty input returns no rows, and other
    columns pass through unless an output column has the same name.
    """
    metrics_df = compute_text_metrics(docs, text_column)
    stratum = quoted_col(thresholds.stratum_column).cast("string")
    joined_df, calibration = attach(
        metrics_df, thresholds.strata.filter("NOT pooled"), stratum=stratum
    )
    slack = F.coalesce(calibration["slack"], F.lit(thresholds.pooled_slack))
    rule_checks = [
        F.when(_severity({rule: cutoff}) > slack, rule)
        for rule, cutoff in thresholds.cutoffs.items()
    ]
    failed_rules = F.array_compact(F.array(*rule_checks).cast("array<string>"))
    is_kept = ~F.col("base_failed") & (_severity(thresholds.cutoffs) <= slack)
    passthrough_columns = columns_except(metrics_df, ["failed_rules", "kept"])
    return joined_df.select(
        *passthrough_columns, failed_rules.alias("failed_rules"), is_kept.alias("kept")
    )


def _signal(rule: str) -> Column:
    numerator, denominator = RULES[rule]
    return F.expr(f"({numerator}) * {RATIO_SCALE} DIV greatest({denominator}, 1)")


def _severity(cutoffs: Mapping[str, int]) -> Column:
    """Return the minimum slack a text needs to pass. Cutoffs relax to a ratio of 1 in ``SLACK_LEVELS`` equal steps."""
    required_slacks = [
        F.ceil((_signal(rule) - cutoff) * SLACK_LEVELS / (RATIO_SCALE - cutoff))
        for rule, cutoff in cutoffs.items()
    ]
    return F.array_max(F.array(F.lit(0), *required_slacks)).cast("int")


def _propose_cutoffs(examples_df: DataFrame) -> dict[str, int]:
    """Return the median gain-maximizing cutoff for each rule that can achieve a positive gain."""
    signals_df = examples_df.select(
        "good", F.posexplode(F.array(*map(_signal, RULES))).alias("rule", "step")
    )
    gain = F.sum(F.when(F.col("good"), -GOOD_DOCUMENT_WEIGHT).otherwise(1))
    gains = np.zeros((len(RULES), RATIO_SCALE + 1), np.int64)
    for rule, step, step_gain in signals_df.groupBy("rule", "step").agg(gain).collect():
        gains[rule, step] = step_gain
    cutoffs = {}
    for rule, rule_gains in zip(RULES, gains):
        cutoff_gains = rule_gains.sum() - rule_gains.cumsum()
        best_cutoffs = np.flatnonzero(cutoff_gains == cutoff_gains.max())
        if cutoff_gains.max() > 0:
            cutoffs[rule] = int(best_cutoffs[len(best_cutoffs) // 2])
    return cutoffs


def _compute_batch_metrics(batches: RecordBatches) -> ColumnBatches:
    ignored_bytes = {
        name: bytes(set(range(256)) - set(counted))
        for name, counted in _CHARACTER_COUNTS.items()
    }
    for batch in iter_text_slices(batches):
        texts, words = as_bytes(batch["text"]), Words.of(batch["text"])
        lines_per_text = [
            [line for line in text.split(b"\n") if line.strip()] for text in texts
        ]
        yield {
            name: [len(text.translate(None, ignored)) for text in texts]
            for name, ignored in ignored_bytes.items()
        } | {
            "n_words": words.counts,
            "n_lines": [len(lines) for lines in lines_per_text],
            "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_text],
            "n_repeat_words": _count_repeat_words(words),
        }


def _count_repeat_words(words: Words) -> np.ndarray:
    starts = np.flatnonzero(words.remaining >= REPEAT_NGRAM_SIZE)
    ngram_hashes = (
        words.window_hashes(REPEAT_NGRAM_SIZE) + words.owners * GOLDEN_RATIO_64
    )[starts]
    order = np.argsort(ngram_hashes)
    duplicate_indices = np.flatnonzero(np.diff(ngram_hashes[order]) == 0)
    repeat_starts = starts[order[np.append(duplicate_indices, duplicate_indices + 1)]]
    return words.count_per_text(
        interval_mask(repeat_starts, repeat_starts + REPEAT_NGRAM_SIZE, len(words))
    )
