"""Tests for exact token counts, normalized probabilities and held-out improvement over the unigram baseline."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from hoodscope.llm.language_model import score_documents, train_language_model
from hoodscope.llm.maxent import (
    OUTCOMES,
    FEATURE_TEMPLATES,
    MaxEnt,
    TokenSequences,
    WordTree,
)
from hoodscope.llm.queries import language_model_scores_query
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    ascii_lower,
    create_corpus_database,
    documents,
    edge_case_texts,
    split_words,
)


def reference_tokenize(text: str | None) -> list[str | None]:
    return [*split_words(ascii_lower(text)), None]


def brute_force_scores(train_rows: list[tuple], eval_rows: list[tuple]) -> list[tuple]:
    unigram_counts = Counter(
        token for _, text in train_rows for token in reference_tokenize(text)
    )
    smoothed_total = unigram_counts.total() + 0.5 * (len(unigram_counts) + 1)
    counts_per_doc = [
        (doc_id, [unigram_counts[token] for token in reference_tokenize(text)])
        for doc_id, text in eval_rows
    ]
    return [
        (
            doc_id,
            len(counts),
            sum(map(bool, counts)),
            sum(math.log10((count + 0.5) / smoothed_total) for count in counts),
        )
        for doc_id, counts in counts_per_doc
    ]


def test_skip_feature_learns_non_adjacent_dependency_and_probabilities_sum_to_one():
    word_pairs = np.random.default_rng(0).integers(0, 200, (60_000, 2))
    token_ids = np.column_stack([word_pairs, word_pairs[:, 0] + 500])
    positions = np.tile([0, 1, 2], len(word_pairs))
    model = MaxEnt.from_unigrams(np.ones(OUTCOMES), FEATURE_TEMPLATES, 16)
    model.learn(
        TokenSequences(token_ids.ravel(), token_ids.ravel(), positions),
        np.zeros(1 << 16),
        1.0,
    )
    all_completions = np.array(
        [[7, 333, outcome] for outcome in range(OUTCOMES)]
    ).ravel()
    eval_sequences = TokenSequences(
        all_completions, all_completions, positions[: 3 * OUTCOMES]
    )
    probabilities = 10 ** model.log10_probabilities(eval_sequences)[2::3]
    assert probabilities.sum() == pytest.approx(1, abs=1e-5)
    assert probabilities[507] > 0.5


def test_rare_words_sharing_an_outcome_predict_different_next_words():
    first_words = np.random.default_rng(0).integers(0, 20, 20_000)
    words, outcomes = (
        np.column_stack([first_column, first_words + 500]).ravel()
        for first_column in (first_words, 0 * first_words)
    )
    sequences = TokenSequences(words, outcomes, np.tile([0, 1], len(first_words)))
    model = MaxEnt.from_unigrams(np.ones(OUTCOMES), FEATURE_TEMPLATES, 16)
    model.learn(sequences, np.zeros(1 << 16), 1.0)
    assert (10 ** model.log10_probabilities(sequences)[1::2]).min() > 0.5


@pytest.mark.parametrize("settings", [{}, {"broadcast_tokens": 3}])
def test_context_distinguishes_rare_words_with_same_suffix(spark, settings):
    # Synthetic corpus: 600 filler words, each more frequent than the rare words in the phrases.
    filler = [" ".join(f"w{i}" for i in range(600))] * 130
    seen_phrases = ["hong kong", "sing song", "xaab of ping", "yaab of ring"]
    swapped_phrases = ["hong song", "sing kong", "xaab of ring", "yaab of ping"]
    train_df = documents(spark, list(enumerate(filler + seen_phrases * 120))).coalesce(
        1
    )
    model = train_language_model(train_df, steps=1, **settings)
    scored_df = score_documents(
        documents(spark, list(enumerate(seen_phrases + swapped_phrases))),
        model,
        **settings,
    )
    scores = np.array([row.score for row in sorted(scored_df.collect())])
    assert (scores[:4] > scores[4:] + 0.3).all()


def test_deep_tree_probabilities_initialize_from_masses_and_sum_to_one():
    vocab_size = 80_000
    bounds = np.append(np.arange(OUTCOMES), vocab_size)
    tree = WordTree(
        bounds, np.array([0, 1100, 9000, vocab_size]), np.array([40.5, 2.5, 1.5])
    )
    model = MaxEnt.from_tree(tree, FEATURE_TEMPLATES, 16)
    words = np.arange(vocab_size)
    eval_sequences = tree.sequences(
        np.column_stack([np.full(vocab_size, 7), words]).ravel(),
        np.tile([0, 1], vocab_size),
    )
    masses = tree.masses_of(words)
    np.testing.assert_allclose(
        10 ** model.log10_probabilities(eval_sequences)[1::2],
        masses / masses.sum(),
        rtol=1e-4,
    )
    model.learn(
        tree.sequences(np.tile([7, vocab_size - 2], 20_000), np.tile([0, 1], 20_000)),
        np.zeros(1 << 16),
        1.0,
    )
    probabilities = 10 ** model.log10_probabilities(eval_sequences)[1::2]
    assert probabilities.sum() == pytest.approx(1, abs=1e-5)
    assert probabilities[vocab_size - 2] > 0.5


def test_weight_table_grows_with_feature_count(spark):
    texts = [" ".join(map(str, range(vocab_size))) for vocab_size in (10, 30_000)]
    small_model, large_model = (
        train_language_model(documents(spark, [(1, text)]), steps=0) for text in texts
    )
    assert (
        len(small_model.maxent.weights) < 6 * 30_000 <= len(large_model.maxent.weights)
    )


def test_sample_counts_are_exact_and_model_beats_baseline_on_held_out_documents(
    spark, lake
):
    rows = (
        create_corpus_database(lake)
        .sql("SELECT doc_id, text FROM documents")
        .fetchall()
    )
    train_rows = [row for row in rows if zlib.crc32(str(row[0]).encode()) % 5 != 1]
    report = language_model_scores_query(spark, lake).toArrow()
    assert_same_rows(
        report.select(["doc_id", "n_tokens", "n_known", "base_score"]),
        brute_force_scores(train_rows, rows),
    )
    scores = report.to_pandas()
    assert set(scores.train_tokens) == {
        sum(len(reference_tokenize(text)) for _, text in train_rows)
    }
    assert set(scores.doc_id[~scores.held_out]) == {doc_id for doc_id, _ in train_rows}
    assert (scores.score > scores.base_score)[scores.held_out].mean() > 0.9


def test_scores_edge_case_rows_regardless_of_broadcast_limit(spark):
    rows = [*enumerate(edge_case_texts()), (None, "one two"), (4, "one"), (4, "two")]
    model = train_language_model(documents(spark, rows[::2]), table_bits=10, steps=1)
    docs_df = documents(spark, rows, "score", "rare")
    scores = score_documents(docs_df, model).toArrow()
    assert_same_rows(scores.drop_columns("score"), brute_force_scores(rows[::2], rows))
    assert all(-math.inf < score < 0 for score in scores["score"].to_pylist())
    assert_same_rows(score_documents(docs_df, model, broadcast_tokens=3), scores)


def test_all_tokens_are_out_of_vocabulary_with_empty_training_set(spark):
    model = train_language_model(documents(spark, []), table_bits=10, steps=1)
    (row,) = score_documents(documents(spark, [(1, "a b")]), model).collect()
    assert row[:4] == (1, 3, 0, 0) and -math.inf < row.score < 0
