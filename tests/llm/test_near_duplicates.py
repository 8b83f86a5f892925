"""Tests that near-duplicate groups match a brute-force pairwise comparison."""

from itertools import combinations

import numpy as np
import pytest

from hoodscope.llm import near_duplicates
from hoodscope.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from hoodscope.llm.superminhash import SIGNATURE_SIZE, Banding, compute_signatures
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    ascii_lower,
    documents,
    replace_random_words,
    generate_text,
    split_words,
)


def brute_force_groups(
    texts: list[str], shingle_size: int, threshold_percent: int
) -> list[tuple]:
    tokenized_texts = [split_words(ascii_lower(text)) for text in texts]
    shingle_sets = [
        {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in tokenized_texts
    ]
    groups = list(range(len(texts)))
    for a, b in combinations(groups, 2):
        if shingle_sets[a] and 100 * len(
            shingle_sets[a] & shingle_sets[b]
        ) >= threshold_percent * len(shingle_sets[a] | shingle_sets[b]):
            min_group, max_group = sorted((groups[a], groups[b]))
            groups = [min_group if group == max_group else group for group in groups]
    return [
        (doc_id, len(shingle_sets[doc_id]), group, doc_id == group)
        for doc_id, group in enumerate(groups)
    ]


def signatures_of(sets: np.ndarray) -> np.ndarray:
    return compute_signatures(sets.ravel(), np.arange(len(sets) + 1) * sets.shape[1])


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    elements = np.random.default_rng(0).integers(-(2**62), 2**62, (1000, 40))
    estimates = (
        signatures_of(elements[:, :30]) == signatures_of(elements[:, 10:])
    ).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.65 * 0.25 / SIGNATURE_SIZE


def test_early_stopping_does_not_change_a_signature():
    elements = np.random.default_rng(1).integers(-(2**62), 2**62, (1, 300))
    assert (signatures_of(elements)[0] == signatures_of(elements.T).min(axis=0)).all()


@pytest.mark.parametrize("union", [5, 20, 200])
def test_pairs_at_similarity_threshold_share_lsh_bucket(union):
    banding = Banding.for_similarity(0.8, 1e-6)
    elements = np.random.default_rng(union).integers(-(2**62), 2**62, (2000, union))
    full_set_buckets, subset_buckets = (
        banding.buckets(signatures_of(sets))
        for sets in (elements, elements[:, union // 5 :])
    )
    assert (full_set_buckets == subset_buckets).any(axis=1).all()


def test_groups_match_brute_force_near_threshold(spark, monkeypatch):
    """Check multi-pass grouping of edit chains, variants of an absent original, shared quotes and threshold ties."""
    monkeypatch.setattr(near_duplicates, "PARTNERS_PER_PASS", 12)
    edit_chain = [generate_text("chain", 120)]
    for step in range(25):
        edit_chain.append(replace_random_words(edit_chain[-1], step, 2))
    variants = [
        replace_random_words(generate_text("crowd", 150), seed, 2 + seed % 2)
        for seed in range(120)
    ]
    quotes = [
        f"{generate_text('quote', 100)} {generate_text(seed, 40 - seed)}"
        for seed in range(36)
    ]
    texts = [
        *edit_chain[::2],
        *variants,
        *quotes,
        *edit_chain[1::2],
        generate_text("tie", 14),
        generate_text("tie", 12),
        generate_text("tie", 10),
    ]
    expected = brute_force_groups(texts, 5, 80)
    assert 10 < sum(is_retained for *_, is_retained in expected) < len(texts) - 60
    assert_same_rows(
        group_near_duplicates(documents(spark, enumerate(texts), "kept", "digest")),
        expected,
    )


def test_retains_one_row_per_group_with_null_and_duplicate_rows(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    null_id_text = generate_text(3, 200)
    retained_rows = [
        (1, text),
        (2, other_text),
        (None, null_id_text),
        (4, None),
        (5, None),
        (6, " "),
        (7, " "),
    ]
    duplicate_rows = [
        (1, text),
        (2, replace_random_words(text, 0, 1)),
        (3, text.upper()),
        (None, text),
        (None, null_id_text),
        (4, None),
    ]
    docs_df = documents(spark, retained_rows + duplicate_rows, "copies")
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(deduplicated_df.select("doc_id", "text"), retained_rows)
