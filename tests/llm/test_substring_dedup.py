"""Tests that seed-and-extend deduplication removes the same words as a brute-force search over all n-grams."""

import random

import pyarrow as pa
import pytest

from hoodscope.llm.substring_dedup import _extract_anchors, drop_repeated_passages
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    documents,
    replace_random_words,
    generate_text,
    split_words,
)


def brute_force_dedup(texts: list[str], ngram_size: int) -> list[list[str]]:
    seen, deduplicated = set(), []
    for words in map(split_words, texts):
        ngrams = [
            tuple(words[i : i + ngram_size]) for i in range(len(words) - ngram_size + 1)
        ]
        duplicate_positions = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(ngram_size)
        }
        deduplicated.append(
            [word for i, word in enumerate(words) if i not in duplicate_positions]
        )
        seen.update(ngrams)
    return deduplicated


@pytest.mark.parametrize("size", [1, 6, 13, 50])
def test_matches_brute_force_when_many_documents_share_anchors(spark, size):
    rng = random.Random(size)
    texts = [" ".join(rng.choices("ab", k=rng.randint(0, 120))) for _ in range(60)]
    texts += [
        replace_random_words(generate_text("story", 300), seed, seed % 12)
        for seed in range(40)
    ]
    rng.shuffle(texts)
    deduplicated_rows = (
        drop_repeated_passages(documents(spark, enumerate(texts)), size)
        .orderBy("doc_id")
        .collect()
    )
    assert [split_words(row.text) for row in deduplicated_rows] == brute_force_dedup(
        texts, size
    )
    for row in deduplicated_rows:
        assert row.n_removed == sum(stop - start for start, stop in row.repeats)
        assert all(stop - start >= size for start, stop in row.repeats)
        assert all(
            span.stop < next_span.start
            for span, next_span in zip(row.repeats, row.repeats[1:])
        )


def test_anchor_repeated_within_texts_keeps_its_key_once_per_slice():
    batch = pa.record_batch(
        {"id": [1, 2], "version": [7, 7], "text": ["la " * 1000] * 2}
    )
    (anchors,) = _extract_anchors([batch], min_words=13)
    assert anchors["diagonal"].null_count == 1
    assert anchors["echoes"][0].as_py() == list(range(1, 988))
    assert list(anchors["id"]) == [1, *[2] * 988]


def test_preserves_whitespace_and_handles_null_and_duplicate_rows(spark):
    rows = [
        (1, "a b c d a b c d"),
        (1, "a b c d a b c d"),
        (2, " x\ty\na  b\nc z\n\nb c d "),
        (2, " x\ty\na  b\nc z\n\nb c d "),
        (2, "c d a x y a"),
        (None, "a b c p q r"),
        (3, "p q r"),
        (4, None),
        (5, ""),
    ]
    deduplicated_df = drop_repeated_passages(
        documents(spark, rows, "n_words", "seeds", "places"), 3
    )
    assert_same_rows(
        deduplicated_df.filter("seeds = 'mine'").select(
            "doc_id", "text", "n_words", "n_removed"
        ),
        [
            *[(1, "a b c d a b c d", 8, 0), (2, " x\ty\nz\n\n", 9, 6)] * 2,
            (2, "x y a", 6, 3),
            (None, "a b c p q r", 6, 0),
            (3, "p q r", 3, 0),
            (4, None, 0, 0),
            (5, "", 0, 0),
        ],
    )
