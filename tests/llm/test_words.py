"""Tests that batched word splitting and hashing match processing each text individually."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from hoodscope.llm.batches import iter_text_slices
from hoodscope.llm.words import ALPHANUMERIC, Words
from tests.llm.corpora import ascii_lower, edge_case_texts, split_words

TEXTS = st.lists(
    st.text("aB9é😀-_\x00\x1f\x7f \t\n\x0b\u00a0", max_size=40), max_size=6
)


def split(words: Words) -> list[list[str]]:
    strings = words.strings(np.arange(len(words))).to_pylist()
    return [strings[start:stop] for start, stop in zip(words.bounds, words.bounds[1:])]


@settings(deadline=None, database=None)
@given(TEXTS)
def test_word_splitting_matches_reference_regexes(texts):
    array = pa.array(["skipped", *texts])[1:]
    assert split(Words.of(array)) == [split_words(text) for text in texts]
    expected = [
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
        for text in texts
    ]
    assert split(Words.of(array, ALPHANUMERIC, lower=True)) == expected


def test_hashes_are_equal_iff_ngrams_are_equal():
    texts = [text or "" for text in edge_case_texts()] + [
        "aaaaaaaabbbbbbbbcccccccc aaaaaaaaccccccccbbbbbbbb a a\x00"
    ]
    words = Words.of(pa.array(texts))
    strings = [word for text in texts for word in split_words(text)]
    for size in (1, 2, 13):
        starts = np.flatnonzero(words.remaining >= size)
        ngrams = [tuple(strings[start : start + size]) for start in starts]
        hashes = words.window_hashes(size)[starts]
        assert len(set(ngrams)) == len(set(hashes)) == len(set(zip(ngrams, hashes)))


def test_slices_are_bounded_and_never_split_a_text():
    texts = ["a" * size for size in (10, 500, 0, 30, 30, 30, 30, 30, 30, 30, 30)]
    slices = [
        batch["text"].to_pylist()
        for batch in iter_text_slices([pa.record_batch({"text": texts})], 100)
    ]
    assert [text for slice_texts in slices for text in slice_texts] == texts
    assert all(len("".join(slice_texts[1:])) < 100 for slice_texts in slices)
