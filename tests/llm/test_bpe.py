"""Tests that BPE token IDs and decoded texts match the ``tokenizers`` library."""

import hashlib
import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hoodscope.llm.bpe import BytePairTokenizer, decode_tokens, encode_texts
from hoodscope.llm.queries import (
    TOKENIZER_FILE,
    load_production_tokenizer,
    token_round_trip_query,
)
from tests.comparison import assert_same_rows
from tests.llm.corpora import create_corpus_database, documents, edge_case_texts

FRAGMENTS = [
    *"'stdmlS  \n\t\u00a0\u3000\x1c\x85\x001²Ⅷ.!é中😀\u0301",
    "re",
    "ve",
    "'l",
    "aa",
    "<|endoftext|>",
    "<|end",
]


@pytest.fixture(scope="module")
def tokenizer() -> BytePairTokenizer:
    return load_production_tokenizer()


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def encode_with_library(library: Tokenizer, texts: list[str | None]) -> list[list[int]]:
    return [
        encoded.ids
        for encoded in library.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_token_ids_match_library_for_arbitrary_text(tokenizer, library, texts):
    assert tokenizer.encode(
        pa.record_batch({"text": texts})
    ).to_pylist() == encode_with_library(library, texts)


def test_sample_report_digests_match_library(spark, lake, library):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    doc_ids, texts = zip(
        *create_corpus_database(lake)
        .sql("SELECT doc_id, text FROM documents")
        .fetchall()
    )
    expected = [
        (
            doc_id,
            len(token_ids),
            sha256_hex(",".join(map(str, token_ids))),
            sha256_hex(library.decode(token_ids, skip_special_tokens=False)),
        )
        for doc_id, token_ids in zip(doc_ids, encode_with_library(library, texts))
    ]
    assert_same_rows(token_round_trip_query(spark, lake), expected)


def test_edge_case_rows_round_trip_exactly(spark, tokenizer, library):
    rows = [*enumerate(edge_case_texts()), (None, "a<|endoftext|> b"), (4, "one")]
    encoded_df = encode_texts(documents(spark, rows, "token_ids", "decoded"), tokenizer)
    expected_ids = encode_with_library(library, [text for _, text in rows])
    expected = [
        (doc_id, token_ids, text or "")
        for (doc_id, text), token_ids in zip(rows, expected_ids)
    ]
    assert_same_rows(
        decode_tokens(encoded_df, tokenizer).select("doc_id", "token_ids", "decoded"),
        expected,
    )


def test_tolerates_invalid_token_ids_and_bytes(spark, tokenizer, library):
    truncated_ids = encode_with_library(library, ["😀"])[0][:1]
    tokens_df = spark.createDataFrame(
        [(1, None), (2, [64, None, -1, 10**6, 65]), (3, truncated_ids)],
        "n int, token_ids array<int>",
    )
    assert_same_rows(
        decode_tokens(tokens_df, tokenizer).drop("token_ids"),
        [(1, ""), (2, "ab"), (3, library.decode(truncated_ids))],
    )
    # Synthetic text containing an invalid UTF-8 byte.
    invalid_utf8_df = spark.sql("SELECT cast(X'61FF62' AS string) AS text")
    assert (
        encode_texts(invalid_utf8_df, tokenizer, with_decoded=True)
        .select("decoded")
        .first()[0]
        == "a\ufffdb"
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairTokenizer.from_file(
            Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
