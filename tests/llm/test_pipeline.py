"""Tests that each corpus pipeline stage removes the bad data it targets and leaves clean documents unchanged."""

import corpus_pipeline
from hoodscope.llm.bpe import decode_tokens
from hoodscope.llm.queries import load_production_tokenizer, read_corpus_table
from hoodscope.operators.frames import materialize
from tests.comparison import assert_same_rows
from tests.llm.corpora import replace_random_words, generate_text, write_corpus

NOTICE = "Subscribe to our newsletter today"
QUESTION = generate_text("question", 12)


def test_every_stage_takes_effect(spark, tmp_path):
    clean = [
        *((n, generate_text(n, 100)) for n in range(150)),
        (None, generate_text("no id", 40_000)),
    ]
    # Synthetic documents that should fail the quality rules.
    low_quality = [
        *((n, generate_text(n, 100).replace(" ", "$$$ ")) for n in range(200, 230)),
        (230, None),
        (231, ""),
    ]
    with_boilerplate = [
        (n, f"{generate_text(n, 100)}\n{NOTICE}") for n in (300, 301, 302)
    ]
    exact_duplicates = [(n, generate_text("triplet", 100)) for n in (310, 311, 312)]
    duplicates_of_clean = [
        clean[0],
        (400, replace_random_words(generate_text(1, 100), 0, 1)),
    ]
    contaminated = [(500, f"{generate_text(500, 100)} {QUESTION}")]
    rows = [
        *clean,
        *low_quality,
        *with_boilerplate,
        *exact_duplicates,
        *duplicates_of_clean,
        *contaminated,
    ]
    labels = [
        (doc_id, quality)
        for quality, group in enumerate((low_quality, clean))
        for doc_id, _ in group
    ]
    corpus_dir = write_corpus(
        tmp_path, documents=rows, labels=labels, benchmark=[(1, QUESTION)]
    )

    docs_df = read_corpus_table(spark, corpus_dir, "documents")
    cumulative_removed = []
    for name, stage in corpus_pipeline.STAGES:
        assert (
            docs_df.dtypes == read_corpus_table(spark, corpus_dir, "documents").dtypes
        ), name
        conflicting_columns_df = docs_df.selectExpr(
            "*", "1 AS kept", "2 AS n_dropped", "3 AS token_ids", "4 AS version"
        )
        docs_df = materialize(stage(spark, conflicting_columns_df, corpus_dir))
        cumulative_removed.append(len(rows) - docs_df.count())
    assert cumulative_removed == [32, 34, 36, 37, 37]

    expected = [
        *clean,
        (300, generate_text(300, 100)),
        (301, generate_text(301, 100)),
        with_boilerplate[-1],
        exact_duplicates[-1],
    ]
    decoded_df = decode_tokens(docs_df, load_production_tokenizer()).select(
        "doc_id", "decoded", "n_chars", "round_trips"
    )
    assert_same_rows(
        decoded_df, [(doc_id, text, len(text), True) for doc_id, text in expected]
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
