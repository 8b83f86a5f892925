"""Tests that CLI commands chain through their output directories and that saving a model preserves its scores."""

import os

import pytest
from pyspark.errors import AnalysisException

from hoodscope.llm.cli import main
from hoodscope.llm.language_model import score_documents, train_language_model
from hoodscope.llm.model_files import read_language_model, write_language_model
from hoodscope.llm.queries import TOKENIZER_FILE
from tests.comparison import assert_same_rows
from tests.llm.corpora import documents, generate_text, write_corpus


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr("hoodscope.llm.cli.build_session", lambda: spark)
    return lambda *args: main(list(map(str, args)))


def test_pipeline_extracts_decontaminates_encodes_and_decodes_pages(
    spark, run, tmp_path
):
    pages = [
        (n, f"https://a.example/{n}", f"<div>Welcome</div><p>{generate_text(n, 30)}")
        for n in range(3)
    ]
    write_corpus(tmp_path, pages=pages, benchmark=[(1, generate_text(2, 12))])
    tokenizer_args = "--tokenizer", os.path.join(
        os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    benchmark_args = "--benchmark", tmp_path / "benchmark.parquet"

    run("extract-text", tmp_path / "pages.parquet", tmp_path / "texts")
    run(
        "drop-leaks",
        tmp_path / "texts",
        tmp_path / "clean",
        *benchmark_args,
        "--set",
        "id_column=page_id",
    )
    run("encode", tmp_path / "clean", tmp_path / "tokens", *tokenizer_args)
    run("decode", tmp_path / "tokens", tmp_path / "decoded", *tokenizer_args)
    with pytest.raises(AnalysisException, match="already exists"):
        run("scan-licenses", tmp_path / "texts", tmp_path / "decoded")
    decoded_df = spark.read.parquet(str(tmp_path / "decoded")).select(
        "page_id", "decoded"
    )
    assert_same_rows(decoded_df, [(n, generate_text(n, 30)) for n in range(2)])


def test_saved_model_produces_same_scores(spark, run, tmp_path):
    write_corpus(
        tmp_path, documents=[(n, generate_text(n % 7, 200)) for n in range(20)]
    )
    docs_df = spark.read.parquet(str(tmp_path / "documents.parquet"))
    run("train", tmp_path / "documents.parquet", tmp_path / "model", "--set", "steps=1")
    run(
        "score",
        tmp_path / "documents.parquet",
        tmp_path / "scores",
        "--model",
        tmp_path / "model",
    )
    expected_df = score_documents(docs_df, train_language_model(docs_df, steps=1))
    assert_same_rows(spark.read.parquet(str(tmp_path / "scores")), expected_df)


def test_model_trained_on_empty_corpus_can_be_saved_and_loaded(spark, store):
    write_language_model(
        train_language_model(documents(spark, []), table_bits=10, steps=1), store
    )
    assert score_documents(
        documents(spark, [(1, "a b")]), read_language_model(spark, store)
    ).first()[:3] == (1, 3, 0)
