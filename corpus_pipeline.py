"""Corpus pipeline: quality filtering, line and near-duplicate deduplication, decontamination and tokenization.

Each stage takes the Spark session, the previous stage's output, and the directory of the corpus tables. All stages
but the last return exactly the columns of ``documents`` and drop any others. Empty input produces empty output, and
texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoodscope.llm.bpe import encode_texts
from hoodscope.llm.decontamination import drop_contaminated
from hoodscope.llm.line_dedup import drop_repeated_lines
from hoodscope.llm.near_duplicates import drop_near_duplicates
from hoodscope.llm.quality import calibrate_thresholds, judge_quality
from hoodscope.llm.queries import load_production_tokenizer, read_corpus_table
from hoodscope.operators.frames import materialize

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts. Duplicates get the same result."""
    thresholds = calibrate_thresholds(docs, read_corpus_table(spark, sf_dir, "labels"))
    return judge_quality(docs, thresholds).filter("kept").select(DOCUMENT_COLUMNS)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that appear in three or more documents and recompute ``n_chars``.

    Documents left blank by this step are dropped. Duplicate rows and texts that were already null or empty are kept.
    """
    deduped_df = drop_repeated_lines(docs.select(DOCUMENT_COLUMNS))
    became_blank = (F.col("n_dropped") > 0) & ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    return (
        deduped_df.filter(~became_blank)
        .withColumn("n_chars", F.length("text").cast("long"))
        .select(DOCUMENT_COLUMNS)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate rows and keep the lowest ID per near-duplicate cluster. Texts with no words are not clustered."""
    return drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), shingle_words=5, similarity=0.8
    )


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Null texts and clean duplicates are kept."""
    benchmark_df = read_corpus_table(spark, sf_dir, "benchmark")
    return drop_contaminated(
        docs.select(DOCUMENT_COLUMNS), benchmark_df, window_words=10
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as ``token_ids`` and flag whether it round-trips. A null text produces no tokens."""
    return encode_texts(docs, load_production_tokenizer(), with_decoded=True).select(
        "doc_id",
        "lang",
        "source",
        "n_chars",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trips"),
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("bpe_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
