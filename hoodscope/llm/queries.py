"""Report queries that run each operator with its production parameters on the corpus tables in a folder.

Long outputs are replaced with digests so that two runs can be compared row by row.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoodscope.llm.bpe import BytePairTokenizer, encode_texts
from hoodscope.llm.decontamination import find_contamination
from hoodscope.llm.language_model import score_documents, train_language_model
from hoodscope.llm.licenses import scan_licenses
from hoodscope.llm.line_dedup import drop_repeated_lines
from hoodscope.llm.near_duplicates import group_near_duplicates
from hoodscope.llm.page_differencing import extract_main_text
from hoodscope.llm.quality import calibrate_thresholds, judge_quality
from hoodscope.llm.substring_dedup import drop_repeated_passages

CORPUS_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality int, toxic int",
}
TOKENIZER_FILE = "byte_bpe_50k.json"


def read_corpus_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return spark.read.schema(CORPUS_SCHEMAS[table_name]).parquet(
        f"{folder}/{table_name}.parquet"
    )


def load_production_tokenizer(tokenizer_dir: str | None = None) -> BytePairTokenizer:
    """Load the tokenizer from ``tokenizer_dir``, falling back to the ``TOKENIZER_DIR`` environment variable."""
    return BytePairTokenizer.from_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def language_model_scores_query(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log probability under a model trained on 80% of the corpus."""
    docs = read_corpus_table(spark, folder, "documents")
    is_holdout = (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(1)
    model = train_language_model(docs.filter(~is_holdout))
    return score_documents(docs, model).select(
        "doc_id",
        is_holdout.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def token_round_trip_query(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, folder, "documents")
    return encode_texts(
        docs, load_production_tokenizer(tokenizer_dir), with_decoded=True
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        _list_digest(F.col("token_ids")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_lines_query(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document after deduplicating lines that appear in three or more documents."""
    deduped_df = drop_repeated_lines(
        read_corpus_table(spark, folder, "documents"), min_documents=3, min_length=20
    )
    return deduped_df.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"),
    )


def near_duplicate_groups_query(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group, using a similarity threshold of 0.85 on three-word shingles."""
    return group_near_duplicates(
        read_corpus_table(spark, folder, "documents"), shingle_words=3, similarity=0.85
    )


def main_text_query(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted_df = extract_main_text(read_corpus_table(spark, folder, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted_df.select("page_id", "url", "text", n_chars, "n_template_lines")


def quality_verdicts_query(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and filter result, with thresholds certified per language."""
    docs, labels = (
        read_corpus_table(spark, folder, name) for name in ("documents", "labels")
    )
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    quality_df = judge_quality(docs, calibrate_thresholds(docs, labels))
    return quality_df.select(
        "doc_id", *metric_columns, "base_failed", "kept", failed_rules
    )


def license_labels_query(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's licenses. The four base family labels are reported even when a rule refines them."""
    scanned_df = scan_licenses(read_corpus_table(spark, folder, "documents"))
    base_detections = F.filter(
        "detections", lambda detection: detection["kind"] == "base"
    )
    return scanned_df.select(
        "doc_id",
        "n_words",
        F.size(base_detections).cast("long").alias("n_base"),
        F.array_min(base_detections["start"]).cast("long").alias("first_word"),
        F.array_max(base_detections["start"]).cast("long").alias("last_word"),
        F.array_join(
            F.sort_array(F.array_distinct(base_detections["label"])), ","
        ).alias("base_labels"),
        F.array_join(
            F.sort_array(F.array_union(base_detections["label"], "licenses")), ","
        ).alias("labels"),
        "score",
    )


def benchmark_hits_query(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words in each document are covered by benchmark 10-grams, and which items they match."""
    docs, benchmark = (
        read_corpus_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark, window_words=10).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        _list_digest(F.sort_array(F.col("item_ids").cast("array<string>"))).alias(
            "items_sha256"
        ),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def repeated_passages_query(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document after removing passages of 13 or more words that appear in an earlier document."""
    deduped_df = drop_repeated_passages(
        read_corpus_table(spark, folder, "documents"), min_words=13
    )
    normalized_text = F.trim(
        F.regexp_replace(
            F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
        )
    )
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def _list_digest(items: Column) -> Column:
    return F.sha2(F.array_join(items.cast("array<string>"), ","), 256)
