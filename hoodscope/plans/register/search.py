"""Keyword search for establishments and their health grades."""

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoodscope.functions.columns import round_for_comparison, prevent_pushdown
from hoodscope.operators.frames import materialize
from hoodscope.operators.ordered import top_k
from hoodscope.plans.inputs import permits
from hoodscope.sources.tables import read_table

DEFAULT_SEARCHES = (
    "cafe zumbrela",
    "Quorvane GRAND terminal",
    "taquería plaza",
    "sushi, bar & patio",
)

_DISPLAY_COLUMNS = ("restaurant_name", "address", "current_grade", "current_demerits")


def search_establishments(
    snapshots: DataFrame, searches: Sequence[str], hits: int = 20
) -> DataFrame:
    """Return the top ``hits`` current permits for each search, ranked by inverse document frequency (IDF).

    Each matching term scores ln(1 + N / n), where n of all N permits have it in their search text. Ties are broken
    by fewest terms in the text, then by lowest permit number. Case, accents, apostrophes and word order are ignored.
    The broadcast weights table has at most one row per term of each search.
    """
    queries = snapshots.sparkSession.createDataFrame(
        pa.table({"search": pa.array(sorted(set(searches)), pa.string())})
    )
    query_terms = materialize(
        queries.select("search", F.explode(_tokenize("search")).alias("word"))
    )
    query_term_array = F.lit([row.word for row in query_terms.collect()]).cast(
        "array<string>"
    )
    tokenized = permits(snapshots, "search_text", *_DISPLAY_COLUMNS).withColumn(
        "words", prevent_pushdown(_tokenize("search_text"))
    )
    term_columns = {
        "n_words": F.size("words"),
        "words": F.array_intersect("words", query_term_array),
    }
    documents = materialize(tokenized.withColumns(term_columns).drop("search_text"))

    postings = documents.withColumn("word", F.explode("words"))
    idf_weights = (
        postings.groupBy("word")
        .agg(F.log1p(documents.count() / F.count("*")).alias("weight"))
        .join(query_terms, "word")
    )
    grouped_matches = postings.join(F.broadcast(idf_weights), "word").groupBy(
        "search", "permit_number", "n_words", *_DISPLAY_COLUMNS
    )
    sort_order = [round_for_comparison("score").desc(), "n_words", "permit_number"]
    top_hits = top_k(
        grouped_matches.agg(F.sum("weight").alias("score")),
        ["search"],
        sort_order,
        hits,
    )
    return top_hits.select(
        "search", "rank", "permit_number", "score", *_DISPLAY_COLUMNS
    )


def _tokenize(column: str) -> Column:
    @F.arrow_udf("string")
    def normalize_nfd(texts: pa.Array) -> pa.Array:
        return pc.utf8_normalize(texts, form="NFD")

    normalized = F.regexp_replace(normalize_nfd(F.lower(column)), r"[\p{M}'’]", "")
    return F.array_distinct(
        F.regexp_extract_all(normalized, F.lit(r"([\p{L}\p{Nd}]+)"))
    )


def search_establishments_query(
    spark: SparkSession,
    folder: str,
    searches: Sequence[str] = DEFAULT_SEARCHES,
    hits: int = 20,
) -> DataFrame:
    """Return the permits that best match each keyword search, with their grades."""
    return search_establishments(
        read_table(spark, folder, "restaurant_snapshot"), searches, hits
    )
