"""Helpers for building small test corpora. All texts, pages and labels are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoodscope.llm.queries import CORPUS_SCHEMAS

# Names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMN_NAMES = (
    "id",
    "version",
    "position",
    "positions",
    "salt",
    "row",
    "node",
    "word",
    "stratum",
    "a.b",
    "c`d",
)

_ARROW_TYPES = {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}


def generate_text(seed: object, n_words: int) -> str:
    """Generate ``n_words`` random words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("aeioubdklmnrst", k=rng.randint(3, 9)))
        for _ in range(n_words)
    )


def replace_random_words(text: str, seed: object, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced by new ones."""
    words = text.split(" ")
    for position in random.Random(str(seed)).sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def edge_case_texts() -> list[str | None]:
    long_text = generate_text("long", 30_000)
    passage = generate_text("passage", 40)
    return [
        *(
            None,
            "",
            " \t\n\x0b\x0c\r ",
            "\n\n",
            "one",
            "ONE",
            "one two",
            " One\ttwo\n",
            "two one",
            "a\x00b \x00",
        ),
        *(
            "no\u00a0break\u2003here \x1c\x85",
            "İSTANBUL Straße ΟΔΟΣ 😀 中文",
            "i\u0307stanbul straße οδος 😀 中文",
        ),
        *("x" * 200_000, "x" * 199_999 + "y", "la " * 3000, "la " * 14, "la di " * 500),
        *(
            long_text,
            replace_random_words(long_text, 1, 20),
            passage,
            passage,
            passage.upper(),
            f"{passage}\r\n{generate_text('tail', 60)}\n{passage}",
        ),
    ]


def documents(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    *extra_columns: str,
) -> DataFrame:
    """Build a multi-partition DataFrame of (doc_id, text) rows, with extra columns to expose name collisions."""
    docs_df = spark.createDataFrame(
        table("doc_id long, text string", rows)
    ).repartition(3)
    return docs_df.select(
        "*",
        *[
            F.lit("mine").alias(name)
            for name in (*CONFLICTING_COLUMN_NAMES, *extra_columns)
        ],
    )


def table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from the rows, filling missing trailing fields with null."""
    fields = {
        name: _ARROW_TYPES[type_name]
        for name, type_name in map(str.split, schema.split(", "))
    }
    return pa.Table.from_pylist(
        [dict(zip(fields, row)) for row in rows], pa.schema(fields)
    )


def write_corpus(corpus_dir: Path, **tables: Iterable[Sequence]) -> str:
    for name, schema in CORPUS_SCHEMAS.items():
        pq.write_table(
            table(schema, tables.get(name, [])), corpus_dir / f"{name}.parquet"
        )
    return str(corpus_dir)


def create_corpus_database(corpus_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in CORPUS_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{corpus_dir}/{name}.parquet')"
        )
    return connection
