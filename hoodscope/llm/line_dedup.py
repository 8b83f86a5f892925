"""Deduplicate lines that appear in many documents, such as cookie notices and signatures."""

from functools import partial

import numpy as np
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoodscope.llm.arrays import concat_ranges
from hoodscope.llm.batches import (
    RecordBatches,
    ColumnBatches,
    map_batches,
    iter_text_slices,
)
from hoodscope.llm.corpus import ROW_KEY, Corpus, quoted_col, columns_except
from hoodscope.llm.spreading import with_group_aggregates
from hoodscope.llm.words import as_bytes
from hoodscope.operators.frames import materialize


def drop_repeated_lines(
    docs: DataFrame,
    min_documents: int = 3,
    min_length: int = 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove lines duplicated across documents, adding ``n_lines`` (before removal) and ``n_dropped`` to each row.

    Texts are split on line feeds, and lines are compared by a 128-bit hash after trimming ASCII whitespace and
    lowercasing ASCII letters. A normalized line of at least ``min_length`` code points that appears in at least
    ``min_documents`` documents is kept only in the document with the largest id.

    A null or empty text counts as one empty line and is returned unchanged. Rows with the same id count as one
    document, but lines are removed based on each row's own text. A row with a null id does not count as a document
    and keeps none of the duplicate lines. Texts are never truncated, empty input gives empty output, and other columns
    pass through unless an output column has the same name.
    """
    corpus = Corpus(docs, id_column, text_column)
    hash_lines = partial(_hash_lines, min_length=min_length)
    lines = materialize(
        map_batches(
            corpus.texts(),
            hash_lines,
            "id long, version long, position int, line binary",
        )
    )
    aggregates = F.count_distinct("id").alias("documents"), F.max("id").alias("keeper")
    duplicates = with_group_aggregates(
        lines, ["line"], "id", *aggregates, where=F.col("documents") >= min_documents
    )
    dropped = duplicates.filter(~F.col("id").eqNullSafe(F.col("keeper")))
    removals = materialize(
        dropped.groupBy(*ROW_KEY).agg(F.collect_set("position").alias("positions"))
    )

    joined, removal = corpus.attach(removals)
    n_lines = (
        F.octet_length(corpus.text)
        - F.octet_length(F.replace(corpus.text, F.lit("\n")))
        + 1
    )
    retained_positions = F.array_except(
        F.sequence(F.lit(0), n_lines - 1), removal["positions"]
    )
    # The outer transform only binds the split result to a variable, so the text is split once rather than per position.
    retained_lines = F.transform(
        F.array(F.split(corpus.text, "\n")),
        lambda doc_lines: F.transform(retained_positions, lambda i: doc_lines[i]),
    )[0]
    text = F.when(removal.isNull(), quoted_col(text_column)).otherwise(
        F.array_join(retained_lines, "\n")
    )
    return joined.select(
        *columns_except(docs, [text_column, "n_lines", "n_dropped"]),
        text.alias(text_column),
        n_lines.cast("long").alias("n_lines"),
        F.coalesce(F.array_size(removal["positions"]), F.lit(0))
        .cast("long")
        .alias("n_dropped"),
    )


def _hash_lines(batches: RecordBatches, min_length: int) -> ColumnBatches:
    for batch in iter_text_slices(batches):
        lines = pc.split_pattern(batch["text"], "\n")
        normalized = pc.ascii_lower(pc.ascii_trim_whitespace(lines.flatten()))
        eligible_indices = np.flatnonzero(
            pc.utf8_length(normalized).to_numpy() >= min_length
        )
        row_indices = pc.list_parent_indices(lines).take(eligible_indices)
        yield {
            "id": batch["id"].take(row_indices),
            "version": batch["version"].take(row_indices),
            "position": concat_ranges(0, pc.list_value_length(lines).to_numpy())[
                eligible_indices
            ],
            "line": [
                xxhash.xxh3_128_digest(line)
                for line in as_bytes(normalized.take(eligible_indices))
            ],
        }
