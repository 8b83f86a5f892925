"""A wrapper that gives operators a uniform view of the caller's text DataFrame.

Operators work on a narrow projection with fixed column names and add their output columns at the end, so input
column names cannot collide with internal ones. An output column replaces any input column of the same name.
"""

import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hoodscope.llm.batches import RecordBatches, ColumnBatches, apply_arrow_udf

# Ids may be null or duplicated, so rows are keyed by id and text hash.
ROW_KEY = ("id", "version")


def quoted_col(name: str) -> Column:
    """Return the column with this exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def columns_except(df: DataFrame, names: Iterable[str]) -> list[Column]:
    excluded = {name.lower() for name in names}
    return [quoted_col(name) for name in df.columns if name.lower() not in excluded]


def attach(
    df: DataFrame, results: DataFrame, **keys: Column
) -> tuple[DataFrame, Column]:
    """Left-join ``df`` to ``results``. Return the joined DataFrame and the result struct column (null if unmatched).

    Each keyword maps a join key in ``results`` to the matching expression on ``df``. The join is null-safe.
    """
    result_name = f"finding_{uuid.uuid4().hex}"
    result_col = F.col(result_name)
    join_conditions = [value.eqNullSafe(result_col[key]) for key, value in keys.items()]
    return (
        df.join(
            results.select(F.struct("*").alias(result_name)), join_conditions, "left"
        ),
        result_col,
    )


@dataclass(frozen=True)
class Corpus:
    """A DataFrame with an integer id column and a text column. Null text is treated as an empty string."""

    rows: DataFrame
    id_column: str = "doc_id"
    text_column: str = "text"

    @property
    def id(self) -> Column:
        return quoted_col(self.id_column).cast("long")

    @property
    def text(self) -> Column:
        return F.coalesce(quoted_col(self.text_column), F.lit(""))

    @property
    def version(self) -> Column:
        return F.xxhash64(self.text)

    def texts(self, *extra_cols: Column) -> DataFrame:
        """Select ``id``, ``version``, ``text`` and any extra columns."""
        return self.rows.select(
            self.id.alias("id"),
            self.version.alias("version"),
            self.text.alias("text"),
            *extra_cols,
        )

    def attach(self, results: DataFrame) -> tuple[DataFrame, Column]:
        """Left-join ``results``, which must have one row per ``ROW_KEY``. See :func:`attach`."""
        return attach(self.rows, results, id=self.id, version=self.version)

    def annotate(
        self, func: Callable[[RecordBatches], ColumnBatches], schema: str
    ) -> DataFrame:
        """Add the columns that ``func`` derives from each row's ``text``, without a shuffle."""
        derived = apply_arrow_udf(self.rows.sparkSession, func, schema, text=self.text)
        return self.rows.select(
            *columns_except(self.rows, StructType.fromDDL(schema).names), derived
        )
