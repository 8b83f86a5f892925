"""Helpers for creating, combining and persisting DataFrames."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hoodscope.session import IntermediateFolder, get_parallelism

_COPIES_PER_CHUNK = 65_536
_cleanup_folders: ContextVar[list[IntermediateFolder]] = ContextVar("discardable")


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage as Parquet and read them back.

    This truncates lineage and tolerates executor loss. It also gives the optimizer accurate size statistics, so Spark
    broadcasts the result when it is below the broadcast threshold and shuffles it otherwise.
    """
    folder = IntermediateFolder(rows.sparkSession)
    rows.write.parquet(folder.path)
    _cleanup_folders.get([]).append(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


@contextmanager
def discarding_steps() -> Iterator[None]:
    """On exit, delete only the intermediate folders that :func:`materialize` wrote inside this context.

    Wrap work that ends in a write, such as one micro-batch, so that a long-running job does not fill shared storage.
    DataFrames that depend on these intermediate results cannot be used afterwards.
    """
    folders: list[IntermediateFolder] = []
    token = _cleanup_folders.set(folders)
    try:
        yield
    finally:
        _cleanup_folders.reset(token)
        for folder in folders:
            folder.discard()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across actions and unpersist on exit. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(0)
        .select(
            *[F.lit(None).cast(field.dataType).alias(field.name) for field in fields]
        )
        .limit(0)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def repeat_rows(rows: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, numbering the copies from 1 in ``index_col``. Counts must be positive.

    The copies are split into chunks and repartitioned first, so a row with a billion copies is written by many tasks.
    """
    chunk_starts = F.sequence(
        F.lit(1).cast("bigint"),
        F.col(count_col),
        F.lit(_COPIES_PER_CHUNK).cast("bigint"),
    )
    chunks = rows.withColumn("_first", F.explode(chunk_starts))
    chunk_end = F.least(F.col("_first") + (_COPIES_PER_CHUNK - 1), F.col(count_col))
    repartitioned = chunks.repartition(
        get_parallelism(rows.sparkSession), *chunks.columns
    )
    return repartitioned.withColumn(
        index_col, F.explode(F.sequence("_first", chunk_end))
    ).drop("_first")
