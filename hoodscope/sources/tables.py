"""Readers for the lake tables, each stored as a ``<name>.parquet`` file or directory under a common root."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hoodscope.schemas import TABLE_SCHEMAS
from hoodscope.sources.filesystem import Location


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a lake table with its declared schema, preserving column order even if the table is partitioned."""
    schema = StructType.fromDDL(TABLE_SCHEMAS[name])
    return (
        spark.read.schema(schema)
        .parquet(f"{folder}/{name}.parquet")
        .selectExpr(*schema.names)
    )


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, name) for name in names]


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read a lake table as a stream, starting with its existing files."""
    table = Location(spark, f"{folder}/{name}.parquet")
    # The file stream source requires a directory or glob, so use a glob for single-file tables.
    path = f"{folder}/{{{name}}}.parquet" if table.is_file() else table.path
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)
