"""Helpers for comparing results regardless of row order and for running the reference SQL."""

import math
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoodscope.schemas import TABLE_SCHEMAS


def create_lake_database(folder: str) -> duckdb.DuckDBPyConnection:
    """Create an in-memory DuckDB database with a view for each lake table in ``folder``."""
    database = duckdb.connect()
    for table in TABLE_SCHEMAS:
        database.execute(
            f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')"
        )
    return database


def collect_sorted_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Collect the rows as tuples, sorted deterministically by value."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))

    def sort_key(row: tuple) -> list:
        return [
            (
                value is None,
                float(f"{value:.7g}") if isinstance(value, float) else value,
            )
            for value in row
        ]

    return sorted(map(tuple, result), key=sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable[tuple]
) -> None:
    """Assert that both results contain the same rows, including duplicates, in any order.

    Floats are compared to about eight digits. Column names must also match if both results have a schema.
    """
    names = [
        result.schema.names
        for result in (actual, expected)
        if hasattr(result, "schema")
    ]
    assert names[0] == names[-1], f"columns {names[0]} instead of {names[-1]}"
    actual, expected = collect_sorted_rows(actual), collect_sorted_rows(expected)
    for found, wanted in zip(actual, expected):
        assert len(found) == len(wanted) and all(
            map(_values_match, found, wanted)
        ), f"row {found} instead of {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def max_partition_share(result: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = [
        row["count"] for row in result.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-8, abs_tol=1e-7)
    return found == wanted
