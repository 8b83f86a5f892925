"""A Parquet table partitioned by date."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoodscope.sources.filesystem import Location


def collect_distinct_dates(df: DataFrame, column: str) -> list[date]:
    """Return a column's distinct non-null dates, oldest first. At most one row per calendar day is collected."""
    return sorted(row[0] for row in df.select(column).dropna().distinct().collect())


class DatePartitionedTable:
    """A table written in whole date partitions. Rewriting a date overwrites only that partition."""

    def __init__(self, spark: SparkSession, path: str, date_column: str):
        self._spark = spark
        self._root = Location(spark, path)
        self._date_column = date_column
        self._schema = None

    def days(self) -> list[date]:
        """Return the dates of all existing partitions, oldest first, including empty partitions."""
        prefix = f"{self._date_column}="
        return [
            date.fromisoformat(name.removeprefix(prefix))
            for name in self._root.names()
            if name.startswith(prefix)
        ]

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the partitions for ``days``, or all by default. Other partitions are pruned from the scan."""
        if self._schema is None:
            df = self._spark.read.parquet(self._root.path)
        else:
            df = (
                self._spark.read.schema(self._schema)
                .parquet(self._root.path)
                .select(*self._schema.names)
            )
        return (
            df if days is None else df.filter(F.col(self._date_column).isin(list(days)))
        )

    def replace_days(self, df: DataFrame, days: Iterable[date]) -> None:
        """Overwrite the partitions for ``days`` with ``df``. Dates with no rows are written as empty partitions."""
        days = list(days)
        partition_dirs = [self._root / f"{self._date_column}={day}" for day in days]
        files_before = [partition_dir.names() for partition_dir in partition_dirs]
        writer = df.filter(F.col(self._date_column).isin(days)).write.partitionBy(
            self._date_column
        )
        writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(
            self._root.path
        )
        for partition_dir, files in zip(partition_dirs, files_before):
            if partition_dir.names() == files:
                df.drop(self._date_column).limit(0).write.mode("overwrite").parquet(
                    partition_dir.path
                )
        self._schema = df.schema
