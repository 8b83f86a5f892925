"""Progress tracking for incremental ingestion of delivered files."""

import uuid
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoodscope.operators.frames import empty_frame, materialize
from hoodscope.sinks.dated import collect_distinct_dates
from hoodscope.sinks.keyed import KeyedTable

_FILE_KEY = ["load_date", "file_name"]
_LEDGER_SCHEMA = "load_date date, file_name string, applied_to bigint"


class PendingDeliveries:
    """Track the files in ``lines`` that are new to ``table`` or have been appended to.

    ``days`` lists their load dates. A day's data may arrive in any number of parts.

    Each table commit references a ledger of every file's high-water mark (its last applied line), so the rows and the
    ledger are updated atomically.
    """

    def __init__(self, table: KeyedTable, lines: DataFrame):
        self._table, self._lines = table, lines
        files_df = lines.groupBy(*_FILE_KEY).agg(F.max("line_no").alias("last_line"))
        offsets_df = files_df.join(self._ledger(), _FILE_KEY, "left").fillna(
            0, "applied_to"
        )
        self._files = materialize(
            offsets_df.filter(F.col("last_line") > F.col("applied_to"))
        )
        self.days = collect_distinct_dates(self._files, "load_date")

    def whole_days(self) -> DataFrame:
        """Return all lines for the load dates that have at least one pending line."""
        return self._lines.filter(F.col("load_date").isin(self.days))

    def new_lines(self, load_date: date) -> DataFrame:
        lines_df = self._lines.filter(F.col("load_date") == load_date).join(
            self._files, _FILE_KEY
        )
        return lines_df.filter(F.col("line_no") > F.col("applied_to")).select(
            *self._lines.columns
        )

    def progress_after(self, *load_dates: date) -> dict[str, str]:
        """Write a new ledger that marks ``load_dates`` as applied, and return the progress metadata referencing it.

        The ledger takes effect only when this metadata is committed with the rows.
        """
        ledger_id = uuid.uuid4().hex
        ledger_df = self._ledger().union(
            self._files.filter(F.col("load_date").isin(*load_dates)).select(
                *_FILE_KEY, "last_line"
            )
        )
        ledger_df.groupBy(*_FILE_KEY).agg(
            F.max("applied_to").alias("applied_to")
        ).write.parquet(self._path(ledger_id))
        return {"ledger": ledger_id}

    def _ledger(self) -> DataFrame:
        spark = self._table.spark
        ledger_id = self._table.progress("ledger")
        return (
            spark.read.schema(_LEDGER_SCHEMA).parquet(self._path(ledger_id))
            if ledger_id
            else empty_frame(spark, _LEDGER_SCHEMA)
        )

    def _path(self, ledger_id: str) -> str:
        return f"{self._table.path}/ledgers/{ledger_id}"
