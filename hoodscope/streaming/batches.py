"""Exactly-once micro-batch processing.

Check-ins and nightly snapshots can arrive months late and must not be dropped, so no watermark could ever evict state
from a state store. State is therefore kept in keyed tables on shared storage instead of on the executors. Spark replays
an unfinished batch with the same batch ID, and each table's commit records the last batch it applied.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from hoodscope.operators.frames import discarding_steps
from hoodscope.sinks.keyed import KeyedTable


def run_stream(
    stream: DataFrame,
    store: str,
    apply_batch: Callable[[DataFrame, int], None],
    every: str | None,
) -> None:
    """Process all available input and return, or keep running at the trigger interval ``every``, e.g. "5 minutes".

    The checkpoint is kept in ``store`` with the job's tables, because their batch IDs must stay in sync.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(discarding_steps()(apply_batch)).trigger(
        **trigger
    )
    writer.option(
        "checkpointLocation", f"{store}/checkpoint"
    ).start().awaitTermination()


def is_batch_committed(table: KeyedTable, batch_id: int) -> bool:
    """Return whether ``table`` has a commit with ``batch=batch_id`` or a later batch."""
    return table.progress("batch", -1) >= batch_id
