"""Run vectorized Python inside Spark tasks on Arrow batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

RecordBatches = Iterable[pa.RecordBatch]
ColumnBatches = Iterator[Mapping[str, Sequence]]

SLICE_BYTES = 1 << 20
MAX_ARROW_BATCH_BYTES = 4 << 20
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_batches(
    df: DataFrame, batch_fn: Callable[[RecordBatches], ColumnBatches], schema: str
) -> DataFrame:
    """Map each partition to any number of rows. ``batch_fn`` yields the columns of ``schema``, keyed by name."""
    _limit_arrow_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: _to_record_batches(batch_fn(batches), arrow_schema), schema
    )


def apply_arrow_udf(
    spark: SparkSession,
    batch_fn: Callable[[RecordBatches], ColumnBatches],
    schema: str,
    **inputs: Column
) -> Column:
    """Compute the columns of ``schema`` from ``inputs``, with one result per row. Other columns stay in the JVM."""
    _limit_arrow_batch_size(spark)
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)

    @F.arrow_udf(return_type)
    def compute_columns(structs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in _to_record_batches(
            batch_fn(map(pa.RecordBatch.from_struct_array, structs)), arrow_schema
        ):
            yield batch.to_struct_array()

    # The generator blocks Catalyst's predicate pushdown, so a downstream filter cannot evaluate the UDF twice.
    return F.inline(
        F.array(
            compute_columns(
                F.struct(*[column.alias(name) for name, column in inputs.items()])
            )
        )
    )


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object together with its class definitions, so executors do not need this package installed."""

    class PickleByValue:
        def __reduce__(self) -> tuple:
            return cloudpickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(PickleByValue())


def iter_text_slices(
    batches: RecordBatches, target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about ``target_bytes`` bytes in the ``text`` column. A single text is never split."""
    for batch in batches:
        if batch.num_rows:
            slice_ids = (
                np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)
                // target_bytes
            )
            for start, stop in pairwise(
                [0, *np.flatnonzero(np.diff(slice_ids)) + 1, batch.num_rows]
            ):
                yield batch.slice(start, stop - start)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array whose i-th list is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _to_record_batches(
    results: ColumnBatches, arrow_schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    def to_typed_array(values: Sequence, data_type: pa.DataType) -> pa.Array:
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    for columns in results:
        yield pa.record_batch(
            [to_typed_array(columns[field.name], field.type) for field in arrow_schema],
            schema=arrow_schema,
        )
        # Workers are reused across tasks, and Arrow would otherwise retain its peak memory on top of NumPy's.
        pa.default_memory_pool().release_unused()


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size if unset. Spark's default suits narrow rows but wastes worker memory on full texts."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, MAX_ARROW_BATCH_BYTES)
