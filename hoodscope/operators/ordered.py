"""Order-dependent computations per key that avoid sending all of a key's rows to one task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoodscope.functions.columns import ColumnOrName
from hoodscope.functions.times import to_period_index
from hoodscope.operators.frames import materialize, union_all
from hoodscope.operators.joins import join_null_safe
from hoodscope.operators.sieve import sift
from hoodscope.operators.skew import ROWS_PER_KEY, HotKeys

Aggregate = Callable[[ColumnOrName], Column]

_PRECEDING_ROWS = (Window.unboundedPreceding, -1)
_VALUE_BITS_PER_BUCKET = 21


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    block: Column,
    **earlier: tuple[Aggregate, str],
) -> DataFrame:
    """Add running aggregates over the preceding rows of each key. They are null for a key's first row.

    Each keyword argument maps an output column to ``(aggregate, column)``, where the aggregate is ``F.sum``, ``F.min``
    or ``F.max``. ``block`` splits the rows into contiguous ranges and must be non-decreasing in ``order``. Each block
    is a separate window partition, seeded with one carry-over row that aggregates all earlier blocks. For any key, a
    task therefore processes at most one block, or one row per block.
    """
    blocked = df.withColumn("_block", block)
    preceding_blocks = (
        Window.partitionBy(*keys).orderBy("_block").rowsBetween(*_PRECEDING_ROWS)
    )
    carry_over = (
        blocked.groupBy(*keys, "_block")
        .agg(*[agg_fn(col).alias(name) for name, (agg_fn, col) in earlier.items()])
        .withColumns(
            {
                name: agg_fn(name).over(preceding_blocks)
                for name, (agg_fn, _) in earlier.items()
            }
        )
    )
    data_rows = blocked.withColumns(
        {"_is_row": F.lit(True)}
        | {name: F.col(col) for name, (_, col) in earlier.items()}
    )
    preceding_rows = (
        Window.partitionBy(*keys, "_block")
        .orderBy("_is_row", *order)
        .rowsBetween(*_PRECEDING_ROWS)
    )
    return (
        union_all([data_rows, carry_over])
        .withColumns(
            {
                name: agg_fn(name).over(preceding_rows)
                for name, (agg_fn, _) in earlier.items()
            }
        )
        .filter("_is_row")
        .drop("_block", "_is_row")
    )


def with_as_of_aggregates(
    df: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    time_col: str,
    inclusive: bool,
    rows_per_key: int = ROWS_PER_KEY,
    **earlier: tuple[Aggregate, str],
) -> DataFrame:
    """Add point-in-time aggregates over each key's ``history`` before ``time_col``, or up to it if ``inclusive``.

    Avoids a range join by unioning the rows with the history and applying a single window. For hot keys, only the
    distinct query times are unioned, and :func:`with_running_aggregates` processes them one period per block.
    ``history`` should have one row per key and time.
    """
    history = history.select(
        *keys, time_col, *[F.col(col).alias(name) for name, (_, col) in earlier.items()]
    )
    aggregates = {name: (agg_fn, name) for name, (agg_fn, _) in earlier.items()}
    order = [
        time_col,
        F.asc_nulls_first("_asked") if inclusive else F.asc_nulls_last("_asked"),
    ]

    def tag_and_union(queries: DataFrame, events: DataFrame) -> DataFrame:
        return union_all([queries.withColumn("_asked", F.lit(True)), events])

    def aggregate_in_window(queries: DataFrame, events: DataFrame) -> DataFrame:
        preceding_rows = (
            Window.partitionBy(*keys).orderBy(*order).rowsBetween(*_PRECEDING_ROWS)
        )
        agg_exprs = {
            name: agg_fn(name).over(preceding_rows)
            for agg_fn, name in aggregates.values()
        }
        return (
            tag_and_union(queries, events)
            .withColumns(agg_exprs)
            .filter("_asked")
            .drop("_asked")
        )

    def aggregate_by_period(queries: DataFrame, events: DataFrame) -> DataFrame:
        times = queries.select(*keys, time_col).distinct()
        aggregated = with_running_aggregates(
            tag_and_union(times, events),
            keys,
            order,
            to_period_index(time_col),
            **aggregates,
        )
        return join_null_safe(
            queries, aggregated.filter("_asked").drop("_asked"), [*keys, time_col]
        )

    hot_keys = HotKeys.of(tag_and_union(df, history), keys, rows_per_key)
    return hot_keys.route(
        df, history, ordinary=aggregate_in_window, hot=aggregate_by_period
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number per key, sorted by ``order``, whose values may be arbitrarily skewed.

    Range partitions serve as the blocks. They are materialized first because their boundaries are sampled and could
    change on recomputation.
    """
    ranged = df.repartitionByRange(*keys, *order).withColumns(
        {"_range": F.spark_partition_id(), "_one": F.lit(1)}
    )
    counted = with_running_aggregates(
        materialize(ranged), keys, order, F.col("_range"), _before=(F.sum, "_one")
    )
    return counted.select(
        *df.columns, (F.coalesce("_before", F.lit(0)) + 1).alias(output_col)
    )


def top_k(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the first ``k`` rows per key by ``order``, with a 1-based ``rank`` column.

    Spark applies the limit in every map task before the shuffle (for ``k`` up to 1,000), so each task shuffles at
    most ``k`` rows of a hot key.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute the row ``count`` and exact nearest-rank percentiles of ``value_col`` for each key.

    Values must be non-negative integers. A coarse histogram of a few dozen buckets locates each percentile, and only
    those buckets are grouped by value and sorted. A bucket spans at most about two million distinct values.
    """
    bucket = F.floor(F.log2(F.col(value_col) + 1)) + F.shiftright(
        value_col, _VALUE_BITS_PER_BUCKET
    )
    bucketed = materialize(df.select(*keys, value_col)).withColumn("_band", bucket)
    bucket_keys = [*keys, "_band"]
    size = F.col("_size")
    percent = F.col("_percent")
    key_window = Window.partitionBy(*keys)
    preceding_count = F.sum(size).over(key_window.orderBy("_band")) - size
    targets = materialize(
        bucketed.groupBy(*bucket_keys)
        .agg(F.count("*").alias("_size"))
        .withColumns({"_below": preceding_count, "count": F.sum(size).over(key_window)})
        .withColumn("_percent", F.explode(F.lit(sorted(set(percentiles.values())))))
        .withColumn(
            "_place", F.expr("(count * _percent + 99) div 100") - F.col("_below")
        )
        .filter(F.col("_place").between(1, size))
        .select(*bucket_keys, "count", "_percent", "_place")
    )
    histogram = (
        sift(bucketed, targets, bucket_keys)[0]
        .groupBy(*bucket_keys, value_col)
        .agg(F.count("*").alias("_size"))
    )
    return (
        join_null_safe(histogram, targets, bucket_keys)
        .withColumn(
            "_reached",
            F.sum(size).over(Window.partitionBy(*keys, "_percent").orderBy(value_col)),
        )
        .filter(F.col("_reached") >= F.col("_place"))
        .groupBy(*keys, "count")
        .agg(
            *[
                F.min(F.when(percent == pct, F.col(value_col))).alias(name)
                for name, pct in percentiles.items()
            ]
        )
    )
