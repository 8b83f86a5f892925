"""Joins for nullable keys and for keys that are skewed on both sides."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoodscope.operators.frames import repeat_rows
from hoodscope.operators.sieve import sift
from hoodscope.operators.skew import MAX_HOT_KEYS, HotKeys
from hoodscope.session import get_parallelism

TILE_SIZE = 1024


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join with null-safe key equality, keeping the key columns of ``left``.

    Spark reshuffles both sides for this join, even a side that was just grouped by the same keys. Adaptive query
    execution needs that shuffle to split a hot key, so also use this to join group aggregates back to their rows.
    """
    right_aliases = {key: f"_other_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def left_join_sparse(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform a null-safe left join where most rows have no match in ``lookup``, without shuffling those rows."""
    candidates, unmatched = sift(df, lookup, keys)
    return join_null_safe(candidates, lookup, keys, "left").unionByName(
        unmatched, allowMissingColumns=True
    )


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_side: int = TILE_SIZE
) -> DataFrame:
    """Perform a many-to-many inner equi-join, salting hot keys on both sides.

    Adaptive query execution only detects skew in a join's input. Here, a key with more than ``tile_side`` rows on
    either side has both sides split into slices of about that size, and each pair of slices gets its own salted join
    key. The result is identical to a plain join. For inputs with duplicate rows, see :func:`join_with_copies`.

    The broadcast is bounded: three numbers for each of the 10,000 largest keys. Any other key is joined unsalted and
    accounts for less than 1/10,000 of the work.
    """
    for key in keys:
        left = left.filter(F.col(key).isNotNull())
        right = right.filter(F.col(key).isNotNull())
    key_hash = F.xxhash64(*keys).alias("_key_hash")
    tagged_keys = left.select(key_hash, F.lit(True).alias("is_left")).union(
        right.select(key_hash, F.lit(False))
    )
    slice_counts = (
        tagged_keys.groupBy("_key_hash")
        .agg(
            F.count_if("is_left").alias("left"),
            F.count_if(~F.col("is_left")).alias("right"),
        )
        .filter(F.greatest("left", "right") > tile_side)
        .orderBy(((F.col("left") + 1.0) * (F.col("right") + 1.0)).desc(), "_key_hash")
        .limit(MAX_HOT_KEYS)
        .select(
            "_key_hash",
            *[
                F.ceil(F.col(side) / tile_side).alias(f"_{side}_slices")
                for side in ("left", "right")
            ],
        )
    )

    def add_salt(df: DataFrame, this_side: str, other_side: str) -> DataFrame:
        num_slices, num_other_slices = (
            F.greatest(f"_{side}_slices", F.lit(1)) for side in (this_side, other_side)
        )
        return (
            df.select("*", key_hash)
            .join(F.broadcast(slice_counts), "_key_hash", "left")
            .select(
                *df.columns,
                (F.pmod(F.xxhash64(*df.columns), num_slices) + 1).alias(
                    f"_{this_side}_slice"
                ),
                F.explode(F.sequence(F.lit(1).cast("bigint"), num_other_slices)).alias(
                    f"_{other_side}_slice"
                ),
            )
        )

    # Small inputs can produce many pairs, so prevent Spark from broadcasting a side or coalescing partitions by size.
    join_keys = [*keys, "_left_slice", "_right_slice"]
    num_partitions = get_parallelism(left.sparkSession)
    left = add_salt(left, "left", "right")
    right = add_salt(right, "right", "left")
    pairs = (
        left.repartition(num_partitions, *join_keys)
        .hint("merge")
        .join(right.repartition(num_partitions, *join_keys), join_keys)
    )
    return pairs.drop("_left_slice", "_right_slice")


def join_with_copies(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_side: int = TILE_SIZE
) -> DataFrame:
    """Perform an inner equi-join where hot keys may have duplicate rows, which hash-based salting cannot split.

    Rows with a hot key are deduplicated with counts, joined by :func:`tiled_join`, then expanded across many tasks.
    """
    keys = list(keys)

    def count_duplicates(df: DataFrame, count_col: str) -> DataFrame:
        return df.groupBy(*df.columns).agg(F.count("*").alias(count_col))

    def join_hot_keys(left: DataFrame, right: DataFrame) -> DataFrame:
        pairs = tiled_join(
            count_duplicates(left, "_left"),
            count_duplicates(right, "_right"),
            keys,
            tile_side,
        )
        repeated = repeat_rows(
            pairs.withColumn("_copies", F.col("_left") * F.col("_right")),
            "_copies",
            "_copy_no",
        )
        return repeated.drop("_left", "_right", "_copies", "_copy_no")

    hot_keys = HotKeys.of(
        left.select(keys).union(right.select(keys)).dropna(), keys, tile_side
    )
    return hot_keys.route(
        left,
        right,
        ordinary=lambda left, right: left.join(right, keys),
        hot=join_hot_keys,
    )
