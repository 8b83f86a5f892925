"""Salted joins for skewed keys (one may have a third of all rows) and a fixed-size Bloom filter to prune join input."""

from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_SALTS = 64
BLOOM_FILTER_WORDS = 1 << 20

# A hash's low bits select a Bloom filter word, and the six bits at each of these shifts select a bit in that word.
_BIT_SHIFTS = (32, 38, 44)


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    *aggregates: Column,
    where: Column | None = None
) -> DataFrame:
    """Add per-key ``aggregates`` to each row, keeping only the keys whose aggregates satisfy ``where``.

    Unlike a window function, this avoids shuffling all rows of a key to one partition: they are aggregated map-side
    and joined as in :func:`salted_join`. ``df`` is evaluated twice.
    """
    salted_df = _with_salt(df, salt_by)
    aggregated_df = salted_df.groupBy(*keys).agg(*aggregates, _used_salts_mask())
    filtered_df = aggregated_df if where is None else aggregated_df.filter(where)
    return salted_df.join(_replicate_per_salt(filtered_df), [*keys, "salt"]).drop(
        "salt"
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Run an inner or left equi-join, salting each key of ``df`` into up to 64 buckets by hashing ``salt_by``.

    Rows of ``lookup_df`` are replicated only for the salts their key actually uses, so rare keys do not fan out.
    Adaptive query execution can split the partitions further. ``df`` is evaluated twice.
    """
    salted_df = _with_salt(df, salt_by)
    matched_df = lookup_df.join(
        salted_df.groupBy(*keys).agg(_used_salts_mask()), list(keys)
    )
    return salted_df.join(_replicate_per_salt(matched_df), [*keys, "salt"], how).drop(
        "salt"
    )


def bloom_prefilter(df: DataFrame, row_hash: Column, hashes_df: DataFrame) -> DataFrame:
    """Keep all rows whose hash is in the single-column ``hashes_df``, plus false positives, without shuffling ``df``.

    Broadcasts a blocked Bloom filter of at most ``BLOOM_FILTER_WORDS`` 64-bit words. With two million hashes the
    false positive rate is 0.2%. A hundred million saturate the filter, leaving all the work to the exact join that
    must follow.
    """
    bloom_df = F.broadcast(_build_bloom_filter(hashes_df))
    word_index, mask = _place(row_hash)
    return df.join(
        bloom_df,
        (bloom_df["word"] == word_index) & (bloom_df["bits"].bitwiseAND(mask) == mask),
        "semi",
    )


def broadcast_bloom_filter(hashes_df: DataFrame) -> Broadcast:
    """Broadcast the filter used by :func:`bloom_prefilter` as an 8 MiB array, for :func:`bloom_might_contain`."""
    nonzero_words = _build_bloom_filter(hashes_df).toArrow()
    bitmap = np.zeros(BLOOM_FILTER_WORDS, np.int64)
    bitmap[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return hashes_df.sparkSession.sparkContext.broadcast(bitmap)


def bloom_might_contain(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    words = bitmap[hashes & (BLOOM_FILTER_WORDS - 1)]
    all_bits_set = 1
    for shift in _BIT_SHIFTS:
        all_bits_set &= words >> (hashes >> shift & 63)
    return all_bits_set == 1


def _build_bloom_filter(hashes_df: DataFrame) -> DataFrame:
    word_index, mask = _place(hashes_df[0])
    return hashes_df.groupBy(word_index.alias("word")).agg(F.bit_or(mask).alias("bits"))


def _place(row_hash: Column) -> tuple[Column, Column]:
    bits = (
        _bit_mask(F.shiftright(row_hash, shift).bitwiseAND(63).cast("int"))
        for shift in _BIT_SHIFTS
    )
    return row_hash.bitwiseAND(BLOOM_FILTER_WORDS - 1), reduce(
        lambda mask, bit: mask.bitwiseOR(bit), bits
    )


def _bit_mask(bit_index: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)


def _with_salt(df: DataFrame, salt_by: str) -> DataFrame:
    return df.withColumn("salt", F.pmod(F.hash(salt_by), F.lit(NUM_SALTS)))


def _used_salts_mask() -> Column:
    return F.bit_or(_bit_mask(F.col("salt"))).alias("salts")


def _replicate_per_salt(df: DataFrame) -> DataFrame:
    salt_mask = F.col("salts")
    decoded_salts = F.filter(
        F.sequence(F.lit(0), F.lit(NUM_SALTS - 1)),
        lambda salt: F.getbit(salt_mask, salt) == 1,
    )
    has_one_salt = (F.bit_count(salt_mask) == 1) & (salt_mask > 0)
    used_salts = F.when(has_one_salt, F.array(F.bit_count(salt_mask - 1))).otherwise(
        decoded_salts
    )
    return df.withColumn("salt", F.explode(used_salts)).drop("salts")
