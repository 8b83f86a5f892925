"""Bloom filter that prunes a large table's rows with no match in a smaller table before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCKS = 1 << 19

_WORD_COLUMNS = [f"_word_{index}" for index in range(4)]


def sift(
    rows: DataFrame, wanted: DataFrame, keys: Sequence[str], blocks: int = BLOCKS
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches with ``wanted`` on ``keys``, without a shuffle.

    Key matching is null-safe. The keys of ``wanted`` are broadcast as a split-block Bloom filter with at most
    ``blocks`` rows of five integers, regardless of the key count. The false positive rate rises as the filter fills,
    so it can reduce the input to an exact match but never replace it.
    """

    def get_block_index(key_hash: Column) -> Column:
        return F.pmod(F.shiftright(key_hash, 6 * len(_WORD_COLUMNS)), F.lit(blocks))

    def build_bit_masks(key_hash: Column) -> dict[str, Column]:
        bit_positions = {
            word: F.shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
            for n, word in enumerate(_WORD_COLUMNS)
        }
        return {
            word: F.call_function("shiftleft", F.lit(1).cast("bigint"), pos)
            for word, pos in bit_positions.items()
        }

    probe_hash = F.xxhash64(*keys)
    build_hash = F.xxhash64(
        *[F.col(key).try_cast(rows.schema[key].dataType) for key in keys]
    )
    word_aggs = [
        F.bit_or(mask).alias(word) for word, mask in build_bit_masks(build_hash).items()
    ]
    bloom_filter = F.broadcast(
        wanted.groupBy(get_block_index(build_hash).alias("_block")).agg(*word_aggs)
    )
    might_contain = [
        get_block_index(probe_hash) == F.col("_block"),
        *[
            F.col(word).bitwiseAND(mask) != 0
            for word, mask in build_bit_masks(probe_hash).items()
        ],
    ]
    return rows.join(bloom_filter, might_contain, "left_semi"), rows.join(
        bloom_filter, might_contain, "left_anti"
    )
