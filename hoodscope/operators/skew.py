"""Handle data skew by isolating hot keys that have too many rows for a single task."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_KEY = 100_000

# Maximum number of keys treated as hot. Any key beyond this limit accounts for less than 0.01% of all rows.
MAX_HOT_KEYS = 10_000

Strategy = Callable[..., DataFrame]


@dataclass(frozen=True)
class HotKeys:
    """The most frequent values of the ``keys`` columns, stored as ``hashes``."""

    keys: Sequence[str]
    hashes: Sequence[int]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        rows_per_key: int,
        weight: Column | None = None,
    ) -> "HotKeys":
        """Detect keys with more than ``rows_per_key`` rows, optionally weighting each row by ``weight``."""
        size = F.count("*") if weight is None else F.sum(weight)
        key_sizes = df.groupBy(F.xxhash64(*keys).alias("key_hash")).agg(
            size.alias("size")
        )
        hot_keys = (
            key_sizes.filter(F.col("size") > rows_per_key)
            .orderBy(F.desc("size"))
            .limit(MAX_HOT_KEYS)
        )
        return cls(keys, [row.key_hash for row in hot_keys.collect()])

    def route(self, *inputs: DataFrame, ordinary: Strategy, hot: Strategy) -> DataFrame:
        """Apply the ``hot`` strategy to hot-key rows and the cheaper ``ordinary`` one to the rest, then union them.

        The strategies must be equivalent, so that hash collisions are harmless. Key types must match across inputs.
        """
        if not self.hashes:
            return ordinary(*inputs)
        is_hot = self._is_hot()
        ordinary_result = ordinary(*[df.filter(~is_hot) for df in inputs])
        return ordinary_result.unionByName(hot(*[df.filter(is_hot) for df in inputs]))

    def join(self, df: DataFrame, lookup: DataFrame) -> DataFrame:
        """Inner join ``df`` to a ``lookup`` with one row per key, without shuffling the hot-key rows."""
        return self.route(
            df,
            lookup,
            ordinary=lambda left, right: left.join(right, list(self.keys)),
            hot=self.join_hot,
        )

    def join_hot(self, hot_df: DataFrame, lookup: DataFrame) -> DataFrame:
        """Like :meth:`join`, but for hot-key rows only. Broadcasts at most ``MAX_HOT_KEYS`` rows of ``lookup``."""
        return hot_df.join(F.broadcast(lookup.filter(self._is_hot())), list(self.keys))

    def _is_hot(self) -> Column:
        return F.xxhash64(*self.keys).isin(list(self.hashes))
