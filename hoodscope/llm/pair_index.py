"""Apply byte-pair encoding (BPE) merges to many pre-tokenized pieces at once, using an index of pair occurrences."""

import heapq
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd

_NO_INDEX = -1
_POSITIONS_PER_CHUNK = 1 << 17


@dataclass(frozen=True)
class Merges:
    """BPE merge table. ``rules`` holds the (left, right, merged) tokens by rank, and ``pairs`` maps pairs to ranks."""

    rules: np.ndarray
    pairs: pd.Index

    @classmethod
    def of(cls, rules: Sequence[tuple[int, int, int]]) -> "Merges":
        """Build the merge table, keeping the last occurrence of any duplicate rule."""
        table = np.array(list(dict.fromkeys(reversed(rules)))[::-1], np.int32).reshape(
            -1, 3
        )
        return cls(table, pd.Index(_pair_keys(table[:, 0], table[:, 1])))

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.pairs.get_indexer(_pair_keys(left, right))


class PairIndex:
    """An inverted index from mergeable pairs to their positions, with each piece's tokens stored as a linked list.

    Each merge rule is applied to all its positions in one vectorized step, then only the adjacent pairs are
    reindexed. Stale entries are deleted lazily: they stay in their old list and are skipped when that rank is processed.
    """

    def __init__(self, tokens: np.ndarray, offsets: np.ndarray, merges: Merges):
        n_tokens = len(tokens)
        self._merges, self._bounds = merges, offsets
        # A shared sentinel position with no token precedes and follows every piece.
        self._tokens = np.append(tokens, _NO_INDEX).astype(np.int32)
        self._next = np.minimum(np.arange(1, n_tokens + 2), n_tokens)
        self._previous = np.arange(-1, n_tokens)
        self._next[offsets[1:] - 1] = self._previous[offsets[:-1]] = n_tokens
        self._rank_at = np.full(n_tokens + 1, _NO_INDEX, np.int32)
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active_ranks: list[int] = []
        for start in range(0, n_tokens, _POSITIONS_PER_CHUNK):
            self._index(np.arange(start, min(start + _POSITIONS_PER_CHUNK, n_tokens)))

    def merge_all(self) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges in ascending rank order and return the final tokens and the piece offsets."""
        while self._active_ranks:
            rank = heapq.heappop(self._active_ranks)
            positions = np.concatenate(self._positions.pop(rank))
            positions = positions[self._rank_at[positions] == rank]
            if len(positions):
                self._merge(positions, *self._merges.rules[rank].tolist())
        token_positions = np.flatnonzero(self._tokens != _NO_INDEX)
        return self._tokens[token_positions], np.searchsorted(
            token_positions, self._bounds
        )

    def _merge(self, positions: np.ndarray, left: int, right: int, merged: int) -> None:
        if left == right:
            positions = self._without_overlaps(np.unique(positions))
        right_positions = self._next[positions]
        self._tokens[positions] = merged
        self._tokens[right_positions] = self._rank_at[right_positions] = _NO_INDEX
        self._next[positions] = next_positions = self._next[right_positions]
        self._previous[next_positions] = positions
        self._index(np.concatenate([self._previous[positions], positions]))

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs in runs of a repeated token by keeping every other one, starting from the left."""
        indices = np.arange(len(positions))
        continues_run = np.append(False, self._next[positions[:-1]] == positions[1:])
        run_starts = np.maximum.accumulate(np.where(continues_run, 0, indices))
        return positions[(indices - run_starts) % 2 == 0]

    def _index(self, positions: np.ndarray) -> None:
        ranks = self._merges.rank_of(
            self._tokens[positions], self._tokens[self._next[positions]]
        )
        self._rank_at[positions] = ranks
        entries = np.sort((ranks << 32 | positions)[ranks != _NO_INDEX])
        ranks = entries >> 32
        positions = entries & 0xFFFFFFFF
        starts = np.flatnonzero(ranks != np.concatenate([[_NO_INDEX], ranks[:-1]]))
        for rank, (start, stop) in zip(
            ranks[starts].tolist(), pairwise([*starts.tolist(), len(ranks)])
        ):
            if rank not in self._positions:
                heapq.heappush(self._active_ranks, rank)
            self._positions.setdefault(rank, []).append(positions[start:stop])


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left.astype(np.int64) << 32) + right
