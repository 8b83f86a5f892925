"""Longest common subsequence (LCS) of two integer sequences in linear memory (Hirschberg, 1975)."""

from collections.abc import Sequence

import numpy as np


def find_lcs_positions(left: Sequence[int], right: Sequence[int]) -> list[int]:
    """Return the ascending positions in ``left`` of one longest common subsequence with ``right``."""
    common = set(left).intersection(right)
    candidates = [position for position, item in enumerate(left) if item in common]
    matched = _align(
        [left[position] for position in candidates],
        [item for item in right if item in common],
        0,
    )
    return [candidates[index] for index in matched]


def _align(left: list[int], right: list[int], offset: int) -> list[int]:
    prefix_len = _common_prefix_length(left, right)
    suffix_len = _common_prefix_length(
        left[prefix_len:][::-1], right[prefix_len:][::-1]
    )
    start = offset + prefix_len
    stop = offset + len(left) - suffix_len
    left = left[prefix_len : len(left) - suffix_len]
    right = right[prefix_len : len(right) - suffix_len]
    if len(left) < 2 or not right:
        middle = [start] if left and left[0] in right else []
    else:
        half = len(left) // 2
        split = int(
            np.argmax(
                _lcs_lengths(left[:half], right)
                + _lcs_lengths(left[half:][::-1], right[::-1])[::-1]
            )
        )
        middle = _align(left[:half], right[:split], start) + _align(
            left[half:], right[split:], start + half
        )
    return [*range(offset, start), *middle, *range(stop, stop + suffix_len)]


def _common_prefix_length(left: list[int], right: list[int]) -> int:
    return next(
        (index for index, (a, b) in enumerate(zip(left, right)) if a != b),
        min(len(left), len(right)),
    )


def _lcs_lengths(left: list[int], right: list[int]) -> np.ndarray:
    """Return the LCS length of ``left`` and each prefix of ``right``."""
    right_items = np.array(right)
    lengths = np.zeros(len(right) + 1, np.int32)
    for item in left:
        lengths[1:] = np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (right_items == item))
        )
    return lengths
