"""Shingling, SuperMinHash signatures (Ertl, 2017) and LSH banding for finding similar sets."""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from hoodscope.llm.arrays import GOLDEN_RATIO_64, mix, offsets_to_parent_indices
from hoodscope.llm.words import Words

# Must be prime, so that any stride visits every signature slot exactly once.
SIGNATURE_SIZE = 193
PARITY_WORDS = 16
_FRACTION_BITS = 54
_EMPTY_SLOT = np.iinfo(np.int64).max


def compute_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of each text's distinct lowercased word shingles, and the offsets between texts.

    A text with fewer than ``shingle_size`` words becomes a single shingle, and a text with no words has none.
    """
    words = Words.of(texts, lower=True)
    hashes = words.window_hashes(shingle_size)
    is_shingle = words.remaining >= shingle_size
    for text_index in np.flatnonzero(
        (words.counts > 0) & (words.counts < shingle_size)
    ):
        start, stop = words.bounds[text_index : text_index + 2]
        hashes[start], is_shingle[start] = (
            mix(words.hashes[start:stop] + np.arange(stop - start)).sum(),
            True,
        )
    hashes = hashes[is_shingle]
    parent_indices = words.owners[is_shingle]
    text_indices = np.arange(len(texts) + 1)
    for start, stop in pairwise(np.searchsorted(parent_indices, text_indices).tolist()):
        hashes[start:stop].sort()
    is_first = np.ones(len(hashes), np.bool_)
    is_first[1:] = (hashes[1:] != hashes[:-1]) | (
        parent_indices[1:] != parent_indices[:-1]
    )
    return hashes[is_first], np.searchsorted(parent_indices[is_first], text_indices)


def compute_parity_bitmaps(elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build a bitmap per set, flipping one bit per element. Hamming distance lower-bounds symmetric difference size."""
    bitmaps = np.zeros((len(offsets) - 1, PARITY_WORDS), np.int64)
    word_indices = (
        offsets_to_parent_indices(offsets) * PARITY_WORDS
        + (elements >> 6) % PARITY_WORDS
    )
    np.bitwise_xor.at(bitmaps.reshape(-1), word_indices, 1 << (elements & 63))
    return bitmaps


def compute_signatures(elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute ``SIGNATURE_SIZE`` minima per set. The per-slot collision probability equals the Jaccard similarity.

    Each element visits the slots in its own random permutation, and its candidate value for the j-th slot is j plus a
    random fraction. An element that is the minimum in one slot is thus unlikely to be the minimum in another, giving
    lower variance than independent hash functions. Each step is vectorized over all elements, and a set stops early
    once its slots are filled, since later candidates are larger. The permutations are random affine maps: they need no
    per-element state and are exactly uniform on pairs of slots, which is all that the variance depends on.
    """
    signatures = np.full((len(offsets) - 1, SIGNATURE_SIZE), _EMPTY_SLOT)
    parent_indices = offsets_to_parent_indices(offsets)
    random_bits = mix(elements ^ GOLDEN_RATIO_64)
    slot = (random_bits & 0xFFFFFFFF) * SIGNATURE_SIZE >> 32
    stride = 1 + ((random_bits >> 32 & 0xFFFFFFFF) * (SIGNATURE_SIZE - 1) >> 32)
    for rank in range(SIGNATURE_SIZE):
        fraction = mix(elements + rank) & ((1 << _FRACTION_BITS) - 1)
        np.minimum.at(
            signatures.reshape(-1),
            parent_indices * SIGNATURE_SIZE + slot,
            fraction | rank << _FRACTION_BITS,
        )
        is_active = (signatures.max(axis=1) == _EMPTY_SLOT)[parent_indices]
        if not is_active.any():
            break
        elements = elements[is_active]
        parent_indices = parent_indices[is_active]
        stride = stride[is_active]
        slot = (slot[is_active] + stride) % SIGNATURE_SIZE
    return signatures


@dataclass(frozen=True)
class Banding:
    """LSH scheme that splits signatures into ``bands`` of ``width`` slots. Sets with an equal band share a bucket."""

    bands: int
    width: int

    @classmethod
    def for_similarity(cls, similarity: float, miss_rate: float) -> "Banding":
        """Choose the widest bands whose false negative rate at this similarity is at most ``miss_rate``."""
        for width in range(SIGNATURE_SIZE, 0, -1):
            collision_probability = min(max(similarity**width, 1e-12), 1 - 1e-12)
            bands = math.ceil(math.log(miss_rate) / math.log1p(-collision_probability))
            if bands * width <= SIGNATURE_SIZE:
                return cls(bands, width)
        raise ValueError(
            f"{SIGNATURE_SIZE} slots cannot find a similarity of {similarity} with a miss rate of {miss_rate}."
        )

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        n_slots = self.bands * self.width
        return (
            mix(signatures[:, :n_slots] + np.arange(n_slots) * GOLDEN_RATIO_64)
            .reshape(-1, self.bands, self.width)
            .sum(axis=2)
        )
