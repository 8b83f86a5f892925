"""Vectorized word tokenization and hashing over the UTF-8 bytes of a batch of texts."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from hoodscope.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    mix,
    offsets_to_parent_indices,
    concat_ranges,
)

# An alphabet is a lookup table marking which bytes belong to a word. Only ASCII characters can be delimiters.
NON_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(bytes([byte]).isalnum() or byte > 0x7F for byte in range(256))

_BYTE_PREFIX_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], np.uint64
).view(np.int64)


def as_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.binary()).to_pylist()


@dataclass(frozen=True)
class Words:
    """Tokenized texts. Word i is ``data[starts[i]:ends[i]]``; text t spans word indices ``bounds[t]:bounds[t + 1]``."""

    data: bytes
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, alphabet: bytes = NON_SPACE, lower: bool = False
    ) -> "Words":
        """Tokenize non-null texts into maximal runs of ``alphabet`` bytes. ``lower`` lowercases ASCII letters only."""
        encoded = as_bytes(texts)
        # Spaces delimit the texts, and the trailing padding keeps 8-byte reads in bounds from any offset in a word.
        data = b" ".join([b"", *encoded, b" " * 8])
        is_word_byte = np.frombuffer(data.translate(alphabet), np.bool_)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        starts = boundaries[::2] + 1
        ends = boundaries[1::2] + 1
        text_starts = lengths_to_offsets([len(text) + 1 for text in encoded]) + 1
        return cls(
            data.lower() if lower else data,
            text_starts,
            starts,
            ends,
            np.searchsorted(starts, text_starts),
        )

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return offsets_to_parent_indices(self.bounds)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self))

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each whole word, computed in 8-byte chunks."""
        int64_view = np.ndarray(len(self.data) - 7, "<i8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        hashes = (
            mix(int64_view[self.starts] & _BYTE_PREFIX_MASKS[np.minimum(lengths, 8)])
            + lengths
        )
        long_word_indices = np.flatnonzero(lengths > 8)
        extra_chunk_counts = (lengths[long_word_indices] - 1) // 8
        word_indices = np.repeat(long_word_indices, extra_chunk_counts)
        offsets = 8 * concat_ranges(1, extra_chunk_counts)
        extra_chunks = (
            int64_view[self.starts[word_indices] + offsets]
            & _BYTE_PREFIX_MASKS[np.minimum(lengths[word_indices] - offsets, 8)]
        )
        np.add.at(hashes, word_indices, mix(mix(extra_chunks) + offsets))
        return mix(hashes)

    def window_hashes(self, size: int) -> np.ndarray:
        """Hash the n-gram of ``size`` words starting at each word. Only valid where ``remaining >= size``."""
        hashes = self.hashes.copy()
        for offset in range(1, size):
            hashes *= GOLDEN_RATIO_64
            hashes[:-offset] += self.hashes[offset:]
        return mix(hashes)

    def positions(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the zero-based position of each given word within its text."""
        return word_indices - self.bounds[self.owners[word_indices]]

    def count_per_text(self, mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.bounds))

    def strings(self, word_indices: np.ndarray) -> pa.StringArray:
        lengths = self.ends[word_indices] - self.starts[word_indices]
        content = np.frombuffer(self.data, np.uint8)[
            concat_ranges(self.starts[word_indices], lengths)
        ]
        offsets = lengths_to_offsets(lengths).astype(np.int32)
        return pa.StringArray.from_buffers(
            len(word_indices), pa.py_buffer(offsets), pa.py_buffer(content)
        )
