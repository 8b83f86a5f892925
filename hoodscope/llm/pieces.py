r"""Pre-tokenization for byte-level BPE: split texts into the pieces within which merges are applied.

A vectorized comparison of each character with its neighbors produces the same splits as this regex::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

OTHER, LETTER, NUMBER, SPACE = range(4)

_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Code points with the Unicode White_Space property.
_WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B)]
_WHITE_SPACE += [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


def build_char_class_table() -> np.ndarray:
    """Return the character class of every code point. Uses Arrow because Python's Unicode tables are older."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    code_points[0xD800:0xE000] = 0
    data = code_points.tobytes().decode("utf-32-le").encode()
    offsets = np.append(np.flatnonzero(_is_utf8_start_byte(data)), len(data)).astype(
        np.int32
    )
    characters = pa.StringArray.from_buffers(
        len(code_points), pa.py_buffer(offsets), pa.py_buffer(data)
    )
    char_class_table = np.full(len(code_points), OTHER, np.uint8)
    char_class_table[pc.utf8_is_numeric(characters).to_numpy(zero_copy_only=False)] = (
        NUMBER
    )
    char_class_table[pc.utf8_is_alpha(characters).to_numpy(zero_copy_only=False)] = (
        LETTER
    )
    char_class_table[_WHITE_SPACE] = SPACE
    return char_class_table


def pre_tokenize(
    segments: list[str], is_atomic: np.ndarray, char_class_table: np.ndarray
) -> tuple[pa.BinaryArray, np.ndarray]:
    """Return the UTF-8 pieces of all segments and the segment offsets. Segments flagged ``is_atomic`` are not split."""
    text = "".join(segments)
    segment_offsets = np.cumsum([0, *map(len, segments)])
    # Pad with three characters so that lookaheads stay in bounds.
    code_points = np.frombuffer((text + "\0\0\0").encode("utf-32-le"), "<u4")
    is_segment_boundary = np.zeros(len(code_points), np.bool_)
    is_segment_boundary[segment_offsets] = True
    char_classes = char_class_table[code_points]

    # A piece is a run of one character class. The last whitespace character before a word becomes its own piece,
    # unless it is a plain space, which is prepended to the word.
    is_piece_start = is_segment_boundary.copy()
    is_piece_start[1:] |= (char_classes[1:] != char_classes[:-1]) & (
        code_points[:-1] != ord(" ")
    )
    is_piece_start[:-1] |= (
        (char_classes[:-1] == SPACE)
        & (char_classes[1:] != SPACE)
        & ~is_segment_boundary[1:]
    )

    apostrophes = np.flatnonzero(is_piece_start & (code_points == ord("'")))
    for contraction in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(contraction, 1):
            matches = matches[
                (code_points[matches + offset] == ord(letter))
                & ~is_segment_boundary[matches + offset]
            ]
        is_piece_start[matches + 1], is_piece_start[matches + 1 + len(contraction)] = (
            False,
            True,
        )
    for segment_index in np.flatnonzero(is_atomic):
        is_piece_start[
            segment_offsets[segment_index] + 1 : segment_offsets[segment_index + 1]
        ] = False

    data = text.encode()
    starts = np.flatnonzero(is_piece_start[: len(text)])
    byte_offsets = np.append(
        np.flatnonzero(_is_utf8_start_byte(data))[starts], len(data)
    ).astype(np.int32)
    pieces = pa.Array.from_buffers(
        pa.binary(), len(starts), [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    )
    return pieces, np.searchsorted(starts, segment_offsets)


def _is_utf8_start_byte(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8) & 0xC0 != 0x80
