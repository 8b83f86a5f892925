"""Encoding texts as token ids and decoding them again, with a published byte-level BPE vocabulary."""

import json
import re
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoodscope.llm.arrays import lengths_to_offsets
from hoodscope.llm.batches import (
    RecordBatches,
    ColumnBatches,
    to_list_array,
    broadcast,
    apply_arrow_udf,
    iter_text_slices,
)
from hoodscope.llm.corpus import Corpus, quoted_col, columns_except
from hoodscope.llm.pair_index import Merges, PairIndex
from hoodscope.llm.pieces import build_char_class_table, pre_tokenize
from hoodscope.llm.words import as_bytes

# The bytes that a vocabulary file writes as themselves. The others are written as U+0100 and on, in their order.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


@dataclass(frozen=True)
class BytePairTokenizer:
    """A vocabulary, whose size is fixed by its file, in the form that tasks use."""

    spellings: list[bytes]
    byte_ids: np.ndarray
    merges: Merges
    special_ids: dict[str, int]
    kinds: np.ndarray

    @classmethod
    def from_file(cls, path: str | Path) -> "BytePairTokenizer":
        """Read a JSON file of the ``tokenizers`` library. Its truncation, padding and post-processor are not used."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _check_supported(spec)
        ids = spec["model"]["vocab"]
        hidden = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
        byte_of = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
            chr(256 + n): byte for n, byte in enumerate(hidden)
        }
        special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
        spelled = {
            n: bytes(map(byte_of.get, token))
            for token, n in ids.items()
            if token not in special_ids
        }
        spelled |= {n: token.encode() for token, n in special_ids.items()}
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        )
        return cls(
            spellings=[spelled.get(n, b"") for n in range(max(spelled) + 1)],
            byte_ids=np.array(
                [ids[letter] for letter in sorted(byte_of, key=byte_of.get)], np.int32
            ),
            merges=Merges.of(
                [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
            ),
            special_ids=special_ids,
            kinds=build_char_class_table(),
        )

    def encode(self, batch: pa.RecordBatch) -> pa.ListArray:
        """The ids of each ``text``. Every distinct piece is merged once, and all of them in one pair index."""
        parts, counts, specials = zip(
            *(self._pieces(part["text"]) for part in iter_text_slices([batch]))
        )
        pieces = pa.concat_arrays(parts).dictionary_encode()
        bounds = lengths_to_offsets(pc.binary_length(pieces.dictionary).to_numpy())
        content = np.frombuffer(pieces.dictionary.buffers()[2], np.uint8, bounds[-1])
        merged = to_list_array(
            *PairIndex(self.byte_ids[content], bounds, self.merges).merge_all()
        )

        special = np.concatenate(specials)
        choices = pa.concat_arrays(
            [merged, pa.array([[n] for n in self.special_ids.values()], merged.type)]
        )
        ids = choices.take(
            np.where(special >= 0, len(merged) + special, pieces.indices.to_numpy())
        )
        return to_list_array(
            ids.values,
            ids.offsets.to_numpy()[lengths_to_offsets(np.concatenate(counts))],
        )

    def decode(self, ids: pa.ListArray) -> list[str]:
        unknown = len(self.spellings)
        numbers = ids.flatten().fill_null(unknown).to_numpy()
        spellings = pa.array([*self.spellings, b""], pa.binary())
        spelled = spellings.take(
            np.where((numbers >= 0) & (numbers < unknown), numbers, unknown)
        )
        joined = pc.binary_join(
            to_list_array(
                spelled, lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
            ),
            b"",
        )
        return [text.decode(errors="replace") for text in joined.to_pylist()]

    def _pieces(self, texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray, np.ndarray]:
        """All pieces, how many each text has, and which of the special tokens each piece is, or -1."""
        names = list(self.special_ids)
        separator = re.compile(
            f"({'|'.join(map(re.escape, sorted(names, key=len, reverse=True))) or '(?!)'})"
        )
        split_texts = [
            separator.split(text.decode(errors="replace")) for text in as_bytes(texts)
        ]
        segments = [segment for text in split_texts for segment in text]
        is_special = np.array(
            [number % 2 for text in split_texts for number in range(len(text))],
            np.bool_,
        )
        pieces, bounds = pre_tokenize(segments, is_special, self.kinds)
        special = np.full(len(pieces), -1, np.int32)
        for segment in np.flatnonzero(is_special):
            special[bounds[segment]] = names.index(segments[segment])
        return (
            pieces,
            np.diff(bounds[lengths_to_offsets([len(text) for text in split_texts])]),
            special,
        )


def encode_texts(
    docs: DataFrame,
    tokenizer: BytePairTokenizer,
    with_decoded: bool = False,
    text_column: str = "text",
) -> DataFrame:
    """Every row with the ``token_ids`` of its text, and on request with the text ``decoded`` from them again.

    The ids are those of the ``tokenizers`` library without added special tokens; a special token that is spelled
    out in a text gets its id. Nothing is shuffled. A partition is indexed in transfers of a few megabytes, so the
    memory needed does not grow with it.

    A null or empty text has no tokens, and bytes that are not UTF-8 are read as U+FFFD. Each row is encoded on its
    own and whole, however long or often repeated. No rows give no rows, and other columns pass through unless a
    result has their name.
    """
    shared = broadcast(docs.sparkSession, tokenizer)

    def encode(batches: RecordBatches) -> ColumnBatches:
        for batch in filter(len, batches):
            ids = shared.value.encode(batch)
            yield {"token_ids": ids} | (
                {"decoded": shared.value.decode(ids)} if with_decoded else {}
            )

    schema = (
        "token_ids array<int>, decoded string"
        if with_decoded
        else "token_ids array<int>"
    )
    return Corpus(docs, text_column=text_column).annotate(encode, schema)


def decode_tokens(
    rows: DataFrame, tokenizer: BytePairTokenizer, ids_column: str = "token_ids"
) -> DataFrame:
    """Every row with the text ``decoded`` from its ids, special tokens included.

    Null and unknown ids are skipped, a null list gives an empty text, and a character of which the ids hold only
    some bytes becomes U+FFFD. Other columns pass through unless they are named ``decoded``.
    """
    shared = broadcast(rows.sparkSession, tokenizer)

    def decode(batches: RecordBatches) -> ColumnBatches:
        for batch in batches:
            yield {"decoded": shared.value.decode(batch["ids"])}

    ids = F.coalesce(quoted_col(ids_column), F.array())
    return rows.select(
        *columns_except(rows, ["decoded"]),
        apply_arrow_udf(rows.sparkSession, decode, "decoded string", ids=ids),
    )


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    splitter = spec.get("pre_tokenizer") or {}
    is_byte_level = model.get("type") == "BPE" and splitter.get("type") == "ByteLevel"
    options = [
        spec.get("normalizer"),
        splitter.get("add_prefix_space"),
        not splitter.get("use_regex", True),
        *(model.get(option) for option in _UNSUPPORTED_MODEL_OPTIONS),
        *(
            token.get(option)
            for token in spec["added_tokens"]
            for option in _UNSUPPORTED_TOKEN_OPTIONS
        ),
    ]
    if not is_byte_level or any(options):
        raise ValueError(
            "Only plain byte-level BPE is supported, without a normalizer, prefix space or word markers."
        )
