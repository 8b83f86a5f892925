"""Seed-and-extend substring deduplication: remove passages that already appear in an earlier document.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects an anchor in every window of ``min_words`` words based only on
that window's content, so two documents sharing a passage of that length also share an anchor in it. Documents are
joined on their anchors, about one per four words, and each shared anchor is a seed. Seeds are extended in both
directions in two steps: first by chaining adjacent seeds that match the same document at the same offset, then word by
word at the ends of each chain, against all documents with that seed. The second step keeps the result exact when the
first document containing an anchor is not the one with the longest match.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoodscope.llm.arrays import lengths_to_offsets, interval_mask, mix
from hoodscope.llm.batches import (
    SLICE_BYTES,
    RecordBatches,
    ColumnBatches,
    to_list_array,
    to_struct_array,
    apply_arrow_udf,
    map_batches,
    iter_text_slices,
)
from hoodscope.llm.corpus import ROW_KEY, Corpus, quoted_col, columns_except
from hoodscope.llm.words import Words, as_bytes
from hoodscope.operators.frames import materialize
from hoodscope.session import spark_setting

# An occurrence in a document. `diagonal` identifies the earlier document it matches and the offset between the two.
# `echoes` lists additional positions of the same words in the same document, packed into the same row.
_OCCURRENCE_SCHEMA = "id long, version long, position int, echoes array<int>, diagonal long, shared boolean"


def drop_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove from each row the passages of at least ``min_words`` words that also appear under a smaller id.

    Words are split on ASCII whitespace and compared by hash, without normalization. Duplicates are detected on the
    original input. Each span is removed with its trailing whitespace, and the remaining text keeps its layout. Adds
    the columns ``n_words`` (before removal), ``n_removed`` and ``repeats``: the maximal removed spans as 0-based
    ``start`` and ``stop`` word offsets.

    Null or empty text has no words and is returned unchanged. Repeats within one id, including duplicate rows, are
    kept, and rows with a null id are neither modified nor matched against. Texts of any length are processed in full,
    empty input returns no rows, and other columns pass through unless an output column has the same name.
    """
    if min_words < 1:
        raise ValueError("A repeat needs at least one word.")
    corpus = Corpus(docs, id_column, text_column)
    anchors_df = map_batches(
        corpus.texts(),
        partial(_extract_anchors, min_words=min_words),
        f"anchor long, {_OCCURRENCE_SCHEMA}",
    )
    # The anchor shuffle is the largest. Materializing the seeds lets Spark clean it up before shuffling the texts.
    with spark_setting(
        docs.sparkSession,
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
        "true",
    ):
        seeds_df = materialize(
            _group_by_document(
                _match_occurrences(anchors_df, ["anchor"]), "position", "diagonal"
            )
        )

    joined_df, attached = corpus.attach(seeds_df)
    seeded_df = Corpus(
        joined_df.where(attached.isNotNull()), id_column, text_column
    ).texts(attached["places"].alias("seeds"))
    schema = f"extension long, anchor int, {_OCCURRENCE_SCHEMA}, length int"
    extended_df = map_batches(
        seeded_df, partial(_extend_seeds, min_words=min_words), schema
    )
    matches_df = _match_occurrences(extended_df, ["extension", "anchor"]).where(
        F.col("diagonal").isNotNull()
    )

    joined_df, attached = corpus.attach(
        _group_by_document(matches_df, "position", "length")
    )
    output_columns = [text_column, "n_words", "n_removed", "repeats"]
    dedup_result = apply_arrow_udf(
        docs.sparkSession,
        _remove_matched_spans,
        "text string, n_words long, n_removed long, repeats array<struct<start: int, stop: int>>",
        text=corpus.text,
        is_null=quoted_col(text_column).isNull(),
        matches=attached["places"],
    )
    return joined_df.select(
        *columns_except(docs, output_columns), dedup_result.alias(*output_columns)
    )


def _match_occurrences(occurrences_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return occurrences whose key appears in another document, with the diagonal to an earlier one if it exists.

    :func:`_pair_within_slice` acts as a partial aggregation: per key and slice, it has already paired all documents
    but one. Window partitions therefore stay small even for a passage found in a third of all documents.
    """
    is_unpaired = F.col("diagonal").isNull()
    key_window = Window.partitionBy(*keys, is_unpaired).orderBy(*ROW_KEY, "position")
    full_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    earliest_columns = {
        f"earliest_{name}": F.first(name).over(full_window)
        for name in (*ROW_KEY, "position")
    }
    is_shared = F.col("shared") | (
        earliest_columns["earliest_id"] < F.last("id").over(full_window)
    )
    shared_df = occurrences_df.withColumns(
        earliest_columns | {"shared": is_shared}
    ).where("shared")

    positions = F.concat(F.array("position"), F.coalesce("echoes", F.array()))
    diagonal = F.xxhash64(
        "earliest_id",
        "earliest_version",
        F.col("earliest_position") - F.col("position"),
    )
    exploded_df = shared_df.withColumn("position", F.explode(positions))
    return exploded_df.withColumn(
        "diagonal",
        F.coalesce("diagonal", F.when(F.col("earliest_id") < F.col("id"), diagonal)),
    )


def _group_by_document(occurrences_df: DataFrame, *fields: str) -> DataFrame:
    """Collect occurrences per document, skipping map-side aggregation since they are scattered across all tasks."""
    repartitioned_df = occurrences_df.select(*ROW_KEY, *fields).repartition(*ROW_KEY)
    return repartitioned_df.groupBy(*ROW_KEY).agg(
        F.sort_array(F.collect_set(F.struct(*fields))).alias("places")
    )


def _anchor_length(min_words: int) -> int:
    """Return a length that leaves no gaps between anchors, so a chain of matching anchors is one contiguous match."""
    return min_words // 2 + 1


def _winnow(words: Words, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start of each ``min_words``-word window, the start of its anchor, and all candidate anchor hashes."""
    anchor_length = _anchor_length(min_words)
    hashes = words.window_hashes(anchor_length)
    offset_mask = (1 << min_words.bit_length()) - 1
    ranks = hashes & ~offset_mask
    min_ranks = ranks.copy()
    for offset in range(1, min_words - anchor_length + 1):
        np.minimum(
            min_ranks[:-offset], ranks[offset:] | offset, out=min_ranks[:-offset]
        )
    window_starts = np.flatnonzero(words.remaining >= min_words)
    return (
        window_starts,
        window_starts + (min_ranks[window_starts] & offset_mask),
        hashes,
    )


def _iter_sorted_slices(batches: RecordBatches) -> RecordBatches:
    """Yield slices of the rows with a non-null id, each deduplicated and sorted by id."""
    for batch in iter_text_slices(batches, 4 * SLICE_BYTES):
        batch = batch.filter(batch["id"].is_valid())
        keys = np.stack([batch[name].to_numpy() for name in ROW_KEY], axis=1)
        yield batch.take(np.unique(keys, axis=0, return_index=True)[1])


def _build_occurrences(
    batch: pa.RecordBatch, words: Words, starts: np.ndarray
) -> dict[str, np.ndarray]:
    row_indices = words.owners[starts]
    return {name: batch[name].to_numpy()[row_indices] for name in ROW_KEY} | {
        "position": words.positions(starts)
    }


def _pair_within_slice(occurrences: dict[str, np.ndarray], **keys: np.ndarray) -> dict:
    """Pair occurrences with the first document in this slice that has their key. Paired rows are rekeyed by id.

    The first document keeps the original key in a single row, however many times its text repeats those words.
    """
    ids = occurrences["id"]
    versions = occurrences["version"]
    positions = occurrences["position"]
    codes, unique_keys = pd.factorize(sum(keys.values()))
    first_by_key = np.full(len(unique_keys), len(codes))
    np.minimum.at(first_by_key, codes, np.arange(len(codes)))
    first_indices = first_by_key[codes]
    is_paired = ids != ids[first_indices]
    diagonal = mix(mix(ids[first_indices]) + versions[first_indices]) + (
        positions[first_indices] - positions
    )
    is_shared = np.bincount(codes[is_paired], minlength=len(unique_keys))[codes] > 0
    shuffle_keys = {
        name: np.where(is_paired, ids.astype(key.dtype), key)
        for name, key in keys.items()
    }

    is_repeat = (
        ~is_paired
        & (versions == versions[first_indices])
        & (positions != positions[first_indices])
    )
    source_indices = first_indices[is_repeat]
    keep_mask = ~is_repeat
    n_repeats = np.bincount(source_indices, minlength=len(codes))[keep_mask]
    repeat_positions = to_list_array(
        positions[is_repeat][np.argsort(source_indices, kind="stable")],
        lengths_to_offsets(n_repeats),
    )
    return {
        name: values[keep_mask] for name, values in (occurrences | shuffle_keys).items()
    } | {
        "echoes": pc.if_else(n_repeats > 0, repeat_positions, None),
        "diagonal": pa.array(diagonal[keep_mask], mask=~is_paired[keep_mask]),
        "shared": is_shared[keep_mask],
    }


def _extract_anchors(batches: RecordBatches, min_words: int) -> ColumnBatches:
    for batch in _iter_sorted_slices(batches):
        words = Words.of(batch["text"])
        _, window_anchors, hashes = _winnow(words, min_words)
        anchors = window_anchors[np.diff(window_anchors, prepend=-1) != 0]
        yield _pair_within_slice(
            _build_occurrences(batch, words, anchors), anchor=hashes[anchors]
        )


def _extend_seeds(batches: RecordBatches, min_words: int) -> ColumnBatches:
    """Yield seed chains of at least ``min_words`` words, then all other candidate seed extensions of that length."""
    for batch in _iter_sorted_slices(batches):
        words = Words.of(batch["text"])
        seeds = batch["seeds"].flatten()
        seed_starts = (
            words.bounds[pc.list_parent_indices(batch["seeds"]).to_numpy()]
            + seeds.field("position").to_numpy()
        )
        starts, stops, diagonals = _find_seed_chains(
            words, seed_starts, seeds.field("diagonal"), min_words
        )
        chains = _build_occurrences(batch, words, starts)
        match_columns = {
            "diagonal": diagonals,
            "shared": np.ones(len(starts), np.bool_),
            "length": stops - starts,
        }
        shuffle_keys = {
            "anchor": np.zeros(len(starts), np.int32),
            "extension": chains["id"],
        }
        yield chains | match_columns | shuffle_keys | {"echoes": pa.nulls(len(starts))}

        window_starts, anchors, hashes = _winnow(words, min_words)
        is_candidate = (
            interval_mask(seed_starts, seed_starts + 1, len(words))[anchors]
            & ~interval_mask(starts, stops - min_words + 1, len(words))[window_starts]
        )
        window_starts = window_starts[is_candidate]
        anchors = anchors[is_candidate]
        occurrences = _build_occurrences(batch, words, window_starts) | {
            "length": np.full(len(window_starts), min_words)
        }
        extension_hashes = words.window_hashes(min_words)[window_starts]
        yield _pair_within_slice(
            occurrences,
            extension=extension_hashes,
            anchor=hashes[anchors].astype(np.int32),
        )


def _find_seed_chains(
    words: Words, seeds: np.ndarray, diagonals: pa.Array, min_words: int
) -> tuple[np.ndarray, ...]:
    """Return the start, stop and diagonal of each gapless, same-diagonal seed chain of at least ``min_words`` words."""
    anchor_length = _anchor_length(min_words)
    seeds = seeds[diagonals.is_valid().to_numpy(zero_copy_only=False)]
    diagonals = diagonals.drop_null().to_numpy()
    order = np.lexsort([seeds, diagonals])
    seeds, diagonals = seeds[order], diagonals[order]
    is_boundary = np.ones(len(seeds) + 1, np.bool_)
    is_boundary[1:-1] = (
        (np.diff(diagonals) != 0)
        | (np.diff(seeds) > anchor_length)
        | (np.diff(words.owners[seeds]) != 0)
    )
    starts = seeds[is_boundary[:-1]]
    stops = seeds[is_boundary[1:]] + anchor_length
    meets_min_length = stops - starts >= min_words
    return (
        starts[meets_min_length],
        stops[meets_min_length],
        diagonals[is_boundary[:-1]][meets_min_length],
    )


def _remove_matched_spans(batches: RecordBatches) -> ColumnBatches:
    """Merge each text's matches into maximal spans and remove them."""
    for batch in iter_text_slices(batches):
        words, matches = Words.of(batch["text"]), batch["matches"].flatten()
        match_starts = (
            words.bounds[pc.list_parent_indices(batch["matches"]).to_numpy()]
            + matches.field("position").to_numpy()
        )
        is_removed = interval_mask(
            match_starts, match_starts + matches.field("length").to_numpy(), len(words)
        )
        span_continues = is_removed & np.roll(is_removed, -1) & (words.remaining > 1)
        first_words = np.flatnonzero(is_removed & ~np.roll(span_continues, 1))
        last_words = np.flatnonzero(is_removed & ~span_continues)
        span_offsets = np.searchsorted(first_words, words.bounds)

        texts = as_bytes(batch["text"])
        next_starts = np.append(words.starts[1:], len(words.data))
        for text_index in np.flatnonzero(np.diff(span_offsets)):
            span_slice = slice(span_offsets[text_index], span_offsets[text_index + 1])
            keep_starts = [
                words.text_starts[text_index],
                *next_starts[last_words[span_slice]],
            ]
            keep_stops = [
                *words.starts[first_words[span_slice]],
                words.text_starts[text_index + 1] - 1,
            ]
            texts[text_index] = b"".join(
                words.data[start:stop] for start, stop in zip(keep_starts, keep_stops)
            )
        yield {
            "text": pa.array(texts, pa.binary(), mask=batch["is_null"]).view(
                pa.string()
            ),
            "n_words": words.counts,
            "n_removed": words.count_per_text(is_removed),
            "repeats": to_list_array(
                to_struct_array(
                    start=words.positions(first_words),
                    stop=words.positions(last_words) + 1,
                ),
                span_offsets,
            ),
        }
