"""Detect evaluation benchmark passages in a corpus with a prefix-filtered set similarity join."""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoodscope.llm.arrays import lengths_to_offsets, concat_ranges
from hoodscope.llm.batches import (
    RecordBatches,
    ColumnBatches,
    to_list_array,
    to_struct_array,
    apply_arrow_udf,
    map_batches,
    iter_text_slices,
)
from hoodscope.llm.corpus import ROW_KEY, Corpus, columns_except
from hoodscope.llm.spreading import (
    broadcast_bloom_filter,
    bloom_might_contain,
    salted_join,
)
from hoodscope.llm.words import ALPHANUMERIC, Words
from hoodscope.operators.frames import materialize

SHINGLE_WORDS = 3

# A document shingle with its context words. ``lead`` is the number of context words before the shingle.
_PROBE_SCHEMA = (
    "struct<shingle: long, position: int, lead: int, context: array<string>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    containment: float = 1.0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_words``, sorted ``hit_words`` (0-based positions) and sorted matching ``item_ids``.

    ``benchmark`` has ``item_id`` and ``text`` columns. Words are runs of ASCII letters, digits and non-ASCII
    characters, with ASCII letters lowercased. Each item is split into sliding windows of ``window_words`` words; a
    shorter item is a single window. A document span of the same length matches if at least a ``containment`` fraction
    of the window's three-word shingles appear in it at the same offsets. A value of 1 requires an exact match.

    A span allowed to miss m shingles must contain one of the window's m + 1 rarest, so only those are joined with
    the corpus. Shingle frequencies are counted over all documents. Candidates are dropped if the document is too short
    or has too few words on either side of the shingle, and the rest are verified against the actual words.

    Null texts and texts without words have no matches, and such items produce no windows. Duplicate rows each get
    their own result, with or without an id, and duplicate items count once. An item with a null id contributes to
    ``hit_words`` but not to ``item_ids``. Texts are never truncated, an empty benchmark matches nothing, empty input
    gives empty output, and other columns are ignored.
    """
    report = _build_contamination_report(
        Corpus(docs, id_column, text_column), benchmark, window_words, containment
    )
    return report.select(
        F.col("id").alias(id_column), "n_words", "hit_words", "item_ids"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    containment: float = 1.0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows in which :func:`find_contamination` finds no match, unchanged and including duplicates."""
    corpus = Corpus(docs, id_column, text_column)
    report = _build_contamination_report(corpus, benchmark, window_words, containment)
    joined, hit = corpus.attach(
        materialize(report.filter(F.size("hit_words") > 0).select(*ROW_KEY).distinct())
    )
    return joined.filter(hit.isNull()).select(*columns_except(docs, []))


def _build_contamination_report(
    corpus: Corpus, benchmark: DataFrame, window_words: int, containment: float
) -> DataFrame:
    if window_words < 1 or not 0 < containment <= 1:
        raise ValueError(
            "A window needs at least one word, and the containment must be above 0 and at most 1."
        )
    windows = _build_benchmark_windows(benchmark, window_words)
    shingle_sizes = [
        row[0] for row in windows.select("shingle_size").distinct().collect()
    ] or [SHINGLE_WORDS]
    prefix_index = _build_prefix_index(windows, corpus, shingle_sizes, containment)

    bitmap = broadcast_bloom_filter(prefix_index.select("shingle"))
    probe = partial(
        _generate_probes,
        bitmap=bitmap,
        shingle_sizes=shingle_sizes,
        window_words=window_words,
    )
    probed = map_batches(
        corpus.texts(),
        probe,
        f"id long, version long, n_words long, probes array<{_PROBE_SCHEMA}>",
    )
    rows = materialize(probed.withColumn("row", F.monotonically_increasing_id()))

    probes = rows.select("row", "n_words", F.inline("probes"))
    start = F.col("position") - F.col("offset")
    size = F.size("words")
    in_bounds = (start >= 0) & (start + size <= F.col("n_words"))
    span = F.slice("context", F.col("lead") - F.col("offset") + 1, size)
    hits = materialize(
        salted_join(probes, prefix_index, ["shingle"], "row")
        .filter(F.when(in_bounds, _contains_window(span)))
        .select("row", "window", F.sequence(start, start + size - 1).alias("positions"))
    )

    words = hits.select("row", F.explode("positions").alias("word"))
    items = salted_join(
        hits.select("row", "window").distinct(),
        windows.select("window", "item_id"),
        ["window"],
        "row",
    )
    for matches, value_column, output_column in (
        (words, "word", "hit_words"),
        (items, "item_id", "item_ids"),
    ):
        per_row = matches.groupBy("row").agg(
            F.sort_array(F.collect_set(value_column)).alias(output_column)
        )
        rows = rows.join(per_row, "row", "left").withColumn(
            output_column, F.coalesce(output_column, F.array())
        )
    return rows.select(*ROW_KEY, "n_words", "hit_words", "item_ids")


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return one row per item and ``window``, with the window's ``words`` and ``shingles`` in order."""

    def extract_windows(batches: RecordBatches) -> ColumnBatches:
        for batch in iter_text_slices(batches):
            words = Words.of(batch["text"], ALPHANUMERIC, lower=True)
            sizes = np.minimum(words.counts, window_words)[words.owners]
            shingle_sizes = np.minimum(sizes, SHINGLE_WORDS)
            hashes = np.choose(
                shingle_sizes - 1,
                [words.window_hashes(size + 1) for size in range(SHINGLE_WORDS)],
            )
            starts = np.flatnonzero(words.remaining >= sizes)
            sizes = sizes[starts]
            shingle_sizes = shingle_sizes[starts]
            n_shingles = sizes - shingle_sizes + 1
            windows = to_struct_array(
                words=to_list_array(
                    words.strings(concat_ranges(starts, sizes)),
                    lengths_to_offsets(sizes),
                ),
                shingles=to_list_array(
                    hashes[concat_ranges(starts, n_shingles)],
                    lengths_to_offsets(n_shingles),
                ),
                shingle_size=shingle_sizes,
            )
            yield {
                "windows": to_list_array(windows, np.searchsorted(starts, words.bounds))
            }

    schema = "windows array<struct<words: array<string>, shingles: array<long>, shingle_size: int>>"
    items = benchmark.select(
        "item_id",
        apply_arrow_udf(
            benchmark.sparkSession,
            extract_windows,
            schema,
            text=F.coalesce("text", F.lit("")),
        ),
    )
    return materialize(
        items.select("item_id", F.inline("windows")).withColumn(
            "window", F.xxhash64("words")
        )
    )


def _build_prefix_index(
    windows: DataFrame, corpus: Corpus, shingle_sizes: Sequence[int], containment: float
) -> DataFrame:
    """Return each distinct window's rarest shingles with their ``offset``, enough that any match must contain one."""
    min_overlap = F.ceil(F.size("shingles") * containment - 1e-9)
    shingles = materialize(
        windows.dropDuplicates(["window"]).select(
            "window",
            "words",
            "shingle_size",
            (F.size("shingles") - min_overlap).alias("may_lack"),
            F.posexplode("shingles").alias("offset", "shingle"),
        )
    )
    count = partial(
        _count,
        bitmap=broadcast_bloom_filter(shingles.select("shingle")),
        shingle_sizes=shingle_sizes,
    )
    counts = map_batches(corpus.texts().select("text"), count, "shingle long, n long")
    counted = salted_join(
        shingles,
        counts.groupBy("shingle").agg(F.sum("n").alias("n")),
        ["shingle"],
        "window",
        "left",
    )
    rank = F.row_number().over(
        Window.partitionBy("window").orderBy(
            F.asc_nulls_first("n"), "shingle", "offset"
        )
    )
    rarest = counted.withColumn("rank", rank).filter("rank <= may_lack + 1")
    return materialize(rarest.filter("n IS NOT NULL").drop("rank", "n"))


def _contains_window(span: Column) -> Column:
    size = F.col("shingle_size")
    starts = F.sequence(F.lit(1), F.size("words") - size + 1)
    mismatches = F.filter(
        starts,
        lambda start: F.slice(span, start, size) != F.slice("words", start, size),
    )
    return (span == F.col("words")) | (F.size(mismatches) <= F.col("may_lack"))


def _filter_shingles(
    words: Words, bitmap: Broadcast, shingle_sizes: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices, in ascending order, and hashes of the shingles that pass the Bloom filter."""
    candidates = []
    for size in shingle_sizes:
        hashes = words.window_hashes(size)
        starts = np.flatnonzero(
            bloom_might_contain(bitmap.value, hashes) & (words.remaining >= size)
        )
        candidates.append(np.stack([starts, hashes[starts]]))
    starts, hashes = np.concatenate(candidates, axis=1)
    order = np.argsort(starts)
    return starts[order], hashes[order]


def _count(
    batches: RecordBatches, bitmap: Broadcast, shingle_sizes: Sequence[int]
) -> ColumnBatches:
    for batch in iter_text_slices(batches):
        _, hashes = _filter_shingles(
            Words.of(batch["text"], ALPHANUMERIC, lower=True), bitmap, shingle_sizes
        )
        shingles, counts = np.unique(hashes, return_counts=True)
        yield {"shingle": shingles, "n": counts}


def _generate_probes(
    batches: RecordBatches,
    bitmap: Broadcast,
    shingle_sizes: Sequence[int],
    window_words: int,
) -> ColumnBatches:
    for batch in iter_text_slices(batches):
        words = Words.of(batch["text"], ALPHANUMERIC, lower=True)
        starts, hashes = _filter_shingles(words, bitmap, shingle_sizes)
        positions = words.positions(starts)
        n_preceding = np.minimum(positions, max(window_words - SHINGLE_WORDS, 0))
        lengths = n_preceding + np.minimum(words.remaining[starts], window_words)
        context = to_list_array(
            words.strings(concat_ranges(starts - n_preceding, lengths)),
            lengths_to_offsets(lengths),
        )
        probes = to_struct_array(
            shingle=hashes, position=positions, lead=n_preceding, context=context
        )
        yield {name: batch[name] for name in ROW_KEY} | {
            "n_words": words.counts,
            "probes": to_list_array(probes, np.searchsorted(starts, words.bounds)),
        }
