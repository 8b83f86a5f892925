"""Train a maximum-entropy language model on a full corpus and score documents with it.

Texts are split on ASCII whitespace, with ASCII letters lowercased and one end token appended. Tokens are identified
by 64-bit hashes. Every training token is a leaf of a hierarchical softmax tree, and every decision on its path is
conditioned on the context. The most frequent tokens are reached in two decisions. All others first share an outcome
with the rest of their suffix bucket, which includes one leaf for out-of-vocabulary (OOV) tokens; further decisions
distinguish them. Training starts from unigram counts with add-0.5 smoothing. In context features, a token is
represented both by its identity and by its outcome.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hoodscope.llm.arrays import lengths_to_offsets, mix, concat_ranges
from hoodscope.llm.batches import (
    RecordBatches,
    ColumnBatches,
    to_list_array,
    to_struct_array,
    broadcast,
    map_batches,
    iter_text_slices,
)
from hoodscope.llm.corpus import Corpus
from hoodscope.llm.maxent import (
    OUTCOMES,
    FEATURE_TEMPLATES,
    WIDTH,
    MaxEnt,
    FeatureTemplate,
    WordTree,
)
from hoodscope.llm.spreading import NUM_SALTS, salted_join
from hoodscope.llm.words import Words
from hoodscope.operators.frames import discarding_steps, materialize
from hoodscope.session import spark_setting

SUFFIX_BUCKETS = OUTCOMES // 2
SMOOTHING = 0.5
BROADCAST_TOKENS = 1 << 20
BROADCAST_TABLE_BITS = 19

_END_TOKEN = 0
_MIN_TABLE_BITS = 17
_SLICES_PER_COUNT = 24
_WORDS_PER_SLICE = 1 << 17
_ROWS_PER_BLOCK = 128
_BLOCKS_PER_BATCH = 512

# One (document ids, document offsets, concatenated word ids) tuple per slice of texts.
_Slices = Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Tokens:
    """The concatenated tokens of a batch of texts."""

    hashes: np.ndarray
    endings: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        words = Words.of(texts, lower=True)
        data = np.frombuffer(words.data, np.uint8)
        penultimate = np.where(words.ends - words.starts > 1, data[words.ends - 2], 0)
        suffixes = (
            mix(penultimate.astype(np.int64) << 8 | data[words.ends - 1])
            & (SUFFIX_BUCKETS - 1)
        ).astype(np.int16)
        text_ends = words.bounds[1:]
        offsets = words.bounds + np.arange(len(words.bounds))
        return cls(
            np.insert(words.hashes, text_ends, _END_TOKEN),
            np.insert(suffixes, text_ends, 0),
            offsets,
        )

    @property
    def positions(self) -> np.ndarray:
        return concat_ranges(0, np.diff(self.bounds))


@dataclass(frozen=True)
class LanguageModel:
    """A language model whose ``vocabulary`` stays a DataFrame, holding each training token's count and ``word`` id.

    ``unseen`` maps each suffix bucket to the word id used for its OOV tokens.
    """

    vocabulary: DataFrame
    train_tokens: int
    distinct_tokens: int
    unseen: np.ndarray
    maxent: MaxEnt


@dataclass(frozen=True)
class _Lexicon:
    """Maps tokens to word ids, using a broadcast lookup for ``common`` tokens and a join for any ``rare`` ones."""

    common: Broadcast
    rare: DataFrame | None
    word_type: np.dtype

    @classmethod
    def of(cls, model: LanguageModel, broadcast_tokens: int) -> "_Lexicon":
        is_common = F.col("n") >= _min_broadcast_count(
            model.vocabulary, broadcast_tokens
        )
        common = model.vocabulary.where(is_common).select("token", "word").toArrow()
        lookup = (common["token"].to_numpy(), common["word"].to_numpy(), model.unseen)
        rare = (
            model.vocabulary.where(~is_common).drop("n")
            if len(common) < model.distinct_tokens
            else None
        )
        word_type = np.min_scalar_type(model.maxent.tree.bounds[-1])
        return cls(broadcast(model.vocabulary.sparkSession, lookup), rare, word_type)

    def map_words(
        self,
        texts: DataFrame,
        func: Callable[[_Slices], ColumnBatches],
        schema: str,
        max_partitions: int | None = None,
    ) -> DataFrame:
        """Map each partition's word ids to any number of ``schema`` rows, coalescing to ``max_partitions`` if set."""
        read = partial(_encode_common_words, shared=self.common)
        if self.rare is not None:
            texts, read = self._with_rare_words(texts), partial(
                _decode, word_type=self.word_type
            )
        return map_batches(
            texts.coalesce(max_partitions) if max_partitions else texts,
            lambda batches: func(read(batches)),
            schema,
        )

    def _with_rare_words(self, texts: DataFrame) -> DataFrame:
        """Return each row's ``id``, ``text`` as packed word ids, and the ``rare`` ids that replace OOV placeholders."""
        schema = "id long, text binary, rare array<struct<position: int, token: long>>"
        encoded = map_batches(
            texts,
            partial(_encode, shared=self.common, word_type=self.word_type),
            schema,
        )
        encoded = materialize(
            encoded.withColumn("row", F.monotonically_increasing_id())
        )
        matched = salted_join(
            encoded.select("row", F.inline("rare")), self.rare, ["token"], "row"
        )
        rare_words = F.collect_list(F.struct("position", "word")).alias("rare")
        return encoded.drop("rare").join(
            matched.repartition("row").groupBy("row").agg(rare_words), "row", "left"
        )


def train_language_model(
    docs: DataFrame,
    templates: Sequence[FeatureTemplate] = FEATURE_TEMPLATES,
    table_bits: int | None = None,
    steps: int = 2,
    learning_rate: float = 1.0,
    text_column: str = "text",
    broadcast_tokens: int = BROADCAST_TOKENS,
) -> LanguageModel:
    """Train a language model on every token in ``docs``.

    The texts are sharded by hash across ``steps`` distributed updates. Each update broadcasts the weights
    (2^``table_bits`` rows of 32 values), runs SGD locally in each task, and averages the deltas in a shuffle, weighting
    each row by how often the task used it. As usual with SGD, the weights depend slightly on how the input is
    partitioned. The counts do not. At most ``broadcast_tokens`` frequent tokens are broadcast, and the rest are looked
    up with a join.

    If ``table_bits`` is not set, the weight table is sized from the number of possible features in the corpus. It is
    capped at 2^``BROADCAST_TABLE_BITS`` rows (64 MiB) because every task holds a full copy. Beyond that, hash
    collisions increase, so a larger ``table_bits`` improves predictions if memory allows.

    A null or empty text is a single end token, duplicate rows count each time, texts are never truncated, and other
    columns are ignored. If the input is empty, the model treats all tokens as OOV.
    """
    texts = docs.select(Corpus(docs, text_column=text_column).text.alias("text"))
    counts = map_batches(texts, _count_tokens, "token long, ending short, n long")
    # Each step's result is materialized, so Spark can clean up its shuffle files before the next step starts.
    with spark_setting(
        docs.sparkSession,
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
        "true",
    ):
        vocabulary = materialize(
            counts.groupBy("token").agg(
                F.min("ending").alias("ending"), F.sum("n").alias("n")
            )
        )
        model = _build_unigram_model(vocabulary, templates, table_bits)
        lexicon = _Lexicon.of(model, broadcast_tokens)
        for step in range(steps):
            shard = texts.where(
                F.pmod(F.xxhash64("text"), F.lit(steps)) == step
            ).withColumn("id", F.lit(0))
            with discarding_steps():
                model = replace(
                    model,
                    maxent=_update_weights(model.maxent, lexicon, shard, learning_rate),
                )
    lexicon.common.destroy()
    return model


def score_documents(
    docs: DataFrame,
    model: LanguageModel,
    broadcast_tokens: int = BROADCAST_TOKENS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    ``score`` is the model's log10 probability of the whole text. ``base_score`` is the unigram baseline, with add-0.5
    smoothing over the vocabulary plus one OOV token. At most ``broadcast_tokens`` frequent tokens are broadcast and
    the rest are looked up with a join, so this limit does not affect the result.

    A null or empty text is a single end token. Each row is scored independently, even if its id is null or
    duplicated. Texts are never truncated, empty input gives empty output, and other columns are ignored.
    """
    texts = Corpus(docs, id_column, text_column).texts().drop("version")
    total = model.train_tokens + SMOOTHING * (model.distinct_tokens + 1)
    score = partial(
        _score, shared=_broadcast_model(docs.sparkSession, model.maxent), total=total
    )
    schema = "id long, n_tokens long, n_known long, base_score double, score double"
    return (
        _Lexicon.of(model, broadcast_tokens)
        .map_words(texts, score, schema)
        .withColumnRenamed("id", id_column)
    )


def _count_tokens(batches: RecordBatches) -> ColumnBatches:
    for group in batched(
        (Tokens.of(batch["text"]) for batch in iter_text_slices(batches)),
        _SLICES_PER_COUNT,
    ):
        tokens = pa.concat_tables(
            pa.table({"token": chunk.hashes, "ending": chunk.endings})
            for chunk in group
        )
        counts = tokens.group_by("token", use_threads=False).aggregate(
            [("ending", "min"), ([], "count_all")]
        )
        for chunk in counts.to_batches():
            yield {
                "token": chunk["token"],
                "ending": chunk["ending_min"],
                "n": chunk["count_all"],
            }


def _build_unigram_model(
    counts: DataFrame, templates: Sequence[FeatureTemplate], table_bits: int | None
) -> LanguageModel:
    """Assign each token a softmax leaf. Collects only the sizes of equal-count runs, not the full vocabulary."""
    spark = counts.sparkSession
    top_tokens = (
        counts.orderBy(F.desc("n"), "token")
        .limit(OUTCOMES - SUFFIX_BUCKETS)
        .toArrow()["token"]
    )
    top_groups = spark.createDataFrame(
        pa.table(
            {"token": top_tokens, "own": SUFFIX_BUCKETS + np.arange(len(top_tokens))}
        )
    )
    # Most tokens have one of the lowest counts, so salt those runs to avoid skew when numbering them.
    salt = F.pmod("token", F.ceil(NUM_SALTS / F.pow("n", 2))).alias("part")
    group = F.coalesce("own", "ending").alias("group")
    run_keys = ["group", "n", "part"]
    tokens = counts.join(F.broadcast(top_groups), "token", "left").select(
        "token", group, "n", salt
    )
    run_sizes = (
        tokens.groupBy(*run_keys).agg(F.count("*").alias("types")).toArrow().to_pandas()
    )

    runs = pd.concat(
        [
            run_sizes,
            pd.DataFrame(
                {"group": np.arange(SUFFIX_BUCKETS), "n": 0, "part": 0, "types": 1}
            ),
        ]
    )
    masses = np.bincount(
        runs["group"], (runs["n"] + SMOOTHING) * runs["types"], OUTCOMES
    )
    # Number outcomes by descending probability mass, so each class covers a frequency band.
    runs["outcome"] = np.argsort(np.argsort(-masses, kind="stable"))[runs["group"]]
    runs = runs.sort_values(
        ["outcome", "n", "part"], ascending=[True, False, True], ignore_index=True
    )
    run_offsets = lengths_to_offsets(runs["types"].to_numpy())
    runs["first"] = run_offsets[:-1]
    outcome_offsets = run_offsets[
        np.searchsorted(runs["outcome"], np.arange(OUTCOMES + 1))
    ]
    tree = WordTree(outcome_offsets, run_offsets, runs["n"].to_numpy() + SMOOTHING)

    run_starts = spark.createDataFrame(
        pa.table({name: runs[name].to_numpy() for name in [*run_keys, "first"]})
    )
    ranked = tokens.withColumn(
        "place", F.row_number().over(Window.partitionBy(*run_keys).orderBy("token")) - 1
    )
    word_id = (F.col("first") + F.col("place")).alias("word")
    train_tokens = int((run_sizes["n"] * run_sizes["types"]).sum())
    distinct_tokens = int(run_sizes["types"].sum())
    if table_bits is None:
        table_bits = _choose_table_bits(templates, train_tokens, distinct_tokens)
    return LanguageModel(
        vocabulary=materialize(
            ranked.join(run_starts, run_keys).select("token", "n", word_id)
        ),
        train_tokens=train_tokens,
        distinct_tokens=distinct_tokens,
        unseen=runs[runs["n"] == 0].sort_values("group")["first"].to_numpy(),
        maxent=MaxEnt.from_tree(tree, templates, table_bits),
    )


def _choose_table_bits(
    templates: Sequence[FeatureTemplate], n_tokens: int, vocab_size: int
) -> int:
    """Size the table at the minimum of two rows per feature. A template has at most one feature per context and per token."""
    n_features = sum(
        min(n_tokens, (vocab_size if by_word else OUTCOMES) ** len(distances))
        for distances, by_word in templates
    )
    return min(
        max((2 * n_features).bit_length(), _MIN_TABLE_BITS), BROADCAST_TABLE_BITS
    )


def _look_up_tokens(
    batches: RecordBatches, shared: Broadcast
) -> Iterator[tuple[pa.Array, Tokens, np.ndarray, np.ndarray]]:
    """Yield each slice's ids, tokens, word ids and the indices of lookup misses, which are provisionally OOV."""
    common_tokens, common_word_ids, oov_ids = shared.value
    index = pd.Index(common_tokens)
    for batch in iter_text_slices(batches):
        tokens = Tokens.of(batch["text"])
        word_ids = oov_ids[tokens.endings]
        indices = index.get_indexer(tokens.hashes)
        word_ids[indices >= 0] = common_word_ids[indices[indices >= 0]]
        yield batch["id"], tokens, word_ids, np.flatnonzero(indices < 0)


def _encode_common_words(batches: RecordBatches, shared: Broadcast) -> _Slices:
    return (
        (ids, tokens.bounds, word_ids)
        for ids, tokens, word_ids, _ in _look_up_tokens(batches, shared)
    )


def _encode(
    batches: RecordBatches, shared: Broadcast, word_type: np.dtype
) -> ColumnBatches:
    for ids, tokens, word_ids, rare_indices in _look_up_tokens(batches, shared):
        rare_tokens = to_struct_array(
            position=tokens.positions[rare_indices], token=tokens.hashes[rare_indices]
        )
        yield {
            "id": ids,
            "text": [
                text.tobytes()
                for text in np.split(word_ids.astype(word_type), tokens.bounds[1:-1])
            ],
            "rare": to_list_array(
                rare_tokens, np.searchsorted(rare_indices, tokens.bounds)
            ),
        }


def _decode(batches: RecordBatches, word_type: np.dtype) -> _Slices:
    """Unpack the word ids and fill in the ids of rare words."""
    for batch in iter_text_slices(batches, _WORDS_PER_SLICE * word_type.itemsize):
        packed, rare_words = batch["text"].to_pylist(), batch["rare"].flatten()
        offsets = (
            lengths_to_offsets([len(text) for text in packed]) // word_type.itemsize
        )
        word_ids = np.frombuffer(b"".join(packed), word_type).astype(np.int64)
        starts = np.repeat(
            offsets[:-1], batch["rare"].value_lengths().fill_null(0).to_numpy()
        )
        word_ids[starts + rare_words.field("position").to_numpy()] = rare_words.field(
            "word"
        ).to_numpy()
        yield batch["id"], offsets, word_ids


def _broadcast_model(spark: SparkSession, maxent: MaxEnt) -> Broadcast:
    """Broadcast the model with float16 weights to halve their size. Like the deltas, they are half precision between updates."""
    return broadcast(spark, replace(maxent, weights=maxent.weights.astype(np.float16)))


def _copy_broadcast_model(shared: Broadcast) -> MaxEnt:
    return replace(shared.value, weights=shared.value.weights.astype(np.float32))


def _update_weights(
    maxent: MaxEnt, lexicon: _Lexicon, texts: DataFrame, learning_rate: float
) -> MaxEnt:
    """Run one distributed update. Weight deltas are shuffled in blocks to parallelize the averaging."""
    shared = _broadcast_model(texts.sparkSession, maxent)
    run_sgd = partial(_run_local_sgd, shared=shared, learning_rate=learning_rate)
    # Each task emits a full table of deltas, so run only one task per core.
    n_cores = texts.sparkSession.sparkContext.defaultParallelism
    deltas = lexicon.map_words(
        texts, run_sgd, "first_row int, visits binary, change binary", n_cores
    )
    averaged = map_batches(
        deltas.repartition("first_row"), _average_deltas, "first_row int, change binary"
    )
    mean_deltas = materialize(averaged).toArrow()
    shared.destroy()
    weights = maxent.weights.astype(np.float16)
    for first_row, delta in zip(
        mean_deltas["first_row"].to_pylist(), mean_deltas["change"]
    ):
        weights[first_row : first_row + _ROWS_PER_BLOCK] += _unpack_delta(delta.as_py())
    return replace(maxent, weights=weights.astype(np.float32))


def _run_local_sgd(
    slices: _Slices, shared: Broadcast, learning_rate: float
) -> ColumnBatches:
    initial_model = shared.value
    local_model = _copy_broadcast_model(shared)
    update_counts = np.zeros(len(initial_model.weights))
    for _, offsets, word_ids in slices:
        local_model.learn(
            initial_model.tree.sequences(word_ids, concat_ranges(0, np.diff(offsets))),
            update_counts,
            learning_rate,
        )
    blocks = [
        slice(row, row + _ROWS_PER_BLOCK)
        for row in range(0, len(update_counts), _ROWS_PER_BLOCK)
    ]
    for updated_blocks in batched(
        (block for block in blocks if update_counts[block].any()), _BLOCKS_PER_BATCH
    ):
        yield {
            "first_row": [block.start for block in updated_blocks],
            "visits": [
                update_counts[block].astype(np.float32).tobytes()
                for block in updated_blocks
            ],
            "change": [
                _pack_delta(local_model.weights[block] - initial_model.weights[block])
                for block in updated_blocks
            ],
        }


def _average_deltas(batches: RecordBatches) -> ColumnBatches:
    sums = defaultdict(float)
    totals = defaultdict(float)
    for batch in batches:
        for block in batch.to_pylist():
            update_counts = np.frombuffer(block["visits"], np.float32).astype(
                np.float64
            )[:, None]
            sums[block["first_row"]] += update_counts * _unpack_delta(block["change"])
            totals[block["first_row"]] += update_counts
    yield {
        "first_row": list(sums),
        "change": [_pack_delta(sums[row] / np.maximum(totals[row], 1)) for row in sums],
    }


def _pack_delta(delta: np.ndarray) -> bytes:
    return delta.astype(np.float16).tobytes()


def _unpack_delta(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, np.float16).reshape(-1, WIDTH)


def _min_broadcast_count(vocabulary: DataFrame, limit: int) -> int:
    """Return the smallest power-of-two count threshold that at most ``limit`` tokens meet."""
    histogram = vocabulary.groupBy(F.length(F.bin("n")).alias("bits")).count().collect()
    return 1 << next(
        bits
        for bits in range(64)
        if sum(size for bit_length, size in histogram if bit_length > bits) <= limit
    )


def _score(slices: _Slices, shared: Broadcast, total: float) -> ColumnBatches:
    maxent = _copy_broadcast_model(shared)
    for ids, offsets, word_ids in slices:
        sequences = maxent.tree.sequences(word_ids, concat_ranges(0, np.diff(offsets)))
        masses = maxent.tree.masses_of(word_ids)
        yield {
            "id": ids,
            "n_tokens": np.diff(offsets),
            "n_known": np.add.reduceat(
                masses > SMOOTHING, offsets[:-1], dtype=np.int64
            ),
            "base_score": np.add.reduceat(np.log10(masses / total), offsets[:-1]),
            "score": np.add.reduceat(
                maxent.log10_probabilities(sequences), offsets[:-1]
            ),
        }
