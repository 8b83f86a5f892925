"""Near-duplicate document detection using SuperMinHash, LSH banding, exact verification and union-find."""

from fractions import Fraction
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoodscope.llm.batches import (
    RecordBatches,
    ColumnBatches,
    to_list_array,
    map_batches,
    iter_text_slices,
)
from hoodscope.llm.corpus import ROW_KEY, Corpus, quoted_col, columns_except
from hoodscope.llm.spreading import bloom_prefilter, salted_join, with_group_aggregates
from hoodscope.llm.superminhash import (
    PARITY_WORDS,
    Banding,
    compute_parity_bitmaps,
    compute_shingle_sets,
    compute_signatures,
)
from hoodscope.operators.components import with_component
from hoodscope.operators.frames import materialize
from hoodscope.operators.joins import tiled_join

# Candidates per text and shared shingle in the first pass over cross-component buckets, and the growth factor per pass.
PARTNERS_PER_PASS = 64


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    miss_rate: float = 1e-6,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster near-duplicate documents, returning each row's ID, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents match if their sets of lowercased word shingles have a Jaccard similarity of at least
    ``similarity``. ``component_id`` is the smallest ID in the row's connected component, and ``kept`` is true if that
    is the row's own ID. Every match is verified on the full sets. The false negative probability is at most
    ``miss_rate`` for a pair exactly at the threshold, and far lower for more similar pairs.

    A text with fewer than ``shingle_words`` words is a single shingle. A text that is null or has no words has no
    shingles and never matches. Duplicate rows each get the same result, and rows that share an ID are evaluated on
    their own texts. A row with a null ID can join a cluster but is never kept; if unmatched, its ``component_id`` is
    null. Texts are never truncated, empty input returns an empty result, and other columns are ignored.
    """
    clusters = _cluster_documents(
        Corpus(docs, id_column, text_column), shingle_words, similarity, miss_rate
    )
    is_representative = F.coalesce(F.col("id") == F.col("component_id"), F.lit(False))
    return clusters.select(
        F.col("id").alias(id_column),
        "n_shingles",
        "component_id",
        is_representative.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    miss_rate: float = 1e-6,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the document with the smallest ID in each :func:`group_near_duplicates` cluster, with all its columns.

    Rows with the same ID and text are deduplicated. Rows with a null ID are kept only if their whole cluster has no ID.
    """
    corpus = Corpus(docs, id_column, text_column)
    clusters = _cluster_documents(corpus, shingle_words, similarity, miss_rate)
    is_representative = F.bool_and(F.col("id").eqNullSafe(F.col("component_id")))
    key_stats = clusters.groupBy(*ROW_KEY).agg(
        is_representative.alias("stays"), F.count("*").alias("copies")
    )
    duplicate_keys = materialize(
        key_stats.filter(~F.col("stays") | (F.col("copies") > 1))
    )

    rows, duplicate_info = corpus.attach(duplicate_keys)
    columns = columns_except(docs, [])
    unique_rows = rows.filter(duplicate_info.isNull()).select(*columns)
    if duplicate_keys.filter("stays").isEmpty():
        return unique_rows
    duplicate_groups = rows.filter(duplicate_info["stays"]).groupBy(
        quoted_col(id_column), corpus.version
    )
    return unique_rows.union(
        duplicate_groups.agg(F.any_value(F.struct(*columns)).alias("row")).select(
            "row.*"
        )
    )


def _cluster_documents(
    corpus: Corpus, shingle_words: int, similarity: float, miss_rate: float
) -> DataFrame:
    """Return each row's key, ``n_shingles`` and ``component_id``. Identical texts share a single graph node."""
    if not 0 < similarity <= 1 or shingle_words < 1:
        raise ValueError(
            "The similarity must be above 0 and at most 1, and a shingle needs at least one word."
        )
    threshold = Fraction(similarity).limit_denominator(10_000)
    texts = corpus.texts().withColumn("digest", F.unhex(F.md5("text")))
    sketch_fn = partial(
        _compute_sketches,
        shingle_words=shingle_words,
        banding=Banding.for_similarity(similarity, miss_rate),
    )
    sketches = materialize(
        map_batches(
            texts,
            sketch_fn,
            "id long, version long, digest binary, n_shingles long, buckets array<long>",
        )
    )
    nodes = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(
            F.min("id").alias("first_id"),
            F.count("*").alias("copies"),
            F.any_value("buckets").alias("buckets"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )

    # Compare bucket members with a single pivot, the document with the smallest ID, to avoid comparing all pairs.
    pivot_order = F.coalesce("first_id", "node").alias("earliness")
    bucket_members = nodes.select(
        "node", pivot_order, F.explode("buckets").alias("bucket")
    )
    bucket_aggs = F.count("*").alias("members"), F.min_by("node", "earliness").alias(
        "pivot"
    )
    collisions = materialize(
        with_group_aggregates(
            bucket_members, ["bucket"], "node", *bucket_aggs, where=F.col("members") > 1
        ).drop("earliness")
    )
    shingle_sets = _build_shingle_sets(
        texts, nodes.join(collisions.select("node").distinct(), "node"), shingle_words
    )
    candidate_pairs = materialize(
        collisions.filter("node != pivot").select("node", "pivot").distinct()
    )
    edges = _verify_candidate_pairs(candidate_pairs, shingle_sets, threshold)
    components = _resolve_cross_component_buckets(
        collisions.filter("members > 2"),
        shingle_sets,
        candidate_pairs,
        edges,
        threshold,
    )

    clustered = nodes.join(components, "node", "left").filter(
        "copies > 1 OR component IS NOT NULL"
    )
    clustered = clustered.select(
        "digest", "first_id", "node", F.coalesce("component", "node").alias("component")
    )
    labeled = with_group_aggregates(
        clustered, ["component"], "node", F.min("first_id").alias("component_id")
    )
    rows = salted_join(
        sketches,
        materialize(labeled.select("digest", "component_id")),
        ["digest"],
        "id",
        "left",
    )
    return rows.select(
        *ROW_KEY, "n_shingles", F.coalesce("component_id", "id").alias("component_id")
    )


def _compute_sketches(
    batches: RecordBatches, shingle_words: int, banding: Banding
) -> ColumnBatches:
    for batch in iter_text_slices(batches):
        shingles, offsets = compute_shingle_sets(batch["text"], shingle_words)
        buckets = banding.buckets(compute_signatures(shingles, offsets))
        yield {name: batch[name] for name in (*ROW_KEY, "digest")} | {
            "n_shingles": np.diff(offsets),
            "buckets": to_list_array(
                buckets.ravel(), np.arange(len(offsets)) * banding.bands
            ),
        }


def _build_shingle_sets(
    texts: DataFrame, nodes: DataFrame, shingle_words: int
) -> DataFrame:
    """Materialize ``shingles`` for the candidate ``nodes`` only, since shingle sets are larger than their texts."""

    def shingle_batches(batches: RecordBatches) -> ColumnBatches:
        for batch in iter_text_slices(batches):
            shingle_sets = compute_shingle_sets(batch["text"], shingle_words)
            yield {
                "node": batch["node"],
                "shingles": to_list_array(*shingle_sets),
                "parity": list(compute_parity_bitmaps(*shingle_sets)),
            }

    candidate_keys = materialize(
        nodes.select("node", "digest", F.xxhash64("digest", "first_id").alias("holder"))
    )
    keyed_texts = texts.withColumn("holder", F.xxhash64("digest", "id"))
    matched = bloom_prefilter(
        keyed_texts, F.col("holder"), candidate_keys.select("holder")
    ).join(candidate_keys, ["holder", "digest"])
    node_texts = matched.select("node", "text").dropDuplicates(["node"])
    return materialize(
        map_batches(
            node_texts,
            shingle_batches,
            "node long, shingles array<long>, parity array<long>",
        )
    )


def _verify_candidate_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the (``node``, ``pivot``) pairs whose exact Jaccard similarity is at least ``threshold``."""
    shingle_sets = shingle_sets.select("node", "shingles")
    joined = salted_join(
        pairs, shingle_sets.toDF("pivot", "pivot_shingles"), ["pivot"], "node"
    ).join(shingle_sets, "node")
    total_size = F.size("shingles").cast("long") + F.size("pivot_shingles")
    intersection_size = F.size(F.array_intersect("shingles", "pivot_shingles")).cast(
        "long"
    )
    is_match = (
        intersection_size * (threshold.numerator + threshold.denominator)
        >= total_size * threshold.numerator
    )
    return materialize(joined.filter(is_match).select("node", "pivot"))


def _resolve_cross_component_buckets(
    collisions: DataFrame,
    shingle_sets: DataFrame,
    checked_pairs: DataFrame,
    edges: DataFrame,
    threshold: Fraction,
) -> DataFrame:
    """Return each candidate node's ``component`` after adding the matches that the pivot comparison missed.

    A missed match can only change the result if its bucket spans several components. Members of those buckets are
    paired by prefix filtering on their rarest shingles, which is exact and skips texts that only quote the same
    passage. Each pass samples a larger fraction of them as pivots until all have been used. By then, large groups of
    near-duplicates have merged into one component, and no pairs are generated within a component. Pairs already in
    ``checked_pairs`` are not verified again.
    """
    components = materialize(
        with_component(shingle_sets.select("node", "parity"), "node", edges)
    )
    spans_components = (F.min("component") != F.max("component")).alias("mixed")
    labeled = materialize(
        collisions.join(components, "node").select("bucket", "node", "component")
    )
    unresolved = with_group_aggregates(
        labeled, ["bucket"], "node", spans_components, where=F.col("mixed")
    )
    probes = _select_prefix_shingles(
        shingle_sets.join(materialize(unresolved.select("node").distinct()), "node"),
        threshold,
    )

    candidate_budget = PARTNERS_PER_PASS
    while True:
        probes = _filter_cross_component_probes(probes.join(components, "node"))
        max_candidates = probes.agg(F.max("rivals")).first()[0]
        if max_candidates is None:
            return components
        uniform_hash = F.pmod(F.xxhash64("node"), F.lit(1 << 40)) / (1 << 40)
        is_pivot = F.col("waiting") & (
            uniform_hash * F.col("rivals") <= candidate_budget
        )
        pairs = _generate_cross_component_pairs(
            probes.filter(is_pivot), probes, threshold
        )
        pairs = materialize(
            pairs.join(
                checked_pairs.union(checked_pairs.select("pivot", "node")),
                ["node", "pivot"],
                "anti",
            )
        )
        checked_pairs = checked_pairs.union(pairs)
        edges = edges.union(_verify_candidate_pairs(pairs, shingle_sets, threshold))
        components = materialize(
            with_component(shingle_sets.select("node", "parity"), "node", edges)
        )
        if max_candidates <= candidate_budget:
            return components
        probes = probes.select(
            "shingle",
            "node",
            "size",
            "reach",
            (F.col("waiting") & ~is_pivot).alias("waiting"),
        )
        candidate_budget *= PARTNERS_PER_PASS


def _select_prefix_shingles(shingle_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Apply prefix filtering: keep each shingle that could be the rarest one its set shares with a similar set.

    In that case the overlap is limited to this shingle and the set's more frequent ones, which bounds the size of a
    matching set by ``reach``. The smaller set of a matching pair has ``reach >= size``, so those rows are flagged as
    pending pivots in the ``waiting`` column.
    """
    shingles = shingle_sets.selectExpr(
        "node", "bigint(size(shingles)) AS size", "explode(shingles) AS shingle"
    )
    shared_shingles = with_group_aggregates(
        shingles,
        ["shingle"],
        "node",
        F.count("*").alias("holders"),
        where=F.col("holders") > 1,
    )
    max_overlap = (
        F.row_number()
        .over(Window.partitionBy("node").orderBy(F.desc("holders"), "shingle"))
        .cast("long")
    )
    max_match_size = F.floor(
        max_overlap
        * (threshold.numerator + threshold.denominator)
        / threshold.numerator
    ) - F.col("size")
    prefixes = materialize(
        shared_shingles.select("shingle", "node", "size", max_match_size.alias("reach"))
        .filter(
            F.col("reach") * threshold.denominator
            >= F.col("size") * threshold.numerator
        )
        .withColumn("waiting", F.col("reach") >= F.col("size"))
    )
    min_pivot_size = F.min(F.when(F.col("waiting"), F.col("size"))).alias(
        "smallest_pivot"
    )
    return (
        with_group_aggregates(prefixes, ["shingle"], "node", min_pivot_size)
        .filter("reach >= smallest_pivot")
        .drop("smallest_pivot")
    )


def _filter_cross_component_probes(probes: DataFrame) -> DataFrame:
    """Keep probes whose shingle occurs in several components, adding the candidate count per node as ``rivals``."""
    probes = materialize(probes)
    component_counts = probes.groupBy("shingle", "component").agg(
        F.count("*").alias("n"), F.count_if("waiting").alias("pivots")
    )
    n_candidates = F.least(F.sum("n") - F.max("n"), F.sum("pivots"))
    shingle_stats = component_counts.groupBy("shingle").agg(
        n_candidates.alias("rivals"), F.max_by("component", "n").alias("largest")
    )
    active_probes = salted_join(
        probes, shingle_stats.filter("rivals > 0"), ["shingle"], "node"
    )
    return materialize(
        active_probes.withColumn(
            "in_largest", F.col("component") == F.col("largest")
        ).drop("largest")
    )


def _generate_cross_component_pairs(
    pivots: DataFrame, probes: DataFrame, threshold: Fraction
) -> DataFrame:
    """Pair pivots with nodes in other components that share a shingle, without self-joining the largest component.

    A pair is pruned if its set sizes or parity bitmaps already show that its similarity is below the threshold.
    """
    join_sides = F.when(F.col("in_largest"), F.lit([False])).otherwise(
        F.lit([False, True])
    )
    pivot_columns = [
        F.col(name).alias(f"pivot_{name}")
        for name in ("component", "size", "reach", "parity")
    ]
    pivots = pivots.select(
        "shingle",
        F.col("node").alias("pivot"),
        *pivot_columns,
        F.explode(join_sides).alias("in_largest"),
    )
    pairs = tiled_join(probes, pivots, ["shingle", "in_largest"])
    size_filtered = pairs.filter(
        "component != pivot_component AND pivot_size <= least(size, reach) AND size <= pivot_reach"
    )
    hamming_distance = sum(
        F.expr(f"bit_count(parity[{word}] ^ pivot_parity[{word}])")
        for word in range(PARITY_WORDS)
    )
    scaled_max_distance = (F.col("size") + F.col("pivot_size")) * (
        threshold.denominator - threshold.numerator
    )
    candidate_pairs = size_filtered.filter(
        hamming_distance * (threshold.denominator + threshold.numerator)
        <= scaled_max_distance
    )
    return candidate_pairs.select("node", "pivot").distinct()
