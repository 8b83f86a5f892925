"""Approximate nearest-neighbor search over sparse, non-negative vectors using cosine similarity."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoodscope.operators.frames import materialize
from hoodscope.operators.joins import join_null_safe
from hoodscope.operators.ordered import with_row_number, top_k

VECTORS_PER_BLOCK = 1024

_SIGNATURE_BITS = 48
_FEATURES_PER_PRODUCT = 2048
_NEIGHBOR_SCHEMA = "id string, other_id string, similarity double"


def find_top_k_similar(
    entries: DataFrame, k: int, block_size: int = VECTORS_PER_BLOCK
) -> DataFrame:
    """Return each vector's approximate top ``k`` neighbors from other groups as ``(id, other_id, similarity, rank)``.

    ``entries`` has one row ``(id, group, feature, weight)`` per positive weight. Similarities are exact; only the
    search is approximate. Vectors are sorted by a random-hyperplane LSH signature (Charikar, 2002) and compared within
    blocks of ``block_size``, so signature collisions cannot cause skew. The number of hashing rounds is logarithmic
    in the number of vectors. A vector gets fewer than ``k`` neighbors only if fewer share a feature with it.
    """
    collected = entries.groupBy("id", "group").agg(
        F.sort_array(F.collect_list(F.struct("feature", "weight"))).alias("entries"),
        F.sqrt(F.sum(F.pow("weight", 2))).alias("length"),
    )
    weights = F.transform("entries.weight", lambda weight: weight / F.col("length"))
    features = F.col("entries.feature").alias("features")
    vectors = materialize(
        collected.select("id", "group", features, weights.alias("weights"))
    )

    def search_block(block: pa.Table) -> pa.Table:
        return _top_k_in_block(block, k)

    neighbors = (
        _blocks(vectors, block_size)
        .groupBy("sorting", "block")
        .applyInArrow(search_block, _NEIGHBOR_SCHEMA)
    )
    neighbors = materialize(_best(neighbors, k))
    incomplete = vectors.join(neighbors.filter(F.col("rank") == k), "id", "left_anti")
    if incomplete.isEmpty():
        return neighbors
    return _best(
        neighbors.drop("rank").union(
            _find_neighbors_by_shared_feature(incomplete, vectors, k)
        ),
        k,
    )


def _best(neighbors: DataFrame, k: int) -> DataFrame:
    deduplicated = neighbors.groupBy("id", "other_id").agg(
        F.max("similarity").alias("similarity")
    )
    return top_k(deduplicated, ["id"], [F.desc("similarity"), "other_id"], k)


def _explode_features(vectors: DataFrame) -> DataFrame:
    return vectors.select(
        "id",
        "group",
        F.inline(F.arrays_zip("features", "weights")).alias("feature", "weight"),
    )


def _blocks(vectors: DataFrame, block_size: int) -> DataFrame:
    """Replicate each vector once per hashing round (``sorting``) and assign it a ``block`` in that round."""
    num_vectors = vectors.count()
    num_blocks = math.ceil(num_vectors / block_size)
    if num_blocks <= 1:
        return vectors.withColumns({"sorting": F.lit("only"), "block": F.lit("only")})
    rounds = F.sequence(F.lit(1), F.lit(4 + 3 * math.ceil(math.log2(num_blocks))))
    # Each bit of a feature's hash is its sign in one hyperplane.
    entries = _explode_features(vectors).withColumn("sorting", F.explode(rounds))
    signs = entries.withColumn("signs", F.xxhash64("feature", "sorting"))
    bit_exprs = [
        f"sum(weight * (getbit(signs, {bit}) * 2 - 1)) > 0"
        for bit in range(_SIGNATURE_BITS)
    ]
    signatures = signs.groupBy("sorting", "id").agg(
        F.expr(f"array({', '.join(bit_exprs)})").alias("signature")
    )
    with_tiebreaker = materialize(
        signatures.withColumn("lot", F.xxhash64("id", "sorting"))
    )
    ranked = with_row_number(
        with_tiebreaker, ["sorting"], ["signature", "lot"], "place"
    )
    block = F.floor((F.col("place") - 1) / num_vectors * num_blocks)
    return ranked.select("id", "sorting", block.alias("block")).join(vectors, "id")


def _top_k_in_block(block: pa.Table, k: int) -> pa.Table:
    block = block.sort_by("id").combine_chunks()
    row_idx = pc.list_parent_indices(block["features"]).to_numpy()
    feature_idx = (
        pc.list_flatten(block["features"])
        .combine_chunks()
        .dictionary_encode()
        .indices.to_numpy()
    )
    weights = pc.list_flatten(block["weights"]).to_numpy()
    similarity = np.zeros((block.num_rows, block.num_rows))
    for start in range(0, feature_idx.max() + 1, _FEATURES_PER_PRODUCT):
        chunk_mask = (feature_idx >= start) & (
            feature_idx < start + _FEATURES_PER_PRODUCT
        )
        dense = np.zeros((block.num_rows, feature_idx[chunk_mask].max() - start + 1))
        dense[row_idx[chunk_mask], feature_idx[chunk_mask] - start] = weights[
            chunk_mask
        ]
        similarity += dense @ dense.T
    groups = block["group"].combine_chunks().dictionary_encode().indices.to_numpy()
    similarity[groups[:, None] == groups] = 0
    top_k_idx = np.argsort(-similarity, axis=1, kind="stable")[:, :k]
    query_idx, rank_idx = np.nonzero(
        np.take_along_axis(similarity, top_k_idx, axis=1) > 0
    )
    neighbor_idx = top_k_idx[query_idx, rank_idx]
    ids = block["id"]
    scores = np.minimum(similarity[query_idx, neighbor_idx], 1)
    return pa.table(
        {
            "id": ids.take(query_idx),
            "other_id": ids.take(neighbor_idx),
            "similarity": scores,
        }
    )


def _find_neighbors_by_shared_feature(
    queries: DataFrame, vectors: DataFrame, k: int
) -> DataFrame:
    """Find fallback neighbors for vectors whose blocks yielded too few, using each feature's top vectors by weight.

    Each feature keeps up to 2k candidates, at most k per group, so k come from other groups whenever that many exist.
    """
    weight_order = [F.desc("weight"), "id"]
    top_per_group = top_k(
        _explode_features(vectors), ["feature", "group"], weight_order, k
    )
    top_per_feature = top_k(top_per_group, ["feature"], weight_order, 2 * k).select(
        "feature", "id", "group"
    )
    candidates = (
        _explode_features(queries)
        .join(top_per_feature.toDF("feature", "other_id", "other_group"), "feature")
        .filter(F.col("group") != F.col("other_group"))
        .select("id", "other_id")
        .distinct()
    )
    targets = (
        _explode_features(vectors)
        .select("id", "feature", "weight")
        .toDF("other_id", "feature", "other_weight")
    )
    products = join_null_safe(
        candidates.join(_explode_features(queries), "id"),
        targets,
        ["other_id", "feature"],
    )
    return products.groupBy("id", "other_id").agg(
        F.sum(F.col("weight") * F.col("other_weight")).alias("similarity")
    )
