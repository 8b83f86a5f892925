"""Connected components of a graph of any size and shape."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoodscope.operators.frames import materialize
from hoodscope.operators.joins import join_null_safe

EDGES_PER_TASK = 250_000

Node = str | int


def with_component(
    df: DataFrame, node_col: str, edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Add a ``component`` column with the smallest node in the connected component of each row's ``node_col``.

    ``edges`` is an undirected edge list with two node columns. While it has more than ``edges_per_task`` rows, every
    node is merged into the neighbor with the smallest hash. This shrinks any graph, including long chains, by a
    constant factor per pass (randomised contraction; Bögeholz, Brand and Todor, 2020), and a high-degree node costs
    only a partial aggregation. The remaining graph is solved with union-find in a single task.
    """
    edges = _deduplicate_edges(edges.toDF("a", "b"))
    contractions = []
    while edges.count() > edges_per_task:
        leaders = materialize(_choose_leaders(edges, seed=len(contractions)))
        contractions.append(leaders)
        for endpoint in ("a", "b"):
            edges = edges.join(leaders.toDF(endpoint, f"leader_{endpoint}"), endpoint)
        edges = _deduplicate_edges(
            edges.select(F.col("leader_a").alias("a"), F.col("leader_b").alias("b"))
        )

    node_type = edges.schema["a"].dataType.simpleString()
    labels = edges.coalesce(1).mapInArrow(
        _union_find, f"node {node_type}, label {node_type}"
    )
    if contractions:
        labels = _propagate_labels(labels, contractions)
    labelled = df.join(
        materialize(labels).toDF(node_col, "component"), node_col, "left"
    )
    return labelled.withColumn("component", F.coalesce("component", node_col))


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    normalized = edges.filter(F.col("a") != F.col("b")).select(
        F.least("a", "b"), F.greatest("a", "b")
    )
    return materialize(normalized.toDF("a", "b").distinct())


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its leader: the node with the smallest hash among itself and its neighbors."""
    min_node = F.least(
        *[
            F.struct(F.xxhash64(col, F.lit(seed)).alias("hash"), F.col(col).alias("id"))
            for col in "ab"
        ]
    )
    endpoints = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_node.alias("lower_end")
    )
    return endpoints.groupBy("node").agg(F.min("lower_end")["id"].alias("leader"))


def _propagate_labels(labels: DataFrame, contractions: list[DataFrame]) -> DataFrame:
    """Propagate contracted-graph labels to the original nodes, then relabel each component by its smallest node."""
    for leaders in reversed(contractions):
        labelled = leaders.join(labels.toDF("leader", "label"), "leader", "left")
        labels = materialize(
            labelled.select("node", F.coalesce("label", "leader").alias("label"))
        )
    min_nodes = labels.groupBy("label").agg(F.min("node").alias("smallest"))
    return join_null_safe(labels, min_nodes, ["label"]).select(
        "node", F.col("smallest").alias("label")
    )


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parent: dict[Node, Node] = {}

    def find_root(node: Node) -> Node:
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            min_root, max_root = sorted((find_root(a), find_root(b)))
            parent[max_root] = min_root
    if parent:
        columns = {"node": list(parent), "label": [find_root(node) for node in parent]}
        yield pa.record_batch(
            {name: pa.array(nodes, batch["a"].type) for name, nodes in columns.items()}
        )
