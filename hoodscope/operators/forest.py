"""Tree metrics for a forest defined by parent links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoodscope.operators.frames import materialize


def compute_tree_metrics(edges: DataFrame) -> DataFrame:
    """Compute each node's ``root``, ``depth`` and number of ``descendants`` from acyclic ``(node, parent)`` rows.

    Uses pointer doubling, so the number of passes is logarithmic in the depth and the state is one row per node.
    After k passes, ``jump`` is the ancestor exactly 2**k levels up (null if there is none), ``root`` is the highest
    ancestor within that distance, and ``size`` is the number of nodes fewer than 2**k levels down.
    """
    parent = F.col("parent")
    state = edges.select(
        "node",
        parent.alias("jump"),
        F.coalesce(parent, F.col("node")).alias("root"),
        parent.isNotNull().cast("int").alias("depth"),
        F.lit(1).cast("bigint").alias("size"),
    )
    while not (active := state.filter(F.col("jump").isNotNull())).isEmpty():
        ancestors = state.select("node", "jump", "root", "depth").toDF(
            "jump", "next_jump", "next_root", "next_depth"
        )
        advanced = active.join(ancestors, "jump").select(
            "node",
            "next_jump",
            "next_root",
            F.col("depth") + F.col("next_depth"),
            "size",
        )
        resolved = state.filter(F.col("jump").isNull())
        descendant_counts = active.groupBy(F.col("jump").alias("node")).agg(
            F.sum("size").alias("below")
        )
        updated = resolved.union(advanced).join(descendant_counts, "node", "left")
        state = materialize(
            updated.withColumn(
                "size", F.col("size") + F.coalesce("below", F.lit(0))
            ).drop("below")
        )
    return state.select(
        "node", "root", "depth", (F.col("size") - 1).alias("descendants")
    )
