"""Helpers for counting the rows shuffled by a query plan."""

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame

from hoodscope.session import spark_setting


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute ``df`` with automatic broadcast joins disabled and return the number of shuffle records written."""
    with spark_setting(df.sparkSession, "spark.sql.autoBroadcastJoinThreshold", -1):
        replanned_df = df.select("*")
        replanned_df.collect()
    return _count_subtree_shuffled_rows(
        replanned_df._jdf.queryExecution().executedPlan()
    )


def _count_subtree_shuffled_rows(node: JavaObject) -> int:
    name = node.nodeName()
    if name == "AdaptiveSparkPlan":
        return _count_subtree_shuffled_rows(node.executedPlan())
    if name.endswith("QueryStage"):
        return _count_subtree_shuffled_rows(node.plan())
    records_written = (
        node.metrics().apply("shuffleRecordsWritten").value()
        if name == "Exchange"
        else 0
    )
    children = node.children()
    return records_written + sum(
        _count_subtree_shuffled_rows(children.apply(i)) for i in range(children.size())
    )
