"""Per-group skyline (Pareto frontier) over three measures."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoodscope.operators.joins import join_null_safe


def skyline(
    df: DataFrame, keys: Sequence[str], count: str, level: str, score: str
) -> DataFrame:
    """Return the non-dominated rows for each key.

    A row is dominated if another is at least as high in all three measures and strictly higher in one. ``count`` and
    ``level`` are non-negative integer columns; ``score`` is any numeric column.

    To avoid pairwise comparisons, the maximum score of each ``(count, level)`` cell is exploded to every level up to
    its own, where a running maximum in descending ``count`` order determines whether it is dominated. The cost scales
    with the values of ``level``, and each window partition holds one row per distinct ``count``.
    """
    cells = df.groupBy(*keys, count, level).agg(F.max(score).alias(score))
    exploded = cells.withColumn(
        "_at", F.explode(F.sequence(F.lit(0).cast("bigint"), level))
    )
    max_scores = exploded.groupBy(*keys, "_at", count).agg(
        F.max(score).alias("_best"),
        F.max(F.when(F.col(level) > F.col("_at"), F.col(score))).alias(
            "_from_higher_level"
        ),
    )
    higher_count_window = (
        Window.partitionBy(*keys, "_at")
        .orderBy(F.desc(count))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    score_threshold = F.greatest(
        F.max("_best").over(higher_count_window), F.col("_from_higher_level")
    )
    non_dominated = (
        max_scores.withColumn("_rival", score_threshold)
        .filter(F.col("_rival").isNull() | (F.col("_best") > F.col("_rival")))
        .select(*keys, count, F.col("_at").alias(level), F.col("_best").alias(score))
    )
    return join_null_safe(df, non_dominated, [*keys, count, level, score], "left_semi")
