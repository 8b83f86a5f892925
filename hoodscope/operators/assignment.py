"""Greedy one-to-one matching within groups, closest pairs first."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoodscope.functions.geo import (
    EARTH_RADIUS_M,
    MAX_DISTANCE_M,
    POINT_COLUMNS,
    distance_to_chord,
)
from hoodscope.operators.frames import materialize, union_all
from hoodscope.operators.joins import join_null_safe
from hoodscope.operators.ordered import with_row_number
from hoodscope.operators.proximity import find_nearest_target

MEMBERS_PER_TASK = 50_000

_PAIR_SCHEMA = "left_id string, right_id string, distance_m int"


def pair_closest_first(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    members_per_task: int = MEMBERS_PER_TASK,
) -> DataFrame:
    """Match rows of ``left`` and ``right`` with equal ``keys``, using each row at most once.

    Both inputs have a unique ``id`` and a nullable point. The result ``(left_id, right_id, distance_m)`` is equivalent
    to sorting all candidate pairs by distance in whole metres (nulls last), left id and right id, then greedily
    accepting each pair whose rows are both unmatched. The candidates are never enumerated: mutual nearest neighbors
    are guaranteed to match, and matching them early does not affect the other pairs.

    Groups of up to ``members_per_task`` rows are solved within a single task. Larger groups have their guaranteed
    pairs removed in distributed passes until they fit that limit.
    """
    members = union_all(
        df.select(*keys, "id", *POINT_COLUMNS, F.lit(is_left).alias("is_left")).dropna(
            subset=list(keys)
        )
        for df, is_left in ((left, True), (right, False))
    )
    pairs = []
    while True:
        members = materialize(_filter_matchable_groups(members, keys))
        pairs.append(
            _pair_in_tasks(members.filter(F.col("members") <= members_per_task), keys)
        )
        oversized = members.filter(F.col("members") > members_per_task)
        if oversized.isEmpty():
            return union_all(pairs)
        matches = materialize(_certain_pairs(oversized, keys))
        pairs.append(matches)
        matched_ids = (
            matches.select("left_id", F.lit(True))
            .union(matches.select("right_id", F.lit(False)))
            .toDF("id", "is_left")
        )
        members = oversized.join(matched_ids, ["id", "is_left"], "left_anti").drop(
            "members", "measurable"
        )


def _filter_matchable_groups(members: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep groups with rows on both sides, adding the group size and whether any pair has a known distance."""
    is_left = F.col("is_left")
    has_point = F.col("x").isNotNull()
    groups = members.groupBy(*keys).agg(
        F.count("*").alias("members"),
        (F.bool_or(is_left) & F.bool_or(~is_left)).alias("open"),
        (F.bool_or(is_left & has_point) & F.bool_or(~is_left & has_point)).alias(
            "measurable"
        ),
    )
    return join_null_safe(members, groups.filter("open").drop("open"), keys)


def _certain_pairs(members: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find pairs guaranteed to be in the greedy matching, without collecting a group into one task.

    Rows that differ only by id form a queue: one side's rows at one location, or an entire side if no distance is
    known. Two queues that are mutual nearest neighbors are matched by position; if either has a distance tie, only
    their heads are matched. The result also includes the pairs from :func:`_assign_by_capacity`.
    """
    measurable = F.col("measurable")
    queue_keys = [*keys, "is_left", *POINT_COLUMNS]
    eligible = members.filter(~measurable | F.col("x").isNotNull())
    eligible = eligible.withColumns(
        {axis: F.when(measurable, F.col(axis)) for axis in POINT_COLUMNS}
    )
    heads = materialize(
        eligible.groupBy(*queue_keys, "measurable").agg(F.min("id").alias("id"))
    )
    left_heads = heads.filter("is_left")
    right_heads = heads.filter(~F.col("is_left"))

    def find_nearest_heads(
        sources: DataFrame, targets: DataFrame, *output_cols: str
    ) -> DataFrame:
        nearest = find_nearest_target(
            sources.filter(measurable),
            targets.filter(measurable),
            MAX_DISTANCE_M + 1,
            by=keys,
        )
        choices = sources.join(nearest, [*keys, *POINT_COLUMNS]).select(
            "id", "nearest_id", "tied", "distance_m"
        )
        return choices.toDF(*output_cols, "distance_m")

    left_choices = materialize(
        find_nearest_heads(
            left_heads, right_heads, "left_head", "right_head", "left_tied"
        )
    )
    right_choices = materialize(
        find_nearest_heads(
            right_heads, left_heads, "right_head", "left_head", "right_tied"
        )
    )
    mutual_pairs = left_choices.join(
        right_choices, ["left_head", "right_head", "distance_m"]
    )
    no_distance_pairs = (
        left_heads.filter(~measurable)
        .select(*keys, F.col("id").alias("left_head"))
        .join(right_heads.select(*keys, F.col("id").alias("right_head")), list(keys))
    )
    head_pairs = union_all([mutual_pairs, no_distance_pairs.drop(*keys)]).fillna(
        False, ["left_tied", "right_tied"]
    )

    ranked = with_row_number(
        eligible.select(*queue_keys, "id"), queue_keys, ["id"], "place"
    )
    ranked = materialize(
        join_null_safe(
            ranked, heads.select(*queue_keys, F.col("id").alias("head")), queue_keys
        )
    )
    left = (
        ranked.filter("is_left")
        .select("head", "id", "place")
        .toDF("left_head", "left_id", "place")
    )
    right = (
        ranked.filter(~F.col("is_left"))
        .select("head", "id", "place")
        .toDF("right_head", "right_id", "place")
    )
    is_guaranteed = (F.col("place") == 1) | ~(F.col("left_tied") | F.col("right_tied"))
    pairs = (
        left.join(head_pairs, "left_head")
        .filter(is_guaranteed)
        .join(right, ["right_head", "place"])
    )
    choices = union_all(
        side.toDF("head", "chosen", "tied", "distance_m").withColumn(
            "is_left", F.lit(is_left)
        )
        for side, is_left in ((left_choices, True), (right_choices, False))
    )
    return (
        pairs.select("left_id", "right_id", "distance_m")
        .union(_assign_by_capacity(ranked, choices, keys))
        .distinct()
    )


def _assign_by_capacity(
    ranked: DataFrame, choices: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Assign rows to their nearest location in distance and id order, using its row count as its capacity.

    This agrees with the greedy matching until a row in the group has a distance tie or its nearest location is full,
    so every pair before that distance is guaranteed. If one side has a single location, this resolves the whole group
    in one pass.
    """
    candidates = ranked.join(choices, ["head", "is_left"]).select(
        *keys, "id", *choices.columns
    )
    ranked_candidates = with_row_number(
        candidates, ["is_left", "chosen"], ["distance_m", "id"], "turn"
    )
    slots = ranked.select(~F.col("is_left"), "head", "place", "id").toDF(
        "is_left", "chosen", "turn", "partner"
    )
    assignments = materialize(
        ranked_candidates.join(slots, ["is_left", "chosen", "turn"], "left")
    )
    distance = F.col("distance_m")
    is_left = F.col("is_left")
    partner = F.col("partner")
    max_safe_distance = F.when(F.col("tied"), distance - 1).when(
        partner.isNull(), distance
    )
    cutoffs = assignments.groupBy(*keys, "is_left").agg(
        F.min(max_safe_distance).alias("horizon")
    )
    matched = join_null_safe(
        assignments.filter(partner.isNotNull()), cutoffs, [*keys, "is_left"]
    )
    pair_ids = F.when(is_left, F.array("id", "partner")).otherwise(
        F.array("partner", "id")
    )
    return matched.filter(distance <= F.coalesce("horizon", distance)).select(
        pair_ids[0], pair_ids[1], distance
    )


def _pair_in_tasks(members: DataFrame, keys: Sequence[str]) -> DataFrame:
    member = F.struct("id", *POINT_COLUMNS)
    groups = members.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.when(F.col("is_left"), member))).alias("left"),
        F.sort_array(F.collect_list(F.when(~F.col("is_left"), member))).alias("right"),
    )
    return groups.select("left", "right").mapInArrow(_pair_groups, _PAIR_SCHEMA)


def _pair_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {"left_id": pa.string(), "right_id": pa.string(), "distance_m": pa.int32()}
    )
    for batch in batches:
        groups = zip(batch["left"], batch["right"])
        pairs = [
            pair
            for left, right in groups
            for pair in _pair_group(left.as_py(), right.as_py())
        ]
        yield pa.RecordBatch.from_pylist(pairs, schema)


def _pair_group(left: list[dict], right: list[dict]) -> Iterator[dict]:
    """Match rows that have coordinates by distance, then match the remaining rows in id order."""
    with_points = [
        [row for row in side if row["x"] is not None] for side in (left, right)
    ]
    pairs = list(_pair_by_distance(*with_points))
    yield from pairs
    matched_left, matched_right = (
        {pair[id_col] for pair in pairs} for id_col in ("left_id", "right_id")
    )
    unmatched_left = (row["id"] for row in left if row["id"] not in matched_left)
    unmatched_right = (row["id"] for row in right if row["id"] not in matched_right)
    for left_id, right_id in zip(unmatched_left, unmatched_right):
        yield {"left_id": left_id, "right_id": right_id, "distance_m": None}


def _pair_by_distance(left: list[dict], right: list[dict]) -> Iterator[dict]:
    """Match mutual nearest neighbors using the nearest-neighbor chain algorithm.

    Both sides are sorted by id, so distance ties resolve to the smallest id. Matched rows are masked by setting their
    coordinates to infinity. Memory usage is linear.
    """
    points = [
        np.array([[row[axis] for row in side] for axis in POINT_COLUMNS])
        for side in (left, right)
    ]
    chain: list[int] = []
    remaining_pairs = min(len(left), len(right))
    while remaining_pairs:
        chain = chain or [int(np.isfinite(points[0][0]).argmax())]
        current_side, other_side = (0, 1) if len(chain) % 2 else (1, 0)
        nearest_idx, distance_m = _find_nearest(
            points[other_side], points[current_side][:, chain[-1]]
        )
        if len(chain) < 2 or nearest_idx != chain[-2]:
            chain.append(nearest_idx)
            continue
        pair = {current_side: chain.pop(), other_side: chain.pop()}
        points[0][:, pair[0]] = points[1][:, pair[1]] = np.inf
        remaining_pairs -= 1
        yield {
            "left_id": left[pair[0]]["id"],
            "right_id": right[pair[1]]["id"],
            "distance_m": distance_m,
        }


def _find_nearest(points: np.ndarray, origin: np.ndarray) -> tuple[int, int]:
    """Return the index and distance of the point nearest to ``origin`` in whole metres, breaking ties by index."""
    deltas = points - origin[:, None]
    chords_sq = np.einsum("ij,ij->j", deltas, deltas)
    min_sq = chords_sq.min()
    distance_m = math.floor(
        2 * EARTH_RADIUS_M * math.asin(min(math.sqrt(min_sq) / (2 * EARTH_RADIUS_M), 1))
        + 0.5
    )
    return (
        int(
            (
                chords_sq <= max(distance_to_chord(distance_m + 0.5) ** 2, min_sq)
            ).argmax()
        ),
        distance_m,
    )
