"""Tests that approximate queries stay within their error bounds against an exact Python reference."""

from collections import Counter, defaultdict
from contextlib import suppress
from datetime import datetime
from itertools import pairwise
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

from hoodscope.operators.cosine import VECTORS_PER_BLOCK
from hoodscope.plans.checkins.gaps import GAP_PERCENTILES, approx_gap_quantiles_query
from hoodscope.plans.checkins.reach import approx_active_businesses_query
from hoodscope.plans.neighborhoods.character import similar_neighborhoods_query
from tests.comparison import collect_sorted_rows
from tests.rows import listing, write_lake


@pytest.fixture(params=["large_lake", "awkward_lake"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def countrywide_lake(tmp_path) -> str:
    """Write a lake with enough synthetic neighborhoods to fill four similarity search blocks."""
    rng = Random(1)
    category_names = [f"kind {i}" for i in range(150)]
    weights = [1 / rank for rank in range(1, len(category_names) + 1)]
    business_rows = [
        listing(
            f"{neighborhood_id}-{i}",
            city=f"town {neighborhood_id // 8}",
            postal_code=f"{neighborhood_id:05d}",
            categories=", ".join(rng.choices(category_names, weights, k=3)),
        )
        for neighborhood_id in range(4 * VECTORS_PER_BLOCK)
        for i in range(rng.randint(5, 15))
    ]
    return write_lake(tmp_path, business=business_rows)


def businesses(folder: str) -> dict[str, tuple[tuple, set[str]]]:
    """Map each business ID to its neighborhood key and set of categories."""
    return {
        row["business_id"]: (
            tuple(
                row[name] and row[name].lower()
                for name in ("city", "state", "postal_code")
            ),
            {token.strip(" ") for token in (row["categories"] or "").lower().split(",")}
            - {""},
        )
        for row in pq.read_table(f"{folder}/business.parquet").to_pylist()
    }


def visits(folder: str) -> dict[str, list[datetime]]:
    checkin_times = defaultdict(list)
    for row in pq.read_table(f"{folder}/checkin.parquet").to_pylist():
        for token in map(str.strip, (row["date"] or "").split(",")):
            with suppress(ValueError):
                ts = datetime.fromisoformat(token)
                checkin_times[row["business_id"]] += (
                    [ts] if f"{ts:%Y-%m-%d %H:%M:%S}" == token else []
                )
    return checkin_times


def test_active_business_estimates_are_within_five_percent(spark, folder):
    groups = defaultdict(Counter)
    checkin_times = visits(folder)
    for business_id, ((city, state, _), _) in businesses(folder).items():
        for month, count in Counter(
            ts.date().replace(day=1) for ts in checkin_times[business_id]
        ).items():
            groups["city_month", state, city, month][business_id] += count
            groups["state_month", state, None, month][business_id] += count
            groups["state", state, None, None][business_id] += count
            groups["all", None, None, None][business_id] += count

    rows = collect_sorted_rows(approx_active_businesses_query(spark, folder))
    assert Counter(row[:4] for row in rows) == dict.fromkeys(groups, 1)
    for *key, checkin_count, estimate in rows:
        assert checkin_count == groups[*key].total()
        assert estimate == pytest.approx(len(groups[*key]), rel=0.05, abs=1)


def test_gap_quantile_rank_error_is_within_half_a_percent(spark, folder):
    gaps_by_category = defaultdict(list)
    checkin_times = visits(folder)
    for business_id, (_, categories) in businesses(folder).items():
        seconds = [
            (later - earlier).total_seconds()
            for earlier, later in pairwise(sorted(checkin_times[business_id]))
        ]
        for category in categories:
            gaps_by_category[category] += seconds

    rows = collect_sorted_rows(approx_gap_quantiles_query(spark, folder))
    assert [row[:2] for row in rows] == sorted(
        (name, len(gaps)) for name, gaps in gaps_by_category.items() if gaps
    )
    for category, _, *estimates in rows:
        values = np.array(gaps_by_category[category])
        for percentile, estimate in zip(GAP_PERCENTILES.values(), estimates):
            assert (
                np.mean(values < estimate) - 0.005
                <= percentile / 100
                <= np.mean(values <= estimate) + 0.005
            )


@pytest.mark.parametrize(
    "folder", ["large_lake", "awkward_lake", "countrywide_lake"], indirect=True
)
def test_similar_neighborhoods_approximate_exact_top_k(spark, folder):
    category_counts = defaultdict(Counter)
    sizes = Counter()
    for neighborhood, categories in businesses(folder).values():
        category_counts[neighborhood].update(categories)
        sizes[neighborhood] += bool(categories)
    indices = {key: i for i, key in enumerate(key for key in sizes if sizes[key] >= 5)}
    category_names = sorted(set().union(*category_counts.values()))
    vectors = np.array(
        [[category_counts[key][name] for name in category_names] for key in indices]
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = (
        unit_vectors
        @ unit_vectors.T
        * [[left[:2] != right[:2] for right in indices] for left in indices]
    )
    sorted_cosines = -np.sort(-cosines, axis=1)

    rows = collect_sorted_rows(similar_neighborhoods_query(spark, folder))
    assert (
        len(rows)
        == len({(row[:3], row[4:7]) for row in rows})
        == np.count_nonzero(sorted_cosines[:, :5])
    )
    assert [row[7] for row in rows] == pytest.approx(
        [cosines[indices[row[:3]], indices[row[4:7]]] for row in rows]
    )
    assert (
        np.mean(
            [
                row[7] >= sorted_cosines[indices[row[:3]], row[3] - 1] - 0.02
                for row in rows
            ]
        )
        >= 0.9
    )
