"""Tests the similarity and skyline operators against brute-force comparison of all pairs."""

from itertools import combinations
from random import Random

import numpy as np
import pytest

from hoodscope.operators.cosine import find_top_k_similar
from hoodscope.operators.edit_distance import fuzzy_match_texts, assign_one_edit_groups
from hoodscope.operators.skyline import skyline
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.operators.brute_force import edits
from tests.rows import make_df

ENTRY_SCHEMA = "id string, group string, feature string, weight double"


def generate_misspellings(seed: int, count: int) -> list[str]:
    """Generate distinct synthetic names of varying length, each with up to five random edits."""
    rng, texts = Random(seed), set()
    while len(texts) < count:
        text = rng.choice(
            [
                "a",
                "pho",
                "deli",
                "aaaaaaaa",
                "café 🌮 bar",
                "the long and winding noodle house",
            ]
        )
        for _ in range(rng.randrange(6)):
            position = rng.randint(0, len(text))
            text = (
                text[:position]
                + rng.choice(["", "a", " ", "🌮"])
                + text[position + rng.randrange(2) :]
            )
        texts.add(text)
    return sorted(texts)


@pytest.mark.parametrize("characters_per_edit", [3, 5, 8])
def test_fuzzy_match_finds_all_pairs_within_threshold(spark, characters_per_edit):
    queries = generate_misspellings(1, 150)
    texts = generate_misspellings(2, 150)
    result_df = fuzzy_match_texts(
        make_df(
            spark,
            "area string, query string",
            [("here", query) for query in [*queries, None]],
        ),
        make_df(
            spark,
            "area string, text string",
            [("here", text) for text in texts] + [("elsewhere", "deli")],
        ),
        ["area"],
        characters_per_edit,
    )
    pairs = [
        ("here", query, text, edits(query, text))
        for query in queries
        for text in texts
        if query and text
    ]
    assert_same_rows(
        result_df,
        [
            row
            for row in pairs
            if row[3] * characters_per_edit <= max(len(row[1]), len(row[2]))
        ],
    )


def test_fuzzy_match_compares_long_texts_without_truncation(spark):
    rng = Random(6)
    long_text, unrelated_text = (
        "".join(rng.choices("abcdefgh ", k=3000)) for _ in range(2)
    )
    texts = [
        ("here", text)
        for text in (
            f"!!{long_text[:-1]}?",
            long_text[:1000] + unrelated_text[1000:],
            "abc",
        )
    ]
    queries_df = make_df(spark, "area string, query string", [("here", long_text)])
    result_df = fuzzy_match_texts(
        queries_df, make_df(spark, "area string, text string", texts), ["area"], 5
    )
    assert_same_rows(result_df.select("text", "edits"), [(texts[0][1], 3)])


def test_texts_share_a_group_iff_edit_distance_is_one(spark):
    texts = generate_misspellings(3, 200)
    groups_by_text = {text: set() for text in texts}
    for text, group in collect_sorted_rows(
        assign_one_edit_groups(make_df(spark, "text string", zip(texts)))
    ):
        groups_by_text[text].add(group)
    assert all(groups_by_text.values())
    assert all(
        bool(groups_by_text[a] & groups_by_text[b]) == (edits(a, b) == 1)
        for a, b in combinations(texts, 2)
    )


def test_top_k_similar_finds_approximate_nearest_neighbors_across_blocks(spark):
    rng = np.random.default_rng(4)
    feature_distributions = rng.dirichlet(np.full(40, 0.3), 6)
    counts = np.array(
        [rng.multinomial(40, feature_distributions[i % 6]) for i in range(900)], float
    )
    counts[:300] = counts[0]
    groups = np.arange(900) % 7
    entries = [
        (str(row), str(groups[row]), str(column), counts[row, column])
        for row, column in zip(*counts.nonzero())
    ]
    unit_vectors = counts / np.linalg.norm(counts, axis=1, keepdims=True)
    cosines = np.where(groups[:, None] == groups, 0, unit_vectors @ unit_vectors.T)
    ranked_cosines = -np.sort(-cosines, axis=1)

    results = collect_sorted_rows(
        find_top_k_similar(make_df(spark, ENTRY_SCHEMA, entries), 3, block_size=64)
    )
    assert (
        len({(query_id, neighbor_id) for query_id, neighbor_id, _, _ in results})
        == 3 * 900
    )
    assert all(
        similarity == pytest.approx(cosines[int(query_id), int(neighbor_id)])
        for query_id, neighbor_id, similarity, _ in results
    )
    assert (
        np.mean(
            [
                similarity >= ranked_cosines[int(query_id), rank - 1] - 0.02
                for query_id, _, similarity, rank in results
            ]
        )
        >= 0.95
    )


def test_top_k_similar_searches_beyond_single_group_blocks(spark):
    entries = [(f"own{i}", "crowd", "food", 1.0) for i in range(60)]
    entries += [
        ("other", "rest", "food", 3.0),
        ("other", "rest", "art", 4.0),
        ("unrelated", "rest", "cars", 1.0),
    ]
    result_df = find_top_k_similar(
        make_df(spark, ENTRY_SCHEMA, entries), 2, block_size=8
    ).filter("id LIKE 'own%'")
    assert_same_rows(result_df, [(f"own{i}", "other", 0.6, 1) for i in range(60)])


def test_skyline_keeps_non_dominated_rows_including_ties(spark):
    rng = Random(5)
    samples = [
        (rng.choice(["a", "b", None]), rng.randrange(6), rng.randrange(6))
        for _ in range(300)
    ]
    rows = [
        (key, count, level, (rng.randrange(4) - count - level) / 2)
        for key, count, level in samples
    ]

    def dominates(a, b):
        return (
            a[0] == b[0]
            and a != b
            and all(a_value >= b_value for a_value, b_value in zip(a[1:], b[1:]))
        )

    metrics_df = make_df(
        spark, "key string, count bigint, level bigint, score double", rows
    )
    non_dominated = [
        row for row in rows if not any(dominates(other, row) for other in rows)
    ]
    assert_same_rows(
        skyline(metrics_df, ["key"], "count", "level", "score"), non_dominated
    )


def test_one_edit_groups_handle_very_long_names(spark):
    name = "".join(Random(7).choices("abcdefgh ", k=200_000))
    texts = [name, f"{name[:150_000]}!{name[150_000:]}", f"?{name[1:-1]}?"]
    groups_df = assign_one_edit_groups(make_df(spark, "text string", zip(texts)))
    shared_groups_df = groups_df.join(
        groups_df.groupBy("family").count().filter("count > 1"), "family"
    )
    assert_same_rows(shared_groups_df.select("text"), zip(texts[:2]))
