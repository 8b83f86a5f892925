"""Tests connected components and tree metrics on worst cases for naive iteration: long chains and large hubs."""

from itertools import pairwise
from random import Random

import pytest

from hoodscope.operators.components import with_component
from hoodscope.operators.forest import compute_tree_metrics
from tests.comparison import assert_same_rows
from tests.operators.brute_force import brute_force_components
from tests.rows import make_df


@pytest.mark.parametrize("edges_per_task", [10, 10_000])
def test_connected_components_of_chain_hub_and_random_edges(spark, edges_per_task):
    rng = Random(1)
    nodes = [f"n{i}" for i in rng.sample(range(700), 700)]
    edges = [*pairwise(nodes[:300]), *((nodes[300], spoke) for spoke in nodes[300:500])]
    edges += [tuple(rng.choices(nodes[500:], k=2)) for _ in range(90)] + edges[:20]
    nodes_df = make_df(spark, "id string", zip(nodes))
    result_df = with_component(
        nodes_df, "id", make_df(spark, "a string, b string", edges), edges_per_task
    )
    assert_same_rows(result_df, brute_force_components(nodes, edges).items())


def test_tree_metrics_in_a_deep_forest(spark):
    rng = Random(2)
    parents = {f"n{i}": f"n{i - 1}" if i else None for i in range(20)} | {"alone": None}
    for i in range(20, 70):
        parents[f"n{i}"] = rng.choice([*parents][21:] + ["n3", None])

    def get_ancestors(node):
        return (
            []
            if parents[node] is None
            else [parents[node], *get_ancestors(parents[node])]
        )

    expected = [
        (
            node,
            [node, *get_ancestors(node)][-1],
            len(get_ancestors(node)),
            sum(node in get_ancestors(other) for other in parents),
        )
        for node in parents
    ]
    assert_same_rows(
        compute_tree_metrics(
            make_df(spark, "node string, parent string", parents.items())
        ),
        expected,
    )
