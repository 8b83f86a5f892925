"""Tests that queries match their reference SQL, and that those without one handle edge-case and empty lakes."""

import inspect

import pytest

from hoodscope.catalog import get_table_queries
from hoodscope.sql import load_statements
from tests.comparison import assert_same_rows, create_lake_database

QUERIES = get_table_queries()
STATEMENTS = load_statements()


@pytest.fixture(params=["lake", "awkward_lake", "empty_lake"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(spark, folder, empty_lake, name):
    expected = create_lake_database(folder).sql(STATEMENTS[name]).to_arrow_table()
    assert (expected.num_rows == 0) == (folder == empty_lake)
    assert_same_rows(QUERIES[name](spark, folder), expected)


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - STATEMENTS.keys()))
def test_query_without_reference_sql_handles_edge_cases_and_empty_input(
    spark, awkward_lake, empty_lake, name
):
    edge_case, empty = (
        QUERIES[name](spark, folder).toArrow() for folder in (awkward_lake, empty_lake)
    )
    assert edge_case.num_rows > 0
    assert empty.num_rows == 0
    assert (empty.schema.names, empty.schema.types) == (
        edge_case.schema.names,
        edge_case.schema.types,
    )


def test_every_query_has_a_docstring():
    assert [name for name, query in QUERIES.items() if not inspect.getdoc(query)] == []
