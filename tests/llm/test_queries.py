"""Tests reports against their reference SQL, where available, on sample data, edge cases and empty tables."""

import pytest

from hoodscope.llm import queries, statements
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    create_corpus_database,
    edge_case_texts,
    generate_text,
    write_corpus,
)

REPORTS = {
    queries.repeated_lines_query: statements.REPEATED_LINES_SQL,
    queries.near_duplicate_groups_query: statements.NEAR_DUPLICATE_GROUPS_SQL,
    queries.quality_verdicts_query: statements.QUALITY_MEASURES_SQL,
    queries.license_labels_query: statements.LICENSE_NAMES_SQL,
    queries.benchmark_hits_query: statements.BENCHMARK_HITS_SQL,
    queries.repeated_passages_query: statements.REPEATED_PASSAGES_SQL,
}
OTHER_REPORTS = [
    queries.language_model_scores_query,
    queries.token_round_trip_query,
    queries.main_text_query,
]


@pytest.fixture(scope="module")
def sample_with_odd_rows(lake, tmp_path_factory) -> str:
    sample_db = create_corpus_database(lake)
    docs, benchmark, labels = (
        sample_db.table(name).fetchall()
        for name in ("documents", "benchmark", "labels")
    )
    texts = [
        *edge_case_texts(),
        "CC-BY cc_by; MIT\nLicense, admit license, cc bye, cc cc by, GNU General Public License",
    ]
    benchmark_items = [
        None,
        "",
        "?!",
        "ONE",
        "two, one",
        "la di la",
        "la " * 12,
        generate_text("passage", 9),
        generate_text("passage", 25),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd"),
        documents=[*docs, *enumerate(texts, -len(texts))],
        benchmark=[*benchmark, *enumerate(benchmark_items, 995)],
        labels=[*labels, (-1, None), (None, 1)],
    )


@pytest.mark.parametrize("query", REPORTS)
def test_report_matches_reference_sql(spark, sample_with_odd_rows, query):
    expected = (
        create_corpus_database(sample_with_odd_rows)
        .sql(REPORTS[query])
        .to_arrow_table()
    )
    report = (
        query(spark, sample_with_odd_rows).toArrow().select(range(expected.num_columns))
    )
    assert_same_rows(report, expected)
    assert report.schema.types == expected.schema.types


@pytest.mark.parametrize("query", [*REPORTS, *OTHER_REPORTS])
def test_empty_tables_produce_empty_report(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []
