"""Tests for line-level deduplication against manually computed results."""

from hoodscope.llm.line_dedup import drop_repeated_lines
from tests.comparison import assert_same_rows
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, documents

NOTICE = "We use cookies on this site"
PAIR = "Only two documents hold this"
SHORT = "é" * 19


def test_deduplicates_lines_with_null_and_duplicate_rows(spark):
    rows = [
        (1, f"{NOTICE}\nfirst\n  {NOTICE.upper()}\r\n{SHORT}\n"),
        (2, NOTICE),
        (3, f"{PAIR}\n{NOTICE}\n{SHORT}"),
        (3, f"{PAIR}\n{NOTICE}\n{SHORT}"),
        (3, f"{NOTICE}\n{PAIR}"),
        (9, f"{NOTICE}\n{NOTICE}\n{PAIR}\n{SHORT}"),
        (None, f"{PAIR}\n{NOTICE}"),
        (10, None),
        (11, ""),
    ]
    deduplicated_df = drop_repeated_lines(
        documents(spark, rows, "N_LINES", "line", "keeper")
    )
    assert deduplicated_df.columns == [
        "doc_id",
        *CONFLICTING_COLUMN_NAMES,
        "line",
        "keeper",
        "text",
        "n_lines",
        "n_dropped",
    ]
    assert_same_rows(
        deduplicated_df.filter("id = 'mine'").select(
            "doc_id", "text", "n_lines", "n_dropped"
        ),
        [
            (1, f"first\n{SHORT}\n", 5, 2),
            (2, "", 1, 1),
            (3, f"{PAIR}\n{SHORT}", 3, 1),
            (3, f"{PAIR}\n{SHORT}", 3, 1),
            (3, PAIR, 2, 1),
            (9, f"{NOTICE}\n{NOTICE}\n{PAIR}\n{SHORT}", 4, 0),
            (None, PAIR, 2, 1),
            (10, None, 1, 0),
            (11, "", 1, 0),
        ],
    )


def test_preserves_line_order_in_large_document(spark):
    unique_lines = [f"line {i}" for i in range(100_000)]
    rows = [
        (1, "\n".join(f"{line}\n{NOTICE}" for line in unique_lines)),
        (2, NOTICE),
        (3, NOTICE),
    ]
    assert drop_repeated_lines(documents(spark, rows)).filter(
        "doc_id = 1"
    ).first().text == "\n".join(unique_lines)
