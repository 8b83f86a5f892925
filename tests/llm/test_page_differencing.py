"""Tests that main text extraction removes template lines shared with neighboring pages and markup-tagged boilerplate."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hoodscope.llm.alignment import find_lcs_positions
from hoodscope.llm.html_lines import FURNITURE, extract_page_lines
from hoodscope.llm.page_differencing import extract_main_text
from hoodscope.llm.queries import CORPUS_SCHEMAS, main_text_query
from hoodscope.session import spark_setting
from tests.comparison import assert_same_rows
from tests.llm.corpora import create_corpus_database, generate_text, table

SEQUENCES = st.lists(st.integers(0, 4), max_size=30)


def make_pages_df(spark, rows):
    pages_df = spark.createDataFrame(table(CORPUS_SCHEMAS["pages"], rows)).repartition(
        3
    )
    return pages_df.withColumns(
        {
            name: F.lit("mine")
            for name in ("text", "host", "path", "version", "lines", "id")
        }
    )


def make_minimal_html(*lines: str) -> str:
    return "".join(f"<div>{line}</div>" for line in lines)


@settings(deadline=None, database=None)
@given(SEQUENCES, SEQUENCES)
def test_alignment_is_a_longest_common_subsequence(left, right):
    lcs_lengths = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i, a in enumerate(left):
        for j, b in enumerate(right):
            lcs_lengths[i + 1][j + 1] = max(
                lcs_lengths[i][j + 1],
                lcs_lengths[i + 1][j],
                lcs_lengths[i][j] + (a == b),
            )
    positions = find_lcs_positions(left, right)
    right_iter = iter(right)
    assert positions == sorted(set(positions)) and len(positions) == lcs_lengths[-1][-1]
    assert all(left[position] in right_iter for position in positions)


@pytest.mark.parametrize(
    "page, content",
    [
        (
            "<P>a <b>b</b>c\n d&nbsp;&amp;&#x65;<br>f < g<p title='x>y'>h",
            ["a bc d &e", "f < g", "h"],
        ),
        (
            '<title>t</title><script>s="</p>"</SCRIPT><style>p{}</style><!-- <p>c -->a<!-- open',
            ["a"],
        ),
        (
            "<header>h</header><article><header><h1>t</h1></header><footer>f</footer></article>",
            ["t"],
        ),
        (
            '<p class="ad">x<p>a<span class="share-it">x</span> b<ul><li hidden>x<li>c</ul>',
            ["a b", "c"],
        ),
        (
            '<div class="has-sidebar read">a<div id=comments><div>x</div>x</div>b</div></div>',
            ["a", "b"],
        ),
        (
            "<form>x<main>a<svg/>b<button>x</button></main></form><div><a href=/>x</a></div>",
            ["ab"],
        ),
        ("a&#" + "9" * 5000 + ';<div class="cut off', ["a\ufffd"]),
        ("<div>" * 50_000 + "a" + "</b>" * 50_000, ["a"]),
    ],
    ids=["blocks", "unseen", "headers", "unclosed", "names", "forms", "broken", "deep"],
)
def test_extracts_content_lines_from_synthetic_html(page, content):
    assert [
        line.text for line in extract_page_lines(page) if line.role != FURNITURE
    ] == content


def test_detects_templates_across_partitions_without_markup_hints(spark):
    """Each host has its own template. Two articles are duplicates, and two neighboring pages share a paragraph."""
    articles = {
        n: [generate_text((n, paragraph), 20) for paragraph in range(2)]
        for n in range(40)
    }
    articles[5], articles[13] = articles[4], [articles[13][0], articles[12][1]]
    rows = []
    for n, article in articles.items():
        host = "a.example" if n < 30 else "b.example"
        rows.append(
            (
                n,
                f"https://{host}/news/{n:02}",
                make_minimal_html(f"Welcome to {host}", "Home", *article, "Imprint"),
            )
        )
    with spark_setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        extracted = (
            extract_main_text(make_pages_df(spark, rows), trust_markup=False)
            .drop("url")
            .toArrow()
        )
    assert_same_rows(
        extracted, [(n, "\n".join(article), 3) for n, article in articles.items()]
    )


def test_removes_correct_template_at_section_boundary(spark):
    """The last blog page is duplicated under two URLs, and the next page quotes one of its paragraphs."""
    articles = {
        n: [generate_text((n, paragraph), 20) for paragraph in range(2)]
        for n in range(10)
    }
    articles[4], articles[5] = articles[3], [articles[5][0], articles[3][1]]
    sections = {n: "blog" if n < 5 else "shop" for n in articles}
    rows = [
        (
            n,
            f"https://a.example/{section}/{n}",
            make_minimal_html(f"All of the {section}", *articles[n], "Imprint"),
        )
        for n, section in sections.items()
    ]
    extracted_df = extract_main_text(make_pages_df(spark, rows), neighbors=3).select(
        "page_id", "text"
    )
    assert_same_rows(
        extracted_df, [(n, "\n".join(article)) for n, article in articles.items()]
    )


def test_preserves_article_paragraphs_and_handles_edge_cases(spark):
    def make_page_html(n: int) -> str:
        return f"<div>Advert {n}</div><article><p>{generate_text(n, 20)}<p>Shared paragraph<div>Print this</div></article>"

    rows = [(n, f"http://www.c.example/{n}", make_page_html(n)) for n in range(3)]
    long_page_lines = [generate_text(n, 5) for n in range(20_000)]
    edge_cases = [
        (3, "http://c.example/3", None),
        (4, "http://d.example", ""),
        (None, None, "x"),
        (5, "?", make_minimal_html(*long_page_lines)),
    ]
    assert_same_rows(
        extract_main_text(make_pages_df(spark, [*rows, rows[0], *edge_cases])).select(
            "page_id", "text"
        ),
        [(n, f"{generate_text(n, 20)}\nShared paragraph") for n in (0, 1, 2, 0)]
        + [(3, ""), (4, ""), (None, "x"), (5, "\n".join(long_page_lines))],
    )


def test_extracts_exact_article_text_from_sample_pages(spark, lake):
    expected = []
    for page_id, url, page_html in (
        create_corpus_database(lake).table("pages").fetchall()
    ):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(main_text_query(spark, lake).drop("n_template_lines"), expected)
