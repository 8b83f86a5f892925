"""Extract the main text of web pages by removing boilerplate shared with neighboring pages on the same site."""

from collections import Counter
from functools import partial

import xxhash
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hoodscope.llm.alignment import find_lcs_positions
from hoodscope.llm.batches import (
    RecordBatches,
    ColumnBatches,
    apply_arrow_udf,
    iter_text_slices,
)
from hoodscope.llm.corpus import attach, quoted_col
from hoodscope.llm.html_lines import (
    FURNITURE,
    PROSE,
    UNDECLARED,
    Line,
    extract_page_lines,
)
from hoodscope.llm.urls import extract_host, extract_path
from hoodscope.llm.words import as_bytes
from hoodscope.operators.frames import materialize

# A neighbor containing at least this fraction of a page's text is a duplicate and gives no evidence of the template.
DUPLICATE_OVERLAP_RATIO = 0.9
# Number of neighbors that must share a line to classify it as template. A single neighbor may just quote the page.
MIN_TEMPLATE_VOTES = 2
# A marked-up article is used as the entire main text if it has at least this fraction of the non-boilerplate text.
MIN_ARTICLE_RATIO = 0.25

_URL_SORT_KEY = ("host", "path", "version")


def extract_main_text(
    pages: DataFrame,
    neighbors: int = 2,
    trust_markup: bool = True,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return each page's ID, URL, main ``text`` (one block per line) and ``n_template_lines``.

    Each host's pages are sorted by path, and each page is compared with the ``neighbors`` pages before and after it.
    Lines are aligned by longest common subsequence. A line shared with two neighbors, or with the only neighbor, is
    removed as part of the template. The other neighbors need not agree, since they may be in a section with a different
    template. Neighbors that duplicate the page or another neighbor are ignored. Only line hashes are compared.

    Differencing cannot detect ads and comments that vary between pages, and it would remove a paragraph that two
    articles have in common. With ``trust_markup``, content marked up as boilerplate is therefore always removed, and
    prose inside the marked-up article is always kept.

    Null or empty HTML produces empty text, and malformed HTML is parsed on a best-effort basis. A page with no host,
    or the only page on its host, has no neighbors. Pages with the same path are sorted by HTML hash. Duplicate rows
    count once, and each gets the result. Pages are never truncated, empty input returns an empty result, and other
    columns are ignored.
    """
    spark = pages.sparkSession
    url = quoted_col(url_column)
    html = F.coalesce(quoted_col(html_column), F.lit(""))
    key_columns = (
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        F.xxhash64(html).alias("version"),
    )

    features_fn = partial(_compute_line_features, trust_markup=trust_markup)
    schema = "hashes array<long>, sizes array<int>, is_prose array<boolean>"
    line_features = materialize(
        pages.filter(extract_host(url) != "").select(
            *key_columns, apply_arrow_udf(spark, features_fn, schema, text=html)
        )
    )
    with_neighbors = _with_neighbor_pages(line_features, neighbors)
    udf_inputs = {
        name: F.col(name) for name in ("hashes", "sizes", "is_prose", "partners")
    }
    template_positions = with_neighbors.select(
        *_URL_SORT_KEY,
        apply_arrow_udf(
            spark, _detect_template_lines, "positions array<int>", **udf_inputs
        )
    )
    templates = materialize(template_positions.filter(F.size("positions") > 0))

    lines = apply_arrow_udf(
        spark,
        partial(_extract_line_texts, trust_markup=trust_markup),
        "lines array<string>",
        text=html,
    )
    parsed = pages.select(
        quoted_col(id_column).alias("id"), url.alias("url"), *key_columns, lines
    )
    rows, template = attach(
        parsed, templates, **{name: F.col(name) for name in _URL_SORT_KEY}
    )
    removed_positions = F.coalesce(template["positions"], F.array())
    content_positions = F.array_except(
        F.transform("lines", lambda _, position: position), removed_positions
    )
    return rows.select(
        F.col("id").alias(id_column),
        F.col("url").alias(url_column),
        F.array_join(
            F.transform(content_positions, lambda position: F.col("lines")[position]),
            "\n",
        ).alias("text"),
        F.size(removed_positions).cast("long").alias("n_template_lines"),
    )


def _with_neighbor_pages(line_features: DataFrame, neighbors: int) -> DataFrame:
    """Deduplicate pages and add a ``partners`` column with the line hashes of each page's neighbors.

    Pages are range-partitioned by URL to spread large hosts over many tasks. The few pages at partition boundaries
    get their missing neighbors from a second window over boundary pages only. The result does not depend on where
    the partition boundaries fall.
    """

    def collect_neighbors(window: WindowSpec) -> dict:
        frames = {"before": (-neighbors, -1), "after": (1, neighbors)}
        ordered_window = window.orderBy("path", "version")
        return {
            side: F.collect_list("hashes").over(ordered_window.rowsBetween(*frame))
            for side, frame in frames.items()
        }

    partitioned = line_features.dropDuplicates(list(_URL_SORT_KEY)).repartitionByRange(
        *_URL_SORT_KEY
    )
    with_partition_id = materialize(
        partitioned.withColumn("range", F.spark_partition_id())
    )
    with_local_neighbors = with_partition_id.withColumns(
        collect_neighbors(Window.partitionBy("range", "host"))
    )
    is_boundary = F.least(F.size("before"), F.size("after")) < neighbors
    boundary_columns = {
        side: F.when(F.size(side) < neighbors, neighbor_hashes).otherwise(F.col(side))
        for side, neighbor_hashes in collect_neighbors(
            Window.partitionBy("host")
        ).items()
    }
    with_neighbors = with_local_neighbors.filter(~is_boundary).unionByName(
        with_local_neighbors.filter(is_boundary).withColumns(boundary_columns)
    )
    return with_neighbors.withColumn("partners", F.concat("before", "after"))


def _extract_candidate_lines(html: bytes, trust_markup: bool) -> list[Line]:
    lines = extract_page_lines(html.decode(errors="replace"))
    if not trust_markup:
        return [Line(line.text, UNDECLARED) for line in lines]
    content = [line for line in lines if line.role != FURNITURE]
    article = [line for line in content if line.role != UNDECLARED]
    article_size, content_size = (
        sum(len(line.text) for line in part) for part in (article, content)
    )
    return article if article_size >= MIN_ARTICLE_RATIO * content_size else content


def _compute_line_features(batches: RecordBatches, trust_markup: bool) -> ColumnBatches:
    for batch in iter_text_slices(batches):
        pages = [
            _extract_candidate_lines(html, trust_markup)
            for html in as_bytes(batch["text"])
        ]
        yield {
            "hashes": [
                [xxhash.xxh3_64_intdigest(line.text.encode()) >> 1 for line in page]
                for page in pages
            ],
            "sizes": [[len(line.text) for line in page] for page in pages],
            "is_prose": [[line.role == PROSE for line in page] for page in pages],
        }


def _extract_line_texts(batches: RecordBatches, trust_markup: bool) -> ColumnBatches:
    for batch in iter_text_slices(batches):
        pages = (
            _extract_candidate_lines(html, trust_markup)
            for html in as_bytes(batch["text"])
        )
        yield {"lines": [[line.text for line in page] for page in pages]}


def _detect_template_lines(batches: RecordBatches) -> ColumnBatches:
    for batch in batches:
        yield {"positions": [_find_shared_lines(**page) for page in batch.to_pylist()]}


def _find_shared_lines(
    hashes: list[int], sizes: list[int], is_prose: list[bool], partners: list[list[int]]
) -> list[int]:
    alignments = [
        find_lcs_positions(hashes, neighbor_hashes)
        for neighbor_hashes in set(map(tuple, partners))
    ]
    valid_alignments = [
        alignment
        for alignment in alignments
        if sum(sizes[position] for position in alignment)
        < DUPLICATE_OVERLAP_RATIO * sum(sizes)
    ]
    votes = Counter(
        position for alignment in valid_alignments for position in alignment
    )
    min_votes = min(MIN_TEMPLATE_VOTES, len(valid_alignments))
    return sorted(
        position
        for position, count in votes.items()
        if count >= min_votes and not is_prose[position]
    )
