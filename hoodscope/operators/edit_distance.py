"""Edit-distance matching that avoids all-pairs comparison and has no false negatives."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoodscope.operators.frames import materialize
from hoodscope.operators.joins import join_null_safe, tiled_join
from hoodscope.operators.sieve import sift

_MAX_INLINE_TEXT_LENGTH = 100


def fuzzy_match_texts(
    queries: DataFrame, texts: DataFrame, by: Sequence[str], characters_per_edit: int
) -> DataFrame:
    """Match ``query`` to ``text``, allowing one edit per ``characters_per_edit`` characters of the longer string.

    Only non-empty values with equal ``by`` columns are matched. Returns ``by``, ``query``, ``text`` and ``edits``.

    A text that allows k edits is split into k + 1 segments. At least one must be unchanged, and some unchanged segment
    i (zero-based) is shifted by at most i positions (the partition filter of Li, Deng, Wang and Feng, 2011). Segments
    are joined to the query substrings at those offsets, and only the resulting candidates are compared in full.

    Short texts are inlined with their segments and compared immediately. Long texts have too many segments for that,
    so only their hash is shuffled and the text is joined back for each distinct pair.
    """
    if characters_per_edit < 3:
        raise ValueError("characters_per_edit must be at least 3")
    width = (characters_per_edit + 1) // 2
    segment_idx = F.col("piece_no")

    def deduplicate_and_hash(df: DataFrame, col: str) -> DataFrame:
        return (
            df.select(*by, col)
            .filter(F.length(col) > 0)
            .distinct()
            .withColumn(f"{col}_hash", F.xxhash64(col))
        )

    def to_segments(df: DataFrame, col: str, max_shift: Column) -> DataFrame:
        max_edits = F.floor(F.length(col) / (characters_per_edit - 1)).cast("int")
        # Pad both sides of the join so the last segment has full width. This does not change the edit distance.
        segment = F.concat(col, F.lit(" " * width)).substr(
            segment_idx * width + F.col("moved") + 1, F.lit(width)
        )
        return (
            df.withColumn("piece_no", F.explode(F.sequence(F.lit(0), max_edits)))
            .withColumn("moved", F.explode(F.sequence(-max_shift, max_shift)))
            .withColumns(
                {
                    "piece": segment,
                    col: F.when(
                        F.octet_length(col) <= _MAX_INLINE_TEXT_LENGTH, F.col(col)
                    ),
                }
            )
            .drop("moved")
        )

    queries = deduplicate_and_hash(queries, "query")
    texts = deduplicate_and_hash(texts, "text")
    joined = tiled_join(
        to_segments(queries, "query", segment_idx),
        to_segments(texts, "text", F.lit(0)),
        [*by, "piece_no", "piece"],
    )
    threshold = F.floor(
        F.greatest(F.length("query"), F.length("text")) / characters_per_edit
    ).cast("int")
    edits = F.call_function("levenshtein", F.col("query"), F.col("text"), threshold)
    candidates = materialize(
        joined.filter(~edits.eqNullSafe(-1))
        .select(*by, "query_hash", "text_hash")
        .distinct()
    )
    pairs = candidates.join(queries, [*by, "query_hash"]).join(
        texts, [*by, "text_hash"]
    )
    return pairs.select(*by, "query", "text", edits.alias("edits")).filter(
        F.col("edits") >= 0
    )


def find_one_edit_candidates(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the distinct rows whose ``text`` may be within one edit of another row's in the same ``by`` group.

    A single edit affects one third of the shorter text, so the prefix and suffix around that third form a blocking
    key. A row that shares no blocking key has no match, and checking this shuffles only six hashes per row.
    """

    def build_blocking_key(length: Column, segment_idx: int) -> Column:
        start, end = (
            F.floor(length * boundary / 3).cast("int")
            for boundary in (segment_idx, segment_idx + 1)
        )
        return F.xxhash64(
            *by,
            length,
            F.lit(segment_idx),
            F.left("text", start),
            F.right("text", length - end),
        )

    blocking_keys = [
        build_blocking_key(F.length("text") - length_diff, i)
        for length_diff in (0, 1)
        for i in range(3)
    ]
    keyed = df.withColumn("_rest", F.explode(F.array(*blocking_keys)))
    shared_keys = keyed.groupBy("_rest").count().filter(F.col("count") > 1)
    return sift(keyed, shared_keys, ["_rest"])[0].drop("_rest").distinct()


def assign_one_edit_groups(texts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``(*by, text, family)`` rows where two texts share a family if and only if they are within one edit.

    If ``by`` is given, the texts must also match on those columns.

    A family is the 64-bit hash of a pattern with one wildcard that matches zero or one character. The prefix and
    suffix hashes around each wildcard are running XORs, so the cost is linear in the text length. Patterns that match
    only one text are dropped; every text gets its own singleton family instead.
    """
    texts = materialize(
        texts.select(*by, "text").distinct().withColumn("own", F.xxhash64(*by, "text"))
    )
    # Append a sentinel so the wildcard position after the last character also gets a row.
    exploded_chars = F.posexplode(
        F.regexp_extract_all(F.concat("text", F.lit("$")), F.lit("(?s)(.)"))
    )
    characters = texts.select(*by, "own", F.length("text").alias("length"), "text")
    characters = characters.select(
        *by, "own", "length", exploded_chars.alias("place", "character")
    )
    offset_from_end = F.col("length") - F.col("place")
    forward_hash = F.xxhash64("character", "place")
    reverse_hash = F.xxhash64("character", offset_from_end)
    running_window = Window.partitionBy("own").orderBy("place")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prefix = F.bit_xor(forward_hash).over(running_window).bitwiseXOR(forward_hash)
    suffix = (
        F.bit_xor(reverse_hash)
        .over(full_window)
        .bitwiseXOR(F.bit_xor(reverse_hash).over(running_window))
    )
    insert_key = F.xxhash64(*by, prefix, suffix.bitwiseXOR(reverse_hash))
    replace_key = F.xxhash64(*by, prefix, suffix)
    patterns = F.array(insert_key, F.when(offset_from_end > 0, replace_key))
    members = characters.select("own", patterns.alias("holes")).select(
        "own", F.explode("holes").alias("family")
    )
    members = materialize(members.dropna())
    shared_families = (
        members.groupBy("family").count().filter(F.col("count") > 1).select("family")
    )
    matched = join_null_safe(members, shared_families, ["family"], "left_semi").join(
        texts, "own"
    )
    return matched.select(*by, "text", "family").union(texts)
