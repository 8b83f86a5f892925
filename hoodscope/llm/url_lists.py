"""Point-in-time filtering of web page captures against the blocklists and allowlists in effect at fetch time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoodscope.llm.corpus import attach, quoted_col, columns_except
from hoodscope.llm.spreading import salted_join
from hoodscope.llm.urls import extract_host, extract_path, extract_query_string
from hoodscope.operators.frames import materialize

# In ascending order of priority; the highest priority wins a tie.
ACTIONS = ("withdraw", "allow", "block")

_RESULT_COLUMNS = (
    "blocked",
    "n_active",
    "list_name",
    "pattern",
    "valid_from",
    "valid_to",
)


def build_validity_intervals(entries: DataFrame, period_days: int = 30) -> DataFrame:
    """Build ``[valid_from, valid_to)`` intervals, each with its ``list_name``, ``pattern`` and ``action``.

    ``entries`` is the lists' change log: ``list_name``, ``pattern``, ``action`` (block, allow or withdraw) and
    ``effective_at``. An entry is valid until the next one for the same list and pattern; ``valid_to`` is null if
    there is none. For entries with the same timestamp, the highest-priority action wins. Entries without a host, a
    timestamp or a known action are dropped, and a null list name is treated as an empty string.

    Each pattern's history is partitioned by time bucket so that no single task sorts all of it.
    """
    pattern = F.col("pattern")
    effective_at = F.col("effective_at").try_cast("timestamp")
    changes = materialize(
        entries.filter(extract_host(pattern) != "")
        .select(
            F.coalesce("list_name", F.lit("")).alias("list_name"),
            F.concat(
                extract_host(pattern),
                extract_path(pattern),
                extract_query_string(pattern),
            ).alias("pattern"),
            effective_at.alias("valid_from"),
            F.array_position(F.lit(list(ACTIONS)), F.lower(F.trim("action")))
            .cast("int")
            .alias("strength"),
        )
        .filter("valid_from IS NOT NULL AND strength > 0")
        .groupBy("list_name", "pattern", "valid_from")
        .agg(F.element_at(F.lit(list(ACTIONS)), F.max("strength")).alias("action"))
        .withColumn("period", _time_bucket(F.col("valid_from"), period_days))
    )
    pattern_keys = ["list_name", "pattern"]
    period_keys = ["list_name", "pattern", "period"]
    next_period_first_change = F.lead(F.min("valid_from")).over(
        Window.partitionBy(pattern_keys).orderBy("period")
    )
    periods = changes.groupBy(period_keys).agg(
        next_period_first_change.alias("next_opening")
    )
    next_change = F.lead("valid_from").over(
        Window.partitionBy(period_keys).orderBy("valid_from")
    )
    intervals = changes.join(periods, period_keys).withColumn(
        "valid_to", F.coalesce(next_change, "next_opening")
    )
    return intervals.filter("action != 'withdraw'").select(
        *pattern_keys, "action", "valid_from", "valid_to"
    )


def apply_dated_lists(
    captures: DataFrame,
    entries: DataFrame,
    period_days: int = 30,
    url_column: str = "url",
    time_column: str = "fetched_at",
) -> DataFrame:
    """Annotate each capture with ``blocked``, its count of active matches ``n_active``, and the winning entry.

    See :func:`build_validity_intervals` for the schema of ``entries``. A bare domain matches itself and its
    subdomains, a host with a path matches everything under that path, and a pattern with a query string matches only
    that URL. The most specific entry valid at fetch time wins; ties go to a block entry, then to the list name that
    sorts last. The winner is returned as ``list_name``, ``pattern``, ``valid_from`` (inclusive) and ``valid_to``
    (exclusive).

    Captures are joined to intervals on pattern and period, salted by capture to avoid skew from large sites or long
    histories. ``period_days`` does not affect the result.

    A capture without a host or a timestamp matches nothing and is not blocked, and empty lists block nothing.
    Duplicate captures each get the result, URLs are matched without truncation, and empty input gives empty output.
    Other columns pass through unless their name collides with a result column.
    """
    intervals = materialize(build_validity_intervals(entries, period_days))
    url = quoted_col(url_column)
    fetched_at = quoted_col(time_column).try_cast("timestamp")
    capture_key = F.unhex(
        F.md5(F.concat(F.unix_micros(fetched_at).cast("string"), F.lit(" "), url))
    )

    max_depth = (
        intervals.agg(F.max(F.regexp_count("pattern", F.lit("[./]")))).first()[0] or 0
    )
    url_parts = (
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        extract_query_string(url).alias("query"),
    )
    unique_captures = (
        captures.select(
            capture_key.alias("capture"), fetched_at.alias("at"), *url_parts
        )
        .dropna()
        .dropDuplicates(["capture"])
    )
    probes = materialize(unique_captures).select(
        "capture",
        "at",
        _time_bucket(F.col("at"), period_days).alias("period"),
        F.explode(_covering_patterns(max_depth + 1)).alias("pattern"),
    )

    first_period, last_period = (
        _time_bucket(F.col(bound), period_days) for bound in ("valid_from", "valid_to")
    )
    probe_keys = probes.select("pattern", "period").distinct()
    period_intervals = intervals.join(probe_keys, "pattern").filter(
        F.col("period").between(first_period, F.coalesce(last_period, "period"))
    )
    matches = salted_join(probes, period_intervals, ["pattern", "period"], "capture")
    active_matches = matches.filter(
        "valid_from <= at AND (valid_to IS NULL OR at < valid_to)"
    )
    entry = F.struct(
        F.length("pattern"),
        (F.col("action") == "block").alias("blocked"),
        *_RESULT_COLUMNS[2:],
    )
    decisions = active_matches.groupBy("capture").agg(
        F.max(entry).alias("entry"), F.count("*").alias("n_active")
    )

    joined, decision = attach(captures, materialize(decisions), capture=capture_key)
    return joined.select(
        *columns_except(captures, _RESULT_COLUMNS),
        F.coalesce(decision["entry"]["blocked"], F.lit(False)).alias("blocked"),
        F.zeroifnull(decision["n_active"]).alias("n_active"),
        *[decision["entry"][name].alias(name) for name in _RESULT_COLUMNS[2:]],
    )


def _time_bucket(timestamp: Column, period_days: int) -> Column:
    return F.floor(F.unix_seconds(timestamp) / (period_days * 86_400))


def _covering_patterns(max_parts: int) -> Column:
    """Return the patterns matching ``host``, ``path`` and ``query``, with domain and path depth up to ``max_parts``."""
    host = F.col("host")
    host_path = F.concat("host", "path")

    def depth_range(text: Column, separator: str) -> Column:
        return F.sequence(
            F.lit(1),
            F.least(
                F.regexp_count(text, F.lit(f"[{separator}]")) + 1, F.lit(max_parts)
            ),
        )

    domain_suffixes = F.transform(
        depth_range(host, "."),
        lambda n: F.call_function("substring_index", host, F.lit("."), -n),
    )
    path_prefixes = F.transform(
        depth_range(host_path, "/"),
        lambda n: F.call_function("substring_index", host_path, F.lit("/"), n),
    )
    return F.array_distinct(
        F.concat(domain_suffixes, path_prefixes, F.array(F.concat(host_path, "query")))
    )
