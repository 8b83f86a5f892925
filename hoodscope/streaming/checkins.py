"""Tables maintained incrementally from the check-in stream."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hoodscope.functions.times import to_day, epoch_seconds, seconds_between
from hoodscope.operators.frames import cached, materialize
from hoodscope.plans.checkins.pace import (
    SPAN_SCHEMA,
    checkin_spans,
    mean_gap,
    merge_spans,
    span_gaps,
    span_seconds,
)
from hoodscope.plans.inputs import NEIGHBORHOOD_KEY, checkin_events, join_neighborhoods
from hoodscope.session import new_scratch_path
from hoodscope.sinks.keyed import KeyedTable
from hoodscope.sources.json_lines import accepted, judge_checkin_lines, refused
from hoodscope.sources.lines import number_lines
from hoodscope.sources.tables import read_table, stream_table
from hoodscope.streaming.batches import is_batch_committed, run_stream

_SEEN_CHECKINS_SCHEMA = (
    "business_id string, checkin_time timestamp_ntz, checkin_date date"
)
_DAILY_CHECKINS_SCHEMA = "city string, state string, postal_code string, checkin_date date, checkins bigint, businesses bigint"
_SESSION_SCHEMA = "business_id string, spell_start timestamp_ntz, spell_end timestamp_ntz, checkins bigint"


def follow_checkin_intervals(
    lines: DataFrame, store: str, every: str | None = None
) -> DataFrame:
    """Maintain each business's check-in time span and mean gap from a :func:`stream_lines` stream of JSON Lines files.

    Rejected lines are written to ``checkin_intervals/quarantine`` under ``store``.
    """
    store = f"{store}/checkin_intervals"
    spans = KeyedTable(
        lines.sparkSession, f"{store}/spans", SPAN_SCHEMA, ["business_id"]
    )

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_committed(spans, batch_id):
            return
        with cached(
            judge_checkin_lines(
                number_lines(batch_df, "load_date", date_required=False)
            )
        ) as validated:
            refused(validated).write.mode("overwrite").parquet(
                f"{store}/quarantine/batch={batch_id}"
            )
            new_spans = materialize(
                checkin_spans(accepted(validated)).filter(F.col("checkins") > 0)
            )
        spans.merge(
            merge_spans(spans.lookup(new_spans).unionByName(new_spans)), batch=batch_id
        )

    run_stream(lines, store, apply_batch, every)
    return spans.read().withColumn(
        "avg_gap_hours", mean_gap(span_seconds(), span_gaps())
    )


def stream_daily_checkins(
    business: DataFrame, checkin: DataFrame, store: str, every: str | None = None
) -> DataFrame:
    """Maintain daily counts of check-ins and visited businesses per neighborhood, deduplicating resent check-ins."""
    store = f"{store}/daily_checkins"
    visit_key = ["business_id", "checkin_date"]
    event_key = ["business_id", "checkin_time"]
    seen = KeyedTable(
        business.sparkSession,
        f"{store}/seen",
        _SEEN_CHECKINS_SCHEMA,
        event_key,
        time="checkin_time",
    )
    daily = KeyedTable(
        business.sparkSession,
        f"{store}/counts",
        _DAILY_CHECKINS_SCHEMA,
        [*NEIGHBORHOOD_KEY, "checkin_date"],
    )

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_committed(seen, batch_id):
            return
        incoming = materialize(
            checkin_events(batch_df)
            .distinct()
            .withColumn("checkin_date", to_day("checkin_time"))
        )
        existing = seen.lookup(
            incoming.select(*visit_key).distinct(),
            visit_key,
            days=incoming.select("checkin_date"),
        )
        unseen = incoming.join(existing, seen.key, "left_anti")
        # Commit the counts first: new check-ins can only be identified before the seen table is updated.
        if not is_batch_committed(daily, batch_id):
            counted = (
                existing.select(*visit_key)
                .distinct()
                .withColumn("was_counted", F.lit(True))
            )
            visits = join_neighborhoods(
                unseen.groupBy(*visit_key).count().join(counted, visit_key, "left"),
                business,
            )
            increments = visits.groupBy(*daily.key).agg(
                F.sum("count").alias("checkins"),
                F.count_if(F.col("was_counted").isNull()).alias("businesses"),
            )
            daily.merge(daily.plus(increments), batch=batch_id)
        seen.merge(unseen, batch=batch_id)

    run_stream(checkin, store, apply_batch, every)
    return daily.read()


def stream_busy_spells(
    checkin: DataFrame,
    store: str,
    every: str | None = None,
    max_gap: timedelta = timedelta(minutes=30),
    min_checkins: int = 3,
) -> DataFrame:
    """Sessionize each business's check-ins and return the sessions (spells) with at least ``min_checkins``.

    A gap longer than ``max_gap`` starts a new session. Smaller sessions are stored too, since a late check-in can
    extend one or merge two. Only changed sessions are written. Reads are limited to sessions that start close enough
    to a new check-in to merge with it, based on the longest session so far.
    """
    store = f"{store}/busy_spells"
    key = ["business_id", "spell_start"]
    sessions = KeyedTable(
        checkin.sparkSession,
        f"{store}/spells",
        _SESSION_SCHEMA,
        key,
        time="spell_start",
    )

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_committed(sessions, batch_id):
            return
        incoming = materialize(_build_partial_sessions(batch_df, max_gap))
        max_duration = sessions.progress("longest_seconds", 0)
        first_day = to_day(
            F.col("spell_start") - (max_gap + timedelta(seconds=max_duration))
        )
        days = F.explode(
            F.sequence(first_day, to_day(F.col("spell_end") + max_gap))
        ).alias("day")
        day_keys = incoming.select("business_id", days).distinct()
        stored = sessions.lookup(
            incoming.select("business_id").distinct(),
            ["business_id"],
            days=day_keys.select("day"),
        )
        candidates = (
            stored.withColumn("day", to_day("spell_start"))
            .join(day_keys, day_keys.columns, "left_semi")
            .drop("day")
        )
        merged = materialize(_merge_sessions(candidates.unionByName(incoming), max_gap))
        merged_max_duration = merged.agg(
            F.max(seconds_between("spell_start", "spell_end"))
        ).first()[0]
        sessions.rewrite(
            candidates,
            merged,
            batch=batch_id,
            longest_seconds=max(max_duration, merged_max_duration or 0),
        )

    run_stream(checkin, store, apply_batch, every)
    return sessions.read().filter(F.col("checkins") >= min_checkins)


def _build_partial_sessions(checkin: DataFrame, max_gap: timedelta) -> DataFrame:
    """Pre-aggregate check-ins into time buckets. A bucket is ``max_gap`` wide, so it never contains two sessions."""
    time_bucket = F.floor(
        epoch_seconds("checkin_time") / max_gap.total_seconds()
    ).alias("slot")
    partial_sessions = (
        checkin_events(checkin)
        .groupBy("business_id", time_bucket)
        .agg(
            F.min("checkin_time").alias("spell_start"),
            F.max("checkin_time").alias("spell_end"),
            F.count("*").alias("checkins"),
        )
    )
    return partial_sessions.drop("slot")


def _merge_sessions(partial_sessions: DataFrame, max_gap: timedelta) -> DataFrame:
    """Merge sessions that overlap or are within ``max_gap``. Skew is bounded: at most two per business and bucket."""
    window = Window.partitionBy("business_id").orderBy("spell_start")
    max_previous_end = F.max("spell_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_sessions.withColumn(
            "after_pause", F.col("spell_start") > max_previous_end + max_gap
        )
        .withColumn("spell_no", F.count_if("after_pause").over(window))
        .groupBy("business_id", "spell_no")
        .agg(
            F.min("spell_start").alias("spell_start"),
            F.max("spell_end").alias("spell_end"),
            F.sum("checkins").alias("checkins"),
        )
        .drop("spell_no")
    )


def stream_daily_checkins_query(
    spark: SparkSession, folder: str, store: str | None = None, every: str | None = None
) -> DataFrame:
    """Maintain daily check-in counts per neighborhood as check-ins arrive, ignoring duplicates."""
    business = read_table(spark, folder, "business")
    checkin = stream_table(spark, folder, "checkin")
    return stream_daily_checkins(
        business, checkin, store or new_scratch_path(spark, "stream"), every
    )


def stream_busy_spells_query(
    spark: SparkSession, folder: str, store: str | None = None, every: str | None = None
) -> DataFrame:
    """Maintain each business's high-activity check-in sessions, updating them as late check-ins arrive."""
    return stream_busy_spells(
        stream_table(spark, folder, "checkin"),
        store or new_scratch_path(spark, "stream"),
        every,
    )
