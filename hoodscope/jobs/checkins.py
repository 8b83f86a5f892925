"""Incremental updates of check-in events and mean check-in intervals per neighborhood from daily deliveries."""

from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoodscope.functions.times import to_day
from hoodscope.jobs.deliveries import PendingDeliveries
from hoodscope.jobs.landing import land_checkins
from hoodscope.operators.frames import discarding_steps, materialize
from hoodscope.plans.checkins.pace import (
    SPAN_SCHEMA,
    checkin_spans,
    mean_gap,
    merge_spans,
    span_gaps,
    span_seconds,
)
from hoodscope.plans.inputs import (
    NEIGHBORHOOD_KEY,
    checkin_events,
    estimate_checkin_partitions,
    join_neighborhoods,
)
from hoodscope.session import new_scratch_path
from hoodscope.sinks.keyed import KeyedTable
from hoodscope.sources.json_lines import accepted, judge_checkin_lines
from hoodscope.sources.tables import read_tables

_EVENT_SCHEMA = "business_id string, checkin_time timestamp_ntz, first_load_date date, last_load_date date"
_SPAN_STATE_SCHEMA = f"{SPAN_SCHEMA}, new_checkins bigint"
_AVG_INTERVAL_SCHEMA = "city string, state string, postal_code string, checkins bigint, new_checkins bigint, avg_hour double"


def merge_checkin_events(
    checkin: DataFrame, lines: DataFrame, store: str, days_per_commit: int = 7
) -> KeyedTable:
    """Upsert deduplicated check-ins with their first and last load dates, initializing the table from ``checkin``.

    The merge uses min and max, so it is idempotent and order-independent. Only load dates with new lines are merged,
    and only the day partitions that their check-ins fall in are read. The history is shuffled only once: the same
    range partitioning by day is used for both deduplication and the write.

    Late-arriving check-ins can touch every day partition, so a backlog is merged in batches of ``days_per_commit``
    days, with one lookup per batch. An interrupted run loses only the current batch.
    """
    key = ["business_id", "checkin_time"]
    table = KeyedTable(
        checkin.sparkSession,
        f"{store}/checkin_events",
        _EVENT_SCHEMA,
        key,
        time="checkin_time",
    )

    def with_load_dates(df: DataFrame) -> DataFrame:
        return df.select(
            *table.key,
            *[
                F.col("load_date").alias(f"{prefix}_load_date")
                for prefix in ("first", "last")
            ],
        )

    def deduplicate(df: DataFrame, *partition_cols: str) -> DataFrame:
        first = F.min("first_load_date").alias("first_load_date")
        last = F.max("last_load_date").alias("last_load_date")
        return df.groupBy(*partition_cols, *table.key).agg(first, last)

    if not table.exists():
        history_df = with_load_dates(checkin_events(checkin, "load_date")).withColumn(
            "day", to_day("checkin_time")
        )
        partitioned_df = history_df.repartitionByRange(
            estimate_checkin_partitions(checkin), "day", *key
        )
        table.replace(deduplicate(partitioned_df, "day"), in_day_ranges=True)
    pending = PendingDeliveries(table, lines)
    if pending.days:
        landing_table = land_checkins(pending.whole_days(), store).rows
        for load_dates in batched(pending.days, days_per_commit):
            incoming_df = with_load_dates(landing_table.read(load_dates))
            existing_df = table.lookup(
                incoming_df, days=incoming_df.select("checkin_time")
            )
            table.merge(
                deduplicate(incoming_df.unionByName(existing_df)),
                **pending.progress_after(*load_dates),
            )
    return table


class CheckinIntervalAggregator:
    """Incrementally compute the mean check-in interval per neighborhood without rescanning earlier check-ins.

    The state is one time span per business, which is enough to derive the means. Each delivery extends the spans of
    its businesses, even if its check-ins arrive out of order. Processed files are recorded in the same commit, so no
    line is counted twice.
    """

    def __init__(self, business: DataFrame, store: str):
        self._business = business
        self._spans = KeyedTable(
            business.sparkSession,
            f"{store}/pace_spans",
            _SPAN_STATE_SCHEMA,
            ["business_id"],
        )
        self._means = KeyedTable(
            business.sparkSession,
            f"{store}/pace",
            _AVG_INTERVAL_SCHEMA,
            NEIGHBORHOOD_KEY,
        )

    def read(self) -> DataFrame:
        """Return each neighborhood's total ``checkins``, ``new_checkins`` from deliveries and mean interval in hours."""
        return self._means.read()

    def start_from(self, checkin: DataFrame) -> None:
        """Backfill the state from historical check-ins, unless they are already loaded."""
        if not self._spans.progress("has_history"):
            self._apply(checkin, is_new=False, has_history=True)
        self._store_means()

    def apply_deliveries(self, lines: DataFrame) -> None:
        """Apply the unprocessed ``lines``, one load date at a time."""
        pending = PendingDeliveries(self._spans, lines)
        for load_date in pending.days:
            valid_df = accepted(judge_checkin_lines(pending.new_lines(load_date)))
            self._apply(valid_df, is_new=True, **pending.progress_after(load_date))
        self._store_means()

    @discarding_steps()
    def _apply(self, checkin: DataFrame, is_new: bool, **progress: object) -> None:
        spans_df = checkin_spans(checkin).filter(F.col("checkins") > 0)
        incoming_df = materialize(
            spans_df.withColumn("new_checkins", F.col("checkins") * int(is_new))
        )
        merged_df = merge_spans(
            incoming_df.unionByName(self._spans.lookup(incoming_df)), "new_checkins"
        )
        self._spans.merge(merged_df, **progress)

    def _store_means(self) -> None:
        span_progress = [
            self._spans.progress(name) for name in ("has_history", "ledger")
        ]
        if self._means.progress("deliveries") == span_progress:
            return
        means_df = (
            join_neighborhoods(self._spans.read(), self._business)
            .groupBy(*NEIGHBORHOOD_KEY)
            .agg(
                F.sum("checkins").alias("checkins"),
                F.sum("new_checkins").alias("new_checkins"),
                mean_gap(F.sum(span_seconds()), F.sum(span_gaps())).alias("avg_hour"),
            )
        )
        self._means.replace(means_df, deliveries=span_progress)


def merge_checkin_events_query(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Merge historical and delivered check-ins into one deduplicated event table."""
    checkin_df, lines_df = read_tables(spark, folder, "checkin", "checkin_json")
    return merge_checkin_events(
        checkin_df, lines_df, store or new_scratch_path(spark, "events")
    ).read()


def incremental_avg_checkin_query(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Return the mean check-in interval per neighborhood, updated incrementally from deliveries."""
    business_df, checkin_df, lines_df = read_tables(
        spark, folder, "business", "checkin", "checkin_json"
    )
    aggregator = CheckinIntervalAggregator(
        business_df, store or new_scratch_path(spark, "pace")
    )
    aggregator.start_from(checkin_df)
    aggregator.apply_deliveries(lines_df)
    return aggregator.read()
