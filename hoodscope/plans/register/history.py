"""Change history derived from the register's nightly full snapshots.

Rows are deduplicated first, so a window partitioned by permit contains at most one row per snapshot date.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hoodscope.functions.text import normalize_grade
from hoodscope.plans.inputs import get_latest_snapshot_date
from hoodscope.schemas import PERMIT_COLUMNS
from hoodscope.sources.tables import read_table

_RESULT_COLUMNS = ("current_grade", "current_demerits", "record_status")


def snapshot_as_of(snapshots: DataFrame, day: date) -> DataFrame:
    """Return the latest snapshot on or before ``day``, with its age in ``age_days``."""
    snapshot = snapshots.filter(
        F.col("snapshot_date") == F.lit(get_latest_snapshot_date(snapshots, up_to=day))
    ).distinct()
    return snapshot.withColumn("age_days", F.datediff(F.lit(day), "snapshot_date"))


def snapshot_changes(snapshots: DataFrame) -> DataFrame:
    """Return permits ``added``, ``removed`` or ``changed`` between consecutive snapshots, skipping missing dates."""
    compared_columns = PERMIT_COLUMNS[1:]
    snapshot_date = F.col("snapshot_date")
    grade = F.col("current_grade")
    df = _with_adjacent_snapshots(snapshots, *compared_columns).withColumn(
        "old", F.lag(F.struct(*compared_columns)).over(_permit_snapshot_window())
    )
    column_diffs = [
        F.when(~F.col(f"old.{name}").eqNullSafe(F.col(name)), name)
        for name in compared_columns
    ]
    df = df.withColumn("differing", F.concat_ws(",", *column_diffs))

    def build_change(
        change_type: str, from_date: Column, to_date: Column, **fields: Column
    ) -> Column:
        details = [
            fields.get(name, F.lit(None)).alias(name)
            for name in ("changed_columns", "old_grade", "new_grade")
        ]
        return F.struct(
            to_date.alias("snapshot_date"),
            "permit_number",
            from_date.alias("previous_date"),
            F.lit(change_type).alias("change_type"),
            *details,
        )

    previous_date = F.col("night_before")
    next_date = F.col("night_after")
    old_grade = F.col("old.current_grade")
    changed_columns = F.col("differing")
    added = F.when(
        previous_date.isNotNull() & ~F.col("stayed"),
        build_change("added", previous_date, snapshot_date, new_grade=grade),
    )
    changed = F.when(
        F.col("stayed") & (changed_columns != ""),
        build_change(
            "changed",
            previous_date,
            snapshot_date,
            changed_columns=changed_columns,
            old_grade=old_grade,
            new_grade=grade,
        ),
    )
    removed = F.when(
        next_date.isNotNull() & ~F.col("stays"),
        build_change("removed", snapshot_date, next_date, old_grade=grade),
    )
    return df.select(F.inline(F.array_compact(F.array(added, changed, removed))))


def grade_history(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each permit's grade, demerits and status.

    ``valid_to`` is exclusive, and null for the current version.
    """
    result = F.struct(*_RESULT_COLUMNS)
    starts_period = ~(
        F.col("stayed")
        & result.eqNullSafe(F.lag(result).over(_permit_snapshot_window()))
    )
    df = _with_adjacent_snapshots(snapshots, *_RESULT_COLUMNS).withColumn(
        "starts_period", starts_period
    )
    return (
        df.withColumn(
            "version",
            F.count_if("starts_period").over(_permit_snapshot_window()).cast("int"),
        )
        .groupBy("permit_number", "version", *_RESULT_COLUMNS)
        .agg(
            F.min("snapshot_date").alias("valid_from"),
            F.max_by("night_after", "snapshot_date").alias("valid_to"),
        )
        .select("permit_number", "valid_from", "valid_to", "version", *_RESULT_COLUMNS)
    )


def inspection_history(snapshots: DataFrame) -> DataFrame:
    """Return one row per permit and inspection, from the current and previous results in each snapshot.

    The latest report as a current result takes precedence over any report as a previous result, which lacks the
    demerits. ``corrected`` is true if the current result for that inspection differs between snapshots.
    """

    def build_report(
        time_column: str, grade_column: str, demerits: Column, is_current: bool
    ) -> Column:
        result = F.struct(
            normalize_grade(grade_column).alias("grade"),
            demerits.cast("int").alias("demerits"),
        )
        inspected_at = F.col(time_column).alias("inspected_at")
        return F.struct(
            inspected_at, result.alias("result"), F.lit(is_current).alias("is_current")
        )

    report_array = F.array(
        build_report(
            "date_current", "current_grade", F.col("current_demerits"), is_current=True
        ),
        build_report("date_previous", "previous_grade", F.lit(None), is_current=False),
    )
    reports = snapshots.select(
        "permit_number", "snapshot_date", F.inline(report_array)
    ).dropna(subset=["inspected_at"])
    current_result = F.when(F.col("is_current"), F.col("result"))
    inspections = reports.groupBy("permit_number", "inspected_at").agg(
        F.max_by("result", F.struct("is_current", "snapshot_date")).alias("result"),
        F.min("snapshot_date").alias("first_reported"),
        (~F.min(current_result).eqNullSafe(F.max(current_result))).alias("corrected"),
    )
    return inspections.select(
        "permit_number", "inspected_at", "result.*", "first_reported", "corrected"
    )


def _permit_snapshot_window() -> Window:
    return Window.partitionBy("permit_number").orderBy("snapshot_date")


def _with_adjacent_snapshots(snapshots: DataFrame, *columns: str) -> DataFrame:
    """Return one row per permit and snapshot date, with the previous and next snapshot dates.

    ``stayed`` and ``stays`` indicate whether the permit is present in the previous and next snapshot, respectively.

    Most permits rarely change, so each version is shuffled as a single row with its set of snapshot dates and
    exploded only afterwards. The broadcast calendar has at most one row per day.
    """
    snapshot_dates = F.sort_array(F.collect_set("snapshot_date")).alias("nights")
    indexed_dates = snapshots.agg(snapshot_dates).select(
        "nights", F.posexplode("nights").alias("place", "snapshot_date")
    )
    calendar = indexed_dates.select(
        "snapshot_date",
        F.get("nights", F.col("place") - 1).alias("night_before"),
        F.get("nights", F.col("place") + 1).alias("night_after"),
    )
    versions = (
        snapshots.groupBy("permit_number", *columns)
        .agg(snapshot_dates)
        .repartition("permit_number")
    )
    exploded = versions.select(
        "permit_number", F.explode("nights").alias("snapshot_date"), *columns
    )
    return exploded.join(F.broadcast(calendar), "snapshot_date").withColumns(
        {
            "stayed": F.coalesce(
                F.lag("snapshot_date").over(_permit_snapshot_window())
                == F.col("night_before"),
                F.lit(False),
            ),
            "stays": F.coalesce(
                F.lead("snapshot_date").over(_permit_snapshot_window())
                == F.col("night_after"),
                F.lit(False),
            ),
        }
    )


def snapshot_as_of_query(
    spark: SparkSession, folder: str, day: date = date(2019, 6, 6)
) -> DataFrame:
    """Return the register as of a given date, to reproduce what the dashboard showed."""
    return snapshot_as_of(read_table(spark, folder, "restaurant_snapshot"), day)


def snapshot_changes_query(spark: SparkSession, folder: str) -> DataFrame:
    """Return a nightly change feed for consumers that do not need full snapshots."""
    return snapshot_changes(read_table(spark, folder, "restaurant_snapshot"))


def grade_history_query(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the snapshots into validity periods of each permit's grade, demerits and status."""
    return grade_history(read_table(spark, folder, "restaurant_snapshot"))


def inspection_history_query(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the deduplicated inspection history, since a snapshot holds only a permit's last two inspections."""
    return inspection_history(read_table(spark, folder, "restaurant_snapshot"))
