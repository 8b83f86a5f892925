"""Tables maintained from nightly snapshots of the permit register, which may arrive in parts and out of order."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hoodscope.functions.text import normalize_grade
from hoodscope.operators.frames import empty_frame, materialize
from hoodscope.operators.ordered import top_k
from hoodscope.plans.inputs import get_latest_snapshot_date, get_snapshot
from hoodscope.plans.matching.review import grade_review_clean
from hoodscope.schemas import GRADES, PERMIT_SCHEMA, to_ddl
from hoodscope.session import new_scratch_path
from hoodscope.sinks.keyed import KeyedTable
from hoodscope.sources.filesystem import Location
from hoodscope.sources.lines import number_lines
from hoodscope.sources.register_files import typed_records
from hoodscope.sources.tables import read_table, stream_table
from hoodscope.streaming.batches import is_batch_committed, run_stream

_RECORD_SCHEMA = f"file_name string, line_no bigint, {to_ddl(PERMIT_SCHEMA)}, snapshot_date date, batch bigint"
_DETAILS_SCHEMA = "restaurant_name string, zip_code string, current_demerits int"
_POSTED_GRADE_SCHEMA = (
    f"permit_number string, snapshot_date date, new_grade string, {_DETAILS_SCHEMA}"
)
_ALERT_SCHEMA = f"permit_number string, snapshot_date date, old_date date, old_grade string, new_grade string, {_DETAILS_SCHEMA}"
_GRADE_REVIEW_SCHEMA = (
    "business_id string, permit_number string, city string, state string, name string, postal_code string, "
    "longitude double, latitude double, stars double, review_count bigint, address string, "
    "current_grade string, current_demerits int, snapshot_date date"
)


def ingest_register_files(
    lines: DataFrame, store: str, every: str | None = None
) -> DataFrame:
    """Ingest each file in a :func:`stream_lines` stream exactly once as typed records, and return all stored records.

    Records are partitioned by snapshot date and batch, so a replay overwrites only its own output and late files leave
    the rest of their snapshot unchanged. Files without a date in their path are listed in ``register_files/undated``.
    """
    spark, store = lines.sparkSession, f"{store}/register_files"
    output = Location(spark, f"{store}/records")

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        numbered = number_lines(batch_df, "snapshot_date", date_required=False)
        has_date = F.isnotnull("snapshot_date")
        undated = (
            numbered.filter(~has_date)
            .select("file_name", F.lit("no_date").alias("failure"))
            .distinct()
        )
        undated.write.mode("overwrite").parquet(f"{store}/undated/batch={batch_id}")
        records = typed_records(numbered.filter(has_date)).withColumn(
            "batch", F.lit(batch_id)
        )
        writer = records.write.partitionBy("snapshot_date", "batch").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("overwrite").parquet(output.path)

    run_stream(lines, store, apply_batch, every)
    return (
        spark.read.schema(_RECORD_SCHEMA).parquet(output.path)
        if output.exists()
        else empty_frame(spark, _RECORD_SCHEMA)
    )


def summarize_ingested_files(records: DataFrame) -> DataFrame:
    """Count records, distinct permits and graded records per snapshot date and file."""
    return records.groupBy("snapshot_date", "file_name").agg(
        F.count("*").alias("records"),
        F.count_distinct("permit_number").alias("permits"),
        F.count("current_grade").alias("graded"),
    )


def stream_grade_review(
    business: DataFrame, snapshots: DataFrame, store: str, every: str | None = None
) -> DataFrame:
    """Maintain business ratings joined with the grades from the latest snapshot.

    A newer snapshot overwrites the table, more rows for the same snapshot are upserted, and older ones are ignored.
    """
    store = f"{store}/live_grade_review"
    reviews = KeyedTable(
        business.sparkSession,
        f"{store}/pairs",
        _GRADE_REVIEW_SCHEMA,
        ["business_id", "permit_number"],
    )

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        stored_date = date.fromisoformat(
            reviews.progress("night", date.min.isoformat())
        )
        batch_date = get_latest_snapshot_date(batch_df)
        if (
            is_batch_committed(reviews, batch_id)
            or batch_date is None
            or batch_date < stored_date
        ):
            return
        pairs = grade_review_clean(
            business, materialize(get_snapshot(batch_df, batch_date))
        )
        commit = reviews.merge if batch_date == stored_date else reviews.replace
        commit(
            pairs.withColumn("snapshot_date", F.lit(batch_date)),
            batch=batch_id,
            night=batch_date.isoformat(),
        )

    run_stream(snapshots, store, apply_batch, every)
    return reviews.read()


def stream_grade_alerts(
    snapshots: DataFrame, store: str, every: str | None = None
) -> DataFrame:
    """Maintain an alert for every snapshot in which a permit's grade is worse than its previous grade.

    An in-order snapshot is compared with each permit's latest grade, without reading the history. A late snapshot is
    inserted into the history in date order, which can insert, update or delete alerts for its permits.
    """
    store = f"{store}/grade_alerts"
    key = ["permit_number", "snapshot_date"]
    grade_history = KeyedTable(
        snapshots.sparkSession,
        f"{store}/posted",
        _POSTED_GRADE_SCHEMA,
        key,
        max_changes=365,
    )
    latest_grades = KeyedTable(
        snapshots.sparkSession,
        f"{store}/latest",
        _POSTED_GRADE_SCHEMA,
        ["permit_number"],
    )
    alerts = KeyedTable(snapshots.sparkSession, f"{store}/alerts", _ALERT_SCHEMA, key)

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_committed(latest_grades, batch_id):
            return
        grade = normalize_grade("current_grade")
        normalized = batch_df.select(
            *key,
            grade.alias("new_grade"),
            "restaurant_name",
            "zip_code",
            "current_demerits",
        )
        incoming = materialize(
            normalized.filter(F.col("new_grade").isin(*GRADES)).distinct()
        )
        grade_history.merge(incoming)
        existing = materialize(latest_grades.lookup(incoming))
        combined = incoming.unionByName(existing)
        # Commit the alerts first: late rows can only be identified before the latest grades are updated.
        if not is_batch_committed(alerts, batch_id):
            latest_dates = existing.select(
                "permit_number", F.col("snapshot_date").alias("reached")
            )
            late_rows = incoming.join(latest_dates, "permit_number").filter(
                F.col("snapshot_date") <= F.col("reached")
            )
            if late_rows.isEmpty():
                alerts.merge(_find_downgrades(combined), batch=batch_id)
            else:
                old_alerts, history = (
                    table.lookup(late_rows, ["permit_number"])
                    for table in (alerts, grade_history)
                )
                alerts.rewrite(
                    old_alerts,
                    _find_downgrades(history.unionByName(combined).distinct()),
                    batch=batch_id,
                )
        latest_grades.merge(
            top_k(combined, ["permit_number"], [F.desc("snapshot_date")], 1),
            batch=batch_id,
        )

    run_stream(snapshots, store, apply_batch, every)
    return alerts.read()


def _find_downgrades(grades: DataFrame) -> DataFrame:
    """Return the rows where a permit's grade worsened. Each window partition has one row per snapshot date."""

    def severity(grade_col: str) -> Column:
        return F.array_position(F.lit(list(GRADES)), F.col(grade_col))

    window = Window.partitionBy("permit_number").orderBy("snapshot_date")
    lag_columns = {
        "old_date": F.lag("snapshot_date").over(window),
        "old_grade": F.lag("new_grade").over(window),
    }
    return grades.withColumns(lag_columns).filter(
        severity("new_grade") > severity("old_grade")
    )


def stream_grade_review_query(
    spark: SparkSession, folder: str, store: str | None = None, every: str | None = None
) -> DataFrame:
    """Maintain business ratings joined with the latest snapshot's grades, regardless of snapshot arrival order."""
    business = read_table(spark, folder, "business")
    snapshots = stream_table(spark, folder, "restaurant_snapshot")
    return stream_grade_review(
        business, snapshots, store or new_scratch_path(spark, "stream"), every
    )


def stream_grade_alerts_query(
    spark: SparkSession, folder: str, store: str | None = None, every: str | None = None
) -> DataFrame:
    """Maintain an alert for every permit downgrade as snapshots arrive."""
    snapshots = stream_table(spark, folder, "restaurant_snapshot")
    return stream_grade_alerts(
        snapshots, store or new_scratch_path(spark, "stream"), every
    )
