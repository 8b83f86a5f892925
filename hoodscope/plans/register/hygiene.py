"""Inspection metrics for all permits, whether or not they have a matching listing."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hoodscope.functions.text import normalize_postal_code, normalize_grade
from hoodscope.functions.times import to_day
from hoodscope.operators.joins import join_null_safe
from hoodscope.plans.inputs import permits
from hoodscope.plans.register.history import inspection_history
from hoodscope.schemas import GRADES
from hoodscope.sources.tables import read_table


def grade_transitions(snapshots: DataFrame) -> DataFrame:
    """Compute each grade transition's permit count, share of the previous grade and mean days between inspections."""
    grade_columns = ["previous_grade", "current_grade"]
    days_between = F.datediff(to_day("date_current"), to_day("date_previous"))
    permit_grades = permits(
        snapshots,
        *[normalize_grade(name).alias(name) for name in grade_columns],
        days_between.alias("days"),
    )
    transitions = permit_grades.groupBy(*grade_columns).agg(
        F.count("*").alias("permits"), F.avg("days").alias("avg_days")
    )
    share = F.col("permits") / F.col("count")
    with_totals = join_null_safe(
        transitions, permit_grades.groupBy("previous_grade").count(), ["previous_grade"]
    )
    return with_totals.select(
        *grade_columns, "permits", share.alias("share"), "avg_days"
    )


def zip_inspection_scorecard(
    snapshots: DataFrame, overdue_days: int = 365
) -> DataFrame:
    """Aggregate permits, facilities, inspection results and overdue permits per snapshot date and ZIP code.

    A permit is overdue if it has not been inspected within ``overdue_days``.
    """
    is_overdue = F.coalesce(
        F.datediff("snapshot_date", to_day("date_current")) > overdue_days, F.lit(True)
    )
    permit_results = snapshots.select(
        *("snapshot_date", "permit_number", "facility_id", "current_demerits"),
        normalize_postal_code("zip_code").alias("zip"),
        (normalize_grade("current_grade") == "A").cast("int").alias("is_a"),
        is_overdue.alias("is_overdue"),
    )
    return (
        permit_results.distinct()
        .groupBy("snapshot_date", "zip")
        .agg(
            F.count("*").alias("permits"),
            F.count_distinct("facility_id").alias("facilities"),
            F.avg("is_a").alias("grade_a_share"),
            F.avg("current_demerits").alias("avg_demerits"),
            F.max("current_demerits").alias("max_demerits"),
            F.count_if("is_overdue").alias("overdue"),
        )
    )


def low_grade_watchlist(snapshots: DataFrame, min_streak: int = 2) -> DataFrame:
    """Return current permits whose last ``min_streak`` or more grades were all below A, with the streak's start.

    Ungraded inspections neither extend nor end a streak. A permit has at most two inspections per snapshot.
    """
    graded_inspections = inspection_history(snapshots).filter(
        F.col("grade").isin(*GRADES)
    )
    passed_at = F.when(F.col("grade") == GRADES[0], F.col("inspected_at"))
    streaks = (
        graded_inspections.withColumn(
            "last_passed", F.max(passed_at).over(Window.partitionBy("permit_number"))
        )
        .filter(
            F.col("last_passed").isNull()
            | (F.col("inspected_at") > F.col("last_passed"))
        )
        .groupBy("permit_number")
        .agg(
            F.count("*").alias("streak"),
            F.min("inspected_at").alias("low_since"),
            F.max_by("grade", "inspected_at").alias("grade"),
        )
    )
    current_permits = permits(snapshots, "restaurant_name", "zip_code")
    return current_permits.join(
        streaks.filter(F.col("streak") >= min_streak), "permit_number"
    )


def inspection_posting_delay(snapshots: DataFrame, prompt_days: int = 2) -> DataFrame:
    """Count newly reported ``results`` and measure their posting delay in days, for each snapshot after the first.

    ``late_results`` have a delay above ``prompt_days``. A new permit arrives with historical results that do not
    reflect posting latency, so these are counted separately as ``newcomer_results``.
    """
    first_snapshot_date = snapshots.agg(F.min("snapshot_date")).scalar()
    first_seen = snapshots.groupBy("permit_number").agg(
        F.min("snapshot_date").alias("first_seen")
    )
    new_results = (
        inspection_history(snapshots)
        .filter(F.col("first_reported") > first_snapshot_date)
        .join(first_seen, "permit_number")
    )
    delay = F.when(
        F.col("first_reported") > F.col("first_seen"),
        F.datediff("first_reported", to_day("inspected_at")),
    )
    return new_results.groupBy(F.col("first_reported").alias("snapshot_date")).agg(
        F.count(delay).alias("results"),
        F.count_if(delay > prompt_days).alias("late_results"),
        F.avg(delay).alias("avg_delay_days"),
        F.max(delay).alias("max_delay_days"),
        F.count_if(delay.isNull()).alias("newcomer_results"),
    )


def grade_transitions_query(spark: SparkSession, folder: str) -> DataFrame:
    """Compute grade transition frequencies to show whether low grades persist."""
    return grade_transitions(read_table(spark, folder, "restaurant_snapshot"))


def zip_inspection_scorecard_query(
    spark: SparkSession, folder: str, **options
) -> DataFrame:
    """Summarize grades, demerits and overdue inspections per ZIP code and snapshot, including unlisted permits."""
    return zip_inspection_scorecard(
        read_table(spark, folder, "restaurant_snapshot"), **options
    )


def low_grade_watchlist_query(
    spark: SparkSession, folder: str, min_streak: int = 2
) -> DataFrame:
    """Find permits with consecutive grades below A, as opposed to a single low grade."""
    return low_grade_watchlist(
        read_table(spark, folder, "restaurant_snapshot"), min_streak
    )


def inspection_posting_delay_query(
    spark: SparkSession, folder: str, **options
) -> DataFrame:
    """Measure the delay until results appear in the register, which indicates the dashboard's data freshness."""
    return inspection_posting_delay(
        read_table(spark, folder, "restaurant_snapshot"), **options
    )
