"""Check-in activity patterns and trends by neighborhood.

Every window here runs over one row per hour of the week, day or month, so partition size is bounded by the date range
rather than the data volume.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hoodscope.functions.times import to_day
from hoodscope.plans.inputs import (
    NEIGHBORHOOD_KEY,
    count_checkins,
    checkin_events,
    join_neighborhoods,
)
from hoodscope.sources.tables import read_tables


def count_neighborhood_checkins(
    business: DataFrame, checkin: DataFrame, **by: Column
) -> DataFrame:
    """Count ``checkins`` and visited ``businesses`` by neighborhood and the named ``checkin_time`` expressions."""
    counts = count_checkins(checkin, *[expr.alias(name) for name, expr in by.items()])
    grouped = join_neighborhoods(counts, business).groupBy(*NEIGHBORHOOD_KEY, *by)
    return grouped.agg(
        F.sum("checkins").alias("checkins"), F.count("*").alias("businesses")
    )


def checkin_weekly_rhythm(business: DataFrame, checkin: DataFrame) -> DataFrame:
    """Count check-ins by weekday (1 is Monday) and hour, with their share of the neighborhood total."""
    weekday = F.weekday(to_day("checkin_time")) + 1
    hourly_counts = count_neighborhood_checkins(
        business, checkin, weekday=weekday, hour_of_day=F.hour("checkin_time")
    )
    return hourly_counts.withColumn(
        "share",
        F.col("checkins")
        / F.sum("checkins").over(Window.partitionBy(*NEIGHBORHOOD_KEY)),
    )


def checkin_monthly_trend(business: DataFrame, checkin: DataFrame) -> DataFrame:
    """Count monthly check-ins per neighborhood, with a three-month moving average and year-over-year ratio.

    Missing months between a neighborhood's first and last active month are filled with zero.
    """
    monthly_counts = count_neighborhood_checkins(
        business, checkin, month=F.trunc(to_day("checkin_time"), "month")
    )
    neighborhood_window = Window.partitionBy(*NEIGHBORHOOD_KEY)
    fill_until = F.coalesce(
        F.add_months(F.lead("month").over(neighborhood_window.orderBy("month")), -1),
        F.col("month"),
    )
    all_months = monthly_counts.withColumn("until", fill_until).withColumn(
        "month_start",
        F.explode(F.sequence("month", "until", F.expr("INTERVAL 1 MONTH"))),
    )
    checkins = F.when(
        F.col("month_start") == F.col("month"), F.col("checkins")
    ).otherwise(0)
    month_window = neighborhood_window.orderBy("month_start")
    return all_months.select(
        *NEIGHBORHOOD_KEY, "month_start", checkins.alias("checkins")
    ).withColumns(
        {
            "moving_avg": F.avg("checkins").over(month_window.rowsBetween(-2, 0)),
            "year_ratio": F.try_divide(
                "checkins", F.lag("checkins", 12).over(month_window)
            ),
        }
    )


def checkin_spike_days(
    business: DataFrame,
    checkin: DataFrame,
    baseline_days: int = 28,
    factor: int = 4,
    min_checkins: int = 5,
) -> DataFrame:
    """Detect check-in spikes per neighborhood and identify the most visited business on each spike day.

    A spike day has at least ``factor`` times the daily mean of the preceding ``baseline_days``.
    """
    counts = join_neighborhoods(
        count_checkins(checkin, to_day("checkin_time").alias("checkin_date")), business
    )
    top_business_id = F.min(F.struct(-F.col("checkins"), "business_id"))["business_id"]
    daily_counts = counts.groupBy(*NEIGHBORHOOD_KEY, "checkin_date").agg(
        F.sum("checkins").alias("checkins"), top_business_id.alias("top_business_id")
    )
    date_window = Window.partitionBy(*NEIGHBORHOOD_KEY).orderBy(
        F.unix_date("checkin_date")
    )
    with_baseline = daily_counts.withColumns(
        {
            "before": F.coalesce(
                F.sum("checkins").over(date_window.rangeBetween(-baseline_days, -1)),
                F.lit(0),
            ),
            "days_known": F.datediff(
                "checkin_date", F.min("checkin_date").over(date_window)
            ),
        }
    )
    checkins = F.col("checkins")
    baseline_total = F.col("before")
    is_spike = (checkins >= min_checkins) & (
        checkins * baseline_days >= baseline_total * factor
    )
    return with_baseline.filter(
        is_spike & (F.col("days_known") >= baseline_days)
    ).select(
        *NEIGHBORHOOD_KEY,
        "checkin_date",
        "checkins",
        (baseline_total / baseline_days).alias("usual"),
        "top_business_id"
    )


def business_turnover(
    business: DataFrame, checkin: DataFrame, inactive_days: int = 180
) -> DataFrame:
    """Count active, newly active and churned businesses per neighborhood and quarter.

    A business churns (``fell_silent``) in the quarter of its last check-in if that check-in is more than
    ``inactive_days`` before the latest load.
    """
    checkin_date = to_day("checkin_time")
    by_quarter = checkin_events(checkin).groupBy(
        "business_id", F.trunc(checkin_date, "quarter").alias("quarter_start")
    )
    last_day = F.col("last_day")
    business_window = Window.partitionBy("business_id")
    active_quarters = by_quarter.agg(F.max(checkin_date).alias("last_day")).withColumns(
        {
            "is_first": last_day == F.min(last_day).over(business_window),
            "is_last": last_day == F.max(last_day).over(business_window),
        }
    )
    latest_load = checkin.agg(F.max("load_date")).first()[0]
    return (
        join_neighborhoods(active_quarters, business)
        .groupBy(*NEIGHBORHOOD_KEY, "quarter_start")
        .agg(
            F.count("*").alias("active"),
            F.count_if("is_first").alias("appeared"),
            F.count_if(
                F.col("is_last")
                & (F.datediff(F.lit(latest_load), last_day) > inactive_days)
            ).alias("fell_silent"),
        )
    )


def checkin_weekly_rhythm_query(spark: SparkSession, folder: str) -> DataFrame:
    """Report check-ins per neighborhood by hour of the week, to distinguish nightlife areas from quiet ones."""
    return checkin_weekly_rhythm(*read_tables(spark, folder, "business", "checkin"))


def checkin_monthly_trend_query(spark: SparkSession, folder: str) -> DataFrame:
    """Report monthly check-ins per neighborhood, to track growth or decline."""
    return checkin_monthly_trend(*read_tables(spark, folder, "business", "checkin"))


def checkin_spike_days_query(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Report unusually busy days per neighborhood, with the most visited business on each."""
    return checkin_spike_days(
        *read_tables(spark, folder, "business", "checkin"), **options
    )


def business_turnover_query(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Report newly active and churned businesses per neighborhood and quarter, as a measure of stability."""
    return business_turnover(
        *read_tables(spark, folder, "business", "checkin"), **options
    )
