"""Data quality audit of the daily check-in loads."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hoodscope.functions.columns import total
from hoodscope.functions.times import to_day, parse_time_list, split_time_tokens
from hoodscope.plans.inputs import listings
from hoodscope.sources.tables import read_tables


def checkin_load_audit(
    business: DataFrame, checkin: DataFrame, late_days: int = 7
) -> DataFrame:
    """Count rows without a listing, invalid timestamp tokens, and late or resent check-ins per load date.

    The check-ins are scanned once. They are pre-aggregated per load before the window and per business and load
    before the join, so neither step processes more rows per key than there are load dates.
    """
    timestamps = F.coalesce(parse_time_list("date"), F.array())
    token_count = F.coalesce(F.array_size(split_time_tokens("date")), F.lit(0))
    # arrays_zip pads with nulls, so each row's token count is emitted exactly once, even with no valid timestamp.
    exploded = F.inline(F.arrays_zip(timestamps, F.array(token_count))).alias(
        "time", "tokens"
    )
    per_timestamp = (
        checkin.select("business_id", "load_date", exploded)
        .groupBy("business_id", "time", "load_date")
        .agg(
            F.count("tokens").alias("rows"),
            total("tokens").alias("tokens"),
            F.count("time").alias("checkins"),
        )
    )
    first_load_date = F.min("load_date").over(Window.partitionBy("business_id", "time"))
    is_late = F.datediff("load_date", to_day("time")) > late_days
    per_business = (
        per_timestamp.withColumn(
            "resent",
            F.col("business_id").isNotNull() & (F.col("load_date") > first_load_date),
        )
        .groupBy("business_id", "load_date")
        .agg(
            *[total(name).alias(name) for name in ("rows", "tokens", "checkins")],
            total(F.when(is_late, F.col("checkins"))).alias("late_checkins"),
            total(F.when(F.col("resent"), F.col("checkins"))).alias("resent_checkins"),
        )
    )
    return (
        per_business.join(
            listings(business).withColumn("listed", F.lit(True)), "business_id", "left"
        )
        .groupBy("load_date")
        .agg(
            total("rows").alias("row_count"),
            total(F.when(F.col("listed").isNull(), F.col("rows"))).alias("orphan_rows"),
            total("checkins").alias("checkins"),
            (total("tokens") - total("checkins")).alias("bad_tokens"),
            *[total(name).alias(name) for name in ("late_checkins", "resent_checkins")],
        )
    )


def checkin_load_audit_query(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Report orphaned, malformed, late and resent check-ins per load, to detect a faulty feed."""
    return checkin_load_audit(
        *read_tables(spark, folder, "business", "checkin"), **options
    )
