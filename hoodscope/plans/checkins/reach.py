"""Distinct counts of visited businesses and the most visited businesses by location."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoodscope.functions.text import lowercase_columns
from hoodscope.functions.times import to_day
from hoodscope.operators.joins import join_null_safe
from hoodscope.operators.ordered import top_k
from hoodscope.plans.inputs import count_checkins, listings
from hoodscope.session import new_scratch_path
from hoodscope.sinks.targets import FolderTarget
from hoodscope.sources.tables import read_tables

_CITY_KEY = ("state", "city")


def visit_sketches(
    business: DataFrame, checkin: DataFrame, precision_bits: int = 14
) -> DataFrame:
    """Compute exact ``checkins`` and a HyperLogLog ``sketch`` of visited businesses per city and month.

    At the default precision, a sketch takes at most 16 kB and has a relative error of about 0.8%, even after merging.
    """
    monthly_counts = count_checkins(
        checkin, F.trunc(to_day("checkin_time"), "month").alias("month_start")
    )
    with_city = monthly_counts.join(
        listings(business, *lowercase_columns(*_CITY_KEY)), "business_id"
    )
    # Hash the ids because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("business_id"), precision_bits)
    return with_city.groupBy(*_CITY_KEY, "month_start").agg(
        F.sum("checkins").alias("checkins"), sketch.alias("sketch")
    )


def approx_active_businesses(sketches: DataFrame) -> DataFrame:
    """Estimate distinct visited businesses per city and month, state and month, state, and overall.

    Requires only the output of :func:`visit_sketches`.
    """
    group_cols = [*_CITY_KEY, "month_start"]
    level = (
        F.when(F.grouping("city") == 0, "city_month")
        .when(F.grouping("month_start") == 0, "state_month")
        .when(F.grouping("state") == 0, "state")
        .otherwise("all")
    )
    merged = sketches.groupingSets(
        [group_cols, ["state", "month_start"], ["state"], []], *group_cols
    ).agg(
        level.alias("level"),
        F.sum("checkins").alias("checkins"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("businesses"),
    )
    return merged.select("level", *group_cols, "checkins", "businesses")


def busiest_businesses(
    business: DataFrame, checkin: DataFrame, places: int = 3
) -> DataFrame:
    """Return each city's top ``places`` businesses by check-in count, along with the city total.

    The counts are exact. Check-ins must be aggregated per business anyway to look up the city without a skewed join,
    and after that a map-side top-k is as cheap as a frequent-items sketch.
    """
    counts = count_checkins(checkin).join(
        listings(business, *lowercase_columns(*_CITY_KEY)), "business_id"
    )
    city_totals = counts.groupBy(*_CITY_KEY).agg(
        F.sum("checkins").alias("total_checkins")
    )
    top_businesses = top_k(
        counts, _CITY_KEY, [F.desc("checkins"), "business_id"], places
    )
    return join_null_safe(top_businesses, city_totals, _CITY_KEY).select(
        *_CITY_KEY, "rank", "business_id", "checkins", "total_checkins"
    )


def approx_active_businesses_query(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Estimate distinct visited businesses from stored sketches, which can be rolled up to any coarser level."""
    store = FolderTarget(spark, store or new_scratch_path(spark, "visits"))
    store.replace(
        "visit_sketches",
        visit_sketches(*read_tables(spark, folder, "business", "checkin")),
    )
    return approx_active_businesses(store.read("visit_sketches"))


def approx_busiest_businesses_query(
    spark: SparkSession, folder: str, **options
) -> DataFrame:
    """Report each city's most visited businesses (three by default), which contribute most to its pooled means."""
    return busiest_businesses(
        *read_tables(spark, folder, "business", "checkin"), **options
    )
