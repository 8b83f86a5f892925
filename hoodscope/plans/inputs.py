"""Shared inputs for the analyses: deduplicated listings, exploded check-in events and a single permit snapshot."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoodscope.functions.columns import ColumnOrName
from hoodscope.functions.text import lowercase_columns
from hoodscope.functions.times import parse_time_list, estimate_max_timestamps

NEIGHBORHOOD_KEY = ("city", "state", "postal_code")
CHECKINS_PER_TASK = 500_000


def neighborhood_key() -> list[Column]:
    """Return a listing's neighborhood key: lowercased city, state and postal code. Null is a valid key value."""
    return lowercase_columns(*NEIGHBORHOOD_KEY)


def listings(business: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return one row per business, with its id and ``columns``. Assumes rows with the same id are exact duplicates."""
    return business.select("business_id", *columns).distinct()


def checkin_events(checkin: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Explode check-ins to one ``(business_id, *columns, checkin_time)`` row per valid timestamp, dropping null ids."""
    with_business_id = checkin.filter(F.col("business_id").isNotNull())
    events = with_business_id.select(
        "business_id",
        *columns,
        F.explode(parse_time_list("date")).alias("checkin_time"),
    )
    return events.filter(F.col("checkin_time").isNotNull())


def estimate_checkin_partitions(checkin: DataFrame) -> int:
    """Estimate the partition count for exploded check-ins, which are much larger than their shuffle size suggests."""
    num_partitions = checkin.agg(
        F.ceil(F.sum(estimate_max_timestamps("date")) / CHECKINS_PER_TASK)
    ).first()[0]
    return max(
        num_partitions or 0, checkin.sparkSession.sparkContext.defaultParallelism
    )


def count_checkins(checkin: DataFrame, *by: ColumnOrName) -> DataFrame:
    """Count ``checkins`` grouped by business and the ``checkin_time`` expressions in ``by``.

    Counting before any join lets map-side aggregation reduce even the busiest business to one row per value of ``by``.
    """
    return (
        checkin_events(checkin)
        .groupBy("business_id", *by)
        .agg(F.count("*").alias("checkins"))
    )


def join_neighborhoods(df: DataFrame, business: DataFrame) -> DataFrame:
    """Add the neighborhood columns to ``df``, dropping rows without a matching listing."""
    return df.join(listings(business, *neighborhood_key()), "business_id")


def get_latest_snapshot_date(
    snapshots: DataFrame, up_to: date | None = None
) -> date | None:
    """Return the latest ``snapshot_date``, optionally limited to dates on or before ``up_to``."""
    if up_to is not None:
        snapshots = snapshots.filter(F.col("snapshot_date") <= up_to)
    return snapshots.agg(F.max("snapshot_date")).first()[0]


def get_snapshot(snapshots: DataFrame, night: date | None = None) -> DataFrame:
    """Return the snapshot for ``night``, by default the latest. Filtering on a literal enables partition pruning."""
    return snapshots.filter(
        F.col("snapshot_date") == F.lit(night or get_latest_snapshot_date(snapshots))
    )


def permits(snapshots: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return one row per permit in the latest snapshot, with its number and ``columns``."""
    return get_snapshot(snapshots).select("permit_number", *columns).distinct()
