"""Incrementally update the listing table and its derived metrics from daily deliveries."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoodscope.jobs.deliveries import PendingDeliveries
from hoodscope.jobs.landing import land_listings
from hoodscope.operators.frames import (
    discarding_steps,
    empty_frame,
    materialize,
    union_all,
)
from hoodscope.operators.joins import join_null_safe
from hoodscope.operators.ordered import top_k
from hoodscope.plans.inputs import neighborhood_key
from hoodscope.plans.listings.ratings import (
    CATEGORY_AT_LOCATION,
    LOCATION,
    business_agg_clean,
)
from hoodscope.schemas import (
    BUSINESS_AGG_SCHEMA,
    LISTING_SCHEMA,
    LISTING_COLUMNS,
    to_ddl,
)
from hoodscope.session import new_scratch_path
from hoodscope.sinks.keyed import KeyedTable
from hoodscope.sources.tables import read_tables

_VERSION_COLUMNS = ("load_date", "file_name", "line_no")
_VERSIONED_LISTING_SCHEMA = (
    f"{to_ddl(LISTING_SCHEMA)}, load_date date, file_name string, line_no bigint"
)


def upsert_listings(
    business: DataFrame, lines: DataFrame, store_path: str
) -> KeyedTable:
    """Land ``lines`` and upsert each daily batch into the listing table, which is initialized from ``business``.

    An update replaces the whole row. Rows are versioned by load date, file and line, and are only overwritten by a
    later version, so batches can be replayed or applied out of order. The upsert does not read existing listings,
    so its cost depends only on the batch size.
    """
    table = _init_listing_table(business, f"{store_path}/listings", _VERSION_COLUMNS)
    for newest, progress in _iter_daily_listings(table, lines, store_path):
        table.merge(newest, **progress)
    return table


def maintain_business_agg(
    business: DataFrame, lines: DataFrame, store_path: str
) -> KeyedTable:
    """Incrementally maintain a ``business_agg_clean`` table over the upserted listings, one daily batch at a time.

    Only the old and new locations of changed listings are recomputed, and groups that no longer exist there are
    deleted. Nothing is subtracted, so rounding errors do not accumulate. The metrics are committed before the job's
    own listing table: if it fails in between, the next run detects the same changes and writes the same metrics.
    """
    listings = _init_listing_table(business, f"{store_path}/business_agg_listings")
    metrics = KeyedTable(
        business.sparkSession,
        f"{store_path}/business_agg",
        to_ddl(BUSINESS_AGG_SCHEMA),
        CATEGORY_AT_LOCATION,
    )
    if not metrics.exists():
        metrics.replace(business_agg_clean(listings.read()))
    for newest, progress in _iter_daily_listings(listings, lines, store_path):
        _apply_to_metrics(newest, listings, metrics, progress)
    return metrics


def classify_listing_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each listing in ``after`` as ``inserted``, ``updated`` or ``unchanged`` relative to ``before``."""
    listing = F.struct(*LISTING_COLUMNS)
    old = before.distinct().select("business_id", listing.alias("old"))
    action = (
        F.when(F.col("old").isNull(), "inserted")
        .when(F.col("old") != listing, "updated")
        .otherwise("unchanged")
    )
    return after.join(old, "business_id", "left").select(
        *LISTING_COLUMNS, action.alias("action"), "load_date"
    )


def _init_listing_table(
    business: DataFrame, path: str, version_columns: Sequence[str] = ()
) -> KeyedTable:
    table = KeyedTable(
        business.sparkSession,
        path,
        _VERSIONED_LISTING_SCHEMA,
        ["business_id"],
        version=version_columns,
    )
    if not table.exists():
        table.replace(
            union_all(
                [
                    empty_frame(table.spark, _VERSIONED_LISTING_SCHEMA),
                    business.distinct(),
                ]
            )
        )
    return table


def _iter_daily_listings(
    table: KeyedTable, lines: DataFrame, store_path: str
) -> Iterator[tuple[DataFrame, dict]]:
    """Yield the latest version of each listing and the progress metadata for each pending date, oldest first."""
    pending = PendingDeliveries(table, lines)
    if not pending.days:
        return
    deliveries = land_listings(pending.whole_days(), store_path).rows
    for load_date in pending.days:
        newest = top_k(
            deliveries.read([load_date]),
            ["business_id"],
            [F.desc(name) for name in _VERSION_COLUMNS],
            1,
        )
        yield newest.select(
            *LISTING_COLUMNS, *_VERSION_COLUMNS
        ), pending.progress_after(load_date)


@discarding_steps()
def _apply_to_metrics(
    newest: DataFrame, listings: KeyedTable, metrics: KeyedTable, progress: dict
) -> None:
    old = F.col("old")
    existing = listings.lookup(newest).select("business_id", F.struct("*").alias("old"))
    is_newer = old.isNull() | (
        F.struct(*_VERSION_COLUMNS)
        > F.struct(*[old[name].alias(name) for name in _VERSION_COLUMNS])
    )
    changes_with_old = materialize(
        newest.join(existing, "business_id", "left").filter(is_newer)
    )
    changes = changes_with_old.drop("old")
    replaced = changes_with_old.filter(old.isNotNull()).select("old.*")
    affected_locations = materialize(
        _select_metric_inputs(changes.unionByName(replaced))
        .select(*LOCATION)
        .distinct()
    )
    unchanged = listings.read().join(changes, "business_id", "left_anti")
    affected_listings = join_null_safe(
        _select_metric_inputs(unchanged.unionByName(changes)),
        affected_locations,
        LOCATION,
        "left_semi",
    )
    metrics.rewrite(
        metrics.lookup(affected_locations, LOCATION),
        business_agg_clean(affected_listings),
    )
    listings.merge(changes, **progress)


def _select_metric_inputs(listings: DataFrame) -> DataFrame:
    """Select the listing columns that the metrics need, with the location normalized to match the metrics table."""
    return listings.select(
        "business_id",
        *neighborhood_key(),
        "longitude",
        "latitude",
        "stars",
        "review_count",
        "categories",
    )


def upsert_business_query(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Upsert the deliveries into the listing table and return each listing with its change type."""
    business, lines = read_tables(spark, folder, "business", "business_json")
    table = upsert_listings(
        business, lines, store or new_scratch_path(spark, "listings")
    )
    return classify_listing_changes(business, table.read())


def incremental_business_agg_query(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Aggregate reviews and stars by category and location, recomputing only locations with changed listings."""
    business, lines = read_tables(spark, folder, "business", "business_json")
    return maintain_business_agg(
        business, lines, store or new_scratch_path(spark, "metrics")
    ).read()
