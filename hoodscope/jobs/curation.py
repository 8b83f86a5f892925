"""Listing curation: upsert deliveries, repair locations and deduplicate to one row per business."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoodscope.functions.text import (
    normalize_postal_code,
    empty_to_null,
    normalize_text,
)
from hoodscope.jobs.checkins import merge_checkin_events
from hoodscope.jobs.listings import upsert_listings
from hoodscope.jobs.steps import side_by_side
from hoodscope.operators.frames import discarding_steps, materialize
from hoodscope.operators.joins import left_join_sparse, join_null_safe
from hoodscope.operators.sieve import sift
from hoodscope.plans.listings.quality import canonical_city_names
from hoodscope.plans.places.clusters import duplicate_listings
from hoodscope.plans.places.coordinates import repair_coordinates
from hoodscope.plans.places.surroundings import fill_postal_codes
from hoodscope.schemas import LISTING_COLUMNS
from hoodscope.session import new_scratch_path
from hoodscope.sinks.targets import FolderTarget
from hoodscope.sources.tables import read_tables


@discarding_steps()
def curate_listings(
    business: DataFrame,
    listing_lines: DataFrame,
    checkin: DataFrame,
    checkin_lines: DataFrame,
    store: str,
) -> FolderTarget:
    """Merge the deliveries into the store and write four tables under ``<store>/curated``.

    ``listings`` has one row per surviving listing, with its duplicate cluster's ``listings`` and ``checkins`` counts.
    ``surviving_ids`` maps every ID to its surviving ID, ``checkins`` has the events keyed by surviving ID, and
    ``unlisted_checkins`` has the events with no matching listing. All four tables are fully overwritten, so an
    interrupted run is safe to retry.
    """
    merged_df = (
        upsert_listings(business, listing_lines, store).read().select(*LISTING_COLUMNS)
    )
    events_df = merge_checkin_events(checkin, checkin_lines, store).read(reused=True)
    repaired_df = _repair_locations(materialize(merged_df))
    join_key = ["business_id"]
    surviving_id = F.coalesce("keep_id", "business_id")
    duplicates_df = materialize(
        duplicate_listings(repaired_df)
        .filter("business_id != keep_id")
        .select(*join_key, "keep_id")
    )
    id_map_df = left_join_sparse(
        repaired_df.select(join_key), duplicates_df, join_key
    ).withColumn("keep_id", surviving_id)

    counts_df = materialize(
        id_map_df.join(events_df.groupBy(join_key).count(), join_key, "full")
    )
    is_listed = F.col("keep_id").isNotNull()
    totals_df = (
        counts_df.filter(is_listed)
        .groupBy(F.col("keep_id").alias("business_id"))
        .agg(
            F.count("*").alias("listings"),
            F.zeroifnull(F.sum("count")).alias("checkins"),
        )
    )
    # Most check-ins keep their ID. Join only those of duplicate and unlisted businesses, once for both output tables.
    affected_ids_df = counts_df.filter("NOT business_id <=> keep_id").select(
        *join_key, "keep_id", is_listed.alias("is_listed")
    )
    candidates_df, unchanged_df = sift(events_df, affected_ids_df, join_key)
    joined_df = materialize(
        join_null_safe(candidates_df, affected_ids_df, join_key, "left")
    )
    remapped_df = (
        joined_df.filter("is_listed IS NOT FALSE")
        .withColumn("business_id", surviving_id)
        .select(events_df.columns)
    )
    unlisted_df = joined_df.filter("is_listed IS FALSE").select(events_df.columns)
    surviving_ids_df = counts_df.filter(is_listed | F.isnull("business_id")).select(
        *join_key, "keep_id"
    )
    target = FolderTarget(business.sparkSession, f"{store}/curated")
    side_by_side(
        business.sparkSession,
        lambda: target.replace("listings", repaired_df.join(totals_df, "business_id")),
        lambda: target.replace("surviving_ids", surviving_ids_df),
        lambda: target.replace("checkins", unchanged_df.unionByName(remapped_df)),
        lambda: target.replace("unlisted_checkins", unlisted_df),
    )
    return target


def _repair_locations(listings_df: DataFrame) -> DataFrame:
    """Repair coordinates, postal codes and city names, with each step using the previous step's output.

    Estimated coordinates are not applied because they would create false neighbors.
    """

    def apply_updates(df: DataFrame, updates_df: DataFrame, *columns: str) -> DataFrame:
        updates_df = materialize(
            updates_df.select("business_id", F.struct(*columns).alias("patch"))
        )
        joined_df = left_join_sparse(df, updates_df, ["business_id"])
        return materialize(
            joined_df.withColumns(
                {c: F.coalesce(f"patch.{c}", c) for c in columns}
            ).drop("patch")
        )

    coordinate_updates_df = repair_coordinates(listings_df).filter(
        F.col("repair").isin("swapped", "signed")
    )
    repaired_df = apply_updates(
        listings_df, coordinate_updates_df, "latitude", "longitude"
    )
    imputed_df = apply_updates(
        repaired_df, fill_postal_codes(repaired_df), "postal_code"
    )
    city_updates_df = (
        canonical_city_names(imputed_df)
        .filter("changed")
        .withColumn("city", F.col("canonical_city"))
    )
    postal_code = empty_to_null(normalize_postal_code("postal_code"))
    normalized_df = imputed_df.withColumns(
        {
            "city": normalize_text("city"),
            "state": normalize_text("state"),
            "postal_code": postal_code,
        }
    )
    return apply_updates(normalized_df, city_updates_df, "city")


def curate_listings_query(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Return one cleaned row per deduplicated business, with the check-in count across all its listings."""
    inputs = read_tables(
        spark, folder, "business", "business_json", "checkin", "checkin_json"
    )
    return curate_listings(*inputs, store or new_scratch_path(spark, "curation")).read(
        "listings"
    )
