"""Address standardization and clustering of listings and permits into venues."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoodscope.functions.addresses import (
    standardize_address_parts,
    building,
    split_address,
    normalize_street_line,
)
from hoodscope.functions.columns import prevent_pushdown
from hoodscope.functions.text import empty_to_null
from hoodscope.operators.components import with_component
from hoodscope.operators.frames import materialize
from hoodscope.operators.joins import join_null_safe
from hoodscope.plans.inputs import listings
from hoodscope.plans.matching.keys import (
    MATCH_KEY,
    get_keyed_listings,
    get_keyed_permits,
)
from hoodscope.sources.tables import read_tables


def with_address_parts(df: DataFrame) -> DataFrame:
    """Add number, direction, street, suffix and suite columns parsed from ``address``."""
    parsed = df.withColumn("_pieces", prevent_pushdown(split_address("address")))
    return parsed.select(*df.columns, *standardize_address_parts("_pieces"))


def standardize_addresses(business: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Parse each listing's address and each permit's latest address into parts and a ``standard_address`` join key."""
    listing_addresses = listings(business, "address").select(F.lit("listing"), "*")
    latest_addresses = snapshots.groupBy("permit_number").agg(
        F.max_by("address", "snapshot_date")
    )
    permit_addresses = latest_addresses.select(F.lit("permit"), "*")
    parsed = with_address_parts(
        listing_addresses.union(permit_addresses).toDF("source", "record_id", "address")
    )
    full_address = F.concat_ws(" ", building(), F.concat(F.lit("ste "), "suite"))
    return parsed.withColumn("standard_address", empty_to_null(full_address))


def venue_clusters(business: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Cluster listings and permits into venues, such as food courts and resorts, using connected components.

    The graph has one node per facility and per name-and-address match, and each permit is an edge between the two,
    which avoids linking members pairwise. The venue id is the smallest permit number in the component.
    """
    key_cols = [*map(F.col, MATCH_KEY), normalize_street_line("address")]
    address_node = F.when(
        ~F.exists(F.array(*key_cols), lambda part: part.isNull()),
        F.to_json(F.array(*key_cols)),
    )
    facility_node = F.coalesce(
        F.concat(F.lit("facility "), "facility_id"),
        F.concat(F.lit("permit "), "permit_number"),
    )
    listings_df = (
        get_keyed_listings(business, "address")
        .select("business_id", address_node.alias("address"))
        .dropna()
    )
    permits_df = get_keyed_permits(snapshots, "address", "facility_id")
    permits_df = materialize(
        permits_df.select(
            "permit_number", facility_node.alias("home"), address_node.alias("address")
        )
    )
    matched = materialize(
        join_null_safe(
            listings_df,
            permits_df.select("address").distinct(),
            ["address"],
            "left_semi",
        )
    )

    edges = (
        permits_df.select("home", "address")
        .distinct()
        .join(matched.select("address").distinct(), "address")
    )
    members = permits_df.select(F.lit("permit"), "permit_number", "home").union(
        matched.select(F.lit("listing"), "*")
    )
    members = with_component(
        members.toDF("member_type", "member_id", "node"), "node", edges
    )
    is_permit = F.col("member_type") == "permit"
    venues = members.groupBy("component").agg(
        F.min(F.when(is_permit, F.col("member_id"))).alias("venue_id"),
        F.count_if(is_permit).alias("permits"),
        F.count_if(~is_permit).alias("listings"),
    )
    return join_null_safe(members, venues, ["component"]).drop("node", "component")


def standardize_addresses_query(spark: SparkSession, folder: str) -> DataFrame:
    """Parse and standardize addresses so that listings and permits can be joined on them."""
    return standardize_addresses(
        *read_tables(spark, folder, "business", "restaurant_snapshot")
    )


def venue_clusters_query(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster listings and permits into venues so that a food court can be evaluated as a whole."""
    return venue_clusters(
        *read_tables(spark, folder, "business", "restaurant_snapshot")
    )
