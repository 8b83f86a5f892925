"""Permit lookups with the same matching semantics as the register's source database."""

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoodscope.functions.text import to_collation_key
from hoodscope.plans.inputs import get_snapshot
from hoodscope.sources.tables import read_table

Conditions = Mapping[str, str | int]

# The columns indexed by the register's publisher.
SEARCHABLE_COLUMNS = (
    "restaurant_name",
    "location_name",
    "address",
    "city_id",
    "pe",
    "zip_code",
    "record_status",
    "current_grade",
    "current_demerits",
)

SAVED_LOOKUPS: Mapping[str, Conditions] = {
    "by_name": {"restaurant_name": "cafe zumbrela", "record_status": "01"},
    "by_site": {
        "location_name": "QUORVANE GRAND TERMINAL",
        "address": "100 quorvane way",
    },
    "by_zip": {"zip_code": "85000", "current_grade": "a"},
    "by_kind": {"city_id": 1, "pe": 1000, "current_demerits": 0},
}


def lookup_establishments(
    snapshots: DataFrame, lookups: Mapping[str, Conditions]
) -> DataFrame:
    """Return the permits in the latest snapshot that meet all conditions of a named lookup.

    All lookups share a single scan. Strings must match in full, ignoring case, accents and trailing spaces.
    """
    matched_lookups = F.array_compact(
        F.array(
            *[
                F.when(_build_predicate(conditions), name)
                for name, conditions in lookups.items()
            ]
        )
    )
    return (
        get_snapshot(snapshots)
        .select(
            F.explode(matched_lookups).alias("lookup"),
            "permit_number",
            *SEARCHABLE_COLUMNS,
        )
        .distinct()
    )


def _build_predicate(conditions: Conditions) -> Column:
    if unknown_columns := set(conditions) - set(SEARCHABLE_COLUMNS):
        raise ValueError(
            f"Cannot look up by {sorted(unknown_columns)}; choose from {SEARCHABLE_COLUMNS}."
        )
    predicates = [
        (
            to_collation_key(name) == to_collation_key(F.lit(value))
            if isinstance(value, str)
            else F.col(name) == value
        )
        for name, value in conditions.items()
    ]
    return reduce(and_, predicates, F.lit(True))


def lookup_establishments_query(
    spark: SparkSession, folder: str, lookups: Mapping[str, Conditions] = SAVED_LOOKUPS
) -> DataFrame:
    """Look up permits by name, address, ZIP code or other attributes, ignoring case and accents."""
    return lookup_establishments(
        read_table(spark, folder, "restaurant_snapshot"), lookups
    )
