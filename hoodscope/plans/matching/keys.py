"""Join keys for matching listings to permits: the lowercased name and the five-digit postal code."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoodscope.functions.columns import ColumnOrName
from hoodscope.functions.text import normalize_postal_code, normalize_grade
from hoodscope.plans.inputs import listings, permits

# The state covered by the restaurant permit register.
INSPECTED_STATE = "nv"
MATCH_KEY = ["match_name", "match_code"]


def match_key(name_col: str, postal_code_col: str) -> list[Column]:
    return [
        F.lower(name_col).alias("match_name"),
        normalize_postal_code(postal_code_col).alias("match_code"),
    ]


def strict_match_key(name_col: str, postal_code_col: str) -> list[Column]:
    """Build the dashboard's stricter join key, which does not normalize the postal code."""
    return [
        F.lower(name_col).alias("match_name"),
        F.col(postal_code_col).cast("string").alias("match_code"),
    ]


def filter_by_state(business: DataFrame, state: str = INSPECTED_STATE) -> DataFrame:
    return business.filter(F.lower("state") == state.lower())


def graded(df: DataFrame) -> DataFrame:
    return df.filter(F.col("current_grade").isNotNull())


def get_keyed_listings(
    business: DataFrame, *columns: ColumnOrName, state: str = INSPECTED_STATE
) -> DataFrame:
    """Return deduplicated listings in ``state`` with their business id, ``MATCH_KEY`` and ``columns``."""
    return listings(
        filter_by_state(business, state), *match_key("name", "postal_code"), *columns
    )


def get_keyed_permits(snapshots: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return deduplicated permits from the latest snapshot with their permit number, ``MATCH_KEY`` and ``columns``."""
    return permits(snapshots, *match_key("restaurant_name", "zip_code"), *columns)


def aggregate_graded_permits(
    snapshots: DataFrame, *group_cols: ColumnOrName
) -> DataFrame:
    """Compute additive totals of graded permits by match key and ``group_cols``.

    Listings and permits match many-to-many within a key, so downstream summaries join these pre-aggregated totals,
    one row per key, to avoid join fan-out.
    """
    permits_df = graded(
        get_keyed_permits(snapshots, "current_grade", "current_demerits")
    ).dropna(subset=MATCH_KEY)
    return permits_df.groupBy(*MATCH_KEY, *group_cols).agg(
        F.count("*").alias("graded_permits"),
        F.count_if(normalize_grade("current_grade") == "A").alias("grade_a_permits"),
        F.sum("current_demerits").alias("demerit_sum"),
        F.count("current_demerits").alias("demerit_count"),
    )


def hygiene_metrics() -> list[Column]:
    """Return aggregate expressions that roll up the output of :func:`aggregate_graded_permits`."""
    return [
        F.sum("graded_permits").alias("graded_permits"),
        F.sum("grade_a_permits").alias("grade_a_permits"),
        F.try_divide(F.sum("demerit_sum"), F.sum("demerit_count")).alias(
            "avg_demerits"
        ),
    ]
