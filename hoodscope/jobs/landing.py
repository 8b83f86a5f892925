"""Land raw deliveries in typed, date-partitioned tables. Invalid records are quarantined, never silently dropped.

Each job takes numbered lines, from :func:`hoodscope.sources.lines.read_lines` or from a lake table, and overwrites
only the date partitions present in its input.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoodscope.functions.times import parse_time_token, split_time_tokens
from hoodscope.jobs.steps import side_by_side
from hoodscope.operators.frames import cached, union_all
from hoodscope.plans.register.validation import judge_records, primary_key
from hoodscope.schemas import LISTING_COLUMNS, PERMIT_SCHEMA
from hoodscope.session import new_scratch_path
from hoodscope.sinks.dated import DatePartitionedTable, collect_distinct_dates
from hoodscope.sources.json_lines import (
    ORIGIN,
    accepted,
    judge_checkin_lines,
    judge_listing_lines,
    refused,
)
from hoodscope.sources.register_files import text_records, typed_fields
from hoodscope.sources.tables import read_table


@dataclass(frozen=True)
class LandingTables:
    rows: DatePartitionedTable
    quarantine: DatePartitionedTable


def land_listings(lines: DataFrame, store_path: str) -> LandingTables:
    """Land listing deliveries by ``load_date``, quarantining rejected lines with their raw text and status."""
    with cached(judge_listing_lines(lines)) as validated:
        return _land(
            lines,
            accepted(validated),
            refused(validated),
            f"{store_path}/listing_deliveries",
            "load_date",
        )


def land_checkins(lines: DataFrame, store_path: str) -> LandingTables:
    """Land one row per check-in, quarantining rejected lines and invalid timestamps with their raw text."""
    with cached(judge_checkin_lines(lines)) as validated:
        tokens = accepted(validated).select(
            "*", F.posexplode(split_time_tokens("date")).alias("place", "raw_text")
        )
        tokens = tokens.withColumns(
            {
                "token_no": F.col("place") + 1,
                "checkin_time": parse_time_token("raw_text"),
            }
        )
        is_valid_time = F.col("checkin_time").isNotNull()
        columns = [
            "file_name",
            "line_no",
            "token_no",
            "load_date",
            "business_id",
            "checkin_time",
        ]
        invalid_tokens = tokens.filter(~is_valid_time).select(
            *ORIGIN, F.lit("bad_time").alias("status"), "raw_text", "token_no"
        )
        rejected_df = union_all([refused(validated), invalid_tokens])
        return _land(
            lines,
            tokens.filter(is_valid_time).select(columns),
            rejected_df,
            f"{store_path}/checkin_deliveries",
            "load_date",
        )


def land_register(lines: DataFrame, store_path: str) -> LandingTables:
    """Land register files by ``snapshot_date``, enforcing the schema's types, defaults and primary key.

    A record that fails validation or duplicates a key is quarantined in full, with its fields as text and the reason.
    """
    validated = judge_records(text_records(lines))
    is_valid = F.col("reason").isNull()
    defaults = {
        column.name: column.default
        for column in PERMIT_SCHEMA
        if column.default is not None
    }
    valid_df = (
        validated.filter(is_valid)
        .withColumn("permit_number", primary_key())
        .select("snapshot_date", *typed_fields())
    )
    return _land(
        lines,
        valid_df.fillna(defaults),
        validated.filter(~is_valid),
        f"{store_path}/permits",
        "snapshot_date",
    )


def _land(
    lines: DataFrame,
    valid_df: DataFrame,
    rejected_df: DataFrame,
    path: str,
    date_column: str,
) -> LandingTables:
    spark = lines.sparkSession
    dates = collect_distinct_dates(lines, date_column)
    tables = LandingTables(
        DatePartitionedTable(spark, path, date_column),
        DatePartitionedTable(spark, f"{path}_quarantine", date_column),
    )
    side_by_side(
        spark,
        lambda: tables.rows.replace_days(valid_df, dates),
        lambda: tables.quarantine.replace_days(rejected_df, dates),
    )
    return tables


def land_business_json_query(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Land the listing deliveries and return every line with its validation status."""
    tables = land_listings(
        read_table(spark, folder, "business_json"),
        store or new_scratch_path(spark, "landing"),
    )
    lines = union_all(
        [tables.rows.read().withColumn("status", F.lit("ok")), tables.quarantine.read()]
    )
    return lines.select(*ORIGIN, "status", *LISTING_COLUMNS)


def land_checkin_json_query(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Land the check-in deliveries as one typed row per check-in."""
    lines = read_table(spark, folder, "checkin_json")
    return land_checkins(lines, store or new_scratch_path(spark, "landing")).rows.read()


def conform_schema_query(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Land the register files, enforcing the schema's types, defaults and primary key."""
    lines = read_table(spark, folder, "restaurant_csv")
    return land_register(lines, store or new_scratch_path(spark, "landing")).rows.read()
