"""Load raw files into the data lake tables used by the analyses."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoodscope.operators.frames import materialize
from hoodscope.operators.ordered import top_k
from hoodscope.schemas import LISTING_COLUMNS, PERMIT_COLUMNS
from hoodscope.sinks.dated import DatePartitionedTable, collect_distinct_dates
from hoodscope.sinks.targets import FolderTarget
from hoodscope.sources.archives import read_archives
from hoodscope.sources.json_lines import read_checkins, read_listings
from hoodscope.sources.lines import read_lines
from hoodscope.sources.register_files import typed_records


def load_table(
    spark: SparkSession,
    table: str,
    path: str,
    lake_path: str,
    load_date: date | None = None,
) -> None:
    """Load the files under ``path`` into one lake table.

    A listings dump overwrites ``business``, and a check-in dump is written to the ``load_date`` partition. All other
    files take their date from their path. Reloading a date overwrites only that partition.
    """
    if table == "business":
        FolderTarget(spark, lake_path).replace(
            "business.parquet", _deduplicate_businesses(read_listings(spark, path))
        )
        return
    date_column = "snapshot_date" if table.startswith("restaurant") else "load_date"
    if table == "checkin":
        if load_date is None:
            raise ValueError("Check-ins need a load date.")
        df = read_checkins(spark, path).withColumn(date_column, F.lit(load_date))
    elif table == "restaurant_snapshot":
        df = materialize(
            _deduplicate_permits(typed_records(read_lines(spark, path, date_column)))
        )
    elif table == "restaurant_zip":
        df = read_archives(spark, path)
    else:
        df = read_lines(spark, path, date_column)
    DatePartitionedTable(
        spark, f"{lake_path}/{table}.parquet", date_column
    ).replace_days(df, collect_distinct_dates(df, date_column))


def _deduplicate_businesses(listings: DataFrame) -> DataFrame:
    """Keep one row per business, as the analyses require. Review counts only grow, so the highest is the latest."""
    newest_first = [F.desc_nulls_last("review_count"), *LISTING_COLUMNS]
    return top_k(
        listings.dropna(subset=["business_id"]), ["business_id"], newest_first, 1
    ).select(*LISTING_COLUMNS)


def _deduplicate_permits(records: DataFrame) -> DataFrame:
    """Keep the first row by file and line for each permit and snapshot date. The analyses require a unique key."""
    key_columns = ["permit_number", "snapshot_date"]
    deduplicated = top_k(
        records.dropna(subset=key_columns), key_columns, ["file_name", "line_no"], 1
    )
    return deduplicated.withColumn("city_id", F.col("city_id").cast("bigint")).select(
        *PERMIT_COLUMNS, "snapshot_date"
    )
