"""Infer fields and types from raw data to detect schema drift before it breaks a load."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hoodscope.functions.columns import prevent_pushdown
from hoodscope.functions.json_fields import decode, json_type, parse_json_entries
from hoodscope.functions.times import parse_time
from hoodscope.operators.frames import materialize, union_all
from hoodscope.schemas import PERMIT_COLUMNS
from hoodscope.sources.register_files import text_records
from hoodscope.sources.tables import read_table

_FIELD_KINDS = ("null", "integer", "decimal", "time", "text")


def infer_json_schema(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Count lines per source, load date, top-level field and JSON type, and flag new field-type combinations.

    ``sources`` maps each source name to its raw lines. Only lines that are a single JSON object are counted. For
    duplicate keys, the last occurrence is used.
    """
    load_keys = ["source", "load_date"]
    lines = union_all(
        df.withColumn("source", F.lit(name)) for name, df in sources.items()
    )
    objects = lines.select(
        *load_keys,
        prevent_pushdown(F.reverse(parse_json_entries("line"))).alias("entries"),
    ).dropna()
    objects = objects.withColumn("keys", prevent_pushdown(F.col("entries.key")))
    deduped_entries = F.filter(
        "entries",
        lambda entry, index: F.array_position("keys", entry["key"]) == index + 1,
    )
    # Append a null sentinel entry to each object so that objects are counted in the same pass.
    fields = objects.select(*load_keys, F.inline(F.array_append(deduped_entries, None)))
    field_cols = decode(F.col("key")).alias("field_name"), json_type(
        F.col("value")
    ).alias("json_type")
    counts = materialize(fields.groupBy(*load_keys, *field_cols).count())
    has_field_name = F.col("field_name").isNotNull()
    totals = counts.filter(~has_field_name).select(
        *load_keys, F.col("count").alias("objects")
    )
    first_seen = F.min("load_date").over(
        Window.partitionBy("source", "field_name", "json_type")
    )
    return (
        counts.filter(has_field_name)
        .join(totals, load_keys)
        .select(
            *(*load_keys, "field_name", "json_type"),
            F.col("count").alias("lines"),
            (F.col("count") / F.col("objects")).alias("share"),
            (F.col("load_date") == first_seen).alias("is_new"),
        )
    )


def infer_csv_types(records: DataFrame) -> DataFrame:
    """Count string values by detected type and infer each column's type per snapshot date.

    ``leading_zero_values`` counts the codes that would lose their leading zeros in a numeric cast.
    """
    value = F.col("value")
    value_type = (
        F.when(value.isNull(), "null")
        .when(value.rlike(r"\A-?[0-9]+\z"), "integer")
        .when(value.rlike(r"\A-?[0-9]+\.[0-9]+\z"), "decimal")
        .when(parse_time(value).isNotNull(), "time")
        .otherwise("text")
    )
    fields = records.unpivot(
        "snapshot_date", list(PERMIT_COLUMNS), "column_name", "value"
    )
    has_leading_zero = (
        (F.col("kind") == "integer") & value.startswith("0") & (value != "0")
    )
    counts = (
        fields.withColumn("kind", value_type)
        .groupBy("snapshot_date", "column_name")
        .agg(
            *[
                F.count_if(F.col("kind") == name).alias(f"{name}_values")
                for name in _FIELD_KINDS
            ],
            F.count_if(has_leading_zero).alias("leading_zero_values"),
        )
    )
    integer_count, decimal_count, time_count, text_count = (
        F.col(f"{k}_values") for k in ("integer", "decimal", "time", "text")
    )
    non_null_count = integer_count + decimal_count + time_count + text_count
    inferred_type = (
        F.when(non_null_count == 0, "string")
        .when(integer_count == non_null_count, "integer")
        .when(integer_count + decimal_count == non_null_count, "decimal")
        .when(time_count == non_null_count, "timestamp")
        .otherwise("string")
    )
    return counts.withColumn("inferred_type", inferred_type)


def infer_json_schema_query(spark: SparkSession, folder: str) -> DataFrame:
    """Report the fields and types in each daily JSON load, to detect schema drift early."""
    return infer_json_schema(
        {
            name: read_table(spark, folder, f"{name}_json")
            for name in ("business", "checkin")
        }
    )


def infer_csv_types_query(spark: SparkSession, folder: str) -> DataFrame:
    """Report the inferred column types of each CSV snapshot and count the codes that inference would corrupt."""
    return infer_csv_types(text_records(read_table(spark, folder, "restaurant_csv")))
