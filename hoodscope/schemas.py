"""Explicit input schemas. Schemas are never inferred on read, so a malformed file cannot change a column's type."""

from dataclasses import dataclass


@dataclass(frozen=True)
class ColumnSpec:
    """A column definition and the constraints on its values."""

    name: str
    type: str = "string"
    max_length: int | None = None
    required: bool = False
    default: int | None = None
    fixed_width: bool = False


LISTING_SCHEMA = (
    ColumnSpec("business_id", required=True),
    ColumnSpec("name"),
    ColumnSpec("address"),
    ColumnSpec("city"),
    ColumnSpec("state"),
    ColumnSpec("postal_code"),
    ColumnSpec("latitude", "double"),
    ColumnSpec("longitude", "double"),
    ColumnSpec("stars", "double"),
    ColumnSpec("review_count", "bigint"),
    ColumnSpec("categories"),
)

CHECKIN_SCHEMA = (ColumnSpec("business_id"), ColumnSpec("date"))

# The permit register's columns, with the types, lengths and defaults declared by its publisher.
PERMIT_SCHEMA = (
    ColumnSpec("permit_number", max_length=9, required=True, fixed_width=True),
    ColumnSpec("facility_id", max_length=9, required=True, fixed_width=True),
    ColumnSpec("pe", "int", required=True),
    ColumnSpec("restaurant_name", max_length=75),
    ColumnSpec("location_name", max_length=50),
    ColumnSpec("search_text", max_length=300, required=True),
    ColumnSpec("address", max_length=35),
    ColumnSpec("latitude", "decimal(12,8)"),
    ColumnSpec("longitude", "decimal(12,8)"),
    ColumnSpec("city_id", "int", default=0),
    ColumnSpec("city_name", max_length=35, required=True),
    ColumnSpec("zip_code", max_length=10),
    ColumnSpec("nciaa", max_length=1, fixed_width=True),
    ColumnSpec("plan_review", max_length=4, fixed_width=True),
    ColumnSpec("record_status", max_length=2, fixed_width=True),
    ColumnSpec("current_grade", max_length=2, fixed_width=True),
    ColumnSpec("current_demerits", "int"),
    ColumnSpec("date_current", "timestamp_ntz"),
    ColumnSpec("previous_grade", max_length=1, fixed_width=True),
    ColumnSpec("date_previous", "timestamp_ntz"),
)

# Health grades from best to worst. The register's other codes are not inspection results.
GRADES = ("A", "B", "C", "X")

# The columns of the business_agg table, as defined in the dashboard's database.
BUSINESS_AGG_SCHEMA = (
    ColumnSpec("city", max_length=50),
    ColumnSpec("categories"),
    ColumnSpec("state"),
    ColumnSpec("postal_code"),
    ColumnSpec("longitude", "double"),
    ColumnSpec("latitude", "double"),
    ColumnSpec("AverageReview", "double"),
    ColumnSpec("AverageStars", "double"),
    ColumnSpec("TotalReview", "bigint"),
    ColumnSpec("BusinessCount", "bigint"),
)

LISTING_COLUMNS = tuple(column.name for column in LISTING_SCHEMA)
PERMIT_COLUMNS = tuple(column.name for column in PERMIT_SCHEMA)


def to_ddl(columns: tuple[ColumnSpec, ...], **type_overrides: str) -> str:
    """Return the columns as a Spark DDL schema string, applying ``type_overrides`` by column name."""
    return ", ".join(
        f"{column.name} {type_overrides.get(column.name, column.type)}"
        for column in columns
    )


# The data lake tables: three of parsed records, three with one row per raw line and one with one row per archive.
TABLE_SCHEMAS = {
    "business": to_ddl(LISTING_SCHEMA),
    "checkin": f"{to_ddl(CHECKIN_SCHEMA)}, load_date date",
    "restaurant_snapshot": f"{to_ddl(PERMIT_SCHEMA, city_id='bigint')}, snapshot_date date",
    "business_json": "file_name string, line_no bigint, load_date date, line string",
    "checkin_json": "file_name string, line_no bigint, load_date date, line string",
    "restaurant_csv": "file_name string, line_no bigint, snapshot_date date, line string",
    "restaurant_zip": "file_name string, snapshot_date date, content binary",
}
