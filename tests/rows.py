"""Builders for small test inputs. All names, addresses and results are synthetic."""

import io
import json
import zipfile
from collections.abc import Iterable, Sequence
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from hoodscope.schemas import PERMIT_COLUMNS, TABLE_SCHEMAS
from hoodscope.sources.archives import REGISTER_MEMBER

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "decimal(12,8)": pa.decimal128(12, 8),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "binary": pa.binary(),
}


def june(day: int) -> date:
    return date(2019, 6, day)


def listing(business_id: str, **overrides) -> dict:
    location = {
        "address": "1 Main St",
        "city": "Alder",
        "state": "NV",
        "postal_code": "89101",
    }
    defaults = {
        "latitude": 36.0,
        "longitude": -115.0,
        "stars": 4.0,
        "review_count": 10,
        "categories": "Restaurants",
    }
    return (
        {"business_id": business_id, "name": "Taco Hut"}
        | location
        | defaults
        | overrides
    )


def checkins(business_id: str | None, *timestamps: str, day: int = 1) -> dict:
    return {
        "business_id": business_id,
        "date": ", ".join(timestamps),
        "load_date": june(day),
    }


def permit(permit_number: str, day: int = 1, **overrides) -> dict:
    """Build a permit row that by default satisfies all declared constraints and matches a :func:`listing`."""
    required = {
        "facility_id": "FA1",
        "pe": 1000,
        "search_text": "taco hut",
        "city_name": "Alder",
    }
    defaults = {
        "restaurant_name": "Taco Hut",
        "zip_code": "89101",
        "current_grade": "A",
        "current_demerits": 3,
    }
    return (
        {"permit_number": permit_number, "snapshot_date": june(day)}
        | required
        | defaults
        | overrides
    )


def make_register_lines(
    permits: Iterable[dict], columns: Sequence[str] = PERMIT_COLUMNS
) -> list[str]:
    """Return a CSV header and one line per permit, quoting fields only where needed."""

    def format_field(value: object) -> str:
        text = "" if value is None else str(value)
        return (
            '"' + text.replace('"', '\\"') + '"' if ";" in text or '"' in text else text
        )

    return [
        ";".join(columns),
        *(
            ";".join(format_field(row.get(name.lower())) for name in columns)
            for row in permits
        ),
    ]


def make_line_rows(
    file_name: str, lines: Iterable[str | dict | None], **dates: date
) -> list[dict]:
    """Build the rows of a raw line table, serializing dicts as JSON."""
    texts = (
        json.dumps(line, default=str) if isinstance(line, dict) else line
        for line in lines
    )
    return [
        {"file_name": file_name, "line_no": line_no, "line": text} | dates
        for line_no, text in enumerate(texts, 1)
    ]


def make_daily_load(day: int, *lines: str | dict | None) -> list[dict]:
    return make_line_rows(f"{june(day)}/part.json", lines, load_date=june(day))


def make_archive(
    lines: Iterable[str], member: str = REGISTER_MEMBER, ending: str = "\n"
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.writestr("notes.txt", "nothing of interest")
        archive.writestr(member, "".join(line + ending for line in lines))
    return buffer.getvalue()


def write_file(path: Path, content: bytes | Iterable[str | dict]) -> str:
    """Write raw bytes or text lines to ``path``, serializing dicts as JSON."""
    if not isinstance(content, bytes):
        content = "".join(
            f"{row['line']}\n" for row in make_line_rows(path.name, content)
        ).encode()
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)
    return str(path)


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with a lake table's schema. Missing fields are null."""
    columns = (column.split() for column in TABLE_SCHEMAS[table_name].split(", "))
    return pa.Table.from_pylist(
        list(rows), pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns})
    )


def make_table_df(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    types = {
        name: _ARROW_TYPES[dtype]
        for name, dtype in (column.split() for column in schema.split(", "))
    }
    table = pa.Table.from_pylist(
        [dict(zip(types, row)) for row in rows], pa.schema(types)
    )
    return spark.createDataFrame(table, schema)


def write_lake(folder: Path, **tables: Iterable[dict]) -> str:
    """Write all lake tables as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table_name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)
