"""Parallel extraction of zip archives. Corrupt archives are reported without failing the job."""

import io
import lzma
import zipfile
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hoodscope.functions.times import extract_date_from_path
from hoodscope.operators.frames import materialize, union_all
from hoodscope.session import get_parallelism
from hoodscope.sources.lines import (
    list_files,
    relative_name,
    scan_files,
    without_carriage_return,
)

REGISTER_MEMBER = "restaurant_establishments.csv"

_CHUNK_CHARACTERS = 1 << 20
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
    OverflowError,
)
_UNPACKED_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "snapshot_date": pa.date32(),
        "failure": pa.string(),
        "first_line_no": pa.int64(),
        "chunk": pa.string(),
    }
)


@dataclass(frozen=True)
class UnpackResult:
    """The extracted ``lines``, plus one row per archive in ``outcomes``, with ``failure`` set if extraction failed."""

    lines: DataFrame
    outcomes: DataFrame

    @property
    def failures(self) -> DataFrame:
        return self.outcomes.where(F.col("failure").isNotNull())


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Return ``(file_name, snapshot_date, content, length, modified)`` for every file under ``path``.

    The date is null if the file's path contains no date. The last three columns are null for an empty file.
    """
    scanned = scan_files(spark, path)
    non_empty_files = scanned.select(
        relative_name(spark, path, "_metadata.file_path").alias("file_name"),
        extract_date_from_path("_metadata.file_path", required=False).alias(
            "snapshot_date"
        ),
        "content",
        "length",
        F.col("modificationTime").alias("modified"),
    )
    all_files = list_files(scanned, path).withColumnRenamed(
        "file_date", "snapshot_date"
    )
    return union_all(
        [non_empty_files, all_files.join(non_empty_files, "file_name", "left_anti")]
    )


def unpack_archives(archives: DataFrame, member: str = REGISTER_MEMBER) -> UnpackResult:
    """Extract the UTF-8 text file named exactly ``member`` from each archive.

    A failed archive yields no lines and is reported as ``no_date``, ``empty``, ``no_member`` or ``unreadable`` (with
    the cause). Each member is decompressed once, in chunks that Spark splits into lines, so a task never has to hold
    the whole decompressed file in memory.
    """

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_chars = [], 0
        for archive in (archive for batch in batches for archive in batch.to_pylist()):
            for row in _unpack_archive(
                member, archive.pop("content"), archive["snapshot_date"] is not None
            ):
                rows.append(archive | row)
                buffered_chars += len(row.get("chunk") or archive["file_name"])
                if buffered_chars >= _CHUNK_CHARACTERS:
                    yield pa.RecordBatch.from_pylist(rows, _UNPACKED_SCHEMA)
                    rows, buffered_chars = [], 0
        yield pa.RecordBatch.from_pylist(rows, _UNPACKED_SCHEMA)

    # Spark assigns only a few dozen small files per task, too few to amortize Python worker and writer startup.
    contents = archives.select("file_name", "snapshot_date", "content").coalesce(
        4 * get_parallelism(archives.sparkSession)
    )
    unpacked = materialize(
        contents.mapInArrow(unpack_batches, from_arrow_schema(_UNPACKED_SCHEMA))
    )
    outcomes = unpacked.where(F.col("first_line_no").isNull()).select(
        "file_name", "snapshot_date", "failure"
    )
    # Drop chunks from failed archives: a member's checksum is only verified at EOF, after earlier chunks are written.
    valid_df = unpacked.join(
        outcomes.dropna(subset=["failure"]).select("file_name"),
        "file_name",
        "left_anti",
    )
    lines = valid_df.select(
        "*", F.posexplode(F.split("chunk", "\n")).alias("place", "line")
    ).select(
        "file_name",
        (F.col("first_line_no") + F.col("place")).alias("line_no"),
        "snapshot_date",
        without_carriage_return(F.col("line")).alias("line"),
    )
    return UnpackResult(lines, outcomes)


def _unpack_archive(
    member: str, content: bytes | None, has_date: bool
) -> Iterator[dict]:
    """Yield the member's text in chunks of whole lines, followed by a status row for the archive."""
    if not has_date or not content:
        yield {"failure": "empty" if has_date else "no_date"}
        return
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive, archive.open(
            member
        ) as stream:
            reader, line_no = (
                io.TextIOWrapper(stream, encoding="utf-8-sig", newline="\n"),
                1,
            )
            while chunk := reader.read(_CHUNK_CHARACTERS) + reader.readline():
                yield {"first_line_no": line_no, "chunk": chunk.removesuffix("\n")}
                line_no += chunk.count("\n")
    except KeyError:
        yield {"failure": "no_member"}
    except _CORRUPT_ARCHIVE_ERRORS as error:
        yield {"failure": f"unreadable: {error}"}
    else:
        yield {"failure": None}
