"""Timestamp helpers. Values are ``timestamp_ntz``, so results are independent of the session time zone and DST."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hoodscope.functions.columns import ColumnOrName, as_column

SECONDS_PER_HOUR = 3600

# Matches yyyy-MM-dd HH:mm:ss, since a cast alone accepts other formats. The cast rejects dates such as 30 February.
_TIMESTAMP_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
_DAYS_PER_PERIOD = 32


def parse_time(text: ColumnOrName) -> Column:
    """Parse a timestamp formatted exactly as ``yyyy-MM-dd HH:mm:ss``, returning null for any other input."""
    text = as_column(text)
    return F.when(
        text.rlike(rf"\A{_TIMESTAMP_PATTERN}\z"), text.try_cast("timestamp_ntz")
    )


def parse_time_token(token: ColumnOrName) -> Column:
    """Parse a timestamp like :func:`parse_time`, allowing surrounding whitespace."""
    token = as_column(token)
    return F.when(
        token.rlike(rf"\A\s*+{_TIMESTAMP_PATTERN}\s*+\z"),
        token.try_cast("timestamp_ntz"),
    )


def split_time_tokens(timestamps: ColumnOrName) -> Column:
    """Split a comma-separated timestamp list into tokens without validating them."""
    return F.split(timestamps, ",")


def parse_time_list(timestamps: ColumnOrName) -> Column:
    """Parse a comma-separated timestamp list. Malformed tokens are skipped and out-of-range values become null."""
    tokens = F.regexp_extract_all(
        timestamps, F.lit(rf"(?:\A|,)\s*+({_TIMESTAMP_PATTERN})\s*+(?=,|\z)")
    )
    return tokens.try_cast("array<timestamp_ntz>")


def estimate_max_timestamps(timestamps: ColumnOrName) -> Column:
    """Return an upper bound on a list's timestamp count from its byte length, to size a row without parsing it."""
    return (F.octet_length(timestamps) + 1) / len("yyyy-MM-dd HH:mm:ss,")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (as_column(end) - as_column(start)).cast("bigint")


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    return seconds_between(F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), timestamp)


def to_day(timestamp: ColumnOrName) -> Column:
    return as_column(timestamp).cast("date")


def to_period_index(timestamp: ColumnOrName) -> Column:
    """Return the index of the 32-day period containing ``timestamp``. A period is under three million seconds."""
    return F.floor(F.unix_date(to_day(timestamp)) / _DAYS_PER_PERIOD)


def extract_date_from_path(path: ColumnOrName, required: bool = True) -> Column:
    """Extract the last ``yyyy-MM-dd`` in a file path. If missing, fail the job when ``required``, else return null."""
    date = F.regexp_extract(path, "(?s).*([0-9]{4}-[0-9]{2}-[0-9]{2})", 1).try_cast(
        "date"
    )
    return (
        F.coalesce(
            date, F.raise_error(F.concat(F.lit("No date in the path of "), path))
        )
        if required
        else date
    )
