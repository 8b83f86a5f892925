"""Extract and normalize URL components for matching. The scheme is optional, and malformed URLs never raise."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scheme, credentials, (host), port, (path), (query); parentheses mark the capture groups.
_URL_PATTERN = r"^\s*(?:(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)[^/?#]*([^?#\s]*)(\?[^#\s]+)?"


def extract_host(url: Column) -> Column:
    """Return the lowercase host without credentials, port, trailing dot or leading ``www.``; empty if absent."""
    return F.regexp_replace(
        F.lower(F.regexp_extract(url, _URL_PATTERN, 1)),
        r"^www\.(?=[^.]+\.[^.])|\.$",
        "",
    )


def extract_path(url: Column) -> Column:
    """Return the path with a leading slash and no repeated or trailing slashes; empty for the root."""
    return F.regexp_replace(F.regexp_extract(url, _URL_PATTERN, 2), r"/(?=/|$)", "")


def extract_query_string(url: Column) -> Column:
    """Return the query string with its leading ``?`` and without the fragment; empty if absent."""
    return F.regexp_extract(url, _URL_PATTERN, 3)
