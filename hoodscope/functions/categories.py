"""Parsing and matching of a listing's comma-separated categories."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hoodscope.functions.columns import ColumnOrName

# Amenities of interest to home seekers, each mapped to a regex that must match an entire category.
AMENITY_PATTERNS = {
    "bars": "bars",
    "restaurants": "restaurants",
    "salons": "[^,]*salons",
}
AMENITIES = tuple(AMENITY_PATTERNS)


def split_raw_categories(categories: ColumnOrName = "categories") -> Column:
    """Split categories on commas, preserving whitespace, empty tokens and duplicates."""
    return F.split(categories, ",")


def normalize_categories(categories: ColumnOrName = "categories") -> Column:
    """Return the non-empty categories, trimmed and lowercased, including duplicates."""
    return F.array_remove(F.split(F.trim(F.lower(categories)), " *+, *+"), "")


def distinct_categories(categories: ColumnOrName = "categories") -> Column:
    """Return the distinct normalized categories, or null if the input is null."""
    return F.array_distinct(normalize_categories(categories))


def is_amenity(amenity: str, categories: ColumnOrName = "categories") -> Column:
    """Return whether any category matches ``amenity``; never null."""
    pattern = rf"(?:\A|,) *+{AMENITY_PATTERNS[amenity]} *+(?:,|\z)"
    return F.coalesce(F.lower(categories).rlike(pattern), F.lit(False))


def amenity_flags() -> list[Column]:
    """Return one boolean column per amenity, aliased to the amenity name."""
    return [is_amenity(amenity).alias(amenity) for amenity in AMENITIES]


def amenity_counts() -> list[Column]:
    """Return aggregate expressions that count the rows where each of the :func:`amenity_flags` is true."""
    return [F.count_if(amenity).alias(amenity) for amenity in AMENITIES]


def match_amenities(categories: ColumnOrName = "categories") -> Column:
    """Return an array of the amenities that a listing matches, in ``AMENITIES`` order."""
    return F.array_compact(
        F.array(*[F.when(is_amenity(name, categories), name) for name in AMENITIES])
    )
