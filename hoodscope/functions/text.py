"""Text normalization for comparing names, codes and grades."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from hoodscope.functions.columns import ColumnOrName

# The Unicode blocks Latin-1 Supplement to Latin Extended-B, and Latin Extended Additional.
_ACCENTED_LATIN = (*range(0x00C0, 0x0250), *range(0x1E00, 0x1F00))


def lowercase_columns(*names: str) -> list[Column]:
    """Lowercase the values of the given columns, preserving the column names."""
    return [F.lower(name).alias(name) for name in names]


def normalize_text(text: ColumnOrName) -> Column:
    """Trim and lowercase text, returning null if the result is empty."""
    return empty_to_null(F.lower(F.trim(text)))


def empty_to_null(text: ColumnOrName) -> Column:
    return F.nullif(text, F.lit(""))


def is_blank(text: ColumnOrName) -> Column:
    """Return whether the text is null, empty or only spaces."""
    return F.coalesce(F.trim(text) == "", F.lit(True))


def normalize_postal_code(postal_code: ColumnOrName) -> Column:
    """Trim and lowercase a postal code and strip any ZIP+4 suffix."""
    return F.regexp_replace(F.lower(F.trim(postal_code)), r"-[0-9]{4}\z", "")


def normalize_grade(grade: ColumnOrName) -> Column:
    """Trim and uppercase a health grade, since register values are sometimes padded or lowercase."""
    return F.upper(F.trim(grade))


def to_collation_key(text: ColumnOrName) -> Column:
    """Return a comparison key that ignores case, accents and trailing spaces, like the register's source database."""
    return F.collate(F.rtrim(text), "UNICODE_CI_AI")


def strip_accents(text: ColumnOrName) -> Column:
    """Remove diacritics from Latin letters."""
    base_letters = {
        letter: unicodedata.normalize("NFD", letter)[0]
        for letter in map(chr, _ACCENTED_LATIN)
    }
    ascii_map = {
        letter: base for letter, base in base_letters.items() if base.isascii()
    }
    return F.translate(text, "".join(ascii_map), "".join(ascii_map.values()))


def tokenize_name(name: ColumnOrName) -> Column:
    """Split a business name into lowercase tokens without accents or punctuation, replacing "&" with "and"."""
    normalized = F.replace(
        F.regexp_replace(strip_accents(F.lower(name)), "['’]", ""),
        F.lit("&"),
        F.lit(" and "),
    )
    return F.regexp_extract_all(normalized, F.lit(r"([\p{L}\p{M}\p{N}]+)"))
