"""Street address parsing and standardization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hoodscope.functions.columns import ColumnOrName
from hoodscope.functions.text import empty_to_null

# Postal abbreviations for directions and street suffixes, mapped to their common variants.
DIRECTIONS = {
    "n": ["north"],
    "ne": ["northeast"],
    "e": ["east"],
    "se": ["southeast"],
    "s": ["south"],
    "sw": ["southwest"],
    "w": ["west"],
    "nw": ["northwest"],
}
SUFFIXES = {
    "aly": ["alley"],
    "ave": ["avenue", "av"],
    "blvd": ["boulevard", "boul"],
    "cir": ["circle"],
    "cres": ["crescent"],
    "ct": ["court"],
    "dr": ["drive"],
    "expy": ["expressway"],
    "fwy": ["freeway"],
    "hwy": ["highway"],
    "ln": ["lane"],
    "loop": [],
    "pkwy": ["parkway", "pky"],
    "pl": ["place"],
    "plz": ["plaza"],
    "rd": ["road"],
    "sq": ["square"],
    "st": ["street", "str"],
    "ter": ["terrace"],
    "trl": ["trail"],
    "way": ["wy"],
}
UNIT_DESIGNATORS = (
    "suite",
    "ste",
    "unit",
    "apartment",
    "apt",
    "space",
    "spc",
    "room",
    "rm",
)
FLOOR_BUILDING_DESIGNATORS = ("floor", "fl", "level", "building", "bldg")


def normalize_street_line(address: ColumnOrName) -> Column:
    """Return the address up to its first comma, lowercased, without periods or extra spaces; null if empty."""
    street_line = F.replace(F.lower(F.substring_index(address, ",", 1)), F.lit("."))
    return empty_to_null(F.trim(F.regexp_replace(street_line, " +", " ")))


def split_address(address: ColumnOrName) -> Column:
    """Split an address into a lowercase array of number, direction, street, suffix, trailing direction and suite.

    Missing parts are empty strings. A token is parsed as a direction or suffix only if a street name remains, so the
    street in "12 North St" is North. The suite follows a unit designator, which may also start the address. Text after
    a comma is kept only if it looks like a suite, so cities and states are dropped.
    """
    padded = F.regexp_replace(F.replace(F.lower(address), F.lit(".")), "[,#]", " $0 ")
    normalized = F.trim(F.regexp_replace(padded, r"\s+", " "))
    direction, suffix, designator = (
        _build_alternation_pattern(DIRECTIONS),
        _build_alternation_pattern(SUFFIXES),
        "|".join((*UNIT_DESIGNATORS, "#")),
    )
    normalized = F.regexp_replace(
        normalized,
        rf"(?s)\A((?:(?:{designator}) )++[^ ,]+) (?:, )?([0-9].* .*)\z",
        "$2 , $1",
    )
    suite_pattern = rf"(?:{designator}) |[^,]*\b(?:{'|'.join(FLOOR_BUILDING_DESIGNATORS)})\b|(?:[a-z]?-?[0-9]{{1,4}})?[a-z]?(?: ,|\z)"
    normalized = F.regexp_replace(
        normalized, rf" ,(?! (?:{suite_pattern}))[^,]*?(?= ,|\z)", ""
    )
    suite_prefix = rf"(?:\A| )(?:,|#|(?:{designator})(?! (?:{suffix})\b))(?= |\z)(?: (?:,|{designator})(?= |\z))*+ ?"
    line_and_suite = F.regexp_replace(
        normalized, rf"(?s)\A(.*?)(?:{suite_prefix}(.*))?\z", "$1\t$2"
    )
    street_pattern = (
        r"(?s)\A(?:([0-9]+[a-z]?(?:-[0-9]+)?(?: 1/2)?)(?: |(?=\t)))?"
        rf"(?:({direction}) (?!(?:{suffix})\t))?(.*?)(?: ({suffix})(?: ({direction}))?)?\t"
    )
    return F.split(
        F.regexp_replace(line_and_suite, street_pattern, "$1\t$2\t$3\t$4\t$5\t"), "\t"
    )


def standardize_address_parts(raw_parts: ColumnOrName) -> list[Column]:
    """Return number, direction, street, suffix and suite columns from the output of :func:`split_address`.

    Directions and suffixes are abbreviated, and missing parts are null. Leading and trailing directions are
    concatenated, as in "n w".
    """
    number, leading, street, suffix, trailing, suite = (
        F.get(raw_parts, i) for i in range(6)
    )
    parts = {
        "number": number,
        "direction": F.concat_ws(
            " ", _abbreviate(leading, DIRECTIONS), _abbreviate(trailing, DIRECTIONS)
        ),
        "street": street,
        "suffix": _abbreviate(suffix, SUFFIXES),
        "suite": F.replace(suite, F.lit(" ,")),
    }
    return [empty_to_null(part).alias(name) for name, part in parts.items()]


def building() -> Column:
    """Return the standardized address without its suite, using the columns from :func:`standardize_address_parts`."""
    return empty_to_null(F.concat_ws(" ", "number", "direction", "street", "suffix"))


def _build_alternation_pattern(spellings: dict[str, list[str]]) -> str:
    return "|".join(
        word for abbr, variants in spellings.items() for word in (abbr, *variants)
    )


def _abbreviate(token: Column, spellings: dict[str, list[str]]) -> Column:
    entries = ", ".join(
        f"'{word}', '{abbr}'"
        for abbr, variants in spellings.items()
        for word in (abbr, *variants)
    )
    return F.try_element_at(F.expr(f"map({entries})"), token)
