"""Strict parsing of one JSON object per line, preserving each field's JSON type.

``from_json`` has two limitations: it ignores trailing content after the first value on a line, and a field read as a
string cannot distinguish ``"12"`` from ``12``. Every string literal is therefore prefixed with a tag before parsing,
and the line is wrapped in an array with a trailing sentinel that only a single, complete object leaves in place.

Numbers with a fraction or an exponent would be coerced to double, so they are quoted as strings with a separate tag.

A *tagged value* is the tag followed by the text for a JSON string or such a number, null for JSON null, and the JSON
text for any other value.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from hoodscope.functions.columns import ColumnOrName

_STRING_TAG = "~"
_STRING_TAIL_PATTERN = r'((?:[^"\\]++|\\.)*+"?)'
_NUMBER_TAG = "#"
_SKIP_TO_FLOAT_PATTERN = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+"|-?[0-9]++(?![.eE]))*+)'
_NUMBER_VALUE_PATTERN = (
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?!\s*:)"
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def parse_json_fields(line: ColumnOrName, field_names: Sequence[str]) -> Column:
    """Parse the given fields into a struct of tagged values; null unless ``line`` is exactly one JSON object.

    Missing fields are null and other fields are ignored. For duplicate keys, the last value is used.
    """
    fields_ddl = ", ".join(f"`{_STRING_TAG}{name}`: string" for name in field_names)

    def untag_field_names(item: Column) -> Column:
        return F.struct(*[item[_STRING_TAG + name].alias(name) for name in field_names])

    return _parse_object(line, f"struct<{fields_ddl}, end: string>", untag_field_names)


def parse_json_entries(line: ColumnOrName) -> Column:
    """Parse all top-level fields into an array of ``(key, value)`` entries, with both key and value tagged.

    The result is null unless ``line`` is exactly one JSON object. Duplicate keys are preserved in source order.
    """
    return _parse_object(line, "map<string, string>", F.map_entries)


def is_string(tagged: Column) -> Column:
    return F.coalesce(tagged.startswith(_STRING_TAG), F.lit(False))


def json_type(tagged: Column) -> Column:
    """Return the JSON type name of a tagged value: null, string, object, array, boolean, integer or float."""
    return (
        F.when(tagged.isNull(), "null")
        .when(tagged.startswith(_STRING_TAG), "string")
        .when(tagged.startswith("{"), "object")
        .when(tagged.startswith("["), "array")
        .when(tagged.isin("true", "false"), "boolean")
        .when(tagged.rlike(r"\A-?[0-9]+\z"), "integer")
        .otherwise("float")
    )


def decode(tagged: Column, data_type: str = "string") -> Column:
    """Convert a tagged value to ``data_type``.

    The string type accepts any value: strings are decoded, and other values are returned as JSON text with numbers in
    their original format. Numeric types accept only JSON numbers that fit the type and return null otherwise.
    """
    if data_type != "string":
        return F.ltrim(tagged, F.lit(_NUMBER_TAG)).try_cast(data_type)
    json_text = F.regexp_replace(
        tagged,
        f'("){_STRING_TAG}{_STRING_TAIL_PATTERN}|"{_NUMBER_TAG}([^"]*)"',
        "$1$2$3",
    )
    return F.when(
        F.left(tagged, F.lit(1)).isin(_STRING_TAG, _NUMBER_TAG),
        F.substr(tagged, F.lit(2)),
    ).otherwise(json_text)


def _parse_object(
    line: ColumnOrName, item_type: str, convert: Callable[[Column], Column]
) -> Column:
    tagged = F.regexp_replace(line, f'"{_STRING_TAIL_PATTERN}', f'"{_STRING_TAG}$1')
    tagged = F.regexp_replace(
        tagged, _SKIP_TO_FLOAT_PATTERN + _NUMBER_VALUE_PATTERN, f'$1"{_NUMBER_TAG}$2"'
    )
    # The input cannot spoof the sentinel because all of its field names are tagged.
    wrapped = F.concat(F.lit('{"items":['), tagged, F.lit(',{"end":true}]}'))
    parsed = F.from_json(
        wrapped, f"items array<{item_type}>, corrupt string", _STRICT_JSON_OPTIONS
    )

    def extract_single_item(result: Column) -> Column:
        item = F.get(result["items"], 0)
        sentinel = F.get(result["items"], 1)
        return F.when(
            result["corrupt"].isNull() & item.isNotNull() & sentinel["end"].isNotNull(),
            convert(item),
        )

    # Bind the result to a lambda variable so the line is parsed once, however many fields are accessed.
    return F.get(F.transform(F.array(parsed), extract_single_item), 0)
