"""Tests for column expressions on hand-picked values. The malformed strings are synthetic."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from hoodscope.functions.addresses import (
    standardize_address_parts,
    split_address,
    normalize_street_line,
)
from hoodscope.functions.categories import match_amenities, distinct_categories
from hoodscope.functions.json_fields import decode, json_type, parse_json_fields
from hoodscope.functions.text import (
    normalize_postal_code,
    to_collation_key,
    tokenize_name,
)
from hoodscope.functions.times import (
    extract_date_from_path,
    parse_time_list,
    seconds_between,
)
from tests.rows import june, make_df


@pytest.fixture
def check(spark):
    """Assert that an expression on the ``text`` column maps each key of ``expected`` to its value."""

    def assert_evaluates_to(expression, expected: dict) -> None:
        result = (
            make_df(spark, "text string", zip(expected))
            .select("text", expression.alias("value"))
            .toArrow()
        )
        assert (
            dict(zip(result["text"].to_pylist(), result["value"].to_pylist()))
            == expected
        )

    return assert_evaluates_to


def test_parses_only_valid_timestamps_in_expected_format(check):
    noon = datetime(2019, 1, 5, 12)
    malformed = "2019-02-30 10:00:00,2019-01-05,2019-1-5 12:00:00,2019-01-05T12:00:00,2019-01-05 12:00:00Z,n/a,"
    invalid_times = "2019-01-05 24:00:00,2019-01-05 23:59:60,0000-01-01 00:00:00,2019-01-05 12:00:00.5"
    expected = {
        f"{noon},\t{noon} ,x{noon}": [noon, noon],
        malformed: [],
        invalid_times: [],
        "": [],
        None: None,
    }
    check(F.array_compact(parse_time_list("text")), expected)


def test_seconds_between_ignores_dst_transition(check):
    timestamps = parse_time_list("text")
    check(
        seconds_between(timestamps[0], timestamps[1]),
        {"2019-03-10 01:30:00, 2019-03-10 03:30:00": 7200},
    )


def test_extracts_last_date_in_path(check):
    check(
        extract_date_from_path("text"),
        {"backup-2020-01-01/data_2019-06-03.zip": june(3)},
    )
    with pytest.raises(Exception, match="No date in the path of plain.zip"):
        check(extract_date_from_path("text"), {"plain.zip": None})


def test_categories_are_trimmed_lowercased_and_deduplicated(check):
    check(
        distinct_categories("text"),
        {" Bars ,bars,, Wine  Bars": ["bars", "wine  bars"], " , ": [], None: None},
    )


def test_amenities_match_whole_categories_only(check):
    expected = {
        "Nail Salons, BARS": ["bars", "salons"],
        "Wine Bars, Salons Supply": [],
        None: [],
    }
    check(match_amenities("text"), expected)


def test_normalize_postal_code_strips_only_four_digit_suffixes(check):
    check(
        normalize_postal_code("text"),
        {" 07001-1234 ": "07001", "07001-123": "07001-123", "M5V 1A1": "m5v 1a1"},
    )


def test_collation_key_is_sensitive_to_leading_spaces_and_punctuation(check):
    check(
        to_collation_key("text") == to_collation_key(F.lit("cafe")),
        {"CAFÉ  ": True, " cafe": False, "ca-fe": False, None: None},
    )


def test_tokenize_name(check):
    check(
        tokenize_name("text"),
        {
            "Zoë's Bar&Grill #2": ["zoes", "bar", "and", "grill", "2"],
            "寿司": ["寿司"],
            "--": [],
        },
    )


def test_normalize_street_line(check):
    check(
        normalize_street_line("text"),
        {" 1  N. Main St., Ste 2": "1 n main st", ". , Ste 2": None},
    )


def test_standardize_address_parts(check):
    expected = {
        "100 North Main Street, Suite 4B": ["100", "n", "main", "st", "4b"],
        "100 N. MAIN ST. #4b": ["100", "n", "main", "st", "4b"],
        "100 N Main St W": ["100", "n w", "main", "st", None],
        "Suite 5, 100 Main St": ["100", None, "main", "st", "5"],
        "100 Main St, Las Vegas, NV": ["100", None, "main", "st", None],
        "100 Main St, 4B, Las Vegas, NV 89101": ["100", None, "main", "st", "4b"],
        "12 North St": ["12", None, "north", "st", None],
        "7 1/2 Old Court Road NW": ["7 1/2", "nw", "old court", "rd", None],
        "5 Space Way": ["5", None, "space", "way", None],
        "Broadway": [None, None, "broadway", None, None],
        "": [None] * 5,
        None: [None] * 5,
    }
    check(F.array(*standardize_address_parts(split_address("text"))), expected)


def test_line_must_be_exactly_one_json_object(check):
    invalid = [
        '{"a": 1} x',
        '{"a": 1}{"a": 2}',
        '{"a": 1},{"end": true}',
        '[{"a": 1}]',
        '{"a": 1',
        "{'a': 1}",
        "null",
    ]
    invalid += ['{"a": NaN}', '{"a": 01}', '{"a": 1,}', '{"a": 1}]}', ""]
    check(
        parse_json_fields("text", ["a"]).isNotNull(),
        dict.fromkeys(invalid, False) | {" {} ": True},
    )


def test_json_parsing_preserves_value_type_and_text(check):
    value = parse_json_fields("text", ["a"])["a"]
    expected = {
        '{"a": "12"}': ["string", "12"],
        '{"a": 12}': ["integer", "12"],
        '{"a": 1.50}': ["float", "1.50"],
        '{"a": 12345678.5}': ["float", "12345678.5"],
        '{"a": -1e400}': ["float", "-1e400"],
        '{"a": [0.12345678901234567890, "#2.50", 7]}': [
            "array",
            '[0.12345678901234567890,"#2.50",7]',
        ],
        '{"a": 1, "a": false}': ["boolean", "false"],
        '{"\\u0061": "~caf\\u00e9 \\"$1\\""}': ["string", '~café "$1"'],
        '{"a": {"b":["c"]}}': ["object", '{"b":["c"]}'],
        '{"A": 1, "b": {"a": 1}}': ["null", None],
    }
    check(F.array(json_type(value), decode(value)), expected)
