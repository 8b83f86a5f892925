"""A small synthetic data lake of edge cases: nulls, whitespace padding, ties, duplicates and malformed text.

Values are sampled from short lists so that collisions are frequent.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from hoodscope.schemas import PERMIT_COLUMNS
from tests.rows import make_archive, june, make_line_rows, make_register_lines

_IDS = [f"{prefix}{number}" for prefix in "bB" for number in range(90)]
_NAMES = [
    "Taco Hut",
    "TACO HUT",
    "Taco Hut ",
    "Taco Hat",
    "Café Zumbrela",
    "Cafe Zumbrela",
    'A;"B"',
    "寿司",
    "",
    None,
]
_ADDRESSES = ["1 Main St", "1  MAIN ST., Ste 2", "2 North Avenue", " , Ste 1", "", None]
_POSTAL_CODES = ["85000"] * 6 + [
    "85000-1234",
    " 85000",
    "07001",
    "07001",
    "M5V 1A1",
    "m5v 1a1",
    "",
    " ",
    None,
]
_CATEGORY_TOKENS = [
    "Bars",
    " bars",
    "Restaurants ",
    " Restaurants",
    "Hair Salons",
    "Salons",
    "Wine Bars",
    "Épicerie",
    "",
    " ",
]
_GRADES = ["A", "A", "a ", "B", " b", "C", "X", "O", "", None]
_CENTERS = [(36.0, -115.0)] * 8 + [
    (-115.0, 36.0),
    (36.0, 115.0),
    (10.0, 179.9995),
    (10.0, -179.9999),
    (89.999, 0.0),
]
_INVALID_COORDINATES = [(0.0, 0.0), (None, -115.0), (None, None), (0.0, 5.0)]
_INVALID_TIMESTAMPS = [
    "n/a",
    "",
    "2019-02-30 10:00:00",
    "2019-05-01",
    "2019-05-01T10:00:00",
    "2019-05-01 24:00:00",
]
# The first timestamp falls in a DST gap and does not exist in US Pacific time.
_SHARED_TIMESTAMPS = [
    datetime(2019, 3, 10, 2, 30),
    datetime(2019, 4, 9, 2, 30),
    datetime(2019, 6, 2),
    datetime(2018, 3, 1),
]
_MALFORMED_JSON = [
    "",
    "  ",
    None,
    "[]",
    "null",
    "not json",
    '{"business_id": "b1"',
    '{"business_id": "b1"} {}',
    "{}",
]
_INVALID_FIELDS = [
    {"pe": "1.0"},
    {"pe": "2147483648"},
    {"pe": " 7"},
    {"latitude": "1e2"},
    {"latitude": "10000"},
    {"longitude": "-1.123456789"},
    {"date_current": "0000-00-00 00:00:00"},
    {"permit_number": None},
    {"permit_number": "p1 "},
    {"address": "é" * 36},
    {"city_name": None},
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = Random(seed)
    days = [june(12), june(13), june(15)]
    files = [(day, f"{day}/{part}") for day in days for part in "aB"]
    return {
        "business": _with_duplicates(
            rng, [_random_listing(rng, business_id) for business_id in _IDS]
        ),
        "checkin": _with_duplicates(rng, [_random_checkins(rng) for _ in range(500)]),
        "restaurant_snapshot": _with_duplicates(rng, _random_snapshots(rng)),
        "business_json": [
            row
            for day, name in files
            for row in make_line_rows(name, _random_listing_lines(rng), load_date=day)
        ],
        "checkin_json": [
            row
            for day, name in files
            for row in make_line_rows(name, _random_checkin_lines(rng), load_date=day)
        ],
        "restaurant_csv": [
            row
            for day, name in files
            for row in make_line_rows(
                name, _random_register_lines(rng), snapshot_date=day
            )
        ],
        "restaurant_zip": [
            {
                "file_name": f"{district}/{june(day)}.zip",
                "snapshot_date": june(day),
                "content": content,
            }
            for day, district, content in [
                (16, "north", make_archive(_random_register_lines(rng))),
                (16, "east", make_archive(_random_register_lines(rng), ending="\r\n")),
                (16, "south", make_archive(_random_register_lines(rng))[:-30]),
                (
                    17,
                    "north",
                    make_archive(_random_register_lines(rng), member="other.csv"),
                ),
                (17, "east", None),
            ]
        ],
    }


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    return rng.sample(rows, len(rows))


def _place(rng: Random) -> tuple:
    if rng.random() < 0.1:
        return rng.choice(_INVALID_COORDINATES)
    return tuple(
        round(degrees + rng.randrange(16) * 0.00031, 6)
        for degrees in rng.choice(_CENTERS)
    )


def _random_listing(rng: Random, business_id: str) -> dict:
    return dict(zip(("latitude", "longitude"), _place(rng))) | {
        "business_id": business_id,
        "name": rng.choice(_NAMES),
        "address": rng.choice(_ADDRESSES),
        "city": rng.choice(
            ["Alder", "ALDER", "Alder", "Érable", "érable", " Alder", "", None, None]
        ),
        "state": rng.choice(["NV", "NV", "nv", "nv", "Nv", " NV", None, None]),
        "postal_code": rng.choice(_POSTAL_CODES),
        "stars": rng.choice([1.0, 3.5, 3.5, 5.0, 5.0, 0.0, None]),
        "review_count": rng.choice([0, 3, 3, 10**12, -1, None]),
        "categories": (
            None
            if rng.random() < 0.1
            else ",".join(rng.choices(_CATEGORY_TOKENS, k=rng.randrange(5)))
        ),
    }


def _time(rng: Random) -> datetime:
    minutes = rng.choice([0, 0, 30, 60, 91, rng.randrange(-90_000, 90_000)])
    return rng.choice(_SHARED_TIMESTAMPS) + timedelta(minutes=minutes)


def _random_checkins(rng: Random) -> dict:
    tokens = [
        rng.choice(_INVALID_TIMESTAMPS) if rng.random() < 0.15 else str(_time(rng))
        for _ in range(6)
    ]
    timestamps = rng.choice([",", ", ", " ,\t"]).join(tokens[: rng.randrange(7)])
    return {
        "business_id": rng.choice(
            [_IDS[0], _IDS[0], None, "unlisted", *rng.choices(_IDS, k=3)]
        ),
        "date": None if rng.random() < 0.05 else timestamps,
        "load_date": rng.choice(
            [date(2019, 3, 17), date(2019, 3, 18), june(2), date(2019, 10, 6)]
        ),
    }


def _random_permit(rng: Random, number: int) -> dict:
    coordinates = (
        None if degrees is None else Decimal(str(degrees)) for degrees in _place(rng)
    )
    return dict(zip(("latitude", "longitude"), coordinates)) | {
        "permit_number": f"P{number}",
        "facility_id": rng.choice([f"F{rng.randrange(40)}"] * 9 + [None]),
        "pe": rng.choice([1000, 1001]),
        "restaurant_name": rng.choice([*_NAMES, "Taco Huts", "Noodle Bar"]),
        "search_text": ("text", "Café Plaza", "sushi bar")[number % 3],
        "address": rng.choice(_ADDRESSES),
        "city_id": rng.choice([1, None]),
        "city_name": rng.choice(["Alder", "ÉRABLE", "Birch"]),
        "zip_code": rng.choice(_POSTAL_CODES),
        "record_status": rng.choice(["01", "01", None]),
        "current_grade": rng.choice(_GRADES),
        "current_demerits": rng.choice([0, 0, 8, 40, None]),
        "date_current": rng.choice([_time(rng)] * 5 + [None]),
        "previous_grade": rng.choice(["A", "b", "C", None]),
        "date_previous": rng.choice([_time(rng), None]),
    }


def _random_snapshots(rng: Random) -> list[dict]:
    """Generate snapshots in which permits are removed, re-added and updated one column at a time."""
    permits = [_random_permit(rng, number) for number in range(70)]
    rows = []
    for day in (1, 2, 5, 7, 8):
        for number, row in enumerate(permits):
            changed_column = rng.choice(
                [*row, "current_grade", "current_grade", "date_current"]
            )
            row[changed_column] = _random_permit(rng, number)[changed_column]
        rows += [
            row | {"snapshot_date": june(day)} for row in permits if rng.random() < 0.9
        ]
    return rows


def _random_register_lines(rng: Random) -> list[str]:
    overrides = [
        rng.choice(_INVALID_FIELDS) if rng.random() < 0.4 else {} for _ in range(25)
    ]
    permits = [
        _random_permit(rng, rng.randrange(40)) | override for override in overrides
    ]
    columns = [
        rng.choice([name, name.upper()])
        for name in rng.sample(PERMIT_COLUMNS, len(PERMIT_COLUMNS))
    ]
    lines = make_register_lines(permits, columns)
    return [
        *lines,
        lines[1],
        "",
        " ",
        ";",
        "short;record",
        f"{lines[2]};surplus",
        lines[0],
    ]


def _random_listing_lines(rng: Random) -> list[str | dict | None]:
    overrides = [
        {"stars": "4"},
        {"review_count": 1.5},
        {"business_id": None},
        {"postal_code": 85000},
        {"stars": 4},
    ]
    overrides += [
        {"hours": {"name": [1, None]}},
        {"name": True},
        {"review_count": 2**63},
        {"Name": "x"},
        *[{}] * 12,
    ]
    lines = [
        _random_listing(rng, rng.choice([*_IDS[:30], "new1", "new2"])) | override
        for override in overrides
    ]
    return [
        *lines,
        *_MALFORMED_JSON,
        lines[-1],
        '{"business_id": "b1", "business_id": "new3"}',
    ]


def _random_checkin_lines(rng: Random) -> list[str | dict | None]:
    overrides = [{"business_id": 7}, {"date": ["2019-05-01 10:00:00"]}, *[{}] * 20]
    lines = [_random_checkins(rng) | override for override in overrides]
    return [*lines, *_MALFORMED_JSON, lines[-1]]
