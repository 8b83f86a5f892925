"""Test data for five synthetic businesses, small enough to compute the expected serving tables by hand."""

from pathlib import Path

from tests.rows import checkins, listing, permit, write_file

LISTINGS = [
    listing("b1", stars=4.0, review_count=10, categories="Food, Bars"),
    listing(
        "b2",
        name="TACO HUT",
        city="ALDER",
        state="nv",
        stars=2.0,
        review_count=30,
        categories="Food",
    ),
    listing("b3", name="Dive", categories=None),
    listing(
        "b4",
        name="Snip",
        city="Elm",
        state="ON",
        postal_code="M5V",
        review_count=5,
        categories="Salons,salons",
    ),
    listing(
        "b5",
        name="Pho",
        city="Birch",
        postal_code="89002",
        stars=3.5,
        review_count=8,
        categories="Bars",
    ),
]
CHECKINS = [
    checkins("b1", "2019-01-01 02:00:00", "2019-01-01 00:00:00,2019-01-01 01:00:00"),
    checkins("b2", "2019-01-01 00:00:00", "n/a", "2019-01-01 06:00:00"),
    checkins("b3", "2019-01-01 00:00:00", "2019-01-01 12:00:00"),
    checkins("b4", "2019-01-01 00:00:00"),
    checkins("unlisted", "2019-01-01 00:00:00", "2019-01-02 00:00:00"),
]
PERMITS = [
    permit("P1", restaurant_name="taco hut", current_grade="A", current_demerits=3),
    permit("P2", current_grade="B", current_demerits=12),
    permit("P3", restaurant_name="Dive", current_grade=None, current_demerits=0),
    permit("P4", restaurant_name="Pho", zip_code="89002-1234", current_demerits=0),
    permit("P5", restaurant_name="Snip", zip_code="M5V", current_demerits=0),
]


def write_dumps(output_dir: Path) -> tuple[str, str]:
    """Write the listings and the check-ins as JSON Lines, and return their paths."""
    return write_file(output_dir / "listings.json", LISTINGS), write_file(
        output_dir / "checkins.json", CHECKINS
    )
