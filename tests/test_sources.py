"""Tests for reading raw files. The corrupt files and archives are synthetic."""

import pytest
from hoodscope.sources.archives import read_archives, unpack_archives
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.rows import make_archive, write_file


def test_invalid_archives_are_reported_and_yield_no_lines(spark, tmp_path):
    valid_archive = make_archive(
        ["header", "", "form\ffeed and\rreturn"], ending="\r\n"
    )
    contents = {
        "whole": valid_archive,
        "cut off": valid_archive[:-25],
        "bad checksum": valid_archive.replace(b"return", b"RETURN"),
        "error page": b"<html>Try again later</html>",
        "empty": b"",
        "similar name": make_archive(
            ["header"], member="old/restaurant_establishments.csv"
        ),
    }
    for case_name, content in contents.items():
        write_file(tmp_path / case_name / "2019-06-01.zip", content)

    unpacked = unpack_archives(read_archives(spark, str(tmp_path)))
    assert_same_rows(
        unpacked.lines.select("line_no", "line"),
        [(1, "header"), (2, ""), (3, "form\ffeed and\rreturn")],
    )
    assert {
        name.split("/")[0]: failure.split(":")[0]
        for name, _, failure in collect_sorted_rows(unpacked.failures)
    } == {
        "cut off": "unreadable",
        "bad checksum": "unreadable",
        "error page": "unreadable",
        "empty": "empty",
        "similar name": "no_member",
    }


def test_large_member_keeps_line_numbers_across_chunks_and_is_dropped_if_tail_is_corrupt(
    spark, tmp_path
):
    lines = [f"{line_no:>999}" for line_no in range(1, 3001)]
    write_file(tmp_path / "whole/2019-06-01.zip", make_archive(lines))
    write_file(
        tmp_path / "damaged/2019-06-01.zip",
        make_archive(lines).replace(b" 3000", b" 3001"),
    )
    result_df = unpack_archives(read_archives(spark, str(tmp_path))).lines
    assert_same_rows(result_df.select("line_no", "line"), enumerate(lines, 1))
