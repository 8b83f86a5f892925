"""End-to-end tests for the CLI commands, from raw files to output tables."""

import pytest

from hoodscope import cli
from hoodscope.sources.tables import read_table
from tests.comparison import assert_same_rows
from tests.jobs.town import PERMITS, write_dumps
from tests.rows import make_archive, checkins, june, make_register_lines, write_file


@pytest.fixture
def run(spark, monkeypatch, capsys):
    """Run a command in the test Spark session and return its stdout. Keyword arguments become CLI options."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(*args, **options) -> str:
        cli.main(
            [
                *map(str, args),
                *(
                    f"--{name.replace('_', '-')}={value}"
                    for name, value in options.items()
                ),
            ]
        )
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def dumps(tmp_path) -> dict[str, str]:
    return dict(zip(("listings", "checkins"), write_dumps(tmp_path)))


def test_list_prints_query_descriptions(run):
    assert "walkable_amenities           What can be reached on foot" in run("list")


def test_refresh_writes_tables_and_prints_totals(spark, run, dumps, tmp_path, store):
    register_path = write_file(tmp_path / "register.csv", make_register_lines(PERMITS))
    assert "|avg_checkin |2        |48.0" in run(
        "refresh", **dumps, register=register_path, target=store, state="on"
    )
    assert spark.read.parquet(f"{store}/grade_review").count() == 1


def test_nightly_ignores_archives_after_run_date(spark, run, dumps, tmp_path, store):
    for day in (1, 2):
        write_file(
            tmp_path / f"drop/{june(day)}.zip",
            make_archive(make_register_lines(PERMITS[:day])),
        )
    run(
        "nightly",
        **dumps,
        archives=tmp_path / "drop",
        store=store,
        target=tmp_path / "serving",
        run_date=june(1),
    )
    assert spark.read.parquet(f"{tmp_path}/serving/health_grade").count() == 1


def test_watch_ingests_pending_files(spark, run, tmp_path, store):
    write_file(tmp_path / "drop/2019-06-01.csv", make_register_lines(PERMITS))
    run("watch", "register", tmp_path / "drop", store=store)
    assert spark.read.parquet(f"{store}/register_files/records").count() == 5


def test_reloading_a_date_preserves_other_partitions(spark, run, tmp_path):
    for day, content in [(1, b"first"), (2, b"second"), (1, b"again")]:
        run(
            "load",
            "restaurant_zip",
            write_file(tmp_path / f"{june(day)}.zip", content),
            lake=tmp_path / "lake",
        )
    loaded_df = read_table(spark, f"{tmp_path}/lake", "restaurant_zip")
    assert_same_rows(
        loaded_df,
        [("2019-06-01.zip", june(1), b"again"), ("2019-06-02.zip", june(2), b"second")],
    )
