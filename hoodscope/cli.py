"""Command-line interface. Each command is one Spark application that a scheduler can launch and retry on failure."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from contextlib import suppress
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from hoodscope.catalog import get_table_queries
from hoodscope.jobs.lake import load_table
from hoodscope.jobs.nightly import NightlyRefresh
from hoodscope.jobs.serving import (
    publish_business_agg,
    publish_permit_table,
    publish_serving_schema,
    refresh_all,
)
from hoodscope.operators.frames import discarding_steps
from hoodscope.plans.matching.keys import INSPECTED_STATE
from hoodscope.schemas import TABLE_SCHEMAS
from hoodscope.session import build_session
from hoodscope.sinks.targets import DatabaseTarget, FolderTarget, Target
from hoodscope.sources.json_lines import read_listings
from hoodscope.sources.lines import stream_lines
from hoodscope.streaming.checkins import follow_checkin_intervals
from hoodscope.streaming.register import ingest_register_files

_STREAMING_JOBS = {
    "register": ingest_register_files,
    "checkins": follow_checkin_intervals,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Exceptions propagate, so the process exits with a non-zero status on failure."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in get_table_queries().items():
            print(f"{name:28} {inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("hoodscope").setLevel(logging.INFO)
    with discarding_steps():
        result_df = options.run(build_session(), options)
        if result_df is not None:
            result_df.show(truncate=False)


def _run_refresh(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Rebuild the four dashboard tables from listings, check-ins and one night's register files."""
    paths = options.listings, options.checkins, options.register
    return refresh_all(
        spark, *paths, _build_target(spark, options), options.night, options.state
    )


def _run_nightly(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Extract, store and publish every pending nightly batch up to the run date."""
    paths = options.archives, options.listings, options.checkins, options.store
    return NightlyRefresh(
        spark, *paths, _build_target(spark, options), options.retry_delay
    ).catch_up(options.run_date)


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Reload an existing business_agg database table, preserving its column types."""
    publish_business_agg(
        read_listings(spark, options.listings),
        *_build_database_targets(spark, options),
        options.table,
    )


def _publish_schema(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Publish the four dashboard tables to a database schema and report on every loaded column."""
    paths = options.listings, options.checkins, options.register
    return publish_serving_schema(
        *paths, *_build_database_targets(spark, options), options.night
    )


def _publish_permits(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load one night's register files into the database's permit table, which enforces its constraints."""
    publish_permit_table(
        options.register, options.night, *_build_database_targets(spark, options)
    )


def _watch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Ingest each new file in a drop folder exactly once."""
    _STREAMING_JOBS[options.files](
        stream_lines(spark, options.folder), options.store, options.every
    )


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load raw files into one lake table."""
    load_table(spark, options.table, options.path, options.lake, options.load_date)


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame | None:
    """Run a catalog query on the lake tables and show its first rows or write it to a table of the same name."""
    result_df = get_table_queries()[options.query](
        spark, options.lake, **dict(options.set)
    )
    if options.target is None:
        return result_df
    _build_target(spark, options).replace(options.query, result_df)
    return None


def _build_target(spark: SparkSession, options: argparse.Namespace) -> Target:
    if not options.target.startswith("jdbc:"):
        return FolderTarget(spark, options.target)
    properties = (
        json.loads(options.connection.read_text(encoding="utf-8"))
        if options.connection
        else {}
    )
    return DatabaseTarget(spark, options.target, properties, schema=options.schema)


def _build_database_targets(
    spark: SparkSession, options: argparse.Namespace
) -> tuple[DatabaseTarget, FolderTarget]:
    """Return the database target and a folder target for the rows it rejects."""
    database = _build_target(spark, options)
    if not isinstance(database, DatabaseTarget):
        raise ValueError(f"The target of {options.command} must be a jdbc: address.")
    return database, FolderTarget(spark, options.store)


def parse_parameter(text: str) -> tuple[str, object]:
    """Parse ``name=value``, reading the value as JSON or an ISO date and falling back to a string."""
    name, value = text.split("=", 1)
    for parse in (json.loads, date.fromisoformat):
        with suppress(ValueError):
            return name, parse(value)
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    input_args, target_args, store_args, lake_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    input_args.add_argument(
        "--listings", required=True, help="JSON Lines file or folder of listings"
    )
    input_args.add_argument(
        "--checkins", required=True, help="JSON Lines file or folder of check-ins"
    )
    target_args.add_argument(
        "--target", required=True, help="folder for Parquet tables, or a jdbc: address"
    )
    target_args.add_argument(
        "--connection",
        type=Path,
        help="JSON file with the database's user, password and so on",
    )
    target_args.add_argument(
        "--schema", help="the database schema, if it is not the connection's default"
    )
    store_args.add_argument(
        "--store", required=True, help="folder for the job's own tables"
    )
    lake_args.add_argument("--lake", required=True, help="folder of the lake tables")

    parser = argparse.ArgumentParser(
        prog="hoodscope", description="Neighborhood analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="Show the queries that run on the lake tables.")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    refresh = add_command("refresh", _run_refresh, input_args, target_args)
    refresh.add_argument(
        "--register", required=True, help="the night's CSV file or folder"
    )
    refresh.add_argument(
        "--night",
        type=date.fromisoformat,
        help="read only the files with this date in their path",
    )
    refresh.add_argument(
        "--state", default=INSPECTED_STATE, help="the state that the register covers"
    )

    publish_schema = add_command(
        "publish-schema", _publish_schema, input_args, target_args, store_args
    )
    for command in (
        publish_schema,
        add_command("publish-permits", _publish_permits, target_args, store_args),
    ):
        command.add_argument(
            "--register",
            required=True,
            help="CSV file or folder, with each night in its path",
        )
        command.add_argument(
            "--night",
            required=True,
            type=date.fromisoformat,
            help="the night to publish",
        )

    nightly = add_command("nightly", _run_nightly, input_args, target_args, store_args)
    nightly.add_argument(
        "--archives",
        required=True,
        help="folder of zip archives with their night in the path",
    )
    nightly.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=date.max,
        help="the last night to run",
    )
    nightly.add_argument(
        "--retry-delay",
        type=float,
        default=300,
        help="seconds before a failed step is tried again",
    )

    publish = add_command("publish", _publish, target_args, store_args)
    publish.add_argument(
        "--listings", required=True, help="JSON Lines file or folder of listings"
    )
    publish.add_argument(
        "--table", default="business_agg", help="the table's name in the database"
    )

    watch = add_command("watch", _watch, store_args)
    watch.add_argument("files", choices=_STREAMING_JOBS, help="what is dropped")
    watch.add_argument(
        "folder", help="the drop folder; each file has its date in its path"
    )
    watch.add_argument(
        "--every", help='keep watching at this interval, such as "5 minutes"'
    )

    load = add_command("load", _load, lake_args)
    load.add_argument("table", choices=TABLE_SCHEMAS)
    load.add_argument("path", help="file or folder to load")
    load.add_argument(
        "--load-date",
        type=date.fromisoformat,
        help="the day on which a dump of check-ins arrived",
    )

    run = add_command("run", _run, lake_args)
    run.add_argument(
        "query",
        choices=get_table_queries(),
        metavar="query",
        help="a name that list shows",
    )
    run.add_argument(
        "--set",
        type=parse_parameter,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter",
    )
    run.add_argument("--target", help="folder for Parquet tables, or a jdbc: address")
    run.add_argument(
        "--connection",
        type=Path,
        help="JSON file with the database's user, password and so on",
    )
    run.add_argument(
        "--schema", help="the database schema, if it is not the connection's default"
    )
    return parser
