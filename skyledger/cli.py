"""Command-line interface with one subcommand per job and options derived from its parameters."""

import argparse
import inspect
import os
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from skyledger import schemas
from skyledger.jobs import archive, harvest, ingest, loggers
from skyledger.plans.catalog import discover_queries
from skyledger.session import build_session
from skyledger.sources import feeds
from skyledger.sources.database import OBSERVATION_TABLE, Database
from skyledger.sources.table import Load
from skyledger.sources.web import HttpClient
from skyledger.streaming.alerts import lightning_stream, rain_alert_stream
from skyledger.streaming.conditions import (
    current_conditions_stream,
    hourly_summary_stream,
    start_current_conditions,
)
from skyledger.streaming.harvest import harvest_stream
from skyledger.streaming.ingest import (
    database_stream,
    ingest_stream,
    ingest_table_stream,
)
from skyledger.streaming.loggers import (
    fold_records,
    poll_stream,
    record_stream,
    record_upsert_stream,
)
from skyledger.streaming.monitoring import outage_stream, push_poll_stream

_JOBS = (
    ingest.land_messages,
    ingest.land_message_files,
    ingest.ingest_messages,
    ingest.ingest_checked,
    ingest.replay_quarantine,
    ingest.load_database,
    loggers.poll_loggers,
    loggers.store_records,
    loggers.store_record_history,
    loggers.import_response_files,
    loggers.store_polled_observations,
    loggers.backfill_from_polls,
    harvest.fetch_sites,
    harvest.adopt_images,
    harvest.harvest_images,
    harvest.keep_image_history,
    harvest.compact_images,
    harvest.export_images,
    archive.backfill_dewpoint,
    archive.dedupe_archive,
    archive.clean_archive,
    archive.roll_up_hours,
    archive.start_daily_statistics,
    archive.update_daily_statistics,
    archive.sketch_traffic,
    archive.offload_database,
    archive.compact_table,
    fold_records,
    start_current_conditions,
    ingest_stream,
    ingest_table_stream,
    database_stream,
    poll_stream,
    record_stream,
    record_upsert_stream,
    harvest_stream,
    hourly_summary_stream,
    current_conditions_stream,
    rain_alert_stream,
    lightning_stream,
    outage_stream,
    push_poll_stream,
)

# Schemas of the parameters that take a table. Streaming jobs read the feed tables as streams.
_FEED_SCHEMAS = {
    "messages": schemas.MESSAGES_SCHEMA,
    "responses": schemas.RESPONSES_SCHEMA,
    "pages": schemas.PAGES_SCHEMA,
}
_TABLE_SCHEMAS = {
    **_FEED_SCHEMAS,
    "archive": schemas.ARCHIVE_SCHEMA,
    "replies": schemas.REPLIES_SCHEMA,
    "stored_images": schemas.STORED_IMAGES_SCHEMA,
    "stations": schemas.STATIONS_SCHEMA,
    "sites": schemas.SITES_SCHEMA,
    "sensor_fields": schemas.SENSOR_FIELDS_SCHEMA,
    "catalog": schemas.CATALOG_SCHEMA,
}

# Maps each parameter derived from a table to the option that specifies that table.
_PARAMETER_SOURCES = {
    "dictionary": "sensor_fields",
    "target_columns": "catalog",
    "read_replies": "replies",
}


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")


def _add_options(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    name = parameter.name
    is_required = parameter.default is parameter.empty
    if name == "client":
        subparser.add_argument(
            "--header", action="append", default=[], metavar="NAME:VALUE"
        )
        subparser.add_argument("--timeout-s", type=float, default=HttpClient.timeout_s)
        subparser.add_argument(
            "--tasks", type=int, help="how many tasks make requests at once"
        )
        subparser.add_argument(
            "--user", help="for basic authentication, with $SKYLEDGER_PASSWORD"
        )
    elif name == "interval_s":
        subparser.add_argument("--interval-s", type=float, default=parameter.default)
        subparser.add_argument(
            "--once", action="store_true", help="stop when nothing is waiting"
        )
    elif name == "load":
        subparser.add_argument(
            "--load", type=Load, required=is_required, help="a name for this load"
        )
    elif name in ("days", "replace_days"):
        subparser.add_argument(
            f"--{_to_kebab_case(name)}", nargs="+", required=is_required, metavar="DATE"
        )
    elif name not in ("spark", "database", "rules"):
        arg_type = parameter.annotation if parameter.annotation in (int, float) else str
        option = _to_kebab_case(_PARAMETER_SOURCES.get(name, name))
        subparser.add_argument(f"--{option}", type=arg_type, required=is_required)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="skyledger", description="Weather telemetry on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the ready-made queries.")
    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made query on a folder of tables."
    )
    query_parser.add_argument("name", choices=discover_queries(), metavar="NAME")
    query_parser.add_argument(
        "--tables", required=True, help="the folder that holds <table>.parquet"
    )
    query_parser.add_argument(
        "--output", help="a new Parquet folder; without it, some rows are shown"
    )
    for job in _JOBS:
        job_parser = subparsers.add_parser(
            _to_kebab_case(job.__name__),
            help=_docstring_summary(job),
            description=inspect.getdoc(job),
        )
        job_parser.set_defaults(job=job)
        for parameter in inspect.signature(job).parameters.values():
            _add_options(job_parser, parameter)
    return parser


def _build_client(options: argparse.Namespace) -> HttpClient:
    headers = (header.split(":", 1) for header in options.header)
    return HttpClient(
        headers={name: value.strip() for name, value in headers},
        credentials=(
            (options.user, os.environ["SKYLEDGER_PASSWORD"]) if options.user else None
        ),
        timeout_s=options.timeout_s,
        tasks=options.tasks,
    )


def _resolve_argument(
    spark: SparkSession, parameter: inspect.Parameter, options: argparse.Namespace
):
    """Resolve the value of a job parameter from the parsed options."""
    option = _PARAMETER_SOURCES.get(parameter.name, parameter.name)
    option_value = getattr(options, option, None)
    read_table = partial(
        feeds.read_feed, spark, option_value, _TABLE_SCHEMAS.get(option)
    )
    match parameter.name:
        case "spark":
            return spark
        case "database":
            return Database.from_environment()
        case "client":
            return _build_client(options)
        case "interval_s" if options.once:
            return None
        case _ if option_value is None:
            return parameter.default
        case "dictionary":
            return feeds.collect_field_dictionary(read_table())
        case "target_columns":
            return feeds.collect_catalog_columns(read_table(), OBSERVATION_TABLE)
        case "read_replies":
            return read_table
        case name if name in _FEED_SCHEMAS and "checkpoint" in options:
            return feeds.read_feed_stream(spark, option_value, _FEED_SCHEMAS[name])
        case name if name in _FEED_SCHEMAS:
            return feeds.spread(read_table())
        case name if name in _TABLE_SCHEMAS:
            return read_table()
        case _:
            return option_value


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command. A streaming job runs until it is stopped, unless ``--once`` is given."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:32} {_docstring_summary(query)}")
        return

    spark = spark or build_session(f"skyledger {options.command}")
    if options.command == "query":
        result_df = discover_queries()[options.name](spark, options.tables)
        if options.output:
            result_df.write.parquet(options.output)
        else:
            result_df.show()
        return

    parameters = inspect.signature(options.job).parameters.values()
    job_result = options.job(
        **{p.name: _resolve_argument(spark, p, options) for p in parameters}
    )
    if isinstance(job_result, StreamingQuery):
        job_result.awaitTermination()
