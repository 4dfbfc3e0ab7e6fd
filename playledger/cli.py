"""Command-line interface: one subcommand per job, plus one to run any query on a data folder.

Secrets are read from environment variables to keep them out of process lists and scheduler logs.
"""

from __future__ import annotations

import logging
import os
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from playledger.audiences.queries import erase_visitors, export_leads
from playledger.ingest.fetch import Fetcher
from playledger.plans.daily import daily
from playledger.plans.decode import decode
from playledger.plans.ingest import IngestReport, ingest
from playledger.plans.load import LoadReport, load
from playledger.plans.transform import (
    PROCESSED,
    SHAPES,
    TransformOptions,
    table_folders,
    transform,
)
from playledger.registry import get_all_queries, get_query_summary
from playledger.schemas import STAR_TABLES
from playledger.session import MissingConfigError, build_session, require
from playledger.sources.raw_zone import RawZone
from playledger.sources.service import (
    REPLAY_ACCESS,
    Access,
    HttpService,
    RecordedService,
)
from playledger.sources.snapshots import ALL_FIELDS, FieldProjection
from playledger.warehouse.catalog import Warehouse, live_folder
from playledger.warehouse.database import DatabaseConfig, publish_star
from playledger.warehouse.external import load_star

TOKEN_ENV_VAR = "PLAYLEDGER_API_TOKEN"
PASSWORD_ENV_VAR = "PLAYLEDGER_DB_PASSWORD"

EXIT_PARTIAL_FAILURE = 3

Command = Callable[[SparkSession, Namespace], int | None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in get_all_queries().items():
            print(f"{name}: {get_query_summary(query)}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("playledger").setLevel(logging.INFO)
    try:
        return args.run(build_session(args.master, dict(args.conf)), args) or 0
    except MissingConfigError as exc:
        parser.error(str(exc))


def _ingest(spark: SparkSession, args: Namespace) -> int:
    """Fetch stats and visitors for the tracked videos into the raw zone."""
    media_list = _get_media_list(spark, args)
    fetcher = _build_fetcher(spark, args)
    return _get_exit_code(
        [ingest(media_list, fetcher, args.raw, args.run_time, args.resume)]
    )


def _transform(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the star schema's Parquet tables from the raw zone."""
    field_paths = dict(args.field)
    options = TransformOptions(
        args.shape, args.latest_only, field_paths, args.cache, args.append
    )
    transform(args.raw, _get_media_list(spark, args), args.star, options)


def _load(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the warehouse tables with star schema tables in the staged shape."""
    _show_report(
        load(table_folders(args.star), Warehouse(spark, args.schema, args.location))
    )


def _daily(spark: SparkSession, args: Namespace) -> int:
    """Ingest, transform and load."""
    report = daily(
        _get_media_list(spark, args),
        _build_fetcher(spark, args),
        args.raw,
        args.star,
        Warehouse(spark, args.schema, args.location),
        [args.run_time] if args.run_time else None,
        TransformOptions(
            field_paths=dict(args.field), cache_folder=args.cache, append=args.append
        ),
    )
    _show_report(report.load)
    return _get_exit_code(report.ingests)


def _decode(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the record tables of a data folder from the raw zone."""
    snapshots = RawZone(spark, args.raw).snapshots(_get_media_list(spark, args))
    decode(snapshots, args.data, FieldProjection(ALL_FIELDS, dict(args.field)))


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the star schema tables in a SQL database."""
    db_config = DatabaseConfig(
        args.url, args.user, os.environ.get(PASSWORD_ENV_VAR), args.schema
    )
    star_tables = {
        table.name: spark.read.parquet(live_folder(spark, args.star, table.name))
        for table in STAR_TABLES
    }
    if args.declare:
        report = load_star(db_config, star_tables, quarantine=args.declare)
    else:
        report = publish_star(db_config, star_tables)
    report.show(truncate=False)


def _erase(spark: SparkSession, args: Namespace) -> None:
    """Copy a data folder's tables, excluding visitors who requested erasure."""
    report = erase_visitors(spark, args.data, args.output)
    report.groupBy("source").sum("erased_rows", "kept_rows").show(truncate=False)


def _leads(spark: SparkSession, args: Namespace) -> None:
    """Export one contact per email as CSV, overwriting the output folder."""
    export_leads(spark, args.data, args.output)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a query on a data folder and preview the result or write it to Parquet."""
    result = get_all_queries()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def _get_media_list(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.media_list:
        return spark.read.parquet(args.media_list)
    return spark.createDataFrame(
        [(media_id,) for media_id in args.media_id], "media_id string"
    )


def _build_fetcher(spark: SparkSession, args: Namespace) -> Fetcher:
    if args.replay:
        require(**{"--run-time": args.run_time})
        return Fetcher(RecordedService(spark.read.parquet(args.replay)), REPLAY_ACCESS)
    token = os.environ.get(TOKEN_ENV_VAR)
    require(**{TOKEN_ENV_VAR: token})
    access = Access(token, pause_seconds=args.pause)
    return Fetcher(HttpService(args.service_url, args.connections), access)


def _show_report(report: LoadReport) -> None:
    report.totals.show(truncate=False)
    report.top_visitors.show(truncate=False)


def _get_exit_code(reports: Sequence[IngestReport]) -> int:
    return EXIT_PARTIAL_FAILURE if any(report.failed for report in reports) else 0


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError("expected NAME=VALUE")
    return key, value


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="playledger", description="Video-engagement analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="Name and describe every query.")
    session, raw, service, fields, cache, star, warehouse, data = (
        ArgumentParser(add_help=False) for _ in range(8)
    )
    key_value_kwargs = {"type": _parse_key_value, "action": "append", "default": []}

    session.add_argument("--master", help="by default, the one given to spark-submit")
    session.add_argument(
        "--conf", metavar="KEY=VALUE", help="a Spark setting", **key_value_kwargs
    )
    raw.add_argument(
        "--raw", required=True, help="the folder of snapshots and run state"
    )
    media_group = raw.add_mutually_exclusive_group(required=True)
    media_group.add_argument(
        "--media-id", action="append", help="an id to track; may be repeated"
    )
    media_group.add_argument(
        "--media-list", help="a Parquet table with a media_id column"
    )
    source_group = service.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--service-url", help=f"the stats service; needs {TOKEN_ENV_VAR}"
    )
    source_group.add_argument(
        "--replay", help="a Parquet table of recorded answers; needs --run-time"
    )
    service.add_argument("--connections", type=int, default=HttpService.connections)
    service.add_argument(
        "--pause", type=float, default=0, help="seconds before the first retry"
    )
    service.add_argument(
        "--run-time", type=datetime.fromisoformat, help="ISO-8601; default now"
    )
    fields.add_argument(
        "--field",
        metavar="NAME=PATH",
        help="a field's nested place",
        **key_value_kwargs,
    )
    cache.add_argument(
        "--cache", help="a folder that spares later runs from parsing old snapshots"
    )
    star.add_argument(
        "--star", required=True, help="the folder of the star's Parquet folders"
    )
    warehouse.add_argument(
        "--schema", required=True, help="the warehouse's schema in the catalog"
    )
    warehouse.add_argument("--location", required=True, help="the folder of its tables")
    data.add_argument(
        "--data", required=True, help="a folder of <table>.parquet tables"
    )

    def add_command(
        name: str, handler: Command, *parent_parsers: ArgumentParser
    ) -> ArgumentParser:
        help_kwargs = {"help": handler.__doc__, "description": handler.__doc__}
        subparser = subparsers.add_parser(
            name, parents=[*parent_parsers, session], **help_kwargs
        )
        subparser.set_defaults(run=handler)
        return subparser

    ingest_parser = add_command("ingest", _ingest, raw, service)
    ingest_parser.add_argument(
        "--resume", action="store_true", help="skip ids that landed that day"
    )

    transform_parser = add_command("transform", _transform, raw, star, fields, cache)
    transform_parser.add_argument("--shape", choices=SHAPES, default=PROCESSED)
    append_kwargs = {
        "action": "store_true",
        "help": "add new rows to the fact; needs --cache",
    }
    history_group = transform_parser.add_mutually_exclusive_group()
    history_group.add_argument(
        "--latest-only", action="store_true", help="newest lists only"
    )
    history_group.add_argument("--append", **append_kwargs)

    add_command("load", _load, star, warehouse)
    daily_parser = add_command(
        "daily", _daily, raw, service, star, fields, cache, warehouse
    )
    daily_parser.add_argument("--append", **append_kwargs)
    add_command("decode", _decode, raw, data, fields)

    publish_parser = add_command("publish", _publish, star)
    publish_parser.add_argument("--url", required=True, help="a JDBC URL")
    publish_parser.add_argument("--user", help=f"needs {PASSWORD_ENV_VAR}")
    publish_parser.add_argument(
        "--schema", help="a schema of the database; only --declare creates it"
    )
    publish_parser.add_argument(
        "--declare",
        metavar="QUARANTINE",
        help="enforce keys and lengths, with rejects going here",
    )

    add_command("erase", _erase, data).add_argument(
        "--output", required=True, help="a new data folder"
    )
    add_command("leads", _leads, data).add_argument(
        "--output", required=True, help="the CSV folder"
    )

    query_parser = add_command("query", _query, data)
    query_parser.add_argument(
        "name", metavar="NAME", choices=get_all_queries(), help="see: list"
    )
    query_parser.add_argument("--output", help="a new Parquet folder for the result")
    return parser
