"""Command-line interface to list and run queries, run streaming jobs, locate reports and fetch input tables."""

import argparse
import importlib
import inspect
import json
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date, datetime, time
from pathlib import Path
from typing import Any, get_args, get_origin
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession

from tallydesk import plans
from tallydesk.plans.operations.published import list_published_locations
from tallydesk.session import build_session
from tallydesk.settings import DEFAULTS, Settings
from tallydesk.sources.database import Database, copy_table
from tallydesk.sources.tables import CHECK_EVERY_READ, SCHEMAS, read_table_stream
from tallydesk.streaming import activity, changes, links, quotes

STREAM_JOBS = {
    job.name: job
    for job in (
        activity.DailyMetricsStream,
        activity.ProviderReportStream,
        activity.BillableClicksStream,
        activity.RollingPageviewsStream,
        changes.ChangeReportStream,
        changes.OpenWorklistStream,
        links.LiveProductsStream,
        quotes.QuoteRecordsStream,
    )
}

DATABASES = ("activity", "cms", "changes", "products", "links")


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Find the functions in `tallydesk.plans` that can be called as ``query(spark, data_dir)``."""
    queries = {}
    for module_info in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        members = inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        )
        queries |= {name: function for name, function in members if _is_query(function)}
    return dict(sorted(queries.items()))


def _is_query(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters
    return (
        list(parameters)[:3] == ["spark", "data_dir", "settings"]
        and parameters["settings"].default is DEFAULTS
    )


def build_parser() -> argparse.ArgumentParser:
    shared = argparse.ArgumentParser(add_help=False)
    shared.add_argument("--data", required=True, help="folder of the input tables")
    shared.add_argument("--output", required=True, help="folder of the stored reports")
    shared.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        help="local time of the run (default: now)",
    )
    shared.add_argument(
        "--as-of",
        type=date.fromisoformat,
        help="reporting day (default: that of the run)",
    )
    shared.add_argument(
        "--initial-cursor",
        type=datetime.fromisoformat,
        help="where the change report starts while its log is empty (default: the start of the reporting month)",
    )
    shared.add_argument(
        "--scheduled-time",
        type=time.fromisoformat,
        default=DEFAULTS.scheduled_time,
        help="when the morning run is due",
    )
    shared.add_argument(
        "--activity",
        help="output folder of the activity load, to read only the days needed",
    )
    shared.add_argument(
        "--cms-suffix",
        default="",
        help="ending of the names of archived CMS tables to read",
    )
    shared.add_argument(
        "--cms", help="output folder in which the CMS was landed in buckets"
    )
    shared.add_argument(
        "--responses",
        help="output folder of the archive of responses, for lookups by id",
    )
    for source in DATABASES:
        shared.add_argument(
            f"--{source}-database",
            type=_database,
            help="read afresh instead of files; as for fetch",
        )
    shared.add_argument("--base-url", default=DEFAULTS.base_url)
    shared.add_argument("--time-zone", default=DEFAULTS.time_zone)
    shared.add_argument(
        "--click-sheets",
        action="store_true",
        help="also write wide CSV sheets in the morning run",
    )

    parser = argparse.ArgumentParser(prog="tallydesk", description=__doc__)
    commands = parser.add_subparsers(required=True)
    commands.add_parser(
        "list", help="describe the queries and streaming jobs"
    ).set_defaults(command=_list)

    run = commands.add_parser(
        "run", parents=[shared], help="run a query and show the start of its result"
    )
    run.add_argument("query", choices=discover_queries(), metavar="query")
    run.add_argument(
        "--save", help="a new folder to write the whole result to, as Parquet"
    )
    run.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a further parameter of the query, such as ids=1,2,3 or record_path=premiums",
    )
    run.set_defaults(command=_run)

    stream = commands.add_parser("stream", parents=[shared], help="run a streaming job")
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument(
        "--feed",
        required=True,
        help="folder in which the source table's Parquet files land",
    )
    stream.add_argument(
        "--every",
        help="keep running at an interval such as '5 minutes' (default: catch up and stop)",
    )
    stream.set_defaults(command=_stream)

    locate = commands.add_parser(
        "locate", help="print the folder of every stored slice and of the CSV snapshot"
    )
    locate.add_argument("--output", required=True, help="folder of the stored reports")
    locate.set_defaults(command=_locate)

    fetch = commands.add_parser(
        "fetch", help="copy an input table from a relational database"
    )
    fetch.add_argument(
        "table", choices=[table for table in SCHEMAS if table != "report_rules"]
    )
    fetch.add_argument("--data", required=True, help="folder of the input tables")
    fetch.add_argument(
        "--database",
        required=True,
        type=_database,
        help="JSON file with url, options and connections",
    )
    fetch.add_argument(
        "--source",
        help="the table or view to read (default: the one with the same name)",
    )
    fetch.set_defaults(command=_fetch)
    return parser


def build_settings(arguments: argparse.Namespace) -> Settings:
    """Build run settings from the CLI arguments. This is the only place that reads the system clock."""
    run_time = arguments.run_time or datetime.now(
        ZoneInfo(arguments.time_zone)
    ).replace(tzinfo=None, microsecond=0)
    as_of = arguments.as_of or run_time.date()
    return Settings(
        as_of=as_of,
        run_time=run_time,
        scheduled_time=arguments.scheduled_time,
        initial_cursor=arguments.initial_cursor
        or datetime.combine(as_of.replace(day=1), time.min),
        base_url=arguments.base_url,
        time_zone=arguments.time_zone,
        click_sheets=arguments.click_sheets,
        output_dir=arguments.output,
        activity_dir=arguments.activity,
        cms_suffix=arguments.cms_suffix,
        cms_dir=arguments.cms,
        responses_dir=arguments.responses,
        **{
            f"{source}_database": getattr(arguments, f"{source}_database")
            for source in DATABASES
        },
    )


def parse_query_parameters(
    assignments: Sequence[str], query: Callable
) -> dict[str, Any]:
    """Parse ``name=value`` pairs into extra query parameters, converting each to its annotated type."""
    types = {
        name: parameter.annotation
        for name, parameter in list(inspect.signature(query).parameters.items())[3:]
    }
    parameters = {}
    for name, _, text in (assignment.partition("=") for assignment in assignments):
        if name not in types:
            raise SystemExit(
                f"{query.__name__} has no parameter {name}; it has: {', '.join(types) or 'none'}"
            )
        parameters[name] = _parse_value(types[name], text)
    return parameters


def _parse_value(value_type: Any, text: str) -> Any:
    if get_origin(value_type) in (tuple, Sequence):
        return tuple(
            _parse_value(get_args(value_type)[0], part) for part in text.split(",")
        )
    value_type, *_ = get_args(value_type) or [value_type]
    if value_type is bool:
        return bool(json.loads(text.lower()))
    return (
        value_type.fromisoformat(text)
        if issubclass(value_type, date)
        else value_type(text)
    )


def _database(file: str) -> Database:
    return Database(**json.loads(Path(file).read_text(encoding="utf-8")))


def _get_spark_session() -> SparkSession:
    """Return a session that fails on missing input columns, so they don't reach published reports as nulls."""
    return build_session(config={CHECK_EVERY_READ: "true"})


def _list(arguments: argparse.Namespace) -> None:
    for title, entries in (
        ("Queries", discover_queries()),
        ("Streaming jobs", STREAM_JOBS),
    ):
        print(f"{title}:")
        for name, entry in entries.items():
            print(f"  {name:32}{inspect.getdoc(entry).splitlines()[0]}")


def _run(arguments: argparse.Namespace) -> None:
    query = discover_queries()[arguments.query]
    parameters = parse_query_parameters(arguments.set, query)
    result_df = query(
        _get_spark_session(), arguments.data, build_settings(arguments), **parameters
    )
    if arguments.save:
        result_df.write.parquet(arguments.save)
    else:
        result_df.show(truncate=40)


def _stream(arguments: argparse.Namespace) -> None:
    spark = _get_spark_session()
    job = STREAM_JOBS[arguments.job].from_settings(
        spark, arguments.data, build_settings(arguments)
    )
    job.start(
        read_table_stream(spark, arguments.feed, job.source_table), arguments.every
    ).awaitTermination()


def _locate(arguments: argparse.Namespace) -> None:
    for table, partitions in list_published_locations(
        _get_spark_session(), arguments.output
    ).items():
        for key, location in sorted(partitions.items()):
            print(table, ", ".join(key), location or "(empty)", sep="\t")


def _fetch(arguments: argparse.Namespace) -> None:
    copy_table(
        _get_spark_session(),
        arguments.database,
        arguments.source or arguments.table,
        arguments.data,
        arguments.table,
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command, exiting with a non-zero status on failure."""
    arguments = build_parser().parse_args(argv)
    arguments.command(arguments)
