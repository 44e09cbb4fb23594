"""Measure how well on-chain swaps were priced against an outside exchange."""

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fillgauge.catalog import discover_entry_points
from fillgauge.jobs.publishing import PUBLISHED, publish_days
from fillgauge.jobs.staging import stage_from_raw, stage_landed_files
from fillgauge.jobs.upkeep import purge
from fillgauge.periods import Period
from fillgauge.plans.pair import headline
from fillgauge.rules import WETH_USDC, Pair
from fillgauge.session import build_session
from fillgauge.sinks.database import Database
from fillgauge.sinks.warehouse import RAW_SWAPS, STAGING, Warehouse
from fillgauge.sources.tables import read_tables, stream_table
from fillgauge.streaming import quotes, swaps, ticks

# Entry point parameters exposed as CLI options. Timestamps without a time zone are treated as UTC.
OPTIONS = {
    "logical_time": {
        "type": datetime.fromisoformat,
        "help": "work on the day before this time; by default, yesterday",
    },
    "first_day": {"type": date.fromisoformat, "required": True},
    "last_day": {
        "type": date.fromisoformat,
        "required": True,
        "help": "this day is included",
    },
    "resume_as": {
        "help": "a name under which finished days are recorded, and skipped on the next start"
    },
    "start": {"type": datetime.fromisoformat, "required": True},
    "end": {
        "type": datetime.fromisoformat,
        "required": True,
        "help": "this time is excluded",
    },
    "cutoff": {
        "type": datetime.fromisoformat,
        "required": True,
        "help": "learn before this time, and predict from it",
    },
    "to_version": {
        "type": int,
        "default": len(RAW_SWAPS.revisions),
        "help": "by default, the newest",
    },
    "pair": {"type": Pair.parse, "default": WETH_USDC, "metavar": "BASE,QUOTE,SYMBOL"},
}

# Stream name -> (start function, streaming input tables, static input tables).
STREAMS = {
    "pages": (ticks.ingest_pages, ["tick_pages"], []),
    "minute_vwap": (ticks.track_minute_vwap, ["ticks"], []),
    "matches": (swaps.match_streams, ["swaps", "ticks"], ["markets"]),
    "daily_improvement": (swaps.track_daily_improvement, ["swaps"], ["ticks"]),
    "latest_prices": (quotes.track_latest_prices, ["feed_prices"], []),
    "feed_sessions": (quotes.track_feed_sessions, ["feed_prices"], []),
}


def _get_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return (
        Warehouse(spark, args.warehouse, args.prefix)
        if args.warehouse
        else Warehouse.scratch(spark)
    )


def _run_entry_point(
    function: Callable[..., DataFrame], spark: SparkSession, args: Namespace
) -> None:
    parameters = inspect.signature(function).parameters
    options = {name: getattr(args, name) for name in parameters if name in OPTIONS}
    if "warehouse" in parameters:
        options["warehouse"] = _get_warehouse(spark, args)
    result = function(spark, args.data, **options)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _stage_files(spark: SparkSession, args: Namespace) -> None:
    period = Period.if_given(args.first_day, args.last_day)
    stage_landed_files(
        spark, args.swaps, args.ticks, _get_warehouse(spark, args), args.pair, period
    )


def _rebuild_staging(spark: SparkSession, args: Namespace) -> None:
    stage_from_raw(
        _get_warehouse(spark, args),
        Period.of_days(args.first_day, args.last_day).days,
        args.pair,
    )


def _show_headline(spark: SparkSession, args: Namespace) -> None:
    _get_warehouse(spark, args).table(STAGING).read().agg(
        headline(pair=args.pair)
    ).show()


def _publish(spark: SparkSession, args: Namespace) -> None:
    for name in args.table or [STAGING.name]:
        publish_days(_get_warehouse(spark, args), Database(args.url), args.day, name)


def _purge(spark: SparkSession, args: Namespace) -> None:
    purge(_get_warehouse(spark, args), Period(args.start, args.end))


def _stream(spark: SparkSession, args: Namespace) -> None:
    start_query, streaming_tables, static_tables = STREAMS[args.name]
    streams = [
        stream_table(spark, f"{args.data}/{name}.parquet", name)
        for name in streaming_tables
    ]
    inputs = [*streams, *read_tables(spark, args.data, *static_tables)]
    start_query(
        _get_warehouse(spark, args), *inputs, every=args.every
    ).awaitTermination()


def _add_warehouse_options(command: ArgumentParser, required: bool) -> None:
    help_text = "the root folder of the warehouse" + (
        "" if required else "; without it, this is a dry run"
    )
    command.add_argument("--warehouse", required=required, help=help_text)
    command.add_argument(
        "--prefix",
        default="",
        help="what the names of its layers begin with in Spark's catalog",
    )


def _add_options(command: ArgumentParser, *names: str, optional: bool = False) -> None:
    for name in names:
        command.add_argument(
            "--" + name.replace("_", "-"),
            **OPTIONS[name] | ({"required": False} if optional else {}),
        )


def _add_entry_point_options(
    command: ArgumentParser, function: Callable[..., DataFrame]
) -> None:
    command.add_argument("--data", required=True, help="the folder of the input tables")
    command.add_argument(
        "--output",
        help="a new folder for the result as Parquet; else its first rows are shown",
    )
    for name, parameter in inspect.signature(function).parameters.items():
        if name in OPTIONS:
            _add_options(command, name, optional=parameter.default is None)
        elif name == "warehouse":
            _add_warehouse_options(command, required=False)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="fillgauge", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, summary: str, action: Callable[[SparkSession, Namespace], None]
    ) -> ArgumentParser:
        command = subparsers.add_parser(
            name, help=summary.replace("%", "%%"), description=summary
        )
        command.set_defaults(action=action, logical_time=datetime.now(UTC))
        return command

    for name, function in discover_entry_points().items():
        summary = inspect.getdoc(function).splitlines()[0]
        _add_entry_point_options(
            add_command(name, summary, partial(_run_entry_point, function)), function
        )

    stage = add_command(
        "stage_files",
        "Fill the staging table from landed CSV and JSON files.",
        _stage_files,
    )
    stage.add_argument("--swaps", required=True, help="the folder of CSV files")
    stage.add_argument(
        "--ticks",
        required=True,
        help="the folder of JSON files, with a subfolder per symbol",
    )
    _add_options(stage, "first_day", "last_day", "pair", optional=True)

    rebuild = add_command(
        "rebuild_staging",
        "Score a range of days again from the raw tables.",
        _rebuild_staging,
    )
    _add_options(rebuild, "first_day", "last_day", "pair")

    metric = add_command(
        "headline",
        "Show the weighted improvement of the staging table as it is.",
        _show_headline,
    )
    _add_options(metric, "pair")

    publish = add_command(
        "publish", "Copy days of warehouse tables to a SQL database.", _publish
    )
    publish.add_argument("--url", required=True, help="the JDBC URL of the database")
    publish.add_argument(
        "--day",
        type=date.fromisoformat,
        action="append",
        help="a day to publish; by default all",
    )
    publish.add_argument(
        "--table",
        choices=PUBLISHED,
        action="append",
        help="a table to publish; by default staging",
    )

    delete = add_command(
        "purge", "Delete a stretch of time from the raw and staging tables.", _purge
    )
    _add_options(delete, "start", "end")

    stream = add_command(
        "stream",
        "Keep live tables current while files land in the input tables.",
        _stream,
    )
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--data",
        required=True,
        help="the folder of the input tables, which must be folders too",
    )
    stream.add_argument(
        "--every",
        help="the time between batches, such as '1 minute'; else it ends when caught up",
    )

    for command in (stage, rebuild, metric, publish, delete, stream):
        _add_warehouse_options(command, required=True)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    args.action(SparkSession.getActiveSession() or build_session(), args)
