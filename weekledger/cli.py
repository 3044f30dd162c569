"""The command line: refresh a warehouse, run any plan, follow streams, or query with SQL."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from weekledger.period import DEFAULT_FIRST_WEEK_ID, ReportPeriod
from weekledger.plans import all_plans
from weekledger.plans.loads import raw_log_archive
from weekledger.refresh import refresh_warehouse
from weekledger.session import build_session
from weekledger.sources import schemas
from weekledger.sources.exports import EXPORT_FORMATS, export
from weekledger.sources.folders import require_folder
from weekledger.streaming.facts import LiveFacts
from weekledger.streaming.jobs import facts_stream
from weekledger.streaming.runner import read_parquet_stream
from weekledger.warehouse.events import compact_clean_events
from weekledger.warehouse.layout import Warehouse


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, plan in all_plans().items():
            print(f"{name:32} {inspect.getdoc(plan).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("weekledger").setLevel(logging.INFO)
    _output_result(args.action(build_session(args.master), args), args)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run all loads from the landed files on, and store the weekly review."""
    return refresh_warehouse(
        spark, args.input, args.warehouse, _get_report_period(args)
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run one plan on a warehouse, or straight on an input folder."""
    plan = all_plans()[args.plan]
    plan_kwargs = (
        {"period": _get_report_period(args)}
        if "period" in inspect.signature(plan).parameters
        else {}
    )
    return plan(
        spark,
        _open_existing_warehouse(spark, args) if args.warehouse else args.input,
        **plan_kwargs,
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Keep the clean events, latest readings and weekly facts current from arriving raw rows."""
    facts = LiveFacts(Warehouse(spark, args.warehouse))
    events = read_parquet_stream(
        spark, args.events, schemas.RAW_EVENTS, args.batch_bytes
    )
    readings = read_parquet_stream(spark, args.loc, schemas.RAW_LOC, args.batch_bytes)
    job = facts_stream(events, readings, facts)
    if args.every:
        job.start(args.every).awaitTermination()
    else:
        job.catch_up()
    return facts.read(_get_report_period(args))


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run Spark SQL over the warehouse's tables."""
    _open_existing_warehouse(spark, args).create_views()
    return spark.sql(args.statement)


def _compact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rewrite the clean events in large files, and list the folders that may then be expired."""
    table = _open_existing_warehouse(spark, args).clean_events
    compact_clean_events(table)
    return spark.createDataFrame(
        [(path,) for path in table.superseded_folders()], "folder string"
    )


def _archive(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Move old rows of the raw logs to the archive, and count what is where."""
    return raw_log_archive(
        spark, _open_existing_warehouse(spark, args), cutoff=args.before
    )


def _open_existing_warehouse(
    spark: SparkSession, args: argparse.Namespace
) -> Warehouse:
    """Open the warehouse after checking that the given folders exist.

    A mistyped path would otherwise be read as an empty folder and produce all-zero reports.
    """
    for folder in filter(None, (args.warehouse, args.input)):
        require_folder(spark, folder)
    return Warehouse(spark, args.warehouse, args.input)


def _get_report_period(args: argparse.Namespace) -> ReportPeriod:
    return ReportPeriod(args.as_of, args.first_week)


def _output_result(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        export(result, args.output, args.format)
    else:
        result.show(args.show, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="weekledger", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the plans.")

    def add_command(
        name: str, action: Callable, required: Sequence[str]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        _add_shared_options(subparser, required)
        return subparser

    add_command("refresh", _refresh, ["input", "warehouse"])
    add_command("run", _run, ["input"]).add_argument(
        "plan", choices=all_plans(), metavar="PLAN"
    )
    add_command("sql", _sql, ["input", "warehouse"]).add_argument("statement")
    add_command("compact", _compact, ["warehouse"])
    add_archive_option = add_command(
        "archive", _archive, ["input", "warehouse"]
    ).add_argument
    add_archive_option(
        "--before",
        required=True,
        type=date.fromisoformat,
        help="rows ingested earlier move",
    )
    add_stream_option = add_command("stream", _stream, ["warehouse"]).add_argument
    add_stream_option(
        "--events",
        required=True,
        help="folder in which Parquet files of raw events appear",
    )
    add_stream_option(
        "--loc",
        required=True,
        help="folder in which Parquet files of raw readings appear",
    )
    add_stream_option(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    add_stream_option(
        "--batch-bytes", type=int, help="about the most input per folder and batch"
    )
    return parser


def _add_shared_options(
    parser: argparse.ArgumentParser, required: Sequence[str]
) -> None:
    add_option = parser.add_argument
    add_option(
        "--input",
        required="input" in required,
        help="folder of landed files and raw history",
    )
    add_option(
        "--warehouse",
        required="warehouse" in required,
        help="folder of the stored tables",
    )
    add_option(
        "--as-of", type=date.fromisoformat, default=date.today(), help="default: today"
    )
    add_option(
        "--first-week",
        type=int,
        default=DEFAULT_FIRST_WEEK_ID,
        help="default: %(default)s",
    )
    add_option(
        "--output", help="write the result to this new folder instead of showing it"
    )
    add_option(
        "--format", choices=EXPORT_FORMATS, default="parquet", help="format of --output"
    )
    add_option(
        "--show", type=int, default=20, help="rows to show; default: %(default)s"
    )
    add_option("--master", help="Spark master; default: that of the environment")
