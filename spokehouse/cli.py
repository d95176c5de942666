"""The command line: ``python -m spokehouse COMMAND``, or ``spark-submit spokehouse/__main__.py COMMAND``."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from spokehouse import commands
from spokehouse.errors import ConcurrentWrite, LoadRefused, MissingTable
from spokehouse.functions.dates import DAY_NAMES, FRIDAY_SATURDAY
from spokehouse.model.operational import OPERATIONAL_TABLES
from spokehouse.model.table import Table
from spokehouse.model.warehouse import RENTABLE_STATUSES, REPORT_YEAR
from spokehouse.plans.facts import MatchRule
from spokehouse.queries.catalog import all_queries, describe_queries
from spokehouse.session import build_session, local_shuffle_partitions

PREVIEW_ROWS = 50


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, and write or preview the table that it gives. Returns the exit code."""
    args = build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    with local_shuffle_partitions(spark):
        try:
            result = args.action(spark, args)
        except (
            LoadRefused,
            ConcurrentWrite,
            MissingTable,
            FileNotFoundError,
        ) as problem:
            print(f"spokehouse: {problem}", file=sys.stderr)
            return 1
        if args.output:
            result.write.parquet(args.output)
        else:
            result.show(PREVIEW_ROWS, truncate=False)
    return 0


def build_parser() -> argparse.ArgumentParser:
    """One subcommand per function in ``commands``, which also supplies its help text."""
    parser = argparse.ArgumentParser(
        prog="spokehouse", description="Load and query the bicycle-hire warehouse."
    )
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")
    operational_tables = [table.name for table in OPERATIONAL_TABLES]

    def command(
        action: Callable, *option_groups: Callable, **layout
    ) -> argparse.ArgumentParser:
        added = subcommands.add_parser(
            action.__name__, help=action.__doc__, description=action.__doc__, **layout
        )
        for add_options in option_groups:
            add_options(added)
        added.add_argument(
            "--output",
            help="new folder for the whole result as Parquet, instead of a preview",
        )
        added.set_defaults(action=action)
        return added

    command(commands.create, _store)
    choice_of_files = command(
        commands.ingest, _store, _uploads
    ).add_mutually_exclusive_group()
    choice_of_files.add_argument(
        "--tables",
        nargs="+",
        choices=operational_tables,
        help="load only these subfolders",
    )
    choice_of_files.add_argument(
        "--files",
        nargs="+",
        type=_named_file,
        metavar="TABLE=NAME",
        help="load a flat folder; NAME may hold a *",
    )
    command(commands.quarantine, _store).add_argument(
        "--exports", help="load these first; otherwise only release"
    )
    command(commands.snapshot, _store, _source)
    command(commands.refresh, _store, _source, _load)
    command(commands.run, _store, _uploads, _year)
    command(commands.payments, _store, _source, _weekend)

    command(commands.backfill, _store, _source, _load)
    command(commands.merge, _store, _exports, _load).add_argument(
        "target", choices=commands.MERGES
    )
    command(commands.dedupe, _store)
    deleting = command(commands.delete, _store)
    deleting.add_argument("table", choices=commands.TABLES)
    deleting.add_argument(
        "--where", required=True, help="SQL condition on the table's rows"
    )
    command(commands.compact, _store).add_argument(
        "table", help="any table of the store"
    )

    streaming = command(commands.stream, _store, _interval, _load)
    streaming.add_argument("job", choices=commands.STREAMS)
    streaming.add_argument(
        "--feeds",
        required=True,
        help="folder with one subfolder of Parquet files per table",
    )
    command(commands.watch, _store, _uploads, _interval).add_argument(
        "table", choices=commands.WATCHABLE
    )

    reporting = command(commands.report, _store, _year)
    reporting.add_argument("subject", choices=commands.REPORTS)
    reporting.add_argument("--quarters", type=int, nargs="+", choices=range(1, 5))
    reporting.add_argument("--stations", nargs="+")
    command(commands.sql, _store).add_argument("statement")
    exporting = command(commands.export, _store, _target)
    exporting.add_argument(
        "--tables", nargs="+", help="default: the five dimensions and two facts"
    )
    querying = command(
        commands.query,
        _exports,
        epilog=describe_queries(),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    querying.add_argument(
        "name",
        choices=all_queries(),
        metavar="NAME",
        help="one of the queries listed below",
    )
    return parser


def _named_file(text: str) -> tuple[str, Table]:
    table_name, _, file_name = text.partition("=")
    for table in OPERATIONAL_TABLES:
        if table.name == table_name and file_name:
            return file_name, table
    raise argparse.ArgumentTypeError(
        f"{text} is not an operational table, an equals sign and a file name"
    )


def _store(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--store", required=True, help="folder or URI of the stored tables"
    )


def _uploads(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--uploads",
        required=True,
        help="folder with one subfolder of CSV files per table",
    )


def _exports(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--exports", required=True, help="folder with one <table>.parquet per table"
    )


def _year(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--year", type=int, default=REPORT_YEAR, help="default: %(default)s"
    )


def _interval(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--every",
        help="keep running at this interval, such as '1 minute', instead of catching up",
    )


def _source(parser: argparse.ArgumentParser) -> None:
    origin = parser.add_mutually_exclusive_group()
    origin.add_argument(
        "--exports",
        help="read a folder of Parquet exports instead of the store's operational tables",
    )
    origin.add_argument(
        "--jdbc",
        type=Path,
        help="read a database, given a JSON file with its url, options and names",
    )
    parser.add_argument(
        "--immutable",
        action="store_true",
        help="exports only ever gain files, so read them in place",
    )


def _target(parser: argparse.ArgumentParser) -> None:
    target = parser.add_mutually_exclusive_group(required=True)
    target.add_argument(
        "--parquet", help="folder that gets one <table>.parquet per table"
    )
    target.add_argument(
        "--csv", help="folder that gets one subfolder of CSV files per table"
    )
    target.add_argument(
        "--jdbc",
        type=Path,
        help="JSON file that describes the database which gets the tables",
    )


def _weekend(parser: argparse.ArgumentParser) -> None:
    meaning = (
        "the days that new calendar rows mark as the weekend (default: Friday Saturday)"
    )
    parser.add_argument(
        "--weekend",
        nargs="+",
        choices=DAY_NAMES,
        default=FRIDAY_SATURDAY,
        metavar="DAY",
        help=meaning,
    )


def _load(parser: argparse.ArgumentParser) -> None:
    _weekend(parser)
    load = parser.add_argument_group("what the facts take in")
    load.add_argument(
        "--years",
        type=int,
        nargs="+",
        default=[REPORT_YEAR],
        help="default: %(default)s",
    )
    load.add_argument(
        "--statuses",
        nargs="+",
        default=RENTABLE_STATUSES,
        help="bike statuses whose rentals count",
    )
    load.add_argument(
        "--load-date",
        type=date.fromisoformat,
        default=date.today(),
        help="default: today",
    )
    load.add_argument(
        "--strict",
        action="store_true",
        help="refuse over-long texts and repeated emails or locations",
    )
    load.add_argument(
        "--match-rule",
        type=MatchRule,
        choices=list(MatchRule),
        default=MatchRule.EXACT,
        help="how a refresh recognises stored facts (default: %(default)s)",
    )
