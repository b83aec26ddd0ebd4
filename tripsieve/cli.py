"""The command line: a subcommand for each job on the trip tables, and any query by name."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from tripsieve import commands
from tripsieve.queries import available_queries
from tripsieve.runtime import start_session
from tripsieve.spec import Period
from tripsieve.trips import EXPECTED_PERIOD, REPORTED_MONTH, TRIPS


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one command, in the given session or a new one, and return its exit status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    if options.command == "queries":
        for name, query in available_queries().items():
            print(f"{name}: {query.__doc__.splitlines()[0]}")
        return 0
    spark = spark or start_session(f"tripsieve {options.command}", dict(options.conf))
    return options.action(commands.Invocation(spark, options)) or 0


def _pair(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} has no '='")
    return key, value


def _month(text: str) -> Period:
    first = datetime.strptime(text, "%Y-%m")
    return Period.month(first.year, first.month)


_KEY_VALUE_ARG = {"type": _pair, "action": "append", "default": []}
_DATETIME_ARG = {"type": datetime.fromisoformat, "metavar": "DATE"}
_MONTH_ARG = {"type": _month, "metavar": "YYYY-MM"}


def _table_options(parser: argparse.ArgumentParser) -> None:
    option = parser.add_argument
    rules = [rule.name for rule in TRIPS.rules]
    option("--namespace", required=True, help="where the tables are; created if absent")
    option("--location", help="the folder of a new namespace")
    option("--run-id", help="the run's id; random by default")
    option(
        "--start",
        default=EXPECTED_PERIOD.start,
        help="start of the period",
        **_DATETIME_ARG,
    )
    option(
        "--end",
        default=EXPECTED_PERIOD.end,
        help="its end, which is not included",
        **_DATETIME_ARG,
    )
    option(
        "--hourly-month",
        default=REPORTED_MONTH,
        help="the month of hourly Gold",
        **_MONTH_ARG,
    )
    option("--finite", action="store_true", help="also reject NaN and infinite numbers")
    option(
        "--waive",
        action="append",
        default=[],
        choices=rules,
        metavar="RULE",
        help="skip it",
    )


def _landing_options(parser: argparse.ArgumentParser) -> None:
    option = parser.add_argument
    option(
        "--column",
        metavar="NAME=STORED",
        help="what the files call a column",
        **_KEY_VALUE_ARG,
    )
    place = parser.add_mutually_exclusive_group(required=True)
    place.add_argument("--landing", help="the folder in which files land")
    place.add_argument(
        "--landing-table", help="Parquet with file_name, landed_at and content"
    )
    feeds = parser.add_mutually_exclusive_group(required=True)
    feeds.add_argument(
        "--feed", metavar="NAME=BASE_URL", help="a feed to expect", **_KEY_VALUE_ARG
    )
    feeds.add_argument("--feed-table", help="Parquet with feed and base_url")


def _gate_options(parser: argparse.ArgumentParser) -> None:
    option = parser.add_argument
    option(
        "--require-all",
        action="store_true",
        help="load nothing if any feed is incomplete",
    )
    option(
        "--changed-only",
        action="store_true",
        help="skip the files that Bronze already holds",
    )


def _republished_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--republished", required=True, help="Parquet with the new versions' rows"
    )


def _output_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--rows", type=int, default=50, help="how many rows to show")
    parser.add_argument(
        "--output", help="a new folder to write the whole result to instead"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tripsieve", description=__doc__)
    subcommands = parser.add_subparsers(dest="command", required=True)

    def command(action, *option_sets):
        added = subcommands.add_parser(action.__name__, help=action.__doc__)
        added.set_defaults(action=action, column=[])
        added.add_argument(
            "--conf", metavar="KEY=VALUE", help="a Spark setting", **_KEY_VALUE_ARG
        )
        for add_options in option_sets:
            add_options(added)
        return added.add_argument

    command(commands.refresh, _table_options, _landing_options, _gate_options)
    command(commands.ingest, _table_options, _landing_options, _gate_options)

    option = command(commands.silver, _table_options)
    option(
        "--bronze",
        default="bronze",
        help="the table to validate; NAMESPACE.TABLE if elsewhere",
    )
    option("--history", action="store_true", help="also keep this run's metrics")
    option(
        "--rule-table",
        help="Parquet with the rules to use instead of the standard ones",
    )
    option("--rule-target", default="bronze", help="the target_table of those rules")

    command(commands.gold, _table_options)
    command(commands.resume, _table_options)
    command(commands.republish, _table_options, _republished_options)

    option = command(commands.backfill, _table_options, _republished_options)
    option("--month", required=True, help="the month to rebuild", **_MONTH_ARG)

    command(commands.replay, _table_options)

    option = command(commands.stream, _table_options, _landing_options)
    option("--interval", help="such as '5 minutes'; by default, catch up and end")

    option = command(commands.expect, _table_options)
    option("--rule-table", required=True, help="Parquet with the rules to check")

    option = command(commands.promote, _table_options)
    option(
        "--staging",
        required=True,
        help="the namespace in which the delivery was refreshed",
    )
    option(
        "--least-volume",
        type=float,
        default=0.5,
        help="share of its rows a file must keep",
    )
    option(
        "--most-rejected",
        type=float,
        default=0.1,
        help="share of a feed's rows that may fail",
    )

    option = command(commands.lineage, _table_options, _output_options)
    option("of", choices=["months", "rows", "loads", "changes"], help="what to trace")
    option("--table", default="bronze", help="the table whose rows or loads to trace")

    command(commands.check, _table_options)
    command(commands.alerts, _table_options)
    command(commands.show, _table_options)
    command(commands.superseded, _table_options, _output_options)

    option = command(commands.query, _output_options)
    option("name", choices=available_queries(), metavar="name")
    option("data_dir", help="the folder of input tables")

    subcommands.add_parser("queries", help="List the ready-made queries.")
    return parser
