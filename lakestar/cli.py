"""Build, test and query the warehouse.

The exit status is 1 if a data test or the freshness check ends in an error, and 2 if a command cannot be run.
"""

import logging
from argparse import ArgumentParser
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

from lakestar import commands
from lakestar.operators.checks import ERROR, ERROR_AFTER_HOURS, WARN_AFTER_HOURS
from lakestar.plans.build import BUILD_STEPS
from lakestar.plans.reports.dashboard import REPORTS
from lakestar.plans.staging import MIN_DOWNLOADS
from lakestar.queries.index import QUERIES
from lakestar.session import build_session, build_local_session
from lakestar.sources.files import BATCH_BYTES
from lakestar.sources.inputs import FEEDS


def _add_input_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--inputs",
        required=True,
        help="folder that holds each input table as <name>.parquet",
    )


def _add_landing_args(parser: ArgumentParser) -> None:
    parser.add_argument("--landing", required=True, help="root of the landing zone")


def _add_warehouse_args(parser: ArgumentParser) -> None:
    parser.add_argument("--warehouse", required=True, help="root of the warehouse")


def _add_run_time_args(parser: ArgumentParser) -> None:
    now = datetime.now(UTC)
    parser.add_argument(
        "--at",
        type=datetime.fromisoformat,
        default=now,
        help="run time, UTC unless stated (now)",
    )


def _add_rule_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--task-categories", metavar="CSV", help="task lookup (the stored one)"
    )
    parser.add_argument(
        "--major-labs",
        metavar="CSV",
        help="accounts that count as major labs (the stored ones)",
    )
    parser.add_argument(
        "--min-downloads",
        type=int,
        default=MIN_DOWNLOADS,
        help="threshold of staging (%(default)s)",
    )
    parser.add_argument(
        "--keep-departed",
        action="store_true",
        help="leave what drops out of staging in dimensions",
    )
    _add_dimension_args(parser)


def _add_dimension_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--all-dimensions",
        action="store_true",
        help="also test the fact's author, task and date keys",
    )


def _add_violation_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--violations",
        action="store_true",
        help="give the failing rows instead of their numbers",
    )


def _add_date_range_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--days",
        nargs=2,
        type=date.fromisoformat,
        metavar=("FIRST", "LAST"),
        help="only these days",
    )


def _add_trigger_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, e.g. '10 minutes' (catch up and stop)",
    )
    parser.add_argument(
        "--batch-bytes",
        type=int,
        default=BATCH_BYTES,
        help="input per batch (%(default)s)",
    )


def _add_output_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        help="write the whole result as Parquet to this new folder instead of showing it",
    )
    parser.add_argument(
        "--rows", type=int, default=30, help="rows to show (%(default)s)"
    )


def _add_selection_args(parser: ArgumentParser) -> None:
    parser.add_argument("--feeds", nargs="+", choices=FEEDS, default=FEEDS)
    limit_group = parser.add_mutually_exclusive_group()
    limit_group.add_argument(
        "--limit", type=int, help="entries per feed (1,000 models and 500 datasets)"
    )
    limit_group.add_argument(
        "--all", action="store_true", help="sweep the whole catalogue"
    )
    parser.add_argument("--sort-by", default="downloads", metavar="COLUMN")
    parser.add_argument("--ascending", action="store_false", dest="descending")
    parser.add_argument("--tag", help="take only entries with this tag")


def build_parser() -> ArgumentParser:
    """Build the CLI argument parser. Each subcommand stores its handler in ``run``."""
    parser = ArgumentParser(prog="lakestar", description=__doc__)
    parser.add_argument(
        "--cores",
        type=int,
        help="run on this machine with so many cores; omit under spark-submit",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *option_groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    add_command(
        "day",
        commands.day,
        _add_input_args,
        _add_landing_args,
        _add_warehouse_args,
        _add_run_time_args,
        _add_rule_args,
    )
    add_command("adopt", commands.adopt, _add_input_args, _add_warehouse_args)
    add_command(
        "ingest",
        commands.ingest,
        _add_input_args,
        _add_landing_args,
        _add_run_time_args,
        _add_selection_args,
    )
    add_command(
        "load",
        commands.load,
        _add_landing_args,
        _add_warehouse_args,
        _add_run_time_args,
        _add_date_range_args,
        _add_output_args,
    )
    add_command(
        "watch",
        commands.watch,
        _add_landing_args,
        _add_warehouse_args,
        _add_trigger_args,
    )

    build = add_command(
        "build",
        commands.build_warehouse,
        _add_warehouse_args,
        _add_run_time_args,
        _add_rule_args,
    )
    build.add_argument(
        "--full-refresh",
        action="store_true",
        help="reread all raw rows and start the fact over",
    )
    build.add_argument(
        "--only",
        nargs="+",
        choices=BUILD_STEPS,
        help="run just these steps, without the tests",
    )

    publish = add_command(
        "publish",
        commands.publish,
        _add_warehouse_args,
        _add_run_time_args,
        _add_rule_args,
    )
    publish.add_argument(
        "--live", required=True, help="root of the warehouse that dashboards read"
    )

    add_command(
        "daily-fact", commands.daily_fact, _add_warehouse_args, _add_date_range_args
    )

    archive = add_command("archive", commands.archive, _add_warehouse_args)
    archive.add_argument(
        "--before",
        type=datetime.fromisoformat,
        required=True,
        help="cut-off of the load time",
    )

    retract = add_command(
        "retract",
        commands.retract,
        _add_warehouse_args,
        _add_run_time_args,
        _add_output_args,
    )
    retract.add_argument(
        "paths", nargs="+", help="landed files, or folders that end in a slash"
    )

    replay = add_command("replay-history", commands.replay_history, _add_warehouse_args)
    replay.add_argument(
        "--tracked",
        nargs="+",
        default=["downloads_count"],
        help="columns whose changes open versions",
    )

    test = add_command(
        "test",
        commands.run_tests,
        _add_warehouse_args,
        _add_run_time_args,
        _add_dimension_args,
        _add_violation_args,
        _add_output_args,
    )
    test.add_argument("--layers", nargs="+", choices=("staging", "marts"), default=[])
    test.add_argument("--tables", nargs="+", default=[])
    test.add_argument(
        "--kinds",
        nargs="+",
        default=[],
        help="such as not_null, unique or relationships",
    )

    add_command(
        "integrity",
        commands.integrity,
        _add_warehouse_args,
        _add_violation_args,
        _add_output_args,
    )

    freshness = add_command(
        "freshness",
        commands.freshness,
        _add_warehouse_args,
        _add_run_time_args,
        _add_output_args,
    )
    freshness.add_argument(
        "--warn-after", type=float, default=WARN_AFTER_HOURS, metavar="HOURS"
    )
    freshness.add_argument(
        "--error-after", type=float, default=ERROR_AFTER_HOURS, metavar="HOURS"
    )

    stream = add_command(
        "stream",
        commands.stream,
        _add_warehouse_args,
        _add_trigger_args,
        _add_output_args,
    )
    stream.add_argument("job", choices=commands.STREAM_JOBS)
    stream.add_argument("--source", required=True, help="folder to watch")

    add_command(
        "report", commands.report, _add_warehouse_args, _add_output_args
    ).add_argument("name", choices=REPORTS)
    add_command(
        "sql", commands.sql, _add_warehouse_args, _add_output_args
    ).add_argument("statement")
    add_command("tables", commands.list_tables, _add_warehouse_args, _add_output_args)
    add_command("compact", commands.compact, _add_warehouse_args).add_argument("table")
    add_command(
        "query", commands.query, _add_input_args, _add_output_args
    ).add_argument("name", choices=QUERIES)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command, reusing ``spark`` if provided, and return the exit status."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("lakestar").setLevel(logging.INFO)
    spark = spark or (
        build_local_session(options.cores) if options.cores else build_session()
    )
    try:
        return 1 if options.run(spark, options) == ERROR else 0
    except (FileNotFoundError, FileExistsError, ValueError) as exc:
        logging.getLogger(__name__).error("%s", exc)
        return 2
