"""The command line: ``python -m ranktide <command> --help`` describes each command."""

import logging
import sys
from argparse import ArgumentParser, ArgumentTypeError, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from decimal import Decimal, InvalidOperation

from ranktide import commands, plans
from ranktide.errors import RanktideError
from ranktide.jobs.reporting import REPORTS
from ranktide.jobs.storage import DEFAULT_EXPORT_PATH
from ranktide.operators.diff import DUPLICATE_RULES, SORT_FIELDS, DiffOptions
from ranktide.session import build_session, build_local_session

PATH_OPTIONS = {
    "config": "store config: a YAML or JSON file, or a Parquet table",
    "facts": "Parquet table of daily search facts",
    "runs": "Parquet table of runs",
    "errors": "Parquet table of failed lookups",
    "responses": "Parquet table of the search service's stored answers",
    "history": "Parquet table of the ranking history",
    "usage": "Parquet table of calls per day",
    "quarantine": "folder for snapshot lines that cannot be used",
    "input": "folder in which Parquet files arrive",
    "data": "folder with one <table>.parquet per input table",
    "out": "folder to write to",
    "misses": "write the entries that failed or had no data to this folder",
    "csv": "write the result to this folder instead of printing it",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("ranktide").setLevel(
        logging.INFO if args.progress else logging.WARNING
    )
    spark = build_local_session(args.local) if args.local else build_session()
    try:
        args.command(spark, args)
    except RanktideError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def build_parser() -> ArgumentParser:
    """The parser for all commands."""
    parser = ArgumentParser(
        prog="ranktide", description="Search-rank tracking on Spark."
    )
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine alone"
    )
    parser.add_argument(
        "--rows", type=int, help="print only so many rows of each result"
    )
    parser.add_argument(
        "--progress", action="store_true", help="log the steps of long jobs"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable, needs: str, may_have: str = "", epilog: str = ""
    ) -> ArgumentParser:
        """Add a command with the ``PATH_OPTIONS`` that it needs and those it may have."""
        own = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
            epilog=epilog,
            formatter_class=RawDescriptionHelpFormatter,
        )
        own.set_defaults(command=command)
        for name in f"{needs} {may_have}".split():
            own.add_argument(
                f"--{name}",
                required=name in needs.split(),
                metavar="PATH",
                help=PATH_OPTIONS[name],
            )
        return own

    add(commands.watchlist, "config", "out csv")
    _build_run_parser(add(commands.collect, "config facts out", "errors misses"))
    _build_diff_parser(
        _build_run_parser(
            add(commands.routine, "config facts history", "errors misses csv")
        )
    )
    _build_run_parser(add(commands.resume, "config facts responses out"))
    add(commands.backfill, "config facts runs out", "errors")
    add(commands.snapshot_responses, "responses out")

    diff = _build_diff_parser(add(commands.diff, "", "history csv"))
    diff.add_argument(
        "old", nargs="?", default=".", help="old snapshot, or a folder of snapshots"
    )
    diff.add_argument("new", nargs="?", help="new snapshot")
    diff.add_argument(
        "--duplicates",
        choices=DUPLICATE_RULES,
        default=DiffOptions.duplicates,
        help="which of a series' records count if a rerun wrote it again",
    )

    compare = add(commands.compare, "", "csv")
    compare.add_argument("old", help="old snapshot")
    compare.add_argument("new", help="new snapshot")

    menu = "\n".join(f"{number}  {report.name}" for number, report in REPORTS.items())
    report = add(commands.report, "history", "usage config out", epilog=menu)
    report.add_argument(
        "numbers", nargs="*", type=int, help="reports to run; by default all"
    )
    report.add_argument("--pattern", help="for keyword_trends; _ and %% are wildcards")
    report.add_argument(
        "--today", type=date.fromisoformat, default=datetime.now(UTC).date()
    )

    history = add(commands.history, "history", "csv")
    history.add_argument("--domain")
    history.add_argument("--keyword")
    history.add_argument(
        "--by-date", action="store_true", help="show dates instead of times"
    )

    add(commands.export, "history").add_argument(
        "path", nargs="?", default=DEFAULT_EXPORT_PATH
    )

    load = add(commands.load_history, "history quarantine")
    load.add_argument(
        "--merge", action="store_true", help="keep one row per series and day"
    )
    for reader in (
        load,
        add(commands.catalog, "", "csv"),
        add(commands.upgrade_snapshots, "out"),
    ):
        reader.add_argument("snapshots", nargs="+", help="snapshot files or folders")

    ingest = add(commands.ingest_facts, "facts out")
    ingest.add_argument(
        "--delivery", help="name of this input; loading a name again replaces it"
    )
    add(commands.update_usage, "responses usage")

    stream = add(commands.stream, "input out", "config runs")
    stream.add_argument("table", choices=commands.LIVE_TABLES)
    stream.add_argument(
        "--every", help="keep running with this trigger, such as '1 minute'"
    )
    stream.add_argument("--files-per-batch", type=int)

    catalog = plans.catalog()
    menu = "\n".join(f"{name}\n    {plan.__doc__}" for name, plan in catalog.items())
    query = add(commands.query, "data", "csv", epilog=menu)
    query.add_argument(
        "name", choices=catalog, metavar="name", help="one of the plans below"
    )
    return parser


def _build_run_parser(parser: ArgumentParser) -> ArgumentParser:
    which = parser.add_mutually_exclusive_group()
    which.add_argument(
        "--runs", metavar="PATH", help="take the newest run of this Parquet table"
    )
    which.add_argument(
        "--at", type=datetime.fromisoformat, help="start of the run; by default now"
    )
    parser.add_argument("--run-id", type=int, help="id of a run that is given by time")
    return parser


def _build_diff_parser(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument(
        "-n",
        "--min-change",
        type=_places,
        default=DiffOptions.min_change,
        help="hide smaller moves (default: %(default)s)",
    )
    parser.add_argument(
        "-s", "--sort", dest="sort_by", choices=SORT_FIELDS, default=DiffOptions.sort_by
    )
    parser.add_argument("-d", "--domain", help="only this store")
    parser.add_argument(
        "-v", "--verbose", action="store_true", help="show every keyword"
    )
    return parser


def _places(text: str) -> Decimal:
    try:
        return Decimal(text)
    except InvalidOperation:
        raise ArgumentTypeError(f"not a number: {text!r}") from None
