"""CLI command handlers. Each reads its inputs, calls a job or operator, and outputs the result."""

import logging
from argparse import Namespace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ranktide import plans
from ranktide.errors import InvalidInputError
from ranktide.functions.display import format_decimal
from ranktide.jobs import collect as collector
from ranktide.jobs import comparison, reporting, storage
from ranktide.operators import checks, reports
from ranktide.operators import compare as by_keyword
from ranktide.operators import diff as by_series
from ranktide.operators.records import build_file_catalog
from ranktide.operators.runs import newest_run, create_single_run
from ranktide.operators.watchlist import (
    find_multiline_entries,
    count_watchlist_keywords,
    validate_watchlist,
)
from ranktide.printing import print_table
from ranktide.sources import files
from ranktide.sources.config import read_config
from ranktide.sources.csv_files import write_csv
from ranktide.sources.snapshots import read_snapshot_lines
from ranktide.sources.tables import read_path, stream_path
from ranktide.streaming.facts import PeriodFigures
from ranktide.streaming.lookups import ErrorBursts, FailureRecoveries, QuotaUsage
from ranktide.streaming.rankings import CurrentPositions, MoveAlerts
from ranktide.streaming.snapshots import LiveHistory
from ranktide.workspace import materialize

log = logging.getLogger(__name__)

LIVE_TABLES = {
    "period-figures": PeriodFigures,
    "history": LiveHistory,
    "current-positions": CurrentPositions,
    "move-alerts": MoveAlerts,
    "quota-usage": QuotaUsage,
    "error-bursts": ErrorBursts,
    "failure-recoveries": FailureRecoveries,
}


def watchlist(spark: SparkSession, args: Namespace) -> None:
    """Count the config's keywords, validate it and optionally write it as a flat table."""
    config = read_config(spark, args.config)
    _show(count_watchlist_keywords(config).orderBy("store_id"), args)
    problems = validate_watchlist(config).union(find_multiline_entries(config))
    _write_or_print(problems.orderBy("store_id", "keyword_no", "problem"), args)
    if args.out:
        storage.load_watchlist(config, args.out)


def collect(spark: SparkSession, args: Namespace) -> None:
    """Check the watchlist and append the results to the daily CSV snapshot."""
    config, facts, errors = _read_collector_inputs(spark, args)
    run = _build_run(spark, args)
    if multiline_count := find_multiline_entries(config).count():
        log.warning(
            "%d entries have a line break, so their rows cannot be read back",
            multiline_count,
        )
    _print_run_summary(
        collector.collect_snapshot(config, facts, run, args.out, errors), args
    )


def routine(spark: SparkSession, args: Namespace) -> None:
    """Check the watchlist, add the run to the history and show what changed since the last run."""
    config, facts, errors = _read_collector_inputs(spark, args)
    table = storage.history_table(spark, args.history)
    options = _build_diff_options(args)
    run = _build_run(spark, args)
    outcomes = materialize(checks.check_keywords(config, facts, run, errors))
    changes = materialize(collector.store_and_compare(outcomes, run, table, options))
    storage.write_last_check_markers(table)
    _print_run_summary(outcomes, args)
    _output_changes(by_series.list_changes(changes, options), args)
    _show(by_series.summarise_changes(changes), args)


def resume(spark: SparkSession, args: Namespace) -> None:
    """Resume an interrupted run from its stored responses, looking up only missing entries."""
    config, facts, _ = _read_collector_inputs(spark, args)
    responses = read_path(spark, args.responses, "lookup_responses")
    results = collector.resume_run(
        config, facts, _build_run(spark, args), responses, args.out
    )
    _show(results.groupBy("source", "status").count().orderBy("source", "status"), args)


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill the history for all past runs. A restart resumes where the job stopped."""
    config, facts, errors = _read_collector_inputs(spark, args)
    runs = read_path(spark, args.runs, "check_runs")
    outcomes = collector.backfill(config, facts, runs, args.out, errors)
    _show(outcomes.groupBy("status").count().orderBy("status"), args)


def snapshot_responses(spark: SparkSession, args: Namespace) -> None:
    """Append stored search service responses to the daily CSV snapshots."""
    responses = read_path(spark, args.responses, "lookup_responses")
    print(collector.RunCounts.of(collector.snapshot_responses(responses, args.out)))


def diff(spark: SparkSession, args: Namespace) -> None:
    """Compare two snapshots by series. Defaults to the latest two in a directory."""
    if args.history:
        args.duplicates = "newest"
        runs = by_series.last_two_runs(read_path(spark, args.history, "rankings"))
        result = comparison.SnapshotDiff(*runs, _build_diff_options(args))
        summary = result.summary()
    else:
        old, new = _load_snapshots(spark, args)
        result = comparison.SnapshotDiff(
            old.records, new.records, _build_diff_options(args)
        )
        summary = comparison.with_snapshot_metadata(result.counts(), old, new)
    _output_changes(result.listing(), args)
    _show(summary, args)


def compare(spark: SparkSession, args: Namespace) -> None:
    """Compare two snapshots by keyword text only, across stores."""
    old, new = _load_snapshots(spark, args)
    _output_changes(by_keyword.compare_by_keyword(old.records, new.records), args)
    counts = by_keyword.compare_summary(old.records, new.records)
    _show(comparison.with_snapshot_metadata(counts, old, new), args)


def report(spark: SparkSession, args: Namespace) -> None:
    """Print the selected reports, or write each to its own directory."""
    inputs = reporting.ReportInputs(
        rankings=read_path(spark, args.history, "rankings"),
        usage=args.usage and read_path(spark, args.usage, "api_usage"),
        config=args.config and read_config(spark, args.config),
        pattern=args.pattern,
        today=args.today,
        known_latest=storage.build_latest_check_filter(
            storage.history_table(spark, args.history)
        ),
    )
    report_numbers = args.numbers or reporting.REPORTS
    if args.out:
        _show(reporting.write_reports(inputs, args.out, report_numbers), args)
        return
    for selected_report in reporting.select_reports(report_numbers, inputs).values():
        print(selected_report.name)
        _show(selected_report.build(inputs), args)


def history(spark: SparkSession, args: Namespace) -> None:
    """Show recent checks, a store's latest rankings, or a keyword's history for a store."""
    rankings = read_path(spark, args.history, "rankings")
    if args.domain is None and args.keyword is not None:
        raise InvalidInputError("--keyword needs --domain")
    if args.domain is None:
        result = reports.get_recent_checks(rankings)
    elif args.keyword is None:
        latest_filter = storage.build_latest_check_filter(
            storage.history_table(spark, args.history)
        )
        result = reports.get_store_rankings(rankings, args.domain, latest_filter)
    else:
        build_report = (
            reports.position_trend if args.by_date else reports.keyword_history
        )
        result = build_report(rankings, args.domain, args.keyword)
    _write_or_print(result, args)


def export(spark: SparkSession, args: Namespace) -> None:
    """Export the full history as CSV, newest check first."""
    storage.export_history(read_path(spark, args.history, "rankings"), args.path)
    print(f"exported to {args.path}")


def catalog(spark: SparkSession, args: Namespace) -> None:
    """List snapshot files with their dates and how much valid data each contains."""
    _write_or_print(
        build_file_catalog(read_snapshot_lines(spark, *args.snapshots)).orderBy(
            "file_path"
        ),
        args,
    )


def load_history(spark: SparkSession, args: Namespace) -> None:
    """Load CSV snapshots into the history and quarantine invalid lines."""
    lines = read_snapshot_lines(spark, *args.snapshots)
    table = storage.history_table(spark, args.history)
    if args.merge:
        storage.quarantine_lines(lines, args.quarantine)
        storage.upsert_snapshots(lines, args.history)
    else:
        storage.load_history(lines, table, args.quarantine)
    storage.write_last_check_markers(table)


def upgrade_snapshots(spark: SparkSession, args: Namespace) -> None:
    """Migrate snapshots that predate the volume column to the current schema."""
    storage.upgrade_snapshots(read_snapshot_lines(spark, *args.snapshots), args.out)


def ingest_facts(spark: SparkSession, args: Namespace) -> None:
    """Validate a delivery of search facts and write it partitioned by date."""
    facts = spark.read.parquet(files.require_path(spark, args.facts, "search_facts"))
    _show(
        storage.ingest_facts(facts, args.out, args.delivery).orderBy("date", "verdict"),
        args,
    )


def update_usage(spark: SparkSession, args: Namespace) -> None:
    """Update the quota report's usage table with daily counts of stored lookups."""
    usage = storage.update_usage(
        read_path(spark, args.responses, "lookup_responses"), args.usage
    )
    _show(usage.orderBy(F.desc("date")), args)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Update a streaming table, either once or continuously."""
    table_class = LIVE_TABLES[args.table]
    static_inputs = []
    if table_class is PeriodFigures:
        if not (args.config and args.runs):
            raise InvalidInputError(f"{args.table} needs --config and --runs")
        static_inputs = [
            read_config(spark, args.config),
            read_path(spark, args.runs, "check_runs"),
        ]
    table = table_class(spark, args.out, *static_inputs)
    input_stream = stream_path(
        spark, args.input, table_class.follows, args.files_per_batch
    )
    if args.every:
        table.follow(input_stream, args.every).awaitTermination()
    else:
        _show(table.catch_up(input_stream), args)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named plan against a directory of input tables."""
    _write_or_print(plans.catalog()[args.name](spark, args.data), args)


def _read_collector_inputs(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, DataFrame, DataFrame | None]:
    errors_path = vars(args).get("errors")
    return (
        read_config(spark, args.config),
        read_path(spark, args.facts, "search_facts"),
        errors_path and read_path(spark, errors_path, "fetch_errors"),
    )


def _build_run(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.runs:
        return newest_run(read_path(spark, args.runs, "check_runs"))
    if args.run_id is None and (vars(args).get("errors") or "responses" in args):
        raise InvalidInputError(
            "errors and answers are matched by run; give --runs or --run-id"
        )
    return create_single_run(
        spark, args.run_id or 0, args.at or datetime.now().replace(microsecond=0)
    )


def _load_snapshots(spark: SparkSession, args: Namespace) -> list[comparison.Snapshot]:
    if args.new:
        return [comparison.snapshot_at(spark, path) for path in (args.old, args.new)]
    return comparison.last_two_snapshots(spark, args.old)


def _print_run_summary(outcomes: DataFrame, args: Namespace) -> None:
    """Output the entries that failed or had no data, then print the outcome counts."""
    if args.misses:
        write_csv(checks.misses(outcomes), args.misses)
    else:
        _show(checks.misses(outcomes), args)
    print(collector.RunCounts.of(outcomes))


def _build_diff_options(args: Namespace) -> by_series.DiffOptions:
    option_names = ("min_change", "sort_by", "domain", "verbose", "duplicates")
    return by_series.DiffOptions(
        **{name: vars(args)[name] for name in option_names if name in args}
    )


def _show(df: DataFrame, args: Namespace) -> None:
    print_table(df, args.rows)


def _write_or_print(df: DataFrame, args: Namespace) -> None:
    """Write ``df`` if a CSV path was given, otherwise print it."""
    if args.csv:
        write_csv(df, args.csv)
    else:
        _show(df, args)


def _output_changes(changes: DataFrame, args: Namespace) -> None:
    _write_or_print(
        changes.withColumn("change", format_decimal(F.col("change"), 2, signed=True)),
        args,
    )
