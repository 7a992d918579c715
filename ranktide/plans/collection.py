"""Plans for loading the watchlist and collecting rankings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ranktide.jobs import collect, comparison, storage
from ranktide.operators import checks, records, responses, usage, watchlist
from ranktide.operators.runs import get_latest_daily_runs, newest_run
from ranktide.plans.common import read_tables, cast_decimals_to_double
from ranktide.schemas import SERIES_KEY
from ranktide.sources.config import read_config
from ranktide.sources.snapshots import append_snapshots, read_written_snapshots
from ranktide.sources.tables import read_table
from ranktide.workspace import make_scratch_path

_COLLECTOR_INPUTS = ("store_configs", "search_facts", "check_runs", "fetch_errors")


def watchlist_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested store config into a watchlist table, numbered in config order."""
    config = read_config(spark, f"{data_dir}/store_configs.parquet")
    return storage.load_watchlist(config, make_scratch_path(spark, "watchlist"))


def watchlist_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count keywords per store and include overall store and keyword totals."""
    return watchlist.count_watchlist_keywords(
        read_table(spark, data_dir, "store_configs")
    )


def watchlist_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return config validation errors so they can be fixed before they waste lookups."""
    return watchlist.validate_watchlist(read_table(spark, data_dir, "store_configs"))


def collect_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the watchlist for the latest run and return the resulting CSV snapshot."""
    config, facts, runs, errors = read_tables(spark, data_dir, *_COLLECTOR_INPUTS)
    snapshot_dir = make_scratch_path(spark, "snapshots")
    collect.collect_snapshot(config, facts, newest_run(runs), snapshot_dir, errors)
    return cast_decimals_to_double(
        read_written_snapshots(spark, snapshot_dir).drop("run_date")
    )


def collect_from_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the CSV snapshots from stored search API responses."""
    snapshot_dir = make_scratch_path(spark, "snapshots")
    collect.snapshot_responses(
        read_table(spark, data_dir, "lookup_responses"), snapshot_dir
    )
    return cast_decimals_to_double(read_written_snapshots(spark, snapshot_dir))


def collect_append_to_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append stored responses to each daily snapshot and return row counts before and after."""
    lines, lookup_responses = read_tables(
        spark, data_dir, "snapshot_lines", "lookup_responses"
    )
    snapshot_dir = make_scratch_path(spark, "snapshots")
    append_snapshots(records.parse_snapshot_records(lines), snapshot_dir)
    return collect.append_responses(lookup_responses, snapshot_dir)


def collect_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume the latest run from its stored responses, looking up only the missing entries."""
    config, facts, runs, lookup_responses = read_tables(
        spark,
        data_dir,
        "store_configs",
        "search_facts",
        "check_runs",
        "lookup_responses",
    )
    runs_dir = make_scratch_path(spark, "runs")
    return cast_decimals_to_double(
        collect.resume_run(config, facts, newest_run(runs), lookup_responses, runs_dir)
    )


def collect_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the history from lookups with data and return every entry's outcome per run."""
    config, facts, runs, errors = read_tables(spark, data_dir, *_COLLECTOR_INPUTS)
    outcomes = collect.backfill(
        config, facts, runs, make_scratch_path(spark, "backfill"), errors
    )
    lookup_columns = ["run_id", "run_date", *watchlist.ENTRY, *SERIES_KEY, "volume"]
    return cast_decimals_to_double(
        outcomes.select(*lookup_columns, "status", "error", *responses.METRICS)
    )


def collect_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the keywords that returned data, returned no data or failed in each run."""
    config, facts, runs, errors = read_tables(spark, data_dir, *_COLLECTOR_INPUTS)
    return checks.run_summary(config, facts, runs, errors).drop("checked_at")


def collect_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return entries that failed or had no data in the latest run, with any error message."""
    config, facts, runs, errors = read_tables(spark, data_dir, *_COLLECTOR_INPUTS)
    return checks.misses(checks.check_keywords(config, facts, newest_run(runs), errors))


def collect_and_diff_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write CSV snapshots for the last two run dates, diff the files and return a summary."""
    config, facts, runs, errors = read_tables(spark, data_dir, *_COLLECTOR_INPUTS)
    snapshot_dir = make_scratch_path(spark, "snapshots")
    outcomes = collect.collect_snapshot(
        config, facts, get_latest_daily_runs(runs, 2), snapshot_dir, errors
    )
    old_snapshot, new_snapshot = comparison.last_two_snapshots(spark, snapshot_dir)
    change_counts = comparison.SnapshotDiff(
        old_snapshot.records, new_snapshot.records
    ).counts()
    latest_outcomes = outcomes.filter(
        F.col("run_date") == runs.agg(F.max("run_date")).scalar()
    )
    lookup_counts = latest_outcomes.agg(F.struct(*checks.outcome_counts())).scalar()
    summary = cast_decimals_to_double(
        comparison.with_snapshot_metadata(change_counts, old_snapshot, new_snapshot)
    )
    return summary.withColumn("lookups", lookup_counts).select(
        *summary.columns, "lookups.*"
    )


def collect_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily API quota usage, assuming every run checks the full watchlist."""
    summary = checks.run_summary(*read_tables(spark, data_dir, *_COLLECTOR_INPUTS))
    return cast_decimals_to_double(
        usage.quota_usage(usage.compute_usage_from_runs(summary))
    )


def collect_then_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the latest run to a copy of the history and return changes since the previous run."""
    config, facts, runs, errors = read_tables(spark, data_dir, *_COLLECTOR_INPUTS)
    history = storage.history_table(spark, make_scratch_path(spark, "history"))
    history.append(read_table(spark, data_dir, "rankings"))
    latest_run = newest_run(runs)
    outcomes = checks.check_keywords(config, facts, latest_run, errors)
    changes = collect.store_and_compare(outcomes, latest_run, history)
    return cast_decimals_to_double(
        changes.select(*SERIES_KEY, "status", "old_pos", "new_pos", "change")
    )


def decode_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each stored response and classify it as ``ok``, ``no_data`` or ``error``."""
    return responses.decode_responses(read_table(spark, data_dir, "lookup_responses"))


def store_lookup_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate failed lookups by store and status code to identify missing access permissions."""
    return checks.lookup_failures(
        *read_tables(spark, data_dir, "fetch_errors", "check_runs")
    )


def quota_lookup_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule watchlist lookups across days to fit the API quota, stalest keywords first."""
    return usage.schedule_lookups(
        *read_tables(spark, data_dir, "store_configs", "rankings")
    )
