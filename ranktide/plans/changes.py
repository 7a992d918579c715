"""Comparisons between snapshots and between runs.

Dates passed by the caller must have a snapshot. With the default dates, most plans treat a
missing snapshot as empty.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ranktide.jobs.comparison import SnapshotDiff, get_lines_for_date
from ranktide.operators import compare, diff
from ranktide.operators.diff import DiffOptions
from ranktide.operators.records import filter_lines_containing, parse_snapshot_records
from ranktide.plans.common import (
    MAIN_STORE,
    NEW_SNAPSHOT,
    OLD_SNAPSHOT,
    WEEK_OLD_SNAPSHOT,
    read_tables,
    cast_decimals_to_double,
)
from ranktide.sources.tables import read_table

DatePair = tuple[date, date] | None

_LAST_TWO = (OLD_SNAPSHOT, NEW_SNAPSHOT)
_A_WEEK_APART = (WEEK_OLD_SNAPSHOT, NEW_SNAPSHOT)


def diff_snapshots(
    spark: SparkSession, data_dir: str, *, days: DatePair = None
) -> DataFrame:
    """List keywords added, removed or moved by at least one position between two snapshots."""
    return cast_decimals_to_double(
        SnapshotDiff(*_load_snapshots(spark, data_dir, days, required=True)).listing()
    )


def diff_large_moves_by_volume(
    spark: SparkSession, data_dir: str, *, days: DatePair = None
) -> DataFrame:
    """Diff snapshots a week apart with a three-position threshold, highest search volume first."""
    options = DiffOptions(min_change=3, sort_by="volume")
    old, new = _load_snapshots(spark, data_dir, days, saved=_A_WEEK_APART)
    return cast_decimals_to_double(SnapshotDiff(old, new, options).listing())


def diff_store_verbose(
    spark: SparkSession,
    data_dir: str,
    *,
    days: DatePair = None,
    domain: str = MAIN_STORE
) -> DataFrame:
    """Diff two snapshots for one store, including unchanged keywords, best position first."""
    snapshot_lines = _load_snapshot_lines(spark, data_dir, days)
    old, new = (
        parse_snapshot_records(filter_lines_containing(lines, domain))
        for lines in snapshot_lines
    )
    options = DiffOptions(sort_by="position", domain=domain, verbose=True)
    return cast_decimals_to_double(SnapshotDiff(old, new, options).listing())


def diff_newest_checks(
    spark: SparkSession, data_dir: str, *, days: DatePair = None
) -> DataFrame:
    """Diff two snapshots after deduplicating each to the latest check per series."""
    options = DiffOptions(duplicates="newest")
    return cast_decimals_to_double(
        SnapshotDiff(*_load_snapshots(spark, data_dir, days), options).listing()
    )


def diff_new_keywords(
    spark: SparkSession, data_dir: str, *, days: DatePair = None
) -> DataFrame:
    """List records in the new snapshot with no match in the old, highest search volume first."""
    return cast_decimals_to_double(
        diff.new_keywords(*_load_snapshots(spark, data_dir, days))
    )


def diff_new_series(
    spark: SparkSession, data_dir: str, *, days: DatePair = None
) -> DataFrame:
    """List series found only in the new snapshot, ignoring reruns, highest search volume first."""
    return cast_decimals_to_double(
        diff.new_series(*_load_snapshots(spark, data_dir, days))
    )


def diff_gone_keywords(
    spark: SparkSession, data_dir: str, *, days: DatePair = None
) -> DataFrame:
    """List series found only in the old snapshot, highest search volume first."""
    return cast_decimals_to_double(
        diff.gone_keywords(*_load_snapshots(spark, data_dir, days))
    )


def diff_summary(
    spark: SparkSession, data_dir: str, *, days: DatePair = None
) -> DataFrame:
    """Return a one-row diff summary: counts per status, mean improvement and mean decline."""
    return cast_decimals_to_double(
        SnapshotDiff(*_load_snapshots(spark, data_dir, days)).counts()
    )


def diff_latest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List changes between the two latest run dates in the ranking history."""
    changes = diff.latest_changes(read_table(spark, data_dir, "rankings"))
    return cast_decimals_to_double(diff.list_changes(changes))


def diff_all_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run with the previous one and aggregate the changes per store."""
    return cast_decimals_to_double(
        diff.summarise_all_runs(read_table(spark, data_dir, "rankings"))
    )


def diff_gone_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify why keywords dropped out of a run: failed lookup, watchlist removal or no data."""
    tables = read_tables(
        spark, data_dir, "rankings", "fetch_errors", "check_runs", "store_configs"
    )
    return cast_decimals_to_double(diff.explain_gone_series(*tables))


def compare_by_keyword(
    spark: SparkSession, data_dir: str, *, days: DatePair = None
) -> DataFrame:
    """Compare two snapshots across stores, using only the keyword text as the join key."""
    old, new = _load_snapshots(spark, data_dir, days, required=True)
    return cast_decimals_to_double(compare.compare_by_keyword(old, new, in_order=False))


def compare_new_keywords(
    spark: SparkSession, data_dir: str, *, days: DatePair = None
) -> DataFrame:
    """List the new snapshot's records for keywords that no store ranked for in the old."""
    return cast_decimals_to_double(
        compare.new_by_keyword(*_load_snapshots(spark, data_dir, days))
    )


def compare_lost_keywords(
    spark: SparkSession, data_dir: str, *, days: DatePair = None
) -> DataFrame:
    """List the old snapshot's records for keywords that no store ranks for in the new."""
    return cast_decimals_to_double(
        compare.lost_by_keyword(*_load_snapshots(spark, data_dir, days))
    )


def compare_summary(
    spark: SparkSession, data_dir: str, *, days: DatePair = None
) -> DataFrame:
    """Return one row of summary counts for the keyword-only comparison."""
    return compare.compare_summary(*_load_snapshots(spark, data_dir, days))


def _load_snapshot_lines(
    spark: SparkSession,
    data_dir: str,
    days: DatePair,
    saved: DatePair = _LAST_TWO,
    required: bool = False,
) -> list[DataFrame]:
    lines = read_table(spark, data_dir, "snapshot_lines")
    return [
        get_lines_for_date(lines, day, required or days is not None)
        for day in days or saved
    ]


def _load_snapshots(
    spark: SparkSession,
    data_dir: str,
    days: DatePair,
    saved: DatePair = _LAST_TWO,
    required: bool = False,
) -> list[DataFrame]:
    return [
        parse_snapshot_records(lines)
        for lines in _load_snapshot_lines(spark, data_dir, days, saved, required)
    ]
