"""Load and compare two snapshots."""

from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ranktide.errors import MissingInputError
from ranktide.operators import diff
from ranktide.operators.records import (
    filter_lines_by_date,
    get_rejected_lines,
    snapshot_date,
    parse_snapshot_records,
)
from ranktide.sources.snapshots import read_latest_snapshot_lines, read_snapshot_lines


@dataclass(frozen=True)
class Snapshot:
    """The raw lines of one snapshot on disk. Any file name is accepted."""

    lines: DataFrame

    @property
    def records(self) -> DataFrame:
        """The records parsed from valid data lines."""
        return parse_snapshot_records(self.lines, any_name=True)

    @property
    def skipped(self) -> DataFrame:
        """The rejected lines (neither data nor headers), with the rejection reason."""
        return get_rejected_lines(self.lines, any_name=True)


def snapshot_at(spark: SparkSession, path: str) -> Snapshot:
    """Load the snapshot file or directory at ``path``."""
    return Snapshot(read_snapshot_lines(spark, path))


def last_two_snapshots(spark: SparkSession, snapshot_dir: str) -> list[Snapshot]:
    """Load the two latest daily snapshots under ``snapshot_dir``, oldest first."""
    daily_lines = read_latest_snapshot_lines(spark, snapshot_dir, 2)
    if len(daily_lines) < 2:
        raise MissingInputError(f"fewer than two snapshots found in {snapshot_dir}")
    return [Snapshot(lines) for lines in daily_lines]


def with_snapshot_metadata(
    counts: DataFrame, old: Snapshot, new: Snapshot
) -> DataFrame:
    """Add each snapshot's date and skipped line count to a comparison's ``counts``.

    A snapshot's date is that of its first check, falling back to the date in its file name.
    """
    snapshots = {"old": old, "new": new}
    date_columns = [
        F.coalesce(
            snapshot.records.agg(snapshot_date()).scalar(),
            snapshot.lines.agg(F.min("run_date")).scalar(),
        ).alias(f"{name}_date")
        for name, snapshot in snapshots.items()
    ]
    skipped_counts = [
        snapshot.skipped.agg(F.count("*")).scalar().alias(f"{name}_skipped_lines")
        for name, snapshot in snapshots.items()
    ]
    return counts.select(*date_columns, "*", *skipped_counts)


def get_lines_for_date(
    lines: DataFrame, run_date: date, required: bool = True
) -> DataFrame:
    """Filter ``lines`` to the snapshot for ``run_date``.

    If the date has no files, raises when ``required`` and otherwise returns an empty DataFrame.
    """
    snapshot_lines = filter_lines_by_date(lines, run_date)
    if required and snapshot_lines.isEmpty():
        raise MissingInputError(f"snapshot not found: {run_date}")
    return snapshot_lines


@dataclass(frozen=True)
class SnapshotDiff:
    """A per-series comparison of the records in two snapshots."""

    old: DataFrame
    new: DataFrame
    options: diff.DiffOptions = diff.DiffOptions()

    def listing(self) -> DataFrame:
        """Return the changes, ordered by section."""
        return diff.list_changes(self._changes, self.options)

    def counts(self) -> DataFrame:
        """Return one row with the count per section and the mean improvement and decline."""
        return diff.summarise_changes(self._changes)

    def summary(self) -> DataFrame:
        """Return ``counts`` with the two snapshot dates as leading columns."""
        old_date, new_date = (
            df.agg(snapshot_date()).scalar() for df in (self.old, self.new)
        )
        return self.counts().select(
            old_date.alias("old_date"), new_date.alias("new_date"), "*"
        )

    @cached_property
    def _changes(self) -> DataFrame:
        return diff.find_changes(self.old, self.new, self.options)
