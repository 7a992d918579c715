"""Collector jobs that check the watchlist and store the resulting rankings."""

import logging
from dataclasses import dataclass
from datetime import date
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ranktide.errors import OutputConflictError
from ranktide.functions.dates import date_in, time_literal
from ranktide.functions.decimals import rounded_ratio
from ranktide.operators import checks
from ranktide.operators.diff import DiffOptions, changes_between_runs
from ranktide.operators.records import count_by_run_date
from ranktide.operators.responses import get_lookup_outcomes
from ranktide.operators.runs import prepare_runs_for_join, collect_distinct_dates
from ranktide.parallel import run_concurrently
from ranktide.schemas import (
    CHECK_RUNS_SCHEMA,
    COUNT_TYPE,
    SNAPSHOT_RATE_TYPE,
    TIMESTAMP_TYPE,
    build_schema,
)
from ranktide.sources.partitioned import DatePartitionedTable, PartitionedTable
from ranktide.sources.snapshots import append_snapshots, read_written_snapshots
from ranktide.sources.tables import append_missing_rows, read_or_empty
from ranktide.workspace import materialize

log = logging.getLogger(__name__)

_RUN_RESULTS = build_schema(
    checks.FINISHED_RUN, checked_at=TIMESTAMP_TYPE, run_id=COUNT_TYPE
)


@dataclass(frozen=True)
class RunCounts:
    """Lookup counts for a run, by outcome."""

    with_data: int
    no_data: int
    errors: int
    total_checked: int

    @classmethod
    def of(cls, outcomes: DataFrame) -> "RunCounts":
        """Count ``outcomes`` by status."""
        return cls(**outcomes.agg(*checks.outcome_counts()).first().asDict())

    def __str__(self) -> str:
        return (
            f"{self.total_checked} keywords checked: {self.with_data} with data, "
            f"{self.no_data} without data, {self.errors} failed"
        )


def collect_snapshot(
    config: DataFrame,
    facts: DataFrame,
    run: DataFrame,
    output_dir: str,
    errors: DataFrame | None = None,
) -> DataFrame:
    """Check every entry for ``run`` and append those with data to the run date's CSV snapshot.

    Returns all outcomes, including failures. Not idempotent: a rerun appends the rows again.
    """
    outcomes = checks.check_keywords(config, facts, run, errors)
    # Recompute CTR from the counts: reducing the history's six decimals to four would round twice.
    ctr = rounded_ratio(F.col("clicks"), F.col("impressions"), SNAPSHOT_RATE_TYPE)
    outcomes = materialize(outcomes.withColumn("ctr", ctr))
    return _write_snapshots(outcomes, output_dir, collect_distinct_dates(run))


def snapshot_responses(responses: DataFrame, output_dir: str) -> DataFrame:
    """Append each stored response with data to its run date's snapshot and return all outcomes."""
    outcomes = materialize(get_lookup_outcomes(responses))
    return _write_snapshots(outcomes, output_dir, collect_distinct_dates(outcomes))


def append_responses(responses: DataFrame, output_dir: str) -> DataFrame:
    """Append like ``snapshot_responses`` and reconcile counts per run date to detect lost rows.

    ``rows_before`` and ``rows_after`` are read from the files; ``rows_added`` counts the rows passed
    to the writer. ``series_count`` is the number of series on that date, and ``repeated_series`` is
    the number with more than one row.
    """
    spark = responses.sparkSession
    existing_rows = read_written_snapshots(spark, output_dir)
    new_rows = materialize(checks.with_data(get_lookup_outcomes(responses)))
    append_snapshots(new_rows, output_dir, collect_distinct_dates(responses))
    reconciliation = count_by_run_date(read_written_snapshots(spark, output_dir))
    for name, df in (("rows_before", existing_rows), ("rows_added", new_rows)):
        counts = df.groupBy("run_date").agg(F.count("*").alias(name))
        reconciliation = reconciliation.join(counts, "run_date", "left")
    rows_after = F.col("row_count").alias("rows_after")
    return reconciliation.fillna(0).select(
        "run_date",
        "rows_before",
        "rows_added",
        rows_after,
        "series_count",
        "repeated_series",
    )


def resume_run(
    config: DataFrame,
    facts: DataFrame,
    run: DataFrame,
    responses: DataFrame,
    output_dir: str,
) -> DataFrame:
    """Resume an interrupted ``run``, write it to a table partitioned by run and return its results.

    Partitions are written atomically, so an existing partition is simply read back. Raises
    ``OutputConflictError`` if it belongs to a run with the same id but a different start time.
    """
    results_table = PartitionedTable(
        run.sparkSession, output_dir, _RUN_RESULTS, "run_id"
    )
    run_id, started_at = run.agg(F.max("run_id"), F.max("checked_at")).first()
    existing_run = results_table.read([run_id]).select("checked_at").first()
    if existing_run and existing_run.checked_at != started_at:
        raise OutputConflictError(
            f"{output_dir} holds another run {run_id}, of {existing_run.checked_at}"
        )
    if run_id is not None and not existing_run:
        run_columns = {"run_id": F.lit(run_id), "checked_at": time_literal(started_at)}
        results_table.replace(
            checks.finish_run(config, facts, run, responses).withColumns(run_columns)
        )
    return results_table.read([run_id]).select(checks.FINISHED_RUN.names)


def backfill(
    config: DataFrame,
    facts: DataFrame,
    runs: DataFrame,
    output_dir: str,
    errors: DataFrame | None = None,
    dates_per_step: int = 32,
) -> DataFrame:
    """Check the watchlist for all ``runs`` and return every stored outcome.

    Outcomes with data go to ``<output_dir>/history``, the rest to ``<output_dir>/misses``. Runs are
    recorded in ``<output_dir>/completed`` only after both writes succeed, and date partitions are
    overwritten in full. A restart therefore reprocesses only the dates with pending runs and
    creates no duplicates.
    """
    spark = runs.sparkSession
    history = DatePartitionedTable(
        spark, f"{output_dir}/history", checks.TRACED_RANKINGS
    )
    misses = DatePartitionedTable(spark, f"{output_dir}/misses", checks.OUTCOMES)
    completed_path = f"{output_dir}/completed"

    pending_runs = runs.join(
        read_or_empty(spark, completed_path, CHECK_RUNS_SCHEMA), "run_id", "left_anti"
    )
    for run_dates in batched(collect_distinct_dates(pending_runs), dates_per_step):
        log.info("checking the runs from %s to %s", run_dates[0], run_dates[-1])
        batch_runs = runs.filter(date_in("run_date", run_dates))
        outcomes = materialize(checks.check_keywords(config, facts, batch_runs, errors))
        run_concurrently(
            spark,
            partial(history.replace_days, run_dates, checks.with_data(outcomes)),
            partial(
                misses.replace_days, run_dates, outcomes.filter(F.col("status") != "ok")
            ),
        )
        append_missing_rows(batch_runs, completed_path)

    ok_outcomes = history.read().withColumn("status", F.lit("ok"))
    return ok_outcomes.unionByName(misses.read(), allowMissingColumns=True)


def store_and_compare(
    outcomes: DataFrame,
    run: DataFrame,
    history: DatePartitionedTable,
    options: DiffOptions = DiffOptions(),
) -> DataFrame:
    """Merge a run's ``outcomes`` into the history and return changes since the previous run date.

    Idempotent: the run's existing rows are replaced, and other runs on the same date are preserved.
    """
    run, run_dates = prepare_runs_for_join(run)
    new_rows = checks.with_data(outcomes)

    def replace_run_rows(existing_rows: DataFrame) -> DataFrame:
        other_runs = existing_rows.join(run, "checked_at", "left_anti")
        return other_runs.unionByName(new_rows.select(existing_rows.columns))

    history.merge(run_dates, replace_run_rows)
    prior_dates = [
        day for day in history.days() if any(day < run_date for run_date in run_dates)
    ]
    current_rows = history.read(run_dates).join(run, "checked_at", "left_semi")
    return changes_between_runs(history.read(prior_dates[-1:]), current_rows, options)


def _write_snapshots(
    outcomes: DataFrame, output_dir: str, run_dates: list[date]
) -> DataFrame:
    append_snapshots(checks.with_data(outcomes), output_dir, run_dates)
    log.info("%s; snapshots are in %s", RunCounts.of(outcomes), output_dir)
    return outcomes
