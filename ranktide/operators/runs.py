"""Helpers for selecting runs and joining on run dates.

Distinct dates are safe to collect: any table has at most one per calendar day. Apart from counts,
they are the only data operators collect to the driver. As literals, they enable partition pruning.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ranktide.functions.dates import day_array, time_literal

# Maximum number of runs to broadcast (a few megabytes).
FEW_RUNS = 100_000


def collect_distinct_dates(rows: DataFrame, date_col: str = "run_date") -> list[date]:
    """Collect the distinct values of a date column into a sorted list."""
    return sorted(row[0] for row in rows.select(date_col).distinct().collect())


def prepare_runs_for_join(runs: DataFrame) -> tuple[DataFrame, list[date]]:
    """Return ``runs``, with a broadcast hint if small enough, and its sorted distinct run dates.

    A shuffle on so few join keys would leave most of the cluster idle.
    """
    counts_by_date = dict(runs.groupBy("run_date").count().collect())
    return (
        F.broadcast(runs) if sum(counts_by_date.values()) <= FEW_RUNS else runs
    ), sorted(counts_by_date)


def newest_run(runs: DataFrame) -> DataFrame:
    """Return the most recently started run, if any."""
    return runs.orderBy(F.desc("checked_at"), F.desc("run_id")).limit(1)


def get_latest_daily_runs(runs: DataFrame, days: int) -> DataFrame:
    """Return the latest run by start time for each of the ``days`` most recent run dates."""
    latest_per_date = runs.groupBy("run_date").agg(
        F.max(F.struct("checked_at", "run_id")).alias("last")
    )
    return (
        latest_per_date.orderBy(F.desc("run_date"))
        .limit(days)
        .select("run_date", "last.*")
    )


def create_single_run(
    spark: SparkSession, run_id: int, checked_at: datetime
) -> DataFrame:
    """Create a single-row runs DataFrame for a run started at ``checked_at``."""
    started_at = time_literal(checked_at)
    return spark.range(1, numPartitions=1).select(
        F.lit(run_id).cast("long").alias("run_id"),
        started_at.cast("date").alias("run_date"),
        started_at.alias("checked_at"),
    )


def with_run_calendar(rows: DataFrame, run_dates: Sequence[date]) -> DataFrame:
    """Add ``run_no`` (0-based), ``previous_date`` and ``next_date`` from the sorted ``run_dates``.

    Rows with any other run date are dropped.
    """
    days = day_array(run_dates)
    run_no = F.col("id").cast("int")
    calendar = rows.sparkSession.range(len(run_dates), numPartitions=1).select(
        F.get(days, run_no).alias("run_date"),
        run_no.alias("run_no"),
        F.get(days, run_no - 1).alias("previous_date"),
        F.get(days, run_no + 1).alias("next_date"),
    )
    # Safe to broadcast: at most one row per calendar day.
    return rows.join(F.broadcast(calendar), "run_date")


def cross_join_runs(
    rows: DataFrame, runs: DataFrame, run_dates: Sequence[date]
) -> DataFrame:
    """Cross join ``rows`` with the runs on ``run_dates``."""
    return rows.withColumn("run_date", F.explode(day_array(run_dates))).join(
        runs, "run_date"
    )
