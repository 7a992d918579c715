"""Streaming plans. Each starts with an empty table and processes all available input."""

from pyspark.sql import DataFrame, SparkSession

from ranktide.plans.common import read_tables, cast_decimals_to_double
from ranktide.sources.tables import stream_table
from ranktide.streaming.facts import PeriodFigures
from ranktide.streaming.lookups import ErrorBursts, FailureRecoveries, QuotaUsage
from ranktide.streaming.rankings import CurrentPositions, MoveAlerts
from ranktide.streaming.snapshots import LiveHistory
from ranktide.workspace import make_scratch_path


def stream_period_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each run's period metrics for tracked keywords as facts arrive."""
    config, runs = read_tables(spark, data_dir, "store_configs", "check_runs")
    table = PeriodFigures(
        spark, make_scratch_path(spark, "period-figures"), config, runs
    )
    return cast_decimals_to_double(
        table.catch_up(stream_table(spark, data_dir, "search_facts"))
    )


def stream_snapshots_to_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream snapshot lines into a deduplicated history table."""
    table = LiveHistory(spark, make_scratch_path(spark, "live-history"))
    return cast_decimals_to_double(
        table.catch_up(stream_table(spark, data_dir, "snapshot_lines"))
    )


def stream_current_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each keyword's current and previous positions as checks arrive."""
    table = CurrentPositions(spark, make_scratch_path(spark, "current-positions"))
    return cast_decimals_to_double(
        table.catch_up(stream_table(spark, data_dir, "rankings"))
    )


def stream_move_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when a keyword moves at least three places from its last reported position."""
    table = MoveAlerts(spark, make_scratch_path(spark, "move-alerts"))
    return cast_decimals_to_double(
        table.catch_up(stream_table(spark, data_dir, "rankings"))
    )


def stream_quota_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update daily API call counts and quota usage as lookups are logged."""
    table = QuotaUsage(spark, make_scratch_path(spark, "quota-usage"))
    return cast_decimals_to_double(
        table.catch_up(stream_table(spark, data_dir, "lookup_responses"))
    )


def stream_error_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of failed lookups per store as lookups are logged."""
    table = ErrorBursts(spark, make_scratch_path(spark, "error-bursts"))
    return table.catch_up(stream_table(spark, data_dir, "lookup_responses"))


def stream_failure_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each failed lookup to its keyword's next success to find those still needing a retry."""
    table = FailureRecoveries(spark, make_scratch_path(spark, "failure-recovery"))
    return table.catch_up(stream_table(spark, data_dir, "lookup_responses"))
