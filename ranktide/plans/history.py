"""Plans for views, data quality checks and trend analysis over the full ranking history."""

from pyspark.sql import DataFrame, SparkSession

from ranktide.operators import history, quality, trends
from ranktide.plans.common import read_tables, cast_decimals_to_double
from ranktide.sources.tables import read_table


def latest_run_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rankings for the latest run date, deduplicated across reruns to one row per series."""
    return cast_decimals_to_double(
        history.latest_run(read_table(spark, data_dir, "rankings"))
    )


def history_recency_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each series' checks, latest first, and add the change since the previous check."""
    return cast_decimals_to_double(
        history.with_recency_and_change(read_table(spark, data_dir, "rankings"))
    )


def rankings_as_of_month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each keyword's last known position as of each month end."""
    return cast_decimals_to_double(
        history.as_of_month_ends(read_table(spark, data_dir, "rankings"))
    )


def history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each run date in the history for duplicates and invalid values."""
    return quality.audit_history(read_table(spark, data_dir, "rankings"))


def history_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored positions that differ from the daily facts or have no matching facts."""
    tables = read_tables(spark, data_dir, "rankings", "search_facts")
    return cast_decimals_to_double(quality.reconcile_history(*tables))


def store_overview_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate keyword count, mean position and traffic by store and run."""
    return cast_decimals_to_double(
        trends.store_overview_by_run(read_table(spark, data_dir, "rankings"))
    )


def store_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's top five position gains and declines over the last four weeks."""
    return cast_decimals_to_double(
        trends.find_top_movers(read_table(spark, data_dir, "rankings"))
    )


def store_wide_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect runs where rankings dropped store-wide rather than for individual keywords."""
    return cast_decimals_to_double(
        trends.detect_store_wide_drops(read_table(spark, data_dir, "rankings"))
    )


def keyword_trend_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each keyword's long-term trend slope and run-to-run volatility."""
    return trends.compute_trend_slopes(read_table(spark, data_dir, "rankings"))


def keyword_unusual_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect changes in the latest run of at least three times the keyword's mean absolute change."""
    return cast_decimals_to_double(
        trends.detect_unusual_moves(read_table(spark, data_dir, "rankings"))
    )


def top_ten_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each keyword's streaks of consecutive runs in the top ten and how each ended."""
    return cast_decimals_to_double(
        trends.find_top_ten_streaks(read_table(spark, data_dir, "rankings"))
    )


def position_band_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count keyword transitions per run between the top3, top10, beyond and absent bands."""
    return trends.count_band_transitions(read_table(spark, data_dir, "rankings"))
