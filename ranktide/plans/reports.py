"""Plans for the standard reports and saved queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ranktide.jobs.reporting import ReportInputs, write_reports
from ranktide.operators import reports, usage
from ranktide.plans.common import (
    BUNDLE_PATTERN,
    MAIN_KEYWORD,
    MAIN_STORE,
    REPORT_DAY,
    TREND_PATTERN,
    read_tables,
    cast_decimals_to_double,
)
from ranktide.sources.tables import read_table
from ranktide.workspace import make_scratch_path


def report_latest_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all keywords in the latest check, best position first."""
    return reports.latest_rankings(read_table(spark, data_dir, "rankings"))


def report_position_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each keyword's latest and previous positions, largest change first."""
    return reports.position_changes(read_table(spark, data_dir, "rankings"))


def report_best_performers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-ranked keywords in the latest check."""
    return reports.best_performers(read_table(spark, data_dir, "rankings"))


def report_worst_performers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return keywords ranked worse than position ten in the latest check, worst first."""
    return reports.worst_performers(read_table(spark, data_dir, "rankings"))


def report_keyword_trends(
    spark: SparkSession, data_dir: str, *, pattern: str = TREND_PATTERN
) -> DataFrame:
    """Return the 20 most recent checks of keywords matching a pattern."""
    return reports.keyword_trends(read_table(spark, data_dir, "rankings"), pattern)


def report_store_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise keyword count, positions, traffic and CTR per store for the latest check."""
    return reports.store_overview(read_table(spark, data_dir, "rankings"))


def report_api_quota(
    spark: SparkSession, data_dir: str, *, today: date = REPORT_DAY
) -> DataFrame:
    """Report the past week's API calls against the daily quota."""
    return usage.quota_report(read_table(spark, data_dir, "api_usage"), today)


def report_no_data_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tracked keywords missing from the latest check, with their last-seen timestamps."""
    return reports.no_data_keywords(
        *read_tables(spark, data_dir, "store_configs", "rankings")
    )


def report_bundle(
    spark: SparkSession,
    data_dir: str,
    *,
    pattern: str = BUNDLE_PATTERN,
    today: date = REPORT_DAY
) -> DataFrame:
    """Write each of the nine reports to its own directory and return their row counts."""
    tables = read_tables(spark, data_dir, "rankings", "api_usage", "store_configs")
    return write_reports(
        ReportInputs(*tables, pattern, today), make_scratch_path(spark, "reports")
    )


def saved_recent_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recent rows of the ranking history."""
    return cast_decimals_to_double(
        reports.get_recent_checks(read_table(spark, data_dir, "rankings"))
    )


def saved_keyword_history(
    spark: SparkSession,
    data_dir: str,
    *,
    domain: str = MAIN_STORE,
    keyword: str = MAIN_KEYWORD
) -> DataFrame:
    """Return all checks for a given store and keyword, newest first."""
    rankings = read_table(spark, data_dir, "rankings")
    return cast_decimals_to_double(reports.keyword_history(rankings, domain, keyword))


def saved_store_rankings(
    spark: SparkSession, data_dir: str, *, domain: str = MAIN_STORE
) -> DataFrame:
    """Return a store's keyword rankings from the latest check, best position first."""
    return cast_decimals_to_double(
        reports.get_store_rankings(read_table(spark, data_dir, "rankings"), domain)
    )


def saved_position_trend(
    spark: SparkSession,
    data_dir: str,
    *,
    domain: str = MAIN_STORE,
    keyword: str = MAIN_KEYWORD
) -> DataFrame:
    """Return positions by date for a given store and keyword, newest first."""
    rankings = read_table(spark, data_dir, "rankings")
    return cast_decimals_to_double(reports.position_trend(rankings, domain, keyword))
