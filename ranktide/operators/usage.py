"""Search API usage tracking against the daily call budget."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ranktide.functions.dates import check_date
from ranktide.functions.decimals import (
    rounded_ratio,
    truncated_quotient,
    to_wide_decimal,
)
from ranktide.functions.display import format_decimal
from ranktide.operators.history import last_seen
from ranktide.operators.ranking import with_row_number
from ranktide.operators.watchlist import get_tracked_series
from ranktide.schemas import SERIES_KEY

# The search API's daily call quota and the quota report's lookback period.
DAILY_BUDGET = 1200
REPORT_DAYS = 7

PERCENT_TYPE = DecimalType(18, 1)


def compute_daily_usage(outcomes: DataFrame) -> DataFrame:
    """Count API calls per day, one per outcome. Calls that return no data count as successful."""
    is_error = F.col("status") == "error"
    return outcomes.groupBy(check_date().alias("date")).agg(
        F.count("*").alias("api_calls"),
        F.count_if(~is_error).alias("successful_calls"),
        F.count_if(is_error).alias("failed_calls"),
    )


def compute_usage_from_runs(summary: DataFrame) -> DataFrame:
    """Compute the same metrics as ``compute_daily_usage`` from per-run outcome counts."""
    total_calls = F.sum("total_checked")
    failed_calls = F.sum("errors")
    runs_by_date = summary.filter(F.col("total_checked") > 0).groupBy(
        check_date().alias("date")
    )
    return runs_by_date.agg(
        total_calls.alias("api_calls"),
        (total_calls - failed_calls).alias("successful_calls"),
        failed_calls.alias("failed_calls"),
    )


def quota_usage(usage: DataFrame, budget: int = DAILY_BUDGET) -> DataFrame:
    """Return usage with the percent of budget used and calls ``remaining`` (negative if over)."""
    calls = F.col("api_calls")
    return usage.select(
        "date",
        calls.alias("calls"),
        F.col("successful_calls").alias("success"),
        F.col("failed_calls").alias("failed"),
        rounded_ratio(to_wide_decimal(calls) * 100, F.lit(budget), PERCENT_TYPE).alias(
            "quota_used"
        ),
        (budget - calls).alias("remaining"),
    )


def quota_report(
    usage: DataFrame, today: date, days: int = REPORT_DAYS, budget: int = DAILY_BUDGET
) -> DataFrame:
    """Return ``quota_usage`` since ``today - days``, newest first, with formatted percentages."""
    recent_usage = quota_usage(
        usage.filter(F.col("date") >= today - timedelta(days)), budget
    )
    formatted_percent = F.concat(format_decimal(F.col("quota_used")), F.lit("%"))
    return recent_usage.withColumn("quota_used", formatted_percent).orderBy(
        F.desc("date")
    )


def schedule_lookups(
    config: DataFrame, rankings: DataFrame, budget: int = DAILY_BUDGET
) -> DataFrame:
    """Assign each tracked series a ``day_no`` and ``slot`` without exceeding the daily budget.

    Series that were never seen come first, then the stalest. Higher search volume breaks ties.
    """
    series = get_tracked_series(config).join(last_seen(rankings), SERIES_KEY, "left")
    order = [F.asc_nulls_first("last_seen"), F.desc("volume"), *SERIES_KEY]
    queue_index = F.col("turn") - 1
    return with_row_number(series, "turn", order).select(
        *series.columns,
        (truncated_quotient(queue_index, F.lit(budget)) + 1).alias("day_no"),
        (queue_index % budget + 1).alias("slot"),
    )
