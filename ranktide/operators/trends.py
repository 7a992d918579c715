"""Keyword and store ranking trends across runs.

A series' position on a run date comes from its latest check on that date.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ranktide.functions.dates import date_in
from ranktide.functions.decimals import to_hundredths, rounded_ratio, to_wide_decimal
from ranktide.functions.positions import MIN_CHANGE, TOP_TEN, position_band
from ranktide.operators.diff import changes_between_runs
from ranktide.operators.history import (
    resolve_duplicates,
    pair_consecutive_runs,
    series_window,
)
from ranktide.operators.ranking import top_n_per_group
from ranktide.operators.runs import collect_distinct_dates, with_run_calendar
from ranktide.schemas import POSITION_TYPE, SERIES_KEY, TERM_KEY, TWO_DECIMAL_TYPE


def compute_trend_slopes(rankings: DataFrame) -> DataFrame:
    """Compute each series' long-term trend and run-to-run volatility.

    ``weekly_slope`` is the least-squares slope in positions per week, negative when improving.
    ``mean_move`` is the mean absolute change between consecutive positions. Both are null with one
    check. Sums stay integral until the final division, so a flat series has a slope of exactly 0.
    """
    day = F.col("day")
    scaled_position = F.col("level")
    num_checks = F.count("*")
    points = (
        resolve_duplicates(rankings)
        .withColumns(
            {
                "day": F.unix_date("run_date").cast("long"),
                "level": to_hundredths("position"),
            }
        )
        .withColumn(
            "move",
            F.abs(scaled_position - F.lag(scaled_position).over(series_window())),
        )
    )

    def scaled_covariance(x: Column, y: Column) -> Column:
        numerator = to_wide_decimal(F.sum(x * y)) * num_checks - to_wide_decimal(
            F.sum(x)
        ) * F.sum(y)
        return numerator.cast("double")

    weekly_slope = F.try_divide(
        scaled_covariance(day, scaled_position) * 7, scaled_covariance(day, day) * 100
    )
    return points.groupBy(SERIES_KEY).agg(
        num_checks.alias("checks"),
        (F.sum(scaled_position) / (num_checks * 100)).alias("mean_position"),
        weekly_slope.alias("weekly_slope"),
        F.try_divide(F.sum("move"), (num_checks - 1) * 100).alias("mean_move"),
    )


def detect_unusual_moves(
    rankings: DataFrame, outlier_factor: int = 3, min_moves: int = 5
) -> DataFrame:
    """Detect moves of at least one position in the latest run that are outliers for their series.

    With a fixed threshold, noise from volatile keywords would hide moves in stable ones. Instead,
    a move must be at least ``outlier_factor`` times ``usual_move``, the mean size of at least
    ``min_moves`` earlier run-to-run moves.
    """
    run_dates = collect_distinct_dates(rankings)
    is_latest_run = date_in("run_date", run_dates[-1:])
    abs_change = F.abs("change")
    prior_count = F.col("earlier_moves")
    prior_total = F.col("earlier_total")
    latest_run_cols = ["run_date", "old_pos", "new_pos", "change"]
    series_stats = (
        pair_consecutive_runs(rankings, run_dates)
        .filter(abs_change.isNotNull())
        .groupBy(SERIES_KEY)
        .agg(
            *[
                F.max(F.when(is_latest_run, F.col(name))).alias(name)
                for name in latest_run_cols
            ],
            F.count_if(~is_latest_run).alias("earlier_moves"),
            F.sum(F.when(~is_latest_run, abs_change)).alias("earlier_total"),
        )
    )
    is_outlier = (prior_count >= min_moves) & (
        abs_change * prior_count >= prior_total * outlier_factor
    )
    return series_stats.filter(is_outlier & (abs_change >= MIN_CHANGE)).select(
        *SERIES_KEY,
        *latest_run_cols,
        rounded_ratio(prior_total, prior_count, TWO_DECIMAL_TYPE).alias("usual_move"),
    )


def find_top_ten_streaks(rankings: DataFrame, max_position: int = TOP_TEN) -> DataFrame:
    """Find each streak of consecutive runs in which a series ranked in the top ten.

    ``ended_by`` is ``ongoing``, ``declined`` if the next run still ranks it, or ``gone``.
    """
    window = series_window()
    end_reason = (
        F.when(F.col("next_date").isNull(), "ongoing")
        .when(F.lead("run_date").over(window) == F.col("next_date"), "declined")
        .otherwise("gone")
    )
    streak_rows = (
        with_run_calendar(
            resolve_duplicates(rankings), collect_distinct_dates(rankings)
        )
        .withColumn("ending", end_reason)
        .filter(F.col("position") <= max_position)
        # Gaps and islands: run number minus row number is constant within a streak.
        .withColumn("spell", F.col("run_no") - F.row_number().over(window))
    )
    streaks = streak_rows.groupBy(*SERIES_KEY, "spell").agg(
        F.min("run_date").alias("first_date"),
        F.max("run_date").alias("last_date"),
        F.count("*").alias("run_count"),
        F.min("position").alias("best_position"),
        F.max_by("ending", "run_date").alias("ended_by"),
    )
    return streaks.drop("spell")


def count_band_transitions(rankings: DataFrame) -> DataFrame:
    """Count series transitions between position bands for each run.

    ``share`` is relative to all series that started in ``from_band``.
    """
    counts = (
        pair_consecutive_runs(rankings)
        .groupBy(
            "run_date",
            position_band(F.col("old_pos")).alias("from_band"),
            position_band(F.col("new_pos")).alias("to_band"),
        )
        .agg(F.count("*").alias("series_count"))
    )
    from_band_total = F.sum("series_count").over(
        Window.partitionBy("run_date", "from_band")
    )
    return counts.withColumn("share", F.col("series_count") / from_band_total)


def store_overview_by_run(rankings: DataFrame) -> DataFrame:
    """Compute store totals per run date and the mean position gain since the store's prior run."""
    keyword_count = F.count("*")
    totals = (
        resolve_duplicates(rankings, "impressions", "clicks")
        .groupBy("domain", "run_date")
        .agg(
            keyword_count.alias("keywords"),
            F.count_if(F.col("position") <= TOP_TEN).alias("top_ten"),
            rounded_ratio(F.sum("position"), keyword_count, POSITION_TYPE).alias(
                "avg_pos"
            ),
            F.sum("impressions").alias("total_impr"),
            F.sum("clicks").alias("total_clicks"),
        )
    )
    previous_avg_pos = F.lag("avg_pos").over(
        Window.partitionBy("domain").orderBy("run_date")
    )
    return totals.withColumn("avg_pos_change", previous_avg_pos - F.col("avg_pos"))


def find_top_movers(rankings: DataFrame, days: int = 28, top_n: int = 5) -> DataFrame:
    """Find each store's largest position gains and losses.

    Compares the latest run with the most recent run at least ``days`` days before it.
    """
    run_dates = collect_distinct_dates(rankings)
    baseline_dates = [
        day for day in run_dates if day <= run_dates[-1] - timedelta(days)
    ]
    old, new = (
        rankings.filter(date_in("run_date", dates[-1:]))
        for dates in (baseline_dates, run_dates)
    )
    changes = changes_between_runs(old, new).filter(F.col("change").isNotNull())
    top_movers = top_n_per_group(
        changes, top_n, [F.abs("change").desc(), *TERM_KEY], ["domain", "status"]
    )
    return top_movers.select(
        "domain",
        F.col("status").alias("direction"),
        "place",
        *TERM_KEY,
        "old_pos",
        "new_pos",
        "change",
    )


def detect_store_wide_drops(rankings: DataFrame, min_keywords: int = 5) -> DataFrame:
    """Detect runs in which a store's median change is a drop of at least one position.

    The exact median is computed from a histogram of the distinct two-decimal changes, so a large
    store's keywords are never shuffled to a single task.
    """
    group_keys = ["domain", "run_date", "previous_date"]
    change = F.col("change")
    count = F.col("count")
    matched = F.col("matched")
    histogram = (
        pair_consecutive_runs(rankings)
        .filter(change.isNotNull())
        .groupBy(*group_keys, change)
        .count()
    )
    window = Window.partitionBy(group_keys)
    running_count = F.sum(count).over(window.orderBy(change))
    cumulative = histogram.withColumns(
        {"so_far": running_count, "matched": F.sum(count).over(window)}
    )
    lower_median = F.min(F.when(F.col("so_far") * 2 >= matched, change))
    upper_median = F.min(F.when(F.col("so_far") * 2 > matched, change))
    medians = cumulative.groupBy(*group_keys, matched).agg(
        F.sum(F.when(change <= -MIN_CHANGE, count).otherwise(0)).alias("declined"),
        ((lower_median + upper_median) / 2).alias("median_change"),
    )
    return medians.filter(
        (matched >= min_keywords) & (F.col("median_change") <= -MIN_CHANGE)
    )
