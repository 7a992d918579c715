"""Per-series metrics for each run's reporting period, computed from daily search facts.

Facts are additive, so every metric derives from three sums: clicks, impressions and impressions
times position. Facts are partitioned by series, with the partition count scaled to the data size,
and skewed series are pre-aggregated before the shuffle.
"""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ranktide.functions.dates import PERIOD_DAYS, PERIOD_LAGS, days_in_periods, date_in
from ranktide.functions.decimals import to_hundredths, rounded_ratio, to_wide_decimal
from ranktide.operators.runs import prepare_runs_for_join
from ranktide.operators.skew import aggregate_by_key
from ranktide.operators.watchlist import filter_tracked, prefilter_tracked
from ranktide.schemas import POSITION_TYPE, RATE_TYPE, SERIES_KEY, SERIES_SORT_KEY

MEASURES = ["clicks", "impressions", "position_sum"]


def is_usable() -> Column:
    """Return a predicate matching facts with a non-null position and positive impressions."""
    return F.col("position").isNotNull() & (F.col("impressions") > 0)


def with_position_sum(facts: DataFrame) -> DataFrame:
    """Add ``position_sum``: impressions times position in hundredths, which can overflow 64 bits."""
    return facts.withColumn(
        "position_sum", to_hundredths("position") * to_wide_decimal("impressions")
    )


def usable_facts(facts: DataFrame) -> DataFrame:
    """Filter to usable facts and add ``position_sum``."""
    return with_position_sum(facts.filter(is_usable()))


def summed_measures() -> list[Column]:
    """Return a sum expression for each measure, for usable facts or pre-aggregated rows."""
    return [F.sum(name).alias(name) for name in MEASURES]


def daily_sums(facts: DataFrame) -> DataFrame:
    """Sum the measures of usable facts by series and ``date``."""
    return usable_facts(facts).groupBy(*SERIES_KEY, "date").agg(*summed_measures())


def mean_position(
    position_sum_col: str = "position_sum", impressions_col: str = "impressions"
) -> Column:
    """Return the impression-weighted mean position, rounded to two decimal places."""
    return rounded_ratio(
        F.col(position_sum_col), to_wide_decimal(impressions_col) * 100, POSITION_TYPE
    )


def with_position_and_ctr(sums: DataFrame) -> DataFrame:
    """Derive ``position`` and ``ctr`` (a fraction with six decimal places) from summed measures."""
    ctr = rounded_ratio(F.col("clicks"), F.col("impressions"), RATE_TYPE)
    return sums.withColumns({"position": mean_position(), "ctr": ctr}).drop(
        "position_sum"
    )


def explode_to_periods(daily: DataFrame, run_dates: Sequence[date]) -> DataFrame:
    """Explode each row to every ``run_date`` whose period contains its ``date``.

    ``lag`` is the number of days from ``date`` to ``run_date``. Periods overlap, but a date maps to
    at most eight run dates, so enumerating them avoids a range join. Dates outside all periods are
    pruned from the scan.
    """
    daily = daily.filter(date_in("date", days_in_periods(run_dates)))
    if len(run_dates) == 1:
        run_date = F.lit(run_dates[0])
        return daily.withColumns(
            {"lag": F.date_diff(run_date, "date"), "run_date": run_date}
        )
    return explode_to_all_periods(daily).filter(date_in("run_date", run_dates))


def explode_to_all_periods(daily: DataFrame) -> DataFrame:
    """Explode rows like ``explode_to_periods``, treating every day as a run date."""
    lags = F.sequence(F.lit(PERIOD_LAGS[0]), F.lit(PERIOD_LAGS[-1]))
    exploded = daily.withColumn("lag", F.explode(lags))
    return exploded.withColumn("run_date", F.date_add("date", "lag"))


def aggregate_by_period(
    facts: DataFrame,
    run_dates: Sequence[date],
    aggregate_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``aggregate_fn`` to the usable facts after ``explode_to_periods``.

    ``aggregate_fn`` must not combine rows from different series. Each fact is shuffled once, before
    it is exploded to its periods.
    """
    period_facts = facts.filter(date_in("date", days_in_periods(run_dates)))
    return aggregate_by_key(
        period_facts,
        SERIES_SORT_KEY,
        lambda df: aggregate_fn(explode_to_periods(usable_facts(df), run_dates)),
    )


def period_sums(facts: DataFrame, run_dates: Sequence[date]) -> DataFrame:
    """Sum measures and count ``days_seen`` by run date and series, excluding null (withheld) keywords."""
    # A bitmask with one bit per day of the period counts distinct days without a second shuffle.
    days_seen = (
        F.bit_count(F.bit_or(F.expr("shiftleft(1, lag)")))
        .cast("long")
        .alias("days_seen")
    )
    return aggregate_by_period(
        facts.filter(F.col("keyword").isNotNull()),
        run_dates,
        lambda df: df.groupBy("run_date", *SERIES_KEY).agg(
            *summed_measures(), days_seen
        ),
    )


def period_metrics(facts: DataFrame, run_dates: Sequence[date]) -> DataFrame:
    """Compute position, clicks, impressions and CTR by run date and series, tracked or not."""
    return with_position_and_ctr(period_sums(facts, run_dates)).select(
        "run_date", *SERIES_KEY, "position", "clicks", "impressions", "ctr", "days_seen"
    )


def late_fact_restatement(
    facts: DataFrame, runs: DataFrame, config: DataFrame
) -> DataFrame:
    """Compare each tracked series' metrics as of a run with those restated for late-arriving facts.

    Returns one row per run and series whose period has facts loaded after the run started.
    """
    runs, run_dates = prepare_runs_for_join(runs)
    is_on_time = F.col("loaded_at") <= F.col("checked_at")
    agg_exprs = [
        F.count_if(~is_on_time).alias("late_rows"),
        F.sum(F.when(is_on_time, F.col("impressions")).otherwise(0)).alias(
            "impressions_then"
        ),
        F.sum(F.when(is_on_time, F.col("position_sum"))).alias("position_sum_then"),
        *summed_measures(),
    ]
    sums = aggregate_by_period(
        prefilter_tracked(facts, config),
        run_dates,
        lambda df: df.join(runs, "run_date")
        .groupBy("run_id", *SERIES_KEY)
        .agg(*agg_exprs),
    )
    restated = filter_tracked(sums, config).filter(F.col("late_rows") > 0)
    return restated.select(
        "run_id",
        *SERIES_KEY,
        "late_rows",
        "impressions_then",
        mean_position("position_sum_then", "impressions_then").alias("position_then"),
        F.col("impressions").alias("impressions_now"),
        mean_position().alias("position_now"),
    )


def daily_rolling_position(facts: DataFrame, config: DataFrame) -> DataFrame:
    """Compute each tracked series' daily position and its trailing mean over ``PERIOD_DAYS`` days.

    The window runs over daily aggregates, so it has at most one row per series and calendar day.
    """
    daily = aggregate_by_key(
        prefilter_tracked(facts, config), SERIES_SORT_KEY, daily_sums
    )
    trailing_window = (
        Window.partitionBy(SERIES_SORT_KEY)
        .orderBy(F.unix_date("date"))
        .rangeBetween(1 - PERIOD_DAYS, Window.currentRow)
    )
    rolling_sums = filter_tracked(daily, config).withColumns(
        {
            f"rolling_{name}": F.sum(name).over(trailing_window)
            for name in ("impressions", "position_sum")
        }
    )
    return rolling_sums.select(
        *SERIES_KEY,
        "date",
        "impressions",
        mean_position().alias("position"),
        "rolling_impressions",
        mean_position("rolling_position_sum", "rolling_impressions").alias(
            "rolling_position"
        ),
    )
