"""Period metrics maintained from the stream of daily search facts."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ranktide.functions.dates import PERIOD_LAGS
from ranktide.operators.periods import (
    MEASURES,
    daily_sums,
    explode_to_all_periods,
    summed_measures,
    usable_facts,
    with_position_and_ctr,
)
from ranktide.operators.responses import METRICS
from ranktide.operators.runs import collect_distinct_dates
from ranktide.operators.skew import aggregate_by_key
from ranktide.operators.watchlist import (
    filter_tracked,
    bloom_filter_by_keys,
    prefilter_tracked,
)
from ranktide.schemas import (
    COUNT_TYPE,
    DATE_TYPE,
    POSITION_SUM_TYPE,
    SERIES_KEY,
    SERIES_SCHEMA,
    SERIES_SORT_KEY,
    build_schema,
)
from ranktide.streaming.base import StreamingTable
from ranktide.streaming.revised import MergeOnReadTable

PERIOD_KEY = ["run_date", *SERIES_KEY]
PERIOD_SUMS_SCHEMA = build_schema(
    SERIES_SCHEMA,
    run_date=DATE_TYPE,
    clicks=COUNT_TYPE,
    impressions=COUNT_TYPE,
    position_sum=POSITION_SUM_TYPE,
)


class PeriodFigures(StreamingTable):
    """Position, clicks, impressions and CTR per run date and tracked series.

    Most of a period's facts arrive before its run exists. Period sums are therefore stored for
    every calendar date, and ``runs`` only filters them on read. A batch increments the sums of
    only the periods and series it has facts for, no matter how late those facts arrive.
    """

    follows = "search_facts"

    def __init__(
        self, spark: SparkSession, folder: str, config: DataFrame, runs: DataFrame
    ) -> None:
        super().__init__(spark, folder)
        self.config, self.runs = config, runs
        self.sums = MergeOnReadTable(
            spark, f"{folder}/sums", PERIOD_SUMS_SCHEMA, PERIOD_KEY, "run_date"
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        candidates_df = prefilter_tracked(batch_df, self.config)
        increments_df = aggregate_by_key(
            candidates_df, SERIES_SORT_KEY, self._period_sums
        )
        fact_dates = collect_distinct_dates(usable_facts(candidates_df), "date")
        run_dates = {day + timedelta(lag) for day in fact_dates for lag in PERIOD_LAGS}
        affected_df = explode_to_all_periods(candidates_df)
        existing_df = self.sums.read(
            run_dates,
            batch_id,
            lambda df: bloom_filter_by_keys(df, affected_df, PERIOD_KEY),
        )
        previous_sums_df = existing_df.select(
            *PERIOD_KEY, F.struct(*MEASURES).alias("before")
        )
        totals_df = increments_df.join(
            previous_sums_df, PERIOD_KEY, "left"
        ).withColumns(
            {
                measure: _null_safe_add(F.col(measure), F.col("before")[measure])
                for measure in MEASURES
            }
        )
        self.sums.revise(totals_df.select(PERIOD_SUMS_SCHEMA.names), batch_id)

    def read(self) -> DataFrame:
        return with_position_and_ctr(
            self.sums.read(collect_distinct_dates(self.runs))
        ).select(*PERIOD_KEY, *METRICS)

    def _period_sums(self, facts_df: DataFrame) -> DataFrame:
        daily_df = filter_tracked(daily_sums(facts_df), self.config)
        return (
            explode_to_all_periods(daily_df).groupBy(PERIOD_KEY).agg(*summed_measures())
        )


def _null_safe_add(left: Column, right: Column) -> Column:
    """Add two columns, ignoring nulls. The result is null if both are null."""
    return F.coalesce(left + right, left, right)
