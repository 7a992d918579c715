"""Tables maintained from the stream of stored lookup responses."""

from abc import abstractmethod
from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ranktide.functions.dates import check_date, date_in
from ranktide.operators import incidents, usage
from ranktide.operators.incidents import BURST_GAP, BURSTS, RECOVERIES, RECOVERY_HORIZON
from ranktide.operators.responses import get_lookup_outcomes
from ranktide.operators.runs import collect_distinct_dates
from ranktide.schemas import (
    API_USAGE_SCHEMA,
    COUNT_TYPE,
    DATE_TYPE,
    SERIES_SCHEMA,
    TEXT_TYPE,
    TIMESTAMP_TYPE,
    build_schema,
)
from ranktide.streaming.base import StreamingTable, log_batch

CALLS_SCHEMA = build_schema(
    SERIES_SCHEMA,
    lookup_id=COUNT_TYPE,
    checked_at=TIMESTAMP_TYPE,
    status=TEXT_TYPE,
    date=DATE_TYPE,
)

_ONE_DAY = timedelta(days=1)


class _CallTable(StreamingTable):
    """Logs API calls by call date, then recomputes the results that depend on those dates.

    Duplicates of a call share its timestamp and land in the same log partition, so they are
    deduplicated no matter how late they arrive.
    """

    follows = "lookup_responses"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.calls = self._table("calls", CALLS_SCHEMA)

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        calls_df = self._of_interest(get_lookup_outcomes(batch_df)).withColumn(
            "date", check_date()
        )
        self._refresh(log_batch(self.calls, calls_df, batch_id))

    def _of_interest(self, calls_df: DataFrame) -> DataFrame:
        return calls_df

    def _calls_on(self, dates: Iterable[date]) -> DataFrame:
        return self.calls.read(dates).dropDuplicates(["lookup_id"])

    @abstractmethod
    def _refresh(self, batch_dates: list[date]) -> None:
        """Recompute from the log all results that calls on ``batch_dates`` can affect."""


class QuotaUsage(_CallTable):
    """API calls per day compared with the daily quota."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.usage = self._table("usage", API_USAGE_SCHEMA)

    def read(self) -> DataFrame:
        return usage.quota_usage(self.usage.read())

    def _refresh(self, batch_dates: list[date]) -> None:
        self.usage.replace(usage.compute_daily_usage(self._calls_on(batch_dates)))


class ErrorBursts(_CallTable):
    """Bursts of failed lookups per store, partitioned by start date."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.bursts = self._table("bursts", build_schema(BURSTS, date=DATE_TYPE))

    def read(self) -> DataFrame:
        return self.bursts.read().select(BURSTS.names)

    def _of_interest(self, calls_df: DataFrame) -> DataFrame:
        return incidents.failed_calls(calls_df)

    def _refresh(self, batch_dates: list[date]) -> None:
        affected_dates = self._with_linked_days(batch_dates)
        bursts_df = incidents.error_bursts(self._calls_on(affected_dates))
        self.bursts.replace_days(
            affected_dates, bursts_df.withColumn("date", check_date("first_at"))
        )

    def _with_linked_days(self, batch_dates: list[date]) -> set[date]:
        """Expand ``batch_dates`` transitively to the adjacent dates that a burst could span.

        A burst can cross midnight only if a call failed in the first minute of the new day.
        """
        logged_dates = set(self.calls.days())
        affected_dates = set(batch_dates)
        previous_dates = {
            day: day - _ONE_DAY
            for day in logged_dates
            if day - _ONE_DAY in logged_dates
        }
        is_just_after_midnight = F.to_date(F.col("checked_at") - BURST_GAP) < F.col(
            "date"
        )
        while boundary_dates := [
            day
            for day, prev_day in previous_dates.items()
            if (day in affected_dates) != (prev_day in affected_dates)
        ]:
            linked_dates = collect_distinct_dates(
                self.calls.read(boundary_dates).filter(is_just_after_midnight), "date"
            )
            if not linked_dates:
                break
            affected_dates.update(linked_dates, map(previous_dates.get, linked_dates))
        return affected_dates


class FailureRecoveries(_CallTable):
    """Each failed lookup matched to its series' next success, partitioned by failure date."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.recoveries = self._table(
            "recoveries", build_schema(RECOVERIES, date=DATE_TYPE)
        )

    def read(self) -> DataFrame:
        return self.recoveries.read().select(RECOVERIES.names)

    def _refresh(self, batch_dates: list[date]) -> None:
        # Look back one horizon for failures a success could resolve, then ahead for their matches.
        offsets = [timedelta(days) for days in range(RECOVERY_HORIZON.days + 1)]
        affected_dates = {day - offset for day in batch_dates for offset in offsets}
        calls_df = self._calls_on(
            {day + offset for day in affected_dates for offset in offsets}
        )
        recoveries_df = incidents.failure_recoveries(calls_df).withColumn(
            "date", check_date("failed_at")
        )
        self.recoveries.replace(recoveries_df.filter(date_in("date", affected_dates)))
