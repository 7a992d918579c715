"""Reporting periods and date and timestamp literals."""

from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Search data lags by two to three days, so the reporting period spans from ten to three days
# before the run date, inclusive.
PERIOD_START_LAG = 10
PERIOD_END_LAG = 3
PERIOD_LAGS = range(PERIOD_END_LAG, PERIOD_START_LAG + 1)
PERIOD_DAYS = len(PERIOD_LAGS)

# Date and timestamp formats used in CSV files.
DATE_FORMAT = "yyyy-MM-dd"
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def period_start(run_date: Column | str) -> Column:
    """Return the first day of the reporting period for ``run_date``."""
    return F.date_sub(run_date, PERIOD_START_LAG)


def period_end(run_date: Column | str) -> Column:
    """Return the last day of the reporting period for ``run_date``."""
    return F.date_sub(run_date, PERIOD_END_LAG)


def days_in_periods(run_dates: Iterable[date]) -> list[date]:
    """Return the sorted, distinct dates in the reporting periods of ``run_dates``."""
    return sorted(
        {run_date - timedelta(lag) for run_date in run_dates for lag in PERIOD_LAGS}
    )


def check_date(checked_at: str = "checked_at") -> Column:
    """Return the date of a check, which can differ from the run date if the run spans midnight."""
    return F.col(checked_at).cast("date")


def time_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal, unaffected by the session or system time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def epoch_minute(timestamp: Column | str) -> Column:
    """Convert ``timestamp`` to whole wall-clock minutes since 1970-01-01."""
    epoch_day = F.unix_date(F.to_date(timestamp)).cast("long")
    return (epoch_day * 24 + F.hour(timestamp)) * 60 + F.minute(timestamp)


def date_in(column: str, dates: Iterable[date]) -> Column:
    """Build an ``IN`` predicate on a date column that allows partition pruning."""
    literals = _date_literals(dates)
    return F.expr(f"`{column}` IN ({literals})") if literals else F.lit(False)


def day_array(dates: Sequence[date]) -> Column:
    """Return ``dates`` as an array literal."""
    return F.expr(f"CAST(array({_date_literals(dates)}) AS array<date>)")


def _date_literals(dates: Iterable[date]) -> str:
    return ", ".join(f"DATE '{day.isoformat()}'" for day in dates)
