"""Views of the ranking history: the latest check, deduplicated runs and run-over-run changes.

The history contains duplicate rows and dates with multiple runs. Time series views first
deduplicate each series to one row per run date, using partial aggregation before the shuffle. Each
series' window then holds at most one row per calendar day, regardless of the number of duplicates.
"""

from collections.abc import Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ranktide.functions.dates import check_date, day_array, date_in, time_literal
from ranktide.functions.positions import position_delta
from ranktide.operators.ranking import with_row_number
from ranktide.operators.runs import collect_distinct_dates, with_run_calendar
from ranktide.schemas import (
    RANKINGS_SCHEMA,
    SERIES_KEY,
    SERIES_SORT_KEY,
    TERM_KEY,
    TEXT_TYPE,
    build_schema,
)

MERGED_RANKINGS = build_schema(RANKINGS_SCHEMA, action=TEXT_TYPE)


def select_series(
    rows: DataFrame,
    domain: str | None = None,
    keyword: str | None = None,
    country: str | None = None,
) -> DataFrame:
    """Filter ``rows`` by exact match on the series key values provided."""
    for column, value in zip(SERIES_KEY, (domain, keyword, country)):
        if value is not None:
            rows = rows.filter(F.col(column) == value)
    return rows


def last_checks(rankings: DataFrame) -> dict[date, datetime]:
    """Collect the latest ``checked_at`` for each run date."""
    return dict(rankings.groupBy("run_date").agg(F.max("checked_at")).collect())


def is_latest(check_times: Mapping[date, datetime]) -> Column:
    """Build a predicate for the latest check in ``last_checks`` that prunes other dates' files."""
    if not check_times:
        return F.lit(False)
    max_checked_at = max(check_times.values())
    run_dates = [
        run_date
        for run_date, checked_at in check_times.items()
        if checked_at == max_checked_at
    ]
    return date_in("run_date", run_dates) & (
        F.col("checked_at") == time_literal(max_checked_at)
    )


def latest_check(rankings: DataFrame, predicate: Column | None = None) -> DataFrame:
    """Return the rows with the table's maximum ``checked_at``, including duplicates.

    If lookups are timestamped individually, this covers only the run's last second; use
    ``latest_run`` for the whole day. Pass a ``predicate`` from ``is_latest`` to avoid an extra scan.
    """
    return rankings.filter(
        is_latest(last_checks(rankings)) if predicate is None else predicate
    )


def preferred_record(*columns: Column | str) -> Column:
    """Return an aggregate that selects one of a series' rows as a struct.

    The latest check is selected. Ties break by lowest position, then highest ``columns`` in order.
    """
    negated_position = (-F.col("position")).alias("_negated")
    return F.max(
        F.struct("checked_at", negated_position, "position", *columns)
    ).dropFields("_negated")


def resolve_duplicates(
    rankings: DataFrame, *columns: str, per: Sequence[str] = ("run_date",)
) -> DataFrame:
    """Deduplicate by series and ``per``, keeping the fields selected by ``preferred_record``."""
    deduplicated = rankings.groupBy(*SERIES_SORT_KEY, *per).agg(
        preferred_record(*columns).alias("winner")
    )
    return deduplicated.select(*SERIES_KEY, *per, "winner.*")


def latest_run(rankings: DataFrame) -> DataFrame:
    """Return one row per series for the latest run date, with its original row count as ``copies``."""
    latest_rows = rankings.filter(
        date_in("run_date", collect_distinct_dates(rankings)[-1:])
    )
    deduplicated = latest_rows.groupBy(*SERIES_SORT_KEY, "run_date").agg(
        preferred_record("impressions", "clicks", "ctr").alias("winner"),
        F.count("*").alias("copies"),
    )
    value_columns = ["position", "clicks", "impressions", "ctr", "checked_at"]
    return deduplicated.select(
        *SERIES_KEY, "run_date", *[f"winner.{name}" for name in value_columns], "copies"
    )


def last_seen(rankings: DataFrame) -> DataFrame:
    """Return each series with its latest check timestamp as ``last_seen``."""
    return rankings.groupBy(SERIES_KEY).agg(F.max("checked_at").alias("last_seen"))


def term_positions(check: DataFrame) -> DataFrame:
    """Return the best ``position`` per term and domain within a single check."""
    return check.groupBy(*TERM_KEY, "domain").agg(F.min("position").alias("position"))


def series_window() -> WindowSpec:
    """Return a window partitioned by series and ordered by run date."""
    return Window.partitionBy(SERIES_SORT_KEY).orderBy("run_date")


def pair_consecutive_runs(
    rankings: DataFrame, run_dates: Sequence[date] | None = None
) -> DataFrame:
    """Compare each run date with the previous one, returning a row per series present on either.

    Columns: ``run_date``, ``previous_date``, the series key, ``old_pos``, ``new_pos`` and ``change``.
    A position is null if the series is absent on that date.
    """
    run_dates = collect_distinct_dates(rankings) if run_dates is None else run_dates
    position = F.col("position")
    window = series_window()
    in_previous_run = F.lag("run_date").over(window) == F.col("previous_date")
    missing_from_next_run = (
        ~F.lead("run_date").over(window).eqNullSafe(F.col("next_date"))
    )
    observations = with_run_calendar(
        resolve_duplicates(rankings), run_dates
    ).withColumns(
        {
            "earlier": F.when(in_previous_run, F.lag(position).over(window)),
            "leaves": missing_from_next_run,
        }
    )

    def build_pair(*values: Column) -> Column:
        names = ("run_date", "previous_date", "old_pos", "new_pos")
        return F.struct(*[value.alias(name) for value, name in zip(values, names)])

    current_pair = build_pair(
        F.col("run_date"), F.col("previous_date"), F.col("earlier"), position
    )
    gone_pair = build_pair(F.col("next_date"), F.col("run_date"), position, F.lit(None))
    pairs = F.when(F.col("leaves"), F.array(current_pair, gone_pair)).otherwise(
        F.array(current_pair)
    )
    return (
        observations.select(*SERIES_KEY, F.inline(pairs))
        .filter(F.col("previous_date").isNotNull())
        .withColumn("change", position_delta(F.col("old_pos"), F.col("new_pos")))
    )


def with_recency_and_change(rankings: DataFrame) -> DataFrame:
    """Add each row's ``recency`` in its series (1 is latest) and change from the previous position."""
    numbered = with_row_number(
        rankings.select(*SERIES_KEY, "checked_at", "position"),
        "recency",
        order=[F.desc("checked_at"), "position"],
        within=SERIES_SORT_KEY,
        from_next_row={"previous_position": "position"},
    )
    change = position_delta(F.col("previous_position"), F.col("position"))
    return numbered.select(
        *SERIES_KEY,
        "recency",
        "checked_at",
        "position",
        "previous_position",
        change.alias("change"),
    )


def as_of_month_ends(rankings: DataFrame) -> DataFrame:
    """Return each series' last known position as of the end of every month that has any checks.

    A series' last check in a month is forward-filled until the month of its next check.
    """
    monthly = rankings.withColumn("checked_in", F.last_day(check_date()))
    month_ends = day_array(collect_distinct_dates(monthly, "checked_in"))
    month_window = Window.partitionBy(SERIES_SORT_KEY).orderBy("checked_in")
    latest_per_month = resolve_duplicates(monthly, per=["checked_in"]).withColumn(
        "replaced_in", F.lead("checked_in").over(month_window)
    )

    def is_valid_at(month_end: Column) -> Column:
        is_superseded = F.coalesce(month_end >= F.col("replaced_in"), F.lit(False))
        return (month_end >= F.col("checked_in")) & ~is_superseded

    return latest_per_month.select(
        F.explode(F.filter(month_ends, is_valid_at)).alias("month_end"),
        *SERIES_KEY,
        "position",
        "checked_at",
    ).withColumn("age_days", F.datediff("month_end", check_date()))


def merge_rankings(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert ``incoming`` into ``stored``, returning one row per series and run date.

    The latest check is kept. Ties prefer the incoming row, then the better metrics. ``action`` is
    ``inserted`` for a new key, ``updated`` if a stored row was replaced, and ``kept`` otherwise.
    """
    value_columns = [
        "impressions",
        "clicks",
        "ctr",
        "volume",
        "period_start",
        "period_end",
        "position",
    ]

    def tag_source(rows: DataFrame, is_incoming: bool) -> DataFrame:
        return rows.select(
            *RANKINGS_SCHEMA.names, F.lit(is_incoming).alias("is_incoming")
        )

    merged = (
        tag_source(stored, False)
        .unionByName(tag_source(incoming, True))
        .groupBy(*SERIES_SORT_KEY, "run_date")
        .agg(
            F.max(
                F.struct(
                    "checked_at", "is_incoming", -F.col("position"), *value_columns
                )
            ).alias("won"),
            F.bool_and("is_incoming").alias("is_first"),
        )
    )
    action = (
        F.when(F.col("is_first"), "inserted")
        .when(F.col("won.is_incoming"), "updated")
        .otherwise("kept")
    )
    return merged.select(
        *SERIES_KEY, "run_date", "won.*", action.alias("action")
    ).select(MERGED_RANKINGS.names)
