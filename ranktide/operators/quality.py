"""Data quality checks: fact validation, history audits and position reconciliation."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ranktide.functions.dates import check_date, period_end, period_start
from ranktide.functions.decimals import to_wide_decimal
from ranktide.functions.positions import MIN_CHANGE
from ranktide.operators.history import resolve_duplicates
from ranktide.operators.periods import mean_position, usable_facts, with_position_sum
from ranktide.operators.skew import aggregate_by_key
from ranktide.operators.watchlist import bloom_filter_by_keys
from ranktide.schemas import RANKINGS_SCHEMA, SERIES_KEY, SERIES_SORT_KEY
from ranktide.workspace import stage_as_parquet

ACCEPTED = "accepted"

# Snapshots store CTR to four decimal places, so allow this much rounding error.
CTR_TOLERANCE = Decimal("0.0001")


def fact_validation_status() -> Column:
    """Return a fact's first failed check, or ``accepted``. A missing keyword or device is valid."""
    impressions = F.col("impressions")
    clicks = F.col("clicks")
    position = F.col("position")
    return (
        F.when(impressions <= 0, "no_impressions")
        .when(position.isNull(), "no_position")
        .when(position < 1, "bad_position")
        .when((clicks < 0) | (clicks > impressions), "bad_clicks")
        .otherwise(ACCEPTED)
    )


def accepted_facts(facts: DataFrame) -> DataFrame:
    """Return the facts that pass validation."""
    return facts.filter(fact_validation_status() == ACCEPTED)


def summarise_validation(classified_facts: DataFrame) -> DataFrame:
    """Aggregate row counts, traffic and the latest load time by ``date`` and ``verdict``."""
    return classified_facts.groupBy("date", "verdict").agg(
        F.count("*").alias("fact_rows"),
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def arrival_lags(facts: DataFrame) -> DataFrame:
    """Aggregate usable facts by site and ``days_late``, the lag from fact date to load date.

    ``share_arrived`` is the cumulative share of the site's impressions loaded within that lag. It
    shows whether ending the period three days before a run allows enough time for that site.
    """
    impressions = F.col("impressions")
    site_window = Window.partitionBy("domain")
    lags = (
        usable_facts(facts)
        .groupBy(
            "domain", F.datediff(check_date("loaded_at"), "date").alias("days_late")
        )
        .agg(F.count("*").alias("fact_rows"), F.sum(impressions).alias("impressions"))
    )
    cumulative_impressions = F.sum(impressions).over(site_window.orderBy("days_late"))
    return lags.withColumn(
        "share_arrived", cumulative_impressions / F.sum(impressions).over(site_window)
    )


def audit_history(rankings: DataFrame) -> DataFrame:
    """Count rows, series, check times, exact duplicates and validation failures per run date."""
    impressions = F.col("impressions")
    clicks = F.col("clicks")
    clicks_error = F.abs(
        F.col("ctr") * to_wide_decimal(impressions)
        - to_wide_decimal(clicks).cast("decimal(25,6)")
    )
    violations = {
        "bad_position": F.col("position") < 1,
        "bad_counts": (impressions < 1) | (clicks < 0) | (clicks > impressions),
        "bad_ctr": (impressions > 0)
        & (clicks_error > impressions * F.lit(CTR_TOLERANCE)),
        "bad_period": (F.col("period_start") != period_start("run_date"))
        | (F.col("period_end") != period_end("run_date")),
    }
    row_count = F.col("count")
    count_exprs = {
        "row_count": row_count,
        "exact_repeats": row_count - 1,
        **{
            name: F.when(condition, row_count).otherwise(0)
            for name, condition in violations.items()
        },
    }
    # Aggregate by distinct row, then series, then date to get distinct counts without expanding the input.
    daily_counts = (
        rankings.groupBy(RANKINGS_SCHEMA.names)
        .count()
        .groupBy("run_date", *SERIES_KEY)
        .agg(*[F.sum(expr).alias(name) for name, expr in count_exprs.items()])
        .groupBy("run_date")
        .agg(
            F.count("*").alias("series_count"),
            *[F.sum(name).alias(name) for name in count_exprs],
        )
    )
    check_time_counts = rankings.groupBy("run_date").agg(
        F.count_distinct("checked_at").alias("check_times")
    )
    return daily_counts.join(check_time_counts, "run_date").select(
        "run_date",
        "row_count",
        "series_count",
        "check_times",
        "exact_repeats",
        *violations,
    )


def reconcile_history(rankings: DataFrame, facts: DataFrame) -> DataFrame:
    """Return stored positions that do not reconcile with the daily facts.

    ``finding`` is ``no_facts``, or ``differs`` if the recomputed position is off by one or more.
    Each row is checked over its own stored period, regardless of length.
    """
    stored_positions = resolve_duplicates(
        rankings, per=["period_start", "period_end"]
    ).select(
        *SERIES_KEY,
        "period_start",
        "period_end",
        F.col("position").alias("stored_position"),
    )
    difference = F.col("stored_position") - F.col("fact_position")
    is_mismatch = F.abs(difference) >= MIN_CHANGE
    finding = F.when(difference.isNull(), "no_facts").when(is_mismatch, "differs")
    candidate_facts = bloom_filter_by_keys(
        usable_facts(facts).dropna(subset=SERIES_KEY), rankings, SERIES_KEY
    )
    combined = candidate_facts.select(
        *SERIES_KEY, "date", "impressions", "position"
    ).unionByName(
        stage_as_parquet(stored_positions).withColumn("is_stored", F.lit(True)),
        allowMissingColumns=True,
    )
    sums = aggregate_by_key(combined, SERIES_SORT_KEY, _with_period_sums)
    recomputed = sums.withColumn("fact_position", mean_position())
    return recomputed.select(
        *SERIES_KEY,
        "period_start",
        "period_end",
        finding.alias("finding"),
        "stored_position",
        "fact_position",
        difference.alias("difference"),
    ).filter(F.col("finding").isNotNull())


def _with_period_sums(rows: DataFrame) -> DataFrame:
    """Sum the facts' ``impressions`` and ``position_sum`` for each stored period in ``rows``.

    A range join would compare every period of a series with every one of its days. Use prefix sums
    instead: sort the period boundaries with the daily sums and subtract their running totals.
    """
    period_cols = [*SERIES_KEY, "period_start", "period_end", "stored_position"]
    measures = ["impressions", "position_sum"]
    day_before_start = F.date_sub("period_start", 1)
    boundary_events = F.array(
        F.struct(day_before_start.alias("date"), F.lit(False).alias("closes")),
        F.struct(
            F.greatest(day_before_start, "period_end").alias("date"),
            F.lit(True).alias("closes"),
        ),
    )
    fact_events = F.array(F.struct("date", F.lit(None).cast("boolean").alias("closes")))
    timeline = (
        with_position_sum(rows)
        .groupBy(*period_cols, "is_stored", "date")
        .agg(*[F.sum(name).alias(name) for name in measures])
        .select(
            *period_cols,
            *measures,
            F.inline(
                F.when(F.col("is_stored"), boundary_events).otherwise(fact_events)
            ),
        )
    )
    cumulative_window = Window.partitionBy(SERIES_SORT_KEY).orderBy("date")
    running_totals = timeline.withColumns(
        {name: F.sum(name).over(cumulative_window) for name in measures}
    )

    def subtract_boundary_totals(name: str) -> Column:
        return F.sum(
            F.when(F.col("closes"), F.col(name)).otherwise(-F.col(name))
        ).alias(name)

    boundary_totals = running_totals.filter(F.col("closes").isNotNull())
    return boundary_totals.groupBy(period_cols).agg(
        *map(subtract_boundary_totals, measures)
    )
