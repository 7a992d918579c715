"""Standard reports on the ranking history, sorted and formatted for display.

The *latest check* is the set of rows with the maximum ``checked_at`` in the history. Reports rank
on exact values before formatting; ``place`` holds that rank, and tied rows share a rank.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ranktide.functions.dates import check_date
from ranktide.functions.decimals import exact_mean_sort_keys, rounded_ratio
from ranktide.functions.display import (
    format_decimal,
    format_percent,
    store_label,
    trend_label,
)
from ranktide.functions.positions import TOP_TEN
from ranktide.functions.text import keyword_like
from ranktide.operators.history import last_seen, latest_check, select_series
from ranktide.operators.ranking import top_n_per_group, with_rank
from ranktide.operators.skew import join_lookup, sort_skewed_rows
from ranktide.operators.watchlist import ENTRY, entries
from ranktide.schemas import RANKINGS_SCHEMA, SERIES_KEY, SERIES_SORT_KEY, without
from ranktide.workspace import materialize

# Position change assigned to a keyword's first check when ranking the position-change report.
NEW_KEYWORD_MOVE = 999

EXPORT_SCHEMA = without(RANKINGS_SCHEMA, "volume", "run_date")


def latest_rankings(rankings: DataFrame, latest: Column | None = None) -> DataFrame:
    """Return all keywords in the latest check, best position first."""
    ranked = with_rank(latest_check(rankings, latest), [F.col("position")])
    report = _format_report_columns(
        ranked, "store", "keyword", "pos", "impr", "clicks", "ctr", "date", "place"
    )
    return sort_skewed_rows(report, "place", "store", "keyword")


def position_changes(rankings: DataFrame) -> DataFrame:
    """Compare each series' latest and previous positions, largest absolute change first.

    Series missing from the latest check are still included, with the date of their last check.
    """
    latest_two = top_n_per_group(
        rankings, 2, [F.desc("checked_at"), "position"], SERIES_SORT_KEY
    )

    def get_position(recency_rank: int) -> Column:
        return F.max(F.when(F.col("place") == recency_rank, F.col("position")))

    changes = latest_two.groupBy(SERIES_SORT_KEY).agg(
        get_position(1).alias("current"),
        get_position(2).alias("previous"),
        F.max(check_date()).alias("date"),
    )
    current = F.col("current")
    previous = F.col("previous")
    abs_change = F.coalesce(F.abs(previous - current), F.lit(NEW_KEYWORD_MOVE))
    report = with_rank(materialize(changes), [-abs_change]).select(
        store_label().alias("store"),
        "keyword",
        format_decimal(current).alias("current"),
        format_decimal(previous).alias("previous"),
        trend_label(current, previous).alias("change"),
        "date",
        "place",
    )
    return sort_skewed_rows(report, "place", "store", "keyword")


def best_performers(
    rankings: DataFrame, count: int = 10, latest: Column | None = None
) -> DataFrame:
    """Return the top ``count`` rows by position in the latest check, across all stores."""
    order = ["position", *SERIES_KEY, "impressions", "clicks", "ctr"]
    top_rows = top_n_per_group(latest_check(rankings, latest), count, order)
    return _format_report_columns(
        top_rows, "place", "store", "keyword", "pos", "impressions", "clicks", "ctr"
    )


def worst_performers(
    rankings: DataFrame, beyond: int = TOP_TEN, latest: Column | None = None
) -> DataFrame:
    """Return keywords in the latest check with a position greater than ``beyond``, worst first."""
    low_ranking = latest_check(rankings, latest).filter(F.col("position") > beyond)
    ranked = with_rank(low_ranking, [-F.col("position")])
    report = _format_report_columns(
        ranked, "store", "keyword", "pos", "impressions", "clicks", "place"
    )
    return sort_skewed_rows(report, "place", "store", "keyword")


def keyword_trends(rankings: DataFrame, pattern: str, count: int = 20) -> DataFrame:
    """Return the most recent checks for keywords matching ``pattern`` (see ``keyword_like``)."""
    matching = rankings.filter(keyword_like(F.col("keyword"), pattern))
    order = [
        F.desc("checked_at"),
        *SERIES_KEY,
        "position",
        "impressions",
        "clicks",
        "ctr",
    ]
    recent_checks = top_n_per_group(matching, count, order)
    return _format_report_columns(
        recent_checks, "place", "date", "store", "pos", "impressions", "clicks", "ctr"
    )


def store_overview(rankings: DataFrame, latest: Column | None = None) -> DataFrame:
    """Return per-store metrics for the latest check, best mean position first.

    Mean position and mean CTR are simple averages over keywords, not weighted by traffic.
    """
    keyword_count = F.col("keywords")
    totals = (
        latest_check(rankings, latest)
        .groupBy("domain")
        .agg(
            F.count("*").alias("keywords"),
            F.sum("position").alias("position_total"),
            F.min("position").alias("best_pos"),
            F.max("position").alias("worst_pos"),
            F.sum("impressions").alias("total_impr"),
            F.sum("clicks").alias("total_clicks"),
            F.sum("ctr").alias("ctr_total"),
        )
    )
    position_total = F.col("position_total")
    ranked = with_rank(
        materialize(totals), exact_mean_sort_keys(position_total, keyword_count)
    )
    return ranked.select(
        store_label().alias("store"),
        keyword_count,
        format_decimal(
            rounded_ratio(position_total, keyword_count, DecimalType(18, 1))
        ).alias("avg_pos"),
        format_decimal(F.col("best_pos")).alias("best_pos"),
        format_decimal(F.col("worst_pos")).alias("worst_pos"),
        "total_impr",
        "total_clicks",
        format_percent(
            rounded_ratio(F.col("ctr_total"), keyword_count, DecimalType(18, 3))
        ).alias("avg_ctr"),
        "place",
    ).orderBy("place", "store")


def no_data_keywords(config: DataFrame, rankings: DataFrame) -> DataFrame:
    """Return config entries missing from the latest check, in config order, with ``last_seen``."""
    joined = join_lookup(entries(config), last_seen(rankings), SERIES_SORT_KEY, "left")
    latest = rankings.agg(F.max("checked_at")).scalar()
    return joined.filter(
        F.col("last_seen").isNull() | (F.col("last_seen") < latest)
    ).orderBy(ENTRY)


def export_rows(rankings: DataFrame) -> DataFrame:
    """Return the full history for export, newest check first, then by domain and keyword."""
    return sort_skewed_rows(
        rankings.select(EXPORT_SCHEMA.names), F.desc("checked_at"), "domain", "keyword"
    )


def get_recent_checks(rankings: DataFrame, count: int = 10) -> DataFrame:
    """Return the ``count`` most recent history rows, unformatted."""
    recent_checks = top_n_per_group(
        rankings, count, [F.desc("checked_at"), *SERIES_KEY, "position", "impressions"]
    )
    return recent_checks.select(
        "place", "domain", "keyword", "position", "impressions", "checked_at"
    )


def keyword_history(rankings: DataFrame, domain: str, keyword: str) -> DataFrame:
    """Return all checks for one keyword and store across all countries, newest first."""
    checks = select_series(rankings, domain, keyword)
    report = checks.select("keyword", "position", "impressions", "checked_at")
    return sort_skewed_rows(report, F.desc("checked_at"), "position")


def get_store_rankings(
    rankings: DataFrame, domain: str, latest: Column | None = None
) -> DataFrame:
    """Return one store's rows in the latest check, best first; empty if the store is not in that check."""
    store_rows = select_series(latest_check(rankings, latest), domain)
    report = store_rows.select("keyword", "position", "clicks", "impressions", "ctr")
    return sort_skewed_rows(report, "position", "keyword")


def position_trend(rankings: DataFrame, domain: str, keyword: str) -> DataFrame:
    """Return ``keyword_history`` with check dates. Checks on the same day remain separate rows."""
    checks = keyword_history(rankings, domain, keyword)
    return _format_report_columns(checks, "date", "keyword", "position", "impressions")


def _format_report_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Select report columns from history rows, applying display formatting where it is defined."""
    display_exprs = {
        "store": store_label(),
        "pos": format_decimal(F.col("position")),
        "impr": F.col("impressions"),
        "ctr": format_percent(F.col("ctr")),
        "date": check_date(),
    }
    return df.select(
        [
            display_exprs[name].alias(name) if name in display_exprs else name
            for name in columns
        ]
    )
