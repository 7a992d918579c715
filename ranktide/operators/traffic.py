"""Search traffic aggregates and watchlist coverage analysis."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ranktide.functions.decimals import rounded_ratio, to_wide_decimal
from ranktide.functions.positions import MIN_CHANGE, TOP_TEN
from ranktide.operators.history import latest_check, resolve_duplicates
from ranktide.operators.periods import (
    explode_to_periods,
    mean_position,
    period_metrics,
    summed_measures,
    usable_facts,
)
from ranktide.operators.ranking import top_n_per_group, with_rank
from ranktide.operators.runs import collect_distinct_dates
from ranktide.operators.skew import join_lookup
from ranktide.operators.watchlist import (
    entries,
    filter_tracked,
    prefilter_tracked,
    stores,
    get_tracked_series,
)
from ranktide.schemas import DESKTOP, MOBILE, SERIES_KEY, SERIES_SORT_KEY
from ranktide.workspace import materialize

_MARKET_KEY = ["domain", "country"]


def untracked_queries(
    facts: DataFrame, config: DataFrame, run: DataFrame, top_n: int = 20
) -> DataFrame:
    """Return each store's top untracked queries by impressions for one run's period."""
    metrics = period_metrics(facts, collect_distinct_dates(run))
    untracked = join_lookup(
        metrics, get_tracked_series(config), SERIES_SORT_KEY, "left_anti"
    )
    in_market = join_lookup(
        untracked,
        stores(config).select(_MARKET_KEY).distinct(),
        _MARKET_KEY,
        "left_semi",
    )
    top_queries = top_n_per_group(
        in_market, top_n, [F.desc("impressions"), "keyword"], _MARKET_KEY
    )
    return top_queries.select(
        *_MARKET_KEY, "place", "keyword", "impressions", "clicks", "position"
    )


def watchlist_coverage(facts: DataFrame, config: DataFrame) -> DataFrame:
    """Aggregate each site's traffic by ``kind``.

    ``withheld`` traffic has no query; ``tracked`` is on the watchlist; ``other_country`` is for a
    keyword that the site tracks only in other countries; the rest is ``untracked``.
    """
    query_keys = ["keyword", "domain"]
    traffic_aggs = [F.sum(name).alias(name) for name in ("impressions", "clicks")]
    tracked = get_tracked_series(config).select(*SERIES_KEY, F.lit(True).alias("here"))
    tracked_any_country = (
        entries(config).select(*query_keys, F.lit(True).alias("anywhere")).distinct()
    )
    series_traffic = (
        usable_facts(facts)
        .groupBy(SERIES_KEY)
        .agg(*traffic_aggs)
        .join(tracked, SERIES_KEY, "left")
    )
    kind = (
        F.when(F.col("keyword").isNull(), "withheld")
        .when(F.col("here"), "tracked")
        .when(F.col("anywhere"), "other_country")
        .otherwise("untracked")
    )
    totals = (
        series_traffic.join(tracked_any_country, query_keys, "left")
        .groupBy("domain", kind.alias("kind"))
        .agg(F.count_distinct("keyword").alias("queries"), *traffic_aggs)
    )
    site_total = F.sum("impressions").over(Window.partitionBy("domain"))
    return totals.withColumn("impression_share", F.col("impressions") / site_total)


def find_device_gaps(facts: DataFrame, config: DataFrame, run: DataFrame) -> DataFrame:
    """Find tracked series whose mobile and desktop positions differ by at least one.

    Covers one run's period; a snapshot only shows the position combined across devices. ``gap``
    is positive where mobile ranks better.
    """
    device_aggs = [
        F.sum(F.when(F.col("device") == device, F.col(name))).alias(
            f"{device.lower()}_{name}"
        )
        for device in (MOBILE, DESKTOP)
        for name in ("impressions", "position_sum")
    ]
    candidates = prefilter_tracked(usable_facts(facts), config)
    totals = (
        explode_to_periods(candidates, collect_distinct_dates(run))
        .groupBy(SERIES_KEY)
        .agg(*device_aggs)
    )
    positions = filter_tracked(totals, config).select(
        *SERIES_KEY,
        "mobile_impressions",
        "desktop_impressions",
        mean_position("mobile_position_sum", "mobile_impressions").alias(
            "mobile_position"
        ),
        mean_position("desktop_position_sum", "desktop_impressions").alias(
            "desktop_position"
        ),
    )
    gap = F.col("desktop_position") - F.col("mobile_position")
    return positions.withColumn("gap", gap).filter(F.abs("gap") >= MIN_CHANGE)


def traffic_rollup(facts: DataFrame) -> DataFrame:
    """Roll up traffic by site, country and week, with subtotals and exact distinct query counts.

    ``level`` is ``week``, ``country``, ``domain`` or ``all``; a week is identified by its Monday.
    """
    dimensions = [*_MARKET_KEY, "week"]
    # Rollup replicates its input once per level, so pre-aggregate to one row per series and week.
    weekly = (
        usable_facts(facts)
        .groupBy(*SERIES_KEY, F.trunc("date", "week").alias("week"))
        .agg(*summed_measures())
    )
    level = F.get(
        F.lit(["week", "country", "domain", "all"]), F.bit_count(F.grouping_id())
    )
    totals = weekly.rollup(dimensions).agg(
        level.alias("level"),
        F.count_distinct("keyword").alias("queries"),
        *summed_measures(),
    )
    impressions = F.col("impressions")
    return totals.filter(impressions.isNotNull()).select(
        "level",
        *dimensions,
        "queries",
        impressions,
        "clicks",
        (F.col("position_sum").cast("double") / (impressions * 100.0)).alias(
            "position"
        ),
        (F.col("clicks") / impressions).alias("ctr"),
    )


def find_click_opportunities(rankings: DataFrame, config: DataFrame) -> DataFrame:
    """Rank keywords outside the top ten by the monthly clicks they would gain by reaching it.

    The estimate is the keyword's search volume times its click-through rate (CTR) gap to
    ``target_ctr``, the CTR of its store's top-ten keywords in the latest check.
    """
    with_impressions = latest_check(rankings).filter(F.col("impressions") > 0)
    deduplicated = resolve_duplicates(with_impressions, "impressions", "clicks", per=[])
    top_ten = deduplicated.filter(F.col("position") <= TOP_TEN)
    targets = top_ten.groupBy("domain").agg(
        F.sum("clicks").alias("target_clicks"),
        F.sum("impressions").alias("target_impressions"),
    )
    with_volume = get_tracked_series(config).filter(F.col("volume") > 0)
    outside_top_ten = deduplicated.filter(F.col("position") > TOP_TEN).join(
        with_volume, SERIES_SORT_KEY
    )
    candidates = join_lookup(outside_top_ten, targets, ["domain"])

    # Put both CTRs over a common denominator so that comparison and rounding are exact.
    ctr_gap_numerator = to_wide_decimal("target_clicks") * to_wide_decimal(
        "impressions"
    ) - to_wide_decimal("clicks") * to_wide_decimal("target_impressions")
    denominator = to_wide_decimal("target_impressions") * to_wide_decimal("impressions")
    extra_clicks = rounded_ratio(
        ctr_gap_numerator * to_wide_decimal("volume"), denominator, DecimalType(19, 0)
    )
    opportunities = candidates.filter(ctr_gap_numerator > 0).select(
        *SERIES_KEY,
        "position",
        "volume",
        (F.col("target_clicks") / F.col("target_impressions")).alias("target_ctr"),
        extra_clicks.cast("long").alias("extra_clicks"),
    )
    return with_rank(
        materialize(opportunities), [-F.col("extra_clicks")], within=["domain"]
    )
