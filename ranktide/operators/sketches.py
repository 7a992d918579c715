"""Search fact summaries that support map-side aggregation: sketches, histograms and sums."""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ranktide.functions.dates import day_array, period_end
from ranktide.operators.periods import explode_to_periods, usable_facts
from ranktide.operators.skew import join_lookup

# 2^13 HyperLogLog registers: about 4 KB per sketch, with a standard error near 1%.
SKETCH_BITS = 13

PERCENTILES = (25, 50, 75, 95)


def estimate_monthly_distinct_queries(facts: DataFrame) -> DataFrame:
    """Estimate distinct queries shown and clicked per site and month, with exact impression totals."""
    clicked_keyword = F.when(F.col("clicks") > 0, F.col("keyword"))
    return (
        _filter_queries_with_impressions(facts)
        .groupBy("domain", F.trunc("date", "month").alias("month"))
        .agg(
            F.sum("impressions").alias("impressions"),
            F.hll_sketch_estimate(_keyword_sketch_agg(F.col("keyword"))).alias(
                "queries"
            ),
            F.hll_sketch_estimate(_keyword_sketch_agg(clicked_keyword)).alias(
                "clicked_queries"
            ),
        )
    )


def build_daily_sketches(facts: DataFrame) -> DataFrame:
    """Build one HLL sketch of distinct ``queries`` per site and date."""
    grouped = _filter_queries_with_impressions(facts).groupBy("domain", "date")
    return grouped.agg(_keyword_sketch_agg(F.col("keyword")).alias("queries"))


def estimate_period_reach(sketches: DataFrame, run_dates: Sequence[date]) -> DataFrame:
    """Estimate distinct queries per run date and site, within the period and cumulatively to its end.

    Reads only the output of ``build_daily_sketches``. For the cumulative estimate, each day is
    merged into the first run whose period ends on or after it. The per-run sketches are then
    accumulated, so no day is merged more than once.
    """
    period_sketches = explode_to_periods(sketches, run_dates).select(
        "run_date", "domain", "queries"
    )
    eligible_run_dates = F.filter(
        day_array(sorted(run_dates)),
        lambda run_date: period_end(run_date) >= F.col("date"),
    )
    incremental_sketches = sketches.select(
        F.get(eligible_run_dates, 0).alias("run_date"),
        "domain",
        F.col("queries").alias("additions"),
    ).filter(F.col("run_date").isNotNull())
    by_run = (
        period_sketches.unionByName(incremental_sketches, allowMissingColumns=True)
        .groupBy("run_date", "domain")
        .agg(
            F.count("queries").alias("days_seen"),
            F.hll_sketch_estimate(F.hll_union_agg("queries")).alias("period_queries"),
            F.when(F.count("additions") > 0, F.hll_union_agg("additions")).alias(
                "additions"
            ),
        )
    )
    cumulative_sketch = F.hll_union_agg("additions").over(
        Window.partitionBy("domain").orderBy("run_date")
    )
    reach = by_run.withColumn(
        "queries_to_date", F.hll_sketch_estimate(cumulative_sketch)
    )
    return reach.filter(F.col("days_seen") > 0).drop("additions")


def compute_position_quantiles(facts: DataFrame) -> DataFrame:
    """Compute position percentiles per site and across all sites (``level`` is ``all``).

    Uses a histogram of distinct positions. At two decimal places there are only tens of thousands
    of values, so this is cheaper than a quantile sketch and gives exact percentiles.
    """
    group_cols = ["level", "domain"]
    count, total = F.col("count"), F.col("fact_rows")
    site_counts = usable_facts(facts).groupBy("domain", "position").count()
    overall_counts = site_counts.groupBy("position").agg(F.sum(count).alias("count"))
    histogram = site_counts.withColumn("level", F.lit("domain")).unionByName(
        overall_counts.withColumns({"level": F.lit("all"), "domain": F.lit("")})
    )
    group_window = Window.partitionBy(group_cols)
    cumulative_counts = histogram.withColumns(
        {
            "so_far": F.sum(count).over(group_window.orderBy("position")),
            "fact_rows": F.sum(count).over(group_window),
        }
    )

    def compute_percentile(percent: int) -> Column:
        meets_threshold = F.col("so_far") * 100 >= total * percent
        return F.min(F.when(meets_threshold, F.col("position"))).alias(f"p{percent}")

    return cumulative_counts.groupBy(*group_cols, total).agg(
        *map(compute_percentile, PERCENTILES)
    )


def find_heavy_hitter_queries(facts: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find queries with at least ``min_share`` of a country's impressions across sites, using exact sums."""
    query_facts = _filter_queries_with_impressions(facts)
    impressions = F.col("impressions")
    query_totals = query_facts.groupBy("country", "keyword").agg(
        F.sum(impressions).alias("impressions")
    )
    country_totals = query_facts.groupBy("country").agg(
        F.sum(impressions).alias("country_impressions")
    )
    min_impressions = F.col("country_impressions") * F.lit(Decimal(str(min_share)))
    return join_lookup(query_totals, country_totals, ["country"]).filter(
        impressions >= min_impressions
    )


def _filter_queries_with_impressions(facts: DataFrame) -> DataFrame:
    return facts.filter((F.col("impressions") > 0) & F.col("keyword").isNotNull())


def _keyword_sketch_agg(keyword: Column) -> Column:
    """Return an aggregate expression that builds an HLL sketch of non-null keywords.

    Sketches ignore empty strings, so each keyword is prefixed with a character.
    """
    return F.hll_sketch_agg(F.concat(F.lit(":"), keyword), SKETCH_BITS)
