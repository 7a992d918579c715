"""Plans for exact and approximate metrics over the daily search facts."""

from pyspark.sql import DataFrame, SparkSession

from ranktide.jobs.storage import store_daily_sketches
from ranktide.operators import periods, quality, sketches, traffic
from ranktide.operators.runs import collect_distinct_dates, newest_run
from ranktide.plans.common import read_tables, cast_decimals_to_double
from ranktide.sources.tables import read_table
from ranktide.workspace import make_scratch_path


def period_metrics_all_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute period metrics per run date for all queries, tracked or not."""
    facts, runs = read_tables(spark, data_dir, "search_facts", "check_runs")
    return cast_decimals_to_double(
        periods.period_metrics(facts, collect_distinct_dates(runs))
    )


def late_fact_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return run results affected by late-arriving facts, with their restated metrics."""
    tables = read_tables(spark, data_dir, "search_facts", "check_runs", "store_configs")
    return cast_decimals_to_double(periods.late_fact_restatement(*tables))


def fact_arrival_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each site's fact arrival lag in days to check whether runs wait long enough."""
    return quality.arrival_lags(read_table(spark, data_dir, "search_facts"))


def daily_rolling_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tracked keyword's daily position and trailing eight-day mean."""
    tables = read_tables(spark, data_dir, "search_facts", "store_configs")
    return cast_decimals_to_double(periods.daily_rolling_position(*tables))


def untracked_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's top 20 untracked queries by impressions in the latest period."""
    facts, config = read_tables(spark, data_dir, "search_facts", "store_configs")
    latest_run = newest_run(read_table(spark, data_dir, "check_runs"))
    return cast_decimals_to_double(traffic.untracked_queries(facts, config, latest_run))


def watchlist_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each site's search traffic covered by the watchlist."""
    tables = read_tables(spark, data_dir, "search_facts", "store_configs")
    return traffic.watchlist_coverage(*tables)


def device_position_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tracked keywords that rank differently on mobile and desktop in the latest period."""
    facts, config = read_tables(spark, data_dir, "search_facts", "store_configs")
    latest_run = newest_run(read_table(spark, data_dir, "check_runs"))
    return cast_decimals_to_double(traffic.find_device_gaps(facts, config, latest_run))


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate search performance by site, country and week, with subtotals."""
    return traffic.traffic_rollup(read_table(spark, data_dir, "search_facts"))


def click_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank keywords outside the top ten by the estimated monthly clicks gained by reaching it."""
    tables = read_tables(spark, data_dir, "rankings", "store_configs")
    return cast_decimals_to_double(traffic.find_click_opportunities(*tables))


def approx_distinct_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct queries with impressions and with clicks, per site and month."""
    return sketches.estimate_monthly_distinct_queries(
        read_table(spark, data_dir, "search_facts")
    )


def approx_period_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-period and cumulative distinct queries per site from stored daily sketches."""
    facts, runs = read_tables(spark, data_dir, "search_facts", "check_runs")
    daily_sketches = store_daily_sketches(facts, make_scratch_path(spark, "sketches"))
    return sketches.estimate_period_reach(daily_sketches, collect_distinct_dates(runs))


def approx_position_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of daily positions, per site and overall."""
    return cast_decimals_to_double(
        sketches.compute_position_quantiles(read_table(spark, data_dir, "search_facts"))
    )


def approx_heavy_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each country's heavy-hitter queries by impressions."""
    return sketches.find_heavy_hitter_queries(
        read_table(spark, data_dir, "search_facts")
    )
