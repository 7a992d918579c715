"""Tests comparing sketch-based estimates with exact results from DuckDB."""

from datetime import timedelta

import pytest

from ranktide.jobs.storage import store_daily_sketches
from ranktide.operators import sketches
from ranktide.plans import traffic
from ranktide.sources.tables import read_table
from tests.comparing import connect_duckdb
from tests.rows import MONDAY, fact, table, values

FACTS_WITH_IMPRESSIONS_SQL = (
    "(FROM search_facts WHERE impressions > 0 AND keyword IS NOT NULL)"
)


@pytest.fixture(params=["large_sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_exact_results(data_dir, query):
    with connect_duckdb(data_dir) as connection:
        return {row[:2]: row[2:] for row in connection.sql(query).fetchall()}


def assert_counts_are_close(result_df, expected):
    """Assert that the first metric matches exactly and the approximate counts are within 5%."""
    actual = {row[:2]: row[2:] for row in result_df.collect()}
    assert actual.keys() == expected.keys()
    for key, (exact_metric, *counts) in expected.items():
        assert actual[key][0] == exact_metric
        assert list(actual[key][1:]) == pytest.approx(counts, rel=0.05)


def test_approx_distinct_queries_per_month(spark, data_dir):
    query = f"""
        SELECT domain, date_trunc('month', date)::DATE, sum(impressions), count(DISTINCT keyword),
               count(DISTINCT keyword) FILTER (clicks > 0)
        FROM {FACTS_WITH_IMPRESSIONS_SQL} GROUP BY ALL"""
    result_df = traffic.approx_distinct_queries(spark, data_dir)
    assert_counts_are_close(result_df, query_exact_results(data_dir, query))


def test_approx_reach_per_period_and_to_date(spark, data_dir):
    query = f"""
        SELECT run_date, domain, count(DISTINCT date) FILTER (date >= run_date - 10) AS days_seen,
               count(DISTINCT keyword) FILTER (date >= run_date - 10), count(DISTINCT keyword)
        FROM {FACTS_WITH_IMPRESSIONS_SQL} JOIN (SELECT DISTINCT run_date FROM check_runs) ON date <= run_date - 3
        GROUP BY ALL HAVING days_seen > 0"""
    result_df = traffic.approx_period_reach(spark, data_dir)
    assert_counts_are_close(result_df, query_exact_results(data_dir, query))


def test_daily_sketches_are_stored_incrementally(spark, tmp_path):
    for days_back, keywords in (
        (4, ["stale"]),
        (3, ["hose", ""]),
        (4, ["hose", "rake"]),
    ):
        rows = [fact(keyword, 5, MONDAY - timedelta(days_back)) for keyword in keywords]
        sketches_df = store_daily_sketches(
            table(spark, "search_facts", rows), str(tmp_path)
        )
    reach_df = sketches.estimate_period_reach(sketches_df, [MONDAY])
    assert values(reach_df, "days_seen", "period_queries", "queries_to_date") == [
        (2, 3, 3)
    ]


def test_position_percentiles(spark, data_dir):
    query = """
        SELECT if(grouping(domain) = 1, 'all', 'domain'), coalesce(domain, ''), count(*),
               quantile_disc(position::DOUBLE, [0.25, 0.5, 0.75, 0.95])
        FROM search_facts WHERE impressions > 0 AND position IS NOT NULL GROUP BY ROLLUP (domain)"""
    rows = traffic.approx_position_quantiles(spark, data_dir).collect()
    assert {row[:2]: (row[2], list(row[3:])) for row in rows} == query_exact_results(
        data_dir, query
    )


@pytest.mark.parametrize("partitions", [1, 32])
def test_heavy_hitters_are_exact_regardless_of_partitioning(
    spark, data_dir, partitions
):
    query = f"""
        SELECT country, keyword, sum(impressions), sum(sum(impressions)) OVER (PARTITION BY country)
        FROM {FACTS_WITH_IMPRESSIONS_SQL} GROUP BY country, keyword"""
    exact_totals = query_exact_results(data_dir, query)
    facts_df = read_table(spark, data_dir, "search_facts").repartition(partitions)
    actual = {
        row[:2]: row[2:]
        for row in sketches.find_heavy_hitter_queries(facts_df).collect()
    }
    assert actual == {
        key: sums for key, sums in exact_totals.items() if 500 * sums[0] >= sums[1]
    }
