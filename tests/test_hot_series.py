"""Check that fact aggregations are unchanged when some series are handled as hot keys."""

import pytest
from pyspark.sql import functions as F

from ranktide.operators import skew
from ranktide.plans import collection, history, streams, traffic
from ranktide.schemas import SERIES_KEY
from ranktide.sources.tables import read_table
from tests.comparing import assert_matches_sql, get_reference_sql

PLANS = [
    streams.stream_period_metrics,
    traffic.daily_rolling_position,
    traffic.period_metrics_all_queries,
    traffic.late_fact_restatement,
    collection.collect_run_summary,
    history.history_reconcile,
]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("plan", PLANS)
def test_plan_matches_reference_sql_with_hot_keys(
    spark, awkward_dir, monkeypatch, plan
):
    counts_df = (
        read_table(spark, awkward_dir, "search_facts").groupBy(SERIES_KEY).count()
    )
    monkeypatch.setattr(skew, "TASK_ROWS", counts_df.agg(F.median("count")).first()[0])
    assert_matches_sql(plan(spark, awkward_dir), get_reference_sql(plan), awkward_dir)
