"""Check that plan results are unchanged when size thresholds force the large-data code paths."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ranktide import plans
from ranktide.operators import ranking, runs, slices, watchlist
from tests.comparing import assert_matches_sql, get_reference_sql

PLANS = {
    name: plan for name, plan in plans.catalog().items() if get_reference_sql(plan)
}


@pytest.fixture(scope="module")
def checks(spark, awkward_dir):
    def check_plan(plan):
        assert_matches_sql(
            plan(session, awkward_dir), get_reference_sql(plan), awkward_dir
        )

    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ranking, "FEW_SCORES", 0)
        patch.setattr(runs, "FEW_RUNS", 0)
        patch.setattr(slices, "LARGE_GROUP", 1)
        patch.setattr(slices, "FEW_GROUPS", 0)
        patch.setattr(watchlist, "PIECE_ENTRIES", 2)
        patch.setattr(watchlist, "FILTER_WORDS", 1)
        pool = ThreadPoolExecutor(6)
        yield {name: pool.submit(check_plan, plan) for name, plan in PLANS.items()}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", PLANS)
def test_plan_matches_reference_sql_on_large_data_paths(checks, name):
    checks[name].result()
