"""Tests comparing plan output on a small dataset with hand-calculated results."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from decimal import Decimal

import pytest

from ranktide import plans
from ranktide.plans.common import NEW_SNAPSHOT as NEW
from ranktide.plans.common import OLD_SNAPSHOT as OLD
from tests.comparing import assert_same_rows
from tests.rows import (
    MONDAY,
    OTHER_SHOP,
    SHOP,
    THURSDAY,
    make_csv_line,
    fact,
    make_morning_timestamp,
    ranking,
    make_response,
    run,
    make_series_key,
    snapshot,
    store,
    write_tables,
)

EARLY_DATE = THURSDAY - timedelta(28)

# Dates in the reporting period of Monday's run only, both runs, and Thursday's run only.
FIRST = date(2026, 1, 2)
BOTH = date(2026, 1, 9)
LAST = date(2026, 1, 12)

HOSE, RAKE, SPADE, TWINE = (
    (SHOP, keyword, "fra") for keyword in ("hose", "rake", "spade", "twine")
)

TABLES = {
    "store_configs": [
        store(1, "hose", "rake", "spade", "hose"),
        store(2, "hose", domain=OTHER_SHOP),
    ],
    "check_runs": [run(1, MONDAY), run(2, THURSDAY)],
    "search_facts": [
        fact("hose", 8, FIRST),
        fact("hose", 2, BOTH, impressions=30, clicks=3),
        fact(
            "hose",
            6,
            LAST,
            device="DESKTOP",
            loaded_at=make_morning_timestamp(LAST + timedelta(5)),
        ),
        fact("hose", 9, BOTH, country="deu"),
        fact("rake", 3, BOTH),
        fact("twine", 5, BOTH, impressions=20),
        fact(None, 7, BOTH),
        fact("spade", None, BOTH),
    ],
    "fetch_errors": [
        *[{"run_id": 2, **make_series_key("rake"), "error": "status 403: denied"}] * 2,
        {
            "run_id": 1,
            **make_series_key("hose"),
            "domain": OTHER_SHOP,
            "error": "timeout",
        },
    ],
    "rankings": [
        ranking("hose", 12, EARLY_DATE),
        ranking("rake", 2, EARLY_DATE),
        ranking("hose", 8),
        ranking("rake", 2.5),
        *[ranking("spade", 20)] * 2,
        ranking("hose", 3, THURSDAY),
        ranking("rake", 6, THURSDAY),
        ranking("hose", 5, THURSDAY, domain=OTHER_SHOP),
        ranking("rake", 6, THURSDAY, domain=OTHER_SHOP, ctr=Decimal(10)),
        ranking("hoe", 0.5, THURSDAY, domain=OTHER_SHOP),
    ],
    "snapshot_lines": [
        *snapshot(
            OLD,
            make_csv_line("hose", 8, OLD),
            make_csv_line("rake", 3, OLD),
            make_csv_line("rake", 4, OLD),
        ),
        *snapshot(
            NEW,
            make_csv_line("hose", 5, NEW),
            make_csv_line("hose", 6, NEW),
            *[make_csv_line("twine", 9, NEW)] * 2,
            "torn",
        ),
    ],
    "lookup_responses": [
        *[make_response(1, "hose", make_morning_timestamp(NEW))] * 2,
        make_response(2, "rake", make_morning_timestamp(NEW), error="timeout"),
        make_response(3, "spade"),
    ],
}


def make_stored_record(day, series_key, position):
    period = day - timedelta(10), day - timedelta(3)
    return (
        day,
        *series_key,
        100,
        position,
        1,
        10,
        0.1,
        *period,
        make_morning_timestamp(day),
    )


EXPECTED = {
    "collect_run_summary": [(1, MONDAY, 3, 1, 1, 5), (2, THURSDAY, 2, 2, 1, 5)],
    "collect_daily_usage": [
        (MONDAY, 5, 4, 1, 0.4, 1195),
        (THURSDAY, 5, 4, 1, 0.4, 1195),
    ],
    "collect_misses": [
        (1, 2, *RAKE, 100, "error", "status 403: denied"),
        (1, 3, *SPADE, 100, "no_data", None),
        (2, 1, OTHER_SHOP, "hose", "fra", 100, "no_data", None),
    ],
    # "hose" moves by only 0.5 and its duplicate counts as new; "rake" counts as gone because its lookup failed.
    "collect_and_diff_files": [
        (MONDAY, THURSDAY, 0, 0, 1, 1, None, None, 0, 0, 2, 2, 1, 5)
    ],
    "collect_append_to_day": [
        (OLD, 3, 0, 3, 2, 1),
        (NEW, 4, 1, 5, 2, 2),
        (MONDAY, 0, 1, 1, 1, 0),
    ],
    "store_lookup_failures": [
        (SHOP, "403", 1, 1, THURSDAY, THURSDAY, True),
        (OTHER_SHOP, "other", 1, 1, MONDAY, MONDAY, False),
    ],
    "diff_new_keywords": [(*HOSE, 100, 6, 1, 10), *[(*TWINE, 100, 9, 1, 10)] * 2],
    "diff_new_series": [(*TWINE, 100, 9, 1, 10)],
    "diff_gone_keywords": [(*RAKE, 100, 4, 1, 10)],
    "diff_all_runs": [
        (MONDAY, EARLY_DATE, SHOP, 1, 0, 1, 1, 0, 4, None),
        (THURSDAY, MONDAY, SHOP, 1, 1, 0, 0, 1, 5, 3.5),
        (THURSDAY, MONDAY, OTHER_SHOP, 0, 0, 0, 3, 0, None, None),
    ],
    "saved_recent_checks": [
        (1, OTHER_SHOP, "hoe", 0.5, 10, make_morning_timestamp(THURSDAY)),
        (2, OTHER_SHOP, "hose", 5, 10, make_morning_timestamp(THURSDAY)),
        (3, OTHER_SHOP, "rake", 6, 10, make_morning_timestamp(THURSDAY)),
        (4, SHOP, "hose", 3, 10, make_morning_timestamp(THURSDAY)),
        (5, SHOP, "rake", 6, 10, make_morning_timestamp(THURSDAY)),
        (6, SHOP, "hose", 8, 10, make_morning_timestamp(MONDAY)),
        (7, SHOP, "rake", 2.5, 10, make_morning_timestamp(MONDAY)),
        (8, SHOP, "spade", 20, 10, make_morning_timestamp(MONDAY)),
        (9, SHOP, "spade", 20, 10, make_morning_timestamp(MONDAY)),
        (10, SHOP, "hose", 12, 10, make_morning_timestamp(EARLY_DATE)),
    ],
    "history_recency_moves": [
        (*HOSE, 1, make_morning_timestamp(THURSDAY), 3, 8, 5),
        (*HOSE, 2, make_morning_timestamp(MONDAY), 8, 12, 4),
        (*HOSE, 3, make_morning_timestamp(EARLY_DATE), 12, None, None),
        (*RAKE, 1, make_morning_timestamp(THURSDAY), 6, 2.5, -3.5),
        (*RAKE, 2, make_morning_timestamp(MONDAY), 2.5, 2, -0.5),
        (*RAKE, 3, make_morning_timestamp(EARLY_DATE), 2, None, None),
        (*SPADE, 1, make_morning_timestamp(MONDAY), 20, 20, 0),
        (*SPADE, 2, make_morning_timestamp(MONDAY), 20, None, None),
        (
            OTHER_SHOP,
            "hoe",
            "fra",
            1,
            make_morning_timestamp(THURSDAY),
            0.5,
            None,
            None,
        ),
        (OTHER_SHOP, "hose", "fra", 1, make_morning_timestamp(THURSDAY), 5, None, None),
        (OTHER_SHOP, "rake", "fra", 1, make_morning_timestamp(THURSDAY), 6, None, None),
    ],
    "history_audit": [
        (EARLY_DATE, 2, 2, 1, 0, 0, 0, 0, 0),
        (MONDAY, 4, 3, 1, 1, 0, 0, 0, 0),
        (THURSDAY, 5, 5, 1, 0, 1, 0, 1, 0),
    ],
    "store_overview_by_run": [
        (SHOP, EARLY_DATE, 2, 1, 7, 20, 2, None),
        (SHOP, MONDAY, 3, 2, 10.17, 30, 3, -3.17),
        (SHOP, THURSDAY, 2, 2, 4.5, 20, 2, 5.67),
        (OTHER_SHOP, THURSDAY, 3, 3, 3.83, 30, 3, None),
    ],
    "store_top_movers": [
        (SHOP, "improved", 1, "hose", "fra", 12, 3, 9),
        (SHOP, "declined", 1, "rake", "fra", 2, 6, -4),
    ],
    "position_band_transitions": [
        (MONDAY, "beyond", "top10", 1, 1),
        (MONDAY, "top3", "top3", 1, 1),
        (MONDAY, "absent", "beyond", 1, 1),
        (THURSDAY, "top10", "top3", 1, 1),
        (THURSDAY, "top3", "top10", 1, 1),
        (THURSDAY, "beyond", "absent", 1, 1),
        (THURSDAY, "absent", "top10", 2, 2 / 3),
        (THURSDAY, "absent", "top3", 1, 1 / 3),
    ],
    "fact_arrival_lags": [(SHOP, 2, 6, 90, 0.9), (SHOP, 5, 1, 10, 1)],
    "daily_rolling_position": [
        (*HOSE, FIRST, 10, 8, 10, 8),
        (*HOSE, BOTH, 30, 2, 40, 3.5),
        (*HOSE, LAST, 10, 6, 40, 3),
        (*RAKE, BOTH, 10, 3, 10, 3),
    ],
    "untracked_queries": [(SHOP, "fra", 1, "twine", 20, 1, 5)],
    "watchlist_coverage": [
        (SHOP, "tracked", 2, 60, 6, 0.6),
        (SHOP, "untracked", 1, 20, 1, 0.2),
        (SHOP, "other_country", 1, 10, 1, 0.1),
        (SHOP, "withheld", 0, 10, 1, 0.1),
    ],
    "device_position_gaps": [(*HOSE, 30, 10, 2, 6, 4)],
    "traffic_rollup": [
        ("week", SHOP, "fra", date(2025, 12, 29), 1, 10, 1, 8, 0.1),
        ("week", SHOP, "fra", date(2026, 1, 5), 3, 70, 6, 260 / 70, 6 / 70),
        ("week", SHOP, "fra", LAST, 1, 10, 1, 6, 0.1),
        ("week", SHOP, "deu", date(2026, 1, 5), 1, 10, 1, 9, 0.1),
        ("country", SHOP, "fra", None, 3, 90, 8, 400 / 90, 8 / 90),
        ("country", SHOP, "deu", None, 1, 10, 1, 9, 0.1),
        ("domain", SHOP, None, None, 3, 100, 9, 4.9, 0.09),
        ("all", None, None, None, 3, 100, 9, 4.9, 0.09),
    ],
    "shared_keyword_leaders": [
        ("hose", "fra", 2, SHOP, 3, OTHER_SHOP, 2),
        ("rake", "fra", 2, OTHER_SHOP, 6, SHOP, 0),
    ],
    "store_overlap_pairs": [(OTHER_SHOP, SHOP, 2, 0, 1, 2 / 3)],
    "stream_period_metrics": [
        (MONDAY, *HOSE, 3.5, 4, 40, 0.1),
        (MONDAY, *RAKE, 3, 1, 10, 0.1),
        (THURSDAY, *HOSE, 3, 4, 40, 0.1),
        (THURSDAY, *RAKE, 3, 1, 10, 0.1),
    ],
    "stream_snapshots_to_history": [
        make_stored_record(OLD, HOSE, 8),
        make_stored_record(OLD, RAKE, 3),
        make_stored_record(OLD, RAKE, 4),
        make_stored_record(NEW, HOSE, 5),
        make_stored_record(NEW, HOSE, 6),
        make_stored_record(NEW, TWINE, 9),
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("worked"), **TABLES)

    def run_plan(name):
        return plans.catalog()[name](spark, data_dir).collect()

    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(run_plan, name) for name in EXPECTED}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED)
def test_plan_matches_hand_calculated_result(results, name):
    assert_same_rows(results[name].result(), EXPECTED[name])
