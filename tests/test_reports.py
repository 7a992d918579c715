"""Tests for report ordering, formatting and file output."""

import csv
from datetime import timedelta
from decimal import Decimal

import pytest

from ranktide.errors import InvalidInputError, MissingInputError
from ranktide.jobs.reporting import ReportInputs, write_reports
from ranktide.operators import history, reports, usage
from tests.rows import (
    MONDAY,
    OTHER_SHOP,
    SHOP,
    THURSDAY,
    read_part_files,
    make_morning_timestamp,
    ranking,
    store,
    table,
    values,
)

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture(scope="module")
def rankings(spark):
    rows = [
        ranking(*entry)
        for entry in (("hose", 8), ("rake", 3), ("twine", 10), ("hoe", 20))
    ]
    rows += [
        ranking("hose", 5.5, THURSDAY, ctr=Decimal("0.5"), impressions=2),
        ranking("rake", 7.25, THURSDAY, ctr=Decimal("0.0005"), impressions=2000),
        ranking("twine", 10, THURSDAY),
        ranking("net", 10.01, THURSDAY),
        ranking("hose", 11, THURSDAY, domain=OTHER_SHOP),
        ranking("pot", 10, THURSDAY, domain=OTHER_SHOP),
    ]
    return table(spark, "rankings", rows)


def test_latest_rankings_sort_by_unrounded_position_and_ties_share_rank(rankings):
    assert values(
        reports.latest_rankings(rankings), "place", "keyword", "pos", "ctr"
    ) == [
        (1, "hose", "5.5", "50.0%"),
        (2, "rake", "7.3", "0.1%"),
        (3, "pot", "10.0", "10.0%"),
        (3, "twine", "10.0", "10.0%"),
        (5, "net", "10.0", "10.0%"),
        (6, "hose", "11.0", "10.0%"),
    ]


def test_position_changes_list_new_keywords_first_and_include_dropouts(rankings):
    changes_df = reports.position_changes(rankings)
    assert values(changes_df, "place", "keyword", "previous", "change", "date") == [
        (1, "hose", None, "NEW", THURSDAY),
        (1, "pot", None, "NEW", THURSDAY),
        (1, "hoe", None, "NEW", MONDAY),
        (1, "net", None, "NEW", THURSDAY),
        (5, "rake", "3.0", "↓ 4.3", THURSDAY),
        (6, "hose", "8.0", "↑ 2.5", THURSDAY),
        (7, "twine", "10.0", "→ 0", THURSDAY),
    ]


def test_best_and_worst_performers(rankings):
    assert values(reports.best_performers(rankings, 3), "keyword") == [
        "hose",
        "rake",
        "pot",
    ]
    assert values(reports.worst_performers(rankings), "keyword") == ["hose", "net"]


def test_store_overview_uses_unweighted_means(rankings):
    assert [tuple(row) for row in reports.store_overview(rankings).collect()] == [
        ("shop.example", 4, "8.2", "5.5", "10.0", 2022, 4, "17.5%", 1),
        ("other.example", 2, "10.5", "10.0", "11.0", 20, 2, "10.0%", 2),
    ]


def test_saved_queries_sort_by_recency_or_position(rankings):
    assert values(reports.keyword_trends(rankings, "HO%E"), "pos") == [
        "11.0",
        "5.5",
        "20.0",
        "8.0",
    ]
    assert values(reports.keyword_history(rankings, SHOP, "hose"), "position") == [
        5.5,
        8,
    ]
    assert values(reports.position_trend(rankings, SHOP, "hose"), "date") == [
        THURSDAY,
        MONDAY,
    ]
    assert values(reports.get_store_rankings(rankings, OTHER_SHOP), "keyword") == [
        "pot",
        "hose",
    ]


def test_no_data_keywords_preserve_config_order_and_include_last_seen(spark, rankings):
    config = table(spark, "store_configs", [store(1, "spade", "hose", "hoe")])
    missing_df = reports.no_data_keywords(config, rankings)
    assert values(missing_df, "keyword", "last_seen") == [
        ("spade", None),
        ("hoe", make_morning_timestamp(MONDAY)),
    ]


def test_latest_check_filters_by_timestamp_and_latest_run_by_date(spark):
    rows = [
        ranking("hose", 4, checked_at=make_morning_timestamp(MONDAY, 0)),
        ranking("rake", 9, checked_at=make_morning_timestamp(MONDAY, 0)),
        ranking("rake", 7, checked_at=make_morning_timestamp(MONDAY, 1)),
    ]
    rankings = table(spark, "rankings", rows)
    assert values(history.latest_check(rankings), "keyword") == ["rake"]
    latest_run_rows = values(
        history.latest_run(rankings), "keyword", "position", "copies"
    )
    assert sorted(latest_run_rows) == [("hose", 4, 1), ("rake", 7, 2)]


def test_quota_report_looks_back_seven_days_and_shows_overage(spark):
    calls = {-8: 1, -7: 3, 0: 1500, 1: None}
    rows = [
        {"date": THURSDAY + timedelta(offset), "api_calls": calls[offset]}
        for offset in calls
    ]
    report = usage.quota_report(table(spark, "api_usage", rows), THURSDAY)
    assert values(report, "quota_used") == [None, "125.0%", "0.3%"]
    assert values(report, "remaining") == [None, -300, 1197]


def test_schedule_lookups_fills_daily_budget_stalest_first(spark, rankings):
    keywords = ["rake", "hose", "hoe", "spade", "net", "hose"]
    config = table(spark, "store_configs", [store(1, *keywords)])
    schedule_df = usage.schedule_lookups(config, rankings, budget=2)
    assert sorted(values(schedule_df, "day_no", "slot", "keyword")) == [
        (1, 1, "spade"),
        (1, 2, "hoe"),
        (2, 1, "hose"),
        (2, 2, "net"),
        (3, 1, "rake"),
    ]


def test_writes_selected_reports_and_preserves_row_order(rankings, tmp_path):
    counts_df = write_reports(ReportInputs(rankings), str(tmp_path), [4, 1])
    expected = {"worst_performers": 2, "latest_rankings": 6}
    assert values(counts_df, "report", "row_count") == list(expected.items())
    assert {path.name for path in tmp_path.iterdir()} == set(expected)

    parts = read_part_files(tmp_path / "latest_rankings").values()
    rows = [row for part in parts for row in csv.DictReader(part.decode().splitlines())]
    assert [row["keyword"] for row in rows] == [
        "hose",
        "rake",
        "pot",
        "twine",
        "net",
        "hose",
    ]


@pytest.mark.parametrize(
    ("number", "error"), [(10, InvalidInputError), (7, MissingInputError)]
)
def test_writes_nothing_if_any_report_fails_validation(
    rankings, tmp_path, number, error
):
    with pytest.raises(error, match=f"report {number}"):
        write_reports(ReportInputs(rankings), str(tmp_path), [1, number])
    assert not list(tmp_path.iterdir())
