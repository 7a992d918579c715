"""Example-based tests for analyses of multi-run history and daily facts."""

from datetime import date, timedelta

import pytest

from ranktide.operators import (
    competition,
    diff,
    history,
    periods,
    quality,
    traffic,
    trends,
)
from tests.rows import (
    MONDAY,
    fact,
    make_morning_timestamp,
    ranking,
    run,
    make_series_key,
    store,
    table,
    values,
)

WEEKS = [MONDAY + timedelta(weeks=week) for week in range(7)]


def make_weekly_history(spark, **positions_by_keyword):
    """Build a rankings DataFrame with one run per week. None omits the keyword from that run."""
    rows = [
        ranking(keyword, position, day)
        for keyword, positions in positions_by_keyword.items()
        for position, day in zip(positions, WEEKS)
        if position is not None
    ]
    return table(spark, "rankings", rows)


def test_top_ten_streak_ends_on_decline_or_missing_run(spark):
    rankings_df = make_weekly_history(
        spark, hose=[10, 4, 10.01, 9, None, 2, 3], rake=[50] * 7
    )
    streaks_df = trends.find_top_ten_streaks(rankings_df).orderBy("first_date")
    assert values(
        streaks_df, "first_date", "run_count", "best_position", "ended_by"
    ) == [
        (WEEKS[0], 2, 4, "declined"),
        (WEEKS[3], 1, 9, "gone"),
        (WEEKS[5], 2, 2, "ongoing"),
    ]


def test_jitter_has_a_slope_of_exactly_zero(spark):
    rankings_df = make_weekly_history(
        spark, falling=[3, None, 7], jitter=[4.1, 3.3, 4.1], once=[5]
    )
    slopes_df = trends.compute_trend_slopes(rankings_df).orderBy("keyword")
    assert values(slopes_df, "weekly_slope", "mean_move") == [
        (2, 4),
        (0, 0.8),
        (None, None),
    ]


def test_unusual_moves_are_relative_to_keyword_volatility(spark):
    rankings_df = make_weekly_history(
        spark, steady=[5, 5.5, 5, 5.5, 5, 5, 7], jumpy=[5, 8, 5, 8, 2, 5, 7]
    )
    unusual_moves_df = trends.detect_unusual_moves(rankings_df)
    assert values(unusual_moves_df, "keyword", "change", "usual_move") == [
        ("steady", -2, 0.4)
    ]


@pytest.mark.parametrize(("third", "expected"), [(11.5, [(6, 3, -1)]), (11.49, [])])
def test_store_wide_drop_detection_uses_exact_median(spark, third, expected):
    new_positions = dict(zip("abcdef", [40, 12, third, 10.5, 10, 1]))
    rankings_df = make_weekly_history(
        spark,
        **{keyword: [10, position] for keyword, position in new_positions.items()}
    )
    drops_df = trends.detect_store_wide_drops(rankings_df)
    assert values(drops_df, "matched", "declined", "median_change") == expected


def test_month_end_positions_are_forward_filled(spark):
    checks = [("hose", 9, date(2026, 1, 5)), ("hose", 8, date(2026, 1, 31))]
    checks += [("rake", 1, date(2026, 2, 2)), ("hose", 7, date(2026, 4, 1))]
    rankings_df = table(spark, "rankings", [ranking(*check) for check in checks])
    hose_df = (
        history.as_of_month_ends(rankings_df)
        .filter("keyword = 'hose'")
        .orderBy("month_end")
    )
    assert values(hose_df, "position", "age_days") == [(8, 0), (8, 28), (7, 29)]


def test_failed_lookup_takes_precedence_as_missing_series_reason(spark):
    rankings_df = make_weekly_history(
        spark, failed=[1], dropped=[1], unseen=[1], steady=[1, 1]
    )
    reasons_df = diff.explain_gone_series(
        rankings_df,
        table(
            spark,
            "fetch_errors",
            [{"run_id": 2, **make_series_key("failed"), "error": "timeout"}],
        ),
        table(spark, "check_runs", [run(2, WEEKS[1])]),
        table(spark, "store_configs", [store(1, "unseen", "steady")]),
    )
    assert dict(values(reasons_df, "keyword", "reason")) == {
        "failed": "lookup_failed",
        "dropped": "untracked",
        "unseen": "no_data",
    }


def test_each_stored_row_is_reconciled_over_its_own_period(spark):
    old_date = MONDAY - timedelta(30)
    recent_date = MONDAY - timedelta(3)
    stored_rows = [
        ranking("hose", 4),
        ranking("hose", 4, period_start=old_date),
        ranking("rake", 4),
    ]
    facts_df = table(
        spark, "search_facts", [fact("hose", 6, old_date), fact("hose", 4, recent_date)]
    )
    findings_df = quality.reconcile_history(
        table(spark, "rankings", stored_rows), facts_df
    )
    assert sorted(values(findings_df, "keyword", "finding", "fact_position")) == [
        ("hose", "differs", 5),
        ("rake", "no_facts", None),
    ]


def test_late_arriving_fact_restates_run_metrics(spark):
    day = MONDAY - timedelta(3)
    rows = [
        fact(
            "hose", 4 + 2 * delay, day, loaded_at=make_morning_timestamp(MONDAY, delay)
        )
        for delay in (0, 1)
    ]
    restated_df = periods.late_fact_restatement(
        table(spark, "search_facts", rows),
        table(spark, "check_runs", [run(1, MONDAY), run(2, MONDAY + timedelta(1))]),
        table(spark, "store_configs", [store(1, "hose")]),
    )
    assert values(restated_df, "run_id", "position_then", "position_now") == [(1, 4, 5)]


def test_click_opportunity_is_volume_times_ctr_gap(spark):
    rows = [
        ranking("leader", 2, clicks=3, impressions=8),
        ranking("hose", 14, clicks=0),
        ranking("rake", 14, clicks=6, impressions=16),
    ]
    config_df = table(spark, "store_configs", [store(1, "hose", "rake")])
    opportunities_df = traffic.find_click_opportunities(
        table(spark, "rankings", rows), config_df
    )
    assert values(opportunities_df, "keyword", "target_ctr", "extra_clicks") == [
        ("hose", 0.375, 38)
    ]


def test_competition_groups_are_transitive_within_a_country(spark):
    series_keys = [("a", "hose", "fra"), ("b", "hose", "fra"), ("b", "rake", "fra")]
    series_keys += [("c", "rake", "fra"), ("d", "rake", "pol")]
    rows = [
        ranking(keyword, 1, domain=domain, country=country)
        for domain, keyword, country in series_keys
    ]
    groups_df = competition.competition_groups(table(spark, "rankings", rows)).orderBy(
        "domain"
    )
    assert values(groups_df, "group_domain", "group_size") == [("a", 3)] * 3 + [
        ("d", 1)
    ]
