"""Tests for watchlist checks, response decoding and collector job restarts."""

from datetime import timedelta

import pytest

from ranktide.errors import OutputConflictError
from ranktide.jobs import collect
from ranktide.jobs.comparison import (
    SnapshotDiff,
    last_two_snapshots,
    with_snapshot_metadata,
)
from ranktide.jobs.storage import history_table
from ranktide.operators import checks
from ranktide.operators.responses import decode_responses, get_lookup_outcomes
from ranktide.sources.partitioned import DatePartitionedTable
from ranktide.sources.snapshots import read_written_snapshots
from tests.comparing import assert_same_rows
from tests.rows import (
    CSV_HEADER,
    MONDAY,
    THURSDAY,
    read_part_files,
    fact,
    make_morning_timestamp,
    ranking,
    make_response,
    run,
    make_series_key,
    store,
    table,
    values,
)

DATE_IN_BOTH_PERIODS = MONDAY - timedelta(4)


@pytest.fixture(scope="module")
def config(spark):
    return table(spark, "store_configs", [store(1, "hose", "rake", "spade", "hose")])


@pytest.fixture(scope="module")
def facts(spark):
    rows = [
        fact(keyword, 4, DATE_IN_BOTH_PERIODS)
        for keyword in ("hose", "rake", "untracked", None)
    ]
    return table(spark, "search_facts", rows)


@pytest.fixture(scope="module")
def errors(spark):
    rows = [
        {"run_id": 2, **make_series_key("rake"), "error": message}
        for message in ("timeout", "status 500: x")
    ]
    return table(spark, "fetch_errors", rows)


@pytest.fixture(scope="module")
def thursday(spark):
    return table(spark, "check_runs", [run(2, THURSDAY)])


def test_period_covers_ten_to_three_days_before_run_and_weights_by_impressions(
    spark, thursday
):
    rows = [
        fact("hose", 90, THURSDAY - timedelta(11)),
        fact("hose", 2, THURSDAY - timedelta(10), impressions=30, clicks=3),
        fact("hose", 6.02, THURSDAY - timedelta(3), impressions=10, clicks=0),
        fact("hose", 90, THURSDAY - timedelta(2)),
        fact("hose", None, THURSDAY - timedelta(5)),
        fact("rake", 5, THURSDAY - timedelta(5), impressions=0),
    ]
    config_df = table(spark, "store_configs", [store(1, "hose", "rake")])
    outcomes_df = checks.check_keywords(
        config_df, table(spark, "search_facts", rows), thursday
    )
    assert sorted(
        values(outcomes_df, "keyword", "status", "position", "impressions", "ctr")
    ) == [
        ("hose", "ok", 3.01, 40, 0.075),
        ("rake", "no_data", None, None, None),
    ]


def test_failed_lookup_is_counted_without_aborting_run(
    spark, tmp_path, config, facts, errors, thursday
):
    for run_count in (1, 2):
        outcomes_df = collect.collect_snapshot(
            config, facts, thursday, str(tmp_path), errors
        )
        counts = collect.RunCounts.of(outcomes_df)
        assert counts == collect.RunCounts(
            with_data=2, no_data=1, errors=1, total_checked=4
        )
        written_df = read_written_snapshots(spark, str(tmp_path))
        assert values(written_df, "keyword") == ["hose", "hose"] * run_count


def test_snapshot_ctr_is_rounded_from_raw_counts(spark, tmp_path, config, thursday):
    facts_df = table(
        spark, "search_facts", [fact("rake", 4, DATE_IN_BOTH_PERIODS, impressions=177)]
    )
    collect.collect_snapshot(config, facts_df, thursday, str(tmp_path))
    assert values(read_written_snapshots(spark, str(tmp_path)), "ctr") == [0.56]


def test_responses_are_classified_by_error_then_body(spark):
    # The response bodies are synthetic, and some are intentionally malformed.
    cases = [
        (
            {"body": '{"rows":[{"impressions":7.9,"position":5.325},{"clicks":9}]}'},
            "ok",
        ),
        ({"body": "{}"}, "no_data"),
        ({"body": '{"rows":[]}'}, "no_data"),
        ({"error": ""}, "error"),
        ({"body": None}, "error"),
        ({"body": '{"rows":[]} and more'}, "error"),
        ({"body": '{"rows":[]}]}'}, "error"),
        ({"body": '{"rows":[{"clicks":"3"}]}'}, "error"),
        ({"body": '{"rows":[{"clicks":NaN}]}'}, "error"),
        ({"body": '{"rows":[{},null]}'}, "error"),
        ({"body": '{"rows":[{"clicks":2}]}],"x":[1'}, "error"),
        ({"body": '{"rows":[]}],"closed":true} junk'}, "error"),
        ({"body": '{"rows":[]},{"rows":[]}'}, "error"),
        ({"body": '{"rows":[{"clicks":1e19}]}'}, "error"),
    ]
    rows = [
        make_response(lookup_id, "hose", **fields)
        for lookup_id, (fields, _) in enumerate(cases)
    ]
    decoded_df = decode_responses(
        table(spark, "lookup_responses", rows + rows)
    ).orderBy("lookup_id")
    assert values(decoded_df, "status") == [status for _, status in cases]
    metrics = values(decoded_df, "position", "clicks", "impressions", "ctr")
    assert metrics == [(5.325, 0, 7, 0.0)] + [(None,) * 4] * (len(cases) - 1)


def test_position_overflow_yields_error_instead_of_zero(spark):
    bodies = ['{"rows":[{"position":1e17}]}', '{"rows":[{"position":null}]}']
    rows = [
        make_response(lookup_id, "hose", body=body)
        for lookup_id, body in enumerate(bodies)
    ]
    outcomes_df = get_lookup_outcomes(table(spark, "lookup_responses", rows)).orderBy(
        "lookup_id"
    )
    assert values(outcomes_df, "status", "position") == [("error", None), ("ok", 0)]


def test_weighted_position_is_exact_for_large_impression_counts(
    spark, config, thursday
):
    rows = [
        fact("rake", position, DATE_IN_BOTH_PERIODS, impressions=10**18)
        for position in (95, 96.01)
    ]
    outcomes_df = checks.check_keywords(
        config, table(spark, "search_facts", rows), thursday
    )
    assert values(checks.with_data(outcomes_df), "position") == [95.51]


def test_empty_run_writes_header_only_and_diff_marks_all_keywords_gone(
    spark, tmp_path, config, facts, thursday
):
    collect.collect_snapshot(
        config, facts, table(spark, "check_runs", [run(1, MONDAY)]), str(tmp_path)
    )
    collect.collect_snapshot(config, facts.limit(0), thursday, str(tmp_path))
    assert list(read_part_files(tmp_path / f"run_date={THURSDAY}").values()) == [
        f"{CSV_HEADER}\n".encode()
    ]

    old, new = last_two_snapshots(spark, str(tmp_path))
    summary_df = with_snapshot_metadata(
        SnapshotDiff(old.records, new.records).counts(), old, new
    )
    assert values(summary_df, "old_date", "new_date", "gone_keywords") == [
        (MONDAY, THURSDAY, 2)
    ]


def test_resume_rejects_conflicting_run_id(spark, tmp_path, config, facts, thursday):
    responses_df = table(spark, "lookup_responses", [])
    collect.resume_run(config, facts, thursday, responses_df, str(tmp_path))
    later_run_df = table(spark, "check_runs", [run(2, THURSDAY + timedelta(30))])
    with pytest.raises(OutputConflictError, match="another run 2"):
        collect.resume_run(config, facts, later_run_df, responses_df, str(tmp_path))


def test_resume_reuses_successful_responses_and_is_idempotent(
    spark, tmp_path, config, facts, thursday
):
    response_rows = [
        make_response(1, "hose", make_morning_timestamp(THURSDAY), run_id=2, body="{}"),
        make_response(2, "hose", make_morning_timestamp(THURSDAY, 5), run_id=2),
        make_response(
            3, "hose", make_morning_timestamp(THURSDAY, 9), run_id=2, error="timeout"
        ),
        make_response(
            4, "rake", make_morning_timestamp(THURSDAY), run_id=2, error="timeout"
        ),
        make_response(5, "spade", make_morning_timestamp(MONDAY), run_id=1),
    ]
    responses_df = table(spark, "lookup_responses", response_rows)
    expected = [
        ("hose", "stored", "ok", 5),
        ("rake", "fresh", "ok", 4),
        ("spade", "fresh", "no_data", None),
    ]
    first_run_df = collect.resume_run(
        config, facts, thursday, responses_df, str(tmp_path)
    )
    assert (
        sorted(values(first_run_df, "keyword", "source", "status", "position"))
        == expected
    )

    original_files = read_part_files(tmp_path)
    rerun_df = collect.resume_run(
        config, facts.limit(0), thursday, responses_df, str(tmp_path)
    )
    assert (
        sorted(values(rerun_df, "keyword", "source", "status", "position")) == expected
    )
    assert read_part_files(tmp_path) == original_files


def test_interrupted_backfill_reprocesses_only_incomplete_partitions(
    spark, tmp_path, config, facts, errors, monkeypatch
):
    runs_df = table(
        spark, "check_runs", [run(1, MONDAY), run(2, THURSDAY), run(3, THURSDAY)]
    )
    original_replace_days = DatePartitionedTable.replace_days

    def fail_before_last_write(self, days, rows):
        if THURSDAY in days and self.path.endswith("misses"):
            raise InterruptedError
        original_replace_days(self, days, rows)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DatePartitionedTable, "replace_days", fail_before_last_write)
        collect.backfill(
            config, facts, runs_df, str(tmp_path), errors, dates_per_step=1
        )
    monday_files = read_part_files(tmp_path / f"history/run_date={MONDAY}")

    actual_df = collect.backfill(config, facts, runs_df, str(tmp_path), errors)
    assert (
        monday_files
        and read_part_files(tmp_path / f"history/run_date={MONDAY}") == monday_files
    )
    expected_df = checks.check_keywords(config, facts, runs_df, errors)
    assert_same_rows(
        actual_df.select(expected_df.columns).collect(), expected_df.collect()
    )
    history_df = history_table(spark, str(tmp_path / "history")).read()
    assert sorted(values(history_df, "keyword")) == ["hose"] * 6 + ["rake"] * 2


def test_routine_is_idempotent_and_preserves_other_same_day_runs(
    spark, tmp_path, config, facts, thursday
):
    history = history_table(spark, str(tmp_path))
    same_day_row = ranking(
        "spade", 1, THURSDAY, checked_at=make_morning_timestamp(THURSDAY, -3600)
    )
    existing_rows = [ranking("hose", 9), ranking("spade", 2), same_day_row]
    history.append(table(spark, "rankings", existing_rows))

    for _ in range(2):
        outcomes_df = checks.check_keywords(config, facts, thursday)
        changes_df = collect.store_and_compare(outcomes_df, thursday, history)
        assert sorted(values(changes_df, "keyword", "status", "change")) == [
            ("hose", "improved", 5),
            ("rake", "new", None),
            ("spade", "gone", None),
        ]
        assert history.read().count() == 3 + 3
