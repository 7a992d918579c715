"""Tests for streaming tables: late and duplicate rows, restarts and mid-batch failures."""

from datetime import datetime, time, timedelta
from functools import partial
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from ranktide.parallel import run_concurrently
from ranktide.plans import streams_sql
from ranktide.plans.common import read_tables, cast_decimals_to_double
from ranktide.schemas import COUNT_TYPE, build_schema
from ranktide.sources.partitioned import PartitionedTable
from ranktide.sources.tables import stream_path
from ranktide.streaming import revised
from ranktide.streaming.facts import PeriodFigures
from ranktide.streaming.lookups import ErrorBursts, FailureRecoveries, QuotaUsage
from ranktide.streaming.rankings import CurrentPositions, MoveAlerts
from ranktide.streaming.snapshots import LiveHistory
from tests.comparing import assert_matches_sql
from tests.rows import (
    MONDAY,
    THURSDAY,
    make_arrow_table,
    read_part_files,
    fact,
    make_morning_timestamp,
    ranking,
    make_response,
    run,
    store,
    table,
    values,
)

REFERENCE_SQL = {
    PeriodFigures: streams_sql.STREAM_PERIOD_METRICS,
    LiveHistory: streams_sql.STREAM_SNAPSHOTS_TO_HISTORY,
    CurrentPositions: streams_sql.STREAM_CURRENT_POSITIONS,
    MoveAlerts: streams_sql.STREAM_MOVE_ALERTS,
    QuotaUsage: streams_sql.STREAM_QUOTA_USAGE,
    ErrorBursts: streams_sql.STREAM_ERROR_BURSTS,
    FailureRecoveries: streams_sql.STREAM_FAILURE_RECOVERY,
}


def feed_with_a_stop(spark, kind, data_dir, folder):
    """Stream shuffled input as three files, failing the second batch between write and commit."""
    static_tables = ["store_configs", "check_runs"] if kind is PeriodFigures else []
    open_table = partial(
        kind,
        spark,
        str(folder / "table"),
        *read_tables(spark, data_dir, *static_tables),
    )
    rows = pq.read_table(f"{data_dir}/{kind.follows}.parquet").to_pylist()
    Random(2).shuffle(rows)
    input_dir = folder / "inbox"
    input_dir.mkdir(parents=True)

    def write_and_stream(name, batch_rows):
        pq.write_table(
            make_arrow_table(kind.follows, batch_rows), input_dir / f"{name}.parquet"
        )
        return stream_path(spark, str(input_dir), kind.follows, files_per_batch=1)

    open_table().catch_up(write_and_stream("first", rows[5::2]))

    failing_table = open_table()
    original_update = failing_table.update

    def update_and_fail(batch_df, batch_id):
        original_update(batch_df, batch_id)
        raise InterruptedError

    failing_table.update = update_and_fail
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        failing_table.catch_up(write_and_stream("second", rows[6::2]))
    return cast_decimals_to_double(
        open_table().catch_up(write_and_stream("third", rows[:5]))
    )


@pytest.fixture(scope="module")
def fed(spark, awkward_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("streams")
    stream_jobs = [
        partial(feed_with_a_stop, spark, kind, awkward_dir, folder / kind.__name__)
        for kind in REFERENCE_SQL
    ]
    return dict(zip(REFERENCE_SQL, run_concurrently(spark, *stream_jobs)))


@pytest.mark.parametrize("kind", REFERENCE_SQL)
def test_result_is_independent_of_order_batching_and_restarts(fed, awkward_dir, kind):
    assert_matches_sql(fed[kind], REFERENCE_SQL[kind], awkward_dir)


def test_late_check_updates_only_subsequent_alerts(spark, tmp_path):
    alerts = MoveAlerts(spark, str(tmp_path))
    days = [MONDAY + timedelta(offset) for offset in range(5)]

    def process_batch(batch_id, *checks):
        rows = [
            ranking("hose", position, days[day_index]) for day_index, position in checks
        ]
        alerts.update(table(spark, "rankings", rows), batch_id)
        return values(alerts.read().orderBy("checked_at"), "baseline", "position")

    assert process_batch(0, (0, 20), (1, 10), (3, 12), (4, 13)) == [(20, 10), (10, 13)]
    existing_files = read_part_files(tmp_path / "alerts")
    assert process_batch(1, (2, 14)) == [(20, 10), (10, 14)]
    assert existing_files.items() < read_part_files(tmp_path / "alerts").items()


@pytest.mark.parametrize("kind", [CurrentPositions, MoveAlerts, PeriodFigures])
def test_small_late_batch_writes_only_affected_series(spark, tmp_path, kind):
    keywords = list(map(str, range(300)))
    days = [MONDAY + timedelta(i) for i in range(5)]
    make_row, static_dfs = ranking, []
    if kind is PeriodFigures:
        config_df = table(spark, "store_configs", [store(1, *keywords)])
        make_row, static_dfs = fact, [config_df, table(spark, "check_runs", [])]
    streaming_table = kind(spark, str(tmp_path), *static_dfs)
    rows = [
        make_row(keyword, 5 + 5 * i, day)
        for keyword in keywords
        for i, day in enumerate(days)
    ]
    streaming_table.update(table(spark, kind.follows, rows), 0)
    existing_files = read_part_files(tmp_path)
    streaming_table.update(
        table(spark, kind.follows, [make_row("7", 4, MONDAY - timedelta(1))]), 1
    )
    new_files = read_part_files(tmp_path).keys() - existing_files.keys()
    assert 0 < sum(pq.read_metadata(file).num_rows for file in new_files) <= 8


def test_new_run_metrics_include_previously_ingested_facts(spark, tmp_path):
    def open_metrics(*runs):
        config_df = table(spark, "store_configs", [store(1, "hose")])
        return PeriodFigures(
            spark, str(tmp_path), config_df, table(spark, "check_runs", runs)
        )

    open_metrics().update(
        table(spark, "search_facts", [fact("hose", 4, MONDAY - timedelta(1))]), 0
    )
    metrics = open_metrics(run(1, THURSDAY))
    assert values(metrics.read(), "position", "impressions") == [(4, 10)]
    metrics.update(table(spark, "search_facts", [fact("hose", 10, MONDAY)]), 1)
    assert values(metrics.read(), "position", "impressions") == [(7, 20)]


def test_sums_are_correct_after_empty_batches_replays_and_failed_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(revised, "RECENT_BATCHES", 2)
    schema = build_schema(key=COUNT_TYPE, total=COUNT_TYPE, part=COUNT_TYPE)
    totals = revised.MergeOnReadTable(spark, str(tmp_path), schema, ["key"], "part")
    batch_sizes = [6, 0, 3, 1, 6]
    original_swap = PartitionedTable._swap

    def process_batch(batch_id):
        batch_df = spark.range(batch_sizes[batch_id]).selectExpr(
            "id key", "1L total", "id % 2 part"
        )
        existing_df = totals.read(before=batch_id).join(batch_df, "key", "left_semi")
        updated_df = (
            existing_df.union(batch_df)
            .groupBy("key", "part")
            .agg(F.sum("total").alias("total"))
        )
        totals.revise(updated_df, batch_id)

    def fail_during_compaction(self, df):
        if self is not totals.settled:
            return original_swap(self, df)
        self.clear(0)
        raise InterruptedError

    for batch_id in (0, 1, 2, 2, 3, 3):
        process_batch(batch_id)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PartitionedTable, "_swap", fail_during_compaction)
        process_batch(4)
    process_batch(4)
    assert values(totals.read().orderBy("key"), "total") == [4, 3, 3, 2, 2, 2]
    assert (
        totals.recent.read().count() == 3 + 1 + 6 and totals.settled.read().count() == 6
    )


def test_late_failure_merges_bursts_across_midnight(spark, tmp_path):
    bursts = ErrorBursts(spark, str(tmp_path))
    midnight = datetime.combine(THURSDAY, time())

    def process_batch(batch_id, *offsets):
        rows = [
            make_response(
                offset, "hose", midnight + timedelta(seconds=offset), body=None
            )
            for offset in offsets
        ]
        bursts.update(table(spark, "lookup_responses", rows), batch_id)
        burst_rows = values(bursts.read(), "first_at", "failures")
        return [
            ((first_at - midnight).total_seconds(), failures)
            for first_at, failures in burst_rows
        ]

    assert process_batch(0, 59, 119, 179, 240) == [(59, 3)]
    assert process_batch(1, -1) == [(-1, 4)]
    assert process_batch(2, 200) == [(-1, 6)]


def test_success_marks_failures_in_previous_four_days_as_recovered(spark, tmp_path):
    recoveries = FailureRecoveries(spark, str(tmp_path))
    success_at = make_morning_timestamp(MONDAY + timedelta(4))
    failure_times = [
        make_morning_timestamp(MONDAY, -1),
        make_morning_timestamp(MONDAY),
        success_at,
    ]
    failures = [
        make_response(i, "hose", failed_at, error="timeout")
        for i, failed_at in enumerate(failure_times)
    ]
    recoveries.update(table(spark, "lookup_responses", failures), 0)
    recoveries.update(
        table(spark, "lookup_responses", [make_response(9, "hose", success_at)]), 1
    )
    assert values(recoveries.read().orderBy("lookup_id"), "recovered_at") == [
        None,
        success_at,
        None,
    ]


def test_position_change_uses_latest_two_checks_by_event_time(spark, tmp_path):
    positions = CurrentPositions(spark, str(tmp_path))
    batches = [
        [ranking("hose", 8), ranking("hose", 5, THURSDAY), ranking("rake", 3)],
        [ranking("hose", 6, MONDAY + timedelta(1))],
        [ranking("hose", 1, MONDAY - timedelta(1))],
    ]
    for batch_id, rows in enumerate(batches):
        positions.update(table(spark, "rankings", rows), batch_id)
    assert sorted(values(positions.read(), "keyword", "change")) == [
        ("hose", 1),
        ("rake", None),
    ]


def test_running_streaming_query_updates_table(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    calls = make_arrow_table("lookup_responses", [make_response(1, "hose")])
    pq.write_table(calls, tmp_path / "inbox/calls.parquet")
    usage = QuotaUsage(spark, str(tmp_path / "table"))
    query = usage.follow(
        stream_path(spark, str(tmp_path / "inbox"), usage.follows), "1 second"
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(usage.read(), "date", "calls", "remaining") == [(MONDAY, 1, 1199)]
