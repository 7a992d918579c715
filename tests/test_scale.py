"""Test physical plans for scalability: pruning, skew handling and absence of cross joins."""

import re
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from ranktide.jobs import reporting, storage
from ranktide.operators import (
    checks,
    history,
    periods,
    quality,
    records,
    reports,
    skew,
    watchlist,
)
from ranktide.operators.ranking import with_row_number
from ranktide.operators.runs import newest_run
from ranktide.operators.skew import join_lookup
from ranktide.plans.common import read_tables
from ranktide.sources.tables import read_path, read_table
from ranktide.streaming.facts import PeriodFigures
from tests.rows import (
    MONDAY,
    THURSDAY,
    fact,
    make_morning_timestamp,
    ranking,
    run,
    store,
    table,
    values,
)


def get_final_plan(df):
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffles_with_column(df, column_pattern):
    """Count the shuffles with an input column whose name matches ``column_pattern``."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return len(re.findall(rf"\) Exchange\nInput .*\b(?:{column_pattern})#", plan))


def get_max_rows_per_task(df):
    """Return the largest number of rows produced by a single task in the final stage."""
    return max(
        Counter(values(df.withColumn("task", F.spark_partition_id()), "task")).values()
    )


def corrupt_partition(partition_dir):
    """Overwrite a partition's files so that any attempt to read them fails."""
    for file in partition_dir.rglob("part-*"):
        file.write_bytes(b"not parquet")


def test_period_metrics_prune_partitions_outside_period(spark, tmp_path):
    days = [THURSDAY - timedelta(days_ago) for days_ago in (11, 10, 3, 2)]
    facts = table(spark, "search_facts", [fact("hose", 4, day) for day in days])
    storage.ingest_facts(facts, str(tmp_path), "all")
    for excluded_date in (days[0], days[-1]):
        corrupt_partition(tmp_path / f"facts/date={excluded_date}")

    stored_df = read_path(spark, str(tmp_path / "facts"), "search_facts")
    assert periods.period_metrics(stored_df, [THURSDAY]).first().days_seen == 2


def test_latest_check_prunes_older_partitions(spark, tmp_path):
    history_table = storage.history_table(spark, str(tmp_path))
    history_table.append(
        table(spark, "rankings", [ranking("hose", 1), ranking("rake", 2, THURSDAY)])
    )
    latest_df = history.latest_check(history_table.read())
    corrupt_partition(tmp_path / f"run_date={MONDAY}")
    assert [row.keyword for row in latest_df.collect()] == ["rake"]


def test_latest_check_filter_does_not_scan_older_partitions(spark, tmp_path):
    history_table = storage.history_table(spark, str(tmp_path))
    history_table.append(
        table(spark, "rankings", [ranking("hose", 1), ranking("rake", 2, THURSDAY)])
    )
    storage.write_last_check_markers(history_table)
    corrupt_partition(tmp_path / f"run_date={MONDAY}")
    assert values(
        history_table.read().filter(storage.build_latest_check_filter(history_table)),
        "keyword",
    ) == ["rake"]

    rerun = ranking(
        "hoe", 3, THURSDAY, checked_at=make_morning_timestamp(THURSDAY, 0.5)
    )
    history_table.append(table(spark, "rankings", [rerun]))
    assert values(
        history_table.read().filter(storage.build_latest_check_filter(history_table)),
        "keyword",
    ) == ["hoe"]


def test_write_reports_looks_up_latest_check_once(spark, tmp_path, monkeypatch):
    calls, original = [], history.last_checks
    for module in (history, reporting):
        monkeypatch.setattr(
            module, "last_checks", lambda df: calls.append(df) or original(df)
        )
    inputs = reporting.ReportInputs(table(spark, "rankings", [ranking("hose", 11)]))
    counts_df = reporting.write_reports(inputs, str(tmp_path), [1, 3, 4, 6])
    assert values(counts_df, "row_count") == [1] * 4
    assert len(calls) == 1


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "chosen", [newest_run, lambda runs: runs], ids=["one run", "all runs"]
)
def test_check_keywords_shuffles_metrics_at_most_twice(spark, awkward_dir, chosen):
    table_names = ("store_configs", "search_facts", "check_runs", "fetch_errors")
    config, facts, runs, errors = read_tables(spark, awkward_dir, *table_names)
    outcomes_df = checks.check_keywords(config, facts, chosen(runs), errors)
    assert count_shuffles_with_column(outcomes_df, "sum|impressions|figures") <= 2


def test_untracked_series_are_prefiltered_without_shuffle(spark, sample_dir):
    config, facts = read_tables(spark, sample_dir, "store_configs", "search_facts")
    prefiltered = watchlist.prefilter_tracked(facts, config)
    tracked = watchlist.filter_tracked(facts, config)
    assert count_shuffles_with_column(prefiltered, "impressions") == 0
    assert (
        tracked.exceptAll(prefiltered).isEmpty()
        and prefiltered.count() < 1.01 * tracked.count()
    )


def test_run_summary_does_not_cross_join_entries_with_runs(spark, awkward_dir):
    table_names = ("store_configs", "search_facts", "check_runs", "fetch_errors")
    plan = get_final_plan(
        checks.run_summary(*read_tables(spark, awkward_dir, *table_names))
    )
    assert not re.search(r"Generate .*\[run_date#\d+\]|Cartesian|NestedLoop", plan)


@pytest.mark.usefixtures("as_if_large")
def test_flatten_watchlist_distributes_large_store_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(watchlist, "PIECE_ENTRIES", 50)
    stores = [
        store(0, *map(str, range(3000))),
        *(store(i, *"abc") for i in range(1, 2001)),
    ]
    flattened_df = watchlist.flatten_watchlist(table(spark, "store_configs", stores))
    rows = flattened_df.withColumn("task", F.spark_partition_id()).collect()
    large_store_rows = [row for row in rows if row.store_no == 1]
    numbered_keywords = sorted(
        (row.keyword_no, row.keyword) for row in large_store_rows
    )
    assert numbered_keywords == [(i + 1, str(i)) for i in range(3000)]
    assert max(Counter(row.task for row in large_store_rows).values()) <= 3000 / 4


def test_period_metrics_shuffle_once_with_pushdown_and_column_pruning(
    spark, sample_dir, configure
):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    facts = read_table(spark, sample_dir, "search_facts")
    plan = (
        periods.period_metrics(facts, [MONDAY, THURSDAY])
        ._jdf.queryExecution()
        .executedPlan()
    )
    plan_text = plan.toString()
    assert plan_text.count("Exchange") == 1 and "Join" not in plan_text
    assert (
        re.search(r"PushedFilters: \[.*In\(date", plan_text)
        and "device" not in plan_text
    )


def test_snapshot_date_filter_is_pushed_down_and_lines_are_split_once(
    spark, sample_dir, configure
):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    lines = records.filter_lines_by_date(
        read_table(spark, sample_dir, "snapshot_lines"), MONDAY
    )
    plan = get_final_plan(records.parse_snapshot_records(lines))
    assert re.search(r"PushedFilters: \[.*StringEndsWith\(file_path", plan)
    assert plan.count("split(") == 1


def test_check_keywords_avoids_cross_joins_and_python_udfs(spark, awkward_dir):
    table_names = ("store_configs", "search_facts", "check_runs", "fetch_errors")
    plan = get_final_plan(
        checks.check_keywords(*read_tables(spark, awkward_dir, *table_names))
    )
    assert not re.search("Cartesian|NestedLoop|Python", plan)


def test_top_n_report_avoids_global_sort(spark, awkward_dir):
    plan = get_final_plan(
        reports.get_recent_checks(read_table(spark, awkward_dir, "rankings"))
    )
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_lookup_uses_aqe_skew_join_with_aggregated_lookup(spark, configure, how):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    join_key = F.when(F.col("id") % 10 < 8, 0).otherwise(F.col("id"))
    df = spark.range(30_000, numPartitions=8).select(
        join_key.alias("key"), F.xxhash64("id")
    )
    lookup_df = df.groupBy("key").count().filter(F.col("key") % 2 == 0)
    assert "skew=true" in get_final_plan(join_lookup(df, lookup_df, ["key"], how))


@pytest.mark.usefixtures("as_if_large")
def test_row_numbering_distributes_duplicates_across_partitions(spark):
    duplicates_df = spark.range(16_000, numPartitions=16).select(
        (F.col("id") < 0).alias("same")
    )
    numbered_df = with_row_number(duplicates_df, "number", ["same"])
    numbered_df = numbered_df.withColumn("task", F.spark_partition_id())
    assert sorted(row.number for row in numbered_df.collect()) == list(range(1, 16_001))
    assert numbered_df.groupBy("task").count().agg(F.max("count")).first()[0] <= 8_000


@pytest.mark.usefixtures("as_if_large")
def test_micro_batch_is_shuffled_once_for_all_periods(spark, tmp_path, monkeypatch):
    config = table(spark, "store_configs", [store(1, "hose")])
    metrics = PeriodFigures(
        spark, str(tmp_path), config, table(spark, "check_runs", [])
    )
    written_dfs = []
    monkeypatch.setattr(
        metrics.sums, "revise", lambda df, batch_id: written_dfs.append(df)
    )
    metrics.update(table(spark, "search_facts", [fact("hose", 4, MONDAY)] * 2), 0)
    assert count_shuffles_with_column(written_dfs[0], "run_date") == 0
    assert count_shuffles_with_column(written_dfs[0], "sum|impressions") == 1
    assert values(written_dfs[0], "impressions") == [20] * 8


def test_aggregate_by_key_balances_partitions_and_preaggregates_hot_key(
    spark, monkeypatch
):
    def count_by_key(subset_df):
        with_task_df = subset_df.withColumn("task", F.spark_partition_id())
        return with_task_df.groupBy("key").agg(F.count("*"), F.collect_set("task"))

    monkeypatch.setattr(skew, "TASK_ROWS", 100)
    df = spark.range(4000, numPartitions=4).selectExpr("id % 2 * id AS key")
    (_, count, tasks), *cold_rows = sorted(
        skew.aggregate_by_key(df, ["key"], count_by_key).collect()
    )
    assert (count, len(tasks)) == (2000, 4)
    assert [row[:2] for row in cold_rows] == [(key, 1) for key in range(1, 4000, 2)]
    assert max(Counter(task for _, _, (task,) in cold_rows).values()) <= 150


@pytest.mark.parametrize("queries", [1500, 4500])
def test_period_metrics_partition_size_stays_bounded_as_input_grows(
    spark, monkeypatch, queries
):
    monkeypatch.setattr(skew, "TASK_ROWS", 100)
    rows = [fact(str(i), 4, MONDAY - timedelta(3)) for i in range(queries)]
    metrics_df = periods.period_metrics(
        table(spark, "search_facts", rows), [MONDAY, THURSDAY]
    )
    assert values(metrics_df, "position", "impressions") == [(4, 10)] * 2 * queries
    assert count_shuffles_with_column(metrics_df, "run_date|sum") == 0
    assert get_max_rows_per_task(metrics_df) <= 2 * 150


@pytest.mark.usefixtures("as_if_large")
def test_late_fact_restatement_scales_partitions_with_input_size(spark, monkeypatch):
    monkeypatch.setattr(skew, "TASK_ROWS", 100)
    keywords = list(map(str, range(2000)))
    day = MONDAY - timedelta(3)
    rows = [
        fact(keyword, 4, day, loaded_at=make_morning_timestamp(THURSDAY, 1))
        for keyword in keywords
    ]
    restated_df = periods.late_fact_restatement(
        table(spark, "search_facts", rows),
        table(spark, "check_runs", [run(1, MONDAY), run(2, THURSDAY)]),
        table(spark, "store_configs", [store(1, *keywords)]),
    )
    assert (
        values(restated_df, "late_rows", "position_then", "position_now")
        == [(1, None, 4)] * 4000
    )
    assert count_shuffles_with_column(restated_df, "run_id") == 0
    assert get_max_rows_per_task(restated_df) <= 2 * 150


@pytest.mark.usefixtures("as_if_large")
def test_reconcile_history_shuffles_facts_once(spark):
    history_df = table(spark, "rankings", [ranking("hose", 4), ranking(None, 4)])
    rows = [
        fact(keyword, 6, MONDAY - timedelta(3)) for keyword in ("hose", "rake", None)
    ]
    findings_df = quality.reconcile_history(
        history_df, table(spark, "search_facts", rows)
    )
    assert count_shuffles_with_column(findings_df, "sum|impressions") == 1
    assert dict(values(findings_df, "keyword", "finding")) == {
        "hose": "differs",
        None: "no_facts",
    }
