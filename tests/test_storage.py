"""Tests for loads, upserts and exports: overwrite scope and idempotency."""

import csv
import io
from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ranktide import workspace
from ranktide.errors import InvalidInputError, OutputConflictError, SetupError
from ranktide.jobs import storage
from ranktide.sources.partitioned import PartitionedTable
from ranktide.sources.tables import read_path, read_table
from tests.rows import (
    MONDAY,
    THURSDAY,
    make_arrow_table,
    make_csv_line,
    read_part_files,
    fact,
    make_morning_timestamp,
    ranking,
    make_response,
    snapshot,
    table,
    values,
)


def test_load_overwrites_only_affected_partitions_and_is_idempotent(spark, tmp_path):
    history = storage.history_table(spark, str(tmp_path / "h"))
    quarantine_path = str(tmp_path / "q")
    history.append(
        table(spark, "rankings", [ranking("kept", 1), ranking("replaced", 2, THURSDAY)])
    )
    monday_files = read_part_files(tmp_path / f"h/run_date={MONDAY}")
    valid_line = make_csv_line("loaded", 3, THURSDAY)
    lines = snapshot(THURSDAY, valid_line, valid_line, "torn") + snapshot(
        MONDAY, "torn"
    )

    for _ in range(2):
        storage.load_history(
            table(spark, "snapshot_lines", lines), history, quarantine_path
        )
        assert sorted(values(history.read(), "keyword")) == ["kept", "loaded", "loaded"]
        assert (
            values(spark.read.parquet(quarantine_path), "reason") == ["bad_layout"] * 2
        )
    assert read_part_files(tmp_path / f"h/run_date={MONDAY}") == monday_files


def test_failed_write_preserves_existing_partition(spark, tmp_path):
    history = storage.history_table(spark, str(tmp_path))
    history.append(table(spark, "rankings", [ranking("hose", 1)]))
    with pytest.raises(Exception, match="lost on the way"):
        history.replace(
            history.read().filter(F.raise_error("lost on the way").isNull())
        )
    assert values(history.read(), "keyword") == ["hose"]


def test_replace_days_clears_partition_when_input_is_empty(spark, tmp_path):
    history = storage.history_table(spark, str(tmp_path))
    history.append(
        table(spark, "rankings", [ranking("hose", 1), ranking("rake", 2, THURSDAY)])
    )
    history.replace_days([MONDAY], table(spark, "rankings", []))
    assert values(history.read(), "keyword") == ["rake"]
    assert history.days() == [THURSDAY]


def test_upsert_keeps_latest_check_and_preserves_other_partitions(spark, tmp_path):
    later_timestamp = make_morning_timestamp(THURSDAY, 60)
    existing_rows = [
        ranking("other day", 1),
        ranking("tied", 2, THURSDAY),
        ranking("tied", 3, THURSDAY),
    ]
    existing_rows.append(ranking("newer", 4, THURSDAY, checked_at=later_timestamp))
    storage.upsert_history(table(spark, "rankings", existing_rows), str(tmp_path))
    monday_files = read_part_files(tmp_path / f"run_date={MONDAY}")
    incoming_lines = [
        make_csv_line(keyword, 9, THURSDAY) for keyword in ("tied", "newer", "first")
    ]
    lines_df = table(spark, "snapshot_lines", snapshot(THURSDAY, *incoming_lines))

    merged_df = storage.upsert_snapshots(lines_df, str(tmp_path))
    actual = sorted(values(merged_df, "keyword", "position", "action"))
    assert actual == [
        ("first", 9, "inserted"),
        ("newer", 4, "kept"),
        ("other day", 1, "kept"),
        ("tied", 9, "updated"),
    ]
    rerun_df = storage.upsert_snapshots(lines_df, str(tmp_path))
    assert sorted(values(rerun_df, "keyword", "position")) == [
        row[:2] for row in actual
    ]
    assert read_part_files(tmp_path / f"run_date={MONDAY}") == monday_files


def test_recovers_partition_lost_during_interrupted_upsert(
    spark, tmp_path, monkeypatch
):
    def upsert(keyword, day=MONDAY):
        incoming_df = table(spark, "rankings", [ranking(keyword, 1, day)])
        return sorted(
            values(storage.upsert_history(incoming_df, str(tmp_path)), "keyword")
        )

    def clear_partition_and_fail(*_):
        for file in (tmp_path / f"run_date={MONDAY}").glob("part-*"):
            file.unlink()
        raise InterruptedError

    upsert("hose")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PartitionedTable, "_swap", clear_partition_and_fail)
        upsert("rake")
    assert upsert("spade", THURSDAY) == ["hose", "rake", "spade"]


@pytest.mark.usefixtures("as_if_large")
def test_export_is_globally_sorted_and_overwrites_previous_export(
    spark, tmp_path, awkward_dir
):
    rankings_df = read_table(spark, awkward_dir, "rankings")
    storage.export_history(
        table(spark, "rankings", [ranking("earlier export", 1)]), str(tmp_path)
    )
    storage.export_history(rankings_df, str(tmp_path))

    parts = read_part_files(tmp_path).values()
    rows = [
        row
        for part in parts
        for row in csv.DictReader(io.StringIO(part.decode(), newline=""))
    ]
    assert len(parts) > 1 and len(rows) == rankings_df.count()
    sort_keys = [(row["checked_at"], row["domain"], row["keyword"]) for row in rows]
    assert sort_keys == sorted(sorted(sort_keys), key=lambda key: key[0], reverse=True)


def test_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    unrelated_file = tmp_path / "part-00000.csv"
    unrelated_file.write_text("keep me")
    for path in (tmp_path, unrelated_file):
        with pytest.raises(OutputConflictError):
            storage.export_history(table(spark, "rankings", []), str(path))
    assert unrelated_file.read_text() == "keep me"


def test_ingest_appends_late_facts_and_is_idempotent(spark, tmp_path):
    deliveries = {
        "first": [
            fact("hose", 4, MONDAY),
            fact("hose", 4, MONDAY),
            fact("rake", 0.5, MONDAY),
        ],
        "late": [fact("hose", 4, MONDAY), fact(None, 4, THURSDAY, clicks=11)],
    }
    for name, rows in deliveries.items():
        pq.write_table(
            make_arrow_table("search_facts", rows), tmp_path / f"{name}.parquet"
        )

    for name in ("first", "late", "first"):
        facts_df = spark.read.parquet(str(tmp_path / f"{name}.parquet"))
        totals_df = storage.ingest_facts(facts_df, str(tmp_path / "store"))
    assert sorted(values(totals_df, "verdict", "fact_rows")) == [
        ("accepted", 2),
        ("bad_position", 1),
    ]
    stored_df = read_path(spark, str(tmp_path / "store/facts"), "search_facts")
    assert values(stored_df, "keyword", "date") == [("hose", MONDAY)] * 3
    quarantined_df = spark.read.parquet(str(tmp_path / "store/quarantine"))
    assert sorted(values(quarantined_df, "verdict")) == ["bad_clicks", "bad_position"]


def test_ingest_rejects_schema_mismatch_or_unsafe_delivery_name(spark, tmp_path):
    facts_df = (
        table(spark, "search_facts", [])
        .withColumn("position", F.lit(1.0))
        .drop("device")
    )
    with pytest.raises(
        InvalidInputError, match="device .* missing; position .* double"
    ):
        storage.ingest_facts(facts_df, str(tmp_path), "today")
    with pytest.raises(InvalidInputError, match="letters, digits"):
        storage.ingest_facts(table(spark, "search_facts", []), str(tmp_path), "a/../b")
    assert not list(tmp_path.iterdir())


def test_usage_is_upserted_by_call_date(spark, tmp_path):
    tuesday = MONDAY + timedelta(1)
    existing_rows = [
        {"date": day, "api_calls": 7} for day in (MONDAY, MONDAY, tuesday, tuesday)
    ]
    storage.upsert_usage(
        table(spark, "api_usage", existing_rows), str(tmp_path), "stored"
    )
    calls = [
        make_response(1, "hose", make_morning_timestamp(tuesday), run_date=MONDAY)
    ] * 2
    calls.append(make_response(2, "rake", make_morning_timestamp(tuesday), body=None))

    for _ in range(2):
        usage_df = storage.update_usage(
            table(spark, "lookup_responses", calls), str(tmp_path)
        )
        assert sorted(
            values(usage_df, "date", "api_calls", "failed_calls", "source")
        ) == [
            (MONDAY, 7, None, "stored"),
            (MONDAY, 7, None, "stored"),
            (tuesday, 2, 1, "lookups"),
        ]


def test_intermediate_results_are_staged_in_configured_folder(spark):
    shared_folder = spark.conf.get(workspace.SHARED_FOLDER_SETTING)
    assert shared_folder in workspace.make_scratch_path(spark, "example")
    assert all(
        shared_folder in path
        for path in workspace.stage_as_parquet(spark.range(3)).inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_folder_setting(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(SetupError, match=workspace.SHARED_FOLDER_SETTING):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_reingested_delivery_replaces_only_its_own_rows(spark, tmp_path):
    def ingest(name, *rows):
        totals_df = storage.ingest_facts(
            table(spark, "search_facts", rows), str(tmp_path), name
        )
        return sorted(values(totals_df, "date", "verdict", "fact_rows"))

    ingest("other", fact("spade", 1, MONDAY))
    ingest(
        "week",
        fact("hose", 4, MONDAY),
        fact("rake", 4, THURSDAY),
        fact("hoe", None, MONDAY),
    )
    assert ingest("week", fact("rake", 5, THURSDAY)) == [(THURSDAY, "accepted", 1)]
    stored_df = read_path(spark, str(tmp_path / "facts"), "search_facts")
    assert sorted(values(stored_df, "keyword", "position")) == [
        ("rake", 5),
        ("spade", 1),
    ]
    assert ingest("week", fact("hose", 6, MONDAY)) == [(MONDAY, "accepted", 1)]


def test_cleanup_deletes_only_staged_tables(spark):
    staged_df = workspace.stage_as_parquet(spark.range(3))
    folder = Path(staged_df.inputFiles()[0].removeprefix("file:")).parent
    with pytest.raises(KeyError):
        workspace.delete_staged_tables(spark.read.parquet(str(folder)))
    assert folder.exists()
    workspace.delete_staged_tables(staged_df)
    assert not folder.exists()
