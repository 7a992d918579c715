"""End-to-end CLI tests, from a hand-written config to reports."""

import json
from datetime import timedelta

import pytest

from ranktide.cli import main
from tests.rows import (
    CSV_HEADER,
    MONDAY,
    SHOP,
    THURSDAY,
    make_csv_line,
    read_part_files,
    fact,
    make_morning_timestamp,
    ranking,
    make_response,
    run,
    store,
    write_tables,
)

INPUT_ARGS = "--config stores.json --facts search_facts.parquet"
RESPONSE_ARGS = "--responses lookup_responses.parquet"


@pytest.fixture
def ranktide(spark, tmp_path, capsys):
    """Return a CLI runner that resolves arguments with a dot or slash against the input directory."""
    config = store(1, "hose", "rake", "spade")
    (tmp_path / "stores.json").write_text(json.dumps({"stores": [config]}))
    early_date = MONDAY - timedelta(10)
    late_date = THURSDAY - timedelta(3)
    write_tables(
        tmp_path,
        store_configs=[config],
        search_facts=[
            fact("hose", 9, early_date),
            fact("rake", 3, early_date),
            fact("hose", 4, late_date),
        ],
        check_runs=[run(1, MONDAY), run(2, THURSDAY)],
        lookup_responses=[
            make_response(1, "rake", make_morning_timestamp(THURSDAY), run_id=2)
        ],
        rankings=[ranking("hose", 9)],
    )

    def resolve_arg(arg: str) -> str:
        return str(tmp_path / arg) if {".", "/"} & set(arg) and arg != SHOP else arg

    def invoke(command: str, status: int = 0) -> str:
        assert main([resolve_arg(arg) for arg in command.split()]) == status
        output = capsys.readouterr()
        return (output.err if status else output.out).replace(" ", "")

    return invoke


def test_collect_twice_then_diff_load_and_report(ranktide, tmp_path):
    assert "2withdata,1withoutdata" in ranktide(
        f"collect {INPUT_ARGS} --at {MONDAY}T09:00 --out csv/"
    )
    ranktide(f"collect {INPUT_ARGS} --runs check_runs.parquet --out csv/")

    diff_output = ranktide("diff csv/")
    assert (
        "|hose|fra|improved|100|9.00|4.00|+5.00|" in diff_output
        and "|rake|fra|gone|" in diff_output
    )
    assert f"|{MONDAY}|{THURSDAY}|1|0|0|1|5.00|NULL|" in diff_output

    ranktide("load-history csv/ --history history/ --quarantine quarantine/")
    assert "|shop.example|hose|4.0|9.0|↑5.0|" in ranktide("report 2 --history history/")
    assert "hose" not in ranktide("diff --history history/ --min-change 6")
    history_output = ranktide(
        f"history --history history/ --domain {SHOP} --keyword hose --by-date"
    )
    assert f"|{THURSDAY}|hose|4.00|10|\n|{MONDAY}|hose|9.00|10|" in history_output
    ranktide("export --history history/ export.csv")
    assert (
        b"".join(read_part_files(tmp_path / "export.csv").values()).count(b"hose") == 2
    )


def test_compare_two_csv_files(ranktide, tmp_path):
    (tmp_path / "old.csv").write_text(f"{CSV_HEADER}\n{make_csv_line('hose', 4)}\n")
    (tmp_path / "new.csv").write_text(f"{CSV_HEADER}\n{make_csv_line('hose', 6.5)}\n")
    assert "|hose|declined|4.00|6.50|-2.50|" in ranktide("compare old.csv new.csv")
    assert "/old.csv|NULL|NULL|2|0|0|" in ranktide("catalog old.csv")


def test_diff_counts_skipped_lines(ranktide, tmp_path):
    (tmp_path / "old.csv").write_text(
        f"{CSV_HEADER}\ntorn\n{make_csv_line('hose', 4)},extra\n"
    )
    (tmp_path / "new.csv").write_text(f"{CSV_HEADER}\n{make_csv_line('hose', 6.5)}\n")
    assert f"|NULL|{MONDAY}|0|0|1|0|NULL|NULL|2|0|" in ranktide("diff old.csv new.csv")


def test_routine_initializes_history_and_prints_summary(ranktide):
    output = ranktide(f"routine {INPUT_ARGS} --at {THURSDAY} --history history/")
    assert "|hose|fra|new|" in output and "|rake|fra|100|no_data|NULL|" in output
    assert (
        "1withdata,2withoutdata,0failed" in output and "|0|0|1|0|NULL|NULL|" in output
    )


def test_output_is_truncated_only_with_row_limit(ranktide, tmp_path):
    config = store(1, *["hose"] * 1200, "two\nlines")
    (tmp_path / "stores.json").write_text(json.dumps({"stores": [config]}))
    full_output = ranktide("watchlist --config stores.json")
    assert (
        full_output.count("repeated_entry") == 1199
        and "|1201|line_break|" in full_output
    )
    truncated_output = ranktide("--rows 3 watchlist --config stores.json")
    assert (
        truncated_output.count("repeated_entry") == 3
        and truncated_output.count("onlythefirst3rows") == 1
    )
    ranktide("watchlist --config stores.json --csv problems/")
    assert (
        b"".join(read_part_files(tmp_path / "problems").values()).count(
            b"repeated_entry"
        )
        == 1199
    )


@pytest.mark.parametrize(
    ("command", "shown"),
    [
        ("watchlist --config stores.json", f"|1|{SHOP}|fra|3|1|3|"),
        (f"backfill {INPUT_ARGS} --runs check_runs.parquet --out out/", "|ok|3|"),
        (
            f"resume {INPUT_ARGS} {RESPONSE_ARGS} --runs check_runs.parquet --out out/",
            "|stored|ok|1|",
        ),
        (f"snapshot-responses {RESPONSE_ARGS} --out out/", "1withdata"),
        ("ingest-facts --facts search_facts.parquet --out out/", "|accepted|2|"),
        (f"update-usage {RESPONSE_ARGS} --usage out/", f"|{THURSDAY}|1|1|0|"),
        (
            "stream current-positions --input rankings.parquet --out out/",
            "|9.00|NULL|NULL|new|",
        ),
        ("query report_no_data_keywords --data ./", "|spade|fra|100|NULL|"),
    ],
)
def test_other_commands_print_expected_output(ranktide, command, shown):
    assert shown in ranktide(command)


@pytest.mark.parametrize(
    ("command", "message"),
    [
        (
            "collect --config missing.yaml --facts search_facts.parquet --out out/",
            "confignotfound",
        ),
        (f"resume {INPUT_ARGS} {RESPONSE_ARGS} --out out/", "--run-id"),
        ("diff missing.csv missing.csv", "snapshotnotfound"),
        ("report 1 --history missing/", "rankingsnotfound"),
        ("report 12 --history rankings.parquet --out out/", "noreport12"),
        (
            "stream period-figures --input search_facts.parquet --out out/",
            "needs--config",
        ),
    ],
)
def test_invalid_input_fails_before_writing_output(
    ranktide, tmp_path, command, message
):
    assert message in ranktide(command, status=1)
    assert not (tmp_path / "out").exists()
