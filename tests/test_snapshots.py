"""Tests for CSV snapshots: line classification, file reads and lossless writes."""

from datetime import date

import pytest

from ranktide.errors import InvalidInputError, MissingInputError, OutputConflictError
from ranktide.jobs.comparison import last_two_snapshots, snapshot_at
from ranktide.jobs.storage import upgrade_snapshots
from ranktide.operators import records
from ranktide.schemas import RANKINGS_SCHEMA
from ranktide.sources.snapshots import (
    append_snapshots,
    read_snapshot_lines,
    read_written_snapshots,
)
from tests.awkward import KEYWORDS
from tests.comparing import assert_same_rows
from tests.rows import (
    CSV_HEADER,
    MONDAY,
    THURSDAY,
    make_csv_line,
    read_part_files,
    make_file_line_rows,
    ranking,
    snapshot,
    table,
    values,
)


def test_classifies_lines_by_first_matching_rule(spark):
    valid_line = make_csv_line("hose", 4)
    # The malformed lines are synthetic test data.
    cases = [
        (valid_line + "\r", "record"),
        (make_csv_line('"a ""b"", c"', 4), "record"),
        (valid_line.replace("4.00", '"4.00"'), "record"),
        (CSV_HEADER + "\r", "header"),
        ("\r", "blank"),
        (valid_line[:40], "bad_layout"),
        (valid_line + ",extra", "bad_layout"),
        (make_csv_line('3/4"', 4), "bad_layout"),
        (make_csv_line('"open', 4), "bad_layout"),
        (valid_line.replace("4.00", '"4,00"'), "bad_value"),
        (valid_line.replace("4.00", "4.0"), "bad_value"),
        (valid_line.replace("2026-01-02", "2026-02-30"), "bad_value"),
        (valid_line.replace("09:00:00", "24:00:00"), "bad_value"),
        (valid_line + "\r\r", "bad_value"),
    ]
    rows = make_file_line_rows(f"rankings_{MONDAY}.csv", *(line for line, _ in cases))
    rows += make_file_line_rows("z/rankings_2026-02-30.csv", CSV_HEADER, valid_line, "")
    classified_df = records.classify_lines(
        table(spark, "snapshot_lines", rows)
    ).orderBy(records.LINE_KEY)
    expected = [verdict for _, verdict in cases] + ["header", "bad_name", "bad_name"]
    assert values(classified_df, "verdict") == expected


def test_parses_long_quoted_keyword_without_truncation(spark):
    keyword = 'a "b", ' * 50_000
    line = make_csv_line('"' + keyword.replace('"', '""') + '"', 4)
    parsed_df = records.parse_snapshot_records(
        table(spark, "snapshot_lines", snapshot(MONDAY, line))
    )
    assert values(parsed_df, "keyword", "ctr") == [(keyword, 0.1)]


def test_writes_snapshot_with_header_and_two_decimal_places(spark, tmp_path):
    append_snapshots(table(spark, "rankings", [ranking("hose", 4)]), str(tmp_path))
    ((path, content),) = read_part_files(tmp_path).items()
    assert f"run_date={MONDAY}" in path.parts
    assert content.decode() == f"{CSV_HEADER}\n{make_csv_line('hose', 4)}\n"


def test_text_round_trips_through_both_readers(spark, tmp_path):
    rankings_df = table(
        spark, "rankings", [ranking(text, 4, domain=text) for text in KEYWORDS]
    )
    append_snapshots(rankings_df, str(tmp_path))

    written_df = read_written_snapshots(spark, str(tmp_path))
    assert sorted(values(written_df, "domain", "keyword")) == sorted(
        zip(KEYWORDS, KEYWORDS)
    )
    parsed_df = records.parse_snapshot_records(
        read_snapshot_lines(spark, str(tmp_path))
    )
    single_line_rows = [row for row in rankings_df.collect() if "\n" not in row.keyword]
    assert_same_rows(
        parsed_df.select(RANKINGS_SCHEMA.names).collect(), single_line_rows
    )


def test_appends_preserve_existing_files_and_write_order(spark, tmp_path):
    existing_files = {}
    for position in (9, 3, 6):
        append_snapshots(
            table(spark, "rankings", [ranking("hose", position)]), str(tmp_path)
        )
        assert existing_files.items() < read_part_files(tmp_path).items()
        existing_files = read_part_files(tmp_path)
    written_df = snapshot_at(spark, str(tmp_path)).records
    assert values(written_df.orderBy(records.LINE_KEY), "position") == [9, 3, 6]


def test_append_does_not_commit_temp_files_from_failed_write(spark, tmp_path):
    stale_dir = (
        tmp_path / f"_temporary/0/task_1_0001_m_000000/run_date={MONDAY}/appended=0"
    )
    stale_dir.mkdir(parents=True)
    (stale_dir / "part-00000.csv").write_text(
        f"{CSV_HEADER}\n{make_csv_line('stale', 1)}\n"
    )
    append_snapshots(table(spark, "rankings", [ranking("hose", 4)]), str(tmp_path))
    assert values(read_written_snapshots(spark, str(tmp_path)), "keyword") == ["hose"]


def test_preserves_line_numbers_across_file_splits(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    lines = [
        CSV_HEADER + "\r",
        "",
        *(make_csv_line(f"keyword {i}", 4) for i in range(150)),
        "",
        "torn",
    ]
    names = [
        "a b [1]/rankings_2026-01-12.csv",
        "c%20d/rankings_2026-01-12.csv.bak",
        "c%20d/notes",
    ]
    for name in names:
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes("\n".join(lines).encode())

    lines_df = read_snapshot_lines(spark, str(tmp_path)).orderBy(records.LINE_KEY)
    assert values(lines_df, "line_no", "line") == list(enumerate(lines, start=1)) * 2


def test_explicit_snapshot_path_must_exist_but_allows_any_filename(spark, tmp_path):
    (tmp_path / "old.txt").write_text(f"{CSV_HEADER}\n{make_csv_line('hose', 4)}\n")
    assert values(snapshot_at(spark, str(tmp_path / "old.txt")).records, "keyword") == [
        "hose"
    ]
    with pytest.raises(MissingInputError, match="new.csv"):
        read_snapshot_lines(spark, str(tmp_path / "old.txt"), str(tmp_path / "new.csv"))


def test_finds_last_two_snapshots_across_flat_and_partitioned_layouts(spark, tmp_path):
    append_snapshots(
        table(spark, "rankings", [ranking("newest", 4, THURSDAY)]), str(tmp_path)
    )
    with pytest.raises(MissingInputError, match="fewer than two"):
        last_two_snapshots(spark, str(tmp_path))

    for day, keyword in (
        (date(2026, 1, 8), "oldest"),
        (MONDAY, "older"),
        ("2026-13-01", "never"),
    ):
        (tmp_path / f"rankings_{day}.csv").write_text(make_csv_line(keyword, 4))
    old_df, new_df = (snap.records for snap in last_two_snapshots(spark, str(tmp_path)))
    assert (values(old_df, "keyword"), values(new_df, "keyword")) == (
        ["older"],
        ["newest"],
    )


def test_raises_when_path_has_no_readable_snapshot(spark, tmp_path):
    (tmp_path / "_old.csv").write_text(make_csv_line("hose", 4))
    (tmp_path / "notes.txt").write_text("nothing here")
    with pytest.raises(MissingInputError, match="no snapshot"):
        snapshot_at(spark, str(tmp_path))
    with pytest.raises(InvalidInputError, match="_old.csv"):
        snapshot_at(spark, str(tmp_path / "_old.csv"))


def test_partition_date_is_only_inferred_when_reading_from_disk(spark):
    rows = make_file_line_rows(
        f"x/run_date={MONDAY}/appended=1/part-0.csv", make_csv_line("hose", 4)
    )
    lines_df = table(spark, "snapshot_lines", rows)
    assert values(records.get_rejected_lines(lines_df), "reason") == ["bad_name"]
    assert records.filter_lines_by_date(lines_df, MONDAY).isEmpty()


def test_upgrades_only_files_with_legacy_header(spark, tmp_path):
    legacy_line = make_csv_line("hose", 4).replace(",100,", ",")
    rows = make_file_line_rows(
        f"a/rankings_{MONDAY}.csv",
        records.HEADER_WITHOUT_VOLUME,
        legacy_line,
        legacy_line,
    )
    lines_df = table(
        spark,
        "snapshot_lines",
        rows + snapshot(THURSDAY, legacy_line, make_csv_line("rake", 2)),
    )

    upgrade_snapshots(lines_df, str(tmp_path))
    upgraded = values(
        read_written_snapshots(spark, str(tmp_path)), "run_date", "volume", "ctr"
    )
    assert upgraded == [(MONDAY, 0, 10.0)] * 2
    with pytest.raises(OutputConflictError):
        upgrade_snapshots(lines_df, str(tmp_path))
