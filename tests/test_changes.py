"""Example-based and property-based tests for snapshot comparison by series and by keyword."""

from collections import Counter
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ranktide.jobs.comparison import SnapshotDiff
from ranktide.operators import compare, diff
from ranktide.operators.diff import DiffOptions
from ranktide.operators.records import parse_snapshot_records
from tests.rows import (
    MONDAY,
    OTHER_SHOP,
    SHOP,
    THURSDAY,
    make_csv_line,
    ranking,
    snapshot,
    table,
    values,
)


def make_snapshot_records(spark, day, *entries):
    """Build parsed snapshot records from (keyword, position[, volume[, domain]]) tuples."""
    lines = [
        make_csv_line(keyword, position, day, *rest)
        for keyword, position, *rest in entries
    ]
    return parse_snapshot_records(table(spark, "snapshot_lines", snapshot(day, *lines)))


@pytest.fixture(scope="module")
def old(spark):
    entries = [("hose", 8, 880), ("rake", 3, 1000), ("twine", 5, 0), ("pot", 4.1, 170)]
    entries += [
        ("can", 10, 390),
        ("net", 12, 110),
        ("hoe", 20, 260),
        ("hose", 15, 720, OTHER_SHOP),
    ]
    return make_snapshot_records(spark, MONDAY, *entries)


@pytest.fixture(scope="module")
def new(spark):
    entries = [
        ("hose", 5.5, 880),
        ("rake", 7.25, 1000),
        ("twine", 5, 0),
        ("pot", 3.1, 170),
    ]
    entries += [
        ("can", 9.6, 390),
        ("net", 13.5, 110),
        ("bêche", 10),
        ("hose", 11, 720, OTHER_SHOP),
    ]
    return make_snapshot_records(spark, THURSDAY, *entries)


def test_default_listing_sorts_by_status_and_signed_change(old, new):
    assert values(
        SnapshotDiff(old, new).listing(), "status", "place", "keyword", "change"
    ) == [
        ("improved", 1, "hose", 4),
        ("improved", 2, "hose", 2.5),
        ("improved", 3, "pot", 1),
        ("declined", 1, "net", -1.5),
        ("declined", 2, "rake", -4.25),
        ("new", 1, "bêche", None),
        ("gone", 1, "hoe", None),
    ]


@pytest.mark.parametrize(
    ("options", "keywords"),
    [
        (DiffOptions(min_change=3), "hose rake bêche hoe"),
        (DiffOptions(min_change=0), "hose hose pot can net rake bêche hoe"),
        (
            DiffOptions(Decimal("0.4"), "volume", SHOP),
            "hose can pot rake net bêche hoe",
        ),
        (
            DiffOptions(99, "position", verbose=True),
            "pot hose can hose rake net bêche hoe twine",
        ),
    ],
)
def test_options_filter_and_sort_rows(old, new, options, keywords):
    assert (
        values(SnapshotDiff(old, new, options).listing(), "keyword") == keywords.split()
    )


def test_summary_includes_dates_counts_and_means(old, new):
    summary_df = SnapshotDiff(old, new).summary()
    assert values(summary_df, *summary_df.columns) == [
        (MONDAY, THURSDAY, 3, 2, 1, 1, 2.5, 2.88)
    ]


def test_all_rows_are_new_when_old_snapshot_is_header_only(spark, new):
    summary_df = SnapshotDiff(make_snapshot_records(spark, MONDAY), new).summary()
    assert values(summary_df, *summary_df.columns) == [
        (None, THURSDAY, 0, 0, 8, 0, None, None)
    ]


@pytest.mark.parametrize(
    ("rule", "expected"),
    [
        ("file_order", [("improved", 9, 6), ("new", None, 5)]),
        ("newest", [("improved", 8, 5)]),
    ],
)
def test_duplicate_series_follow_configured_rule(spark, rule, expected):
    old_df = make_snapshot_records(spark, MONDAY, ("hose", 8), ("hose", 9))
    new_df = make_snapshot_records(spark, THURSDAY, ("hose", 6), ("hose", 5))
    changes_df = diff.find_changes(old_df, new_df, DiffOptions(duplicates=rule))
    assert sorted(values(changes_df, "status", "old_pos", "new_pos")) == expected


def test_domain_filter_does_not_match_by_prefix(spark):
    old_df = make_snapshot_records(
        spark, MONDAY, ("hose", 8), ("rake", 2, 100, SHOP + ".test")
    )
    changes_df = diff.find_changes(
        old_df, make_snapshot_records(spark, THURSDAY), DiffOptions(domain=SHOP)
    )
    assert values(changes_df, "keyword", "status") == [("hose", "gone")]


def test_rejects_unknown_sort_option():
    with pytest.raises(ValueError, match="sort_by"):
        DiffOptions(sort_by="clicks")


def test_all_rows_are_new_when_history_has_one_run(spark):
    rankings_df = table(spark, "rankings", [ranking("hose", 4, volume=None)] * 2)
    assert values(diff.latest_changes(rankings_df), "status", "volume") == [("new", 0)]


def test_keyword_comparison_joins_across_stores_and_sorts_by_largest_change(old, new):
    listing_df = compare.compare_by_keyword(old, new)
    assert values(listing_df, "status", "place", "keyword", "change") == [
        ("improved", 1, "hose", 9.5),
        ("improved", 2, "hose", 4),
        ("improved", 3, "hose", 2.5),
        ("improved", 4, "pot", 1),
        ("improved", 5, "can", 0.4),
        ("declined", 1, "rake", -4.25),
        ("declined", 2, "hose", -3),
        ("declined", 3, "net", -1.5),
        ("unchanged", 1, "twine", 0),
        ("new", 1, "bêche", None),
        ("lost", 1, "hoe", None),
    ]
    assert tuple(compare.compare_summary(old, new).first()) == (5, 3, 1, 1, 1)


def test_duplicate_records_produce_all_pairs_and_leave_rank_gaps(spark, monkeypatch):
    monkeypatch.setattr(compare, "BUNDLE_SIZE", 3)
    old_df = make_snapshot_records(
        spark, MONDAY, *[("hose", 9)] * 40, ("rake", 5), *[("hoe", 1)] * 35
    )
    new_df = make_snapshot_records(spark, THURSDAY, *[("hose", 2)] * 33, ("rake", 4))
    assert Counter(
        values(compare.compare_by_keyword(old_df, new_df), "keyword", "place")
    ) == {
        ("hose", 1): 40 * 33,
        ("rake", 40 * 33 + 1): 1,
        ("hoe", 1): 35,
    }
    lost_df = compare.lost_by_keyword(old_df, make_snapshot_records(spark, THURSDAY))
    assert values(lost_df, "keyword") == ["hoe"] * 35 + ["hose"] * 40 + ["rake"]


snapshots = st.lists(
    st.tuples(st.sampled_from("abcde"), st.integers(1, 4)), max_size=12
)
few_examples_settings = settings(
    max_examples=6, deadline=None, derandomize=True, database=None
)


@few_examples_settings
@given(before=snapshots, after=snapshots)
def test_keyword_summary_matches_brute_force(spark, before, after):
    changes = [
        old_pos - new_pos
        for old_keyword, old_pos in before
        for new_keyword, new_pos in after
        if old_keyword == new_keyword
    ]
    expected = (
        sum(change > 0 for change in changes),
        sum(change < 0 for change in changes),
        changes.count(0),
        sum(keyword not in dict(before) for keyword, _ in after),
        sum(keyword not in dict(after) for keyword, _ in before),
    )
    old_df = make_snapshot_records(spark, MONDAY, *before)
    new_df = make_snapshot_records(spark, THURSDAY, *after)
    assert tuple(compare.compare_summary(old_df, new_df).first()) == expected


@few_examples_settings
@given(before=snapshots, after=snapshots)
def test_swapping_runs_inverts_changes(spark, before, after):
    old_df = table(spark, "rankings", [ranking(*row) for row in before])
    new_df = table(spark, "rankings", [ranking(*row) for row in after])
    inverse_status = {
        "improved": "declined",
        "declined": "improved",
        "new": "gone",
        "gone": "new",
    }
    forward = values(diff.pair_runs(old_df, new_df), "keyword", "status", "change")
    backward = values(diff.pair_runs(new_df, old_df), "keyword", "status", "change")

    assert sorted(keyword for keyword, *_ in forward) == sorted(dict(before + after))
    assert Counter(backward) == Counter(
        (keyword, inverse_status.get(status, status), change and -change)
        for keyword, status, change in forward
    )
