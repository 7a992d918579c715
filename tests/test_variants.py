"""Tests comparing keyword variant grouping with a brute-force pairwise implementation."""

import unicodedata
from random import Random

import pyarrow.parquet as pq
import pytest

from ranktide.operators.variants import group_keyword_variants
from tests.comparing import assert_same_rows
from tests.rows import OTHER_SHOP, store, table, values


def normalize_keyword(keyword):
    decomposed = unicodedata.normalize("NFD", keyword)
    return (
        "".join(c for c in decomposed if unicodedata.category(c) != "Mn")
        .lower()
        .strip(" ")
    )


def is_within_one_edit(first, second):
    shorter, longer = sorted((first, second), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) <= 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def group_variants_brute_force(stores):
    volumes = {}
    for row in stores:
        for entry in row["keywords"] or []:
            entry = entry or {"keyword": None, "volume": None}
            key = (row["domain"] or "", entry["keyword"] or "", row["country"] or "")
            volumes.setdefault(key, []).append(entry["volume"] or 0)
    normalized_by_key = {
        key: normalized for key in volumes if (normalized := normalize_keyword(key[1]))
    }

    unvisited, rows = set(normalized_by_key), []
    while unvisited:
        component = [unvisited.pop()]
        for member in component:
            neighbors = {key for key in unvisited if key[::2] == member[::2]}
            neighbors = {
                key
                for key in neighbors
                if is_within_one_edit(normalized_by_key[key], normalized_by_key[member])
            }
            unvisited -= neighbors
            component.extend(neighbors)
        head_keyword = min(component, key=lambda key: (-max(volumes[key]), key[1]))[1]
        total_volume = sum(max(volumes[key]) for key in component)
        rows += [
            (*key, head_keyword, len(component), total_volume) for key in component
        ]
    return rows


def test_groups_spelling_variants_within_each_store(spark):
    spellings = ["bêche", "BECHE ", "bêches", "beches!", "béchés!?"]
    stores = [store(1, *spellings, "bceh", " "), store(2, "beche", domain=OTHER_SHOP)]
    groups_df = group_keyword_variants(table(spark, "store_configs", stores))
    assert sorted(
        values(groups_df, "head_keyword", "family_size", "family_volume")
    ) == [
        *[("BECHE ", 5, 500)] * 5,
        ("bceh", 1, 100),
        ("beche", 1, 100),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_matches_brute_force_on_dense_random_keywords(spark):
    rng = Random(4)

    def make_keyword():
        return "".join(rng.choices("abéE😀 ", k=rng.randint(0, 7)))

    stores = [
        store(i, *(make_keyword() for _ in range(60)), country=str(i % 3))
        for i in range(6)
    ]
    actual = group_keyword_variants(table(spark, "store_configs", stores)).collect()
    assert_same_rows(actual, group_variants_brute_force(stores))


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_matches_brute_force_on_full_store_configs(spark, request, folder):
    stores = pq.read_table(
        f"{request.getfixturevalue(folder)}/store_configs.parquet"
    ).to_pylist()
    actual = group_keyword_variants(table(spark, "store_configs", stores)).collect()
    assert_same_rows(actual, group_variants_brute_force(stores))
