"""Tests for reading and validating the store configuration."""

import json

import pytest

from ranktide.errors import InvalidInputError, MissingInputError
from ranktide.operators import watchlist
from ranktide.sources.config import read_config
from tests.rows import SHOP, store, table, values

YAML = """
stores:
  - domain: "sc-domain:shop.example"
    country: no
    keywords:
      - keyword: "arrosoir émaillé"
        volume: 880
      - keyword: 007
        volume:
      - keyword: 2026-01-01
      -
  - domain: sc-domain:empty.example
  - country: fra
    owner: ignored
    keywords: [{keyword: 1.50, volume: -3}]
"""


def test_yaml_config_preserves_order_and_literal_strings(spark, tmp_path):
    pytest.importorskip("yaml")
    (tmp_path / "stores.yaml").write_text(YAML, encoding="utf-8")
    flattened_df = watchlist.flatten_watchlist(
        read_config(spark, str(tmp_path / "stores.yaml"))
    )
    columns = ["store_no", "keyword_no", "domain", "keyword", "country", "volume"]
    assert sorted(values(flattened_df, *columns)) == [
        (1, 1, SHOP, "arrosoir émaillé", "no", 880),
        (1, 2, SHOP, "007", "no", 0),
        (1, 3, SHOP, "2026-01-01", "no", 0),
        (1, 4, SHOP, "", "no", 0),
        (3, 1, "", "1.50", "fra", -3),
    ]


def test_json_config_matches_equivalent_table(spark, tmp_path):
    (tmp_path / "stores.json").write_text(
        json.dumps({"stores": [store(1, "hose")]}, indent=2)
    )
    config_df = read_config(spark, str(tmp_path / "stores.json"))
    assert (
        config_df.collect()
        == table(spark, "store_configs", [store(1, "hose")]).collect()
    )


# These configs are intentionally malformed.
@pytest.mark.parametrize(
    ("name", "content"),
    [
        ("stores.yaml", "stores: [unclosed"),
        ("stores.yaml", "stores: [{keywords: [{keyword: hose, volume: many}]}]"),
        ("stores.yaml", "stores: [{keywords: [hose]}]"),
        ("stores.yaml", "just some text"),
        ("stores.json", '{"stores": ['),
        ("stores.parquet", "not a table"),
    ],
)
def test_rejects_malformed_config(spark, tmp_path, name, content):
    pytest.importorskip("yaml")
    (tmp_path / name).write_text(content)
    with pytest.raises(InvalidInputError, match="cannot read config"):
        read_config(spark, str(tmp_path / name))


def test_raises_on_missing_config_or_schema_mismatch(spark, empty_dir):
    with pytest.raises(MissingInputError):
        read_config(spark, f"{empty_dir}/nothing.yaml")
    with pytest.raises(
        InvalidInputError, match="store_id should be bigint but is missing"
    ):
        read_config(spark, f"{empty_dir}/rankings.parquet")


def test_stores_without_keywords_are_counted(spark):
    config_df = table(
        spark, "store_configs", [store(4, "a", "a"), store(9, keywords=None)]
    )
    counts_df = watchlist.count_watchlist_keywords(config_df)
    assert sorted(
        values(counts_df, "store_id", "keywords", "total_stores", "total_keywords")
    ) == [
        (4, 2, 2, 2),
        (9, 0, 2, 2),
    ]


def test_validation_reports_each_problem_with_its_location(spark):
    stores = [
        store(7, "hose", " ", "Hose"),
        store(2, "hose"),
        store(8, domain="sc-domain:", country="FRA"),
        store(9, keywords=[None]),
    ]
    problems_df = watchlist.validate_watchlist(table(spark, "store_configs", stores))
    assert sorted(values(problems_df, "store_id", "keyword_no", "problem")) == [
        (7, 1, "repeated_entry"),
        (7, 2, "blank_keyword"),
        (8, 0, "bad_country"),
        (8, 0, "bad_domain"),
        (8, 0, "no_keywords"),
        (9, 1, "bad_volume"),
        (9, 1, "blank_keyword"),
    ]
