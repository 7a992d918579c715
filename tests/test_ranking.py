"""Test ranks, row numbers, tiled joins and connected components against plain Python."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from ranktide.operators import ranking, slices
from ranktide.operators.components import with_component
from ranktide.operators.skew import sort_skewed_rows, tiled_join, tiled_self_join
from tests.rows import values

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture(scope="module")
def scores():
    """Return skewed data: one group has most rows, and a third of all rows are identical."""
    rng = Random(5)
    rows = [(rng.choice("aaaaaabc"), rng.randint(-40, 40)) for _ in range(600)]
    rows += [("a", 7)] * 300 + [("single", 1)]
    return rng.sample(rows, len(rows))


@pytest.fixture
def frame(spark, scores):
    return spark.createDataFrame(scores, "group string, score int")


@pytest.mark.parametrize(
    "few_scores", [ranking.FEW_SCORES, 0], ids=["broadcast", "sliced"]
)
@pytest.mark.parametrize("within", [[], ["group"]], ids=["overall", "per group"])
def test_rank_counts_strictly_higher_scores(
    frame, scores, within, few_scores, monkeypatch
):
    monkeypatch.setattr(ranking, "FEW_SCORES", few_scores)
    ranked_rows = ranking.with_rank(frame, [-F.col("score")], within).collect()

    assert Counter((row.group, row.score) for row in ranked_rows) == Counter(scores)
    for row in set(ranked_rows):
        partition_scores = [
            score for group, score in scores if not within or group == row.group
        ]
        assert row.place == 1 + sum(score > row.score for score in partition_scores)


@pytest.mark.parametrize(
    "large_group", [0, 200, 1000], ids=["all sliced", "one sliced", "none"]
)
def test_row_number_and_lead_are_correct_across_slices(
    frame, scores, large_group, monkeypatch
):
    monkeypatch.setattr(slices, "LARGE_GROUP", large_group)
    numbered_df = ranking.with_row_number(
        frame, "number", [F.desc("score")], ["group"], from_next_row={"next": "score"}
    )
    expected = []
    for key in {group for group, _ in scores}:
        ordered = sorted(
            (score for group, score in scores if group == key), reverse=True
        )
        expected += [
            (key, i, *pair)
            for i, pair in enumerate(zip(ordered, [*ordered[1:], None]), 1)
        ]
    assert Counter(values(numbered_df, "group", "number", "score", "next")) == Counter(
        expected
    )


def test_top_n_per_group_numbers_rows_within_each_group(frame, scores):
    top_rows = values(
        ranking.top_n_per_group(frame, 2, ["score"], ["group"]),
        "group",
        "place",
        "score",
    )
    lowest = sorted(score for group, score in scores if group == "b")[:2]
    assert sorted(row for row in top_rows if row[0] in ("b", "single")) == [
        ("b", 1, lowest[0]),
        ("b", 2, lowest[1]),
        ("single", 1, 1),
    ]


def test_skewed_sort_distributes_ties_across_partitions(spark):
    skewed_df = spark.range(8000, numPartitions=16).select(
        (F.col("id") < 10).alias("rare")
    )
    sorted_df = sort_skewed_rows(skewed_df, "rare").withColumn(
        "task", F.spark_partition_id()
    )
    rows = values(sorted_df, "rare", "task")
    assert [rare for rare, _ in rows] == [False] * 7990 + [True] * 10
    assert max(Counter(task for _, task in rows).values()) <= 2000


def test_tiled_join_emits_each_pair_once_and_distributes_hot_key(spark):
    left = [("hot", i) for i in range(60)] + [("cold", 0), ("only left", 0)]
    right = [("hot", i) for i in range(45)] + [
        ("cold", 0),
        ("cold", 0),
        ("only right", 0),
    ]
    joined_df = tiled_join(
        spark.createDataFrame(left, "key string, a int"),
        spark.createDataFrame(right, "key string, b int"),
        ["key"],
        tile_rows=6,
    )
    rows = values(
        joined_df.withColumn("task", F.spark_partition_id()), "key", "a", "b", "task"
    )
    expected = [
        (key_a, a, b) for key_a, a in left for key_b, b in right if key_a == key_b
    ]
    assert Counter(row[:3] for row in rows) == Counter(expected)
    assert max(Counter(row[3] for row in rows).values()) < len(rows) / 3


def test_tiled_self_join_emits_each_unordered_pair_once_and_distributes_hot_key(spark):
    rows = [("hot", i) for i in range(70)] + [("cold", 1), ("cold", 2), ("alone", 0)]
    df = spark.createDataFrame(rows, "key string, no int")
    pairs_df = tiled_self_join(df, ["key"], F.col("no"), tile_rows=6)
    result = values(
        pairs_df.withColumn("task", F.spark_partition_id()),
        "key",
        "first",
        "second",
        "task",
    )
    expected = [
        (key_a, a, b)
        for (key_a, a), (key_b, b) in combinations(rows, 2)
        if key_a == key_b
    ]
    assert Counter(row[:3] for row in result) == Counter(expected)
    assert max(Counter(row[3] for row in result).values()) < len(result) / 3


def test_connected_components_handle_long_chains_and_star_graphs(spark):
    rng = Random(8)
    chain = rng.sample(range(400), 400)
    star = list(range(400, 700))
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, star[0]) for leaf in star),
        (700, 701),
        (701, 700),
    ]
    nodes_df = with_component(
        spark.range(703).withColumnRenamed("id", "node"),
        spark.createDataFrame(edges, "node long, other long"),
    )
    groups = nodes_df.groupBy("component").agg(
        F.sort_array(F.collect_list("node")).alias("nodes")
    )
    assert sorted(values(groups, "nodes")) == [sorted(chain), star, [700, 701], [702]]
