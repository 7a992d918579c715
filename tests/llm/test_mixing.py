"""Tests for per-source targets and systematic sampling in corpus mixing."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ranktide.llm.mixing import MixtureConfig, mix_corpus, mix_plan
from ranktide.operators import slices
from tests.llm.corpus import documents, get_physical_plan

MIXTURE = MixtureConfig((3, 1, 2), budget=1.5, max_repeats=2)


def make_document_row(doc_id, source, words):
    return doc_id, "w " * words, "en", source


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    sources = ["hot"] * 6 + ["b", "Z", "é", "", None]
    return [
        make_document_row(doc_id, rng.choice(sources), int(rng.lognormvariate(3, 1)))
        for doc_id in range(3000)
    ]


def get_source_targets(spark, rows, mixture):
    return {
        row.source: row.target
        for row in mix_plan(documents(spark, rows), mixture).collect()
    }


def test_redistributes_excess_budget_from_capped_sources(spark):
    # 900 words at weights 3, 1, 2, 3: "B" is capped at 100, then null at 300; the others split 500.
    rows = [
        make_document_row(1, "B", 50),
        make_document_row(2, "a", 200),
        make_document_row(3, "é", 200),
        make_document_row(4, None, 150),
    ]
    expected = {"B": 100, "a": 500 / 3, "é": 1000 / 3, None: 300}
    assert get_source_targets(spark, rows, MIXTURE) == pytest.approx(expected)


def test_named_weights_exclude_unlisted_sources_and_may_underfill_budget(spark):
    rows = [
        make_document_row(1, "a", 10),
        make_document_row(2, None, 20),
        make_document_row(3, "c", 100),
        (4, None, "en", "mute"),
    ]
    mixture = MixtureConfig({"a": 1, None: 1, "mute": 5}, max_repeats=3)
    assert get_source_targets(spark, rows, mixture) == {
        "a": 30,
        None: 60,
        "c": 0,
        "mute": 0,
    }


def test_each_source_is_within_one_document_of_target(spark, rows, as_if_large):
    plan_df = mix_plan(documents(spark, rows), MIXTURE)
    assert not any(
        node in get_physical_plan(plan_df)
        for node in ("Python", "Arrow", "SinglePartition")
    )
    docs_by_source = defaultdict(list)
    for row in plan_df.withColumn("task", F.spark_partition_id()).collect():
        docs_by_source[row.source].append(row)
    assert sum(map(len, docs_by_source.values())) == len(rows)
    for docs in docs_by_source.values():
        expected_copies = docs[0].target / docs[0].source_size
        assert all(abs(doc.copies - expected_copies) < 1 for doc in docs)
        assert abs(sum(doc.copies for doc in docs) - expected_copies * len(docs)) < 1.01
        sampled_size = sum(doc.copies * doc.size for doc in docs)
        assert abs(sampled_size - docs[0].target) <= max(doc.size for doc in docs)
    assert (
        max(Counter(doc.task for doc in docs_by_source["hot"]).values())
        < len(docs_by_source["hot"]) / 5
    )


def test_mix_matches_plan_regardless_of_partitioning(spark, rows, configure):
    rows = [
        *rows,
        *[make_document_row(7, "b", 9)] * 5,
        *[make_document_row(None, "b", 4)] * 3,
        (-1, None, None, None),
    ]
    planned_copies = Counter()
    for row in mix_plan(documents(spark, rows), MIXTURE).collect():
        planned_copies[row.doc_id, row.size] += row.copies
    configure({"spark.sql.shuffle.partitions": "3"})
    mixed_rows = mix_corpus(
        documents(spark, rows[::-1], partitions=5), MIXTURE
    ).collect()
    assert (
        Counter((row.doc_id, len((row.text or "").split())) for row in mixed_rows)
        == +planned_copies
    )


def test_different_seeds_sample_different_documents(spark, rows):
    docs_df = documents(spark, rows)
    first_sample, second_sample = (
        set(mix_corpus(docs_df, MixtureConfig((1,), 0.3, seed=seed)).collect())
        for seed in (1, 2)
    )
    assert first_sample != second_sample


def test_long_documents_do_not_skew_partitions(spark, as_if_large):
    rows = [
        make_document_row(doc_id, "web", 2000 if doc_id % 10 == 0 else 5)
        for doc_id in range(2000)
    ]
    mixed_df = mix_corpus(documents(spark, rows), MIXTURE)
    partition_sizes = [
        row[1]
        for row in mixed_df.groupBy(F.spark_partition_id()).sum("n_chars").collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_copies_of_heavily_duplicated_row_are_assigned_across_tasks(
    spark, rows, as_if_large, monkeypatch
):
    monkeypatch.setattr(slices, "LARGE_GROUP", 100)
    docs_df = documents(spark, [*rows, *[make_document_row(-1, "echo", 10)] * 1501])
    plan_df = mix_plan(docs_df, MixtureConfig({"echo": 1, "hot": 4})).withColumn(
        "task", F.spark_partition_id()
    )
    duplicates = [row for row in plan_df.collect() if row.source == "echo"]
    assert len(duplicates) == 1501 and {row.copies for row in duplicates} == {1, 2}
    assert (
        abs(sum(row.copies * row.size for row in duplicates) - duplicates[0].target)
        <= 10
    )
    # The eight slices are hash-partitioned, so one task may receive several.
    assert max(Counter(row.task for row in duplicates).values()) < len(duplicates) / 2


def test_duplicate_documents_preserve_other_columns(spark):
    rows = [(1, "one two", lang, "web") for lang in ("de", "en", "es", "fr")]
    forward_counts, reversed_counts = (
        Counter(
            row.lang
            for row in mix_corpus(
                documents(spark, ordered_rows, num_partitions), MIXTURE
            ).collect()
        )
        for ordered_rows, num_partitions in [(rows, 1), (rows[::-1], 3)]
    )
    assert forward_counts == reversed_counts and sorted(forward_counts.values()) == [
        1,
        1,
        2,
        2,
    ]
