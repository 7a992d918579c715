"""Tests comparing k-means tree search with brute-force nearest neighbour search."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ranktide.llm.kmeans_tree import KMeansTree
from ranktide.llm.neighbours import IndexConfig, VectorIndex

SCHEMA = "vec_id long, embedding array<double>"


def table(spark, vectors):
    return spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)


def generate_clustered_vectors(num_vectors, spread):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(40, 24))
    return centroids[rng.integers(40, size=num_vectors)] + rng.normal(
        0, spread, (num_vectors, 24)
    )


def compute_cosine_similarities(vectors, query_id):
    norms = np.linalg.norm(vectors, axis=1)
    return (vectors * vectors[query_id]).sum(axis=1) / norms / norms[query_id]


def find_exact_neighbours(vectors, query_ids, k):
    rankings = {
        query_id: np.argsort(
            -compute_cosine_similarities(vectors, query_id), kind="stable"
        )
        for query_id in query_ids
    }
    return {
        (query_id, rank, neighbour_id)
        for query_id, ranked_ids in rankings.items()
        for rank, neighbour_id in enumerate(
            ranked_ids[ranked_ids != query_id][:k].tolist(), start=1
        )
    }


def test_best_bin_first_visits_every_leaf_once():
    vectors = generate_clustered_vectors(2000, 0.5)
    tree = KMeansTree.fit(vectors, branching=4, leaf_size=30, seed=0)
    leaves = [node for node, children in enumerate(tree.children) if not children]
    assert len(leaves) > 4 * 4
    assert sorted(tree.best_bins(vectors[0])) == leaves
    assert set(tree.leaves_of(vectors)) <= set(leaves)


@pytest.mark.parametrize(("spread", "most_visited"), [(0.3, 0.15), (50, 0.8)])
def test_calibration_on_sample_generalizes_to_all_queries(spark, spread, most_visited):
    vectors = generate_clustered_vectors(6000, spread)
    vectors_df = table(spark, vectors)
    index = VectorIndex.build(
        vectors_df, IndexConfig(sample_rows=3000, calibration_queries=150)
    )
    queries_df = vectors_df.filter(F.col("vec_id") % 10 == 0)
    actual = index.search(queries_df, 5).collect()
    expected = {
        (query_id, neighbour_id)
        for query_id, _, neighbour_id in find_exact_neighbours(
            vectors, range(0, 6000, 10), 5
        )
    }
    assert sum(index.leaf_sizes.values()) == 6000 and len(actual) == len(expected)
    assert len(expected & {(row.query_id, row.vec_id) for row in actual}) >= 0.9 * len(
        expected
    )
    assert index.calibrate(queries_df, 5) <= most_visited * len(index.leaf_sizes)
    for row in actual[:50]:
        assert row.score == pytest.approx(
            compute_cosine_similarities(vectors, row.query_id)[row.vec_id], abs=1e-14
        )


def test_duplicate_vectors_across_tiles_break_ties_by_lowest_id(spark):
    vectors = generate_clustered_vectors(600, 0.3)
    vectors[::3] = vectors[0]
    vectors_df = table(spark, vectors)
    index = VectorIndex.build(vectors_df, IndexConfig(recall=1.0, tile_rows=16))
    actual = index.search(vectors_df.filter(F.col("vec_id") % 4 == 0), 5).collect()
    assert {row[:3] for row in actual} == find_exact_neighbours(
        vectors, range(0, 600, 4), 5
    )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    valid_rows = [
        (10, [1e200, 0.0]),
        (11, [3e-200, 4e-200]),
        (11, [3e-200, 4e-200]),
        (12, [-2.0]),
    ]
    vectors_df = spark.createDataFrame(
        [*enumerate(invalid_vectors), (None, [1.0, 1.0]), *valid_rows], SCHEMA
    )
    vectors_df = vectors_df.withColumns(
        dict.fromkeys(["leaf", "score", "query_id", "place"], F.lit("extra"))
    )
    actual = sorted(VectorIndex.build(vectors_df).search(vectors_df, 5).collect())
    assert [(*row[:3], round(row.score, 12)) for row in actual] == [
        (10, 1, 11, 0.6),
        (10, 2, 12, -1),
        (11, 1, 10, 0.6),
        (11, 2, 12, -0.6),
        (12, 1, 11, -0.6),
        (12, 2, 10, -1),
    ]


def test_returns_no_rows_for_empty_inputs_or_only_self_matches(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    single_vector_df = table(spark, np.ones((1, 3)))
    for vectors_df, queries_df in [
        (empty_df, single_vector_df),
        (single_vector_df, empty_df),
        (single_vector_df, single_vector_df),
    ]:
        assert not VectorIndex.build(vectors_df).search(queries_df, 5).collect()
