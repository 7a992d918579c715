"""Approximate nearest neighbour search by cosine similarity, using a hierarchical k-means tree.

The tree is fitted on a bounded sample and broadcast, and every vector is assigned to a leaf. Each
query traverses the tree in best-bin-first order and is routed to the leaves it probes. Queries and
vectors are compared in tiles of bounded size, which spreads large or hot leaves across many tasks.

The number of leaves to probe is calibrated: a brute-force scan finds the exact neighbours of a
sample of the queries, and the probe count is set high enough to reach the target recall on them.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ranktide.llm.batches import split_batches, broadcast_model, with_computed_columns
from ranktide.llm.expressions import complex_literal
from ranktide.llm.kmeans_tree import KMeansTree
from ranktide.operators.ranking import top_n_per_group
from ranktide.workspace import stage_as_parquet

log = logging.getLogger(__name__)

_MATCHES = (
    "query_id long, nearest array<struct<vec_id: long, leaf: int, score: double>>"
)


@dataclass(frozen=True)
class IndexConfig:
    """Settings for building and searching the index.

    The tree is fitted on at most ``sample_rows`` vectors. Up to ``calibration_queries`` queries
    determine how many leaves to probe to reach the target ``recall``. A tile holds at most roughly
    ``tile_rows`` queries and the same number of vectors.
    """

    branching: int = 16
    sample_rows: int = 32_768
    calibration_queries: int = 512
    recall: float = 0.95
    tile_rows: int = 1024
    seed: int = 0


@dataclass(frozen=True)
class VectorIndex:
    """A k-means tree with its indexed vectors (``vec_id, embedding, leaf``) and leaf sizes.

    Rows with a null id, and vectors that are null, zero or have a null or non-finite component, are
    dropped from both the index and the queries. Rows are deduplicated by id, keeping the minimum
    vector. Vectors shorter than the longest indexed one are zero-padded.
    """

    tree: KMeansTree
    vectors: DataFrame
    leaf_sizes: dict[int, int]
    settings: IndexConfig

    @classmethod
    def build(
        cls, embeddings: DataFrame, settings: IndexConfig = IndexConfig()
    ) -> "VectorIndex":
        """Index n ``vec_id, embedding`` rows into leaves of roughly sqrt(n) vectors each."""
        cleaned = stage_as_parquet(_clean_embeddings(embeddings))
        num_vectors, dimensions = cleaned.agg(
            F.count("*"), F.max(F.size("embedding"))
        ).first()
        sample = _to_scaled_matrix(
            _sample(cleaned, settings.sample_rows, settings.seed), dimensions or 1
        )
        leaf_size = max(
            settings.branching, 2 * len(sample) / math.sqrt(num_vectors or 1)
        )
        tree = KMeansTree.fit(
            _l2_normalize(sample), settings.branching, leaf_size, settings.seed
        )
        broadcast_tree = broadcast_model(cleaned, tree)

        def assign_leaves(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                leaves = broadcast_tree.value.leaves_of(
                    _l2_normalize(_to_scaled_matrix(batch, dimensions))
                )
                yield batch.append_column("leaf", pa.array(leaves))

        vectors = stage_as_parquet(
            cleaned.mapInArrow(assign_leaves, f"{cleaned.schema.toDDL()}, leaf int")
        )
        return cls(
            tree, vectors, dict(vectors.groupBy("leaf").count().collect()), settings
        )

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return each query's approximate top ``k`` matches as ``query_id, rank, vec_id, score``.

        ``score`` is the exact cosine similarity. Ties go to the smaller id, and self-matches are
        excluded. A query gets fewer than ``k`` rows only if the index has too few other vectors.
        """
        queries = stage_as_parquet(_clean_embeddings(queries))
        routed = stage_as_parquet(self._routed(queries, self.calibrate(queries, k), k))
        probes = routed.select("vec_id", "embedding", F.explode("leaves").alias("leaf"))
        query_buckets = self._strips(dict(probes.groupBy("leaf").count().collect()))
        vector_buckets = self._strips(self.leaf_sizes)

        def assign_tiles(
            df: DataFrame, own_buckets: Column, other_buckets: Column
        ) -> DataFrame:
            salted = df.withColumn(
                "own", F.pmod(F.xxhash64("vec_id"), own_buckets).cast("int")
            )
            return salted.withColumn(
                "other", F.explode(F.sequence(F.lit(0), other_buckets - 1))
            )

        def search_tile(query_table: pa.Table, vector_table: pa.Table) -> pa.Table:
            return pa.Table.from_batches([_find_nearest(query_table, vector_table, k)])

        query_tiles = assign_tiles(probes, query_buckets, vector_buckets).groupBy(
            "leaf", "own", "other"
        )
        vector_tiles = assign_tiles(
            self.vectors, vector_buckets, query_buckets
        ).groupBy("leaf", "other", "own")
        top_matches = _top_k_matches(
            query_tiles.cogroup(vector_tiles).applyInArrow(search_tile, _MATCHES), k
        )
        return top_matches.select(
            "query_id", F.col("place").cast("int").alias("rank"), "vec_id", "score"
        )

    def calibrate(self, queries: DataFrame, k: int) -> int:
        """Return the minimum probe count that meets the target recall on sampled ``queries``."""
        sample = _sample(queries, self.settings.calibration_queries, self.settings.seed)
        scan = partial(_search_batches, sample, k, self.settings.tile_rows)
        exact_matches = _top_k_matches(self.vectors.mapInArrow(scan, _MATCHES), k)
        neighbour_leaves = dict(
            exact_matches.groupBy("query_id").agg(F.collect_list("leaf")).collect()
        )
        required_probes = []
        for query_id, query in zip(*sample.to_pydict().values()):
            probe_order = _iter_leaves(self.tree, self.leaf_sizes, np.array(query))
            leaf_ranks = {leaf: rank for rank, leaf in enumerate(probe_order, start=1)}
            required_probes += [
                leaf_ranks[leaf] for leaf in neighbour_leaves.get(query_id, [])
            ]
        required_probes = np.array(required_probes or [1])
        num_probes = int(
            np.quantile(required_probes, self.settings.recall, method="inverted_cdf")
        )
        recall = np.mean(required_probes <= num_probes)
        num_leaves = len(self.leaf_sizes)
        log.info(
            "visiting %d of %d leaves gives a recall of %.3f",
            num_probes,
            num_leaves,
            recall,
        )
        return num_probes

    def _routed(self, queries: DataFrame, num_probes: int, k: int) -> DataFrame:
        """Add the ``leaves`` to probe: ``num_probes``, or more if they hold too few vectors."""
        broadcast_index = broadcast_model(queries, (self.tree, self.leaf_sizes))

        def route(query: np.ndarray) -> tuple[list[int]]:
            tree, leaf_sizes = broadcast_index.value
            leaves, num_candidates = [], 0
            for leaf in _iter_leaves(tree, leaf_sizes, query):
                leaves.append(leaf)
                num_candidates += leaf_sizes[leaf]
                if len(leaves) >= num_probes and num_candidates > k:
                    break
            return (leaves,)

        return with_computed_columns(queries, ["embedding"], "leaves array<int>", route)

    def _strips(self, leaf_sizes: dict[int, int]) -> Column:
        """Return the number of salt buckets for the row's leaf, or null if the leaf is empty."""
        bucket_counts = {
            leaf: math.ceil(size / self.settings.tile_rows)
            for leaf, size in leaf_sizes.items()
        }
        counts_by_node = [
            bucket_counts.get(node) for node in range(len(self.tree.children))
        ]
        return F.get(complex_literal(counts_by_node, "array<int>"), F.col("leaf"))


def _clean_embeddings(embeddings: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    valid_rows = embeddings.filter(F.col("vec_id").isNotNull() & is_finite & is_nonzero)
    by_id = valid_rows.groupBy(F.col("vec_id").cast("long").alias("vec_id"))
    return by_id.agg(F.min("embedding").alias("embedding"))


def _sample(df: DataFrame, count: int, seed: int) -> pa.Table:
    shuffled = df.select("vec_id", "embedding").orderBy(
        F.xxhash64(F.lit(seed), "vec_id")
    )
    return shuffled.limit(count).toArrow()


def _iter_leaves(
    tree: KMeansTree, leaf_sizes: dict[int, int], query: np.ndarray
) -> Iterator[int]:
    """Iterate over the non-empty leaves in best-bin-first order for ``query``."""
    unit_query = _l2_normalize(query[None].astype(float) / np.abs(query).max())[0]
    dimensions = tree.centres.shape[1]
    resized_query = np.pad(unit_query, (0, dimensions))[:dimensions]
    return (leaf for leaf in tree.best_bins(resized_query) if leaf in leaf_sizes)


def _to_scaled_matrix(rows: pa.Table | pa.RecordBatch, dimensions: int) -> np.ndarray:
    """Return the embeddings as doubles, each scaled by a power of two so no square overflows."""
    lengths = pc.list_value_length(rows["embedding"]).to_numpy()
    matrix = np.zeros((len(rows), dimensions))
    matrix[np.arange(dimensions) < lengths[:, None]] = pc.list_flatten(
        rows["embedding"]
    ).to_numpy()
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _search_batches(
    queries: pa.Table, k: int, tile_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return (
        _find_nearest(queries, batch, k) for batch in split_batches(batches, tile_rows)
    )


def _find_nearest(
    query_table: pa.Table, vector_table: pa.Table | pa.RecordBatch, k: int
) -> pa.RecordBatch:
    """Return one ``_MATCHES`` row per query with its ``k`` nearest vectors in ``vector_table``."""
    tables = query_table, vector_table
    dimensions = max(
        pc.max(pc.list_value_length(table["embedding"])).as_py() or 1
        for table in tables
    )
    queries, vectors = (_to_scaled_matrix(table, dimensions) for table in tables)
    query_ids, vector_ids = (table["vec_id"].to_numpy() for table in tables)
    not_self = query_ids[:, None] != vector_ids
    approx_scores = np.where(
        not_self, _l2_normalize(queries) @ _l2_normalize(vectors).T, -2.0
    )
    cutoff = (
        np.partition(approx_scores, -k, axis=1)[:, -k, None]
        if len(vector_ids) > k
        else -2.0
    )
    query_idx, vector_idx = np.nonzero(not_self & (approx_scores >= cutoff - 1e-9))

    # Rounding in a matrix product depends on position. Rescore with a fixed summation order so
    # identical vectors tie exactly, regardless of their tile.
    dot, query_sq_norm, vector_sq_norm = np.zeros((3, len(query_idx)))
    for query_axis, vector_axis in zip(queries.T, vectors.T):
        query_values = query_axis[query_idx]
        vector_values = vector_axis[vector_idx]
        dot += query_values * vector_values
        query_sq_norm += query_values * query_values
        vector_sq_norm += vector_values * vector_values
    scores = dot / (np.sqrt(query_sq_norm) * np.sqrt(vector_sq_norm))

    order = np.lexsort((vector_ids[vector_idx], -scores, query_idx))
    top_k = order[np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k]
    fields = (
        vector_ids[vector_idx[top_k]],
        vector_table["leaf"].to_numpy()[vector_idx[top_k]],
        scores[top_k],
    )
    matches = pa.StructArray.from_arrays(fields, ["vec_id", "leaf", "score"])
    offsets = np.searchsorted(query_idx[top_k], np.arange(len(query_ids) + 1)).astype(
        np.int32
    )
    nearest = pa.ListArray.from_arrays(offsets, matches)
    return pa.record_batch({"query_id": query_ids, "nearest": nearest})


def _top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    candidates = matches.select("query_id", F.inline("nearest"))
    return top_n_per_group(candidates, k, [F.desc("score"), "vec_id"], ["query_id"])
