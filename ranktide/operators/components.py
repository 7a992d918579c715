"""Connected components by randomised contraction.

In each iteration, every task finds the components of its local edges and proposes each component's
minimum-hash node as a merge target. Nodes merge into their minimum-hash candidate, and self-loops
are dropped. Reseeding the hash each time shrinks any graph, including long chains, by a constant
factor in expectation, giving a logarithmic number of progressively cheaper iterations. See
Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
"""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ranktide.schemas import COUNT_TYPE, build_schema
from ranktide.workspace import delete_staged_tables, stage_as_parquet

# Number of Arrow batches (10,000 edges each by default) that a task holds in memory at once.
BATCHES_PER_CHUNK = 100


def with_node_ids(df: DataFrame) -> DataFrame:
    """Add a unique ``node`` ID to each row, staging the result so the IDs stay stable."""
    return stage_as_parquet(df.withColumn("node", F.monotonically_increasing_id()))


def with_component(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``component`` label shared by rows whose ``node`` IDs are connected through ``edges``.

    ``edges`` has columns ``node`` and ``other``. Direction, duplicates and self-loops are ignored.
    """
    merge_history: list[DataFrame] = []
    edges = _deduplicate_links(edges)
    while not edges.isEmpty():
        merges = _choose_merges(edges, seed=len(merge_history))
        contracted = _deduplicate_links(
            _relabel_nodes(_relabel_nodes(edges, "node", merges), "other", merges)
        )
        delete_staged_tables(edges)
        edges = contracted
        merge_history.append(merges)

    labelled = nodes.withColumn("component", F.col("node"))
    return (
        _relabel_nodes(labelled, "component", _compose_merges(merge_history))
        if merge_history
        else labelled
    )


def _deduplicate_links(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    endpoints = F.least("node", "other").alias("node"), F.greatest(
        "node", "other"
    ).alias("other")
    return stage_as_parquet(
        edges.where(F.col("node") != F.col("other")).select(*endpoints).distinct()
    )


def _choose_merges(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node in ``edges`` (``source``) to the node it merges into (``target``)."""

    def find_local_candidates(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for chunk in map(pd.concat, batched(batches, BATCHES_PER_CHUNK)):
            # Nodes are indexed in hash order, so the smallest index has the smallest hash.
            nodes = np.concatenate([chunk["node"], chunk["other"]])
            hashes = np.concatenate([chunk["node_hash"], chunk["other_hash"]])
            _, first_indices, inverse_indices = np.unique(
                hashes, return_index=True, return_inverse=True
            )
            left, right = inverse_indices.reshape(2, -1)
            root = np.arange(len(first_indices))
            while (root[left] != root[right]).any():
                endpoint_roots = root[left], root[right]
                np.minimum.at(
                    root, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots)
                )
                while (root[root] != root).any():
                    root = root[root]
            yield pd.DataFrame(
                {"source": nodes[first_indices], "offer": nodes[first_indices][root]}
            )

    # For a fixed seed, this hash is collision-free on node IDs.
    hashes = {
        f"{endpoint}_hash": F.xxhash64(F.lit(seed), endpoint)
        for endpoint in ("node", "other")
    }
    candidates = edges.withColumns(hashes).mapInPandas(
        find_local_candidates, build_schema(source=COUNT_TYPE, offer=COUNT_TYPE)
    )
    target = F.min_by("offer", F.xxhash64(F.lit(seed), "offer"))
    return stage_as_parquet(candidates.groupBy("source").agg(target.alias("target")))


def _relabel_nodes(df: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    """Replace the node IDs in ``column`` with their merge targets."""
    mapping = merges.select(
        F.col("source").alias(column), F.col("target").alias("_merged")
    )
    joined = df.join(mapping, column, "left")
    return joined.withColumn(column, F.coalesce("_merged", column)).select(df.columns)


def _compose_merges(merge_history: list[DataFrame]) -> DataFrame:
    """Compose all merge mappings, starting from the last (smallest) so each is joined only once."""
    composed = merge_history[-1]
    for merges in reversed(merge_history[:-1]):
        composed = _relabel_nodes(merges, "target", composed)
    return composed
