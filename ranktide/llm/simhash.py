"""Groups of near-duplicate documents, by SimHash.

Fingerprints that differ in few bits are found through an embedding. A fingerprint is cut into short
segments and becomes the point whose coordinates are the segments' bit counts. A differing bit moves
one coordinate by one at most, so the Manhattan distance of two points is a lower bound on the bits
in which their fingerprints differ. Each point is sent to the grid cells within half the allowed
distance. Two points meet in a cell exactly if they are within that distance, and are then compared
bit by bit.

Only distinct fingerprints enter the join, so any number of copies costs one point.
"""

from dataclasses import dataclass
from itertools import batched, islice, repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest, xxh64_intdigest

from ranktide.llm.batches import with_computed_columns
from ranktide.llm.expressions import complex_literal
from ranktide.operators.components import with_component
from ranktide.operators.ranking import top_n_per_group
from ranktide.operators.skew import join_lookup
from ranktide.workspace import stage_as_parquet

SEED = 42

SHINGLE_BATCH_SIZE = 32_768


@dataclass(frozen=True)
class SimHashConfig:
    """Shingles of ``shingle_words`` words; fingerprints link at ``max_distance`` differing bits.

    ``segment_bits`` never changes the result. Shorter segments give a finer grid with fewer false
    candidates, but each point has more neighbouring cells: 45 in all for the defaults.
    """

    shingle_words: int = 3
    max_distance: int = 2
    segment_bits: int = 3


def simhash(data: bytes, shingle_words: int) -> int:
    """The signed 64-bit number whose bits are set in more than half of the shingles' XXH64.

    Words are split at ASCII white space and A to Z are lower-cased. Fewer words than a shingle has
    are one shingle, and no words give zero.
    """
    words = data.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, skip, None) for skip in range(width)))
    )
    votes = np.zeros(64, np.int64)
    for digests in batched(
        map(xxh64_digest, shingles, repeat(SEED)), SHINGLE_BATCH_SIZE
    ):
        bits = np.unpackbits(np.frombuffer(b"".join(digests), np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * votes > len(words) - width + 1), signed=True)


def near_duplicate_groups(
    docs: DataFrame, hashing: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row, repeated ones included.

    ``component_id`` is the smallest id that a chain of links reaches, null only if none of those
    rows has an id. Null, empty and blank texts have the fingerprint zero and link like any other.
    """
    prints = stage_as_parquet(_with_fingerprint(docs.select("doc_id", "text"), hashing))
    grouped = join_lookup(
        prints, _group_fingerprints(prints, F.col("doc_id"), hashing), ["fingerprint"]
    )
    return grouped.select("doc_id", "fingerprint", F.col("least").alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame, hashing: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Exactly one row of each group of ``near_duplicate_groups``, with all its columns.

    It is the row with the smallest id, null coming last. Of repeated rows one stays. The texts are
    shuffled only if the rows to drop prove too many to broadcast.
    """
    unnamed = F.isnull("doc_id").alias("unnamed")
    content = F.xxhash64("text").alias("content")
    key = F.struct(unnamed, "doc_id", content).alias("key")
    prints = stage_as_parquet(_with_fingerprint(docs.select(key, "text"), hashing))
    groups = _group_fingerprints(prints, F.col("key"), hashing)
    judged = join_lookup(
        prints.groupBy("key", "fingerprint").count(), groups, ["fingerprint"]
    )
    is_first = (F.col("key") == F.col("least")).alias("is_first")
    surplus = stage_as_parquet(
        judged.filter(~is_first | (F.col("count") > 1)).select("key", is_first)
    )

    rows = docs.select(key, F.struct("*").alias("row"))
    kept = join_lookup(rows, surplus, ["key"], "left_anti")
    if not (repeated := surplus.filter("is_first")).isEmpty():
        repeats = join_lookup(rows, repeated, ["key"], "left_semi")
        kept = kept.union(
            top_n_per_group(repeats, 1, [rows.row.cast("string")], ["key"]).drop(
                "place"
            )
        )
    return kept.select("row.*")


def find_similar_fingerprints(
    prints: DataFrame, hashing: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """``node < other``: the pairs of the distinct ``node`` values in ``prints`` that link.

    A pair is listed once for each cell that it meets in, which is usually twice.
    """
    mask = (1 << hashing.segment_bits) - 1
    shifts = range(0, 64, hashing.segment_bits)
    # A cell is named by a random linear form of its coordinates, so a move is an addition.
    axes = [xxh64_intdigest(bytes([shift])) >> 9 for shift in shifts]
    counts = [
        F.bit_count(F.shiftrightunsigned("node", shift).bitwiseAND(mask))
        for shift in shifts
    ]
    home = sum(count * F.lit(axis) for count, axis in zip(counts, axes))
    points = prints.select("node", home.alias("home"))

    def cells_within(radius: int) -> DataFrame:
        moves = {0}
        for _ in range(radius):
            moves |= {
                move + sign * axis
                for move in moves
                for axis in axes
                for sign in (1, -1)
            }
        moved = points.withColumn(
            "move", F.explode(complex_literal(sorted(moves), "array<long>"))
        )
        return moved.select(
            "node", "home", (F.col("home") + F.col("move")).alias("cell")
        )

    # For an even distance both sides are the same, and are shuffled once.
    half = hashing.max_distance // 2
    left = cells_within(half)
    right = cells_within(hashing.max_distance - half)
    meet = F.expr("a.cell = b.cell AND a.node < b.node")
    # Equal points share all their cells; their own is enough.
    once = F.expr("a.home != b.home OR a.cell = a.home")
    near = F.expr("bit_count(a.node ^ b.node)") <= hashing.max_distance
    # The planner sizes a side before its rows are multiplied, and might broadcast it.
    pairs = left.alias("a").join(right.alias("b").hint("merge"), meet & once & near)
    return pairs.select("a.node", F.col("b.node").alias("other"))


def _with_fingerprint(rows: DataFrame, hashing: SimHashConfig) -> DataFrame:
    def fingerprint(data: bytes) -> tuple[int]:
        return (simhash(data, hashing.shingle_words),)

    return with_computed_columns(
        rows, ["text"], "fingerprint long", fingerprint, drop=["text"]
    )


def _group_fingerprints(
    prints: DataFrame, precedence: Column, hashing: SimHashConfig
) -> DataFrame:
    """For each distinct ``fingerprint``, the ``least`` precedence among its group's rows."""
    distinct = prints.groupBy(F.col("fingerprint").alias("node"))
    nodes = stage_as_parquet(distinct.agg(F.min(precedence).alias("least")))
    labelled = stage_as_parquet(
        with_component(nodes, find_similar_fingerprints(nodes, hashing))
    )
    leaders = labelled.groupBy("component").agg(F.min("least").alias("least"))
    members = labelled.select(F.col("node").alias("fingerprint"), "component")
    return join_lookup(members, leaders, ["component"]).drop("component")
