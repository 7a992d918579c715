"""Exact substring deduplication: remove long repeated strings from a corpus by suffix sorting.

A *window* is the first ``length`` bytes of a suffix. Equal windows are adjacent in the suffix
array, which is built in independent blocks:

1. A window's *anchor* (minimizer) is the minimum hash of its substrings of a fixed, shorter length.
   Equal windows have equal anchors, so suffixes with different anchors never need comparing.
   Consecutive windows usually share an anchor and are grouped into one *segment* of text.
2. Segments are counted by anchor and digest, without their bytes. Duplicate segments are sorted
   only once, and a segment with a unique anchor has nothing to be compared against.
3. The remaining segments are fetched and repartitioned by anchor, and their suffixes are sorted
   one bucket at a time with a difference cover (``suffix_sort``).
4. A skewed anchor with too many distinct segments, such as at the boundary of a widely quoted
   passage, is not sent to a single task. Its segments are reprocessed with longer anchors, and
   finally with the whole window as the anchor, where all segments under an anchor are identical.

Repeated word-level passages are found the same way, after encoding each word as a fixed-width
hash code.
"""

import math
import re
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh32_digest

from ranktide.llm.batches import with_computed_columns
from ranktide.llm.expressions import let
from ranktide.llm.rolling import sliding_minima, substring_hashes
from ranktide.llm.spans import SPANS, Span, merge_spans, without
from ranktide.llm.suffix_sort import substrings, suffix_buckets
from ranktide.operators.skew import join_lookup
from ranktide.workspace import delete_staged_tables, stage_as_parquet

# Anchor length as a fraction of the window, per pass. Each pass splits a segment into about seven.
ANCHOR_SHARES = (1 / 4, 9 / 10, 79 / 80, 1)

# Skew threshold: the maximum number of distinct segments sorted together under one anchor.
CROWD = 256

# Bytes of text that a task hashes or sorts at one time.
BLOCK_BYTES = 1 << 20

# Size in bytes of the hash code that replaces each word.
CODE_BYTES = 4

STRETCH = ["anchor", "digest"]

# A segment that may contain the same window twice has weight 2, so it is checked even if unique.
_PLACES = (
    "array<struct<anchor: long, digest: long, start: int, windows: int, weight: int>>"
)


def remove_repeats(
    docs: DataFrame,
    length: int = 400,
    crowd: int = CROWD,
    passage_words: int | None = None,
) -> DataFrame:
    """Remove every substring of at least ``length`` bytes that occurs more than once in the corpus.

    Adds ``removed``, the merged removed spans as offsets into the text's UTF-8 bytes, and ``kept``,
    the remaining bytes. ``kept`` is binary because a span may end inside a character.

    All occurrences are removed, including the first, even if they overlap or are in one document.
    Matches never cross documents. Every row counts as an occurrence, so a duplicate row repeats its
    whole text; ids may be null or non-unique. Null, empty and shorter texts have nothing removed.
    ``crowd`` is the skew threshold; it limits the work per task and never changes the result.

    A long passage of short words may fall below ``length`` bytes. Setting ``passage_words`` adds
    ``passages``, the merged spans of repeated sequences of at least that many words, as offsets
    like ``removed``. It does not affect what is removed. Words are split on ASCII whitespace and
    compared by 32-bit hashes.
    """
    if length < 2:
        raise ValueError("length must be at least 2")
    if passage_words is not None and passage_words < 2:
        raise ValueError("passage_words must be at least 2")
    key = F.struct("doc_id", F.xxhash64("text").alias("digest")).alias("key")
    texts = docs.select(key, F.col("text").cast("binary").alias("data"))
    repeats = _find_byte_repeats(texts, length, crowd)
    annotated_row = F.col("row").withField("removed", F.col("edges"))
    input_cols = ["text", "removed"]
    schema = f"removed {SPANS}, kept binary"
    remove_fn = partial(_remove_repeats, length=length)
    if passage_words:
        repeats = repeats.join(
            _find_word_repeats(texts, passage_words, crowd), "key", "full"
        )
        annotated_row = annotated_row.withField("passages", F.col("code_edges"))
        input_cols = [*input_cols, "passages"]
        schema = f"{schema}, passages {SPANS}"
        remove_fn = partial(
            _remove_repeats_with_passages, length=length, words=passage_words
        )

    joined = join_lookup(
        docs.select(key, F.struct("*").alias("row")), repeats, ["key"], "left"
    )
    return with_computed_columns(
        joined.select(annotated_row.alias("row")).select("row.*"),
        input_cols,
        schema,
        remove_fn,
    )


def _find_byte_repeats(texts: DataFrame, length: int, crowd: int) -> DataFrame:
    """Return ``key, edges`` for repeated windows of ``length`` bytes."""
    anchor_lengths = sorted(
        {math.ceil(length * fraction) for fraction in ANCHOR_SHARES}
    )
    return _find_repeats(
        texts.filter(F.length("data") >= length), length, anchor_lengths, crowd
    )


def _find_word_repeats(texts: DataFrame, words: int, crowd: int) -> DataFrame:
    """Return ``key, code_edges`` for repeated word n-grams, as offsets into the encoded text."""

    def encode_words(data: bytes) -> tuple[bytes]:
        return (b"".join(map(xxh32_digest, data.split())),)

    encoded = stage_as_parquet(
        with_computed_columns(texts, ["data"], "data binary", encode_words)
    )
    repeats = _find_byte_repeats(encoded, words * CODE_BYTES, crowd)
    # Safe to delete: the segments still to be sorted have been staged with their bytes.
    delete_staged_tables(encoded)
    return repeats.withColumnRenamed("edges", "code_edges")


def _find_repeats(
    texts: DataFrame, length: int, anchor_lengths: Sequence[int], crowd: int
) -> DataFrame:
    """Return ``key, edges``: alternating start and end offsets of runs of repeated windows."""
    anchor_length, *remaining_lengths = anchor_lengths
    occurrences = _find_shared_anchor_segments(texts, length, anchor_length)
    representative = F.min(F.struct("key", "start", "windows", "weight")).alias(
        "example"
    )
    segments = stage_as_parquet(
        occurrences.groupBy(STRETCH).agg(F.count("*").alias("copies"), representative)
    )
    segments = segments.select(*STRETCH, "copies", "example.*")
    collisions = stage_as_parquet(_find_colliding_segments(segments, texts, length))

    skewed = collisions.filter(F.col("crowd") > crowd).select(
        F.struct(STRETCH).alias("key"), "data"
    )
    if remaining_lengths and not skewed.isEmpty():
        refined = _find_repeats(skewed, length, remaining_lengths, crowd).select(
            "key.*", "edges"
        )
        partial_matches = _find_segment_repeats(
            collisions.filter(F.col("crowd") <= crowd), length
        ).union(stage_as_parquet(refined))
    else:
        partial_matches = _find_segment_repeats(collisions, length)
    full_match_cols = F.array(F.lit(0), "windows").alias("edges"), F.lit(True).alias(
        "whole"
    )
    full_matches = segments.filter(F.col("copies") > 1).select(
        *STRETCH, *full_match_cols
    )
    segment_edges = (
        full_matches.unionByName(partial_matches, allowMissingColumns=True)
        .groupBy(STRETCH)
        .agg(F.max(F.struct("whole", "edges"))["edges"].alias("edges"))
    )
    absolute_edges = F.transform("edges", lambda edge: F.col("start") + edge)
    edges = let(
        F.sort_array(F.flatten(F.collect_set(absolute_edges))), _merge_adjacent_runs
    )
    return (
        join_lookup(occurrences, segment_edges, STRETCH)
        .groupBy("key")
        .agg(edges.alias("edges"))
    )


def _merge_adjacent_runs(edges: Column) -> Column:
    """Merge adjacent runs by dropping shared offsets from the sorted ``edges`` of disjoint runs."""

    def is_unique(edge: Column, idx: Column) -> Column:
        return ~(
            edge.eqNullSafe(F.get(edges, idx - 1))
            | edge.eqNullSafe(F.get(edges, idx + 1))
        )

    return F.filter(edges, is_unique)


def _find_shared_anchor_segments(
    texts: DataFrame, length: int, anchor_length: int
) -> DataFrame:
    """Return the locations in ``texts`` of segments whose anchor occurs more than once."""

    def list_segments(data: bytes) -> tuple[list]:
        return (list(_split_by_anchor(data, length, anchor_length)),)

    segmented = stage_as_parquet(
        with_computed_columns(
            texts, ["data"], f"places {_PLACES}", list_segments, drop=["data"]
        )
    )
    occurrences = segmented.select("key", F.inline("places"))
    anchors = (
        occurrences.groupBy("anchor")
        .agg(F.sum("weight").alias("seen"))
        .filter(F.col("seen") > 1)
    )
    candidates = stage_as_parquet(
        join_lookup(occurrences, anchors, ["anchor"], "left_semi")
    )
    delete_staged_tables(segmented)
    return candidates


def _find_colliding_segments(
    segments: DataFrame, texts: DataFrame, length: int
) -> DataFrame:
    """Fetch ``data`` for distinct segments sharing an anchor, with their count as ``crowd``."""
    anchor_counts = segments.groupBy("anchor").agg(F.sum("weight").alias("crowd"))
    collisions = join_lookup(
        segments, anchor_counts.filter(F.col("crowd") > 1), ["anchor"]
    )
    segments_by_key = collisions.groupBy("key").agg(
        F.collect_list(F.struct(*STRETCH, "crowd", "start", "windows")).alias("wanted")
    )

    def extract_segments(data: Column) -> Column:
        return F.transform(
            "wanted",
            lambda seg: seg.withField(
                "data", data.substr(seg.start + 1, seg.windows + length - 1)
            ),
        )

    extracted = join_lookup(texts, segments_by_key, ["key"]).select(
        F.inline(let(F.col("data"), extract_segments))
    )
    return extracted.select(*STRETCH, "crowd", "data").distinct()


def _split_by_anchor(data: bytes, length: int, anchor_length: int) -> Iterator[tuple]:
    """Group consecutive windows with the same anchor into segments, yielding ``_PLACES`` rows."""
    max_windows = length - anchor_length + 1
    for offset in range(0, len(data) - length + 1, BLOCK_BYTES):
        block = data[offset : offset + BLOCK_BYTES + length - 1]
        anchors = sliding_minima(substring_hashes(block, anchor_length), max_windows)
        boundaries = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
        for begin, end in pairwise([0, *boundaries.tolist(), len(anchors)]):
            for start in range(begin, end, max_windows):
                num_windows = min(max_windows, end - start)
                segment = block[start : start + num_windows + length - 1]
                # Every window contains this substring, so it occurs twice if two windows are equal.
                is_periodic = (
                    segment.find(segment[num_windows - 1 : length], num_windows) >= 0
                )
                digest = xxh3_64_intdigest(segment) - (1 << 63)
                yield anchors.item(
                    begin
                ), digest, offset + start, num_windows, 1 + is_periodic


def _find_segment_repeats(segments: DataFrame, length: int) -> DataFrame:
    """Return the ``edges`` of each segment's windows that are repeated under the same anchor."""
    # Set the partition count explicitly: AQE coalesces by data size, but this stage is CPU-heavy.
    num_partitions = int(segments.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = segments.select(*STRETCH, "data").repartition(
        num_partitions, "anchor"
    )
    return partitioned.sortWithinPartitions("anchor").mapInArrow(
        partial(_find_repeats_in_batches, length=length),
        "anchor long, digest long, edges array<int>",
    )


def _find_repeats_in_batches(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Buffer complete anchor groups into blocks and find the repeated windows in each block."""
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    block, size = [], 0
    for _, segments in groupby(rows, itemgetter(0)):
        if size >= BLOCK_BYTES:
            yield _find_block_repeats(block, length)
            block, size = [], 0
        for anchor, digest, data in segments:
            block.append((anchor, digest, data))
            size += len(data)
    if block:
        yield _find_block_repeats(block, length)


def _find_block_repeats(
    block: list[tuple[int, int, bytes]], length: int
) -> pa.RecordBatch:
    """Find each segment's runs of repeated windows by comparing adjacent suffix array entries."""
    anchors, digests, segments = zip(*block)
    data = b"".join(segments)
    offsets = np.cumsum([0, *map(len, segments)])
    starts = [np.arange(begin, end - length + 1) for begin, end in pairwise(offsets)]
    windows = substrings(data, length)
    is_repeated = np.zeros(len(data), bool)
    for bucket in suffix_buckets(data, np.concatenate(starts)):
        sorted_windows = windows[bucket]
        is_equal = sorted_windows[1:] == sorted_windows[:-1]
        is_repeated[bucket[1:][is_equal]] = is_repeated[bucket[:-1][is_equal]] = True

    edges = np.flatnonzero(np.diff(is_repeated, prepend=False))
    segment_ids = np.searchsorted(offsets, edges, side="right") - 1
    matched_ids, list_offsets = np.unique(segment_ids, return_index=True)
    segment_edges = pa.ListArray.from_arrays(
        np.append(list_offsets, len(edges)).astype(np.int32),
        (edges - offsets[segment_ids]).astype(np.int32),
    )
    columns = (
        np.array(anchors)[matched_ids],
        np.array(digests)[matched_ids],
        segment_edges,
    )
    return pa.record_batch(list(columns), names=[*STRETCH, "edges"])


def _remove_repeats(
    data: bytes, edges: np.ndarray | None, length: int
) -> tuple[list, bytes]:
    window_runs = [] if edges is None else edges.reshape(-1, 2).tolist()
    spans = merge_spans((start, end - 1 + length) for start, end in window_runs)
    return spans, without(data, spans)


def _remove_repeats_with_passages(
    data: bytes,
    edges: np.ndarray | None,
    code_edges: np.ndarray | None,
    length: int,
    words: int,
) -> tuple[list, bytes, list]:
    return *_remove_repeats(data, edges, length), _find_passage_spans(
        data, code_edges, words
    )


def _find_passage_spans(
    data: bytes, code_edges: np.ndarray | None, words: int
) -> list[Span]:
    """Map repeated windows of word codes to byte spans in ``data``, ignoring unaligned windows."""
    if code_edges is None:
        return []
    window_runs = ((code_edges + CODE_BYTES - 1) // CODE_BYTES).reshape(-1, 2).tolist()
    word_ranges = merge_spans(
        (start, end - 1 + words) for start, end in window_runs if start < end
    )
    word_offsets = [word.span() for word in re.finditer(rb"\S+", data)]
    return [
        (word_offsets[start][0], word_offsets[end - 1][1]) for start, end in word_ranges
    ]
