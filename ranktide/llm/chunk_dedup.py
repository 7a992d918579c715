"""Passage-level deduplication using content-defined chunking.

Text is split wherever the gear hash of the last 16 bytes is below a threshold. Boundaries depend
only on local content, so a passage yields the same chunks regardless of its offset or of earlier
insertions. Only chunk digests are shuffled to find the first document containing each chunk; the
text is shuffled once, to join with the results. See Xia et al., "FastCDC" (USENIX ATC 2016).
"""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_digest

from ranktide.llm.batches import with_computed_columns
from ranktide.llm.rolling import GEAR_BITS, gear_hashes
from ranktide.llm.spans import SPANS, Span, without
from ranktide.operators.skew import join_lookup
from ranktide.workspace import delete_staged_tables, stage_as_parquet


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunk sizes in bytes, and the shortest run of duplicate chunks that counts as a passage.

    The defaults detect passages of about 50 words or more and ignore single sentences.
    """

    shortest: int = 8
    average: int = 32
    longest: int = 96
    shortest_passage: int = 128

    def __post_init__(self) -> None:
        if not 0 < self.shortest < self.average <= self.longest - 3:
            raise ValueError(
                "chunk sizes must be positive and rise from shortest to longest"
            )

    def borders(self, data: bytes) -> list[int]:
        """Return the chunk boundary offsets of ``data``, including its start and end.

        Boundaries never split a UTF-8 character. If no hash is below the threshold within the
        maximum chunk size (e.g. in a repeated word), the chunk ends at the minimum hash so that the
        boundary is still content-defined.
        """
        is_continuation = np.frombuffer(data, np.uint8)[1:] >> 6 == 0b10
        hashes = np.where(
            is_continuation, np.int32(1 << GEAR_BITS), gear_hashes(data)[:-1]
        )
        candidates = (
            np.flatnonzero(hashes < (1 << GEAR_BITS) // (self.average - self.shortest))
            + 1
        )
        boundaries = [last := 0]
        for candidate in (*candidates.tolist(), len(data)):
            while candidate - last > self.longest:
                window = hashes[last + self.shortest - 1 : last + self.longest]
                boundaries.append(
                    last := last + self.longest - int(window[::-1].argmin())
                )
            if candidate - last >= self.shortest or last < candidate == len(data):
                boundaries.append(last := candidate)
        return boundaries


def remove_repeated_passages(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Remove duplicate passages from ``text``, keeping the first occurrence of each.

    A chunk is a duplicate if it occurs earlier in its document or in one with a smaller id. Adds:

    * ``n_bytes`` and ``n_chunks``: the size of the original text;
    * ``n_repeated``: the number of bytes in repeated passages, including first occurrences;
    * ``removed``: the removed spans, as UTF-8 byte offsets into the original text.

    Rows with a null id are ordered last. Duplicate rows are treated as one document: they are not
    deduplicated against each other and get the same result. Null text becomes an empty string.
    """
    fallback_key = F.shiftrightunsigned(F.xxhash64("text"), 2) + (1 << 62)
    doc_key = F.coalesce("doc_id", fallback_key).alias("place")
    duplicates = _find_duplicate_chunks(docs.select(doc_key, "text"), chunking)

    # Pass each digest array under the name of the output column that is computed from it.
    joined = join_lookup(
        docs.select(doc_key, F.struct("*").alias("row")), duplicates, ["place"], "left"
    )
    annotated = F.col("row").withField("n_repeated", F.col("shared"))
    annotated = joined.select(
        annotated.withField("removed", F.col("borrowed")).alias("row")
    )
    return with_computed_columns(
        annotated.select("row.*"),
        ["text", "n_repeated", "removed"],
        f"text string, n_bytes long, n_chunks long, n_repeated long, removed {SPANS}",
        partial(_remove_duplicate_passages, chunking),
    )


def _find_duplicate_chunks(docs: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    """Collect the duplicate chunk digests for each document key (``place``).

    ``shared`` lists digests found in any other document, ``borrowed`` those found in an earlier one.
    """

    def compute_digests(data: bytes) -> tuple[np.ndarray]:
        return (np.unique(_hash_chunks(data, chunking.borders(data))),)

    hashed = stage_as_parquet(
        with_computed_columns(
            docs, ["text"], "digests array<long>", compute_digests, drop=["text"]
        )
    )
    chunks = hashed.select("place", F.explode("digests").alias("digest"))
    occurrences = chunks.groupBy("digest").agg(
        F.min("place").alias("first"), F.max("place").alias("last")
    )
    shared = stage_as_parquet(
        occurrences.filter(F.col("first") < F.col("last")).drop("last")
    )
    seen_digest = F.when(F.col("place") > F.col("first"), F.col("digest"))
    duplicates = stage_as_parquet(
        join_lookup(chunks, shared, ["digest"])
        .groupBy("place")
        .agg(
            F.collect_set("digest").alias("shared"),
            F.collect_set(seen_digest).alias("borrowed"),
        )
    )
    delete_staged_tables(hashed, shared)
    return duplicates


def _hash_chunks(data: bytes, boundaries: list[int]) -> np.ndarray:
    digests = [xxh3_64_digest(data[start:end]) for start, end in pairwise(boundaries)]
    return np.frombuffer(b"".join(digests), np.int64)


def _remove_duplicate_passages(
    chunking: ChunkingConfig,
    data: bytes,
    shared: np.ndarray | None,
    borrowed: np.ndarray | None,
) -> tuple[bytes, int, int, int, list[Span]]:
    data = data.decode(errors="replace").encode()
    boundaries = chunking.borders(data)
    digests = _hash_chunks(data, boundaries)
    _, first_indices, inverse, counts = np.unique(
        digests, return_index=True, return_inverse=True, return_counts=True
    )
    seen_before, is_repeated = (
        first_indices[inverse] < np.arange(len(digests)),
        counts[inverse] > 1,
    )
    if shared is not None:
        seen_before |= np.isin(digests, borrowed)
        is_repeated |= np.isin(digests, shared)

    def find_passages(mask: np.ndarray) -> list[Span]:
        edges = np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(
            -1, 2
        )
        spans = [(boundaries[start], boundaries[end]) for start, end in edges]
        return [
            (start, end)
            for start, end in spans
            if end - start >= chunking.shortest_passage
        ]

    removed = find_passages(seen_before)
    repeated_bytes = sum(end - start for start, end in find_passages(is_repeated))
    return without(data, removed), len(data), len(digests), repeated_bytes, removed
