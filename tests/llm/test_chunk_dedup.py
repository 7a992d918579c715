"""Tests for content-defined chunking and passage deduplication."""

from itertools import groupby, pairwise

import pytest

from ranktide.llm import rolling
from ranktide.llm.chunk_dedup import ChunkingConfig, remove_repeated_passages
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text

CHUNKING = ChunkingConfig()


def split_into_chunks(text):
    data = (text or "").encode()
    return [data[start:end] for start, end in pairwise(CHUNKING.borders(data))]


def test_gear_hash_matches_bytewise_recurrence():
    data = generate_text(1, 50).encode()
    hash_value = 0
    expected = []
    for byte in data:
        hash_value = (
            2 * hash_value + rolling.gear_hashes(bytes([byte])).item()
        ) % 2**rolling.GEAR_BITS
        expected.append(hash_value)
    assert rolling.gear_hashes(data).tolist() == expected


@pytest.mark.parametrize(
    "text", [generate_text(1, 3000), "😀" * 999, "a" * 1000, "a", ""]
)
def test_chunks_respect_character_boundaries_and_size_limits(text):
    chunks = split_into_chunks(text)
    assert "".join(chunk.decode() for chunk in chunks) == text
    assert all(
        CHUNKING.shortest <= len(chunk) <= CHUNKING.longest for chunk in chunks[:-1]
    )


def test_insertion_changes_only_adjacent_chunks():
    text = generate_text(2, 2000)
    assert (
        len(
            set(split_into_chunks(text))
            - set(split_into_chunks(text[:500] + "!" + text[500:]))
        )
        <= 3
    )


@pytest.mark.parametrize("word", ["The ", "et ", "kalomi ", "é"])
def test_repeated_word_yields_same_chunks_regardless_of_prefix(word):
    texts = [generate_text(seed, seed) + word * 900 for seed in range(1, 12)]
    assert len({frozenset(split_into_chunks(text)[-12:-2]) for text in texts}) == 1


def test_matches_sequential_reference_implementation(spark, as_if_large):
    passage = generate_text(1, 60)
    duplicate_text = generate_text(2, 200)
    texts = [
        generate_text(seed, 40 + seed)
        + " "
        + passage
        + " "
        + generate_text(-seed - 99, 30)
        for seed in range(10, 40)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        duplicate_text,
        duplicate_text,
        duplicate_text[9:] + " and " + duplicate_text,
        generate_text(3, 50_000),
        "ab " * 500,
    ]
    seen, expected = set(), []
    for text in texts:
        flagged_chunks = [
            (chunk in seen, chunk, seen.add(chunk)) for chunk in split_into_chunks(text)
        ]
        runs = [
            (is_duplicate, b"".join(x[1] for x in run))
            for is_duplicate, run in groupby(flagged_chunks, lambda x: x[0])
        ]
        retained_runs = [
            run
            for is_duplicate, run in runs
            if not is_duplicate or len(run) < CHUNKING.shortest_passage
        ]
        expected.append(b"".join(retained_runs).decode())
    rows_by_id = collect_by_id(
        remove_repeated_passages(documents(spark, enumerate(texts)))
    )
    assert [rows_by_id[doc_id].text for doc_id in range(len(texts))] == expected
    assert not rows_by_id[0].removed and rows_by_id[0].n_repeated > len(passage) / 2
    assert all(rows_by_id[doc_id].removed for doc_id in range(1, 30))


def test_keeps_duplicates_below_minimum_passage_length(spark):
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 50)}\n{generate_text(0, 9)}\n{generate_text(doc_id + 50, 50)}",
        )
        for doc_id in range(1, 20)
    ]
    actual = remove_repeated_passages(documents(spark, rows)).collect()
    assert sorted((row.doc_id, row.text) for row in actual) == rows


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    text = generate_text(1, 100)
    deduplicated_df = remove_repeated_passages(
        documents(spark, [(None, text), (7, text), (7, text), (8, None)])
    )
    assert sorted((row.doc_id or 0, row.text) for row in deduplicated_df.collect()) == [
        (0, ""),
        (7, text),
        (7, text),
        (8, ""),
    ]
