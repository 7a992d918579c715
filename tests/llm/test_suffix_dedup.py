"""Tests for suffix sorting and substring deduplication, checked against brute force."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ranktide.llm import suffix_dedup
from ranktide.llm.spans import merge_spans, without
from ranktide.llm.suffix_dedup import remove_repeats
from ranktide.llm.suffix_sort import COVER, PERIOD, SHIFT, suffix_buckets
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text

PARTS = [b"a", b"\0", b"\xff", b"ab" * 45, b"\0" * 70, b"abc" * 50]


def assert_matches_brute_force(spark, rows, length, **options):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        data[i : i + length] for data in texts for i in range(len(data) - length + 1)
    )
    expected = Counter()
    for (doc_id, _), data in zip(rows, texts):
        starts = [
            i
            for i in range(len(data) - length + 1)
            if window_counts[data[i : i + length]] > 1
        ]
        spans = merge_spans((i, i + length) for i in starts)
        expected[doc_id, tuple(spans), without(data, spans)] += 1
    result_rows = remove_repeats(documents(spark, rows), length, **options).collect()
    actual = [
        (row.doc_id, tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in result_rows
    ]
    assert Counter(actual) == expected


def test_shift_maps_every_position_pair_into_difference_cover():
    i, j = np.indices((PERIOD, PERIOD))
    assert np.isin([(i + SHIFT) % PERIOD, (j + SHIFT) % PERIOD], COVER).all()


@settings(deadline=None, max_examples=60)
@given(st.lists(st.sampled_from(PARTS), min_size=1))
def test_concatenated_buckets_equal_suffix_array(parts):
    data = b"".join(parts)
    actual = np.concatenate(list(suffix_buckets(data, np.arange(len(data)), size=40)))
    assert actual.tolist() == sorted(range(len(data)), key=lambda i: data[i:])


def test_removes_400_byte_duplicates_but_keeps_399_byte_duplicates(spark):
    long, short = (random.Random(seed).randbytes(200).hex() for seed in (1, 2))
    rows = [
        (1, f"<{long}>({short[1:]})"),
        (2, f"[{short[1:]}]{long}"),
        (3, long[:200]),
        (4, long[200:]),
    ]
    actual = collect_by_id(remove_repeats(documents(spark, rows)))
    assert [list(map(tuple, actual[doc_id].removed)) for doc_id in (1, 2, 3, 4)] == [
        [(1, 401)],
        [(401, 801)],
        [],
        [],
    ]
    assert actual[1].kept == f"<>({short[1:]})".encode()


def test_handles_duplicates_edits_periodic_text_and_edge_cases(spark, as_if_large):
    base = generate_text(1, 500)
    texts = [
        *EDGE_CASE_TEXTS,
        base,
        base.replace(" ka ", " KA "),
        generate_text(2, 90) + base[700:1500] + generate_text(3, 90),
        generate_text(4, 100) + " | " + generate_text(4, 100),
        "z" * 400,
        "y" * 401,
        "xw" * 201,
        "é" * 3000,
        generate_text(5, 12) * 9,
        generate_text(6, 3000),
    ]
    duplicate_text = generate_text(7, 80)
    rows = [
        *enumerate(texts),
        (50, duplicate_text),
        (50, duplicate_text),
        (50, generate_text(8, 90)),
        (None, base[:900]),
    ]
    assert_matches_brute_force(
        spark, [*rows, (None, generate_text(9, 90)), (None, None)], 400
    )


def test_refining_skewed_anchor_preserves_all_matches(spark):
    rng = random.Random(5)
    passage = generate_text(0, 12)

    def generate_padding():
        return "".join(rng.choices("ab", k=rng.randint(0, 40)))

    rows = [
        (
            doc_id,
            generate_padding() + passage[rng.randint(0, 60) :] + generate_padding(),
        )
        for doc_id in range(120)
    ]
    assert_matches_brute_force(spark, rows, 64, crowd=2)


def test_handles_texts_spanning_multiple_blocks(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "BLOCK_BYTES", 700)
    text = generate_text(1, 2000)
    assert_matches_brute_force(
        spark, [(1, text), (2, text[333:].replace("kalomi", "#"))], 100
    )


def test_repeated_word_passages_match_brute_force(spark, as_if_large):
    words = [f"é{i}" for i in range(160)]
    at_threshold = " ".join(words[:50])
    below_threshold = " ".join(words[50:99])
    frequent_passage = " ".join(words[99:])
    texts = [
        *EDGE_CASE_TEXTS,
        f"a {at_threshold} b {below_threshold} c",
        f"{below_threshold} d\t" + at_threshold.replace(" ", "\r\n\x0b"),
        "x " * 50,
        "y " * 51,
        "z" * 900,
        generate_text(1, 60) + " | " + generate_text(1, 60),
        *(
            f"{generate_text(n, n)} {frequent_passage} {generate_text(99 - n, 30 - n)}"
            for n in range(2, 30)
        ),
    ]
    duplicate_text = generate_text(100, 80)
    rows = [
        *enumerate(texts),
        (50, duplicate_text),
        (50, duplicate_text),
        (50, generate_text(101, 90)),
        (None, at_threshold),
    ]
    rows += [(None, duplicate_text), (None, None)]

    def get_word_windows(text):
        tokens = (text or "").encode().split()
        return [tuple(tokens[i : i + 50]) for i in range(len(tokens) - 49)]

    window_counts = Counter(
        window for _, text in rows for window in get_word_windows(text)
    )
    expected = Counter()
    for doc_id, text in rows:
        word_matches = list(re.finditer(rb"[^\x20\x09-\x0D]+", (text or "").encode()))
        spans = merge_spans(
            (i, i + 50)
            for i, window in enumerate(get_word_windows(text))
            if window_counts[window] > 1
        )
        expected[
            doc_id,
            tuple(
                (word_matches[a].start(), word_matches[b - 1].end()) for a, b in spans
            ),
        ] += 1
    actual = remove_repeats(documents(spark, rows), crowd=8, passage_words=50).collect()
    assert (
        Counter((row.doc_id, tuple(map(tuple, row.passages))) for row in actual)
        == expected
    )


def test_rejects_length_below_two(spark):
    with pytest.raises(ValueError, match="length"):
        remove_repeats(documents(spark, []), 1)


def test_rejects_passage_words_below_two(spark):
    with pytest.raises(ValueError, match="passage_words"):
        remove_repeats(documents(spark, []), passage_words=1)
