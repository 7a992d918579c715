"""Tests for SimHash fingerprints, the similarity join and grouping, checked against brute force."""

import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from ranktide.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    near_duplicate_groups,
    find_similar_fingerprints,
    simhash,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text


def plain_simhash(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    starts = range(max(1, len(words) - 2)) if words else []
    hashes = [xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in starts]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


@pytest.mark.parametrize(
    "text",
    [*EDGE_CASE_TEXTS, "A b C d", generate_text(1, 40_000)],
    ids=lambda t: len(t or ""),
)
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(text):
    assert simhash((text or "").encode(), 3) % 2**64 == plain_simhash(text)


@pytest.mark.parametrize(
    ("distance", "segment_bits"), [(0, 3), (1, 3), (2, 3), (2, 16), (3, 8)]
)
def test_similarity_join_matches_brute_force(spark, distance, segment_bits):
    rng = random.Random(distance)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(6))]
    masks = [
        sum(1 << b for b in rng.sample(range(64), rng.randint(0, 3))) for _ in range(60)
    ]
    fingerprints = sorted(
        {(centre ^ mask) - 2**63 for centre in centres for mask in [*masks, 3, 2**63]}
    )
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "node long"
    )
    actual = find_similar_fingerprints(
        fingerprints_df, SimHashConfig(3, distance, segment_bits)
    ).collect()
    expected = {
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    }
    assert set(map(tuple, actual)) == expected


def test_near_duplicate_groups_are_connected_components(spark, as_if_large):
    words = generate_text(1, 1600).split()
    texts = [" ".join(words[2 * step : 1400 + 2 * step]) for step in range(60)]
    texts += [
        *EDGE_CASE_TEXTS,
        *[generate_text(2, 50)] * 40,
        *(generate_text(n, 50) for n in range(3, 20)),
    ]
    random.Random(0).shuffle(texts)
    fingerprints = list(map(plain_simhash, texts))
    component_ids = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= 2:
            min_id, max_id = sorted([component_ids[i], component_ids[j]])
            component_ids = [
                min_id if root_id == max_id else root_id for root_id in component_ids
            ]
    assert any(
        (fingerprints[doc_id] ^ fingerprints[root_id]).bit_count() > 2
        for doc_id, root_id in enumerate(component_ids)
    )

    docs_df = documents(spark, enumerate(texts))
    actual = collect_by_id(near_duplicate_groups(docs_df))
    assert [
        actual[doc_id].component_id for doc_id in range(len(texts))
    ] == component_ids
    assert set(collect_by_id(drop_near_duplicates(docs_df))) == set(component_ids)


def test_dedup_keeps_one_row_per_group_and_prefers_non_null_id(spark):
    text_a, text_b, text_c = (generate_text(n, 30) for n in range(3))
    rows = [
        (5, text_a),
        (5, text_a),
        (None, text_a),
        (None, text_b),
        (None, text_b),
        (5, text_c),
        (9, None),
        (8, ""),
    ]
    deduplicated = drop_near_duplicates(documents(spark, rows)).collect()
    assert len(deduplicated) == 4
    assert {row[:2] for row in deduplicated} == {
        (5, text_a),
        (None, text_b),
        (5, text_c),
        (8, ""),
    }
