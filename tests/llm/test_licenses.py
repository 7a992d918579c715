"""Tests comparing the license scan's filtered join with brute-force block-to-template matching."""

import random
import re
from itertools import pairwise

import pytest

from ranktide.llm.licenses import PHRASES, TEMPLATES, scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    get_physical_plan,
    generate_text,
)


def tokenize_words(text):
    return re.findall(
        "[0-9a-z\x80-\U0010ffff]+", (text or "").encode().lower().decode()
    )


def match_licenses_brute_force(text, containment):
    words = tokenize_words(text)
    phrase_matches = [
        (start, label)
        for start in range(len(words))
        for label, phrase in PHRASES
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    stride = max(len(tokenize_words(text)) for _, text in TEMPLATES)
    bigrams = list(pairwise(words))
    template_bigrams = [
        (label, set(pairwise(tokenize_words(template))))
        for label, template in TEMPLATES
    ]
    scored_blocks = {
        (
            start,
            label,
            len(tokens.intersection(bigrams[start : start + 2 * stride])) / len(tokens),
        )
        for start in range(0, len(bigrams), stride)
        for label, tokens in template_bigrams
    }
    return (
        len(words),
        phrase_matches,
        sorted(block for block in scored_blocks if block[2] >= containment),
    )


@pytest.mark.parametrize("containment", [0.4, 0.8, 1.0])
def test_filtered_join_matches_brute_force(spark, as_if_large, containment):
    rng = random.Random(1)

    def make_noisy_notice():
        words = rng.choice(TEMPLATES + PHRASES)[1].split()
        return " ".join(word for word in words if rng.random() < 0.9)

    def make_text(seed):
        return "\n".join(
            f"{make_noisy_notice()} {generate_text(seed, rng.randint(0, 20))}"
            for _ in range(4)
        )

    texts = [
        *EDGE_CASE_TEXTS,
        *map(make_text, range(150)),
        f"{generate_text(1, 30_000)} CC-BY, cc cc by",
        "cc",
    ]
    rows_by_id = collect_by_id(
        scan_licenses(documents(spark, enumerate(texts)), containment=containment)
    )
    assert sum(len(row.blocks) for row in rows_by_id.values()) > 100
    for doc_id, row in rows_by_id.items():
        actual = (
            row.n_words,
            list(map(tuple, row.phrases)),
            list(map(tuple, row.blocks)),
        )
        assert actual == match_licenses_brute_force(texts[doc_id], containment)


def test_detects_wrapped_and_reworded_notice_without_python_udfs(spark):
    notice = "# Permission is hereby GRANTED, free of\n# charge, to any person receiving a copy"
    rows = [
        (1, notice),
        (1, notice),
        (None, "free of charge to any person, under the license"),
    ]
    scanned_df = scan_licenses(documents(spark, rows))
    assert not any(
        node in get_physical_plan(scanned_df)
        for node in ("Python", "Arrow", "Cartesian")
    )
    actual = sorted(
        (row.doc_id or 0, [block.label for block in row.blocks])
        for row in scanned_df.collect()
    )
    assert actual == [(0, []), (1, ["mit"]), (1, ["mit"])]
