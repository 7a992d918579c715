"""Tests for PII patterns, the semi-Markov CRF and redaction. All names, numbers and keys are fake."""

import re
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ranktide.llm import pii, pii_features, semicrf
from ranktide.llm.pii_examples import generate_synthetic_examples
from ranktide.llm.semicrf import Candidates, SemiCrf
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"@.+-_ (\né😀٣a0",
    "x@y.z",
    "1.2.",
    "255.",
    "256",
    "007",
    "4242 4242",
    "0000",
    "+49 ",
]


@pytest.fixture(scope="module")
def tagger():
    return pii.default_tagger()


def is_valid(entity_type, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(digits)
    )
    if entity_type == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if entity_type == "card":
        return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return entity_type == "email" or 9 <= len(digits) <= 15


@settings(deadline=None, max_examples=400)
@given(text=st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_pattern_findings_match_reference_regexes(tagger, text):
    expected = {
        (entity_type, *match.span())
        for entity_type, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(entity_type, match[0])
    }
    assert {
        finding[:3] for finding in pii.find(text, tagger) if finding.by_pattern
    } == expected


@pytest.mark.parametrize("seed", range(10))
def test_dynamic_programming_matches_brute_force_enumeration(seed):
    rng = np.random.default_rng(seed)
    spans = [
        (start, end)
        for start in range(6)
        for end in range(start + 1, min(start + 4, 7))
    ]
    candidates = Candidates(*np.array(spans).T, np.arange(len(spans))[:, None])
    model = SemiCrf(rng.normal(-1, 1.5, (len(spans), 2)), rng.normal(size=(2, 2)))

    def enumerate_segmentations(min_start):
        yield []
        for start, end in (span for span in spans if span[0] >= min_start):
            yield from (
                [(start, end, label), *rest]
                for label in (0, 1)
                for rest in enumerate_segmentations(end)
            )

    def score_segmentation(segmentation):
        transition_scores = [
            model.transitions[a[2], b[2]]
            for a, b in pairwise(segmentation)
            if a[1] == b[0]
        ]
        return sum(model.weights[spans.index(s[:2]), s[2]] for s in segmentation) + sum(
            transition_scores
        )

    segmentations = list(enumerate_segmentations(0))
    best = model.best_segmentation(model.contenders(candidates))
    assert [segment[:3] for segment in best] == max(
        segmentations, key=score_segmentation
    )

    potentials = np.exp(list(map(score_segmentation, segmentations)))
    marginals = np.zeros((len(spans), 2))
    transition_counts = np.zeros((2, 2))
    for segmentation, probability in zip(segmentations, potentials / potentials.sum()):
        for segment in segmentation:
            marginals[spans.index(segment[:2]), segment[2]] += probability
        for left, right in pairwise(segmentation):
            transition_counts[left[2], right[2]] += probability * (left[1] == right[0])
    actual = semicrf._Batch([(candidates, [])], 2).expectations(model)
    assert np.allclose(actual[0], marginals) and np.allclose(
        actual[1], transition_counts
    )


def test_predicts_entity_spans_and_types_on_held_out_sentences(tagger):
    expected = set()
    pattern_findings = set()
    model_findings = set()
    for example_id, (text, entities) in enumerate(
        generate_synthetic_examples(400, seed=99)
    ):
        expected |= {(example_id, *entity) for entity in entities}
        for finding in pii.find(text, tagger):
            (pattern_findings if finding.by_pattern else model_findings).add(
                (example_id, *finding[:3])
            )
    assert len(expected & (pattern_findings | model_findings)) > 0.97 * len(expected)
    assert len(model_findings & expected) > 0.97 * len(model_findings) > 100


def test_redacts_only_pii(spark):
    non_pii_text = "On 2024-03-01 version 2.10.3 cost $1,299 (order 8123456789012345), pages 12-34."
    cases = {
        "😀 ann.lee@mail.example or ann [at] mail [dot] test.": "😀 <EMAIL> or <EMAIL>.",
        "Ask Dr. Vela Quorn on (212) 555-0147 today": "Ask Dr. <NAME> on <PHONE> today",
        "From 10.0.0.7, card 4242 4242 4242 4242": "From <IP>, card <CARD>",
        "dial +4242424242420 now": "dial <PHONE> now",
        'set token = "0f1e2d3c4b5a69788796a5b4c3d2e1f0" there': 'set token = "<SECRET>" there',
        non_pii_text: non_pii_text,
        f"{generate_text(1, 50_000)} bo@far.example": f"{generate_text(1, 50_000)} <EMAIL>",
        "9" * 100_000
        + " "
        + "a" * 100_000
        + " @": "9" * 100_000
        + " "
        + "a" * 100_000
        + " @",
    } | {text: text or "" for text in EDGE_CASE_TEXTS}
    docs_df = documents(spark, enumerate(cases))
    redacted_df = pii.redact(docs_df)
    assert redacted_df.columns == docs_df.columns
    assert [row.text for _, row in sorted(collect_by_id(redacted_df).items())] == list(
        cases.values()
    )


def test_batching_preserves_findings_in_pii_dense_text(tagger, monkeypatch):
    text = " ".join(text for text, _ in generate_synthetic_examples(60, seed=5))
    expected = pii.find(text, tagger)
    monkeypatch.setattr(pii_features, "STARTS_AT_ONCE", 5)
    assert pii.find(text, tagger) == expected
