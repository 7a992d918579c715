"""Tests for held-out classification and threshold fitting. The "toxic" words are synthetic."""

import random

import numpy as np
import pytest

from ranktide.llm import textcnn, toxicity
from ranktide.llm.textcnn import word_hashes
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text

INSULTS = ["grobnik", "Zlurp", "fnägl"]
LABELS_SCHEMA = "doc_id long, toxic int"


def generate_text_with_words(seed, *extra_words):
    words = generate_text(seed, 40).split()
    rng = random.Random(seed)
    for word in extra_words:
        words.insert(rng.randrange(len(words)), word)
    return " ".join(words)


def test_multiword_filters_learn_toxic_phrase_of_benign_words():
    labels = np.arange(900) % 2
    texts = [
        generate_text_with_words(n, "you grob" if label else "grob you")
        for n, label in enumerate(labels)
    ]
    hashes = [word_hashes(text.encode()) for text in texts]
    model = textcnn.fit(hashes[:700], labels[:700])
    assert (
        np.mean(
            [model.score(doc_hashes) > 0.5 for doc_hashes in hashes[700:]]
            == labels[700:]
        )
        > 0.9
    )


def test_window_batching_does_not_change_scores(monkeypatch):
    hashes = [
        word_hashes(generate_text_with_words(n, *INSULTS[: n % 2]).encode())
        for n in range(60)
    ]
    model = textcnn.fit(hashes, np.arange(60) % 2, steps=20)
    unbatched_scores = [model.score(doc_hashes) for doc_hashes in hashes]
    monkeypatch.setattr(textcnn, "WINDOWS_AT_ONCE", 7)
    assert [model.score(doc_hashes) for doc_hashes in hashes] == pytest.approx(
        unbatched_scores, abs=1e-5
    )


def test_unlabelled_documents_are_scored_on_text_only(spark):
    is_toxic = {doc_id: doc_id % 5 == 0 for doc_id in range(600)}
    rows = [
        (
            doc_id,
            generate_text_with_words(doc_id, *[INSULTS[doc_id % 3]] * is_toxic[doc_id]),
        )
        for doc_id in is_toxic
    ]
    rows += [(1000 + n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (2000, f"{generate_text(1, 40) * 2000} GROBNIK!"),
        (2001, rows[405][1], "fr", "other"),
    ]
    label_rows = [(doc_id, int(is_toxic[doc_id])) for doc_id in range(400)]
    labels_df = spark.createDataFrame(
        [*label_rows, *label_rows[:9], (None, 1), (401, None), (-5, 1)], LABELS_SCHEMA
    )
    docs_df = documents(spark, rows)

    actual = collect_by_id(toxicity.classify_documents(docs_df, labels_df))
    rejected_ids = {doc_id for doc_id, row in actual.items() if row.rejected}
    assert rejected_ids == {doc_id for doc_id in is_toxic if is_toxic[doc_id]} | {
        2000,
        2001,
    }
    assert (
        actual[2001].score == actual[405].score
        and actual[1000].score == actual[1001].score
    )
    assert all(0 <= row.score <= 1 for row in actual.values())
    assert (
        set(collect_by_id(toxicity.drop_toxic(docs_df, labels_df)))
        == set(actual) - rejected_ids
    )


def test_training_sample_respects_document_and_byte_limits(spark, monkeypatch):
    monkeypatch.setattr(textcnn, "fit", lambda texts, labels, seed: labels)
    docs_df = documents(
        spark,
        [(doc_id, "word " * (10 if doc_id % 2 else 2)) for doc_id in range(100)] * 2,
    )
    labels_df = spark.createDataFrame(
        [(doc_id, doc_id % 2) for doc_id in range(100)], LABELS_SCHEMA
    )
    training_config = toxicity.TrainingConfig(documents=8, text_bytes=160)
    assert (
        toxicity.fit_classifier(docs_df, labels_df, training_config)
        == [0] * 8 + [1] * 3
    )


def test_fits_separating_threshold_per_language(spark):
    scores_by_lang = {
        "de": (0.105, 0.405),
        "en": (0.205, 0.905),
        None: (0.805, 0.955),
        "rare": (0.1, 0.2),
    }
    examples = [
        (lang, class_scores[label], label)
        for lang, class_scores in scores_by_lang.items()
        for label in [0, 1] * (3 if lang == "rare" else 30)
    ]
    examples_df = spark.createDataFrame(
        [(doc_id, *example) for doc_id, example in enumerate(examples)],
        "doc_id long, lang string, score double, toxic int",
    )
    thresholds = dict(
        toxicity.fit_language_thresholds(examples_df, examples_df).collect()
    )
    assert thresholds == {"de": 0.4, "en": 0.7, None: 0.81}


def test_rejects_no_documents_when_labels_have_one_class(spark):
    docs_df = documents(spark, [(1, "a b"), (1, "a b"), (None, None)])
    actual = toxicity.classify_documents(
        docs_df, spark.createDataFrame([(1, 1)], LABELS_SCHEMA)
    ).collect()
    assert [(row.score, row.rejected) for row in actual] == [(0.5, False)] * 3
