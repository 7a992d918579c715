"""Pipeline and query tests on a small corpus. The toxic words and email address are synthetic."""

from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest

import corpus_pipeline
from ranktide.llm import bpe, queries
from tests.llm.corpus import collect_by_id, documents, generate_text

TOXIC_DOC_IDS = range(0, 200, 5)
TEXTS = {
    doc_id: generate_text(doc_id, 80) + " grobnik" * (doc_id in TOXIC_DOC_IDS)
    for doc_id in range(200)
}
TEXTS |= {
    300: TEXTS[1],
    301: f"{generate_text(301, 80)} bo@far.example",
    302: "All rights reserved. Released under the MIT License, or CC BY.",
    303: None,
}


def digest(text):
    return sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    documents(spark, TEXTS.items()).write.parquet(f"{path}/documents.parquet")
    # Invert the held-out labels so that any leakage into training is detectable.
    labels = [
        (doc_id, int((doc_id in TOXIC_DOC_IDS) != (crc32(b"%d" % doc_id) % 3 == 1)))
        for doc_id in range(200)
    ]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{path}/labels.parquet"
    )
    return str(path)


def test_pipeline_applies_all_stages(spark, folder):
    rows = bpe.decode(
        corpus_pipeline.run(spark, folder), queries.load_tokenizer()
    ).collect()
    doc_counts = Counter(row.doc_id for row in rows)
    assert set(doc_counts) == set(TEXTS) - set(TOXIC_DOC_IDS) - {300}
    assert (
        set(doc_counts.values()) == {1, 2}
        and abs(len(rows) - 1.5 * len(doc_counts)) < 1
    )
    expected = TEXTS | {301: f"{generate_text(301, 80)} <EMAIL>", 303: ""}
    assert all(
        row.text == expected[row.doc_id] and row.n_chars == len(row.text)
        for row in rows
    )


def test_dedup_queries_report_duplicate_document(spark, folder):
    n_bytes = len(TEXTS[1].encode())
    suffix_results = collect_by_id(queries.suffix_array_dedup(spark, folder))
    assert (
        suffix_results[1][1:]
        == suffix_results[300][1:]
        == (n_bytes, n_bytes, 1, digest(""), n_bytes)
    )
    assert suffix_results[2][1:] == (len(TEXTS[2].encode()), 0, 0, digest(TEXTS[2]), 0)
    chunk_results = collect_by_id(queries.chunk_dedup(spark, folder))
    removed_bytes = {
        doc_id: row.n_removed for doc_id, row in chunk_results.items() if row.n_repeated
    }
    assert removed_bytes == {1: 0, 300: n_bytes}
    groups = collect_by_id(queries.simhash_dedup(spark, folder))
    assert groups[300].component_id == 1 and groups[303][1:] == ("0" * 16, 303)


def test_reports_shared_passage_below_removal_threshold(spark, tmp_path):
    passage = " ".join(f"w{i}" for i in range(51))
    texts = [
        f"{generate_text(1, 80)} < {passage} >",
        f"[ {passage} ] {generate_text(2, 80)}",
        generate_text(3, 200),
    ]
    documents(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted(queries.suffix_array_dedup(spark, str(tmp_path)).collect()) == [
        (
            doc_id,
            len(text.encode()),
            0,
            0,
            digest(text),
            len(passage) * (passage in text),
        )
        for doc_id, text in enumerate(texts)
    ]


def test_license_pii_and_bpe_queries_report_offsets_and_digests(spark, folder):
    license_results = collect_by_id(queries.license_scan(spark, folder))
    assert license_results[302][1:] == (
        11,
        2,
        0,
        9,
        "cc-by,reserved",
        "cc-by,mit,reserved",
        1.0,
    )
    assert license_results[303][1:] == (0, 0, None, None, "", "", 0.0)
    pii_results = collect_by_id(queries.personal_data(spark, folder))
    span = f"email:{len(TEXTS[301]) - 14}:{len(TEXTS[301])}"
    assert pii_results[301][1:] == (1, 0, 0, 0, digest(span), span)
    assert pii_results[303][1:] == (0, 0, 0, 0, digest(""), "")
    token_ids = queries.load_tokenizer().encode(TEXTS[1])
    bpe_results = collect_by_id(queries.bpe_round_trip(spark, folder))
    assert bpe_results[1][1:] == (
        len(token_ids),
        digest(" ".join(map(str, token_ids))),
        digest(TEXTS[1]),
    )
    assert bpe_results[303][1:] == (0, digest(""), digest(""))


def test_held_out_labels_are_excluded_from_training(spark, folder):
    scores = collect_by_id(queries.toxicity_scores(spark, folder))
    assert {doc_id for doc_id, row in scores.items() if row.predicted} == set(
        TOXIC_DOC_IDS
    )
    assert all(
        row.held_out == (crc32(b"%d" % doc_id) % 3 == 1)
        for doc_id, row in scores.items()
    )


def test_held_out_accuracy_on_sample_tables(spark, large_sample_dir):
    labels_df = queries.read_corpus_table(spark, large_sample_dir, "labels")
    scores_df = queries.toxicity_scores(spark, large_sample_dir).filter("held_out")
    positive_rates = dict(
        scores_df.join(labels_df, "doc_id").groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rates[1] > 0.85 and positive_rates[0] < 0.02
