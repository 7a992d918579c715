"""Tests for fingerprints against a reference implementation and exact Jaccard similarity."""

from statistics import mean

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ranktide.llm.fingerprints import PROBES, Fingerprinter, as_hex, with_fingerprint
from tests.llm.corpus import collect_by_id, documents, get_physical_plan, generate_text


def compute_chained_hash(*values):
    """Reproduce Spark's multi-column xxhash64 for values given as bytes."""
    result = 42
    for value in values:
        result = xxh64_intdigest(value, result)
    return result


def number(value, num_bytes=4):
    return (value % 256**num_bytes).to_bytes(num_bytes, "little")


def extract_shingles(text):
    words = (text or "").lower().encode().split()
    return {tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))}


def plain_fingerprint(text):
    min_hashes = {}
    for hash_value in (
        compute_chained_hash(*shingle) for shingle in extract_shingles(text)
    ):
        min_hashes[hash_value >> 57] = min(
            hash_value, min_hashes.get(hash_value >> 57, hash_value)
        )
    signature = []
    for bin_id in range(128):
        probes = [
            compute_chained_hash(number(bin_id), number(~n)) >> 57
            for n in range(PROBES)
        ]
        fallback_bins = sorted(
            range(128),
            key=lambda candidate: compute_chained_hash(
                number(bin_id), number(candidate)
            )
            ^ 2**63,
        )
        source_bin = next(
            candidate for candidate in probes + fallback_bins if candidate in min_hashes
        )
        signature.append(
            min_hashes.get(
                bin_id,
                compute_chained_hash(number(min_hashes[source_bin], 8), number(bin_id)),
            )
        )
    return bytes(hash_value & 255 for hash_value in signature).hex()


def test_matches_reference_implementation(spark):
    texts = [
        None,
        "",
        " \n",
        "One  TWO",
        "one two",
        *(generate_text(n, n) for n in (5, 6, 30, 200, 60_000)),
    ]
    fingerprints_df = with_fingerprint(documents(spark, enumerate(texts)))
    rows_by_id = collect_by_id(
        fingerprints_df.select("doc_id", as_hex("fingerprint").alias("digits"))
    )
    assert [rows_by_id[doc_id].digits for doc_id in range(len(texts))] == list(
        map(plain_fingerprint, texts)
    )
    assert rows_by_id[0].digits == rows_by_id[1].digits == rows_by_id[2].digits
    assert rows_by_id[2].digits != rows_by_id[3].digits == rows_by_id[4].digits


@pytest.mark.parametrize(("bins", "bits"), [(128, 8), (512, 1), (256, 2)])
@pytest.mark.parametrize("words", [25, 600])
def test_similarity_is_unbiased_jaccard_estimate(spark, bins, bits, words):
    fingerprinter = Fingerprinter(bins=bins, bits=bits)
    pairs = [
        (
            generate_text(n, words),
            f"{generate_text(n, words * (5 + n % 5) // 10)} {generate_text(n + 999, words // 4)}",
        )
        for n in range(80)
    ]
    pairs_df = spark.createDataFrame(pairs, "one string, other string")
    similarity = fingerprinter.likeness(
        fingerprinter.fingerprint("one"), fingerprinter.fingerprint("other")
    )
    errors = [
        estimate
        - len(extract_shingles(left) & extract_shingles(right))
        / len(extract_shingles(left) | extract_shingles(right))
        for left, right, estimate in pairs_df.select("*", similarity).collect()
    ]
    assert abs(mean(errors)) < 0.02
    assert max(map(abs, errors)) < 0.2


def test_similarity_is_one_for_identical_and_near_zero_for_unrelated_short_texts(spark):
    fingerprinter = Fingerprinter()
    left, right = (
        fingerprinter.fingerprint(F.concat(F.lit(prefix), "id")) for prefix in "ab"
    )
    aggregates = F.min(fingerprinter.likeness(left, left)), F.max(
        fingerprinter.likeness(left, right)
    )
    min_identical, max_unrelated = spark.range(600).agg(*aggregates).first()
    assert min_identical == 1 and 0 <= max_unrelated < 0.08


def test_plan_has_no_python_udfs_or_shuffles(spark):
    plan = get_physical_plan(
        with_fingerprint(
            spark.range(3).select(F.col("id").cast("string").alias("text"))
        )
    )
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))
