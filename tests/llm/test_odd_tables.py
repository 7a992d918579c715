"""Tests that document transforms and stages handle empty input, nulls and column name conflicts."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ranktide.llm import (
    chunk_dedup,
    fingerprints,
    licenses,
    mixing,
    pii,
    simhash,
    suffix_dedup,
)
from ranktide.llm.queries import MIXTURE_CONFIG
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

ROW_PRESERVING_TRANSFORMS = {
    "remove_repeats": suffix_dedup.remove_repeats,
    "remove_repeated_passages": chunk_dedup.remove_repeated_passages,
    "with_fingerprint": fingerprints.with_fingerprint,
    "near_duplicate_groups": simhash.near_duplicate_groups,
    "mix_plan": partial(mixing.mix_plan, mixture=MIXTURE_CONFIG),
    "scan_licenses": licenses.scan_licenses,
    "with_findings": pii.with_findings,
}
STAGES = dict(corpus_pipeline.STAGES)

# Output and intermediate column names used by the transforms.
CONFLICTING_COLUMNS = """
    row key data covered removed KEPT place shared n_repeated fingerprint no content least component
    size identity range copies target start found words label score toxic threshold rejected bytes
    findings token_ids n_tokens c0 c1 _lookup_key dotted.name
""".split()


def check(spark, sample_dir, name):
    def apply_transform(df):
        return (
            STAGES[name](spark, df, sample_dir)
            if name in STAGES
            else ROW_PRESERVING_TRANSFORMS[name](df)
        )

    rows = [(-n, text, None, None) for n, text in enumerate(EDGE_CASE_TEXTS, start=1)]
    rows += [(-20, generate_text(1, 120))] * 2 + [
        (None, generate_text(1, 90)),
        (None, None),
        (2**63 - 1, "x"),
    ]
    docs_df = documents(spark, rows).withColumn("n_chars", F.lit(None).cast("long"))
    baseline_df = apply_transform(docs_df)
    expected = Counter(map(repr, baseline_df.collect()))
    assert (
        expected.total() == len(rows) if name in ROW_PRESERVING_TRANSFORMS else expected
    )

    conflicting_df = apply_transform(
        docs_df.select(
            "*", *[F.lit("extra").alias(column) for column in CONFLICTING_COLUMNS]
        )
    )
    baseline_columns = {column.lower() for column in baseline_df.columns}
    extra_columns = [
        column
        for column in conflicting_df.columns
        if column.lower() not in baseline_columns
    ]
    actual = conflicting_df.select(
        F.struct(baseline_df.columns), *[f"`{column}`" for column in extra_columns]
    ).collect()
    assert Counter(repr(row[0]) for row in actual) == expected
    assert {value for row in actual for value in row[1:]} <= {"extra"}

    empty_result_df = apply_transform(documents(spark, []))
    assert (
        empty_result_df.dtypes == baseline_df.dtypes and not empty_result_df.collect()
    )


@pytest.fixture(scope="module")
def checks(spark, sample_dir):
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(check, spark, sample_dir, name)
        for name in [*ROW_PRESERVING_TRANSFORMS, *STAGES]
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [*ROW_PRESERVING_TRANSFORMS, *STAGES])
def test_handles_edge_case_rows_column_conflicts_and_empty_input(checks, name):
    checks[name].result()
