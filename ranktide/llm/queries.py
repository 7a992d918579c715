"""Queries that run each corpus operator with production settings on a directory of Parquet tables.

Each query summarizes the operator's output as counts and digests instead of returning it in full.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ranktide.errors import SetupError
from ranktide.llm import bpe, pii, toxicity
from ranktide.llm.chunk_dedup import remove_repeated_passages
from ranktide.llm.expressions import long_to_hex
from ranktide.llm.licenses import scan_licenses
from ranktide.llm.mixing import MixtureConfig, mix_plan
from ranktide.llm.neighbours import VectorIndex
from ranktide.llm.simhash import SimHashConfig, near_duplicate_groups
from ranktide.llm.suffix_dedup import remove_repeats
from ranktide.sources import files

SIMHASH_CONFIG = SimHashConfig(shingle_words=3, max_distance=2)
MIXTURE_CONFIG = MixtureConfig(weights=(3, 1, 2), budget=1.5, max_repeats=2)
VOCABULARY = "byte_bpe_50k.tiktoken"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(
        files.require_path(spark, f"{data_dir}/{name}.parquet", name)
    )


def load_tokenizer(tokenizer_dir: str | None = None) -> bpe.Tokenizer:
    """Load the production tokenizer from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    if not (tokenizer_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise SetupError(f"set TOKENIZER_DIR to the folder that holds {VOCABULARY}")
    return bpe.Tokenizer.from_file(Path(tokenizer_dir, VOCABULARY))


def held_out() -> Column:
    """Return a predicate for the third of documents whose labels are held out for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the held-out split."""
    return read_corpus_table(spark, data_dir, "labels").filter(~held_out())


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics from removing every duplicated 400-byte substring.

    ``n_repeated`` counts the bytes in duplicated passages of at least 50 words, removed or not.
    """
    removed_bytes = _total_span_length("removed")
    return remove_repeats(
        _read_texts(spark, data_dir), length=400, passage_words=50
    ).select(
        "doc_id",
        (F.length("kept") + removed_bytes).alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        _count("removed").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        _total_span_length("passages").alias("n_repeated"),
    )


def chunk_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics from deduplicating passages, keeping the first occurrence."""
    return remove_repeated_passages(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_chunks",
        "n_repeated",
        _total_span_length("removed").alias("n_removed"),
        _count("removed").alias("n_spans"),
        F.sha2("text", 256).alias("kept_sha256"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every fiftieth embedding, excluding self-matches."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    neighbours = VectorIndex.build(embeddings).search(
        embeddings.filter(F.col("vec_id") % 50 == 0), k=5
    )
    return neighbours.orderBy("query_id", "rank")


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the first document in its near-duplicate group."""
    groups = near_duplicate_groups(_read_texts(spark, data_dir), SIMHASH_CONFIG)
    return groups.withColumn("fingerprint", long_to_hex("fingerprint"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count for a mixture 1.5 times the corpus size."""
    plan = mix_plan(read_corpus_table(spark, data_dir, "documents"), MIXTURE_CONFIG)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    tokenizer = load_tokenizer(tokenizer_dir)
    joined_ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    encoded = bpe.encode(_read_texts(spark, data_dir), tokenizer).withColumns(
        {"n_tokens": _count("token_ids"), "ids_sha256": F.sha2(joined_ids, 256)}
    )
    return bpe.decode(encoded, tokenizer).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256")
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the license phrases and notices in each document.

    ``score`` is 1 if a phrase matches, otherwise the highest template coverage, or 0 with no match.
    """

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    phrases = F.col("phrases")
    blocks = F.col("blocks")
    score = F.when(F.size(phrases) > 0, 1.0).otherwise(
        F.zeroifnull(F.array_max(blocks.share))
    )
    return scan_licenses(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        _count(phrases).alias("n_base"),
        F.array_min(phrases.word).alias("first_word"),
        F.array_max(phrases.word).alias("last_word"),
        format_labels(phrases.label).alias("base_labels"),
        format_labels(F.concat(phrases.label, blocks.label)).alias("labels"),
        score.alias("score"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score toxicity. ``predicted`` uses the default threshold, ``rejected`` a per-language one."""
    docs = read_corpus_table(spark, data_dir, "documents")
    predicted = (
        (F.col("score") >= toxicity.DEFAULT_THRESHOLD).cast("int").alias("predicted")
    )
    return toxicity.classify_documents(
        docs, read_training_labels(spark, data_dir)
    ).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        predicted,
        "threshold",
        "rejected",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans in each document, plus counts and a digest of the regex matches."""

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings,
            lambda finding: F.concat_ws(":", finding.kind, finding.start, finding.end),
        )
        return F.array_join(spans, ",")

    def count_matches(kind: str) -> Column:
        return _count(
            F.filter(regex_findings, lambda finding: finding.kind == kind)
        ).alias(f"n_{kind}")

    regex_findings = F.filter("findings", lambda finding: finding.by_pattern)
    return pii.with_findings(_read_texts(spark, data_dir)).select(
        "doc_id",
        *map(count_matches, ("email", "ip", "card", "phone")),
        F.sha2(format_spans(regex_findings), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _count(items: Column | str) -> Column:
    return F.size(items).cast("long")


def _total_span_length(spans_col: str) -> Column:
    return F.aggregate(
        spans_col, F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
