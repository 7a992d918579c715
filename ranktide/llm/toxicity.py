"""Toxicity scoring and filtering with thresholds calibrated per language.

The classifier (``textcnn``) is trained on a size-limited sample of the labelled documents and uses
only their words as features. Every document is then scored without a shuffle. Thresholds are
calibrated on all labelled documents, using a per-language histogram of their scores.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ranktide.llm import textcnn
from ranktide.llm.batches import broadcast_model, with_computed_columns
from ranktide.llm.textcnn import TextCnn, word_hashes
from ranktide.operators.skew import join_lookup
from ranktide.workspace import stage_as_parquet

DEFAULT_THRESHOLD = 0.7

# Candidate thresholds are multiples of 1 / THRESHOLD_STEPS.
THRESHOLD_STEPS = 100

# Minimum examples per class to calibrate a language; below this it uses the default threshold.
MIN_EXAMPLES = 20


@dataclass(frozen=True)
class TrainingConfig:
    """Per-class limits on the size of the training sample.

    Whole documents are sampled at random until the count reaches ``documents`` or the next one
    would push the total text size over ``text_bytes``.
    """

    documents: int = 4000
    text_bytes: int = 16_000_000
    seed: int = 0


def fit_classifier(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> TextCnn:
    """Train a classifier on ``docs`` joined by ``doc_id`` to ``labels`` (``toxic`` is 0 or 1).

    Null ids and labels are ignored, duplicate rows count once, and a document with conflicting
    labels is treated as toxic. If either class has no words, the classifier scores every text 0.5.
    """
    text_size = F.octet_length("text").alias("bytes")
    key_cols = [F.col("doc_id"), F.xxhash64("text").alias("content")]
    eligible = (
        docs.select(*key_cols, text_size)
        .filter(F.col("bytes") <= config.text_bytes)
        .distinct()
    )
    labelled = stage_as_parquet(_join_labels(eligible, labels))
    clean, toxic = (
        _sample_training_rows(labelled.filter(F.col("toxic") == label), config)
        for label in (0, 1)
    )

    sample_keys = F.broadcast(stage_as_parquet(clean.union(toxic)))
    sample = docs.select(*key_cols, "text").join(sample_keys, ["doc_id", "content"])
    hashed = with_computed_columns(
        sample.select("toxic", "place", "text").distinct(),
        ["text"],
        "words binary",
        lambda data: (word_hashes(data).tobytes(),),
        drop=["text"],
    )
    examples = sorted(hashed.collect())
    texts = [np.frombuffer(example.words, np.int64) for example in examples]
    return textcnn.fit(texts, [example.toxic for example in examples], seed=config.seed)


def with_score(docs: DataFrame, classifier: TextCnn) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 based only on the text; null text is scored as empty."""
    model_bc = broadcast_model(docs, classifier)
    return with_computed_columns(
        docs,
        ["text"],
        "score double",
        lambda data: (model_bc.value.score(word_hashes(data)),),
    )


def fit_language_thresholds(scored: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``lang, threshold``, minimising misclassified labelled documents per language.

    Ties go to the threshold closest to the default. A null ``lang`` is treated as its own language.
    """
    score_bin = F.floor(F.col("score") * THRESHOLD_STEPS).cast("int").alias("step")
    histograms = (
        _join_labels(scored.select("doc_id", "lang", score_bin), labels)
        .groupBy("lang", "step")
        .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
    )
    candidates = histograms.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.lit(THRESHOLD_STEPS)))
    )
    error_count = F.when(F.col("step") >= F.col("cut"), F.col("clean")).otherwise(
        F.col("toxic")
    )
    minority_count = F.least(F.sum("toxic"), F.sum("clean")).alias("examples")
    errors = candidates.groupBy("lang", "cut").agg(
        F.sum(error_count).alias("errors"), minority_count
    )
    threshold = F.col("cut") / THRESHOLD_STEPS
    best_threshold = F.min_by(
        threshold, F.struct("errors", F.abs(threshold - DEFAULT_THRESHOLD), "cut")
    )
    eligible = errors.filter(F.col("examples") >= MIN_EXAMPLES)
    return eligible.groupBy("lang").agg(best_threshold.alias("threshold"))


def classify_documents(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Train on ``labels`` and return ``doc_id, lang, score, threshold, rejected`` for every row."""
    classifier = fit_classifier(docs, labels, config)
    return _apply_thresholds(
        with_score(docs.select("doc_id", "lang", "text"), classifier), labels
    )


def drop_toxic(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Drop the rows of ``docs`` that ``classify_documents`` rejects, preserving all columns."""
    packed = docs.select(F.struct("*").alias("row"), "doc_id", "lang", "text")
    classified = _apply_thresholds(
        with_score(packed, fit_classifier(docs, labels, config)), labels
    )
    return classified.filter(~F.col("rejected")).select("row.*")


def _join_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    valid_labels = labels.select("doc_id", "toxic").dropna()
    is_toxic = F.max((F.col("toxic").cast("int") > 0).cast("int"))
    return join_lookup(
        df, valid_labels.groupBy("doc_id").agg(is_toxic.alias("toxic")), ["doc_id"]
    )


def _sample_training_rows(df: DataFrame, config: TrainingConfig) -> DataFrame:
    """Randomly sample ``df`` within the configured limits, adding the row number as ``place``."""
    sort_cols = [F.xxhash64(F.lit(config.seed), "doc_id"), "doc_id", "content"]
    window = Window.partitionBy("toxic").orderBy(sort_cols)
    sample = df.orderBy(sort_cols).limit(config.documents)
    ranked = sample.withColumns(
        {"place": F.row_number().over(window), "so_far": F.sum("bytes").over(window)}
    )
    return ranked.filter(F.col("so_far") <= config.text_bytes)


def _apply_thresholds(scored: DataFrame, labels: DataFrame) -> DataFrame:
    scored = stage_as_parquet(scored.drop("text"))
    # Stage the thresholds so the planner sees how small they are and avoids shuffling documents.
    thresholds = stage_as_parquet(
        fit_language_thresholds(scored, labels).hint("rebalance")
    )
    threshold = F.coalesce("threshold", F.lit(DEFAULT_THRESHOLD))
    return join_lookup(scored, thresholds, ["lang"], "left").withColumns(
        {"threshold": threshold, "rejected": F.col("score") >= threshold}
    )
