"""Five-stage pipeline that turns raw documents into token ids for training.

Toxicity filtering runs first, so deduplication never retains a toxic document from a group of near
duplicates. PII is masked before source mixing counts words and upsamples documents. Tokenization
runs last.

Each stage takes a session, the previous stage's output and the input table directory. All stages
except the last preserve their input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ranktide.llm import bpe, mixing, pii, simhash, toxicity
from ranktide.llm.queries import (
    MIXTURE_CONFIG,
    SIMHASH_CONFIG,
    load_tokenizer,
    read_corpus_table,
    read_training_labels,
)
from ranktide.workspace import delete_staged_tables, stage_as_parquet


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above their language's threshold.

    Null text is scored as an empty string, and duplicate rows get the same result. Nothing is
    dropped unless ``docs`` contains labelled examples of both classes.
    """
    return toxicity.drop_toxic(docs, read_training_labels(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each group of near duplicates.

    Exact duplicates belong to the same group. All null, empty and blank texts form one group.
    """
    return simhash.drop_near_duplicates(docs, SIMHASH_CONFIG)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with a placeholder for its type and recompute ``n_chars``.

    All rows are preserved, including duplicates. Null text becomes an empty string.
    """
    return pii.redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to twice so that each source reaches its target share of words.

    Upsampled rows keep their id. A null source is its own group, and null text has zero words.
    """
    return mixing.mix_corpus(docs, MIXTURE_CONFIG)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``. Null text yields no tokens."""
    encoded = bpe.encode(docs, load_tokenizer())
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_dedup", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("source_mix", mix_sources),
    ("bpe_encode", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input yields empty output.

    Each stage's output is staged as Parquet in the shared directory and deleted once the next
    stage has consumed it.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    staged_tables = []
    for _, stage in STAGES:
        docs = stage_as_parquet(stage(spark, docs, sf_dir))
        delete_staged_tables(*staged_tables)
        staged_tables = [docs]
    return docs
