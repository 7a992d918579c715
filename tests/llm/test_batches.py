"""Tests for Arrow batch size limits and pickling task code by value."""

import subprocess
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import functions as F

from ranktide.llm import (
    bpe,
    chunk_dedup,
    neighbours,
    pii,
    simhash,
    suffix_dedup,
    textcnn,
)
from ranktide.llm.batches import BATCH_BYTES_SETTING, with_computed_columns


def test_batches_are_small_unless_overridden_by_session_config(spark):
    def get_max_batch_bytes(session):
        def get_batch_sizes(batches):
            return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

        texts_df = session.range(200, numPartitions=1).select(
            F.lpad("id", 50_000, " ").alias("text")
        )
        with_computed_columns(
            texts_df, ["text"], "size long", lambda data: (len(data),)
        )
        return (
            texts_df.mapInArrow(get_batch_sizes, "size long")
            .agg(F.max("size"))
            .first()[0]
        )

    assert get_max_batch_bytes(spark.newSession()) < 3e6
    large_batch_session = spark.newSession()
    large_batch_session.conf.set(BATCH_BYTES_SETTING, "64m")
    assert get_max_batch_bytes(large_batch_session) > 9e6


def test_task_code_unpickles_without_package_installed(tmp_path):
    tokenizer = bpe.Tokenizer({bytes([byte]): byte for byte in range(256)})
    task_objects = [
        tokenizer,
        chunk_dedup._remove_duplicate_passages,
        neighbours._search_batches,
        pii.find,
        simhash.simhash,
    ]
    task_objects += [
        suffix_dedup._find_repeats_in_batches,
        suffix_dedup._split_by_anchor,
        textcnn.TextCnn,
    ]
    load_script = "import pickle, sys; sys.modules['ranktide'] = None; pickle.load(sys.stdin.buffer)"
    pickled = cloudpickle.dumps(task_objects)
    subprocess.run(
        [sys.executable, "-c", load_script], input=pickled, cwd=tmp_path, check=True
    )
