"""Path and marker file helpers built on the Hadoop FileSystem API."""

import re
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

from ranktide.errors import MissingInputError, OutputConflictError

_OUTPUT_MARKER = "_RANKTIDE"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists as a file or directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in ``directory``, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def literal(path: str) -> str:
    """Escape glob metacharacters in ``path`` so it matches literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including its scheme."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def set_flag(spark: SparkSession, path: str, value: bool) -> None:
    """Encode a boolean as a marker file's length, so an interrupted write reads as False."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(bytearray(b"1" if value else b""))


def is_flagged(spark: SparkSession, path: str) -> bool:
    """Return the value last written by ``set_flag``, or False if the marker file is missing."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).getLen() > 0


def require_path(spark: SparkSession, path: str, description: str) -> str:
    """Return ``path``, or raise ``MissingInputError`` if it does not exist."""
    if not exists(spark, path):
        raise MissingInputError(f"{description} not found: {path}")
    return path


@contextmanager
def own_output(spark: SparkSession, path: str) -> Iterator[None]:
    """Check that ``path`` is safe to overwrite, and add the output marker after the write.

    Spark's overwrite mode deletes everything at the target path. Existing content without the
    marker raises ``OutputConflictError``, so a mistyped path cannot delete unrelated data.
    """
    entries = set(list_names(spark, path)) - {"_temporary"}
    if entries and _OUTPUT_MARKER not in entries:
        raise OutputConflictError(
            f"{path} holds something other than an earlier output"
        )
    yield
    set_flag(spark, f"{path}/{_OUTPUT_MARKER}", True)


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
