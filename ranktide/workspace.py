"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

Nothing here lives on an executor's own disk, so losing an executor costs only its running tasks.
"""

import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from ranktide.errors import SetupError
from ranktide.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_STAGED_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's subfolder of the shared checkpoint folder.

    The setting is optional only in local mode, where a temporary folder is used as the
    fallback.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    if configured_dir := spark.conf.get(SHARED_FOLDER_SETTING, None):
        if not (
            current_dir
            and current_dir.startswith(files.qualify_path(spark, configured_dir))
        ):
            sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if sc.master.partition("[")[0] != "local":
            raise SetupError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ranktide-"))
    return sc.getCheckpointDir()


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` so that all downstream steps see the same rows."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def stage_as_parquet(df: DataFrame) -> DataFrame:
    """Like ``materialize``, but store ``df`` as a Parquet table.

    Downstream steps benefit from column pruning, and the planner sees the table's actual size when
    choosing between a broadcast and a shuffle join. Iterative jobs need this: a checkpoint inherits
    its plan's size estimate, which multiplies with every join.
    """
    spark = df.sparkSession
    path = make_scratch_path(spark, "stage")
    df.write.parquet(path)
    staged_df = spark.read.schema(df.schema).parquet(path)
    _STAGED_FOLDERS[staged_df] = path
    return staged_df


def delete_staged_tables(*staged_dfs: DataFrame) -> None:
    """Delete the files backing DataFrames from ``stage_as_parquet``; do not read them afterwards."""
    for df in staged_dfs:
        fs, staged_path = files.resolve_hadoop_path(
            df.sparkSession, _STAGED_FOLDERS.pop(df)
        )
        fs.delete(staged_path, True)
