"""Read and write daily CSV snapshots.

Two layouts are supported, and a day's snapshot consists of all files for that date in either:

* ``<any folder>/rankings_<date>.csv``, single files from collectors outside Spark;
* ``<folder>/run_date=<date>/appended=<time>/part-*.csv``, which this module writes.
"""

from collections.abc import Iterable
from datetime import UTC, date, datetime
from pathlib import PurePosixPath

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ranktide.errors import InvalidInputError, MissingInputError
from ranktide.operators.records import extract_file_date
from ranktide.operators.runs import collect_distinct_dates
from ranktide.operators.skew import join_lookup
from ranktide.schemas import (
    DATE_TYPE,
    SNAPSHOT_SCHEMA,
    TEXT_TYPE,
    TWO_DECIMAL_TYPE,
    build_schema,
)
from ranktide.sources import files
from ranktide.sources.csv_files import READ_OPTIONS, WRITE_OPTIONS
from ranktide.sources.partitioned import (
    list_partition_folders,
    build_partitioned_writer,
)
from ranktide.sources.tables import configure_isolated_append, create_empty_df
from ranktide.workspace import stage_as_parquet

_PART_FILE_PATTERN = r"/run_date=(\d{4}-\d\d-\d\d)/appended=[^/]*/part-[^/]*\.csv\z"

# Options that select which files are read from a folder.
_SNAPSHOT_READ_OPTIONS = {"recursiveFileLookup": True, "pathGlobFilter": "*.csv*"}


def append_snapshots(
    rankings_df: DataFrame, folder: str, run_dates: Iterable[date] = ()
) -> None:
    """Append rows in the history schema to their run dates' snapshots, creating them if needed.

    Any of ``run_dates`` with no rows gets a header-only file, so that a run in which nothing
    ranked is not mistaken for a missing run.

    Position and CTR are written with two decimals, CTR as a percentage. Existing files are never
    opened: each append adds files with their own header, whose paths sort after the older ones.
    """
    append_timestamp = datetime.now(UTC).strftime("%Y%m%dT%H%M%S%f")
    snapshot_df = rankings_df.withColumns(
        {
            "volume": F.zeroifnull("volume"),
            "position": F.col("position").cast(TWO_DECIMAL_TYPE),
            "ctr": (F.col("ctr") * 100).cast(TWO_DECIMAL_TYPE),
            "appended": F.lit(append_timestamp),
        }
    ).select(*SNAPSHOT_SCHEMA.names, "run_date", "appended")
    configure_isolated_append(
        build_partitioned_writer(snapshot_df, "run_date", "appended")
    ).options(**WRITE_OPTIONS).csv(folder)
    spark = rankings_df.sparkSession
    for run_date in run_dates:
        if not files.exists(
            spark, path := f"{folder}/run_date={run_date}/appended={append_timestamp}"
        ):
            create_empty_df(spark, SNAPSHOT_SCHEMA).write.options(**WRITE_OPTIONS).csv(
                path
            )


def read_written_snapshots(
    spark: SparkSession, folder: str, run_dates: Iterable[date] | None = None
) -> DataFrame:
    """Read the rows written by ``append_snapshots`` as stored, along with their run date."""
    folders = list_partition_folders(spark, folder, "run_date", run_dates)
    schema = build_schema(SNAPSHOT_SCHEMA, run_date=DATE_TYPE, appended=TEXT_TYPE)
    reader = spark.read.schema(schema).options(basePath=folder, **READ_OPTIONS)
    df = reader.csv(folders) if folders else create_empty_df(spark, schema)
    return df.select("run_date", *SNAPSHOT_SCHEMA.names).fillna("")


def read_snapshot_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Read snapshot files and folders as ``file_path, line_no, line, run_date`` rows.

    Folders are searched recursively for files with ``.csv`` in their name. Raises an error if
    nothing can be read from a path.
    """
    csv_paths, other_paths = [], []
    for path in dict.fromkeys(paths):
        name = PurePosixPath(path).name
        if not files.is_file(spark, files.require_path(spark, path, "snapshot")):
            if _read_text(spark, [path], **_SNAPSHOT_READ_OPTIONS).isEmpty():
                raise MissingInputError(f"no snapshot found in {path}")
            csv_paths.append(path)
        elif name.startswith(("_", ".")):
            raise InvalidInputError(
                f"Spark skips files whose names begin with _ or a dot: {path}"
            )
        else:
            (csv_paths if ".csv" in name else other_paths).append(path)
    lines_df = _with_file_metadata(
        _read_text(spark, csv_paths, **_SNAPSHOT_READ_OPTIONS)
    )
    return _with_line_numbers(
        lines_df.union(_with_file_metadata(_read_text(spark, other_paths)))
    )


def read_latest_snapshot_lines(
    spark: SparkSession, folder: str, num_dates: int
) -> list[DataFrame]:
    """Read the latest ``num_dates`` snapshots under ``folder``, one DataFrame each, oldest first.

    The columns match ``read_snapshot_lines``. Files in older partitions are not listed.
    """
    names = files.list_names(spark, files.require_path(spark, folder, "snapshot"))
    older_partitions = {name for name in names if name.startswith("run_date=")}
    older_partitions.difference_update(sorted(older_partitions)[-num_dates:])
    paths = [
        f"{folder}/{name}"
        for name in names
        if name not in older_partitions and name[0] not in "_."
    ]
    files_df = spark.read.load(
        list(map(files.literal, paths)), "binaryFile", **_SNAPSHOT_READ_OPTIONS
    )
    latest_dates = collect_distinct_dates(
        files_df.select(_extract_run_date("path")).dropna()
    )[-num_dates:]
    lines_df = _read_text(spark, paths, **_SNAPSHOT_READ_OPTIONS)
    run_date = _extract_run_date("_metadata.file_path")
    return [
        _with_line_numbers(_with_file_metadata(lines_df.filter(run_date == day)))
        for day in latest_dates
    ]


def _read_text(spark: SparkSession, paths: list[str], **options: object) -> DataFrame:
    """Read lines as plain text so that malformed quoting cannot affect the next line."""
    return spark.read.text(list(map(files.literal, paths)), lineSep="\n", **options)


def _extract_run_date(path_col: str) -> Column:
    partition_date = F.regexp_extract(path_col, _PART_FILE_PATTERN, 1).try_cast("date")
    return F.coalesce(extract_file_date(path_col), partition_date).alias("run_date")


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("serial"),
        F.col("value").alias("line"),
    )


def _with_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Number the lines of files that were read in parallel blocks.

    Lines have consecutive IDs within each block. The cumulative line count over a file's blocks
    gives the offset that converts those IDs to line numbers.
    """
    # Stage once, because a second scan may split files differently if the cluster has been resized.
    lines_df = stage_as_parquet(lines_df)
    block_stats_df = lines_df.groupBy("file_path", "block").agg(
        F.count("*").alias("lines"), F.max("serial").alias("last_serial")
    )
    last_line_no = F.sum("lines").over(Window.partitionBy("file_path").orderBy("block"))
    offsets_df = block_stats_df.select(
        "file_path", "block", (last_line_no - F.col("last_serial")).alias("shift")
    )
    line_no = (F.col("serial") + F.col("shift")).alias("line_no")
    joined_df = join_lookup(
        lines_df, stage_as_parquet(offsets_df), ["file_path", "block"]
    )
    return joined_df.select(
        "file_path", line_no, "line", _extract_run_date("file_path")
    )
