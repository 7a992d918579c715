"""Parquet tables, always read with their declared schema."""

import secrets

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from ranktide.errors import InvalidInputError
from ranktide.schemas import INPUT_SCHEMAS
from ranktide.sources import files


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table from ``<data_dir>/<table_name>.parquet``, a file or a folder."""
    return read_path(spark, f"{data_dir}/{table_name}.parquet", table_name)


def read_path(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read the Parquet data at ``path`` with the input schema for ``table_name``."""
    schema = INPUT_SCHEMAS[table_name]
    df = spark.read.schema(schema).parquet(files.require_path(spark, path, table_name))
    return df if df.columns == schema.names else df.select(schema.names)


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Like ``read_table``, but return a streaming DataFrame."""
    return stream_path(spark, f"{data_dir}/{table_name}.parquet", table_name)


def stream_path(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files arriving at ``path`` with the input schema for ``table_name``."""
    if files.is_file(spark, files.require_path(spark, path, table_name)):
        # The file source requires a folder or a glob, so express a single file as a glob.
        folder, separator, file_name = path.rpartition("/")
        path = f"{folder}{separator}{{{file_name}}}"
    reader = spark.readStream.schema(INPUT_SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path``, overwriting any earlier output, and return the stored table."""
    spark = df.sparkSession
    with files.own_output(spark, path):
        df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimiser can recognise as empty."""
    return (
        spark.range(0)
        .select(F.inline(F.lit(None).cast(ArrayType(schema))))
        .filter(F.lit(False))
    )


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the table at ``path``, or return an empty DataFrame if it does not exist yet."""
    if not files.exists(spark, path):
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(path)


def append_missing_rows(df: DataFrame, path: str) -> DataFrame:
    """Append rows not already stored and return the whole table. ``df`` must not contain nulls."""
    spark = df.sparkSession
    new_rows_df = df.join(
        read_or_empty(spark, path, df.schema), df.columns, "left_anti"
    )
    configure_isolated_append(new_rows_df.hint("rebalance").write).parquet(path)
    return read_or_empty(spark, path, df.schema)


def configure_isolated_append(writer: DataFrameWriter) -> DataFrameWriter:
    """Configure ``writer`` to append using its own staging folder.

    By default all appends to a path share one, so the next to finish would also commit any files
    left there by a crashed job.
    """
    attempt_id = secrets.randbelow(2**31 - 1) + 1
    return writer.mode("append").option(
        "mapreduce.job.application.attempt.id", attempt_id
    )


def require_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns in ``schema``, raising if any is missing or has the wrong type."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} should be {expected_type} but is {actual_types.get(field.name, 'missing')}"
        for field in schema
        if actual_types.get(field.name)
        != (expected_type := field.dataType.simpleString())
    ]
    if mismatches:
        raise InvalidInputError("; ".join(mismatches))
    return df.select(schema.names)
