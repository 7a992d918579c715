"""Read and write standard CSV: comma-separated, with a header, doubled quotes and no trimming."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ranktide.functions.dates import DATE_FORMAT, TIME_FORMAT
from ranktide.schemas import TIMESTAMP_TYPE
from ranktide.sources import files

_DIALECT = {"header": True, "escape": '"', "lineSep": "\n", "dateFormat": DATE_FORMAT}

WRITE_OPTIONS = {
    **_DIALECT,
    "timestampNTZFormat": TIME_FORMAT,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

READ_OPTIONS = {**_DIALECT, "multiLine": True, "mode": "FAILFAST"}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a directory of CSV files, overwriting any previous output.

    Each task writes its own file. If ``df`` is sorted, reading the files in name order preserves
    the sort order. Timestamps keep their fractional seconds, if any.
    """
    timestamp_columns = {
        field.name: df[field.name]
        for field in df.schema
        if field.dataType == TIMESTAMP_TYPE
    }
    output_df = df.withColumns(
        {name: column.cast("string") for name, column in timestamp_columns.items()}
    )
    with files.own_output(df.sparkSession, path):
        output_df.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files written by ``write_csv``. Empty string fields are read as ``''``."""
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(path).fillna("")
