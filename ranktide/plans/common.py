"""Default plan parameters and shared helpers for reading inputs and casting outputs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType

from ranktide.sources.tables import read_table

# Defaults for plans that filter by store, keyword or date. Override them with keyword arguments.
MAIN_STORE = "sc-domain:zorvela.example"
MAIN_KEYWORD = "zolquib vesp"
TREND_PATTERN = "Z_LQUIB"
BUNDLE_PATTERN = "zolquib"
REPORT_DAY = date(2025, 5, 21)
WEEK_OLD_SNAPSHOT = date(2025, 5, 15)
OLD_SNAPSHOT = date(2025, 5, 19)
NEW_SNAPSHOT = date(2025, 5, 22)


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read the named input tables and return them in the given order."""
    return [read_table(spark, data_dir, name) for name in table_names]


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double, as clients expect floats. Apply after all arithmetic."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: df[name].cast("double") for name in decimal_columns})
