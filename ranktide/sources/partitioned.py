"""Parquet tables partitioned by a single column, such as the ranking history by run date."""

from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ranktide.operators.runs import collect_distinct_dates
from ranktide.schemas import TEXT_TYPE, build_schema
from ranktide.sources import files
from ranktide.sources.tables import (
    configure_isolated_append,
    create_empty_df,
    read_or_empty,
)
from ranktide.workspace import materialize

PartitionValue = date | int | str


def build_partitioned_writer(
    df: DataFrame, *partition_cols: str, rebalance: bool = True
) -> DataFrameWriter:
    """Build a writer that produces a small number of evenly sized files per partition.

    The rebalance hint sends a small partition to one task and splits a large one across many. In
    overwrite mode only the partitions present in ``df`` are replaced, and only after every task
    has succeeded. Rebalancing can be skipped when all rows belong to one partition.
    """
    writer = (
        df.hint("rebalance", *partition_cols) if rebalance else df
    ).write.partitionBy(*partition_cols)
    return writer.option("partitionOverwriteMode", "dynamic")


def list_partition_folders(
    spark: SparkSession,
    path: str,
    partition_col: str,
    partitions: Iterable[PartitionValue] | None = None,
) -> list[str]:
    """List the existing partition folders under ``path``, optionally limited to ``partitions``."""
    names = {
        name
        for name in files.list_names(spark, path)
        if name.startswith(f"{partition_col}=")
    }
    if partitions is not None:
        names &= {f"{partition_col}={value}" for value in partitions}
    return [f"{path}/{name}" for name in sorted(names)]


@dataclass(frozen=True)
class PartitionedTable:
    """A table partitioned by ``column``. Reads return no rows until the first write."""

    spark: SparkSession
    path: str
    schema: StructType
    column: str
    rebalance: bool = True

    def read(self, partitions: Iterable[PartitionValue] | None = None) -> DataFrame:
        """Read the whole table, or only ``partitions`` without listing the files of any others."""
        if partitions is None:
            return read_or_empty(self.spark, self.path, self.schema).select(
                self.schema.names
            )
        folders = list_partition_folders(self.spark, self.path, self.column, partitions)
        if not folders:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*folders).select(self.schema.names)

    def append(self, df: DataFrame) -> None:
        """Append the rows of ``df`` to their partitions."""
        self.finish_merge()
        configure_isolated_append(self._writer(df)).parquet(self.path)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, leaving the others unchanged."""
        self.finish_merge()
        self._swap(df)

    def clear(self, partition: PartitionValue) -> None:
        """Truncate one partition, if it exists."""
        for folder in list_partition_folders(
            self.spark, self.path, self.column, [partition]
        ):
            self._empty(folder)

    def merge(
        self,
        partitions: Collection[PartitionValue],
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Apply ``merge_fn`` to the rows in ``partitions`` and write the result as ``replace`` does.

        Spark overwrites a partition in two steps, and a crash between them would lose the only
        copy of its rows. The merged rows are therefore staged first, and the next write retries
        an interrupted overwrite from the staged copy.
        """
        self.finish_merge()
        merged_df = merge_fn(self.read(partitions))
        if list_partition_folders(self.spark, self.path, self.column, partitions):
            merged_df.select(self.schema.names).write.mode("overwrite").parquet(
                self._merged
            )
            files.set_flag(self.spark, self._swap_due, True)
            self.finish_merge()
        else:
            self.replace(merged_df)

    def finish_merge(self) -> None:
        """Commit any pending or interrupted merge. Every write calls this first."""
        if files.is_flagged(self.spark, self._swap_due):
            self._swap(self.spark.read.parquet(self._merged))
            files.set_flag(self.spark, self._swap_due, False)

    @property
    def _merged(self) -> str:
        return f"{self.path}/_merge/rows"

    @property
    def _swap_due(self) -> str:
        return f"{self.path}/_merge/swap_due"

    def _empty(self, folder: str) -> None:
        create_empty_df(self.spark, self.schema).drop(self.column).write.mode(
            "overwrite"
        ).parquet(folder)

    def _swap(self, df: DataFrame) -> None:
        self._writer(df).mode("overwrite").parquet(self.path)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        conformed_df = df.select(self.schema.names).to(self.schema)
        return build_partitioned_writer(
            conformed_df, self.column, rebalance=self.rebalance
        )


@dataclass(frozen=True)
class DatePartitionedTable(PartitionedTable):
    """A table partitioned by a date column."""

    column: str = "run_date"

    def days(self) -> list[date]:
        """Return the sorted dates of all non-empty partitions."""
        return sorted(self._days_with_rows("*"))

    def replace_days(self, dates: Iterable[date], df: DataFrame) -> None:
        """Like ``replace``, but also truncate any of ``dates`` that have no rows in ``df``."""
        stale_dates = set(dates).intersection(self.days())
        if stale_dates:
            df = materialize(df)
            stale_dates.difference_update(collect_distinct_dates(df, self.column))
        self.replace(df)
        for day in stale_dates:
            self.clear(day)

    def deliver(self, df: DataFrame, delivery_id: str) -> list[date]:
        """Write ``df`` under ``delivery_id`` and return the sorted dates it covers.

        Any earlier delivery with the same ID is replaced on all of its dates, so this is an
        idempotent append that also allows corrections. Do not mix deliveries with the other
        write methods on the same table.
        """
        subpartition = f"delivery={delivery_id}"
        if stale_dates := self._days_with_rows(f"*/{subpartition}"):
            df = materialize(df)
            stale_dates.difference_update(collect_distinct_dates(df, self.column))
        delivery_df = df.select(self.schema.names).withColumn(
            "delivery", F.lit(delivery_id)
        )
        build_partitioned_writer(delivery_df, self.column, "delivery").mode(
            "overwrite"
        ).parquet(self.path)
        for day in stale_dates:
            self._empty(f"{self.path}/{self.column}={day}/{subpartition}")
        return sorted(self._days_with_rows(f"*/{subpartition}"))

    def read_delivery(self, delivery_id: str) -> DataFrame:
        """Read the rows written under ``delivery_id``."""
        df = read_or_empty(
            self.spark, self.path, build_schema(self.schema, delivery=TEXT_TYPE)
        )
        return df.filter(F.col("delivery") == delivery_id).select(self.schema.names)

    def _days_with_rows(self, folder_glob: str) -> set[date]:
        # Only truncation writes directly to a partition folder, so _SUCCESS marks it as empty.
        return self._days_matching(folder_glob) - self._days_matching(
            f"{folder_glob}/_SUCCESS"
        )

    def _days_matching(self, pattern: str) -> set[date]:
        prefix = f"/{self.column}="
        paths = files.glob_paths(
            self.spark, files.literal(self.path) + prefix + pattern
        )
        return {
            date.fromisoformat(path.rpartition(prefix)[2].partition("/")[0])
            for path in paths
        }
