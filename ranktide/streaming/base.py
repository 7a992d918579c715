"""Shared storage layout, query execution and input logging for streaming tables."""

from abc import ABC, abstractmethod
from datetime import date
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from ranktide.sources.partitioned import DatePartitionedTable


class StreamingTable(ABC):
    """A table updated from a stream. Its data and checkpoint are both stored in ``folder``."""

    # Name of the input table that is the stream's source.
    follows: ClassVar[str]

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch.

        Implementations must be idempotent: Spark replays an interrupted batch on restart, and the
        result must be the same regardless of how far the first attempt got.
        """

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current contents of the table."""

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all input available since the last run, then stop and return the table."""
        self._writer(stream_df).trigger(availableNow=True).start().awaitTermination()
        return self.read()

    def follow(
        self, stream_df: DataFrame, trigger_interval: str = "1 minute"
    ) -> StreamingQuery:
        """Keep processing new input until the returned query is stopped."""
        return self._writer(stream_df).trigger(processingTime=trigger_interval).start()

    def _table(
        self, name: str, schema: StructType, partition_col: str = "date"
    ) -> DatePartitionedTable:
        return DatePartitionedTable(
            self.spark, f"{self.folder}/{name}", schema, partition_col
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        writer = stream_df.writeStream.foreachBatch(self.update)
        return writer.option("checkpointLocation", f"{self.folder}/progress")


def log_batch(
    log_table: DatePartitionedTable, batch_df: DataFrame, batch_id: int
) -> list[date]:
    """Write a batch to ``log_table`` idempotently and return the dates it covers.

    Anything recomputed solely from the log is therefore correct after a failure at any point.
    """
    return log_table.deliver(batch_df, f"batch-{batch_id}")
