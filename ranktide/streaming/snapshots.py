"""Ranking history maintained from the stream of snapshot lines written by collectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ranktide.operators.records import get_rejected_lines, parse_snapshot_records
from ranktide.operators.runs import collect_distinct_dates
from ranktide.schemas import (
    COUNT_TYPE,
    RANKINGS_SCHEMA,
    SNAPSHOT_SCHEMA,
    SNAPSHOT_LINES_SCHEMA,
    TEXT_TYPE,
    build_schema,
)
from ranktide.sources.partitioned import PartitionedTable
from ranktide.streaming.base import StreamingTable
from ranktide.workspace import materialize


class LiveHistory(StreamingTable):
    """Stores deduplicated records in ``history`` and each batch's invalid lines in ``quarantine``.

    A batch appends only the records not already in their run date's partition. This deduplicates
    across files and batches, and a replay adds only the records the first attempt did not write.
    """

    follows = "snapshot_lines"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.history = self._table("history", RANKINGS_SCHEMA, "run_date")
        quarantine_schema = build_schema(
            SNAPSHOT_LINES_SCHEMA, reason=TEXT_TYPE, batch=COUNT_TYPE
        )
        self.quarantine = PartitionedTable(
            spark, f"{folder}/quarantine", quarantine_schema, "batch"
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        self.quarantine.replace(
            get_rejected_lines(batch_df).withColumn("batch", F.lit(batch_id))
        )
        records_df = materialize(
            parse_snapshot_records(batch_df).select(RANKINGS_SCHEMA.names).distinct()
        )
        existing_df = self.history.read(collect_distinct_dates(records_df))
        self.history.append(
            records_df.join(existing_df, RANKINGS_SCHEMA.names, "left_anti")
        )

    def read(self) -> DataFrame:
        return self.history.read().select("run_date", *SNAPSHOT_SCHEMA.names)
