"""A merge-on-read table in which each micro-batch writes only the rows it changes."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ranktide.operators.ranking import top_n_per_group
from ranktide.schemas import COUNT_TYPE, INDEX_TYPE, build_schema
from ranktide.sources.partitioned import PartitionValue, PartitionedTable

# Number of batches kept as deltas before they are compacted into the base table.
RECENT_BATCHES = 16


class MergeOnReadTable:
    """A table with one row per ``key``, partitioned by a ``column`` derived from the key.

    Each batch is written as a delta to ``recent``, and its rows supersede older versions on read.
    Every ``RECENT_BATCHES`` batches, the deltas are compacted into the matching partitions of the
    base table, ``settled``, and their slots are reused.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        column: str,
    ) -> None:
        self.names = schema.names
        self.key = list(key)
        self.column = column
        versioned_schema = build_schema(schema, batch=COUNT_TYPE)
        self.settled = PartitionedTable(
            spark, f"{path}/settled", versioned_schema, column
        )
        self.recent = PartitionedTable(
            spark,
            f"{path}/recent",
            build_schema(versioned_schema, slot=INDEX_TYPE),
            "slot",
            rebalance=False,
        )

    def read(
        self,
        partitions: Iterable[PartitionValue] | None = None,
        before: int | None = None,
        narrowed: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        """Read the latest row per key, from all partitions or only the given ``partitions``.

        ``before`` reads the table as it was before that batch ID; only the writer may pass it.
        ``narrowed`` can filter keys ahead of any shuffle.
        """
        if before == 0:
            # The table is empty before the first batch. limit(0) lets the optimiser eliminate joins.
            return self.settled.read([]).select(self.names).limit(0)
        if before is not None:
            self.settled.finish_merge()
        deltas_df = self.recent.read().drop("slot")
        if partitions is not None:
            partitions = list(partitions)
            deltas_df = deltas_df.filter(F.col(self.column).isin(partitions))
        versions_df = self.settled.read(partitions).unionByName(deltas_df)
        if before is not None:
            versions_df = versions_df.filter(F.col("batch") < before)
        return self._newest(narrowed(versions_df)).select(self.names)

    def revise(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert ``rows`` by key. Call this once for every batch, in order.

        A replay is idempotent if it computes ``rows`` from the table as it was before the batch.
        """
        slot = batch_id % (RECENT_BATCHES + 1)
        self.recent.replace(
            rows.withColumns({"batch": F.lit(batch_id), "slot": F.lit(slot)})
        )
        if batch_id and batch_id % RECENT_BATCHES == 0:
            # Exclude the current batch from compaction, because a replay needs the state before it.
            needs_compaction = F.col("batch").between(
                batch_id - RECENT_BATCHES, batch_id - 1
            )
            deltas_df = self.recent.read().drop("slot").filter(needs_compaction)
            affected_partitions = deltas_df.agg(F.collect_set(self.column)).first()[0]
            self.settled.merge(
                affected_partitions,
                lambda base_df: self._newest(base_df.unionByName(deltas_df)),
            )

    def _newest(self, rows: DataFrame) -> DataFrame:
        return top_n_per_group(rows, 1, [F.desc("batch")], self.key).drop("place")
