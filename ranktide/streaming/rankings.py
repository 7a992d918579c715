"""Tables maintained from the stream of ranking history rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ranktide.functions.dates import check_date
from ranktide.operators import movements
from ranktide.operators.alerts import ALERTS, baseline_changes, filter_alerts
from ranktide.operators.movements import CHECKS, CURRENT_POSITIONS
from ranktide.operators.skew import join_lookup
from ranktide.schemas import (
    DATE_TYPE,
    INDEX_TYPE,
    SERIES_KEY,
    SERIES_SORT_KEY,
    build_schema,
)
from ranktide.streaming.base import StreamingTable, log_batch
from ranktide.streaming.revised import MergeOnReadTable
from ranktide.workspace import delete_staged_tables, stage_as_parquet

_CHECK_KEY = [*SERIES_SORT_KEY, "checked_at"]


class CurrentPositions(StreamingTable):
    """Each series' current and previous position.

    The table doubles as the streaming state: merging a series' two latest checks with a batch
    yields the new latest two, even with out-of-order or duplicate input. A batch upserts one row
    for each series it contains. Series are hashed into ``num_buckets`` partitions, and that number
    must not change for an existing folder.
    """

    follows = "rankings"

    def __init__(self, spark: SparkSession, folder: str, num_buckets: int = 64) -> None:
        super().__init__(spark, folder)
        self.bucket = F.pmod(F.hash(*SERIES_KEY), F.lit(num_buckets))
        schema = build_schema(CURRENT_POSITIONS, bucket=INDEX_TYPE)
        self.positions = MergeOnReadTable(
            spark, f"{folder}/positions", schema, SERIES_SORT_KEY, "bucket"
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_series_df = batch_df.select(SERIES_SORT_KEY).distinct()
        existing_df = self.positions.read(
            batch_df.agg(F.collect_set(self.bucket)).first()[0],
            batch_id,
            lambda df: df.join(batch_series_df, SERIES_SORT_KEY, "left_semi"),
        )
        checks_df = movements.checks_from_positions(existing_df).unionByName(
            batch_df.select(CHECKS.names)
        )
        updates_df = movements.current_positions(checks_df).withColumn(
            "bucket", self.bucket
        )
        self.positions.revise(updates_df, batch_id)

    def read(self) -> DataFrame:
        return self.positions.read().drop("previous_at", "bucket")


class MoveAlerts(StreamingTable):
    """Alerts for series that have moved at least three places from their last reported position.

    Every check is logged by date. For each series in a batch, the logged checks are replayed from
    its earliest check in that batch, starting with the baseline in effect before it. A late check
    therefore revises only the subsequent alerts of its own series.
    """

    follows = "rankings"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.checks = self._table("checks", build_schema(CHECKS, date=DATE_TYPE))
        # Checks that set a baseline. One that no longer does becomes a tombstone (null position).
        schema = build_schema(ALERTS, date=DATE_TYPE)
        self.baselines = MergeOnReadTable(
            spark, f"{folder}/alerts", schema, _CHECK_KEY, "date"
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        new_checks_df = movements.distinct_checks(batch_df).withColumn(
            "date", check_date()
        )
        batch_dates = log_batch(self.checks, new_checks_df, batch_id)
        replay_starts_df = stage_as_parquet(
            batch_df.groupBy(SERIES_KEY).agg(F.min("checked_at").alias("since"))
        )
        needs_replay = F.col("checked_at") >= F.col("since")

        def join_replay_starts(df: DataFrame) -> DataFrame:
            return join_lookup(df, replay_starts_df, SERIES_SORT_KEY)

        existing_df = self.baselines.read(before=batch_id, narrowed=join_replay_starts)
        existing_df = stage_as_parquet(
            join_replay_starts(existing_df.dropna(subset="position"))
        )
        latest_baseline = F.max(F.struct("checked_at", "position")).alias("last")
        initial_baselines_df = (
            existing_df.filter(~needs_replay)
            .groupBy(SERIES_KEY)
            .agg(latest_baseline)
            .select(*SERIES_KEY, "last.*")
        )
        replay_dates = [
            day for day in self.checks.days() if batch_dates and day >= batch_dates[0]
        ]
        replay_df = join_replay_starts(self.checks.read(replay_dates)).filter(
            needs_replay
        )

        # Seed each series with its initial baseline as the first check, but do not rewrite that row.
        changes_df = baseline_changes(
            initial_baselines_df.unionByName(replay_df.select(CHECKS.names))
        )
        changes_df = changes_df.join(initial_baselines_df, _CHECK_KEY, "left_anti")
        updates_df = changes_df.join(
            existing_df.filter(needs_replay).select(_CHECK_KEY), _CHECK_KEY, "full"
        )
        self.baselines.revise(updates_df.withColumn("date", check_date()), batch_id)
        delete_staged_tables(replay_starts_df, existing_df)

    def read(self) -> DataFrame:
        return filter_alerts(self.baselines.read()).select(ALERTS.names)
