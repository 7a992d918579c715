"""Jobs that load, merge and export the stored tables. Every job is safe to rerun."""

import re
from datetime import date, datetime
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ranktide.errors import InvalidInputError, OutputConflictError
from ranktide.functions.dates import date_in
from ranktide.functions.decimals import to_wide_decimal
from ranktide.operators import records
from ranktide.operators.history import (
    MERGED_RANKINGS,
    is_latest,
    last_checks,
    merge_rankings,
)
from ranktide.operators.quality import (
    ACCEPTED,
    accepted_facts,
    fact_validation_status,
    summarise_validation,
)
from ranktide.operators.reports import export_rows
from ranktide.operators.responses import get_lookup_outcomes
from ranktide.operators.runs import collect_distinct_dates
from ranktide.operators.sketches import build_daily_sketches
from ranktide.operators.usage import compute_daily_usage
from ranktide.operators.watchlist import flatten_watchlist
from ranktide.parallel import run_concurrently
from ranktide.schemas import (
    API_USAGE_SCHEMA,
    RANKINGS_SCHEMA,
    SEARCH_FACTS_SCHEMA,
    TEXT_TYPE,
    build_schema,
)
from ranktide.sources import files
from ranktide.sources.csv_files import write_csv
from ranktide.sources.partitioned import DatePartitionedTable, PartitionedTable
from ranktide.sources.snapshots import append_snapshots
from ranktide.sources.tables import append_missing_rows, require_schema, write_table
from ranktide.workspace import materialize

DEFAULT_EXPORT_PATH = "rankings_export.csv"

_INVALID_FACTS = build_schema(
    SEARCH_FACTS_SCHEMA, verdict=TEXT_TYPE, delivery=TEXT_TYPE
)

_MARKER_TIME_FORMAT = "%Y%m%dT%H%M%S%f"


def history_table(spark: SparkSession, path: str) -> DatePartitionedTable:
    """Return the ranking history table at ``path``, partitioned by run date."""
    return DatePartitionedTable(spark, path, RANKINGS_SCHEMA)


def write_last_check_markers(history: DatePartitionedTable) -> None:
    """Write a marker file with the last check time to each partition that lacks a valid one."""
    unmarked_days = set(history.days()).difference(_read_last_check_markers(history))
    for day, checked_at in last_checks(history.read(unmarked_days)).items():
        files.set_flag(
            history.spark,
            _marker_prefix(history, day) + checked_at.strftime(_MARKER_TIME_FORMAT),
            True,
        )


def build_latest_check_filter(history: DatePartitionedTable) -> Column | None:
    """Build the ``is_latest`` filter, scanning only the partitions without a valid marker.

    Returns ``None`` if the history is not partitioned by date.
    """
    markers = _read_last_check_markers(history)
    check_times = markers | last_checks(
        history.read(set(history.days()).difference(markers))
    )
    return is_latest(check_times) if check_times else None


def load_watchlist(config: DataFrame, path: str) -> DataFrame:
    """Flatten the config, write it as the watchlist table and return the table."""
    return write_table(flatten_watchlist(config), path)


def quarantine_lines(lines: DataFrame, folder: str) -> DataFrame:
    """Quarantine lines that are neither records nor headers and return the full quarantine table."""
    return append_missing_rows(records.get_rejected_lines(lines), folder)


def upgrade_snapshots(lines: DataFrame, folder: str) -> None:
    """Migrate legacy snapshots without the volume column to the current schema, in a new folder."""
    if files.list_names(lines.sparkSession, folder):
        raise OutputConflictError(
            f"{folder} is not empty; upgraded snapshots need a new folder"
        )
    append_snapshots(records.upgrade_legacy_records(lines), folder)


def load_history(
    lines: DataFrame, history: DatePartitionedTable, quarantine_path: str
) -> None:
    """Overwrite the partition of each run date in the snapshot lines and quarantine invalid lines."""
    run_concurrently(
        lines.sparkSession,
        lambda: quarantine_lines(lines, quarantine_path),
        lambda: history.replace(records.parse_snapshot_records(lines)),
    )


def upsert_history(incoming: DataFrame, path: str) -> DataFrame:
    """Upsert rows into a history table keyed by series and run date.

    Only partitions with incoming rows are rewritten. Returns the full history with the ``action``
    that this merge took on each row.
    """
    history = DatePartitionedTable(incoming.sparkSession, path, MERGED_RANKINGS)
    run_dates = collect_distinct_dates(incoming)
    history.merge(run_dates, lambda existing: merge_rankings(existing, incoming))
    unchanged = history.read(set(history.days()).difference(run_dates))
    return history.read(run_dates).unionByName(
        unchanged.withColumn("action", F.lit("kept"))
    )


def upsert_snapshots(lines: DataFrame, path: str) -> DataFrame:
    """Parse snapshot lines and upsert the records with ``upsert_history``."""
    return upsert_history(materialize(records.parse_snapshot_records(lines)), path)


def export_history(rankings: DataFrame, path: str = DEFAULT_EXPORT_PATH) -> None:
    """Write the history as a folder of CSV files, newest check first, over an earlier export."""
    write_csv(export_rows(rankings), path)


def ingest_facts(
    facts: DataFrame, folder: str, delivery_id: str | None = None
) -> DataFrame:
    """Write valid facts by date to ``<folder>/facts`` and invalid ones to ``<folder>/quarantine``.

    Identical facts are additive, so they cannot be deduplicated row by row. Instead, the whole
    input is stored under ``delivery_id``, which defaults to a content hash. Reloading a delivery
    overwrites it, while late-arriving facts in another delivery are appended to their dates.
    Returns a summary of the rows written.
    """
    facts = require_schema(facts, SEARCH_FACTS_SCHEMA)
    delivery_id = delivery_id or _content_hash(facts)
    if not re.fullmatch(r"[A-Za-z0-9._-]+", delivery_id):
        raise InvalidInputError(
            f"{delivery_id!r} holds more than letters, digits and ._-"
        )
    spark = facts.sparkSession
    table = DatePartitionedTable(spark, f"{folder}/facts", SEARCH_FACTS_SCHEMA, "date")
    quarantine = PartitionedTable(
        spark, f"{folder}/quarantine", _INVALID_FACTS, "delivery"
    )
    classified = facts.withColumns(
        {"verdict": fact_validation_status(), "delivery": F.lit(delivery_id)}
    )
    quarantine.clear(delivery_id)
    run_concurrently(
        spark,
        lambda: table.deliver(accepted_facts(facts), delivery_id),
        lambda: quarantine.replace(classified.filter(F.col("verdict") != ACCEPTED)),
    )
    accepted = table.read_delivery(delivery_id).withColumn("verdict", F.lit(ACCEPTED))
    return summarise_validation(
        accepted.unionByName(quarantine.read([delivery_id]).drop("delivery"))
    )


def store_daily_sketches(facts: DataFrame, path: str) -> DataFrame:
    """Store a query sketch per site for each date in ``facts``, and return all stored sketches.

    ``facts`` must contain the complete data for those dates. Other dates are left unchanged.
    """
    return _upsert_by_date(build_daily_sketches(facts), path)


def upsert_usage(usage: DataFrame, path: str, source: str) -> DataFrame:
    """Tag ``usage`` with its ``source`` and upsert it into the usage table by date."""
    return _upsert_by_date(
        usage.select(*API_USAGE_SCHEMA.names, F.lit(source).alias("source")), path
    )


def update_usage(responses: DataFrame, path: str) -> DataFrame:
    """Count the stored lookups by API call date and upsert the counts into the usage table."""
    return upsert_usage(
        compute_daily_usage(get_lookup_outcomes(responses)), path, "lookups"
    )


def _upsert_by_date(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the dates in ``df``. Daily volume is small, so the table is partitioned by month."""
    incoming = materialize(df.withColumn("month", F.trunc("date", "month")))
    table = DatePartitionedTable(
        df.sparkSession, path, incoming.schema.toNullable(), "month"
    )
    dates = collect_distinct_dates(incoming, "date")
    months = {day.replace(day=1) for day in dates}
    table.merge(
        months,
        lambda existing: existing.filter(~date_in("date", dates)).unionByName(incoming),
    )
    return table.read().drop("month")


def _marker_prefix(history: DatePartitionedTable, day: date) -> str:
    """Return a partition's marker prefix. It hashes the file names, so a write invalidates it."""
    folder = f"{history.path}/{history.column}={day}"
    names = [
        name for name in files.list_names(history.spark, folder) if name[0] not in "_."
    ]
    return f"{folder}/_last-check-{sha256('/'.join(names).encode()).hexdigest()[:16]}-"


def _read_last_check_markers(history: DatePartitionedTable) -> dict[date, datetime]:
    return {
        day: datetime.strptime(path.rpartition("-")[2], _MARKER_TIME_FORMAT)
        for day in history.days()
        for path in files.glob_paths(
            history.spark, files.literal(_marker_prefix(history, day)) + "*"
        )
    }


def _content_hash(df: DataFrame) -> str:
    """Return an id built from the row count and an order-independent checksum of the rows."""
    count, checksum = df.agg(
        F.count("*"), F.sum(to_wide_decimal(F.xxhash64(*df.columns)))
    ).first()
    return f"rows-{count}-{int(checksum or 0) % 2**64:016x}"
