"""Plans for parsing snapshots and for loading and exporting stored tables."""

from pyspark.sql import DataFrame, SparkSession

from ranktide.jobs import storage
from ranktide.operators import records
from ranktide.operators.reports import EXPORT_SCHEMA
from ranktide.plans.common import read_tables, cast_decimals_to_double
from ranktide.schemas import SERIES_KEY
from ranktide.sources.csv_files import read_csv
from ranktide.sources.snapshots import read_written_snapshots
from ranktide.sources.tables import read_table
from ranktide.workspace import make_scratch_path


def snapshot_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all CSV snapshots into typed records."""
    return cast_decimals_to_double(
        records.parse_snapshot_records(read_table(spark, data_dir, "snapshot_lines"))
    )


def snapshot_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed snapshot lines and lines from misnamed files, with the reason."""
    lines = read_table(spark, data_dir, "snapshot_lines")
    return storage.quarantine_lines(lines, make_scratch_path(spark, "quarantine"))


def snapshot_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each snapshot file with its dates, line count and valid record count."""
    return records.build_file_catalog(read_table(spark, data_dir, "snapshot_lines"))


def snapshot_layout_upgrade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate legacy snapshots without the volume column to the current schema."""
    output_dir = make_scratch_path(spark, "snapshots")
    storage.upgrade_snapshots(read_table(spark, data_dir, "snapshot_lines"), output_dir)
    return cast_decimals_to_double(read_written_snapshots(spark, output_dir))


def facts_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and store search facts by date, returning accepted and quarantined totals."""
    # Infer the schema from the files so the job can validate it against the declared schema.
    facts = spark.read.parquet(f"{data_dir}/search_facts.parquet")
    return storage.ingest_facts(facts, make_scratch_path(spark, "facts"))


def history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load snapshots into a copy of the history, overwriting the run dates they cover."""
    rankings, lines = read_tables(spark, data_dir, "rankings", "snapshot_lines")
    history = storage.history_table(spark, make_scratch_path(spark, "history"))
    history.append(rankings)
    storage.load_history(lines, history, make_scratch_path(spark, "quarantine"))
    return cast_decimals_to_double(history.read())


def history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert snapshots into a copy of the history, keeping one row per series and run date."""
    rankings, lines = read_tables(spark, data_dir, "rankings", "snapshot_lines")
    path = make_scratch_path(spark, "history")
    storage.upsert_history(rankings, path)
    merged = storage.upsert_snapshots(lines, path)
    value_columns = ["position", "clicks", "impressions", "checked_at"]
    return cast_decimals_to_double(
        merged.select(*SERIES_KEY, "run_date", *value_columns, "action")
    )


def history_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full history to CSV and read it back."""
    path = f"{make_scratch_path(spark, 'export')}/{storage.DEFAULT_EXPORT_PATH}"
    storage.export_history(read_table(spark, data_dir, "rankings"), path)
    return cast_decimals_to_double(read_csv(spark, path, EXPORT_SCHEMA))


def api_usage_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert daily call counts from the stored lookups into a copy of the usage table."""
    usage, responses = read_tables(spark, data_dir, "api_usage", "lookup_responses")
    path = make_scratch_path(spark, "usage")
    storage.upsert_usage(usage, path, "stored")
    return storage.update_usage(responses, path)
