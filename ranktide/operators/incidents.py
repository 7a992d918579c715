"""Analyse failed lookups over time. Inputs have one row per call, from ``get_lookup_outcomes``."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ranktide.functions.dates import epoch_minute
from ranktide.operators.skew import join_lookup
from ranktide.operators.slices import with_running_min
from ranktide.schemas import (
    COUNT_TYPE,
    SERIES_SCHEMA,
    SERIES_SORT_KEY,
    TEXT_TYPE,
    TIMESTAMP_TYPE,
    build_schema,
)
from ranktide.workspace import materialize

BURST_GAP = timedelta(minutes=1)
BURST_MIN_FAILURES = 3
RECOVERY_HORIZON = timedelta(hours=96)

BURSTS = build_schema(
    domain=TEXT_TYPE,
    first_at=TIMESTAMP_TYPE,
    last_at=TIMESTAMP_TYPE,
    failures=COUNT_TYPE,
    keywords=COUNT_TYPE,
)
RECOVERIES = build_schema(
    build_schema(lookup_id=COUNT_TYPE),
    SERIES_SCHEMA,
    failed_at=TIMESTAMP_TYPE,
    recovered_at=TIMESTAMP_TYPE,
)


def failed_calls(calls: DataFrame) -> DataFrame:
    """Return the calls with an error or an unparseable response."""
    return calls.filter(F.col("status") == "error")


def error_bursts(calls: DataFrame) -> DataFrame:
    """Find bursts of three or more failures per store, each within a minute of the previous one.

    Failures in the same minute bucket always share a burst, so sessionization uses one row per
    store and minute. This keeps window partitions small even for stores with millions of failures.
    """
    bucket_key = ["domain", "minute"]
    failures = failed_calls(calls).withColumn("minute", epoch_minute("checked_at"))
    minute_buckets = failures.groupBy(bucket_key).agg(
        F.min("checked_at").alias("earliest"), F.max("checked_at").alias("latest")
    )
    domain_window = Window.partitionBy("domain").orderBy("minute")
    exceeds_gap = F.col("earliest") > F.lag("latest").over(domain_window) + BURST_GAP
    burst_ids = minute_buckets.withColumn("after_pause", exceeds_gap).select(
        *bucket_key, F.count_if("after_pause").over(domain_window).alias("burst")
    )
    bursts = (
        join_lookup(failures, burst_ids, bucket_key)
        .groupBy("domain", "burst")
        .agg(
            F.min("checked_at").alias("first_at"),
            F.max("checked_at").alias("last_at"),
            F.count("*").alias("failures"),
            F.count_distinct("keyword").alias("keywords"),
        )
    )
    return bursts.filter(F.col("failures") >= BURST_MIN_FAILURES).select(BURSTS.names)


def failure_recoveries(calls: DataFrame) -> DataFrame:
    """Return each failed call with its series' next success time, or null if none within 96 hours.

    A running minimum in reverse time order avoids joining each failure to every success. A success
    with the same timestamp as a failure sorts after it and does not count as a recovery.
    """
    checked_at = F.col("checked_at")
    succeeded = F.col("status") != "error"
    with_next_success = with_running_min(
        materialize(calls.select("lookup_id", *SERIES_SORT_KEY, checked_at, "status")),
        "next_success",
        F.when(succeeded, checked_at),
        order=[checked_at.desc(), succeeded],
        within=SERIES_SORT_KEY,
    )
    within_horizon = F.col("next_success") <= checked_at + RECOVERY_HORIZON
    recoveries = failed_calls(with_next_success).withColumns(
        {
            "failed_at": checked_at,
            "recovered_at": F.when(within_horizon, F.col("next_success")),
        }
    )
    return recoveries.select(RECOVERIES.names)
