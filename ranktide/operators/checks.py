"""Check the watchlist, producing one outcome row per entry and run.

An outcome's ``status`` is ``error`` if the lookup failed, ``ok`` if the series has facts in the
run's period, and ``no_data`` otherwise. Only ``ok`` outcomes have metrics and are saved to history.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ranktide.functions.dates import period_end, period_start
from ranktide.operators.periods import (
    period_sums,
    aggregate_by_period,
    with_position_and_ctr,
)
from ranktide.operators.responses import METRICS, get_lookup_outcomes
from ranktide.operators.runs import prepare_runs_for_join, newest_run, cross_join_runs
from ranktide.operators.skew import join_lookup
from ranktide.operators.slices import split_large_groups
from ranktide.operators.watchlist import (
    ENTRY,
    entries,
    prefilter_tracked,
    stores,
    get_tracked_series,
)
from ranktide.schemas import (
    COUNT_TYPE,
    FETCH_ERRORS_SCHEMA,
    INDEX_TYPE,
    RANKINGS_SCHEMA,
    SERIES_KEY,
    SERIES_SCHEMA,
    SERIES_SORT_KEY,
    TEXT_TYPE,
    TWO_DECIMAL_TYPE,
    build_schema,
)
from ranktide.sources.tables import create_empty_df
from ranktide.workspace import stage_as_parquet

# The history schema plus lineage columns identifying the source run and watchlist entry.
TRACED_RANKINGS = build_schema(
    RANKINGS_SCHEMA, run_id=COUNT_TYPE, store_id=COUNT_TYPE, keyword_no=INDEX_TYPE
)
OUTCOMES = build_schema(TRACED_RANKINGS, status=TEXT_TYPE, error=TEXT_TYPE)

FINISHED_RUN = build_schema(
    SERIES_SCHEMA,
    source=TEXT_TYPE,
    status=TEXT_TYPE,
    position=TWO_DECIMAL_TYPE,
    clicks=COUNT_TYPE,
    impressions=COUNT_TYPE,
)


def outcome_status(error: Column, position: Column) -> Column:
    """Return the status: ``error``, ``ok`` or ``no_data``, in that order of precedence."""
    return (
        F.when(error.isNotNull(), "error")
        .when(position.isNotNull(), "ok")
        .otherwise("no_data")
    )


def check_keywords(
    config: DataFrame,
    facts: DataFrame,
    runs: DataFrame,
    errors: DataFrame | None = None,
) -> DataFrame:
    """Return the outcome of every watchlist entry for each run in ``runs``.

    ``errors`` lists failed lookups. If a lookup has several messages, the minimum is kept.

    Untracked series are filtered out at the scan. Each series' metrics and errors are collected
    into maps with at most one element per run, partitioned by the key used to join the entries.
    Metrics are therefore shuffled at most twice, before the entries are cross joined with the runs.
    """
    runs, run_dates = prepare_runs_for_join(runs)
    metrics = with_position_and_ctr(
        period_sums(prefilter_tracked(facts, config), run_dates)
    )
    messages = _collect_series_map(
        _get_failed_lookups(errors, runs), "run_id", F.col("error"), "messages"
    )
    if len(run_dates) == 1:
        single_date_map = F.create_map("run_date", F.struct(*METRICS)).alias("figures")
        enriched = _join_series_maps(
            entries(config), metrics.select(*SERIES_KEY, single_date_map), messages
        )
    else:
        metrics = _collect_series_map(
            metrics, "run_date", F.struct(*METRICS), "figures"
        )
        regular_entries, skewed_entries = split_large_groups(
            entries(config), SERIES_SORT_KEY
        )
        enriched = regular_entries.join(metrics, SERIES_SORT_KEY, "left")
        enriched = enriched.join(messages, SERIES_SORT_KEY, "left")
        if skewed_entries is not None:
            enriched = enriched.unionByName(
                _join_series_maps(skewed_entries, metrics, messages)
            )
    lookups = cross_join_runs(enriched, runs, run_dates)

    error = F.try_element_at("messages", "run_id")
    run_metrics = F.when(error.isNull(), F.try_element_at("figures", "run_date"))
    outcomes = lookups.withColumns({"error": error, "found": run_metrics}).select(
        "*",
        "found.*",
        outcome_status(F.col("error"), F.col("found.position")).alias("status"),
        period_start("run_date").alias("period_start"),
        period_end("run_date").alias("period_end"),
    )
    return outcomes.select(OUTCOMES.names)


def with_data(outcomes: DataFrame) -> DataFrame:
    """Return the ``ok`` outcomes, which are the ones saved to a snapshot or the history."""
    return outcomes.filter(F.col("status") == "ok")


def outcome_counts() -> list[Column]:
    """Return aggregates for ``with_data``, ``no_data``, ``errors`` and their sum ``total_checked``."""
    status = F.col("status")
    return [
        F.count_if(status == "ok").alias("with_data"),
        F.count_if(status == "no_data").alias("no_data"),
        F.count_if(status == "error").alias("errors"),
        F.count("*").alias("total_checked"),
    ]


def misses(outcomes: DataFrame) -> DataFrame:
    """Return failed entries with their error messages, followed by entries with no data."""
    unsuccessful = outcomes.filter(F.col("status") != "ok")
    return unsuccessful.select(
        *ENTRY, *SERIES_KEY, "volume", "status", "error"
    ).orderBy("status", *ENTRY)


def run_summary(
    config: DataFrame,
    facts: DataFrame,
    runs: DataFrame,
    errors: DataFrame | None = None,
) -> DataFrame:
    """Add the ``outcome_counts`` of ``check_keywords`` to ``runs`` without building outcome rows.

    Each series is weighted by its number of entries. Entries with facts are counted per run date
    and failed entries per run. The remaining counts are derived by subtraction.
    """
    prepared_runs, run_dates = prepare_runs_for_join(runs)
    entry_counts = (
        entries(config).groupBy(SERIES_SORT_KEY).agg(F.count("*").alias("entries"))
    )
    series_with_facts = aggregate_by_period(
        prefilter_tracked(facts, config),
        run_dates,
        lambda df: df.select(*SERIES_SORT_KEY, "run_date").distinct(),
    ).withColumn("seen", F.lit(1))
    matched_by_date = series_with_facts.join(entry_counts, SERIES_SORT_KEY).groupBy(
        "run_date"
    )
    errors_by_run = (
        _get_failed_lookups(errors, prepared_runs)
        .join(series_with_facts, [*SERIES_SORT_KEY, "run_date"], "left")
        .join(entry_counts, SERIES_SORT_KEY)
        .groupBy("run_id")
        .agg(
            F.sum("entries").alias("errors"),
            F.sum(F.expr("entries * seen")).alias("spoiled"),
        )
    )
    runs_with_counts = runs.join(
        matched_by_date.agg(F.sum("entries").alias("found")), "run_date", "left"
    )
    total = F.zeroifnull(stores(config).agg(F.sum("keyword_count")).scalar())
    ok_count = F.zeroifnull("found") - F.zeroifnull("spoiled")
    error_count = F.zeroifnull("errors")
    return runs_with_counts.join(errors_by_run, "run_id", "left").select(
        *runs.columns,
        ok_count.alias("with_data"),
        (total - ok_count - error_count).alias("no_data"),
        error_count.alias("errors"),
        total.alias("total_checked"),
    )


def finish_run(
    config: DataFrame, facts: DataFrame, run: DataFrame, responses: DataFrame
) -> DataFrame:
    """Complete an interrupted ``run``, returning one result per tracked series.

    Series that already have a successful response in the run reuse the latest one (``source`` is
    ``stored``). Series with no lookups, or only failed ones, are computed from the facts
    (``fresh``).
    """
    run, run_dates = prepare_runs_for_join(run)
    result_columns = ["status", "position", "clicks", "impressions"]
    latest_result = F.max_by(
        F.struct(*result_columns), F.struct("checked_at", "lookup_id")
    )
    existing_results = (
        get_lookup_outcomes(responses.join(run, "run_id", "left_semi"))
        .filter(F.col("status") != "error")
        .groupBy(SERIES_KEY)
        .agg(latest_result.alias("answer"))
    )
    tracked = stage_as_parquet(
        get_tracked_series(config).join(existing_results, SERIES_KEY, "left")
    )
    has_result = F.col("answer").isNotNull()
    stored = tracked.filter(has_result).select(
        *SERIES_KEY, F.lit("stored").alias("source"), "answer.*"
    )

    missing = tracked.filter(~has_result).select(SERIES_KEY)
    sums = period_sums(prefilter_tracked(facts, config), run_dates)
    fresh = missing.join(with_position_and_ctr(sums), SERIES_KEY, "left").withColumns(
        {
            "source": F.lit("fresh"),
            "status": outcome_status(F.lit(None), F.col("position")),
        }
    )
    return stored.unionByName(fresh.select(stored.columns))


def lookup_failures(errors: DataFrame, runs: DataFrame) -> DataFrame:
    """Count failed lookups per store and status code. A 403 means no access to the site.

    ``ongoing`` is true if the failure also occurred in the latest run.
    """
    runs, _ = prepare_runs_for_join(runs)
    status_code = F.nullif(
        F.regexp_extract("error", r"\Astatus ([0-9]{3}):", 1), F.lit("")
    )
    failures = errors.select(
        "run_id", *SERIES_KEY, F.coalesce(status_code, F.lit("other")).alias("code")
    )
    counts_by_run = failures.distinct().groupBy("domain", "code", "run_id").count()
    is_newest = F.col("run_id") == newest_run(runs).select("run_id").scalar()
    return (
        counts_by_run.join(runs.withColumn("is_newest", is_newest), "run_id")
        .groupBy("domain", "code")
        .agg(
            F.sum("count").alias("failed_lookups"),
            F.count("*").alias("run_count"),
            F.min("run_date").alias("first_date"),
            F.max("run_date").alias("last_date"),
            F.bool_or("is_newest").alias("ongoing"),
        )
    )


def _get_failed_lookups(errors: DataFrame | None, runs: DataFrame) -> DataFrame:
    """Return one row per failed lookup in ``runs``, with its ``run_date`` and minimum message."""
    if errors is None:
        errors = create_empty_df(runs.sparkSession, FETCH_ERRORS_SCHEMA)
    run_errors = errors.join(runs.select("run_id", "run_date"), "run_id")
    return run_errors.groupBy(*SERIES_SORT_KEY, "run_date", "run_id").agg(
        F.min("error").alias("error")
    )


def _join_series_maps(
    watchlist_entries: DataFrame, metrics: DataFrame, messages: DataFrame
) -> DataFrame:
    """Join entries to their series' metric and error maps, allowing skewed series to be split."""
    with_metrics = join_lookup(watchlist_entries, metrics, SERIES_SORT_KEY, "left")
    return join_lookup(with_metrics, messages, SERIES_SORT_KEY, "left")


def _collect_series_map(
    df: DataFrame, key: str, value: Column, output_column: str
) -> DataFrame:
    """Return one row per series with a map from ``key`` to ``value`` in ``output_column``."""
    pairs = F.collect_list(F.struct(key, value))
    return df.groupBy(SERIES_SORT_KEY).agg(
        F.map_from_entries(pairs).alias(output_column)
    )
