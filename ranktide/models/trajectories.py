"""Keyword clustering by position trajectory, such as rising, falling or flat.

A series' *trajectory* has one value per run date: its mean-centred log position, or 0 where it is
missing. Spark builds and partitions the trajectories; each task computes distances with numpy.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from ranktide.functions.decimals import truncated_quotient
from ranktide.functions.positions import log_position
from ranktide.operators.history import resolve_duplicates
from ranktide.operators.ranking import with_row_number
from ranktide.operators.runs import collect_distinct_dates, with_run_calendar
from ranktide.schemas import INDEX_TYPE, SERIES_KEY, build_schema
from ranktide.workspace import materialize

# Cluster centres are rounded to this many decimals so summation order does not affect the result.
CENTRE_DECIMALS = 11


def cluster_trajectories(
    rankings: DataFrame, num_clusters: int = 5, tolerance: float = 0.05
) -> DataFrame:
    """Return each series' ``cluster`` and its squared ``distance`` from the cluster centre.

    Runs k-means initialized with equal-sized groups ordered by trend, which Spark's estimator does
    not support. This initialization is deterministic and tends to number the clusters from
    improving to declining. Stops once the fraction of series to reassign is at most ``tolerance``.
    """
    run_dates = collect_distinct_dates(rankings)
    trajectories = _build_trajectories(
        with_run_calendar(resolve_duplicates(rankings), run_dates)
    )
    clustered = initial = materialize(
        _init_clusters_by_trend(trajectories, len(run_dates), num_clusters)
    )
    while True:
        assignment = _cluster_assignment(
            _compute_centres(clustered, num_clusters, len(run_dates))
        )
        scored = clustered.withColumn("fit", assignment)
        is_reassigned = (F.col("fit.nearest") != F.col("cluster")).cast("int")
        if scored.agg(F.zeroifnull(F.avg(is_reassigned))).first()[0] <= tolerance:
            num_checks = F.size("runs").cast("long").alias("checks")
            return scored.select(*SERIES_KEY, num_checks, "cluster", "fit.distance")
        # Trajectories are materialized once; each iteration reassigns them from the last centres.
        clustered = initial.withColumn("cluster", assignment["nearest"])


def _build_trajectories(positions: DataFrame) -> DataFrame:
    """Build a sparse trajectory per series: the ``runs`` it appears in and their ``values``."""
    # One point per run date, sorted so that sums do not depend on input row order.
    points = F.sort_array(
        F.collect_list(F.struct("run_no", log_position().alias("level")))
    )
    return (
        positions.groupBy(SERIES_KEY)
        .agg(points.alias("points"))
        .withColumn("mean", _array_sum(F.col("points.level")) / F.size("points"))
        .select(
            *SERIES_KEY,
            F.col("points.run_no").alias("runs"),
            F.transform("points.level", lambda log_pos: log_pos - F.col("mean")).alias(
                "values"
            ),
        )
    )


def _init_clusters_by_trend(
    trajectories: DataFrame, num_runs: int, num_clusters: int
) -> DataFrame:
    """Assign equal-sized clusters, ordered by each trajectory's sum over the second half of runs."""
    second_half = F.zip_with(
        "runs", "values", lambda run, value: F.when(run >= num_runs // 2, value)
    )
    trends = materialize(
        trajectories.withColumn("trend", _array_sum(F.array_compact(second_half)))
    )
    cluster = truncated_quotient(
        (F.col("number") - 1) * num_clusters, F.lit(trends.count())
    )
    numbered = with_row_number(trends, "number", ["trend", *SERIES_KEY])
    return numbered.select(
        *trajectories.columns, cluster.cast(INDEX_TYPE).alias("cluster")
    )


def _compute_centres(
    clustered: DataFrame, num_clusters: int, num_runs: int
) -> np.ndarray:
    """Compute each cluster's mean trajectory from per-run sums. Empty clusters get NaN."""
    sums = (
        clustered.select(
            "cluster", F.posexplode(F.arrays_zip("runs", "values")).alias("index", "at")
        )
        .groupBy("cluster", "at.runs")
        .agg(F.sum("at.values"), F.count_if(F.col("index") == 0))
    )
    totals = np.zeros((num_clusters, num_runs))
    sizes = np.zeros((num_clusters, 1))
    for cluster, run, total, num_new_series in sums.collect():
        totals[cluster, run] = total
        sizes[cluster] += num_new_series
    return (totals / np.where(sizes > 0, sizes, np.nan)).round(CENTRE_DECIMALS)


def _cluster_assignment(centres: np.ndarray) -> Column:
    """Return a struct of the squared ``distance`` to the current centre and ``nearest`` cluster."""

    @F.pandas_udf(build_schema(distance=DoubleType(), nearest=INDEX_TYPE))
    def assign_cluster(
        runs: pd.Series, values: pd.Series, cluster: pd.Series
    ) -> pd.DataFrame:
        rows = np.arange(len(runs))
        vectors = np.zeros((len(runs), centres.shape[1]))
        observed_indices = rows.repeat(runs.map(len)), np.concatenate(runs.to_numpy())
        vectors[observed_indices] = np.concatenate(values.to_numpy())
        distances = np.stack(
            [np.square(vectors - centre).sum(axis=1) for centre in centres], axis=1
        )
        current_distance = distances[rows, cluster]
        # Reassign only on a strict improvement, so ties cannot cause an infinite loop.
        has_closer_centre = np.nanmin(distances, axis=1) < current_distance - 1e-12
        nearest = np.where(has_closer_centre, np.nanargmin(distances, axis=1), cluster)
        return pd.DataFrame({"distance": current_distance, "nearest": nearest})

    return assign_cluster("runs", "values", "cluster")


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
