"""Alerts for series that have drifted from their *baseline*, the last reported position.

Comparing against the last report rather than the last check detects slow trends and suppresses
jitter. It also makes each step depend on the previous result, which window functions cannot
express. Spark sorts the checks and each task scans its partition with vectorized operations. A
*level* is a position in integer hundredths.
"""

import math
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from ranktide.functions.decimals import to_hundredths
from ranktide.functions.positions import position_delta
from ranktide.operators.movements import distinct_checks
from ranktide.operators.slices import SLICE, sliced, split_large_groups
from ranktide.schemas import (
    COUNT_TYPE,
    POSITION_TYPE,
    SERIES_SCHEMA,
    SERIES_SORT_KEY,
    TIMESTAMP_TYPE,
    TWO_DECIMAL_TYPE,
    build_schema,
)
from ranktide.workspace import materialize

ALERT_THRESHOLD = 3

ALERTS = build_schema(
    SERIES_SCHEMA,
    checked_at=TIMESTAMP_TYPE,
    baseline=POSITION_TYPE,
    position=POSITION_TYPE,
    change=TWO_DECIMAL_TYPE,
)

# Identifies a segment, which is scanned as a unit: a whole series, or one slice of a very long one.
_SEGMENT_KEY = [*SERIES_SORT_KEY, SLICE]


def move_alerts(
    rankings: DataFrame, min_drift: Decimal | int = ALERT_THRESHOLD
) -> DataFrame:
    """Return the checks at least ``min_drift`` positions away from their series' ``baseline``."""
    return filter_alerts(baseline_changes(rankings, min_drift))


def filter_alerts(changes: DataFrame) -> DataFrame:
    """Drop each series' first check, which raises no alert, from ``baseline_changes`` output."""
    return changes.where(F.col("baseline").isNotNull())


def baseline_changes(
    rankings: DataFrame, min_drift: Decimal | int = ALERT_THRESHOLD
) -> DataFrame:
    """Return the checks that set a series' baseline, with the previous ``baseline``, if any."""
    threshold = math.ceil(min_drift * 100)

    def prepare_checks(df: DataFrame) -> DataFrame:
        return distinct_checks(df).withColumn("level", to_hundredths("position"))

    short_series, long_series = split_large_groups(rankings, SERIES_SORT_KEY)
    segments = prepare_checks(short_series).withColumn(SLICE, F.lit(0))
    if long_series is not None:
        slices = materialize(
            sliced(prepare_checks(long_series), ["checked_at"], SERIES_SORT_KEY)
        )
        # Seed each segment with its inherited baseline, as a row whose null timestamp sorts first.
        seed_rows = _propagate_baselines(slices, threshold).withColumnRenamed(
            "inherited", "level"
        )
        segments = segments.unionByName(slices).unionByName(
            seed_rows, allowMissingColumns=True
        )

    baseline = (F.col("replaced") * F.lit(Decimal("0.01"))).cast(POSITION_TYPE)
    changes = _scan_baseline_changes(segments, threshold).withColumns(
        {"baseline": baseline, "change": position_delta(baseline, F.col("position"))}
    )
    return changes.where(F.col("checked_at").isNotNull()).select(ALERTS.names)


def _scan_baseline_changes(segments: DataFrame, threshold: int) -> DataFrame:
    """Return the checks that set a baseline, with the previous baseline level in ``replaced``.

    Each task holds only one Arrow batch and the baseline carried over from the previous batch.
    """

    def find_baseline_indices(levels: np.ndarray, is_start: np.ndarray) -> np.ndarray:
        """Return the row indices of successive baselines, starting at 0, using binary lifting."""
        end = len(levels)
        # Build sparse tables of the min and max over the 1, 2, 4, ... rows starting at each row.
        # Segment starts use -inf so that they always reset the baseline.
        mins = [np.append(np.where(is_start, -np.inf, levels), -np.inf)]
        maxes = [np.append(levels, np.inf)]
        for power in range(end.bit_length() - 1):
            shifted = np.minimum(np.arange(end + 1) + (1 << power), end)
            mins.append(np.minimum(mins[-1], mins[-1][shifted]))
            maxes.append(np.maximum(maxes[-1], maxes[-1][shifted]))
        # For each row, find the next row that would replace it as the baseline.
        successor = np.arange(1, end + 1)
        for power, (low, high) in reversed(list(enumerate(zip(mins, maxes)))):
            in_range = (
                np.maximum(levels - low[successor], high[successor] - levels)
                < threshold
            )
            successor += in_range << power
        indices = np.zeros(1, int)
        jump_table = np.append(successor, end)
        while indices[-1] < end:
            indices = np.append(indices, jump_table[indices])
            jump_table = jump_table[jump_table]
        return indices[indices < end]

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        baseline = 0
        for batch in batches:
            levels = np.append(baseline, batch["level"].to_numpy())
            is_start = np.append(True, batch["opens"].to_numpy(zero_copy_only=False))
            indices = find_baseline_indices(levels, is_start)
            prev_baselines = pa.array(levels[indices[:-1]], mask=is_start[indices[1:]])
            yield batch.take(indices[1:] - 1).append_column("replaced", prev_baselines)
            baseline = levels[indices[-1]]

    is_segment_start = (
        F.row_number().over(Window.partitionBy(_SEGMENT_KEY).orderBy("checked_at")) == 1
    )
    sorted_df = segments.withColumn("opens", is_segment_start).sortWithinPartitions(
        *_SEGMENT_KEY, "checked_at"
    )
    return sorted_df.mapInArrow(
        scan_partition, build_schema(sorted_df.schema, replaced=COUNT_TYPE)
    )


def _propagate_baselines(segments: DataFrame, threshold: int) -> DataFrame:
    """Compute the ``inherited`` baseline for every segment except the first of each series.

    An incoming baseline too far from a segment's first level is replaced immediately, so only a few
    hundred candidates matter. Each segment computes the final baseline for every candidate, with
    segments running in parallel. Chaining a series' segments then takes one lookup per segment.
    """

    def build_transition_table(segment: pd.DataFrame) -> pd.DataFrame:
        levels = segment.sort_values("checked_at")["level"].tolist()
        baselines = np.arange(levels[0] - threshold + 1, levels[0] + threshold)
        min_baseline = baselines[0]
        max_baseline = baselines[-1]
        for level in levels:
            if level - min_baseline >= threshold or max_baseline - level >= threshold:
                baselines[np.abs(baselines - level) >= threshold] = level
                min_baseline = int(baselines.min())
                max_baseline = int(baselines.max())
        return (
            segment[_SEGMENT_KEY]
            .head(1)
            .assign(first_level=levels[0], endings=[baselines])
        )

    def chain_segments(transitions: pd.DataFrame) -> pd.DataFrame:
        transitions = transitions.sort_values(SLICE)
        baselines = [transitions["first_level"].iloc[0]]
        for first_level, final_baselines in zip(
            transitions["first_level"], transitions["endings"]
        ):
            offset = baselines[-1] - first_level
            baselines.append(
                final_baselines[
                    threshold - 1 + (offset if abs(offset) < threshold else 0)
                ]
            )
        return transitions[_SEGMENT_KEY].assign(inherited=baselines[:-1]).iloc[1:]

    key_schema = segments.select(_SEGMENT_KEY).schema
    transitions = segments.groupBy(_SEGMENT_KEY).applyInPandas(
        build_transition_table,
        build_schema(key_schema, first_level=COUNT_TYPE, endings=ArrayType(COUNT_TYPE)),
    )
    return transitions.groupBy(SERIES_SORT_KEY).applyInPandas(
        chain_segments, build_schema(key_schema, inherited=COUNT_TYPE)
    )
