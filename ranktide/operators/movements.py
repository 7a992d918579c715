"""Compute position changes from each series' latest checks.

History rows with the same series and ``checked_at`` form one *check*, using their minimum position.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ranktide.functions.positions import change_status, position_delta
from ranktide.operators.ranking import top_n_per_group
from ranktide.schemas import (
    POSITION_TYPE,
    SERIES_KEY,
    SERIES_SCHEMA,
    SERIES_SORT_KEY,
    TEXT_TYPE,
    TIMESTAMP_TYPE,
    TWO_DECIMAL_TYPE,
    build_schema,
)

CHECKS = build_schema(SERIES_SCHEMA, checked_at=TIMESTAMP_TYPE, position=POSITION_TYPE)
CURRENT_POSITIONS = build_schema(
    CHECKS,
    previous_position=POSITION_TYPE,
    change=TWO_DECIMAL_TYPE,
    status=TEXT_TYPE,
    previous_at=TIMESTAMP_TYPE,
)


def distinct_checks(rankings: DataFrame) -> DataFrame:
    """Deduplicate by series and ``checked_at``, keeping the minimum position."""
    return rankings.groupBy(*SERIES_KEY, "checked_at").agg(
        F.min("position").alias("position")
    )


def current_positions(rankings: DataFrame) -> DataFrame:
    """Compare each series' latest check with its previous check, made at ``previous_at``."""
    latest_two_checks = top_n_per_group(
        distinct_checks(rankings), 2, [F.desc("checked_at")], SERIES_SORT_KEY
    )

    def get_value_at_rank(rank: int, column: str) -> Column:
        return F.max(F.when(F.col("place") == rank, F.col(column)))

    position = get_value_at_rank(1, "position")
    previous_position = get_value_at_rank(2, "position")
    return latest_two_checks.groupBy(SERIES_KEY).agg(
        get_value_at_rank(1, "checked_at").alias("checked_at"),
        position.alias("position"),
        previous_position.alias("previous_position"),
        position_delta(previous_position, position)
        .cast(TWO_DECIMAL_TYPE)
        .alias("change"),
        change_status(previous_position, position).alias("status"),
        get_value_at_rank(2, "checked_at").alias("previous_at"),
    )


def checks_from_positions(positions: DataFrame) -> DataFrame:
    """Unpivot each ``current_positions`` row into the one or two checks needed to update it."""
    checks = F.array(
        F.struct("checked_at", "position"),
        F.struct(
            F.col("previous_at").alias("checked_at"),
            F.col("previous_position").alias("position"),
        ),
    )
    return positions.select(*SERIES_KEY, F.inline(checks)).filter(
        F.col("checked_at").isNotNull()
    )
