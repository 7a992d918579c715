"""Expressions for position changes. Lower positions are better; null means "not ranking"."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TOP_THREE = 3
TOP_TEN = 10

# By default, changes of less than one position are treated as noise.
MIN_CHANGE = 1


def position_delta(old: Column, new: Column) -> Column:
    """Return the position change: positive for an improvement, negative for a decline."""
    return old - new


def change_status(old: Column, new: Column, missing: str = "gone") -> Column:
    """Classify a position change as ``new``, ``improved``, ``declined`` or ``unchanged``.

    Returns the ``missing`` label if only the new position is null.
    """
    return (
        F.when(old.isNull(), "new")
        .when(new.isNull(), missing)
        .when(new < old, "improved")
        .when(new > old, "declined")
        .otherwise("unchanged")
    )


def position_band(position: Column) -> Column:
    """Bucket a position into ``top3``, ``top10``, ``beyond`` or ``absent``."""
    return (
        F.when(position.isNull(), "absent")
        .when(position <= TOP_THREE, "top3")
        .when(position <= TOP_TEN, "top10")
        .otherwise("beyond")
    )


def log_position(position: Column | str = "position") -> Column:
    """Log-transform a position so that a change from 2 to 4 equals one from 20 to 40."""
    return F.log(F.greatest(position, F.lit(1)).cast("double"))
