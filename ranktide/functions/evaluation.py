"""Avoid repeated evaluation of expensive expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Evaluate ``expr`` once per row, however many downstream filters and columns reference it.

    Predicate pushdown inlines projected expressions into the filter, which would parse a line once
    per condition. The optimiser does not push filters through ``explode``.
    """
    return F.explode(F.array(expr))
