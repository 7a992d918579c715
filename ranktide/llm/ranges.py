"""Range partitioning on a numeric value, so ordered operations need not run in a single task.

Boundaries are computed up front, making a row's range a pure function of its value. The assignment
is therefore consistent across passes over the table and task retries, without a checkpoint.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ranktide.llm.expressions import complex_literal

# Rows sampled per boundary, enough to balance range sizes to within 10%.
SAMPLES_PER_BOUNDARY = 100


def compute_range_boundaries(df: DataFrame, value: Column) -> list[float]:
    """Return ascending boundaries that split ``df`` into one ``value`` range per shuffle partition.

    As in Spark's own sort, they are estimated from a sample and only affect which task gets a row.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    probabilities = complex_literal(
        [(i + 1) / num_partitions for i in range(num_partitions)], "array<double>"
    )
    quantiles = F.percentile_approx(
        value.cast("double"), probabilities, max(1000, 10 * num_partitions)
    )
    sample = df.sample(
        min(1.0, SAMPLES_PER_BOUNDARY * num_partitions / (df.count() or 1)), seed=0
    )
    return sorted(set((sample.agg(quantiles).first()[0] or [])[:-1]))


def range_index(value: Column, boundaries: list[float]) -> Column:
    """Count the ``boundaries`` at or below ``value`` using binary search. Null maps to 0."""
    boundary_array = complex_literal(boundaries, "array<double>")
    steps = [1 << power for power in reversed(range(len(boundaries).bit_length()))]

    def advance(index: Column, step: Column) -> Column:
        can_advance = F.get(boundary_array, index + step - 1) <= value.cast("double")
        return F.when(can_advance, index + step).otherwise(index)

    return F.aggregate(complex_literal(steps, "array<int>"), F.lit(0), advance)
