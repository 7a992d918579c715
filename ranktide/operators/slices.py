"""Window computations over groups too large for one task.

A window function sends each group to a single task. Large groups are instead range-partitioned
into consecutive *slices* of their sort order. Each slice is processed independently, then combined
with a small amount of state carried over from the preceding slices.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ranktide.operators.skew import join_lookup
from ranktide.workspace import materialize

SortOrder = Sequence[Column | str]

SLICE = "_slice"

# A group with more rows than this is sliced.
LARGE_GROUP = 20_000

# Maximum number of large-group keys to broadcast.
FEW_GROUPS = 100_000


def split_large_groups(
    rows: DataFrame, within: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``rows`` into small groups and large groups that need slicing (``None`` if absent).

    Groups are counted first, so ``rows`` is read more than once.
    """
    large_keys = materialize(
        rows.groupBy(*within).count().filter(F.col("count") > LARGE_GROUP)
    )
    num_large_groups = large_keys.count()
    if not num_large_groups:
        return rows, None
    if num_large_groups <= FEW_GROUPS:
        large_keys = F.broadcast(large_keys)
    return join_lookup(rows, large_keys, within, "left_anti"), join_lookup(
        rows, large_keys, within, "left_semi"
    )


def sliced(rows: DataFrame, order: SortOrder, within: Sequence[str]) -> DataFrame:
    """Range-partition ``rows`` and add a slice ID column.

    Range boundaries are sampled, so checkpoint the result before reusing it. As in
    ``sort_skewed_rows``, the source partition ID lets rows with equal sort keys span slices.
    """
    tagged = rows.withColumn("_origin", F.spark_partition_id())
    partitioned = tagged.repartitionByRange(*within, *order, "_origin").drop("_origin")
    return partitioned.withColumn(SLICE, F.spark_partition_id())


def within_slice_window(order: SortOrder, within: Sequence[str]) -> WindowSpec:
    """Return an ordered window partitioned by group and slice."""
    return Window.partitionBy(*within, SLICE).orderBy(*order)


def cross_slice_window(within: Sequence[str]) -> WindowSpec:
    """Return a window over each group's per-slice aggregates, ordered by slice."""
    return Window.partitionBy(*within).orderBy(SLICE)


def with_running_min(
    rows: DataFrame, name: str, value: Column, order: SortOrder, within: Sequence[str]
) -> DataFrame:
    """Add column ``name`` with the running minimum of ``value`` per group, sorted by ``order``."""

    def add_window_min(df: DataFrame, window: WindowSpec) -> DataFrame:
        cumulative_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return df.withColumn(name, F.min(value).over(cumulative_window))

    small_groups, large_groups = split_large_groups(rows, within)
    small_result = add_window_min(
        small_groups, Window.partitionBy(*within).orderBy(*order)
    )
    if large_groups is None:
        return small_result

    slice_keys = [*within, SLICE]
    local_mins = materialize(
        add_window_min(
            sliced(large_groups, order, within), within_slice_window(order, within)
        )
    )
    preceding_window = cross_slice_window(within).rowsBetween(
        Window.unboundedPreceding, -1
    )
    prefix_mins = local_mins.groupBy(slice_keys).agg(
        F.min(F.min(name)).over(preceding_window).alias("_carried")
    )
    # Only a slice's first group can start earlier, so the broadcast has at most one row per slice.
    joined = join_lookup(
        local_mins,
        F.broadcast(prefix_mins.dropna(subset="_carried")),
        slice_keys,
        "left",
    )
    large_result = joined.withColumn(name, F.least(name, "_carried"))
    return small_result.unionByName(large_result.select(small_result.columns))
