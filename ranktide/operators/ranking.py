"""Ranking and row numbering that scale to groups of any size, including an entire report."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ranktide.operators.skew import join_lookup
from ranktide.operators.slices import (
    SLICE,
    SortOrder,
    cross_slice_window,
    within_slice_window,
    sliced,
    split_large_groups,
)
from ranktide.workspace import materialize

# Maximum number of distinct scores to rank in a single task and broadcast.
FEW_SCORES = 100_000


def with_rank(
    rows: DataFrame,
    scores: Sequence[Column],
    within: Sequence[str] = (),
    copies: str | None = None,
) -> DataFrame:
    """Add ``place``, the rank within each group by ascending ``scores``, with ties as in SQL ``RANK``.

    ``copies`` optionally names a weight column giving the number of times each row counts.

    Only distinct scores are ranked, so any number of rows may tie. Low-cardinality scores, such as
    two-decimal positions, are ranked in a single partition and broadcast. ``rows`` is read twice;
    checkpoint it first if it is expensive to compute.
    """
    score_cols = [f"_score_{index}" for index in range(len(scores))]
    scored = rows.withColumns(dict(zip(score_cols, scores)))
    tie_count = F.sum(copies) if copies else F.count("*")
    score_counts = materialize(
        scored.groupBy(*within, *score_cols).agg(tie_count.alias("_ties"))
    )
    running_count = F.sum("_ties").over(within_slice_window(score_cols, within))
    if score_counts.count() <= FEW_SCORES:
        single_slice = score_counts.coalesce(1).withColumn(
            SLICE, F.spark_partition_id()
        )
        cumulative = F.broadcast(single_slice.withColumn("_count", running_count))
    else:
        cumulative = _propagate_across_slices(
            sliced(score_counts, score_cols, within).withColumn(
                "_count", running_count
            ),
            within,
        )
    rank = F.col("_count") - F.col("_ties") + 1
    rank_lookup = cumulative.select(*within, *score_cols, rank.alias("place"))
    return join_lookup(scored, rank_lookup, [*within, *score_cols]).drop(*score_cols)


def with_row_number(
    rows: DataFrame,
    name: str,
    order: SortOrder,
    within: Sequence[str] = (),
    from_next_row: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add column ``name`` with the 1-based row number within each group, sorted by ``order``.

    ``from_next_row`` maps new column names to source columns read from the next row with ``lead``.
    """
    lead_cols = dict(from_next_row or {})

    def number_rows(df: DataFrame, window: WindowSpec) -> DataFrame:
        lead_exprs = {
            target: F.lead(source).over(window) for target, source in lead_cols.items()
        }
        return df.withColumns(
            {"_count": F.row_number().over(window).cast("long"), **lead_exprs}
        )

    def number_rows_in_slices(df: DataFrame) -> DataFrame:
        local = number_rows(
            sliced(df, order, within), within_slice_window(order, within)
        )
        return _propagate_across_slices(local, within, lead_cols)

    if not within:
        return number_rows_in_slices(rows).withColumnRenamed("_count", name)
    small_groups, large_groups = split_large_groups(rows, within)
    result = number_rows(small_groups, Window.partitionBy(*within).orderBy(*order))
    if large_groups is not None:
        result = result.unionByName(number_rows_in_slices(large_groups))
    return result.withColumnRenamed("_count", name)


def top_n_per_group(
    rows: DataFrame, count: int, order: SortOrder, within: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``count`` rows of each group, with the row number in ``place``.

    Spark applies the limit in each task before the shuffle, so group size does not matter.
    """
    if not within:
        rows = rows.orderBy(*order).limit(count)
    row_number = F.row_number().over(Window.partitionBy(*within).orderBy(*order))
    top_rows = rows.withColumn("place", row_number).filter(F.col("place") <= count)
    return top_rows.withColumn("place", F.col("place").cast("long"))


def _propagate_across_slices(
    local: DataFrame, within: Sequence[str], lead_cols: Mapping[str, str] | None = None
) -> DataFrame:
    """Propagate the running ``_count`` and lead values across slice boundaries."""
    lead_cols = lead_cols or {}
    local = materialize(local)
    slice_keys = [*within, SLICE]
    group_window = cross_slice_window(within)
    slice_stats = local.groupBy(slice_keys).agg(
        F.max("_count").alias("_size"),
        *[
            F.min_by(source, "_count").alias(f"_head_{target}")
            for target, source in lead_cols.items()
        ],
    )
    boundaries = slice_stats.withColumns(
        {
            "_before": F.sum("_size").over(group_window) - F.col("_size"),
            "_continues": F.lead(SLICE).over(group_window).isNotNull(),
            **{
                f"_head_{target}": F.lead(f"_head_{target}").over(group_window)
                for target in lead_cols
            },
        }
    ).filter((F.col("_before") > 0) | F.col("_continues"))

    # Only a slice's first and last groups can cross a boundary, so at most two rows per slice are broadcast.
    joined = join_lookup(local, F.broadcast(boundaries), slice_keys, "left")
    is_last_in_slice = F.col("_count") == F.col("_size")
    adjusted_cols = {
        target: F.when(is_last_in_slice, F.col(f"_head_{target}")).otherwise(
            F.col(target)
        )
        for target in lead_cols
    }
    adjusted_cols["_count"] = F.col("_count") + F.zeroifnull("_before")
    return joined.withColumns(adjusted_cols).select(local.columns).drop(SLICE)
