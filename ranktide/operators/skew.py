"""Skew-tolerant joins, aggregations and sorts that stay parallel on hot keys."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows per side in one tile of a many-to-many join, giving about a million pairs per tile.
TILE_ROWS = 1000

# Target number of rows per task in ``aggregate_by_key``.
TASK_ROWS = 500_000

# Number of hash buckets used to detect hot keys, regardless of key cardinality.
KEY_BUCKETS = 4096


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed ``rows`` to a ``lookup`` with at most one row per key.

    Adaptive query execution (AQE) broadcasts the lookup if it is small and otherwise splits skewed
    partitions of ``rows``. Splitting requires both sides to read directly from a shuffle, which
    would not hold for a lookup just aggregated on the same keys. Null-safe equality hashes
    differently, forcing a separate shuffle for the lookup.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return rows.join(lookup.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def aggregate_by_key(
    rows: DataFrame, keys: Sequence[str], agg_func: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``agg_func``, a high-cardinality aggregation whose groups never span multiple keys.

    By default, Spark would hold the partial aggregates of a whole input split in one task and
    reshuffle them for each grouping. Instead, rows are repartitioned by key once, with a partition
    count based on the row count, so grouping needs no further shuffle. Only hot keys, which would
    overload a task, are still aggregated before the shuffle. Rows are counted first, so ``rows``
    is read more than once.
    """
    bucket = F.pmod(F.xxhash64(*keys), F.lit(KEY_BUCKETS))
    bucket_sizes = dict(rows.groupBy(bucket).count().collect())
    skew_threshold = TASK_ROWS + sum(bucket_sizes.values()) / KEY_BUCKETS
    hot_buckets = [
        bucket_id for bucket_id, size in bucket_sizes.items() if size > skew_threshold
    ]
    num_partitions = math.ceil(
        sum(size for size in bucket_sizes.values() if size <= skew_threshold)
        / TASK_ROWS
    )

    non_skewed = rows.filter(~bucket.isin(hot_buckets)) if hot_buckets else rows
    # Let AQE choose the partition count when there are too few rows to keep every core busy.
    is_large = num_partitions > rows.sparkSession.sparkContext.defaultParallelism
    aggregated = agg_func(
        non_skewed.repartition(num_partitions, *keys)
        if is_large
        else non_skewed.repartition(*keys)
    )
    return (
        aggregated.unionByName(agg_func(rows.filter(bucket.isin(hot_buckets))))
        if hot_buckets
        else aggregated
    )


def sort_skewed_rows(rows: DataFrame, *order: Column | str) -> DataFrame:
    """Sort like ``orderBy``, but allow rows with equal sort keys to span several partitions.

    The source partition ID is the final tiebreaker. Unlike a random salt, it stays the same when
    a task is retried.
    """
    tagged = rows.withColumn("_origin", F.spark_partition_id())
    return tagged.orderBy(*order, "_origin").drop("_origin")


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Run a salted many-to-many inner join, for results that require every matching pair.

    Each key's rows are salted into buckets (strips) on both sides, and each pair of buckets (a
    tile) is joined independently. Most keys have one tile; a hot key is spread across the cluster.
    The salt is a hash of all columns, so include a column that distinguishes duplicate rows.
    """
    keys = list(keys)
    tile_keys = [*keys, "_left_strip", "_right_strip"]
    # Set explicitly: AQE would coalesce partitions by input size, but the output is much larger.
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def count_salt_buckets(rows: DataFrame, side: str) -> DataFrame:
        return rows.groupBy(keys).agg(
            F.ceil(F.count("*") / tile_rows).alias(f"_{side}_strips")
        )

    bucket_counts = count_salt_buckets(left, "left").join(
        count_salt_buckets(right, "right"), keys
    )

    def salt_and_replicate(rows: DataFrame, side: str, other_side: str) -> DataFrame:
        salt = F.pmod(F.xxhash64(*rows.columns), f"_{side}_strips") + 1
        other_salts = F.sequence(F.lit(1), f"_{other_side}_strips")
        return (
            join_lookup(rows, bucket_counts, keys)
            .select(
                *rows.columns,
                salt.alias(f"_{side}_strip"),
                F.explode(other_salts).alias(f"_{other_side}_strip"),
            )
            .repartition(num_partitions, *tile_keys)
        )

    pairs = salt_and_replicate(left, "left", "right").join(
        salt_and_replicate(right, "right", "left").hint("merge"), tile_keys
    )
    return pairs.drop("_left_strip", "_right_strip")


def tiled_self_join(
    rows: DataFrame, keys: Sequence[str], member: Column, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return all pairs ``first < second`` of distinct ``member`` values with the same ``keys``.

    Salts like ``tiled_join``, but only builds the tiles on or above the diagonal.
    """
    tile_keys = [*keys, "_low_strip", "_high_strip"]
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_counts = rows.groupBy(*keys).count().filter(F.col("count") > 1)
    num_buckets = F.ceil(F.col("count") / tile_rows)
    salt = F.col("_strip")
    other_salt = F.col("_other_strip")
    salted = (
        join_lookup(rows, key_counts, keys)
        .select(
            *keys,
            member.alias("_member"),
            (F.pmod(F.xxhash64(member), num_buckets) + 1).alias("_strip"),
            F.explode(F.sequence(F.lit(1), num_buckets)).alias("_other_strip"),
        )
        .withColumns(
            {
                "_low_strip": F.least(salt, other_salt),
                "_high_strip": F.greatest(salt, other_salt),
            }
        )
        .repartition(num_partitions, *tile_keys)
    )
    low_side = salted.filter(salt <= other_salt).select(
        *tile_keys, F.col("_member").alias("_low")
    )
    high_side = salted.filter(salt >= other_salt).select(
        *tile_keys, F.col("_member").alias("_high")
    )
    is_canonical_pair = (F.col("_low_strip") < F.col("_high_strip")) | (
        F.col("_low") < F.col("_high")
    )
    pair_cols = F.least("_low", "_high").alias("first"), F.greatest(
        "_low", "_high"
    ).alias("second")
    return (
        low_side.join(high_side.hint("merge"), tile_keys)
        .filter(is_canonical_pair)
        .select(*keys, *pair_cols)
    )
