"""Compare two snapshots using keyword text as the only join key, ignoring store and country.

A keyword with m old and n new records produces m * n pairs. Only ``compare_by_keyword`` builds
those pairs, because it returns them. The other operators run in time linear in their input.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ranktide.functions.positions import change_status, position_delta
from ranktide.operators.ranking import with_rank
from ranktide.operators.skew import join_lookup, sort_skewed_rows, tiled_join
from ranktide.workspace import materialize

# Display order of the status sections.
SECTIONS = ("improved", "declined", "unchanged", "new", "lost")

# Maximum number of records one row can represent. Limits a task's growth when rows are exploded.
BUNDLE_SIZE = 16


def compare_by_keyword(
    old: DataFrame, new: DataFrame, in_order: bool = True
) -> DataFrame:
    """Return all pairs and unmatched records, with their rank (``place``) within each ``status``.

    Position changes are ranked by magnitude, descending, and other sections by keyword. Pairs are
    never materialized: one pass counts them and another ranks them. They are shuffled only if
    ``in_order`` is set. Identical records are grouped into bundles and exploded in the last step.
    """
    bundles = materialize(_group_identical_records(_union_snapshots(old, new)))

    def select_side(name: str) -> DataFrame:
        side_bundles = bundles.filter(F.col("side") == name).select(
            "keyword", "position", "size", "bundle"
        )
        return side_bundles.toDF(
            "keyword", f"{name}_pos", f"{name}_size", f"{name}_bundle"
        )

    before = select_side("old")
    after = select_side("new")
    old_pos = F.col("old_pos")
    new_pos = F.col("new_pos")
    changes = (
        tiled_join(before, after, ["keyword"])
        .unionByName(_anti_join_on_keyword(after, before), allowMissingColumns=True)
        .unionByName(_anti_join_on_keyword(before, after), allowMissingColumns=True)
        .fillna(1, ["old_size", "new_size"])
        .select(
            "keyword",
            change_status(old_pos, new_pos, missing="lost").alias("status"),
            old_pos,
            new_pos,
            position_delta(old_pos, new_pos).alias("change"),
            (F.col("old_size") * F.col("new_size")).alias("copies"),
        )
    )
    abs_change = F.zeroifnull(F.abs("change"))
    order = [-abs_change, F.when(abs_change == 0, F.col("keyword"))]
    ranked = with_rank(changes, order, within=["status"], copies="copies")
    if in_order:
        section_index = F.array_position(F.lit(list(SECTIONS)), F.col("status"))
        ranked = sort_skewed_rows(
            ranked, section_index, "place", "keyword", old_pos, new_pos
        )
    return _replicate_rows(ranked, "copies")


def new_by_keyword(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return ``keyword, position`` for records whose keyword is only in ``new``, sorted by keyword."""
    unmatched = _anti_join_on_keyword(
        _group_identical_records(new.select("keyword", "position")), old
    )
    return _replicate_rows(
        sort_skewed_rows(unmatched, "keyword", "position").drop("bundle"), "size"
    )


def lost_by_keyword(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return ``keyword, position`` for records whose keyword is only in ``old``, sorted by keyword."""
    return new_by_keyword(new, old)


def compare_summary(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return one row with the row count of each section, without building the pairs.

    Records are counted per keyword and position. New records at a given position have declined
    relative to all old records at lower positions, which are counted with a running total. The
    window holds one row per distinct two-decimal position, regardless of the keyword's row count.
    """
    side = F.col("side")
    old_count = F.col("olds")
    new_count = F.col("news")
    position_counts = (
        _union_snapshots(old, new)
        .groupBy("keyword", "position")
        .agg(
            F.count_if(side == "old").alias("olds"),
            F.count_if(side == "new").alias("news"),
        )
    )
    keyword_window = Window.partitionBy("keyword")
    totals = position_counts.withColumns(
        {
            "olds_up_to_here": F.sum(old_count).over(
                keyword_window.orderBy("position")
            ),
            "all_olds": F.sum(old_count).over(keyword_window),
            "all_news": F.sum(new_count).over(keyword_window),
        }
    )
    counts = {
        "improved": new_count * (F.col("all_olds") - F.col("olds_up_to_here")),
        "declined": new_count * (F.col("olds_up_to_here") - old_count),
        "unchanged": new_count * old_count,
        "new_keywords": F.when(F.col("all_olds") == 0, new_count),
        "lost_keywords": F.when(F.col("all_news") == 0, old_count),
    }
    return totals.agg(
        *[F.zeroifnull(F.sum(count)).alias(name) for name, count in counts.items()]
    )


def _union_snapshots(old: DataFrame, new: DataFrame) -> DataFrame:
    def tag_side(records: DataFrame, side: str) -> DataFrame:
        return records.select("keyword", "position", F.lit(side).alias("side"))

    return tag_side(old, "old").unionByName(tag_side(new, "new"))


def _group_identical_records(records: DataFrame) -> DataFrame:
    """Group identical records per input partition into bundles with a ``size`` and ``bundle`` ID."""
    count, offset = F.col("count"), F.col("first")
    return (
        records.withColumn("origin", F.spark_partition_id())
        .groupBy(*records.columns, "origin")
        .count()
        .withColumn(
            "first", F.explode(F.sequence(F.lit(0), count - 1, F.lit(BUNDLE_SIZE)))
        )
        .select(
            *records.columns,
            F.least(count - offset, F.lit(BUNDLE_SIZE)).alias("size"),
            F.xxhash64("origin", offset).alias("bundle"),
        )
    )


def _replicate_rows(rows: DataFrame, copies: str) -> DataFrame:
    """Repeat each row by the count in the column named by ``copies``, preserving row order."""
    return rows.withColumn(copies, F.explode(F.sequence(F.lit(1), copies))).drop(copies)


def _anti_join_on_keyword(left: DataFrame, right: DataFrame) -> DataFrame:
    return join_lookup(
        left, right.select("keyword").distinct(), ["keyword"], "left_anti"
    )
