"""Mix corpus sources to target weights with systematic sampling, using only Spark SQL.

Each source gets a target word count, which sets the expected number of copies of its documents.
The cumulative sum of expected copies, starting at a random offset per source, assigns each document
an interval, and the document is sampled once per integer in that interval. Its copy count is
therefore the expected count rounded up or down. Sorting documents by size keeps each source's word
count within one document of its target.

Cumulative sums are computed per range partition and combined using partition offsets, so even the
largest source is spread across all tasks. Only document metadata is sorted: sorting the texts by
size would put the longest ones in a single task.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ranktide.llm.expressions import WORD, complex_literal, null_to_empty
from ranktide.llm.ranges import compute_range_boundaries, range_index
from ranktide.operators.ranking import with_row_number
from ranktide.operators.skew import join_lookup
from ranktide.workspace import delete_staged_tables, stage_as_parquet

# Expected copies are summed as fixed-point integers with this many fractional bits, so the sums
# are exact and independent of partitioning.
PLACES = 24

# Rows with equal values in these columns are duplicates of the same document.
DOCUMENT_KEY = ("doc_id", "source", "identity")


@dataclass(frozen=True)
class MixtureConfig:
    """Source weights and sampling limits for a corpus mixture.

    ``weights`` maps sources (including ``None``) to weights; unlisted sources are excluded. A
    sequence of weights is instead assigned round-robin to sources in code point order, nulls last.

    A total of ``budget`` times the corpus word count is allocated by weight. Each source is capped
    at ``max_repeats`` times its own word count; the excess is redistributed to the rest by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_repeats: int = 2
    seed: int = 0


def mix_corpus(docs: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Return the mixed corpus, repeating each row of ``docs`` by its ``mix_plan`` copy count.

    Texts are not shuffled if the plan is small enough to broadcast. Otherwise they are
    hash-partitioned in a single shuffle, which spreads long texts evenly across tasks.
    """
    rows = docs.select(F.struct("*").alias("row"), *_document_metadata_columns())
    sampled = _with_copies(rows.drop("size"), rows.drop("row"), mixture)
    return sampled.select(F.inline(F.array_repeat("row", "copies")))


def mix_plan(docs: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Return ``doc_id, source, size, source_size, target, copies`` per row, with sizes in words.

    Null is treated as its own source, null or blank text has size 0, and sources with no words get
    no copies. Duplicate rows and rows with a null id are sampled like any other. The plan is
    deterministic for a given input and seed.
    """
    sizes = stage_as_parquet(docs.select(_document_metadata_columns()))
    sampled = _with_copies(sizes.drop("size"), sizes, mixture)
    return sampled.select("doc_id", "source", "size", "source_size", "target", "copies")


def source_targets(sizes: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Return each source's actual and target word counts as ``source, source_size, target``."""
    sources = stage_as_parquet(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    sources = _with_weight(sources, mixture.weights)
    cap = (F.col("source_size") * mixture.max_repeats).cast("double")

    # Water-filling: raise the level (words per unit weight) until no more sources reach their cap.
    level = 0.0
    while True:
        is_capped = cap <= level * F.col("weight")
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (
                next_level := (mixture.budget * total_words - capped_words)
                / uncapped_weight
            )
            <= level
        ):
            break
        level = next_level
    target = F.least(cap, level * F.col("weight"))
    return sources.select("source", "source_size", target.alias("target"))


def _document_metadata_columns() -> list[Column]:
    size = F.regexp_count(null_to_empty("text"), F.lit(WORD)).cast("long")
    doc_hash = F.xxhash64("doc_id", "text")
    return [
        F.col("doc_id"),
        F.col("source"),
        size.alias("size"),
        doc_hash.alias("identity"),
    ]


def _with_weight(sources: DataFrame, weights: Mapping | Sequence) -> DataFrame:
    if isinstance(weights, Mapping):
        named_weights = {
            source: weight for source, weight in weights.items() if source is not None
        }
        weight = F.when(F.isnull("source"), float(weights.get(None, 0))).otherwise(
            F.try_element_at(
                complex_literal(named_weights, "map<string, double>"), F.col("source")
            )
        )
        return sources.withColumn("weight", F.zeroifnull(weight))
    numbered = with_row_number(sources, "no", [F.asc_nulls_last("source")])
    weight_index = ((F.col("no") - 1) % len(weights)).cast("int")
    return stage_as_parquet(
        numbered.withColumn(
            "weight", complex_literal(list(weights), "array<double>")[weight_index]
        )
    )


def _with_copies(df: DataFrame, sizes: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Add the sampled ``copies`` count to ``df``, which must have the ``DOCUMENT_KEY`` columns.

    ``sizes`` holds the ``_document_metadata_columns`` of the same rows. Duplicate rows of a
    document are sampled as one interval, and its copies are split among them as evenly as possible.
    """
    documents = stage_as_parquet(
        sizes.groupBy(*DOCUMENT_KEY, "size").agg(F.count("*").alias("rows"))
    )
    sampled = stage_as_parquet(_sample_copies(documents, mixture))
    delete_staged_tables(documents)

    is_divisible = F.col("copies") % F.col("rows") == 0
    allocated = join_lookup(df, sampled.filter(is_divisible), DOCUMENT_KEY).withColumn(
        "turn", F.lit(1)
    )
    if not (with_remainder := sampled.filter(~is_divisible)).isEmpty():
        row_hash = F.xxhash64(F.struct(df.columns).cast("string"))
        sort_key = F.struct(row_hash, F.monotonically_increasing_id())
        duplicates = stage_as_parquet(
            join_lookup(df, with_remainder, DOCUMENT_KEY).withColumn("order", sort_key)
        )
        numbered = with_row_number(duplicates, "turn", ["order"], DOCUMENT_KEY)
        allocated = allocated.unionByName(numbered.drop("order"))
    return allocated.withColumn("copies", F.expr("int((copies + turn - 1) div rows)"))


def _sample_copies(documents: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Add each document's total ``copies`` over its ``rows``, and its source's size and target."""
    random_key = F.xxhash64(F.lit(mixture.seed), "identity")
    sort_key = F.col("size") + random_key / 2.0**65
    boundaries = compute_range_boundaries(documents, sort_key)
    with_range = documents.withColumn("range", range_index(sort_key, boundaries))
    partition_cols = ["source", "range"]

    word_count = F.sum(F.col("size") * F.col("rows")).alias("size")
    range_totals = stage_as_parquet(
        with_range.groupBy(partition_cols).agg(F.sum("rows").alias("rows"), word_count)
    )
    expected_copies = F.round(F.try_divide("target", "source_size") * 2**PLACES).cast(
        "long"
    )
    range_stats = join_lookup(
        range_totals, source_targets(range_totals, mixture), ["source"]
    )
    range_stats = range_stats.withColumn("expected", F.zeroifnull(expected_copies))
    interval_length = F.col("rows") * F.col("expected")
    source_offset = F.shiftrightunsigned(
        F.xxhash64(F.lit(mixture.seed), "source"), 64 - PLACES
    )
    range_offset = (
        F.sum(interval_length).over(Window.partitionBy("source").orderBy("range"))
        - interval_length
    )
    range_stats = range_stats.withColumn("start", source_offset + range_offset).drop(
        "rows", "size"
    )

    # Avoid a join: each stats row shares its documents' single shuffle and sorts ahead of them.
    combined = with_range.unionByName(range_stats, allowMissingColumns=True)
    running_window = (
        Window.partitionBy(partition_cols)
        .orderBy(F.asc_nulls_first("size"), random_key, "doc_id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    stats_cols = {
        name: F.first(name).over(running_window)
        for name in range_stats.columns
        if name not in partition_cols
    }
    with_stats = (
        combined.repartitionById(len(boundaries) + 1, "range")
        .withColumns({**stats_cols, "rows_so_far": F.sum("rows").over(running_window)})
        .filter(F.col("rows_so_far") > 0)
    )
    interval_end = F.col("start") + F.col("rows_so_far") * F.col("expected")
    copies = F.shiftright(interval_end, PLACES) - F.shiftright(
        interval_end - interval_length, PLACES
    )
    return with_stats.select(
        *documents.columns, "source_size", "target", copies.alias("copies")
    )
