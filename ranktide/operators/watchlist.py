"""Operators for the watchlist, which defines the keywords each store tracks.

The config is edited by hand, so any field may be missing. Missing text defaults to ``''``, a
missing volume to 0 and a missing list to empty. No other cleaning or deduplication is applied, so
a series that is listed twice produces two *entries*.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ranktide.functions.display import DOMAIN_PREFIX
from ranktide.operators.ranking import with_row_number
from ranktide.operators.skew import join_lookup
from ranktide.schemas import SERIES_KEY, SERIES_SORT_KEY

ENTRY = ["store_id", "keyword_no"]

# A store's keyword list is exploded in chunks of this size to spread the work across tasks.
PIECE_ENTRIES = 2000

# Maximum number of 64-bit words in the Bloom filter, regardless of watchlist size. The false
# positive rate is under 1% at 15 million tracked series, and 10% at 50 million.
FILTER_WORDS = 1 << 22


def stores(config: DataFrame) -> DataFrame:
    """Return the config rows with null text filled in and a ``keyword_count`` column."""
    filled = config.fillna("", ["domain", "country"])
    return filled.withColumn(
        "keyword_count", F.zeroifnull(F.array_size("keywords")).cast("long")
    )


def entries(config: DataFrame) -> DataFrame:
    """Return one row per keyword entry with ``store_id, keyword_no``, series key and ``volume``."""
    return _explode_entries(config).fillna(0, ["volume"])


def get_tracked_series(config: DataFrame) -> DataFrame:
    """Return one row per distinct series, with the maximum ``volume`` across its entries."""
    return entries(config).groupBy(SERIES_KEY).agg(F.max("volume").alias("volume"))


def filter_tracked(aggregates: DataFrame, config: DataFrame) -> DataFrame:
    """Keep rows whose series is on the watchlist.

    Apply this after aggregation, when series keys are no longer skewed. Spark pushes the filter
    below the aggregation if the watchlist is small enough to broadcast. Aggregates already
    partitioned by series are not reshuffled.
    """
    return aggregates.join(
        get_tracked_series(config), SERIES_SORT_KEY, "left_semi"
    ).select(aggregates.columns)


def prefilter_tracked(rows: DataFrame, config: DataFrame) -> DataFrame:
    """Keep rows whose series is on the watchlist, plus some false positives, without a shuffle.

    Most series in the facts are not tracked, so apply this before aggregating them.
    """
    return bloom_filter_by_keys(rows, entries(config), SERIES_KEY)


def bloom_filter_by_keys(
    rows: DataFrame, wanted: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose ``keys`` occur in ``wanted``, plus the Bloom filter's false positives."""
    key_hash = F.xxhash64(*keys)
    word_index = F.pmod(key_hash, F.lit(FILTER_WORDS))
    bit_positions = [
        F.shiftright(key_hash, offset).bitwiseAND(63).cast("int")
        for offset in (40, 46, 52)
    ]
    mask1, mask2, mask3 = (
        F.call_function("shiftleft", F.lit(1).cast("long"), bit)
        for bit in bit_positions
    )
    mask = mask1.bitwiseOR(mask2).bitwiseOR(mask3)
    bloom_filter = wanted.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_set")
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_set").bitwiseAND(mask) == mask
    )
    return rows.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def flatten_watchlist(config: DataFrame) -> DataFrame:
    """Return ``entries`` with ``store_no``, the store's config position, counting empty stores."""
    numbered = entries(with_row_number(config, "store_no", ["store_id"]))
    return numbered.select("store_id", "store_no", "keyword_no", *SERIES_KEY, "volume")


def count_watchlist_keywords(config: DataFrame) -> DataFrame:
    """Count each store's keywords, alongside config-wide store and keyword totals."""
    store_counts = stores(config)
    return store_counts.select(
        "store_id",
        "domain",
        "country",
        F.col("keyword_count").alias("keywords"),
        store_counts.agg(F.count("*")).scalar().alias("total_stores"),
        store_counts.agg(F.sum("keyword_count")).scalar().alias("total_keywords"),
    )


def validate_watchlist(config: DataFrame) -> DataFrame:
    """Return ``store_id, keyword_no, problem`` for errors that waste lookups or distort reports.

    Store-level violations have ``keyword_no`` 0. When a series has duplicate entries, all but the
    first in config order are flagged as ``repeated_entry``.
    """
    store_rules = {
        "bad_domain": ~F.col("domain").like(f"{DOMAIN_PREFIX}_%"),
        "bad_country": ~F.col("country").rlike(r"\A[a-z]{3}\z"),
        "no_keywords": F.col("keyword_count") == 0,
    }
    entry_rules = {
        "blank_keyword": F.trim("keyword") == "",
        "bad_volume": F.col("volume").isNull() | (F.col("volume") < 0),
        "repeated_entry": F.struct(*ENTRY) != F.col("first_entry"),
    }
    raw_entries = _explode_entries(config)
    first_entries = raw_entries.groupBy(SERIES_SORT_KEY).agg(
        F.min(F.struct(*ENTRY)).alias("first_entry")
    )
    store_violations = _find_rule_violations(
        stores(config).withColumn("keyword_no", F.lit(0)), store_rules
    )
    entry_violations = _find_rule_violations(
        join_lookup(raw_entries, first_entries, SERIES_SORT_KEY), entry_rules
    )
    return store_violations.unionByName(entry_violations)


def find_multiline_entries(config: DataFrame) -> DataFrame:
    """Flag entries containing a newline, which the line-based snapshot format cannot store."""
    return _find_rule_violations(
        entries(config), {"line_break": F.concat(*SERIES_KEY).contains("\n")}
    )


def _explode_entries(config: DataFrame) -> DataFrame:
    """Explode the keyword lists into one row per entry, leaving missing volumes null."""
    store_cols = [
        name for name in config.columns if name not in ("keywords", "domain", "country")
    ]
    keyword_count = F.array_size("keywords")
    chunk_size = F.lit(PIECE_ENTRIES)
    chunks = (
        config.filter(keyword_count > 0)
        .withColumn("first", F.explode(F.sequence(F.lit(1), keyword_count, chunk_size)))
        .withColumn("keywords", F.slice("keywords", F.col("first"), chunk_size))
        .repartition("store_id", "first")
    )
    exploded = chunks.select("*", F.posexplode("keywords").alias("index", "element"))
    return exploded.select(
        *store_cols,
        (F.col("first") + F.col("index")).alias("keyword_no"),
        "domain",
        "element.keyword",
        "country",
        "element.volume",
    ).fillna("", SERIES_KEY)


def _find_rule_violations(rows: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    violations = F.array_compact(
        F.array(*[F.when(is_violated, name) for name, is_violated in rules.items()])
    )
    return rows.select(*ENTRY, F.explode(violations).alias("problem"))
