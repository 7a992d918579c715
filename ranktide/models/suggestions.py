"""Keyword recommendations based on what similar stores rank for.

To avoid pairwise comparisons, each store is assigned to several *cohorts* by applying MinHash to
the keywords it shares with other stores. The probability that two stores share a cohort
approximates their Jaccard similarity (Das, Datar, Garg and Rajaram, WWW 2007). An additional
country-wide cohort provides a cold-start fallback for stores with no keyword overlap.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ranktide.operators.ranking import top_n_per_group, with_row_number
from ranktide.operators.skew import join_lookup
from ranktide.operators.watchlist import entries, stores
from ranktide.schemas import SERIES_KEY, TERM_KEY
from ranktide.workspace import stage_as_parquet

_STORE_KEY = ["domain", "country"]
_COHORT_KEY = ["cohort", "country"]
_COUNTRY_COHORT = 0

# Added to the cohort size so that one store out of two scores lower than five out of ten.
SCORE_SMOOTHING = 3


def suggest_keywords(
    rankings: DataFrame, config: DataFrame, count: int = 10, num_hashes: int = 8
) -> DataFrame:
    """Return the top ``count`` keywords that each configured store neither tracks nor ranks for.

    A keyword's ``score`` is the highest smoothed fraction of stores ranking for it in any of the
    store's cohorts; ``similar_stores`` is the corresponding store count. Ties are broken by
    country-wide ``ranking_stores``, then by search ``volume``, both descending.
    """
    series = rankings.groupBy(SERIES_KEY).agg(
        F.zeroifnull(F.max("volume")).alias("own_volume")
    )
    term_stats = series.groupBy(TERM_KEY).agg(
        F.count("*").alias("ranking_stores"), F.max("own_volume").alias("volume")
    )
    series = stage_as_parquet(join_lookup(series, term_stats, TERM_KEY))
    cohorts = stage_as_parquet(_assign_cohorts(series, config, num_hashes))
    existing = (
        series.select(SERIES_KEY).union(entries(config).select(SERIES_KEY)).distinct()
    )

    order_by = [F.desc("score"), F.desc("ranking_stores"), F.desc("volume"), "keyword"]
    cohort_keywords = with_row_number(
        stage_as_parquet(_score_cohort_keywords(series, cohorts)),
        "rank",
        order_by,
        _COHORT_KEY,
    )
    # A store's best new keywords are within a cohort's top (count + existing keywords) ranks, so
    # the rest can safely be pruned. Join on exponentially sized rank buckets to cover that range.
    keyword_counts = cohorts.join(
        existing.groupBy(_STORE_KEY).count(), _STORE_KEY, "left"
    ).filter("configured")
    store_buckets = keyword_counts.withColumn("cohort", F.explode("cohorts")).select(
        *_STORE_KEY,
        "cohort",
        F.explode(
            F.sequence(F.lit(1), _rank_bucket(F.zeroifnull("count") + count))
        ).alias("band"),
    )
    matches = cohort_keywords.withColumn("band", _rank_bucket(F.col("rank"))).join(
        store_buckets, [*_COHORT_KEY, "band"]
    )
    best = F.max(F.struct("score", "similar_stores"))
    candidates = (
        matches.groupBy(*SERIES_KEY, "ranking_stores", "volume")
        .agg(
            best["score"].alias("score"), best["similar_stores"].alias("similar_stores")
        )
        .join(existing, SERIES_KEY, "left_anti")
    )
    return top_n_per_group(candidates, count, order_by, _STORE_KEY).select(
        *_STORE_KEY,
        "place",
        "keyword",
        "score",
        "similar_stores",
        "ranking_stores",
        "volume",
    )


def _assign_cohorts(series: DataFrame, config: DataFrame, num_hashes: int) -> DataFrame:
    """Assign an array of ``cohorts`` to every store that has rankings or is ``configured``."""
    is_shared = F.col("ranking_stores") > 1
    min_hashes = [
        F.min(F.when(is_shared, F.xxhash64("keyword", F.lit(seed))))
        for seed in range(num_hashes)
    ]
    configured_stores = stores(config).select(
        *_STORE_KEY, F.lit(True).alias("configured")
    )
    return (
        series.unionByName(configured_stores, allowMissingColumns=True)
        .groupBy(_STORE_KEY)
        .agg(
            F.array_compact(F.array(F.lit(_COUNTRY_COHORT), *min_hashes)).alias(
                "cohorts"
            ),
            (F.count("configured") > 0).alias("configured"),
        )
    )


def _score_cohort_keywords(series: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Compute a per-cohort ``score`` for each keyword that the cohort's stores rank for."""
    cohort_sizes = (
        cohorts.withColumn("cohort", F.explode("cohorts")).groupBy(_COHORT_KEY).count()
    )
    keywords = (
        series.join(cohorts, _STORE_KEY)
        .withColumn("cohort", F.explode("cohorts"))
        .groupBy(*_COHORT_KEY, "keyword", "ranking_stores", "volume")
        .agg(F.count("*").alias("similar_stores"))
    )
    score = F.col("similar_stores") / (F.col("count") + SCORE_SMOOTHING)
    return join_lookup(keywords, cohort_sizes, _COHORT_KEY).select(
        *keywords.columns, score.alias("score")
    )


def _rank_bucket(rank: Column) -> Column:
    """Return the bucket for ``rank``: 1 for rank 1, 2 for ranks 2-3, 3 for ranks 4-7, and so on."""
    return F.length(F.bin(rank))
