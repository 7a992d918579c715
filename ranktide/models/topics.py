"""Topic assignment for queries, based on their words and the sites they lead to.

Topical words, like "hose", occur frequently on a few sites, while generic modifiers, like "cheap",
occur sparsely across many. Words are given a TF-IDF-style score, and each query is assigned the
topic of its highest-scoring word. This needs only a few aggregations, with no pairwise query
comparisons and no predefined number of topics.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ranktide.functions.text import normalize_keyword
from ranktide.operators.periods import (
    MEASURES,
    is_usable,
    summed_measures,
    with_position_and_ctr,
    with_position_sum,
)
from ranktide.operators.skew import join_lookup
from ranktide.workspace import stage_as_parquet

# Words at least this long are stemmed by dropping the last letter, so inflected forms match.
MIN_INFLECTED_LENGTH = 5


def query_topics(facts: DataFrame) -> DataFrame:
    """Return ``keyword, topic`` for each non-null query. The topic is ``''`` if it has no words."""
    return _assign_topics(_aggregate_site_queries(facts))


def topic_report(facts: DataFrame) -> DataFrame:
    """Report distinct queries and sites, top query by impressions, traffic and position per topic."""
    site_queries = _aggregate_site_queries(facts)
    with_topics = stage_as_parquet(
        join_lookup(
            site_queries.drop("words"), _assign_topics(site_queries), ["keyword"]
        )
    )
    top_query = F.min(F.struct(-F.col("impressions"), "keyword"))["keyword"]
    totals = (
        with_topics.groupBy("topic", "keyword")
        .agg(*summed_measures())
        .groupBy("topic")
        .agg(
            F.count("*").alias("queries"),
            top_query.alias("top_query"),
            *summed_measures()
        )
    )
    site_counts = with_topics.groupBy("topic").agg(
        F.count_distinct("domain").alias("sites")
    )
    return with_position_and_ctr(totals.join(site_counts, "topic")).select(
        "topic",
        "queries",
        "sites",
        "top_query",
        "impressions",
        "clicks",
        "position",
        "ctr",
    )


def _aggregate_site_queries(facts: DataFrame) -> DataFrame:
    """Sum usable facts per site and query, and add the query's distinct normalized ``words``."""
    measures = {
        name: F.when(is_usable(), F.col(name)).otherwise(0) for name in MEASURES
    }
    query_facts = (
        with_position_sum(facts)
        .filter(F.col("keyword").isNotNull())
        .withColumns(measures)
    )
    words = F.regexp_extract_all(
        normalize_keyword("keyword"), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    totals = query_facts.groupBy("domain", "keyword").agg(*summed_measures())
    return stage_as_parquet(totals.withColumn("words", F.array_distinct(words)))


def _assign_topics(site_queries: DataFrame) -> DataFrame:
    words = site_queries.select("keyword", F.explode_outer("words").alias("word"))
    with_subjects = join_lookup(
        words, _map_words_to_subjects(site_queries), ["word"], "left"
    )
    topic = F.coalesce(F.max("subject")["word"], F.lit(""))
    return with_subjects.groupBy("keyword").agg(topic.alias("topic"))


def _map_words_to_subjects(site_queries: DataFrame) -> DataFrame:
    """Map each ``word`` to a ``subject``: the ``focus, word`` struct of its top-scoring variant."""
    word, site_count = F.col("word"), F.col("sites")
    total_sites = site_queries.agg(F.count_distinct("domain")).scalar()
    stem = F.when(
        F.length(word) >= MIN_INFLECTED_LENGTH, F.left(word, F.length(word) - 1)
    )
    variants = stage_as_parquet(
        site_queries.select("domain", F.explode("words").alias("word"))
        .groupBy(word)
        .agg(F.count("*").alias("uses"), F.count_distinct("domain").alias("sites"))
        .withColumn(
            "focus", F.col("uses") / site_count * F.log1p(total_sites / site_count)
        )
        .select(
            word, "focus", F.explode(F.array_compact(F.array(word, stem))).alias("stem")
        )
    )
    best_per_stem = variants.groupBy("stem").agg(
        F.max(F.struct("focus", word)).alias("subject")
    )
    by_word = join_lookup(variants, best_per_stem, ["stem"]).groupBy(word)
    return stage_as_parquet(by_word.agg(F.max("subject").alias("subject")))
