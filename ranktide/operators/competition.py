"""Compare stores that rank for the same term (the same keyword in the same country)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ranktide.operators.components import with_component, with_node_ids
from ranktide.operators.history import latest_check, term_positions
from ranktide.operators.ranking import top_n_per_group
from ranktide.operators.skew import join_lookup, tiled_self_join
from ranktide.schemas import TERM_KEY
from ranktide.workspace import materialize


def shared_keyword_leaders(rankings: DataFrame) -> DataFrame:
    """Return the leader, runner-up and gap for each term shared by stores in the latest check."""
    positions = term_positions(latest_check(rankings))

    def get_value_at_rank(rank: int, column: str) -> Column:
        return F.max(F.when(F.col("place") == rank, F.col(column)))

    leaders = (
        top_n_per_group(positions, 2, ["position", "domain"], TERM_KEY)
        .groupBy(TERM_KEY)
        .agg(
            get_value_at_rank(1, "domain").alias("leader"),
            get_value_at_rank(1, "position").alias("leader_position"),
            get_value_at_rank(2, "domain").alias("runner_up"),
            (get_value_at_rank(2, "position") - get_value_at_rank(1, "position")).alias(
                "gap"
            ),
        )
    )
    store_counts = positions.groupBy(TERM_KEY).agg(F.count("position").alias("stores"))
    return store_counts.filter(F.col("stores") > 1).join(leaders, TERM_KEY)


def overlap_pairs(rankings: DataFrame) -> DataFrame:
    """Return overlap metrics for each pair of stores that share a term in the latest check.

    The result has one row per pair, so it grows quadratically with the number of stores on the
    most common term. A tiled self-join distributes the pairs of a common term across the cluster.
    ``competition_groups`` and ``shared_keyword_leaders`` scale linearly.
    """
    positions = term_positions(latest_check(rankings))
    term_counts = positions.groupBy("domain").agg(F.count("*").alias("terms"))
    positions_with_counts = materialize(join_lookup(positions, term_counts, ["domain"]))
    pairs = tiled_self_join(
        positions_with_counts, TERM_KEY, F.struct("domain", "position", "terms")
    )

    first = F.col("first")
    second = F.col("second")
    intersection_size = F.count("*")
    position_a = first.position
    position_b = second.position
    union_size = F.max(first.terms + second.terms) - intersection_size
    return pairs.groupBy(
        first.domain.alias("domain_a"), second.domain.alias("domain_b")
    ).agg(
        intersection_size.alias("shared"),
        F.count_if(position_a < position_b).alias("a_ahead"),
        F.count_if(position_b < position_a).alias("b_ahead"),
        (intersection_size / union_size).alias("jaccard"),
    )


def competition_groups(rankings: DataFrame) -> DataFrame:
    """Group stores that are connected, directly or transitively, by shared terms.

    Linking each store to one representative per term gives the same connected components as
    linking all pairs. Each group is labelled with its lexicographically smallest domain.
    """
    stores = with_node_ids(rankings.select("domain").distinct())
    term_nodes = (
        rankings.select(*TERM_KEY, "domain")
        .distinct()
        .join(stores, "domain")
        .drop("domain")
    )
    representatives = term_nodes.groupBy(TERM_KEY).agg(F.min("node").alias("other"))
    labelled = materialize(
        with_component(stores, join_lookup(term_nodes, representatives, TERM_KEY))
    )
    groups = labelled.groupBy("component").agg(
        F.min("domain").alias("group_domain"), F.count("*").alias("group_size")
    )
    return join_lookup(labelled, groups, ["component"]).select(
        "domain", "group_domain", "group_size"
    )
