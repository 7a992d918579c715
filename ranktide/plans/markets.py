"""Plans for analyzing store competition and grouping keyword variants."""

from pyspark.sql import DataFrame, SparkSession

from ranktide.operators import competition, variants
from ranktide.plans.common import cast_decimals_to_double
from ranktide.sources.tables import read_table


def shared_keyword_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top store and its lead over the runner-up for each shared keyword and country."""
    return cast_decimals_to_double(
        competition.shared_keyword_leaders(read_table(spark, data_dir, "rankings"))
    )


def store_overlap_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stores pairwise on the keywords that both rank for."""
    return competition.overlap_pairs(read_table(spark, data_dir, "rankings"))


def store_competition_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stores into markets using connected components of the shared-keyword graph."""
    return competition.competition_groups(read_table(spark, data_dir, "rankings"))


def keyword_variant_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each store's near-duplicate keywords so they can be analyzed together."""
    return variants.group_keyword_variants(read_table(spark, data_dir, "store_configs"))
