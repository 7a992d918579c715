"""Plans that run the machine learning models."""

from pyspark.sql import DataFrame, SparkSession

from ranktide.models import (
    clicks,
    outlook,
    strength,
    suggestions,
    topics,
    trajectories,
    volume,
)
from ranktide.plans.common import read_tables, cast_decimals_to_double
from ranktide.sources.tables import read_table


def store_strength_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each store's ranking strength, adjusted for keyword difficulty."""
    return strength.store_strength(read_table(spark, data_dir, "rankings"))


def ctr_position_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the expected click-through rate by position and country."""
    return clicks.ctr_curve(read_table(spark, data_dir, "search_facts"))


def click_probability_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each tracked keyword's actual clicks with those predicted from position and device."""
    return clicks.click_expectations(
        *read_tables(spark, data_dir, "search_facts", "store_configs")
    )


def position_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the latest run's positions from earlier runs and return them with the actuals."""
    return cast_decimals_to_double(
        outlook.forecast_positions(read_table(spark, data_dir, "rankings"))
    )


def dropout_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each keyword's latest-run dropout risk from earlier runs, with the actual outcome."""
    return outlook.dropout_risk(read_table(spark, data_dir, "rankings"))


def next_run_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each keyword's position and dropout risk for the next run."""
    return cast_decimals_to_double(
        outlook.next_run_outlook(read_table(spark, data_dir, "rankings"))
    )


def trajectory_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group keywords into five clusters by the shape of their position history."""
    return trajectories.cluster_trajectories(read_table(spark, data_dir, "rankings"))


def volume_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly search volume from traffic to impute missing values and check configured ones."""
    return volume.estimate_volumes(
        *read_tables(spark, data_dir, "store_configs", "search_facts")
    )


def keyword_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten keywords for each store to track, based on what similar stores rank for."""
    return suggestions.suggest_keywords(
        *read_tables(spark, data_dir, "rankings", "store_configs")
    )


def keyword_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report position and traffic per topic, clustering all queries by text and shared sites."""
    return cast_decimals_to_double(
        topics.topic_report(read_table(spark, data_dir, "search_facts"))
    )


def keyword_topic_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each query's topic, for drilling into the topic report or joining to other results."""
    return topics.query_topics(read_table(spark, data_dir, "search_facts"))
