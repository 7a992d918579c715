"""Monthly search volume estimation from the observed traffic of tracked keywords."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ranktide.functions.positions import log_position
from ranktide.models.regression import fit_linear_out_of_fold
from ranktide.operators.periods import mean_position, summed_measures, usable_facts
from ranktide.operators.watchlist import get_tracked_series
from ranktide.schemas import SERIES_KEY
from ranktide.workspace import materialize

FOLDS = 10


def estimate_volumes(config: DataFrame, facts: DataFrame) -> DataFrame:
    """Return an ``estimate`` and the configured ``volume``, if any, per tracked series with facts.

    A site appears in only a fraction of a query's searches, and less often the lower it ranks, so
    log volume is regressed on impressions, position, date span and number of fact rows.
    Domains are hashed into folds and predicted out of fold. A store's configured volumes therefore
    never leak into its own estimates, which can be used to validate them.
    """
    traffic = (
        usable_facts(facts)
        .groupBy(SERIES_KEY)
        .agg(
            *summed_measures(),
            F.count("*").alias("fact_rows"),
            (F.datediff(F.max("date"), F.min("date")) + 1).alias("days"),
        )
    )
    log_impressions = F.log("impressions")
    log_pos = log_position(mean_position())
    features = {
        "reach": log_impressions,
        "reach_squared": log_impressions * log_impressions,
        "rank": log_pos,
        "rank_squared": log_pos * log_pos,
        "density": F.log("fact_rows"),
        "duration": F.log("days"),
    }
    valid_volume = F.when(F.col("volume") > 0, F.col("volume"))
    features_df = materialize(
        traffic.join(get_tracked_series(config), SERIES_KEY).withColumns(
            {**features, "volume": valid_volume}
        )
    )

    fold = F.pmod(F.xxhash64("domain"), F.lit(FOLDS)).cast("int")
    training_df = features_df.filter(F.col("volume").isNotNull()).withColumn(
        "label", F.log("volume")
    )
    models = fit_linear_out_of_fold(training_df, list(features), "label", fold, FOLDS)
    score = F.coalesce(
        *[F.when(fold == i, model.score()) for i, model in enumerate(models)]
    )
    return features_df.select(
        *SERIES_KEY, "impressions", "volume", F.exp(score).alias("estimate")
    )
