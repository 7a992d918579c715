"""Models of click-through rate (CTR) by position, trained on facts that pass the quality checks."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from ranktide.functions.positions import log_position
from ranktide.models.regression import fit_logistic
from ranktide.operators.quality import accepted_facts
from ranktide.operators.watchlist import filter_tracked
from ranktide.schemas import DESKTOP, SERIES_KEY, build_schema
from ranktide.workspace import materialize


def ctr_curve(facts: DataFrame) -> DataFrame:
    """Estimate the expected CTR per country and rounded position (``slot``).

    Fits a non-increasing curve using isotonic regression weighted by impressions. Spark aggregates
    the facts to one row per slot, so only a few rows are processed in pandas.
    """

    def fit_isotonic(slots: pd.DataFrame) -> pd.DataFrame:
        """Fit non-increasing rates with the pool adjacent violators algorithm."""
        slots = slots.sort_values("slot")
        pools: list[tuple[int, int, int]] = []
        for clicks, impressions in zip(
            slots["clicks"].tolist(), slots["impressions"].tolist()
        ):
            width = 1
            while pools and pools[-1][0] * impressions < clicks * pools[-1][1]:
                clicks, impressions, width = map(
                    sum, zip(pools.pop(), (clicks, impressions, width))
                )
            pools.append((clicks, impressions, width))
        rates = [clicks / impressions for clicks, impressions, _ in pools]
        return slots.assign(
            expected_ctr=np.repeat(rates, [width for *_, width in pools])
        )

    totals = (
        accepted_facts(facts)
        .groupBy("country", F.round("position").cast("int").alias("slot"))
        .agg(F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"))
    )
    output_schema = build_schema(totals.schema, expected_ctr=DoubleType())
    return totals.groupBy("country").applyInPandas(fit_isotonic, output_schema)


def click_expectations(facts: DataFrame, config: DataFrame) -> DataFrame:
    """Compare actual and expected clicks for each tracked series.

    Expected clicks come from a logistic regression on log position and a desktop indicator, fitted
    to all accepted facts. A ``click_ratio`` well below 1 suggests a poor title or snippet.
    """
    features = {
        "log_position": log_position(),
        "desktop": F.col("device").eqNullSafe(DESKTOP).cast("double"),
    }
    features_df = accepted_facts(facts).withColumns(features)
    training_counts = features_df.groupBy(*features).agg(
        F.sum("clicks").alias("hits"), F.sum("impressions").alias("trials")
    )
    model = fit_logistic(materialize(training_counts), list(features))

    series_totals = features_df.groupBy(SERIES_KEY).agg(
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        F.sum(F.col("impressions") * model.probability()).alias("expected_clicks"),
    )
    ratio = F.try_divide("clicks", "expected_clicks")
    return filter_tracked(series_totals, config).withColumn("click_ratio", ratio)
