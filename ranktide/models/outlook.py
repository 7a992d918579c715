"""Next-run forecasts of each keyword's position and dropout risk.

Both models derive a series' features from its own history only. With ``backtest``, the last run is
held out: the models train on transitions up to the preceding run, predict from that run, and return
the actual outcome alongside the prediction. Otherwise they predict the upcoming run.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ranktide.functions.positions import log_position
from ranktide.models.regression import fit_linear, fit_logistic
from ranktide.operators.history import resolve_duplicates, series_window
from ranktide.operators.runs import collect_distinct_dates, with_run_calendar
from ranktide.schemas import SERIES_KEY
from ranktide.workspace import materialize

# Number of checks in the rolling mean position: three weeks at two runs a week.
RECENT_CHECKS = 6

# L2 penalty that keeps the dropout model's weights finite under perfect separation.
DROPOUT_PENALTY = 1e-4


def forecast_positions(rankings: DataFrame, backtest: bool = True) -> DataFrame:
    """Return each series' ``last_position``, ``predicted`` next position and ``actual``, if known.

    Models how strongly the log position reverts toward its lagged values and means. Positions based
    on few impressions are noisier, so interaction features allow them to revert more strongly.
    """
    run_dates = collect_distinct_dates(rankings)
    origin_run = len(run_dates) - (2 if backtest else 1)
    window, log_pos = series_window(), log_position()
    references = {
        "previous": F.lag(log_pos, 1).over(window),
        "second": F.lag(log_pos, 2).over(window),
        "third": F.lag(log_pos, 3).over(window),
        "recent": F.avg(log_pos).over(window.rowsBetween(1 - RECENT_CHECKS, 0)),
        "overall": F.avg(log_pos).over(window),
    }
    deltas = {
        f"to_{name}": F.zeroifnull(ref - log_pos) for name, ref in references.items()
    }
    noise = 1 / F.sqrt(F.greatest("impressions", F.lit(1)))
    interactions = {f"noisy_{name}": F.col(name) * noise for name in deltas}
    in_next_run = F.lead("run_date").over(window) == F.col("next_date")
    features_df = materialize(
        with_run_calendar(resolve_duplicates(rankings, "impressions"), run_dates)
        .withColumns(
            {**deltas, "actual": F.when(in_next_run, F.lead("position").over(window))}
        )
        .select(*SERIES_KEY, "run_no", "position", "impressions", "actual", *deltas)
    ).withColumns(interactions)

    training_df = features_df.filter(
        (F.col("run_no") < origin_run)
        & (F.col("position") >= 1)
        & (F.col("actual") >= 1)
    ).withColumn("move", log_position("actual") - log_pos)
    model = fit_linear(training_df, [*deltas, *interactions], "move")
    return features_df.filter(F.col("run_no") == origin_run).select(
        *SERIES_KEY,
        F.col("position").alias("last_position"),
        "actual",
        F.greatest(F.exp(log_pos + model.score()), F.lit(1.0)).alias("predicted"),
    )


def dropout_risk(rankings: DataFrame, backtest: bool = True) -> DataFrame:
    """Return each series' ``risk`` of missing the next run and the outcome (``gone``), if known.

    Features cover current and average impressions and the series' presence in earlier runs. They
    are rounded to one decimal so that the training set aggregates to a small table of counts.
    """
    run_dates = collect_distinct_dates(rankings)
    origin_run = len(run_dates) - (2 if backtest else 1)
    window, run_no = series_window(), F.col("run_no")
    log_impressions = F.log(F.greatest("impressions", F.lit(1)))
    features = {
        "exposure": log_impressions,
        "scarcity": F.exp(-log_impressions / 2),
        "usual_exposure": F.avg(log_impressions).over(window),
        "attendance": F.row_number().over(window)
        / (run_no - F.min(run_no).over(window) + 1),
        "was_there": F.lag(run_no).over(window).eqNullSafe(run_no - 1).cast("double"),
    }
    binned_features = {
        name: F.rint(value * 10) / 10 for name, value in features.items()
    }
    is_dropout = ~F.lead(run_no).over(window).eqNullSafe(run_no + 1)
    series_runs = rankings.groupBy(*SERIES_KEY, "run_date").agg(
        F.max("impressions").alias("impressions")
    )
    features_df = materialize(
        with_run_calendar(series_runs, run_dates)
        .withColumns(
            {
                **binned_features,
                "gone": F.when(F.col("next_date").isNotNull(), is_dropout),
            }
        )
        .select(*SERIES_KEY, run_no, "impressions", "gone", *features)
    )

    training_counts = (
        features_df.filter(run_no < origin_run)
        .groupBy(*features)
        .agg(F.count_if("gone").alias("hits"), F.count("*").alias("trials"))
    )
    model = fit_logistic(materialize(training_counts), list(features), DROPOUT_PENALTY)
    return features_df.filter(run_no == origin_run).select(
        *SERIES_KEY, "impressions", "gone", model.probability().alias("risk")
    )


def next_run_outlook(rankings: DataFrame) -> DataFrame:
    """Return the ``predicted`` next position and dropout ``risk`` per series in the latest run."""
    forecast = forecast_positions(rankings, backtest=False).drop("actual")
    return forecast.join(
        dropout_risk(rankings, backtest=False).drop("gone"), SERIES_KEY
    )
