"""Test models against reference solutions where available, otherwise on held-out data."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ranktide.errors import UnconvergedFitWarning
from ranktide.models import (
    clicks,
    outlook,
    regression,
    strength,
    suggestions,
    topics,
    trajectories,
    volume,
)
from ranktide.operators.runs import collect_distinct_dates
from ranktide.plans.common import MAIN_STORE, read_tables, cast_decimals_to_double
from ranktide.plans.common_sql import (
    ENTRIES_CTE,
    LATEST_CHECK_CTE,
    POSITIONS_CTE,
    STEPS_CTE,
    USABLE_FACTS_CTE,
)
from ranktide.schemas import SERIES_KEY
from ranktide.sources.tables import read_table
from tests.comparing import connect_duckdb
from tests.rows import MONDAY, fact, ranking, store, table, values

VALID_FACTS_SQL = """
(FROM search_facts WHERE position >= 1 AND impressions > 0 AND clicks BETWEEN 0 AND impressions)"""


@pytest.fixture(scope="module")
def rankings(spark, sample_dir):
    return read_table(spark, sample_dir, "rankings")


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query(data_dir, sql):
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).df()


def index_by_series(df):
    pdf = df if isinstance(df, pd.DataFrame) else cast_decimals_to_double(df).toPandas()
    return pdf.set_index(SERIES_KEY, verify_integrity=True).sort_index()


def perturb_last_run(rankings):
    """Drop some series from the last run, alter its metrics and repartition the history."""
    is_last_run = F.col("run_date") == collect_distinct_dates(rankings)[-1]
    last_df = rankings.where(is_last_run & (F.length("keyword") > 8))
    last_df = last_df.withColumns(
        {"position": F.col("position") + 7, "impressions": F.lit(1)}
    )
    return rankings.where(~is_last_run).unionByName(last_df).repartition(5)


def compute_roc_auc(scores, labels):
    ranks, n_pos = scores.rank()[labels], labels.sum()
    return (ranks.sum() - n_pos * (n_pos + 1) / 2) / (n_pos * (len(labels) - n_pos))


def test_store_strength_matches_closed_form_ridge_solution(spark, data_dir):
    observed = query(
        data_dir,
        f"""WITH {LATEST_CHECK_CTE}
        SELECT domain, dense_rank() OVER (ORDER BY keyword, country) AS term, ln(min(position)) AS y
        FROM latest WHERE position >= 1 GROUP BY domain, keyword, country""",
    )
    store_dummies = pd.get_dummies(observed.domain)
    design = np.hstack([store_dummies, pd.get_dummies(observed.term)]).astype(float)
    regularized_gram = design.T @ design + np.eye(design.shape[1])
    coefs = np.linalg.solve(
        regularized_gram, design.T @ (observed.y - observed.y.mean())
    )

    result = strength.store_strength(read_table(spark, data_dir, "rankings")).toPandas()
    result = result.sort_values("domain")
    assert result.domain.tolist() == store_dummies.columns.tolist()
    assert result.keywords.tolist() == store_dummies.sum().tolist()
    assert np.log(result.position_factor).tolist() == pytest.approx(
        coefs[: len(result)], abs=0.005
    )


def test_ctr_curve_matches_non_increasing_isotonic_regression(spark, data_dir):
    slots = query(
        data_dir,
        f"""SELECT country, round(position)::INT AS slot, sum(impressions) AS impressions,
        sum(clicks) AS clicks FROM {VALID_FACTS_SQL} GROUP BY ALL ORDER BY ALL""",
    )
    result = clicks.ctr_curve(read_table(spark, data_dir, "search_facts"))
    result = result.orderBy("country", "slot").toPandas()
    assert (result[slots.columns] == slots).all(axis=None)

    # Min-max formula for isotonic regression: the fit at slot i is the minimum over start <= i
    # of the maximum over end >= i of the pooled CTR from start to end.
    for _, curve in result.groupby("country"):
        cum_clicks, cum_imps = (
            np.r_[0, curve[col].cumsum()] for col in ("clicks", "impressions")
        )
        for i, fitted in enumerate(curve.expected_ctr, start=1):
            means = (cum_clicks[i:] - cum_clicks[:i, None]) / (
                cum_imps[i:] - cum_imps[:i, None]
            )
            assert fitted == pytest.approx(means.max(axis=1).min(), rel=1e-12)


def test_expected_clicks_match_maximum_likelihood_fit(spark, data_dir):
    observed = query(
        data_dir,
        f"""WITH {ENTRIES_CTE}
        SELECT domain, keyword, country, impressions, clicks, 1 AS one, ln(position) AS level,
               coalesce(device = 'DESKTOP', false)::INT AS desktop, volume IS NOT NULL AS tracked
        FROM {VALID_FACTS_SQL} LEFT JOIN tracked USING (domain, keyword, country)""",
    )
    design = observed[["one", "level", "desktop"]].to_numpy()
    imps = observed.impressions.to_numpy()
    weights = np.zeros(3)
    for _ in range(60):
        prob = 1 / (1 + np.exp(-design @ weights))
        hessian = design.T * (imps * prob * (1 - prob)) @ design
        weights += np.linalg.solve(hessian, design.T @ (observed.clicks - imps * prob))
    expected = (
        observed.assign(expected=imps * prob)[observed.tracked]
        .groupby(SERIES_KEY)
        .sum()
    )

    tables = read_tables(spark, data_dir, "search_facts", "store_configs")
    result = index_by_series(clicks.click_expectations(*tables))
    assert (
        result.index.equals(expected.index)
        and result.clicks.tolist() == expected.clicks.tolist()
    )
    assert result.expected_clicks.tolist() == pytest.approx(
        expected.expected.tolist(), rel=1e-3
    )


@pytest.mark.parametrize(
    ("outcomes", "expected"),
    [
        ([(4, "MOBILE", 1), (4, "MOBILE", 3)], [2, 2]),
        ([(2, "MOBILE", 5), (9, "MOBILE", 1)], [5, 1]),
        ([(2, "MOBILE", 5), (9, "DESKTOP", 1)], [5, 1]),
        ([(2, "MOBILE", 10), (9, "MOBILE", 0)], [10, 0]),
    ],
    ids=["one position", "one device", "collinear", "separated"],
)
@pytest.mark.filterwarnings("ignore:the fit on")
def test_click_model_handles_degenerate_inputs(spark, outcomes, expected):
    rows = [
        fact(keyword, position, MONDAY, device=device, clicks=count)
        for keyword, (position, device, count) in zip(("hose", "rake"), outcomes)
    ]
    config = table(spark, "store_configs", [store(1, "hose", "rake")])
    result = clicks.click_expectations(table(spark, "search_facts", rows), config)
    assert values(result.orderBy("keyword"), "expected_clicks") == pytest.approx(
        expected, abs=1e-3
    )


def test_forecast_beats_naive_baseline_without_holdout_leakage(rankings, sample_dir):
    result = index_by_series(outlook.forecast_positions(rankings))
    reference = query(
        sample_dir,
        f"""WITH {STEPS_CTE} FROM steps
        WHERE old_pos IS NOT NULL AND run_date = (SELECT max(run_date) FROM rankings)""",
    )
    np.testing.assert_allclose(
        result[["last_position", "actual"]],
        index_by_series(reference)[["old_pos", "new_pos"]],
    )

    log_pos = np.log(result[(result.actual >= 1) & (result.last_position >= 1)])
    mse, naive_mse = (
        ((log_pos[c] - log_pos.actual) ** 2).mean() for c in log_pos.columns[[2, 0]]
    )
    assert mse < 0.95 * naive_mse and (result.predicted >= 1).all()
    perturbed = index_by_series(outlook.forecast_positions(perturb_last_run(rankings)))
    assert perturbed.predicted.equals(result.predicted)


def test_dropout_risk_beats_baseline_auc_and_is_calibrated_without_leakage(
    rankings, sample_dir
):
    result = index_by_series(outlook.dropout_risk(rankings))
    base_rate = query(
        sample_dir,
        f"""WITH {STEPS_CTE} SELECT avg((new_pos IS NULL)::INT) AS vanished FROM steps
        WHERE old_pos IS NOT NULL AND run_date < (SELECT max(run_date) FROM rankings)""",
    )
    baseline_auc = compute_roc_auc(-result.impressions, result.gone)
    assert compute_roc_auc(result.risk, result.gone) > baseline_auc
    assert result.risk.mean() == pytest.approx(base_rate.vanished[0], abs=0.02)
    assert index_by_series(
        outlook.dropout_risk(perturb_last_run(rankings))
    ).risk.equals(result.risk)


def test_predicts_next_run_when_backtest_is_disabled(spark):
    rows = [ranking("hose", 5, MONDAY + timedelta(day)) for day in range(4)]
    rankings = table(
        spark, "rankings", [*rows, ranking("rake", 9, MONDAY + timedelta(3))]
    )
    forecast = outlook.forecast_positions(rankings, backtest=False).orderBy("keyword")
    assert values(forecast, "actual") == [None, None]
    assert values(forecast, "predicted") == pytest.approx([5, 9])
    assert values(outlook.dropout_risk(rankings, backtest=False), "gone") == [
        None,
        None,
    ]


def test_clustering_converges_beats_trend_quintiles_and_is_deterministic(
    spark, data_dir
):
    log_positions = query(
        data_dir,
        f"WITH {POSITIONS_CTE} SELECT *, ln(greatest(position, 1)) AS level FROM positions",
    ).pivot(index=SERIES_KEY, columns="run_date", values="level")
    features = log_positions.sub(log_positions.mean(axis=1), axis=0).fillna(0)

    def compute_squared_distances(labels):
        centroids = features.groupby(labels).mean()
        dists = centroids.apply(
            lambda centroid: ((features - centroid) ** 2).sum(axis=1), axis=1
        ).T
        return (
            dists.to_numpy()[
                np.arange(len(labels)), centroids.index.get_indexer(labels)
            ],
            dists,
        )

    rankings = read_table(spark, data_dir, "rankings")
    result = index_by_series(trajectories.cluster_trajectories(rankings))
    assigned_dists, dists = compute_squared_distances(result.cluster)
    assert result.checks.tolist() == log_positions.count(axis=1).tolist()
    assert result.distance.tolist() == pytest.approx(assigned_dists, rel=1e-8, abs=1e-9)
    assert (assigned_dists <= dists.min(axis=1) + 1e-9).mean() >= 0.95

    trend = features.iloc[:, features.shape[1] // 2 :].sum(axis=1).rank(method="first")
    assert (
        assigned_dists.sum()
        <= compute_squared_distances((trend - 1) * 5 // len(trend))[0].sum()
    )
    assert index_by_series(
        trajectories.cluster_trajectories(rankings.repartition(5))
    ).equals(result)


def test_volume_estimates_beat_median_baseline_without_same_store_leakage(
    spark, sample_dir
):
    config, facts = read_tables(spark, sample_dir, "store_configs", "search_facts")
    result = index_by_series(volume.estimate_volumes(config, facts))
    reference = query(
        sample_dir,
        f"""WITH {ENTRIES_CTE}, {USABLE_FACTS_CTE}
        SELECT domain, keyword, country, sum(impressions), if(volume > 0, volume::DOUBLE, NULL)
        FROM usable JOIN tracked USING (domain, keyword, country) GROUP BY ALL""",
    )
    np.testing.assert_array_equal(
        result[["impressions", "volume"]], index_by_series(reference)
    )
    log_values = np.log(result.dropna())
    baseline_mae = (log_values.volume - log_values.volume.median()).abs().mean()
    assert (log_values.estimate - log_values.volume).abs().mean() < 0.45 * baseline_mae

    inflated = F.transform(
        "keywords", lambda element: element.withField("volume", F.lit(10**10))
    )
    keywords = F.when(F.col("domain") == MAIN_STORE, inflated).otherwise(
        F.col("keywords")
    )
    perturbed = index_by_series(
        volume.estimate_volumes(config.withColumn("keywords", keywords), facts)
    )
    assert perturbed.estimate[MAIN_STORE].equals(result.estimate[MAIN_STORE])
    assert not perturbed.estimate.equals(result.estimate)


def test_suggestions_favor_similar_stores_and_exclude_known_keywords(spark):
    ranked = {
        "garden 0": ["hose", "rake"],
        "garden 1": ["hose", "rake", "spade", "tracked"],
    }
    ranked["garden 2"] = ranked["garden 1"]
    ranked |= {f"kitchen {i}": ["pan", "pot"] for i in range(3)}
    rows = [
        ranking(kw, 5, domain=domain)
        for domain, keywords in ranked.items()
        for kw in keywords
    ]
    rows.append(ranking("abroad", 5, domain="garden 1", country="pol"))
    config = [store(1, "tracked", domain="garden 0"), store(2, domain="newcomer")]

    suggestions_df = suggestions.suggest_keywords(
        table(spark, "rankings", rows), table(spark, "store_configs", config), count=3
    )
    assert values(suggestions_df.orderBy("domain", "place"), "domain", "keyword") == [
        *(("garden 0", kw) for kw in ("spade", "pan", "pot")),
        *(("newcomer", kw) for kw in ("hose", "pan", "pot")),
    ]


def test_suggestions_beat_popularity_baseline_on_holdout_recall(
    spark, large_sample_dir
):
    rankings, config = read_tables(spark, large_sample_dir, "rankings", "store_configs")
    is_holdout = F.xxhash64(*SERIES_KEY) % 5 == 0
    holdout = set(
        values(rankings.where(is_holdout).select(SERIES_KEY).distinct(), *SERIES_KEY)
    )
    train_df = rankings.where(~is_holdout)
    empty_watchlists = config.withColumn("keywords", F.slice("keywords", 1, 0))
    suggested = set(
        values(suggestions.suggest_keywords(train_df, empty_watchlists), *SERIES_KEY)
    )

    train_series = train_df.select(SERIES_KEY).distinct().toPandas()
    popularity = train_series.groupby("country").keyword.value_counts()
    popular = {
        (domain, keyword, country)
        for (domain, country), store_series in train_series.groupby(
            ["domain", "country"]
        )
        for keyword in popularity[country].drop(store_series.keyword).index[:10]
    }
    assert len(suggested & holdout) > 1.5 * len(popular & holdout)


def test_topics_group_queries_by_subject_not_modifier(spark):
    queries = {
        "garden": ["cheap hose", "Hose reel", "hoses", "hosé, 20 m", "?!", "hosen"],
        "kitchen": ["cheap pan", "pan lid", "pan"],
    }
    rows = [
        fact(text, 4, MONDAY, domain=site)
        for site, texts in queries.items()
        for text in texts
    ]
    rows += [
        fact("pan", 9, MONDAY, domain="kitchen", impressions=20),
        fact(None, 4, MONDAY),
    ]
    report = topics.topic_report(table(spark, "search_facts", rows))
    assert sorted(
        values(report, "topic", "queries", "top_query", "impressions", "position")
    ) == [
        ("", 1, "?!", 10, 4),
        ("hose", 5, "Hose reel", 50, 4),
        ("pan", 3, "pan", 50, 6),
    ]


def test_topic_report_preserves_query_and_impression_totals(spark, data_dir):
    facts = read_table(spark, data_dir, "search_facts")
    totals = query(
        data_dir,
        """SELECT keyword, count(DISTINCT keyword) AS queries,
        sum(if(position IS NOT NULL AND impressions > 0, impressions, 0)) AS impressions
        FROM search_facts WHERE keyword IS NOT NULL GROUP BY keyword""",
    )
    merged = (
        topics.query_topics(facts)
        .toPandas()
        .merge(totals, "outer", "keyword", validate="1:1")
    )
    expected = merged.groupby("topic", dropna=False)[["queries", "impressions"]].sum()
    report = topics.topic_report(facts).toPandas().set_index("topic").sort_index()
    assert (report[expected.columns] == expected).all(axis=None)


def test_query_without_usable_facts_has_topic_but_adds_no_traffic(spark):
    rows = [
        fact("hose", 4, MONDAY),
        fact("Hose", None, MONDAY),
        fact("pot", 9, MONDAY, impressions=0),
    ]
    facts = table(spark, "search_facts", rows)
    assert dict(topics.query_topics(facts).collect()) == {
        "hose": "hose",
        "Hose": "hose",
        "pot": "pot",
    }
    report = values(
        topics.topic_report(facts), "topic", "queries", "impressions", "position"
    )
    assert sorted(report) == [("hose", 2, 10, 4), ("pot", 1, 0, None)]


def test_fit_logistic_warns_when_not_converged(spark, monkeypatch, recwarn):
    counts_df = spark.createDataFrame(
        [(0, 1, 99), (1, 30, 70), (3, 4, 9)], "x int, hits int, trials int"
    )
    regression.fit_logistic(counts_df, ["x"])
    assert UnconvergedFitWarning not in [warning.category for warning in recwarn]
    monkeypatch.setattr(regression, "MAX_STEPS", 1)
    with pytest.warns(UnconvergedFitWarning, match="did not settle"):
        regression.fit_logistic(counts_df, ["x"])


@pytest.mark.filterwarnings("ignore:the fit on")
def test_outlook_risk_is_low_for_stable_and_high_for_intermittent_keywords(spark):
    days = [MONDAY + timedelta(3 * i) for i in range(12)]
    stable = {f"steady {i}": 2 + i for i in range(30)}
    rows = [
        ranking(kw, pos, day, impressions=900)
        for kw, pos in stable.items()
        for day in days
    ]
    for i in range(30):
        rows += [
            ranking(f"flaky {i}", 40, day, impressions=1) for day in days[i % 2 :: 2]
        ]
    result = values(
        outlook.next_run_outlook(table(spark, "rankings", rows)),
        "keyword",
        "predicted",
        "risk",
    )
    assert {kw for kw, _, _ in result} == {
        *stable,
        *(f"flaky {i}" for i in range(1, 30, 2)),
    }
    for kw, predicted, risk in result:
        assert predicted == pytest.approx(stable.get(kw, 40), abs=0.1)
        assert risk < 0.1 if kw in stable else risk > 0.8
