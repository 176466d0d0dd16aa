"""Test models against brute-force references and simulated series with known parameters."""

from itertools import product

import numpy as np
import pandas as pd
import pytest

from ratemill.models import (
    clusters,
    factor,
    large_moves,
    panel,
    queries,
    regimes,
    regression,
    volatility,
)
from ratemill.schemas import FACT_KEY, SERIES_KEY
from ratemill.statements import statement
from tests.builders import day, make_facts_df, series
from tests.compare import assert_same_table, column, rows, run_sql


def series_from_changes(code: str, pct_changes, feed_id: int = 1) -> list[dict]:
    """Build a series that starts at 1000 and compounds the given percent changes."""
    prices = 1000 * np.cumprod([1, *(1 + np.asarray(pct_changes) / 100)])
    return series(code, prices.round(6).tolist(), feed_id=feed_id)


def load_facts_with_changes(data_dir: str) -> pd.DataFrame:
    """Load all facts in key order with `change` (percent) and `age` (days before the feed's latest date)."""
    sql = f"""
        SELECT *, pct_change::DOUBLE AS change,
               max(rate_date) OVER (PARTITION BY feed_id) - rate_date AS age
        FROM ({statement("daily_change")}) ORDER BY feed_id, currency_code, rate_date
    """
    return run_sql(sql, data_dir).to_pandas()


def test_trend_forecast_recovers_constant_growth_rate(spark):
    rate_series = (
        series_from_changes("UP", [1] * 9),
        series("PEG", [4] * 5),
        series("FEW", [1] * 4),
    )
    pegged, rising = rows(regression.trend_forecast(make_facts_df(spark, *rate_series)))
    assert pegged[1:] == ("PEG", 5, 1, day(16), pytest.approx(4))
    assert rising[3:] == (pytest.approx(1.01), day(16), pytest.approx(1000 * 1.01**16))


def test_basket_weights_are_recovered_unless_anchors_are_collinear(spark):
    usd, eur = np.random.default_rng(1).normal(0, 1, (2, 60))
    rate_series = [
        series_from_changes(code, changes, feed_id)
        for feed_id, second_anchor in enumerate(
            [eur, usd * 2, eur * 0, eur * 0 + 0.1], 1
        )
        for code, changes in {
            "USD": usd,
            "EUR": second_anchor,
            "MIX": np.where(
                np.arange(60) == 7, 900, 0.1 + 0.7 * usd + 0.3 * second_anchor
            ),
            "PEG": usd,
        }.items()
    ]
    assert rows(regression.basket_weights(make_facts_df(spark, *rate_series))) == [
        (1, "MIX", 59, pytest.approx(0.7, abs=1e-4), pytest.approx(0.3, abs=1e-4)),
        (1, "PEG", 60, pytest.approx(1), 0),
    ]


def test_ewma_does_not_truncate_long_history(spark):
    facts_df = make_facts_df(
        spark, series("A", [100] + [110] * 3000), series("B", [1, 0, 5, 10])
    )
    ewma_df = volatility.ewma_volatility(facts_df)
    decaying_volatility = column(
        ewma_df.where("currency_code = 'A'"), "ewma_volatility"
    )
    np.testing.assert_allclose(
        decaying_volatility, 10 * np.sqrt(0.94) ** np.arange(3000), rtol=1e-9
    )
    volatility_with_zero_rate = column(
        ewma_df.where("currency_code = 'B'"), "ewma_volatility"
    )
    assert volatility_with_zero_rate == pytest.approx([100, 100])


def test_garch_recovers_parameters_and_beats_constant_baseline_one_day_ahead(spark):
    rng, variance, returns = np.random.default_rng(2), np.ones(24), []
    for _ in range(1000):
        returns.append(rng.normal(0, np.sqrt(variance)))
        variance = 0.05 + 0.15 * returns[-1] ** 2 + 0.8 * variance
    simulated = [
        series_from_changes("SIM", path, feed_id)
        for feed_id, path in enumerate(np.transpose(returns))
    ]
    edge_cases = (
        series("PEG", [3] * 50),
        series_from_changes("FEW", [1, -1, 1]),
        series("ONE", [1, 2]),
    )
    forecast = volatility.garch_forecast(
        make_facts_df(spark, *simulated, *edge_cases)
    ).toPandas()

    fits = forecast.query("currency_code == 'SIM' and days_ahead == 1").sort_values(
        "feed_id"
    )
    assert (fits.alpha.median(), fits.beta.median()) == pytest.approx(
        (0.15, 0.8), abs=0.03
    )
    forecast_mae, baseline_mae = (
        np.abs(fits[name] - np.sqrt(variance)).mean()
        for name in ("forecast_volatility", "long_run_volatility")
    )
    assert forecast_mae < baseline_mae / 3
    long_run_gaps = (forecast.forecast_volatility - forecast.long_run_volatility).abs()
    assert long_run_gaps.groupby(forecast.days_ahead).mean().is_monotonic_decreasing
    edge_case_forecasts = (
        forecast.query("currency_code != 'SIM'")
        .groupby("currency_code")
        .forecast_volatility
    )
    expected = {"PEG": 0, "FEW": 1.2, "ONE": np.nan}
    assert edge_case_forecasts.mean().to_dict() == pytest.approx(
        expected, rel=0.2, nan_ok=True
    )


def test_crisis_is_labelled_turbulent_and_raises_forecast_at_any_magnitude(spark):
    calm_changes = np.random.default_rng(4).normal(0, 0.2, 120)
    shock_sizes = {"LOW": 19, "MID": 30, "TOP": 60}
    crises = [
        series_from_changes(code, [*calm_changes, *[size, -size] * 5])
        for code, size in shock_sizes.items()
    ]
    outlier_series = series_from_changes(
        "BAD", [*calm_changes[:60], 900, -90, *calm_changes[60:]]
    )
    facts_df = make_facts_df(spark, *crises, outlier_series)

    next_day = volatility.garch_forecast(facts_df).where("days_ahead = 1").toPandas()
    forecasts = next_day.set_index("currency_code").forecast_volatility
    assert (
        forecasts["BAD"]
        < 0.5
        < 15
        < forecasts["LOW"]
        < forecasts["MID"]
        < forecasts["TOP"]
    )
    assert set(next_day.query("currency_code != 'BAD'").as_of_date) == {day(130)}
    labelled_df = regimes.volatility_regimes(facts_df)
    assert column(labelled_df.where("is_outlier"), "pct_change") == [900, -90]
    turbulent_df = labelled_df.where("regime = 'turbulent'")
    expected = [
        (code, day(day_offset))
        for code in shock_sizes
        for day_offset in range(121, 131)
    ]
    assert rows(turbulent_df, "currency_code", "rate_date") == expected


def test_every_series_gets_forecast_row_and_regime_count(spark):
    facts_df = make_facts_df(
        spark, series("NEW", [1]), series("NIL", [0] * 9), series("TWO", [4, 5, 4])
    )
    next_day_df = volatility.garch_forecast(facts_df).where("days_ahead = 1")
    estimates_df = next_day_df.selectExpr(
        "currency_code", "observations", "forecast_volatility > 0"
    )
    assert rows(estimates_df) == [("NEW", 0, None), ("NIL", 0, None), ("TWO", 2, True)]
    regime_counts_df = (
        regimes.volatility_regimes(facts_df)
        .select("currency_code", "regimes")
        .distinct()
    )
    assert rows(regime_counts_df) == [("NEW", 0), ("NIL", 0), ("TWO", 1)]


def test_regimes_have_converged(spark, awkward_data, monkeypatch):
    labels = rows(queries.volatility_regimes(spark, awkward_data), *FACT_KEY, "regime")
    monkeypatch.setattr(regimes, "_LEAST_GAIN", 1e-7)
    assert (
        rows(queries.volatility_regimes(spark, awkward_data), *FACT_KEY, "regime")
        == labels
    )


def test_detects_regimes_and_ignores_single_outlier(spark):
    rng = np.random.default_rng(3)
    is_turbulent = np.repeat([False, True, False, True, False], [120, 60, 150, 40, 80])
    calm_changes = rng.normal(0, 0.3, 400)
    calm_changes[200:202] = 15, -13
    facts_df = make_facts_df(
        spark,
        series_from_changes("TWO", rng.normal(0.1, np.where(is_turbulent, 1.2, 0.3))),
        series_from_changes("ONE", calm_changes),
        series("PEG", [2] * 40),
        series("NIL", [0] * 40),
        series("NEW", [1]),
    )
    labelled = regimes.volatility_regimes(facts_df).toPandas().sort_values(FACT_KEY)
    assert (
        len(labelled) == facts_df.count()
        and labelled.turbulent_probability.between(0, 1).all()
    )

    two_regime_series = labelled.query("currency_code == 'TWO'")[1:]
    assert ((two_regime_series.regime == "turbulent") == is_turbulent).mean() > 0.97
    volatilities = (
        two_regime_series.groupby("regime").regime_volatility.mean().to_dict()
    )
    assert volatilities == pytest.approx({"calm": 0.3, "turbulent": 1.2}, rel=0.2)
    assert set(labelled.query("currency_code != 'TWO'").regime) == {"calm"}


@pytest.mark.parametrize(
    "name", ["ewma_volatility", "volatility_forecast", "volatility_regimes"]
)
def test_series_fit_is_independent_of_panel_size(
    spark, awkward_data, monkeypatch, name
):
    batched_result = getattr(queries, name)(spark, awkward_data).toArrow()
    monkeypatch.setattr(panel, "_VALUES_PER_PANEL", 1)
    assert_same_table(
        getattr(queries, name)(spark, awkward_data).toArrow(), batched_result
    )


def test_common_factor_matches_largest_eigenvalue(spark, any_data):
    expected = []
    for feed_id, recent_facts in (
        load_facts_with_changes(any_data).query("age <= 90").groupby("feed_id")
    ):
        change_matrix = recent_facts.pivot(
            index="rate_date", columns="currency_code", values="change"
        )
        if change_matrix.shape[0] >= 20 and change_matrix.shape[1] >= 2:
            eigenvalues = np.linalg.eigvalsh(
                change_matrix.where(change_matrix.abs() <= 20, 0).cov()
            )
            explained_ratio = (
                eigenvalues[-1] / eigenvalues.sum() if eigenvalues.sum() else None
            )
            expected.append(
                pytest.approx(
                    (feed_id, *change_matrix.shape, eigenvalues[-1], explained_ratio)
                )
            )
    assert expected and rows(queries.common_factor(spark, any_data)) == expected


def test_common_factor_handles_wide_and_zero_variance_feeds(spark):
    rng = np.random.default_rng(4)
    returns = (rng.normal(0, 1, 21) + rng.normal(0, 1, (300, 21))).round(2)
    wide_feed = [
        series_from_changes(str(i), changes) for i, changes in enumerate(returns)
    ]
    zero_variance_feed = [
        series_from_changes(code, [0.1] * 21, feed_id=2) for code in ("A", "B")
    ]
    eigenvalues = np.linalg.eigvalsh(np.cov(returns))
    assert rows(
        factor.common_factor(
            make_facts_df(spark, *wide_feed, *zero_variance_feed), days=20
        )
    ) == [
        pytest.approx(
            (1, 21, 300, eigenvalues[-1], eigenvalues[-1] / eigenvalues.sum())
        ),
        (2, 21, 2, 0, None),
    ]


def test_large_move_model_matches_ridge_logistic_regression_on_training_set(
    spark, any_data
):
    moves = load_facts_with_changes(any_data).dropna(subset="change")
    moves = moves.assign(size=moves.change.abs(), intercept=1.0)
    sizes = moves.groupby(SERIES_KEY)["size"]
    for span in (5, 20):
        moves[span] = np.log1p(
            sum(sizes.shift(lag) for lag in range(1, span + 1)) / span
        )
    examples = moves.dropna(subset=[20])
    training = examples.query("age > 90")
    held_out = examples.query("age <= 90")

    predictions = (
        queries.large_move_model(spark, any_data).orderBy(*FACT_KEY).toPandas()
    )
    assert predictions[FACT_KEY].values.tolist() == held_out[FACT_KEY].values.tolist()
    assert predictions.large_move.tolist() == (held_out["size"] >= 1).tolist()
    if training.empty:
        assert predictions.probability.isna().all()
        return
    x = training[["intercept", 5, 20]].to_numpy()
    y = (training["size"] >= 1).to_numpy()
    weights = np.zeros(3)
    ridge = np.diag([0, 0.001, 0.001])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        hessian = (x.T * p * (1 - p)) @ x / len(x) + ridge
        weights -= np.linalg.solve(hessian, x.T @ (p - y) / len(x) + ridge @ weights)
    expected = 1 / (1 + np.exp(-held_out[["intercept", 5, 20]].to_numpy() @ weights))
    np.testing.assert_allclose(predictions.probability, expected, rtol=1e-6)
    assert predictions.groupby("large_move").probability.mean().is_monotonic_increasing


def test_large_move_model_requires_both_classes_in_training_set(spark):
    facts_df = make_facts_df(spark, series_from_changes("A", [0.1] * 40 + [5, 0.1]))
    scored_df = large_moves.predict_large_moves(facts_df, held_out_days=1)
    assert rows(scored_df, "large_move", "probability") == [(False, None), (True, None)]


def standardise_features(clustered: pd.DataFrame) -> np.ndarray:
    points = clustered[["avg_daily_pct", "volatility"]]
    return ((points - points.mean()) / points.std(ddof=0)).to_numpy()


def test_clusters_converge_and_features_exclude_outliers(spark, any_data):
    changes = (
        load_facts_with_changes(any_data)
        .query("abs(change) <= 20")
        .groupby(SERIES_KEY)
        .change
    )
    expected = changes.agg(["count", "mean", "std"]).query("count >= 20")
    clustered = queries.series_clusters(spark, any_data).orderBy(*SERIES_KEY).toPandas()
    features = clustered[["avg_daily_pct", "volatility"]]
    np.testing.assert_allclose(features, expected[["mean", "std"]], atol=1e-12)

    points = standardise_features(clustered)
    centroids = np.array(
        [
            points[clustered.cluster_id == cluster_id].mean(axis=0)
            for cluster_id in range(4)
        ]
    )
    nearest_centroid = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(
        axis=1
    )
    assert (nearest_centroid == clustered.cluster_id).mean() >= 0.99


def test_clustering_finds_global_optimum_on_small_input(spark):
    rng = np.random.default_rng(5)
    distribution_params = zip(rng.normal(0, 0.3, 8), rng.lognormal(-1, 1, 8))
    rate_series = [
        series_from_changes(str(n), rng.normal(*params, 30))
        for n, params in enumerate(distribution_params)
    ]
    clustered = clusters.cluster_series(make_facts_df(spark, *rate_series)).toPandas()
    points = standardise_features(clustered)

    def compute_inertia(labels: np.ndarray) -> np.ndarray:
        membership = labels[:, None] == np.arange(4)[:, None]
        explained = ((membership @ points) ** 2).sum(axis=2) / membership.sum(
            axis=2
        ).clip(1)
        return (points**2).sum() - explained.sum(axis=1)

    min_inertia = compute_inertia(np.array(list(product(range(4), repeat=8)))).min()
    assert compute_inertia(clustered.cluster_id.to_numpy()[None]) == pytest.approx(
        min_inertia
    )


@pytest.mark.parametrize(
    ("drifts", "count"),
    [([0, 0, 0], 1), ([0, 0, 1, 1, 5], 3), ([0, 0.0001, 0.0002, 9, 9], 4)],
)
def test_each_distinct_point_gets_own_cluster_up_to_k(spark, drifts, count):
    rate_series = [
        series_from_changes(str(i), [drift] * 25) for i, drift in enumerate(drifts)
    ]
    clustered_df = clusters.cluster_series(make_facts_df(spark, *rate_series))
    assignments = set(rows(clustered_df, "cluster_id", "avg_daily_pct"))
    assert sorted(cluster_id for cluster_id, _ in assignments) == list(range(count))
