"""Tests for fitted models against brute-force references and data with known ground truth."""

import math

import numpy as np
import pandas as pd
import pytest

from indexloom.models import forecasts, garch, regimes, regression, risk_profiles
from indexloom.operators.indicators import with_returns, with_volatility
from indexloom.queries import models, models_sql
from indexloom.queries.common_sql import LAST_YEAR
from indexloom.queries.indicators_sql import DAILY_RETURNS
from indexloom.sources.inputs import Inputs
from tests.support import (
    assert_same_rows,
    closes,
    date_at_offset,
    make_df,
    generate_random_walk,
    run_sql,
    values,
)

RETURNS_SCHEMA = "index_id bigint, date date, daily_return double"
EXAMPLES_SCHEMA = "u double, v double, label boolean"
PROFILES_SCHEMA = "index_id bigint, avg_daily_return double, volatility double, max_drawdown_pct double"


def make_returns_df(spark, series):
    rows = [
        (n, date_at_offset(t), float(r))
        for n, returns in series.items()
        for t, r in enumerate(returns)
    ]
    return make_df(spark, RETURNS_SCHEMA, rows)


def test_least_squares_matches_numpy(spark):
    samples = np.random.default_rng(0).normal(size=(200, 3)) * [1e-3, 50, 1]
    examples_df = make_df(spark, "u double, v double, y double", samples.tolist())
    design = np.column_stack([np.ones(200), samples[:, :2]])
    model = regression.fit_least_squares(examples_df, ["u", "v"], "y")
    np.testing.assert_allclose(
        model.coefficients, np.linalg.lstsq(design, samples[:, 2])[0]
    )


@pytest.mark.parametrize("v", [lambda u: 0.3, lambda u: 1 - 0.1 * u])
def test_constant_or_collinear_features_yield_no_coefficients(spark, v):
    examples_df = make_df(
        spark, EXAMPLES_SCHEMA, [(u / 7, v(u / 7), u % 3 == 0) for u in range(30)]
    )
    assert (
        regression.fit_least_squares(examples_df, ["u", "v"], "u").coefficients is None
    )
    assert (
        regression.fit_logistic(examples_df, ["u", "v"], "label").coefficients is None
    )


@pytest.mark.parametrize(
    "label",
    [
        lambda u, n: True,
        lambda u, n: u > 0,
        lambda u, n: u > 0 or (u == 0 and n % 2 == 0),
    ],
)
def test_separable_labels_yield_no_coefficients(spark, label):
    rows = [(float(u), float(n), label(u, n)) for u in range(-2, 3) for n in range(6)]
    model = regression.fit_logistic(
        make_df(spark, EXAMPLES_SCHEMA, rows), ["u", "v"], "label"
    )
    assert model.coefficients is None


def test_logistic_fit_raises_if_not_converged_within_max_passes(spark):
    rows = [(float(u), float(n), u + n % 4 > 1) for u in range(-2, 3) for n in range(9)]
    examples_df = make_df(spark, EXAMPLES_SCHEMA, rows)
    assert (
        regression.fit_logistic(examples_df, ["u", "v"], "label").coefficients
        is not None
    )
    with pytest.raises(ArithmeticError, match="2 passes"):
        regression.fit_logistic(examples_df, ["u", "v"], "label", max_passes=2)


def test_direction_probabilities_match_maximum_likelihood_fit(spark, data_dir):
    examples = run_sql(models_sql.DIRECTION_EXAMPLES, data_dir)
    design = np.column_stack(
        [np.ones(len(examples)), examples["daily_return"], examples["rsi"]]
    )
    is_training = examples["is_training"].to_numpy()
    x = design[is_training]
    y = examples["went_up"].filter(is_training).to_numpy()
    weights = np.zeros(3)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ weights))
        weights += np.linalg.pinv(x.T * (p * (1 - p)) @ x) @ x.T @ (y - p)

    scored = examples.select(["index_id", "date", "went_up"]).add_column(
        2, "up_probability", [1 / (1 + np.exp(-design @ weights))]
    )
    expected = scored.filter(examples["is_scored"])
    assert_same_rows(
        models.direction_classifier(spark, data_dir), expected, tolerance=1e-7
    )


def test_volatility_forecast_has_no_lookahead_bias(spark):
    def get_first_forecast(future_closes):
        features_df = with_volatility(
            with_returns(
                closes(spark, {1: generate_random_walk(201, 1) + future_closes})
            )
        )
        return values(
            forecasts.volatility_forecast(features_df, date_at_offset(200)), "predicted"
        )[0]

    assert get_first_forecast(generate_random_walk(30, 2)) == pytest.approx(
        get_first_forecast([1.0, 9.0] * 15)
    )


def compute_garch_loss(returns, alpha, beta):
    """Compute the loss and next-step variance directly from the GARCH(1,1) recursion."""
    mean_square = np.mean(returns**2)
    variance, total = mean_square, 0.0
    for r in returns:
        total = total + np.log(variance) + r * r / variance
        variance = mean_square * (1 - alpha - beta) + alpha * r * r + beta * variance
    return total / len(returns), variance


def test_garch_loss_is_no_worse_than_grid_search(spark, data_dir):
    returns_pdf = run_sql(DAILY_RETURNS, data_dir).sort_by("date").to_pandas()
    series = {
        n: r.dropna().to_numpy()
        for n, r in returns_pdf.groupby("index_id")["daily_return"]
    }
    series = {
        n: returns
        for n, returns in series.items()
        if len(returns) >= 250 and returns.any()
    }
    grid = np.array([(a, b) for a in range(100) for b in range(100 - a)]).T / 100

    fits = models.garch_volatility(spark, data_dir).collect()
    assert sorted(fit.index_id for fit in fits) == sorted(series)
    for fit in fits:
        returns = series[fit.index_id]
        loss, variance = compute_garch_loss(returns, fit.alpha, fit.beta)
        assert min(fit.alpha, fit.beta) >= 0 and fit.alpha + fit.beta <= 0.999
        assert (
            fit.return_count,
            fit.mean_square,
            fit.loss,
            fit.next_volatility,
        ) == pytest.approx(
            (len(returns), np.mean(returns**2), loss, math.sqrt(variance))
        )
        assert loss <= compute_garch_loss(returns, *grid)[0].min() + 1e-3


def test_garch_recovers_parameters_of_simulated_series(spark):
    variance, returns = 1e-4, []
    for shock in np.random.default_rng(0).normal(size=6000):
        returns.append(shock * variance**0.5)
        variance = 1e-4 * 0.05 + 0.15 * returns[-1] ** 2 + 0.8 * variance
    (fit,) = garch.garch_volatility(make_returns_df(spark, {1: returns})).collect()
    assert (fit.alpha, fit.beta) == pytest.approx((0.15, 0.8), abs=0.04)


def simulate_regimes(seed, days=2000):
    rng = np.random.default_rng(seed)
    is_turbulent = (rng.random(days) < 0.02).cumsum() % 2 == 1
    return is_turbulent, rng.normal(size=days) * np.where(is_turbulent, 0.03, 0.01)


def test_regime_model_recovers_simulated_regimes_despite_outliers(spark):
    is_turbulent, returns = simulate_regimes(0)
    returns[700:702] = 9, -0.9
    rows = (
        regimes.volatility_regimes(make_returns_df(spark, {1: returns}))
        .orderBy("date")
        .collect()
    )
    assert (
        np.mean(np.array([row.regime == "turbulent" for row in rows]) == is_turbulent)
        > 0.93
    )
    model = rows[0]
    assert (model.calm_volatility, model.turbulent_volatility) == pytest.approx(
        (0.01, 0.03), 0.1
    )
    assert (model.calm_persistence, model.turbulent_persistence) == pytest.approx(
        [0.98] * 2, 0.02
    )


def test_regimes_are_fitted_independently_per_series(spark):
    series = {n: simulate_regimes(n, 1 + 13 * n)[1] for n in range(40)}
    all_series_df = regimes.volatility_regimes(make_returns_df(spark, series))
    single_series_df = regimes.volatility_regimes(
        make_returns_df(spark, {20: series[20]})
    )
    assert_same_rows(all_series_df.where("index_id = 20"), single_series_df)


def test_stricter_tolerance_does_not_change_regimes(spark, sample_dir):
    returns_df = with_returns(Inputs(spark, sample_dir).prices)
    default_df, strict_df, early_stop_df = (
        regimes.volatility_regimes(returns_df, **options).select(
            "index_id", "date", "regime", "converged"
        )
        for options in ({}, {"tolerance": 1e-14}, {"max_passes": 3})
    )
    assert_same_rows(default_df, strict_df)
    assert not early_stop_df.where("NOT converged").isEmpty()


def test_stale_prices_form_calm_regime_only_when_not_skipped(spark):
    returns_df = make_returns_df(
        spark, {1: [*np.random.default_rng(0).normal(0, 0.01, 200), *[0.0] * 100]}
    )
    assert regimes.volatility_regimes(returns_df).first().calm_volatility > 0.008
    assert (
        regimes.volatility_regimes(returns_df, skip_unchanged=False)
        .first()
        .calm_volatility
        < 0.002
    )


def test_regime_model_labels_every_input_row(spark, data_dir):
    labelled = models.volatility_regime_model(spark, data_dir).toArrow()
    columns = ["index_id", "date", "daily_return"]
    assert_same_rows(
        labelled.select(columns), run_sql(DAILY_RETURNS, data_dir).select(columns)
    )
    regimes_pdf = labelled.to_pandas()
    assert (
        regimes_pdf.turbulent_probability.between(0, 1).all()
        and regimes_pdf.converged.all()
    )
    assert (regimes_pdf.calm_volatility <= regimes_pdf.turbulent_volatility).all()
    assert (regimes_pdf.regime[regimes_pdf.turbulent_volatility == 0] == "calm").all()


def test_factor_loadings_match_leading_eigenvector_of_full_matrix(spark, data_dir):
    returns_pdf = run_sql(
        f"WITH {LAST_YEAR} SELECT * FROM last_year", data_dir
    ).to_pandas()
    wide_pdf = returns_pdf.pivot(
        index="date", columns="index_id", values="daily_return"
    )
    wide_pdf = wide_pdf.loc[:, wide_pdf.nunique() > 1]
    z = ((wide_pdf - wide_pdf.mean()) / wide_pdf.std()).fillna(0).to_numpy()

    actual = sorted(models.market_factor_loadings(spark, data_dir).collect())
    assert [row.index_id for row in actual] == list(wide_pdf.columns)
    if actual:
        eigenvalues, eigenvectors = np.linalg.eigh(z.T @ z)
        leading_eigenvector = eigenvectors[:, -1] * np.sign(eigenvectors[:, -1].sum())
        np.testing.assert_allclose(
            [row.loading for row in actual], leading_eigenvector, atol=1e-9
        )
        explained_shares = [row.explained_share for row in actual]
        np.testing.assert_allclose(
            explained_shares, eigenvalues[-1] / eigenvalues.sum()
        )


def assert_converged(clustered):
    points = clustered[list(risk_profiles.FEATURES)]
    points = ((points - points.mean()) / points.std()).loc[:, points.nunique() > 1]
    centroids = points.groupby(clustered.cluster_no).mean()
    distinct_count = len(clustered.drop_duplicates(list(risk_profiles.FEATURES)))
    assert list(centroids.index) == list(range(1, min(distinct_count, 4) + 1))
    assert clustered.groupby("cluster_no").volatility.mean().is_monotonic_increasing
    distances = pd.DataFrame(
        {n: ((points - c) ** 2).sum(axis=1) for n, c in centroids.iterrows()}
    )
    assigned_distances = [
        distances.at[row, n] for row, n in clustered.cluster_no.items()
    ]
    assert (assigned_distances > distances.min(axis=1) + 1e-12).sum() <= 0.01 * len(
        clustered
    )


def test_risk_clustering_converges_on_stored_indexes(spark, data_dir):
    clustered = models.risk_profile_clusters(spark, data_dir).toArrow()
    assert_same_rows(
        clustered.drop("cluster_no"), run_sql(models_sql.RISK_PROFILES, data_dir)
    )
    assert_converged(clustered.to_pandas())


@pytest.mark.parametrize(
    "points",
    [
        [(0.1, 0.1, 0.1)],
        [(0.1, 0.1, 0.1)] * 7 + [(0.1, 0.2, 0.1)],
        [(0.0, 0.1, 0.0)] * 500 + [(1.0, 0.1, 0.0), (2.0, 0.1, 0.0), (1e6, 0.1, 0.0)],
        np.random.default_rng(0).standard_t(3, (1500, 3)).tolist(),
    ],
    ids=["one point", "two distinct points", "one hot point", "no clear groups"],
)
def test_risk_clustering_converges_on_edge_cases(spark, points):
    profiles_df = make_df(
        spark, PROFILES_SCHEMA, [(n, *point) for n, point in enumerate(points)]
    )
    assert_converged(risk_profiles.cluster_profiles(profiles_df).toArrow().to_pandas())
