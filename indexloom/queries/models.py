"""Models fitted to the stored prices."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from indexloom.models import forecasts, garch, market_factor, regimes, risk_profiles
from indexloom.operators.comovement import trailing_year_returns
from indexloom.operators.indicators import (
    with_drawdown,
    with_returns,
    with_rsi,
    with_volatility,
)
from indexloom.sources.inputs import Inputs

FIRST_FORECAST_DAY = dt.date(2024, 1, 1)


def volatility_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 7-day forward volatility from 2024 on, using a linear model fit on prior years."""
    features_df = with_volatility(with_returns(Inputs(spark, data_dir).prices))
    return forecasts.volatility_forecast(features_df, FIRST_FORECAST_DAY)


def direction_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a higher next close from 2024 on.

    Uses a logistic regression fit on prior years.
    """
    features_df = with_rsi(with_returns(Inputs(spark, data_dir).prices))
    return forecasts.direction_forecast(features_df, FIRST_FORECAST_DAY)


def garch_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH model per index and forecast next-day volatility."""
    return garch.garch_volatility(with_returns(Inputs(spark, data_dir).prices))


def volatility_regime_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each trading day as calm or turbulent using a per-index regime-switching model."""
    return regimes.volatility_regimes(with_returns(Inputs(spark, data_dir).prices))


def risk_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the indexes into four groups by return, volatility and drawdown."""
    features_df = with_drawdown(with_returns(Inputs(spark, data_dir).prices))
    return risk_profiles.cluster_profiles(risk_profiles.risk_profiles(features_df))


def market_factor_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each index's loading on the common factor of trailing-year returns."""
    inputs = Inputs(spark, data_dir)
    return market_factor.market_factor_loadings(
        trailing_year_returns(inputs.daily_ohlcv, inputs.latest_date)
    )
