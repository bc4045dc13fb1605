"""Market-wide queries: breadth, segments, rankings and correlations between indexes."""

from pyspark.sql import DataFrame, SparkSession

from indexloom.operators import comovement, lockstep, market, sketches
from indexloom.operators.indicators import with_returns
from indexloom.sources.inputs import Inputs


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily counts of advancers, decliners and record closes, plus the median return."""
    return market.compute_market_breadth(with_returns(Inputs(spark, data_dir).prices))


def country_composites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a chain-linked, equal-weighted composite of each country's indexes."""
    inputs = Inputs(spark, data_dir)
    return market.compute_country_composites(
        with_returns(inputs.prices), inputs.index_dim
    )


def rolling_market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each index's 60-day beta and correlation against the average of all indexes."""
    return market.compute_rolling_market_beta(
        with_returns(Inputs(spark, data_dir).prices)
    )


def yearly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each index's calendar-year return, ranked overall and within its category."""
    inputs = Inputs(spark, data_dir)
    return market.compute_yearly_performance(inputs.daily_ohlcv, inputs.index_dim)


def category_risk_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate return and risk metrics by country, by category, by both and overall."""
    inputs = Inputs(spark, data_dir)
    return market.compute_risk_rollup(with_returns(inputs.prices), inputs.index_dim)


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles (historical VaR) of each year's daily returns."""
    return sketches.estimate_yearly_return_quantiles(
        with_returns(Inputs(spark, data_dir).prices)
    )


def approx_correlated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find index pairs with trailing-year correlation >= 0.9 by hashing; may miss a few pairs."""
    inputs = Inputs(spark, data_dir)
    return lockstep.lockstep_pairs(
        comovement.trailing_year_returns(inputs.daily_ohlcv, inputs.latest_date)
    )


def correlation_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of indexes linked by trailing-year correlation >= 0.9."""
    inputs = Inputs(spark, data_dir)
    trailing_returns = comovement.trailing_year_returns(
        inputs.daily_ohlcv, inputs.latest_date
    )
    return comovement.correlation_clusters(
        trailing_returns, comovement.find_correlated_pairs(trailing_returns)
    )


def correlation_spanning_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the maximum spanning forest of each country's index correlation graph."""
    inputs = Inputs(spark, data_dir)
    return comovement.country_spanning_forests(
        with_returns(inputs.prices), inputs.index_dim
    )
