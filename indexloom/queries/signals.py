"""Signal queries on the stored prices: episodes, crossovers, return shocks and backtests."""

from pyspark.sql import DataFrame, SparkSession

from indexloom.operators import backtest, episodes, indicators
from indexloom.sources.inputs import Inputs


def rsi_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each overbought or oversold episode with its entry, exit, length and extreme RSI."""
    return episodes.rsi_episodes(indicators.with_rsi(Inputs(spark, data_dir).prices))


def drawdown_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each drawdown episode with its peak, trough and recovery dates."""
    return episodes.drawdown_episodes(
        indicators.with_drawdown(Inputs(spark, data_dir).prices)
    )


def sma_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which an index's 20-day SMA crosses its 50-day SMA."""
    return episodes.sma_crossovers(
        indicators.with_moving_averages(Inputs(spark, data_dir).prices)
    )


def return_shocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find returns beyond four times the index's trailing volatility, e.g. crashes or bad data."""
    returns_df = indicators.with_returns(Inputs(spark, data_dir).prices)
    return episodes.return_shocks(indicators.with_volatility(returns_df, sizes=[30]))


def signal_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize forward returns over 1, 5 and 20 trading days for each RSI signal type."""
    return episodes.signal_forward_returns(
        indicators.with_rsi(Inputs(spark, data_dir).prices)
    )


def rsi_signal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each index's stored RSI signal against a buy-and-hold benchmark."""
    inputs = Inputs(spark, data_dir)
    return backtest.rsi_signal_backtest(
        inputs.daily_ohlcv, inputs.technical_indicators, inputs.index_dim
    )
