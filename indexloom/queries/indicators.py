"""Per-series cleaning, technical indicator and resampling queries."""

from pyspark.sql import DataFrame, SparkSession

from indexloom.operators import cleaning, indicators, smoothing, summaries
from indexloom.sources.inputs import Inputs


def clean_raw_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw bars, forward-fill missing prices, and drop empty and weekend bars."""
    return cleaning.clean_bars(Inputs(spark, data_dir).raw_bars)


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill prices in deduplicated raw bars, reporting fill count and close age per row."""
    return cleaning.forward_fill_with_audit(
        cleaning.get_latest_bars(Inputs(spark, data_dir).raw_bars)
    )


def exponential_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-period exponentially weighted mean of raw closes, continuing across nulls."""
    bars = cleaning.get_latest_bars(Inputs(spark, data_dir).raw_bars)
    closes = bars.select("index_name", "date", "close")
    return smoothing.with_exponential_mean(
        closes, "ewm_close", "close", key="index_name"
    )


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily return, price change, gain and loss for each stored bar."""
    daily_metrics = indicators.with_price_changes(
        indicators.with_returns(Inputs(spark, data_dir).prices)
    )
    return daily_metrics.select(
        "index_id", "date", "daily_return", "price_change", "gain", "loss"
    )


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored close with its 20-day and 50-day simple moving averages."""
    daily_metrics = indicators.with_moving_averages(Inputs(spark, data_dir).prices)
    return daily_metrics.select("index_id", "date", "close", "sma_20", "sma_50")


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling volatility over the last 7 and 30 returns for each stored bar."""
    daily_metrics = indicators.with_volatility(
        indicators.with_returns(Inputs(spark, data_dir).prices)
    )
    return daily_metrics.select("index_id", "date", "volatility_7d", "volatility_30d")


def relative_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-period RSI, its signal, and the average gain and loss for each stored bar."""
    daily_metrics = indicators.with_rsi(Inputs(spark, data_dir).prices, with_means=True)
    return daily_metrics.select(
        "index_id", "date", "avg_gain", "avg_loss", "rsi", "rsi_signal"
    )


def resampled_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample stored daily bars to weekly, monthly and yearly bars."""
    return summaries.resample(Inputs(spark, data_dir).prices)


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per registered index with its latest screening metrics and data staleness."""
    inputs = Inputs(spark, data_dir)
    daily_metrics = indicators.with_rsi(indicators.with_returns(inputs.prices))
    return summaries.build_latest_snapshot(
        daily_metrics, inputs.index_dim, inputs.latest_date
    )
