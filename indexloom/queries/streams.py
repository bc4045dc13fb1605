"""Backfill the streaming jobs from the stored tables, restarting after each batch.

Each output table's partition grain and bucket count are derived from the size of the first batch.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indexloom.runtime import make_scratch_path
from indexloom.sources.inputs import Inputs
from indexloom.streaming import feed, landing, monitors
from indexloom.streaming.job import split_into_batches


def stream_bar_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest bar for each ticker and date from the vendor feed."""
    job = feed.BarUpserts(spark, make_scratch_path(spark, "bar-upserts"), grain=None)
    return job.replay(_batch_by_arrival(Inputs(spark, data_dir).vendor_bars))


def stream_monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly price and volume per listed series, updating as corrections arrive."""
    inputs = Inputs(spark, data_dir)
    job_dir = make_scratch_path(spark, "monthly-bars")
    job = feed.MonthlyBars(spark, job_dir, inputs.universe, grain=None)
    return job.replay(_batch_by_arrival(inputs.vendor_bars))


def stream_feed_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, late and unlisted-ticker vendor deliveries per hour."""
    inputs = Inputs(spark, data_dir)
    job_dir = make_scratch_path(spark, "feed-activity")
    job = feed.FeedActivity(spark, job_dir, inputs.universe, grain=None)
    return job.replay(_batch_by_arrival(inputs.vendor_bars))


def stream_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse or quarantine incoming CSV lines, and count valid and invalid lines per series."""
    job = landing.LandedLines(spark, make_scratch_path(spark, "landed-lines"))
    return job.replay(
        split_into_batches(Inputs(spark, data_dir).csv_lines, F.col("line_no"))
    )


def stream_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seven daily indicators incrementally as bars arrive."""
    job = monitors.Indicators(spark, make_scratch_path(spark, "indicators"))
    return job.replay(_batch_by_date(Inputs(spark, data_dir).daily_ohlcv))


def stream_rsi_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert each time an index enters the overbought or oversold zone."""
    inputs = Inputs(spark, data_dir)
    job = monitors.RsiAlerts(
        spark, make_scratch_path(spark, "rsi-alerts"), inputs.index_dim
    )
    return job.replay(_batch_by_date(inputs.daily_ohlcv))


def stream_drawdown_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each index's current drawdown from its all-time high as bars arrive."""
    job = monitors.DrawdownMonitor(spark, make_scratch_path(spark, "drawdown-monitor"))
    return job.replay(_batch_by_date(Inputs(spark, data_dir).daily_ohlcv))


def _batch_by_arrival(deliveries_df: DataFrame) -> list[DataFrame]:
    return split_into_batches(
        deliveries_df, F.unix_date(F.col("received_at").cast("date"))
    )


def _batch_by_date(bars_df: DataFrame) -> list[DataFrame]:
    return split_into_batches(bars_df, F.unix_date("date"))
