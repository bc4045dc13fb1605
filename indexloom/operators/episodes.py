"""Detect consecutive runs and events in time series. Bars must be unique per index and date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from indexloom.functions.finance import OVERBOUGHT, drawdown_pct, is_extreme_signal
from indexloom.functions.numeric import relative_change
from indexloom.functions.windows import date_ordered_window, expanding_window


def group_consecutive_runs(df: DataFrame, state_column: str) -> GroupedData:
    """Group each index's consecutive rows with the same ``state_column`` value (gaps and islands).

    Also adds ``previous_date`` and ``next_date`` so callers can find the dates adjacent to a run.
    """
    window = date_ordered_window()
    boundary_columns = {
        "previous_date": F.lag("date").over(window),
        "next_date": F.lead("date").over(window),
        "starts_run": ~F.col(state_column).eqNullSafe(F.lag(state_column).over(window)),
    }
    run_id = F.count_if("starts_run").over(expanding_window())
    return (
        df.withColumns(boundary_columns)
        .withColumn("run", run_id)
        .groupBy("index_id", "run", state_column)
    )


def rsi_episodes(daily_metrics: DataFrame) -> DataFrame:
    """Return each run of overbought or oversold days, with its most extreme ``rsi``."""
    extreme_rsi = F.when(F.col("rsi_signal") == OVERBOUGHT, F.max("rsi")).otherwise(
        F.min("rsi")
    )
    episodes = group_consecutive_runs(daily_metrics, "rsi_signal").agg(
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        F.count("*").alias("day_count"),
        extreme_rsi.alias("extreme_rsi"),
        F.max_by("next_date", "date").alias("exit_date"),
    )
    return episodes.where(is_extreme_signal()).select(
        "index_id",
        "start_date",
        "end_date",
        "rsi_signal",
        "day_count",
        "extreme_rsi",
        "exit_date",
    )


def drawdown_episodes(drawdowns: DataFrame) -> DataFrame:
    """Return each run of closes below ``peak_close``, with its peak, trough and recovery dates."""
    flagged_drawdowns = drawdowns.withColumn(
        "under_water", F.col("close") < F.col("peak_close")
    )
    episodes = group_consecutive_runs(flagged_drawdowns, "under_water").agg(
        F.min("previous_date").alias("peak_date"),
        F.min_by("date", F.struct("close", "date")).alias("trough_date"),
        F.max_by("next_date", "date").alias("recovery_date"),
        drawdown_pct(F.min("close"), F.max("peak_close")).alias("depth_pct"),
        F.count("*").alias("day_count"),
    )
    return episodes.where("under_water").drop("run", "under_water")


def stale_price_runs(prices: DataFrame, min_days: int = 5) -> DataFrame:
    """Return runs of at least ``min_days`` consecutive rows with an unchanged close."""
    runs = group_consecutive_runs(prices, "close").agg(
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        F.count("*").alias("day_count"),
        F.max_by("next_date", "date").isNull().alias("is_current"),
    )
    return runs.where(F.col("day_count") >= min_days).select(
        "index_id", "start_date", "end_date", "day_count", "close", "is_current"
    )


def sma_crossovers(averages: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Return the days when ``sma_20`` starts or stops exceeding ``sma_50`` plus ``tolerance``."""
    is_above = F.col("sma_20") - F.col("sma_50") > tolerance
    direction = F.when(is_above, "up").otherwise("down").alias("direction")
    return (
        averages.withColumn("was_above", F.lag(is_above).over(date_ordered_window()))
        .where(is_above != F.col("was_above"))
        .select("index_id", "date", direction, "close", "sma_20", "sma_50")
    )


def return_shocks(
    daily_metrics: DataFrame, multiplier: float = 4.0, min_volatility: float = 1e-9
) -> DataFrame:
    """Find returns whose magnitude exceeds ``multiplier`` times the prior day's ``volatility_30d``.

    A prior volatility at or below ``min_volatility`` indicates a stale price, so the day is skipped.
    """
    prior_volatility = F.col("prior_volatility")
    return (
        daily_metrics.withColumn(
            "prior_volatility", F.lag("volatility_30d").over(date_ordered_window())
        )
        .where(
            (prior_volatility > min_volatility)
            & (F.abs("daily_return") > multiplier * prior_volatility)
        )
        .select("index_id", "date", "daily_return", "prior_volatility")
        .withColumn("score", F.try_divide("daily_return", prior_volatility))
    )


def signal_forward_returns(
    daily_metrics: DataFrame, horizons: Sequence[int] = (1, 5, 20)
) -> DataFrame:
    """Aggregate forward returns across all indexes by ``rsi_signal`` and horizon (in rows)."""
    future_closes = {
        f"close_{horizon}": F.lead("close", horizon).over(date_ordered_window())
        for horizon in horizons
    }
    forward_returns = [
        F.struct(
            F.lit(horizon).alias("horizon"),
            relative_change(future_close, "close").alias("outcome"),
        )
        for horizon, future_close in zip(horizons, future_closes)
    ]
    return (
        daily_metrics.withColumns(future_closes)
        .select("rsi_signal", F.inline(F.array(*forward_returns)))
        .dropna()
        .groupBy("rsi_signal", "horizon")
        .agg(
            F.count("*").alias("day_count"),
            F.avg("outcome").alias("mean_return"),
            F.avg((F.col("outcome") > 0).cast("double")).alias("share_positive"),
        )
    )
