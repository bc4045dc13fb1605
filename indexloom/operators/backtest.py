"""Backtest of the RSI trading strategy, using window functions partitioned by index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indexloom.functions.finance import OVERSOLD, drawdown_pct, is_extreme_signal
from indexloom.functions.windows import date_ordered_window, expanding_window
from indexloom.operators.dimension import with_names


def rsi_signal_backtest(
    prices: DataFrame, indicators: DataFrame, indexes: DataFrame
) -> DataFrame:
    """Backtest buying at an oversold close and selling at an overbought close, per index.

    Only days with a positive close are used, and transaction costs are ignored. Equity starts at 1
    and is compared with buy-and-hold. Duplicate rows do not affect the result.

    A position is open at the end of a day if and only if the latest extreme signal was oversold,
    so positions can be derived without iterating over days.
    """
    key_columns = ["index_id", "date"]
    is_buy_signal = (F.col("rsi_signal") == OVERSOLD).alias("buy")
    signals = indicators.where(is_extreme_signal()).select(*key_columns, is_buy_signal)
    trading_days = (
        prices.where(F.col("close") > 0)
        .select(*key_columns, "close")
        .unionByName(signals, allowMissingColumns=True)
        .groupBy(*key_columns)
        .agg(F.max("close").alias("close"), F.max("buy").alias("buy"))
        .where(F.isnotnull("close"))
    )

    is_long = F.col("is_in")
    was_long = F.col("was_in")
    close = F.col("close")
    is_entry = is_long & ~was_long
    is_exit = was_long & ~is_long
    trade_growth = close / F.col("paid")
    realized_equity = F.product(F.when(is_exit, trade_growth).otherwise(1.0)).over(
        expanding_window()
    )
    results = (
        trading_days.withColumn(
            "is_in",
            F.last("buy", ignorenulls=True).over(expanding_window()).eqNullSafe(True),
        )
        .withColumn("was_in", F.lag("is_in", default=False).over(date_ordered_window()))
        .withColumn(
            "paid",
            F.last(F.when(is_entry, close), ignorenulls=True).over(expanding_window()),
        )
        .withColumn(
            "equity", realized_equity * F.when(is_long, trade_growth).otherwise(1.0)
        )
        .withColumn(
            "drawdown", drawdown_pct("equity", F.max("equity").over(expanding_window()))
        )
        .groupBy("index_id")
        .agg(
            F.count_if(is_entry).alias("trade_count"),
            F.count_if(is_exit & (close > F.col("paid"))).alias("winning_trades"),
            F.max_by("is_in", "date").alias("is_open"),
            F.max_by("equity", "date").alias("final_equity"),
            (F.max_by(close, "date") / F.min_by(close, "date")).alias("hold_equity"),
            F.min("drawdown").alias("max_drawdown_pct"),
        )
    )
    return with_names(results, indexes).select("index_name", *results.columns[1:])
