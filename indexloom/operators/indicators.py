"""Technical indicators over bars that are unique per series and date.

Every window is partitioned by the series key alone, so any chain of these steps shuffles once.
Windows count rows, not calendar days, and a later bar never changes an earlier value.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from indexloom.functions.finance import (
    OVERBOUGHT_ABOVE,
    OVERSOLD_BELOW,
    drawdown_pct,
    gain,
    loss,
    rsi_signal,
)
from indexloom.functions.numeric import relative_change
from indexloom.functions.windows import date_ordered_window, expanding_window
from indexloom.operators.rolling import with_rolling_deviations, with_rolling_means
from indexloom.operators.smoothing import build_mean_ratio, with_decayed_ratios
from indexloom.schemas import INDICATOR_COLUMNS

# Window sizes of the stored indicators, in rows.
AVERAGE_WINDOWS = (20, 50)
VOLATILITY_WINDOWS = (7, 30)
RSI_PERIOD = 14
WARM_UP_ROWS = max(AVERAGE_WINDOWS) - 1
CARRIED_STATE_COLUMNS = ("carried_gain", "carried_movement")


def with_returns(bars: DataFrame, key: str = "index_id") -> DataFrame:
    """Add ``daily_return`` as a fraction; null on the first row and after a zero close."""
    previous_close = F.lag("close").over(date_ordered_window(key))
    return bars.withColumn("daily_return", relative_change("close", previous_close))


def with_price_changes(bars: DataFrame, key: str = "index_id") -> DataFrame:
    """Add ``price_change`` and its non-negative ``gain`` and ``loss``; null on the first row."""
    bars_with_change = bars.withColumn("price_change", _price_change(key))
    return bars_with_change.withColumns(
        {"gain": gain("price_change"), "loss": loss("price_change")}
    )


def with_moving_averages(
    bars: DataFrame, key: str = "index_id", sizes: Sequence[int] = AVERAGE_WINDOWS
) -> DataFrame:
    """Add ``sma_<size>``, the simple moving average of the close over a full window."""
    return with_rolling_means(
        bars, "close", {f"sma_{size}": size for size in sizes}, key
    )


def with_volatility(
    returns: DataFrame, key: str = "index_id", sizes: Sequence[int] = VOLATILITY_WINDOWS
) -> DataFrame:
    """Add ``volatility_<size>d``, the sample standard deviation of a full window of daily returns."""
    window_sizes = {f"volatility_{size}d": size for size in sizes}
    return with_rolling_deviations(returns, "daily_return", window_sizes, key)


def with_rsi(
    bars: DataFrame,
    key: str = "index_id",
    period: int = RSI_PERIOD,
    overbought_above: float = OVERBOUGHT_ABOVE,
    oversold_below: float = OVERSOLD_BELOW,
    with_means: bool = False,
    carried: bool = False,
) -> DataFrame:
    """Add the relative strength index ``rsi`` and its zone ``rsi_signal``.

    RSI is gains as a percentage of absolute price changes, both exponentially weighted. It is null
    until ``period`` changes have been observed and the close has moved at least once.
    ``with_means`` also adds the underlying weighted means, ``avg_gain`` and ``avg_loss``. With
    ``carried``, a series may resume from ``build_indicator_state`` rows instead of full history.
    """
    change = _price_change(key)
    mean_inputs = (
        {"avg_gain": gain(change), "avg_loss": loss(change)} if with_means else {}
    )
    means = {name: build_mean_ratio(column) for name, column in mean_inputs.items()}
    ratios = {**means, "gain_share": _gain_and_movement(key, carried)}
    rsi = 100 * F.col("gain_share")
    return with_decayed_ratios(bars, ratios, period, key).select(
        *bars.drop("rsi", "rsi_signal").columns,
        *means,
        rsi.alias("rsi"),
        rsi_signal(rsi, overbought_above, oversold_below).alias("rsi_signal"),
    )


def with_drawdown(bars: DataFrame, key: str = "index_id") -> DataFrame:
    """Add ``peak_close``, the running maximum close, and the ``drawdown_pct`` from that peak."""
    bars_with_peak = bars.withColumn(
        "peak_close", F.max("close").over(expanding_window(key))
    )
    return bars_with_peak.withColumn(
        "drawdown_pct", drawdown_pct("close", "peak_close")
    )


def with_indicators(
    bars: DataFrame, key: str = "index_id", carried: bool = False
) -> DataFrame:
    """Add the seven indicators that the warehouse stores; null where history is too short.

    With ``carried``, values are only valid for rows after those from ``build_indicator_state``.
    """
    return (
        bars.transform(with_returns, key)
        .transform(with_moving_averages, key)
        .transform(with_volatility, key)
        .transform(with_rsi, key, carried=carried)
        .select(*bars.drop(*INDICATOR_COLUMNS).columns, *INDICATOR_COLUMNS)
    )


def build_indicator_state(closes: DataFrame, key: str = "index_id") -> DataFrame:
    """Return each series' trailing closes, the state needed to compute indicators incrementally.

    The oldest retained row summarizes the history up to it in the decayed sums ``carried_gain`` and
    ``carried_movement``. ``closes`` must have these columns, either null or from an earlier call.
    """
    age = F.row_number().over(Window.partitionBy(key).orderBy(F.desc("date"))) - 1
    rows_before_cutoff = F.col("age") - WARM_UP_ROWS
    weight = F.when(
        rows_before_cutoff >= 0, F.pow(1 - 1 / RSI_PERIOD, rows_before_cutoff)
    )
    terms = dict(zip(CARRIED_STATE_COLUMNS, _gain_and_movement(key, carried=True)))
    decayed_sums = {
        name: F.sum(weight * F.col(name)).over(expanding_window(key)) for name in terms
    }
    return (
        closes.withColumns({"age": age, **terms})
        .withColumns(
            {
                name: F.when(rows_before_cutoff == 0, total)
                for name, total in decayed_sums.items()
            }
        )
        .where(rows_before_cutoff <= 0)
        .drop("age")
    )


def warm_up_closes(features: DataFrame, key: str = "index_id") -> DataFrame:
    """Return the non-null closes of the rows that ``trim_warm_up`` drops."""
    is_warm_up = F.isnull(f"sma_{max(AVERAGE_WINDOWS)}")
    return features.where(is_warm_up & F.isnotnull("close")).select(
        key, "date", "close"
    )


def trim_warm_up(features: DataFrame) -> DataFrame:
    """Drop the leading rows of each series, where the longest moving average is still null."""
    return features.where(F.isnotnull(f"sma_{max(AVERAGE_WINDOWS)}"))


def _price_change(key: str) -> Column:
    return F.col("close") - F.lag("close").over(date_ordered_window(key))


def _gain_and_movement(key: str, carried: bool) -> tuple[Column, ...]:
    terms = gain(_price_change(key)), F.abs(_price_change(key))
    return tuple(map(F.coalesce, terms, CARRIED_STATE_COLUMNS)) if carried else terms
