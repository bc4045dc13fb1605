"""Row-level financial formulas and signal labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from indexloom.functions import ColumnOrName, as_column
from indexloom.functions.numeric import finite, round_half_away

# RSI zones and their exclusive thresholds.
OVERBOUGHT = "Overbought"
OVERSOLD = "Oversold"
NEUTRAL = "Neutral"
OVERBOUGHT_ABOVE, OVERSOLD_BELOW = 70.0, 30.0

DEEP_DRAWDOWN_PCT = -10.0
TRADING_DAYS_PER_YEAR = 252
CALENDAR_DAYS_PER_YEAR = 365.25


def gain(change: ColumnOrName) -> Column:
    """Return the change if positive, otherwise 0. Unlike ``greatest``, this propagates nulls."""
    return (F.abs(change) + as_column(change)) / 2


def loss(change: ColumnOrName) -> Column:
    """Return the absolute value of a negative change, otherwise 0. Nulls propagate."""
    return (F.abs(change) - as_column(change)) / 2


def rsi_signal(
    rsi: ColumnOrName, above: float = OVERBOUGHT_ABOVE, below: float = OVERSOLD_BELOW
) -> Column:
    """Classify an RSI value by zone. Values equal to a threshold are neutral; nulls propagate."""
    rsi = as_column(rsi)
    zone = F.when(rsi > above, OVERBOUGHT).when(rsi < below, OVERSOLD)
    return zone.when(rsi.isNotNull(), NEUTRAL)


def is_extreme_signal(signal: ColumnOrName = "rsi_signal") -> Column:
    """Return whether the signal is overbought or oversold."""
    return as_column(signal).isin(OVERBOUGHT, OVERSOLD)


def signal_highlight(signal: ColumnOrName) -> Column:
    """Return the report highlight colour for a signal, or null if it has none."""
    signal = as_column(signal)
    return F.when(signal == OVERBOUGHT, "red").when(signal == OVERSOLD, "green")


def drawdown_pct(close: ColumnOrName, peak: ColumnOrName) -> Column:
    """Return the percentage drawdown from peak to close, or null if the peak is zero."""
    return F.try_divide(100 * (as_column(close) - as_column(peak)), peak)


def is_deep(drawdown: ColumnOrName, limit: float = DEEP_DRAWDOWN_PCT) -> Column:
    """Return whether the drawdown, rounded to two decimal places, is strictly below ``limit``."""
    return F.coalesce(round_half_away(drawdown, 2) < limit, F.lit(False))


def compound_annual_growth_rate(
    first_close: Column, last_close: Column, days: Column
) -> Column:
    """Compute the CAGR between two positive closes that are ``days`` calendar days apart."""
    growth = F.pow(
        F.try_divide(last_close, first_close),
        F.try_divide(F.lit(CALENDAR_DAYS_PER_YEAR), days),
    )
    return F.when((first_close > 0) & (last_close > 0) & (days > 0), finite(growth - 1))


def annualize(
    daily_value: ColumnOrName, periods: int = TRADING_DAYS_PER_YEAR
) -> Column:
    """Annualize a daily volatility or Sharpe ratio."""
    return as_column(daily_value) * periods**0.5
