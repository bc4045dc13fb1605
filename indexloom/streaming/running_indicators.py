"""Compute the seven technical indicators over a stream of bars.

Structured Streaming does not support row-based windows, so each index keeps fixed-size state
across micro-batches: its most recent days and closes, and the exponentially decayed sums for RSI.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from indexloom.functions.finance import rsi_signal
from indexloom.operators.indicators import (
    AVERAGE_WINDOWS,
    RSI_PERIOD,
    VOLATILITY_WINDOWS,
)

_MAX_STATE_CLOSES = max(*AVERAGE_WINDOWS, *VOLATILITY_WINDOWS)
_METRIC_COLUMNS = (
    "daily_return",
    *(f"sma_{size}" for size in AVERAGE_WINDOWS),
    *(f"volatility_{size}d" for size in VOLATILITY_WINDOWS),
    "rsi",
    "previous_rsi",
)
_OUTPUT_SCHEMA = (
    "index_id bigint, day int, close double, skipped_as string, "
    + ", ".join(f"{name} double" for name in _METRIC_COLUMNS)
)
_STATE_SCHEMA = (
    "days array<int>, closes array<double>, movement double, gain_share double"
)


class _IndicatorState(NamedTuple):
    """Per-index streaming state. ``movement`` is the decayed sum of absolute price changes."""

    days: Sequence[int] = ()
    closes: Sequence[float] = ()
    movement: float = 0.0
    gain_share: float = np.nan


def compute_running_indicators(bars_df: DataFrame) -> DataFrame:
    """Compute the indicators and ``previous_rsi`` for a stream whose batches arrive in date order.

    Bars dated on or before the latest processed bar of their index are rejected. Known exact
    duplicates are dropped. The rest are emitted without indicators and with ``skipped_as`` set to
    'late' for a previously missing day, 'restated' for a different close, or 'too_old' for a day
    before those retained in state. If a new day has two closes, the lower one is accepted.
    """
    closes_df = bars_df.select("index_id", F.unix_date("date").alias("day"), "close")
    return (
        closes_df.mapInArrow(_deduplicate_locally, closes_df.schema)
        .groupBy("index_id")
        .applyInPandasWithState(
            _update_indicator_state,
            _OUTPUT_SCHEMA,
            _STATE_SCHEMA,
            "append",
            GroupStateTimeout.NoTimeout,
        )
        .withColumns(
            {"date": F.date_from_unix_date("day"), "rsi_signal": rsi_signal("rsi")}
        )
        .drop("day")
    )


def _deduplicate_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each batch before the shuffle, as stateful operators have no map-side combine."""
    for batch in batches:
        grouped = pa.table(batch).group_by(batch.column_names, use_threads=False)
        yield from grouped.aggregate([]).to_batches()


def _update_indicator_state(
    key: tuple[int], chunks: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    history = _IndicatorState(*state.get) if state.exists else _IndicatorState()
    bars = {
        bar
        for chunk in chunks
        for bar in zip(chunk["day"].tolist(), chunk["close"].tolist())
    }
    new_bars, rejected_bars = _split_new_and_rejected_bars(bars, history)
    if rejected_bars:
        rejected_pdf = pd.DataFrame(
            rejected_bars, columns=["day", "close", "skipped_as"]
        )
        yield rejected_pdf.assign(
            index_id=key[0], **dict.fromkeys(_METRIC_COLUMNS, np.nan)
        )
    if not (days := list(new_bars)):
        return

    # Pad with NaN so every new day has a full window; metrics are NaN if history is too short.
    known_closes = [*history.closes, *new_bars.values()]
    closes = np.array(
        [np.nan] * (_MAX_STATE_CLOSES - len(history.closes)) + known_closes
    )
    returns = closes[1:] / np.where(closes[:-1] == 0, np.nan, closes[:-1]) - 1

    def get_windows(values: np.ndarray, size: int) -> np.ndarray:
        return sliding_window_view(values, size)[-len(days) :]

    averages = [get_windows(closes, size).mean(axis=1) for size in AVERAGE_WINDOWS]
    volatilities = [
        (get_windows(returns, size) - get_windows(returns, 1)).std(axis=1, ddof=1)
        for size in VOLATILITY_WINDOWS
    ]
    movement, gain_ratios = _compute_gain_ratios(history, np.diff(closes)[-len(days) :])
    rows_seen = len(history.closes) + np.arange(len(gain_ratios))
    rsi = np.where(rows_seen > RSI_PERIOD, 100 * np.array(gain_ratios), np.nan)

    retained_days = [*history.days, *days][-_MAX_STATE_CLOSES:]
    state.update(
        (retained_days, known_closes[-_MAX_STATE_CLOSES:], movement, gain_ratios[-1])
    )
    metrics = [returns[-len(days) :], *averages, *volatilities, rsi[1:], rsi[:-1]]
    bar_columns = {
        "index_id": key[0],
        "day": days,
        "close": new_bars.values(),
        "skipped_as": None,
    }
    yield pd.DataFrame(bar_columns | dict(zip(_METRIC_COLUMNS, metrics)))


def _split_new_and_rejected_bars(
    bars: set[tuple[int, float]], history: _IndicatorState
) -> tuple[dict[int, float], list[tuple[int, float, str]]]:
    """Return new closes in date order and rejected bars with reasons, dropping known duplicates."""
    close_by_day = dict(zip(history.days, history.closes))
    new_bars = {}
    rejected_bars = []
    for day, close in sorted(bars):
        if day in close_by_day:
            if close != close_by_day[day]:
                rejected_bars.append((day, close, "restated"))
        elif not history.days or day > history.days[-1]:
            close_by_day[day] = new_bars[day] = close
        else:
            is_too_old = (
                day < history.days[0] and len(history.days) == _MAX_STATE_CLOSES
            )
            rejected_bars.append((day, close, "too_old" if is_too_old else "late"))
    return new_bars, rejected_bars


def _compute_gain_ratios(
    history: _IndicatorState, changes: np.ndarray
) -> tuple[float, list[float]]:
    """Return the updated ``movement`` and the gain ratios: the initial one, then one per change."""
    decay = 1 - 1 / RSI_PERIOD
    movement = history.movement
    gain_ratios = [history.gain_share]
    for change in np.nan_to_num(changes).tolist():
        gains = decay * movement * gain_ratios[-1] if movement else 0.0
        movement = decay * movement + abs(change)
        gain_ratios.append(
            (gains + max(change, 0.0)) / movement if change else gain_ratios[-1]
        )
    return movement, gain_ratios
