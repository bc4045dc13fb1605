"""Test queries on small synthetic tables against results calculated by hand from their definitions."""

import datetime as dt
import itertools
import math

import pytest

from indexloom.queries import audits, dashboard, indicators, market, signals
from tests import awkward_tables
from tests.support import date_at_offset

# Sixteen rising closes, a drop larger than their total gain, then an even larger rebound.
VOLATILE_CLOSES = [*range(100, 116), 15, 14, 1000]


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that runs a query and asserts its rows. Unspecified tables are empty."""

    def assert_query_rows(query, expected, **tables):
        awkward_tables.write(tmp_path, with_rows=False, **tables)
        actual = [tuple(row) for row in query(spark, str(tmp_path)).collect()]
        assert len(actual) == len(expected), actual
        for row in expected:
            assert (
                tuple(
                    pytest.approx(value) if is_float(value) else value for value in row
                )
                in actual
            )

    def is_float(value):
        return isinstance(value, float)

    return assert_query_rows


def prices(*close_series, start=0):
    """Build daily OHLCV rows for index IDs 1, 2, ... from day offset ``start``; None skips a day."""
    return [
        (index_id, date_at_offset(start + offset), *[float(close)] * 4, 1)
        for index_id, closes in enumerate(close_series, 1)
        for offset, close in enumerate(closes)
        if close is not None
    ]


def compound_returns(returns):
    return list(
        itertools.accumulate(returns, lambda close, r: close * (1 + r), initial=100)
    )


def make_index_rows(*attributes):
    """Build index_dim rows from (country, category) pairs, with IDs 1, 2, ... and names A, B, ..."""
    return [
        (index_id, chr(64 + index_id), *pair)
        for index_id, pair in enumerate(attributes, 1)
    ]


def make_vendor_bar(row_id, ticker, offset, close, adj_close=None, hour=0, volume=1.0):
    received_at = dt.datetime(2024, 6, 1, hour)
    return (
        row_id,
        ticker,
        date_at_offset(offset),
        *[close] * 4,
        adj_close,
        volume,
        received_at,
    )


TWO_INDEXES = make_index_rows(("XA", "Broad"), ("XA", "Broad"))
WEIGHTED_GAINS = sum((13 / 14) ** lag for lag in range(2, 17))
LOWEST_RSI = 100 * WEIGHTED_GAINS / (WEIGHTED_GAINS + 100 * 13 / 14 + 1)


def test_rsi_episodes(check):
    final_rsi = (
        100
        * (986 + WEIGHTED_GAINS * 13 / 14)
        / (986 + (WEIGHTED_GAINS + 100 * 13 / 14 + 1) * 13 / 14)
    )
    expected = [
        (
            1,
            date_at_offset(14),
            date_at_offset(15),
            "Overbought",
            2,
            100.0,
            date_at_offset(16),
        ),
        (
            1,
            date_at_offset(16),
            date_at_offset(17),
            "Oversold",
            2,
            LOWEST_RSI,
            date_at_offset(18),
        ),
        (1, date_at_offset(18), date_at_offset(18), "Overbought", 1, final_rsi, None),
    ]
    check(signals.rsi_episodes, expected, daily_ohlcv=prices(VOLATILE_CLOSES))


def test_signal_forward_returns(check):
    expected = [
        ("Overbought", 1, 2, (1 / 114 - 100 / 115) / 2, 0.5),
        ("Oversold", 1, 2, (986 / 14 - 1 / 15) / 2, 0.5),
    ]
    check(signals.signal_forward_returns, expected, daily_ohlcv=prices(VOLATILE_CLOSES))


def test_drawdown_episodes(check):
    expected = [
        (1, date_at_offset(1), date_at_offset(2), date_at_offset(5), -20.0, 3),
        (1, date_at_offset(6), date_at_offset(7), None, -50.0, 1),
    ]
    check(
        signals.drawdown_episodes,
        expected,
        daily_ohlcv=prices([10, 10, 8, 9, 8, 10, 12, 6]),
    )


def test_sma_crossovers(check):
    expected = [
        (1, date_at_offset(50), "up", 110.0, 15.0, 12.0),
        (1, date_at_offset(70), "down", 10.0, 10.0, 12.0),
    ]
    check(
        signals.sma_crossovers,
        expected,
        daily_ohlcv=prices([10] * 50 + [110] + [10] * 25),
    )


def test_return_shocks(check):
    baseline_returns = [0.01, -0.01] * 15
    stddev = 0.01 * math.sqrt(30 / 29)
    close_series = (
        compound_returns([*baseline_returns, -0.05]),
        compound_returns([*baseline_returns, 0.04]),
        [5] * 31 + [50],
    )
    expected = [(1, date_at_offset(31), -0.05, stddev, -0.05 / stddev)]
    check(signals.return_shocks, expected, daily_ohlcv=prices(*close_series))


def test_rsi_signal_backtest(check):
    labels = [
        "Overbought",
        "Oversold",
        "Oversold",
        "Overbought",
        "Overbought",
        "oversold",
        "Oversold",
    ]
    indicator_rows = [
        (1, date_at_offset(n), *[None] * 6, label) for n, label in enumerate(labels)
    ]
    price_rows = prices([20, 10, 5, 0, 15, 1, 30, 27], [4, 2])
    expected = [
        ("A", 2, 1, True, 1.5 * 0.9, 27 / 20, -50.0),
        ("B", 0, 0, False, 1.0, 0.5, 0.0),
    ]
    tables = {
        "daily_ohlcv": price_rows * 2,
        "technical_indicators": indicator_rows,
        "index_dim": TWO_INDEXES,
    }
    check(signals.rsi_signal_backtest, expected, **tables)


def test_country_composites(check):
    price_rows = prices([100, 110, 55], [100, 130, None, 0], [1, 9])
    expected = [
        ("XA", date_at_offset(1), 2, 0.2, 120.0),
        ("XA", date_at_offset(2), 1, -0.5, 60.0),
        ("XA", date_at_offset(3), 1, -1.0, 0.0),
    ]
    indexes = make_index_rows(("XA", None), ("XA", None), (None, None))
    check(
        market.country_composites, expected, daily_ohlcv=price_rows, index_dim=indexes
    )


def test_rolling_market_beta(check):
    market_returns = [0.01, -0.02, 0.03] * 20
    price_rows = prices(
        compound_returns([4 * r for r in market_returns]),
        compound_returns([-r for r in market_returns]),
        [7] * 61,
    )
    expected = [
        (1, date_at_offset(60), 4.0, 1.0),
        (2, date_at_offset(60), -1.0, -1.0),
        (3, date_at_offset(60), 0.0, None),
    ]
    check(market.rolling_market_beta, expected, daily_ohlcv=price_rows)


def test_yearly_performance(check):
    price_rows = prices(
        [50, 100, 1, 150], [None, None, 20, 30], [0, 10, None, 11], start=-2
    )
    expected = [
        ("A", 2023, "Broad", 1.0, 1, 1),
        ("A", 2024, "Broad", 0.5, 1, 1),
        ("B", 2024, None, 0.5, 1, 1),
        ("C", 2024, None, 0.1, 3, 2),
    ]
    indexes = make_index_rows(("XA", "Broad"), ("XA", None), ("XA", None))
    check(
        market.yearly_performance, expected, daily_ohlcv=price_rows, index_dim=indexes
    )


def test_category_risk_rollup(check):
    broad_stats = (1, 2, 0.2, math.sqrt(0.02), 0.1)
    uncategorized_stats = (1, 1, -0.1, None, -0.1)
    combined_stats = (2, 3, 0.1, 0.2, -0.1)
    expected = [
        ("both", "XA", "Broad", *broad_stats),
        ("both", "XA", "", *uncategorized_stats),
        ("category", "*", "Broad", *broad_stats),
        ("category", "*", "", *uncategorized_stats),
        ("country", "XA", "*", *combined_stats),
        ("all", "*", "*", *combined_stats),
    ]
    indexes = make_index_rows(("XA", "Broad"), ("XA", None), ("XB", "Broad"))
    price_rows = prices([100, 110, 143], [100, 90], [5])
    check(
        market.category_risk_rollup, expected, daily_ohlcv=price_rows, index_dim=indexes
    )


def test_resampled_bars(check):
    bars = [
        (1, date_at_offset(29), None, 5.0, 2.0, 3.0, 10),
        (1, date_at_offset(31), 4.0, 9.0, None, 6.0, 20),
        (1, date_at_offset(35), 7.0, 8.0, 1.0, 7.5, 40),
    ]
    expected = [
        (1, "week", date_at_offset(28), 4.0, 9.0, 2.0, 6.0, 30, 2),
        (1, "week", date_at_offset(35), 7.0, 8.0, 1.0, 7.5, 40, 1),
        (1, "month", date_at_offset(0), None, 5.0, 2.0, 3.0, 10, 1),
        (1, "month", date_at_offset(31), 4.0, 9.0, 1.0, 7.5, 60, 2),
        (1, "year", date_at_offset(0), 4.0, 9.0, 1.0, 7.5, 70, 3),
    ]
    check(indicators.resampled_bars, expected, daily_ohlcv=bars + bars[:1])


def test_latest_snapshot(check):
    price_rows = prices([99, 20, *[None] * 362, 10], [], [*[None] * 367, 1])
    expected = [
        ("A", date_at_offset(364), 10.0, -0.5, None, 20.0, 10.0, 3),
        ("B", *[None] * 7),
    ]
    check(
        indicators.latest_snapshot,
        expected,
        daily_ohlcv=price_rows,
        index_dim=TWO_INDEXES,
    )


# The YTD view covers 2024-01-01 to 2024-01-03. A starts on 2023-12-31; B is missing 2024-01-02.
DASHBOARD_TABLES = {
    "daily_ohlcv": prices([100, 110, 99, 110, 1], [None, 50, None, 50], start=-1),
    "index_dim": TWO_INDEXES,
    "dashboard_views": [
        (7, ["B", "A", "A", None, "Z"], "YTD", date_at_offset(2)),
        (8, [], "1Y", None),
    ],
}


def test_kpi_by_view(check):
    mean = 1 / 36
    stddev = math.sqrt((0.01 + 0.01 + 1 / 81 - 4 * mean**2) / 3)
    check(
        dashboard.kpi_by_view,
        [(7, mean, stddev, mean / stddev, 0.0, -10.0)],
        **DASHBOARD_TABLES,
    )


def test_close_performance(check):
    closes_by_index = {"A": [110.0, 99.0, 110.0], "B": [50.0, None, 50.0]}
    expected = [
        (7, date_at_offset(n), name, closes[n])
        for name, closes in closes_by_index.items()
        for n in range(3)
    ]
    check(dashboard.close_performance, expected, **DASHBOARD_TABLES)


def test_correlation_matrix(check):
    expected = [
        (7, "A", "A", 1.0),
        (7, "A", "B", None),
        (7, "B", "A", None),
        (7, "B", "B", None),
    ]
    check(dashboard.correlation_matrix, expected, **DASHBOARD_TABLES)


def test_publish_view_grids(check):
    months = [f"{month:02}" for month in range(1, 13)]
    expected = [
        (7, "close", "2024-01-01", ["A", "B"], [110.0, 50.0]),
        (7, "close", "2024-01-02", ["A", "B"], [99.0, None]),
        (7, "close", "2024-01-03", ["A", "B"], [110.0, 50.0]),
        (7, "correlation", "A", ["A", "B"], [1.0, None]),
        (7, "correlation", "B", ["A", "B"], [None, None]),
        (7, "monthly_return", "2024", months, [0.05, *[None] * 11]),
    ]
    check(dashboard.publish_view_grids, expected, **DASHBOARD_TABLES)


def test_volatility_series(check):
    tables = DASHBOARD_TABLES | {
        "daily_ohlcv": prices(compound_returns([0.1, -0.1] * 15), start=-29)
    }
    expected = [
        (7, "A", date_at_offset(0), None),
        (7, "A", date_at_offset(1), 0.1 * math.sqrt(30 / 29)),
    ]
    check(dashboard.volatility_series, expected, **tables)


def test_missing_trading_days(check):
    price_rows = prices(
        [1, None, None, 1, None, 1], [1, 1, None, 1, 1, 1], [1, 1, 1, 1]
    )
    indexes = make_index_rows(*[("XA", None)] * 3)
    expected = [(1, date_at_offset(1), "XA", 3, 2)]
    check(
        audits.missing_trading_days, expected, daily_ohlcv=price_rows, index_dim=indexes
    )


def test_stale_price_runs(check):
    price_rows = prices([3, 3, None, 3, 3, 3, 4, 4, 4, 4, 3, 3, 3, 3, 3, 3])
    expected = [
        (1, date_at_offset(0), date_at_offset(5), 5, 3.0, False),
        (1, date_at_offset(10), date_at_offset(15), 6, 3.0, True),
    ]
    check(audits.stale_price_runs, expected, daily_ohlcv=price_rows * 2)


def test_reconcile_vendor_closes(check):
    bars = [
        (0, 99.0, None, 1),
        (0, 10.004, None, 2),
        (1, 10.0, 9.0),
        (2, 10.0),
        (5, 1.0),
        (7, 10.0),
    ]
    expected = [
        (1, date_at_offset(1), 10.0, 9.0, "differs"),
        (1, date_at_offset(2), None, 10.0, "missing_in_store"),
        (1, date_at_offset(3), 10.0, None, "missing_at_vendor"),
    ]
    check(
        audits.reconcile_vendor_closes,
        expected,
        daily_ohlcv=prices([10, 10, None, 10, None, None, None, 10, 10]),
        vendor_bars=[make_vendor_bar(-n, "T", *bar) for n, bar in enumerate(bars)],
        universe=[("A", "T")],
        index_dim=TWO_INDEXES,
    )


def test_stored_indicator_audit(check):
    recomputed = (0.0, 10.0, 10.0, 0.0, 0.0, None, None)
    stored_rows = [
        (1, date_at_offset(0), 9.0, *recomputed[1:]),
        (1, date_at_offset(49), 0.000001, 10.0001, *recomputed[2:5], math.nan, None),
        (1, date_at_offset(50), 0.0, 10.0002, *recomputed[2:6], ""),
        (1, date_at_offset(52), *recomputed),
    ]
    expected = [
        (1, date_at_offset(50), "stale", "sma_20,rsi_signal", *recomputed),
        (1, date_at_offset(51), "missing", None, *recomputed),
        (1, date_at_offset(52), "orphan", *[None] * 8),
    ]
    tables = {"daily_ohlcv": prices([10] * 52), "technical_indicators": stored_rows * 2}
    check(audits.stored_indicator_audit, expected, **tables)


def test_volume_overflows(check):
    expected = [
        ("raw_bars", "A", "day", date_at_offset(0), 1e19),
        ("vendor_bars", "T", "month", date_at_offset(0), 1e19),
        ("daily_ohlcv", "1", "year", date_at_offset(0), 1e19),
    ]
    check(
        audits.volume_overflows,
        expected,
        raw_bars=[
            (n, date_at_offset(n), *[1.0] * 4, volume, "A")
            for n, volume in enumerate([1e19, 9e18, math.inf])
        ],
        vendor_bars=[make_vendor_bar(n, "T", n, 1.0, volume=5e18) for n in range(2)],
        daily_ohlcv=[(1, date_at_offset(n), *[1.0] * 4, 5 * 10**18) for n in (0, 40)],
    )


def test_bar_quality_report(check):
    bars = [
        (date_at_offset(0), 2.0, 3.0, 1.0, 2.0, None, 5.0),
        (None, None, math.nan, None, None, 1.0, None),
        (date_at_offset(5), 4.0, 3.0, None, 0.0, None, 1.5),
        (date_at_offset(1), 2.0, 3.0, 2.5, 3.0, None, -1.0),
    ]
    rows = [(n, "T", *bar, dt.datetime(2024, 6, 1)) for n, bar in enumerate(bars)]
    vendor_rows = [*rows, rows[2], make_vendor_bar(9, None, 0, 1.0)]
    check(
        audits.bar_quality_report,
        [("T", 4, 1, 1, 1, 1, 2, 1, 3)],
        vendor_bars=vendor_rows,
    )


def test_adjustment_events(check):
    bars = [
        (0, 100.0, 50.0),
        (1, 100.0, 50.04),
        (2, 0.0, 9.0),
        (3, 100.0, 1.0),
        (3, 100.0, 80.0, 1),
    ]
    vendor_rows = [make_vendor_bar(n, "T", *bar) for n, bar in enumerate(bars)]
    check(
        audits.adjustment_events,
        [("T", date_at_offset(3), date_at_offset(1), 0.5004, 0.8)],
        vendor_bars=vendor_rows,
    )


def test_duplicate_date_check(check):
    bars = [(0, None), (0, math.nan), (1, 2.0), (1, 5.0), (1, 2.0), (2, 1.0)]
    raw_rows = [
        (n, date_at_offset(offset), 1.0, 1.0, 1.0, close, 1.0, "A")
        for n, (offset, close) in enumerate(bars)
    ]
    expected = [
        ("A", date_at_offset(0), 2, 1, 1, None),
        ("A", date_at_offset(1), 3, 2, 4, 3.0),
    ]
    check(audits.duplicate_date_check, expected, raw_bars=raw_rows)


def test_stage_row_counts(check):
    # Eleven weeks contain 55 weekdays. The first has all-null prices and the second a null close.
    bars = [
        (date_at_offset(0), *[None] * 4),
        (date_at_offset(1), 1.0, *[None] * 3),
        (None, *[1.0] * 4),
    ]
    bars += [(date_at_offset(n), *[1.0] * 4) for n in [2, *range(2, 77)]]
    raw_rows = [
        (n, *bar, 1.0, name)
        for n, (name, bar) in enumerate(itertools.product(["A B", "C"], bars))
    ]
    counts = {"raw": 79, "clean": 54, "features": 4}
    expected = [
        (name, *stage_count) for name in ("A B", "C") for stage_count in counts.items()
    ]
    expected += [("A B", "loaded", 4), ("C", "loaded", 0)]
    check(
        audits.stage_row_counts,
        expected,
        raw_bars=raw_rows,
        series_metadata=[("A_B", None, None)],
    )


def test_series_key_audit(check):
    expected = [
        ("S&P 5", "S&P_5", "S&P 5", True, 2, 1, True),
        ("S&P/5", "S&P_5", "S&P 5", False, 2, 2, True),
        ("US Power", "US_Power", "US&Power", False, 1, 2, False),
    ]
    universe = [("S&P 5", "T"), ("S&P/5", "t"), ("US Power", "t")]
    metadata = [("S&P_5", None, None)]
    check(
        audits.series_key_audit, expected, universe=universe, series_metadata=metadata
    )


def test_landed_file_audit(check):
    lines = [
        ("S_P_5.csv", 1, ""),
        ("S_P_5.csv", 2, "x"),
        ("s_p.csv", 1, ""),
        ("S_P_5.CSV", 1, ""),
    ]
    expected = [
        ("S_P_5.csv", "accepted", 2, "S_P_5", "S&P 5", "XA", "Broad"),
        ("s_p.csv", "rejected", 1, "s_p", "s p", None, None),
        ("S_P_5.CSV", "ignored", 1, None, None, None, None),
    ]
    metadata = [("S_P_5", "XA", "Broad")]
    check(audits.landed_file_audit, expected, csv_lines=lines, series_metadata=metadata)
