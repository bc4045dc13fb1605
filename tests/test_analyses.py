"""Example-based tests for analyses, report tables, slicers and charts."""

import datetime as dt

import pytest

from indexloom.operators import charts, kpis, slicers
from indexloom.operators.dimension import with_names
from indexloom.operators.indicators import with_drawdown, with_returns
from tests.support import closes, date_at_offset, make_index_dim, collect_tuples, values

INDICATORS_SCHEMA = (
    "index_id bigint, date date, daily_return double, volatility_30d double"
)
JANUARY = dt.date(2024, 1, 1)
MARCH = dt.date(2024, 3, 1)


@pytest.fixture
def indexes(spark):
    return make_index_dim(spark, {1: "A", 2: "B.b", 3: "a"})


@pytest.mark.parametrize(
    ("method", "february"), [("sum", 0), ("compound", -0.01), ("first_to_last", -0.1)]
)
def test_monthly_return_methods(spark, indexes, method, february):
    returns_df = with_returns(
        closes(spark, {1: [100, 110, 99]}, start=dt.date(2024, 1, 31))
    )
    (row,) = charts.monthly_return_grid(returns_df, indexes, method).collect()
    assert (row.m02, row.m03) == (pytest.approx(february), None)


def test_slicers_match_exact_names_and_default_to_latest_date(spark, indexes):
    prices_df = with_names(closes(spark, {1: range(400), 3: range(400)}), indexes)
    filtered_df = slicers.filter_by_period(
        slicers.filter_by_indexes(prices_df, ["a"]), "YTD"
    )
    assert values(filtered_df, "close") == list(range(366, 400))
    assert (
        slicers.filter_by_period(prices_df, "6M", as_of=date_at_offset(9)).count() == 20
    )
    with pytest.raises(ValueError):
        slicers.filter_by_period(prices_df, "3M")


def test_close_table_pivots_to_one_column_per_index(spark, indexes):
    prices_df = with_names(
        closes(spark, {1: [1, 2], 2: [None, 5], 3: [7, 7, 7]}), indexes
    )
    pivoted_df = charts.close_table(prices_df, ["B.b", "A"])
    assert pivoted_df.columns == ["date", "B.b", "A"]
    assert collect_tuples(pivoted_df.orderBy("date")) == [
        (date_at_offset(0), None, 1),
        (date_at_offset(1), 5, 2),
    ]


def test_kpi_drawdown_uses_peak_before_selected_period(spark):
    prices_df = closes(spark, {1: [200] + [None] * 365 + [100, 100]})
    ytd_df = slicers.filter_by_period(with_drawdown(with_returns(prices_df)), "YTD")
    (metrics,) = kpis.compute_kpis(ytd_df, periods=4).collect()
    assert (metrics.avg_daily_return, metrics.cagr, metrics.max_drawdown_pct) == (
        -0.25,
        0,
        -50,
    )
    assert metrics.annualized_volatility == pytest.approx(2 * 0.125**0.5)


@pytest.mark.usefixtures("many_partitions")
def test_sharpe_ratio_is_null_for_constant_returns(spark):
    prices_df = closes(
        spark, {n: [4.0**step for step in range(43 + n)] for n in range(1, 9)}
    )
    (metrics,) = kpis.compute_kpis(
        with_drawdown(with_returns(prices_df)).repartition(5)
    ).collect()
    assert (metrics.avg_daily_return, metrics.volatility, metrics.sharpe) == (
        3,
        0,
        None,
    )
