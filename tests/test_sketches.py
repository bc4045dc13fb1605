"""Tests that approximate aggregates stay within their stated error bounds."""

import math

import pytest

from indexloom.queries import audits, audits_sql, market, market_sql
from tests.support import run_sql


def test_return_quantiles_are_within_rank_error_bounds(spark, data_dir):
    exact = run_sql(market_sql.SORTED_YEARLY_RETURNS, data_dir).to_pydict()
    returns_by_year = dict(zip(exact["year"], exact["returns"]))
    actual = sorted(market.approx_return_quantiles(spark, data_dir).collect())
    assert [row[:2] for row in actual] == [
        (y, p) for y in sorted(returns_by_year) for p in (1, 5, 50, 95, 99)
    ]
    for year, percentile, count, quantile in actual:
        returns = returns_by_year[year]
        probability = percentile / 100
        min_rank = max(math.floor((probability - 0.001) * count), 1)
        max_rank = min(math.ceil((probability + 0.001) * count + 1), count)
        assert count == len(returns)
        assert returns[min_rank - 1] <= quantile <= returns[max_rank - 1]


def test_feed_coverage_is_within_five_percent(spark, data_dir):
    exact = (
        run_sql(audits_sql.EXACT_FEED_COVERAGE, data_dir).sort_by("span").to_pylist()
    )
    actual = sorted(audits.approx_feed_coverage(spark, data_dir).collect())
    assert [row[:2] for row in actual] == [
        (row["span"], row["row_count"]) for row in exact
    ]
    for approx_row, exact_row in zip(actual, exact):
        for column in ("ticker_count", "bar_count"):
            assert approx_row[column] == pytest.approx(
                exact_row[column], rel=0.05, abs=2
            )
