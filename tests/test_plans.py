"""Tests for the physical plan properties that determine how queries scale."""

import re

import pytest

from indexloom.operators.cleaning import clean_bars, deduplicate_fact
from indexloom.operators.indicators import with_indicators, with_returns
from indexloom.operators.skew import ROWS_PER_KEY
from indexloom.plans.maintenance import readjust_history
from indexloom.queries import audits, dashboard, indicators, market, signals
from indexloom.schemas import UNIVERSE
from indexloom.sources.inputs import Inputs

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def plan_of(capsys, configure):
    configure("spark.sql.maxMetadataStringLength", 1000)

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def extract_shuffle_keys(plan):
    """Return the partitioning columns of each hash shuffle, in execution order."""
    shuffles = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)
    return [re.findall(r"(\w+)#", keys) for keys in reversed(shuffles)]


@pytest.mark.parametrize(
    "query",
    [
        indicators.daily_returns,
        indicators.moving_averages,
        indicators.rolling_volatility,
        indicators.relative_strength,
        signals.rsi_episodes,
        signals.drawdown_episodes,
        signals.sma_crossovers,
        audits.stale_price_runs,
    ],
)
def test_series_queries_read_three_columns_and_shuffle_once(
    spark, sample_dir, plan_of, query
):
    plan = plan_of(query(spark, sample_dir))
    assert extract_shuffle_keys(plan) == [["index_id"]]
    assert "ReadSchema: struct<index_id:bigint,date:date,close:double>" in plan
    assert not re.search("Python|Arrow|Pandas", plan)


def test_cleaning_and_all_indicators_share_one_shuffle(spark, sample_dir, plan_of):
    features_df = with_indicators(
        clean_bars(Inputs(spark, sample_dir).raw_bars), "index_name"
    )
    assert extract_shuffle_keys(plan_of(features_df)) == [["index_name"]]


def test_deduplication_runs_before_series_shuffle(spark, plan_of):
    duplicates_df = spark.range(3 * ROWS_PER_KEY, numPartitions=4).selectExpr(
        "id % 2 AS index_id", "date_from_unix_date(int(id % 3)) AS date", "1D AS close"
    )
    returns_df = with_returns(deduplicate_fact(duplicates_df))
    assert extract_shuffle_keys(plan_of(returns_df)) == [
        ["index_id", "date"],
        ["index_id"],
    ]
    assert returns_df.count() == 6


@pytest.mark.parametrize(
    "query",
    [
        dashboard.kpi_cards,
        dashboard.correlation_matrix,
        market.yearly_performance,
        audits.missing_trading_days,
    ],
)
def test_plans_avoid_forced_broadcast_cross_join_and_single_partition(
    spark, sample_dir, plan_of, stored_plans, monkeypatch, query
):
    monkeypatch.setattr("indexloom.operators.skew.BROADCAST_KEYS", 0)
    plans = [plan_of(query(spark, sample_dir)), *stored_plans]
    assert "FileScan parquet" in "".join(plans)
    assert not re.search("Broadcast|Cartesian|SinglePartition", "".join(plans))


@pytest.mark.parametrize("query", [market.market_breadth, market.rolling_market_beta])
def test_returns_are_computed_once(spark, sample_dir, plan_of, stored_plans, query):
    plans = [plan_of(query(spark, sample_dir)), *stored_plans]
    assert "".join(plans).count("FileScan parquet") == 1
