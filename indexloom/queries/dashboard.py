"""Dashboard KPI and chart queries over stored prices and saved views."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indexloom.operators import charts, kpis, slicers
from indexloom.operators.dimension import with_names
from indexloom.operators.indicators import with_drawdown, with_returns, with_volatility
from indexloom.plans import publishing
from indexloom.runtime import make_scratch_path, materialize
from indexloom.sources.inputs import Inputs
from indexloom.sources.outputs import OutputFolder


def kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute return, volatility, Sharpe ratio, CAGR and drawdown per period across all indexes."""
    inputs = Inputs(spark, data_dir)
    daily_metrics = with_names(
        with_drawdown(with_returns(inputs.prices)), inputs.index_dim
    )
    return kpis.compute_period_kpis(daily_metrics, inputs.latest_date)


def kpi_by_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute return, volatility, Sharpe ratio, CAGR and drawdown per index and period."""
    inputs = Inputs(spark, data_dir)
    daily_metrics = with_names(
        with_drawdown(with_returns(inputs.prices)), inputs.index_dim
    )
    return kpis.compute_index_kpis(daily_metrics, inputs.latest_date)


def kpi_by_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five KPIs for each saved view, applying its index and period slicers."""
    prices, selections = _load_view_inputs(Inputs(spark, data_dir))
    return kpis.compute_view_kpis(with_drawdown(with_returns(prices)), selections)


def close_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closing prices of each saved view's indexes, aligned on a common date axis."""
    prices, selections = _load_view_inputs(Inputs(spark, data_dir))
    return charts.close_performance(prices, selections)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the symmetric return correlation matrix for each saved view."""
    prices, selections = _load_view_inputs(Inputs(spark, data_dir))
    return charts.correlation_matrix(with_returns(prices), selections)


def volatility_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 30-day volatility per saved view; the lookback includes days before its period."""
    prices, selections = _load_view_inputs(Inputs(spark, data_dir))
    return charts.volatility_series(
        with_volatility(with_returns(prices), sizes=[30]), selections
    )


def drawdown_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily running peak and drawdown for each index."""
    inputs = Inputs(spark, data_dir)
    return charts.drawdown_series(with_drawdown(inputs.prices), inputs.index_dim)


def monthly_return_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each index's summed daily returns into a year-by-month grid."""
    inputs = Inputs(spark, data_dir)
    return charts.monthly_return_grid(with_returns(inputs.prices), inputs.index_dim)


def monthly_price_change_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each index's monthly change from first to last close into a year-by-month grid."""
    inputs = Inputs(spark, data_dir)
    return charts.monthly_return_grid(
        inputs.daily_ohlcv, inputs.index_dim, "first_to_last"
    )


def return_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily returns across all indexes over the last five years in 0.5% bins."""
    inputs = Inputs(spark, data_dir)
    returns = with_names(with_returns(inputs.prices), inputs.index_dim)
    return charts.return_histogram(returns, inputs.latest_date)


def refresh_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all dashboard datasets and return their row counts and the latest data date."""
    inputs = Inputs(spark, data_dir)
    output = OutputFolder(spark, make_scratch_path(spark, "dashboard"))
    datasets, latest_date = publishing.refresh_dashboard(
        inputs.index_dim, inputs.prices, inputs.dashboard_views, output
    )
    row_counts = (
        df.agg(F.lit(name).alias("dataset"), F.count("*").alias("row_count"))
        for name, df in datasets.items()
    )
    return reduce(DataFrame.union, row_counts).withColumn(
        "data_through", F.lit(latest_date).cast("date")
    )


def publish_view_grids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each view's close, correlation and monthly return grids, then read them back."""
    inputs = Inputs(spark, data_dir)
    output = OutputFolder(spark, make_scratch_path(spark, "grids"))
    published_grids = publishing.publish_view_grids(
        inputs.index_dim, inputs.prices, inputs.dashboard_views, output
    )
    labelled_grids = (
        df.select("view_id", F.lit(grid_name).alias("grid"), *df.columns[1:])
        for grid_name, df in published_grids.items()
    )
    return reduce(DataFrame.union, labelled_grids)


def _load_view_inputs(inputs: Inputs) -> tuple[DataFrame, DataFrame]:
    """Return the full price history of indexes selected by any view, and the view selections."""
    selections = materialize(
        slicers.resolve_view_selections(
            inputs.dashboard_views, inputs.index_dim, inputs.latest_date
        )
    )
    return slicers.filter_selected_indexes(inputs.prices, selections), selections
