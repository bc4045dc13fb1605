"""Publish analysis, report and dashboard datasets, each from a consistent warehouse state."""

import datetime as dt
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from indexloom.operators import analyses, charts, grids, kpis, report, slicers
from indexloom.operators.dimension import with_names
from indexloom.operators.indicators import (
    with_drawdown,
    with_returns,
    with_rsi,
    with_volatility,
)
from indexloom.runtime import cached, materialize
from indexloom.sources.database import Database
from indexloom.sources.outputs import OutputFolder
from indexloom.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Star:
    """Star schema with the index dimension and two fact tables, each unique by index and date.

    ``is_rounded`` indicates that the indicators were rounded when stored.
    """

    indexes: DataFrame
    prices: DataFrame
    indicators: DataFrame
    is_rounded: bool = False

    @classmethod
    def stored(cls, warehouse: Warehouse) -> "Star":
        """Read the warehouse tables, using the stored indicators."""
        if warehouse.is_merging():
            raise RuntimeError(
                "A merge into the warehouse is unfinished; wait for it or rerun it."
            )
        return cls(
            warehouse.indexes(), warehouse.prices.read(), warehouse.indicators.read()
        )

    @classmethod
    @contextmanager
    def derived(cls, indexes: DataFrame, prices: DataFrame) -> Iterator["Star"]:
        """Compute indicators for prices that have none stored, caching them for all job outputs."""
        closes = prices.select("index_id", "date", "close")
        with cached(
            with_rsi(with_volatility(with_returns(closes), sizes=[30]))
        ) as daily_metrics:
            daily_metrics.count()
            yield cls(indexes, daily_metrics, daily_metrics)


ANALYSES: dict[str, Callable[[Star], DataFrame]] = {
    "monthly_volatility": lambda s: analyses.monthly_volatility(
        s.indicators, s.indexes
    ),
    "pair_correlation": lambda s: analyses.pair_correlation(s.indicators, s.indexes),
    "rsi_events": lambda s: analyses.rsi_events(s.indicators, s.indexes),
    "rolling_average_close": lambda s: analyses.rolling_average_close(
        s.prices, s.indexes
    ),
    "monthly_return_change": lambda s: analyses.monthly_return_change(
        s.indicators, s.indexes
    ),
    "volatility_rank": lambda s: analyses.volatility_rank(
        s.indicators, s.indexes, s.is_rounded
    ),
    "worst_drawdowns": lambda s: analyses.worst_drawdowns(s.prices, s.indexes),
    "yearly_signal_counts": lambda s: analyses.yearly_signal_counts(
        s.indicators, s.indexes
    ),
}


def _build_heatmap(star: Star) -> DataFrame:
    cells = materialize(report.heatmap_cells(star.indicators, star.indexes))
    return report.heatmap_grid(cells, report.heatmap_months(cells))


# Report table builders, keyed by sheet title.
SHEETS: dict[str, Callable[[Star], DataFrame]] = {
    "Monthly Summary": lambda s: report.monthly_summary(s.indicators, s.indexes),
    "Volatility Heatmap": _build_heatmap,
    "RSI Signals": lambda s: report.recent_signals(s.indicators, s.indexes),
    "Pair Correlation": ANALYSES["pair_correlation"],
    "Drawdown Analysis": lambda s: report.drawdown_report(s.prices, s.indexes),
}


def publish_analyses(
    star: Star, output: OutputFolder, names: Sequence[str] = tuple(ANALYSES)
) -> dict[str, DataFrame]:
    """Write the named analyses (all by default) and return them read back from storage."""
    if unknown := set(names) - set(ANALYSES):
        raise ValueError(
            f"Unknown analyses {sorted(unknown)}; choose from {list(ANALYSES)}."
        )
    return _publish({name: ANALYSES[name] for name in names}, star, output)


def publish_report(star: Star, output: OutputFolder) -> dict[str, DataFrame]:
    """Write the five report tables and return them read back from storage."""
    return _publish(SHEETS, star, output)


def refresh_dashboard(
    indexes: DataFrame, prices: DataFrame, views: DataFrame, output: OutputFolder
) -> tuple[dict[str, DataFrame], dt.date | None]:
    """Write the KPI card and chart datasets, and return them with the latest date they cover."""
    closes = prices.select("index_id", "date", "close")
    with cached(
        with_drawdown(with_volatility(with_returns(closes), sizes=[30]))
    ) as daily_metrics:
        as_of = slicers.latest_date(daily_metrics)
        named_metrics = with_names(daily_metrics, indexes)
        selections = materialize(slicers.resolve_view_selections(views, indexes, as_of))
        builders = {
            "kpi_cards": lambda: kpis.compute_period_kpis(named_metrics, as_of),
            "kpi_by_view": lambda: kpis.compute_view_kpis(daily_metrics, selections),
            "close_performance": lambda: charts.close_performance(
                daily_metrics, selections
            ),
            "correlation_matrix": lambda: charts.correlation_matrix(
                daily_metrics, selections
            ),
            "volatility_series": lambda: charts.volatility_series(
                daily_metrics, selections
            ),
            "drawdown_series": lambda: charts.drawdown_series(daily_metrics, indexes),
            "monthly_return_grid": lambda: charts.monthly_return_grid(
                daily_metrics, indexes
            ),
            "return_histogram": lambda: charts.return_histogram(named_metrics, as_of),
        }
        return output.write_all(builders), as_of


def publish_view_grids(
    indexes: DataFrame, prices: DataFrame, views: DataFrame, output: OutputFolder
) -> dict[str, DataFrame]:
    """Write each view's three grids in wide format and return them read back from storage."""
    selections = materialize(
        slicers.resolve_view_selections(views, indexes, slicers.latest_date(prices))
    )
    closes = slicers.filter_selected_indexes(
        prices.select("index_id", "date", "close"), selections
    )
    builders = {
        "close": grids.close_grid,
        "correlation": grids.correlation_grid,
        "monthly_return": grids.monthly_return_grid,
    }
    with cached(with_returns(closes)) as daily_returns:
        tables = {
            name: partial(build, daily_returns, selections)
            for name, build in builders.items()
        }
        return output.write_all(tables)


def export_warehouse(warehouse: Warehouse, database: Database) -> None:
    """Insert missing rows into the database's dimension table, then its two fact tables.

    Previously exported rows are not updated, even if they have since been restated.
    """
    database.insert_missing("indexes", warehouse.indexes(), ["index_id"])
    for table_name, fact in warehouse.facts().items():
        database.insert_missing(table_name, fact.read(), fact.keys)


def _publish(
    builders: Mapping[str, Callable[[Star], DataFrame]],
    star: Star,
    output: OutputFolder,
) -> dict[str, DataFrame]:
    def build_table(build: Callable[[Star], DataFrame]) -> DataFrame:
        # Parquet consumers do not rely on row order, so sort all pairs only for spreadsheet output.
        if build is ANALYSES["pair_correlation"] and output.file_format == "parquet":
            return analyses.pair_correlation(
                star.indicators, star.indexes, ordered=False
            )
        return build(star)

    return output.write_all(
        {name: partial(build_table, build) for name, build in builders.items()}
    )
