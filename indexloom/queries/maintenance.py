"""Warehouse maintenance jobs, each run against a fresh copy of the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indexloom.operators.dimension import with_names
from indexloom.operators.restatement import compute_total_scales
from indexloom.operators.warehouse_audits import summarize_repair
from indexloom.plans import loading, maintenance
from indexloom.plans.workspace import Workspace
from indexloom.runtime import make_scratch_path
from indexloom.schemas import BAR_VALUE_COLUMNS, INDICATOR_COLUMNS
from indexloom.sources.inputs import Inputs
from indexloom.sources.warehouse import Warehouse

_DAY_KEY = ["index_id", "date"]


def append_new_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new daily bars and return their closes with incrementally computed indicators."""
    inputs = Inputs(spark, data_dir)
    workspace = Workspace(spark, make_scratch_path(spark, "append"))
    loading.adopt(workspace.warehouse, inputs.index_dim, inputs.prices)
    maintenance.save_indicator_state(workspace.warehouse)
    maintenance.append_new_days(workspace.warehouse, inputs.raw_bars, workspace.audit)
    return _read_closes_with_indicators(workspace.warehouse)


def upsert_restated_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw batch into the price table and return each row with its merge action."""
    inputs = Inputs(spark, data_dir)
    workspace = Workspace(spark, make_scratch_path(spark, "upsert"))
    loading.adopt(workspace.warehouse, inputs.index_dim, inputs.prices)
    changes = maintenance.merge_batch(
        workspace.warehouse, inputs.raw_bars, workspace.audit, refresh_indicators=False
    )
    merged_prices = workspace.warehouse.prices.read().join(
        changes.select(*_DAY_KEY, "action"), _DAY_KEY, "left"
    )
    return merged_prices.fillna("unchanged", ["action"])


def recompute_restated_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw batch and return each index's indicators from its first changed close on."""
    inputs = Inputs(spark, data_dir)
    workspace = Workspace(spark, make_scratch_path(spark, "restate"))
    loading.adopt(
        workspace.warehouse, inputs.index_dim, inputs.prices, derive_indicators=True
    )
    changes = maintenance.merge_batch(
        workspace.warehouse, inputs.raw_bars, workspace.audit
    )
    first_change_dates = (
        changes.where("moves_close")
        .groupBy("index_id")
        .agg(F.min("date").alias("start"))
    )
    stored_indicators = _read_closes_with_indicators(workspace.warehouse)
    return (
        stored_indicators.join(first_change_dates, "index_id")
        .where(F.col("date") >= F.col("start"))
        .drop("start")
    )


def batch_to_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update both fact tables from the raw batch and return the refreshed monthly summary."""
    inputs = Inputs(spark, data_dir)
    workspace = Workspace(spark, make_scratch_path(spark, "daily"))
    loading.adopt(
        workspace.warehouse, inputs.index_dim, inputs.prices, inputs.indicators
    )
    maintenance.save_summary(workspace.warehouse)
    maintenance.merge_batch(workspace.warehouse, inputs.raw_bars, workspace.audit)
    summary = workspace.warehouse.summary.read()
    return with_names(summary, workspace.warehouse.indexes()).select(
        "index_name", *summary.columns[1:]
    )


def readjust_stored_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply pending vendor price adjustments and return each daily bar with its scale factor."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, make_scratch_path(spark, "readjust"))
    loading.adopt(warehouse, inputs.index_dim, inputs.prices, inputs.indicators)
    maintenance.readjust_history(warehouse, inputs.vendor_bars, inputs.universe)
    return (
        warehouse.prices.read()
        .join(warehouse.indicators.read(), _DAY_KEY, "left")
        .join(compute_total_scales(warehouse.adjustments.read()), "index_id", "left")
        .select(
            *_DAY_KEY,
            F.coalesce("scale", F.lit(1.0)).alias("scale"),
            *BAR_VALUE_COLUMNS,
            *INDICATOR_COLUMNS
        )
    )


def repair_double_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the price table without duplicate or orphan rows and summarize changes per index."""
    inputs = Inputs(spark, data_dir)
    workspace = Workspace(spark, make_scratch_path(spark, "repair"))
    maintenance.repair_prices(
        inputs.daily_ohlcv,
        inputs.index_dim,
        workspace.warehouse.prices,
        workspace.audit,
    )
    return summarize_repair(
        inputs.daily_ohlcv, workspace.warehouse.prices.read(), inputs.index_dim
    )


def _read_closes_with_indicators(warehouse: Warehouse) -> DataFrame:
    return (
        warehouse.prices.read()
        .select(*_DAY_KEY, "close")
        .join(warehouse.indicators.read(), _DAY_KEY)
    )
