"""Warehouse maintenance: incremental loads, restatements, price adjustments and repairs.

Changes are detected by comparing a batch with the price fact table, so that table is written after
everything derived from the changes. A job that fails before that write detects the same changes on
restart.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indexloom.functions.dates import month_start
from indexloom.operators import restatement
from indexloom.operators.cleaning import clean_bars, find_volume_overflows
from indexloom.operators.dimension import with_ids
from indexloom.operators.indicators import CARRIED_STATE_COLUMNS, build_indicator_state
from indexloom.operators.report import month_totals
from indexloom.operators.vendor import adjustment_events
from indexloom.runtime import materialize, run_concurrently, materialize_as_parquet
from indexloom.schemas import PRICE_COLUMNS
from indexloom.sources.outputs import OutputFolder
from indexloom.sources.tables import KeyedTable
from indexloom.sources.warehouse import Warehouse

_DAY_KEY = ["index_id", "date"]


def save_indicator_state(warehouse: Warehouse) -> None:
    """Save each index's latest indicator state so that appends need not scan its full history."""
    warehouse.recover()
    warehouse.state.overwrite(
        build_indicator_state(_build_full_histories(warehouse.closes()))
    )


def save_summary(warehouse: Warehouse) -> None:
    """Rebuild the monthly summary from all stored indicators; later batches keep it up to date."""
    warehouse.recover()
    totals = month_totals(warehouse.indicators.read())
    warehouse.summary.overwrite(totals.withColumn("is_refreshed", F.lit(False)))


def append_new_days(
    warehouse: Warehouse, raw_bars: DataFrame, audit: OutputFolder
) -> None:
    """Append bars after each index's last stored date and compute their indicators incrementally.

    Each index resumes from its saved state and any later prices. The full history is read only for
    indexes without state, which is then saved for subsequent runs.
    """
    batch = _prepare_registered_bars(warehouse, raw_bars, audit)
    recent_closes = materialize(_load_recent_closes(warehouse, batch))
    new_bars = restatement.filter_new_bars(batch, recent_closes)
    new_indicators = materialize(
        restatement.compute_incremental_indicators(new_bars, recent_closes)
    )
    warehouse.indicators.insert_missing(new_indicators)
    _refresh_summary(warehouse, new_indicators)

    # An interrupted run may have written an index's later prices but not its earlier ones. Its
    # indicator rows were already complete, so they determine which dates belong in the price fact.
    accepted_bars = batch.join(
        warehouse.indicators.read_near(batch), _DAY_KEY, "left_semi"
    )
    warehouse.prices.insert_missing(materialize(accepted_bars))
    new_state = materialize(
        build_indicator_state(_load_recent_closes(warehouse, batch))
    )
    warehouse.state.replace(new_state.select("index_id"), new_state)


def merge_batch(
    warehouse: Warehouse,
    raw_bars: DataFrame,
    audit: OutputFolder,
    refresh_indicators: bool = True,
) -> DataFrame:
    """Upsert new and restated bars, and return the bars that changed.

    With ``refresh_indicators``, recompute each index's indicators from its first changed close
    onward, along with the affected months of any stored summary. Earlier dates and other indexes
    keep their stored values.
    """
    batch = _prepare_registered_bars(warehouse, raw_bars, audit)
    changes = materialize(
        restatement.find_changed_bars(batch, warehouse.prices.read_near(batch))
    )
    changed_closes = changes.where("moves_close")
    warehouse.forget_state(changed_closes)
    if refresh_indicators:
        recomputed = materialize(
            restatement.recompute_affected_indicators(
                changed_closes, warehouse.closes()
            )
        )
        warehouse.indicators.upsert(recomputed)
        _refresh_summary(warehouse, recomputed)
    warehouse.prices.upsert(changes)
    return changes


def readjust_history(
    warehouse: Warehouse, vendor_bars: DataFrame, universe: DataFrame
) -> None:
    """Rescale prices and moving averages for indexes whose ticker has pending adjustments.

    The rescaled rows and the adjustment log are committed together, so an interrupted run cannot
    cause an adjustment to be applied twice or to only one fact table.
    """
    warehouse.recover()
    prices = warehouse.prices.read()
    events = adjustment_events(vendor_bars)
    pending = restatement.find_pending_adjustments(
        events, universe, warehouse.indexes(), prices
    )
    unapplied = materialize(
        pending.join(warehouse.adjustments.read(), _DAY_KEY, "left_anti")
    )
    if unapplied.isEmpty():
        return
    # Parquet gives Spark size statistics, so it can broadcast a small table and not shuffle the facts.
    scale_factors = materialize_as_parquet(restatement.compute_total_scales(unapplied))
    warehouse.forget_state(scale_factors)
    warehouse.upsert_together(
        prices=restatement.rescale_columns(prices, scale_factors, *PRICE_COLUMNS),
        indicators=restatement.rescale_columns(
            warehouse.indicators.read(), scale_factors, "sma_20", "sma_50"
        ),
        warm_up=restatement.rescale_columns(
            warehouse.warm_up.read(), scale_factors, "close"
        ),
        adjustments=unapplied,
    )


def repair_prices(
    prices: DataFrame, indexes: DataFrame, target: KeyedTable, audit: OutputFolder
) -> None:
    """Overwrite ``target`` with deduplicated prices. Unregistered IDs go to ``orphan_prices``.

    Raises:
        ValueError: if an index and date has conflicting rows after exact duplicates are removed.
    """
    deduplicated = prices.distinct()
    run_concurrently(
        target.spark,
        lambda: target.overwrite(deduplicated.join(indexes, "index_id", "left_semi")),
        lambda: audit.write(
            "orphan_prices", deduplicated.join(indexes, "index_id", "left_anti")
        ),
    )
    conflicts = target.read().groupBy(*_DAY_KEY).count().where(F.col("count") > 1)
    if conflict := conflicts.first():
        raise ValueError(
            f"Index {conflict.index_id} has conflicting prices on {conflict.date}."
        )


def _prepare_registered_bars(
    warehouse: Warehouse, raw_bars: DataFrame, audit: OutputFolder
) -> DataFrame:
    """Return cleaned bars with a non-null close for registered indexes, keyed by index ID.

    Unknown series go to ``unregistered_series``, and overflows to ``oversized_batch_volumes``.
    """
    warehouse.recover()
    indexes = warehouse.indexes()
    series_counts = raw_bars.groupBy("index_name").agg(F.count("*").alias("row_count"))
    bars = with_ids(clean_bars(raw_bars).where(F.isnotnull("close")), indexes).drop(
        "index_name"
    )
    batch, *_ = run_concurrently(
        warehouse.spark,
        lambda: materialize(bars),
        lambda: audit.write(
            "unregistered_series",
            series_counts.join(indexes, "index_name", "left_anti"),
        ),
        lambda: audit.write("oversized_batch_volumes", find_volume_overflows(raw_bars)),
    )
    return batch


def _build_full_histories(closes: DataFrame) -> DataFrame:
    null_state_columns = dict.fromkeys(
        CARRIED_STATE_COLUMNS, F.lit(None).cast("double")
    )
    return restatement.deduplicate_closes(closes).withColumns(null_state_columns)


def _load_recent_closes(warehouse: Warehouse, batch: DataFrame) -> DataFrame:
    """Load each batch index's state and later closes, or its full history if it has no state."""
    index_ids = batch.select("index_id").distinct()
    state = warehouse.state.read_near(index_ids).join(
        index_ids, "index_id", "left_semi"
    )
    last_state_dates = state.groupBy("index_id").agg(F.max("date").alias("noted"))
    watermarks = materialize(index_ids.join(last_state_dates, "index_id", "left"))
    min_watermark, num_without_state = watermarks.agg(
        F.min("noted"), F.count_if(F.isnull("noted"))
    ).first()
    if min_watermark:
        newer_prices = (
            warehouse.prices.read_after(min_watermark)
            .join(watermarks, "index_id")
            .where("date > noted")
        )
        state = state.unionByName(
            newer_prices.select(*_DAY_KEY, "close"), allowMissingColumns=True
        )
    if num_without_state:
        closes = warehouse.closes().join(
            watermarks.where(F.isnull("noted")), "index_id", "left_semi"
        )
        state = state.unionByName(_build_full_histories(closes))
    return state


def _refresh_summary(warehouse: Warehouse, changes: DataFrame) -> None:
    """Recompute the summary for the months affected by ``changes``, if a summary exists."""
    if not warehouse.summary.exists():
        return
    months = changes.select("index_id", month_start().alias("month")).distinct()
    month_dates = months.withColumn(
        "date", F.explode(F.sequence("month", F.last_day("month")))
    )
    stored = warehouse.indicators.read_near(month_dates).withColumn(
        "month", month_start()
    )
    totals = month_totals(stored.join(months, ["index_id", "month"], "left_semi"))
    warehouse.summary.upsert(
        materialize(totals.withColumn("is_refreshed", F.lit(True)))
    )
