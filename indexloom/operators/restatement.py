"""Detect new and restated bars in a landed batch and compute the affected indicators.

A batch is unique by index and date. ``closes`` is the output of ``Warehouse.closes``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from indexloom.operators.dimension import with_ids
from indexloom.operators.indicators import with_indicators
from indexloom.operators.skew import salted_join
from indexloom.schemas import BAR_VALUE_COLUMNS

_DAY_KEY = ["index_id", "date"]


def filter_new_bars(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Keep the bars after each index's last stored date, or all bars if it has no stored rows."""
    return (
        batch.join(_get_last_dates(stored), "index_id", "left")
        .where(F.isnull("last_date") | (F.col("date") > F.col("last_date")))
        .drop("last_date")
    )


def find_changed_bars(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the inserted and updated bars, with ``action`` and ``moves_close`` columns."""
    bar_values = F.struct(*BAR_VALUE_COLUMNS)
    return (
        batch.join(
            stored.select(*_DAY_KEY, bar_values.alias("stored")), _DAY_KEY, "left"
        )
        .where(~bar_values.eqNullSafe(F.col("stored")))
        .select(
            *batch.columns,
            F.when(F.isnull("stored"), "inserted").otherwise("updated").alias("action"),
            (~F.col("close").eqNullSafe(F.col("stored.close"))).alias("moves_close"),
        )
    )


def deduplicate_closes(closes: DataFrame) -> DataFrame:
    """Keep one close per index and date, preferring the price fact over the warm-up row."""
    return closes.groupBy(*_DAY_KEY).agg(F.min_by("close", "is_warm_up").alias("close"))


def compute_incremental_indicators(
    new_bars: DataFrame, history: DataFrame
) -> DataFrame:
    """Compute indicators for bars following ``history`` (full histories or their carried-over tails)."""
    combined = history.unionByName(
        new_bars.select(*_DAY_KEY, "close", F.lit(True).alias("is_new")),
        allowMissingColumns=True,
    )
    return with_indicators(combined, carried=True).where("is_new")


def recompute_affected_indicators(changes: DataFrame, closes: DataFrame) -> DataFrame:
    """Return the close and indicators of every price row from each index's first changed close onward.

    The RSI depends on all earlier dates, so the full history of each changed index is read.
    Unchanged indexes are skipped.
    """
    history = closes.join(
        changes.select("index_id").distinct(), "index_id", "left_semi"
    )
    # When a date has several closes, the lowest origin value takes precedence.
    change_origin, price_origin, warm_up_origin = range(3)
    origin = F.when(F.col("is_warm_up"), warm_up_origin).otherwise(price_origin)
    merged = (
        history.select(*_DAY_KEY, "close", origin.alias("origin"))
        .union(changes.select(*_DAY_KEY, "close", F.lit(change_origin)))
        .repartition("index_id")
        .groupBy(*_DAY_KEY)
        .agg(
            F.min_by("close", "origin").alias("close"), F.min("origin").alias("origin")
        )
    )
    first_change_date = F.min(F.when(F.col("origin") == change_origin, F.col("date")))
    return (
        with_indicators(merged)
        .withColumn(
            "first_change", first_change_date.over(Window.partitionBy("index_id"))
        )
        .where(
            (F.col("date") >= F.col("first_change"))
            & (F.col("origin") != warm_up_origin)
        )
        .drop("origin", "first_change")
    )


def find_pending_adjustments(
    events: DataFrame, universe: DataFrame, indexes: DataFrame, prices: DataFrame
) -> DataFrame:
    """Return each index's ticker adjustments after its last stored price, with their ``scale``.

    Adjustments up to that date are assumed to be reflected in the loaded prices already.
    """
    loaded_indexes = with_ids(universe, indexes).join(
        _get_last_dates(prices), "index_id"
    )
    return (
        salted_join(loaded_indexes, events, "ticker", spread_by=["index_id"])
        .where(F.col("date") > F.col("last_date"))
        .select(*_DAY_KEY, (F.col("previous_factor") / F.col("factor")).alias("scale"))
    )


def compute_total_scales(adjustments: DataFrame) -> DataFrame:
    """Compute the product of each index's adjustment scales."""
    return adjustments.groupBy("index_id").agg(F.product("scale").alias("scale"))


def rescale_columns(df: DataFrame, scales: DataFrame, *columns: str) -> DataFrame:
    """Multiply ``columns`` by each index's scale, keeping only the indexes in ``scales``."""
    scaled = {column: F.col(column) * F.col("scale") for column in columns}
    return df.join(scales, "index_id").withColumns(scaled).drop("scale")


def _get_last_dates(stored: DataFrame) -> DataFrame:
    return stored.groupBy("index_id").agg(F.max("date").alias("last_date"))
