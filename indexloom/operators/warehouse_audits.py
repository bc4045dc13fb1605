"""Warehouse audits: missing trading days, stale indicators, vendor reconciliation and row counts."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from indexloom.functions.dates import is_weekday, month_start
from indexloom.functions.numeric import overflows_int64
from indexloom.functions.windows import date_ordered_window, expanding_window
from indexloom.operators.cleaning import find_volume_overflows
from indexloom.operators.dimension import with_country, with_ids
from indexloom.operators.indicators import WARM_UP_ROWS, with_indicators
from indexloom.operators.summaries import compute_period_volumes
from indexloom.operators.vendor import current_bars, for_each_name
from indexloom.schemas import INDICATOR_COLUMNS

# Absolute tolerance per indicator: 1.5 units in the last stored decimal place.
STORED_TOLERANCES = {
    "daily_return": 0.0000015,
    "sma_20": 0.00015,
    "sma_50": 0.00015,
    "volatility_7d": 0.0000015,
    "volatility_30d": 0.0000015,
    "rsi": 0.0015,
}


def find_missing_trading_days(prices: DataFrame, indexes: DataFrame) -> DataFrame:
    """Find dates missing from an index but reported by over half of its country's live indexes.

    An index is live from its first through its last date. The live count is a running total of
    starts and ends, and only dates within an index's gaps are joined to the trading calendar.
    """
    series_window = date_ordered_window()
    index_dates = with_country(
        prices.select(
            "index_id",
            "date",
            F.lag("date").over(series_window).alias("previous_date"),
            F.lead("date").over(series_window).alias("next_date"),
        ),
        indexes,
    )
    live_count = F.sum(F.col("starts") - F.col("ends")).over(
        expanding_window("country")
    ) + F.col("ends")
    trading_days = (
        index_dates.groupBy("country", "date")
        .agg(
            F.count("*").alias("reporting_indexes"),
            F.count_if(F.isnull("previous_date")).alias("starts"),
            F.count_if(F.isnull("next_date")).alias("ends"),
        )
        .withColumn("live_indexes", live_count)
        .where(2 * F.col("reporting_indexes") > F.col("live_indexes"))
    )
    gap_days = F.sequence(F.unix_date("date") + 1, F.unix_date("next_date") - 1)
    missing_dates = (
        index_dates.where(F.datediff("next_date", "date") > 1)
        .withColumn("day", F.explode(gap_days))
        .select("index_id", "country", F.date_from_unix_date("day").alias("date"))
    )
    return missing_dates.join(trading_days, ["country", "date"]).select(
        "index_id", "date", "country", "live_indexes", "reporting_indexes"
    )


def reconcile_closes(
    prices: DataFrame,
    indexes: DataFrame,
    vendor_bars: DataFrame,
    universe: DataFrame,
    tolerance: float = 0.005,
) -> DataFrame:
    """Find mismatches between stored and vendor closes within their overlapping date range.

    Duplicate price rows do not affect the result.
    """
    vendor_closes = (
        current_bars(vendor_bars.where(is_weekday()))
        .select(
            "ticker", "date", F.coalesce("adj_close", "close").alias("vendor_close")
        )
        .where(F.isnotnull("vendor_close"))
    )
    vendor_by_index = for_each_name(with_ids(universe, indexes), vendor_closes)
    close_columns = ("stored_close", "vendor_close")
    aligned_closes = (
        prices.select("index_id", "date", F.col("close").alias("stored_close"))
        .unionByName(
            vendor_by_index.select("index_id", "date", "vendor_close"),
            allowMissingColumns=True,
        )
        .groupBy("index_id", "date")
        .agg(*[F.max(column).alias(column) for column in close_columns])
    )

    series_window = Window.partitionBy("index_id")
    in_stored_range, in_vendor_range = (
        F.col("date").between(
            F.min(close_date).over(series_window), F.max(close_date).over(series_window)
        )
        for close_date in (
            F.when(F.isnotnull(column), F.col("date")) for column in close_columns
        )
    )
    status = (
        F.when(F.isnull("stored_close"), "missing_in_store")
        .when(F.isnull("vendor_close"), "missing_at_vendor")
        .when(
            F.abs(F.col("stored_close") - F.col("vendor_close")) > tolerance, "differs"
        )
    )
    compared = aligned_closes.withColumn(
        "status", F.when(in_stored_range & in_vendor_range, status)
    )
    return compared.where(F.isnotnull("status"))


def audit_stored_indicators(
    prices: DataFrame, indicators: DataFrame, warm_up: DataFrame | None = None
) -> DataFrame:
    """Report indicator rows as 'missing', 'stale' or 'orphan' (no matching price).

    Each row includes the values recomputed from the stored closes, and stale rows list their
    ``differing_columns``. An index's warm-up days are never reported, stored or not. ``warm_up``
    supplies additional closes that the indicators depend on but that are not in the price fact.
    """
    join_keys = ["index_id", "date"]
    closes = prices.select(*join_keys, "close", F.lit(True).alias("is_priced"))
    if warm_up is not None:
        closes = closes.union(
            warm_up.join(prices, join_keys, "left_anti").select("*", F.lit(False))
        )
    numbered = with_indicators(closes).withColumn(
        "row", F.row_number().over(date_ordered_window())
    )
    expected = numbered.where("is_priced")
    stored = indicators.select(*join_keys, F.struct(*INDICATOR_COLUMNS).alias("stored"))

    def is_mismatch(name: str) -> Column:
        expected_value = F.col(name)
        stored_value = F.col("stored")[name]
        if name not in STORED_TOLERANCES:
            return ~expected_value.eqNullSafe(stored_value)
        exceeds_tolerance = (
            F.abs(expected_value - stored_value) > STORED_TOLERANCES[name]
        )
        return F.coalesce(
            exceeds_tolerance, expected_value.isNull() != stored_value.isNull()
        )

    differing_columns = F.concat_ws(
        ",", *[F.when(is_mismatch(name), name) for name in INDICATOR_COLUMNS]
    )
    status = (
        F.when(F.isnull("row"), "orphan")
        .when(F.col("row") <= WARM_UP_ROWS, None)
        .when(F.isnull("stored"), "missing")
        .when(F.col("differing") != "", "stale")
    )
    stale_columns = F.when(F.col("status") == "stale", F.col("differing"))
    return (
        expected.join(stored, join_keys, "full")
        .withColumn("differing", differing_columns)
        .withColumn("status", status)
        .where(F.isnotnull("status"))
        .select(
            *join_keys,
            "status",
            stale_columns.alias("differing_columns"),
            *INDICATOR_COLUMNS,
        )
    )


def volume_overflows(
    raw_bars: DataFrame, prices: DataFrame, vendor_bars: DataFrame
) -> DataFrame:
    """List all daily and aggregated volumes that overflow a 64-bit integer.

    The jobs store daily overflows as 0, and resampled or monthly per-ticker overflows as null.
    """
    bars = current_bars(vendor_bars).where(is_weekday() & F.isnotnull("close"))
    total_volume = F.sum("volume").alias("volume")
    monthly_volumes = bars.groupBy("ticker", month_start().alias("date")).agg(
        total_volume
    )
    period_overflows = compute_period_volumes(prices).where(overflows_int64("volume"))
    overflow_sources = [
        (
            "raw_bars",
            F.lit("day"),
            find_volume_overflows(raw_bars),
            "index_name",
            "date",
        ),
        (
            "vendor_bars",
            F.lit("day"),
            find_volume_overflows(vendor_bars, "ticker"),
            "ticker",
            "date",
        ),
        (
            "vendor_bars",
            F.lit("month"),
            find_volume_overflows(monthly_volumes, "ticker"),
            "ticker",
            "date",
        ),
        ("daily_ohlcv", "grain", period_overflows, "index_id", "period_start"),
    ]
    overflow_dfs = (
        df.select(
            F.lit(source),
            F.expr(f"string({key})"),
            grain,
            date_col,
            F.expr("double(volume)"),
        )
        for source, grain, df, key, date_col in overflow_sources
    )
    columns = ("source", "series", "grain", "period_start", "volume")
    return reduce(DataFrame.union, overflow_dfs).toDF(*columns).distinct()


def summarize_warehouse(
    indexes: DataFrame, prices: DataFrame, indicators: DataFrame
) -> DataFrame:
    """Return each index with its row counts in both fact tables, mean close and mean RSI."""
    price_stats = prices.groupBy("index_id").agg(
        F.count("*").alias("price_rows"), F.avg("close").alias("mean_close")
    )
    indicator_stats = indicators.groupBy("index_id").agg(
        F.count("*").alias("indicator_rows"), F.avg("rsi").alias("mean_rsi")
    )
    return (
        indexes.join(price_stats, "index_id", "left")
        .join(indicator_stats, "index_id", "left")
        .fillna(0, ["price_rows", "indicator_rows"])
        .select(
            *indexes.columns, "price_rows", "indicator_rows", "mean_close", "mean_rsi"
        )
    )


def summarize_repair(
    before: DataFrame, after: DataFrame, indexes: DataFrame
) -> DataFrame:
    """Return price row counts before and after a repair, with a status for each index ID."""

    def count_rows_by_index(fact: DataFrame, output_col: str) -> DataFrame:
        return fact.groupBy("index_id").agg(F.count("*").alias(output_col))

    status = (
        F.when(F.isnull("index_name"), "orphan")
        .when(F.col("rows_before") == 0, "empty")
        .when(F.col("rows_after") < F.col("rows_before"), "repaired")
        .otherwise("ok")
    )
    return (
        indexes.select("index_id", "index_name")
        .join(count_rows_by_index(before, "rows_before"), "index_id", "full")
        .join(count_rows_by_index(after, "rows_after"), "index_id", "left")
        .fillna(0, ["rows_before", "rows_after"])
        .withColumn("status", status)
    )
