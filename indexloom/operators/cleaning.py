"""Clean raw bars into one bar per series and weekday, with missing prices forward-filled."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indexloom.functions.dates import is_weekday
from indexloom.functions.numeric import finite, overflows_int64, whole_volume
from indexloom.functions.windows import expanding_window
from indexloom.operators.skew import repartition_unless_skewed
from indexloom.schemas import BAR_VALUE_COLUMNS, INDICATOR_COLUMNS, PRICE_COLUMNS


def deduplicate_fact(fact: DataFrame, is_skewed: bool | None = None) -> DataFrame:
    """Deduplicate a fact table by index and date, assuming duplicates are exact copies.

    ``is_skewed`` indicates whether any index has too many rows for one task; ``None`` if unknown.
    """
    valid_rows = fact.where(F.isnotnull("index_id") & F.isnotnull("date"))
    return repartition_unless_skewed(valid_rows, "index_id", is_skewed).dropDuplicates(
        ["index_id", "date"]
    )


def with_finite_indicators(indicators: DataFrame) -> DataFrame:
    """Replace NaN and infinite values in the stored indicators with null."""
    return indicators.withColumns(
        {name: finite(name) for name in INDICATOR_COLUMNS if name != "rsi_signal"}
    )


def get_latest_bars(
    bars: DataFrame, key: str = "index_name", order: str = "row_id"
) -> DataFrame:
    """Return the last ingested bar per series and date, with non-finite values set to null.

    ``order`` must be unique within a series. Bars with a null date are dropped. Uses an aggregation
    rather than a window so that heavily duplicated keys can be combined before the shuffle.
    """
    return (
        repartition_unless_skewed(bars.where(F.isnotnull("date")), key)
        .groupBy(key, "date")
        .agg(
            *[
                F.max_by(finite(column), order).alias(column)
                for column in BAR_VALUE_COLUMNS
            ]
        )
    )


def drop_empty_bars(bars: DataFrame) -> DataFrame:
    """Drop bars where all four prices are null, regardless of volume."""
    return bars.dropna(how="all", subset=PRICE_COLUMNS)


def forward_fill(
    bars: DataFrame, key: str = "index_name", columns: Sequence[str] = PRICE_COLUMNS
) -> DataFrame:
    """Fill nulls with the column's last non-null value in the series; leading nulls remain."""
    window = expanding_window(key)
    return bars.withColumns(
        {column: F.last(column, ignorenulls=True).over(window) for column in columns}
    )


def weekdays_only(bars: DataFrame) -> DataFrame:
    """Drop Saturdays and Sundays. No holiday calendar is applied."""
    return bars.where(is_weekday())


def clean_bars(
    raw_bars: DataFrame, key: str = "index_name", order: str = "row_id"
) -> DataFrame:
    """Clean each series: deduplicate, drop empty bars, forward-fill prices and drop weekends.

    The fill runs before the weekend filter, so a Saturday price can fill a Monday. Volume is never
    forward-filled; it becomes an integer, or 0 if missing or too large (``find_volume_overflows``).
    """
    return (
        get_latest_bars(raw_bars, key, order)
        .transform(drop_empty_bars)
        .transform(forward_fill, key)
        .transform(weekdays_only)
        .withColumn("volume", whole_volume("volume"))
    )


def forward_fill_with_audit(bars: DataFrame, key: str = "index_name") -> DataFrame:
    """Forward-fill prices, adding the number of filled values and the age of the close in days."""
    price_count = sum(F.isnotnull(price).cast("int") for price in PRICE_COLUMNS)
    bars_with_audit = bars.withColumns(
        {
            "own_prices": price_count,
            "close_date": F.when(F.isnotnull("close"), F.col("date")),
        }
    )
    return forward_fill(bars_with_audit, key, [*PRICE_COLUMNS, "close_date"]).select(
        key,
        "date",
        *PRICE_COLUMNS,
        (price_count - F.col("own_prices")).alias("filled_count"),
        F.datediff("date", "close_date").alias("close_age_days"),
    )


def find_volume_overflows(raw_bars: DataFrame, key: str = "index_name") -> DataFrame:
    """Return the raw volumes that overflow a 64-bit integer and are set to 0 during cleaning."""
    return raw_bars.where(overflows_int64("volume")).select(key, "date", "volume")
