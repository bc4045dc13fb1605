"""Explicit schemas for the inputs, CSV stages and warehouse. Schema inference is never used."""

PRICE_COLUMNS = ("open", "high", "low", "close")
BAR_VALUE_COLUMNS = (*PRICE_COLUMNS, "volume")
VENDOR_VALUE_COLUMNS = (*PRICE_COLUMNS, "adj_close", "volume")
INDICATOR_COLUMNS = (
    "daily_return",
    "sma_20",
    "sma_50",
    "volatility_7d",
    "volatility_30d",
    "rsi",
    "rsi_signal",
)

_DATED_PRICES = "date date, open double, high double, low double, close double"
_INDICATOR_FIELDS = (
    "daily_return double, sma_20 double, sma_50 double, volatility_7d double, "
    "volatility_30d double, rsi double, rsi_signal string"
)

# Inputs.
VENDOR_DELIVERY = (
    f"delivery_id bigint, ticker string, {_DATED_PRICES}, adj_close double, volume double, "
    "received_at timestamp_ntz"
)
UNIVERSE = "index_name string, ticker string"
SERIES_METADATA = "file_key string, country string, category string"
CSV_LINES = "file_name string, line_no bigint, line_text string"
LANDED_BARS = f"row_id bigint, {_DATED_PRICES}, volume double, index_name string"
DASHBOARD_VIEWS = (
    "view_id bigint, index_names array<string>, period_code string, as_of date"
)

# CSV stages. The series is identified by the file name, not by a column.
RAW_FILE = f"{_DATED_PRICES}, volume double, index_name string"
PROCESSED_FILE = f"{_DATED_PRICES}, volume bigint"
FEATURE_FILE = f"{PROCESSED_FILE}, {_INDICATOR_FIELDS}"
WARM_UP = "file_key string, date date, close double"

# Warehouse.
INDEX_DIM = "index_id bigint, index_name string, country string, category string"
DAILY_OHLCV = f"index_id bigint, {PROCESSED_FILE}"
TECHNICAL_INDICATORS = f"index_id bigint, date date, {_INDICATOR_FIELDS}"
CLOSES = "index_id bigint, date date, close double"
INDICATOR_STATE = f"{CLOSES}, carried_gain double, carried_movement double"
MONTHLY_SUMMARY = (
    "index_id bigint, month date, day_count bigint, avg_volatility double, "
    "avg_daily_return double, total_monthly_return double, is_refreshed boolean"
)
ADJUSTMENTS = "index_id bigint, date date, scale double"


def column_names(schema: str) -> list[str]:
    """Return the column names of a flat DDL schema string like those above."""
    return [field.split()[0] for field in schema.split(",")]
