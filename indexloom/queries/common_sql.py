"""Shared CTEs for the DuckDB reference SQL used to test the Spark queries.

The reference SQL deliberately uses simple but slow techniques (self-joins, full-history lists,
recursion) so that it shares no optimizations with the Spark code under test.
"""


def rounded(expr: str, places: int) -> str:
    """Build SQL that rounds half away from zero, using DECIMAL to absorb floating-point error."""
    return f"round(CAST({expr} AS DECIMAL(38, {places + 8})), {places})::DOUBLE"


def select_finite(*columns: str) -> str:
    """Build a select list that replaces NaN and infinite values with null."""
    return ", ".join(
        f"CASE WHEN isfinite({name}) THEN {name} END AS {name}" for name in columns
    )


def pearson(x: str, y: str) -> str:
    """Build SQL for Pearson correlation over non-null pairs; null if either side is constant."""
    pair_filter = f"FILTER ({x} IS NOT NULL AND {y} IS NOT NULL)"
    has_variance = " AND ".join(
        f"min({col}) {pair_filter} < max({col}) {pair_filter}" for col in (x, y)
    )
    return f"CASE WHEN {has_variance} THEN corr({x}, {y}) END"


def indicators(source: str, key: str) -> str:
    """Build the ``returns``, ``windowed`` and ``indicators`` CTEs over deduplicated bars."""

    def trailing_window(size: int) -> str:
        return f"OVER (PARTITION BY {key} ORDER BY date ROWS {size - 1} PRECEDING)"

    def full_window_agg(aggregate: str, column: str, size: int) -> str:
        return f"CASE WHEN count({column}) {trailing_window(size)} = {size} THEN {aggregate} {trailing_window(size)} END"

    def exponential_mean(change_expr: str) -> str:
        weighted_sum = f"list_reduce([{change_expr} FOR c IN changes], lambda s, x: s * 13 / 14 + x)"
        total_weight = "14 * (1 - pow(13 / 14, len(changes)))"
        return (
            f"CASE WHEN len(changes) >= 14 THEN {weighted_sum} / ({total_weight}) END"
        )

    return f"""
returns AS (
    SELECT *, close / nullif(lag(close) OVER w, 0) - 1 AS daily_return,
           close - lag(close) OVER w AS price_change,
           max(close) OVER w AS peak_close,
           100 * (close - peak_close) / nullif(peak_close, 0) AS drawdown_pct
    FROM {source} WINDOW w AS (PARTITION BY {key} ORDER BY date)
), windowed AS (
    SELECT *, {full_window_agg("avg(close)", "close", 20)} AS sma_20,
           {full_window_agg("avg(close)", "close", 50)} AS sma_50,
           {full_window_agg("stddev_samp(daily_return)", "daily_return", 7)} AS volatility_7d,
           {full_window_agg("stddev_samp(daily_return)", "daily_return", 30)} AS volatility_30d
    FROM returns
), indicators AS (
    SELECT * EXCLUDE (changes), {exponential_mean("greatest(c, 0)")} AS avg_gain,
           {exponential_mean("greatest(-c, 0)")} AS avg_loss,
           100 * (avg_gain / nullif(avg_gain + avg_loss, 0)) AS rsi,
           CASE WHEN rsi > 70 THEN 'Overbought' WHEN rsi < 30 THEN 'Oversold'
                WHEN rsi IS NOT NULL THEN 'Neutral' END AS rsi_signal
    FROM (SELECT *, list(price_change) FILTER (price_change IS NOT NULL)
                        OVER (PARTITION BY {key} ORDER BY date) AS changes FROM windowed)
)"""


def build_cleaned_cte(source: str, key: str) -> str:
    """Build the ``cleaned`` CTE over deduplicated bars."""
    forward_filled_prices = ", ".join(
        f"last_value({column} IGNORE NULLS) OVER (PARTITION BY {key} ORDER BY date) AS {column}"
        for column in ("open", "high", "low", "close")
    )
    return f"""
cleaned AS (
    SELECT * FROM (
        SELECT {key}, date, {forward_filled_prices}, trunc(coalesce(volume, 0))::BIGINT AS volume
        FROM {source} WHERE coalesce(open, high, low, close) IS NOT NULL
    ) WHERE isodow(date) <= 5
)"""


INDICATOR_COLUMNS = (
    "daily_return, sma_20, sma_50, volatility_7d, volatility_30d, rsi, rsi_signal"
)
MONTH = "date_trunc('month', date)::DATE"
LATEST_DATE = "(SELECT max(date) FROM daily_ohlcv)"
NAME_TO_KEY = "regexp_replace(index_name, '[ /]', '_', 'g')"
KEY_TO_NAME = "replace(replace(file_key, '_', ' '), 'S P', 'S&P')"

PRICES = "prices AS (SELECT DISTINCT * FROM daily_ohlcv)"
REGISTERED_PRICES = (
    "prices AS (SELECT DISTINCT * FROM daily_ohlcv JOIN index_dim USING (index_id))"
)
ALL_DAYS = f"{PRICES}, {indicators('prices', 'index_id')}"
REGISTERED_DAYS = f"{REGISTERED_PRICES}, {indicators('prices', 'index_id')}"

LAST_YEAR = f"""{ALL_DAYS}, last_year AS (
    SELECT index_id, date, daily_return FROM returns
    WHERE daily_return IS NOT NULL AND date > {LATEST_DATE} - INTERVAL 12 MONTH
    QUALIFY count(*) OVER (PARTITION BY index_id) >= 200
)"""

LATEST_LANDED_BARS = f"""landed AS (
    SELECT index_name, date, {select_finite("open", "high", "low", "close", "volume")}
    FROM raw_bars WHERE date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY index_name, date ORDER BY row_id DESC) = 1
)"""

DELIVERIES = f"""deliveries AS (
    SELECT DISTINCT delivery_id, ticker, date, received_at,
           {select_finite("open", "high", "low", "close", "adj_close", "volume")}
    FROM vendor_bars
)"""

CURRENT_BARS = f"""{DELIVERIES}, current_bars AS (
    SELECT * FROM deliveries WHERE ticker IS NOT NULL AND date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ticker, date ORDER BY received_at DESC, delivery_id DESC) = 1
)"""

PARSED_LINES = r"""split_lines AS (
    SELECT *, file_name[:-5] AS file_key,
           [trim(regexp_replace(trim(field), '^"(.*)"$', '\1')) FOR field IN
            regexp_extract_all(line_text || ',', '( *"(?:[^"]|"")*" *|[^,]*),', 1)] AS fields
    FROM csv_lines
    WHERE suffix(file_name, '.csv') AND line_no > 1 AND NOT regexp_full_match(line_text, '\s*')
), parsed_lines AS (
    SELECT *, try_cast(fields[1] AS DATE) AS date,
           [try_cast(nullif(field, 'NaN') AS DOUBLE) FOR field IN fields[2:6]] AS numbers,
           CASE WHEN len(fields) <> 7 THEN 'field_count'
                WHEN date IS NULL OR date < DATE '0001-01-01'
                    OR NOT regexp_full_match(fields[1], '\d{4}-\d{2}-\d{2}') THEN 'bad_date'
                WHEN NOT list_bool_and([
                    field IN ('', 'NaN')
                    OR (regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                        AND coalesce(isfinite(try_cast(field AS DOUBLE)), false))
                    FOR field IN fields[2:6]]) THEN 'bad_number' END AS reason
    FROM split_lines
)"""

STORED_INDICATORS = f"""stored AS (
    SELECT DISTINCT index_id, date, {select_finite(*INDICATOR_COLUMNS.split(", ")[:-1])}, rsi_signal
    FROM technical_indicators
)"""
