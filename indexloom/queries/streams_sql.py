"""DuckDB SQL batch equivalents of the final results of ``queries.streams``."""

from indexloom.queries.common_sql import (
    ALL_DAYS,
    CURRENT_BARS,
    DELIVERIES,
    INDICATOR_COLUMNS,
    MONTH,
    PARSED_LINES,
    REGISTERED_DAYS,
    rounded,
)

CURRENT_VENDOR_BARS = f"""
WITH {CURRENT_BARS}
SELECT ticker, date, delivery_id, open, high, low, close, adj_close, volume FROM current_bars
"""

MONTHLY_VENDOR_BARS = f"""
WITH {CURRENT_BARS}
SELECT index_name, {MONTH} AS month, count(*) AS day_count, avg(close) AS avg_close,
       arg_max(close, date) AS last_close, sum(trunc(coalesce(volume, 0))::BIGINT)::BIGINT AS volume
FROM current_bars JOIN universe USING (ticker)
WHERE isodow(date) <= 5 AND close IS NOT NULL GROUP BY ALL
"""

HOURLY_FEED_ACTIVITY = f"""
WITH {DELIVERIES}
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS deliveries,
       count(*) FILTER (received_at::DATE > date) AS late_deliveries,
       count(*) FILTER (ticker IS NULL OR ticker NOT IN (SELECT ticker FROM universe))
           AS unlisted_deliveries
FROM deliveries GROUP BY 1
"""

LANDED_LINE_COUNTS = f"""
WITH {PARSED_LINES}
SELECT file_key, count(*) - count(reason) AS good_lines, count(reason) AS bad_lines,
       min(date) FILTER (reason IS NULL) AS first_date,
       max(date) FILTER (reason IS NULL) AS last_date,
       max(numbers[4]) FILTER (reason IS NULL) AS max_close
FROM parsed_lines GROUP BY file_key
"""

DAILY_INDICATORS = (
    f"WITH {ALL_DAYS} SELECT index_id, date, {INDICATOR_COLUMNS} FROM indicators"
)

RSI_ALERTS = f"""
WITH {REGISTERED_DAYS}
SELECT index_name, date, rsi_signal, rsi FROM indicators
QUALIFY rsi_signal <> 'Neutral'
    AND rsi_signal IS DISTINCT FROM lag(rsi_signal) OVER (PARTITION BY index_id ORDER BY date)
"""

DRAWDOWN_STATUS = f"""
WITH ends AS (
    SELECT index_id, max(date) AS last_date, arg_max(close, date) AS close,
           first(date ORDER BY close DESC, date) AS peak_date, max(close) AS peak_close
    FROM daily_ohlcv GROUP BY index_id
)
SELECT *, {rounded("100 * (close - peak_close) / nullif(peak_close, 0)", 2)} AS drawdown_pct,
       coalesce(drawdown_pct < -10, false) AS is_deep
FROM ends
"""
