"""DuckDB reference SQL for ``queries.audits``."""

from indexloom.queries.common_sql import (
    ALL_DAYS,
    CURRENT_BARS,
    DELIVERIES,
    NAME_TO_KEY,
    LATEST_LANDED_BARS,
    KEY_TO_NAME,
    PARSED_LINES,
    PRICES,
    REGISTERED_PRICES,
    STORED_INDICATORS,
    select_finite,
)

BAR_QUALITY_REPORT = f"""
WITH {DELIVERIES}
SELECT ticker, count(*) AS deliveries, count(*) - count(date) AS undated,
       count(*) FILTER (isodow(date) > 5) AS weekend,
       count(*) FILTER (list_count([open, high, low, close]) = 0) AS empty_bars,
       count(*) FILTER (list_count([open, high, low, close]) IN (1, 2, 3)) AS incomplete,
       count(*) FILTER (high < low OR high < open OR high < close OR low > open OR low > close)
           AS bad_range,
       count(*) FILTER (open <= 0 OR high <= 0 OR low <= 0 OR close <= 0) AS nonpositive,
       count(*) FILTER (volume IS NULL OR volume < 0 OR volume <> trunc(volume)) AS bad_volume
FROM deliveries WHERE ticker IS NOT NULL GROUP BY ticker
"""

BAR_REVISION_HISTORY = f"""
WITH {DELIVERIES}, starts AS (
    SELECT *, [open, high, low, close, adj_close, volume] AS numbers
    FROM deliveries WHERE ticker IS NOT NULL AND date IS NOT NULL
    QUALIFY numbers IS DISTINCT FROM
        lag(numbers) OVER (PARTITION BY ticker, date ORDER BY received_at, delivery_id)
)
SELECT ticker, date, row_number() OVER w AS version_no, delivery_id, close,
       received_at AS valid_from, lead(received_at) OVER w AS valid_to
FROM starts WINDOW w AS (PARTITION BY ticker, date ORDER BY received_at, delivery_id)
"""

ADJUSTMENT_EVENTS = f"""
WITH {CURRENT_BARS}
SELECT ticker, date, lag(date) OVER w AS previous_date,
       lag(adj_close / close) OVER w AS previous_factor, adj_close / close AS factor
FROM current_bars WHERE close > 0 AND adj_close > 0
WINDOW w AS (PARTITION BY ticker ORDER BY date) QUALIFY abs(factor / previous_factor - 1) > 1e-3
"""

EXACT_FEED_COVERAGE = """
SELECT span, count(*) AS row_count, count(DISTINCT ticker) AS ticker_count,
       count(DISTINCT (ticker, date)) AS bar_count
FROM (SELECT *, unnest([strftime(date, '%Y-%m'), strftime(date, '%Y'), 'all']) AS span
      FROM vendor_bars WHERE ticker IS NOT NULL AND date IS NOT NULL)
GROUP BY span
"""

SERIES_KEY_AUDIT = f"""
SELECT index_name, file_key, {KEY_TO_NAME} AS loaded_name, loaded_name = index_name AS round_trips,
       count(*) OVER (PARTITION BY file_key) AS names_on_key,
       count(*) OVER (PARTITION BY ticker) AS names_on_ticker,
       file_key IN (SELECT file_key FROM series_metadata) AS has_metadata
FROM (SELECT *, {NAME_TO_KEY} AS file_key FROM universe)
"""

LANDED_FILE_AUDIT = f"""
WITH files AS (
    SELECT file_name, count(*) AS line_count,
           CASE WHEN suffix(file_name, '.csv') THEN file_name[:-5] END AS file_key
    FROM csv_lines GROUP BY file_name
)
SELECT file_name,
       CASE WHEN files.file_key IS NULL THEN 'ignored' WHEN known.file_key IS NULL THEN 'rejected'
            ELSE 'accepted' END AS status,
       line_count, file_key, {KEY_TO_NAME} AS index_name, country, category
FROM files LEFT JOIN series_metadata known USING (file_key)
"""

QUARANTINE_CSV_LINES = f"""
WITH {PARSED_LINES}
SELECT file_name, line_no, line_text, reason FROM parsed_lines WHERE reason IS NOT NULL
"""

DUPLICATE_DATE_CHECK = f"""
SELECT index_name, date, count(*) AS row_count,
       count(DISTINCT [open, high, low, close, volume]) AS version_count,
       max(row_id) AS kept_row_id, max(close) - min(close) AS close_spread
FROM (SELECT index_name, date, row_id, {select_finite("open", "high", "low", "close", "volume")}
      FROM raw_bars WHERE date IS NOT NULL)
GROUP BY index_name, date HAVING count(*) > 1
"""

STAGE_ROW_COUNTS = f"""
WITH {LATEST_LANDED_BARS}, flagged AS (
    SELECT index_name,
           isodow(date) <= 5 AND coalesce(open, high, low, close) IS NOT NULL AS is_kept,
           date >= min(date) FILTER (close IS NOT NULL) OVER (PARTITION BY index_name) AS has_close
    FROM landed
), later AS (
    SELECT index_name, count(*) FILTER (is_kept) AS clean,
           greatest(count(*) FILTER (is_kept AND has_close) - 49, 0) AS features,
           {NAME_TO_KEY} IN (SELECT file_key FROM series_metadata) AS is_known
    FROM flagged GROUP BY index_name
)
SELECT index_name, unnest(['raw', 'clean', 'features', 'loaded']) AS stage,
       unnest([coalesce(n, 0) FOR n IN [raw, clean, features, if(is_known, features, 0)]])
           AS row_count
FROM (SELECT index_name, count(*) AS raw FROM raw_bars GROUP BY index_name)
LEFT JOIN later USING (index_name)
"""

MISSING_TRADING_DAYS = f"""
WITH {REGISTERED_PRICES}, lives AS (
    SELECT index_id, country, min(date) AS first_date, max(date) AS last_date
    FROM prices GROUP BY ALL
)
SELECT index_id, date, country, count(*) OVER day AS live_indexes,
       count(close) OVER day AS reporting_indexes
FROM lives
JOIN (SELECT DISTINCT country, date FROM prices) USING (country)
LEFT JOIN prices USING (index_id, country, date)
WHERE date BETWEEN first_date AND last_date
WINDOW day AS (PARTITION BY country, date)
QUALIFY close IS NULL AND reporting_indexes > live_indexes / 2
"""

STALE_PRICE_RUNS = f"""
WITH {PRICES}, islands AS (
    SELECT *, date = max(date) OVER (PARTITION BY index_id) AS is_last,
           row_number() OVER (PARTITION BY index_id ORDER BY date)
               - row_number() OVER (PARTITION BY index_id, close ORDER BY date) AS island
    FROM prices
)
SELECT index_id, min(date) AS start_date, max(date) AS end_date, count(*) AS day_count, close,
       bool_or(is_last) AS is_current
FROM islands GROUP BY index_id, close, island HAVING count(*) >= 5
"""

RECONCILE_VENDOR_CLOSES = f"""
WITH {CURRENT_BARS}, at_vendor AS (
    SELECT index_id, date, coalesce(adj_close, close) AS vendor_close
    FROM current_bars JOIN universe USING (ticker) JOIN index_dim USING (index_name)
    WHERE vendor_close IS NOT NULL AND isodow(date) <= 5
), in_store AS (
    SELECT DISTINCT index_id, date, close AS stored_close FROM daily_ohlcv
), spans AS (
    SELECT index_id, max(first_date) AS first_date, min(last_date) AS last_date
    FROM (SELECT index_id, min(date), max(date) FROM at_vendor GROUP BY 1
          UNION ALL
          SELECT index_id, min(date), max(date) FROM in_store GROUP BY 1
    ) sides (index_id, first_date, last_date)
    GROUP BY index_id HAVING count(*) = 2
)
SELECT index_id, date, stored_close, vendor_close,
       CASE WHEN stored_close IS NULL THEN 'missing_in_store'
            WHEN vendor_close IS NULL THEN 'missing_at_vendor'
            WHEN abs(stored_close - vendor_close) > 5e-3 THEN 'differs' END AS status
FROM in_store FULL JOIN at_vendor USING (index_id, date) JOIN spans USING (index_id)
WHERE date BETWEEN first_date AND last_date AND status IS NOT NULL
"""

_STORED_DECIMAL_PLACES = {
    "daily_return": 6,
    "sma_20": 4,
    "sma_50": 4,
    "volatility_7d": 6,
    "volatility_30d": 6,
    "rsi": 3,
}
_NUMERIC_MISMATCH_CASES = ", ".join(
    f"""CASE WHEN (e.{column} IS NULL) <> (s.{column} IS NULL)
             OR abs(e.{column} - s.{column}) > 1.5e-{places} THEN '{column}' END"""
    for column, places in _STORED_DECIMAL_PLACES.items()
)

STORED_INDICATOR_AUDIT = f"""
WITH {ALL_DAYS}, {STORED_INDICATORS}, warm_up AS (
    FROM prices QUALIFY row_number() OVER (PARTITION BY index_id ORDER BY date) < 50
), compared AS (
    SELECT index_id, date,
           CASE WHEN e.date IS NULL THEN 'orphan' WHEN s.date IS NULL THEN 'missing'
                ELSE 'stale' END AS status,
           CASE WHEN status = 'stale' THEN concat_ws(',', {_NUMERIC_MISMATCH_CASES},
               CASE WHEN e.rsi_signal IS DISTINCT FROM s.rsi_signal THEN 'rsi_signal' END)
           END AS differing_columns,
           {", ".join(f"e.{column}" for column in _STORED_DECIMAL_PLACES)}, e.rsi_signal
    FROM indicators e FULL JOIN stored s USING (index_id, date)
)
FROM compared ANTI JOIN warm_up USING (index_id, date) WHERE differing_columns IS DISTINCT FROM ''
"""

VOLUME_OVERFLOWS = f"""
WITH {PRICES}, {CURRENT_BARS}, volumes (source, series, grain, period_start, volume) AS (
    SELECT 'raw_bars', index_name, 'day', date, volume FROM raw_bars
    UNION SELECT 'vendor_bars', ticker, 'day', date, volume FROM vendor_bars
    UNION SELECT 'vendor_bars', ticker, 'month', date_trunc('month', date)::DATE, sum(volume)
          FROM current_bars WHERE isodow(date) <= 5 AND close IS NOT NULL GROUP BY ALL
    UNION SELECT 'daily_ohlcv', index_id::VARCHAR, grain, date_trunc(grain, date)::DATE, sum(volume)
          FROM (SELECT *, unnest(['week', 'month', 'year']) AS grain FROM prices) GROUP BY ALL
)
FROM volumes WHERE isfinite(volume) AND abs(volume) > pow(2, 63)
"""
