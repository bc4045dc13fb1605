"""DuckDB reference SQL for ``queries.maintenance``."""

from indexloom.queries.audits_sql import ADJUSTMENT_EVENTS
from indexloom.queries.common_sql import (
    INDICATOR_COLUMNS,
    LATEST_LANDED_BARS,
    MONTH,
    PRICES,
    STORED_INDICATORS,
    build_cleaned_cte,
    indicators,
    rounded,
)

_BATCH = f"""{PRICES}, {LATEST_LANDED_BARS}, {build_cleaned_cte("landed", "index_name")}, batch AS (
    SELECT index_id, date, open, high, low, close, volume
    FROM cleaned JOIN index_dim USING (index_name) WHERE close IS NOT NULL
)"""

_MERGED = f"""{_BATCH}, merged AS (
    SELECT * FROM batch UNION ALL SELECT * FROM prices ANTI JOIN batch USING (index_id, date)
)"""

APPEND_NEW_DAYS = f"""
WITH {_BATCH}, extended AS (
    SELECT *, false AS is_new FROM prices
    UNION ALL
    SELECT *, true FROM batch
    WHERE NOT EXISTS (FROM prices WHERE index_id = batch.index_id AND date >= batch.date)
), {indicators("extended", "index_id")}
SELECT index_id, date, close, {INDICATOR_COLUMNS} FROM indicators WHERE is_new
"""

UPSERT_RESTATED_BARS = f"""
WITH {_MERGED}
SELECT merged.*,
       CASE WHEN prices.date IS NULL THEN 'inserted'
            WHEN merged IS DISTINCT FROM prices THEN 'updated' ELSE 'unchanged' END AS action
FROM merged LEFT JOIN prices ON merged.index_id = prices.index_id AND merged.date = prices.date
"""

RECOMPUTE_RESTATED_INDICATORS = f"""
WITH {_MERGED}, {indicators("merged", "index_id")}, starts AS (
    SELECT index_id, min(date) AS first_change
    FROM merged ANTI JOIN prices USING (index_id, date, close) GROUP BY index_id
)
SELECT index_id, date, close, {INDICATOR_COLUMNS}
FROM indicators JOIN starts USING (index_id) WHERE date >= first_change
"""

BATCH_TO_SUMMARY = f"""
WITH {STORED_INDICATORS}, fresh AS ({RECOMPUTE_RESTATED_INDICATORS}), days AS (
    SELECT * EXCLUDE (close), true AS is_fresh FROM fresh
    UNION ALL
    SELECT *, false FROM stored ANTI JOIN fresh USING (index_id, date)
)
SELECT index_name, {MONTH} AS month, count(*) AS day_count,
       {rounded("avg(volatility_30d)", 5)} AS avg_volatility,
       {rounded("avg(daily_return)", 5)} AS avg_daily_return,
       {rounded("sum(daily_return)", 4)} AS total_monthly_return, bool_or(is_fresh) AS is_refreshed
FROM days JOIN index_dim USING (index_id) GROUP BY 1, 2
"""

READJUST_STORED_HISTORY = f"""
WITH {PRICES}, {STORED_INDICATORS}, scales AS (
    SELECT index_id, product(previous_factor / factor) AS product
    FROM ({ADJUSTMENT_EVENTS}) step JOIN universe USING (ticker) JOIN index_dim USING (index_name)
    WHERE step.date > (SELECT max(date) FROM prices WHERE index_id = index_dim.index_id)
    GROUP BY index_id
)
SELECT index_id, date, coalesce(product, 1) AS scale, open * scale AS open, high * scale AS high,
       low * scale AS low, close * scale AS close, volume, daily_return, sma_20 * scale AS sma_20,
       sma_50 * scale AS sma_50, volatility_7d, volatility_30d, rsi, rsi_signal
FROM prices LEFT JOIN stored USING (index_id, date) LEFT JOIN scales USING (index_id)
"""

REPAIR_DOUBLE_LOADS = """
SELECT index_id, index_name, count(date) AS rows_before,
       if(index_name IS NULL, 0, count(DISTINCT date)) AS rows_after,
       CASE WHEN index_name IS NULL THEN 'orphan' WHEN rows_before = 0 THEN 'empty'
            WHEN rows_after < rows_before THEN 'repaired' ELSE 'ok' END AS status
FROM index_dim FULL JOIN daily_ohlcv USING (index_id) GROUP BY 1, 2
"""
