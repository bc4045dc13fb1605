"""DuckDB reference SQL for ``queries.indicators``."""

from indexloom.queries.common_sql import (
    ALL_DAYS,
    LATEST_LANDED_BARS,
    LATEST_DATE,
    PRICES,
    build_cleaned_cte,
)

CLEAN_RAW_BARS = f"WITH {LATEST_LANDED_BARS}, {build_cleaned_cte('landed', 'index_name')} SELECT * FROM cleaned"

FORWARD_FILL = f"""
WITH {LATEST_LANDED_BARS}, filled AS (
    SELECT index_name, date, list_count([open, high, low, close]) AS own,
           [last_value(open IGNORE NULLS) OVER w, last_value(high IGNORE NULLS) OVER w,
            last_value(low IGNORE NULLS) OVER w, last_value(close IGNORE NULLS) OVER w] AS bar,
           max(date) FILTER (close IS NOT NULL) OVER w AS close_date
    FROM landed WINDOW w AS (PARTITION BY index_name ORDER BY date)
)
SELECT index_name, date, bar[1] AS open, bar[2] AS high, bar[3] AS low, bar[4] AS close,
       (list_count(bar) - own)::INT AS filled_count, (date - close_date)::INT AS close_age_days
FROM filled
"""

EXPONENTIAL_MEAN = f"""
WITH {LATEST_LANDED_BARS}, numbered AS (
    SELECT *, row_number() OVER (PARTITION BY index_name ORDER BY date) AS n FROM landed
)
SELECT a.index_name, a.date, a.close,
       CASE WHEN count(b.close) >= 14
            THEN sum(b.close * pow(13 / 14, a.n - b.n)) / sum(pow(13 / 14, a.n - b.n))
       END AS ewm_close
FROM numbered a
LEFT JOIN numbered b ON a.index_name = b.index_name AND b.n <= a.n AND b.close IS NOT NULL
GROUP BY a.index_name, a.date, a.close
"""

DAILY_RETURNS = f"""
WITH {ALL_DAYS}
SELECT index_id, date, daily_return, price_change,
       (abs(price_change) + price_change) / 2 AS gain,
       (abs(price_change) - price_change) / 2 AS loss
FROM returns
"""

MOVING_AVERAGES = (
    f"WITH {ALL_DAYS} SELECT index_id, date, close, sma_20, sma_50 FROM windowed"
)

ROLLING_VOLATILITY = f"""
WITH {ALL_DAYS} SELECT index_id, date, volatility_7d, volatility_30d FROM windowed
"""

RELATIVE_STRENGTH = f"""
WITH {ALL_DAYS} SELECT index_id, date, avg_gain, avg_loss, rsi, rsi_signal FROM indicators
"""

RESAMPLED_BARS = f"""
WITH {PRICES}
SELECT index_id, grain, date_trunc(grain, date)::DATE AS period_start,
       first(open ORDER BY date) FILTER (open IS NOT NULL) AS open,
       max(high) AS high, min(low) AS low, last(close ORDER BY date) AS close,
       sum(volume)::BIGINT AS volume, count(*) AS day_count
FROM (SELECT *, unnest(['week', 'month', 'year']) AS grain FROM prices)
GROUP BY ALL
"""

LATEST_SNAPSHOT = f"""
WITH {ALL_DAYS}, latest AS (
    SELECT *, max(close) OVER weeks AS high_52w, min(close) OVER weeks AS low_52w
    FROM indicators
    WINDOW weeks AS (PARTITION BY index_id ORDER BY date RANGE INTERVAL 363 DAYS PRECEDING)
    QUALIFY date = max(date) OVER (PARTITION BY index_id)
)
SELECT index_name, date AS last_date, close, daily_return, rsi, high_52w, low_52w,
       ({LATEST_DATE} - date)::INT AS days_behind
FROM index_dim LEFT JOIN latest USING (index_id)
"""
