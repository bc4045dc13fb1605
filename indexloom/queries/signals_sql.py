"""DuckDB SQL equivalents of the queries in ``queries.signals``."""

from indexloom.queries.common_sql import ALL_DAYS, REGISTERED_PRICES, STORED_INDICATORS

RSI_EPISODES = f"""
WITH {ALL_DAYS}, islands AS (
    SELECT *, lead(date) OVER w AS next_date,
           row_number() OVER w
               - row_number() OVER (PARTITION BY index_id, rsi_signal ORDER BY date) AS island
    FROM indicators WINDOW w AS (PARTITION BY index_id ORDER BY date)
)
SELECT index_id, min(date) AS start_date, max(date) AS end_date, rsi_signal,
       count(*) AS day_count, arg_max(rsi, abs(rsi - 50)) AS extreme_rsi,
       last(next_date ORDER BY date) AS exit_date
FROM islands WHERE rsi_signal <> 'Neutral' GROUP BY index_id, rsi_signal, island
"""

DRAWDOWN_EPISODES = f"""
WITH {ALL_DAYS}, dated AS (
    SELECT *, lead(date) OVER w AS next_date,
           max(date) FILTER (close = peak_close) OVER w AS peak_date
    FROM returns WINDOW w AS (PARTITION BY index_id ORDER BY date)
)
SELECT index_id, peak_date, first(date ORDER BY close, date) AS trough_date,
       last(next_date ORDER BY date) AS recovery_date,
       first(drawdown_pct ORDER BY close, date) AS depth_pct, count(*) AS day_count
FROM dated WHERE close < peak_close GROUP BY index_id, peak_date
"""

SMA_CROSSOVERS = f"""
WITH {ALL_DAYS}, states AS (
    SELECT index_id, date, if(sma_20 - sma_50 > 1e-6, 'up', 'down') AS direction,
           close, sma_20, sma_50
    FROM windowed WHERE sma_50 IS NOT NULL
)
SELECT * FROM states QUALIFY direction <> lag(direction) OVER (PARTITION BY index_id ORDER BY date)
"""

RETURN_SHOCKS = f"""
WITH {ALL_DAYS}
SELECT index_id, date, daily_return, stddev_samp(daily_return) OVER w AS prior_volatility,
       daily_return / prior_volatility AS score
FROM returns
WINDOW w AS (PARTITION BY index_id ORDER BY date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
QUALIFY count(daily_return) OVER w = 30 AND prior_volatility > 1e-9
    AND abs(daily_return) > 4 * prior_volatility
"""

SIGNAL_FORWARD_RETURNS = f"""
WITH {ALL_DAYS}, outcomes AS (
    SELECT rsi_signal, horizon,
           lead(close, horizon) OVER (PARTITION BY index_id, horizon ORDER BY date)
               / nullif(close, 0) - 1 AS outcome
    FROM (SELECT *, unnest([1, 5, 20]) AS horizon FROM indicators)
)
SELECT rsi_signal, horizon, count(*) AS day_count, avg(outcome) AS mean_return,
       count(*) FILTER (outcome > 0) / count(*) AS share_positive
FROM outcomes WHERE rsi_signal IS NOT NULL AND outcome IS NOT NULL GROUP BY 1, 2
"""

RSI_SIGNAL_BACKTEST = f"""
WITH {REGISTERED_PRICES}, {STORED_INDICATORS}, calls AS (
    FROM stored SEMI JOIN (FROM prices WHERE close > 0) USING (index_id, date)
    WHERE rsi_signal IN ('Oversold', 'Overbought')
), positions AS (
    SELECT index_name, prices.date, close, coalesce(rsi_signal = 'Oversold', false) AS is_in
    FROM prices ASOF LEFT JOIN calls USING (index_id, date) WHERE close > 0
), moves AS (
    SELECT *, lag(is_in, 1, false) OVER w AS was_in, close / lag(close) OVER w AS growth
    FROM positions WINDOW w AS (PARTITION BY index_name ORDER BY date)
), equities AS (
    SELECT *, product(if(was_in, growth, 1)) OVER w AS equity,
           arg_max(close, date) FILTER (is_in AND NOT was_in) OVER w AS paid
    FROM moves WINDOW w AS (PARTITION BY index_name ORDER BY date)
)
SELECT index_name, count(*) FILTER (is_in AND NOT was_in) AS trade_count,
       count(*) FILTER (was_in AND NOT is_in AND close > paid) AS winning_trades,
       arg_max(is_in, date) AS is_open, arg_max(equity, date) AS final_equity,
       arg_max(close, date) / arg_min(close, date) AS hold_equity,
       min(100 * (equity / peak - 1)) AS max_drawdown_pct
FROM (SELECT *, max(equity) OVER (PARTITION BY index_name ORDER BY date) AS peak FROM equities)
GROUP BY index_name
"""
