"""DuckDB SQL equivalents of the queries in ``queries.report``."""

from indexloom.queries.analyses_sql import (
    PAIR_CORRELATION,
    RANKED_DRAWDOWNS,
    RSI_EVENTS,
)
from indexloom.queries.common_sql import MONTH, REGISTERED_DAYS, pearson, rounded

MONTHLY_METRICS = f"""
index_name, {MONTH} AS month, {rounded("avg(volatility_30d)", 5)} AS avg_volatility,
{rounded("avg(daily_return)", 5)} AS avg_daily_return,
{rounded("sum(daily_return)", 4)} AS total_monthly_return
"""

MONTHLY_SUMMARY = f"""
WITH {REGISTERED_DAYS} SELECT {MONTHLY_METRICS} FROM windowed GROUP BY ALL ORDER BY 2, 1
"""

VOLATILITY_HEATMAP = f"""
WITH cells AS ({MONTHLY_SUMMARY}), grid AS (
    SELECT index_name, unnest((SELECT list(DISTINCT month) FROM cells)) AS month
    FROM (SELECT DISTINCT index_name FROM cells)
)
SELECT index_name, strftime(month, '%Y-%m') AS month, avg_volatility,
       (avg_volatility - min(avg_volatility) OVER ())
           / nullif(max(avg_volatility) OVER () - min(avg_volatility) OVER (), 0) AS intensity
FROM grid LEFT JOIN cells USING (index_name, month)
"""

RECENT_SIGNALS = f"""
SELECT *, if(rsi_signal = 'Overbought', 'red', 'green') AS highlight
FROM ({RSI_EVENTS}) ORDER BY date DESC, index_name LIMIT 100
"""

DRAWDOWN_REPORT = f"""
SELECT *, coalesce(drawdown_pct < -10, false) AS is_deep FROM ({RANKED_DRAWDOWNS} LIMIT 50)
ORDER BY drawdown_pct NULLS LAST, index_name, date
"""

KEY_FINDINGS = f"""
WITH {REGISTERED_DAYS}, candidates (finding, subject, detail, value) AS (
    SELECT unnest(['most_correlated', 'least_correlated']), x.index_name, y.index_name,
           {pearson("x.daily_return", "y.daily_return")}
    FROM returns x JOIN returns y USING (date) WHERE x.index_name < y.index_name
    GROUP BY 2, 3 HAVING count(x.daily_return + y.daily_return) >= 30
    UNION ALL
    SELECT 'worst_month', index_name, strftime(date, '%Y-%m'), sum(daily_return)
    FROM returns GROUP BY ALL
    UNION ALL
    SELECT 'worst_year', index_name, strftime(date, '%Y'), sum(daily_return)
    FROM returns GROUP BY ALL
    UNION ALL
    SELECT 'volatility_peak', index_name, date::VARCHAR, volatility_30d FROM windowed
    UNION ALL
    SELECT 'deepest_drawdown', index_name, date::VARCHAR, drawdown_pct FROM returns
)
SELECT * FROM (SELECT * REPLACE ({rounded("value", 4)} AS value) FROM candidates)
WHERE value IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY finding
    ORDER BY if(finding IN ('most_correlated', 'volatility_peak'), -value, value), subject, detail
) = 1
"""

PUBLISH_REPORT = f"""
WITH summary AS ({MONTHLY_SUMMARY}), headlines (sheet, index_name, item, value) AS (
    SELECT 'Monthly Summary', index_name, strftime(month, '%Y-%m'), total_monthly_return
    FROM summary
    UNION ALL
    SELECT 'Volatility Heatmap', index_name, strftime(month, '%Y-%m'), avg_volatility FROM summary
    UNION ALL
    SELECT 'RSI Signals', index_name, date::VARCHAR, rsi FROM ({RECENT_SIGNALS})
    UNION ALL
    SELECT 'Pair Correlation', index_a, index_b, correlation FROM ({PAIR_CORRELATION})
    UNION ALL
    SELECT 'Drawdown Analysis', index_name, date::VARCHAR, drawdown_pct FROM ({DRAWDOWN_REPORT})
)
SELECT * FROM headlines WHERE value IS NOT NULL
"""
