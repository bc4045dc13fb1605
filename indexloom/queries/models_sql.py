"""DuckDB SQL equivalents of the closed-form results in ``queries.models``."""

from indexloom.queries.common_sql import ALL_DAYS

VOLATILITY_FORECAST = f"""
WITH {ALL_DAYS}, examples AS (
    SELECT index_id, date, volatility_7d AS u, volatility_30d AS v,
           lead(volatility_7d, 7) OVER w AS y, lead(date, 7) OVER w AS y_date
    FROM windowed WINDOW w AS (PARTITION BY index_id ORDER BY date) QUALIFY u + v IS NOT NULL
), model AS (
    SELECT nullif(var_pop(u) * var_pop(v) - covar_pop(u, v) ** 2, 0) AS det,
           (var_pop(v) * covar_pop(u, y) - covar_pop(u, v) * covar_pop(v, y)) / det AS per_u,
           (var_pop(u) * covar_pop(v, y) - covar_pop(u, v) * covar_pop(u, y)) / det AS per_v,
           avg(y) - per_u * avg(u) - per_v * avg(v) AS intercept
    FROM examples WHERE y IS NOT NULL AND year(y_date) < 2024
)
SELECT index_id, date, (SELECT intercept + per_u * u + per_v * v FROM model) AS predicted,
       y AS actual
FROM examples WHERE year(date) >= 2024
"""

RISK_PROFILES = f"""
WITH {ALL_DAYS}
SELECT index_id, avg(daily_return) AS avg_daily_return, stddev_samp(daily_return) AS volatility,
       min(drawdown_pct) AS max_drawdown_pct
FROM returns GROUP BY index_id HAVING count(daily_return) >= 50 AND bool_and(close > 0)
"""

DIRECTION_EXAMPLES = f"""
WITH {ALL_DAYS}
SELECT index_id, date, daily_return, rsi, lead(price_change) OVER w > 0 AS went_up,
       coalesce(year(lead(date) OVER w) < 2024, false) AS is_training,
       year(date) >= 2024 AS is_scored
FROM indicators WINDOW w AS (PARTITION BY index_id ORDER BY date)
QUALIFY daily_return + rsi IS NOT NULL AND close > 0
"""
