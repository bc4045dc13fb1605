"""DuckDB reference SQL for ``queries.dashboard``."""

from indexloom.queries.common_sql import LATEST_DATE, REGISTERED_DAYS, pearson, rounded

_IN_PERIOD = """date <= last_day AND CASE period_code
    WHEN '6M' THEN date > last_day - INTERVAL 6 MONTH
    WHEN '1Y' THEN date > last_day - INTERVAL 12 MONTH
    WHEN '5Y' THEN date > last_day - INTERVAL 60 MONTH
    WHEN 'YTD' THEN year(date) = year(last_day) ELSE true END"""

_PERIOD_DAYS = f"""{REGISTERED_DAYS}, selected AS (
    SELECT * FROM (
        SELECT *, unnest(['6M', '1Y', '5Y', 'YTD']) AS period_code, {LATEST_DATE} AS last_day
        FROM returns
    ) WHERE {_IN_PERIOD}
)"""

_VIEW_DAYS = f"""{REGISTERED_DAYS}, selected AS (
    SELECT * FROM (
        SELECT DISTINCT view_id, unnest(index_names) AS index_name, period_code,
               coalesce(as_of, {LATEST_DATE}) AS last_day
        FROM dashboard_views
    ) JOIN windowed USING (index_name) WHERE {_IN_PERIOD}
)"""


def _build_kpi_sql(selection_ctes: str, group_keys: str) -> str:
    return f"""
WITH {selection_ctes}, ends AS (
    SELECT {group_keys}, index_id, arg_min(close, date) AS first_close,
           arg_max(close, date) AS last_close, max(date) - min(date) AS days,
           CASE WHEN first_close > 0 AND last_close > 0 AND days > 0
                THEN pow(last_close / first_close, 365.25 / days) - 1 END AS growth
    FROM selected GROUP BY {group_keys}, index_id
), pooled AS (
    SELECT {group_keys}, avg(daily_return) AS mean, stddev_samp(daily_return) AS deviation,
           min(drawdown_pct) AS max_drawdown_pct
    FROM selected GROUP BY ALL
)
SELECT {group_keys}, mean AS avg_daily_return, deviation AS volatility,
       deviation * sqrt(252) AS annualized_volatility, mean / nullif(deviation, 0) AS sharpe,
       sharpe * sqrt(252) AS annualized_sharpe, cagr, max_drawdown_pct
FROM pooled
JOIN (SELECT {group_keys}, avg(growth) FILTER (isfinite(growth)) AS cagr FROM ends GROUP BY ALL)
    USING ({group_keys})
"""


KPI_CARDS = _build_kpi_sql(_PERIOD_DAYS, "period_code")

KPI_BY_INDEX = _build_kpi_sql(_PERIOD_DAYS, "index_name, period_code")

KPI_BY_VIEW = f"""
SELECT * EXCLUDE (annualized_volatility, annualized_sharpe) FROM ({_build_kpi_sql(_VIEW_DAYS, "view_id")})
"""

CLOSE_PERFORMANCE = f"""
WITH {_VIEW_DAYS}
SELECT view_id, date, index_name, close
FROM (SELECT DISTINCT view_id, date FROM selected)
JOIN (SELECT DISTINCT view_id, index_name FROM selected) USING (view_id)
LEFT JOIN selected USING (view_id, date, index_name)
"""

CORRELATION_MATRIX = f"""
WITH {_VIEW_DAYS}
SELECT view_id, x.index_name AS index_a, y.index_name AS index_b,
       {pearson("x.daily_return", "y.daily_return")} AS correlation
FROM selected x JOIN selected y USING (view_id, date) GROUP BY 1, 2, 3
"""

VOLATILITY_SERIES = f"""
WITH {_VIEW_DAYS} SELECT view_id, index_name, date, volatility_30d FROM selected
"""

DRAWDOWN_SERIES = f"""
WITH {REGISTERED_DAYS}
SELECT index_name, date, close, peak_close, drawdown_pct,
       coalesce({rounded("drawdown_pct", 2)} < -10, false) AS is_deep
FROM returns
"""

_MONTH_CELLS = ", ".join(
    f"sum(change) FILTER (month(date) = {month}) AS m{month:02}"
    for month in range(1, 13)
)

MONTHLY_RETURN_GRID = f"""
WITH {REGISTERED_DAYS}, changes AS (SELECT *, daily_return AS change FROM returns)
SELECT index_name, year(date)::INT AS year, {_MONTH_CELLS} FROM changes GROUP BY 1, 2
"""

MONTHLY_PRICE_CHANGE_GRID = f"""
WITH {REGISTERED_DAYS}, changes AS (
    SELECT index_name, min(date) AS date,
           last(close ORDER BY date) / nullif(first(close ORDER BY date), 0) - 1 AS change
    FROM prices GROUP BY index_name, year(date), month(date)
)
SELECT index_name, year(date)::INT AS year, {_MONTH_CELLS} FROM changes GROUP BY 1, 2
"""

RETURN_HISTOGRAM = f"""
WITH {REGISTERED_DAYS}, binned AS (
    SELECT floor(daily_return / 5e-3)::BIGINT AS bin_no FROM returns
    WHERE daily_return IS NOT NULL AND date > {LATEST_DATE} - INTERVAL 60 MONTH
)
SELECT bin_no, bin_no * 5e-3 AS bin_start, (bin_no + 1) * 5e-3 AS bin_end, count(*) AS day_count
FROM binned GROUP BY bin_no
"""

REFRESH_DASHBOARD = " UNION ALL ".join(
    f"""
    SELECT '{dataset}' AS dataset, count(*) AS row_count, {LATEST_DATE} AS data_through
    FROM ({statement})
    """
    for dataset, statement in [
        ("kpi_cards", KPI_CARDS),
        ("kpi_by_view", KPI_BY_VIEW),
        ("close_performance", CLOSE_PERFORMANCE),
        ("correlation_matrix", CORRELATION_MATRIX),
        ("volatility_series", VOLATILITY_SERIES),
        ("drawdown_series", DRAWDOWN_SERIES),
        ("monthly_return_grid", MONTHLY_RETURN_GRID),
        ("return_histogram", RETURN_HISTOGRAM),
    ]
)

PUBLISH_VIEW_GRIDS = f"""
WITH {_VIEW_DAYS}, names AS (SELECT DISTINCT view_id, index_name FROM selected), growths AS (
    SELECT view_id, strftime(date, '%Y') AS year, month(date) AS month, index_name,
           product(1 + daily_return) - 1 AS growth
    FROM selected GROUP BY ALL
), cells (view_id, grid, row_label, column_label, value) AS (
    SELECT view_id, 'close', date::VARCHAR, index_name, close FROM ({CLOSE_PERFORMANCE})
    UNION ALL
    SELECT view_id, 'correlation', index_a, index_b, {rounded("correlation", 4)}
    FROM names a (view_id, index_a) JOIN names b (view_id, index_b) USING (view_id)
    LEFT JOIN ({CORRELATION_MATRIX}) USING (view_id, index_a, index_b)
    UNION ALL
    SELECT view_id, 'monthly_return', year, printf('%02d', month), {rounded("avg(growth)", 6)}
    FROM (SELECT DISTINCT view_id, year, unnest(range(1, 13)) AS month FROM growths)
    LEFT JOIN growths USING (view_id, year, month) GROUP BY ALL
)
SELECT view_id, grid, row_label, list(column_label ORDER BY column_label) AS column_labels,
       list(value ORDER BY column_label) AS cells
FROM cells GROUP BY ALL
"""
