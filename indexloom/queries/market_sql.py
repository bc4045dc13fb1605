"""DuckDB SQL equivalents of the queries in ``queries.market``."""

from indexloom.queries.common_sql import (
    ALL_DAYS,
    LAST_YEAR,
    REGISTERED_DAYS,
    REGISTERED_PRICES,
    pearson,
    rounded,
)

MARKET_BREADTH = f"""
WITH {ALL_DAYS}, days AS (
    SELECT *, close > lag(peak_close) OVER (PARTITION BY index_id ORDER BY date) AS is_record
    FROM returns
)
SELECT date, count(*) AS index_count, count(*) FILTER (price_change > 0) AS advancers,
       count(*) FILTER (price_change < 0) AS decliners,
       count(*) FILTER (is_record) AS record_highs, median(daily_return) AS median_return
FROM days GROUP BY date
"""

COUNTRY_COMPOSITES = f"""
WITH {REGISTERED_DAYS}
SELECT country, date, count(*) AS member_count, avg(daily_return) AS composite_return,
       100 * product(1 + composite_return) OVER (PARTITION BY country ORDER BY date)
           AS composite_level
FROM returns WHERE country IS NOT NULL AND daily_return IS NOT NULL GROUP BY country, date
"""

ROLLING_MARKET_BETA = f"""
WITH {ALL_DAYS}, paired AS (
    SELECT index_id, date, daily_return AS own, avg(daily_return) OVER (PARTITION BY date) AS market
    FROM returns
)
SELECT index_id, date,
       CASE WHEN min(market) OVER w < max(market) OVER w
            THEN covar_samp(own, market) OVER w / var_samp(market) OVER w END AS beta,
       CASE WHEN beta IS NOT NULL AND min(own) OVER w < max(own) OVER w
            THEN corr(own, market) OVER w END AS correlation
FROM paired WINDOW w AS (PARTITION BY index_id ORDER BY date ROWS 59 PRECEDING)
QUALIFY count(own) OVER w = 60
"""

YEARLY_PERFORMANCE = f"""
WITH {REGISTERED_PRICES}, days AS (
    SELECT *, lag(close, 1, close) OVER (PARTITION BY index_id ORDER BY date) AS close_before
    FROM prices
), years AS (
    SELECT index_name, year(date)::INT AS year, category,
           {rounded("arg_max(close, date) / arg_min(close_before, date) - 1", 6)} AS year_return
    FROM days GROUP BY 1, 2, 3 HAVING arg_min(close_before, date) > 0
)
SELECT *, rank() OVER (PARTITION BY year ORDER BY year_return DESC) AS overall_rank,
       rank() OVER (PARTITION BY year, category ORDER BY year_return DESC) AS category_rank
FROM years
"""

CATEGORY_RISK_ROLLUP = f"""
WITH {REGISTERED_DAYS}
SELECT grain, if(grain IN ('both', 'country'), coalesce(country, ''), '*') AS country,
       if(grain IN ('both', 'category'), coalesce(category, ''), '*') AS category,
       count(DISTINCT index_id) AS index_count, count(*) AS return_count,
       avg(daily_return) AS avg_daily_return, stddev_samp(daily_return) AS volatility,
       min(daily_return) AS worst_return
FROM (SELECT *, unnest(['both', 'country', 'category', 'all']) AS grain FROM returns)
WHERE daily_return IS NOT NULL GROUP BY 1, 2, 3
"""

SORTED_YEARLY_RETURNS = f"""
WITH {ALL_DAYS}
SELECT year(date)::INT AS year, list(daily_return ORDER BY daily_return) AS returns
FROM returns WHERE daily_return IS NOT NULL GROUP BY 1
"""

ALL_CORRELATED_PAIRS = f"""
WITH {LAST_YEAR}
SELECT x.index_id AS index_id_a, y.index_id AS index_id_b, count(*) AS shared_days,
       {pearson("x.daily_return", "y.daily_return")} AS correlation
FROM last_year x JOIN last_year y USING (date) WHERE x.index_id < y.index_id
GROUP BY 1, 2 HAVING correlation >= 0.9
"""

CORRELATION_CLUSTERS = f"""
WITH RECURSIVE {LAST_YEAR}, links AS MATERIALIZED (
    SELECT unnest([index_id_a, index_id_b]) AS index_id, unnest([index_id_b, index_id_a]) AS other
    FROM ({ALL_CORRELATED_PAIRS})
), reach (index_id, other) AS (
    SELECT DISTINCT index_id, index_id FROM last_year
    UNION
    SELECT reach.index_id, links.other FROM reach JOIN links ON reach.other = links.index_id
)
SELECT index_id, min(other) AS cluster_id, count(*) AS cluster_size,
       (SELECT count(*) FROM links WHERE links.index_id = reach.index_id) AS link_count
FROM reach GROUP BY index_id
"""

RANKED_COUNTRY_LINKS = f"""
WITH {REGISTERED_DAYS}
SELECT x.index_id AS index_id_a, y.index_id AS index_id_b, country,
       {rounded(pearson("x.daily_return", "y.daily_return"), 4)} AS correlation
FROM returns x JOIN returns y USING (country, date) WHERE x.index_id < y.index_id
GROUP BY 1, 2, 3 HAVING count(x.daily_return + y.daily_return) >= 60 AND correlation IS NOT NULL
ORDER BY 4 DESC, 1, 2
"""
