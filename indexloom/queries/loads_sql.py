"""DuckDB reference SQL for ``queries.loads``."""

from indexloom.queries.common_sql import (
    CURRENT_BARS,
    INDICATOR_COLUMNS,
    NAME_TO_KEY,
    KEY_TO_NAME,
    PARSED_LINES,
    build_cleaned_cte,
    indicators,
)
from indexloom.queries.report_sql import MONTHLY_METRICS

_FILE_BARS = f"""{PARSED_LINES}, file_bars AS (
    SELECT file_key, date, numbers[1] AS open, numbers[2] AS high, numbers[3] AS low,
           numbers[4] AS close, numbers[5] AS volume
    FROM parsed_lines WHERE reason IS NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY file_key, date)
)"""

_FEATURES = f"""{build_cleaned_cte("file_bars", "file_key")}, {indicators("cleaned", "file_key")},
features AS (
    SELECT file_key, date, open, high, low, close, volume, {INDICATOR_COLUMNS}
    FROM indicators WHERE sma_50 IS NOT NULL
)"""


def _build_accepted_cte(file_keys_sql: str) -> str:
    return f"""accepted AS (
    SELECT *, {KEY_TO_NAME} AS index_name FROM series_metadata WHERE file_key IN ({file_keys_sql})
    QUALIFY file_key = min(file_key) OVER (PARTITION BY index_name)
)"""


def _build_dimension_cte(used_ids_sql: str) -> str:
    return f"""dimension AS (
    SELECT index_name, index_id, country, category, false AS is_new FROM index_dim
    UNION ALL
    SELECT index_name,
           row_number() OVER (ORDER BY index_name)
               + (SELECT coalesce(max(index_id), 0) FROM ({used_ids_sql})),
           country, category, true
    FROM accepted ANTI JOIN index_dim USING (index_name)
)"""


INGEST_VENDOR_BARS = f"""
WITH {CURRENT_BARS}, series AS (
    SELECT *, {NAME_TO_KEY} AS file_key FROM universe
    QUALIFY index_name = min(index_name) OVER (PARTITION BY file_key)
)
SELECT file_key, index_name, date, open * factor AS open, high * factor AS high,
       low * factor AS low, coalesce(adj_close, close) AS close, volume
FROM (SELECT *, if(adj_close IS NULL, 1, adj_close / nullif(close, 0)) AS factor FROM current_bars)
JOIN series USING (ticker)
WHERE date >= DATE '2019-01-01' AND date < DATE '2024-12-31'
"""

CLEAN_CSV_FOLDER = f"WITH {_FILE_BARS}, {_FEATURES} SELECT * FROM cleaned"

ENGINEER_FEATURES = f"WITH {_FILE_BARS}, {_FEATURES} SELECT * FROM features"

REGISTER_SERIES = f"""
WITH {_build_accepted_cte("SELECT file_key FROM series_metadata")}, {_build_dimension_cte("FROM index_dim")}
SELECT * FROM dimension
"""

_CSV_KEYS = "SELECT file_name[:-5] FROM csv_lines WHERE suffix(file_name, '.csv')"
_STORED_IDS = "SELECT index_id FROM index_dim UNION SELECT index_id FROM daily_ohlcv"

LOAD_STAR_SCHEMA = f"""
WITH {_FILE_BARS}, {_FEATURES}, {_build_accepted_cte(_CSV_KEYS)}, {_build_dimension_cte(_STORED_IDS)}, loaded AS (
    SELECT index_id, date, close, rsi
    FROM features JOIN accepted USING (file_key) JOIN dimension USING (index_name)
), price_fact AS (
    SELECT DISTINCT index_id, date, close FROM daily_ohlcv
    UNION ALL
    SELECT index_id, date, close FROM loaded ANTI JOIN daily_ohlcv USING (index_id, date)
)
SELECT *, (SELECT count(*) FROM price_fact WHERE index_id = d.index_id) AS price_rows,
       (SELECT count(*) FROM loaded WHERE index_id = d.index_id) AS indicator_rows,
       (SELECT avg(close) FROM price_fact WHERE index_id = d.index_id) AS mean_close,
       (SELECT avg(rsi) FROM loaded WHERE index_id = d.index_id) AS mean_rsi
FROM dimension d
"""

VENDOR_TO_REPORT = f"""
WITH file_bars AS ({INGEST_VENDOR_BARS}), {_FEATURES},
{_build_accepted_cte(f"SELECT {NAME_TO_KEY} FROM universe")}
SELECT {MONTHLY_METRICS} FROM features JOIN accepted USING (file_key) GROUP BY ALL
"""
