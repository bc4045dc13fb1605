"""Small input tables covering every edge case the jobs must handle.

All names and prices are synthetic, and the malformed CSV lines are intentional.
"""

import datetime as dt
import math
from functools import cache

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from indexloom import schemas
from indexloom.queries import streams_sql
from tests.support import HEADER, generate_random_walk, generate_weekdays

ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}
DATES = generate_weekdays(400, dt.date(2023, 2, 20))
INDEX_NAMES = {
    1: "S&P Wide",
    2: "s&p wide",
    3: ' Padded, "Net" 10% ',
    4: "Énergie/Côte",
    5: "\U0001d400 after the last plane",
    6: "Ａ wide letter",
    7: "Frozen",
    8: "Doubling",
    9: "Zeros",
    10: "One day",
    11: "Ended early",
    12: "No prices",
    13: "007",
    14: "Below zero",
}
LONG_NAME = "Ö" * 180
EDGE_CASE_NAMES = [
    "Énergie Côte",
    "S P Wide",
    "_Hidden",
    "a+b=c:[x]*{y}?%41#\\",
    "",
    LONG_NAME,
]


def _to_file_key(name):
    return name.replace(" ", "_").replace("/", "_")


def _generate_correlated_prices(base_prices, seed, noise_std):
    log_returns = np.diff(np.log(base_prices), prepend=np.log(base_prices[0]))
    log_returns += np.random.default_rng(seed).normal(0, noise_std, len(base_prices))
    return np.round(500 * np.exp(log_returns.cumsum()), 2).tolist()


def _build_daily_ohlcv():
    base_prices = generate_random_walk(400, 1)
    correlated_prices = _generate_correlated_prices(base_prices, 3, 0.004)
    closes_by_index = {
        1: base_prices,
        2: [2 * close for close in base_prices],
        3: correlated_prices,
        4: _generate_correlated_prices(correlated_prices, 4, 0.004),
        5: [
            None if 100 < n < 150 or n % 17 == 0 else c
            for n, c in enumerate(generate_random_walk(400, 5))
        ],
        6: generate_random_walk(330, 6, 0.03) + [77.0] * 70,
        7: [50.0] * 400,
        8: [2.0**n for n in range(33)],
        9: [
            0.0 if n in (0, 1, 90, 300, 301) else c
            for n, c in enumerate(generate_random_walk(400, 9))
        ],
        10: [None] * 399 + [10.0],
        11: generate_random_walk(70, 11),
        13: [None] * 200 + [10.0, 10.01] * 100,
        14: [None] * 380 + [-3.0, -4.0, -2.0, 1.0, -1.0, 5.0],
        99: generate_random_walk(400, 99),
    }
    rows = [
        (
            index_id,
            date,
            None if n % 7 == 0 else close,
            close + 1,
            close - 1,
            close,
            2**33 + n,
        )
        for index_id, closes in closes_by_index.items()
        for n, (date, close) in enumerate(zip(DATES, closes))
        if close is not None
    ]
    return rows + rows[::9] + [rows[200]] * 2000


def _build_technical_indicators():
    """Build rounded indicators with gaps, duplicates, orphans, stale/non-finite values and bad labels."""
    with duckdb.connect() as connection:
        connection.register(
            "daily_ohlcv", _to_arrow_table(schemas.DAILY_OHLCV, _build_daily_ohlcv())
        )
        reference_rows = (
            connection.sql(streams_sql.DAILY_INDICATORS).order("1, 2").fetchall()
        )
    rows = []
    for n, (index_id, date, *metrics, signal) in enumerate(reference_rows):
        stored_metrics = [
            value and round(value, places)
            for value, places in zip(metrics, (6, 4, 4, 6, 6, 3))
        ]
        if n % 41 == 0:
            stored_metrics[n % 6] = [None, math.nan, math.inf, 0.125, 0.000015][n % 5]
        if n % 29 == 0:
            signal = [None, "", "oversold", "Overbought ", "Oversold", "Overbought"][
                n % 6
            ]
        if n % 97 == 0:
            date += dt.timedelta(days=5 - date.weekday())
        if n % 53 and index_id != 11:
            rows.append((index_id, date, *stored_metrics, signal))
    return rows + rows[::7] + [(12, *rows[300][1:]), (77, *rows[300][1:])]


def _generate_dirty_bars(start, count, seed):
    """Yield calendar-day bars with nulls, non-finite values, empty bars and duplicate dates."""
    rng = np.random.default_rng(seed)
    for n, close in enumerate(generate_random_walk(count, seed)):
        ohlcv = [
            close,
            close + 1,
            close - 1,
            close,
            float(rng.choice([1200, 7.9, -7.9, 3e10])),
        ]
        for position in np.flatnonzero(rng.random(5) < 0.1):
            ohlcv[position] = [None, math.nan, math.inf, 0.0][rng.integers(4)]
        if n < 3:
            ohlcv[3] = None
        if n % 23 == 5:
            ohlcv[:4] = [None, math.nan, None, None]
        yield (start + dt.timedelta(days=n), *ohlcv)
        if n % 19 == 7:
            yield (start + dt.timedelta(days=n - n % 2), *ohlcv)


def _build_raw_bars():
    names = [
        INDEX_NAMES[1],
        INDEX_NAMES[3],
        INDEX_NAMES[11],
        INDEX_NAMES[12],
        *EDGE_CASE_NAMES,
    ]
    bars = [
        (*bar, name)
        for seed, name in enumerate(names)
        for bar in _generate_dirty_bars(DATES[-20], 100 if seed % 3 else 40, seed)
    ]
    existing_bar = next(
        row for row in _build_daily_ohlcv() if row[:2] == (2, DATES[-3])
    )
    bars += [
        (None, 1.0, 1.0, 1.0, 1.0, 1.0, "Undated"),
        (*existing_bar[1:6], 5.0, INDEX_NAMES[2]),
        (DATES[1], 50.0, 51.0, 49.0, 50.0, 2.0**33 + 1, INDEX_NAMES[7]),
    ]
    return [(row_id, *bar) for row_id, bar in enumerate(bars)]


def _build_vendor_bars():
    rows = []
    starts = [
        DATES[-80],
        DATES[-60],
        dt.date(2018, 12, 1),
        dt.date(2024, 9, 20),
        DATES[0],
    ]
    for seed, (ticker, start) in enumerate(zip(["^A", "^a", "^B", "^C", None], starts)):
        for n, (date, *prices, volume) in enumerate(
            _generate_dirty_bars(start, 130, seed)
        ):
            adj_close = (
                None
                if ticker == "^a" or n % 31 == 0
                else (prices[3] or 90) * (1 + n // 50)
            )
            received_at = dt.datetime.combine(date, dt.time(17)) + dt.timedelta(
                days=n % 11 // 10 * 40
            )
            rows.append((ticker, date, *prices, adj_close, volume, received_at))

    # This local time does not exist in New York because of the DST transition.
    dst_gap_time = dt.datetime(2024, 3, 10, 2, 30)
    rows += [
        ("^A", None, *[1.0] * 6, dst_gap_time),
        ("", DATES[0], *[1.0] * 6, dst_gap_time),
    ]
    rows += [
        (
            "^A",
            DATES[5],
            *[1.0 + n // 3 % 2] * 6,
            dst_gap_time + dt.timedelta(seconds=n // 4),
        )
        for n in range(400)
    ]
    rows += [("^B", DATES[50], *[5.0] * 6, dt.datetime(2023, 5, 1))]
    rows += [("^B", DATES[50], *[None] * 6, dt.datetime(2025, 1, 20))]
    ids = np.random.default_rng(0).permutation(len(rows)).tolist()
    deliveries = [(delivery_id, *row) for delivery_id, row in zip(ids, rows)]
    return deliveries + deliveries[::13]


def _build_csv_lines():
    def format_line(bar):
        fields = [
            "" if n is None else "NaN" if math.isnan(n) else repr(n) for n in bar[1:]
        ]
        return ",".join([str(bar[0]), *fields, '"Any, ""name"""'])

    edge_case_lines = [
        "",
        "   ",
        HEADER,
        "junk " * 2000,
        '"' + 'x""' * 3000,
        "2024-02-30,1,1,1,1,1,x",
        "2024-2-3,1,1,1,1,1,x",
        ",1,1,1,1,1,x",
        "2025-01-06,1,1,1,1,1",
        "2025-01-06,1,1,1,1,1,x,y",
        '2025-01-06,"1,204.50",1,1,1,1,x',
        "2025-01-06,1e999,1,1,1,1,x",
        "2025-01-06,1.5d,1,1,1,1,x",
        ' "2025-01-07" , +1.e2 ,".5", -3E-1 , NaN ,,',
    ]
    files = {
        f"{_to_file_key(name)}.csv": [
            HEADER,
            *map(format_line, _generate_dirty_bars(DATES[-70], 130, seed)),
            *edge_case_lines,
        ]
        for seed, name in enumerate(
            [
                INDEX_NAMES[1],
                INDEX_NAMES[3],
                INDEX_NAMES[13],
                "Unknown",
                *EDGE_CASE_NAMES,
            ]
        )
    }
    for count in (49, 50):
        files[f"Of_{count}.csv"] = [
            "",
            *(f"{date},1,1,1,1,1,x" for date in DATES[:count]),
        ]
    files["Header_only.csv"] = [HEADER]
    files["twice.csv.csv"] = [HEADER, "only junk"]
    files |= {
        name: files["007.csv"] for name in ("007.CSV", "007.csv.bak", "notes.txt")
    }
    return [
        (name, n, line)
        for name, lines in files.items()
        for n, line in enumerate(lines, 1)
    ]


@cache
def _build_tables():
    universe_names = [
        INDEX_NAMES[1],
        INDEX_NAMES[2],
        INDEX_NAMES[3],
        INDEX_NAMES[4],
        INDEX_NAMES[13],
        *EDGE_CASE_NAMES,
    ]
    file_keys = {_to_file_key(name) for name in universe_names} | {
        "Of_49",
        "Of_50",
        "Header_only",
        "Of 49",
        "No_file",
    }
    countries = {7: None, 9: "xa", 10: "", 14: "XB"}
    all_index_names = list(INDEX_NAMES.values())
    return {
        "daily_ohlcv": (schemas.DAILY_OHLCV, _build_daily_ohlcv()),
        "technical_indicators": (
            schemas.TECHNICAL_INDICATORS,
            _build_technical_indicators(),
        ),
        "raw_bars": (schemas.LANDED_BARS, _build_raw_bars()),
        "vendor_bars": (schemas.VENDOR_DELIVERY, _build_vendor_bars()),
        "csv_lines": (schemas.CSV_LINES, _build_csv_lines()),
        "index_dim": (
            schemas.INDEX_DIM,
            [
                (n, INDEX_NAMES[n], countries.get(n, "XA"), [None, "Broad", "*"][n % 3])
                for n in INDEX_NAMES
            ],
        ),
        "universe": (
            schemas.UNIVERSE,
            [*zip(universe_names, ["^A", "^a", "^B", "^C"] * 3), ("No bars", "^Z")],
        ),
        "series_metadata": (
            schemas.SERIES_METADATA,
            [
                (key, [None, "XC"][n % 2], f"Kind {n}")
                for n, key in enumerate(sorted(file_keys))
            ],
        ),
        "dashboard_views": (
            schemas.DASHBOARD_VIEWS,
            [
                (1, all_index_names, None, None),
                (2, all_index_names, "6M", dt.date(2023, 8, 31)),
                (
                    3,
                    [INDEX_NAMES[1], None, INDEX_NAMES[1], "Nobody", INDEX_NAMES[5]],
                    "YTD",
                    dt.date(2024, 3, 3),
                ),
                (4, None, "1Y", None),
                (5, [], "5Y", None),
                (6, [INDEX_NAMES[7]], "1y", None),
                (7, [INDEX_NAMES[8]], "5Y", dt.date(2026, 1, 1)),
                (8, [INDEX_NAMES[10], INDEX_NAMES[11]], "1Y", None),
                (9, [INDEX_NAMES[1]], "1Y", dt.date(2001, 1, 1)),
            ],
        ),
    }


def _to_arrow_table(schema, rows):
    fields = [field.split() for field in schema.split(",")]
    arrow_schema = pa.schema([(column, ARROW_TYPES[dtype]) for column, dtype in fields])
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    np.random.default_rng(0).shuffle(records)
    return pa.Table.from_pylist(records, arrow_schema)


def write(output_dir, with_rows=True, **overrides):
    """Write all input tables as Parquet, using default rows or ``overrides`` in shuffled order."""
    for name, (schema, rows) in _build_tables().items():
        table = _to_arrow_table(schema, overrides.get(name, rows if with_rows else []))
        pq.write_table(table, output_dir / f"{name}.parquet")
