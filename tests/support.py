"""Helpers for building small test inputs and comparing results."""

import datetime as dt
import itertools
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import DataFrameWriter

from indexloom import schemas

TABLES = (
    "vendor_bars",
    "universe",
    "series_metadata",
    "csv_lines",
    "raw_bars",
    "index_dim",
    "daily_ohlcv",
    "technical_indicators",
    "dashboard_views",
)
MONDAY = dt.date(2024, 1, 1)
HEADER = "date,open,high,low,close,volume,index_name"


def date_at_offset(offset):
    return MONDAY + dt.timedelta(days=int(offset))


def generate_weekdays(count, start=MONDAY):
    return np.busday_offset(start, np.arange(count), roll="forward").tolist()


def generate_random_walk(count, seed, volatility=0.01):
    log_returns = np.random.default_rng(seed).normal(0, volatility, count)
    return np.round(100 * np.exp(log_returns.cumsum()), 2).tolist()


def make_df(spark, schema, rows):
    """Create a DataFrame via Arrow so Spark can read it without starting Python workers."""
    names = schemas.column_names(schema)
    columns = zip(*rows) if rows else [[]] * len(names)
    return spark.createDataFrame(pa.table(list(map(pa.array, columns)), names), schema)


def closes(spark, series, start=MONDAY):
    """Create a DataFrame of daily prices from ``{index_id: [close, ...]}``; None skips a day."""
    rows = [
        (index_id, start + dt.timedelta(days=offset), float(close))
        for index_id, prices in series.items()
        for offset, close in enumerate(prices)
        if close is not None
    ]
    return make_df(spark, "index_id bigint, date date, close double", rows)


def make_index_dim(spark, names, country="XA"):
    rows = [(index_id, name, country, "Broad") for index_id, name in names.items()]
    return make_df(spark, schemas.INDEX_DIM, rows)


def values(df, column, order="date"):
    return [row[0] for row in df.orderBy(order).select(column).collect()]


def collect_tuples(df):
    """Collect rows as tuples, in the order Spark returns them."""
    return [tuple(row) for row in df.collect()]


class Stop(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stop_at_write(number):
    """Inject a failure into write ``number`` (1-based) and all subsequent writes."""
    write_counter = itertools.count(1)

    def inject_failure(write):
        def wrapper(*args, **kwargs):
            if next(write_counter) >= number:
                raise Stop
            return write(*args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for method in ("save", "parquet", "csv"):
            patch.setattr(
                DataFrameWriter,
                method,
                inject_failure(getattr(DataFrameWriter, method)),
            )
        yield


def run_with_injected_failures(job):
    """Retry a job until it succeeds, injecting a failure at the nth write of the nth attempt."""
    for number in itertools.count(1):
        try:
            with stop_at_write(number):
                job()
        except Stop:
            continue
        assert number > 1
        return


def run_sql(statement, data_dir, tables=TABLES):
    with duckdb.connect() as connection:
        for table in tables:
            connection.read_parquet(
                str(Path(data_dir, f"{table}.parquet"))
            ).create_view(table)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual, expected, ordered=False, tolerance=1e-9):
    """Assert that two DataFrames or Arrow tables match exactly, except for a float tolerance."""
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    if not ordered:
        fields = sorted(
            actual.schema, key=lambda field: pa.types.is_floating(field.type)
        )
        sort_keys = [
            (field.name, "ascending")
            for field in fields
            if not pa.types.is_list(field.type)
        ]
        actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if pa.types.is_list(actual_col.type):
            assert pc.list_value_length(actual_col).equals(
                pc.list_value_length(expected_col)
            ), name
            actual_col = pc.list_flatten(actual_col)
            expected_col = pc.list_flatten(expected_col)
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=tolerance, atol=1e-12, err_msg=name
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), name
