"""Tests for keyed tables and output folders."""

import datetime as dt

import pytest

from indexloom.sources import partitioning
from indexloom.sources.outputs import OutputFolder
from indexloom.sources.partitioning import partition_by_period
from indexloom.sources.tables import KeyedTable
from tests.support import (
    Stop,
    assert_same_rows,
    make_df,
    run_with_injected_failures,
    stop_at_write,
    collect_tuples,
)

SCHEMA = "id bigint, date date, value double"
OLD = dt.date(2023, 5, 1)
NEW = dt.date(2024, 5, 1)
STORED_ROWS = [(1, OLD, 1.0), (1, NEW, 2.0), (2, NEW, 3.0)]


def open_table(spark, base_dir, grain=None, buckets=None):
    layout = partition_by_period("date", grain, "id", buckets)
    return KeyedTable(spark, str(base_dir / "table"), SCHEMA, ("id", "date"), layout)


@pytest.fixture
def table(spark, tmp_path):
    table = open_table(spark, tmp_path, "year")
    assert table.read().isEmpty()
    table.upsert(make_df(spark, SCHEMA, STORED_ROWS))
    return table


def test_insert_missing_skips_existing_keys(spark, table):
    for _ in range(2):
        table.insert_missing(make_df(spark, SCHEMA, [(1, NEW, 9.0), (3, NEW, 9.0)]))
    assert sorted(collect_tuples(table.read())) == [*STORED_ROWS, (3, NEW, 9.0)]


def test_upsert_rewrites_only_affected_partitions(spark, table, tmp_path):
    unaffected_files = set(tmp_path.glob("table/period=2023/*.parquet"))
    table.upsert(make_df(spark, SCHEMA, [(1, NEW, None), (3, NEW, 9.0)]))
    assert sorted(collect_tuples(table.read())) == [
        STORED_ROWS[0],
        (1, NEW, None),
        STORED_ROWS[2],
        (3, NEW, 9.0),
    ]
    assert unaffected_files and unaffected_files == set(
        tmp_path.glob("table/period=2023/*.parquet")
    )


def test_recover_restores_partition_lost_during_publish(spark, table, tmp_path):
    with stop_at_write(2), pytest.raises(Stop):
        table.upsert(make_df(spark, SCHEMA, [(1, NEW, 9.0)]))
    for file in tmp_path.glob("table/period=2024/*.parquet"):
        file.unlink()
    table.recover()
    assert sorted(collect_tuples(table.read())) == [
        STORED_ROWS[0],
        (1, NEW, 9.0),
        STORED_ROWS[2],
    ]


def test_recover_does_not_republish_completed_merge(spark, table):
    table.upsert(make_df(spark, SCHEMA, [STORED_ROWS[1]]))
    table.append(make_df(spark, SCHEMA, [(3, NEW, 9.0)]))
    table.recover()
    assert sorted(collect_tuples(table.read())) == [*STORED_ROWS, (3, NEW, 9.0)]


def test_replace_clears_partition_with_no_replacement_rows(spark, table):
    scope_df = make_df(spark, "date date", [(OLD,), (NEW,)])
    run_with_injected_failures(
        lambda: table.replace(scope_df, make_df(spark, SCHEMA, [(5, NEW, 5.0)]))
    )
    assert collect_tuples(table.read()) == [(5, NEW, 5.0)]


@pytest.mark.parametrize(("grain", "period"), [("month", 202405), ("day", 20240501)])
def test_read_filters_by_monthly_or_daily_partition(spark, tmp_path, grain, period):
    table = open_table(spark, tmp_path, grain)
    table.append(make_df(spark, SCHEMA, STORED_ROWS))
    assert sorted(collect_tuples(table.read([period]))) == STORED_ROWS[1:]


@pytest.mark.parametrize("has_note", [True, False])
def test_table_retains_partition_layout_and_rejects_mismatch(spark, tmp_path, has_note):
    open_table(spark, tmp_path, "month").append(make_df(spark, SCHEMA, STORED_ROWS))
    if not has_note:
        (tmp_path / "table.layout").unlink()
    updates_df = make_df(spark, SCHEMA, [(1, NEW, 9.0)])
    for mismatched_table in (
        open_table(spark, tmp_path, "year"),
        open_table(spark, tmp_path, buckets=2),
    ):
        with pytest.raises(ValueError, match="has grain month and 1 bucket"):
            mismatched_table.upsert(updates_df)
    table = open_table(spark, tmp_path)
    table.upsert(updates_df)
    assert sorted(collect_tuples(table.read())) == [
        STORED_ROWS[0],
        (1, NEW, 9.0),
        STORED_ROWS[2],
    ]


def test_single_row_upsert_in_large_table_rewrites_one_monthly_bucket(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(partitioning, "ROWS_PER_PARTITION", 300)
    rows = [
        (n, NEW + dt.timedelta(days=days), 1.0) for n in range(50) for days in range(61)
    ]
    table = open_table(spark, tmp_path)
    table.append(make_df(spark, SCHEMA, rows))
    files_before = set(tmp_path.glob("table/*/*.parquet"))
    table.upsert(make_df(spark, SCHEMA, [(7, NEW, 2.0)]))
    assert (
        len(files_before) == 8
        and len(files_before - set(tmp_path.glob("table/*/*.parquet"))) == 1
    )
    assert table.read().groupBy().sum("value").first()[0] == len(rows) + 1
    assert table.read_after(dt.date(2024, 6, 10)).count() == 50 * 20


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_output_write_overwrites_previous_result(spark, tmp_path, file_format):
    output = OutputFolder(spark, str(tmp_path), file_format)
    output.write("Some Table", make_df(spark, SCHEMA, STORED_ROWS))
    df = make_df(
        spark, "name string, value double", [(' a, "b" ', None), ("c", 0.1 + 0.2)]
    )
    assert_same_rows(output.write("Some Table", df), df, tolerance=0)
