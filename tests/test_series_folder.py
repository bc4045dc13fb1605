"""Tests for per-series CSV folders and parsing raw lines into typed columns."""

import csv

import pytest

from indexloom import schemas
from indexloom.sources.series_folder import SeriesFolder
from tests.support import (
    HEADER,
    assert_same_rows,
    date_at_offset,
    make_df,
    collect_tuples,
    values,
)

KEYED_RAW_SCHEMA = f"file_key string, {schemas.RAW_FILE}"


def write_series(folder, rows, keys=(), **options):
    bars_df = make_df(folder.spark, KEYED_RAW_SCHEMA, rows)
    keys_df = make_df(
        folder.spark, "file_key string", list(zip({*keys, *(r[0] for r in rows)}))
    )
    return folder.write(bars_df, keys_df, schemas.RAW_FILE, **options)


def make_bar(key, offset, close=1.0):
    return (
        key,
        date_at_offset(offset),
        None,
        0.1 + 0.2,
        1e-300,
        close,
        3e10,
        f' {key}, "x" ',
    )


def test_round_trip_preserves_keys_names_and_values(spark, tmp_path):
    keys = ["A", "a", "007", "_lead", "", "é" * 180, 'x%41 +"=:*?[]{}#\\,', "null"]
    rows = [make_bar(key, offset) for key in keys for offset in (2, 0, 1)]
    folder = SeriesFolder(spark, str(tmp_path / "raw"))
    counts_df = write_series(folder, rows, keys=["Empty"])
    assert_same_rows(
        folder.read(schemas.RAW_FILE),
        make_df(spark, KEYED_RAW_SCHEMA, rows),
        tolerance=0,
    )
    assert dict(counts_df.collect()) == {"Empty": 0, **dict.fromkeys(keys, 3)}
    assert {key for (key,) in folder.keys().collect()} == {"Empty", *keys}
    assert_same_rows(folder.written_keys(), folder.keys())


def test_series_is_written_as_single_csv_sorted_by_date(spark, tmp_path):
    folder = SeriesFolder(spark, str(tmp_path / "raw"))
    write_series(
        folder, [make_bar("A", offset) for offset in (2, 0, 1)], keys=["Empty"]
    )
    (data_file,) = tmp_path.glob("raw/file_name=A.csv/*.csv")
    (header_only_file,) = tmp_path.glob("raw/file_name=Empty.csv/*.csv")
    records = list(csv.DictReader(data_file.read_text().splitlines()))
    assert [record["date"] for record in records] == [
        "2024-01-01",
        "2024-01-02",
        "2024-01-03",
    ]
    assert records[0]["index_name"] == ' A, "x" '
    assert header_only_file.read_text() == f"{HEADER}\n"


@pytest.mark.parametrize(("keep_others", "left"), [(True, ["A", "B"]), (False, ["A"])])
def test_write_overwrites_series_or_entire_folder(spark, tmp_path, keep_others, left):
    folder = SeriesFolder(spark, str(tmp_path / "raw"))
    write_series(folder, [make_bar(key, 0) for key in "ABC"])
    write_series(folder, [make_bar("A", 1)], keys=["C"], keep_others=keep_others)
    stored_df = folder.read(schemas.RAW_FILE)
    assert values(stored_df, "file_key", order="file_key") == left
    assert values(stored_df.where("file_key = 'A'"), "date") == [date_at_offset(1)]


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 1000)
    configure("spark.sql.files.openCostInBytes", 1)
    for name, count in (("large.csv", 3000), ("small.csv", 5), ("tiny.csv", 1)):
        (tmp_path / name).write_text("".join(f"{n}\n" for n in range(1, count + 1)))
    lines = SeriesFolder(spark, str(tmp_path)).read_lines().collect()
    assert len(lines) == 3006
    assert all(line.line_text == str(line.line_no) for line in lines)


@pytest.mark.usefixtures("many_partitions")
def test_write_lines_splits_skewed_file_and_preserves_line_order(spark, tmp_path):
    rows = [("hot.csv", n, f"line {n}") for n in range(1, 2001)] + [
        ("late.csv", 2, "second")
    ]
    folder = SeriesFolder(spark, str(tmp_path / "raw"))
    folder.write_lines(make_df(spark, schemas.CSV_LINES, rows[::-1]))
    assert len(list(tmp_path.glob("raw/file_name=hot.csv/part-*"))) > 4
    assert sorted(collect_tuples(folder.read_lines())) == sorted(
        [*rows, ("late.csv", 1, "")]
    )


def test_read_fails_when_header_does_not_match_schema(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "date,close,high,low,open,volume\n2024-01-01,1,1,1,2,1\n"
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        SeriesFolder(spark, str(tmp_path)).read(schemas.PROCESSED_FILE).collect()


@pytest.mark.parametrize("name", [".csv", "f.csv", "file_name.csv", "file_names.csv"])
def test_keys_include_top_level_file_alongside_partition_directories(
    spark, tmp_path, name
):
    (tmp_path / "file_name=A.csv").mkdir()
    for path in (name, "file_name=A.csv/part-0.csv"):
        (tmp_path / path).write_text(HEADER)
    assert SeriesFolder(spark, str(tmp_path)).keys().count() == 2


def test_line_numbers_are_preserved_when_long_name_join_is_not_broadcast(
    spark, tmp_path, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    file_names = ["é" * 180 + ".csv", *(f"{n}.csv" for n in range(30))]
    lines_df = make_df(
        spark,
        schemas.CSV_LINES,
        [(f, n, f"line {n}") for f in file_names for n in range(1, 99)],
    )
    folder = SeriesFolder(spark, str(tmp_path / "raw"))
    folder.write_lines(lines_df)
    assert_same_rows(folder.read_lines(), lines_df)


def test_read_lines_balances_partitions_regardless_of_scan_partitioning(
    spark, tmp_path, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.files.minPartitionNum", 1)
    for n in range(24):
        (tmp_path / f"series{n}.csv").write_text("line\n" * 10)
    lines_df = SeriesFolder(spark, str(tmp_path)).read_lines()
    partition_ids = [
        pid for (pid,) in lines_df.selectExpr("spark_partition_id()").collect()
    ]
    assert len(partition_ids) == 240
    assert max(map(partition_ids.count, partition_ids)) < 120
