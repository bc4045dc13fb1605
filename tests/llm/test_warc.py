"""Tests for the WARC write, normalise and read round trip, and for the gzip member index."""

import gzip
import hashlib
import json
import zlib

from indexloom.llm import queries, queries_sql, warc
from tests.llm.support import make_pages_df, generate_prose, with_conflicting_columns
from tests.support import assert_same_rows, make_df, run_sql


def read_gzip_members(path):
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    data, offset = path.read_bytes(), 0
    while offset < len(data):
        decompressor = zlib.decompressobj(31)
        content = decompressor.decompress(data[offset:])
        length = len(data) - offset - len(decompressor.unused_data)
        yield offset, length, content
        offset += length


def make_external_record(record_type, block):
    header = (
        b"WARC/1.0\r\nwarc-type:%s\r\nX-Note: one\r\n two\r\ncontent-length: %d\r\n\r\n"
    )
    return header % (record_type, len(block)) + block + b"\r\n\r\n"


def test_edge_case_pages_round_trip_with_revisit_records(
    spark, tmp_path, many_partitions
):
    large_html, small_html = "é" * 500, "x" * 999
    # Synthetic page content that mimics a WARC record boundary.
    fake_boundary = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\x00"
    rows = [
        (1, "a", large_html),
        (7, "b", large_html),
        (7, "b", large_html),
        (None, "c", large_html),
        (-2, "d", large_html),
    ]
    rows += [
        (10, "e", small_html),
        (11, "f", small_html),
        (12, None, None),
        (13, "g\r\nX: y", ""),
    ]
    rows += [(14, "h", fake_boundary), (15, "ü", generate_prose(400_000, 0))]
    archives_df = warc.write_pages(
        with_conflicting_columns(make_pages_df(spark, rows)), f"{tmp_path}/whole files"
    )
    assert all(
        len(list(read_gzip_members(path))) == 1
        for path in (tmp_path / "whole files").iterdir()
    )

    report = warc.normalise(archives_df, f"{tmp_path}/by record").collect()
    assert sum(row.records for row in report) == len(rows) and not any(
        row.error for row in report
    )
    records = warc.read_records(
        warc.read_index(spark, f"{tmp_path}/by record")
    ).collect()

    expected = []
    for page_id, url, html in rows:
        payload = (html or "").encode()
        url = "g%0D%0AX:%20y" if page_id == 13 else url
        type_and_ref = (
            ("revisit", 7)
            if html == large_html and page_id != 7
            else ("response", None)
        )
        payload_fields = (
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            None if type_and_ref[1] else payload,
        )
        expected.append((page_id, url, *type_and_ref, *payload_fields))
    assert sorted(map(tuple, records), key=str) == sorted(expected, key=str)


def test_normalises_external_archives_to_one_gzip_member_per_record(spark, tmp_path):
    records = [
        make_external_record(b"resource", generate_prose(3000, n).encode())
        for n in range(4)
    ]
    records.insert(0, make_external_record(b"warcinfo", b""))
    warc_bytes = b"".join(records)
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    # The last three archives are intentionally corrupt.
    cases = {
        "whole": (gzip.compress(warc_bytes), 5),
        "anyhow": (
            gzip.compress(warc_bytes[:999]) + gzip.compress(warc_bytes[999:]),
            5,
        ),
        "cut": (gzip.compress(warc_bytes)[:-500], 4),
        "short": (gzip.compress(warc_bytes[:-10]), 4),
        "plain": (b"no gzip at all", 0),
    }
    input_dir.mkdir()
    for name, (content, _) in cases.items():
        (input_dir / f"{name}.warc.gz").write_bytes(content)
    archives_df = warc.list_archives(spark, str(input_dir))
    archives_df = archives_df.union(archives_df).union(
        make_df(spark, "path string", [(None,)])
    )

    warc.normalise(archives_df, str(output_dir))
    report = warc.normalise(archives_df, str(output_dir)).collect()
    assert len(report) == 5 and len(list(output_dir.iterdir())) == 10
    assert sorted((row.records, bool(row.error)) for row in report) == [
        (count, count < 5) for count in (0, 4, 4, 5, 5)
    ]
    for name, (_, count) in cases.items():
        (path,) = output_dir.glob(f"{name}-*.warc.gz")
        index = map(
            json.loads, path.with_name(f"{path.name}.idx").read_text().splitlines()
        )
        expected_members = [
            (entry["offset"], entry["length"], record)
            for entry, record in zip(index, records)
        ]
        assert (
            list(read_gzip_members(path)) == expected_members
            and len(expected_members) == count
        )

    warcinfo_index_df = warc.read_index(spark, str(output_dir)).where(
        "record_type = 'warcinfo'"
    )
    assert [row.payload for row in warc.read_records(warcinfo_index_df).collect()] == [
        b""
    ] * 4


def test_empty_input_returns_no_records(spark, tmp_path):
    make_pages_df(spark, []).write.parquet(f"{tmp_path}/pages.parquet")
    assert queries.archived_pages(spark, str(tmp_path)).collect() == []


def test_archived_sample_pages_match_reference_sql(spark, sample_dir):
    expected = run_sql(queries_sql.ARCHIVED_PAGES, sample_dir, ["pages"])
    assert_same_rows(queries.archived_pages(spark, sample_dir), expected)
