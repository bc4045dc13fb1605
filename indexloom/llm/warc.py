"""Write pages to WARC archives, normalise whole-file gzip streams, and read records by offset.

An archive compressed as a single gzip stream is not splittable, so one task must read all of it.
``normalise`` decompresses it once and rewrites every record as its own gzip member, with a sidecar
index of offsets. The index is splittable text, so records can be read in parallel or selectively.

Tasks stream their files through pyarrow and hold one record in memory at a time, so folders must be
on a file system that pyarrow supports and all executors share. Files are renamed to their final path
only when complete, and a retried task overwrites the same path.
"""

import datetime as dt
import gzip
import hashlib
import io
import itertools
import json
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from indexloom.llm import warc_records
from indexloom.llm.arrays import CHUNK_SIZE, chunks
from indexloom.llm.frames import null_to_empty, save
from indexloom.operators.skew import salted_join
from indexloom.runtime import get_parallelism
from indexloom.sources import files

MIN_REVISIT_BYTES = 1000
SUFFIX = ".warc.gz"
INDEX_SUFFIX = ".idx"
INDEX_SCHEMA = (
    "offset bigint, length bigint, record_type string, record_id string, url string"
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_REPORT_SCHEMA = pa.schema(
    {"source": "string", "path": "string", "records": "int64", "error": "string"}
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": "int64",
        "url": "string",
        "record_type": "string",
        "refers_to": "int64",
        "payload_bytes": "int64",
        "payload_digest": "string",
    }
)


def write_pages(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    gzip_level: int = 1,
) -> DataFrame:
    """Write one record per row and one gzip stream per task; return ``path`` and ``records``.

    The payload is ``html`` encoded as UTF-8, or empty if null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the largest ``page_id`` becomes the
    response record and the others become revisit records. Duplicate rows produce identical records,
    so rows tied for the largest id are all responses. A null id sorts lowest, a null ``url`` is
    omitted, and spaces and control characters in a URL are percent-encoded. Empty input writes no
    file. Other columns are ignored.
    """
    prefix = f"{files.to_uri(pages.sparkSession, folder)}/pages-{uuid.uuid4().hex[:8]}"
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sub_batches = (
            batch[chunk] for batch in batches for chunk in chunks(batch["payload"])
        )
        if (first := next(sub_batches, None)) is None:
            return
        path = f"{prefix}-{TaskContext.get().partitionId():05}{SUFFIX}"
        record_count = 0
        with _atomic_write(path) as sink, gzip.GzipFile(
            "", "wb", gzip_level, sink, mtime=0
        ) as stream:
            for sub_batch in itertools.chain([first], sub_batches):
                stream.write(
                    b"".join(
                        _build_page_record(date, **page)
                        for page in sub_batch.to_pylist()
                    )
                )
                record_count += len(sub_batch)
        yield pa.record_batch({"path": [path], "records": [record_count]})

    records = _with_revisits(pages, min_revisit_bytes)
    return save(records.mapInArrow(write_partition, "path string, records bigint"))


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``path`` URI of every archive in a folder without reading file contents."""
    archives = spark.read.load(folder, "binaryFile", pathGlobFilter=f"*{SUFFIX}")
    return archives.select(F.col("_metadata.file_path").alias("path"))


def normalise(archives: DataFrame, folder: str, gzip_level: int = 1) -> DataFrame:
    """Rewrite the archive at each ``path`` into ``folder`` with one gzip member per record.

    Headers and content blocks are preserved regardless of the source's member boundaries. Each
    archive gets a JSON Lines sidecar index. Returns ``source``, ``path``, ``records`` and
    ``error``. For a corrupt archive, records before the corruption are kept and ``error`` describes
    the failure. Null paths are skipped and duplicate paths are processed once.
    """
    spark = archives.sparkSession
    output_uri = files.to_uri(spark, folder)

    def rewrite_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            reports = [
                _rewrite_archive(source, output_uri, gzip_level)
                for source in batch["path"].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(reports, _REPORT_SCHEMA)

    paths = archives.select("path").dropna().distinct()
    partitioned_paths = paths.repartitionByRange(4 * get_parallelism(spark), "path")
    return save(
        partitioned_paths.mapInArrow(
            rewrite_partition, from_arrow_schema(_REPORT_SCHEMA)
        )
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return the archive ``path`` and ``INDEX_SCHEMA`` columns for each record in a normalised folder."""
    if not files.exists(spark, folder):
        return spark.createDataFrame([], f"path string, {INDEX_SCHEMA}")
    entries = spark.read.json(
        folder, INDEX_SCHEMA, mode="FAILFAST", pathGlobFilter=f"*{INDEX_SUFFIX}"
    )
    archive_path = F.regexp_replace(
        "_metadata.file_path", f"{re.escape(INDEX_SUFFIX)}$", ""
    )
    return entries.select(archive_path.alias("path"), "*")


def read_records(index: DataFrame, with_payload: bool = True) -> DataFrame:
    """Decompress and parse the record for each row of ``read_index``, which may be filtered first.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_bytes``,
    ``payload_digest`` (hex SHA-1) and optionally ``payload``. Size and digest are computed from the
    bytes read. Revisit records have no payload, so their size and digest come from their headers
    and describe the original response.
    """
    schema = (
        _RECORD_SCHEMA.append(pa.field("payload", pa.binary()))
        if with_payload
        else _RECORD_SCHEMA
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (
            entry for batch in batches for entry in zip(*batch.to_pydict().values())
        )
        rows, buffered_bytes = [], 0
        for path, archive_entries in itertools.groupby(
            entries, key=lambda entry: entry[0]
        ):
            with _open(path) as archive:
                for _, offset, length in archive_entries:
                    member = gzip.decompress(archive.read_at(length, offset))
                    rows.append(
                        _record_to_row(
                            next(warc_records.parse_records(io.BytesIO(member)))
                        )
                    )
                    if (buffered_bytes := buffered_bytes + len(member)) >= CHUNK_SIZE:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return index.select("path", "offset", "length").mapInArrow(
        read_partition, from_arrow_schema(schema)
    )


def _with_revisits(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add ``refers_to`` for duplicate payloads, using partial aggregation on digests to avoid skew."""
    payloads = pages.select(
        F.col("page_id").cast("bigint"),
        "url",
        null_to_empty("html").cast("binary").alias("payload"),
    ).withColumn("digest", F.sha1("payload"))
    is_large = F.length("payload") >= min_revisit_bytes
    candidates = save(payloads.where(is_large).select("page_id", "digest"))
    responses = save(
        candidates.groupBy("digest")
        .agg(F.max("page_id").alias("refers_to"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )
    # A struct join key is null-safe, so rows with a null page_id still match.
    join_key = F.struct("page_id", "digest").alias("key")
    revisits = save(
        salted_join(
            candidates, responses, "digest", spread_by=["page_id"], counted_in="copies"
        )
        .where(~F.col("page_id").eqNullSafe(F.col("refers_to")))
        .select(join_key, "refers_to")
        .distinct()
    )
    return payloads.select("*", join_key).join(revisits, "key", "left").drop("key")


def _build_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    refers_to: int | None,
) -> bytes:
    def build_record_id(record_page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{record_page_id}/{digest}').urn}>"

    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": build_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": url
        and re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url),
        "WARC-Payload-Digest": warc_records.labelled_digest(digest),
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    http_header += b"Content-Length: %d\r\n\r\n" % len(payload)
    if refers_to is None:
        return warc_records.build_record(fields, http_header + payload)
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": build_record_id(refers_to),
        "Refers-To-Page-ID": refers_to,
    }
    return warc_records.build_record(fields | revisit_fields, http_header)


def _rewrite_archive(source: str, folder: str, gzip_level: int) -> dict:
    # Hash the source path so that same-named files from different folders do not overwrite each other.
    stem = posixpath.basename(source).removesuffix(SUFFIX).lstrip("._")
    path = f"{folder}/{stem}-{hashlib.sha1(source.encode()).hexdigest()[:12]}{SUFFIX}"
    report = {"source": source, "path": path, "records": 0, "error": None}

    def read_until_error(stream: gzip.GzipFile) -> Iterator[warc_records.Record]:
        try:
            yield from warc_records.parse_records(stream)
        except (EOFError, ValueError, gzip.BadGzipFile, zlib.error) as error:
            report["error"] = str(error)

    # The index is committed last, so it never references a missing archive.
    with _open(source) as compressed, _atomic_write(
        path + INDEX_SUFFIX
    ) as index, _atomic_write(path) as archive:
        for record in read_until_error(gzip.GzipFile(fileobj=compressed)):
            member = gzip.compress(record.to_bytes(), gzip_level, mtime=0)
            entry = {
                "offset": archive.tell(),
                "length": len(member),
                "record_type": record.fields.get("warc-type"),
                "record_id": record.fields.get("warc-record-id"),
                "url": record.fields.get("warc-target-uri"),
            }
            archive.write(member)
            index.write(f"{json.dumps(entry)}\n".encode())
            report["records"] += 1
    return report


def _record_to_row(record: warc_records.Record) -> dict:
    fields = record.fields
    http_header = b""
    payload = record.block
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = record.block.partition(warc_records.HEADER_TERMINATOR)
    if fields.get("warc-type") == "revisit":
        size = _try_parse_int(
            warc_records.parse_header_fields(http_header).get("content-length")
        )
        payload = None
        digest = warc_records.hex_digest(fields.get("warc-payload-digest", ""))
    else:
        size = len(payload)
        digest = hashlib.sha1(payload).hexdigest()
    return {
        "page_id": _try_parse_int(fields.get("page-id")),
        "url": fields.get("warc-target-uri"),
        "record_type": fields.get("warc-type"),
        "refers_to": _try_parse_int(fields.get("refers-to-page-id")),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


def _try_parse_int(text: str | None) -> int | None:
    return int(text) if text and text.removeprefix("-").isdecimal() else None


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def _open(uri: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


@contextmanager
def _atomic_write(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file unique to this attempt, then rename it on success."""
    filesystem, path = _resolve_filesystem(uri)
    folder = posixpath.dirname(path)
    filesystem.create_dir(folder)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.open"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)
