"""Read and write folders with one CSV file per series.

External tools deliver flat files named ``<key>.csv``. Spark cannot set output file names, so each
series is written as ``file_name=<key>.csv/part-*.csv``. Readers support both layouts, and a series'
partition directory takes precedence over its flat file. Names that exceed the file system limit
are shortened, with the full name stored in the ``long_names`` side table.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F

from indexloom.functions.names import (
    CSV_EXTENSION,
    file_name_from_key,
    is_csv,
    key_of_file,
)
from indexloom.runtime import (
    cached,
    materialize,
    run_concurrently,
    materialize_as_parquet,
)
from indexloom.schemas import column_names
from indexloom.sources import files
from indexloom.sources.hidden_files import hidden_lines
from indexloom.sources.tables import read_parquet

# Escape quotes by doubling, as other CSV tools expect, and preserve whitespace around names.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# On a local disk, Hadoop writes a checksum file for every data file by default. This is slow and
# makes a file unreadable after a manual edit.
_NO_LOCAL_CHECKSUMS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
_PARTITION_PREFIX = "file_name="
_MAX_NAME_BYTES = 255 - len(_PARTITION_PREFIX)
# Matches names without the partition prefix: they differ from it at some character or end early.
_UNPREFIXED_GLOB = "{%s}" % ",".join(
    f"{_PARTITION_PREFIX[:i]},{_PARTITION_PREFIX[:i]}[!{char}]*"
    for i, char in enumerate(_PARTITION_PREFIX)
)
_ROW_COUNTS_SCHEMA = "file_key string, row_count bigint"
_LONG_NAMES_SCHEMA = "full_name string, file_name string"


@dataclass(frozen=True)
class SeriesFolder:
    """The per-series files of one pipeline stage. Files that do not end in '.csv' are ignored."""

    spark: SparkSession
    path: str

    def keys(self) -> DataFrame:
        """Return the ``file_key`` of every series, including those with header-only files."""
        reader = self.spark.read.format("binaryFile")
        names_df = self._scan(
            reader,
            lambda source_df: source_df.select("file_name"),
            lambda lines_df: lines_df,
        )
        return self._with_full_names(names_df).select(_file_key()).distinct()

    def written_keys(self) -> DataFrame:
        """Return the same keys as ``keys``, skipping the listing if ``write`` created the folder."""
        if not files.exists(self.spark, self._side_path("series")):
            return self.keys()
        return (
            self.read_side("series", _ROW_COUNTS_SCHEMA).select("file_key").distinct()
        )

    def read(self, schema: str) -> DataFrame:
        """Read all series with their ``file_key``, failing on any schema mismatch."""
        options = {**CSV_DIALECT, "mode": "FAILFAST"}
        columns = column_names(schema)
        reader = self.spark.read.format("csv").schema(schema).options(**options)
        reader = reader.options(header=True, enforceSchema=False, multiLine=True)

        def parse_csv_lines(lines_df: DataFrame) -> DataFrame:
            data_df = lines_df.where("line_no > 1 AND line_text != ''")
            parsed_df = data_df.withColumn(
                "row", F.from_csv("line_text", schema, options)
            )
            return parsed_df.select("file_name", "row.*")

        series_df = self._scan(
            reader,
            lambda source_df: source_df.select("file_name", *columns),
            parse_csv_lines,
        )
        return self._with_full_names(series_df).select(_file_key(), *columns)

    def read_lines(self) -> DataFrame:
        """Read raw lines with their ``file_name`` and ``line_no``, without assuming a schema.

        Large files are read in parallel splits. A line number is the line's position in its split
        plus the line count of all preceding splits, so no task has to hold a whole file. Positions
        are assigned at scan time and materialized, so the files are read once and the numbering
        does not depend on the query plan.
        """
        split_keys = ["file_name", "part", "offset"]

        def add_split_positions(source_df: DataFrame) -> DataFrame:
            return source_df.select(
                "file_name",
                F.col("_metadata.file_name").alias("part"),
                F.col("_metadata.file_block_start").alias("offset"),
                F.monotonically_increasing_id().alias("id"),
                "line_text",
            )

        def assign_single_split(lines_df: DataFrame) -> DataFrame:
            return lines_df.selectExpr(
                "*", "'' AS part", "0 AS offset", "line_no AS id"
            )

        reader = self.spark.read.format("text").schema("line_text string")
        scanned_df = materialize_as_parquet(
            self._scan(reader, add_split_positions, assign_single_split)
        )
        file_window = Window.partitionBy("file_name").orderBy(
            F.length("part"), "part", "offset"
        )
        preceding_line_count = F.sum("size").over(file_window) - F.col("size")
        line_offsets_df = (
            scanned_df.groupBy(*split_keys)
            .agg(F.min("id").alias("first_id"), F.count("*").alias("size"))
            .select(
                *split_keys,
                (preceding_line_count + 1 - F.col("first_id")).alias("shift"),
            )
        )
        # Repartition to avoid task skew, since Spark scans the largest files first.
        return self._with_full_names(
            scanned_df.repartition(*split_keys).join(line_offsets_df, split_keys)
        ).select(
            "file_name", (F.col("id") + F.col("shift")).alias("line_no"), "line_text"
        )

    def write(
        self, rows: DataFrame, keys: DataFrame, schema: str, keep_others: bool = False
    ) -> DataFrame:
        """Write each series with a header, sorted by date, and return its ``row_count``.

        A series in ``keys`` with no rows gets a header-only file. The whole folder is overwritten
        unless ``keep_others`` is set, in which case only the given series are overwritten.
        """
        columns = column_names(schema)
        full_name = file_name_from_key("file_key")
        file_name = _shorten_file_name(full_name).alias("file_name")
        # Dynamic partition overwrite is slow, and unnecessary for a new folder.
        keep_others = keep_others and files.exists(self.spark, self.path)

        def write_csv(df: DataFrame, mode: str, header: bool) -> None:
            overwrite_mode = "dynamic" if keep_others else "static"
            writer = df.write.mode(mode).option(
                "partitionOverwriteMode", overwrite_mode
            )
            writer = writer.options(**CSV_DIALECT, **_NO_LOCAL_CHECKSUMS)
            writer.partitionBy("file_name").csv(self.path, header=header)

        with cached(rows.repartition("file_key")) as series_df:
            sorted_df = series_df.select(file_name, *columns).sortWithinPartitions(
                "file_name", "date"
            )
            nonempty_counts_df = series_df.groupBy("file_key").agg(
                F.count("*").alias("row_count")
            )
            all_counts_df = (
                keys.select("file_key")
                .join(nonempty_counts_df, "file_key", "full")
                .fillna(0)
            )
            _, row_counts_df = run_concurrently(
                self.spark,
                lambda: write_csv(sorted_df, "overwrite", True),
                lambda: materialize(all_counts_df),
            )

        def write_empty_series() -> None:
            headers_df = row_counts_df.where(F.col("row_count") == 0).select(
                file_name, *map(F.lit, columns)
            )
            if not headers_df.isEmpty():
                write_csv(
                    headers_df, "overwrite" if keep_others else "append", header=False
                )

        def update_series_manifest() -> None:
            if not keep_others or files.exists(self.spark, self._side_path("series")):
                self.append_side("series", row_counts_df)

        def write_long_names() -> None:
            self._keep_long_names(row_counts_df.select(full_name.alias("full_name")))

        run_concurrently(
            self.spark, write_empty_series, update_series_manifest, write_long_names
        )
        return row_counts_df

    def append_side(self, name: str, rows: DataFrame) -> None:
        """Append rows to a Parquet side table in the folder. CSV readers ignore side tables."""
        rows.write.mode("append").parquet(self._side_path(name))

    def read_side(self, name: str, schema: str) -> DataFrame:
        """Read a side table, or return an empty DataFrame if it does not exist."""
        return read_parquet(self.spark, self._side_path(name), schema)

    def write_lines(self, lines_df: DataFrame) -> None:
        """Restore a folder from archived lines. Large files are written as ordered part files."""
        first_lines_df = materialize(
            lines_df.groupBy("file_name").agg(F.min("line_no").alias("first"))
        )
        # Readers skip line 1 as the header, so add a blank one to files archived without it.
        blank_headers_df = first_lines_df.where(F.col("first") > 1).select(
            "file_name", F.lit(1).alias("line_no"), F.lit("").alias("line_text")
        )
        (
            lines_df.unionByName(blank_headers_df)
            .withColumn("file_name", _shorten_file_name(F.col("file_name")))
            .orderBy("file_name", "line_no")
            .drop("line_no")
            .write.options(**_NO_LOCAL_CHECKSUMS)
            .partitionBy("file_name")
            .text(self.path)
        )
        self._keep_long_names(
            first_lines_df.select(F.col("file_name").alias("full_name"))
        )

    def _scan(
        self,
        reader: DataFrameReader,
        transform_source: Callable[[DataFrame], DataFrame],
        transform_hidden_lines: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Scan and transform CSV files in both layouts, tagging rows with the stored ``file_name``."""

        def transform_with_file_name(df: DataFrame) -> DataFrame:
            if "file_name" not in df.columns:
                encoded_name = F.replace(
                    "_metadata.file_name", F.lit("+"), F.lit("%2B")
                )
                df = df.withColumn("file_name", F.url_decode(encoded_name))
            return transform_source(df.where(is_csv("file_name")))

        source_df = files.load(self.spark, reader, self.path)
        if not files.count_matches(
            self.spark, f"{self.path}/{_UNPREFIXED_GLOB}{CSV_EXTENSION}"
        ):
            return transform_with_file_name(source_df)

        # Spark reads flat files alongside partition directories only if partition discovery is off.
        is_partitioned = "file_name" in source_df.columns
        top_level_df = source_df
        if is_partitioned:
            is_in_partition = F.col("_metadata.file_path").rlike(
                f"/{_PARTITION_PREFIX}[^/]*/[^/]*$"
            )
            recursive_reader = reader.option("recursiveFileLookup", True)
            top_level_df = files.load(self.spark, recursive_reader, self.path).where(
                ~is_in_partition
            )
        flat_files_df = transform_with_file_name(top_level_df)
        if (
            hidden_df := hidden_lines(self.spark, self.path, CSV_EXTENSION)
        ) is not None:
            flat_files_df = flat_files_df.union(
                transform_hidden_lines(hidden_df).select(*flat_files_df.columns)
            )
        if not is_partitioned:
            return flat_files_df
        partitions_df = files.load(
            self.spark, self.spark.read.format("binaryFile"), self.path
        )
        return transform_with_file_name(source_df).unionByName(
            flat_files_df.join(partitions_df, "file_name", "left_anti")
        )

    def _with_full_names(self, rows: DataFrame) -> DataFrame:
        if not files.exists(self.spark, self._side_path("long_names")):
            return rows
        long_names_df = self.read_side("long_names", _LONG_NAMES_SCHEMA).distinct()
        joined_df = rows.join(long_names_df, "file_name", "left")
        return joined_df.withColumn("file_name", F.coalesce("full_name", "file_name"))

    def _side_path(self, name: str) -> str:
        return f"{self.path}/_side/{name}"

    def _keep_long_names(self, names_df: DataFrame) -> None:
        name_mapping_df = names_df.withColumn(
            "file_name", _shorten_file_name(F.col("full_name"))
        )
        shortened_df = name_mapping_df.where(F.col("file_name") != F.col("full_name"))
        if not shortened_df.isEmpty():
            self.append_side("long_names", shortened_df)


def _file_key() -> Column:
    return key_of_file("file_name").alias("file_key")


def _shorten_file_name(name: Column) -> Column:
    """Shorten a name to a prefix, hash and extension if it may exceed the file system limit."""
    # Spark may write any of these characters as a three-byte escape sequence.
    escape_count = F.regexp_count(name, F.lit(r"[\p{Punct}\p{Cntrl}&&[^_.-]]"))
    is_short = F.octet_length(name) * 3 <= _MAX_NAME_BYTES
    is_within_limit = is_short | (
        F.octet_length(name) + 2 * escape_count <= _MAX_NAME_BYTES
    )
    parts = (
        F.left(name, F.lit(36)),
        F.sha2(name, 256),
        F.right(name, F.lit(len(CSV_EXTENSION))),
    )
    return F.when(is_within_limit, name).otherwise(F.concat_ws("~", *parts))
