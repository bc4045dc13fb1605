"""Plain Parquet tables with idempotent, recoverable writes.

Each table supports a single writer at a time and can be read by any Parquet reader.
"""

import datetime as dt
import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indexloom.schemas import column_names
from indexloom.sources import files
from indexloom.sources.partitioning import Partitioning

# Infers the grain from the digit count of partition values when layout metadata is missing.
_GRAIN_BY_DIGIT_COUNT = {4: "year", 6: "month", 8: "day"}


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the schema's columns from Parquet, or return an empty DataFrame if the path is missing."""
    if not files.exists(spark, path):
        return _create_empty_df(spark, schema)
    reader = spark.read.format("parquet").schema(schema)
    return files.load(spark, reader, path).select(*column_names(schema))


def _create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    # limit(0) lets the optimizer eliminate joins and unions with this DataFrame.
    return spark.createDataFrame([], schema).limit(0)


@dataclass(frozen=True)
class KeyedTable:
    """A partitioned table with one row per key. The key must determine the partition.

    The partitioning is saved to a metadata file next to the table on first use, and writes that
    request a different one are rejected. A write reads and rewrites only the affected partitions.
    Incoming rows must be unique per key. They are evaluated more than once, so they should be
    cached or materialized.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    partitioning: Partitioning

    def read(self, partitions: Sequence[int] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        df = self._read_with_partition(self.path)
        partition_col = self.partitioning.name
        if partitions is not None:
            df = df.where(
                f"{partition_col} IN ({', '.join(map(str, partitions)) or 'NULL'})"
            )
        return df.drop(partition_col)

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read the partitions that the rows of ``df`` belong to."""
        return self.read(self.partitions_of(df) if self.has_partitions() else [])

    def read_after(self, cutoff_date: dt.date) -> DataFrame:
        """Read rows dated after ``cutoff_date``, pruning earlier partitions."""
        if not self.has_partitions():
            return self.read([])
        layout = self._stored_layout()
        date_literal = f"DATE '{cutoff_date}'"
        df = self._read_with_partition(self.path).where(
            f"{layout.date} > {date_literal}"
        )
        return df.where(f"{layout.name} >= {layout.period_start(date_literal)}").drop(
            layout.name
        )

    def exists(self) -> bool:
        """Return whether the table exists, even if it is empty."""
        return files.exists(self.spark, self.path)

    def has_partitions(self) -> bool:
        """Return whether the table has any partitions, including emptied ones."""
        return files.count_matches(self.spark, self._partition_folder("*")) > 0

    def partitions_of(self, df: DataFrame) -> list[int]:
        """Collect the partition values of ``df``. Their count is bounded by periods times buckets."""
        return df.agg(F.collect_set(F.expr(self._layout(df).expression))).first()[0]

    def append(self, df: DataFrame) -> None:
        """Append rows without checking for existing keys."""
        self.recover()
        writer = self._laid_out(df).write.partitionBy(self.partitioning.name)
        writer.mode("append").parquet(self.path)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table. ``df`` must not read from this table."""
        self.recover()
        self._write_over(self._laid_out(df), self.path, "static")

    def missing(self, df: DataFrame) -> DataFrame:
        """Return the rows whose keys are not in the table."""
        self.recover()
        if not self.has_partitions():
            return df
        return df.join(self.read_near(df), list(self.keys), "left_anti")

    def insert_missing(self, df: DataFrame) -> None:
        """Insert the rows whose keys are not in the table."""
        self.append(self.missing(df))

    def upsert(self, df: DataFrame) -> list[int]:
        """Upsert rows by key and return the affected partitions."""
        return self.replace(df.select(*self.keys), df)

    def replace(self, scope_df: DataFrame, df: DataFrame | None = None) -> list[int]:
        """Delete existing rows that match ``scope_df`` and insert ``df``, if given.

        The columns of ``scope_df`` must determine the partition, and ``df`` must be in that scope.
        """
        df = _create_empty_df(self.spark, self.schema) if df is None else df
        incoming_df = df.select(*column_names(self.schema))
        return self.merge(
            scope_df,
            lambda stored_df: stored_df.join(
                scope_df, scope_df.columns, "left_anti"
            ).unionByName(incoming_df),
        )

    def merge(
        self, df: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> list[int]:
        """Rewrite the partitions affected by ``df`` by applying ``merge_fn`` to their stored rows.

        The new data is fully staged before any existing file is replaced. If the job is interrupted
        during the commit, the next write or ``recover`` call completes it.
        """
        self.recover()
        affected_partitions = self.partitions_of(df)
        if replaced_partitions := self._partitions(self.path).intersection(
            affected_partitions
        ):
            self._write_over(
                self._laid_out(merge_fn(self.read(affected_partitions))),
                self._staging,
                "static",
            )
            emptied_partitions = sorted(
                replaced_partitions - self._partitions(self._staging)
            )
            files.write_text(
                self.spark,
                self._pending_note,
                json.dumps({"emptied": emptied_partitions}),
            )
            self.recover()
        else:
            self.append(merge_fn(_create_empty_df(self.spark, self.schema)))
        return affected_partitions

    def is_merging(self) -> bool:
        """Return whether a merge has staged partitions that may not be fully committed."""
        return bool(files.read_text(self.spark, self._pending_note))

    def recover(self) -> None:
        """Complete a pending merge by committing its staged partitions."""
        if pending_json := files.read_text(self.spark, self._pending_note):
            self._write_over(
                self._read_with_partition(self._staging), self.path, "dynamic"
            )
            for partition in json.loads(pending_json)["emptied"]:
                empty_df = _create_empty_df(self.spark, self.schema)
                empty_df.write.mode("overwrite").parquet(
                    self._partition_folder(partition)
                )
            files.write_text(self.spark, self._pending_note, "")

    @property
    def _staging(self) -> str:
        return f"{self.path}.staging/rows"

    @property
    def _pending_note(self) -> str:
        return f"{self.path}.staging/pending"

    @property
    def _layout_note(self) -> str:
        return f"{self.path}.layout"

    def _partition_folder(self, partition: int | str) -> str:
        return f"{self.path}/{self.partitioning.name}={partition}"

    def _partitions(self, path: str) -> set[int]:
        folders = files.list_matching_names(
            self.spark, f"{path}/{self.partitioning.name}=*"
        )
        return {int(folder.partition("=")[2]) for folder in folders}

    def _stored_layout(self) -> Partitioning | None:
        if layout_json := files.read_text(self.spark, self._layout_note):
            return self.partitioning.like(**json.loads(layout_json))
        if not (stored_partitions := self._partitions(self.path)):
            return None
        if self.partitioning.date:
            return self.partitioning.like(
                _GRAIN_BY_DIGIT_COUNT[len(str(max(stored_partitions)))], 1
            )
        if not self.partitioning.buckets:
            raise ValueError(
                f"{self._layout_note} is missing; give the number of buckets."
            )
        return self.partitioning

    def _layout(self, df: DataFrame) -> Partitioning:
        """Return the table's partitioning. For a new table, size it from ``df`` and save it."""
        if layout := self._stored_layout():
            return layout
        layout = self.partitioning.sized_for(df)
        layout_json = json.dumps({"grain": layout.grain, "buckets": layout.buckets})
        files.write_text(self.spark, self._layout_note, layout_json)
        return layout

    def _read_with_partition(self, path: str) -> DataFrame:
        return read_parquet(
            self.spark, path, f"{self.schema}, {self.partitioning.name} bigint"
        )

    def _laid_out(self, df: DataFrame) -> DataFrame:
        """Add the partition column, rebalance to avoid skew, and sort by key within partitions."""
        partition_col = self.partitioning.name
        partition_expr = self._layout(df).expression
        return (
            df.select(
                *column_names(self.schema), F.expr(partition_expr).alias(partition_col)
            )
            .hint("rebalance", partition_col)
            .sortWithinPartitions(partition_col, *self.keys)
        )

    def _write_over(self, df: DataFrame, path: str, overwrite_mode: str) -> None:
        writer = df.write.mode("overwrite").option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.partitionBy(self.partitioning.name).parquet(path)
