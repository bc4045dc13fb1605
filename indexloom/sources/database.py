"""Warehouse tables in a relational database, for tools that cannot read Parquet."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Database:
    """A JDBC database client. The driver JAR must be on Spark's classpath.

    ``properties`` holds the credentials and any other JDBC options. Each read or write opens at
    most ``connections`` concurrent connections.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def read(self, table: str) -> DataFrame:
        """Read a table in parallel, range-partitioned on its ``index_id`` column."""
        properties = {"fetchsize": "10000", **self.properties}
        query = f'(SELECT min("index_id") AS low, max("index_id") AS high FROM {table}) bounds'
        min_id, max_id = self.spark.read.jdbc(
            self.url, query, properties=properties
        ).first()
        return self.spark.read.jdbc(
            self.url,
            table,
            column="index_id",
            lowerBound=min_id or 0,
            upperBound=max_id or 0,
            numPartitions=self.connections,
            properties=properties,
        )

    def append(self, table: str, df: DataFrame) -> None:
        """Insert rows in batches, creating the table if it does not exist."""
        writer = df.repartition(self.connections).write
        writer.jdbc(
            self.url, table, "append", {"batchsize": "10000", **self.properties}
        )

    def insert_missing(self, table: str, df: DataFrame, keys: Sequence[str]) -> None:
        """Insert only rows whose keys are not already in the table, so reruns are idempotent.

        Spark retries a task that fails just after committing, so the table should also have a
        unique constraint on the keys.
        """
        self.append(table, df.limit(0))
        self.append(table, df.join(self.read(table), list(keys), "left_anti"))
