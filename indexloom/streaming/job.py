"""Base class and helpers for running checkpointed streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Iterable
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint in one folder.

    Sinks are idempotent when a batch is replayed, so restarting a job on the same folder neither
    loses nor duplicates data.
    """

    input_schema: str

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the job's transformation and sink for a stream matching ``input_schema``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(self, stream_df: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start on any streaming source. ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        writer = self.writer(stream_df).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def read_inbox(self, input_path: str) -> DataFrame:
        """Read Parquet files arriving in ``input_path`` as a stream."""
        return self.spark.readStream.schema(self.input_schema).parquet(input_path)

    def catch_up(self, input_path: str) -> None:
        """Process the files that have arrived since the last run, then stop."""
        self.start(self.read_inbox(input_path), availableNow=True).awaitTermination()

    def replay(self, batches: Iterable[DataFrame]) -> DataFrame:
        """Backfill by writing and processing each archived batch in order, then return the result."""
        input_path = f"{self.folder}/inbox"
        for batch_df in batches:
            batch_df.write.mode("append").parquet(input_path)
            self.catch_up(input_path)
        return self.result()


def split_into_batches(
    df: DataFrame, order_col: Column, max_batches: int = 3
) -> list[DataFrame]:
    """Split ``df`` into at most ``max_batches`` consecutive ranges of a non-null numeric column."""
    probabilities = [i / max_batches for i in range(1, max_batches)]
    bounds = sorted(
        set(df.select(order_col.alias("at")).approxQuantile("at", probabilities, 0.01))
    )
    if not bounds:
        return [df]
    middle_batches = [
        df.where((order_col > low) & (order_col <= high))
        for low, high in pairwise(bounds)
    ]
    return [
        df.where(order_col <= bounds[0]),
        *middle_batches,
        df.where(order_col > bounds[-1]),
    ]


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write a micro-batch to its own partition, overwriting it so replays are idempotent."""
    df.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
