"""Streaming jobs for cleaned daily bars, with fixed-size state per index."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from indexloom import schemas
from indexloom.functions.finance import (
    drawdown_pct,
    is_deep,
    is_extreme_signal,
    rsi_signal,
)
from indexloom.functions.numeric import round_half_away
from indexloom.operators.dimension import with_names
from indexloom.runtime import cached
from indexloom.sources.partitioning import partition_by_hash
from indexloom.sources.tables import KeyedTable, read_parquet
from indexloom.streaming.job import StreamJob, write_batch
from indexloom.streaming.running_indicators import compute_running_indicators

_ALERTS_SCHEMA = "index_name string, date date, rsi_signal string, rsi double"
_LATE_BARS_SCHEMA = "index_id bigint, date date, close double, skipped_as string"
_DRAWDOWN_STATUS_SCHEMA = (
    "index_id bigint, last_date date, close double, peak_date date, peak_close double, "
    "drawdown_pct double, is_deep boolean"
)


class Indicators(StreamJob):
    """Computes and appends the seven indicators for each new bar.

    Batches should arrive in date order. Late, out-of-order bars are written to ``late_bars`` so
    they can be merged into the warehouse.
    """

    input_schema = schemas.DAILY_OHLCV
    table, schema = "indicators", schemas.TECHNICAL_INDICATORS

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return compute_running_indicators(stream_df).writeStream.foreachBatch(
            self.process
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch's output rows and skipped bars."""
        is_new = F.isnull("skipped_as")
        with cached(batch_df) as bars_df:
            output_df = self.rows_of(bars_df.where(is_new)).select(
                *schemas.column_names(self.schema)
            )
            write_batch(output_df, f"{self.folder}/{self.table}", batch_id)
            late_df = bars_df.where(~is_new).select(
                *schemas.column_names(_LATE_BARS_SCHEMA)
            )
            write_batch(late_df, f"{self.folder}/late_bars", batch_id)

    def rows_of(self, indicators_df: DataFrame) -> DataFrame:
        """Return the rows to write, given the new bars and their indicators."""
        return indicators_df

    def result(self) -> DataFrame:
        return read_parquet(self.spark, f"{self.folder}/{self.table}", self.schema)

    def late_bars(self) -> DataFrame:
        """Read the skipped bars that were not identified as duplicates."""
        return read_parquet(self.spark, f"{self.folder}/late_bars", _LATE_BARS_SCHEMA)


class RsiAlerts(Indicators):
    """Appends one alert when an index enters an overbought or oversold RSI zone."""

    table, schema = "alerts", _ALERTS_SCHEMA

    def __init__(self, spark: SparkSession, folder: str, indexes_df: DataFrame) -> None:
        super().__init__(spark, folder)
        self.indexes = indexes_df

    def rows_of(self, indicators_df: DataFrame) -> DataFrame:
        has_entered_zone = is_extreme_signal() & ~F.col("rsi_signal").eqNullSafe(
            rsi_signal("previous_rsi")
        )
        return with_names(indicators_df.where(has_entered_zone), self.indexes)


class DrawdownMonitor(StreamJob):
    """Tracks each index's drawdown from its all-time peak. Bars may arrive in any order."""

    input_schema = schemas.DAILY_OHLCV

    def __init__(
        self, spark: SparkSession, folder: str, buckets: int | None = None
    ) -> None:
        super().__init__(spark, folder)
        self.status = KeyedTable(
            spark,
            f"{folder}/status",
            _DRAWDOWN_STATUS_SCHEMA,
            ("index_id",),
            partition_by_hash("index_id", buckets),
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        status_df = (
            stream_df.groupBy("index_id")
            .agg(
                F.max("date").alias("last_date"),
                F.max_by("close", "date").alias("close"),
                F.min_by("date", F.struct(F.negative("close"), "date")).alias(
                    "peak_date"
                ),
                F.max("close").alias("peak_close"),
            )
            .withColumn(
                "drawdown_pct", round_half_away(drawdown_pct("close", "peak_close"), 2)
            )
            .withColumn("is_deep", is_deep("drawdown_pct"))
        )
        return status_df.writeStream.outputMode("update").foreachBatch(self.process)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the status of each index that received a bar in this micro-batch."""
        # Repartition first: Spark cannot cache a batch that retains its aggregation's sort order.
        with cached(batch_df.repartition("index_id")) as updates_df:
            self.status.upsert(updates_df)

    def result(self) -> DataFrame:
        return self.status.read()
