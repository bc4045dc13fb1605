"""Streaming jobs for the live vendor feed.

Corrections can arrive weeks late and must not be dropped, so a watermark could never evict
streaming state. These jobs instead keep their state in tables partitioned by time ``grain`` and
into ``buckets`` by ticker. Each micro-batch rewrites only the affected partitions and re-aggregates
only the affected months and hours. A setting of None is derived from the size of the first batch.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from indexloom import schemas
from indexloom.functions.dates import hour_start, is_weekday, month_start
from indexloom.functions.numeric import whole_volume
from indexloom.operators.skew import salted_join
from indexloom.operators.vendor import current_bars, for_each_name, is_addressed
from indexloom.runtime import cached, materialize, run_concurrently
from indexloom.sources.partitioning import partition_by_period
from indexloom.sources.tables import KeyedTable, read_parquet
from indexloom.streaming.job import StreamJob, write_batch

_MONTHLY_BARS_SCHEMA = (
    "index_name string, month date, day_count bigint, avg_close double, last_close double, "
    "volume bigint"
)
_SEEN_DELIVERIES_SCHEMA = (
    "hour_start timestamp_ntz, delivery_id bigint, is_late boolean, is_unlisted boolean"
)
_HOURLY_ACTIVITY_SCHEMA = (
    "hour_start timestamp_ntz, deliveries bigint, late_deliveries bigint, "
    "unlisted_deliveries bigint"
)


class CurrentBars:
    """A table of the most recently received delivery for each ticker and date."""

    def __init__(
        self, spark: SparkSession, path: str, grain: str | None, buckets: int | None
    ) -> None:
        keys = ("ticker", "date")
        partitioning = partition_by_period("date", grain, "ticker", buckets)
        self.table = KeyedTable(
            spark, path, schemas.VENDOR_DELIVERY, keys, partitioning
        )

    def absorb(self, deliveries_df: DataFrame) -> list[int]:
        """Merge deliveries, keeping the latest per key, and return the affected partitions."""
        valid_df = deliveries_df.where(is_addressed())
        return self.table.merge(
            valid_df,
            lambda stored_df: current_bars(
                stored_df.union(valid_df.select(stored_df.columns))
            ),
        )


class BarUpserts(StreamJob):
    """Upserts the current bars and quarantines deliveries with a missing ticker or date."""

    input_schema = schemas.VENDOR_DELIVERY

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        grain: str | None = "month",
        buckets: int | None = None,
    ) -> None:
        super().__init__(spark, folder)
        self.bars = CurrentBars(spark, f"{folder}/current_bars", grain, buckets)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self.process)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch's valid deliveries and quarantine the rest."""
        invalid_df = batch_df.where(~is_addressed())
        run_concurrently(
            self.spark,
            lambda: self.bars.absorb(batch_df),
            lambda: write_batch(invalid_df, f"{self.folder}/quarantine", batch_id),
        )

    def result(self) -> DataFrame:
        bars_df = self.bars.table.read()
        return bars_df.select(
            "ticker", "date", "delivery_id", *schemas.VENDOR_VALUE_COLUMNS
        )

    def quarantined(self) -> DataFrame:
        """Read the quarantined deliveries."""
        return read_parquet(self.spark, f"{self.folder}/quarantine", self.input_schema)


class MonthlyBars(StreamJob):
    """Maintains monthly aggregates per listed series from current weekday bars with a close.

    A daily volume that overflows 64 bits counts as 0, and a monthly total that overflows is null.
    The ``volume_overflows`` audit reports both.
    """

    input_schema = schemas.VENDOR_DELIVERY

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        universe: DataFrame,
        grain: str | None = "month",
        buckets: int | None = None,
    ) -> None:
        if grain == "day":
            raise ValueError("A partition of monthly bars must hold whole months.")
        super().__init__(spark, folder)
        self.universe = universe
        self.bars = CurrentBars(spark, f"{folder}/current_bars", grain, buckets)
        keys = ("index_name", "month")
        partitioning = partition_by_period("month", grain, "index_name", buckets)
        self.months = KeyedTable(
            spark, f"{folder}/monthly_bars", _MONTHLY_BARS_SCHEMA, keys, partitioning
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self.process)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch and recompute its months so superseded deliveries are excluded."""
        affected_partitions = self.bars.absorb(batch_df)
        valid_df = batch_df.where(is_addressed())
        affected_months_df = valid_df.select(
            "ticker", month_start().alias("month")
        ).distinct()
        aggregates_df = (
            self.bars.table.read(affected_partitions)
            .where(is_weekday() & F.isnotnull("close"))
            .withColumn("month", month_start())
            .join(affected_months_df, affected_months_df.columns, "left_semi")
            .groupBy(*affected_months_df.columns)
            .agg(
                F.count("*").alias("day_count"),
                F.avg("close").alias("avg_close"),
                F.max_by("close", "date").alias("last_close"),
                F.try_sum(whole_volume("volume")).alias("volume"),
            )
        )
        with_empty_months_df = affected_months_df.join(
            aggregates_df, affected_months_df.columns, "left"
        )
        with cached(for_each_name(self.universe, with_empty_months_df)) as monthly_df:
            self.months.replace(
                monthly_df.select(*self.months.keys),
                monthly_df.dropna(subset="day_count"),
            )

    def result(self) -> DataFrame:
        return self.months.read()


class FeedActivity(StreamJob):
    """Counts distinct deliveries per arrival hour: total, late and unlisted."""

    input_schema = schemas.VENDOR_DELIVERY

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        universe: DataFrame,
        grain: str | None = "day",
    ) -> None:
        super().__init__(spark, folder)
        self.listed = universe.select(
            "ticker", F.lit(True).alias("is_listed")
        ).distinct()
        seen_layout = partition_by_period("hour_start", grain)
        self.seen = KeyedTable(
            spark,
            f"{folder}/seen",
            _SEEN_DELIVERIES_SCHEMA,
            ("hour_start", "delivery_id"),
            seen_layout,
        )
        yearly_layout = partition_by_period("hour_start", "year")
        self.hours = KeyedTable(
            spark,
            f"{folder}/hours",
            _HOURLY_ACTIVITY_SCHEMA,
            ("hour_start",),
            yearly_layout,
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self.process)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the hourly counts. Duplicates share an arrival time and therefore a partition."""
        arrivals_df = batch_df.select(
            hour_start("received_at").alias("hour_start"),
            "delivery_id",
            "ticker",
            (F.col("received_at").cast("date") > F.col("date")).alias("is_late"),
        )
        with cached(arrivals_df.distinct()) as deduplicated_df:
            affected_hours_df = materialize(
                deduplicated_df.select("hour_start").distinct()
            )
            joined_df = salted_join(
                deduplicated_df,
                self.listed,
                "ticker",
                spread_by=["delivery_id"],
                how="left",
            )
            self.seen.insert_missing(
                joined_df.withColumn("is_unlisted", F.isnull("is_listed"))
            )
        # Files are sorted by hour, so this lower bound lets the scan skip earlier batches' files.
        min_hour = affected_hours_df.agg(F.min("hour_start").cast("string")).first()[0]
        hourly_counts_df = (
            self.seen.read_near(affected_hours_df)
            .where(F.col("hour_start") >= F.lit(min_hour).cast("timestamp_ntz"))
            .join(affected_hours_df, "hour_start", "left_semi")
            .groupBy("hour_start")
            .agg(
                F.count("*").alias("deliveries"),
                F.count_if("is_late").alias("late_deliveries"),
                F.count_if("is_unlisted").alias("unlisted_deliveries"),
            )
        )
        with cached(hourly_counts_df):
            self.hours.upsert(hourly_counts_df)

    def result(self) -> DataFrame:
        return self.hours.read()
