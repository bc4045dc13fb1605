"""Read input tables from a directory where each is stored as ``<name>.parquet``."""

import datetime as dt
from dataclasses import dataclass
from functools import cached_property, lru_cache

from pyspark.sql import DataFrame, SparkSession

from indexloom import schemas
from indexloom.operators.cleaning import with_finite_indicators, deduplicate_fact
from indexloom.operators.skew import has_hot_keys
from indexloom.operators.slicers import latest_date
from indexloom.sources import files


@dataclass(frozen=True)
class Inputs:
    """Lazily loads each input table with its declared schema."""

    spark: SparkSession
    folder: str

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")

    def _is_flooded(self, fact_table: str) -> bool:
        path = f"{self.folder}/{fact_table}.parquet"
        return _has_hot_index(
            self.spark, path, files.get_modification_time(self.spark, path)
        )

    @cached_property
    def vendor_bars(self) -> DataFrame:
        """All vendor deliveries, including duplicates and corrections."""
        return self._read("vendor_bars", schemas.VENDOR_DELIVERY)

    @cached_property
    def universe(self) -> DataFrame:
        """The names and tickers of the series to ingest."""
        return self._read("universe", schemas.UNIVERSE)

    @cached_property
    def series_metadata(self) -> DataFrame:
        """The file keys that the warehouse accepts, with country and category."""
        return self._read("series_metadata", schemas.SERIES_METADATA)

    @cached_property
    def csv_lines(self) -> DataFrame:
        """Archived raw CSV files, one row per line."""
        return self._read("csv_lines", schemas.CSV_LINES)

    @cached_property
    def raw_bars(self) -> DataFrame:
        """A landed batch of bars with typed columns and index names, before cleaning."""
        return self._read("raw_bars", schemas.LANDED_BARS)

    @cached_property
    def dashboard_views(self) -> DataFrame:
        """The saved dashboard slicer settings."""
        return self._read("dashboard_views", schemas.DASHBOARD_VIEWS)

    @cached_property
    def index_dim(self) -> DataFrame:
        """The dimension table of registered indexes."""
        return self._read("index_dim", schemas.INDEX_DIM)

    @cached_property
    def daily_ohlcv(self) -> DataFrame:
        """The stored price fact table, which may contain duplicates from rerun loads."""
        return self._read("daily_ohlcv", schemas.DAILY_OHLCV)

    @cached_property
    def prices(self) -> DataFrame:
        """The price fact table, deduplicated by index and date."""
        return deduplicate_fact(self.daily_ohlcv, self._is_flooded("daily_ohlcv"))

    @cached_property
    def technical_indicators(self) -> DataFrame:
        """The stored indicator fact table; may contain duplicates or be out of sync with prices."""
        return self._read("technical_indicators", schemas.TECHNICAL_INDICATORS)

    @cached_property
    def indicators(self) -> DataFrame:
        """The indicator fact table, deduplicated by index and date; non-finite values are null."""
        df = deduplicate_fact(
            self.technical_indicators, self._is_flooded("technical_indicators")
        )
        return with_finite_indicators(df)

    @cached_property
    def latest_date(self) -> dt.date | None:
        """The latest date in the price fact table."""
        return latest_date(self.daily_ohlcv)


@lru_cache(maxsize=32)
def _has_hot_index(spark: SparkSession, path: str, modified_at: int) -> bool:
    """Return whether a fact table is skewed on ``index_id``.

    Cached per session, path and modification time. Affects only the query plan, never the results.
    """
    return has_hot_keys(
        spark.read.schema("index_id bigint").parquet(path), ["index_id"]
    )
