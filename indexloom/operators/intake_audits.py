"""Ingestion data quality checks for series names, landed files, landed bars and vendor deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indexloom.functions.dates import is_weekday
from indexloom.functions.names import (
    file_name_from_key,
    key_of_file,
    key_of_name,
    name_of_key,
)
from indexloom.functions.numeric import finite
from indexloom.operators.cleaning import clean_bars
from indexloom.operators.indicators import WARM_UP_ROWS
from indexloom.operators.skew import salted_join
from indexloom.schemas import BAR_VALUE_COLUMNS, PRICE_COLUMNS


def audit_series_keys(universe: DataFrame, metadata: DataFrame) -> DataFrame:
    """Check each index name for file key round-tripping, key or ticker collisions, and metadata."""
    keyed = universe.withColumn("file_key", key_of_name("index_name"))
    key_counts = keyed.groupBy("file_key").agg(F.count("*").alias("names_on_key"))
    ticker_counts = keyed.groupBy("ticker").agg(F.count("*").alias("names_on_ticker"))
    audit = salted_join(
        keyed,
        _with_metadata_flag(key_counts, metadata),
        "file_key",
        spread_by=["index_name"],
    )
    loaded_name = name_of_key("file_key")
    return salted_join(audit, ticker_counts, "ticker", spread_by=["index_name"]).select(
        "index_name",
        "file_key",
        loaded_name.alias("loaded_name"),
        (loaded_name == F.col("index_name")).alias("round_trips"),
        "names_on_key",
        "names_on_ticker",
        "has_metadata",
    )


def audit_landed_files(lines: DataFrame, metadata: DataFrame) -> DataFrame:
    """Report each landed file's load status (accepted, rejected or ignored) and index name."""
    line_counts = lines.groupBy("file_name").agg(F.count("*").alias("line_count"))
    # Join on the file name to avoid skew from ignored files, which all have a null file key.
    expected_files = metadata.select(
        file_name_from_key("file_key").alias("file_name"),
        F.lit("accepted").alias("status"),
        "country",
        "category",
    )
    file_key = key_of_file("file_name")
    unmatched_status = F.when(file_key.isNull(), "ignored").otherwise("rejected")
    return line_counts.join(expected_files, "file_name", "left").select(
        "file_name",
        F.coalesce("status", unmatched_status).alias("status"),
        "line_count",
        file_key.alias("file_key"),
        name_of_key(file_key).alias("index_name"),
        "country",
        "category",
    )


def count_rows_by_stage(landed: DataFrame, metadata: DataFrame) -> DataFrame:
    """Count each series' raw rows and those left after cleaning, warm-up and the metadata check."""
    raw_counts = landed.groupBy("index_name").agg(F.count("*").alias("raw"))
    clean_counts = (
        clean_bars(landed)
        .groupBy("index_name")
        .agg(F.count("*").alias("clean"), F.count("close").alias("closes"))
    )
    stage_counts = (
        raw_counts.join(clean_counts, "index_name", "left")
        .fillna(0)
        .withColumn("features", F.greatest(F.col("closes") - WARM_UP_ROWS, F.lit(0)))
        .withColumn("file_key", key_of_name("index_name"))
    )
    return (
        _with_metadata_flag(stage_counts, metadata)
        .withColumn(
            "loaded", F.when(F.col("has_metadata"), F.col("features")).otherwise(0)
        )
        .unpivot(
            "index_name", ["raw", "clean", "features", "loaded"], "stage", "row_count"
        )
    )


def find_duplicate_dates(landed: DataFrame) -> DataFrame:
    """Find duplicate dates in each series. A ``version_count`` of 1 means identical values."""
    versions = (
        landed.where(F.isnotnull("date"))
        .groupBy(
            "index_name",
            "date",
            *[finite(column).alias(column) for column in BAR_VALUE_COLUMNS]
        )
        .agg(F.count("*").alias("copies"), F.max("row_id").alias("row_id"))
    )
    date_stats = versions.groupBy("index_name", "date").agg(
        F.sum("copies").alias("row_count"),
        F.count("*").alias("version_count"),
        F.max("row_id").alias("kept_row_id"),
        (F.max("close") - F.min("close")).alias("close_spread"),
    )
    return date_stats.where(F.col("row_count") > 1)


def build_bar_quality_report(deliveries: DataFrame) -> DataFrame:
    """Count the deliveries per ticker and how many fail each data quality check."""
    null_price_count = sum(F.isnull(column).cast("int") for column in PRICE_COLUMNS)
    volume = F.col("volume")
    violations = {
        "undated": F.isnull("date"),
        "weekend": ~is_weekday(),
        "empty_bars": null_price_count == len(PRICE_COLUMNS),
        "incomplete": null_price_count.between(1, len(PRICE_COLUMNS) - 1),
        "bad_range": (F.col("high") < F.greatest(*PRICE_COLUMNS))
        | (F.col("low") > F.least(*PRICE_COLUMNS)),
        "nonpositive": F.least(*PRICE_COLUMNS) <= 0,
        "bad_volume": volume.isNull() | (volume < 0) | (volume != F.rint(volume)),
    }
    return (
        deliveries.where(F.isnotnull("ticker"))
        .withColumns({column: finite(column) for column in BAR_VALUE_COLUMNS})
        .select(
            "delivery_id",
            "ticker",
            *[condition.alias(name) for name, condition in violations.items()]
        )
        .distinct()
        .groupBy("ticker")
        .agg(
            F.count("*").alias("deliveries"),
            *[F.count_if(name).alias(name) for name in violations]
        )
    )


def _with_metadata_flag(df: DataFrame, metadata: DataFrame) -> DataFrame:
    metadata_keys = metadata.select("file_key", F.lit(True).alias("has_metadata"))
    return df.join(metadata_keys, "file_key", "left").fillna(False, ["has_metadata"])
