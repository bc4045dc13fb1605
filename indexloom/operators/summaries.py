"""Price history aggregations: resampled bars and a per-index snapshot for screening."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

GRAINS = ("week", "month", "year")
_DAYS_IN_52_WEEKS = 364


def resample(prices: DataFrame, grains: Sequence[str] = GRAINS) -> DataFrame:
    """Roll daily bars up to each grain. Weeks start on Monday.

    Volume is null only when the sum overflows a 64-bit integer.
    ``warehouse_audits.volume_overflows`` lists those periods with their actual totals.
    """
    return _group_by_period(prices, grains).agg(
        F.min_by("open", F.when(F.isnotnull("open"), F.col("date"))).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "date").alias("close"),
        _sum_volume_as_decimal().try_cast("bigint").alias("volume"),
        F.count("*").alias("day_count"),
    )


def compute_period_volumes(
    prices: DataFrame, grains: Sequence[str] = GRAINS
) -> DataFrame:
    """Sum the volume for each ``resample`` period, using decimals to avoid overflow."""
    return _group_by_period(prices, grains).agg(
        _sum_volume_as_decimal().alias("volume")
    )


def build_latest_snapshot(
    daily_metrics: DataFrame, indexes: DataFrame, as_of: dt.date | None
) -> DataFrame:
    """Return each registered index's latest close, return and RSI, 52-week range and staleness."""
    last_date = F.max("date").over(Window.partitionBy("index_id"))
    trailing_year = daily_metrics.withColumn("last_date", last_date).where(
        F.datediff("last_date", "date") < _DAYS_IN_52_WEEKS
    )
    latest = trailing_year.groupBy("index_id", "last_date").agg(
        *[
            F.max_by(name, "date").alias(name)
            for name in ("close", "daily_return", "rsi")
        ],
        F.max("close").alias("high_52w"),
        F.min("close").alias("low_52w"),
    )
    return (
        indexes.select("index_id", "index_name")
        .join(latest, "index_id", "left")
        .drop("index_id")
        .withColumn("days_behind", F.datediff(F.lit(as_of).cast("date"), "last_date"))
    )


def _group_by_period(prices: DataFrame, grains: Sequence[str]) -> GroupedData:
    periods = [
        F.struct(
            F.lit(grain).alias("grain"), F.trunc("date", grain).alias("period_start")
        )
        for grain in grains
    ]
    exploded = prices.select("*", F.inline(F.array(*periods)))
    return exploded.groupBy("index_id", "grain", "period_start")


def _sum_volume_as_decimal() -> Column:
    return F.sum(F.col("volume").cast("decimal(20, 0)"))
