"""Approximate aggregations using mergeable sketches, whose size does not grow with the data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indexloom.functions.dates import month_label, month_start
from indexloom.operators.vendor import is_addressed


def estimate_yearly_return_quantiles(
    returns: DataFrame,
    percentiles: Sequence[int] = (1, 5, 50, 95, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate quantiles of each year's pooled returns, with relative rank error up to ``1 / accuracy``."""
    quantiles = F.approx_percentile(
        "daily_return", [p / 100 for p in percentiles], accuracy
    )
    return (
        returns.where(F.isnotnull("daily_return"))
        .groupBy(F.year("date").alias("year"))
        .agg(F.count("*").alias("return_count"), quantiles.alias("quantiles"))
        .select("*", F.posexplode("quantiles").alias("position", "return_quantile"))
        .withColumn("percent", F.lit(list(percentiles))[F.col("position")])
        .select("year", "percent", "return_count", "return_quantile")
    )


def estimate_feed_coverage(deliveries: DataFrame, precision: int = 14) -> DataFrame:
    """Count deliveries and estimate distinct tickers and bars per month, per year and overall.

    HyperLogLog sketches are built once per month and merged for the yearly and overall estimates.
    Each has ``2**precision`` registers, which by default gives a standard error below one percent.
    """
    monthly_sketches = (
        deliveries.where(is_addressed())
        .groupBy(month_start().alias("month"))
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg(F.xxhash64("ticker"), precision).alias("tickers"),
            F.hll_sketch_agg(F.xxhash64("ticker", "date"), precision).alias("bars"),
        )
    )
    month = month_label("month")
    period_labels = F.array(month, F.substring_index(month, "-", 1), F.lit("all"))
    return (
        monthly_sketches.withColumn("span", F.explode(period_labels))
        .groupBy("span")
        .agg(
            F.sum("rows").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("tickers")).alias("ticker_count"),
            F.hll_sketch_estimate(F.hll_union_agg("bars")).alias("bar_count"),
        )
    )
