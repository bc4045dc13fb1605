"""Comparisons across indexes: breadth, composites, beta, yearly ranks and risk by segment."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from indexloom.functions.moments import pooled_stddev, pooled_mean, return_moments
from indexloom.functions.numeric import relative_change, round_half_away
from indexloom.functions.windows import (
    date_ordered_window,
    preceding_window,
    expanding_window,
)
from indexloom.operators.dimension import with_country, with_names
from indexloom.operators.ordering import compute_daily_median, with_rank
from indexloom.operators.rolling import with_rolling_covariances
from indexloom.runtime import materialize


def compute_market_breadth(returns: DataFrame) -> DataFrame:
    """Compute advancer, decliner and record-high counts and the exact median return per date."""
    close = F.col("close")
    previous_close = F.lag("close").over(date_ordered_window())
    flags = {
        "advancers": close > previous_close,
        "decliners": close < previous_close,
        "record_highs": close > F.max("close").over(preceding_window()),
    }
    flagged = materialize(
        returns.withColumns(flags).select("date", "daily_return", *flags)
    )
    counts = flagged.groupBy("date").agg(
        F.count("*").alias("index_count"),
        *[F.count_if(name).alias(name) for name in flags]
    )
    return counts.join(
        compute_daily_median(flagged, "daily_return", "median_return"), "date", "left"
    )


def compute_country_composites(
    returns: DataFrame, indexes: DataFrame, base: float = 100.0
) -> DataFrame:
    """Compute each country's equal-weighted daily return and its level compounded from ``base``."""
    cumulative_growth = F.product(1 + F.col("composite_return")).over(
        expanding_window("country")
    )
    return (
        with_country(returns.where(F.isnotnull("daily_return")), indexes)
        .groupBy("country", "date")
        .agg(
            F.count("*").alias("member_count"),
            F.avg("daily_return").alias("composite_return"),
        )
        .withColumn("composite_level", base * cumulative_growth)
    )


def compute_rolling_market_beta(returns: DataFrame, window_size: int = 60) -> DataFrame:
    """Compute rolling beta and correlation against the mean return of all indexes (full windows only)."""
    returns = materialize(returns.select("index_id", "date", "daily_return"))
    market_returns = returns.groupBy("date").agg(F.avg("daily_return").alias("market"))
    column_pairs = {
        "covariance": ("daily_return", "market"),
        "own_variance": ("daily_return", "daily_return"),
        "market_variance": ("market", "market"),
    }
    # Safe to broadcast: the table has only one row per date.
    moments = with_rolling_covariances(
        returns.join(F.broadcast(market_returns), "date"), column_pairs, window_size
    )
    stddev_product = F.sqrt(F.col("own_variance") * F.col("market_variance"))
    return moments.where(F.isnotnull("covariance")).select(
        "index_id",
        "date",
        F.try_divide("covariance", "market_variance").alias("beta"),
        F.try_divide("covariance", stddev_product).alias("correlation"),
    )


def compute_yearly_performance(prices: DataFrame, indexes: DataFrame) -> DataFrame:
    """Compute each index's calendar-year return, ranked overall and within its category.

    The base is the last close before the year, falling back to the year's first close.
    Duplicate price rows do not affect the result.
    """
    previous_close = F.lag("last_close").over(
        Window.partitionBy("index_id").orderBy("year")
    )
    yearly_returns = (
        prices.groupBy("index_id", F.year("date").alias("year"))
        .agg(
            F.min_by("close", "date").alias("first_close"),
            F.max_by("close", "date").alias("last_close"),
        )
        .withColumn("base", F.coalesce(previous_close, "first_close"))
        .where(F.col("base") > 0)
        .withColumn(
            "year_return", round_half_away(relative_change("last_close", "base"), 6)
        )
    )
    ranked = with_names(yearly_returns, indexes, "category").select(
        "index_name", "year", "category", "year_return"
    )
    for rank_col, group_cols in (
        ("overall_rank", ["year"]),
        ("category_rank", ["year", "category"]),
    ):
        ranked = with_rank(
            ranked, rank_col, "year_return", within=group_cols, spread_by="index_name"
        )
    return ranked


def compute_risk_rollup(returns: DataFrame, indexes: DataFrame) -> DataFrame:
    """Compute pooled return statistics by country, by category, by both and overall.

    Null attributes are grouped as the empty string, and rolled-up attributes are shown as '*'.
    """
    segment_cols = ("country", "category")
    per_index = (
        returns.where(F.isnotnull("daily_return"))
        .groupBy("index_id")
        .agg(*return_moments())
    )
    grain = F.lit(["both", "country", "category", "all"])[F.grouping_id()]
    metrics = {
        "index_count": F.count("*"),
        "return_count": F.sum("return_count"),
        "avg_daily_return": pooled_mean(),
        "volatility": pooled_stddev(),
        "worst_return": F.min("worst_return"),
    }
    return (
        with_names(per_index, indexes, *segment_cols)
        .fillna("", segment_cols)
        .cube(*segment_cols)
        .agg(
            grain.alias("grain"),
            *[metric.alias(name) for name, metric in metrics.items()]
        )
        .fillna("*", segment_cols)
        .select("grain", *segment_cols, *metrics)
    )
