"""Two-phase aggregation of return statistics: per index, then pooled over any set of indexes.

Pre-aggregating to one row per index keeps the daily rows out of the second shuffle, which can be
skewed because a single country, period or view may cover most of the table.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def return_moments() -> list[Column]:
    """Build the aggregate expressions that summarise ``daily_return`` for one index."""
    count = F.count("daily_return")
    min_return = F.min("daily_return")
    max_return = F.max("daily_return")
    # Floating-point error from merging partial means would give constant returns non-zero variance.
    is_constant = min_return == max_return
    return [
        count.alias("return_count"),
        min_return.alias("worst_return"),
        F.when(is_constant, min_return)
        .otherwise(F.avg("daily_return"))
        .alias("return_mean"),
        F.when(is_constant, 0.0)
        .otherwise(F.var_pop("daily_return") * count)
        .alias("scatter"),
    ]


def pooled_mean() -> Column:
    """Aggregate ``return_moments`` rows into the mean of all underlying returns."""
    return F.try_divide(
        F.sum(F.col("return_mean") * F.col("return_count")), F.sum("return_count")
    )


def pooled_stddev() -> Column:
    """Aggregate ``return_moments`` rows into the sample standard deviation of all returns."""
    mean = F.col("return_mean")
    count = F.col("return_count")
    ss_between = F.sum(mean * mean * count) - F.sum(mean * count) * pooled_mean()
    ss_between = F.when(
        F.min(mean) < F.max(mean), F.greatest(ss_between, F.lit(0.0))
    ).otherwise(0.0)
    return F.sqrt(F.try_divide(F.sum("scatter") + ss_between, F.sum(count) - 1))
