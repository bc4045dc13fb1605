"""Sorting, and exact ranks and medians over groups too large for one window partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from indexloom.functions import ColumnOrName
from indexloom.runtime import materialize


def sort_without_recompute(df: DataFrame, *sort_cols: ColumnOrName) -> DataFrame:
    """Sort an expensive DataFrame without computing it twice.

    ``orderBy`` reads its input twice, first to sample range boundaries. Repartitioning beforehand
    lets both passes read shuffle output instead of recomputing the upstream windows.
    """
    # Exclude doubles: a retried task could differ in the last bit and send a row to another partition.
    partition_cols = [name for name, dtype in df.dtypes if dtype != "double"]
    return df.repartition(*partition_cols).orderBy(*sort_cols)


def with_range_slices(df: DataFrame, *sort_cols: ColumnOrName) -> DataFrame:
    """Range-partition the rows evenly by ``sort_cols`` and add the partition ID as ``slice``.

    The boundaries are sampled, so the result is materialized to keep them stable across retries.
    """
    return materialize(
        sort_without_recompute(df, *sort_cols).withColumn(
            "slice", F.spark_partition_id()
        )
    )


def with_rank(
    df: DataFrame,
    output_col: str,
    value_col: str,
    *,
    spread_by: str,
    within: Sequence[str] = (),
    descending: bool = True,
) -> DataFrame:
    """Add the rank of the non-null ``value_col`` in its group. Ties share a rank and leave a gap.

    Rows are ranked within sorted slices, then offset by the row count of the preceding slices.
    Large ties are split across slices by ``spread_by`` and keep their rank from the first slice.
    Nulls in ``within`` form a separate group.
    """
    sort_order = F.desc(value_col) if descending else F.asc(value_col)
    grouped = df.withColumn("_group", F.struct(*within) if within else F.lit(0))
    slice_key = ["_group", "slice"]
    local_ranks = with_range_slices(grouped, *within, sort_order, spread_by).withColumn(
        "_rank", F.rank().over(Window.partitionBy(*slice_key).orderBy(sort_order))
    )

    group_window = Window.partitionBy("_group").orderBy("slice")
    tie_window = Window.partitionBy("_group", "tail")
    slice_boundaries = (
        local_ranks.groupBy(*slice_key)
        .agg(
            F.count("*").alias("size"),
            F.max_by(value_col, "_rank").alias("tail"),
            F.max("_rank").alias("tail_rank"),
        )
        .withColumn("_before", F.sum("size").over(group_window) - F.col("size"))
        .withColumn(
            "tail_rank", F.min(F.col("_before") + F.col("tail_rank")).over(tie_window)
        )
        .select(
            *slice_key,
            "_before",
            F.lag("tail").over(group_window).alias("_open_tie"),
            F.lag("tail_rank").over(group_window).alias("_tie_rank"),
        )
    )
    global_rank = F.when(
        F.col(value_col) == F.col("_open_tie"), F.col("_tie_rank")
    ).otherwise(F.col("_before") + F.col("_rank"))
    return local_ranks.join(slice_boundaries, slice_key).select(
        *df.columns, global_rank.alias(output_col)
    )


def compute_daily_median(
    df: DataFrame, value_col: str, output_col: str, accuracy: int = 10_000
) -> DataFrame:
    """Compute the exact median of ``value_col`` per ``date``, ignoring nulls.

    Spark's ``median`` collects a whole group in one task. Here a quantile sketch first bounds the
    median; values outside the bounds are only counted, and only the few distinct values within them
    are sorted. ``accuracy`` controls how tight the bounds are and does not affect the result.
    """
    values = df.select("date", F.col(value_col).alias("value")).dropna()
    accuracy = max(accuracy, 8)
    margin = 4 / accuracy
    bounds = F.approx_percentile("value", [0.5 - margin, 0.5 + margin], accuracy)
    daily_bounds = values.groupBy("date").agg(
        bounds[0].alias("low"), bounds[1].alias("high")
    )
    clamped = F.least(F.greatest("value", "low"), "high")
    # Safe to broadcast: the table has only one row per date.
    value_groups = values.join(F.broadcast(daily_bounds), "date").groupBy(
        "date", clamped.alias("value")
    )

    date_window = Window.partitionBy("date")
    cumulative = value_groups.count().select(
        "date",
        "value",
        (
            2 * F.sum("count").over(date_window.orderBy("value"))
            - F.sum("count").over(date_window)
        ).alias("lead"),
    )
    lower_median = F.min(F.when(F.col("lead") >= 0, F.col("value")))
    upper_median = F.min(F.when(F.col("lead") > 0, F.col("value")))
    return cumulative.groupBy("date").agg(
        ((lower_median + upper_median) / 2).alias(output_col)
    )
