"""Wide-format datasets for three dashboard charts, computed for all saved views at once.

Columns vary by view, so each grid row stores its ``column_labels`` and ``cells`` as arrays.
All functions take full histories and the output of ``slicers.resolve_view_selections``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indexloom.functions.numeric import round_half_away
from indexloom.operators.charts import (
    MONTHLY_RETURN_METHODS,
    close_performance,
    correlation_matrix,
)
from indexloom.operators.slicers import expand_by_view

MONTH_LABELS = [f"{month:02}" for month in range(1, 13)]


def close_grid(prices: DataFrame, selections: DataFrame) -> DataFrame:
    """Pivot closes to one row per date and one column per index, with names in byte order."""
    cells = F.sort_array(F.collect_list(F.struct("index_name", "close"))).alias("cells")
    return (
        close_performance(prices, selections)
        .groupBy("view_id", F.col("date").cast("string").alias("row_label"))
        .agg(cells)
        .select("view_id", "row_label", "cells.index_name", "cells.close")
        .toDF("view_id", "row_label", "column_labels", "cells")
    )


def correlation_grid(returns: DataFrame, selections: DataFrame) -> DataFrame:
    """Pivot correlations to one row and one column per index, rounded to four decimal places.

    Each view's full matrix is collected into one row, whose size is bounded by its index count.
    """
    matrix_rows = (
        correlation_matrix(returns, selections)
        .groupBy("view_id", F.col("index_a").alias("row_label"))
        .agg(_collect_label_map(F.col("index_b"), round_half_away("correlation", 4)))
    )
    return _order_cells_by_label(
        matrix_rows.groupBy("view_id")
        .agg(F.collect_list(F.struct("row_label", "by_label")).alias("rows"))
        .select(
            "view_id",
            F.sort_array("rows.row_label").alias("column_labels"),
            F.inline("rows"),
        )
    )


def monthly_return_grid(returns: DataFrame, selections: DataFrame) -> DataFrame:
    """Average compounded returns across indexes, with one row per year and one column per month."""
    monthly_returns = (
        expand_by_view(returns, selections)
        .groupBy("view_id", "index_id", F.trunc("date", "month").alias("month"))
        .agg(MONTHLY_RETURN_METHODS["compound"]().alias("growth"))
        .groupBy("view_id", "month")
        .agg(round_half_away(F.avg("growth"), 6).alias("growth"))
    )
    grouped_by_year = monthly_returns.groupBy(
        "view_id", F.format_string("%04d", F.year("month")).alias("row_label")
    )
    yearly_rows = grouped_by_year.agg(
        _collect_label_map(F.format_string("%02d", F.month("month")), F.col("growth"))
    )
    return _order_cells_by_label(
        yearly_rows.withColumn("column_labels", F.lit(MONTH_LABELS))
    )


def _collect_label_map(label: Column, value: Column) -> Column:
    return F.map_from_entries(F.collect_list(F.struct(label, value))).alias("by_label")


def _order_cells_by_label(df: DataFrame) -> DataFrame:
    cells = F.transform("column_labels", lambda label: F.col("by_label")[label])
    return df.select("view_id", "row_label", "column_labels", cells.alias("cells"))
