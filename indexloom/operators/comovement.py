"""Correlation graph analysis: index clusters and per-country maximum spanning forests."""

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indexloom.functions.dates import period_start
from indexloom.operators.correlation import BLOCK_SERIES, Pairs, correlate
from indexloom.operators.dimension import with_country
from indexloom.operators.graphs import (
    EDGES_PER_TASK,
    find_component_roots,
    find_forest_edge_positions,
    build_spanning_forest,
)
from indexloom.operators.indicators import with_returns
from indexloom.operators.packing import pack_series
from indexloom.operators.skew import salted_join
from indexloom.runtime import materialize

STRONG_CORRELATION_THRESHOLD = 0.9
# Maximum number of dates that the output of ``trailing_year_returns`` can span.
YEAR_DAYS = 366
_PAIR_COLUMNS = {"a": "index_id_a", "b": "index_id_b"}


def trailing_year_returns(
    prices: DataFrame, as_of: dt.date | None, min_days: int = 200
) -> DataFrame:
    """Pack and materialize each index's daily returns for the year ending on ``as_of``.

    Indexes with fewer than ``min_days`` returns are dropped. Only the last close before that year
    is needed, so earlier rows are aggregated into one before the shuffle, as are duplicates.
    """
    end_date = F.lit(as_of).cast("date")
    baseline_date = F.date_sub(period_start(F.lit("1Y"), end_date), 1)
    closes = (
        prices.where(F.col("date") <= end_date)
        .groupBy("index_id", F.greatest("date", baseline_date).alias("date"))
        .agg(F.max_by("close", "date").alias("close"))
    )
    returns = with_returns(closes).where(F.isnotnull("daily_return"))
    return materialize(pack_series(returns).where(F.size("days") >= min_days))


def find_correlated_pairs(
    packed_returns: DataFrame, threshold: float = STRONG_CORRELATION_THRESHOLD
) -> DataFrame:
    """Find pairs in the ``trailing_year_returns`` output with correlation >= ``threshold``."""

    def filter_by_threshold(pairs: Pairs) -> Pairs:
        return pairs.take(pairs.correlation >= threshold)

    return correlate(
        packed_returns, "index_id", keep=filter_by_threshold
    ).withColumnsRenamed(_PAIR_COLUMNS)


def correlation_clusters(indexes: DataFrame, pairs: DataFrame) -> DataFrame:
    """Cluster indexes into the connected components of the graph defined by ``pairs``.

    The cluster id is the smallest member id, and an unpaired index forms its own cluster. Pairs
    come from ``find_correlated_pairs``, or ``lockstep_pairs`` for a universe too large for that.
    """
    edges = materialize(pairs.select(*_PAIR_COLUMNS.values()).toDF(*_PAIR_COLUMNS))
    degrees = (
        edges.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").count()
    )
    members = materialize(
        indexes.select(F.col("index_id").alias("node"))
        .join(find_component_roots(edges), "node", "left")
        .join(degrees, "node", "left")
        .select(
            F.col("node").alias("index_id"),
            F.coalesce("root", "node").alias("cluster_id"),
            F.coalesce("count", F.lit(0)).alias("link_count"),
        )
    )
    cluster_sizes = members.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_size")
    )
    return salted_join(
        members, cluster_sizes, "cluster_id", spread_by=["index_id"]
    ).select("index_id", "cluster_id", "cluster_size", "link_count")


def country_spanning_forests(
    returns: DataFrame,
    indexes: DataFrame,
    min_days: int = 60,
    block_series: int = BLOCK_SERIES,
    edges_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Build the maximum spanning forest of each country's indexes, weighted by correlation.

    An edge that creates a cycle within its tile also creates one in the country's full graph, so
    each tile emits only its local forest: about one row per series instead of one per pair.
    """

    def select_forest_edges(pairs: Pairs) -> Pairs:
        tile_edges = pairs.measured(min_days).rounded(4)
        sorted_edges = tile_edges.take(
            np.lexsort([tile_edges.b, tile_edges.a, -tile_edges.correlation])
        )
        return sorted_edges.take(
            find_forest_edge_positions(sorted_edges.a, sorted_edges.b)
        )

    edges = correlate(
        materialize(with_country(pack_series(returns), indexes)),
        "index_id",
        within="country",
        keep=select_forest_edges,
        block_series=block_series,
    )
    forest = build_spanning_forest(edges, "correlation", "country", edges_per_task)
    return forest.select("a", "b", "country", "correlation").withColumnsRenamed(
        _PAIR_COLUMNS
    )
