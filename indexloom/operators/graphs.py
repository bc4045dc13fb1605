"""Connected components and spanning forests for edge tables with endpoints ``a`` and ``b``."""

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indexloom.operators.skew import has_hot_keys, salted_join
from indexloom.runtime import materialize_as_parquet

EDGES_PER_TASK = 500_000


def find_component_roots(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    Each task first reduces about ``edges_per_task`` edges to star graphs. While stars from different
    tasks share nodes, every node takes its smallest neighbour as parent and the resulting trees are
    contracted. Two such passes at least halve the number of nodes that still have an edge.

    ``edges`` is read twice, so it should be materialized.
    """
    edges, roots = edges.select("a", "b"), None
    while True:
        num_partitions = max(1, math.ceil(edges.count() / edges_per_task))
        stars = materialize_as_parquet(
            _reduce_to_stars(edges.coalesce(num_partitions), edges_per_task)
        )
        has_converged = _are_stars_disjoint(stars)
        parents = stars.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("root"))
        parents = parents if has_converged else _compress_paths(parents)
        roots = (
            parents
            if roots is None
            else materialize_as_parquet(
                parents.unionByName(_relabel_nodes(roots, "root", parents))
            )
        )
        if has_converged:
            return roots
        edges = materialize_as_parquet(_contract_edges(stars, parents).distinct())


def build_spanning_forest(
    edges: DataFrame,
    weight_column: str,
    group_column: str,
    edges_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Build the maximum spanning forest of each group; ties go to the smaller ``a``, then ``b``.

    Groups must not share nodes. While any group has more than ``edges_per_task`` edges, the
    heaviest edge of every component is selected and contracted (Boruvka's algorithm), which at
    least halves the component count. Each group's remaining edges are then processed in one task.
    """
    sort_key = F.struct(
        F.negative(weight_column).alias("cost"), "a", "b", group_column
    ).alias("edge")
    edges = materialize_as_parquet(edges.select(group_column, "a", "b", sort_key))
    forest_parts = []
    while has_hot_keys(edges, [group_column], edges_per_task):
        best_edges = materialize_as_parquet(
            edges.withColumn("node", F.explode(F.array("a", "b")))
            .groupBy("node")
            .agg(F.min(F.struct("edge", "a", "b")).alias("best"))
            .select("best.*")
            .distinct()
        )
        forest_parts.append(best_edges.select("edge"))
        contracted = _contract_edges(
            edges, find_component_roots(best_edges, edges_per_task)
        )
        edges = materialize_as_parquet(
            contracted.groupBy(group_column, "a", "b").agg(F.min("edge").alias("edge"))
        )

    def select_forest_edges(group: pa.Table) -> pa.Table:
        cost, a, b, _ = group["edge"].flatten()
        sorted_edges = group.take(
            np.lexsort([b.to_numpy(), a.to_numpy(), cost.to_numpy()])
        )
        return sorted_edges.take(
            find_forest_edge_positions(
                sorted_edges["a"].to_numpy(), sorted_edges["b"].to_numpy()
            )
        )

    forest_parts.append(
        edges.groupBy(group_column)
        .applyInArrow(select_forest_edges, edges.schema)
        .select("edge")
    )
    return reduce(DataFrame.unionByName, forest_parts).select(
        f"edge.{group_column}",
        "edge.a",
        "edge.b",
        F.negative("edge.cost").alias(weight_column),
    )


def find_forest_edge_positions(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the positions of edges that form no cycle with earlier ones, given best-first input."""
    return _build_local_forest(a, b).positions


class _Forest(NamedTuple):
    positions: np.ndarray
    nodes: np.ndarray
    trees: np.ndarray


def _build_local_forest(a: np.ndarray, b: np.ndarray) -> _Forest:
    """Build a spanning forest in memory: edge positions, sorted nodes and each node's tree id."""
    nodes, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = np.split(endpoints, 2)
    positions = np.arange(len(a))
    is_forest_edge = np.zeros(len(a), bool)
    tree_ids = node_indices = np.arange(len(nodes))
    while (is_crossing := tree_ids[a] != tree_ids[b]).any():
        a = a[is_crossing]
        b = b[is_crossing]
        positions = positions[is_crossing]
        best_edge_by_tree = np.full(len(nodes), len(a))
        for endpoint in (a, b):
            np.minimum.at(best_edge_by_tree, tree_ids[endpoint], np.arange(len(a)))
        active_trees = np.flatnonzero(best_edge_by_tree < len(a))
        best_edges = best_edge_by_tree[active_trees]
        is_forest_edge[positions[best_edges]] = True

        parent = node_indices.copy()
        parent[active_trees] = (
            tree_ids[a[best_edges]] + tree_ids[b[best_edges]] - active_trees
        )
        # When two trees point to each other, break the cycle by making the smaller id the root.
        parent = np.where(
            parent[parent] == node_indices, np.minimum(parent, node_indices), parent
        )
        while (parent[parent] != parent).any():
            parent = parent[parent]
        tree_ids = parent[tree_ids]
    return _Forest(np.flatnonzero(is_forest_edge), nodes, tree_ids)


def _reduce_to_stars(edges: DataFrame, chunk_size: int) -> DataFrame:
    """Reduce each chunk of edges to one star graph per component, rooted at its smallest node."""

    def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= chunk_size:
                yield pa.Table.from_batches(buffer)
                buffer = []
        if buffer:
            yield pa.Table.from_batches(buffer)

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            _, nodes, tree_ids = _build_local_forest(
                chunk["a"].to_numpy(), chunk["b"].to_numpy()
            )
            _, root_positions, tree_indices = np.unique(
                tree_ids, return_index=True, return_inverse=True
            )
            roots = nodes[root_positions[tree_indices]]
            yield pa.record_batch({"a": roots, "b": nodes}).filter(roots != nodes)

    return edges.mapInArrow(reduce_partition, "a bigint, b bigint")


def _are_stars_disjoint(stars: DataFrame) -> bool:
    """Return whether every leaf node appears in exactly one edge."""
    endpoints = stars.select(F.posexplode(F.array("a", "b")).alias("is_tip", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_tip").alias("is_tip"), F.count("*").alias("edges")
    )
    return degrees.where("is_tip = 1 AND edges > 1").isEmpty()


def _relabel_nodes(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their roots, salting the join to handle hot keys."""
    lookup = roots.select(F.col("node").alias(column), F.col("root").alias("_root"))
    joined = salted_join(df, lookup, column, spread_by=df.columns, how="left")
    return joined.withColumn(column, F.coalesce("_root", column)).select(*df.columns)


def _contract_edges(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Replace endpoints with their roots, drop self-loops and put the smaller root in ``a``."""
    relabelled = _relabel_nodes(_relabel_nodes(edges, "a", roots), "b", roots).where(
        F.col("a") != F.col("b")
    )
    return relabelled.withColumns({"a": F.least("a", "b"), "b": F.greatest("a", "b")})


def _compress_paths(parents: DataFrame) -> DataFrame:
    """Point every node at its root by pointer jumping, doubling the distance covered each pass."""
    parents = materialize_as_parquet(parents)
    while (
        not parents.select("root")
        .distinct()
        .intersect(parents.select("node"))
        .isEmpty()
    ):
        parents = materialize_as_parquet(_relabel_nodes(parents, "root", parents))
    return parents
