"""Summarise verified links for both similarity joins without materialising a row per pair."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indexloom.operators.graphs import find_component_roots, find_forest_edge_positions

# Each row is an edge between ``a`` and ``b`` or, if they are equal, that item's ``links`` count.
SUMMARY_SCHEMA = "a bigint, b bigint, links bigint"


def summarise(left: np.ndarray, right: np.ndarray, is_linked: np.ndarray) -> np.ndarray:
    """Reduce a link matrix to ``SUMMARY_SCHEMA`` rows: a spanning forest and per-item link counts.

    ``left`` and ``right`` have one row per item, holding its id and its number of copies.
    """
    rows, columns = np.nonzero(is_linked)
    edges = np.column_stack([left[rows, 0], right[columns, 0], np.zeros_like(rows)])
    if len(edges) >= len(left) + len(right):
        edges = edges[find_forest_edge_positions(edges[:, 0], edges[:, 1])]
    ids = np.concatenate([left[:, 0], right[:, 0]])
    link_counts = np.concatenate([is_linked @ right[:, 1], left[:, 1] @ is_linked])
    return np.concatenate(
        [edges, np.column_stack([ids, ids, link_counts])[link_counts > 0]]
    )


def to_record_batch(summaries: list[np.ndarray]) -> pa.RecordBatch:
    """Combine the results of ``summarise`` into one Arrow record batch."""
    a, b, links = np.concatenate([np.zeros((0, 3), np.int64), *summaries]).T
    return pa.record_batch({"a": a, "b": b, "links": links})


def with_components(
    items: DataFrame, id_column: str, summaries: DataFrame
) -> DataFrame:
    """Add ``component_id`` and ``n_links`` to deduplicated items that have a ``copies`` count."""
    roots = find_component_roots(summaries.where(F.col("a") != F.col("b")))
    link_counts = summaries.groupBy(F.col("a").alias(id_column)).agg(
        F.sum("links").alias("links")
    )
    return (
        items.join(roots.withColumnRenamed("node", id_column), id_column, "left")
        .join(link_counts, id_column, "left")
        .select(
            *items.columns,
            F.coalesce("root", id_column).alias("component_id"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
