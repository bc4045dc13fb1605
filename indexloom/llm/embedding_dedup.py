"""Find near-duplicate embeddings by joining on spherical-cap filters and verifying candidates.

Identical vectors are deduplicated first. The join carries only ids; a vector is shuffled to a
filter only if other vectors also match it. Large filters are verified in tiles of bounded size. A
pair that shares several filters is counted only in the first, so no pair list is materialized.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indexloom.llm import links
from indexloom.llm.arrays import Ragged, run_start_mask
from indexloom.llm.cap_filters import CapFilters, l2_normalize
from indexloom.llm.frames import save
from indexloom.operators.skew import salted_join
from indexloom.runtime import get_parallelism

MIN_COSINE = 0.98
MISS_RATE = 1e-5
BLOCK_VECTORS = 1024
NUMBERS_PER_TASK = 2_000_000
_VECTORS_PER_DECODE = 512
_TILE_KEYS = ["filter", "row_block", "column_block"]


def find_similar_vectors(
    embeddings: DataFrame,
    *,
    min_cosine: float = MIN_COSINE,
    filters: CapFilters | None = None,
    block_vectors: int = BLOCK_VECTORS,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each vector.

    Two vectors are linked if they have the same ``label`` and dimension, and their double-precision
    cosine similarity is at least ``min_cosine`` (inclusive). ``component_id`` is the smallest id in
    the connected component. There are no false positives. With the default ``filters``, the
    false-negative rate is 1 in 100,000 pairs at the threshold and far lower above it.

    A vector has no links if it is null, empty or zero, contains a null or non-finite element, or
    has no label. Rows are deduplicated by id, keeping the minimum by label and embedding. Rows with
    a null id are dropped, empty input produces an empty result, and other columns are ignored.
    """
    filters = filters or CapFilters.design(min_cosine, MISS_RATE)
    deduplicated = save(_deduplicate_by_id(embeddings))
    is_valid = F.isnotnull("digest")
    vectors = save(
        deduplicated.where(is_valid)
        .groupBy("digest", "label", "embedding")
        .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    )
    postings = save(_build_filter_postings(vectors, filters))
    summaries = save(_verify_candidates(vectors, postings, min_cosine, block_vectors))
    nodes = vectors.select("digest", "vec_id", "copies")
    components = save(links.with_components(nodes, "vec_id", summaries).drop("vec_id"))

    valid_df = deduplicated.where(is_valid)
    invalid_df = deduplicated.where(~is_valid)
    component_id = F.coalesce("component_id", "vec_id")
    return (
        salted_join(
            valid_df, components, "digest", spread_by=["vec_id"], counted_in="copies"
        )
        .unionByName(invalid_df, allowMissingColumns=True)
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            (component_id == F.col("vec_id")).alias("kept"),
        )
    )


def _deduplicate_by_id(embeddings: DataFrame) -> DataFrame:
    """Keep one row per id and add a ``digest`` of label and embedding, null for invalid vectors."""
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    is_valid = (
        F.isnotnull("label") & is_finite & F.exists("embedding", lambda x: x != 0)
    )
    digest = F.unhex(F.sha1(F.to_json(F.struct("label", "embedding"))))
    return (
        embeddings.where(F.isnotnull("vec_id"))
        .groupBy(F.col("vec_id").cast("bigint").alias("vec_id"))
        .agg(F.min(F.struct("label", "embedding")).alias("first"))
        .select("vec_id", "first.*")
        .withColumn("digest", F.when(is_valid, digest))
    )


def _build_filter_postings(vectors: DataFrame, filters: CapFilters) -> DataFrame:
    """Return (``vec_id``, ``filter``) postings, with each filter scoped by label and dimension."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            embeddings = Ragged.of(batch["embedding"])
            keys = batch.drop_columns("embedding")
            for dim in np.unique(embeddings.lengths).tolist():
                projections = filters.frames(dim)
                rows = np.flatnonzero(embeddings.lengths == dim)
                for chunk in np.array_split(
                    rows, math.ceil(len(rows) / _VECTORS_PER_DECODE)
                ):
                    matrix = l2_normalize(
                        embeddings.take(chunk).values.reshape(-1, dim).astype(float)
                    )
                    indices, filter_ids = filters.passed(matrix, projections)
                    yield keys.take(chunk[indices]).append_column(
                        "direction", pa.array(filter_ids)
                    )

    input_df = vectors.select(
        "vec_id", "label", F.size("embedding").alias("length"), "embedding"
    )
    schema = (
        input_df.drop("embedding")
        .withColumn("direction", F.lit(0).cast("bigint"))
        .schema
    )
    return input_df.mapInArrow(decode, schema.toNullable()).select(
        "vec_id", F.struct("label", "length", "direction").alias("filter")
    )


def _verify_candidates(
    vectors: DataFrame, postings: DataFrame, min_cosine: float, block_vectors: int
) -> DataFrame:
    """Verify each filter's candidate pairs and return links as ``links.SUMMARY_SCHEMA`` rows."""
    # Near duplicates share many filters, so keep only one filter per distinct set of members.
    fingerprint = [
        F.min("vec_id").alias("least"),
        F.bit_xor(F.xxhash64("vec_id")).alias("ids"),
    ]
    shared = save(
        postings.groupBy("filter")
        .agg(F.count("*").alias("members"), *fingerprint)
        .where(F.col("members") > 1)
        .groupBy("members", "least", "ids")
        .agg(F.min("filter").alias("filter"))
        .select(
            "filter",
            "members",
            F.ceil(F.col("members") / block_vectors).alias("blocks"),
        )
    )
    n_values = (
        shared.agg(F.sum(F.expr("members * blocks * filter.length"))).first()[0] or 0
    )
    n_buckets = max(
        get_parallelism(vectors.sparkSession), math.ceil(n_values / NUMBERS_PER_TASK)
    )

    tiles = (
        salted_join(
            postings, shared, "filter", spread_by=["vec_id"], counted_in="members"
        )
        .groupBy("vec_id")
        .agg(F.collect_list(F.struct("filter", "blocks")).alias("passed"))
        .join(vectors, "vec_id")
        .withColumn("directions", F.col("passed.filter.direction"))
        .select("vec_id", "copies", "embedding", "directions", F.inline("passed"))
        .withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("row_block", F.least("block", "other"))
        .withColumn("column_block", F.greatest("block", "other"))
        .withColumn("bundle", F.pmod(F.xxhash64(*_TILE_KEYS), F.lit(n_buckets)))
    )
    return (
        tiles.repartition(n_buckets, "bundle")
        .groupBy("bundle")
        .applyInArrow(
            lambda table: _verify_tiles(table, min_cosine), links.SUMMARY_SCHEMA
        )
    )


def _verify_tiles(table: pa.Table, min_cosine: float) -> pa.Table:
    keys = [
        "filter.label",
        "filter.length",
        "filter.direction",
        "row_block",
        "column_block",
    ]
    table = table.flatten().sort_by([(key, "ascending") for key in keys])
    columns = [table[key].to_numpy() for key in keys]
    _, dims, direction, row_block, column_block = columns
    block = table["block"].to_numpy()
    nodes = np.column_stack([table["vec_id"], table["copies"]])
    vectors = Ragged.of(table["embedding"])
    filter_ids = Ragged.of(table["directions"])
    prior_ids = filter_ids.where(
        filter_ids.values < np.repeat(direction, filter_ids.lengths)
    )

    starts = np.flatnonzero(
        np.any([run_start_mask(column) for column in columns], axis=0)
    )
    sizes = np.diff(starts, append=len(table))
    summaries = []
    for start, size, vecs, prior in zip(
        starts, sizes, vectors.split(sizes), prior_ids.split(sizes)
    ):
        tile = slice(start, start + size)
        matrix = l2_normalize(vecs.values.reshape(size, dims[start]).astype(float))
        left = block[tile] == row_block[start]
        right = block[tile] == column_block[start]
        is_linked = matrix[left] @ matrix[right].T >= min_cosine
        if row_block[start] == column_block[start]:
            is_linked = np.triu(is_linked, 1)
        if is_linked.any():
            unique_filters, filter_indices = np.unique(
                prior.values, return_inverse=True
            )
            membership = np.zeros((size, len(unique_filters)), np.float32)
            membership[prior.owners, filter_indices] = 1
            is_linked &= membership[left] @ membership[right].T == 0
            summaries.append(
                links.summarise(nodes[tile][left], nodes[tile][right], is_linked)
            )
    return pa.Table.from_batches([links.to_record_batch(summaries)])
