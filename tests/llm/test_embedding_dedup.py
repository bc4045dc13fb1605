"""Test spherical cap filters and the embedding similarity join against brute-force search."""

import itertools
import math

import numpy as np
import pytest

from indexloom.llm import embedding_dedup, queries, queries_sql, tables
from indexloom.llm.cap_filters import DIMENSIONS, CapFilters, l2_normalize
from indexloom.operators import skew
from tests.llm.support import (
    collect_by_id,
    find_connected_components,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, run_sql


def embeddings(spark, rows):
    return spark.createDataFrame(rows, tables.SCHEMAS["embeddings"])


def brute_force_dedup(rows):
    ids, vectors, labels = map(np.array, zip(*rows))
    unit_vectors = l2_normalize(vectors.astype(np.float32).astype(float))
    is_similar = np.triu(unit_vectors @ unit_vectors.T >= 0.98, 1) & (
        labels[:, None] == labels
    )
    roots, degrees = find_connected_components(
        ids.tolist(), ids[np.argwhere(is_similar)].tolist()
    )
    return {id_: (id_, degrees[id_], root, id_ == root) for id_, root in roots.items()}


@pytest.mark.parametrize("blocks, block_words", [(2, 40), (4, 6)])
def test_list_decoding_matches_brute_force(blocks, block_words):
    filters = CapFilters.design(0.98, 0.01, blocks, block_words)
    points = l2_normalize(np.random.default_rng(0).normal(size=(200, DIMENSIONS)))
    directions = np.array(
        [np.concatenate(parts) for parts in itertools.product(*filters.codewords)]
    )
    expected = [
        np.flatnonzero(row >= filters.height).tolist() for row in points @ directions.T
    ]
    assert sum(map(len, expected)) > 100
    assert filters.list_decode(points).to_lists().to_pylist() == expected


@pytest.mark.parametrize("dimensions", [2, 64, 300])
def test_filters_meet_target_recall_at_threshold(dimensions):
    filters = CapFilters.design(0.98, miss_rate=0.01)
    base, orthogonal = l2_normalize(
        np.random.default_rng(1).normal(size=(2, 500, dimensions))
    )
    orthogonal = l2_normalize(orthogonal - base * np.vecdot(orthogonal, base)[:, None])
    sides = (base, 0.98 * base + math.sqrt(1 - 0.98**2) * orthogonal)
    filter_hits = [
        set(zip(*filters.passed(side, filters.frames(dimensions)))) for side in sides
    ]
    assert len({pair for pair, _ in filter_hits[0] & filter_hits[1]}) >= 0.97 * 500


def test_near_threshold_clusters_match_brute_force_across_tiles(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_KEY", 30)
    rng = np.random.default_rng(0)
    centroids = l2_normalize(rng.normal(size=(60, 64)))[
        np.r_[rng.integers(60, size=300), [0] * 150]
    ]
    vectors = centroids + rng.normal(size=centroids.shape) * rng.uniform(
        0.005, 0.025, (450, 1)
    )
    scaled = (vectors * rng.uniform(0.1, 9, (450, 1))).tolist()
    rows = [(n, vector, n % 2) for n, vector in enumerate(scaled + scaled[-1:] * 80)]
    result_df = embedding_dedup.find_similar_vectors(
        embeddings(spark, rows), block_vectors=16
    )
    assert collect_by_id(result_df) == brute_force_dedup(rows)


def test_handles_edge_case_rows(spark):
    valid = [1.0, 2.0]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, valid, None),
        (21, valid, None),
        (22, valid, 2),
        (23, [*valid, 0.0], 1),
    ]
    rows += [
        (30, valid, 1),
        (30, valid, 1),
        (31, valid, 1),
        (32, [1e38, 2e38], 1),
        (None, valid, 1),
    ]
    result_df = embedding_dedup.find_similar_vectors(
        with_conflicting_columns(embeddings(spark, rows))
    )
    singletons = [(n, 0, n, True) for n in [*range(12), *range(20, 24)]]
    assert sorted(result_df.collect()) == singletons + [
        (n, 2, 30, n == 30) for n in (30, 31, 32)
    ]


def test_compares_double_embeddings_in_full_precision(spark, tmp_path):
    angles = {1: 0.0, 2: math.acos(0.98 + 1e-12), -2: -math.acos(0.98 - 1e-12)}
    rows = [(n, [math.cos(angle), math.sin(angle)], 7) for n, angle in angles.items()]
    input_df = spark.createDataFrame(
        rows, "vec_id int, embedding array<double>, label bigint"
    )
    input_df.write.parquet(f"{tmp_path}/embeddings.parquet")
    result_df = queries.near_duplicate_embeddings(spark, str(tmp_path))
    assert sorted(result_df.collect()) == [
        (-2, 0, -2, True),
        (1, 1, 1, True),
        (2, 1, 1, False),
    ]


def test_empty_input_returns_no_rows(spark):
    assert embedding_dedup.find_similar_vectors(embeddings(spark, [])).collect() == []


def test_sample_embeddings_match_reference_sql(spark, sample_dir):
    expected = run_sql(
        queries_sql.NEAR_DUPLICATE_EMBEDDINGS, sample_dir, ["embeddings"]
    )
    assert_same_rows(queries.near_duplicate_embeddings(spark, sample_dir), expected)
