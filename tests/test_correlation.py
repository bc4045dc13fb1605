"""Tests for tiled correlation and dependent operators against brute-force references."""

import numpy as np
import pandas as pd
import pytest

from indexloom.functions.numeric import round_half_away
from indexloom.operators import comovement, graphs, lockstep
from indexloom.operators.indicators import with_returns
from indexloom.operators.packing import pack_series
from indexloom.queries import market, market_sql
from indexloom.runtime import materialize
from indexloom.sources.inputs import Inputs
from tests.support import (
    assert_same_rows,
    date_at_offset,
    make_df,
    run_sql,
    collect_tuples,
)

RETURNS_SCHEMA = "index_id bigint, date date, daily_return double"


def make_returns_df(spark, matrix):
    """Build a returns DataFrame from a series-by-day matrix, skipping NaN entries."""
    cells = np.argwhere(~np.isnan(matrix))
    return make_df(
        spark,
        RETURNS_SCHEMA,
        [(int(n), date_at_offset(t), float(matrix[n, t])) for n, t in cells],
    )


def join_greedily(ranked_edges):
    """Run Kruskal's algorithm and return the forest edges and each node's connected component."""
    components, forest_edges = {}, []
    for edge in ranked_edges:
        component_a, component_b = (
            components.setdefault(node, {node}) for node in edge[:2]
        )
        if component_a is not component_b:
            forest_edges.append(edge)
            component_a |= component_b
            components.update(dict.fromkeys(component_b, component_a))
    return forest_edges, components


def test_lsh_has_high_recall_and_no_false_positives(spark, data_dir):
    expected = run_sql(market_sql.ALL_CORRELATED_PAIRS, data_dir)
    actual = market.approx_correlated_pairs(spark, data_dir).toArrow()
    assert actual.num_rows >= 0.9 * expected.num_rows
    assert_same_rows(
        actual, expected.join(actual, ["index_id_a", "index_id_b"], None, "left semi")
    )


def test_lsh_finds_pairs_near_threshold_with_missing_days(spark):
    rng = np.random.default_rng(0)
    base_returns = rng.normal(size=260) + rng.normal(size=(300, 260))
    matrix = np.repeat(base_returns, 2, axis=0) + 0.45 * rng.normal(size=(600, 260))
    matrix[rng.random(matrix.shape) < 0.08] = np.nan
    is_correlated = np.triu(pd.DataFrame(matrix.T).corr().to_numpy() >= 0.9, 1)
    expected = set(map(tuple, np.argwhere(is_correlated).tolist()))

    actual = {
        row[:2]
        for row in collect_tuples(
            lockstep.lockstep_pairs(pack_series(make_returns_df(spark, matrix)))
        )
    }
    assert len(expected) > 150
    assert actual <= expected
    assert len(actual) >= 0.95 * len(expected)


def stagger_series(days):
    def add_gaps(matrix, _):
        matrix[::2, days:] = matrix[1::2, :-days] = np.nan

    return add_gaps


def scattered(matrix, rng):
    for series in matrix:
        series[rng.choice(260, 60, replace=False)] = np.nan


def unshared_misprint(matrix, _):
    matrix[::2, 100:102], matrix[1::2, 98:104] = (900, -90), np.nan


def mixed_calendars(matrix, _):
    matrix[1::4, 205:] = matrix[2::40, 90:] = np.nan


@pytest.mark.parametrize(
    "make_gaps",
    [
        stagger_series(205),
        stagger_series(225),
        scattered,
        unshared_misprint,
        mixed_calendars,
    ],
)
def test_lsh_finds_pairs_with_partial_date_overlap(spark, make_gaps):
    rng = np.random.default_rng(0)
    matrix = np.repeat(rng.normal(size=(100, 260)), 2, axis=0) + 0.3 * rng.normal(
        size=(200, 260)
    )
    make_gaps(matrix, rng)
    is_correlated = np.triu(pd.DataFrame(matrix.T).corr().to_numpy() >= 0.9, 1)
    expected = set(map(tuple, np.argwhere(is_correlated).tolist()))

    packed_df = materialize(pack_series(make_returns_df(spark, matrix)))
    actual = [row[:2] for row in collect_tuples(lockstep.lockstep_pairs(packed_df))]
    assert len(expected) > 80
    assert len(actual) == len(expected.intersection(actual)) >= 0.95 * len(expected)


@pytest.mark.parametrize("edges_per_batch", [1, 10_000])
def test_connected_components_of_long_chain_star_and_self_loop(
    spark, configure, edges_per_batch
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", edges_per_batch)
    chain = np.random.default_rng(0).permutation(40).tolist()
    edges = [*zip(chain, chain[1:]), *[(150, n) for n in range(100, 200)], (300, 300)]
    _, components = join_greedily(edges)
    edges_df = make_df(spark, "a bigint, b bigint", edges + edges[:5])
    roots_df = graphs.find_component_roots(edges_df, edges_per_task=edges_per_batch)
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert sorted(collect_tuples(roots_df)) == sorted(expected)


@pytest.mark.parametrize("seed", range(10))
def test_forest_edge_positions_match_kruskal(seed):
    a, b = np.random.default_rng(seed).integers(0, 30, (2, 8 * seed))
    edges = [(x, y, n) for n, (x, y) in enumerate(zip(a[a != b], b[a != b]))]
    forest_edges, _ = join_greedily(edges)
    assert graphs.find_forest_edge_positions(a[a != b], b[a != b]).tolist() == [
        n for *_, n in forest_edges
    ]


def compute_expected_forest(data_dir):
    edges = run_sql(market_sql.RANKED_COUNTRY_LINKS, data_dir).to_pylist()
    return sorted(join_greedily(tuple(edge.values()) for edge in edges)[0])


def test_spanning_forest_matches_kruskal(spark, data_dir):
    forest_df = market.correlation_spanning_forest(spark, data_dir)
    assert sorted(collect_tuples(forest_df)) == compute_expected_forest(data_dir)


def test_spanning_forest_matches_kruskal_when_country_exceeds_task_limit(
    spark, sample_dir
):
    inputs = Inputs(spark, sample_dir)
    forest_df = comovement.country_spanning_forests(
        with_returns(inputs.prices), inputs.index_dim, block_series=3, edges_per_task=1
    )
    assert sorted(collect_tuples(forest_df)) == compute_expected_forest(sample_dir)


def test_edge_contraction_and_final_step_break_ties_consistently(spark):
    rng = np.random.default_rng(0)
    pairs = [(a, b) for a in range(40) for b in range(a + 1, 40) if rng.random() < 0.2]
    edges = [(a, b, float(rng.integers(6)), "all") for a, b in pairs]
    edges_df = make_df(spark, "a bigint, b bigint, weight double, part string", edges)
    forest_df = graphs.build_spanning_forest(
        edges_df, "weight", "part", edges_per_task=60
    )
    expected, _ = join_greedily(sorted(edges, key=lambda edge: (-edge[2], edge)))
    assert sorted(collect_tuples(forest_df.select(edges_df.columns))) == sorted(
        expected
    )


def test_series_is_shuffled_once_per_block_not_per_pair(spark, monkeypatch):
    received_count = spark.sparkContext.accumulator(0)
    original_on_calendar = lockstep.Points.on_calendar

    class CountingPoints(lockstep.Points):
        def on_calendar(self, calendar_days):
            received_count.add(len(self.lengths))
            return original_on_calendar(self, calendar_days)

    monkeypatch.setattr(lockstep, "Points", CountingPoints)
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=220) + 0.01 * rng.normal(size=(100, 220))
    pairs = collect_tuples(
        lockstep.lockstep_pairs(
            materialize(pack_series(make_returns_df(spark, matrix)))
        )
    )
    assert len(pairs) == 100 * 99 // 2
    assert 100 < received_count.value < len(pairs)
