"""Tests for the quality classifier: components against reference results, and held-out accuracy."""

import numpy as np
import pyarrow as pa
import pytest

from indexloom.llm import quality_classifier, queries, tables
from tests.llm.support import (
    collect_by_id,
    make_documents_df,
    is_held_out,
    generate_junk_text,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import make_df

TEXTS = [
    generate_prose(40 + n, n) if n % 3 else generate_junk_text(40 + n, n)
    for n in range(300)
]
LABELS = [(n, int(n % 3 > 0)) for n in range(300)]


def labels(spark, rows):
    return make_df(spark, "doc_id bigint, quality int", rows)


@pytest.fixture(scope="module")
def model(spark):
    return quality_classifier.fit(
        make_documents_df(spark, TEXTS), labels(spark, LABELS)
    )


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 4))
    features = quality_classifier.FourierMap.draw(np.ones(4), 40_000, seed=1)(points)
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 8)
    np.testing.assert_allclose(features @ features.T, kernel, atol=0.03)


@pytest.mark.parametrize("seed", range(5))
def test_isotonic_regression_matches_min_max_formula(seed):
    rng = np.random.default_rng(seed)
    counts = rng.integers(1, 9, 12)
    sums = rng.binomial(counts, np.linspace(0.2, 0.8, 12))

    def compute_min_mean(start, min_end):
        return min(
            sums[start:end].sum() / counts[start:end].sum()
            for end in range(min_end, 13)
        )

    expected = [
        max(compute_min_mean(start, i + 1) for start in range(i + 1)) for i in range(12)
    ]
    np.testing.assert_allclose(
        quality_classifier.isotonic_regression(sums, counts), expected
    )


def test_distributed_fit_matches_ridge_solution_on_training_rows_only(
    spark, many_partitions
):
    corrupted_labels = [
        (n, 1 - label if is_held_out(n) else label) for n, label in LABELS
    ]
    labels_df = with_conflicting_columns(
        labels(
            spark,
            [*corrupted_labels, corrupted_labels[1], (None, 1), (2, None), (999, 0)],
        )
    )
    docs_df = with_conflicting_columns(make_documents_df(spark, TEXTS))
    fitted_model = quality_classifier.fit(docs_df, labels_df, rows_per_partition=50)

    train_ids = [n for n in range(300) if not is_held_out(n)]
    features = fitted_model.features(
        quality_classifier.text_statistics(pa.array(TEXTS).take(train_ids))
    )
    targets = np.array(LABELS)[train_ids, 1]
    ridge_matrix = features.T @ features + quality_classifier.RIDGE_PENALTY * np.eye(
        features.shape[1]
    )
    expected = np.linalg.solve(ridge_matrix, features.T @ (targets - targets.mean()))
    np.testing.assert_allclose(fitted_model.weights, expected, atol=1e-8)


def test_random_labels_produce_scores_near_base_rate(spark):
    random_labels = np.random.default_rng(0).random(300) < 0.7
    docs_df = make_documents_df(spark, TEXTS)
    fitted_model = quality_classifier.fit(
        docs_df, labels(spark, list(enumerate(map(int, random_labels)))), penalty=1e-6
    )
    scores = [
        row.score
        for row in quality_classifier.with_quality(docs_df, fitted_model).collect()
    ]
    assert np.mean(np.abs(np.array(scores) - 0.7) < 0.15) > 0.9


def test_per_class_recall_on_held_out_sample_documents(spark, sample_dir):
    predictions = collect_by_id(queries.quality_scores(spark, sample_dir))
    label_rows = tables.read(spark, sample_dir, "labels").collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in predictions.values()
    )
    for quality in (0, 1):
        held_out_ids = [
            row.doc_id
            for row in label_rows
            if row.quality == quality and predictions[row.doc_id].held_out
        ]
        assert (
            np.mean(
                [predictions[doc_id].predicted == quality for doc_id in held_out_ids]
            )
            >= 0.9
        )


def test_scores_edge_case_rows(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, generate_prose(400_000, 0)),
        (4, generate_junk_text(99, 1)),
        *[(None, generate_prose(99, 1))] * 2,
    ]
    result = quality_classifier.with_quality(
        with_conflicting_columns(make_documents_df(spark, rows)), model
    ).collect()
    assert all(0 <= row.score <= 1 and row.kept == "given" for row in result)
    assert result[0].score == result[1].score and result[4] == result[5]
    assert [row.predicted for row in result[3:]] == [0, 1, 1]


def test_keeps_all_documents_without_training_data(spark):
    assert (
        quality_classifier.fit(make_documents_df(spark, []), labels(spark, LABELS))
        is None
    )
    docs_df = make_documents_df(spark, ["text"])
    untrained_model = quality_classifier.fit(docs_df, labels(spark, []))
    assert quality_classifier.with_quality(docs_df, untrained_model).first()[-2:] == (
        0.5,
        1,
    )
