"""Tests that text counts match a reference and covariance estimates are robust to outliers."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from indexloom.llm import quality_rules, queries, robust_covariance, tables
from tests.llm.support import (
    collect_by_id,
    make_documents_df,
    generate_junk_text,
    generate_prose,
    with_conflicting_columns,
    words,
)


def plain_counts(text):
    tokens = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip("\x20\t\v\f\r")]
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    counts = (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return (
        *counts,
        len(tokens) < 10 or 100 * len(repeated_positions) > 20 * len(tokens),
    )


def test_text_counts_match_reference(spark):
    rng = random.Random(0)
    fragments = [
        "a ",
        "a ",
        "b ",
        "b ",
        "\n",
        "a\n",
        "\r\n",
        "\t",
        "\xa0",
        "😀",
        "#",
        "<é>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(400)]
    unique_words = [f"w{n}" for n in range(45)]
    at_threshold = " ".join(unique_words + unique_words[:5])
    above_threshold = " ".join(unique_words[:44] + unique_words[:5])
    texts += [
        None,
        "",
        " \n \n",
        at_threshold,
        above_threshold,
        generate_prose(100_000, 0) + " x" * 50_000,
    ]
    counts_df = quality_rules.compute_text_counts(make_documents_df(spark, texts))
    rows = collect_by_id(
        counts_df.select("doc_id", *quality_rules.COUNT_COLUMNS, "base_failed")
    )
    assert [rows[n][1:] for n in range(len(texts))] == list(map(plain_counts, texts))
    assert [rows[n].base_failed for n in (403, 404)] == [False, True]


@pytest.mark.parametrize(
    "tail, degrees, cut", [(0.05, 1, 3.8415), (0.5, 3, 2.3660), (0.025, 6, 14.4494)]
)
def test_chi_square_critical_values_match_published_tables(tail, degrees, cut):
    assert robust_covariance.chi_square_critical_value(tail, degrees) == pytest.approx(
        cut, abs=1e-4
    )


def test_robust_covariance_resists_outlier_masking(spark, many_partitions, monkeypatch):
    monkeypatch.setattr(robust_covariance, "ROWS_PER_KEY", 500)
    rng = np.random.default_rng(0)
    inliers = rng.multivariate_normal([1, 2], [[1, 0.9], [0.9, 1]], 1500)
    points = np.concatenate([inliers, rng.normal([6, -3], 0.5, (500, 2))])
    rows = [("mixed", point) for point in points.tolist()] + [("flat", [3.0, 4.0])] * 5
    points_df = spark.createDataFrame(rows, "group string, point array<double>")
    estimates = collect_by_id(robust_covariance.estimate(points_df, [0.01, 0.01]))

    def compute_squared_mahalanobis(centre, precision):
        return np.einsum(
            "ij,jk,ik->i",
            points - centre,
            np.reshape(precision, (2, 2)),
            points - centre,
        )

    robust_distances = compute_squared_mahalanobis(
        estimates["mixed"].centre, estimates["mixed"].precision
    )
    classical_distances = compute_squared_mahalanobis(
        points.mean(axis=0), np.linalg.inv(np.cov(points.T))
    )
    assert (
        robust_distances[1500:].min() > 100 > 20 > robust_distances[:1500].max()
        and np.median(classical_distances[1500:]) < 6
    )
    np.testing.assert_allclose(estimates["mixed"].centre, [1, 2], atol=0.15)

    # Check convergence: one more concentration step in NumPy should barely lower the determinant.
    nearest_points = points[np.argsort(robust_distances)[:1200]]
    consistency_factor = 0.6 / (
        1
        - robust_covariance.chi_square_tail(
            robust_covariance.chi_square_critical_value(0.4, 2), 4
        )
    )
    next_covariance = consistency_factor * np.cov(
        nearest_points.T, bias=True
    ) + 1e-4 * np.eye(2)
    assert estimates["mixed"].log_det == pytest.approx(
        np.linalg.slogdet(next_covariance)[1], abs=0.01
    )
    assert (estimates["flat"].centre, estimates["flat"].size) == ([3.0, 4.0], 5)
    np.testing.assert_allclose(estimates["flat"].precision, [1e4, 0, 0, 1e4])


def test_detects_outliers_within_each_document_group(spark):
    def generate_table_row(seed):
        return " | ".join(words(80, seed))

    rows = [(n, generate_prose(80, n), "en", "blog") for n in range(200)]
    rows += [(n, generate_table_row(n), None, None) for n in range(200, 270)]
    rows += [
        (300, generate_table_row(0), "en", "blog"),
        (301, generate_prose(80, 0), None, None),
    ]
    rows += [
        (302, generate_junk_text(80, 1), "fr", "tiny"),
        (303, generate_prose(80, 1), "fr", "tiny"),
    ]
    rows += [(304, None), (305, ""), (None, generate_prose(80, 2)), rows[0]]
    results = quality_rules.evaluate_quality(
        with_conflicting_columns(make_documents_df(spark, rows))
    ).collect()
    assert Counter(row.doc_id for row in results) == Counter(row[0] for row in rows)
    assert {row.doc_id for row in results if row.kept is not True} == {
        300,
        301,
        302,
        304,
        305,
    }
    assert {row.doc_id for row in results if row.distance is None} == {304, 305}


def test_empty_input_returns_empty_result(spark):
    assert quality_rules.evaluate_quality(make_documents_df(spark, [])).collect() == []


def test_filters_low_quality_sample_documents_without_python_udfs(
    spark, sample_dir, stored_plans
):
    results = collect_by_id(queries.quality_outliers(spark, sample_dir))
    label_rows = tables.read(spark, sample_dir, "labels").collect()
    passed_base_rules = [
        row for row in label_rows if not results[row.doc_id].base_failed
    ]
    assert (
        np.mean(
            [results[row.doc_id].kept for row in passed_base_rules if row.quality == 1]
        )
        > 0.99
    )
    assert (
        np.mean(
            [results[row.doc_id].kept for row in passed_base_rules if row.quality == 0]
        )
        < 0.1
    )
    assert stored_plans and not re.search(
        "Python|Arrow|Pandas|Cartesian", "".join(stored_plans)
    )
