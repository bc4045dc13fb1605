"""Supervised quality scoring using kernel ridge regression on document statistics.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel. The normal equations
are accumulated per partition, summed by Spark and solved as one small system for the ridge weights.
Isotonic regression on leave-one-out scores then calibrates the ridge scores into probabilities.
Training uses all labelled rows, and only fixed-size aggregates are collected to the driver.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indexloom.llm.arrays import Ragged, chunked_udf, hash_words, hash_shingles
from indexloom.llm.frames import is_held_out, save

NUM_FEATURES = 256
RIDGE_PENALTY = 0.05
MIN_SCORE = 0.3
ROWS_PER_PARTITION = 20_000
# Ridge scores are quantised to this many steps between 0 and 1 before calibration.
_SCORE_STEPS = 500
_CHARACTER_KINDS = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "#*$%&|<>{}[]=_~^\\",
)
# Prevents a statistic with near-zero training variance from dominating the distance.
_MIN_SCALE = 0.05


@dataclass(frozen=True)
class FourierMap:
    """Random Fourier features that approximate a Gaussian kernel on standardised statistics."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(cls, stddevs: np.ndarray, num_features: int, seed: int) -> "FourierMap":
        """Sample a feature map whose kernel bandwidth is the typical distance from the mean."""
        rng = np.random.default_rng(seed)
        bandwidths = np.maximum(stddevs, _MIN_SCALE) * math.sqrt(len(stddevs))
        frequencies = (
            rng.normal(size=(len(stddevs), num_features)) / bandwidths[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * math.pi, num_features))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        angles = statistics @ self.frequencies + self.phases
        return math.sqrt(2 / len(self.phases)) * np.cos(angles)


@dataclass(frozen=True)
class QualityModel:
    """A ridge model centred on the base rate of good documents, with its calibration curve."""

    features: FourierMap
    base_rate: float
    weights: np.ndarray
    knots: np.ndarray
    levels: np.ndarray

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        """Return the calibrated probability that each document is good."""
        ridge_scores = self.base_rate + self.features(statistics) @ self.weights
        return np.interp(ridge_scores, self.knots, self.levels)


def fit(
    docs: DataFrame,
    labels: DataFrame,
    *,
    num_features: int = NUM_FEATURES,
    penalty: float = RIDGE_PENALTY,
    rows_per_partition: int = ROWS_PER_PARTITION,
    seed: int = 0,
) -> QualityModel | None:
    """Train a model to predict ``labels.quality`` (1 good, 0 bad) from ``text``.

    Held-out documents and rows with a null id or any other label are excluded. Multiple labels for
    an id are averaged, and duplicate documents count once per occurrence. Returns None if no
    training rows remain.
    """
    train_labels = (
        labels.where(F.col("quality").isin(0, 1) & ~is_held_out(F.col("doc_id")))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    statistics_udf = chunked_udf(
        lambda texts: _to_list_array(text_statistics(texts)), "array<double>"
    )
    doc_stats = docs.select(
        "doc_id", statistics_udf(F.make_valid_utf8("text")).alias("statistics")
    )
    train_rows = save(
        doc_stats.join(train_labels, "doc_id").select("statistics", "label")
    )

    num_statistics = text_statistics(pa.array([""])).shape[1]
    stddevs = F.array(
        [F.stddev_pop(F.col("statistics")[i]) for i in range(num_statistics)]
    )
    num_rows, base_rate, stddevs = train_rows.agg(
        F.count("*"), F.avg("label"), stddevs
    ).first()
    if not num_rows:
        return None
    train_rows = train_rows.coalesce(math.ceil(num_rows / rows_per_partition))
    feature_map = FourierMap.draw(np.array(stddevs), num_features, seed)
    equations = _normal_equations(train_rows, feature_map, base_rate)
    gram_inverse = np.linalg.inv(equations[:, :-1] + penalty * np.eye(num_features))
    weights = gram_inverse @ equations[:, -1]
    histogram = _leave_one_out_histogram(
        train_rows, feature_map, base_rate, weights, gram_inverse
    )
    return QualityModel(
        feature_map,
        base_rate,
        weights,
        histogram[0],
        isotonic_regression(*histogram[1:]),
    )


def with_quality(
    docs: DataFrame, model: QualityModel | None, min_score: float = MIN_SCORE
) -> DataFrame:
    """Score ``text``, adding ``score`` (0 to 1) and ``predicted`` (1 if ``score >= min_score``).

    Null text is scored as empty text, whose statistics are all 0. If ``model`` is None, every score
    is 0.5. Rows are scored independently: identical texts get the same score, duplicates are
    retained and empty input gives empty output. Existing columns are preserved unless they share a
    name with an added column.
    """
    score = F.lit(0.5)
    if model is not None:
        score_udf = chunked_udf(
            lambda texts: pa.array(model.scores(text_statistics(texts))), "double"
        )
        score = score_udf(F.make_valid_utf8("text"))
    scored_docs = docs.withColumn("score", score)
    return scored_docs.withColumn(
        "predicted", (F.col("score") >= min_score).cast("int")
    )


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute word count, word length, character class, newline and repetition stats per text."""
    text_bytes = Ragged.of(texts)
    words = hash_words(texts)

    def count_chars(characters: str) -> np.ndarray:
        byte_mask = np.isin(np.arange(256), list(characters.encode()))
        return text_bytes.with_values(byte_mask.take(text_bytes.values)).sums()

    def sqrt_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return np.sqrt(numerator / np.maximum(denominator, 1))

    non_space_counts = text_bytes.lengths - count_chars(string.whitespace)
    trigrams = hash_shingles(words, 3)
    repeats_previous = words.values == np.roll(words.values, 1)
    repeats_previous[words.bounds[:-1][words.lengths > 0]] = False
    return np.column_stack(
        [
            np.log1p(words.lengths),
            np.log1p(non_space_counts / np.maximum(words.lengths, 1)),
            *(
                sqrt_ratio(count_chars(char_class), non_space_counts)
                for char_class in _CHARACTER_KINDS
            ),
            sqrt_ratio(count_chars("\n"), text_bytes.lengths),
            sqrt_ratio(words.lengths - words.distinct().lengths, words.lengths),
            sqrt_ratio(
                trigrams.lengths - trigrams.distinct().lengths, trigrams.lengths
            ),
            sqrt_ratio(words.with_values(repeats_previous).sums(), words.lengths),
        ]
    )


def isotonic_regression(sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit non-decreasing values to ``sums / counts`` with the pool adjacent violators algorithm."""
    pools = []
    for pool in np.column_stack([sums, counts, np.ones(len(sums))]):
        while pools and pools[-1][0] * pool[1] > pool[0] * pools[-1][1]:
            pool = pool + pools.pop()
        pools.append(pool)
    totals, weights, pool_sizes = np.array(pools).T
    return np.repeat(totals / weights, pool_sizes.astype(int))


def _normal_equations(
    train_rows: DataFrame, feature_map: FourierMap, base_rate: float
) -> np.ndarray:
    """Compute the augmented matrix ``[X^T X | X^T y]`` for features X and centred labels y."""
    num_features = len(feature_map.phases)
    schema = "line bigint, sums array<double>"

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((num_features, num_features + 1))
        for batch in batches:
            features = feature_map(_to_matrix(batch["statistics"]))
            sums[:, :-1] += features.T @ features
            sums[:, -1] += features.T @ (batch["label"].to_numpy() - base_rate)
        yield pa.record_batch(
            {"line": np.arange(num_features), "sums": _to_list_array(sums)}
        )

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((1, num_features + 1))
        for batch in batches:
            sums += _to_matrix(batch["sums"]).sum(axis=0)
        yield pa.record_batch({"line": batch["line"][:1], "sums": _to_list_array(sums)})

    matrix_rows = (
        train_rows.mapInArrow(sum_partition, schema)
        .groupBy("line")
        .applyInArrow(merge_partial_sums, schema)
    )
    return _to_matrix(matrix_rows.toArrow().sort_by("line")["sums"])


def _leave_one_out_histogram(
    train_rows: DataFrame,
    feature_map: FourierMap,
    base_rate: float,
    weights: np.ndarray,
    gram_inverse: np.ndarray,
) -> np.ndarray:
    """Return binned leave-one-out scores with the label sum and row count of each bin."""

    def leave_one_out_score(statistics: pa.Array, labels: pa.Array) -> pa.Array:
        features = feature_map(_to_matrix(statistics))
        leverage = np.einsum("ij,ij->i", features @ gram_inverse, features)
        self_influence = leverage * (labels.to_numpy() - base_rate)
        return pa.array(
            np.clip(
                base_rate + (features @ weights - self_influence) / (1 - leverage), 0, 1
            )
        )

    score = F.arrow_udf(leave_one_out_score, "double")("statistics", "label")
    histogram = (
        train_rows.select(
            (F.round(score * _SCORE_STEPS) / _SCORE_STEPS).alias("score"), "label"
        )
        .groupBy("score")
        .agg(F.sum("label"), F.count("*"))
    )
    return np.array(sorted(histogram.collect())).T


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return Ragged(matrix.ravel(), np.full(len(matrix), matrix.shape[1])).to_lists()


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return Ragged.of(list_array).values.reshape(len(list_array), -1)
