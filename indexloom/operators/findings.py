"""Key findings: the most extreme metric values across the warehouse.

Each candidate for a finding has a ``score`` and a ``detail``, and the lowest score is selected.
Findings that look for a maximum use the negated value as their score.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indexloom.functions.dates import month_label, month_start
from indexloom.functions.numeric import round_half_away
from indexloom.operators.correlation import Pairs, correlate
from indexloom.operators.dimension import with_names
from indexloom.operators.packing import pack_series
from indexloom.runtime import materialize

_DECIMAL_PLACES = 4
_DESCENDING_FINDINGS = ("most_correlated", "volatility_peak")


def compute_key_findings(
    daily_metrics: DataFrame, indexes: DataFrame, min_shared_days: int = 30
) -> DataFrame:
    """Compute one row per finding from ``daily_return``, ``volatility_30d`` and ``drawdown_pct``.

    Values are compared as displayed, at four decimals; ties go to the smaller subject, then detail.
    """
    candidates = _build_index_candidates(daily_metrics, indexes).unionByName(
        _build_pair_candidates(daily_metrics, indexes, min_shared_days)
    )
    score = F.col("best.score")
    value = F.when(F.col("finding").isin(*_DESCENDING_FINDINGS), 0.0 - score).otherwise(
        score
    )
    return (
        candidates.groupBy("finding")
        .agg(F.min(F.struct("score", "subject", "detail")).alias("best"))
        .select("finding", "best.subject", "best.detail", value.alias("value"))
    )


def _build_index_candidates(daily_metrics: DataFrame, indexes: DataFrame) -> DataFrame:
    """Return the top candidate for each single-index finding, per index and year."""
    monthly_stats = daily_metrics.groupBy("index_id", month_start().alias("month")).agg(
        F.sum("daily_return").alias("total"),
        F.min(_build_candidate_struct(-F.col("volatility_30d"), F.col("date"))).alias(
            "peak"
        ),
        F.min(_build_candidate_struct(F.col("drawdown_pct"), F.col("date"))).alias(
            "trough"
        ),
    )
    findings = {
        "worst_month": F.min(
            _build_candidate_struct(F.col("total"), month_label("month"))
        ),
        "worst_year": _build_candidate_struct(F.sum("total"), F.year(F.min("month"))),
        "volatility_peak": F.min("peak"),
        "deepest_drawdown": F.min("trough"),
    }
    yearly_stats = monthly_stats.groupBy("index_id", F.year("month")).agg(
        _build_findings_array(findings).alias("contenders")
    )
    return _explode_candidates(
        with_names(yearly_stats, indexes), "index_name", F.col("contenders")
    )


def _build_pair_candidates(
    daily_metrics: DataFrame, indexes: DataFrame, min_shared_days: int
) -> DataFrame:
    """Return the most and least correlated pair of each correlation tile as candidates."""

    def select_extreme_pairs(pairs: Pairs) -> Pairs:
        pairs = pairs.measured(min_shared_days).rounded(_DECIMAL_PLACES)
        if not len(pairs.a):
            return pairs
        extremes = (pairs.correlation.min(), pairs.correlation.max())
        extreme_pairs = pairs.take(np.isin(pairs.correlation, extremes))
        sorted_pairs = extreme_pairs.take(
            np.lexsort([extreme_pairs.b, extreme_pairs.a])
        )
        return sorted_pairs.take(
            np.array(
                [sorted_pairs.correlation.argmin(), sorted_pairs.correlation.argmax()]
            )
        )

    pairs = correlate(
        materialize(with_names(pack_series(daily_metrics), indexes)),
        "index_name",
        keep=select_extreme_pairs,
    )
    findings = {
        "most_correlated": _build_candidate_struct(-F.col("correlation"), F.col("b")),
        "least_correlated": _build_candidate_struct(F.col("correlation"), F.col("b")),
    }
    return _explode_candidates(pairs, "a", _build_findings_array(findings))


def _build_candidate_struct(score: Column, detail: Column) -> Column:
    candidate = F.struct(
        round_half_away(score, _DECIMAL_PLACES).alias("score"), detail.alias("detail")
    )
    return F.when(score.isNotNull(), candidate)


def _build_findings_array(findings: dict[str, Column]) -> Column:
    return F.array(
        *[
            F.struct(
                F.lit(finding).alias("finding"),
                candidate["score"].alias("score"),
                candidate["detail"].cast("string").alias("detail"),
            )
            for finding, candidate in findings.items()
        ]
    )


def _explode_candidates(
    df: DataFrame, subject_column: str, candidates: Column
) -> DataFrame:
    exploded = df.select(F.col(subject_column).alias("subject"), F.inline(candidates))
    return exploded.where(F.isnotnull("score"))
