"""Forecasts from a model pooled across indexes, with a train/test split at a cut-off date.

A row is used for training only if its label is also dated before the cut-off, which prevents data
leakage from the scoring period. Rows on or after the cut-off are scored.
"""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indexloom.functions.windows import date_ordered_window
from indexloom.models.regression import fit_least_squares, fit_logistic
from indexloom.runtime import cached, materialize


def volatility_forecast(
    daily_metrics: DataFrame, cutoff_date: dt.date, horizon: int = 7
) -> DataFrame:
    """Predict ``volatility_7d`` ``horizon`` rows ahead from the current 7-day and 30-day volatility."""
    features = ["volatility_7d", "volatility_30d"]
    examples = materialize(
        daily_metrics.select(
            "index_id",
            "date",
            *features,
            F.lead("volatility_7d", horizon)
            .over(date_ordered_window())
            .alias("actual"),
            F.lead("date", horizon).over(date_ordered_window()).alias("outcome_date"),
        ).dropna(subset=features)
    )
    training = examples.where(
        (F.col("outcome_date") < cutoff_date) & F.isnotnull("actual")
    )
    model = fit_least_squares(training, features, "actual")
    return examples.where(F.col("date") >= cutoff_date).select(
        "index_id", "date", model.value().alias("predicted"), "actual"
    )


def direction_forecast(daily_metrics: DataFrame, cutoff_date: dt.date) -> DataFrame:
    """Predict the probability that the next close is higher from ``daily_return`` and ``rsi``."""
    features = ["daily_return", "rsi"]
    outcome_columns = {
        "went_up": F.lead("close").over(date_ordered_window()) > F.col("close"),
        "outcome_date": F.lead("date").over(date_ordered_window()),
    }
    examples = materialize(
        daily_metrics.withColumns(outcome_columns)
        .where(F.col("close") > 0)
        .dropna(subset=features)
        .select("index_id", "date", *features, *outcome_columns)
    )
    training = examples.where(F.col("outcome_date") < cutoff_date).select(
        *features, "went_up"
    )
    with cached(training):
        model = fit_logistic(training, features, "went_up")
    return examples.where(F.col("date") >= cutoff_date).select(
        "index_id", "date", model.probability().alias("up_probability"), "went_up"
    )
