"""Dashboard index and period slicers, applied ad hoc or from saved views.

Filter by period after computing indicators: filtering first would reset the warm-up, RSI and
running peak. Filtering by index first is safe and avoids processing unselected indexes.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indexloom.functions.dates import PERIOD_CODES, period_start
from indexloom.operators.skew import HISTORY_ROWS, salted_join
from indexloom.runtime import materialize


def latest_date(df: DataFrame) -> dt.date | None:
    """Return the latest date in ``df``, or None if it is empty."""
    return df.agg(F.max("date")).first()[0]


def filter_by_indexes(df: DataFrame, index_names: Sequence[str]) -> DataFrame:
    """Filter to the named indexes."""
    return df.where(F.col("index_name").isin(list(index_names)))


def filter_by_period(
    df: DataFrame, period_code: str, as_of: dt.date | None = None
) -> DataFrame:
    """Filter to the period ending on ``as_of``, which defaults to the latest date in ``df``."""
    if period_code not in PERIOD_CODES:
        raise ValueError(f"Unknown period {period_code!r}; choose from {PERIOD_CODES}.")
    end_date = F.lit(as_of or latest_date(df)).cast("date")
    return df.where(
        F.col("date").between(period_start(F.lit(period_code), end_date), end_date)
    )


def explode_by_period(df: DataFrame, as_of: dt.date | None) -> DataFrame:
    """Emit each row once per ``period_code`` whose date range contains it."""
    end_date = F.lit(as_of).cast("date")
    periods = [
        F.struct(code.alias("period_code"), period_start(code, end_date).alias("start"))
        for code in map(F.lit, PERIOD_CODES)
    ]
    exploded = df.select("*", F.inline(F.array(*periods)))
    return exploded.where(F.col("date").between(F.col("start"), end_date)).drop("start")


def resolve_view_selections(
    views: DataFrame, indexes: DataFrame, default_as_of: dt.date | None
) -> DataFrame:
    """Return one row per view and registered index it selects, with the view's date range.

    A null ``as_of`` falls back to ``default_as_of``. An unknown period gives a null ``first_day``.
    """
    end_date = F.coalesce("as_of", F.lit(default_as_of).cast("date"))
    selections = views.select(
        "view_id",
        F.explode(F.array_distinct(F.array_compact("index_names"))).alias("index_name"),
        period_start(F.col("period_code"), end_date).alias("first_day"),
        end_date.alias("last_day"),
    )
    index_ids = indexes.select("index_name", "index_id")
    return salted_join(selections, index_ids, "index_name", spread_by=["view_id"])


def filter_selected_indexes(fact: DataFrame, selections: DataFrame) -> DataFrame:
    """Return the full history of each index selected by at least one view."""
    return fact.join(selections.select("index_id").distinct(), "index_id", "left_semi")


def expand_by_view(df: DataFrame, selections: DataFrame) -> DataFrame:
    """Emit each daily row once per view that selects it, adding ``view_id`` and ``index_name``."""
    is_selected = F.col("date").between(
        F.coalesce("first_day", "date"), F.col("last_day")
    )
    return (
        _join_view_selections(df, selections)
        .where(is_selected)
        .drop("first_day", "last_day")
    )


def expand_packed_by_view(packed: DataFrame, selections: DataFrame) -> DataFrame:
    """Slice packed series to each view's date range, as ``expand_by_view`` does for daily rows.

    The result is materialized and has one row per view and index. Empty slices are dropped.
    """
    bounds = selections.withColumns(
        {column: F.unix_date(column) for column in ("first_day", "last_day")}
    )
    slice_offsets = {
        "before": F.size(F.filter("days", lambda day: day < F.col("first_day"))),
        "through": F.size(F.filter("days", lambda day: day <= F.col("last_day"))),
    }
    length = F.col("through") - F.col("before")
    slices = [
        F.slice(name, F.col("before") + 1, length).alias(name)
        for name in ("days", "values")
    ]
    joined = _join_view_selections(packed, bounds).withColumns(slice_offsets)
    return materialize(joined.select("view_id", "index_name", *slices)).where(
        F.size("days") > 0
    )


def _join_view_selections(df: DataFrame, selections: DataFrame) -> DataFrame:
    """Join selections to histories with salting, since a popular index may be in most views."""
    # Broadcasting the histories would leave all the work to the few tasks that read the views.
    histories = df.hint("merge")
    return salted_join(
        selections, histories, "index_id", spread_by=["view_id"], fan_out=HISTORY_ROWS
    )
