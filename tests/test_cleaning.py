"""Tests for cleaning landed bars and building revision history from vendor deliveries."""

import datetime as dt
import math

import pytest

from indexloom import schemas
from indexloom.operators import cleaning, revisions
from indexloom.queries.audits_sql import BAR_REVISION_HISTORY
from indexloom.sources.inputs import Inputs
from tests.support import (
    assert_same_rows,
    date_at_offset,
    make_df,
    run_sql,
    collect_tuples,
)


def test_forward_fill_uses_weekend_bars_and_preserves_leading_nulls(spark):
    rows = [
        (1, date_at_offset(2), None, 11.0, 9.0, 10.0, 100.0, "A"),
        (2, date_at_offset(3), None, math.nan, None, None, 500.0, "A"),
        (3, date_at_offset(4), 10.0, 12.0, 9.0, math.inf, None, "A"),
        (4, date_at_offset(5), 11.0, 14.0, 10.0, 13.0, 50.0, "A"),
        (5, date_at_offset(7), 12.0, None, 11.0, None, 1.9, "A"),
        (6, date_at_offset(7), None, None, None, 1.0, None, "a"),
    ]
    cleaned_df = cleaning.clean_bars(make_df(spark, schemas.LANDED_BARS, rows))
    assert collect_tuples(cleaned_df.orderBy("index_name", "date")) == [
        ("A", date_at_offset(2), None, 11, 9, 10, 100),
        ("A", date_at_offset(4), 10, 12, 9, 10, 0),
        ("A", date_at_offset(7), 12, 14, 11, 13, 1),
        ("a", date_at_offset(7), None, None, None, 1, 0),
    ]


def test_drops_date_when_latest_bar_is_all_null(spark):
    rows = [
        (1, date_at_offset(0), *[1.0] * 5, "A"),
        (2, date_at_offset(0), *[None] * 5, "A"),
    ]
    assert cleaning.clean_bars(make_df(spark, schemas.LANDED_BARS, rows)).isEmpty()


def test_clean_bars_is_idempotent(spark, awkward_dir):
    cleaned_df = cleaning.clean_bars(Inputs(spark, awkward_dir).raw_bars)
    assert_same_rows(cleaning.clean_bars(cleaned_df, order="date"), cleaned_df)


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("rows_per_task", [1, 50])
def test_revision_history_for_skewed_keys_matches_reference_sql(
    spark, awkward_dir, rows_per_task
):
    history_df = revisions.build_revision_history(
        Inputs(spark, awkward_dir).vendor_bars, rows_per_task
    )
    assert_same_rows(history_df, run_sql(BAR_REVISION_HISTORY, awkward_dir))


@pytest.mark.usefixtures("many_partitions")
def test_version_can_span_multiple_chunks(spark):
    timestamps = [dt.datetime(2024, 1, 1) + dt.timedelta(seconds=n) for n in range(600)]
    rows = [
        (n, "T", date_at_offset(0), *[float(n == 500)] * 6, timestamps[n])
        for n in range(600)
    ]
    history_df = revisions.build_revision_history(
        make_df(spark, schemas.VENDOR_DELIVERY, rows), 10
    )
    assert collect_tuples(history_df.drop("ticker", "date").orderBy("version_no")) == [
        (1, 0, 0.0, timestamps[0], timestamps[500]),
        (2, 500, 1.0, timestamps[500], timestamps[501]),
        (3, 501, 0.0, timestamps[501], None),
    ]
