"""Tests for streaming jobs with out-of-order, duplicate and interrupted micro-batches."""

import datetime as dt
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from indexloom import schemas
from indexloom.queries import streams_sql
from indexloom.sources.inputs import Inputs
from indexloom.streaming import feed, landing, monitors
from indexloom.streaming.job import split_into_batches
from tests.awkward_tables import DATES
from tests.support import (
    assert_same_rows,
    date_at_offset,
    make_df,
    run_sql,
    stop_at_write,
)

ANY_ORDER_JOBS = {
    "bar upserts": (
        feed.BarUpserts,
        "vendor_bars",
        [],
        streams_sql.CURRENT_VENDOR_BARS,
    ),
    "monthly bars": (
        feed.MonthlyBars,
        "vendor_bars",
        ["universe"],
        streams_sql.MONTHLY_VENDOR_BARS,
    ),
    "feed activity": (
        partial(feed.FeedActivity, grain="month"),
        "vendor_bars",
        ["universe"],
        streams_sql.HOURLY_FEED_ACTIVITY,
    ),
    "landed lines": (
        landing.LandedLines,
        "csv_lines",
        [],
        streams_sql.LANDED_LINE_COUNTS,
    ),
    "drawdowns": (
        monitors.DrawdownMonitor,
        "daily_ohlcv",
        [],
        streams_sql.DRAWDOWN_STATUS,
    ),
}
DATE_ORDER_JOBS = {
    "indicators": (monitors.Indicators, [], streams_sql.DAILY_INDICATORS),
    "alerts": (monitors.RsiAlerts, ["index_dim"], streams_sql.RSI_ALERTS),
}


@pytest.fixture
def inputs(spark, awkward_dir):
    return Inputs(spark, awkward_dir)


def delete_checkpoint_commit(job_dir, batch_id):
    """Delete a batch's checkpoint commit to simulate a crash after its output was written."""
    for name in (f"{batch_id}", f".{batch_id}.crc"):
        (job_dir / "checkpoint" / "commits" / name).unlink()


@pytest.mark.parametrize("name", ANY_ORDER_JOBS)
def test_result_is_unaffected_by_reordering_duplicates_and_restarts(
    spark, inputs, tmp_path, name
):
    job_factory, source, static_tables, reference_sql = ANY_ORDER_JOBS[name]

    def make_job():
        return job_factory(
            spark, str(tmp_path), *[getattr(inputs, table) for table in static_tables]
        )

    source_df = getattr(inputs, source)
    bucket = F.pmod(F.xxhash64(*source_df.columns), F.lit(5))
    # Deliveries and bars may be duplicated in a later batch; each CSV line arrives exactly once.
    make_job().replay(
        [source_df.where(bucket < 2 if source == "csv_lines" else bucket <= 2)]
    )
    with stop_at_write(3), pytest.raises(StreamingQueryException, match="Stop"):
        make_job().replay([source_df.where(bucket >= 2)])
    make_job().catch_up(f"{tmp_path}/inbox")
    delete_checkpoint_commit(tmp_path, 1)
    make_job().catch_up(f"{tmp_path}/inbox")
    assert_same_rows(make_job().result(), run_sql(reference_sql, inputs.folder))


@pytest.mark.parametrize("name", DATE_ORDER_JOBS)
def test_state_persists_across_small_overlapping_batches(spark, inputs, tmp_path, name):
    job_factory, static_tables, reference_sql = DATE_ORDER_JOBS[name]
    job = job_factory(
        spark, str(tmp_path), *[getattr(inputs, table) for table in static_tables]
    )
    bounds = [DATES[n] for n in (0, 0, 13, 14, 49, 120, 399)]
    batches = [
        inputs.daily_ohlcv.where(F.col("date").between(*b))
        for b in zip(bounds, bounds[1:])
    ]
    job.replay(batches[:4])
    delete_checkpoint_commit(tmp_path, 3)
    assert_same_rows(job.replay(batches[4:]), run_sql(reference_sql, inputs.folder))


@pytest.mark.parametrize("name", DATE_ORDER_JOBS)
def test_late_bars_are_recorded_except_exact_duplicates(spark, inputs, tmp_path, name):
    def make_bars_df(closes):
        return make_df(
            spark,
            schemas.DAILY_OHLCV,
            [(1, date_at_offset(n), *[c] * 4, 1) for n, c in closes],
        )

    job_factory, static_tables, _ = DATE_ORDER_JOBS[name]
    job = job_factory(
        spark, str(tmp_path), *[getattr(inputs, table) for table in static_tables]
    )
    second_batch = [(3, 1.0), (55, 1.0), (56, 1.0), (57, 2.0), (60, 1.0), (60, 3.0)]
    job.replay(
        [
            make_bars_df((n, 1.0) for n in range(60) if n != 55),
            make_bars_df(second_batch),
        ]
    )
    assert sorted(job.late_bars().collect()) == [
        (1, date_at_offset(3), 1.0, "too_old"),
        (1, date_at_offset(55), 1.0, "late"),
        (1, date_at_offset(57), 2.0, "restated"),
        (1, date_at_offset(60), 3.0, "restated"),
    ]


def test_feed_table_rejects_mismatched_partition_grain(spark, tmp_path):
    bar_df = make_df(
        spark,
        schemas.VENDOR_DELIVERY,
        [(1, "T", date_at_offset(0), *[1.0] * 6, dt.datetime(2024, 1, 1))],
    )
    feed.BarUpserts(spark, str(tmp_path), "day").process(bar_df, 0)
    with pytest.raises(ValueError, match="has grain day"):
        feed.BarUpserts(spark, str(tmp_path), "year").process(bar_df, 1)
    job = feed.BarUpserts(spark, str(tmp_path), None)
    job.process(bar_df, 1)
    assert job.result().count() == 1


def test_retracting_only_bar_of_month_deletes_monthly_aggregate(spark, tmp_path):
    bar = (1, "T", date_at_offset(0), *[1.0] * 6, dt.datetime(2024, 1, 1))
    tombstone = (2, "T", date_at_offset(0), *[None] * 6, dt.datetime(2025, 1, 1))
    job = feed.MonthlyBars(
        spark, str(tmp_path), make_df(spark, schemas.UNIVERSE, [("A", "T")])
    )
    assert job.replay([make_df(spark, schemas.VENDOR_DELIVERY, [bar])]).count() == 1
    assert job.replay(
        [make_df(spark, schemas.VENDOR_DELIVERY, [tombstone, bar])]
    ).isEmpty()


def test_running_job_quarantines_deliveries_with_null_ticker_or_date(
    spark, inputs, tmp_path
):
    job = feed.BarUpserts(spark, str(tmp_path))
    inbox = f"{tmp_path}/inbox"
    inputs.vendor_bars.write.parquet(inbox)
    query = job.start(job.read_inbox(inbox), processingTime="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        job.quarantined(), inputs.vendor_bars.where("ticker IS NULL OR date IS NULL")
    )


def test_backfill_batches_cover_all_rows_in_order(spark):
    batches = split_into_batches(spark.range(1000), F.col("id"))
    ids = [sorted(row.id for row in batch.collect()) for batch in batches]
    assert len(ids) == 3 and all(ids)
    assert sum(ids, []) == list(range(1000))
