"""Data quality queries for the vendor feed, landed files and bars, and stored prices."""

from pyspark.sql import DataFrame, SparkSession

from indexloom.operators import (
    episodes,
    intake_audits,
    revisions,
    sketches,
    vendor,
    warehouse_audits,
)
from indexloom.runtime import make_scratch_path
from indexloom.sources.inputs import Inputs
from indexloom.sources.outputs import OutputFolder
from indexloom.sources.raw_lines import bad_lines, parse_lines


def bar_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report vendor bars with missing values or invalid dates, prices or volumes, per ticker."""
    return intake_audits.build_bar_quality_report(Inputs(spark, data_dir).vendor_bars)


def bar_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each vendor bar with its validity interval."""
    return revisions.build_revision_history(Inputs(spark, data_dir).vendor_bars)


def adjustment_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dates on which a ticker's adjustment factor changes, restating its earlier history."""
    return vendor.adjustment_events(Inputs(spark, data_dir).vendor_bars)


def approx_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct ticker and bar counts in the vendor feed per month, year and overall."""
    return sketches.estimate_feed_coverage(Inputs(spark, data_dir).vendor_bars)


def series_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check series names for file key round-tripping, collisions and metadata before ingestion."""
    inputs = Inputs(spark, data_dir)
    return intake_audits.audit_series_keys(inputs.universe, inputs.series_metadata)


def landed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the loader accepts, rejects or ignores each landed file."""
    inputs = Inputs(spark, data_dir)
    return intake_audits.audit_landed_files(inputs.csv_lines, inputs.series_metadata)


def quarantine_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine CSV lines that do not match the raw bar schema, with a rejection reason."""
    output = OutputFolder(spark, make_scratch_path(spark, "quarantine"))
    parsed = parse_lines(Inputs(spark, data_dir).csv_lines)
    return output.write("quarantined_lines", bad_lines(parsed))


def duplicate_date_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate dates in each landed series, distinguishing exact duplicates from conflicts."""
    return intake_audits.find_duplicate_dates(Inputs(spark, data_dir).raw_bars)


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining after each ingestion stage, per landed series."""
    inputs = Inputs(spark, data_dir)
    return intake_audits.count_rows_by_stage(inputs.raw_bars, inputs.series_metadata)


def missing_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dates missing from a stored index on which its country's market was open."""
    inputs = Inputs(spark, data_dir)
    return warehouse_audits.find_missing_trading_days(inputs.prices, inputs.index_dim)


def stale_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of five or more days with an unchanged stored close."""
    return episodes.stale_price_runs(Inputs(spark, data_dir).prices)


def reconcile_vendor_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dates on which the stored and vendor closes differ or one is missing."""
    inputs = Inputs(spark, data_dir)
    return warehouse_audits.reconcile_closes(
        inputs.daily_ohlcv, inputs.index_dim, inputs.vendor_bars, inputs.universe
    )


def stored_indicator_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find indicator rows that are stale, missing or orphaned (no matching price)."""
    inputs = Inputs(spark, data_dir)
    return warehouse_audits.audit_stored_indicators(inputs.prices, inputs.indicators)


def volume_overflows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List daily and aggregated volumes that overflow a 64-bit integer."""
    inputs = Inputs(spark, data_dir)
    return warehouse_audits.volume_overflows(
        inputs.raw_bars, inputs.prices, inputs.vendor_bars
    )
