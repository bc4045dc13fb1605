"""Bar revision history with a validity interval for each version (SCD Type 2)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from indexloom.operators.ordering import with_range_slices
from indexloom.operators.skew import ROWS_PER_KEY, find_hot_keys
from indexloom.operators.vendor import usable_deliveries
from indexloom.schemas import VENDOR_VALUE_COLUMNS

_BAR_KEY = ["ticker", "date"]
_SLICE_KEY = [*_BAR_KEY, "slice"]
_ARRIVAL_ORDER = ["valid_from", "delivery_id"]
_OUTPUT_COLUMNS = [
    *_BAR_KEY,
    "version_no",
    "delivery_id",
    "numbers.close",
    "valid_from",
    "valid_to",
]


def build_revision_history(
    deliveries: DataFrame, rows_per_task: int = ROWS_PER_KEY
) -> DataFrame:
    """Return one row per version of each bar. A delivery that changes any value starts a version.

    The number of deliveries per bar is unbounded, so bars with more than ``rows_per_task``
    deliveries are processed in range slices instead of a single window partition.
    """
    df = usable_deliveries(deliveries).select(
        *_BAR_KEY,
        "delivery_id",
        F.col("received_at").alias("valid_from"),
        F.struct(*VENDOR_VALUE_COLUMNS).alias("numbers"),
    )
    hot_keys = find_hot_keys(df, _BAR_KEY, rows_per_task)
    if hot_keys is None:
        return _build_unsliced_versions(df)
    marked = hot_keys.mark(df, spread_by=["delivery_id"])
    return _build_unsliced_versions(
        marked.where("parts = 1").drop("parts")
    ).unionByName(_build_sliced_versions(marked.where("parts > 1").drop("parts")))


def _mark_changes(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Add ``is_change``: null on a partition's first row, false for a duplicate of the previous row."""
    previous_values = F.lag("numbers").over(
        Window.partitionBy(*partition_cols).orderBy(*_ARRIVAL_ORDER)
    )
    return df.withColumn("is_change", F.col("numbers") != previous_values)


def _number_versions(versions: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    arrival_window = Window.partitionBy(*partition_cols).orderBy(*_ARRIVAL_ORDER)
    return versions.withColumns(
        {
            "version_no": F.row_number().over(arrival_window).cast("bigint"),
            "valid_to": F.lead("valid_from").over(arrival_window),
        }
    )


def _build_unsliced_versions(df: DataFrame) -> DataFrame:
    versions = _mark_changes(df, _BAR_KEY).where(F.coalesce("is_change", F.lit(True)))
    return _number_versions(versions, _BAR_KEY).select(*_OUTPUT_COLUMNS)


def _build_sliced_versions(df: DataFrame) -> DataFrame:
    marked = _mark_changes(
        with_range_slices(df.distinct(), *_BAR_KEY, *_ARRIVAL_ORDER), _SLICE_KEY
    )
    versions = marked.join(_compute_slice_boundaries(marked), _SLICE_KEY).where(
        F.coalesce("is_change", "opens_version")
    )
    cross_slice_cols = {
        "version_no": F.col("version_no") + F.col("versions_before"),
        "valid_to": F.coalesce("valid_to", "next_start"),
    }
    return (
        _number_versions(versions, _SLICE_KEY)
        .withColumns(cross_slice_cols)
        .select(*_OUTPUT_COLUMNS)
    )


def _compute_slice_boundaries(marked: DataFrame) -> DataFrame:
    """Compute the metadata needed to merge a bar's versions across slices.

    For each slice, return whether its first row starts a version, the number of versions in
    earlier slices, and the start time of the first version in a later slice.
    """
    slice_stats = marked.groupBy(*_SLICE_KEY).agg(
        F.min(F.struct(*_ARRIVAL_ORDER, "numbers")).alias("head"),
        F.max(F.struct(*_ARRIVAL_ORDER, "numbers")).alias("tail"),
        F.count_if("is_change").alias("changes"),
        F.min(F.when(F.col("is_change"), F.col("valid_from"))).alias("first_change"),
    )
    bar_window = Window.partitionBy(*_BAR_KEY).orderBy("slice")
    later_slices_window = bar_window.orderBy(F.desc("slice")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    opens_version = ~F.col("head.numbers").eqNullSafe(
        F.lag("tail.numbers").over(bar_window)
    )
    version_count = F.col("changes") + F.col("opens_version").cast("int")
    first_version_start = F.when(
        F.col("opens_version"), F.col("head.valid_from")
    ).otherwise(F.col("first_change"))
    return slice_stats.withColumn("opens_version", opens_version).select(
        *_SLICE_KEY,
        "opens_version",
        (F.sum(version_count).over(bar_window) - version_count).alias(
            "versions_before"
        ),
        F.min(first_version_start).over(later_slices_window).alias("next_start"),
    )
