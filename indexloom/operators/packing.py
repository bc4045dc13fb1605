"""Pack each series into one row for cheap replication and shuffles, and for NumPy use in tasks.

A packed row holds one value per date, so its size is bounded by the date range.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indexloom.runtime import get_parallelism

_SERIES_PER_CALL = 256


def pack_series(df: DataFrame, value_col: str = "daily_return") -> DataFrame:
    """Return one row per index with date-ordered ``days`` (since the Unix epoch) and ``values`` arrays."""
    point = F.struct(F.unix_date("date").alias("day"), F.col(value_col).alias("value"))
    points = df.groupBy("index_id").agg(
        F.sort_array(F.collect_list(point)).alias("points")
    )
    return points.select(
        "index_id",
        F.col("points.day").alias("days"),
        F.col("points.value").alias("values"),
    )


@dataclass(frozen=True)
class Points:
    """Several packed series concatenated into flat arrays, with nulls stored as NaN."""

    lengths: np.ndarray
    days: np.ndarray
    values: np.ndarray

    @classmethod
    def unpack(cls, packed: pa.Table | pa.RecordBatch, suffix: str = "") -> "Points":
        """Read the columns ``days<suffix>`` and ``values<suffix>``."""
        days = packed[f"days{suffix}"]
        values = packed[f"values{suffix}"]
        arrays = (
            pc.list_value_length(days),
            pc.list_flatten(days),
            pc.list_flatten(values),
        )
        return cls(*(array.to_numpy(zero_copy_only=False) for array in arrays))

    @property
    def owners(self) -> np.ndarray:
        """The position of the series that each value belongs to."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    @property
    def starts(self) -> np.ndarray:
        """The start offset of each series in the flat arrays."""
        return np.cumsum(self.lengths) - self.lengths

    def take(self, series_positions: np.ndarray) -> "Points":
        """Return the series at the given positions."""
        lengths = self.lengths[series_positions]
        offsets = np.repeat(
            self.starts[series_positions] - (np.cumsum(lengths) - lengths), lengths
        )
        offsets += np.arange(len(offsets))
        return Points(lengths, self.days[offsets], self.values[offsets])

    def on_dates(self, dates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return series-by-date values (NaN for gaps) and a 0/1 traded mask for sorted ``dates``."""
        offsets = np.flatnonzero(np.isin(self.days, dates))
        coords = self.owners[offsets], dates.searchsorted(self.days[offsets])
        values = np.full((len(self.lengths), len(dates)), np.nan)
        traded_mask = np.zeros(values.shape, np.float32)
        values[coords], traded_mask[coords] = self.values[offsets], 1
        return values, traded_mask

    def on_calendar(self, calendar_days: int) -> np.ndarray:
        """Return a series-by-day matrix with NaN for gaps. Dates must fit within ``calendar_days``.

        A date's column is its epoch day modulo ``calendar_days``, so it is the same in every task.
        """
        matrix = np.full((len(self.lengths), calendar_days), np.nan)
        matrix[self.owners, self.days % calendar_days] = self.values
        return matrix


def map_packed(
    packed: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], dict[str, pa.Array]],
    schema: str,
) -> DataFrame:
    """Repartition packed rows evenly across the cluster and apply ``batch_fn`` in small batches."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _SERIES_PER_CALL):
                yield pa.record_batch(batch_fn(batch.slice(start, _SERIES_PER_CALL)))

    keys = [name for name, dtype in packed.dtypes if not dtype.startswith("array")]
    return packed.repartition(get_parallelism(packed.sparkSession), *keys).mapInArrow(
        process_partition, schema
    )
