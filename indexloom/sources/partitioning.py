"""Table partitioning by date period, by hash of a key, or both."""

import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Target partition size for new tables, kept bounded because a merge rewrites whole partitions.
ROWS_PER_PARTITION = 1_000_000
# Trading days per period for each grain.
GRAIN_DAYS = {"year": 260, "month": 22, "day": 1}


class Partitioning(NamedTuple):
    """A partition spec: the ``date`` and ``key`` columns, date grain and hash bucket count.

    If ``grain`` or ``buckets`` is None, an existing table keeps its current setting and a new table
    derives it from the size of its first batch.
    """

    date: str | None
    key: str | None
    grain: str | None
    buckets: int | None

    @property
    def name(self) -> str:
        """The name of the partition column."""
        return "period" if self.date else "bucket"

    @property
    def expression(self) -> str:
        """SQL for the partition value, e.g. 202405 for a month or 20240503 for bucket 3 of 12."""
        bucket = f"pmod(hash({self.key}), {self.buckets})" if self.buckets > 1 else "0"
        return f"bigint({self.period_start(self.date)} + {bucket})"

    def period_start(self, date: str) -> str:
        """Return SQL for the lowest partition value in the period containing ``date``."""
        if not self.date:
            return "0"
        year = f"bigint(year({date}))"
        month = f"({year} * 100 + month({date}))"
        period_exprs = {
            "year": year,
            "month": month,
            "day": f"({month} * 100 + day({date}))",
        }
        return (
            f"{period_exprs[self.grain]} * {10 ** math.ceil(math.log10(self.buckets))}"
        )

    def like(self, grain: str | None, buckets: int) -> "Partitioning":
        """Return a copy with an existing table's settings, raising ValueError if they conflict."""
        if self.grain not in (None, grain) or self.buckets not in (None, buckets):
            raise ValueError(
                f"The table has grain {grain} and {buckets} bucket(s), which cannot be changed."
            )
        return self._replace(grain=grain, buckets=buckets)

    def sized_for(self, rows: DataFrame) -> "Partitioning":
        """Return a copy with any unset grain or bucket count sized for ``rows``.

        Sizing uses the peak daily row count, or the total row count if there is no date column.
        """
        if (self.grain or not self.date) and (self.buckets or not self.key):
            return self._replace(buckets=self.buckets or 1)
        if not self.date:
            return self._replace(
                buckets=max(1, math.ceil(rows.count() / ROWS_PER_PARTITION))
            )
        daily_counts_df = rows.groupBy(F.col(self.date).cast("date")).count()
        parts_per_day = (
            daily_counts_df.agg(F.max("count")).first()[0] or 1
        ) / ROWS_PER_PARTITION
        grain = self.grain or next(
            (
                grain
                for grain in ("year", "month")
                if parts_per_day * GRAIN_DAYS[grain] <= 1
            ),
            "month" if self.key else "day",
        )
        buckets = self.buckets or (
            math.ceil(parts_per_day * GRAIN_DAYS[grain]) if self.key else 1
        )
        return self._replace(grain=grain, buckets=buckets)


def partition_by_period(
    date: str,
    grain: str | None = None,
    key: str | None = None,
    buckets: int | None = None,
) -> Partitioning:
    """Partition by 'year', 'month' or 'day', optionally subpartitioned by hash of ``key``."""
    if grain not in (None, *GRAIN_DAYS):
        raise ValueError(f"Unknown grain {grain!r}; choose from {list(GRAIN_DAYS)}.")
    return Partitioning(date, key, grain, buckets)


def partition_by_hash(key: str, buckets: int | None = None) -> Partitioning:
    """Hash-partition by ``key`` into a fixed number of evenly sized buckets."""
    return Partitioning(None, key, None, buckets)
