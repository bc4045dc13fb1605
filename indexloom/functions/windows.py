"""Window specifications partitioned by series and ordered by date.

Bars should already be deduplicated by series and date. Partition size is then bounded by the date
range (36,525 days per century), regardless of how many duplicates or corrections were delivered.
"""

from pyspark.sql import Window, WindowSpec


def date_ordered_window(key: str = "index_id") -> WindowSpec:
    """Return a window partitioned by ``key`` and ordered by date."""
    return Window.partitionBy(key).orderBy("date")


def trailing_window(size: int, key: str = "index_id") -> WindowSpec:
    """Return a window over the current row and up to ``size - 1`` preceding rows."""
    return date_ordered_window(key).rowsBetween(1 - size, Window.currentRow)


def expanding_window(key: str = "index_id") -> WindowSpec:
    """Return a window over the current row and all preceding rows."""
    return date_ordered_window(key).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def preceding_window(key: str = "index_id") -> WindowSpec:
    """Return a window over all preceding rows, excluding the current row."""
    return date_ordered_window(key).rowsBetween(Window.unboundedPreceding, -1)
