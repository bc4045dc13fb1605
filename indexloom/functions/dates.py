"""Date and time expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from indexloom.functions import ColumnOrName, as_column

# Codes for the dashboard's period slicer: lookback periods in months, and year to date.
PERIOD_MONTHS = {"6M": 6, "1Y": 12, "5Y": 60}
YEAR_TO_DATE = "YTD"
PERIOD_CODES = (*PERIOD_MONTHS, YEAR_TO_DATE)


def is_weekday(date: ColumnOrName = "date") -> Column:
    """Return whether the date falls on Monday through Friday."""
    return F.weekday(date) < 5


def month_start(date: ColumnOrName = "date") -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date, "month")


def month_label(date: ColumnOrName) -> Column:
    """Format a date as 'yyyy-MM'."""
    return F.substring_index(as_column(date).cast("string"), "-", 2)


def hour_start(moment: ColumnOrName) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour.

    ``date_trunc`` would convert through the session time zone and shift timestamps that fall in a
    daylight saving time gap.
    """
    midnight = as_column(moment).cast("date").cast("timestamp_ntz")
    return midnight + F.make_dt_interval(hours=F.hour(moment))


def period_start(period_code: Column, as_of: Column) -> Column:
    """Return the start of the period ending on ``as_of``, or null for a null or unknown code."""
    start = F.when(period_code == YEAR_TO_DATE, F.trunc(as_of, "year"))
    for code, months in PERIOD_MONTHS.items():
        start = start.when(
            period_code == code, F.date_add(F.add_months(as_of, -months), 1)
        )
    return start
