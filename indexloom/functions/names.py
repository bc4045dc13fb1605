"""Conversions between a series' display name, file key and file name."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from indexloom.functions import ColumnOrName, as_column

CSV_EXTENSION = ".csv"


def key_of_name(index_name: ColumnOrName) -> Column:
    """Convert a series name to a file key by replacing spaces and slashes with underscores."""
    return F.translate(index_name, " /", "__")


def name_of_key(file_key: ColumnOrName) -> Column:
    """Convert a file key to a name: replace underscores with spaces, then 'S P' with 'S&P'."""
    return F.replace(F.translate(file_key, "_", " "), F.lit("S P"), F.lit("S&P"))


def is_csv(file_name: ColumnOrName) -> Column:
    """Return whether the file name has the CSV extension of a series file (case-sensitive)."""
    return as_column(file_name).endswith(CSV_EXTENSION)


def key_of_file(file_name: ColumnOrName) -> Column:
    """Strip the CSV extension from a file name; return null for non-CSV files."""
    return F.when(
        is_csv(file_name), F.left(file_name, F.length(file_name) - len(CSV_EXTENSION))
    )


def file_name_from_key(file_key: ColumnOrName) -> Column:
    """Return the CSV file name for a file key."""
    return F.concat(file_key, F.lit(CSV_EXTENSION))
