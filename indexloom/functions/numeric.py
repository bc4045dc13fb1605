"""Arithmetic that returns null instead of raising, and rounding with decimal semantics."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from indexloom.functions import ColumnOrName, as_column

# Tolerances for treating a double just below a rounding midpoint as a tie. The absolute tolerance
# is in units of the last retained digit; the relative one covers the error of a short sum.
ROUNDING_ABS_TOLERANCE = 1e-8
ROUNDING_REL_TOLERANCE = 4e-15
_MAX_TOLERANCE_MAGNITUDE = 1e12


def finite(value: ColumnOrName) -> Column:
    """Cast to double, replacing NaN and infinite values with null."""
    number = as_column(value).cast("double")
    return F.when(F.abs(number) < math.inf, number)


def relative_change(new: ColumnOrName, old: ColumnOrName) -> Column:
    """Return ``new / old - 1`` as a fraction, or null if ``old`` is zero."""
    return F.try_divide(new, old) - 1


def whole_volume(volume: ColumnOrName) -> Column:
    """Truncate the volume toward zero; return 0 if it is null or cannot be cast to bigint."""
    return F.coalesce(as_column(volume).try_cast("bigint"), F.lit(0))


def overflows_int64(volume: ColumnOrName) -> Column:
    """Return whether the volume is finite but overflows a 64-bit integer."""
    return finite(volume).isNotNull() & as_column(volume).try_cast("bigint").isNull()


def round_half_away(value: ColumnOrName, places: int) -> Column:
    """Round half away from zero, matching decimal arithmetic.

    The mean of 10.00 and 10.01 is an exact tie, but as a double it falls just below the midpoint,
    so Spark's ``round`` rounds it down. A small tolerance offsets this floating-point error.
    """
    value = as_column(value)
    scale = 10.0**places
    scaled = F.abs(value) * scale
    magnitude = (
        F.rint(scaled * (1 + ROUNDING_REL_TOLERANCE) + ROUNDING_ABS_TOLERANCE) / scale
    )
    return (
        F.when(scaled >= _MAX_TOLERANCE_MAGNITUDE, F.round(value, places))
        .when(value < 0, 0.0 - magnitude)
        .otherwise(magnitude)
    )
