"""Rounding rules for published metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, try_divide

BYTES_PER_MIB = 1024 * 1024


def bytes_to_mib(byte_count: Column) -> Column:
    """Convert bytes to MiB, rounded half-even to three places, as a decimal so sums stay exact."""
    return bround(byte_count / BYTES_PER_MIB, 3).cast("decimal(20,3)")


def exact_mean(total: Column, count: Column) -> Column:
    """Return ``total / count`` rounded half away from zero to two places; null for a zero count.

    Decimal division is required: as a double, 201 / 200 is slightly below 1.005.
    """
    quotient = try_divide(total.cast("decimal(19,0)"), count.cast("decimal(19,0)"))
    return F.round(quotient, 2).cast("decimal(12,2)")


def is_finite(number: Column | str) -> Column:
    """Check that a number is neither NaN nor infinite. Null input returns null."""
    return F.abs(number) < float("inf")
