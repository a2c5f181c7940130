"""Arithmetic helpers that implement the null handling shared by all marts and reports.

A sum with no non-null values is 0. A ratio with a null operand or a zero denominator is null. A comparison
with null is false, and the row still counts toward the denominator of a proportion.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stocklane.policy import TOLERANCE

MAX_MEASURE_VALUE = 1e100
"""Models clip inputs to this magnitude so that one extreme outlier cannot overflow their sums of squares."""


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0. For a nullable flag, this treats null as false."""
    return F.coalesce(value, F.lit(0))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 for a group with no non-null values."""
    return coalesce_zero(F.sum(value))


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum a column over the rows that match a condition, returning 0 if none match."""
    return total(F.when(condition, as_column(value)))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning null instead of raising on division by zero."""
    return F.try_divide(numerator, denominator)


def fraction_where(condition: Column | str) -> Column:
    """Return the fraction of all rows in a group that match a condition."""
    return safe_divide(F.count_if(condition), F.count("*"))


def holds(condition: Column) -> Column:
    """Evaluate a condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def differs(
    left: Column | str, right: Column | str, tolerance: float = TOLERANCE
) -> Column:
    """Check whether two values differ by more than ``tolerance``. False if either is null."""
    return holds(F.abs(as_column(left) - as_column(right)) > tolerance)


def positive_part(value: Column | str) -> Column:
    """Replace negative and null values with 0."""
    return F.greatest(value, F.lit(0))


def clip(value: Column | str, lower: float, upper: float) -> Column:
    """Clamp a value to the given bounds. Unlike ``least`` and ``greatest``, this preserves nulls."""
    value = as_column(value)
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)


def truncate_units(units: Column) -> Column:
    """Truncate a quantity toward zero. Unlike ``floor``, this returns a double, so it cannot overflow."""
    return units - units % 1


def round_to_cents(amount: Column) -> Column:
    """Round a computed amount to a decimal with scale 2.

    Casting to scale 6 first keeps floating-point summation error from changing how half a cent rounds.
    """
    return F.round(amount.try_cast("decimal(36,6)"), 2)
