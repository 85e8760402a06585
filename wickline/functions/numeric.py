"""ANSI-safe arithmetic with explicit null and zero handling."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning Column inputs unchanged."""
    return F.col(value) if isinstance(value, str) else value


def finite(value: ColumnOrName) -> Column:
    """Return the value, or null if it is infinite or NaN."""
    return F.when(F.abs(value) < math.inf, as_column(value))


def positive(value: ColumnOrName) -> Column:
    """Return the value if it is greater than zero, otherwise null."""
    value = as_column(value)
    return F.when(value > 0, value)


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace null with zero."""
    return F.coalesce(value, F.lit(0))


def to_numbers(texts: ColumnOrName) -> Column:
    """Cast an array of numeric strings to doubles, with null for each unparseable element.

    Any letter other than the exponent marker makes the whole array null, since a cast would accept ``NaN`` and ``1d``.
    """
    return F.when(
        ~F.array_join(texts, "").rlike("[a-df-zA-DF-Z]"),
        as_column(texts).try_cast("array<double>"),
    )


def all_finite(numbers: ColumnOrName) -> Column:
    """Check that an array contains no infinities or NaN. Relies on Spark ordering NaN above infinity."""
    return (F.array_min(numbers) > -math.inf) & (F.array_max(numbers) < math.inf)


def safe_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, default: float
) -> Column:
    """Return the quotient, or ``default`` if either operand is null or the denominator is zero."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(float(default)))


def percent_of(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if either is null or ``total`` is zero."""
    return F.try_divide(as_column(part) * 100, total)


def percent_change(value: ColumnOrName, base: ColumnOrName) -> Column:
    """Return the percent change from ``base``, or null if either input is null or ``base`` is zero."""
    return (F.try_divide(value, base) - 1) * 100


def relative_change(value: ColumnOrName, base: ColumnOrName) -> Column:
    """Return the fractional change from ``base``. A zero base gives signed infinity, or null if both are zero."""
    value, base = as_column(value), as_column(base)
    change_from_zero = F.when(
        base == 0, F.nullif(F.signum(value), F.lit(0.0)) * math.inf
    )
    return F.coalesce(F.try_divide(value, base) - 1, change_from_zero)


def clamp(value: ColumnOrName, low: float, high: float) -> Column:
    """Clamp the value to ``[low, high]``, preserving nulls."""
    value = as_column(value)
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def weighted_mean(value: ColumnOrName, weight: ColumnOrName) -> Column:
    """Aggregate rows with a non-null value and a positive weight into a weighted mean, or null if there are none."""
    value = as_column(value)
    weight = F.when(value.isNotNull(), positive(weight))
    return F.try_divide(F.sum(value * weight), F.sum(weight))
