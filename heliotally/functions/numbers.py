"""Numeric expressions that safely handle null, NaN and infinite values."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite(name: str) -> Column:
    """Replace NaN and infinities with null. Spark orders NaN above every number."""
    value = F.col(name)
    return F.when(F.abs(value) < math.inf, value)


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def total(value: Column | str) -> Column:
    """Sum the values, returning 0 instead of null for empty or all-null input."""
    return null_to_zero(F.sum(value))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` if the denominator is positive, otherwise null."""
    return F.when(denominator > 0, F.try_divide(numerator, denominator))


def positive_part(value: Column) -> Column:
    """Clamp negative values to 0. Unlike ``greatest``, this preserves nulls."""
    return F.when(value < 0, 0.0).otherwise(value)
