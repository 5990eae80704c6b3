"""Arithmetic and boolean column expressions."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, rint, try_divide


def round_half_even(value: Column, decimals: int) -> Column:
    """Apply banker's rounding in double precision, matching NumPy: 0.125 rounds to 0.12 and 0.375 to 0.38."""
    scale = 10.0**decimals
    return rint(value * scale) / scale


def sum_columns(columns: Iterable[Column]) -> Column:
    """Sum the columns from left to right; null if any value is null."""
    return reduce(operator.add, columns)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def is_true(condition: Column) -> Column:
    """Coalesce a null condition to false so that it can be negated and counted safely."""
    return coalesce(condition, lit(False))


def sum_or_zero(column: Column | str) -> Column:
    """Aggregate: sum the non-null values, returning 0 if there are none."""
    return coalesce(F.sum(column), lit(0))


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``; null if ``total`` is 0."""
    return try_divide(part * 100.0, total)
