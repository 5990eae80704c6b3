"""Stateless projections and filters that also work on streaming DataFrames."""

from collections import Counter
from collections.abc import Collection, Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, nanvl, when
from pyspark.sql.types import DataType, DoubleType, FloatType

from flagfall.functions.calendar import Month
from flagfall.functions.names import col, cols, normalize_name
from flagfall.functions.numeric import sum_columns, any_of, is_true


def normalize_names(df: DataFrame) -> DataFrame:
    """Lowercase the column names and replace spaces with underscores."""
    names = [normalize_name(name) for name in df.columns]
    if duplicate_names := [name for name, count in Counter(names).items() if count > 1]:
        raise ValueError(f"Several columns would be named {', '.join(duplicate_names)}")
    return df.toDF(*names)


def columns_of_type(df: DataFrame, *types: type[DataType]) -> list[str]:
    """Return the names of columns with the given types, in schema order."""
    return [field.name for field in df.schema if isinstance(field.dataType, types)]


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null, since Spark treats NaN as greater than any number."""
    null = lit(None)
    return df.withColumns(
        {
            name: nanvl(col(name), null)
            for name in columns_of_type(df, DoubleType, FloatType)
        }
    )


def absolute_values(df: DataFrame) -> DataFrame:
    """Take the absolute value of every double column. Integer columns such as IDs are unchanged."""
    return df.withColumns(
        {name: F.abs(col(name)) for name in columns_of_type(df, DoubleType)}
    )


def replace_values(
    df: DataFrame, replacements: Mapping[str, Mapping[Any, Any]]
) -> DataFrame:
    """Replace exact matches using a ``{column: {old: new}}`` mapping."""
    for name, mapping in replacements.items():
        value = col(name)
        for old, new in mapping.items():
            value = when(col(name) == old, new).otherwise(value)
        df = df.withColumn(name, value)
    return df


def filter_in_month(df: DataFrame, column: str, month: Month) -> DataFrame:
    """Return the rows whose timestamp falls within the month."""
    return df.filter(month.contains(col(column)))


def filter_outside_month(df: DataFrame, column: str, month: Month) -> DataFrame:
    """Return the rows excluded by :func:`filter_in_month`, including those with a null timestamp."""
    return df.filter(col(column).isNull() | ~month.contains(col(column)))


def any_negative(columns: Iterable[str]) -> Column:
    """Check whether any column is negative. A null in one column doesn't mask a negative in another."""
    return any_of(value < 0 for value in cols(columns))


def recompute_total(df: DataFrame, total: str, parts: Sequence[str]) -> DataFrame:
    """Set ``total`` to the unrounded sum of ``parts``, or null if any part is null."""
    return df.withColumn(total, sum_columns(cols(parts)))


def total_matches_parts(
    total: str, parts: Sequence[str], optional: Collection[str], tolerance: float
) -> Column:
    """Check that ``parts`` sum to ``total``. Nulls in ``optional`` parts count as 0; any other null fails the check."""
    expected = sum_columns(
        coalesce(col(name), lit(0.0)) if name in optional else col(name)
        for name in parts
    )
    return is_true(F.abs(col(total) - expected) < tolerance)
