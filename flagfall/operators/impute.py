"""Missing value imputation. The rules leave non-missing values unchanged."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, when
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
)

from flagfall.functions.names import col
from flagfall.operators.aggregates import median, mode
from flagfall.operators.columns import columns_of_type, nan_to_null
from flagfall.operators.rules import AuditEntry, Rule
from flagfall.operators.statistics import Statistics

# Missing value markers used in the audit lookup for numeric and string columns.
NUMBER_GAP, TEXT_GAP = "NaN", "None"
UNKNOWN = "Unknown"


@dataclass(frozen=True)
class FillConstant(Rule):
    """Fill nulls with a constant."""

    column: str
    value: float | str
    learns = False

    def result(self, stats: Statistics) -> Column:
        return coalesce(col(self.column), lit(self.value))

    def audit(self, stats: Statistics) -> list[AuditEntry]:
        missing_marker = TEXT_GAP if isinstance(self.value, str) else NUMBER_GAP
        return [AuditEntry(self.column, missing_marker, str(self.value))]


@dataclass(frozen=True)
class FillMode(Rule):
    """Fill nulls with the mode, choosing the smallest value on a tie. An all-null column stays null."""

    column: str
    gap: str = TEXT_GAP

    def learn(self, counts: DataFrame, scope: Sequence[str]) -> Statistics:
        return Statistics().including(mode(counts, self.column, scope), scope)

    def result(self, stats: Statistics) -> Column:
        return coalesce(col(self.column), stats["mode"])

    def audit(self, stats: Statistics) -> list[AuditEntry]:
        value = stats.constants["mode"]
        return [
            AuditEntry(
                self.column,
                self.gap,
                f"{value:.1f}" if isinstance(value, (int, float)) else value,
            )
        ]


@dataclass(frozen=True)
class FillGroupMedian(Rule):
    """Fill nulls with the group median, or with ``default`` if a group key is null or the group has no values."""

    column: str
    by: tuple[str, ...]
    default: float = 0.0

    @property
    def inputs(self) -> tuple[str, ...]:
        return (self.column, *self.by)

    def learn(self, counts: DataFrame, scope: Sequence[str]) -> Statistics:
        group_keys = (*scope, *self.by)
        return Statistics().including(
            median(counts, self.column, group_keys), group_keys
        )

    def result(self, stats: Statistics) -> Column:
        return coalesce(col(self.column), stats["median"], lit(self.default))


def fill_numbers(df: DataFrame) -> DataFrame:
    """Replace null and NaN with 0 in all double, float, short, int and long columns."""
    numeric_columns = columns_of_type(
        df, DoubleType, FloatType, ShortType, IntegerType, LongType
    )
    fill_exprs = {
        name: coalesce(col(name), lit(0).cast(df.schema[name].dataType))
        for name in numeric_columns
    }
    return nan_to_null(df).withColumns(fill_exprs)


def normalize_unknown(text: Column) -> Column:
    """Replace nulls and strings containing ``Unknown`` (case-sensitive) with ``Unknown``."""
    return when(~text.contains(UNKNOWN), text).otherwise(UNKNOWN)


def fill_text(df: DataFrame) -> DataFrame:
    """Apply :func:`normalize_unknown` to every string column."""
    return df.withColumns(
        {name: normalize_unknown(col(name)) for name in columns_of_type(df, StringType)}
    )
