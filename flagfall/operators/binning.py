"""Equal-width binning of numeric columns: per-row bin indices, histograms and frequency classes.

Values are compared with explicit bin edges. Dividing by the bin width instead would assign some values that lie
exactly on an edge to the wrong bin.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count_if, lit, when

from flagfall.functions.names import col, cols
from flagfall.functions.numeric import sum_columns
from flagfall.operators.reshape import build_summary_table
from flagfall.operators.rules import AuditEntry, FittedRule, Rule
from flagfall.operators.statistics import Statistics
from flagfall.runtime.literal import create_literal_df


@dataclass(frozen=True)
class EqualWidthBins(Rule):
    """Add ``<column>_range``, the value's zero-based bin index, with one bin per label.

    A value on an edge is assigned to the lower bin, and a constant column to the middle bin.
    """

    column: str
    labels: tuple[str, ...]

    @property
    def output(self) -> str:
        return f"{self.column}_range"

    def learn(self, counts: DataFrame, scope: Sequence[str]) -> Statistics:
        value = col(self.column)
        bounds = counts.groupBy(cols(scope)).agg(
            F.min(value).alias("least"), F.max(value).alias("greatest")
        )
        return Statistics().including(bounds, scope)

    def result(self, stats: Statistics) -> Column:
        value = col(self.column)
        min_value = stats["least"]
        max_value = stats["greatest"]
        num_bins = len(self.labels)
        width = (max_value - min_value) / num_bins
        bin_index = sum_columns(
            [
                lit(0),
                *(
                    (value > min_value + i * width).cast("int")
                    for i in range(1, num_bins)
                ),
            ]
        )
        return when(
            value.isNotNull(),
            when(min_value == max_value, (num_bins - 1) // 2).otherwise(bin_index),
        )

    def audit(self, stats: Statistics) -> list[AuditEntry]:
        return [
            AuditEntry(self.output, label, str(bin_index))
            for bin_index, label in enumerate(self.labels)
        ]


def fit_bins(df: DataFrame, rules: Sequence[EqualWidthBins]) -> list[FittedRule]:
    """Fit bins to a whole table. Min and max need no frequency table, so each task shuffles a single row."""
    bounds = _compute_min_max(df, [rule.column for rule in rules])
    return [
        FittedRule(rule, Statistics.of(least=low, greatest=high))
        for rule, (low, high) in zip(rules, bounds)
    ]


def histograms(df: DataFrame, bins: Mapping[str, int]) -> DataFrame:
    """Count each column's values in the given number of bins between its minimum and maximum.

    Bins include their lower edge, and the last also includes its upper edge. A constant column's range is widened by
    0.5 on each side. Returns ``column_name``, ``bin_no`` (1-based), ``lower_edge``, ``upper_edge`` and ``row_count``.
    """

    def compute_edges(min_value: float, max_value: float, num_bins: int) -> list[float]:
        if min_value == max_value:
            min_value, max_value = min_value - 0.5, max_value + 0.5
        return [
            min_value + i * ((max_value - min_value) / num_bins)
            for i in range(num_bins)
        ] + [max_value]

    def is_in_bin(value: Column, lower: float, upper: float, is_last: bool) -> Column:
        return (value >= lower) & ((value <= upper) if is_last else (value < upper))

    return _count_per_bin(df, bins, compute_edges, is_in_bin)


def frequency_classes(df: DataFrame, edge_counts: Mapping[str, int]) -> DataFrame:
    """Count each column's values between k edges that start at its minimum, spaced ``(range + 1) / k`` apart.

    Classes are ``(lower, upper]`` intervals, so the minimum and values above the last edge are excluded.
    :func:`histograms` counts every value and has the same output schema.
    """

    def compute_edges(
        min_value: float, max_value: float, num_edges: int
    ) -> list[float]:
        return [
            min_value + i * ((max_value - min_value + 1) / num_edges)
            for i in range(num_edges)
        ]

    def is_in_bin(value: Column, lower: float, upper: float, is_last: bool) -> Column:
        return (value > lower) & (value <= upper)

    return _count_per_bin(df, edge_counts, compute_edges, is_in_bin)


def _count_per_bin(
    df: DataFrame,
    counts: Mapping[str, int],
    compute_edges: Callable[[float, float, int], list[float]],
    is_in_bin: Callable[[Column, float, float, bool], Column],
) -> DataFrame:
    """Find min and max in one pass and count rows per bin in a second. Keep empty bins but omit all-null columns."""
    bins = []
    for name, (min_value, max_value) in zip(counts, _compute_min_max(df, counts)):
        intervals = (
            []
            if min_value is None
            else list(pairwise(compute_edges(min_value, max_value, counts[name])))
        )
        for bin_no, (lower, upper) in enumerate(intervals, start=1):
            bins.append(
                (
                    name,
                    bin_no,
                    lower,
                    upper,
                    count_if(
                        is_in_bin(col(name), lower, upper, bin_no == len(intervals))
                    ),
                )
            )
    schema = "column_name string, bin_no int, lower_edge double, upper_edge double, row_count bigint"
    empty_df = create_literal_df(df.sparkSession, [], schema)
    return build_summary_table(df, empty_df.columns, bins) if bins else empty_df


def _compute_min_max(df: DataFrame, columns: Iterable[str]) -> Row:
    return df.agg(
        *(
            array(F.min(value), F.max(value)).cast("array<double>")
            for value in cols(columns)
        )
    ).first()
