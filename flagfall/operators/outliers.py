"""Outlier detectors for numeric columns. Nulls are never flagged as outliers."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from flagfall.functions.names import col, cols
from flagfall.functions.numeric import is_true, percentage, sum_or_zero
from flagfall.operators.aggregates import least_squares, median, sigma_bounds
from flagfall.operators.rules import Rule
from flagfall.operators.statistics import Statistics
from flagfall.operators.tally import (
    OCCURRENCES,
    weighted_count_if,
    build_frequency_table,
)


class OutlierDetector(ABC):
    """Base class for detecting outliers in ``column``, independently for each ``by`` group."""

    column: str
    by: tuple[str, ...]

    @property
    def inputs(self) -> tuple[str, ...]:
        return (self.column, *self.by)

    @abstractmethod
    def learn(self, counts: DataFrame, scope: Sequence[str] = ()) -> Statistics:
        """Compute the statistics for :meth:`is_outlier` from a frequency table of the inputs, per ``scope`` group."""

    @abstractmethod
    def is_outlier(self, stats: Statistics) -> Column:
        """Return a boolean column that flags outliers and is never null."""

    def fit(self, df: DataFrame) -> Statistics:
        """Build a frequency table from ``df`` and pass it to :meth:`learn`."""
        return self.learn(build_frequency_table(df, self.inputs))

    def report(self, counts: DataFrame) -> DataFrame:
        """Summarize a frequency table per group: ``row_count``, ``outliers``, ``outlier_pct`` and global statistics."""
        stats = self.learn(counts)
        outlier_count = weighted_count_if(self.is_outlier(stats))
        row_count = sum_or_zero(OCCURRENCES)
        agg_exprs = [
            row_count.alias("row_count"),
            outlier_count.alias("outliers"),
            percentage(outlier_count, row_count).alias("outlier_pct"),
        ]
        report_df = stats.attach(counts).groupBy(cols(self.by)).agg(*agg_exprs)
        return report_df.withColumns({name: stats[name] for name in stats.constants})


@dataclass(frozen=True)
class SigmaDetector(OutlierDetector):
    """Flag values more than ``sigmas`` sample standard deviations from their group mean.

    Rows with a null group key are excluded. Groups with fewer than two distinct values have no outliers.
    """

    column: str
    sigmas: float
    by: tuple[str, ...] = ()

    def is_judged(self, stats: Statistics) -> Column:
        """Return a predicate for rows that are used to compute the bounds and are eligible to be flagged."""
        return col(self.column).isNotNull()

    def learn(self, counts: DataFrame, scope: Sequence[str] = ()) -> Statistics:
        return self._with_bounds(Statistics(), counts, (*scope, *self.by))

    def is_outlier(self, stats: Statistics) -> Column:
        in_bounds = col(self.column).between(stats["lower_bound"], stats["upper_bound"])
        return is_true(stats["varies"] & self.is_judged(stats) & ~in_bounds)

    def _with_bounds(
        self, stats: Statistics, counts: DataFrame, group_keys: Sequence[str]
    ) -> Statistics:
        eligible_df = stats.attach(counts).filter(self.is_judged(stats))
        return stats.including(
            sigma_bounds(eligible_df, self.column, self.sigmas, group_keys), group_keys
        )


@dataclass(frozen=True)
class NonZeroSigmaDetector(SigmaDetector):
    """Detector for charges that are usually zero. Zeros don't affect the bounds and are never flagged."""

    def is_judged(self, stats: Statistics) -> Column:
        return col(self.column) != 0


@dataclass(frozen=True)
class NonMedianSigmaDetector(SigmaDetector):
    """Detector for near-constant charges. Values equal to the median don't affect the bounds and are never flagged."""

    def is_judged(self, stats: Statistics) -> Column:
        return col(self.column) != stats["median"]

    def learn(self, counts: DataFrame, scope: Sequence[str] = ()) -> Statistics:
        group_keys = (*scope, *self.by)
        return self._with_bounds(
            Statistics().including(median(counts, self.column, group_keys), group_keys),
            counts,
            group_keys,
        )


@dataclass(frozen=True)
class RegressionResidualDetector(OutlierDetector):
    """Flag values whose relative error against a positive least-squares prediction from ``x`` exceeds ``tolerance``."""

    column: str
    x: str
    tolerance: float
    by: tuple[str, ...] = ()

    @property
    def inputs(self) -> tuple[str, ...]:
        return (self.column, self.x, *self.by)

    def learn(self, counts: DataFrame, scope: Sequence[str] = ()) -> Statistics:
        group_keys = (*scope, *self.by)
        return Statistics().including(
            least_squares(counts, self.column, self.x, group_keys), group_keys
        )

    def prediction(self, stats: Statistics) -> Column:
        return stats["slope"] * col(self.x) + stats["intercept"]

    def is_outlier(self, stats: Statistics) -> Column:
        predicted = self.prediction(stats)
        return is_true(
            when(
                predicted > 0,
                F.abs(col(self.column) - predicted) / predicted > self.tolerance,
            )
        )


@dataclass(frozen=True)
class DetectorRule(Rule):
    """Base class for rules that act on the outliers flagged by a detector."""

    detector: OutlierDetector

    @property
    def column(self) -> str:
        return self.detector.column

    @property
    def inputs(self) -> tuple[str, ...]:
        return self.detector.inputs


@dataclass(frozen=True)
class FlagOutliers(DetectorRule):
    """Add a ``<column>_is_outlier`` flag, leaving the original values unchanged."""

    @property
    def output(self) -> str:
        return f"{self.column}_is_outlier"

    def learn(self, counts: DataFrame, scope: Sequence[str]) -> Statistics:
        return self.detector.learn(counts, scope)

    def result(self, stats: Statistics) -> Column:
        return self.detector.is_outlier(stats)
