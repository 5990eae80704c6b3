"""Rules that replace the outliers flagged by a detector. No rows are dropped."""

from abc import abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, when

from flagfall.functions.names import col, cols
from flagfall.functions.numeric import round_half_even
from flagfall.operators.aggregates import least_squares, mean, median, mode
from flagfall.operators.outliers import (
    DetectorRule,
    RegressionResidualDetector,
    SigmaDetector,
)
from flagfall.operators.statistics import Statistics


@dataclass(frozen=True)
class OutlierRepair(DetectorRule):
    """Base class for replacing outliers. Replacement statistics are computed after fitting the detector."""

    @abstractmethod
    def learn_replacement(
        self, counts: DataFrame, stats: Statistics, group_keys: Sequence[str]
    ) -> Statistics:
        """Extend the detector's statistics with those required by :meth:`replacement`."""

    @abstractmethod
    def replacement(self, stats: Statistics) -> Column:
        """Return the expression that replaces an outlier."""

    def learn(self, counts: DataFrame, scope: Sequence[str]) -> Statistics:
        return self.learn_replacement(
            counts, self.detector.learn(counts, scope), (*scope, *self.detector.by)
        )

    def result(self, stats: Statistics) -> Column:
        return when(self.detector.is_outlier(stats), self.replacement(stats)).otherwise(
            col(self.column)
        )

    def repair(self, df: DataFrame, flag_column: str = "is_outlier") -> DataFrame:
        """Fit on ``df`` and replace its outliers, marking them in ``flag_column``."""
        fitted = self.fit(df)
        return fitted.apply(df, **{flag_column: self.detector.is_outlier(fitted.stats)})


@dataclass(frozen=True)
class ReplaceWithMedian(OutlierRepair):
    """Replace outliers with the median of the detector's group, computed with the outliers included."""

    def learn_replacement(
        self, counts: DataFrame, stats: Statistics, group_keys: Sequence[str]
    ) -> Statistics:
        return (
            stats
            if "median" in stats
            else stats.including(median(counts, self.column, group_keys), group_keys)
        )

    def replacement(self, stats: Statistics) -> Column:
        return stats["median"]


@dataclass(frozen=True)
class ReplaceWithInlierMedian(OutlierRepair):
    """Replace outliers with the median of the values strictly inside the bounds."""

    detector: SigmaDetector

    def learn_replacement(
        self, counts: DataFrame, stats: Statistics, group_keys: Sequence[str]
    ) -> Statistics:
        value = col(self.column)
        inliers_df = stats.attach(counts).filter(
            (value > stats["lower_bound"]) & (value < stats["upper_bound"])
        )
        return stats.including(
            median(inliers_df, self.column, group_keys).toDF(
                *group_keys, "inlier_median"
            ),
            group_keys,
        )

    def replacement(self, stats: Statistics) -> Column:
        return stats["inlier_median"]


@dataclass(frozen=True)
class ReplaceWithMode(OutlierRepair):
    """Replace outliers with the mode of the values eligible for outlier detection."""

    detector: SigmaDetector

    def learn_replacement(
        self, counts: DataFrame, stats: Statistics, group_keys: Sequence[str]
    ) -> Statistics:
        eligible_df = stats.attach(counts).filter(self.detector.is_judged(stats))
        return stats.including(mode(eligible_df, self.column, group_keys), group_keys)

    def replacement(self, stats: Statistics) -> Column:
        return stats["mode"]


@dataclass(frozen=True)
class ReplaceWithInlierMean(OutlierRepair):
    """Replace outliers with the rounded inlier mean of their ``by`` group, or null if the group has no inliers.

    If ``fill_gaps`` is set, nulls are also imputed with that mean, provided there were enough values to compute bounds.
    """

    detector: SigmaDetector
    places: int
    by: tuple[str, ...] = ()
    fill_gaps: bool = False

    @property
    def inputs(self) -> tuple[str, ...]:
        return (*self.detector.inputs, *self.by)

    def inlier_means(
        self, counts: DataFrame, stats: Statistics, group_keys: Sequence[str] = ()
    ) -> DataFrame:
        """Compute each group's inlier count (``inliers``) and unrounded ``inlier_mean`` from a frequency table."""
        inliers_df = stats.attach(counts).filter(
            stats["lower_bound"].isNotNull() & ~self.detector.is_outlier(stats)
        )
        return mean(inliers_df, self.column, [*group_keys, *self.by]).toDF(
            *group_keys, *self.by, "inliers", "inlier_mean"
        )

    def learn_replacement(
        self, counts: DataFrame, stats: Statistics, group_keys: Sequence[str]
    ) -> Statistics:
        return stats.including(
            self.inlier_means(counts, stats, group_keys), (*group_keys, *self.by)
        )

    def replacement(self, stats: Statistics) -> Column:
        return round_half_even(stats["inlier_mean"], self.places)

    def result(self, stats: Statistics) -> Column:
        repaired = super().result(stats)
        return (
            coalesce(repaired, self.replacement(stats)) if self.fill_gaps else repaired
        )


@dataclass(frozen=True)
class ReplaceWithInlierRegression(OutlierRepair):
    """Replace outliers with rounded predictions from a regression refit on inliers; keep them if no fit is possible."""

    detector: RegressionResidualDetector
    places: int

    def learn_replacement(
        self, counts: DataFrame, stats: Statistics, group_keys: Sequence[str]
    ) -> Statistics:
        inliers_df = stats.attach(counts).filter(~self.detector.is_outlier(stats))
        coefficients_df = least_squares(
            inliers_df, self.column, self.detector.x, group_keys
        ).select(*cols(group_keys), "slope", "intercept")
        return stats.including(
            coefficients_df.toDF(*group_keys, "refitted_slope", "refitted_intercept"),
            group_keys,
        )

    def replacement(self, stats: Statistics) -> Column:
        prediction = (
            stats["refitted_slope"] * col(self.detector.x) + stats["refitted_intercept"]
        )
        return coalesce(round_half_even(prediction, self.places), col(self.column))
