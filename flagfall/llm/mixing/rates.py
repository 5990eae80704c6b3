"""Fit per-document sampling rates so that the expected token count of each domain matches its target.

A document with t tokens, posteriors p and rate r contributes r * t * p to the domain totals. Projected gradient
descent minimises the squared distance between these totals and the targets, subject to r >= 0. Distance is
measured in the metric that whitens the posteriors, where a step size of 1 is stable and often exact.

A document's gradient is the dot product of its posteriors with a short vector shared by all documents. Each step
is therefore a single aggregation over a narrow table, and rates are recomputed from the steps on demand.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_repeat,
    col,
    element_at,
    explode,
    flatten,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    struct,
    transform,
)

from flagfall.functions.names import cols
from flagfall.functions.numeric import sum_columns
from flagfall.llm.mixing.domains import DomainClassifier
from flagfall.llm.support.rows import uniform
from flagfall.runtime.scratch import checkpoint

# Regularisation that keeps the metric finite when the classifier can't distinguish two domains.
RIDGE_PENALTY = 1e-3


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates. ``wanted`` (the target) and ``expected`` are per-domain fractions of corpus tokens."""

    classifier: DomainClassifier
    size: float
    max_rate: float
    steps: tuple[tuple[float, ...], ...]
    wanted: tuple[float, ...]
    expected: tuple[float, ...]

    def rates(self, docs: DataFrame) -> DataFrame:
        """Return one row per input row with ``doc_id``, ``n_tokens``, the predicted ``domain`` (null for "other"),
        ``posteriors``, ``rate`` and ``copies`` (the rate after stochastic rounding seeded by ``doc_id``).
        """
        classified_df = docs.select(
            "doc_id", self.classifier.memberships("text").alias("of")
        ).select("doc_id", "of.*")
        domain_names = array(
            *map(lit, self.classifier.domains), lit(None).cast("string")
        )
        top_domain = element_at(
            domain_names,
            array_position("posteriors", array_max("posteriors")).cast("int"),
        )
        rate = _sampling_rate(col("posteriors"), self.steps, self.size, self.max_rate)
        rates_df = classified_df.select(
            "doc_id",
            "n_tokens",
            top_domain.alias("domain"),
            "posteriors",
            rate.alias("rate"),
        )
        return rates_df.withColumn("copies", _copies(col("rate"), col("doc_id")))

    def resample(self, docs: DataFrame) -> DataFrame:
        """Repeat each row of ``docs`` ``copies`` times (see :meth:`rates`), preserving all columns."""
        classified_df = docs.select(
            struct(*cols(docs.columns)).alias("row"),
            self.classifier.memberships("text").alias("of"),
        )
        copies = _copies(
            _sampling_rate(col("of.posteriors"), self.steps, self.size, self.max_rate),
            col("row.doc_id"),
        )
        return classified_df.select(
            "row", explode(array_repeat(lit(True), copies))
        ).select("row.*")


def fit_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    targets: Mapping[str, float],
    size: float = 1.0,
    max_rate: float = np.inf,
    tolerance: float = 1e-4,
    max_steps: int = 40,
) -> Mixture:
    """Fit sampling rates on all of ``docs`` to yield ``size`` times its tokens, distributed according to ``targets``.

    Domains without a target keep their current share. The others split the remainder by weight, excluding any
    that is never a document's top prediction. Rates are unbounded unless ``max_rate`` is set. Infeasible targets
    give the closest totals found within ``max_steps``. Null and empty texts have zero weight, and duplicate rows
    are counted each time. If the corpus has no tokens, every rate is ``size``.
    """
    if (
        not set(targets) <= set(classifier.domains)
        or min(targets.values(), default=0) < 0
        or size > max_rate
    ):
        raise ValueError(
            "Expected non-negative targets for the classifier's domains, and size <= max_rate"
        )
    classified_df = checkpoint(
        docs.select(classifier.memberships("text").alias("of")).select("of.*")
    ).frame
    n_classes = len(classifier.domains) + 1
    posteriors = col("posteriors")

    gram_matrix = _token_weighted_sum(
        classified_df,
        flatten(transform(posteriors, lambda p: _scale_vector(posteriors, p))),
        n_classes**2,
    )
    total_tokens = max(gram_matrix.sum(), 1)
    gram_matrix = gram_matrix.reshape(n_classes, n_classes) / total_tokens
    current_shares = gram_matrix.sum(1)
    # A domain absent from the corpus still has some posterior mass, and targeting it would inflate all rates.
    top_domain_tokens = _token_weighted_sum(
        classified_df,
        transform(posteriors, lambda p: (p == array_max(posteriors)).cast("int")),
        n_classes,
    )
    target_shares = size * _compute_target_shares(
        [*map(targets.get, classifier.domains), None],
        current_shares,
        top_domain_tokens > 0,
    )
    whitening = np.linalg.pinv(
        gram_matrix + RIDGE_PENALTY * np.diag(current_shares), hermitian=True
    )

    steps: list[tuple[float, ...]] = []
    expected = size * current_shares
    max_delta = np.inf
    while (
        len(steps) < max_steps
        and np.abs(expected - target_shares).max() > tolerance
        and max_delta > tolerance / 10
    ):
        steps.append(tuple((whitening @ (expected - target_shares)).round(10).tolist()))
        domain_tokens = _token_weighted_sum(
            classified_df.withColumn(
                "rate", _sampling_rate(posteriors, steps, size, max_rate)
            ),
            _scale_vector(posteriors, col("rate")),
            n_classes,
        )
        expected, max_delta = (
            domain_tokens / total_tokens,
            np.abs(domain_tokens / total_tokens - expected).max(),
        )
    return Mixture(
        classifier,
        size,
        max_rate,
        tuple(steps),
        tuple(target_shares.tolist()),
        tuple(expected.tolist()),
    )


def _compute_target_shares(
    weights: Sequence[float | None], current_shares: np.ndarray, in_corpus: np.ndarray
) -> np.ndarray:
    has_target = np.array([weight is not None for weight in weights])
    active_weights = np.array([weight or 0 for weight in weights]) * in_corpus
    return np.where(
        has_target,
        current_shares[has_target].sum() * active_weights / (active_weights.sum() or 1),
        current_shares,
    )


def _scale_vector(vector: Column, factor: Column) -> Column:
    return transform(vector, lambda value: value * factor)


def _token_weighted_sum(df: DataFrame, vector: Column, length: int) -> np.ndarray:
    """Sum ``vector`` element-wise over all documents, weighted by token count."""
    exploded_df = df.select("n_tokens", posexplode(vector).alias("place", "value"))
    sums = dict(
        exploded_df.groupBy("place")
        .agg(F.sum(col("n_tokens") * col("value")))
        .collect()
    )
    return np.array([sums.get(position, 0.0) for position in range(length)])


def _sampling_rate(
    posteriors: Column, steps: Sequence[Sequence[float]], size: float, max_rate: float
) -> Column:
    def apply_gradient_step(rate: Column, step: Column) -> Column:
        gradient = sum_columns(
            [posteriors[domain] * step[domain] for domain in range(len(steps[0]))]
        )
        return least(greatest(rate - gradient, lit(0.0)), lit(float(max_rate)))

    initial_rate = lit(float(size))
    return (
        aggregate(
            lit([list(step) for step in steps]), initial_rate, apply_gradient_step
        )
        if steps
        else initial_rate
    )


def _copies(rate: Column, doc_id: Column) -> Column:
    return floor(rate + uniform("mixture", doc_id)).cast("int")
