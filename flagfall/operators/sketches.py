"""Approximate aggregates from fixed-size sketches, for when exact results would shuffle every distinct value."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    count,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    when,
    xxhash64,
)

from flagfall.functions.names import col
from flagfall.operators.reshape import split_generated_code, build_summary_table
from flagfall.operators.tally import OCCURRENCES, build_frequency_table

# 2 ** 14 HyperLogLog buckets give a standard error of about 0.8%.
DISTINCT_SKETCH_BITS = 14


def estimate_quantiles(
    value: Column, probabilities: float | list[float], relative_error: float
) -> Column:
    """Aggregate approximate quantiles with a rank error of at most ``relative_error`` times the value count."""
    # Use half the error tolerance for the sketches, leaving a margin for merging them.
    return approx_percentile(value, probabilities, round(2 / relative_error))


def estimate_quartiles(
    df: DataFrame, columns: Sequence[str], relative_error: float
) -> DataFrame:
    """Return the exact ``value_count`` and an ``estimate`` per ``column_name`` and ``quartile`` (1 to 3)."""
    quartiles = [0.25, 0.5, 0.75]
    rows = [
        (
            name,
            count(col(name)),
            estimate_quantiles(col(name), quartiles, relative_error),
        )
        for name in columns
    ]
    summary = build_summary_table(df, ["column_name", "value_count", "estimates"], rows)
    return summary.withColumn("quartile", explode(lit([1, 2, 3]))).select(
        "column_name",
        "quartile",
        "value_count",
        get("estimates", F.col("quartile") - 1).alias("estimate"),
    )


def estimate_distinct(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact ``non_null`` count and a ``distinct_estimate`` per ``column_name``."""
    # Sketches are updated outside whole-stage codegen, so compute the hashes in a separate step first.
    hashes = df.select(
        [
            when(col(name).isNotNull(), xxhash64(col(name))).alias(name)
            for name in columns
        ]
    )
    rows = [
        (
            name,
            count(col(name)),
            hll_sketch_estimate(hll_sketch_agg(col(name), DISTINCT_SKETCH_BITS)),
        )
        for name in columns
    ]
    return build_summary_table(
        split_generated_code(hashes),
        ["column_name", "non_null", "distinct_estimate"],
        rows,
    )


def find_frequent_keys(
    df: DataFrame, keys: Sequence[str], min_share: float
) -> DataFrame:
    """Return the keys that account for at least ``min_share`` of the rows, with their ``occurrences``.

    Partial aggregation counts keys before the shuffle, so one scan gives exact counts; a frequent-items sketch
    would need a second scan to count its candidates.
    """
    counts = build_frequency_table(df, keys)
    return counts.filter(
        F.col(OCCURRENCES) >= min_share * counts.agg(F.sum(OCCURRENCES)).scalar()
    )
