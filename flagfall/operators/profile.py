"""Column profiling with exact statistics.

Most profiles build on :func:`value_counts`, which has one row per column and distinct value. It scans each
column once, and its output is usually much smaller than the input and can be persisted and reused across profiles.
"""

import itertools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    coalesce,
    count,
    count_if,
    desc,
    lit,
    pmod,
    posexplode,
    sqrt,
    try_divide,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    DataType,
    DateType,
    NumericType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from flagfall.functions.names import col, cols
from flagfall.functions.numeric import any_of, percentage
from flagfall.operators.aggregates import most_frequent, quantiles
from flagfall.operators.lookup import Lookup
from flagfall.operators.ordering import with_row_number
from flagfall.operators.reshape import unpivot_columns, count_column_values
from flagfall.operators.tally import OCCURRENCES, weighted_count_if
from flagfall.runtime.literal import create_literal_df
from flagfall.runtime.scratch import checkpoint

# Each value is stored in the column matching its data type; the other two are null.
VALUE_TYPES = {
    "text_value": "string",
    "number_value": "double",
    "time_value": "timestamp_ntz",
}
QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}

# Correlations below this magnitude are treated as floating-point noise.
ZERO_CORRELATION_TOLERANCE = 1e-9
MOMENTS_SCHEMA = "n bigint, summaries array<struct<mean: double, least: double, greatest: double, covariances: array<double>>>"
# Number of Arrow batches (10,000 rows each by default) that a task aggregates at a time.
BATCHES_PER_BLOCK = 25


def value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``column_name``, the value and ``occurrences`` for each column's distinct values, including null."""
    dtypes = {"column_name": "string", **VALUE_TYPES, OCCURRENCES: "bigint"}
    counts = df.limit(0).select(
        *cols(by),
        *(lit(None).cast(dtype).alias(name) for name, dtype in dtypes.items()),
    )
    for value_column, value_type in VALUE_TYPES.items():
        if names := [
            name
            for name in columns
            if _get_value_column_name(df.schema[name].dataType) == value_column
        ]:
            typed_df = df.select(
                *cols(by), *(col(name).cast(value_type) for name in names)
            )
            typed_counts = count_column_values(typed_df, names, by).withColumnsRenamed(
                {"value": value_column, "count": OCCURRENCES}
            )
            counts = counts.unionByName(typed_counts, allowMissingColumns=True)
    return counts


def rank_values_by_frequency(counts: DataFrame) -> DataFrame:
    """Assign each column's non-null values a ``position`` by descending frequency, then ascending value."""
    order_by = [desc(OCCURRENCES), *VALUE_TYPES]
    return with_row_number(
        _drop_null_values(counts), "position", order_by, by=["column_name"]
    )


def all_modes(counts: DataFrame) -> DataFrame:
    """Return the most frequent non-null values of each column, including all ties."""
    non_null_df = _drop_null_values(counts)
    max_counts = Lookup.of(
        non_null_df.groupBy("column_name").agg(F.max(OCCURRENCES).alias("_peak")),
        ["column_name"],
    )
    return (
        max_counts.attach(non_null_df)
        .where(F.col(OCCURRENCES) == F.col("_peak"))
        .drop("_peak")
    )


def small_domains(counts: DataFrame, below: int) -> DataFrame:
    """Return the values and ``domain_size`` of columns with fewer than ``below`` distinct values, counting null."""
    cardinalities = Lookup.of(counts.groupBy("column_name").count(), ["column_name"])
    low_cardinality_df = cardinalities.attach(counts).where(F.col("count") < below)
    return low_cardinality_df.select(
        "column_name", *VALUE_TYPES, F.col("count").cast("int").alias("domain_size")
    )


def find_low_cardinality_columns(
    df: DataFrame, columns: Sequence[str], below: int
) -> list[str]:
    """Return the columns that may have fewer than ``below`` distinct values, without shuffling the rows.

    Each value is hashed to one bit of a 64-bit word. The number of set bits is a lower bound on cardinality,
    so false positives are possible but false negatives are not.
    """
    bitmasks = (
        call_function("shiftleft", lit(1).cast("long"), pmod(F.hash(value), 64))
        for value in cols(columns)
    )
    lower_bounds = df.agg(*(bit_count(bit_or(bitmask)) for bitmask in bitmasks)).first()
    return [
        name
        for name, lower_bound in zip(columns, lower_bounds)
        if (lower_bound or 0) < below
    ]


def describe(counts: DataFrame, column_types: Sequence[tuple[str, str]]) -> DataFrame:
    """Return the null rate, string mode and numeric summary statistics for each (name, type) in ``column_types``.

    ``counts`` is read several times, so it should be persisted. Quartiles are exact; standard deviation and
    skewness are sample statistics.
    """
    base_stats = Lookup.of(_compute_counts_and_means(counts), ["column_name"])
    report_df = create_literal_df(
        counts.sparkSession, column_types, "column_name string, column_type string"
    )
    for stats_df in (
        base_stats.frame,
        _compute_text_modes(counts),
        _compute_stddev_and_skewness(base_stats.attach(counts)),
        quantiles(counts, "number_value", QUARTILES, by=["column_name"]),
    ):
        report_df = report_df.join(stats_df, "column_name", "left")
    return report_df.fillna(0, ["row_count", "non_null", "distinct_values"]).select(
        *("column_name", "column_type", "row_count", "non_null"),
        percentage(F.col("row_count") - F.col("non_null"), F.col("row_count")).alias(
            "missing_pct"
        ),
        when(F.col("column_type") == "string", F.col("distinct_values")).alias(
            "distinct_values"
        ),
        *(
            "top_value",
            "top_count",
            "mean",
            "std",
            "min_value",
            *QUARTILES,
            "max_value",
            "skewness",
        ),
    )


def compute_null_rates(df: DataFrame) -> DataFrame:
    """Return the null count (``missing``), ``missing_fraction`` and ``missing_pct`` for each ``column_name``."""
    null_counts_df = df.agg(
        count("*").alias("_rows"),
        *(count_if(col(name).isNull()).alias(name) for name in df.columns),
    )
    null_count = F.col("value")
    row_count = F.col("_rows")
    return unpivot_columns(null_counts_df, df.columns, keep=["_rows"]).select(
        "column_name",
        null_count.alias("missing"),
        try_divide(null_count, row_count).alias("missing_fraction"),
        percentage(null_count, row_count).alias("missing_pct"),
    )


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson's r for every ordered column pair over pairwise-complete rows, counted in ``pairs``.

    The result is null if either column is constant over those rows. A single scan computes partial moments per
    null pattern. Only these moments are exploded into column pairs and then pooled around each pair's means.
    """
    a, b, n, x, y = cols("abnxy")
    pair_moments_df = (
        checkpoint(_compute_moments_by_null_pattern(df, columns))
        .frame.select("*", posexplode("summaries").alias("a", "x"))
        .select("*", posexplode("summaries").alias("b", "y"))
        .where((a <= b) & x.isNotNull() & y.isNotNull())
    )
    means_df = pair_moments_df.groupBy("a", "b").agg(
        (F.sum(n * x.mean) / F.sum(n)).alias("x_mean"),
        (F.sum(n * y.mean) / F.sum(n)).alias("y_mean"),
    )
    dx = x.mean - F.col("x_mean")
    dy = y.mean - F.col("y_mean")
    sum_sq_x = F.sum(n * (x.covariances[a] + dx * dx))
    sum_sq_y = F.sum(n * (y.covariances[b] + dy * dy))
    r = try_divide(
        F.sum(n * (x.covariances[b] + dx * dy)), sqrt(sum_sq_x) * sqrt(sum_sq_y)
    )
    r = when(a == b, 1.0).when(F.abs(r) < ZERO_CORRELATION_TOLERANCE, 0.0).otherwise(r)
    both_vary = (F.min(x.least) < F.max(x.greatest)) & (
        F.min(y.least) < F.max(y.greatest)
    )
    upper_triangle_df = (
        pair_moments_df.join(means_df, ["a", "b"])
        .groupBy("a", "b")
        .agg(F.sum(n).alias("pairs"), when(both_vary, r).alias("correlation"))
    )
    indexed_columns = list(enumerate(columns))
    column_pairs = [
        (name_a, name_b, min(i, j), max(i, j))
        for i, name_a in indexed_columns
        for j, name_b in indexed_columns
    ]
    return (
        create_literal_df(
            df.sparkSession,
            column_pairs,
            "column_a string, column_b string, a int, b int",
        )
        .join(upper_triangle_df, ["a", "b"], "left")
        .select(
            "column_a",
            "column_b",
            coalesce("pairs", lit(0)).alias("pairs"),
            "correlation",
        )
    )


def _compute_moments_by_null_pattern(
    df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the row count ``n`` and column ``summaries`` (null for null columns) per row block and null pattern.

    One matrix product computes all covariances. The Arrow function is nested so executors don't need to import it.
    """

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in itertools.batched(batches, BATCHES_PER_BLOCK):
            values = np.stack(
                [column.to_numpy() for column in pa.Table.from_batches(block).columns]
            )
            null_masks = np.packbits(np.isnan(values), axis=0)
            sort_indices = np.lexsort(null_masks)
            split_indices = (
                np.flatnonzero(np.diff(null_masks[:, sort_indices]).any(0)) + 1
            )
            rows = []
            for group in np.split(
                values.take(sort_indices, axis=1), split_indices, axis=1
            ):
                moments = zip(
                    group.mean(1),
                    group.min(1),
                    group.max(1),
                    np.atleast_2d(np.cov(group, bias=True)),
                )
                rows.append(
                    {
                        "n": group.shape[1],
                        "summaries": [
                            None if np.isnan(stats[1]) else stats for stats in moments
                        ],
                    }
                )
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    schema = StructType.fromDDL(MOMENTS_SCHEMA)
    arrow_schema = to_arrow_schema(schema)
    numeric_df = df.select(
        *(
            col(name).cast("double").alias(f"_{index}")
            for index, name in enumerate(columns)
        )
    )
    return numeric_df.mapInArrow(summarize_batches, schema)


def _compute_counts_and_means(counts: DataFrame) -> DataFrame:
    numeric_value = F.col("number_value")
    non_null_count = weighted_count_if(
        any_of(value.isNotNull() for value in cols(VALUE_TYPES))
    )
    return counts.groupBy("column_name").agg(
        F.sum(OCCURRENCES).alias("row_count"),
        non_null_count.alias("non_null"),
        count("text_value").alias("distinct_values"),
        try_divide(F.sum(numeric_value * F.col(OCCURRENCES)), non_null_count).alias(
            "mean"
        ),
        F.min(numeric_value).alias("min_value"),
        F.max(numeric_value).alias("max_value"),
    )


def _compute_text_modes(counts: DataFrame) -> DataFrame:
    grouped = counts.where(F.col("text_value").isNotNull()).groupBy("column_name")
    return grouped.agg(
        most_frequent("text_value").alias("top_value"),
        F.max(OCCURRENCES).alias("top_count"),
    )


def _compute_stddev_and_skewness(counts_with_means: DataFrame) -> DataFrame:
    """Compute sample stddev and skewness. Both are set to 0 for constant columns, as the mean may have rounding error."""
    value = F.col("number_value")
    weight = F.col(OCCURRENCES)
    n = F.sum(weight).cast("double")
    deviation = value - F.col("mean")
    has_variance = F.min(value) < F.max(value)
    sum_squares = F.sum(weight * deviation**2)
    sum_cubes = F.sum(weight * deviation**3)
    skewness = (
        try_divide(sum_cubes / n, (sum_squares / n) ** 1.5)
        * sqrt(n * (n - 1))
        / (n - 2)
    )
    grouped = counts_with_means.where(value.isNotNull()).groupBy("column_name")
    return grouped.agg(
        when(
            n > 1, when(has_variance, sqrt(sum_squares / (n - 1))).otherwise(0.0)
        ).alias("std"),
        when(n > 2, when(has_variance, skewness).otherwise(0.0)).alias("skewness"),
    )


def _get_value_column_name(data_type: DataType) -> str:
    if isinstance(data_type, NumericType):
        return "number_value"
    return (
        "time_value"
        if isinstance(data_type, (TimestampNTZType, TimestampType, DateType))
        else "text_value"
    )


def _drop_null_values(counts: DataFrame) -> DataFrame:
    return counts.dropna(how="all", subset=list(VALUE_TYPES))
