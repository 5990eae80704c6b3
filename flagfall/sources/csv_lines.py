"""Parse CSV from a DataFrame of raw lines: ``line_id``, ``file_name``, ``line_no`` and ``line_text``.

Each line is parsed or rejected independently, so these operations need no shuffle and also support streaming.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    lit,
    min_by,
    nullif,
    posexplode_outer,
    size,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from flagfall.functions import csv_text
from flagfall.functions.names import normalize_name_expr
from flagfall.functions.numeric import is_true
from flagfall.operators.reshape import split_generated_code

HEADER_LINE = 1

# Reading lines from files is expensive, so jobs that may not need them take a callable that loads them lazily.
LineSource = Callable[[], DataFrame]


def readable_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Return the non-header lines that each contain one valid record."""
    return _drop_headers(lines).filter(csv_text.is_parseable(col("line_text"), schema))


def get_rejected_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Return the non-header lines that can't be parsed, with a ``reason`` column."""
    line = col("line_text")
    rejected = _drop_headers(lines).filter(
        ~is_true(csv_text.is_parseable(line, schema))
    )
    return rejected.withColumn("reason", csv_text.parse_error_reason(line, schema))


def parse_lines(
    lines: DataFrame, schema: StructType, keep: Sequence[str] = ("line_id",)
) -> DataFrame:
    """Parse each valid line into a typed row, with the pass-through columns in ``keep`` first."""

    def parse_field(index: int, field: StructField) -> Column:
        text = nullif(get("_fields", index), lit(""))
        typed_value = (
            csv_text.undouble_quotes(text)
            if field.dataType == StringType()
            else text.cast(field.dataType)
        )
        return typed_value.alias(field.name)

    # Exploding a single-element array stops Spark from inlining the split into every downstream filter.
    fields = explode(
        array(csv_text.split_fields(col("line_text"), blank_missing=True))
    ).alias("_fields")
    tokenized_df = readable_lines(lines, schema).select(*keep, fields)
    return split_generated_code(
        tokenized_df.select(
            *keep, *(parse_field(index, field) for index, field in enumerate(schema))
        )
    )


def count_lines_by_file(lines: DataFrame, schema: StructType) -> DataFrame:
    """Count each file's total ``lines`` and its ``accepted`` and ``rejected`` non-header lines."""
    is_parseable = is_true(csv_text.is_parseable(col("line_text"), schema))
    flagged_df = lines.select(
        "file_name", when(col("line_no") != HEADER_LINE, is_parseable).alias("readable")
    )
    return flagged_df.groupBy("file_name").agg(
        count("*").alias("lines"),
        count_if("readable").alias("accepted"),
        count_if(~col("readable")).alias("rejected"),
    )


def infer_file_schemas(lines: DataFrame) -> DataFrame:
    """Return the raw name, normalized name, missing-value count and inferred type per file and header field.

    Lines with malformed quoting or a different field count from their header are ignored.
    """
    is_well_quoted = csv_text.is_well_quoted(col("line_text"))
    headers = (
        lines.filter((col("line_no") == HEADER_LINE) & is_well_quoted)
        .groupBy("file_name")
        .agg(min_by("line_text", "line_id").alias("line_text"))
    )
    join_keys = ["file_name", "width", "position"]
    field = col("field")
    field_stats = (
        _fields(lines.filter((col("line_no") > HEADER_LINE) & is_well_quoted))
        .groupBy(join_keys)
        .agg(
            count_if(csv_text.is_missing(field)).alias("missing"),
            csv_text.inferred_type(field).alias("type"),
        )
    )
    return (
        _fields(headers)
        .join(field_stats, join_keys, "left")
        .select(
            "file_name",
            "position",
            csv_text.undouble_quotes(field).alias("raw_name"),
            normalize_name_expr(csv_text.undouble_quotes(field)).alias("column_name"),
            coalesce("missing", lit(0)).alias("missing"),
            coalesce("type", lit(csv_text.DEFAULT_INFERRED_TYPE)).alias(
                "inferred_type"
            ),
        )
    )


def _drop_headers(lines: DataFrame) -> DataFrame:
    return lines.filter(col("line_no") != HEADER_LINE)


def _fields(lines: DataFrame) -> DataFrame:
    """Explode lines into one row per field, with its one-based position and the line's field count."""
    return (
        lines.select(
            "file_name", csv_text.split_fields(col("line_text")).alias("fields")
        )
        .select(
            "file_name",
            size("fields").alias("width"),
            posexplode_outer("fields").alias("at", "field"),
        )
        .withColumn("position", col("at") + 1)
    )
