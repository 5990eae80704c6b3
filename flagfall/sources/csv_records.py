"""Read raw records from CSV files that may contain multiline fields and malformed records.

Spark can only read such a file sequentially, in one task. However, whether a line break ends a record depends
only on the number of preceding quotes. This module therefore splits files at arbitrary lines, counts the quotes
in each split, and uses those counts to determine whether a split starts inside a quoted field.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count_if,
    lead,
    left,
    length,
    lit,
    octet_length,
    replace,
    sort_array,
    struct,
    when,
)

from flagfall.operators.lookup import Lookup
from flagfall.operators.ordering import BEFORE, with_running_total
from flagfall.runtime.scratch import materialize
from flagfall.sources.csv_files import SPLIT_KEY, source_position_columns

BYTE_ORDER_MARK_BYTES = 3


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read non-header records using the raw line schema: ``line_id``, ``file_name``, ``line_no``, ``line_text``.

    A record ends at EOF, or at an LF or CRLF after an even number of quotes. Byte order marks and empty records
    are skipped. ``line_no`` is the record number within a file, where the header is 1. ``line_id`` is a zero-based
    index over all returned records, ordered by file path and position.
    """
    lines = materialize(_mark_record_boundaries(spark, path))
    record_no_in_split = col("_nth")
    is_after_header = (col("_before_in_file") > 0).cast("int")
    numbered_df = (
        _compute_split_offsets(lines)
        .attach(lines)
        .withColumn("line_no", col("_before_in_file") + record_no_in_split)
    )
    numbered_df = numbered_df.filter("line_no > 1").withColumn(
        "line_id", col(BEFORE) + record_no_in_split + is_after_header - 2
    )

    record_keys = ["line_id", "file_name", "line_no"]
    sorted_lines = sort_array(
        collect_list(struct("_split_start", "_sequence", "line_text"))
    )
    multiline_df = (
        numbered_df.filter("NOT _is_whole")
        .groupBy(record_keys)
        .agg(array_join(sorted_lines["line_text"], "\n"))
    )
    return (
        numbered_df.filter("_is_whole")
        .select(*record_keys, "line_text")
        .union(multiline_df)
    )


def _mark_record_boundaries(spark: SparkSession, path: str) -> DataFrame:
    """Read lines, adding a running count of record starts per split and a flag for complete single-line records."""
    line = col("value")
    byte_count = octet_length(line) + 1
    quote_count = octet_length(line) - octet_length(replace(line, lit('"')))
    lines = spark.read.text(path, lineSep="\n").select(
        line, "_metadata.file_name", "_metadata.file_size", *source_position_columns()
    )
    lines = materialize(
        lines.withColumns({"_bytes": byte_count, "_quotes": quote_count})
    )

    splits = lines.groupBy(*SPLIT_KEY, "file_size").agg(
        *(F.sum(name).alias(name) for name in ("_bytes", "_quotes"))
    )
    file_window = Window.partitionBy("_file").orderBy("_split_start")
    file_bytes = F.sum("_bytes").over(Window.partitionBy("_file"))
    split_metadata = splits.select(
        *SPLIT_KEY,
        _exclusive_running_sum("_quotes", file_window).alias("_quotes_before"),
        lead("_split_start").over(file_window).isNull().alias("_in_last_split"),
        (file_bytes - col("file_size"))
        .isin(0, -BYTE_ORDER_MARK_BYTES)
        .alias("_file_ends_in_lf"),
    )

    split_window = Window.partitionBy(*SPLIT_KEY).orderBy("_sequence")
    starts_in_quotes = (
        col("_quotes_before") + _exclusive_running_sum("_quotes", split_window)
    ) % 2 == 1
    is_last_line = col("_in_last_split") & lead("_sequence").over(split_window).isNull()
    ends_in_quotes = col("_starts_inside") != (col("_quotes") % 2 == 1)
    line_text = (
        when(col("_is_last") & ~col("_file_ends_in_lf"), line)
        .when(col("_is_last") & ends_in_quotes, concat(line, lit("\n")))
        .when(~ends_in_quotes & line.endswith("\r"), left(line, length(line) - 1))
        .otherwise(line)
    )
    return (
        Lookup.of(split_metadata, SPLIT_KEY)
        .attach(lines)
        .withColumns({"_starts_inside": starts_in_quotes, "_is_last": is_last_line})
        .withColumn("line_text", line_text)
        .filter("_starts_inside OR line_text != ''")
        .withColumn("_nth", count_if(~col("_starts_inside")).over(split_window))
        .withColumn("_is_whole", ~col("_starts_inside") & ~ends_in_quotes)
        .select(*SPLIT_KEY, "_sequence", "_nth", "_is_whole", "file_name", "line_text")
    )


def _compute_split_offsets(lines: DataFrame) -> Lookup:
    """Count the records that start before each split, per file and globally. The global count excludes headers."""
    splits = lines.groupBy(*SPLIT_KEY).agg(F.max("_nth").alias("_records"))
    offset_in_file = _exclusive_running_sum(
        "_records", Window.partitionBy("_file").orderBy("_split_start")
    )
    has_header = (col("_before_in_file") == 0) & (col("_records") > 0)
    data_record_count = col("_records") - has_header.cast("int")
    offsets = with_running_total(
        splits.withColumn("_before_in_file", offset_in_file),
        SPLIT_KEY,
        data_record_count,
    )
    return Lookup.of(offsets.select(*SPLIT_KEY, "_before_in_file", BEFORE), SPLIT_KEY)


def _exclusive_running_sum(column_name: str, window: WindowSpec) -> Column:
    return F.sum(column_name).over(window) - col(column_name)
