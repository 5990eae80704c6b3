"""Read CSV source files as typed rows or raw lines, and export CSV for other tools.

Spark doesn't preserve row order, but deduplication needs it to identify the first occurrence. Rows are
numbered by file path and then by position in the file, regardless of how Spark splits the input.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    nullif,
    raise_error,
    when,
)
from pyspark.sql.types import DataType, StringType, StructType, TimestampNTZType

from flagfall.functions.calendar import parse_time
from flagfall.functions.csv_text import DEFAULT_INFERRED_TYPE, inferred_type, is_missing
from flagfall.functions.names import col, cols, quoted
from flagfall.operators.columns import columns_of_type, nan_to_null, normalize_names
from flagfall.operators.lookup import Lookup
from flagfall.operators.ordering import BEFORE, with_running_total
from flagfall.operators.reshape import unpivot_columns, split_generated_code
from flagfall.runtime.scratch import materialize
from flagfall.sources.dataset import Dataset
from flagfall.sources.formats import CSV_DIALECT, Csv

SPLIT_KEY = ("_file", "_split_start")


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    row_id: str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV files with a header and cast the columns to ``schema``.

    Header names are normalized before matching, and headers may differ between files only in case.
    Empty fields, ``NA`` and ``NaN`` are read as null; any other value that can't be cast fails the job.
    ``row_id`` names an ordering column, read from the files if present and otherwise generated from 1. Set
    ``multi_line`` if fields contain line breaks; such files are not splittable.
    """
    raw_df = normalize_names(
        _read_text_fields(spark, path, multi_line).select(
            "*", *source_position_columns()
        )
    )
    if missing_columns := [name for name in schema.names if name not in raw_df.columns]:
        raise ValueError(f"The header of {path} lacks {', '.join(missing_columns)}")
    missing_to_null = {
        name: when(~is_missing(col(name)), col(name)) for name in schema.names
    }
    raw_df = split_generated_code(raw_df.withColumns(missing_to_null))
    typed_columns = [
        _cast_or_fail(col(field.name), field.dataType).alias(field.name)
        for field in schema
    ]
    if row_id is None:
        return raw_df.select(typed_columns)
    if row_id in raw_df.columns:
        return raw_df.select(col(row_id).cast("long"), *typed_columns)
    numbered_df = _add_row_numbers(
        raw_df.select(*typed_columns, *SPLIT_KEY, "_sequence")
    )
    return numbered_df.select(F.col("_overall").alias(row_id), *cols(schema.names))


def infer_csv_schema(
    spark: SparkSession, path: str, multi_line: bool = False
) -> StructType:
    """Infer a schema of bigint, double and string columns for :func:`read_csv` in a single full scan."""
    raw_df = normalize_names(_read_text_fields(spark, path, multi_line))
    unpivoted_df = unpivot_columns(raw_df, raw_df.columns).fillna({"value": ""})
    types = dict(
        unpivoted_df.groupBy("column_name").agg(inferred_type(F.col("value"))).collect()
    )
    return StructType.fromDDL(
        ", ".join(
            f"{quoted(name)} {types.get(name, DEFAULT_INFERRED_TYPE)}"
            for name in raw_df.columns
        )
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as raw lines with columns ``line_id``, ``file_name``, ``line_no`` and ``line_text``."""
    lines = spark.read.text(path).select(
        "value",
        F.col("_metadata.file_name").alias("file_name"),
        *source_position_columns(),
    )
    return _add_row_numbers(lines).select(
        F.col("_overall").alias("line_id"),
        "file_name",
        F.col("_in_file").alias("line_no"),
        F.col("value").alias("line_text"),
    )


class CsvExport:
    """A CSV export with a header, for tools with one missing-value marker: NaN and empty strings become null."""

    def __init__(self, spark: SparkSession, path: str):
        self.dataset = Dataset(spark, path, Csv())

    def write(self, df: DataFrame) -> str:
        """Overwrite the export and return the folder containing the new files.

        Exports from earlier runs are hidden rather than deleted, so reading ``path`` directly returns only the new one.
        """
        empty_to_null = {
            name: nullif(col(name), lit("")) for name in columns_of_type(df, StringType)
        }
        self.dataset.write(nan_to_null(df).withColumns(empty_to_null))
        self.dataset.hide_replaced()
        return self.dataset.folders()[0]

    def read(self) -> DataFrame:
        return self.dataset.read()


def _read_text_fields(spark: SparkSession, path: str, multi_line: bool) -> DataFrame:
    reader = spark.read.options(**CSV_DIALECT)
    return reader.csv(
        path, header=True, enforceSchema=False, multiLine=multi_line, mode="FAILFAST"
    )


def _cast_or_fail(text: Column, data_type: DataType) -> Column:
    if data_type == StringType():
        return text
    if data_type == TimestampNTZType():
        return parse_time(text)
    cast_error = raise_error(concat(lit(f"Not a {data_type.simpleString()}: "), text))
    return when(text.isNotNull(), coalesce(text.try_cast(data_type), cast_error))


def source_position_columns() -> list[Column]:
    """Return columns for a row's source file, split offset and sequence number, which is consecutive within a split."""
    return [
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_split_start"),
        monotonically_increasing_id().alias("_sequence"),
    ]


def _add_row_numbers(df: DataFrame) -> DataFrame:
    """Add one-based global (``_overall``) and per-file (``_in_file``) row numbers without shuffling the rows."""
    df = materialize(df)
    splits = df.groupBy(*SPLIT_KEY).agg(
        count("*").alias("_rows"), F.min("_sequence").alias("_first")
    )
    splits = with_running_total(splits, order_by=SPLIT_KEY, weight=F.col("_rows"))
    file_offsets = splits.groupBy("_file").agg(F.min(BEFORE).alias("_before_file"))
    split_offsets = splits.join(file_offsets, "_file").select(
        *SPLIT_KEY, "_first", BEFORE, "_before_file"
    )
    global_row_number = F.col(BEFORE) + F.col("_sequence") - F.col("_first") + 1
    row_numbers = {
        "_overall": global_row_number,
        "_in_file": global_row_number - F.col("_before_file"),
    }
    return Lookup.of(split_offsets, SPLIT_KEY).attach(df).withColumns(row_numbers)
