"""File formats for stored datasets. Both round-trip data losslessly."""

import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql.types import TimestampNTZType

from flagfall.functions.names import col

# Standard CSV: quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
CSV_DIALECT = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# CSV rows are repetitive enough that even the fastest compression level removes most of their size.
FAST_GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


@dataclass(frozen=True)
class Parquet:
    """Parquet format, for outputs read by Spark or other columnar tools."""

    def write(self, df: DataFrame, path: str, partition_by: str | None) -> None:
        df.write.parquet(path, partitionBy=partition_by)

    def read(self, reader: DataFrameReader, paths: Sequence[str]) -> DataFrame:
        return reader.parquet(*paths)


@dataclass(frozen=True)
class Csv:
    """CSV format that writes nulls as empty fields and empty strings as ``""``, and supports multiline values.

    Multiline CSV files are not splittable, so ``rows_per_file`` limits the input to each read task.
    For the same reason, ``gzip`` costs no parallelism even though it is not splittable either.
    """

    header: bool = True
    rows_per_file: int = 500_000
    gzip: bool = False

    def write(self, df: DataFrame, path: str, partition_by: str | None) -> None:
        # Casting to string writes fractional seconds only when present, and is faster than a format pattern.
        timestamp_casts = {
            f.name: col(f.name).cast("string")
            for f in df.schema
            if f.dataType == TimestampNTZType()
        }
        writer = df.withColumns(timestamp_casts).write.options(
            maxRecordsPerFile=self.rows_per_file, **self._options()
        )
        writer.save(
            path,
            format="csv",
            partitionBy=partition_by,
            **(FAST_GZIP if self.gzip else {}),
        )

    def read(self, reader: DataFrameReader, paths: Sequence[str]) -> DataFrame:
        # Spark reads "" as null unless nullValue is overridden. A random sentinel won't collide with real data.
        null_sentinel = uuid.uuid4().hex
        return reader.options(**self._options()).csv(
            list(paths), multiLine=True, nullValue=null_sentinel, mode="FAILFAST"
        )

    def _options(self) -> dict:
        return {**CSV_DIALECT, "header": self.header, "lineSep": "\n"}


FileFormat = Parquet | Csv


def format_to_json(file_format: FileFormat) -> dict:
    return {"name": type(file_format).__name__.lower(), "options": asdict(file_format)}


def format_from_json(format_spec: dict) -> FileFormat:
    return {"parquet": Parquet, "csv": Csv}[format_spec["name"]](
        **format_spec["options"]
    )
