"""Read input tables from a data directory. Each is a Parquet file or directory named ``<table>.parquet``.

NaN is converted to null on read, so the rest of the library handles only one kind of missing value.
"""

from pyspark.sql import DataFrame, SparkSession

from flagfall.operators.columns import nan_to_null, normalize_names
from flagfall.sources import schemas

SCHEMAS = {
    "green_trips": schemas.GREEN_TRIPS,
    "yellow_trips": schemas.YELLOW_TRIPS,
    "green_csv_lines": schemas.CSV_LINES,
    "green_csv_files": schemas.CSV_FILES,
    "location_cache": schemas.LOCATION_CACHE,
    "geocoder_replies": schemas.GEOCODER_REPLIES,
}


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return nan_to_null(
        spark.read.schema(SCHEMAS[table_name]).parquet(table_path(data_dir, table_name))
    )


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read any Parquet table with its stored schema and normalize the column names."""
    return nan_to_null(normalize_names(spark.read.parquet(path)))
