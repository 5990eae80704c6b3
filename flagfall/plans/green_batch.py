"""Monthly batch job that transforms raw green trips into CSV files and warehouse tables."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from flagfall.functions.calendar import Month
from flagfall.operators.ordering import with_row_index
from flagfall.plans.green_encoding import prepare_trips
from flagfall.runtime.concurrency import run_concurrently
from flagfall.runtime.scratch import temporary_tables
from flagfall.sources.audit_lookup import AuditLookup
from flagfall.sources.coordinate_cache import CoordinateCache
from flagfall.sources.csv_files import read_csv
from flagfall.sources.csv_lines import parse_lines, get_rejected_lines
from flagfall.sources.csv_records import read_records
from flagfall.sources.dataset import Dataset
from flagfall.sources.formats import Csv
from flagfall.sources.schemas import GREEN_PICKUP, GREEN_TRIP, GREEN_TRIPS, ROW_ID
from flagfall.sources.tables import read_parquet
from flagfall.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

INPUT_FORMATS = ("parquet", "csv", "multiline-csv", "delivery")


class TableNames(NamedTuple):
    """Warehouse table names for the trips and their audit lookup."""

    trips: str
    audit: str

    @classmethod
    def of(cls, month: Month) -> "TableNames":
        suffix = f"{month.year}_{month.month:02d}"
        return cls(f"green_trips_{suffix}", f"green_audit_lookup_{suffix}")


def read_green_trips(
    spark: SparkSession,
    path: str,
    input_format: str = "parquet",
    quarantine: Dataset | None = None,
) -> DataFrame:
    """Read raw green trips with normalised column names, adding a sequential ``row_id`` to CSVs that lack one.

    The CSV formats fail fast on invalid values. The ``delivery`` format is CSV that may contain malformed records.
    These are assigned row IDs like any other record, excluded, and written to ``quarantine`` if provided.
    """
    if input_format not in INPUT_FORMATS:
        raise ValueError(f"The input format must be one of {', '.join(INPUT_FORMATS)}")
    if input_format == "parquet":
        return read_parquet(spark, path).select(GREEN_TRIPS.names).to(GREEN_TRIPS)
    if input_format != "delivery":
        return read_csv(
            spark, path, GREEN_TRIP, ROW_ID, multi_line=input_format == "multiline-csv"
        )
    records = read_records(spark, path)
    if quarantine:
        quarantine.write(
            get_rejected_lines(records, GREEN_TRIP).withColumnRenamed("line_id", ROW_ID)
        )
    return parse_lines(records, GREEN_TRIP).withColumnRenamed("line_id", ROW_ID)


def run_green_batch(
    spark: SparkSession,
    month: Month,
    input_path: str,
    output_path: str,
    cache: CoordinateCache,
    warehouse: Warehouse,
    input_format: str = "parquet",
    tables: TableNames | None = None,
) -> DataFrame:
    """Clean, encode and geocode a month of trips, and return the loaded table.

    The trips and their audit lookup are written as CSV to ``trips`` (gzipped) and ``audit_lookup`` under
    ``output_path``, then loaded into ``tables``, which are named after the month by default. Malformed delivery
    records are written to ``quarantine``. Steps with complete output are skipped, so the job can be rerun
    after an interruption.
    """
    tables = tables or TableNames.of(month)
    trips_output = Dataset(spark, f"{output_path}/trips", Csv(gzip=True))
    audit = AuditLookup(spark, f"{output_path}/audit_lookup")

    def clean_and_write() -> DataFrame | None:
        """Clean and write the trips, and return their row IDs, or None if the step is skipped."""
        if trips_output.is_complete() and audit.is_complete():
            log.info(
                "The cleaned trips of %s and their audit lookup exist; skipping the cleaning",
                month,
            )
            return None
        raw_trips = read_green_trips(
            spark, input_path, input_format, Dataset(spark, f"{output_path}/quarantine")
        )
        prepared = prepare_trips(
            raw_trips, month, cache.update, stored=input_format == "parquet"
        )
        run_concurrently(
            spark,
            lambda: trips_output.write(prepared.encoded()),
            lambda: audit.write(prepared.audit),
        )
        return prepared.row_ids

    with temporary_tables(spark):
        row_ids = clean_and_write()
        run_concurrently(
            spark,
            lambda: warehouse.load_if_absent(
                tables.trips,
                lambda: with_row_index(trips_output.read(), ROW_ID, keys=row_ids),
            ),
            lambda: warehouse.load_if_absent(tables.audit, audit.read),
        )
    return warehouse.read(tables.trips)
