"""End-to-end runs of the green batch and staged jobs, and their export and load steps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flagfall.operators.ordering import with_row_index
from flagfall.plans.geocoding import TRIP_COORDINATES
from flagfall.plans.green_batch import run_green_batch
from flagfall.plans.green_encoding import compute_audit_entries, collapse_indicators
from flagfall.plans.green_staged import GreenStagedJob
from flagfall.queries.inputs import (
    MONTH,
    read_csv_lines,
    green_trips,
    create_cache,
    create_warehouse,
)
from flagfall.runtime.scratch import new_scratch_path
from flagfall.sources.audit_lookup import AuditLookup
from flagfall.sources.csv_files import CsvExport
from flagfall.sources.schemas import (
    GREEN_DROPOFF,
    GREEN_MEASURES,
    GREEN_PICKUP,
    ROUTE_KEY,
    ROW_ID,
)
from flagfall.sources.tables import table_path

# Output table columns, with the one-hot indicators collapsed into a single column.
OUTPUT_COLUMNS = (
    *(
        ROW_ID,
        "index",
        GREEN_PICKUP,
        GREEN_DROPOFF,
        "store_and_fwd_flag",
        *ROUTE_KEY,
        *GREEN_MEASURES,
    ),
    *(
        "trip_distance_range",
        "total_amount_range",
        "week_number",
        "date_range",
        "indicators",
    ),
    *("pu_location_labels", "do_location_labels", *TRIP_COORDINATES),
)


def green_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monthly job and return its table of cleaned, encoded and geocoded trips."""
    source_path = table_path(data_dir, "green_trips")
    output_path = new_scratch_path(spark, "green_batch")
    loaded_trips = run_green_batch(
        spark,
        MONTH,
        source_path,
        output_path,
        create_cache(spark, data_dir),
        create_warehouse(spark),
    )
    return collapse_indicators(loaded_trips).select(*OUTPUT_COLUMNS)


def green_staged_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every stage on the raw CSV input and return the dashboard data points."""
    lines = read_csv_lines(spark, data_dir)
    output_path = new_scratch_path(spark, "green_staged")
    job = GreenStagedJob(
        spark,
        MONTH,
        lambda: lines,
        output_path,
        create_cache(spark, data_dir),
        create_warehouse(spark),
    )
    job.run()
    return job.dashboard.read()


def green_audit_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monthly job's imputed values and label encodings to CSV, then load and return them."""
    audit_lookup = AuditLookup(spark, new_scratch_path(spark, "audit_lookup"))
    warehouse = create_warehouse(spark)
    audit_lookup.write(compute_audit_entries(green_trips(spark, data_dir), MONTH))
    warehouse.load_if_absent("audit_lookup", audit_lookup.read)
    audit_entries = warehouse.read("audit_lookup").withColumn(
        "index", col("index").cast("int")
    )
    return audit_entries.toDF("seq", "column_name", "original_value", "imputed_value")


def green_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw trips with a contiguous index twice and return the table. The second load is a no-op."""
    warehouse = create_warehouse(spark)
    for _ in range(2):
        warehouse.load_if_absent(
            "raw_trips", lambda: with_row_index(green_trips(spark, data_dir), ROW_ID)
        )
    return warehouse.read("raw_trips")


def green_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw trips to CSV twice and read them back. The second export overwrites the first."""
    path = new_scratch_path(spark, "export")
    for _ in range(2):
        CsvExport(spark, path).write(green_trips(spark, data_dir))
    return CsvExport(spark, path).read()
