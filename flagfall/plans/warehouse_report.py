"""The seven standard queries on a month of green trips, run using only its warehouse tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, lit

from flagfall.operators.ordering import top_rows
from flagfall.operators.reshape import union_all
from flagfall.plans import green_analyses
from flagfall.plans.green_batch import TableNames
from flagfall.plans.reports import write_reports
from flagfall.sources.schemas import ROW_ID
from flagfall.sources.warehouse import Warehouse

# Report name -> (query, summary label column, summary value column).
REPORT_QUERIES = {
    "longest_trips": (green_analyses.longest_trips, ROW_ID, "trip_distance"),
    "fare_by_payment_label": (
        green_analyses.fare_by_payment,
        "payment_type",
        "average_fare_amount",
    ),
    "city_tip_extremes": (green_analyses.city_tip_extremes, "city", "average_tip"),
    "busiest_weekend_destination": (
        green_analyses.busiest_weekend_destination,
        "do_location",
        "trip_count",
    ),
    "longest_trip_type": (
        green_analyses.longest_trip_type,
        "trip_type",
        "average_trip_distance",
    ),
    "late_afternoon_fare": (
        green_analyses.fare_in_daily_window,
        None,
        "average_fare_amount",
    ),
}


def run_warehouse_report(
    warehouse: Warehouse, tables: TableNames, output_path: str
) -> DataFrame:
    """Write each full query result under ``output_path``, overwriting previous results, and return a summary.

    The summary has a ``label`` and a ``value`` per ``section`` and ``position``, and starts with the table row counts.
    """
    trips = warehouse.read(tables.trips)
    audit = warehouse.read(tables.audit)
    results = write_reports(
        trips,
        {name: query for name, (query, *_) in REPORT_QUERIES.items()},
        output_path,
    )
    row_counts = [
        _build_section(
            "tables",
            table.groupBy().count().withColumn("position", lit(position)),
            lit(label),
            "count",
        )
        for position, (label, table) in enumerate(
            [("trips", trips), ("lookup", audit)], start=1
        )
    ]
    sections = [
        _build_section(
            name,
            _with_position(results[name].read()),
            col(label_column) if label_column else lit(None),
            value_column,
        )
        for name, (_, label_column, value_column) in REPORT_QUERIES.items()
    ]
    return union_all([*row_counts, *sections])


def _with_position(result: DataFrame) -> DataFrame:
    """Add ``position`` to a small query result, ordered by its first column but with "most" before "least"."""
    first_column = result.columns[0]
    if first_column == "position":
        return result
    return top_rows(
        result,
        green_analyses.LONGEST_TRIPS_LIMIT,
        [desc(first_column) if first_column == "extreme" else first_column],
    )


def _build_section(
    name: str, df: DataFrame, label: Column, value_column: str
) -> DataFrame:
    columns = (
        lit(name),
        "position",
        label.cast("string"),
        col(value_column).cast("double"),
    )
    return df.select(*columns).toDF("section", "position", "label", "value")
