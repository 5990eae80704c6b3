"""The green trip job split into persisted stages that an orchestrator can run and retry individually."""

import logging

from pyspark.sql import DataFrame, SparkSession

from flagfall.functions.calendar import Month
from flagfall.operators.ordering import with_row_index
from flagfall.plans.dashboard import build_dashboard_points
from flagfall.plans.geocoding import add_trip_coordinates, get_distinct_locations
from flagfall.plans.green_batch import TableNames
from flagfall.plans.green_encoding import prepare_trips
from flagfall.runtime.concurrency import run_concurrently
from flagfall.runtime.scratch import temporary_tables
from flagfall.sources.audit_lookup import AuditLookup
from flagfall.sources.coordinate_cache import CoordinateCache
from flagfall.sources.csv_lines import LineSource, parse_lines, get_rejected_lines
from flagfall.sources.dataset import Dataset
from flagfall.sources.schemas import GREEN_TRIP, ROW_ID
from flagfall.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

STAGES = ("clean", "geocode", "load_trips", "load_lookup", "report")


class GreenStagedJob:
    """Staged job that transforms raw CSV lines into warehouse tables and dashboard data.

    Stages share data only through persisted outputs. A stage is skipped only if all of its outputs are complete.
    """

    def __init__(
        self,
        spark: SparkSession,
        month: Month,
        lines: LineSource,
        output_path: str,
        cache: CoordinateCache,
        warehouse: Warehouse,
        tables: TableNames | None = None,
    ):
        self.spark = spark
        self.month = month
        self.lines = lines
        self.cache = cache
        self.warehouse = warehouse
        self.tables = tables or TableNames.of(month)
        self.quarantine = Dataset(spark, f"{output_path}/quarantine")
        self.cleaned = Dataset(spark, f"{output_path}/cleaned")
        self.audit = AuditLookup(spark, f"{output_path}/audit_lookup")
        self.geocoded = Dataset(spark, f"{output_path}/geocoded")
        self.dashboard = Dataset(spark, f"{output_path}/dashboard")

    def run(self, only: str | None = None) -> list[str]:
        """Run all :data:`STAGES` in order, or ``only`` the given one, and return those that were not skipped."""
        if only not in (None, *STAGES):
            raise ValueError(f"The stage must be one of {', '.join(STAGES)}")
        stage_runners = zip(
            STAGES,
            (
                self._clean,
                self._geocode,
                self._load_trips,
                self._load_lookup,
                self._report,
            ),
        )
        with temporary_tables(self.spark):
            executed_stages = [
                stage
                for stage, run_stage in stage_runners
                if only in (None, stage) and run_stage()
            ]
        log.info(
            "Stages that ran for %s: %s",
            self.month,
            ", ".join(executed_stages) or "none",
        )
        return executed_stages

    def _clean(self) -> bool:
        if all(
            output.is_complete()
            for output in (self.quarantine, self.cleaned, self.audit)
        ):
            return False
        lines = self.lines()
        trips = parse_lines(lines, GREEN_TRIP).withColumnRenamed("line_id", ROW_ID)
        prepared, _ = run_concurrently(
            self.spark,
            lambda: prepare_trips(trips, self.month),
            lambda: self.quarantine.write(get_rejected_lines(lines, GREEN_TRIP)),
        )
        run_concurrently(
            self.spark,
            lambda: self.cleaned.write(prepared.encoded()),
            lambda: self.audit.write(prepared.audit),
        )
        return True

    def _geocode(self) -> bool:
        def geocode_trips() -> DataFrame:
            trips = self.cleaned.read()
            return add_trip_coordinates(
                trips, self.cache.update(get_distinct_locations(trips))
            )

        return self.geocoded.write_if_absent(geocode_trips)

    def _load_trips(self) -> bool:
        return self.warehouse.load_if_absent(
            self.tables.trips, lambda: with_row_index(self.geocoded.read(), ROW_ID)
        )

    def _load_lookup(self) -> bool:
        return self.warehouse.load_if_absent(self.tables.audit, self.audit.read)

    def _report(self) -> bool:
        return self.dashboard.write_if_absent(
            lambda: build_dashboard_points(self.geocoded.read())
        )
