"""Streaming jobs for green trips."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, lit
from pyspark.sql.streaming import DataStreamWriter

from flagfall.functions.calendar import Month, timestamp_ntz_literal
from flagfall.functions.names import col
from flagfall.operators.columns import filter_in_month
from flagfall.operators.outliers import FlagOutliers
from flagfall.plans.geocoding import (
    TRIP_COORDINATES,
    add_trip_coordinates,
    get_distinct_locations,
)
from flagfall.plans.green_cleaning import FARE_REPAIR, absolute_fares, correct_values
from flagfall.plans.quality import count_defects_by_day
from flagfall.sources.coordinate_cache import CoordinateCache
from flagfall.sources.csv_lines import (
    count_lines_by_file,
    parse_lines,
    get_rejected_lines,
)
from flagfall.sources.saved_rules import has_saved_rules, load_rules, save_rules
from flagfall.sources.schemas import (
    CSV_LINES,
    GREEN_PICKUP,
    GREEN_TRIP,
    GREEN_TRIPS,
    ROUTE_KEY,
    ROW_ID,
)
from flagfall.streaming.distinct import deduplicate_stream
from flagfall.streaming.job import StreamJob
from flagfall.streaming.sinks import (
    AppendTable,
    BatchLogTable,
    KeyedSummaryTable,
    SummaryTable,
)


class CsvIngestStream(StreamJob):
    """Parse CSV lines into typed ``trips``, route rejects to ``quarantine``, and maintain per-file ``counts``."""

    input_schema = CSV_LINES
    state_partitions = 8

    def __init__(self, spark: SparkSession, output_path: str):
        super().__init__(spark, output_path)
        empty_df = self.no_input()
        self.trips = AppendTable(
            spark, f"{output_path}/trips", parse_lines(empty_df, GREEN_TRIP).schema
        )
        self.quarantine = AppendTable(
            spark,
            f"{output_path}/quarantine",
            get_rejected_lines(empty_df, GREEN_TRIP).schema,
        )
        self.counts = SummaryTable(
            spark,
            f"{output_path}/counts",
            count_lines_by_file(empty_df, GREEN_TRIP).schema,
        )

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "trips": self.trips.writer(parse_lines(stream_df, GREEN_TRIP)),
            "quarantine": self.quarantine.writer(
                get_rejected_lines(stream_df, GREEN_TRIP)
            ),
            "counts": self.counts.writer(count_lines_by_file(stream_df, GREEN_TRIP)),
        }

    def result(self) -> DataFrame:
        return self.counts.read()


class CorrectedTripsStream(StreamJob):
    """Maintain a table of deduplicated, corrected trips for one month.

    Deduplication runs before value correction, so a trip and its refund are both retained.
    """

    input_schema = GREEN_TRIPS
    has_large_state = True

    def __init__(self, spark: SparkSession, output_path: str, month: Month):
        super().__init__(spark, output_path)
        self.month = month
        self.trips = BatchLogTable(spark, f"{output_path}/trips", GREEN_TRIP)

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        deduped_df = deduplicate_stream(
            filter_in_month(stream_df, GREEN_PICKUP, self.month).drop(ROW_ID)
        )
        return {
            "trips": correct_values(deduped_df)
            .writeStream.outputMode("update")
            .foreachBatch(self.trips.append)
        }

    def result(self) -> DataFrame:
        return self.trips.read()


class RouteCountsStream(StreamJob):
    """Maintain the trip count, average tip, average total and latest pickup per route for one month."""

    input_schema = GREEN_TRIPS
    has_large_state = True

    def __init__(self, spark: SparkSession, output_path: str, month: Month):
        super().__init__(spark, output_path)
        self.month = month
        self.routes = KeyedSummaryTable(
            spark,
            f"{output_path}/routes",
            self._by_route(self.no_input()).schema,
            ROUTE_KEY,
        )

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {"routes": self.routes.writer(self._by_route(stream_df))}

    def result(self) -> DataFrame:
        return self.routes.read()

    def _by_route(self, trips: DataFrame) -> DataFrame:
        trips_by_route = (
            filter_in_month(trips, GREEN_PICKUP, self.month)
            .dropna(subset=ROUTE_KEY)
            .groupBy(*ROUTE_KEY)
        )
        return trips_by_route.agg(
            count("*").alias("trip_count"),
            avg(F.abs("tip_amount")).alias("average_tip"),
            avg(F.abs("total_amount")).alias("average_total"),
            F.max(GREEN_PICKUP).alias("last_pickup"),
        )


class DailyQualityStream(StreamJob):
    """Maintain data quality defect counts per pickup date. Late-arriving rows update their own pickup date."""

    input_schema = GREEN_TRIPS
    state_partitions = 4

    def __init__(self, spark: SparkSession, output_path: str):
        super().__init__(spark, output_path)
        self.days = SummaryTable(
            spark, f"{output_path}/days", count_defects_by_day(self.no_input()).schema
        )

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {"days": self.days.writer(count_defects_by_day(stream_df))}

    def result(self) -> DataFrame:
        return self.days.read()


class GeocodingStream(StreamJob):
    """Enrich incoming trips with coordinates. Each micro-batch caches its new locations for later batches."""

    input_schema = GREEN_TRIPS

    def __init__(self, spark: SparkSession, output_path: str, cache: CoordinateCache):
        super().__init__(spark, output_path)
        self.cache = cache
        empty_output_df = self.no_input().withColumns(
            dict.fromkeys(TRIP_COORDINATES, lit(None).cast("double"))
        )
        self.trips = BatchLogTable(
            spark, f"{output_path}/trips", empty_output_df.schema
        )

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {"trips": stream_df.writeStream.foreachBatch(self._add_batch)}

    def result(self) -> DataFrame:
        return self.trips.read()

    def _add_batch(self, trips: DataFrame, batch_id: int) -> None:
        if not self.trips.has(batch_id):
            self.trips.append(
                add_trip_coordinates(
                    trips, self.cache.update(get_distinct_locations(trips))
                ),
                batch_id,
            )


class FareAlertStream(StreamJob):
    """Emit an alert for each trip picked up on or after ``judge_from`` whose fare is a regression outlier.

    The linear model is fitted once on the ``earlier`` trips and saved. Restarts reuse the saved model.
    """

    input_schema = GREEN_TRIPS
    RULE = FlagOutliers(FARE_REPAIR.detector)

    def __init__(
        self,
        spark: SparkSession,
        output_path: str,
        earlier: DataFrame,
        judge_from: date,
    ):
        super().__init__(spark, output_path)
        model_path = f"{output_path}/line"
        if not has_saved_rules(spark, model_path):
            save_rules(spark, model_path, [self.RULE.fit(absolute_fares(earlier))])
        (self.line,) = load_rules(spark, model_path, [self.RULE])
        self.judge_from = judge_from
        self.alerts = AppendTable(
            spark, f"{output_path}/alerts", self._alerts(self.no_input()).schema
        )

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {"alerts": self.alerts.writer(self._alerts(stream_df))}

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _alerts(self, trips: DataFrame) -> DataFrame:
        eligible_df = absolute_fares(
            trips.filter(
                col(GREEN_PICKUP) >= timestamp_ntz_literal(self.judge_from.isoformat())
            )
        )
        flagged_df = self.line.apply(
            eligible_df, expected_fare=FARE_REPAIR.detector.prediction(self.line.stats)
        )
        return flagged_df.filter(self.RULE.output).select(
            ROW_ID, "trip_distance", "fare_amount", "expected_fare"
        )
