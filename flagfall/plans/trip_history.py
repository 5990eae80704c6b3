"""History table of all delivered trips, partitioned by pickup month."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, count, count_if, lit, when
from pyspark.sql.types import StringType, StructField, StructType

from flagfall.functions.calendar import month_text
from flagfall.functions.numeric import sum_or_zero
from flagfall.operators.duplicates import find_new_rows
from flagfall.operators.lookup import Lookup
from flagfall.plans.deliveries import FILE_MONTH, parse_delivered_trips
from flagfall.runtime.scratch import checkpoint, materialize, temporary_tables
from flagfall.sources.dataset import Dataset
from flagfall.sources.schemas import GREEN_PICKUP, GREEN_TRIP

PICKUP_MONTH = "pickup_month"

# A trip is "moved" if it has only appeared in files for months other than its pickup month. These few trips go in a
# separate partition, named with the month plus this suffix, so confirming one never rewrites the main partition.
MOVED, MOVED_ENDING = "moved", "-moved"

SCHEMA = StructType([*GREEN_TRIP, StructField(PICKUP_MONTH, StringType())])


class TripHistory:
    """A deduplicated table of raw trips.

    Each merge is atomic and idempotent, so an interrupted run can be recovered by merging the
    same deliveries again, in any order.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = Dataset(spark, path, partition_by=PICKUP_MONTH, schema=SCHEMA)

    def merge(self, lines: DataFrame) -> None:
        """Parse the delivered lines and merge their trips, one file month at a time."""
        parsed_trips = _with_pickup_month(
            parse_delivered_trips(lines).dropna(subset=[GREEN_PICKUP])
        )
        with temporary_tables(self.table.spark):
            trips = materialize(parsed_trips, partition_by=FILE_MONTH)
            month_pairs = trips.select(FILE_MONTH, PICKUP_MONTH).distinct().collect()
            for month in sorted({file_month for file_month, _ in month_pairs}):
                pickup_months = {
                    pickup_month
                    for file_month, pickup_month in month_pairs
                    if file_month == month
                }
                self._merge_delivery(
                    trips.filter(col(FILE_MONTH) == month).select(SCHEMA.names),
                    month,
                    pickup_months,
                )
        self.table.compact()

    def read(self) -> DataFrame:
        """Return all trips with their ``pickup_month`` and ``moved`` flag."""
        return _with_pickup_month(
            self.table.read().withColumn(
                MOVED, col(PICKUP_MONTH).endswith(MOVED_ENDING)
            )
        )

    def summary(self) -> DataFrame:
        """Return the ``trips`` and ``moved_trips`` counts and the sum of ``total_amount`` per pickup month."""
        return (
            self.read()
            .groupBy(PICKUP_MONTH)
            .agg(
                count("*").alias("trips"),
                count_if(MOVED).alias("moved_trips"),
                sum_or_zero("total_amount").alias("total_sum"),
            )
        )

    def _merge_delivery(
        self, delivery: DataFrame, file_month: str, pickup_months: set[str]
    ) -> None:
        """Insert new trips, and promote moved trips confirmed by their own month's files to the main partition."""
        other_moved_partitions = {
            month + MOVED_ENDING for month in pickup_months - {file_month}
        }
        new_trips = find_new_rows(
            delivery,
            _prefilter_by_pickup_time(
                delivery, self._held(pickup_months | other_moved_partitions)
            ),
        )
        suffix = when(col(PICKUP_MONTH) == file_month, "").otherwise(MOVED_ENDING)
        rows_to_write = new_trips.withColumn(PICKUP_MONTH, concat(PICKUP_MONTH, suffix))
        replaced_partitions = []

        if (moved_partition := file_month + MOVED_ENDING) in self.table.partitions():
            moved_trips = self._held({moved_partition})
            unconfirmed = checkpoint(
                find_new_rows(
                    moved_trips, _prefilter_by_pickup_time(moved_trips, delivery)
                )
            )
            if unconfirmed.rows < moved_trips.count():
                rows_to_write = rows_to_write.unionByName(
                    unconfirmed.frame.withColumn(PICKUP_MONTH, lit(moved_partition))
                )
                replaced_partitions = [moved_partition]
        self.table.append(
            rows_to_write.hint("rebalance", PICKUP_MONTH), replacing=replaced_partitions
        )

    def _held(self, partitions: set[str]) -> DataFrame:
        return _with_pickup_month(self.table.read(partitions))


def _with_pickup_month(trips: DataFrame) -> DataFrame:
    return trips.withColumn(PICKUP_MONTH, month_text(col(GREEN_PICKUP)))


def _prefilter_by_pickup_time(small_df: DataFrame, trips: DataFrame) -> DataFrame:
    """Filter ``trips`` to candidate duplicates of ``small_df`` by pickup time. May keep false positives."""
    return Lookup.of(small_df.select(GREEN_PICKUP).distinct(), [GREEN_PICKUP]).narrow(
        trips
    )
