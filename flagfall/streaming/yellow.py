"""Streaming jobs for yellow trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from flagfall.functions.calendar import hour_start
from flagfall.functions.numeric import sum_or_zero
from flagfall.operators.impute import normalize_unknown
from flagfall.sources.schemas import YELLOW_PICKUP, YELLOW_TRIP_KEY, YELLOW_TRIPS
from flagfall.streaming.distinct import deduplicate_stream
from flagfall.streaming.job import StreamJob
from flagfall.streaming.sinks import BatchLogTable


class HourlyTripsStream(StreamJob):
    """Maintain the trip count and total miles per hour and pickup zone, deduplicating resent or rebilled trips.

    Each batch writes only partial sums for its new trips. The table merges them on read and during compaction.
    """

    input_schema = YELLOW_TRIPS
    has_large_state = True

    def __init__(self, spark: SparkSession, output_path: str):
        super().__init__(spark, output_path)
        self.hours = BatchLogTable(
            spark,
            f"{output_path}/hours",
            _aggregate_by_hour(self.no_input()).schema,
            merge=_merge_partial_sums,
        )

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        deduped_df = deduplicate_stream(
            stream_df.select(*YELLOW_TRIP_KEY).dropna(subset=[YELLOW_PICKUP])
        )
        writer = deduped_df.writeStream.outputMode("update")
        return {
            "hours": writer.foreachBatch(
                lambda df, batch_id: self.hours.append(_aggregate_by_hour(df), batch_id)
            )
        }

    def result(self) -> DataFrame:
        return self.hours.read()


def _aggregate_by_hour(trips: DataFrame) -> DataFrame:
    return _merge_partial_sums(
        trips.select(
            hour_start(col(YELLOW_PICKUP)).alias("pickup_hour"),
            normalize_unknown(col("pu_location")).alias("pu_location"),
            lit(1).alias("trip_count"),
            F.abs("trip_distance").alias("distance_sum"),
        )
    )


def _merge_partial_sums(partial_sums: DataFrame) -> DataFrame:
    sum_exprs = (
        sum_or_zero(name).alias(name) for name in ("trip_count", "distance_sum")
    )
    return partial_sums.groupBy("pickup_hour", "pu_location").agg(*sum_exprs)
