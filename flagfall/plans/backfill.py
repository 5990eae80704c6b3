"""Backfill of monthly deliveries into one cleaned table partitioned by month."""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from flagfall.functions.calendar import Month, month_text
from flagfall.functions.numeric import sum_or_zero
from flagfall.operators.duplicates import deduplicate_rows
from flagfall.plans.deliveries import FILE_MONTH, parse_delivered_trips, with_file_month
from flagfall.plans.green_cleaning import correct_values, fill_and_repair
from flagfall.runtime.literal import create_literal_df
from flagfall.runtime.scratch import temporary_tables
from flagfall.sources.csv_lines import readable_lines
from flagfall.sources.dataset import Dataset
from flagfall.sources.schemas import GREEN_PICKUP, GREEN_TRIP, ROW_ID

log = logging.getLogger(__name__)

# Every task writes one file per month. Above this many months, rebalance by month to avoid small files.
MONTHS_PER_TASK = 6

CONTROL_SUMS = {
    "distance_sum": "trip_distance",
    "fare_sum": "fare_amount",
    "tip_sum": "tip_amount",
    "total_sum": "total_amount",
}


class MonthlyBackfill:
    """Cleans each month using its own statistics. The month is an extra grouping key of every statistic, so
    all months share the same few Spark jobs and the number of scans does not grow with the number of months.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = Dataset(spark, path, partition_by=FILE_MONTH)

    def complete_months(self) -> dict[str, int]:
        """Return the number of parseable input lines for each completed month."""
        return self.table.notes().get("readable_lines", {})

    def run(self, lines: DataFrame, again: Collection[Month] = ()) -> list[str]:
        """Clean and write the incomplete months, reprocess those in ``again``, and return the months processed."""
        completed_months = self.complete_months()
        skipped_months = sorted(
            completed_months.keys() - {str(month) for month in again}
        )
        lines = with_file_month(lines).filter(~col(FILE_MONTH).isin(skipped_months))
        pending_months = dict(
            readable_lines(lines, GREEN_TRIP).groupBy(FILE_MONTH).count().collect()
        )
        log.info(
            "Cleaning %d months and skipping %d complete ones",
            len(pending_months),
            len(skipped_months),
        )
        if pending_months or not self.table.is_complete():
            in_month_df = parse_delivered_trips(lines).filter(
                month_text(col(GREEN_PICKUP)) == col(FILE_MONTH)
            )
            with temporary_tables(self.table.spark):
                cleaned_df = fill_and_repair(
                    correct_values(deduplicate_rows(in_month_df, ROW_ID)),
                    scope=[FILE_MONTH],
                )
                if len(pending_months) > MONTHS_PER_TASK:
                    cleaned_df = cleaned_df.hint("rebalance", FILE_MONTH)
                self.table.append(
                    cleaned_df,
                    replacing=pending_months,
                    readable_lines=completed_months | pending_months,
                )
        return sorted(pending_months)

    def summary(self) -> DataFrame:
        """Return the parseable line count, trip count and :data:`CONTROL_SUMS` per completed month."""
        sums = [
            sum_or_zero(column).alias(name) for name, column in CONTROL_SUMS.items()
        ]
        monthly_totals = (
            self.table.read().groupBy(FILE_MONTH).agg(count("*").alias("trips"), *sums)
        )
        schema = f"{FILE_MONTH} string, readable_lines bigint"
        line_counts = create_literal_df(
            self.table.spark, self.complete_months().items(), schema
        )
        return line_counts.join(monthly_totals, FILE_MONTH, "left").fillna(0)
