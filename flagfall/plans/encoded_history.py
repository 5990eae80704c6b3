"""An encoded green trip table, loaded incrementally by month with stable label and one-hot encodings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StructType

from flagfall.functions.names import col
from flagfall.operators.encode import (
    Indicators,
    SharedLabels,
    distinct_values,
    indicator_columns,
)
from flagfall.operators.lookup import Lookup
from flagfall.operators.ordering import with_row_number
from flagfall.plans.deliveries import FILE_MONTH
from flagfall.plans.green_encoding import CATEGORIES, FLAG_CODES
from flagfall.runtime.concurrency import run_concurrently
from flagfall.runtime.scratch import checkpoint
from flagfall.sources.dataset import Dataset
from flagfall.sources.schemas import ROUTE_KEY


class EncodedHistory:
    """Encoded ``trips``, partitioned by month, and the ``code_book`` that maps their locations to labels.

    Adding a month reads only that month and the label mapping. The mapping is committed first and only unseen
    locations are appended, so retrying an interrupted month assigns the same labels.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.trips = Dataset(spark, f"{path}/trips", partition_by=FILE_MONTH)
        self.code_book = Dataset(
            spark,
            f"{path}/code_book",
            schema=StructType.fromDDL("label int, value string"),
        )

    def add_months(self, cleaned_trips: Dataset) -> list[str]:
        """Encode and append the new months of ``cleaned_trips`` in chronological order, and return those months."""
        new_months = sorted(cleaned_trips.partitions() - self.trips.partitions())
        for month in new_months:
            self._add(cleaned_trips.read([month]))
        if not self.trips.is_complete():
            self._add(cleaned_trips.read([]))
        return new_months

    def read(self) -> DataFrame:
        """Read all months, filling in 0 for indicator columns added after a month was written."""
        trips = self.trips.read()
        indicators = indicator_columns(trips, CATEGORIES)
        return trips.withColumns(
            {name: coalesce(col(name), lit(0)) for name in indicators}
        )

    def _add(self, month_df: DataFrame) -> None:
        spark = month_df.sparkSession
        labels, month_indicators = run_concurrently(
            spark,
            lambda: self._label(month_df),
            lambda: Indicators.fit(month_df, CATEGORIES),
        )
        indicators = month_indicators.including(self.trips.notes().get("levels", {}))
        encoded_df = FLAG_CODES.fit(month_df).apply(month_df)
        self.trips.append(
            labels.apply(indicators.apply(encoded_df), ROUTE_KEY),
            levels=indicators.levels,
        )

    def _label(self, month_df: DataFrame) -> SharedLabels:
        """Assign sequential labels to unseen locations, and return the labels for all locations in ``month_df``."""
        mapping_df = self.code_book.read()
        locations = checkpoint(distinct_values(month_df, ROUTE_KEY, "value")).frame
        new_locations = locations.join(mapping_df, "value", "left_anti")
        self.code_book.append(
            with_row_number(new_locations, "label", ["value"], start=mapping_df.count())
        )
        return SharedLabels(
            Lookup.of(
                self.code_book.read().join(locations, "value", "left_semi"), ["value"]
            )
        )
