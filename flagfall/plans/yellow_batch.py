"""Monthly yellow batch job: reads raw Parquet and writes a label-encoded table, its codebook and two reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from flagfall.functions.names import cols
from flagfall.operators.duplicates import count_duplicates
from flagfall.operators.encode import FrequencyCodes
from flagfall.plans.yellow_cleaning import (
    add_features,
    distinct_trips,
    fill_gaps,
    fit_codes,
    missing_report,
)
from flagfall.runtime.concurrency import run_concurrently
from flagfall.runtime.scratch import checkpoint
from flagfall.sources.dataset import Dataset
from flagfall.sources.formats import Csv
from flagfall.sources.schemas import YELLOW_TRIP_KEY
from flagfall.sources.tables import read_parquet

ENCODED, CODE_BOOK = "encoded_trips", "code_book"
CODE_BOOK_FORMAT = Csv(header=False)


class YellowBatchJob:
    """Clean and encode yellow trips. Completed outputs are skipped, so an interrupted job can be rerun."""

    def __init__(self, spark: SparkSession, input_path: str, output_path: str):
        self.spark = spark
        self.input_path = input_path
        self.distinct = Dataset(spark, f"{output_path}/distinct_trips")
        self.encoded = Dataset(spark, f"{output_path}/{ENCODED}")
        self.code_book = Dataset(spark, f"{output_path}/{CODE_BOOK}", CODE_BOOK_FORMAT)
        self.repeats_report = Dataset(spark, f"{output_path}/repeats_report", Csv())
        self.missing_report = Dataset(spark, f"{output_path}/missing_report", Csv())

    def run(self) -> DataFrame:
        """Write all outputs and return the encoded trips."""
        self.distinct.write_if_absent(lambda: distinct_trips(self._raw()))
        run_concurrently(
            self.spark,
            self._encode,
            lambda: self.repeats_report.write_if_absent(self._repeats),
            lambda: self.missing_report.write_if_absent(
                lambda: missing_report(self.distinct.read())
            ),
        )
        return self.encoded.read()

    def cleaned_trips(self) -> DataFrame:
        """Return the cleaned, unencoded trips used by the yellow analyses. Requires a prior run."""
        return add_features(fill_gaps(self.distinct.read()))

    def _raw(self) -> DataFrame:
        return read_parquet(self.spark, self.input_path)

    def _repeats(self) -> DataFrame:
        """Count duplicates before and after deduplication. The raw input only needs a row count."""
        after = checkpoint(
            count_duplicates(self.distinct.read(), YELLOW_TRIP_KEY)
        ).frame
        raw_count = self._raw().agg(count("*")).scalar()
        before = after.withColumns(
            {"row_count": raw_count, "surplus": raw_count - col("distinct_count")}
        )
        return before.select(lit("before").alias("moment"), "*").union(
            after.select(lit("after"), "*")
        )

    def _encode(self) -> None:
        if self.encoded.is_complete() and self.code_book.is_complete():
            return
        cleaned = self.cleaned_trips()
        encoder = fit_codes(cleaned)
        metadata = {"coded_columns": encoder.columns, "column_order": cleaned.columns}
        run_concurrently(
            self.spark,
            lambda: self.encoded.write_if_absent(
                lambda: encoder.encode(cleaned), **metadata
            ),
            lambda: self.code_book.write_if_absent(lambda: encoder.table),
        )


def read_decoded_trips(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the encoded trips and decode them with the saved codebook. Unknown codes decode to null."""
    encoded, code_book = (
        Dataset(spark, f"{output_path}/{name}") for name in (ENCODED, CODE_BOOK)
    )
    trips, metadata = encoded.read(), encoded.notes()
    encoder = FrequencyCodes.from_table(code_book.read(), metadata["coded_columns"])
    return encoder.decode(trips).select(cols(metadata["column_order"]))
