"""The audit lookup: a small CSV file that records imputed values and code mappings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.types import StringType, StructField, StructType

from flagfall.operators.rules import AuditEntry
from flagfall.runtime.literal import create_literal_df
from flagfall.sources.dataset import Dataset
from flagfall.sources.formats import Csv

# Downstream consumers depend on this header.
HEADER = ("Column name", "Original value", "Imputed value")


class AuditLookup:
    """Audit entries stored in order in a single file, since each rule produces only a few regardless of data volume."""

    def __init__(self, spark: SparkSession, path: str):
        self.dataset = Dataset(spark, path, Csv())

    def is_complete(self) -> bool:
        return self.dataset.is_complete()

    def write(self, entries: Sequence[AuditEntry]) -> None:
        schema = StructType([StructField(name, StringType()) for name in HEADER])
        self.dataset.write(
            create_literal_df(self.dataset.spark, entries, schema).coalesce(1)
        )

    def read(self) -> DataFrame:
        """Read the entries with a zero-based row ``index`` as the first column."""
        return self.dataset.read().select(
            monotonically_increasing_id().alias("index"), "*"
        )
