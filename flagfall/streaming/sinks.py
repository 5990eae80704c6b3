"""Idempotent streaming sinks. A micro-batch replayed after a restart takes effect only once."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StringType, StructField, StructType

from flagfall.operators.duplicates import keep_first
from flagfall.sources.dataset import Dataset

# Number of superseded versions to retain, since tables are read while their streams are running.
VERSIONS_FOR_READERS = 10

FOLDERS_PER_LEVEL = 16


class AppendTable:
    """A Parquet file sink that relies on Spark's commit log for exactly-once appends."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema

    def writer(self, rows: DataFrame) -> DataStreamWriter:
        return rows.writeStream.format("parquet").option("path", self.path)

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)


class BatchLogTable:
    """An append sink for ``foreachBatch`` that commits the batch ID with the rows to detect replays.

    Each batch writes only its own rows, to a level 0 directory. A full level is compacted into one directory at the
    next level, so each row is rewritten once per level and readers open few directories. ``merge``, if given,
    reduces rows from multiple batches to the current result, both during compaction and on read.
    """

    LEVEL = "level"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        merge: Callable[[DataFrame], DataFrame] | None = None,
    ):
        storage_schema = StructType([*schema, StructField(self.LEVEL, StringType())])
        self.dataset = Dataset(
            spark,
            path,
            partition_by=self.LEVEL,
            schema=storage_schema,
            keep_replaced=VERSIONS_FOR_READERS,
        )
        self.merge = merge

    def has(self, batch_id: int) -> bool:
        return batch_id <= self.dataset.notes().get("last_batch", -1)

    def append(self, rows: DataFrame, batch_id: int) -> None:
        if self.has(batch_id):
            # Spark commits streaming state only when the batch is evaluated, so force it with a no-op write.
            rows.write.format("noop").mode("append").save()
            return
        self.dataset.append(rows.withColumn(self.LEVEL, lit("0")), last_batch=batch_id)
        level = 0
        while len(self.dataset.folders([str(level)])) >= FOLDERS_PER_LEVEL:
            compacted_df = self.read([str(level)]).withColumn(
                self.LEVEL, lit(str(level + 1))
            )
            self.dataset.append(compacted_df, replacing=[str(level)])
            level += 1

    def read(self, levels: Sequence[str] | None = None) -> DataFrame:
        df = self.dataset.read(levels).drop(self.LEVEL)
        return self.merge(df) if self.merge else df


class KeyedSummaryTable:
    """An upsert sink for high-cardinality streaming aggregations. Each batch writes only the changed rows."""

    AGE = "_age"

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]
    ):
        changelog_schema = StructType([*schema, StructField(self.AGE, LongType())])
        self.changes = BatchLogTable(
            spark,
            path,
            changelog_schema,
            lambda rows: keep_first(rows, keys, order_by=self.AGE),
        )

    def writer(self, summary_df: DataFrame) -> DataStreamWriter:
        def upsert_batch(rows: DataFrame, batch_id: int) -> None:
            self.changes.append(
                rows.withColumn(self.AGE, lit(-batch_id).cast("long")), batch_id
            )

        return summary_df.writeStream.outputMode("update").foreachBatch(upsert_batch)

    def read(self) -> DataFrame:
        return self.changes.read().drop(self.AGE)


class SummaryTable:
    """A sink for low-cardinality streaming aggregations, fully overwritten after every batch.

    Spark keeps a few running sums per key and pre-aggregates within each task, so hot keys don't cause skew.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.dataset = Dataset(
            spark, path, schema=schema, keep_replaced=VERSIONS_FOR_READERS
        )

    def writer(self, summary_df: DataFrame) -> DataStreamWriter:
        return summary_df.writeStream.outputMode("complete").foreachBatch(
            lambda rows, _: self.dataset.write(rows)
        )

    def read(self) -> DataFrame:
        return self.dataset.read()
