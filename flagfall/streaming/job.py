"""Source, trigger and checkpoint handling shared by all streaming jobs.

No job sets a watermark: trips can arrive days late or be resent at any time, and late data must not be dropped.
"""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from flagfall.operators.columns import nan_to_null
from flagfall.runtime.literal import create_literal_df
from flagfall.runtime.session import SHUFFLE_PARTITIONS

BYTES_PER_BATCH = 256 * 2**30

# By default Spark ignores files over a week older than the newest, which could skip late-arriving files.
MAX_FILE_AGE = "36500d"

# Keep unbounded state in RocksDB rather than on the heap, and checkpoint only each batch's changes.
_STATE_STORE = "spark.sql.streaming.stateStore"
LARGE_STATE_SETTINGS = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}

_query_start_lock = threading.Lock()


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet file or directory at ``path`` as a stream, converting NaN to null.

    Each micro-batch is limited to ``files_per_batch`` files if given, otherwise to :data:`BYTES_PER_BATCH`.
    """
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": BYTES_PER_BATCH}
    )
    # The file source accepts only directories and globs, so write the last path component as a glob.
    parent, separator, basename = path.rstrip("/").rpartition("/")
    reader = spark.readStream.schema(schema).options(
        maxFileAge=MAX_FILE_AGE, **rate_limit
    )
    return nan_to_null(reader.parquet(f"{parent}{separator}{{{basename}}}"))


class StreamJob(ABC):
    """A streaming job that stores outputs and checkpoints under ``output_path`` and resumes from them on restart."""

    input_schema: StructType

    # Every batch commits one state file per shuffle partition, so jobs with few keys should set this low.
    # Other jobs use the session's shuffle partition count, which is fixed at their first start.
    state_partitions: int | None = None
    has_large_state = False

    def __init__(self, spark: SparkSession, output_path: str):
        self.spark = spark
        self.output_path = output_path

    @abstractmethod
    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers by name, without starting them."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output."""

    def start(
        self,
        input_path: str,
        every: str | None = None,
        files_per_batch: int | None = None,
    ) -> list[StreamingQuery]:
        """Start the queries with trigger interval ``every`` (e.g. ``"1 minute"``), or ``availableNow`` if omitted."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        stream_df = read_stream(
            self.spark, input_path, self.input_schema, files_per_batch
        )
        with _query_start_lock, _override_session_settings(
            self.spark, self._settings()
        ):
            return [
                writer.trigger(**trigger).start(
                    checkpointLocation=f"{self.output_path}/checkpoints/{name}"
                )
                for name, writer in self.writers(stream_df).items()
            ]

    def run(
        self,
        input_path: str,
        every: str | None = None,
        files_per_batch: int | None = None,
    ) -> DataFrame:
        """Start the queries, await termination and return the result. If any query fails, all are stopped."""
        queries = self.start(input_path, every, files_per_batch)
        try:
            active_queries = queries
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            for query in queries:
                query.stop()
        return self.result()

    def no_input(self) -> DataFrame:
        """Return an empty DataFrame with the input schema, used to derive the output schemas."""
        return create_literal_df(self.spark, [], self.input_schema)

    def _settings(self) -> dict[str, str]:
        """Return this job's Spark config overrides, preserving any state store settings set by the user."""
        conf = self.spark.conf
        defaults = LARGE_STATE_SETTINGS if self.has_large_state else {}
        settings = {
            name: value
            for name, value in defaults.items()
            if conf.get(name, None) is None
        }
        if self.state_partitions and self.state_partitions < int(
            conf.get(SHUFFLE_PARTITIONS)
        ):
            settings[SHUFFLE_PARTITIONS] = str(self.state_partitions)
        return settings


@contextmanager
def _override_session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. Queries copy them on start, so restoring them afterwards is safe."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
