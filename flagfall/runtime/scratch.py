"""Persist intermediate results to shared storage so that they survive executor loss."""

import atexit
import contextlib
import tempfile
import threading
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, octet_length
from pyspark.sql.types import AtomicType, BinaryType, StringType

from flagfall.functions.names import col, cols
from flagfall.functions.numeric import sum_columns
from flagfall.runtime.folders import NewFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
FIXED_BYTES_PER_VALUE = 16
# A SparkContext local property, which child threads inherit from their parent.
TEMPORARY_FOLDER_SETTING = "flagfall.temporaryFolder"

_lock = threading.Lock()
_scratch_roots: dict[tuple[str, str], NewFolder] = {}
_exit_stack = contextlib.ExitStack()
atexit.register(_exit_stack.close)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in shared scratch storage. Its contents are deleted on process exit."""
    return f"{_get_scratch_root(spark).path}/{prefix}-{uuid.uuid4().hex[:12]}"


@contextlib.contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete tables written by :func:`materialize` in this block when it exits, rather than on process exit."""
    sc = spark.sparkContext
    folder = NewFolder(spark, new_scratch_path(spark, "tables"))
    previous_path = sc.getLocalProperty(TEMPORARY_FOLDER_SETTING)
    sc.setLocalProperty(TEMPORARY_FOLDER_SETTING, folder.path)
    try:
        yield
    finally:
        sc.setLocalProperty(TEMPORARY_FOLDER_SETTING, previous_path)
        folder.remove()


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Materialize a large DataFrame as Parquet, so that later scans avoid recomputation and can prune columns."""
    spark = df.sparkSession
    folder = spark.sparkContext.getLocalProperty(TEMPORARY_FOLDER_SETTING)
    path = (
        f"{folder}/{uuid.uuid4().hex[:12]}"
        if folder
        else new_scratch_path(spark, "table")
    )
    df.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(path).select(cols(df.columns))


@dataclass(frozen=True)
class MaterializedTable:
    """A materialized DataFrame with its row count and a size in bytes estimated from the actual data."""

    frame: DataFrame
    rows: int
    bytes: int


def checkpoint(df: DataFrame) -> MaterializedTable:
    """Write a reliable checkpoint of a DataFrame and collect its size metrics in the same pass."""
    _get_scratch_root(df.sparkSession)
    size_exprs = [lit(FIXED_BYTES_PER_VALUE * len(df.columns)).cast("long")]
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)) or not isinstance(
            field.dataType, AtomicType
        ):
            size_exprs.append(
                coalesce(octet_length(col(field.name).cast("string")), lit(0))
            )
    observation = Observation()
    checkpointed_df = df.observe(
        observation,
        count("*").alias("rows"),
        F.sum(sum_columns(size_exprs)).alias("bytes"),
    ).checkpoint()
    metrics = observation.get
    return MaterializedTable(checkpointed_df, metrics["rows"], metrics["bytes"] or 0)


def _get_scratch_root(spark: SparkSession) -> NewFolder:
    """Return this process's scratch folder in shared storage, and set the checkpoint directory if it is unset."""
    sc = spark.sparkContext
    with _lock:
        shared_path = spark.conf.get(SHARED_FOLDER_SETTING, None) or ""
        key = (sc.applicationId, shared_path)
        if key not in _scratch_roots:
            parent_path = (
                shared_path
                or sc.getCheckpointDir()
                or _create_local_temp_folder(sc.master)
            )
            _scratch_roots[key] = NewFolder(
                spark, f"{parent_path}/flagfall-{uuid.uuid4().hex}"
            )
            _exit_stack.callback(_remove_if_reachable, _scratch_roots[key])
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(f"{_scratch_roots[key].path}/checkpoints")
        return _scratch_roots[key]


def _create_local_temp_folder(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    return "file://" + _exit_stack.enter_context(
        tempfile.TemporaryDirectory(prefix="flagfall-")
    )


def _remove_if_reachable(folder: NewFolder) -> None:
    """Delete the folder on a best-effort basis, since the JVM may have shut down before Python exits."""
    with contextlib.suppress(Py4JError, ConnectionError):
        folder.remove()
