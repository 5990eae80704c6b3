"""Build a Spark session tuned for this library. Any other session works too."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from flagfall.runtime.folders import Folder

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
MAX_SHUFFLE_PARTITIONS = 200_000

# Trip data takes about ten times its Parquet size in memory, so this keeps each task's data under 1 GB.
INPUT_BYTES_PER_TASK = 64 * 2**20

START_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # A single job generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Long-running streams checkpoint small lookup tables in every micro-batch; let Spark clean up unused ones.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression costs more than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Applied only if not already set by the user or the cluster configuration.
DEFAULT_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": INPUT_BYTES_PER_TASK,
    # The JVM doesn't JIT-compile larger methods, so per-operator code beats whole-stage codegen above this size.
    "spark.sql.codegen.hugeMethodLimit": 8000,
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("flagfall").config(
        map={**START_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for name, value in DEFAULT_SETTINGS.items():
        _set_conf_if_unset(spark, name, value)
    return spark


def configure_shuffle_partitions(spark: SparkSession, input_path: str) -> None:
    """Default the shuffle partition count based on input size. AQE coalesces small partitions but doesn't add more."""
    num_partitions = min(
        Folder(spark, input_path).size() // INPUT_BYTES_PER_TASK, MAX_SHUFFLE_PARTITIONS
    )
    _set_conf_if_unset(
        spark,
        SHUFFLE_PARTITIONS,
        max(num_partitions, spark.sparkContext.defaultParallelism),
    )


def _set_conf_if_unset(spark: SparkSession, name: str, value: int) -> None:
    if spark.conf.get(name, None) is None:
        spark.conf.set(name, value)
