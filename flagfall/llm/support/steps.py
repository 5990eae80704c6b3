"""Run corpus-wide steps sequentially, materializing the intermediate results."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame

from flagfall.runtime.folders import NewFolder
from flagfall.runtime.scratch import new_scratch_path


def run_materialized_steps(
    df: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Write each step's output as Parquet to the shared scratch directory, and read it back for the next step.

    Losing an executor therefore recomputes at most one step. Each output is deleted as soon as the next is
    complete, and the final output is deleted when the program exits.
    """
    spark, previous_folder = df.sparkSession, None
    for step in steps:
        folder = NewFolder(spark, new_scratch_path(spark, "step"))
        step(df).write.parquet(folder.path)
        if previous_folder:
            previous_folder.remove()
        df = spark.read.parquet(folder.path)
        previous_folder = folder
    return df
