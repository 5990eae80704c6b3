"""Run and write a set of reports concurrently."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame

from flagfall.runtime.concurrency import run_concurrently
from flagfall.sources.dataset import Dataset

Report = Callable[[DataFrame], DataFrame]


def write_reports(
    df: DataFrame, reports: Mapping[str, Report], output_path: str
) -> dict[str, Dataset]:
    """Run the reports on ``df`` concurrently, writing each to ``<output_path>/<name>``."""
    datasets = {
        name: Dataset(df.sparkSession, f"{output_path}/{name}") for name in reports
    }

    def write_report(name: str) -> None:
        datasets[name].write(reports[name](df))

    run_concurrently(
        df.sparkSession, *(partial(write_report, name) for name in reports)
    )
    return datasets
