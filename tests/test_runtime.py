"""Test Spark session configuration, scratch storage and concurrent actions."""

import pytest

from flagfall.runtime import scratch, session
from flagfall.runtime.concurrency import run_concurrently


def test_shuffle_partitions_scale_with_input_size_unless_set_explicitly(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(session, "INPUT_BYTES_PER_TASK", 10)
    (tmp_path / "green_folder").mkdir()
    (tmp_path / "green_folder" / "part").write_bytes(bytes(30_000))
    (tmp_path / "green_file").write_bytes(bytes(20_000))
    new_session = spark.newSession()

    session.configure_shuffle_partitions(new_session, f"{tmp_path}/green_*")
    assert new_session.conf.get(session.SHUFFLE_PARTITIONS) == "8"
    new_session.conf.unset(session.SHUFFLE_PARTITIONS)
    session.configure_shuffle_partitions(new_session, f"{tmp_path}/green_*")
    assert new_session.conf.get(session.SHUFFLE_PARTITIONS) == "5000"


def test_concurrent_actions_inherit_caller_job_group(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "monthly")
    try:
        job_groups = run_concurrently(
            spark, *[lambda: sc.getLocalProperty("spark.jobGroup.id")] * 2
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert job_groups == ["monthly", "monthly"]


def test_intermediate_results_are_written_to_shared_folder(spark):
    shared_folder = spark.conf.get(scratch.SHARED_FOLDER_SETTING)
    assert all(
        shared_folder in file
        for file in scratch.materialize(spark.range(5)).inputFiles()
    )
    assert scratch.checkpoint(spark.range(5)).rows == 5
    assert shared_folder in spark.sparkContext.getCheckpointDir()


@pytest.mark.parametrize(
    "master", ["yarn", "spark://cluster.invalid:7077", "k8s://https://cluster.invalid"]
)
def test_local_scratch_folder_is_rejected_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch._create_local_temp_folder(master)
