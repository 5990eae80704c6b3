"""Shuffle metrics for tests that assert limits on shuffle size."""

import uuid


def measure_shuffle_bytes(spark, action):
    """Run ``action()`` and return its result with the total shuffle bytes written by its Spark jobs."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        sid
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for sid in tracker.getJobInfo(job_id).stageIds
    }
    return result, sum(
        store.lastStageAttempt(sid).shuffleWriteBytes()
        for sid in stage_ids
        if tracker.getStageInfo(sid)
    )
