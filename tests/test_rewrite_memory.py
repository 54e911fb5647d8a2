"""Tests that compaction and erasure do not buffer rows in memory, regardless of session config. Uses synthetic events."""

import uuid
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import functions as F

from assaylake.plans import maintenance
from assaylake.sources.monthly import MonthlyTable, as_read
from tests.support import (
    NOVEMBER,
    OCTOBER,
    SEPTEMBER,
    Stop,
    assert_rows_equal,
    list_data_files,
    event,
    events,
    collect_rows,
    settings,
    stopping,
)

ROWS = [
    event(month=month, user_id=user_id)
    for month in ("09", "10", "11")
    for user_id in range(6)
]


@pytest.fixture(autouse=True)
def fragmented(spark, lake) -> Iterator[None]:
    """Fill Silver with small files and limit each task to one open output file, which is Spark's default."""
    lake.silver.append(events(spark, *ROWS), max_rows_per_file=1)
    with settings(spark, {"spark.sql.maxConcurrentOutputFileWriters": "0"}):
        yield


def measure_write_memory(spark, job: Callable) -> float:
    """Run the job and return the highest per-task peak execution memory, in bytes, among its write stages."""
    context = spark.sparkContext._jsc.sc()
    tag = uuid.uuid4().hex
    context.addJobTag(tag)
    try:
        job()
    finally:
        context.removeJobTag(tag)
    context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    job_infos = map(tracker.getJobInfo, context.statusTracker().getJobIdsForTag(tag))
    stages = [
        context.statusStore().lastStageAttempt(stage_id)
        for job_info in job_infos
        for stage_id in job_info.stageIds
    ]
    return max(
        stage.peakExecutionMemory() / stage.numTasks()
        for stage in stages
        if stage.outputRecords()
    )


@pytest.mark.parametrize("files", [1, 2])
def test_compaction_does_not_buffer_rows_in_memory(spark, lake, files):
    partition_bytes = (
        lake.silver.files().filter("month = '10'").agg(F.sum("size_bytes")).first()[0]
    )
    assert (
        measure_write_memory(
            spark,
            lambda: maintenance.compact(lake.silver, partition_bytes // files + 100),
        )
        == 0
    )
    assert len(list_data_files(lake.silver.folder)) == 3 * files
    assert_rows_equal(lake.silver.read(), ROWS)


def test_erasure_holds_only_broadcast_user_ids_in_memory(spark, lake):
    requests_df = events(spark, event(user_id=1)).select("user_id")
    expected_rows = [
        event(month=month, user_id=user_id)
        for month in ("09", "10", "11")
        for user_id in (0, 2, 3, 4, 5)
    ]
    # Even the smallest broadcast hash table takes just over 1 MB.
    assert (
        measure_write_memory(
            spark,
            lambda: maintenance.erase_from(
                lake.silver, F.broadcast(requests_df), as_read
            ),
        )
        < 1.1e6
    )
    assert_rows_equal(lake.silver.read(), expected_rows)


@pytest.mark.parametrize("months_at_once", [1, 2])
def test_rewrite_processes_queued_partitions_and_leaves_no_files_in_empty_ones(
    lake, months_at_once
):
    remaining_df = lake.silver.read().filter("month != '10' AND user_id = 5")
    lake.silver.rewrite(
        remaining_df, {SEPTEMBER: 1, OCTOBER: 0, NOVEMBER: 1}, as_read, months_at_once
    )
    assert collect_rows(lake.silver.read(), "month", "user_id") == [
        ("09", 5),
        ("11", 5),
    ]
    assert len(list_data_files(lake.silver.folder)) == 2


def test_failed_partition_write_keeps_original_files_and_leaves_no_staged_copy(lake):
    files_before = list_data_files(lake.silver.folder)
    with stopping(MonthlyTable, "_writer", on_call=2), pytest.raises(Stop):
        maintenance.compact(lake.silver)
    assert (
        list_data_files(lake.silver.folder) == files_before
        and not lake.silver.leftover_copies()
    )
