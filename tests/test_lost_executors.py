"""Jobs produce the same rows and counts when shuffle outputs are lost mid-run, as happens on executor failure."""

import threading
from collections.abc import Iterator

import pytest

from assaylake.queries.directory import discover_queries
from assaylake.queries.plain_sql import load_reference_sql
from tests.support import assert_matches_sql

# Spark aborts a stage after four consecutive failed attempts, so inject at most three losses per job.
NUM_EXECUTOR_LOSSES = 3


@pytest.fixture
def lost_shuffles(spark) -> Iterator[list[int]]:
    """Drop all shuffle outputs as every second stage starts, up to NUM_EXECUTOR_LOSSES times. Yield those stage IDs."""
    sc = spark.sparkContext
    stop_event = threading.Event()
    affected_stages = []
    map_output_tracker = sc._jsc.sc().env().mapOutputTracker()
    executor_id = sc._jsc.sc().env().executorId()

    def drop_shuffle_outputs() -> None:
        seen_stages = set()
        while len(affected_stages) < NUM_EXECUTOR_LOSSES and not stop_event.wait(0.005):
            for stage_id in set(sc.statusTracker().getActiveStageIds()) - seen_stages:
                seen_stages.add(stage_id)
                if (
                    len(seen_stages) % 2 == 0
                    and len(affected_stages) < NUM_EXECUTOR_LOSSES
                ):
                    map_output_tracker.removeOutputsOnExecutor(executor_id)
                    affected_stages.append(stage_id)

    thread = threading.Thread(target=drop_shuffle_outputs)
    thread.start()
    yield affected_stages
    stop_event.set()
    thread.join()


@pytest.mark.parametrize(
    ("area", "name"),
    [
        ("quality", "bronze_to_silver_backfill"),
        ("quality", "rules_stay_in_force"),
        ("landing", "uploaded_chunks_to_silver"),
        ("gold", "gold_snapshot_history"),
        ("streams", "stream_user_visits"),
    ],
)
def test_results_are_correct_after_shuffle_output_loss(
    spark, odd_tables, lost_shuffles, area, name
):
    result = discover_queries()[name](spark, odd_tables)
    assert_matches_sql(
        result, odd_tables, load_reference_sql(area, name), ["committed_at"]
    )
    assert lost_shuffles
