"""Test that streaming jobs recover to the same final state after failures and stay correct between batches."""

import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from assaylake.operators import access
from assaylake.operators.rules import EVENT_TYPES
from assaylake.plans import maintenance, quality_job
from assaylake.queries.plain_sql import load_reference_sql
from assaylake.schemas import EVENT_COLUMNS, EVENTS
from assaylake.sources.files import read_file_stream
from assaylake.sources.inputs import read_input
from assaylake.sources.monthly import MonthlyTable
from assaylake.sources.storage import Folder
from assaylake.sources.versioned import VersionedTable
from assaylake.streaming import (
    access_alerts,
    aggregates,
    deduplicate,
    journeys,
    quality_gate,
)
from tests.support import (
    OCTOBER,
    SEPTEMBER,
    assert_matches_sql,
    assert_rows_equal,
    format_event_time,
    event,
    events,
    parse_timestamp,
    collect_rows,
    stopping,
    read_all_user_ids,
    write_chunk,
)


def read_without_partition_columns(table):
    return table.read().drop("year", "month")


# Per job: its start function, its output reader, and the writes where failures are injected in its second batch.
COMMIT_FAILURE_POINTS = [
    (VersionedTable, "commit", False),
    (VersionedTable, "commit", True),
]
JOBS = {
    "stream_gold_upsert": (
        aggregates.start_gold_upsert,
        lambda lake: lake.gold.read(),
        COMMIT_FAILURE_POINTS,
    ),
    "stream_hourly_health": (
        aggregates.start_hourly_health,
        aggregates.hourly_health,
        COMMIT_FAILURE_POINTS[1:],
    ),
    "stream_user_visits": (
        journeys.start_visits,
        lambda lake: read_without_partition_columns(lake.visits),
        COMMIT_FAILURE_POINTS,
    ),
    "stream_cart_to_purchase": (
        journeys.start_cart_matches,
        lambda lake: read_without_partition_columns(lake.cart_matches),
        COMMIT_FAILURE_POINTS,
    ),
    "stream_deduplicate_events": (
        deduplicate.start_deduplication,
        lambda lake: lake.unique_events.read().select(*EVENT_COLUMNS),
        [(MonthlyTable, "append", True)],
    ),
}


@pytest.fixture
def inbox(spark, tmp_path):
    return Folder(spark, str(tmp_path / "inbox"))


def write_to_inbox(inbox, df, files=1):
    df.repartition(files).write.mode("append").parquet(inbox.path)


def run_with_injected_failures(start_stream, failure_points):
    """Fail the stream at each failure point, then run it to completion.

    The first failure occurs in the second batch, and each later one in a retry of that batch.
    """
    for attempt, (owner, method, fail_after) in enumerate(failure_points):
        with stopping(owner, method, 1 if attempt else 2, fail_after), pytest.raises(
            StreamingQueryException, match="Stop"
        ):
            start_stream().awaitTermination()
    start_stream().awaitTermination()


def test_denial_alerts_recover_from_commit_failures(spark, lake, inbox, odd_tables):
    requests_df = read_input(spark, odd_tables, "access_requests")
    grants = access.load_grants(read_input(spark, odd_tables, "access_policies"))
    write_to_inbox(inbox, requests_df, files=3)
    run_with_injected_failures(
        lambda: access_alerts.start_denial_alerts(
            read_file_stream(inbox, requests_df.schema, 1), grants, lake.reopened()
        ),
        COMMIT_FAILURE_POINTS,
    )
    reference_sql = load_reference_sql("streams", "stream_denied_access_alerts")
    assert_matches_sql(
        read_without_partition_columns(lake.denial_alerts), odd_tables, reference_sql
    )


@pytest.mark.parametrize("moves", [2, 9, 20])
def test_quality_gate_recovers_from_failure_between_file_moves(
    spark, lake, inbox, odd_tables, moves
):
    bronze_df = read_input(spark, odd_tables, "bronze_events")
    write_to_inbox(inbox, bronze_df, files=2)
    with stopping(Folder, "move", moves), pytest.raises(
        StreamingQueryException, match="Stop"
    ):
        quality_gate.start_quality_gate(
            read_file_stream(inbox, EVENTS, 1), lake
        ).awaitTermination()
    quality_gate.start_quality_gate(
        read_file_stream(inbox, EVENTS, 1), lake.reopened()
    ).awaitTermination()
    assert_rows_equal(
        quality_job.read_stored_layers(lake).select(*EVENTS.names),
        collect_rows(bronze_df),
    )
    dq_results_df = lake.dq_results.read().filter("rule_label = 'user_id_complete'")
    assert collect_rows(
        dq_results_df.agg(F.sum("total_records"), F.count_distinct("run_id"))
    ) == [(bronze_df.count(), 2)]
    invalid_audit_filter = "dq_timestamp IS NULL OR dq_job_run_id IS NULL OR NOT endswith(dq_source_path, concat(month, '/'))"
    assert lake.quarantine.read().filter(invalid_audit_filter).isEmpty()


def test_ingests_each_file_exactly_once_regardless_of_age(lake):
    header = "user_id,product_id,price,event_type,event_time,coupon"
    valid_line = "7,1,2.5,view,t,SAVE"
    quality_gate.start_file_ingest(lake).awaitTermination()
    write_chunk(lake, OCTOBER, "first", header, valid_line, ",1,2.5,view,t,", "cut")
    with stopping(MonthlyTable, "append_once", 5), pytest.raises(
        StreamingQueryException, match="Stop"
    ):
        quality_gate.start_file_ingest(lake).awaitTermination()
    quality_gate.start_file_ingest(lake.reopened()).awaitTermination()
    os.utime(write_chunk(lake, SEPTEMBER, "late", header, valid_line), (1e9, 1e9))
    quality_gate.start_file_ingest(lake.reopened()).awaitTermination()
    ledger_columns = ("month", "malformed_lines", "valid_rows", "quarantined_rows")
    assert collect_rows(lake.file_ledger.read(), *ledger_columns) == [
        ("09", 0, 1, 0),
        ("10", 1, 1, 1),
    ]
    assert collect_rows(lake.silver.read(), "month", "extras") == [
        ("09", ["coupon=SAVE"]),
        ("10", ["coupon=SAVE"]),
    ]
    assert collect_rows(lake.quarantine.read(), "dq_failed_rules") == [
        ("[user_id_complete]",)
    ]
    assert collect_rows(lake.malformed_lines.read(), "line_no", "line_text") == [
        (4, "cut")
    ]


def feed(spark, inbox, lake, start_stream, *rows):
    write_to_inbox(inbox, events(spark, *rows))
    start_stream(read_file_stream(inbox, EVENTS, 1), lake).awaitTermination()


def test_late_event_merges_two_visits_across_months(spark, lake, inbox):
    initial_events = [
        event(event_time=format_event_time("09-30", "23:30:00")),
        event(event_time=format_event_time("10-01", "00:30:00"), event_type="view"),
    ]
    feed(spark, inbox, lake, journeys.start_visits, *initial_events)
    assert lake.visits.read().count() == 2
    feed(
        spark,
        inbox,
        lake,
        journeys.start_visits,
        event(event_time=format_event_time("10-01", "00:00:00")),
    )
    assert collect_rows(lake.visits.read()) == [
        (
            7,
            parse_timestamp("2024-09-30 23:30"),
            parse_timestamp("2024-10-01 00:30"),
            3,
            2,
            20.0,
            "2024",
            "10",
        )
    ]


def test_late_event_extends_long_visit_without_reading_unrelated_partitions(
    spark, lake, inbox
):
    def start_visits_with_one_day_gap(events_df, lake):
        return journeys.start_visits(events_df, lake, gap=86_400)

    daily_events = [
        event(event_time=format_event_time(f"{month}-{day:02d}"))
        for month in ("07", "08")
        for day in range(1, 32)
    ]
    feed(
        spark,
        inbox,
        lake,
        start_visits_with_one_day_gap,
        *daily_events,
        event(event_time=format_event_time("10-15")),
    )
    october_file = Path(lake.visits.versions.any_file(OCTOBER).path)
    original_bytes = october_file.read_bytes()
    october_file.write_bytes(b"x" * len(original_bytes))
    feed(
        spark,
        inbox,
        lake,
        start_visits_with_one_day_gap,
        event(event_time=format_event_time("06-30")),
        event(event_time=format_event_time("12-15")),
    )
    october_file.write_bytes(original_bytes)
    assert collect_rows(lake.visits.read(), "month", "event_count") == [
        ("00", 63),
        ("10", 1),
        ("12", 1),
    ]


def test_cart_matches_purchases_from_earlier_and_later_batches(spark, lake, inbox):
    def feed_and_collect_latencies(*rows):
        feed(spark, inbox, lake, journeys.start_cart_matches, *rows)
        return collect_rows(lake.cart_matches.read(), "seconds_to_purchase")

    assert (
        feed_and_collect_latencies(
            event(event_time=format_event_time("10-01", "00:30:00"))
        )
        == []
    )
    assert feed_and_collect_latencies(
        event(event_time=format_event_time("09-30", "23:30:00"), event_type="cart")
    ) == [(3600,)]
    assert feed_and_collect_latencies(
        event(event_time=format_event_time("10-01", "00:00:00")),
        event(event_time=format_event_time("09-30", "23:29:59")),
    ) == [(1800,)]


@pytest.mark.parametrize("broadcast_rows", [1, 100])
def test_removes_duplicates_above_and_below_broadcast_threshold(
    spark, lake, inbox, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(deduplicate, "BROADCAST_ROWS", broadcast_rows)
    first_batch = [
        event(price=0.0),
        event(event_time="n/a"),
        event(category_code=None, brand="x"),
    ]
    # The last rows of the two batches have a hash collision because the hash skips nulls.
    second_batch = [
        event(price=-0.0, month="11"),
        event(event_time="n/a"),
        event(category_code="x", brand=None),
    ]
    feed(
        spark, inbox, lake, deduplicate.start_deduplication, *first_batch, *first_batch
    )
    feed(spark, inbox, lake, deduplicate.start_deduplication, *second_batch)
    assert_rows_equal(
        lake.unique_events.read().select(*EVENT_COLUMNS),
        [row[:8] for row in (*first_batch, second_batch[-1])],
    )


def test_deduplication_collects_days_and_hashes_in_one_scan_and_releases_cache(
    spark, lake, inbox
):
    initial_cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    existing_events = [
        event(),
        event(event_time="n/a", category_code=None, brand=None, user_session=None),
    ]
    incoming_events = [
        *existing_events,
        *existing_events,
        event(user_id=8),
        event(user_id=8),
    ]
    feed(spark, inbox, lake, deduplicate.start_deduplication, *existing_events)
    write_to_inbox(inbox, events(spark, *incoming_events))
    query = deduplicate.start_deduplication(read_file_stream(inbox, EVENTS, 1), lake)
    query.awaitTermination()
    assert sum(progress.numInputRows for progress in query.recentProgress) == 2 * len(
        incoming_events
    )
    feed(spark, inbox, lake, deduplicate.start_deduplication, event(user_id=None))
    assert_rows_equal(
        lake.unique_events.read().select(*EVENT_COLUMNS),
        [row[:8] for row in (*existing_events, incoming_events[-1])],
    )
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= initial_cached_rdd_ids


def test_gold_upsert_writes_only_changed_keys_per_batch(spark, lake, inbox):
    feed(
        spark,
        inbox,
        lake,
        aggregates.start_gold_upsert,
        event(),
        event(category_code="other"),
    )
    feed(spark, inbox, lake, aggregates.start_gold_upsert, event(), event(user_id=8))
    changes_df = lake.gold.change_feed().filter("snapshot_no = 2")
    columns = ("category_code", "change_type", "purchase_count", "unique_users")
    assert collect_rows(changes_df, *columns) == [("toys", "update", 3, 2)]
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_hourly_health_counts_rows_with_null_or_invalid_event_time(spark, lake, inbox):
    epoch_event = event(event_time="1970-01-01 00:00:00 UTC")
    feed(
        spark,
        inbox,
        lake,
        aggregates.start_hourly_health,
        epoch_event,
        event(event_time=None),
        event(event_time="n/a"),
    )
    assert aggregates.count_invalid_time_rows(lake) == 2
    assert collect_rows(
        aggregates.hourly_health(lake), "hour_start", "total_records"
    ) == [(parse_timestamp("1970-01-01"), 1)]


def test_user_erasure_applies_to_streaming_output_tables(spark, lake, inbox):
    write_to_inbox(
        inbox,
        events(
            spark,
            *(
                event(user_id=user_id, event_type=event_type)
                for user_id in (1, 2)
                for event_type in EVENT_TYPES
            ),
        ),
    )
    for start_stream in (
        journeys.start_visits,
        journeys.start_cart_matches,
        deduplicate.start_deduplication,
    ):
        start_stream(read_file_stream(inbox, EVENTS, 1), lake).awaitTermination()
    maintenance.erase_users(lake, events(spark, event(user_id=1)))
    assert read_all_user_ids(lake.root) == {2}
    assert collect_rows(lake.visits.read(), "user_id", "event_count") == [(2, 4)]
