"""Streaming queries that replay a table through a job in micro-batches, with a restart, and return the final state."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.functions.events import is_finite, total
from assaylake.operators import access
from assaylake.plans import quality_job
from assaylake.schemas import EVENT_COLUMNS, PARTITION_COLUMNS
from assaylake.sources import lines
from assaylake.sources.inputs import read_input
from assaylake.sources.lake import Lake
from assaylake.sources.scratch import Scratch
from assaylake.streaming import (
    access_alerts,
    aggregates,
    deduplicate,
    journeys,
    quality_gate,
)
from assaylake.streaming.replay import deliver_in_batches, replay

log = logging.getLogger(__name__)


def stream_quality_gate(spark: SparkSession, tables: str) -> DataFrame:
    """Summarise the streaming quality gate's output per month, combination of failed rules and layer."""
    lake = Lake.temporary(spark)
    replay(
        read_input(spark, tables, "bronze_events"),
        lambda events: quality_gate.start_quality_gate(events, lake),
    )
    return (
        quality_job.read_stored_layers(lake)
        .groupBy(
            *PARTITION_COLUMNS,
            F.expr("coalesce(dq_failed_rules, '[]') AS dq_failed_rules"),
            "layer",
        )
        .agg(
            F.expr("count(*) AS event_count"),
            total("price", is_finite("price")).alias("price_total"),
        )
    )


def stream_landed_files(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest chunks as they land and return the file ledger with malformed, valid and quarantined row counts."""
    lake = Lake.temporary(spark)
    with Scratch(spark) as scratch:
        deliver_in_batches(
            lines.unpack_archive(read_input(spark, tables, "landing_lines"), scratch),
            lambda chunks: lines.move_chunks_to_bronze(chunks, lake),
            lambda files_per_batch: quality_gate.start_file_ingest(
                lake, files_per_batch, line_break="\n"
            ),
        )
    return quality_gate.read_ingested_files(lake)


def stream_gold_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert the event stream into Gold and return the table, with exact distinct buyer counts across batches."""
    lake = Lake.temporary(spark)
    parallelism = spark.sparkContext.defaultParallelism
    replay(
        read_input(spark, tables, "bronze_events"),
        lambda events: aggregates.start_gold_upsert(
            events, lake, state_partitions=parallelism
        ),
    )
    return lake.gold.read()


def stream_hourly_health(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate row counts, rule failures, health score and purchase revenue per event-time hour."""
    lake = Lake.temporary(spark)
    replay(
        read_input(spark, tables, "bronze_events"),
        lambda events: aggregates.start_hourly_health(events, lake),
    )
    if skipped_count := aggregates.count_invalid_time_rows(lake):
        log.warning(
            "skipped %d rows whose event_time is not a real instant", skipped_count
        )
    return aggregates.hourly_health(lake)


def stream_deduplicate_events(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicate the valid events, regardless of how far apart the duplicates arrive."""
    lake = Lake.temporary(spark)
    replay(
        read_input(spark, tables, "bronze_events"),
        lambda events: deduplicate.start_deduplication(events, lake),
    )
    return lake.unique_events.read().select(*EVENT_COLUMNS)


def stream_user_visits(
    spark: SparkSession, tables: str, gap: int = journeys.VISIT_GAP_SECONDS
) -> DataFrame:
    """Sessionise each user's events into visits by inactivity gap rather than by session ID."""
    lake = Lake.temporary(spark)
    replay(
        read_input(spark, tables, "bronze_events"),
        lambda events: journeys.start_visits(events, lake, gap),
    )
    return lake.visits.read().drop(*PARTITION_COLUMNS)


def stream_cart_to_purchase(
    spark: SparkSession, tables: str, within: int = journeys.CART_WINDOW_SECONDS
) -> DataFrame:
    """Match each cart event to the purchase, if any, that follows in ``within`` seconds (default: one hour)."""
    lake = Lake.temporary(spark)
    replay(
        read_input(spark, tables, "bronze_events"),
        lambda events: journeys.start_cart_matches(events, lake, within),
    )
    return lake.cart_matches.read().drop(*PARTITION_COLUMNS)


def stream_denied_access_alerts(
    spark: SparkSession, tables: str, threshold: int = access_alerts.ALERT_THRESHOLD
) -> DataFrame:
    """Return an alert for each principal and hour with repeated explicit denials."""
    lake = Lake.temporary(spark)
    grants = access.load_grants(read_input(spark, tables, "access_policies"))
    replay(
        read_input(spark, tables, "access_requests"),
        lambda requests: access_alerts.start_denial_alerts(
            requests, grants, lake, threshold
        ),
    )
    return lake.denial_alerts.read().drop(*PARTITION_COLUMNS)
