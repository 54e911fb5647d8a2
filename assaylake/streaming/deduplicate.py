"""Deduplicate an at-least-once event stream into a table of unique valid events."""

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from assaylake.functions.events import event_date
from assaylake.functions.months import Month, derive_partition_columns, in_dates
from assaylake.schemas import EVENT_COLUMNS, PARTITION_COLUMNS, UNIQUE_EVENTS
from assaylake.sources.lake import Lake
from assaylake.streaming.runner import MicroBatch, start_stream

# Maximum number of row hashes to broadcast, about 100 MB as a hash table.
BROADCAST_ROWS = 2_000_000


def start_deduplication(
    events: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Append each valid event that is not already in the table, partitioned by its event date.

    Deduplicating against the target table avoids keeping a second copy of all events in a state store.
    It also makes writes idempotent: a retried or partially written batch adds only the missing rows.
    """

    def process_batch(batch: MicroBatch) -> None:
        # Each action on a batch rereads all its source columns, so compute the dates and hashes in one pass.
        batch_keys_df = batch.rows.select(
            *PARTITION_COLUMNS, "event_date", _event_hash()
        ).persist(StorageLevel.DISK_ONLY)
        try:
            lake.unique_events.append(
                batch.rows.selectExpr(*UNIQUE_EVENTS.names, "false AS stored")
                .union(
                    _find_duplicate_candidates(batch_keys_df, lake).selectExpr(
                        *UNIQUE_EVENTS.names, "true"
                    )
                )
                .groupBy(*UNIQUE_EVENTS.names)
                .agg(F.expr("bool_or(stored) AS stored"))
                .filter("NOT stored")
                .drop("stored")
            )
        finally:
            batch_keys_df.unpersist()

    valid_df = (
        lake.rule_book.in_force()
        .valid_rows(events)
        .select(*EVENT_COLUMNS, event_date().alias("event_date"))
    )
    return start_stream(
        valid_df.withColumns(derive_partition_columns("event_date")),
        lake,
        "deduplicate",
        process_batch,
        every,
    )


def _event_hash() -> Column:
    return F.xxhash64(*EVENT_COLUMNS).alias("fingerprint")


def _find_duplicate_candidates(batch_keys_df: DataFrame, lake: Lake) -> DataFrame:
    """Return stored events that may duplicate a batch row, given the batch's event dates and row hashes.

    A few late rows can touch many full days. A broadcast semi join on the hashes filters those days
    during the scan, keeping the shuffle proportional to the batch. If the batch is too large to
    broadcast, all stored rows for those days are shuffled. Either way the days are scanned once.
    """
    table = lake.unique_events
    if not table.months():
        return table.read([])
    daily_counts = batch_keys_df.groupBy(*PARTITION_COLUMNS, "event_date").agg(
        F.expr("count(*) AS events")
    )
    daily_counts = daily_counts.selectExpr(
        *PARTITION_COLUMNS, "CAST(event_date AS STRING) AS day", "events"
    ).collect()
    existing_df = table.read(Month(row.year, row.month) for row in daily_counts)
    existing_df = existing_df.filter(
        in_dates(row.day for row in daily_counts if row.day)
        | F.col("event_date").isNull()
    )
    if sum(row.events for row in daily_counts) > BROADCAST_ROWS:
        return existing_df
    hashes_df = batch_keys_df.select("fingerprint").distinct()
    return existing_df.select("*", _event_hash()).join(
        F.broadcast(hashes_df), "fingerprint", "left_semi"
    )
