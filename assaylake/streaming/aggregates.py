"""Streaming aggregations of events: daily revenue in Gold and hourly data health metrics."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from assaylake.functions.events import (
    SECONDS_PER_HOUR,
    event_epoch_seconds,
    is_finite,
    time_bucket,
    total,
    utc_date,
)
from assaylake.functions.months import filed_under, derive_partition_columns
from assaylake.operators.revenue import dated_purchases
from assaylake.operators.rules import passes_all_rules
from assaylake.plans.gold_loads import create_gold
from assaylake.schemas import PARTITION_COLUMNS, GOLD_KEY, HOURLY_HEALTH
from assaylake.sources.lake import Lake
from assaylake.streaming.runner import (
    start_stream,
    build_state_store_conf,
    make_upsert_writer,
)

# State is one row per hour regardless of volume, and tasks pre-aggregate before the shuffle.
_HOURLY_STATE_PARTITIONS = 2


def start_gold_upsert(
    events: DataFrame,
    lake: Lake,
    every: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a stream that upserts the days and categories changed by each batch into Gold.

    Streaming aggregations do not support distinct counts, so a second branch deduplicates buyers per
    day and category, and the aggregation counts those rows. User ids stay in the checkpoint and are
    never written to Gold.
    """
    purchases_df = dated_purchases(lake.rule_book.in_force().valid_rows(events))
    amounts_df = purchases_df.selectExpr(*GOLD_KEY, "price", "false AS is_new_buyer")
    buyers_df = _deduplicate_arrow_batches(
        purchases_df.filter("user_id IS NOT NULL").select(*GOLD_KEY, "user_id")
    )
    new_buyers_df = buyers_df.dropDuplicates().selectExpr(*GOLD_KEY, "0d", "true")
    totals_df = (
        amounts_df.union(new_buyers_df)
        .groupBy(*GOLD_KEY)
        .agg(
            F.expr("sum(price) AS total_revenue"),
            F.expr("count_if(NOT is_new_buyer) AS purchase_count"),
            F.expr("count_if(is_new_buyer) AS unique_users"),
        )
        .withColumns(derive_partition_columns("event_date"))
    )
    state_conf = build_state_store_conf(lake.spark, state_partitions, on_disk=True)
    return start_stream(
        totals_df,
        lake,
        "gold_upsert",
        make_upsert_writer(create_gold(lake)),
        every,
        "update",
        state_conf,
    )


def _deduplicate_arrow_batches(df: DataFrame) -> DataFrame:
    """Deduplicate within each Arrow batch. Streaming ``dropDuplicates`` would shuffle all duplicates to one task."""

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate, df.schema)


def start_hourly_health(
    events: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Maintain record counts, error counts, health score and purchase revenue per UTC event hour.

    Rows without a parseable timestamp are aggregated into a separate row where ``is_timed`` is false.
    """
    rule_set = lake.rule_book.in_force()
    is_valid = passes_all_rules(rule_set.rules)
    hourly_df = (
        rule_set.with_tested_columns(events)
        .withColumn("second", event_epoch_seconds())
        .groupBy(
            F.expr("second IS NOT NULL AS is_timed"),
            F.coalesce(
                time_bucket("second", SECONDS_PER_HOUR) * SECONDS_PER_HOUR, F.lit(0)
            ).alias("hour_second"),
        )
        .agg(
            F.expr("count(*) AS total_records"),
            F.count_if(is_valid).alias("valid_records"),
            F.expr("count_if(user_id IS NULL) AS null_user_id"),
            F.expr("count_if(price < 0) AS negative_price"),
            total(
                "price",
                is_valid & F.expr("event_type = 'purchase'") & is_finite("price"),
            ).alias("revenue"),
        )
        .withColumns(
            {
                "hour_start": F.timestamp_seconds("hour_second"),
                "data_health_score": F.expr("valid_records * 100d / total_records"),
            }
        )
        .transform(filed_under, utc_date("hour_second"))
        .select(*HOURLY_HEALTH.names)
    )
    state_conf = build_state_store_conf(lake.spark, _HOURLY_STATE_PARTITIONS)
    return start_stream(
        hourly_df,
        lake,
        "hourly_health",
        make_upsert_writer(lake.hourly_health),
        every,
        "update",
        state_conf,
    )


def hourly_health(lake: Lake) -> DataFrame:
    """Return the stored metrics for every hour with at least one event."""
    return (
        lake.hourly_health.read()
        .filter("is_timed")
        .drop("is_timed", *PARTITION_COLUMNS)
    )


def count_invalid_time_rows(lake: Lake) -> int:
    """Count the rows that are not assigned to an hour because their timestamp is invalid."""
    return (
        lake.hourly_health.read()
        .filter("NOT is_timed")
        .agg(total("total_records"))
        .first()[0]
    )
