"""Streaming alerts for principals with repeated explicit denials in the access log."""

from collections.abc import Iterable
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from assaylake.functions.events import SECONDS_PER_DAY, utc_date
from assaylake.functions.months import Month, filed_under
from assaylake.operators import access
from assaylake.operators.hot_keys import skew_join
from assaylake.schemas import ACCESS_REQUESTS
from assaylake.sources.lake import Lake
from assaylake.sources.monthly import well_sized
from assaylake.streaming.runner import MicroBatch, start_stream

ALERT_THRESHOLD = 3


def start_denial_alerts(
    requests: DataFrame,
    grants: DataFrame,
    lake: Lake,
    threshold: int = ALERT_THRESHOLD,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain one alert per principal and UTC hour with at least ``threshold`` distinct denied requests.

    Each batch appends its denials, then recomputes the affected hours from all stored denials.
    Counting distinct ids keeps the alerts idempotent under duplicate deliveries and batch retries.
    """
    denials_table = lake.denied_requests
    alerts_table = lake.denial_alerts

    def process_batch(batch: MicroBatch) -> None:
        denied_df = access.denied_requests(
            batch.rows.filter("principal_id IS NOT NULL"), grants
        )
        new_denials_df, batch_stats = batch.scratch.keep_and_measure(
            filed_under(denied_df, utc_date("unix_seconds(requested_at)")),
            months="collect_set(concat(year, '-', month))",
            days=f"collect_set(floor(unix_seconds(requested_at) / {SECONDS_PER_DAY}))",
        )
        if not batch_stats.months or batch.is_in(alerts_table):
            return
        denials_table.append(well_sized(new_denials_df))
        affected_keys_df = new_denials_df.select(
            "principal_id", access.request_hour().alias("hour_start")
        ).distinct()
        history_df = denials_table.read(map(Month.parse, batch_stats.months)).filter(
            _request_days_filter(batch_stats.days)
        )
        history_df = history_df.withColumn("hour_start", access.request_hour())
        alerts_df = access.denial_alerts(
            skew_join(history_df, affected_keys_df, alerts_table.keys, "left_semi"),
            threshold,
        )
        alerts_table.upsert(
            filed_under(alerts_df, utc_date("unix_seconds(hour_start)")), batch.token
        )

    return start_stream(
        requests.select(*ACCESS_REQUESTS.names),
        lake,
        "denial_alerts",
        process_batch,
        every,
    )


def _request_days_filter(days: Iterable[int]) -> Column:
    """Build a filter on UTC days as ``requested_at`` ranges, so the scan can skip files from other days."""
    runs = (
        [day for _, day in run]
        for _, run in groupby(enumerate(sorted(days)), lambda pair: pair[1] - pair[0])
    )
    bounds = (
        [f"timestamp_seconds({day * SECONDS_PER_DAY})" for day in (run[0], run[-1] + 1)]
        for run in runs
    )
    return F.expr(
        " OR ".join(
            f"(requested_at >= {start} AND requested_at < {end})"
            for start, end in bounds
        )
    )
