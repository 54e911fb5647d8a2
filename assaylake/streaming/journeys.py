"""Streaming sessionization and cart-to-purchase matching, with support for out-of-order events."""

import math
from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from assaylake.functions.events import SECONDS_PER_DAY, utc_date
from assaylake.functions.months import Month, filed_under, in_months
from assaylake.operators import journeys, merge
from assaylake.schemas import PARTITION_COLUMNS
from assaylake.sources.lake import Lake
from assaylake.sources.monthly import well_sized
from assaylake.streaming.runner import MicroBatch, start_stream

VISIT_GAP_SECONDS = 1_800
CART_WINDOW_SECONDS = 3_600

# Partition for the rare visits longer than a day, such as those from a shared account.
LONG_VISITS_PARTITION = Month("0000", "00")

_USER_PRODUCT_KEY = ["user_id", "product_id"]


def start_visits(
    events: DataFrame,
    lake: Lake,
    gap: int = VISIT_GAP_SECONDS,
    every: str | None = None,
) -> StreamingQuery:
    """Sessionize each user's events into visits, splitting after more than ``gap`` seconds of inactivity.

    Each batch is joined with its users' stored visits, so a late event can extend a visit or merge two.
    Visits are partitioned by end month, except for those in ``LONG_VISITS_PARTITION``. A batch therefore
    reads only that partition and the months around its event dates, however late an event is.
    """
    table = lake.visits

    def process_batch(batch: MicroBatch) -> None:
        if batch.is_in(table):
            return
        fragments_df = journeys.build_visit_fragments(batch.rows, gap)
        day_aggs = {
            bound: f"collect_set({_epoch_day_sql(f'{bound}_second')})"
            for bound in ("first", "last")
        }
        batch_df, batch_stats = batch.scratch.keep_and_measure(fragments_df, **day_aggs)
        if not batch_stats.first:
            return

        def compute_changes(visits_df: DataFrame) -> DataFrame:
            nearby_df = _filter_visits_near_fragments(
                read_visits_near_days(
                    visits_df, batch_stats.first + batch_stats.last, gap
                ),
                batch_df,
                gap,
            )
            existing_df = nearby_df.withColumns(
                {
                    "first_second": F.unix_seconds("visit_start"),
                    "last_second": F.unix_seconds("visit_end"),
                }
            )
            merged_df = journeys.merge_visit_fragments(
                batch_df.unionByName(existing_df.select(*batch_df.columns)), gap
            )
            is_short = F.col("last_second") - F.col("first_second") <= SECONDS_PER_DAY
            desired_df = filed_under(
                merged_df, F.when(is_short, utc_date("last_second"))
            ).withColumns(
                {
                    "visit_start": F.timestamp_seconds("first_second"),
                    "visit_end": F.timestamp_seconds("last_second"),
                }
            )
            return merge.compute_sync_changes(
                nearby_df, desired_df, [*table.keys, *PARTITION_COLUMNS]
            )

        table.apply(compute_changes, batch.token, among=batch_df.select("user_id"))

    valid_df = (
        lake.rule_book.in_force().valid_rows(events).filter("user_id IS NOT NULL")
    )
    timestamped_df = journeys.add_epoch_seconds(valid_df).select(
        "user_id", "second", "event_type", "price"
    )
    return start_stream(timestamped_df, lake, "visits", process_batch, every)


def read_visits_near_days(
    visits_df: DataFrame, epoch_days: Iterable[int], gap: int
) -> DataFrame:
    """Return the stored visits that may be within ``gap`` seconds of the given days since the Unix epoch."""
    margin_days = math.ceil(gap / SECONDS_PER_DAY) + 1
    return visits_df.filter(
        _nearby_days_filter(
            "unix_seconds(visit_start)", epoch_days, margin_days, margin_days
        )
        | in_months([LONG_VISITS_PARTITION])
    )


def _filter_visits_near_fragments(
    visits_df: DataFrame, fragments_df: DataFrame, gap: int
) -> DataFrame:
    """Return the visits within ``gap`` seconds of the time range covered by the same user's new fragments."""
    user_ranges_df = fragments_df.groupBy(F.expr("user_id AS reaching_user")).agg(
        F.expr(f"min(first_second) - {gap} AS reach_from"),
        F.expr(f"max(last_second) + {gap} AS reach_to"),
    )
    overlap_condition = "unix_seconds(visit_end) >= reach_from AND unix_seconds(visit_start) <= reach_to"
    return visits_df.join(
        user_ranges_df,
        F.expr(f"user_id = reaching_user AND {overlap_condition}"),
        "left_semi",
    )


def start_cart_matches(
    events: DataFrame,
    lake: Lake,
    within: int = CART_WINDOW_SECONDS,
    every: str | None = None,
) -> StreamingQuery:
    """Match each cart event to the first purchase of the same user and product up to ``within`` seconds later.

    Cart events are written immediately, even if unmatched, and updated when a purchase arrives.
    Purchases are stored so that late cart events can be matched. Both steps tolerate duplicate rows,
    so retrying a batch does not change any match.
    """
    table = lake.cart_matches
    purchase_times = lake.purchase_times

    def process_batch(batch: MicroBatch) -> None:
        batch_df, batch_stats = batch.scratch.keep_and_measure(
            batch.rows.distinct(), days=f"collect_set({_epoch_day_sql('second')})"
        )
        if not batch_stats.days:
            return
        new_purchases_df = batch_df.filter("event_type = 'purchase'").drop("event_type")
        purchase_times.append(
            well_sized(filed_under(new_purchases_df, utc_date("second")))
        )

        def compute_changes(matches_df: DataFrame) -> DataFrame:
            margin_days = math.ceil(within / SECONDS_PER_DAY)
            existing_df = matches_df.filter(
                _nearby_days_filter(
                    "unix_seconds(carted_at)", batch_stats.days, margin_days, 0
                )
            )
            purchase_filter = _nearby_days_filter(
                "second", batch_stats.days, margin_days, margin_days
            )
            purchases_df = (
                purchase_times.read()
                .filter(purchase_filter)
                .join(batch_df, _USER_PRODUCT_KEY, "left_semi")
            )
            carts_df = existing_df.select(
                *_USER_PRODUCT_KEY, F.unix_seconds("carted_at").alias("second")
            ).unionByName(batch_df.filter("event_type = 'cart'").drop("event_type"))
            desired_df = filed_under(
                journeys.match_carts(carts_df, purchases_df, within), utc_date("second")
            ).withColumns(
                {
                    "carted_at": F.timestamp_seconds("second"),
                    "purchased_at": F.timestamp_seconds("bought"),
                    "seconds_to_purchase": F.expr("bought - second"),
                }
            )
            return merge.compute_sync_changes(
                existing_df, desired_df, [*table.keys, *PARTITION_COLUMNS]
            )

        table.apply(
            compute_changes, batch.token, among=batch_df.select(*_USER_PRODUCT_KEY)
        )

    valid_df = (
        lake.rule_book.in_force().valid_rows(events).dropna(subset=_USER_PRODUCT_KEY)
    )
    carts_and_purchases_df = valid_df.filter("event_type IN ('cart', 'purchase')")
    timestamped_df = journeys.add_epoch_seconds(carts_and_purchases_df).select(
        *_USER_PRODUCT_KEY, "second", "event_type"
    )
    return start_stream(timestamped_df, lake, "cart_matches", process_batch, every)


def _epoch_day_sql(seconds_sql: str) -> str:
    return f"floor({seconds_sql} / {SECONDS_PER_DAY})"


def _epoch_day_to_month(day: int) -> Month:
    epoch = date(1970, 1, 1)
    clamped_date = epoch + timedelta(
        days=min(max(day, (date.min - epoch).days), (date.max - epoch).days)
    )
    return Month(f"{clamped_date.year:04d}", f"{clamped_date.month:02d}")


def _nearby_days_filter(
    seconds_sql: str, epoch_days: Iterable[int], days_before: int, days_after: int
) -> Column:
    """Build a filter on the given and surrounding days that prunes all other months, however late a row is."""
    nearby_days = {
        day + offset
        for day in epoch_days
        for offset in range(-days_before, days_after + 1)
    }
    return in_months(map(_epoch_day_to_month, nearby_days)) & F.expr(
        _epoch_day_sql(seconds_sql)
    ).isin(sorted(nearby_days))
