"""Two strategies for loading Gold from Silver.

``load_months`` is a plain upsert: a delivery's totals replace those of the same day and category,
so a few late-arriving purchases overwrite a whole day. ``restate_months`` recomputes the affected
days from all deliveries. A lake must use the same strategy for every load.
"""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.functions.months import Month, in_months, in_dates
from assaylake.operators import merge, revenue
from assaylake.schemas import PARTITION_COLUMNS, GOLD, GOLD_KEY, GOLD_MEASURES
from assaylake.sources.lake import Lake
from assaylake.sources.monthly import well_sized
from assaylake.sources.scratch import Scratch
from assaylake.sources.versioned import PendingLoad, VersionedTable

log = logging.getLogger(__name__)

_UNDATED_PURCHASES_SQL = "sum(if(event_date IS NULL, purchase_count, 0))"
_DISTINCT_DATES_SQL = "collect_set(CAST(event_date AS STRING))"


def create_gold(lake: Lake) -> VersionedTable:
    """Create the empty Gold table with its column comments if it does not exist."""
    lake.gold.create()
    return lake.gold


def import_gold(gold: VersionedTable, rows: DataFrame) -> int | None:
    """Import pre-aggregated rows, such as an older Gold table, as one snapshot."""
    return gold.upsert(rows.select(*GOLD.names), "import")


def build_upsert_source(
    silver: DataFrame, scratch: Scratch
) -> tuple[DataFrame, list[Month]]:
    """Return the daily revenue to upsert for each month of ``silver``, and the months that have any.

    Purchases without a parseable date are skipped with a warning.
    """
    daily, metrics = scratch.keep_and_measure(
        revenue.daily_revenue(revenue.purchase_events(silver), PARTITION_COLUMNS),
        months="collect_set(if(event_date IS NULL, NULL, concat(year, '-', month)))",
        undated=_UNDATED_PURCHASES_SQL,
    )
    _warn_undated_purchases(metrics.undated)
    return daily.filter("event_date IS NOT NULL"), sorted(
        map(Month.parse, metrics.months)
    )


def stage_months(gold: VersionedTable, silver: DataFrame) -> list[PendingLoad]:
    """Stage an upsert for each month in ``silver``, in ascending order, without committing."""
    with Scratch(gold.spark) as scratch:
        daily, months = build_upsert_source(silver, scratch)
        sources = [str(month) for month in months]
        position = F.array_position(
            F.lit(sources).cast("array<string>"), F.concat_ws("-", *PARTITION_COLUMNS)
        )
        return gold.stage_upserts(
            daily.withColumn(merge.LOAD_NO_COLUMN, position - 1), sources
        )


def load_months(gold: VersionedTable, silver: DataFrame) -> int | None:
    """Upsert each month in ``silver`` in ascending order, committing one snapshot per non-empty month.

    A multi-month backfill takes a single scan and produces the same history as loading the months
    one by one. Returns the last snapshot number, if any.
    """
    return gold.commit(stage_months(gold, silver))


def load_gold_month(lake: Lake, month: Month) -> int | None:
    """Upsert one month of the stored Silver layer. Returns the snapshot number if there were rows to load."""
    lake.rule_book.require_settled()
    return load_months(lake.gold, lake.silver.read([month]))


def restate_months(
    lake: Lake, silver: DataFrame, months: Iterable[Month]
) -> int | None:
    """Restate Gold in one snapshot, treating ``months`` of ``silver`` as new or replaced deliveries.

    Each delivery's buyer-day aggregates are stored alongside Silver because they contain user ids.
    Only days present in the old or new data of these months are recomputed from them, and only
    changed rows are written, including deletes. Returns the snapshot number if anything changed.
    """
    months = sorted(set(months))
    with Scratch(lake.spark) as scratch:
        purchases = revenue.purchase_events(silver.filter(in_months(months)))
        incoming, metrics = scratch.keep_and_measure(
            revenue.buyer_days(purchases, PARTITION_COLUMNS),
            days=_DISTINCT_DATES_SQL,
            undated=_UNDATED_PURCHASES_SQL,
        )
        _warn_undated_purchases(metrics.undated)
        incoming, affected_dates = incoming.filter("event_date IS NOT NULL"), set(
            metrics.days
        )
        if any(map(lake.buyer_days.any_file, months)):
            affected_dates.update(
                lake.buyer_days.read(months).selectExpr(_DISTINCT_DATES_SQL).first()[0]
            )
        is_affected = in_dates(affected_dates)
        other_buyer_days = lake.buyer_days.read().filter(~in_months(months))
        desired = revenue.roll_up_buyer_days(
            other_buyer_days.unionByName(incoming).filter(is_affected)
        )
        snapshot = lake.gold.apply(
            lambda current: merge.compute_sync_changes(
                current.filter(is_affected),
                desired,
                [*GOLD_KEY, *PARTITION_COLUMNS],
                revenue.measures_differ,
            ),
            ",".join(map(str, months)),
        )
        # Write the buyer days last, so that a retry after a failure can still find the dates of the old data.
        lake.buyer_days.replace(
            well_sized(incoming).sortWithinPartitions(*PARTITION_COLUMNS, "event_date"),
            months,
        )
    return snapshot


def is_late_safe(lake: Lake) -> bool:
    """Return whether the lake's Gold table is loaded with ``restate_months``."""
    return lake.buyer_days.folder.exists()


def recompute_keys(
    lake: Lake, keys: DataFrame, months: Iterable[Month], source: str
) -> int | None:
    """Recompute the given Gold keys to match a full load of Silver, after their purchases in ``months`` changed.

    Keys with no remaining purchases are deleted. Other keys, such as imported ones, are unchanged, and
    only purchases in the keys' date range are read. Returns the snapshot number if anything changed.
    """
    if is_late_safe(lake):
        return restate_months(lake, lake.silver.read(months), months)
    min_date, max_date = keys.selectExpr(
        "string(min(event_date))", "string(max(event_date))"
    ).first()
    if min_date is None:
        return None
    # event_time starts with its date, so this string predicate can be pushed down to the Parquet statistics.
    events_in_range = lake.silver.read().filter(
        f"event_time >= '{min_date}' AND event_time < '{max_date[:-1]}:'"
    )
    purchases = revenue.dated_purchases(events_in_range).join(
        keys, GOLD_KEY, "left_semi"
    )
    totals = (
        revenue.daily_revenue(purchases, PARTITION_COLUMNS)
        .groupBy(*GOLD_KEY)
        .agg(
            F.expr(
                f"max_by(struct({', '.join(GOLD_MEASURES)}), concat(year, month)) AS measures"
            ),
            F.expr("min(struct(year, month)) AS first_folder"),
        )
    )

    def compute_changes(current: DataFrame) -> DataFrame:
        partitions = current.selectExpr(*GOLD_KEY, "struct(year, month) AS folder")
        desired = totals.join(partitions, GOLD_KEY, "left").withColumn(
            "folder", F.coalesce("folder", "first_folder")
        )
        desired = desired.select(*GOLD_KEY, "measures.*", "folder.*")
        return merge.compute_sync_changes(
            current, desired, [*GOLD_KEY, *PARTITION_COLUMNS], revenue.measures_differ
        )

    return create_gold(lake).apply(compute_changes, source, among=keys)


def load_history(gold: VersionedTable) -> DataFrame:
    """Return Gold's snapshots in commit order, with ``year`` and ``month`` set for single-month loads."""
    is_single_month = "source RLIKE '^[0-9]{4}-[0-9]{2}$'"
    return gold.history().withColumns(
        {
            "year": F.expr(f"if({is_single_month}, left(source, 4), NULL)"),
            "month": F.expr(f"if({is_single_month}, right(source, 2), NULL)"),
        }
    )


def _warn_undated_purchases(undated_count: int) -> None:
    if undated_count:
        log.warning(
            "skipped %d purchases whose event_time does not start with a real date",
            undated_count,
        )
