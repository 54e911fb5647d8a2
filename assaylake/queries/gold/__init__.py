"""Queries for Gold table loads, snapshot history and revenue reports."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.functions.months import Month, in_months, collect_months
from assaylake.operators import reports, revenue
from assaylake.operators.rules import valid_rows
from assaylake.plans import gold_loads, views
from assaylake.queries.quality import checked_lake
from assaylake.schemas import PARTITION_COLUMNS, GOLD_KEY, GOLD_MEASURES
from assaylake.sources import catalog
from assaylake.sources.inputs import read_input
from assaylake.sources.lake import Lake
from assaylake.sources.scratch import Scratch, materialize
from assaylake.sources.versioned import VersionedTable


def _read_valid_events(
    spark: SparkSession, tables: str, table: str = "bronze_events"
) -> DataFrame:
    return valid_rows(read_input(spark, tables, table))


def _build_gold_table(
    spark: SparkSession, tables: str, from_existing: bool = False
) -> VersionedTable:
    """Create a temporary Gold table and load every month into it in ascending order."""
    gold = gold_loads.create_gold(Lake.temporary(spark))
    if from_existing:
        gold_loads.import_gold(gold, read_input(spark, tables, "gold_existing"))
    gold_loads.load_months(gold, _read_valid_events(spark, tables))
    return gold


def daily_revenue(spark: SparkSession, tables: str) -> DataFrame:
    """Return each month's Gold upsert source: revenue, purchases and distinct buyers per day and category."""
    upsert_source, _ = gold_loads.build_upsert_source(
        _read_valid_events(spark, tables), Scratch(spark)
    )
    return upsert_source


def gold_merge_month(
    spark: SparkSession, tables: str, month: Month = Month("2024", "10")
) -> DataFrame:
    """Upsert one month of Silver into an existing Gold table and return the result."""
    lake = checked_lake(
        read_input(spark, tables, "bronze_events").filter(in_months([month]))
    )
    gold_loads.import_gold(
        gold_loads.create_gold(lake), read_input(spark, tables, "gold_existing")
    )
    gold_loads.load_gold_month(lake, month)
    return lake.gold.read()


def gold_incremental_loads(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert the stored Silver layer into a new Gold table one month at a time and return the result."""
    lake = checked_lake(read_input(spark, tables, "bronze_events"))
    gold_loads.create_gold(lake)
    for month in lake.silver.months():
        gold_loads.load_gold_month(lake, month)
    return lake.gold.read()


def gold_load_restart(spark: SparkSession, tables: str) -> DataFrame:
    """Simulate crash recovery: return Gold's monthly totals with the last load uncommitted, and after its retry."""
    silver = _read_valid_events(spark, tables)
    lake = Lake.temporary(spark)
    is_last_month = in_months(collect_months(revenue.dated_purchases(silver))[-1:])

    def read_committed_totals(stage: str) -> DataFrame:
        gold = lake.reopened().gold
        snapshots = F.lit(gold.latest()).cast("bigint").alias("snapshots")
        return revenue.gold_folder_totals(gold.read()).select(
            F.lit(stage).alias("stage"), "*", snapshots
        )

    gold_loads.load_months(gold_loads.create_gold(lake), silver.filter(~is_last_month))
    gold_loads.stage_months(lake.gold, silver.filter(is_last_month))
    before_retry = materialize(read_committed_totals("stopped"))
    gold_loads.load_months(lake.reopened().gold, silver.filter(is_last_month))
    return before_retry.unionByName(read_committed_totals("retried"))


def gold_late_safe_loads(spark: SparkSession, tables: str) -> DataFrame:
    """Return Gold after monthly loads that add late-arriving purchases to their day instead of overwriting it."""
    silver = _read_valid_events(spark, tables)
    lake = Lake.temporary(spark)
    gold_loads.create_gold(lake)
    for month in collect_months(silver):
        gold_loads.restate_months(lake, silver, [month])
    return lake.gold.read()


def gold_restate_with_deletes(spark: SparkSession, tables: str) -> DataFrame:
    """Return the inserts, updates and deletes applied when a redelivery restates Gold."""
    lake = Lake.temporary(spark)
    gold = gold_loads.create_gold(lake)
    original, redelivery = (
        read_input(spark, tables, table)
        for table in ("bronze_events", "bronze_redelivery")
    )
    baseline = (
        gold_loads.restate_months(lake, valid_rows(original), collect_months(original))
        or 0
    )
    gold_loads.restate_months(lake, valid_rows(redelivery), collect_months(redelivery))
    return (
        gold.change_feed()
        .filter(F.col("snapshot_no") > baseline)
        .select(*GOLD_KEY, "change_type", *GOLD_MEASURES)
    )


def gold_snapshot_history(spark: SparkSession, tables: str) -> DataFrame:
    """Return Gold's snapshots in commit order, with the inserted and replaced row counts of each monthly load."""
    return gold_loads.load_history(_build_gold_table(spark, tables)).select(
        "snapshot_no",
        "committed_at",
        "operation",
        *PARTITION_COLUMNS,
        "inserted_rows",
        "replaced_rows",
        "total_rows",
    )


def gold_time_travel(
    spark: SparkSession, tables: str, snapshot_no: int = 1
) -> DataFrame:
    """Return Gold as of an earlier snapshot, read after all loads."""
    gold = _build_gold_table(spark, tables)
    return gold.read(snapshot_no if gold.latest() else None)


def gold_snapshot_compare(
    spark: SparkSession, tables: str, snapshot_no: int = 1
) -> DataFrame:
    """Compare Gold's monthly totals at an earlier snapshot with the current totals."""
    gold = _build_gold_table(spark, tables)
    return revenue.compare_snapshots(
        gold.read(snapshot_no if gold.latest() else None), gold.read()
    )


def gold_snapshots_in_sql(spark: SparkSession, tables: str) -> DataFrame:
    """Compare each snapshot's monthly revenue with the current revenue of the same keys, using snapshot views."""
    lake = Lake.temporary(spark)
    gold_loads.load_months(
        gold_loads.create_gold(lake), _read_valid_events(spark, tables)
    )
    return views.compute_restatements(lake, range(1, lake.gold.latest() + 1))


def gold_change_feed(spark: SparkSession, tables: str) -> DataFrame:
    """Return the rows written by each snapshot, with their old and new measures."""
    return (
        _build_gold_table(spark, tables)
        .change_feed()
        .selectExpr(
            "snapshot_no",
            *GOLD_KEY,
            "change_type",
            *GOLD_MEASURES,
            "old.total_revenue AS old_revenue",
            "old.purchase_count AS old_purchases",
            "old.unique_users AS old_users",
        )
    )


def gold_rollback(spark: SparkSession, tables: str, snapshot_no: int = 2) -> DataFrame:
    """Return Gold after a rollback to ``snapshot_no``, capped at the latest snapshot."""
    gold = _build_gold_table(spark, tables)
    if gold.latest():
        gold.rollback(min(snapshot_no, gold.latest()))
    return gold.read()


def gold_snapshot_expiry(spark: SparkSession, tables: str, keep: int = 2) -> DataFrame:
    """Expire all but the latest ``keep`` snapshots and return the monthly totals of each retained snapshot."""
    gold = _build_gold_table(spark, tables)
    gold.expire(keep)
    retained = range(gold.oldest(), gold.latest() + 1) or [None]
    snapshots = (
        gold.read(number).withColumn("snapshot_no", F.lit(number).cast("bigint"))
        for number in retained
    )
    return revenue.gold_folder_totals(
        reduce(DataFrame.union, snapshots), by=["snapshot_no"]
    )


def gold_month_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Return the row count and revenue per month number of an existing Gold table after all loads."""
    return revenue.gold_month_totals(
        _build_gold_table(spark, tables, from_existing=True).read()
    )


def gold_top_rows(spark: SparkSession, tables: str, limit: int = 10) -> DataFrame:
    """Return the first ``limit`` rows of Gold, ordered by date and descending revenue."""
    return revenue.gold_top_rows(_build_gold_table(spark, tables).read(), limit)


def gold_invariants(spark: SparkSession, tables: str) -> DataFrame:
    """Audit stored Gold against stored Silver for invalid, missing, overwritten and stale rows."""
    lake = checked_lake(read_input(spark, tables, "bronze_events"))
    gold = gold_loads.create_gold(lake)
    gold_loads.import_gold(gold, read_input(spark, tables, "gold_existing"))
    gold_loads.load_months(gold, lake.silver.read())
    return revenue.check_gold_invariants(
        gold.read(), lake.silver.read(), lake.dq_results.months()
    )


def gold_overwrite_loss(spark: SparkSession, tables: str) -> DataFrame:
    """Return the revenue lost when plain upserts overwrite a day with late purchases. Late-safe loads retain it."""
    return revenue.overwrite_loss(
        _build_gold_table(spark, tables).read(), _read_valid_events(spark, tables)
    )


def gold_data_dictionary(spark: SparkSession, tables: str) -> DataFrame:
    """Return the stored Gold table's columns, types and comments from the catalog after a load."""
    lake = Lake.temporary(spark)
    gold_loads.import_gold(
        gold_loads.create_gold(lake), read_input(spark, tables, "gold_existing")
    )
    views.register_layers(lake.reopened(), "gold")
    return catalog.build_data_dictionary(spark, lake.gold.versions.name)


def monthly_revenue_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Return the revenue view over Gold. It is registered before the loads and reflects all of them."""
    lake = Lake.temporary(spark)
    gold = gold_loads.create_gold(lake)
    view = views.register_view(lake, "monthly_revenue_audit")
    gold_loads.load_months(gold, _read_valid_events(spark, tables))
    return spark.table(view)


def monthly_revenue_all_events(spark: SparkSession, tables: str) -> DataFrame:
    """Return the naive revenue view over Silver: each month's sum of prices across all event types."""
    lake = checked_lake(read_input(spark, tables, "bronze_events"))
    return spark.table(views.register_view(lake, "monthly_revenue_all_events"))


def revenue_overstatement(spark: SparkSession, tables: str) -> DataFrame:
    """Return the factor by which the sum of all event prices overstates each month's purchase revenue."""
    return reports.revenue_overstatement(
        _read_valid_events(spark, tables), _build_gold_table(spark, tables).read()
    )
