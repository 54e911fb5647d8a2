"""Maintenance jobs that modify stored layers in place: user erasure, compaction and quarantine replay."""

import math
import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.concurrency import run_concurrently
from assaylake.functions.columns import quoted
from assaylake.functions.months import Month, in_months, count_rows_by_month
from assaylake.operators.repair import repair_events
from assaylake.operators.rule_sets import RuleSet
from assaylake.operators.rules import Rule
from assaylake.plans.adoption import resume_adoption, resolve_rule_set
from assaylake.schemas import (
    AUDIT_COLUMNS,
    BIGINT,
    PARTITION_FIELDS,
    PARTITION_COLUMNS,
    concat_schemas,
    build_schema,
)
from assaylake.sources.frames import create_local_df
from assaylake.sources.lake import Lake
from assaylake.sources.monthly import (
    MAX_MONTHS_PER_BATCH,
    Layout,
    MonthlyTable,
    as_read,
    well_sized,
)
from assaylake.sources.scratch import Scratch, materialize

TARGET_FILE_BYTES = 128 * 2**20

# A partition with up to this multiple of its target file count is not worth compacting.
_FILE_COUNT_TOLERANCE = 1.25

# Maximum number of user ids to broadcast, about 100 MB as a hash table.
BROADCAST_USERS = 2_000_000

# Silver column with the hash of the quarantined row that a repaired row came from; null for rows valid as delivered.
RELEASED_FROM = "released_from"

_ERASURE_SCHEMA = concat_schemas(
    PARTITION_FIELDS, build_schema(silver_erased=BIGINT, quarantine_erased=BIGINT)
)
_COMPACTION_SCHEMA = concat_schemas(
    PARTITION_FIELDS, build_schema(files_before=BIGINT, files_after=BIGINT)
)


def erase_users(lake: Lake, requests: DataFrame) -> DataFrame:
    """Delete the rows of every ``user_id`` in ``requests`` from Silver and Quarantine.

    Derived tables are purged too, including their history. Bronze is not modified, so erasure must be
    repeated for any month that is reprocessed. Returns the deleted row counts per month.
    """
    resume_adoption(lake)
    with Scratch(lake.spark) as scratch:
        requested_ids = (
            requests.filter("user_id IS NOT NULL").select("user_id").distinct()
        )
        users, metrics = scratch.keep_and_measure(requested_ids, count="count(*)")
        # A broadcast join rewrites Silver file by file. After a shuffle join it must be repartitioned.
        can_broadcast = metrics.count <= BROADCAST_USERS
        users = F.broadcast(users) if can_broadcast else users
        # Each month's job broadcasts its own copy of the ids, so cap concurrency to keep the total within the limit.
        months_at_once = min(
            MAX_MONTHS_PER_BATCH, BROADCAST_USERS // max(1, metrics.count)
        )
        silver, quarantine, *_ = run_concurrently(
            lake.spark,
            partial(
                erase_from,
                lake.silver,
                users,
                as_read if can_broadcast else well_sized,
                months_at_once,
            ),
            *(
                partial(erase_from, table, users)
                for table in (lake.quarantine, *lake.derived_tables_naming_users())
            ),
        )
    months = sorted({*silver, *quarantine})
    rows = [
        (month.year, month.month, silver.get(month, 0), quarantine.get(month, 0))
        for month in months
    ]
    return create_local_df(lake.spark, rows, _ERASURE_SCHEMA)


def erase_from(
    table: MonthlyTable,
    users: DataFrame,
    layout: Layout = well_sized,
    months_at_once: int = 1,
) -> dict[Month, int]:
    """Delete the rows of ``users``, rewriting only the partitions that a scan of ``user_id`` finds them in.

    Copies left behind by an interrupted job are purged too, and interrupting this job loses no other rows.
    Returns the deleted row counts per month.
    """
    table.settle_appends()
    for copy in table.leftover_copies():
        erase_from(copy, users)
    if not table.months():
        return {}
    ids = table.read().select("user_id", *PARTITION_COLUMNS)
    flagged = ids.join(users.withColumn("asked", F.lit(1)), "user_id", "left")
    counts = (
        flagged.groupBy(*PARTITION_COLUMNS)
        .agg(F.count("asked"), F.count("*"))
        .collect()
    )
    affected = {
        Month(year, month): (deleted, total - deleted)
        for year, month, deleted, total in counts
        if deleted
    }
    remaining = (
        table.read(affected)
        .join(users, "user_id", "left_anti")
        .select(*map(quoted, table.schema.names))
    )
    table.rewrite(
        remaining,
        {month: retained for month, (_, retained) in affected.items()},
        layout,
        months_at_once,
    )
    return {month: deleted for month, (deleted, _) in affected.items()}


def compact(table: MonthlyTable, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Compact the partitions that have too many files for their size. Returns the file counts before and after.

    Each task coalesces several files of one partition into a new file, without a shuffle or sort.
    """
    table.finish_rewrite()
    before = _get_partition_sizes(table)
    targets = {
        month: max(1, math.ceil(size / target_bytes))
        for month, (_, size) in before.items()
    }
    to_compact = {
        month: files
        for month, files in targets.items()
        if before[month][0] > files * _FILE_COUNT_TOLERANCE
    }
    if to_compact:
        df = table.read(to_compact)
        layouts = {
            month: _coalesce_layout(files) for month, files in to_compact.items()
        }
        table.rewrite(
            df, dict.fromkeys(to_compact, 0) | count_rows_by_month(df), layouts
        )
    after = _get_partition_sizes(table) if to_compact else before
    counts = [
        (month.year, month.month, files, after.get(month, (0, 0))[0])
        for month, (files, _) in before.items()
    ]
    return create_local_df(table.spark, sorted(counts), _COMPACTION_SCHEMA)


def _get_partition_sizes(table: MonthlyTable) -> dict[Month, tuple[int, int]]:
    sizes = (
        table.files().groupBy(*PARTITION_COLUMNS).agg(F.count("*"), F.sum("size_bytes"))
    )
    return {
        Month(year, month): (files, size)
        for year, month, files, size in sizes.collect()
    }


def _coalesce_layout(files: int) -> Layout:
    return lambda df: df.coalesce(files)


def replay_quarantine(
    lake: Lake, rules: RuleSet | Sequence[Rule] | None = None
) -> DataFrame:
    """Repair quarantined rows and move those that now pass ``rules`` (default: the active rule set) to Silver.

    Each released row stores a hash of its quarantined version. This excludes it from the reference data
    for later repairs, and prevents a second release if the job fails between its two writes, even if
    Quarantine is rewritten in the meantime. Duplicates share a hash and are released together. Rows that
    stay in Quarantine keep their original values. Returns all rows after repair, with a ``released`` flag.
    """
    rule_set = resolve_rule_set(lake, rules)
    for table in (lake.silver, lake.quarantine):
        table.create()
        table.settle_appends()
    quarantined = lake.quarantine.read().withColumn(
        RELEASED_FROM, F.expr("sha2(to_json(struct(*)), 256)")
    )
    silver = lake.silver.read()
    if RELEASED_FROM not in silver.columns:
        silver = silver.withColumn(RELEASED_FROM, F.lit(None).cast("string"))
    with Scratch(lake.spark) as scratch:
        invalid = rule_set.with_tested_columns(quarantined)
        reference = silver.filter(f"{RELEASED_FROM} IS NULL")
        repaired = materialize(
            repair_events(invalid, reference, scratch, rule_set.rules)
        )
    counts = repaired.groupBy(*PARTITION_COLUMNS).agg(
        F.count_if("released"), F.expr("count_if(NOT released)")
    )
    if remaining_counts := {
        Month(year, month): failed
        for year, month, passed, failed in counts.collect()
        if passed
    }:
        released = repaired.filter("released").drop(
            "user_repaired", "released", *AUDIT_COLUMNS
        )
        known_hashes = (
            silver.filter(in_months(remaining_counts)).select(RELEASED_FROM).dropna()
        )
        lake.silver.append_once(
            well_sized(released.join(known_hashes, RELEASED_FROM, "left_anti")),
            uuid.uuid4().hex,
        )
        remaining = quarantined.join(
            released.select(RELEASED_FROM), RELEASED_FROM, "left_anti"
        )
        lake.quarantine.rewrite(remaining.drop(RELEASED_FROM), remaining_counts)
    return repaired.drop(RELEASED_FROM)
