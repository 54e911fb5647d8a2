"""Compute the row-level inserts, updates and deletes for upserts and restatements."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assaylake.schemas import PARTITION_COLUMNS

CHANGE_TYPE_COLUMN = "_change"
LOAD_NO_COLUMN = "_load_no"
INSERT = "insert"
UPDATE = "update"
DELETE = "delete"

_TARGET_LOAD_NO = -1


def compute_upsert_changes(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows written by successive upserts, each marked as an insert or an update.

    ``source`` holds any number of loads, ordered by its ``_load_no`` column. An existing key takes
    the new values, including nulls, and stays in the partition where it was first inserted. Keys match
    across all partitions and nothing is deleted. A null key, or a duplicate key within one load,
    raises an error.

    A single window over the union of target and source replaces one join per load, and the size of
    each window partition is bounded by the number of loads.
    """
    key_window = Window.partitionBy(*keys).orderBy(LOAD_NO_COLUMN)
    any_null_key = " OR ".join(f"{key} IS NULL" for key in keys)
    key_string_sql = f"CAST(struct({', '.join(keys)}) AS STRING)"
    change_type_sql = f"""CASE
        WHEN {any_null_key} THEN raise_error(concat('null in the upsert key ', {key_string_sql}))
        WHEN _previous_load = {LOAD_NO_COLUMN} THEN raise_error(concat('one load repeats the upsert key ', {key_string_sql}))
        WHEN _previous_load IS NULL THEN '{INSERT}'
        ELSE '{UPDATE}' END AS {CHANGE_TYPE_COLUMN}"""
    original_partition = {
        column: F.first(column).over(key_window) for column in PARTITION_COLUMNS
    }
    return (
        target.withColumn(LOAD_NO_COLUMN, F.lit(_TARGET_LOAD_NO))
        .unionByName(source)
        .withColumns(
            {
                "_previous_load": F.lag(LOAD_NO_COLUMN).over(key_window),
                **original_partition,
            }
        )
        .filter(f"{LOAD_NO_COLUMN} <> {_TARGET_LOAD_NO}")
        .selectExpr(*target.columns, LOAD_NO_COLUMN, change_type_sql)
    )


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the result of upserting ``source`` into ``target``, for tables that keep no history."""
    upserted = compute_upsert_changes(
        target, source.withColumn(LOAD_NO_COLUMN, F.lit(0)), keys
    ).select(*target.columns)
    return (
        target.join(source, list(keys), "left_anti")
        .select(*target.columns)
        .unionByName(upserted)
    )


def compute_sync_changes(
    current: DataFrame,
    desired: DataFrame,
    keys: Sequence[str],
    has_changed: Callable[[Column, Column], Column] = lambda old, new: ~old.eqNullSafe(
        new
    ),
) -> DataFrame:
    """Return the minimal set of inserts, updates and deletes that turns ``current`` into ``desired``.

    Keys must be unique and non-null in both DataFrames. ``has_changed`` compares the non-key columns
    as structs. A deleted row keeps its key and has nulls in all non-key columns.
    """
    value_cols = [column for column in current.columns if column not in keys]
    struct_sql = f"struct({', '.join(value_cols)})"
    old, new = F.col("_old"), F.col("_new")
    change_type = (
        F.when(old.isNull(), INSERT)
        .when(new.isNull(), DELETE)
        .when(has_changed(old, new), UPDATE)
    )
    return (
        current.selectExpr(*keys, f"{struct_sql} AS _old")
        .join(desired.selectExpr(*keys, f"{struct_sql} AS _new"), list(keys), "full")
        .select(*keys, "_new.*", change_type.alias(CHANGE_TYPE_COLUMN))
        .filter(f"{CHANGE_TYPE_COLUMN} IS NOT NULL")
        .select(*current.columns, CHANGE_TYPE_COLUMN)
    )
