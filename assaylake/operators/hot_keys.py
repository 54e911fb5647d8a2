"""Skew-tolerant joins and window computations that stay parallel when one key holds many of the rows.

A window partitioned by key sends all of that key's rows to one task. These functions split each key
into ordered buckets, compute within each bucket, and combine the results using one summary row per bucket.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assaylake.functions.events import SECONDS_PER_DAY, SECONDS_PER_HOUR, time_bucket


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``left`` to ``right`` so that adaptive query execution can split a skewed key in ``left``.

    Spark does not split a join that shares its partitioning with an upstream or downstream
    aggregation on the same key. A null-safe comparison gives the join its own partitioning, at the
    cost of an extra shuffle of the aggregated rows. As a result, null keys match each other.
    """
    key_aliases = {key: f"_fact_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return left.join(right.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def add_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    bucket: Column,
    value_col: str,
) -> DataFrame:
    """Add ``total_before``, the sum of ``value_col`` over a key's preceding rows, and ``key_total``.

    ``bucket`` must be non-decreasing in ``order_by`` order, and ``order_by`` must be unique within a key.
    """
    bucketed = df.withColumn("_slot", bucket)
    key_window = Window.partitionBy(*keys)
    bucket_offsets = (
        bucketed.groupBy(*keys, "_slot")
        .agg(F.sum(value_col).alias("_in_slot"))
        .select(
            *keys,
            "_slot",
            (
                F.sum("_in_slot").over(key_window.orderBy("_slot")) - F.col("_in_slot")
            ).alias("_before_slot"),
            F.sum("_in_slot").over(key_window).alias("key_total"),
        )
    )
    running_window = (
        Window.partitionBy(*keys, "_slot")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        bucketed.withColumn(
            "_in_slot", F.sum(value_col).over(running_window) - F.col(value_col)
        )
        .join(bucket_offsets, [*keys, "_slot"])
        .withColumn("total_before", F.expr("_before_slot + _in_slot"))
        .drop("_slot", "_in_slot", "_before_slot")
    )


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    output_col: str,
    salt_cols: Sequence[str] = (),
) -> DataFrame:
    """Join each ``left`` row to the latest ``right`` row with the same key at or before its ``second``.

    ``right`` has one row per key and ``second``. The match's non-key columns are added as the struct
    ``output_col``, which is null if there is no match. ``salt_cols`` names materialized columns of
    ``left`` that distribute rows with the same key and second across several tasks.
    """
    value_cols = [column for column in right.columns if column not in (*keys, "second")]
    right_rows = right.select(
        *keys,
        "second",
        F.struct("second", *value_cols).alias(output_col),
        F.lit(False).alias("_asked"),
    )
    lookup_keys = (
        left.select(*keys, "second", *salt_cols)
        .distinct()
        .withColumn("_asked", F.lit(True))
    )
    timeline = right_rows.unionByName(lookup_keys, allowMissingColumns=True).withColumn(
        "_slot", time_bucket("second", SECONDS_PER_DAY)
    )
    prior_buckets_window = (
        Window.partitionBy(*keys)
        .orderBy("_slot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried_forward = (
        timeline.groupBy(*keys, "_slot")
        .agg(F.max(output_col).alias(output_col), F.bool_or("_asked").alias("_needed"))
        .withColumn(output_col, F.max(output_col).over(prior_buckets_window))
        .filter("_needed")
        .select(*keys, "_slot", output_col, F.lit(False).alias("_asked"))
    )
    forward_fill_window = (
        Window.partitionBy(*keys, "_slot")
        .orderBy(F.asc_nulls_first("second"), "_asked")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    matches = (
        timeline.unionByName(carried_forward, allowMissingColumns=True)
        .withColumn(
            output_col, F.last(output_col, ignorenulls=True).over(forward_fill_window)
        )
        .filter("_asked")
        .select(*keys, "second", *salt_cols, output_col)
    )
    return skew_join(left, matches, [*keys, "second", *salt_cols])


def add_previous_value(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return ``value_col`` with its ``previous`` value per key, ordered by ``second`` and then by value.

    Rows are deduplicated on key, second and value. ``previous`` is null for the first row of each key.
    """
    bucketed = (
        df.select(*keys, "second", value_col)
        .distinct()
        .withColumn("_slot", time_bucket("second", SECONDS_PER_HOUR))
    )
    bucket_window = Window.partitionBy(*keys, "_slot").orderBy("second", value_col)
    lagged = bucketed.select(
        *keys,
        "_slot",
        value_col,
        F.lag(value_col).over(bucket_window).alias("previous"),
        (F.row_number().over(bucket_window) == 1).alias("_opens_slot"),
        F.last(value_col)
        .over(
            bucket_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        )
        .alias("_last"),
    )
    previous_bucket_value = F.lag("_last").over(
        Window.partitionBy(*keys).orderBy("_slot")
    )
    bucket_first_rows = lagged.filter("_opens_slot").withColumn(
        "previous", previous_bucket_value
    )
    return (
        lagged.filter("NOT _opens_slot")
        .unionByName(bucket_first_rows)
        .select(*keys, "previous", value_col)
    )
