"""Aggregate valid events to the Gold grain (daily revenue per category) and validate the result."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assaylake.functions.events import category_or_unknown, event_date, is_finite, total
from assaylake.functions.months import (
    Month,
    derive_partition_columns,
    in_months,
    format_year_month,
)
from assaylake.schemas import PARTITION_COLUMNS, GOLD, GOLD_KEY, GOLD_MEASURES

# Floating-point sums depend on summation order, so revenues within this tolerance are treated as equal.
REVENUE_TOLERANCE = 0.005


def purchase_events(silver: DataFrame) -> DataFrame:
    """Return purchase events with an ``event_date`` (null if unparseable) and a non-null category.

    A rule set may allow null or non-finite prices. Those purchases are kept with a price of 0.
    """
    price = F.when(is_finite("price"), F.col("price")).otherwise(0.0)
    return silver.filter("event_type = 'purchase'").withColumns(
        {
            "event_date": event_date(),
            "category_code": category_or_unknown(),
            "price": price,
        }
    )


def dated_purchases(silver: DataFrame) -> DataFrame:
    """Return purchase events with a parseable date."""
    return purchase_events(silver).filter("event_date IS NOT NULL")


def buyer_days(purchases: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate revenue and purchase count by buyer, day and category.

    Distinct buyer counts are not additive, but these rows can be re-aggregated. Grouping by buyer
    also mitigates skew by spreading a dominant day or category across all tasks.
    """
    return purchases.groupBy(*by, *GOLD_KEY, "user_id").agg(
        F.expr("sum(price) AS total_revenue"), F.expr("count(*) AS purchase_count")
    )


def daily_revenue(purchases: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate revenue, purchase count and exact distinct buyers by day, category and the ``by`` columns."""
    return (
        buyer_days(purchases, by)
        .groupBy(*by, *GOLD_KEY)
        .agg(
            F.expr("sum(total_revenue) AS total_revenue"),
            F.expr("sum(purchase_count) AS purchase_count"),
            F.expr("count(user_id) AS unique_users"),
        )
        .select(*GOLD_KEY, *GOLD_MEASURES, *by)
    )


def roll_up_buyer_days(buyer_days_df: DataFrame) -> DataFrame:
    """Roll up ``buyer_days`` output from any number of batches to Gold, deriving partitions from ``event_date``."""
    return (
        buyer_days_df.groupBy(*GOLD_KEY)
        .agg(
            F.expr("sum(total_revenue) AS total_revenue"),
            F.expr("sum(purchase_count) AS purchase_count"),
            F.expr("count(DISTINCT user_id) AS unique_users"),
        )
        .withColumns(derive_partition_columns("event_date"))
    )


def measures_differ(old: Column, new: Column) -> Column:
    """Return whether two structs of Gold measures differ in a count, or in revenue beyond the tolerance."""
    same_revenue = old["total_revenue"].eqNullSafe(new["total_revenue"]) | (
        F.abs(old["total_revenue"] - new["total_revenue"]) <= REVENUE_TOLERANCE
    )
    same_counts = (old["purchase_count"] == new["purchase_count"]) & (
        old["unique_users"] == new["unique_users"]
    )
    return ~(same_revenue & same_counts).eqNullSafe(True)


def check_gold_invariants(
    gold: DataFrame, silver: DataFrame, loaded_months: Iterable[Month]
) -> DataFrame:
    """Count inconsistencies within Gold and against Silver, as ``check_name`` and ``violations``.

    ``different`` counts rows overwritten by late-arriving data. ``unsupported`` counts rows in the
    ``loaded_months`` partitions that have no matching valid purchase.
    """
    measures = f"struct({', '.join(GOLD_MEASURES)})"
    actual_df = gold.select(
        *GOLD_KEY,
        F.expr(f"{measures} AS stored"),
        in_months(loaded_months).alias("loaded"),
    )
    expected_df = daily_revenue(dated_purchases(silver)).selectExpr(
        *GOLD_KEY, f"{measures} AS expected"
    )
    checks = {
        "buyers_over_purchases": F.expr("stored.unique_users > stored.purchase_count"),
        "missing": F.expr("stored IS NULL"),
        "different": F.expr("stored IS NOT NULL AND expected IS NOT NULL")
        & measures_differ(F.col("stored"), F.col("expected")),
        "unsupported": F.expr("expected IS NULL AND loaded"),
    }
    return (
        actual_df.join(expected_df, GOLD_KEY, "full")
        .agg(*(F.count_if(violated).alias(name) for name, violated in checks.items()))
        .unpivot([], list(checks), "check_name", "violations")
    )


def overwrite_loss(gold: DataFrame, silver: DataFrame) -> DataFrame:
    """Compute the purchases and revenue missing from Gold because a later batch overwrote them, per event month."""
    expected_df = (
        dated_purchases(silver)
        .groupBy(*GOLD_KEY)
        .agg(F.expr("sum(price) AS true_revenue"), F.expr("count(*) AS true_purchases"))
    )
    is_undercounted = "true_purchases > coalesce(purchase_count, 0)"
    return (
        expected_df.join(gold, GOLD_KEY, "left")
        .groupBy(format_year_month("event_date").alias("event_month"))
        .agg(
            F.expr("sum(true_revenue) AS true_revenue"),
            F.expr(f"count_if({is_undercounted}) AS overwritten_rows"),
            total(
                F.expr("true_purchases - coalesce(purchase_count, 0)"), is_undercounted
            ).alias("lost_purchases"),
            total(
                F.expr("true_revenue - coalesce(total_revenue, 0)"), is_undercounted
            ).alias("lost_revenue"),
        )
        .withColumn("lost_share", F.try_divide("lost_revenue", "true_revenue"))
    )


def gold_month_totals(gold: DataFrame) -> DataFrame:
    """Aggregate row count and revenue (rounded to cents) by month number, combining the same month across years."""
    totals = gold.groupBy("month").agg(
        F.expr("count(*) AS gold_rows"),
        F.expr("round(sum(total_revenue), 2) AS revenue"),
    )
    return totals.orderBy("month")


def gold_folder_totals(gold: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate row count and unrounded revenue by partition and the ``by`` columns."""
    return gold.groupBy(*by, *PARTITION_COLUMNS).agg(
        F.expr("count(*) AS gold_rows"), F.expr("sum(total_revenue) AS revenue")
    )


def compare_snapshots(previous_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Join the monthly totals of two Gold snapshots, using 0 for a month that is missing from one of them."""
    previous_totals = gold_month_totals(previous_df).toDF(
        "month", "rows_then", "revenue_then"
    )
    current_totals = gold_month_totals(current_df).toDF(
        "month", "rows_now", "revenue_now"
    )
    return (
        previous_totals.join(current_totals, "month", "full").fillna(0).orderBy("month")
    )


def gold_top_rows(gold: DataFrame, limit: int = 10) -> DataFrame:
    """Return the first ``limit`` Gold rows ordered by date, descending revenue (rounded to cents) and category."""
    sort_keys = ["event_date", F.round("total_revenue", 2).desc(), "category_code"]
    top_df = gold.orderBy(*sort_keys).limit(limit)
    return top_df.select(
        F.row_number().over(Window.orderBy(*sort_keys)).alias("row_no"), *GOLD.names
    )
