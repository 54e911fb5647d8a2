"""Sales reports computed from purchase rows, because distinct buyer counts in Gold are not additive.

Every function takes purchases with an ``event_date`` column. Each one pre-aggregates by buyer, so
that skew from a shared account or a dominant category is reduced before the shuffle, and its window
partitions hold at most one row per day, week or month.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assaylake.functions.months import format_year_month
from assaylake.operators.hot_keys import skew_join
from assaylake.operators.revenue import buyer_days, daily_revenue
from assaylake.schemas import GOLD_MEASURES
from assaylake.sources.scratch import materialize


def monthly_distinct_buyers(purchases: DataFrame) -> DataFrame:
    """Count distinct, new and returning buyers per month, and compare with the sum of Gold's daily counts."""
    first_month = F.min("event_month").over(Window.partitionBy("user_id"))
    return (
        buyer_days(purchases)
        .groupBy("user_id", format_year_month("event_date").alias("event_month"))
        .agg(F.expr("count(*) AS gold_rows"))
        .withColumn("is_new", F.col("event_month") == first_month)
        .groupBy("event_month")
        .agg(
            F.expr("count(*) AS distinct_buyers"),
            F.expr("count_if(is_new) AS new_buyers"),
            F.expr("count_if(NOT is_new) AS returning_buyers"),
            F.expr("sum(gold_rows) AS summed_daily_buyers"),
            F.expr("sum(gold_rows) / count(*) AS overcount"),
        )
    )


def top_categories_per_day(purchases: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each day's top categories, ranked by revenue rounded to cents, with their share of daily revenue."""
    daily = materialize(daily_revenue(purchases))
    rank_window = Window.partitionBy("event_date").orderBy(
        F.round("total_revenue", 2).desc(), "category_code"
    )
    day_totals = daily.groupBy("event_date").agg(
        F.expr("sum(total_revenue) AS day_revenue")
    )
    return (
        daily.withColumn("day_rank", F.row_number().over(rank_window))
        .filter(F.col("day_rank") <= top_n)
        .join(day_totals, "event_date")
        .selectExpr(
            "event_date",
            "day_rank",
            "category_code",
            *GOLD_MEASURES,
            "try_divide(total_revenue, day_revenue) AS revenue_share",
        )
    )


def category_tree_revenue(purchases: DataFrame) -> DataFrame:
    """Roll up monthly revenue, purchases and exact distinct buyers to each level of the dotted category hierarchy."""
    return (
        purchases.groupBy(
            format_year_month("event_date").alias("event_month"),
            "category_code",
            "user_id",
        )
        .agg(F.expr("sum(price) AS revenue"), F.expr("count(*) AS purchases"))
        .selectExpr(
            "*",
            r"explode(sequence(0, size(split(category_code, '\\.')))) AS tree_depth",
        )
        .withColumn(
            "category_path", F.expr("substring_index(category_code, '.', tree_depth)")
        )
        .groupBy("event_month", "tree_depth", "category_path")
        .agg(
            F.expr("sum(revenue) AS total_revenue"),
            F.expr("sum(purchases) AS purchase_count"),
            F.expr("count(DISTINCT user_id) AS unique_users"),
        )
    )


def rolling_revenue_and_buyers(purchases: DataFrame, window_days: int = 7) -> DataFrame:
    """Compute rolling revenue, purchases and exact distinct buyers for each category and day with sales.

    A buyer's purchase date counts toward later windows only until their next purchase date, so each
    buyer is counted once per window. Rows are exploded into windows only after buyers are aggregated.
    """
    next_purchase_date = F.lead("event_date").over(
        Window.partitionBy("category_code", "user_id").orderBy("event_date")
    )
    return (
        buyer_days(purchases)
        .withColumn(
            "counts_for",
            F.least(F.datediff(next_purchase_date, "event_date"), F.lit(window_days)),
        )
        .groupBy("event_date", "category_code", "counts_for")
        .agg(
            F.expr("sum(total_revenue) AS revenue"),
            F.expr("sum(purchase_count) AS purchases"),
            F.expr("count(*) AS buyers"),
        )
        .selectExpr("*", f"explode(sequence(0, {window_days - 1})) AS days_later")
        .groupBy(
            F.expr("date_add(event_date, days_later) AS event_date"), "category_code"
        )
        .agg(
            F.expr("sum(revenue) FILTER (WHERE days_later = 0) AS day_revenue"),
            F.expr("sum(revenue) AS week_revenue"),
            F.expr("sum(purchases) AS week_purchases"),
            F.expr("sum(buyers) FILTER (WHERE days_later < counts_for) AS week_buyers"),
        )
        .filter("day_revenue IS NOT NULL")
    )


def brand_month_over_month(purchases: DataFrame) -> DataFrame:
    """Compute each brand's monthly revenue, its share of the total, and its ratio to the previous calendar month."""
    group_keys = (
        F.expr("trunc(event_date, 'month') AS first_day"),
        F.expr("coalesce(brand, 'unknown') AS brand"),
    )
    brand_totals = materialize(
        purchases.groupBy(*group_keys).agg(
            F.expr("sum(price) AS revenue"), F.expr("count(*) AS purchase_count")
        )
    )
    month_totals = brand_totals.groupBy("first_day").agg(
        F.expr("sum(revenue) AS month_revenue")
    )
    brand_window = Window.partitionBy("brand").orderBy("first_day")
    is_consecutive_month = F.lag("first_day").over(brand_window) == F.add_months(
        "first_day", -1
    )
    previous_revenue = F.when(
        is_consecutive_month, F.lag("revenue").over(brand_window)
    ).otherwise(0.0)
    return skew_join(
        brand_totals.withColumn("previous_revenue", previous_revenue),
        month_totals,
        ["first_day"],
    ).select(
        format_year_month("first_day").alias("event_month"),
        "brand",
        "revenue",
        "purchase_count",
        F.expr("try_divide(revenue, month_revenue) AS revenue_share"),
        "previous_revenue",
        F.expr("try_divide(revenue, previous_revenue) AS revenue_ratio"),
    )


def buyer_cohort_retention(purchases: DataFrame) -> DataFrame:
    """Compute weekly retention for buyer cohorts, keyed by the Monday of the week of first purchase."""
    cohort_size = F.first("active_buyers").over(
        Window.partitionBy("cohort_week").orderBy("week_no")
    )
    return (
        purchases.groupBy(
            "user_id", F.expr("date_sub(event_date, weekday(event_date)) AS week")
        )
        .agg(F.expr("sum(price) AS revenue"))
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
        .groupBy(
            "cohort_week",
            F.expr("CAST(datediff(week, cohort_week) DIV 7 AS INT) AS week_no"),
        )
        .agg(F.expr("count(*) AS active_buyers"), F.expr("sum(revenue) AS revenue"))
        .withColumn("cohort_size", cohort_size)
        .selectExpr(
            "cohort_week",
            "week_no",
            "cohort_size",
            "active_buyers",
            "active_buyers / cohort_size AS retention",
            "revenue",
        )
    )
