"""Product-level transformations: price statistics and history, category backfill and daily activity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assaylake.functions.columns import with_non_null_column
from assaylake.functions.events import UNKNOWN_CATEGORY, event_date, total, utc_date
from assaylake.operators.hot_keys import as_of_join, skew_join, add_running_total
from assaylake.operators.journeys import add_epoch_seconds
from assaylake.sources.scratch import materialize

# Medians are computed over log-scale price buckets, so no single task sorts all of a product's prices.
_BUCKETS_PER_DOUBLING = 16

_SALT_BUCKETS = 64

_TYPE_COUNTS = {
    "view_count": "view",
    "cart_count": "cart",
    "removal_count": "remove_from_cart",
    "purchase_count": "purchase",
}


def median_prices(price_counts: DataFrame) -> DataFrame:
    """Compute the exact ``median_price`` of each product's positive prices, weighted by ``copies``."""
    weighted_prices = price_counts.withColumn(
        "counted", F.expr("if(price > 0, copies, 0)")
    )
    price_bucket = F.expr(
        f"if(price > 0, floor(log2(price) * {_BUCKETS_PER_DOUBLING}), -2000 * {_BUCKETS_PER_DOUBLING})"
    )
    contains_median_rank = """counted > 0 AND total_before <= key_total DIV 2
                            AND total_before + counted > (key_total - 1) DIV 2"""
    return (
        add_running_total(
            weighted_prices, ["product_id"], ["price"], price_bucket, "counted"
        )
        .filter(contains_median_rank)
        .groupBy("product_id")
        .agg(F.expr("min(price) / 2 + max(price) / 2 AS median_price"))
    )


def price_outliers(silver: DataFrame, factor: float = 10) -> DataFrame:
    """Return the events priced above or below their product's median by more than a factor of ``factor``.

    Outliers are detected once per distinct product and price. There are usually few of them, so the
    join back to the events is normally a broadcast join that avoids shuffling the events.
    """
    price_counts = materialize(
        silver.groupBy("product_id", "price").agg(F.expr("count(*) AS copies"))
    )
    price = F.col("price")
    median = F.col("median_price")
    outlier_prices = materialize(
        skew_join(price_counts, median_prices(price_counts), ["product_id"], "inner")
        .withColumn(
            "direction",
            F.when(price > median * factor, "high").when(
                price * factor < median, "low"
            ),
        )
        .filter("direction IS NOT NULL")
        .drop("copies")
    )
    return silver.join(outlier_prices, ["product_id", "price"]).select(
        "event_time",
        "event_type",
        "product_id",
        "price",
        "year",
        "month",
        "median_price",
        "direction",
    )


def price_history(silver: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each product's daily closing price.

    ``valid_from`` is inclusive and ``valid_to`` is exclusive. The closing price comes from the day's
    latest event, with ties broken by highest price. The windows process one row per product and day.
    """
    product_window = Window.partitionBy("product_id").orderBy("valid_from")
    return (
        add_epoch_seconds(silver)
        .groupBy("product_id", utc_date("second").alias("valid_from"))
        .agg(F.expr("max(struct(second, price)).price AS price"))
        .withColumns(
            {
                "day_no": F.row_number().over(product_window),
                "days": F.count("*").over(Window.partitionBy("product_id")),
                "starts_period": ~F.col("price").eqNullSafe(
                    F.lag("price").over(product_window)
                ),
            }
        )
        .filter("starts_period")
        .select(
            "product_id",
            "valid_from",
            F.lead("valid_from").over(product_window).alias("valid_to"),
            "price",
            (
                F.coalesce(F.lead("day_no").over(product_window), F.col("days") + 1)
                - F.col("day_no")
            ).alias("days_seen"),
        )
    )


def backfill_categories(silver: DataFrame) -> DataFrame:
    """Fill each uncategorised purchase with its product's last known category and when it was observed.

    Only the events of products with an uncategorised purchase are shuffled.
    """
    events = add_epoch_seconds(silver)
    uncategorised = materialize(
        events.filter("event_type = 'purchase' AND category_code IS NULL").selectExpr(
            "event_time",
            "product_id",
            "user_id",
            "price",
            "second",
            f"spark_partition_id() % {_SALT_BUCKETS} AS salt",
        )
    )
    products_to_backfill = materialize(uncategorised.select("product_id").distinct())
    category_history = (
        skew_join(
            events.filter("category_code IS NOT NULL"),
            products_to_backfill,
            ["product_id"],
            "left_semi",
        )
        .groupBy("product_id", "second")
        .agg(F.min("category_code").alias("category_code"))
    )
    return as_of_join(
        uncategorised, category_history, ["product_id"], "evidence", ["salt"]
    ).selectExpr(
        "event_time",
        "product_id",
        "user_id",
        "price",
        f"coalesce(evidence.category_code, '{UNKNOWN_CATEGORY}') AS filled_category",
        "timestamp_seconds(evidence.second) AS evidence_time",
    )


def product_activity(silver: DataFrame) -> DataFrame:
    """Aggregate event counts by type, revenue, and distinct shopper and buyer counts per product and day."""
    return (
        with_non_null_column(silver, "event_date", event_date())
        .groupBy("event_date", "product_id", "user_id")
        .agg(
            *(
                F.expr(f"count_if(event_type = '{event_type}') AS {name}")
                for name, event_type in _TYPE_COUNTS.items()
            ),
            total("price", "event_type = 'purchase'").alias("revenue"),
        )
        .groupBy("event_date", "product_id")
        .agg(
            *(F.expr(f"sum({name}) AS {name}") for name in (*_TYPE_COUNTS, "revenue")),
            F.expr("count(*) AS unique_shoppers"),
            F.expr("count_if(purchase_count > 0) AS unique_buyers"),
        )
    )
