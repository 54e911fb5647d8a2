"""Customer journey analysis: funnels, abandoned carts, sessionization and cart-to-purchase matching."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assaylake.functions.columns import with_non_null_column
from assaylake.functions.events import event_epoch_seconds, time_bucket, total, utc_date
from assaylake.operators.hot_keys import skew_join

# Grouping key for the events of one product within one session.
SESSION_PRODUCT_KEY = ["user_session", "product_id"]


def add_epoch_seconds(events: DataFrame) -> DataFrame:
    """Add the event time in Unix epoch seconds as ``second``, dropping events without a valid timestamp."""
    return with_non_null_column(events, "second", event_epoch_seconds())


def conversion_funnel(silver: DataFrame) -> DataFrame:
    """Compute the view-to-cart-to-purchase funnel of session-product pairs, by date of first view.

    A pair counts as purchased if and only if it has a cart event between its first view and its last
    purchase, so two aggregations and an EXISTS subquery avoid sorting each pair's events.
    """
    events = add_epoch_seconds(
        silver.filter("user_session IS NOT NULL AND event_type <> 'remove_from_cart'")
    )
    session_products = (
        events.groupBy(
            F.expr("user_session AS trail_session"),
            F.expr("product_id AS trail_product"),
        )
        .agg(
            F.expr("min(second) FILTER (WHERE event_type = 'view') AS first_view"),
            F.expr("max(second) FILTER (WHERE event_type = 'cart') AS last_cart"),
            F.expr(
                "max(second) FILTER (WHERE event_type = 'purchase') AS last_purchase"
            ),
        )
        .filter("first_view IS NOT NULL")
    )
    carts = (
        events.filter("event_type = 'cart'")
        .select(*SESSION_PRODUCT_KEY, "second")
        .distinct()
    )
    converted_carts = carts.filter(
        (F.col("user_session") == F.col("trail_session").outer())
        & (F.col("product_id") == F.col("trail_product").outer())
        & F.col("second").between(
            F.col("first_view").outer(), F.col("last_purchase").outer()
        )
    )
    return (
        session_products.withColumn("is_purchased", converted_carts.exists())
        .groupBy(utc_date("first_view").alias("view_date"))
        .agg(
            F.expr("count(*) AS viewed"),
            F.expr("count_if(last_cart >= first_view) AS carted"),
            F.expr("count_if(is_purchased) AS purchased"),
        )
        .selectExpr(
            "*",
            "carted / viewed AS cart_rate",
            "try_divide(purchased, carted) AS purchase_rate",
        )
    )


def abandoned_carts(silver: DataFrame) -> DataFrame:
    """Return the session-product pairs whose latest cart event was not followed by a purchase or removal.

    ``bought_later`` flags whether the user later bought the product outside that session. Ties between
    cart events in the same second are broken by highest price, then by smallest user id.
    """
    events = add_epoch_seconds(silver.filter("event_type <> 'view'"))
    abandoned = (
        events.filter("user_session IS NOT NULL")
        .groupBy(*SESSION_PRODUCT_KEY)
        .agg(
            F.expr(
                "max(struct(second, price, ~user_id AS rank, user_id)) FILTER (WHERE event_type = 'cart') AS cart"
            ),
            F.expr("max(second) FILTER (WHERE event_type <> 'cart') AS closed"),
        )
        .filter("cart IS NOT NULL AND (closed IS NULL OR closed < cart.second)")
        .select(*SESSION_PRODUCT_KEY, "cart.second", "cart.user_id", "cart.price")
    )
    last_purchases = (
        events.filter("event_type = 'purchase'")
        .groupBy("user_id", "product_id")
        .agg(F.expr("max(second) AS bought"))
    )
    return skew_join(abandoned, last_purchases, ["user_id", "product_id"]).selectExpr(
        *SESSION_PRODUCT_KEY,
        "timestamp_seconds(second) AS carted_at",
        "user_id",
        "price",
        "coalesce(bought >= second, false) AS bought_later",
    )


def build_visit_fragments(events: DataFrame, gap_seconds: int) -> DataFrame:
    """Pre-aggregate timestamped events into visit fragments, one per user and time bucket.

    A bucket is too short to contain an inactivity gap longer than ``gap_seconds``. Even a very active
    user has at most one fragment per bucket.
    """
    return (
        events.groupBy("user_id", time_bucket("second", gap_seconds + 1).alias("slot"))
        .agg(
            F.expr("min(second) AS first_second"),
            F.expr("max(second) AS last_second"),
            F.expr("count(*) AS event_count"),
            F.expr("count_if(event_type = 'purchase') AS purchase_count"),
            total("price", "event_type = 'purchase'").alias("revenue"),
        )
        .drop("slot")
    )


def merge_visit_fragments(fragments: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge each user's fragments that overlap or are at most ``gap_seconds`` apart.

    Complete visits are also valid input fragments.
    """
    user_window = Window.partitionBy("user_id").orderBy("first_second")
    previous_max_end = F.max("last_second").over(
        user_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    is_new_visit = F.coalesce(
        F.col("first_second") - previous_max_end > gap_seconds, F.lit(True)
    )
    return (
        fragments.withColumn("opens_visit", is_new_visit)
        .withColumn(
            "visit",
            F.max(F.expr("if(opens_visit, first_second, NULL)")).over(user_window),
        )
        .groupBy("user_id", F.expr("visit AS first_second"))
        .agg(
            F.expr("max(last_second) AS last_second"),
            *(
                F.expr(f"sum({name}) AS {name}")
                for name in ("event_count", "purchase_count", "revenue")
            ),
        )
    )


def match_carts(
    carts: DataFrame, purchases: DataFrame, max_delay_seconds: int
) -> DataFrame:
    """Match each distinct cart event to the first purchase up to ``max_delay_seconds`` later.

    Both DataFrames have ``user_id``, ``product_id`` and ``second``. The purchase time is added as
    ``bought``. Time buckets are longer than ``max_delay_seconds``, and each purchase is replicated
    into its own bucket and the previous one. A window therefore spans at most two buckets of
    distinct seconds, which avoids joining each cart to every purchase.
    """
    keys = ["user_id", "product_id"]
    bucket = time_bucket("second", max_delay_seconds + 1)
    cart_rows = carts.select(
        *keys, "second", bucket.alias("slot"), F.lit(True).alias("is_cart")
    )
    purchase_rows = purchases.select(
        *keys,
        "second",
        F.explode(F.array(bucket, bucket - 1)).alias("slot"),
        F.lit(False),
    )
    lookahead_window = Window.partitionBy(*keys, "slot").orderBy(F.desc("second"))
    return (
        cart_rows.union(purchase_rows)
        .distinct()
        .withColumn(
            "bought", F.min(F.expr("if(is_cart, NULL, second)")).over(lookahead_window)
        )
        .filter("is_cart")
        .selectExpr(
            *keys,
            "second",
            f"if(bought - second <= {max_delay_seconds}, bought, NULL) AS bought",
        )
    )
