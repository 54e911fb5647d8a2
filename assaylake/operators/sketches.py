"""Approximate aggregations using mergeable, bounded-size sketches, where exact ones would shuffle every row."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.functions.columns import quoted, text_literal
from assaylake.functions.events import category_or_unknown
from assaylake.functions.months import format_year_month
from assaylake.schemas import PARTITION_COLUMNS, GOLD_KEY

# 2**14 registers take at most 16 KB, and have a standard error of 0.8%.
BUYER_SKETCH_BITS = 14

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def buyer_summaries(purchases: DataFrame) -> DataFrame:
    """Build a purchase count and a HyperLogLog sketch of buyers per day and category. No user ids are stored."""
    return purchases.groupBy(*GOLD_KEY).agg(
        F.expr("count(*) AS purchase_count"),
        F.hll_sketch_agg("user_id", BUYER_SKETCH_BITS).alias("buyers"),
    )


def merge_buyer_sketches(
    sketches: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Merge any subset of the daily sketches into purchase counts and approximate distinct buyers per group."""
    return sketches.groupBy(*group_by).agg(
        F.expr("sum(purchase_count) AS purchase_count"),
        F.expr("hll_sketch_estimate(hll_union_agg(buyers)) AS approx_buyers"),
    )


def buyers_rollup(sketches: DataFrame) -> DataFrame:
    """Aggregate purchases and approximate buyers at four grains: month and category, month, category, and total."""
    monthly_sketches = sketches.groupBy(
        format_year_month("event_date").alias("event_month"), "category_code"
    ).agg(
        F.expr("sum(purchase_count) AS purchase_count"),
        F.expr("hll_union_agg(buyers) AS buyers"),
    )
    grains = """stack(4, 'month_category', event_month, category_code,
                         'month', event_month, 'all',
                         'category', 'all', category_code,
                         'total', 'all', 'all') AS (grain, event_month, category_code)"""
    stacked = monthly_sketches.selectExpr(grains, "purchase_count", "buyers")
    return merge_buyer_sketches(stacked, ["grain", "event_month", "category_code"])


def price_quantiles(silver: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of price per category and event type.

    Each result is an observed price whose rank is off by at most ``rank_error`` times the group's row count.
    """
    # Merging many partial sketches can increase the error, so use a much higher accuracy than the bound requires.
    percentiles = F.percentile_approx(
        "price", list(QUANTILES.values()), math.ceil(10 / rank_error)
    )
    return (
        silver.groupBy(category_or_unknown().alias("category_code"), "event_type")
        .agg(F.expr("count(*) AS event_count"), percentiles.alias("prices"))
        .selectExpr(
            "category_code",
            "event_type",
            "event_count",
            *(f"prices[{index}] AS {name}" for index, name in enumerate(QUANTILES)),
        )
    )


def heavy_hitters(
    events: DataFrame,
    columns: Sequence[str] = ("user_id", "product_id"),
    share: float = 0.01,
) -> DataFrame:
    """Return every id that accounts for more than ``share`` of a month's rows, and none below ``share / 2``.

    A frequent-items sketch with m counters is off by at most 3.5 / m of the rows, regardless of row order.
    With m = 32 / ``share`` the error is below ``share / 8``, so a threshold of 0.75 * ``share``
    satisfies both guarantees. Only the sketches are shuffled.
    """
    max_items_tracked = math.ceil(32 / share)
    k = math.ceil(2 / share)
    top_k_entries = ", ".join(
        f"{text_literal(name)}, approx_top_k({quoted(name)}, {k}, {max_items_tracked})"
        for name in columns
    )
    return (
        events.groupBy(*PARTITION_COLUMNS)
        .agg(F.expr("count(*) AS folder_rows"), F.expr(f"map({top_k_entries}) AS tops"))
        .selectExpr(
            *PARTITION_COLUMNS, "folder_rows", "explode(tops) AS (column_name, top)"
        )
        .selectExpr(
            *PARTITION_COLUMNS,
            "column_name",
            "inline(top) AS (id_value, approx_rows)",
            "folder_rows",
        )
        .filter(
            F.col("id_value").isNotNull()
            & (F.col("approx_rows") > 0.75 * share * F.col("folder_rows"))
        )
    )
