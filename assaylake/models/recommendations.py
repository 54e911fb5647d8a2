"""Product recommendations based on each user's interaction history.

Products are ranked by distinct users, both per category and globally; the ``shelf`` column identifies
the ranking. A product's score is the maximum of three signals: its global popularity share, its
category popularity share times the user's affinity for that category, and the user's previous
interactions with it. The exact top-k is computed without a user-product cross join, by reading
each ranking only to the depth that can affect the result.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assaylake.functions.events import event_date
from assaylake.operators.hot_keys import add_running_total
from assaylake.sources.scratch import materialize

# Relative to category affinity, where each product a user interacted with adds a weight of 1.
GLOBAL_WEIGHT = 12.0
REVISIT_WEIGHT = 0.3

# A shared account may have bought most of the catalogue. Split its rank ranges across tasks to avoid skew.
PLACES_PER_BLOCK = 1_000

_GLOBAL_CATEGORY = "*"
_TIE_GROUPS = 64


def recommend_products(silver: DataFrame, cutoff: date, size: int = 10) -> DataFrame:
    """Return each user's top ``size`` unpurchased products, using only events before ``cutoff``."""
    interactions = materialize(
        silver.filter(event_date() < F.lit(cutoff))
        .groupBy("user_id", "product_id")
        .agg(
            F.expr("count(*) AS events"),
            F.expr("bool_or(event_type = 'purchase') AS bought"),
            F.expr("min(category_code) AS category_code"),
        )
    )
    products = materialize(
        interactions.groupBy("product_id").agg(
            F.expr("count(*) AS shoppers"),
            F.expr("concat('category ', min(category_code)) AS shelf"),
        )
    )
    revisits = interactions.selectExpr(
        "user_id", "product_id", f"{REVISIT_WEIGHT}d * sqrt(events) AS score", "bought"
    )
    rank_window = Window.partitionBy("user_id").orderBy(F.desc("score"), "product_id")
    return (
        _generate_candidates(
            _compute_user_affinities(interactions, products, size),
            materialize(_rank_products_by_category(products)),
        )
        .withColumn("bought", F.lit(False))
        .unionByName(revisits)
        .groupBy("user_id", "product_id")
        .agg(F.expr("max(score) AS score"), F.expr("bool_or(bought) AS bought"))
        .filter("NOT bought")
        .select(
            "user_id",
            F.row_number().over(rank_window).alias("rec_rank"),
            "product_id",
            "score",
        )
        .filter(F.col("rec_rank") <= size)
    )


def _explode_categories(rows: DataFrame) -> DataFrame:
    return rows.withColumn(
        "shelf", F.expr(f"explode(array('{_GLOBAL_CATEGORY}', shelf))")
    ).filter("shelf IS NOT NULL")


def _rank_products_by_category(products: DataFrame) -> DataFrame:
    """Return each product's 1-based rank (``place``) and popularity ``share``, per category and globally."""
    category_products = _explode_categories(products).withColumn("one", F.lit(1))
    sort_bucket = F.expr(
        f"pmod(xxhash64(product_id), {_TIE_GROUPS}) - shoppers * {_TIE_GROUPS}"
    )
    totals = category_products.groupBy("shelf").agg(
        F.expr("sum(shoppers) AS shelf_shoppers")
    )
    return (
        add_running_total(
            category_products, ["shelf"], ["product_id"], sort_bucket, "one"
        )
        .join(totals, "shelf")
        .selectExpr(
            "shelf",
            "total_before + 1 AS place",
            "product_id",
            "shoppers / shelf_shoppers AS share",
        )
    )


def _compute_user_affinities(
    interactions: DataFrame, products: DataFrame, size: int
) -> DataFrame:
    """Return each user's ``weight`` per category and the rank ``depth`` that covers ``size`` unpurchased products."""
    return (
        _explode_categories(interactions.join(products, "product_id"))
        .groupBy("user_id", "shelf")
        .agg(
            F.expr(
                f"if(shelf = '{_GLOBAL_CATEGORY}', {GLOBAL_WEIGHT}d, count(*)) AS weight"
            ),
            F.expr(f"{size} + count_if(bought) AS depth"),
        )
    )


def _generate_candidates(affinities: DataFrame, rankings: DataFrame) -> DataFrame:
    """Return scored candidate products per user, pruning those that cannot reach the top-k.

    Any single ranking read to ``depth`` yields k unpurchased products, so the user's highest score
    at ``depth`` is a lower bound for the top-k.
    """
    shares_at_depth = rankings.selectExpr(
        "shelf", "place AS depth", "share AS last_share"
    )
    score_threshold = F.max(F.expr("weight * coalesce(last_share, 0)")).over(
        Window.partitionBy("user_id")
    )
    return (
        affinities.join(shares_at_depth, ["shelf", "depth"], "left")
        .withColumn("bar", score_threshold)
        .withColumn(
            "first_place", F.expr(f"explode(sequence(1L, depth, {PLACES_PER_BLOCK}L))")
        )
        .repartition("user_id", "shelf", "first_place")
        .withColumn(
            "last_place", F.expr(f"least(first_place + {PLACES_PER_BLOCK - 1}, depth)")
        )
        .withColumn("place", F.expr("explode(sequence(first_place, last_place))"))
        .join(rankings, ["shelf", "place"])
        .filter("weight * share >= bar")
        .selectExpr("user_id", "product_id", "weight * share AS score")
    )
