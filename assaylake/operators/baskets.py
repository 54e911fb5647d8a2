"""Market basket analysis: exact counts of product pairs purchased in the same session, for any basket size.

Pair generation is quadratic in basket size, which is too expensive for bot sessions. Each product
therefore defers up to ``min_baskets - 1`` of its largest baskets above the size threshold. Two
products that share ``min_baskets`` baskets still co-occur in the smallest of them, which neither
has deferred, so no qualifying pair is missed. Deferred baskets are then counted by looking up only
the candidate pairs. With ``min_baskets > 1``, a single outlier basket is never expanded into pairs.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assaylake.operators.hot_keys import skew_join
from assaylake.sources.scratch import materialize

LARGE_BASKET_THRESHOLD = 32

# The non-deferred items of a large basket are self-joined in tiles of about this many products.
_TILE_SIZE = 256


def products_bought_together(
    silver: DataFrame,
    min_baskets: int = 2,
    large_basket_threshold: int = LARGE_BASKET_THRESHOLD,
) -> DataFrame:
    """Return the product pairs that co-occur in at least ``min_baskets`` baskets, with their lift.

    ``large_basket_threshold`` only affects performance, not the result.
    """
    if min_baskets < 1:
        raise ValueError("a pair is in at least one basket")
    purchases = silver.filter("event_type = 'purchase' AND user_session IS NOT NULL")
    distinct_items = purchases.selectExpr(
        "user_session AS basket", "product_id"
    ).distinct()
    basket_sizes = distinct_items.groupBy("basket").agg(F.expr("count(*) AS size"))
    items = materialize(skew_join(distinct_items, basket_sizes, ["basket"], "inner"))
    large_basket_items = items.filter(f"size > {large_basket_threshold}")

    size_window = Window.partitionBy("product_id").orderBy(F.desc("size"), "basket")
    deferred_items = large_basket_items.withColumn(
        "place", F.row_number().over(size_window)
    ).filter(f"place < {min_baskets}")
    frequent_products = materialize(
        items.groupBy("product_id")
        .agg(F.expr("count(*) AS baskets"))
        .filter(f"baskets >= {min_baskets}")
        .join(
            deferred_items.groupBy("product_id").agg(
                F.expr("collect_list(basket) AS aside")
            ),
            "product_id",
            "left",
        )
        .withColumn("aside", F.expr("coalesce(aside, array())"))
    )
    items_to_pair = (
        items.filter("size > 1")
        .join(frequent_products, "product_id")
        .filter("NOT array_contains(aside, basket)")
    )
    candidates = (
        _count_pairs(items_to_pair)
        .join(frequent_products.toDF("product_a", "baskets_a", "aside_a"), "product_a")
        .join(frequent_products.toDF("product_b", "baskets_b", "aside_b"), "product_b")
        .filter(
            f"listed_baskets + size(array_union(aside_a, aside_b)) >= {min_baskets}"
        )
    )
    total_baskets = items.select(F.expr("count(DISTINCT basket)")).scalar()
    return (
        _add_large_basket_counts(candidates, large_basket_items)
        .filter(f"pair_baskets >= {min_baskets}")
        .withColumn(
            "lift",
            F.col("pair_baskets").cast("double")
            * total_baskets
            / F.expr("1d * baskets_a * baskets_b"),
        )
    )


def _count_pairs(items: DataFrame) -> DataFrame:
    tile_count_sql = f"(size DIV {_TILE_SIZE} + 1)"
    left = items.selectExpr(
        "basket",
        "product_id AS product_a",
        f"explode(sequence(0, {tile_count_sql} - 1)) AS tile",
    )
    right = items.selectExpr(
        "basket",
        "product_id AS product_b",
        f"pmod(xxhash64(product_id), {tile_count_sql}) AS tile",
    )
    pairs = left.join(right, ["basket", "tile"]).filter("product_a < product_b")
    return pairs.groupBy("product_a", "product_b").agg(
        F.expr("count(*) AS listed_baskets")
    )


def _add_large_basket_counts(
    candidates: DataFrame, large_basket_items: DataFrame
) -> DataFrame:
    """Add to each pair's count the baskets deferred by either product that also contain the other."""
    lookup_keys_sql = """inline_outer(concat(
        transform(aside_a, basket -> struct(basket, product_b AS product_id)),
        transform(array_except(aside_b, aside_a), basket -> struct(basket, product_a AS product_id))))"""
    pair_columns = [
        "product_a",
        "product_b",
        "baskets_a",
        "baskets_b",
        "listed_baskets",
    ]
    return (
        candidates.selectExpr(*pair_columns, lookup_keys_sql)
        .join(large_basket_items, ["basket", "product_id"], "left")
        .groupBy(*pair_columns)
        .agg(F.expr("listed_baskets + count(size) AS pair_baskets"))
        .select("product_a", "product_b", "pair_baskets", "baskets_a", "baskets_b")
    )
