"""Operators that split hot keys into buckets match naive per-key reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise
from statistics import median

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from assaylake.operators import baskets, hot_keys, journeys, products
from assaylake.schemas import BIGINT, DOUBLE, build_schema
from assaylake.sources.frames import create_local_df
from tests.support import (
    assert_rows_equal,
    event,
    events,
    get_physical_plan,
    collect_rows,
    settings,
)

keys = st.integers(0, 2)
# Timestamps on both sides of hour and day boundaries, and of the Unix epoch.
seconds = st.sampled_from(
    [hours * 3600 + offset for hours in (-24, 0, 1, 24, 240) for offset in (-1, 0, 1)]
)
keyed_timestamps = st.tuples(keys, seconds)
prices = st.sampled_from([0, 5e-324, 0.5, 1, 1.01, 1.02, 2, 1e308])


def make_bigint_df(spark, rows, *columns):
    return create_local_df(spark, rows, build_schema(**dict.fromkeys(columns, BIGINT)))


def test_skew_join_splits_hot_key_after_aggregation_on_join_key(spark):
    skewed_df = spark.range(0, 200_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, nullif(id, 1)) AS key", "xxhash64(id) AS noise"
    )
    joined_df = hot_keys.skew_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, skew_conf):
        result = joined_df.groupBy("count").agg(F.count("*"), F.max("noise"))
        assert sorted(row[:2] for row in result.collect()) == [
            (1, 133_333),
            (66_667, 66_667),
        ]
    assert "skew=true" in get_physical_plan(result)


@given(
    st.dictionaries(
        st.tuples(keys, st.integers(-20, 20)), st.integers(0, 5), min_size=10
    )
)
def test_running_total(spark, amounts):
    df = make_bigint_df(
        spark,
        [(*key_position, amount) for key_position, amount in amounts.items()],
        "key",
        "place",
        "amount",
    )
    result = hot_keys.add_running_total(
        df, ["key"], ["place"], F.expr("floor(place / 7)"), "amount"
    )
    expected = [
        (
            key,
            position,
            sum(
                amount
                for (other_key, other_pos), amount in amounts.items()
                if other_key == key and other_pos < position
            ),
            sum(
                amount for (other_key, _), amount in amounts.items() if other_key == key
            ),
        )
        for key, position in amounts
    ]
    assert_rows_equal(
        result.select("key", "place", "total_before", "key_total"), expected
    )


@given(
    st.lists(keyed_timestamps, min_size=10),
    st.dictionaries(keyed_timestamps, st.none() | keys, min_size=5),
)
def test_as_of_join(spark, lookups, facts):
    facts_df = make_bigint_df(
        spark,
        [(*key_ts, value) for key_ts, value in facts.items()],
        "key",
        "second",
        "value",
    )
    salted_df = make_bigint_df(
        spark,
        [(*key_ts, i % 3) for i, key_ts in enumerate(lookups)],
        "key",
        "second",
        "salt",
    )
    result = hot_keys.as_of_join(salted_df, facts_df, ["key"], "fact", ["salt"])
    expected = []
    for key, ts in lookups:
        latest_ts = max(
            (
                fact_ts
                for fact_key, fact_ts in facts
                if fact_key == key and fact_ts <= ts
            ),
            default=None,
        )
        expected.append((key, ts, latest_ts, facts.get((key, latest_ts))))
    assert_rows_equal(
        result.selectExpr("key", "second", "fact.second AS seen", "fact.value"),
        expected,
    )


@given(st.lists(st.tuples(keys, seconds, keys), min_size=20))
def test_add_previous_value(spark, rows):
    result = hot_keys.add_previous_value(
        make_bigint_df(spark, rows, "key", "second", "value"), ["key"], "value"
    )
    values_by_key = defaultdict(lambda: [None])
    for key, _, value in sorted(set(rows)):
        values_by_key[key].append(value)
    assert_rows_equal(
        result,
        [
            (key, *pair)
            for key, values in values_by_key.items()
            for pair in pairwise(values)
        ],
    )


@given(st.dictionaries(st.tuples(keys, prices), st.integers(1, 3), min_size=6))
def test_median_prices(spark, price_counts):
    rows = [
        (product, float(price), count)
        for (product, price), count in price_counts.items()
    ]
    result = products.median_prices(
        create_local_df(
            spark, rows, build_schema(product_id=BIGINT, price=DOUBLE, copies=BIGINT)
        )
    )
    halved_prices = defaultdict(list)
    for product, price, count in rows:
        halved_prices[product] += [price / 2] * count if price else []
    assert_rows_equal(
        result,
        [
            (product, 2 * median(values))
            for product, values in halved_prices.items()
            if values
        ],
    )


@pytest.mark.parametrize("within", [0, 3600])
@given(st.lists(keyed_timestamps, min_size=10), st.lists(keyed_timestamps, min_size=10))
def test_match_carts(spark, within, carts, purchases):
    dfs = (
        make_bigint_df(spark, rows, "user_id", "second").selectExpr("*", "1 product_id")
        for rows in (carts, purchases)
    )
    expected = []
    for user, cart_ts in set(carts):
        purchase_times = [
            ts
            for buyer, ts in purchases
            if buyer == user and 0 <= ts - cart_ts <= within
        ]
        expected.append((user, 1, cart_ts, min(purchase_times, default=None)))
    assert_rows_equal(journeys.match_carts(*dfs, within), expected)


@pytest.mark.parametrize("gap", [0, 1, 3600])
@given(st.lists(keyed_timestamps, min_size=20))
def test_visit_sessionization(spark, gap, rows):
    events_df = make_bigint_df(spark, rows, "user_id", "second").selectExpr(
        "*", "'purchase' AS event_type", "2d AS price"
    )
    visits = []
    for user, ts in sorted(rows):
        if visits and visits[-1][0] == user and ts - visits[-1][-1] <= gap:
            visits[-1].append(ts)
        else:
            visits.append([user, ts])
    expected = [
        (user, times[0], times[-1], len(times), len(times), 2.0 * len(times))
        for user, *times in visits
    ]
    assert_rows_equal(
        journeys.merge_visit_fragments(
            journeys.build_visit_fragments(events_df, gap), gap
        ),
        expected,
    )


def make_basket_events(spark, basket_items):
    rows = (
        event(user_session=str(i), product_id=item)
        for i, items in enumerate(basket_items)
        for item in items
    )
    return events(
        spark, *rows, event(user_session=None), event(event_type="view", product_id=999)
    )


@pytest.mark.parametrize(
    ("min_baskets", "large_basket"), [(1, 0), (2, 0), (2, 4), (3, 0), (3, 4), (4, 32)]
)
def test_pair_counts_are_exact_for_any_large_basket_threshold(
    spark, min_baskets, large_basket
):
    rng = random.Random(min_baskets)
    basket_items = [
        rng.choices(range(14), k=rng.choice([1, 2, 3, 6, 12, 25])) for _ in range(25)
    ]
    support = Counter(item for items in basket_items for item in set(items))
    pairs = Counter(
        pair for items in basket_items for pair in combinations(sorted(set(items)), 2)
    )
    assert_rows_equal(
        baskets.products_bought_together(
            make_basket_events(spark, basket_items), min_baskets, large_basket
        ),
        [
            (a, b, n, support[a], support[b], n * 25 / (support[a] * support[b]))
            for (a, b), n in pairs.items()
            if n >= min_baskets
        ],
    )


def test_huge_basket_is_counted_without_exploding_its_pairs(spark):
    """The test would hang if this basket's five billion pairs were enumerated."""
    huge_basket_df = spark.range(100_000).selectExpr(
        "'purchase' AS event_type", "'robot' AS user_session", "id AS product_id"
    )
    single_item_df = huge_basket_df.withColumn(
        "user_session", F.col("product_id").cast("string")
    )
    regular_df = make_basket_events(
        spark, [[]] * 100_000 + [[1, 2, 3], [3, -1]]
    ).select(*huge_basket_df.columns)
    result = baskets.products_bought_together(
        huge_basket_df.union(single_item_df).union(regular_df)
    )
    assert collect_rows(result, "product_a", "product_b", "pair_baskets") == [
        (1, 2, 2),
        (1, 3, 2),
        (2, 3, 2),
    ]


def test_two_large_baskets_are_joined_in_tiles(spark):
    result = baskets.products_bought_together(
        make_basket_events(spark, [range(600), range(100, 701)])
    )
    assert collect_rows(result.groupBy("pair_baskets").count()) == [(2, 500 * 499 // 2)]
