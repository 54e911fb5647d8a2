"""Evaluate the models on held-out events and check them for data leakage."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta, timezone

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from assaylake.models import (
    conversion,
    departments,
    forecast,
    recommendations,
    segments,
)
from assaylake.operators.revenue import dated_purchases
from assaylake.operators.rules import valid_rows
from assaylake.queries import models
from assaylake.queries.plain_sql import prepend_shared_ctes
from assaylake.sources.inputs import read_input
from tests.support import (
    assert_rows_equal,
    format_event_time,
    event,
    events,
    collect_rows,
    run_sql,
    settings,
)

NEW_YEAR = datetime(2025, 1, 1, tzinfo=timezone.utc)


def collect_sql_rows(tables_dir: str, statement: str) -> list[tuple]:
    return collect_rows(run_sql(tables_dir, prepend_shared_ctes(statement)))


@pytest.fixture(scope="module")
def large_tables(data_dir) -> str:
    return str(data_dir / "sf0.1")


def test_forecast_beats_four_week_mean_baseline(spark, large_tables):
    result = collect_rows(models.daily_revenue_forecast(spark, large_tables))
    revenue_sql = "SELECT split_part(category_code, '.', 1), event_date, sum(price) FROM purchases GROUP BY ALL"
    actuals = {
        (department, day): revenue
        for department, day, revenue in collect_sql_rows(large_tables, revenue_sql)
    }
    start = date(2025, 1, 18)
    train_departments = {department for department, day in actuals if day < start}
    days = [start + timedelta(days=offset) for offset in range(14)]
    assert_rows_equal(
        [(department, day, actual) for department, day, _, actual in result],
        [
            (department, day, actuals.get((department, day), 0.0))
            for department in train_departments
            for day in days
        ],
    )
    baseline = {
        name: sum(
            actuals.get((name, start - timedelta(days=n)), 0) for n in range(1, 29)
        )
        / 28
        for name in train_departments
    }
    abs_error = sum(abs(predicted - actual) for _, _, predicted, actual in result)
    assert abs_error < 0.95 * sum(
        abs(baseline[department] - actual) for department, _, _, actual in result
    )


def test_forecast_captures_weekly_seasonality_and_ignores_outliers_and_future_data(
    spark,
):
    history_start = date(2024, 9, 2)
    start = date(2024, 10, 28)
    days = [history_start + timedelta(days=offset) for offset in range(70)]
    regular_rows = [
        event(event_time=str(day))
        for day in days
        for _ in range(3 if day.weekday() == 5 else 1)
    ]
    noisy_rows = [
        *regular_rows,
        event(event_time="2024-10-20", price=1e6),
        *[event(event_time="2024-10-29")] * 50,
    ]
    result = forecast.forecast_revenue(
        dated_purchases(events(spark, *noisy_rows)), start
    )
    assert_rows_equal(
        result.select("forecast_date", "forecast_revenue"),
        [(day, 30.0 if day.weekday() == 5 else 10.0) for day in days[56:]],
    )


def test_forecast_is_positive_for_department_with_only_old_purchases(spark):
    recent_rows = [
        event(event_time=format_event_time(f"10-{day:02d}")) for day in range(1, 28)
    ]
    purchases_df = dated_purchases(
        events(
            spark,
            *recent_rows,
            event(event_time=format_event_time("01-05"), category_code="old"),
        )
    )
    result = forecast.forecast_revenue(purchases_df, date(2024, 10, 28))
    assert result.filter("department = 'old' AND forecast_revenue > 0").count() == 14


def test_forecast_beats_baseline_by_15_percent_on_100k_purchases(spark):
    """Purchases are sampled independently, with weekly seasonality, a slow upward trend, skewed prices and a few outliers."""
    rng = np.random.default_rng(0)
    start = date(2025, 1, 18)
    day_offsets = np.arange(-112, 14)
    rates = (1 + day_offsets / 500) * np.array([1.3, 1.25, 0.9, 0.85, 0.85, 0.9, 0.95])[
        day_offsets % 7
    ]
    day = rng.choice(day_offsets, 120_000, p=rates / rates.sum())
    category = rng.geometric(0.25, len(day)).clip(max=14)
    price = rng.lognormal(3 + category % 3, 0.8) * np.where(
        rng.random(len(day)) < 0.0005, 100, 1
    )
    purchases = pa.table(
        {
            "category_code": category.astype(str),
            "event_date": np.datetime64(start) + day,
            "price": price,
        }
    )
    result = collect_rows(
        forecast.forecast_revenue(spark.createDataFrame(purchases), start)
    )
    baseline = {
        str(code): price[(category == code) & (day >= -28) & (day < 0)].sum() / 28
        for code in range(1, 15)
    }
    abs_error = sum(abs(predicted - actual) for _, _, predicted, actual in result)
    assert (day < 0).sum() >= 100_000
    assert abs_error <= 0.85 * sum(
        abs(baseline[department] - actual) for department, _, _, actual in result
    )


def test_forecast_is_finite_on_sparse_history(spark, odd_tables):
    predicted = [
        value
        for (value,) in collect_rows(
            models.daily_revenue_forecast(spark, odd_tables), "forecast_revenue"
        )
    ]
    assert predicted and all(math.isfinite(value) and value >= 0 for value in predicted)


KNOWN_DEPARTMENTS_SQL = """
SELECT product_id, first(department ORDER BY department IS NULL, events DESC, department)
FROM (SELECT product_id, if(category_code IN ('', 'unknown'), NULL, split_part(category_code, '.', 1)) AS department,
             count(*) AS events
      FROM valid GROUP BY ALL)
GROUP BY product_id
"""


@pytest.mark.parametrize("tables", ["shop_tables", "odd_tables"])
def test_imputation_covers_held_out_and_unlabeled_products(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    labels = dict(collect_sql_rows(tables_dir, KNOWN_DEPARTMENTS_SQL))
    result = collect_rows(models.category_imputation_model(spark, tables_dir))
    train_labels = Counter(
        label for product, label in labels.items() if label is not None and product % 5
    )
    assert_rows_equal(
        [row[:2] for row in result],
        [row for row in labels.items() if row[1] is None or row[0] % 5 == 0],
    )
    assert all(
        predicted in train_labels and 0 <= confidence <= 1
        for _, _, predicted, confidence in result
    )
    if tables == "shop_tables":
        held_out = [
            (actual, predicted)
            for _, actual, predicted, _ in result
            if actual is not None
        ]
        assert sum(actual == predicted for actual, predicted in held_out) > 0.75 * len(
            held_out
        )


def test_imputation_does_not_leak_held_out_labels(spark, shop_tables):
    silver_df = valid_rows(read_input(spark, shop_tables, "bronze_events"))
    relabeled_df = silver_df.withColumn(
        "category_code", F.expr("if(product_id % 5 = 0, 'leak.x', category_code)")
    )
    expected_df, actual_df = (
        departments.impute_departments(df).drop("known_department")
        for df in (silver_df, relabeled_df)
    )
    assert_rows_equal(actual_df, collect_rows(expected_df))


def test_imputation_without_training_data_predicts_null(spark):
    silver_df = events(
        spark, event(product_id=5), event(product_id=6, category_code=None)
    )
    assert_rows_equal(
        departments.impute_departments(silver_df),
        [(5, "toys", None, 0.0), (6, None, None, 0.0)],
    )


CARTS_SQL = """
SELECT user_session, product_id, min(instant) FILTER (event_type = 'cart') AS carted_at,
       coalesce(max(instant) FILTER (event_type = 'purchase') >= carted_at, false)
FROM timed WHERE user_session IS NOT NULL GROUP BY user_session, product_id HAVING carted_at >= '2025-01-01'
"""


def area_under_curve(labels: np.ndarray, scores: np.ndarray) -> float:
    score_diffs = scores[labels][:, None] - scores[~labels][None, :]
    return float((score_diffs > 0).mean() + (score_diffs == 0).mean() / 2)


@pytest.mark.parametrize(
    ("tables", "least"),
    [("large_tables", 0.68), ("shop_tables", 0.62), ("odd_tables", 0)],
)
def test_conversion_meets_minimum_auc_on_held_out_carts(spark, request, tables, least):
    tables_dir = request.getfixturevalue(tables)
    result = collect_rows(models.cart_conversion_model(spark, tables_dir))
    assert_rows_equal(
        [row[:4] for row in result], collect_sql_rows(tables_dir, CARTS_SQL)
    )
    scores = np.array([row[4] for row in result])
    assert ((scores >= 0) & (scores <= 1)).all()
    assert area_under_curve(np.array([row[3] for row in result]), scores) >= least


def test_conversion_does_not_leak_future_events(spark, shop_tables):
    silver_df = valid_rows(read_input(spark, shop_tables, "bronze_events"))
    full_result = {
        row[:2]: row
        for row in collect_rows(conversion.predict_cart_conversion(silver_df, NEW_YEAR))
    }
    cutoff = next(
        row[2]
        for row in sorted(full_result.values(), key=lambda row: row[2])[200:]
        if row[3]
    )
    cutoff_str = f"{cutoff} UTC"
    truncated_df = silver_df.filter(
        f"event_time < '{cutoff_str}' OR event_time = '{cutoff_str}' AND event_type <> 'purchase'"
    )
    truncated_result = collect_rows(
        conversion.predict_cart_conversion(truncated_df, NEW_YEAR)
    )
    assert len(truncated_result) > 200
    assert [row[4] for row in truncated_result] == pytest.approx(
        [full_result[row[:2]][4] for row in truncated_result], abs=1e-6
    )


def test_conversion_without_training_data_predicts_50_percent(spark):
    silver_df = events(
        spark,
        event(
            event_type="cart", event_time="2025-01-01 00:00:00 UTC", category_code=None
        ),
    )
    assert_rows_equal(
        conversion.predict_cart_conversion(silver_df, NEW_YEAR).select(
            "purchased", "probability"
        ),
        [(False, 0.5)],
    )


@pytest.mark.parametrize("tables", ["shop_tables", "odd_tables"])
def test_recommendations_are_complete_and_beat_popularity_baseline(
    spark, request, tables
):
    tables_dir = request.getfixturevalue(tables)
    pairs_sql = "SELECT user_id, product_id, event_date < '2025-01-01', bool_or(event_type = 'purchase') FROM valid"
    users_by_product = defaultdict(set)
    purchases_by_user = defaultdict(set)
    held_out_by_user = defaultdict(set)
    for user, product, is_training, purchased in collect_sql_rows(
        tables_dir, f"{pairs_sql} WHERE event_date IS NOT NULL GROUP BY ALL"
    ):
        if not is_training:
            held_out_by_user[user].add(product)
            continue
        users_by_product[product].add(user)
        purchases_by_user[user].update([product] if purchased else [])
    user_recs = defaultdict(list)
    for user, rank, product, score in sorted(
        collect_rows(models.product_recommendations(spark, tables_dir))
    ):
        assert (
            rank == len(user_recs[user]) + 1
            and math.isfinite(score)
            and all(score <= prev for _, prev in user_recs[user])
        )
        user_recs[user].append((product, score))
    popular = sorted(
        users_by_product, key=lambda product: (-len(users_by_product[product]), product)
    )
    hits = baseline_hits = 0
    for user, purchases in purchases_by_user.items():
        eligible = [product for product in popular if product not in purchases]
        recommended = dict(user_recs.pop(user, []))
        assert len(recommended) == min(10, len(eligible)) and set(recommended) <= set(
            eligible
        )
        hits += bool(held_out_by_user[user] & set(recommended))
        baseline_hits += bool(held_out_by_user[user] & set(eligible[:10]))
    assert not user_recs
    assert hits >= (1.3 if tables == "shop_tables" else 1) * baseline_hits


def test_recommendations_match_brute_force_top_k(spark):
    rng = random.Random(0)
    products = rng.choices(range(60), weights=[1 / (1 + n) for n in range(60)], k=500)
    interactions = [
        (rng.choice([0, 0, *range(30)]), product, rng.random() < 0.3)
        for product in products
    ]
    category = {
        product: [None, "a", "a", "b", "*"][product % 5] for product in products
    }
    rows = (
        event(
            user_id=user,
            product_id=item,
            category_code=category[item],
            event_type="purchase" if purchased else "view",
        )
        for user, item, purchased in interactions
    )
    result = recommendations.recommend_products(
        events(spark, *rows), date(2025, 1, 1), size=4
    )
    pair_counts = Counter(interaction[:2] for interaction in interactions)
    item_popularity = Counter(item for _, item in pair_counts)
    category_totals = Counter(category[item] for _, item in pair_counts)
    category_affinity = Counter(
        (user, category[item]) for user, item in pair_counts if category[item]
    )

    def compute_score(user: int, item: int) -> float:
        return max(
            recommendations.GLOBAL_WEIGHT * item_popularity[item] / len(pair_counts),
            category_affinity[user, category[item]]
            * item_popularity[item]
            / category_totals[category[item]],
            recommendations.REVISIT_WEIGHT * math.sqrt(pair_counts[user, item]),
        )

    expected = []
    for user in {user for user, _ in pair_counts}:
        scores = sorted(
            (
                compute_score(user, item)
                for item in item_popularity
                if (user, item, True) not in interactions
            ),
            reverse=True,
        )
        expected += [
            (user, rank, score) for rank, score in enumerate(scores[:4], start=1)
        ]
    assert_rows_equal(result.select("user_id", "rec_rank", "score"), expected)


def test_recommends_remaining_products_to_user_who_bought_most_of_catalog(spark):
    purchases = [event(user_id=1, product_id=product) for product in range(40)]
    views = [
        event(user_id=2, product_id=product, event_type="view", category_code=None)
        for product in range(43)
    ]
    future_rows = [
        event(user_id=3, product_id=99, event_time=format_event_time("12-01"))
    ]
    result = recommendations.recommend_products(
        events(spark, *purchases, *views, *future_rows), date(2024, 12, 1)
    )
    assert collect_rows(result.filter("user_id <> 2"), "user_id", "product_id") == [
        (1, 40),
        (1, 41),
        (1, 42),
    ]


def test_segments_are_tight_clusters(spark, shop_tables):
    result = collect_rows(models.buyer_segments(spark, shop_tables))
    rfm_sql = "SELECT user_id, max(max(event_date)) OVER () - max(event_date), count(*), sum(price) FROM purchases"
    assert_rows_equal(
        [row[:4] for row in result],
        collect_sql_rows(shop_tables, f"{rfm_sql} GROUP BY user_id"),
    )
    features = np.array(
        [
            (recency, math.log(count), math.log1p(revenue))
            for _, recency, count, revenue, _ in result
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = np.array([row[4] for row in result])
    assert set(labels) == set(range(5))
    centroids = np.array(
        [features[labels == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None, :] - centroids[None, :, :]) ** 2).sum(
        axis=2
    )
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.98
    assert (
        squared_distances[np.arange(len(features)), labels].sum()
        <= 0.35 * (features**2).sum()
    )


def test_identical_buyers_share_a_segment_even_with_zero_variance(spark):
    identical_rows = [event(user_id=user, price=0.1) for user in range(7)]
    assert {
        row[-1]
        for row in collect_rows(
            segments.segment_buyers(dated_purchases(events(spark, *identical_rows)))
        )
    } == {0}
    result = segments.segment_buyers(
        dated_purchases(events(spark, *identical_rows, event(user_id=9, price=500.0)))
    )
    assert collect_rows(result, "user_id", "segment_no") == [
        *((user, 1) for user in range(7)),
        (9, 0),
    ]


def test_candidates_for_heavy_buyer_are_spread_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "PLACES_PER_BLOCK", 10)
    affinity_df = spark.range(1).selectExpr(
        "0L AS user_id", "'*' AS shelf", "1d AS weight", "200L AS depth"
    )
    rankings_df = spark.range(1, 301).selectExpr(
        "'*' AS shelf", "id AS place", "id AS product_id", "1 / id AS share"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        rows = collect_rows(
            recommendations._generate_candidates(affinity_df, rankings_df).select(
                "product_id", F.spark_partition_id()
            )
        )
    assert (
        sorted(product for product, _ in rows) == list(range(1, 201))
        and len({partition_id for _, partition_id in rows}) > 4
    )
