"""Tests that sketches, samples and suggested rules stay within their documented bounds of the exact results."""

import re
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from assaylake.operators import profiling, rule_suggestions, sketches
from assaylake.plans import publishing
from assaylake.queries import profiling as profiling_queries
from assaylake.queries import quality, sales
from assaylake.queries.plain_sql import prepend_shared_ctes
from assaylake.schemas import EVENTS
from assaylake.sources.inputs import read_input
from tests.support import (
    OCTOBER,
    format_event_time,
    event,
    events,
    collect_rows,
    run_sql,
    settings,
)


@pytest.fixture(params=["shop_tables", "odd_tables"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def query_exact_rows(tables_dir: str, sql: str) -> list[tuple]:
    return collect_rows(run_sql(tables_dir, prepend_shared_ctes(sql)))


def test_buyer_estimates_are_within_tolerance_at_every_grain(spark, tables):
    counts_sql = """
        SELECT ['month_category', 'month', 'category', 'total'][grouping(event_month, category_code) + 1],
               coalesce(event_month, 'all'), coalesce(category_code, 'all'), count(*), count(DISTINCT user_id)
        FROM purchases GROUP BY CUBE (event_month, category_code)"""
    expected = {row[:4]: row[4] for row in query_exact_rows(tables, counts_sql)}
    estimated = {
        row[:4]: row[4]
        for row in collect_rows(sales.approx_buyers_rollup(spark, tables))
    }
    assert estimated == pytest.approx(expected, rel=0.03, abs=1)


def test_stored_buyer_sketches_are_compact_mergeable_and_omit_user_ids(spark, lake):
    purchases_df = spark.range(400_000).selectExpr(
        "'purchase' AS event_type",
        f"if(id < 200000, '{format_event_time('10-01')}', '{format_event_time('11-01')}') AS event_time",
        "'toys' AS category_code",
        "1d AS price",
        "id % 300000 AS user_id",
    )
    sketches_df = publishing.publish_buyer_summaries(lake, purchases_df).read()
    assert (
        "user_id" not in sketches_df.columns
        and sketches_df.filter("length(buyers) < 17000").count() == 2
    )
    assert tuple(sketches.merge_buyer_sketches(sketches_df).first()) == (
        400_000,
        pytest.approx(300_000, rel=0.03),
    )


def assert_quantiles(sorted_prices: list[float], row: tuple):
    assert row[2] == len(sorted_prices)
    for quantile, price in zip(sketches.QUANTILES.values(), row[3:]):
        below = bisect_left(sorted_prices, price)
        at_or_below = bisect_right(sorted_prices, price)
        assert below < at_or_below
        assert below <= (quantile + 0.001) * len(sorted_prices) and at_or_below >= (
            quantile - 0.001
        ) * len(sorted_prices)


def test_price_quantiles_are_within_rank_error(spark, tables):
    prices_sql = "SELECT coalesce(category_code, 'unknown'), event_type, list(price ORDER BY price) FROM valid GROUP BY ALL"
    prices_by_group = {row[:2]: row[2] for row in query_exact_rows(tables, prices_sql)}
    for row in collect_rows(profiling_queries.approx_price_quantiles(spark, tables)):
        assert_quantiles(prices_by_group.pop(row[:2]), row)
    assert not prices_by_group


def test_price_quantiles_of_large_group_merge_across_partitions(spark):
    prices_df = spark.range(0, 500_000, 1, 40).selectExpr(
        "'a' AS category_code", "'view' event_type", "id / 100 AS price"
    )
    (row,) = collect_rows(sketches.price_quantiles(prices_df))
    assert_quantiles([cents / 100 for cents in range(500_000)], row)


def assert_heavy_hitters(bronze_df):
    rows = collect_rows(bronze_df, "year", "month", "user_id", "product_id")
    month_totals = Counter(row[:2] for row in rows)
    exact_counts = Counter(
        (*row[:2], *column_value)
        for row in rows
        for column_value in zip(("user_id", "product_id"), row[2:])
    )
    reported = {
        row[:4]: row[4:] for row in collect_rows(sketches.heavy_hitters(bronze_df))
    }
    assert set(reported) >= {
        key
        for key, n in exact_counts.items()
        if key[3] is not None and n > 0.01 * month_totals[key[:2]]
    }
    for key, (estimate, total) in reported.items():
        assert key[3] is not None and total == month_totals[key[:2]]
        assert (
            exact_counts[key] >= 0.005 * total
            and abs(estimate - exact_counts[key]) <= 0.005 * total
        )


def test_heavy_hitters(spark, tables):
    assert_heavy_hitters(read_input(spark, tables, "bronze_events"))


def test_early_heavy_hitters_are_not_evicted_by_many_rare_ids(spark):
    assert_heavy_hitters(
        spark.range(0, 200_000, 1, 3).selectExpr(
            "'2024' AS year",
            "'10' AS month",
            "if(id < 20010, id % 10, id) AS user_id",
            "CASE WHEN id % 2 = 0 THEN NULL WHEN id % 198 = 1 THEN -1 WHEN id % 402 = 3 THEN -2 ELSE id END product_id",
        )
    )


def test_bronze_sample_returns_rows_from_target_month(spark, tables):
    sample_df = profiling_queries.bronze_sample(spark, tables)
    assert sample_df.count() == 10 and set(
        collect_rows(sample_df, "year", "month")
    ) == {("2024", "10")}
    assert sample_df.exceptAll(read_input(spark, tables, "bronze_events")).isEmpty()


def test_review_sample_fills_strata_with_source_rows_and_is_deterministic(
    spark, tables
):
    sample_df = profiling_queries.stratified_review_sample(spark, tables)
    strata = query_exact_rows(
        tables,
        "SELECT year, month, if(is_valid, 'Passed', 'Failed'), count(*) FROM checked GROUP BY ALL",
    )
    assert set(
        collect_rows(sample_df, "year", "month", "dq_result", "stratum_rows", "draw_no")
    ) == {
        (*stratum, draw_no)
        for stratum in strata
        for draw_no in range(1, min(20, stratum[3]) + 1)
    }
    assert (
        sample_df.select(*EVENTS.names)
        .exceptAll(read_input(spark, tables, "bronze_events"))
        .isEmpty()
    )
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "20k",
            "spark.sql.shuffle.partitions": "3",
        },
    ):
        repartitioned_rows = collect_rows(
            profiling_queries.stratified_review_sample(spark, tables)
        )
    other_seed_rows = collect_rows(
        profiling_queries.stratified_review_sample(spark, tables, seed=1)
    )
    assert (
        repr(repartitioned_rows)
        == repr(collect_rows(sample_df))
        != repr(other_seed_rows)
    )


def test_sampling_is_uniform_with_duplicate_rows(spark, tmp_path):
    """The first half of each month consists of duplicates of a single row."""
    rows = [
        event(year=str(year), user_id=max(n, 499))
        for year in range(2000, 2100)
        for n in range(1000)
    ]
    events(spark, *rows).coalesce(1).write.parquet(str(tmp_path / "events"))
    sample_df = profiling.stratified_sample(
        spark.read.parquet(str(tmp_path / "events")), profiling.file_position()
    )
    bucket_fractions = dict(
        collect_rows(
            sample_df.groupBy(F.expr("(user_id + 500) DIV 250")).agg(
                F.expr("count(*) / 2000")
            )
        )
    )
    assert bucket_fractions == pytest.approx({3: 0.5, 4: 0.25, 5: 0.25}, abs=0.04)


def test_suggested_rules_pass_baseline_month_and_catch_later_violations(spark):
    baseline_rows = [
        event(
            event_time=format_event_time("10-05", f"12:{n % 60:02d}:{n // 60:02d}"),
            event_type=("view", "purchase")[n % 2],
            brand=None if n % 9 == 0 else "b" * (n % 30 + 1),
            price=float(n),
            user_session=f"{n * 7919:08x}-a",
        )
        for n in range(120)
    ]
    anomalies = [
        {"event_time": "n/a"},
        {"event_type": "cart"},
        {"event_type": None},
        {"price": 1e6},
        {"brand": " b"},
    ]
    anomalies += [{"user_session": "short"}, {"brand": "b" * 61}, {"brand": None}]
    later_rows = [
        event(**{"month": "11", "user_session": "0000abcd-z", **anomaly})
        for anomaly in anomalies
    ]
    bronze_df = events(
        spark, *baseline_rows, *later_rows, event(month="09", price=-1.0)
    )
    rules = {
        row.rule_label: row
        for row in rule_suggestions.suggest_rules(bronze_df, OCTOBER).collect()
    }
    assert {
        label: (row.failed_rows, row.newly_quarantined)
        for label, row in rules.items()
        if row.failed_rows
    } == {
        "event_time_format": (1, 1),
        "event_type_complete": (1, 0),
        "event_type_allowed": (1, 1),
        "price_at_most": (1, 1),
        "brand_trimmed": (1, 1),
        "brand_length": (1, 1),
        "user_session_format": (1, 1),
    }
    assert "brand_complete" not in rules and rules[
        "event_type_allowed"
    ].allowed_values == ["purchase", "view"]
    assert re.match(
        rules["event_time_format"].pattern.replace(r"\z", "$"),
        format_event_time("12-24"),
    )
    assert (
        rules["price_at_most"].first_failed_month,
        rules["price_at_most"].failed_share,
    ) == ("2024-11", 1 / 8)


def test_candidate_rules_accept_all_baseline_rows(spark, tables):
    october_df = read_input(spark, tables, "bronze_events").filter("month = '10'")
    candidates, _ = rule_suggestions.infer_candidate_rules(october_df)
    violation_counts = october_df.agg(
        *(F.count_if(~candidate.rule.holds()) for candidate in candidates)
    ).first()
    assert candidates and not any(violation_counts)


def test_suggests_standard_rules_from_clean_first_month(spark, shop_tables):
    labels = {
        label
        for (label,) in collect_rows(
            quality.quality_rule_suggestions(spark, shop_tables), "rule_label"
        )
    }
    assert labels >= {
        "user_id_complete",
        "price_at_least",
        "event_type_allowed",
        "event_time_format",
    }
    assert "category_code_complete" not in labels
