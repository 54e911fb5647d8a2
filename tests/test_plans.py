"""Tests for the physical plan properties that the jobs need in order to scale."""

import re

import pytest
from pyspark.sql import functions as F

from assaylake.functions.tokens import hmac_sha256
from assaylake.operators import profiling, quality, reports, revenue
from assaylake.operators.journeys import add_epoch_seconds
from assaylake.operators.rules import valid_rows
from assaylake.queries.directory import discover_queries
from assaylake.queries.plain_sql import load_reference_sql
from assaylake.sources.inputs import read_input
from tests import awkward_tables
from tests.support import (
    OCTOBER,
    assert_matches_sql,
    event,
    events,
    get_physical_plan,
    settings,
)

LAZY_QUERIES = [
    "row_outcomes",
    "column_profile",
    "monthly_mix_drift",
    "daily_health_alerts",
    "duplicate_event_impact",
    "redelivery_diff",
    "configured_rule_outcomes",
    "category_tree_revenue",
    "rolling_revenue_and_buyers",
    "brand_month_over_month",
    "top_categories_per_day",
    "product_price_history",
    "unknown_category_backfill",
    "conversion_funnel",
    "abandoned_carts",
    "products_bought_together",
    "access_audit",
    "unused_grants",
    "role_layer_exposure",
]


@pytest.fixture(autouse=True)
def whole_plans(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_plan_has_no_python_udf_cross_join_or_forced_broadcast(spark, odd_tables, name):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(discover_queries()[name](spark, odd_tables))
    assert not re.search("Python|InPandas|InArrow|Cartesian|Broadcast", plan)


def test_daily_revenue_pushes_down_filters_and_prunes_columns(spark, shop_tables):
    purchases_df = revenue.purchase_events(
        valid_rows(read_input(spark, shop_tables, "bronze_events"))
    )
    plan = get_physical_plan(revenue.daily_revenue(purchases_df))
    assert (
        "EqualTo(event_type,purchase)" in plan
        and "GreaterThanOrEqual(price,-0.0)" in plan
    )
    assert re.search(r"FileScan parquet \[(\w+#\d+L?,?){6}\]", plan)
    assert (
        plan.count("Exchange")
        == plan.count("partial_sum(price") + plan.count("partial_sum(total_revenue")
        == 2
    )


def test_row_validation_uses_whole_stage_codegen_without_shuffle(spark, shop_tables):
    plan = get_physical_plan(
        quality.row_outcomes(read_input(spark, shop_tables, "bronze_events"))
    )
    assert plan.startswith("*(1) Project") and "Exchange" not in plan


def test_query_plans_do_not_leak_hmac_key(spark):
    # The key is a dummy value, not a real secret.
    tokens_df = spark.range(3).select(
        hmac_sha256(spark, "made-up", F.col("id").cast("string"))
    )
    tokens_df.collect()
    plans = tokens_df._jdf.queryExecution().toString()
    hex_keys = [
        bytes(byte ^ pad for byte in b"made-up").hex().upper()
        for pad in (0, 0x36, 0x5C)
    ]
    assert "sha2" in plans and not any(key in plans for key in ["made-up", *hex_keys])


def test_timestamps_are_parsed_once(spark, shop_tables):
    assert (
        get_physical_plan(
            add_epoch_seconds(read_input(spark, shop_tables, "bronze_events"))
        ).count("RLIKE")
        == 1
    )


def test_bronze_sample_prunes_partitions_and_applies_limit(spark, lake):
    lake.silver.append(events(spark, event(), event(month="11")))
    plan = get_physical_plan(profiling.bronze_sample(lake.silver.read(), OCTOBER))
    assert plan.startswith("CollectLimit 10") and re.search(
        r"PartitionFilters: \[[^\]]*month#\d+ = 10", plan
    )


def test_health_score_reads_only_partition_columns(spark, lake):
    lake.silver.append(events(spark, event()))
    plan = get_physical_plan(
        reports.data_health_score(lake.silver.read(), lake.silver.read())
    )
    assert plan.count("ReadSchema: struct<>") == 2


def test_month_filter_prunes_gold_partitions(spark, lake):
    lake.gold.upsert(
        revenue.daily_revenue(
            revenue.purchase_events(events(spark, event())), ["year", "month"]
        ),
        "test",
    )
    assert re.search(
        r"PartitionFilters: \[[^\]]*month#\d+ = 10",
        get_physical_plan(lake.gold.read().where("month = '10'")),
    )


@pytest.mark.parametrize(
    ("area", "name"),
    [
        ("gold", "gold_change_feed"),
        ("sales", "unknown_category_backfill"),
        ("sales", "brand_month_over_month"),
        ("shoppers", "conversion_funnel"),
        ("streams", "stream_denied_access_alerts"),
        ("streams", "stream_hourly_health"),
    ],
)
def test_results_do_not_depend_on_session_config(spark, odd_tables, area, name):
    conf_overrides = {
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.ansi.enabled": "false",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
    }
    with settings(spark, conf_overrides):
        assert_matches_sql(
            discover_queries()[name](spark, odd_tables),
            odd_tables,
            load_reference_sql(area, name),
        )


def test_visits_read_applies_semi_join_before_version_shuffle(spark, lake):
    timestamp_expr = "timestamp_seconds(0)"
    visit_sql = f"""SELECT 1L user_id, {timestamp_expr} visit_start, {timestamp_expr} visit_end, 1L event_count, 0L purchase_count,
                       0d revenue, '1970' year, '01' month"""
    lake.visits.upsert(spark.sql(visit_sql), "test")
    plan = get_physical_plan(
        lake.visits.read(among=spark.range(2).toDF("user_id")).where(
            "concat(year, month) >= '1970'"
        )
    )
    assert plan.rindex("LeftSemi") > plan.rindex("Exchange hashpartitioning")
    assert re.search(r"PartitionFilters: \[[^\]]*concat", plan)


@pytest.mark.parametrize("writer", ["arrow", "spark"])
def test_price_filter_pushdown_keeps_negative_zero(spark, tmp_path, writer):
    """Parquet orders -0.0 below 0.0, so predicate pushdown could skip a file whose maximum price is -0.0."""
    rows = [event(price=-0.0)] * 50
    if writer == "arrow":
        awkward_tables.write_tables(tmp_path, {"bronze_events": rows})
    else:
        events(spark, *rows).coalesce(1).write.parquet(
            str(tmp_path / "bronze_events.parquet")
        )
    assert valid_rows(read_input(spark, str(tmp_path), "bronze_events")).count() == 50
