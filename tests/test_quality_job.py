"""Tests for the data quality rules and the monthly job's outputs, reruns and error handling."""

import math
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from assaylake.functions.months import Month
from assaylake.operators import quality, reconciliation, reports, rule_sets
from assaylake.operators.quality import Run
from assaylake.operators.rules import STANDARD_RULES, Rule, rule_complete, valid_rows
from assaylake.plans import acceptance, gold_loads, quality_job, views
from assaylake.plans.quality_job import QualityCheck
from assaylake.schemas import EVENTS
from assaylake.sources.inputs import read_input
from tests.support import (
    NOVEMBER,
    OCTOBER,
    SEPTEMBER,
    assert_rows_equal,
    list_data_files,
    event,
    events,
    collect_rows,
)

CASES = {
    "good": ({}, []),
    "free": ({"price": 0.0}, []),
    "minus zero": ({"price": -0.0}, []),
    "sparse": ({"category_code": None, "brand": None}, []),
    "empty time": ({"event_time": ""}, []),
    "negative": ({"price": -0.01}, ["price_non_negative"]),
    "no price": ({"price": None}, ["price_non_negative"]),
    "not a number": ({"price": math.nan}, ["price_non_negative"]),
    "infinite": ({"price": math.inf}, ["price_non_negative"]),
    "no user": ({"user_id": None}, ["user_id_complete"]),
    "two faults": (
        {"user_id": None, "price": -5.0},
        ["user_id_complete", "price_non_negative"],
    ),
    "no time": ({"event_time": None}, ["event_time_complete"]),
    "no type": ({"event_type": None}, ["event_type_complete", "event_type_allowed"]),
    "no product": ({"product_id": None}, ["product_id_complete"]),
    "wrong case": ({"event_type": "Purchase"}, ["event_type_allowed"]),
    "padded": ({"event_type": "view "}, ["event_type_allowed"]),
}


@pytest.fixture
def two_months(spark):
    return events(
        spark,
        event(month="09"),
        event(month="09"),
        event(),
        event(price=-5.0),
        event(user_id=None),
    )


def test_row_outcomes_list_all_failed_rules_in_order(spark):
    outcomes_df = quality.row_outcomes(
        events(spark, *(event(user_session=name, **CASES[name][0]) for name in CASES))
    )
    for row in outcomes_df.collect():
        expected_failures = CASES[row.user_session][1]
        assert row.dq_rules_failed == expected_failures
        assert row.dq_rules_passed == [
            rule.label for rule in STANDARD_RULES if rule.label not in expected_failures
        ]
        assert (row.dq_rules_skipped, row.dq_result) == (
            [],
            "Failed" if expected_failures else "Passed",
        )


@given(
    st.lists(
        st.builds(
            event,
            price=st.none() | st.floats(),
            user_id=st.none() | st.just(1),
            event_type=st.sampled_from([None, "", "view", "cart"]),
        ),
        max_size=30,
    )
)
def test_split_by_outcome_does_not_drop_or_duplicate_rows(spark, rows):
    passed_df, failed_df = quality.split_by_outcome(
        quality.row_outcomes(events(spark, *rows))
    )
    assert_rows_equal(passed_df.union(failed_df).select(*EVENTS.names), rows)
    assert_rows_equal(
        quality.silver_rows(passed_df), collect_rows(valid_rows(events(spark, *rows)))
    )


def test_custom_rule_fails_when_predicate_is_null(spark):
    short_brand_rule = Rule("short_brand", "brand", lambda brand: F.length(brand) < 5)
    outcomes_df = quality.row_outcomes(
        events(spark, event(user_id=None), event(brand=None)), [short_brand_rule]
    )
    assert collect_rows(outcomes_df, "brand", "dq_rules_failed") == [
        ("acme", []),
        (None, ["short_brand"]),
    ]


@pytest.mark.parametrize(
    "rules", [[rule_complete("coupon", "coupon_code")], [STANDARD_RULES[0]] * 2]
)
def test_rejects_rules_with_missing_column_or_duplicate_label(spark, rules):
    with pytest.raises(ValueError, match="missing column|label of its own"):
        quality.row_outcomes(events(spark, event()), rules)


def test_stored_rule_set_matches_standard_rules(spark, shop_tables):
    bronze_df, rules_df = (
        read_input(spark, shop_tables, name)
        for name in ("bronze_events", "quality_rules")
    )
    stored_rules = rule_sets.load_rule_set(rules_df, "standard", EVENTS)
    assert (
        quality.row_outcomes(bronze_df, stored_rules)
        .exceptAll(quality.row_outcomes(bronze_df))
        .isEmpty()
    )
    for invalid_name in ("draft", "no such set"):
        with pytest.raises(ValueError, match=invalid_name):
            rule_sets.load_rule_set(rules_df, invalid_name, EVENTS)


def test_job_writes_silver_quarantine_and_dq_results_with_audit_columns(
    lake, two_months
):
    run = Run("run-1", datetime(2024, 11, 1, 6, tzinfo=timezone.utc))
    check = quality_job.bronze_to_silver(
        two_months.repartition(4), lake, run, [OCTOBER]
    )
    run_timestamp = "2024-11-01T06:00:00.000000+00:00"
    assert_rows_equal(check.summary(), [("2024", "10", 3, 1, 2, 1 / 3 * 100)])
    assert collect_rows(lake.silver.read()) == [event()]
    audit_columns = (
        "dq_failed_rules",
        "dq_result",
        "dq_timestamp",
        "dq_source_path",
        "dq_job_run_id",
    )
    assert collect_rows(lake.quarantine.read(), *audit_columns) == [
        (rules, "Failed", run_timestamp, "bronze/events/year=2024/month=10/", "run-1")
        for rules in ("[price_non_negative]", "[user_id_complete]")
    ]
    failed_rules_df = lake.dq_results.read().filter("outcome = 'Failed'")
    assert collect_rows(
        failed_rules_df, "rule_label", "failed_rows", "run_timestamp"
    ) == [
        ("price_non_negative", 1, run_timestamp),
        ("user_id_complete", 1, run_timestamp),
    ]
    assert (
        len(list_data_files(lake.quarantine.folder))
        == len(list_data_files(lake.dq_results.folder))
        == 1
    )
    parquet_file = pq.ParquetFile(str(lake.silver.any_file(OCTOBER)))
    assert parquet_file.schema.names == EVENTS.names[:-2]
    assert parquet_file.metadata.row_group(0).column(0).compression == "SNAPPY"


def test_empty_month_raises_before_any_write(lake, two_months):
    with pytest.raises(ValueError, match="2024-11"):
        quality_job.bronze_to_silver(two_months, lake, Run("run"), [OCTOBER, NOVEMBER])
    assert not lake.root.exists()


def test_rerun_overwrites_only_its_partition_and_appends_dq_results(
    spark, lake, two_months
):
    quality_job.bronze_to_silver(two_months, lake, Run("first"))
    september_files = list_data_files(lake.silver.folder / SEPTEMBER.folder)
    quality_job.bronze_to_silver(events(spark, event(price=1.0)), lake, Run("repaired"))
    assert collect_rows(quality_job.layer_inventory(lake)) == [
        ("2024", "09", 2, 0, 20.0, 6),
        ("2024", "10", 1, 0, 1.0, 12),
    ]
    quality_job.bronze_to_silver(events(spark, event(price=None)), lake, Run("ruined"))
    assert collect_rows(quality_job.layer_inventory(lake))[1] == (
        "2024",
        "10",
        0,
        1,
        0.0,
        18,
    )
    assert list_data_files(lake.silver.folder / SEPTEMBER.folder) == september_files


@pytest.mark.parametrize("writes_done", [0, 1, 2, 3])
def test_restart_completes_run_interrupted_at_any_step(lake, two_months, writes_done):
    quality_job.check_month_by_month(two_months, lake, Run("run"), [SEPTEMBER])
    interrupted = QualityCheck(two_months, lake, Run("run"), [OCTOBER])
    for write in [
        interrupted.write_silver,
        interrupted.write_quarantine,
        interrupted.append_dq_results,
    ][:writes_done]:
        write()
    september_files = list_data_files(lake.silver.folder / SEPTEMBER.folder)
    quality_job.bronze_to_silver(two_months, lake.reopened(), Run("run"))
    assert collect_rows(quality_job.layer_inventory(lake)) == [
        ("2024", "09", 2, 0, 20.0, 6),
        ("2024", "10", 1, 2, 10.0, 6),
    ]
    assert list_data_files(lake.silver.folder / SEPTEMBER.folder) == september_files


def test_extra_columns_pass_through_to_silver_and_quarantine(lake, two_months):
    quality_job.bronze_to_silver(two_months, lake, Run("run"), [SEPTEMBER])
    quality_job.bronze_to_silver(
        two_months.withColumn("sales channel", F.lit("app")),
        lake,
        Run("run"),
        [OCTOBER],
    )
    stored_df = quality_job.read_stored_layers(lake.reopened())
    assert set(collect_rows(stored_df, "layer", "month", "sales channel")) == {
        ("silver", "09", None),
        ("silver", "10", "app"),
        ("quarantine", "10", "app"),
    }
    with pytest.raises(TypeError, match="sales channel"):
        lake.silver.append(two_months.withColumn("sales channel", F.lit(1)))


def test_health_view_reflects_new_writes_and_handles_empty_quarantine(
    spark, lake, two_months
):
    view = views.register_view(lake, "data_health_score")
    assert spark.table(view).isEmpty()
    quality_job.bronze_to_silver(two_months, lake, Run("run"), [SEPTEMBER])
    assert collect_rows(spark.table(view)) == [("2024", "09", 2, 0, 2, 100.0)]
    quality_job.bronze_to_silver(
        two_months.union(events(spark, event(month="11", price=None))), lake, Run("run")
    )
    assert collect_rows(spark.table(view), "month", "data_health_score") == [
        ("09", 100.0),
        ("10", 33.333333),
    ]
    all_months_df = reports.data_health_score(
        lake.silver.read(), lake.quarantine.read(), include_all_failed=True
    )
    assert collect_rows(all_months_df)[-1] == ("2024", "11", 0, 1, 1, 0.0)


def test_reconciliation_detects_value_shifted_to_adjacent_column(spark):
    bronze_df = events(
        spark,
        event(category_code=None, brand="x"),
        event(month="09"),
        event(month="09"),
    )
    stored_df = events(
        spark,
        event(category_code="x", brand=None),
        event(month="09"),
        event(month="09"),
    )
    reconciliation_df = reconciliation.reconcile_rows(bronze_df, stored_df)
    assert collect_rows(reconciliation_df) == [
        ("2024", "09", 2, 2, 0, 0),
        ("2024", "10", 1, 1, 1, 1),
    ]


def test_injection_test_passes_when_invalid_rows_are_quarantined(spark, two_months):
    result_df = acceptance.run_injection_test(
        two_months, OCTOBER, events(spark, event(user_id=None, price=-1.0))
    )
    assert collect_rows(result_df) == [
        ("injected", 1, 3, 1, 1, 10.0),
        ("plain", 1, 2, 0, 1, 10.0),
    ]


def test_injection_test_fails_when_injected_row_is_not_quarantined(spark, two_months):
    with pytest.raises(acceptance.AcceptanceError, match="missing from Quarantine"):
        acceptance.run_injection_test(two_months, OCTOBER, events(spark, event()))


def test_injection_test_fails_when_gold_loads_quarantined_rows(
    spark, two_months, monkeypatch
):
    def load_including_quarantine(lake, month: Month):
        gold_loads.load_months(lake.gold, quality_job.read_stored_layers(lake, [month]))

    monkeypatch.setattr(gold_loads, "load_gold_month", load_including_quarantine)
    with pytest.raises(acceptance.AcceptanceError, match="changed Gold"):
        acceptance.run_injection_test(
            two_months, OCTOBER, events(spark, event(price=-1.0))
        )


def test_row_count_mismatch_raises_before_dq_results_are_written(
    spark, lake, monkeypatch
):
    def write_dropping_rows(staged, replacing):
        lake.silver.replace(staged.read().filter("user_id = 7"), replacing)

    monkeypatch.setattr(lake.silver, "take_in", write_dropping_rows)
    with pytest.raises(RuntimeError, match=r"hold \(1, 0\) rows of 2024-10"):
        quality_job.bronze_to_silver(
            events(spark, event(), event(user_id=8)), lake, Run("run")
        )
    assert lake.dq_results.months() == []


def test_failure_trend_uses_latest_dq_results_per_month(spark, lake):
    initial_df = events(
        spark, event(month="09"), event(month="09", price=None), event(price=None)
    )
    quality_job.bronze_to_silver(initial_df, lake, Run("first"))
    rerun_df = events(
        spark, *[event()] * 3, event(price=None), event(month="11", price=None)
    )
    quality_job.bronze_to_silver(rerun_df, lake, Run("again"))
    trend_df = quality.rule_failure_trend(lake.dq_results.read()).filter(
        "rule_label = 'price_non_negative'"
    )
    assert collect_rows(
        trend_df, "month", "failure_rate", "previous_rate", "is_worse"
    ) == [
        ("09", 0.5, None, False),
        ("10", 0.25, 0.5, False),
        ("11", 1.0, 0.25, True),
    ]
