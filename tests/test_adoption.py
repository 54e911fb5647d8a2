"""Tests for evaluating and adopting rule sets stored in a rule table."""

import math
from datetime import date
from unittest import mock

import pytest

from assaylake.operators import quality, rule_sets
from assaylake.operators.quality import Run
from assaylake.plans import adoption, gold_loads, quality_job
from assaylake.schemas import GOLD, QUALITY_RULES
from assaylake.sources.frames import create_local_df
from tests.support import (
    OCTOBER,
    Stop,
    assert_rows_equal,
    format_event_time,
    event,
    events,
    collect_rows,
    stopping,
)

RULES = [
    (1, "dear", "price", "at_least", "price", 5.0, None),
    (2, "dear", "price", "complete", "price", None, None),
    (3, "dear", "odd", "complete", "no such column", None, None),
    (4, "any", "user", "complete", "user_id", None, None),
]
ROWS = [
    event(),
    event(price=1.0, category_code="cheap"),
    event(event_type="refund"),
    event(price=math.nan),
]


@pytest.fixture
def rule_table(spark):
    return create_local_df(spark, RULES, QUALITY_RULES)


@pytest.fixture
def filled(spark, lake):
    quality_job.bronze_to_silver(events(spark, *ROWS), lake, Run("first"))
    return lake


def assert_rule_set_migrated(lake):
    assert_rows_equal(lake.silver.read(), [ROWS[0], ROWS[2]])
    assert collect_rows(lake.quarantine.read(), "category_code", "dq_failed_rules") == [
        ("cheap", "[price#1]"),
        ("toys", "[price#1]"),
    ]
    assert lake.rule_book.in_force().name == "dear" and not lake.rule_book.unfinished()


def test_adoption_moves_rows_between_silver_and_quarantine_and_updates_gold(
    spark, filled, rule_table
):
    imported_row = (date(2023, 1, 1), "old", 1.0, 1, 1, "2023", "01")
    gold_loads.import_gold(
        gold_loads.create_gold(filled), create_local_df(spark, [imported_row], GOLD)
    )
    gold_loads.load_gold_month(filled, OCTOBER)
    assert collect_rows(
        adoption.adopt_rule_set(filled, rule_table, "dear", Run("a"))
    ) == [("2024", "10", 1, 1)]
    assert_rule_set_migrated(filled)
    assert not filled.silver.leftover_copies()
    assert (
        collect_rows(filled.gold.read(), "category_code") == [("old",), ("toys",)]
        and filled.gold.read(2).count() == 3
    )
    rule_outcomes = collect_rows(
        filled.dq_results.read().filter("rule_set = 'dear'"), "rule_label", "outcome"
    )
    assert rule_outcomes == [
        ("odd", "Skipped"),
        ("price#1", "Failed"),
        ("price#2", "Passed"),
    ]
    assert collect_rows(
        adoption.adopt_rule_set(filled, rule_table, "dear", Run("b"))
    ) == [("2024", "10", 0, 0)]
    assert filled.gold.latest() == 3


def test_single_scan_counts_changes_and_finds_affected_gold_keys(filled, rule_table):
    gold_loads.load_gold_month(filled, OCTOBER)
    target_rule_set = rule_sets.RuleSet.read(rule_table, "dear", filled.silver.schema)
    with mock.patch.object(
        quality, "row_outcomes", wraps=quality.row_outcomes
    ) as row_outcomes_spy:
        pending_adoption = adoption.Adoption.begin(filled, target_rule_set, Run("a"))
    assert row_outcomes_spy.call_count == 1
    pending_adoption.finish()
    assert_rule_set_migrated(filled)
    assert collect_rows(filled.gold.read(), "category_code") == [("toys",)]


def test_duplicate_undated_and_uncategorised_purchases_are_moved_and_counted(
    spark, lake, rule_table
):
    uncategorised = event(price=1.0, category_code=None)
    undated = event(price=1.0, event_time="never")
    released_rows = [
        event(event_time=None),
        event(event_time=format_event_time("10-06"), product_id=None, month="11"),
    ]
    rows = [
        event(),
        uncategorised,
        uncategorised,
        undated,
        event(event_type=None, price=None),
        *released_rows,
    ]
    quality_job.bronze_to_silver(events(spark, *rows), lake, Run("first"))
    gold_loads.load_months(gold_loads.create_gold(lake), lake.silver.read())
    moved_counts_df = adoption.adopt_rule_set(lake, rule_table, "dear", Run("a"))
    assert collect_rows(moved_counts_df) == [("2024", "10", 3, 1), ("2024", "11", 0, 1)]
    assert collect_rows(
        lake.gold.read(), "event_date", "category_code", "purchase_count"
    ) == [
        (date(2024, 10, 5), "toys", 1),
        (date(2024, 10, 6), "toys", 1),
    ]
    report_df = lake.dq_results.read().filter(
        "rule_set = 'dear' AND month = '10' AND outcome = 'Failed'"
    )
    assert collect_rows(report_df, "rule_label", "failed_rows", "total_records") == [
        ("price#1", 4, 6),
        ("price#2", 1, 6),
    ]
    moved_counts_df = adoption.adopt_rule_set(
        lake, rule_table, "no rules", Run("b"), must_exist=False
    )
    assert collect_rows(moved_counts_df) == [("2024", "10", 0, 4), ("2024", "11", 0, 0)]
    assert collect_rows(
        lake.gold.read().filter("category_code = 'unknown'"), "purchase_count"
    ) == [(2,)]


def test_adopts_rule_set_on_empty_lake_with_gold_table(lake, rule_table):
    gold_loads.create_gold(lake)
    assert (
        collect_rows(adoption.adopt_rule_set(lake, rule_table, "dear", Run("a"))) == []
    )
    assert lake.rule_book.in_force().name == "dear" and not lake.gold.latest()


def test_restates_late_safe_lake_and_rejects_unknown_rule_set(filled, rule_table):
    gold_loads.restate_months(filled, filled.silver.read(), [OCTOBER])
    adoption.adopt_rule_set(filled, rule_table, "any", Run("a"))
    assert collect_rows(
        filled.gold.read(), "category_code", "total_revenue", "purchase_count"
    ) == [
        ("cheap", 1.0, 1),
        ("toys", 10.0, 2),
    ]
    with pytest.raises(ValueError, match="no rule set typo"):
        adoption.adopt_rule_set(filled, rule_table, "typo", Run("b"))


def test_crash_between_silver_and_quarantine_writes_loses_no_rows(filled, rule_table):
    with stopping(adoption.Adoption, "write_quarantine"), pytest.raises(Stop):
        adoption.adopt_rule_set(filled, rule_table, "dear", Run("a"))
    assert collect_rows(
        adoption.adopt_rule_set(filled.reopened(), rule_table, "dear", Run("b"))
    ) == [("2024", "10", 1, 1)]
    assert_rule_set_migrated(filled)


def test_max_rules_applies_per_rule_set(spark, rule_table):
    expected = collect_rows(
        rule_sets.configured_rule_outcomes(events(spark, *ROWS), rule_table)
    )
    assert (
        collect_rows(
            rule_sets.configured_rule_outcomes(
                events(spark, *ROWS), rule_table, max_rules=3
            )
        )
        == expected
    )
    with pytest.raises(ValueError, match="dear has more than 2 rules"):
        rule_sets.configured_rule_outcomes(
            events(spark, *ROWS), rule_table, max_rules=2
        )
    with pytest.raises(ValueError, match="dear has more than 2 rules"):
        rule_sets.RuleSet.read(rule_table, "dear", GOLD, max_rules=2)
