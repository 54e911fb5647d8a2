"""Tests that the active rule set applies to all later jobs and that an interrupted rule migration loses no rows."""

import math
from unittest import mock

import pytest
from pyspark.sql import functions as F

from assaylake.operators import reports
from assaylake.operators.quality import Run
from assaylake.operators.rule_sets import RuleSet
from assaylake.plans import (
    adoption,
    chunk_job,
    end_to_end,
    gold_loads,
    maintenance,
    quality_job,
)
from assaylake.plans.adoption import Adoption
from assaylake.schemas import EVENTS, GOLD_KEY, GOLD_MEASURES, QUALITY_RULES
from assaylake.sources.frames import create_local_df
from assaylake.sources.inputs import read_input
from assaylake.sources.lake import Lake
from assaylake.sources.monthly import MonthlyTable
from assaylake.sources.rule_book import RuleSetRegistry, IncompleteRuleMigrationError
from assaylake.sources.stage import StagingArea
from assaylake.sources.storage import Folder
from assaylake.streaming import quality_gate
from tests.support import (
    NOVEMBER,
    OCTOBER,
    SEPTEMBER,
    Stop,
    assert_rows_equal,
    format_event_time,
    list_data_files,
    event,
    events,
    collect_rows,
    stopping,
    read_all_user_ids,
)

RULES = [
    (1, "dear", "price", "at_least", "price", 5.0, None),
    (2, "dear", "no bound", "at_least", "price", math.nan, None),
    (3, "any", "user", "complete", "user_id", None, None),
    (4, "channelled", "channel", "in_set", "channel", None, ["app"]),
]
DEAR = event()
CHEAP = event(price=1.0)
REFUND = event(event_type="refund", user_id=8)
NEGATIVE = event(price=-1.0)
EARLIER_EVENTS = [
    event(month="09", event_time=format_event_time("09-09"), price=price)
    for price in (20.0, 2.0)
]


@pytest.fixture
def adopt(spark, lake):
    rules_df = create_local_df(spark, RULES, QUALITY_RULES)
    return lambda name, run_id="adoption": adoption.adopt_rule_set(
        lake.reopened(), rules_df, name, Run(run_id)
    )


@pytest.fixture
def filled(spark, lake):
    quality_job.bronze_to_silver(
        events(spark, *EARLIER_EVENTS, DEAR, CHEAP, REFUND, NEGATIVE),
        lake,
        Run("first"),
    )
    gold_loads.load_months(gold_loads.create_gold(lake), lake.silver.read())
    return lake


def check_landed(rows, lake):
    lake.bronze.land(rows)
    chunk_job.check_bronze(lake, Run("later"))


@pytest.mark.parametrize(
    "check",
    [
        lambda rows, lake: quality_job.bronze_to_silver(rows, lake, Run("later")),
        lambda rows, lake: quality_job.check_month_by_month(
            rows, lake, Run("later"), [OCTOBER]
        ),
        lambda rows, lake: quality_gate.validate_and_append(lake, rows, "later"),
        lambda rows, lake: end_to_end.run_pipeline(lake, Run("later"), source=rows),
        check_landed,
    ],
    ids=["table", "month by month", "stream", "whole lake", "chunks"],
)
def test_later_jobs_apply_active_rule_set(spark, lake, adopt, check):
    assert adopt("dear").isEmpty()
    check(events(spark, DEAR, CHEAP, REFUND), lake.reopened())
    assert_rows_equal(lake.silver.read(), [DEAR, REFUND])
    assert collect_rows(lake.quarantine.read(), "price", "dq_failed_rules") == [
        (1.0, "[price]")
    ]
    assert collect_rows(
        lake.dq_results.read(), "rule_set", "rule_label", "outcome"
    ) == [
        ("dear", "no bound", "Skipped"),
        ("dear", "price", "Failed"),
    ]


@pytest.mark.parametrize(
    "owner, method, on_call, after",
    [
        (RuleSetRegistry, "record", 1, False),
        (RuleSetRegistry, "record", 2, False),
        (Folder, "move_files", 1, True),
        (Adoption, "write_silver", 1, False),
        (Adoption, "correct_gold", 1, False),
        (RuleSetRegistry, "record", 3, False),
    ],
    ids=[
        "unrecorded",
        "Silver cleared",
        "Silver half moved",
        "only Quarantine",
        "before Gold",
        "all but the end",
    ],
)
def test_redelivery_during_interrupted_migration_is_preserved(
    spark, filled, adopt, owner, method, on_call, after
):
    with stopping(owner, method, on_call, after), pytest.raises(Stop):
        adopt("dear", "stopped")
    redelivered_rows = [event(price=price, user_id=9) for price in (3.0, 6.0, 7.0)]
    quality_job.bronze_to_silver(
        events(spark, *redelivered_rows), filled.reopened(), Run("redelivery")
    )
    gold_loads.load_gold_month(filled, OCTOBER)
    adopt("dear", "again")
    assert_rows_equal(filled.silver.read(), [EARLIER_EVENTS[0], *redelivered_rows[1:]])
    assert collect_rows(filled.quarantine.read(), "price", "dq_failed_rules") == [
        (2.0, "[price]"),
        (3.0, "[price]"),
    ]
    assert collect_rows(filled.gold.read(), "month", "total_revenue") == [
        ("09", 20.0),
        ("10", 13.0),
    ]
    assert (
        filled.dq_results.read()
        .groupBy("run_id", "month", "rule_label")
        .count()
        .filter("count > 1")
        .isEmpty()
    )


def test_other_writers_raise_or_complete_interrupted_migration(spark, filled, adopt):
    with stopping(Adoption, "write_silver"), pytest.raises(Stop):
        adopt("dear")
    for write in (
        lambda: filled.silver.append(events(spark, DEAR)),
        lambda: filled.quarantine.clear([OCTOBER]),
        lambda: maintenance.compact(filled.silver),
        lambda: gold_loads.load_gold_month(filled, OCTOBER),
    ):
        with pytest.raises(IncompleteRuleMigrationError, match="dear"):
            write()
    assert set(collect_rows(filled.rule_book.history(), "status")) == {("unfinished",)}
    maintenance.erase_users(filled, events(spark, event(user_id=7)))
    assert read_all_user_ids(filled.root) == {8} and collect_rows(
        filled.silver.read()
    ) == [REFUND]


def test_migration_aborts_without_changes_when_staging_drops_rows(filled, adopt):
    original_add = StagingArea.add
    files_before = list_data_files(filled.root)
    with mock.patch.object(
        StagingArea,
        "add",
        lambda staging, rows, is_valid: original_add(
            staging, rows.filter("price < 20"), is_valid
        ),
    ):
        with pytest.raises(RuntimeError, match=r"hold \(0, 1\) rows of 2024-09"):
            adopt("dear")
    assert (
        list_data_files(filled.root) == files_before
        and not filled.silver.leftover_copies()
    )
    assert filled.rule_book.in_force().name is None


def test_batch_retried_after_migration_does_not_drop_or_duplicate_rows(
    spark, lake, adopt
):
    batch_df = events(spark, DEAR, CHEAP, REFUND)
    with mock.patch.object(
        lake.quarantine, "append_once", side_effect=Stop
    ), pytest.raises(Stop):
        quality_gate.validate_and_append(lake, batch_df, "batch")
    adopt("dear")
    quality_gate.validate_and_append(lake.reopened(), batch_df, "batch")
    assert_rows_equal(lake.silver.read(), [DEAR, REFUND])
    assert collect_rows(lake.quarantine.read(), "price", "dq_failed_rules") == [
        (1.0, "[price]")
    ]


def test_migration_writes_only_changed_partitions(spark, lake, adopt):
    events_df = events(
        spark,
        EARLIER_EVENTS[0],
        DEAR,
        REFUND,
        event(month="11"),
        event(month="11", price=1.0),
    )
    quality_job.bronze_to_silver(events_df, lake, Run("first"))
    files_before = {
        month: list_data_files(lake.silver.folder / month.folder).items()
        for month in lake.silver.months()
    }
    assert collect_rows(adopt("dear"), "newly_quarantined", "released") == [
        (0, 0),
        (0, 1),
        (1, 0),
    ]
    files_after = {
        month: list_data_files(lake.silver.folder / month.folder).items()
        for month in files_before
    }
    assert (
        files_after[SEPTEMBER] == files_before[SEPTEMBER]
        and files_after[OCTOBER] > files_before[OCTOBER]
    )
    assert not files_after[NOVEMBER] & files_before[NOVEMBER] and not lake.gold.exists()
    layer_files = list_data_files(lake.silver.folder), list_data_files(
        lake.quarantine.folder
    )
    with mock.patch.object(MonthlyTable, "take_in", side_effect=Stop):
        adopt("dear")
    assert (
        list_data_files(lake.silver.folder),
        list_data_files(lake.quarantine.folder),
    ) == layer_files


def test_new_rule_set_with_same_run_id_applies_and_updates_failure_reasons(
    spark, filled, adopt
):
    adopt("dear")
    assert set(collect_rows(filled.quarantine.read(), "dq_failed_rules")) == {
        ("[price]",)
    }
    assert (
        collect_rows(adopt("any"), "released") == [(1,), (2,)]
        and filled.quarantine.read().isEmpty()
    )
    assert collect_rows(
        filled.rule_book.history(), "rule_id", "status", "is_applied"
    ) == [
        (1, "replaced", True),
        (2, "replaced", False),
        (3, "in force", True),
    ]
    min_price_rules = RuleSet.read(
        create_local_df(spark, RULES, QUALITY_RULES), "dear", EVENTS
    )
    for rules, expected_count in ((None, 1), (min_price_rules, 0)):
        quality_job.bronze_to_silver(
            events(spark, CHEAP), filled, Run("one id"), rules=rules
        )
        assert filled.silver.read([OCTOBER]).count() == expected_count


@pytest.mark.parametrize(
    "tables, sets",
    [("shop_tables", ["strict"]), ("odd_tables", ["strict", "required"])],
)
def test_migrated_layers_match_fresh_run_with_final_rule_set(
    spark, request, tables, sets
):
    input_dir = request.getfixturevalue(tables)
    bronze_df, rules_df = (
        read_input(spark, input_dir, name)
        for name in ("bronze_events", "quality_rules")
    )
    migrated_lake = Lake.temporary(spark)
    fresh_lake = Lake.temporary(spark)
    for lake, rules in (
        (migrated_lake, None),
        (fresh_lake, RuleSet.read(rules_df, sets[-1], EVENTS)),
    ):
        quality_job.bronze_to_silver(bronze_df, lake, Run("run"), rules=rules)
        gold_loads.load_months(gold_loads.create_gold(lake), lake.silver.read())
    for name in sets:
        adoption.adopt_rule_set(
            migrated_lake, rules_df, name, Run(name), must_exist=False
        )
    layer_columns = [*EVENTS.names, "layer", "dq_failed_rules"]
    assert_rows_equal(
        quality_job.read_stored_layers(migrated_lake).select(*layer_columns),
        collect_rows(quality_job.read_stored_layers(fresh_lake), *layer_columns),
    )
    gold_columns = [*GOLD_KEY, *GOLD_MEASURES]
    assert_rows_equal(
        migrated_lake.gold.read().select(*gold_columns),
        collect_rows(fresh_lake.gold.read(), *gold_columns),
    )


def test_gold_revenue_excludes_null_and_non_finite_prices(spark, lake, adopt):
    adopt("any")
    events_df = events(
        spark, DEAR, *(event(price=price) for price in (math.nan, math.inf, None))
    )
    quality_job.bronze_to_silver(events_df, lake, Run("run"))
    gold_loads.load_gold_month(lake, OCTOBER)
    assert collect_rows(lake.gold.read(), "total_revenue", "purchase_count") == [
        (10.0, 4)
    ]
    assert collect_rows(reports.monthly_revenue_all_events(lake.silver.read())) == [
        ("2024", "10", 10.0)
    ]


def test_quarantine_replay_does_not_release_rows_failing_active_rule_set(
    spark, lake, adopt
):
    adopt("dear")
    quality_job.bronze_to_silver(events(spark, DEAR, CHEAP), lake, Run("run"))
    assert collect_rows(maintenance.replay_quarantine(lake), "price", "released") == [
        (1.0, False)
    ]


def test_rule_fails_when_its_column_is_missing_from_input(spark, lake, adopt):
    quality_job.bronze_to_silver(
        events(spark, EARLIER_EVENTS[0]).withColumn("channel", F.lit("app")),
        lake,
        Run("first"),
    )
    adopt("channelled")
    quality_job.bronze_to_silver(events(spark, DEAR), lake, Run("later"))
    assert collect_rows(
        quality_job.read_stored_layers(lake), "month", "dq_failed_rules"
    ) == [("09", None), ("10", "[channel]")]
