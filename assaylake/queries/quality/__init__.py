"""Data quality queries: running the quality job, inspecting its output, and managing rules and Quarantine."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.functions.months import Month, in_months, collect_months
from assaylake.operators import quality, reconciliation, rule_sets, rule_suggestions
from assaylake.operators.quality import Run
from assaylake.operators.rule_sets import RuleSet
from assaylake.plans import adoption, gold_loads, maintenance, quality_job, views
from assaylake.schemas import EVENTS, PARTITION_COLUMNS
from assaylake.sources.inputs import read_input
from assaylake.sources.lake import BRONZE_EVENTS, Lake
from assaylake.sources.monthly import well_sized
from assaylake.sources.scratch import materialize


def checked_lake(events: DataFrame) -> Lake:
    """Create a temporary lake and run the quality job on every month of ``events``."""
    lake = Lake.temporary(events.sparkSession)
    quality_job.bronze_to_silver(events, lake, Run.new("quality"))
    return lake


def _build_rechecked_lake(spark: SparkSession, tables: str) -> Lake:
    lake = checked_lake(read_input(spark, tables, "bronze_events"))
    quality_job.bronze_to_silver(
        read_input(spark, tables, "bronze_redelivery"), lake, Run.new("redelivery")
    )
    return lake


def bronze_to_silver(
    spark: SparkSession, tables: str, month: Month = Month("2024", "11")
) -> DataFrame:
    """Run the quality job on one month and return the stored rows with their layer and failed rules."""
    lake = Lake.temporary(spark)
    quality_job.bronze_to_silver(
        read_input(spark, tables, "bronze_events"), lake, Run.new("quality"), [month]
    )
    return quality_job.read_stored_layers(lake).select(
        *EVENTS.names, "layer", "dq_failed_rules"
    )


def bronze_to_silver_backfill(spark: SparkSession, tables: str) -> DataFrame:
    """Backfill all months and return the stored rule results with row counts and health scores."""
    return (
        checked_lake(read_input(spark, tables, "bronze_events"))
        .dq_results.read()
        .select(
            "run_year",
            "run_month",
            "rule_label",
            "outcome",
            "failed_rows",
            "total_records",
            "valid_records",
            "quarantined_records",
            "data_health_score",
        )
    )


def bronze_to_silver_rerun(spark: SparkSession, tables: str) -> DataFrame:
    """Return the layer inventory after reprocessing redelivered months, which overwrites rows and appends reports."""
    return quality_job.layer_inventory(_build_rechecked_lake(spark, tables))


def bronze_to_silver_restart(spark: SparkSession, tables: str) -> DataFrame:
    """Simulate a failure between two writes, restart the run and return the layer inventory.

    The first attempt completes one month and stops after writing Silver for the next.
    """
    events = read_input(spark, tables, "bronze_events")
    lake = Lake.temporary(spark)
    run = Run.new("drill")
    months = collect_months(events)
    if attempted_months := months[:2]:
        quality_job.check_month_by_month(events, lake, run, attempted_months[:-1])
        quality_job.QualityCheck(
            events, lake, run, attempted_months[-1:]
        ).write_silver()
    lake = lake.reopened()
    quality_job.bronze_to_silver(events, lake, Run(run.id), months)
    return quality_job.layer_inventory(lake)


def layer_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Reconcile the stored layers with Bronze row by row, after a redelivery lands but before it is validated."""
    events, redelivery = (
        read_input(spark, tables, table)
        for table in ("bronze_events", "bronze_redelivery")
    )
    bronze = events.filter(~in_months(collect_months(redelivery))).union(redelivery)
    return reconciliation.reconcile_rows(
        bronze, quality_job.read_stored_layers(checked_lake(events))
    )


def rule_failure_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Return each rule's month-over-month failure trend, using the latest stored report for each month."""
    return quality.rule_failure_trend(
        _build_rechecked_lake(spark, tables).dq_results.read()
    )


def data_health_score(spark: SparkSession, tables: str) -> DataFrame:
    """Query the health view: each month's share of valid rows, computed from stored Silver and Quarantine."""
    lake = checked_lake(read_input(spark, tables, "bronze_events"))
    return spark.table(views.register_view(lake, "data_health_score"))


def row_outcomes(spark: SparkSession, tables: str) -> DataFrame:
    """Return each raw event with its passed rules, failed rules and overall outcome."""
    return quality.row_outcomes(read_input(spark, tables, "bronze_events"))


def configured_rule_outcomes(spark: SparkSession, tables: str) -> DataFrame:
    """Report what each rule and rule set in the rule table would quarantine."""
    events = read_input(spark, tables, "bronze_events")
    return rule_sets.configured_rule_outcomes(
        events, read_input(spark, tables, "quality_rules")
    )


def adopt_rule_set(
    spark: SparkSession,
    tables: str,
    first: str = "standard",
    adopted: Sequence[str] = ("strict", "required"),
) -> DataFrame:
    """Adopt each rule set in turn and return monthly layer totals and counts of reclassified rows after each."""
    events, rule_table = (
        read_input(spark, tables, table) for table in ("bronze_events", "quality_rules")
    )
    lake, snapshots = Lake.temporary(spark), []
    adoption.adopt_rule_set(
        lake, rule_table, first, Run.new("adoption"), must_exist=False
    )
    quality_job.bronze_to_silver(events, lake, Run.new("quality"))
    gold_loads.load_months(gold_loads.create_gold(lake), lake.silver.read())
    for name in adopted:
        reclassified_counts = adoption.adopt_rule_set(
            lake, rule_table, name, Run.new("adoption"), must_exist=False
        )
        totals = quality_job.layer_totals(lake).join(
            reclassified_counts, PARTITION_COLUMNS
        )
        snapshots.append(materialize(totals.select(F.lit(name).alias("rule_set"), "*")))
    count_columns = ["silver_rows", "quarantine_rows", "newly_quarantined", "released"]
    return reduce(DataFrame.union, snapshots).select(
        "rule_set", *PARTITION_COLUMNS, *count_columns, "revenue"
    )


def rules_stay_in_force(
    spark: SparkSession,
    tables: str,
    sets: tuple[str, str, str] = ("standard", "strict", "required"),
) -> DataFrame:
    """Return layer totals from a simulation showing that the active rule set persists across jobs.

    New months arrive after one adoption, and a redelivery arrives partway through the next. Rules are never
    passed to the quality job, and each job reopens the lake, so the jobs share only persisted state.
    """
    events, redelivery, rule_table = (
        read_input(spark, tables, table)
        for table in ("bronze_events", "bronze_redelivery", "quality_rules")
    )
    (first_set, second_set, third_set), months, open_lake = (
        sets,
        collect_months(events),
        Lake.temporary(spark).reopened,
    )

    def snapshot_layer_totals() -> DataFrame:
        lake = open_lake()
        rule_set_column = F.lit(lake.rule_book.in_force().name).alias("rule_set")
        return materialize(quality_job.layer_totals(lake).select(rule_set_column, "*"))

    for name, new_months in ((first_set, months[:1]), (second_set, months[1:])):
        adoption.adopt_rule_set(
            open_lake(), rule_table, name, Run.new("adoption"), must_exist=False
        )
        quality_job.bronze_to_silver(
            events.filter(in_months(new_months)), open_lake(), Run.new("quality")
        )
    totals_before = snapshot_layer_totals()
    adoption.Adoption.begin(
        open_lake(), RuleSet.read(rule_table, third_set, EVENTS), Run.new("stopped")
    ).write_silver()
    quality_job.bronze_to_silver(redelivery, open_lake(), Run.new("redelivery"))
    adoption.resume_adoption(open_lake())
    return totals_before.union(snapshot_layer_totals())


def quality_rule_suggestions(
    spark: SparkSession, tables: str, trusted: Month | None = None
) -> DataFrame:
    """Suggest rules from a trusted month (default: the first) and report what each would quarantine in later months."""
    events = read_input(spark, tables, "bronze_events")
    return rule_suggestions.suggest_rules(
        events, trusted or min(collect_months(events), default=Month("0000", "00"))
    )


def quarantine_inspect(spark: SparkSession, tables: str) -> DataFrame:
    """Return each stored quarantined event with its failed rules, validation timestamp and Bronze source path."""
    lake = Lake.temporary(spark)
    _, failed = quality.split_by_outcome(
        quality.row_outcomes(read_input(spark, tables, "bronze_events"))
    )
    lake.quarantine.append(
        well_sized(quality.quarantine_rows(failed, Run.new("inspect"), BRONZE_EVENTS))
    )
    return quality.inspect_quarantine(lake.quarantine.read())


def quarantine_reason_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Summarise quarantined rows and their purchase revenue per month and combination of failed rules."""
    _, failed = quality.split_by_outcome(
        quality.row_outcomes(read_input(spark, tables, "bronze_events"))
    )
    return quality.summarise_quarantine_reasons(
        failed.withColumn("dq_failed_rules", quality.failed_rules_text())
    )


def quarantine_repair_replay(spark: SparkSession, tables: str) -> DataFrame:
    """Repair and replay the quarantined events, flagging those released to Silver."""
    lake = checked_lake(read_input(spark, tables, "bronze_events"))
    return maintenance.replay_quarantine(lake).select(
        *EVENTS.names, "user_repaired", "released"
    )
