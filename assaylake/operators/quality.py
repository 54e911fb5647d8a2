"""Apply data quality rules: row-level results, the Silver/Quarantine split, and per-rule metrics."""

from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime, timezone
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assaylake import schemas
from assaylake.functions.events import is_finite, total
from assaylake.operators.rules import (
    STANDARD_RULES,
    Rule,
    passes_all_rules,
    validate_rules,
)
from assaylake.schemas import PARTITION_COLUMNS

PASSED = "Passed"
FAILED = "Failed"
SKIPPED = "Skipped"
RULE_LIST_COLUMNS = ("dq_rules_passed", "dq_rules_failed", "dq_rules_skipped")


@dataclass(frozen=True)
class Run:
    """Run metadata added to a job's output: run ID, start time and optional rule set name."""

    id: str
    started_at: datetime = field(default_factory=lambda: datetime.now(timezone.utc))
    rule_set: str | None = None

    @classmethod
    def new(cls, job_name: str) -> "Run":
        return cls(f"{job_name}-{uuid4().hex[:12]}")

    def under(self, rule_set: str | None) -> "Run":
        """Return a copy with the given rule set name, or this run unchanged if the name is None."""
        return self if rule_set is None else replace(self, rule_set=rule_set)

    @property
    def timestamp(self) -> str:
        return self.started_at.astimezone(timezone.utc).isoformat(
            timespec="microseconds"
        )


def evaluate_rules(rules: Sequence[Rule] = STANDARD_RULES) -> Column:
    """Return a column that is ``Passed`` if the row satisfies every rule and ``Failed`` otherwise."""
    return F.when(passes_all_rules(rules), PASSED).otherwise(FAILED)


def row_outcomes(
    events: DataFrame, rules: Sequence[Rule] = STANDARD_RULES
) -> DataFrame:
    """Add each row's passed, failed and skipped rule labels, in rule order, and its overall result.

    The skipped list is always empty, because a rule that cannot be applied raises an error.
    """
    validate_rules(rules, events)
    conditions = [(rule.label, rule.condition()) for rule in rules]
    return events.withColumns(
        {
            "dq_rules_passed": _non_blank_labels(
                [F.when(cond, label).otherwise("") for label, cond in conditions]
            ),
            "dq_rules_failed": _non_blank_labels(
                [F.when(cond, "").otherwise(label) for label, cond in conditions]
            ),
            "dq_rules_skipped": _non_blank_labels([]),
            "dq_result": evaluate_rules(rules),
        }
    )


def _non_blank_labels(label_columns: list[Column]) -> Column:
    """Build an array of non-empty labels. ``array_remove`` supports codegen, unlike ``filter`` with a lambda."""
    return F.array_remove(F.array(*label_columns).cast("array<string>"), "")


def split_by_outcome(outcomes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into passed and failed DataFrames."""
    return outcomes.filter(f"dq_result = '{PASSED}'"), outcomes.filter(
        f"dq_result = '{FAILED}'"
    )


def silver_rows(passed_df: DataFrame) -> DataFrame:
    """Drop the data quality columns from passed rows, keeping all source columns, including extra ones."""
    return passed_df.drop(*RULE_LIST_COLUMNS, "dq_result")


def failed_rules_text() -> Column:
    """Format the failed rule labels as ``[a, b]``."""
    return F.expr("concat('[', array_join(dq_rules_failed, ', '), ']')")


def quarantine_rows(failed_df: DataFrame, run: Run, source: str) -> DataFrame:
    """Add the failure reasons, run metadata and partition path under ``source`` to failed rows."""
    return failed_df.withColumns(
        {
            "dq_failed_rules": failed_rules_text(),
            "dq_timestamp": F.lit(run.timestamp),
            "dq_source_path": F.concat(
                F.lit(source), F.expr("concat('/year=', year, '/month=', month, '/')")
            ),
            "dq_job_run_id": F.lit(run.id),
        }
    ).drop(*RULE_LIST_COLUMNS)


def aggregate_rule_outcomes(
    outcomes: DataFrame,
    rules: Sequence[Rule] = STANDARD_RULES,
    by: Sequence[Column] = (),
    **extra_counts: Column,
) -> DataFrame:
    """Count total, passed and failed rows, plus per-rule ``failures``, grouped by partition and ``by``.

    Rules are re-evaluated only for failed rows. ``extra_counts`` maps output names to more conditions to count.
    """
    has_failed = F.col("dq_result") == FAILED
    failures = F.array(
        *(F.count_if(has_failed & ~rule.holds()) for rule in rules)
    ).cast("array<bigint>")
    return outcomes.groupBy(*PARTITION_COLUMNS, *by).agg(
        F.expr("count(*) AS total_records"),
        F.expr(f"count_if(dq_result = '{PASSED}') AS valid_records"),
        F.expr(f"count_if(dq_result = '{FAILED}') AS quarantined_records"),
        failures.alias("failures"),
        *(
            F.count_if(condition).alias(name)
            for name, condition in extra_counts.items()
        ),
    )


def run_health_score() -> Column:
    """Return the unrounded percentage of a run's rows that passed, or 0 if it had no rows."""
    return F.expr("coalesce(try_divide(valid_records, total_records) * 100, 0d)")


def dq_run_report(
    counts_df: DataFrame, rules: Sequence[Rule], run: Run, skipped: Sequence[str] = ()
) -> DataFrame:
    """Expand ``aggregate_rule_outcomes`` output to one row per partition and rule, including ``skipped`` labels.

    A rule fails if any row violates it.
    """
    labels = F.lit([*(rule.label for rule in rules), *skipped]).cast("array<string>")
    outcome = f"CASE WHEN failed_rows > 0 THEN '{FAILED}' WHEN failed_rows = 0 THEN '{PASSED}' ELSE '{SKIPPED}' END"
    return (
        counts_df.select(
            "*",
            F.inline(
                F.arrays_zip(
                    labels.alias("rule_label"), F.col("failures").alias("failed_rows")
                )
            ),
        )
        .withColumns(
            {
                "outcome": F.expr(outcome),
                "run_id": F.lit(run.id),
                "run_year": F.col("year"),
                "run_month": F.col("month"),
                "run_timestamp": F.lit(run.timestamp),
                "data_health_score": run_health_score(),
            }
        )
        .select(
            *schemas.DQ_RESULTS.names,
            *([] if run.rule_set is None else [F.lit(run.rule_set).alias("rule_set")]),
        )
    )


def inspect_quarantine(quarantine: DataFrame) -> DataFrame:
    """Select the columns needed for triage: offending values, failure reasons, timestamp and source path."""
    return quarantine.select(
        "user_session",
        "event_type",
        "price",
        "user_id",
        "dq_failed_rules",
        "dq_timestamp",
        "dq_source_path",
    )


def summarise_quarantine_reasons(quarantine: DataFrame) -> DataFrame:
    """Aggregate quarantined rows and purchase revenue by partition and combination of failed rules."""
    is_purchase = F.expr("event_type = 'purchase'")
    partition_row_count = F.sum("quarantined_rows").over(
        Window.partitionBy(*PARTITION_COLUMNS)
    )
    return (
        quarantine.groupBy(*PARTITION_COLUMNS, "dq_failed_rules")
        .agg(
            F.expr("count(*) AS quarantined_rows"),
            F.count_if(is_purchase).alias("purchase_rows"),
            total(
                "price", is_purchase & is_finite("price") & F.expr("price > 0")
            ).alias("revenue_held"),
        )
        .withColumn("folder_share", F.col("quarantined_rows") / partition_row_count)
    )


def rule_failure_trend(dq_results: DataFrame) -> DataFrame:
    """Compare each rule's monthly failure rate, from its latest run, with that of the previous evaluated month."""
    latest_run_window = Window.partitionBy(*PARTITION_COLUMNS, "rule_label").orderBy(
        F.desc("run_timestamp")
    )
    failure_rate = F.try_divide("failed_rows", "total_records").alias("failure_rate")
    trend_window = Window.partitionBy("rule_label").orderBy(*PARTITION_COLUMNS)
    return (
        dq_results.filter("failed_rows IS NOT NULL")
        .withColumn("age", F.row_number().over(latest_run_window))
        .filter("age = 1")
        .select(*PARTITION_COLUMNS, "rule_label", "failed_rows", failure_rate)
        .withColumn("previous_rate", F.lag("failure_rate").over(trend_window))
        .withColumn("is_worse", F.expr("coalesce(failure_rate > previous_rate, false)"))
    )
