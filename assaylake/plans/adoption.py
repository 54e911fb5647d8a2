"""Activate a rule set on an empty or populated lake by revalidating Silver and Quarantine, without reading Bronze.

An adoption first counts the rows that would change, and stages only the affected months. The lake
is unchanged until the adoption is recorded. After that it can only roll forward: the tables reject
other writers, and the next job on the lake completes the adoption before doing its own work.
"""

import logging
from collections.abc import Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from assaylake.concurrency import run_concurrently
from assaylake.functions.events import category_or_unknown, event_date
from assaylake.functions.months import Month
from assaylake.operators import quality
from assaylake.operators.quality import FAILED, PASSED, Run
from assaylake.operators.rule_sets import MAX_RULES, RuleSet
from assaylake.operators.rules import Rule, passes_all_rules
from assaylake.plans import checked_layers, gold_loads
from assaylake.schemas import (
    AUDIT_COLUMNS,
    BIGINT,
    PARTITION_FIELDS,
    PARTITION_COLUMNS,
    GOLD,
    GOLD_KEY,
    concat_schemas,
    build_schema,
)
from assaylake.sources.frames import create_local_df
from assaylake.sources.lake import Lake
from assaylake.sources.rule_book import CLEARED, IN_FORCE, STAGED
from assaylake.sources.scratch import Scratch
from assaylake.sources.stage import StagingArea
from assaylake.sources.storage import Folder

log = logging.getLogger(__name__)

_MOVED_COUNTS_SCHEMA = concat_schemas(
    PARTITION_FIELDS, build_schema(newly_quarantined=BIGINT, released=BIGINT)
)
_WAS_VALID = "dq_failed_rules IS NULL"
_PURCHASE_RESULT_CHANGED = (
    f"event_type = 'purchase' AND ({_WAS_VALID}) <> (dq_result = '{PASSED}')"
)
_AFFECTED_KEYS = "moved_keys"


def adopt_rule_set(
    lake: Lake,
    rule_table: DataFrame,
    rule_set_name: str,
    run: Run,
    must_exist: bool = True,
    max_rules: int = MAX_RULES,
) -> DataFrame:
    """Activate the named rule set, reclassify the stored rows, and update Gold in a single snapshot.

    Bronze is not read, so repairs and erasures are preserved. A month is written only if a row changes
    layer or its failed rules change. Rules that cannot be applied are reported as skipped. An empty rule
    set would release all of Quarantine, so it raises if ``must_exist`` is set. Returns the number of rows
    moved per month; after an interruption, the counts still cover the whole adoption.
    """
    target_rule_set = RuleSet.read(
        rule_table,
        rule_set_name,
        _drop_audit_columns(_read_stored_rows(lake, [], [])).schema,
        max_rules,
    )
    if must_exist and not target_rule_set.rules:
        raise ValueError(
            f"there is no rule set {rule_set_name} with a rule that can be applied"
        )
    adoption = resume_adoption(lake)
    if not (adoption and adoption.rule_set.is_same_as(target_rule_set)):
        adoption = Adoption.begin(lake, target_rule_set, run)
        adoption.finish()
    return adoption.moved_rows()


def resume_adoption(lake: Lake) -> "Adoption | None":
    """Complete an interrupted adoption, if there is one, using its original rules and run id."""
    if record := lake.rule_book.unfinished():
        adoption = Adoption(lake, record)
        adoption.finish()
        return adoption
    return None


def resolve_rule_set(
    lake: Lake, rules: RuleSet | Sequence[Rule] | None = None
) -> RuleSet:
    """Complete any interrupted adoption, then return the rules a validation job should use (default: the active set)."""
    resume_adoption(lake)
    if rules is None:
        return lake.rule_book.in_force()
    return rules if isinstance(rules, RuleSet) else RuleSet(None, rules)


class Adoption:
    """A recorded rule set adoption. Each step is idempotent, so this run or a later one can retry it."""

    def __init__(
        self, lake: Lake, record: dict[str, Any], scratch: Scratch | None = None
    ):
        self.rule_set = RuleSet.from_json(record["rule_set"])
        self._lake = lake.unguarded()
        self._record = record
        self._scratch = scratch
        self._run = Run(
            record["run_id"],
            datetime.fromisoformat(record["started_at"]),
            self.rule_set.name,
        )
        self._stage = StagingArea(
            lake.silver.stages / record["id"], StructType.fromJson(record["columns"])
        )
        self._moved_keys = self._stage.folder / _AFFECTED_KEYS
        self._tallies = checked_layers.index_counts_by_month(record["months"])
        self._shrinking = self._months_with("newly_quarantined")
        self._changed = self._months_with("newly_quarantined", "released", "relabelled")

    @classmethod
    def begin(cls, lake: Lake, rule_set: RuleSet, run: Run) -> "Adoption":
        """Count the changes, stage the affected months' rows under the new rules, and record the adoption."""
        lake.rule_book.require_settled()
        for table in (lake.silver, lake.quarantine):
            table.settle_appends()
        stored_df = _read_stored_rows(lake)
        scratch = Scratch(lake.spark, lake.silver.stages)
        with scratch.released_on_error():
            if lake.gold.exists():
                monthly_counts_df = _count_changes_and_write_keys(
                    stored_df, rule_set.rules, scratch.folder / _AFFECTED_KEYS
                )
            else:
                monthly_counts_df = _count_changes(stored_df, rule_set.rules)
            record = {
                "id": scratch.folder.name,
                "run_id": run.id,
                "started_at": run.timestamp,
                "rule_set": rule_set.to_json(),
                "columns": _drop_audit_columns(stored_df).schema.jsonValue(),
                "months": [row.asDict() for row in monthly_counts_df.collect()],
            }
            adoption = cls(lake, record, scratch)
            adoption._stage_rows()
        scratch.retain()
        lake.rule_book.record(record, STAGED)
        return adoption

    def write_silver(self) -> None:
        """Overwrite the Silver partitions that lose rows, and append to those that only gain rows."""
        if self._lake.rule_book.unfinished()["step"] == STAGED:
            self._lake.silver.clear(self._shrinking)
            self._lake.rule_book.record(self._record, CLEARED)
        self._lake.silver.take_in(self._stage.accepted)

    def write_quarantine(self) -> None:
        checked_layers.overwrite_quarantine(
            self._lake, self._stage, self._changed, self.rule_set, self._run
        )

    def correct_gold(self) -> None:
        """Recompute only the Gold keys (day and category) for which a purchase changed layer."""
        if months := self._months_for_gold():
            key_counts_df = self._lake.spark.read.schema(GOLD).parquet(
                self._moved_keys.path
            )
            affected_keys_df = key_counts_df.filter("event_date IS NOT NULL").select(
                *GOLD_KEY
            )
            gold_loads.recompute_keys(
                self._lake, affected_keys_df, months, f"rule set {self.rule_set.name}"
            )

    def append_dq_results(self) -> None:
        if self._tallies:
            report = checked_layers.build_rule_report(
                self._lake, self._tallies, self.rule_set, self._run
            )
            self._lake.dq_results.append_once(report, self._record["id"])

    def finish(self) -> None:
        if self._changed:
            if not self._stage.folder.exists():
                raise FileNotFoundError(
                    f"the adoption cannot go on without its rows in {self._stage.folder}"
                )
            run_concurrently(self._lake.spark, self.write_silver, self.write_quarantine)
            checked_layers.reconcile_counts(self._lake, self._changed)
        run_concurrently(self._lake.spark, self.correct_gold, self.append_dq_results)
        self._lake.rule_book.record(self._record, IN_FORCE)
        for rule in self.rule_set.skipped:
            log.warning(
                "skipped rule %s (%s) of the set %s",
                rule.rule_id,
                rule.rule_label,
                self.rule_set.name,
            )
        if self._scratch:
            self._scratch.release()
        else:
            log.warning(
                "finished a stopped adoption; %s is no longer needed",
                self._stage.folder,
            )

    def moved_rows(self) -> DataFrame:
        rows = [
            [counts[name] for name in _MOVED_COUNTS_SCHEMA.names]
            for counts in self._record["months"]
        ]
        return create_local_df(self._lake.spark, sorted(rows), _MOVED_COUNTS_SCHEMA)

    def _months_with(self, *change_types: str) -> checked_layers.CountsByMonth:
        return checked_layers.index_counts_by_month(
            counts
            for counts in self._record["months"]
            if any(map(counts.get, change_types))
        )

    def _months_for_gold(self) -> list[Month]:
        return (
            list(self._months_with("moved_purchases"))
            if self._lake.gold.exists()
            else []
        )

    def _stage_rows(self) -> None:
        """Stage the affected rows and validate their counts, since staging will temporarily hold the only copy."""
        if self._changed:
            affected_df = _drop_audit_columns(
                _read_stored_rows(self._lake, self._shrinking, self._changed)
            )
            self._stage.add(affected_df, passes_all_rules(self.rule_set.rules))
            accepted_counts = {
                Month(counts["year"], counts["month"]): counts["released"]
                for counts in self._record["months"]
            }
            accepted_counts |= {
                month: counts.valid_records for month, counts in self._shrinking.items()
            }
            expected = {
                month: (accepted_counts[month], counts.quarantined_records)
                for month, counts in self._changed.items()
            }
            checked_layers.validate_row_counts(
                self._stage.accepted, self._stage.rejected, expected
            )


def _read_stored_rows(
    lake: Lake,
    silver_months: Sequence[Month] | None = None,
    quarantine_months: Sequence[Month] | None = None,
) -> DataFrame:
    silver = lake.silver.read(silver_months)
    quarantine = lake.quarantine.read(quarantine_months)
    return silver.unionByName(quarantine, allowMissingColumns=True)


def _drop_audit_columns(stored_df: DataFrame) -> DataFrame:
    return stored_df.drop(*AUDIT_COLUMNS)


def _count_changes(
    stored_df: DataFrame, rules: Sequence[Rule], group_by: Sequence[Column] = ()
) -> DataFrame:
    """Count each month's rule outcomes and changed rows in a single scan of the columns the rules reference."""
    is_failed = F.expr(f"dq_result = '{FAILED}'")
    return quality.aggregate_rule_outcomes(
        quality.row_outcomes(stored_df, rules),
        rules,
        group_by,
        newly_quarantined=F.expr(_WAS_VALID) & is_failed,
        released=~F.expr(_WAS_VALID) & ~is_failed,
        relabelled=is_failed
        & (F.col("dq_failed_rules") != quality.failed_rules_text()),
        moved_purchases=F.expr(_PURCHASE_RESULT_CHANGED),
    )


def _count_changes_and_write_keys(
    stored_df: DataFrame, rules: Sequence[Rule], folder: Folder
) -> DataFrame:
    """Run ``_count_changes`` and, in the same scan, write the affected Gold keys to ``folder``.

    Purchases that change layer are grouped by Gold key, and all other rows under a null key. The folder
    therefore holds at most one row per month and key, and the monthly totals are summed from those rows.
    """
    result_changed = F.expr(_PURCHASE_RESULT_CHANGED)
    key_columns = [
        F.when(result_changed, event_date()).alias("event_date"),
        F.when(result_changed, category_or_unknown()).alias("category_code"),
    ]
    key_counts_df = _count_changes(stored_df, rules, key_columns)
    key_counts_df.write.parquet(folder.path)
    count_columns = key_counts_df.drop(
        *PARTITION_COLUMNS, *GOLD_KEY, "failures"
    ).columns
    failures = F.array(
        *(F.sum(F.col("failures")[index]) for index in range(len(rules)))
    ).cast("array<bigint>")
    saved_counts_df = folder.spark.read.schema(key_counts_df.schema).parquet(
        folder.path
    )
    return saved_counts_df.groupBy(*PARTITION_COLUMNS).agg(
        *(F.sum(name).alias(name) for name in count_columns), failures.alias("failures")
    )
