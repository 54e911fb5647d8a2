"""Monthly data quality job: split Bronze into Silver and Quarantine, and write a rule report."""

import logging
from collections.abc import Iterable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.concurrency import run_concurrently
from assaylake.functions.events import is_finite, total
from assaylake.functions.months import Month, in_months, collect_months
from assaylake.operators import quality
from assaylake.operators.quality import FAILED, PASSED, Run
from assaylake.operators.rule_sets import RuleSet
from assaylake.operators.rules import Rule, passes_all_rules, validate_rules
from assaylake.plans import checked_layers
from assaylake.plans.adoption import resolve_rule_set
from assaylake.plans.checked_layers import MonthCounts
from assaylake.schemas import PARTITION_COLUMNS
from assaylake.sources.lake import Lake
from assaylake.sources.scratch import Scratch
from assaylake.sources.stage import StagingArea

log = logging.getLogger(__name__)


class QualityCheck:
    """Validates months of Bronze and stages the valid and invalid rows for Silver and Quarantine.

    The constructor modifies no layer, and raises if a requested month is empty and not in ``may_be_empty``.
    It scans Bronze once, regardless of size, and stages both outputs next to Silver without a shuffle.
    Each write then overwrites the output of any earlier attempt. The report is written last, after the
    stored row counts are reconciled, so a month with a report is complete.
    """

    def __init__(
        self,
        bronze: DataFrame,
        lake: Lake,
        run: Run,
        months: Iterable[Month] | None = None,
        rules: RuleSet | Sequence[Rule] | None = None,
        may_be_empty: Iterable[Month] = (),
    ):
        self.lake = lake
        self.rule_set = resolve_rule_set(lake, rules)
        self.run, self.rules = run.under(self.rule_set.name), self.rule_set.rules
        requested_months = None if months is None else set(months)
        events = self.rule_set.with_tested_columns(bronze)
        validate_rules(self.rules, events)
        if requested_months is not None:
            _require_non_empty_months(
                events, sorted(requested_months.difference(may_be_empty))
            )
            events = events.filter(in_months(requested_months))
        events = quality.silver_rows(events)
        self._scratch = Scratch(lake.spark, lake.silver.stages)
        self._stage = StagingArea(self._scratch.folder, events.schema)
        with self._scratch.released_on_error():
            if requested_months != set():
                self._stage.add(events, passes_all_rules(self.rules))
            self.months = sorted(
                requested_months
                or {*self._stage.accepted.months(), *self._stage.rejected.months()}
            )

    def write_silver(self) -> None:
        self._stage.require_all(
            counts.total_records for counts in self._tallies.values()
        )
        self.lake.silver.take_in(self._stage.accepted, replacing=self.months)

    def write_quarantine(self) -> None:
        checked_layers.overwrite_quarantine(
            self.lake, self._stage, self.months, self.rule_set, self.run
        )

    def append_dq_results(self) -> None:
        self.lake.dq_results.append(
            checked_layers.build_rule_report(
                self.lake, self._tallies, self.rule_set, self.run
            )
        )

    def write(self) -> "QualityCheck":
        with self._scratch:
            if self.months:
                run_concurrently(
                    self.lake.spark, self.write_silver, self.write_quarantine
                )
                checked_layers.reconcile_counts(self.lake, self._tallies)
                self.append_dq_results()
        for month, counts in sorted(self._tallies.items()):
            log.info(
                "%s: %d rows passed, %d quarantined",
                month,
                counts.valid_records,
                counts.quarantined_records,
            )
        return self

    def summary(self) -> DataFrame:
        """Return one row per month with its row counts and health score."""
        counts = checked_layers.counts_to_df(self.lake, self._tallies).drop("failures")
        return counts.withColumn("data_health_score", quality.run_health_score())

    @cached_property
    def _tallies(self) -> dict[Month, MonthCounts]:
        """Row counts per month, computed before the accepted files are moved out of staging.

        Accepted rows are counted from the Parquet footers; only rejected rows are scanned.
        """
        passed = self._stage.accepted.read().select(
            *PARTITION_COLUMNS, F.lit(PASSED).alias("dq_result")
        )
        failed = self._stage.rejected.read().withColumn("dq_result", F.lit(FAILED))
        outcomes = quality.aggregate_rule_outcomes(
            failed.unionByName(passed, allowMissingColumns=True), self.rules
        )
        zero_counts = MonthCounts(0, 0, 0, [0] * len(self.rules))
        return dict.fromkeys(
            self.months, zero_counts
        ) | checked_layers.index_counts_by_month(outcomes.collect())


def _require_non_empty_months(events: DataFrame, months: Sequence[Month]) -> None:
    """Raise if any of ``months`` has no rows. Each check stops at the first row it finds."""
    empty_flags = run_concurrently(
        events.sparkSession,
        *(events.filter(in_months([month])).isEmpty for month in months),
    )
    if empty_months := [
        str(month) for month, is_empty in zip(months, empty_flags) if is_empty
    ]:
        raise ValueError(f"Bronze has no rows for {', '.join(empty_months)}")


def bronze_to_silver(
    bronze: DataFrame,
    lake: Lake,
    run: Run,
    months: Iterable[Month] | None = None,
    rules: RuleSet | Sequence[Rule] | None = None,
    may_be_empty: Iterable[Month] = (),
) -> QualityCheck:
    """Validate the given months, or all of Bronze, and overwrite their Silver and Quarantine partitions.

    ``rules`` overrides the lake's active rule set for this run. Months that this run id has already
    completed with the same rule set are skipped, so restarting an interrupted run resumes it.
    """
    rule_set = resolve_rule_set(lake, rules)
    completed_months = get_completed_months(lake, run.under(rule_set.name))
    if months is not None:
        months = set(months) - completed_months
    elif completed_months:
        bronze = bronze.filter(~in_months(completed_months))
    return QualityCheck(bronze, lake, run, months, rule_set, may_be_empty).write()


def check_month_by_month(
    bronze: DataFrame,
    lake: Lake,
    run: Run,
    months: Iterable[Month],
    rules: RuleSet | Sequence[Rule] | None = None,
) -> None:
    """Run the job one month at a time, so that a failure loses at most one month's work."""
    rule_set = resolve_rule_set(lake, rules)
    for month in sorted(
        set(months) - get_completed_months(lake, run.under(rule_set.name))
    ):
        QualityCheck(bronze, lake, run, [month], rule_set).write()


def get_completed_months(lake: Lake, run: Run) -> set[Month]:
    """Return the months that have a stored report for this run id and rule set."""
    if not lake.dq_results.folder.exists():
        return set()
    reports = lake.dq_results.read()
    rule_set = F.col("rule_set") if "rule_set" in reports.columns else F.lit(None)
    return set(
        collect_months(
            reports.filter(
                (F.col("run_id") == run.id) & rule_set.eqNullSafe(run.rule_set)
            )
        )
    )


def read_stored_layers(lake: Lake, months: Iterable[Month] | None = None) -> DataFrame:
    """Return the union of Silver and Quarantine, with each row's source in the ``layer`` column."""
    months = None if months is None else list(months)
    silver = lake.silver.read(months).withColumn("layer", F.lit("silver"))
    quarantine = lake.quarantine.read(months).withColumn("layer", F.lit("quarantine"))
    return silver.unionByName(quarantine, allowMissingColumns=True)


def layer_totals(lake: Lake) -> DataFrame:
    """Return each month's row counts per layer and the ``revenue`` of Silver purchases with a finite price."""
    is_valid_purchase = F.expr(
        "layer = 'silver' AND event_type = 'purchase'"
    ) & is_finite("price")
    return (
        read_stored_layers(lake)
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            F.expr("count_if(layer = 'silver') AS silver_rows"),
            F.expr("count_if(layer = 'quarantine') AS quarantine_rows"),
            total("price", is_valid_purchase).alias("revenue"),
        )
    )


def layer_inventory(lake: Lake) -> DataFrame:
    """Return each month's Silver, Quarantine and report row counts, and the sum of Silver prices."""
    reports = lake.dq_results.read().selectExpr(
        *PARTITION_COLUMNS, "'dq_results' AS layer"
    )
    return (
        read_stored_layers(lake)
        .select(*PARTITION_COLUMNS, "layer", "price")
        .unionByName(reports, allowMissingColumns=True)
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            F.expr("count_if(layer = 'silver') AS silver_rows"),
            F.expr("count_if(layer = 'quarantine') AS quarantine_rows"),
            total("price", "layer = 'silver'").alias("silver_price_total"),
            F.expr("count_if(layer = 'dq_results') AS dq_result_rows"),
        )
    )
