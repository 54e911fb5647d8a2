"""End-to-end pipeline: ingest, validate, load Gold, register the report views and verify the result."""

from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.concurrency import run_concurrently
from assaylake.functions.months import Month, in_months
from assaylake.operators import reports, revenue
from assaylake.operators.quality import Run
from assaylake.operators.rule_sets import RuleSet
from assaylake.operators.rules import Rule
from assaylake.plans import chunk_job, gold_loads, views
from assaylake.plans.adoption import resolve_rule_set
from assaylake.plans.catch_up import DeliveryCheckpoint
from assaylake.schemas import PARTITION_COLUMNS, GOLD_KEY, GOLD_MEASURES
from assaylake.sources.chunks import CHUNK_ROWS
from assaylake.sources.lake import Lake


def run_pipeline(
    lake: Lake,
    run: Run,
    months: Iterable[Month] | None = None,
    source: DataFrame | None = None,
    rules: RuleSet | Sequence[Rule] | None = None,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Process ``months``, or all of Bronze, through every layer and return the lake's monthly overview.

    If ``source`` is given, it is ingested into Bronze first; otherwise the existing Bronze data is used.
    ``rules`` defaults to the lake's active rule set. The processed deliveries are checkpointed, so a
    later ``catch_up`` skips them.
    """
    months = None if months is None else sorted(set(months))
    if source is not None:
        lake.bronze.land(source, months, chunk_rows)
    deliveries = chunk_job.resolve_deliveries(lake, months)
    months = list(deliveries)
    chunk_job.check_deliveries(lake, run, deliveries, rules)
    base_snapshot = lake.gold.latest()
    gold_loads.load_months(gold_loads.create_gold(lake), lake.silver.read(months))
    checks = partial(verify_counts, lake, run, months), partial(
        verify_gold, lake, months, rules, base_snapshot
    )
    run_concurrently(lake.spark, partial(views.register_lake, lake), *checks)
    DeliveryCheckpoint(lake).mark_done(deliveries)
    return build_monthly_overview(lake)


def verify_counts(lake: Lake, run: Run, months: Sequence[Month]) -> None:
    """Raise if the Silver and Quarantine row counts differ from those the run reported for Bronze."""
    columns = [
        *PARTITION_COLUMNS,
        "valid_records",
        "quarantined_records",
        "total_records",
    ]
    run_reports = lake.dq_results.read(months).filter(F.col("run_id") == run.id)
    latest = F.max_by(F.struct(*columns), "run_timestamp").alias("report")
    reported = (
        run_reports.groupBy(*PARTITION_COLUMNS)
        .agg(latest)
        .select("report.*")
        .filter("total_records > 0")
    )
    stored = reports.layer_counts(
        lake.silver.read(months), lake.quarantine.read(months)
    )
    if mismatch := reported.exceptAll(stored).take(1):
        raise RuntimeError(
            f"the stored layers do not match the run's report: {mismatch[0]}"
        )


def verify_gold(
    lake: Lake,
    months: Sequence[Month],
    rules: RuleSet | Sequence[Rule] | None = None,
    since: int = 0,
) -> None:
    """Raise if the Gold rows loaded after snapshot ``since`` do not match the aggregates of the valid Silver rows.

    The check is bidirectional: it also raises if those loads wrote a key that has no valid purchase.
    """
    measures = f"struct({', '.join(GOLD_MEASURES)})"
    rule_set = resolve_rule_set(lake, rules)
    purchases = revenue.dated_purchases(rule_set.valid_rows(lake.silver.read(months)))
    expected = (
        revenue.daily_revenue(purchases, PARTITION_COLUMNS)
        .groupBy(*GOLD_KEY)
        .agg(F.expr(f"max_by({measures}, concat(year, month)) AS expected"))
    )
    stored = lake.gold.read().selectExpr(*GOLD_KEY, f"{measures} AS stored")
    diff = expected.join(stored, GOLD_KEY, "left").filter(
        revenue.measures_differ(F.col("stored"), F.col("expected"))
    )
    unexpected = lake.gold.keys_written_after(since).join(
        expected, GOLD_KEY, "left_anti"
    )
    mismatch, unexpected_sample = run_concurrently(
        lake.spark, lambda: diff.take(1), lambda: unexpected.take(1)
    )
    if unexpected_sample and not mismatch:
        other_purchases = revenue.dated_purchases(
            rule_set.valid_rows(lake.silver.read().filter(~in_months(months)))
        )
        mismatch = unexpected.join(
            other_purchases.select(*GOLD_KEY).distinct(), GOLD_KEY, "left_anti"
        ).take(1)
    if mismatch:
        raise RuntimeError(
            f"Gold does not match the valid rows of Silver: {mismatch[0]}"
        )


def build_monthly_overview(lake: Lake) -> DataFrame:
    """Return the valid and quarantined row counts and the Gold partition totals for each validated month."""
    gold_totals = (
        lake.gold.read()
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            F.expr("count(*) AS gold_rows"),
            F.expr("sum(total_revenue) AS monthly_revenue"),
            F.expr("sum(purchase_count) AS total_purchases"),
        )
    )
    counts = reports.layer_counts(lake.silver.read(), lake.quarantine.read()).drop(
        "total_records"
    )
    return counts.join(gold_totals, PARTITION_COLUMNS, "left").fillna(0)
