"""Data quality acceptance test: known bad rows must be quarantined and never reach Gold."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.concurrency import run_concurrently
from assaylake.functions.months import Month, in_months
from assaylake.operators import merge, revenue
from assaylake.operators.quality import Run
from assaylake.plans import gold_loads, quality_job
from assaylake.schemas import (
    BIGINT,
    DOUBLE,
    EVENT_COLUMNS,
    GOLD_KEY,
    TEXT,
    build_schema,
)
from assaylake.sources.frames import create_local_df
from assaylake.sources.lake import Lake

_RUN_SCHEMA = build_schema(
    run_name=TEXT,
    valid_records=BIGINT,
    quarantined_records=BIGINT,
    user_and_price_failures=BIGINT,
    gold_rows=BIGINT,
    gold_revenue=DOUBLE,
)


class AcceptanceError(AssertionError):
    """Raised when an injected bad row is missing from Quarantine or changes Gold."""


def run_injection_test(
    bronze: DataFrame, month: Month, bad_rows: DataFrame
) -> DataFrame:
    """Run the production jobs on a month in two scratch lakes: ``plain``, and ``injected`` with ``bad_rows`` added.

    Raises unless every bad row is quarantined and Gold is identical in both lakes. Returns each run's counts.
    """
    events = bronze.filter(in_months([month]))
    results = run_concurrently(
        bronze.sparkSession,
        lambda: _run_in_scratch_lake(events, month),
        lambda: _run_in_scratch_lake(events.unionByName(bad_rows), month),
    )
    lakes = dict(zip(("plain", "injected"), results))
    baseline_df, injected_df = (
        lake.quarantine.read().select(*EVENT_COLUMNS) for lake in lakes.values()
    )
    if (
        not baseline_df.union(bad_rows.select(*EVENT_COLUMNS))
        .exceptAll(injected_df)
        .isEmpty()
    ):
        raise AcceptanceError("an injected row is missing from Quarantine")
    baseline_df, injected_df = (lake.gold.read() for lake in lakes.values())
    if not merge.compute_sync_changes(
        baseline_df, injected_df, GOLD_KEY, revenue.measures_differ
    ).isEmpty():
        raise AcceptanceError("an injected row changed Gold")
    return create_local_df(
        bronze.sparkSession,
        [(name, *_collect_layer_counts(lake)) for name, lake in lakes.items()],
        _RUN_SCHEMA,
    )


def _run_in_scratch_lake(events: DataFrame, month: Month) -> Lake:
    lake = Lake.temporary(events.sparkSession)
    quality_job.bronze_to_silver(events, lake, Run.new("acceptance"))
    gold_loads.create_gold(lake)
    gold_loads.load_gold_month(lake, month)
    return lake


def _collect_layer_counts(lake: Lake) -> Sequence:
    layers_df = quality_job.read_stored_layers(lake).select("layer", "dq_failed_rules")
    gold_df = lake.gold.read().selectExpr("'gold' AS layer", "total_revenue")
    fails_both_rules = "contains(dq_failed_rules, 'user_id_complete') AND contains(dq_failed_rules, 'price_non_negative')"
    return (
        layers_df.unionByName(gold_df, allowMissingColumns=True)
        .agg(
            F.expr("count_if(layer = 'silver')"),
            F.expr("count_if(layer = 'quarantine')"),
            F.expr(f"count_if({fails_both_rules})"),
            F.expr("count_if(layer = 'gold')"),
            F.expr("coalesce(sum(total_revenue), 0d)"),
        )
        .first()
    )
