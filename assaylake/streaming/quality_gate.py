"""Streaming data quality validation for typed events and incoming CSV files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from assaylake.concurrency import run_concurrently
from assaylake.operators import csv_lines, quality
from assaylake.operators.quality import Run
from assaylake.operators.rule_sets import RuleSet
from assaylake.operators.rules import Rule, passes_all_rules
from assaylake.plans import ingest
from assaylake.plans.adoption import Adoption, resolve_rule_set
from assaylake.schemas import EVENTS, PARTITION_COLUMNS
from assaylake.sources.lake import BRONZE_EVENTS, Lake
from assaylake.sources.lines import read_text_stream, extract_lines_and_headers
from assaylake.sources.monthly import well_sized
from assaylake.streaming.runner import MicroBatch, start_stream


def validate_and_append(
    lake: Lake,
    events: DataFrame,
    token: str,
    rules: RuleSet | Sequence[Rule] | None = None,
) -> RuleSet:
    """Append events to Silver or Quarantine, with a quality report, once per ``token``. Return the rule set applied.

    A retry must split the events exactly as the first attempt did, or rows would be lost or duplicated.
    If a new rule set was adopted in between, rows are written using the original set and then reclassified.
    """
    current_rule_set = resolve_rule_set(lake, rules)
    rule_set = (
        lake.rule_book.first_used_for(token) if rules is None else current_rule_set
    )
    run = Run(token, rule_set=rule_set.name)
    skipped_labels = [definition.rule_label for definition in rule_set.skipped]
    outcomes_df = quality.row_outcomes(
        rule_set.with_tested_columns(events), rule_set.rules
    )
    valid_df, invalid_df = quality.split_by_outcome(outcomes_df)
    report_df = quality.dq_run_report(
        quality.aggregate_rule_outcomes(outcomes_df, rule_set.rules),
        rule_set.rules,
        run,
        skipped_labels,
    )
    run_concurrently(
        lake.spark,
        lambda: lake.silver.append_once(quality.silver_rows(valid_df), token),
        lambda: lake.quarantine.append_once(
            well_sized(quality.quarantine_rows(invalid_df, run, BRONZE_EVENTS)), token
        ),
        lambda: lake.dq_results.append_once(well_sized(report_df), token),
    )
    if not rule_set.is_same_as(current_rule_set):
        Adoption.begin(lake, current_rule_set, Run(token)).finish()
    return rule_set


def start_quality_gate(
    events: DataFrame,
    lake: Lake,
    rules: RuleSet | Sequence[Rule] | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Validate events as they arrive. The output layers use the same layout as the monthly job."""
    return start_stream(
        events,
        lake,
        "quality_gate",
        lambda batch: validate_and_append(lake, batch.rows, batch.token, rules),
        every,
    )


def start_file_ingest(
    lake: Lake,
    files_per_batch: int = 1_000,
    rules: RuleSet | Sequence[Rule] | None = None,
    every: str | None = None,
    line_break: str | None = None,
) -> StreamingQuery:
    """Watch Bronze for new files, and validate and ingest each one exactly once.

    A file's ledger entry is written last, so its presence means all of the file's lines are stored.
    """

    def process_batch(batch: MicroBatch) -> None:
        lines_df = batch.scratch.keep(
            csv_lines.parse_events(*extract_lines_and_headers(batch.rows))
        )
        events_df = lines_df.filter("NOT malformed").select(*EVENTS.names, "extras")
        rule_set, _ = run_concurrently(
            lake.spark,
            lambda: validate_and_append(lake, events_df, batch.token, rules),
            lambda: lake.malformed_lines.append_once(
                ingest.malformed_lines(lines_df), batch.token
            ),
        )
        is_valid = passes_all_rules(rule_set.rules).eqNullSafe(True)
        ledger_df = (
            rule_set.with_tested_columns(lines_df)
            .groupBy("file_path", *PARTITION_COLUMNS)
            .agg(
                F.expr("count_if(malformed AND line_no > 1) AS malformed_lines"),
                F.count_if(~F.col("malformed") & is_valid).alias("valid_rows"),
                F.count_if(~F.col("malformed") & ~is_valid).alias("quarantined_rows"),
            )
        )
        lake.file_ledger.append_once(well_sized(ledger_df), batch.token)

    return start_stream(
        read_text_stream(lake, files_per_batch, line_break),
        lake,
        "file_ingest",
        process_batch,
        every,
    )


def read_ingested_files(lake: Lake) -> DataFrame:
    """Return one ledger row per file, summing the counts of files ingested across several batches."""
    count_aggs = (
        F.sum(name).alias(name)
        for name in ("malformed_lines", "valid_rows", "quarantined_rows")
    )
    return lake.file_ledger.read().groupBy("file_path").agg(*count_aggs)
