"""Shared row count and reconciliation helpers for the jobs that route rows to Silver and Quarantine."""

from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql.types import ArrayType

from assaylake.functions.months import Month
from assaylake.operators import quality, reports
from assaylake.operators.quality import Run
from assaylake.operators.rule_sets import RuleSet
from assaylake.schemas import BIGINT, PARTITION_FIELDS, concat_schemas, build_schema
from assaylake.sources.frames import create_local_df
from assaylake.sources.lake import BRONZE_EVENTS, Lake
from assaylake.sources.monthly import MonthlyTable, well_sized
from assaylake.sources.stage import StagingArea

_MONTH_COUNTS_SCHEMA = concat_schemas(
    PARTITION_FIELDS,
    build_schema(
        total_records=BIGINT,
        valid_records=BIGINT,
        quarantined_records=BIGINT,
        failures=ArrayType(BIGINT),
    ),
)


class MonthCounts(NamedTuple):
    """A month's total, valid and quarantined row counts, and its failure count per rule."""

    total_records: int
    valid_records: int
    quarantined_records: int
    failures: list[int]


CountsByMonth = Mapping[Month, MonthCounts]


def index_counts_by_month(
    outcomes: Iterable[Row | Mapping],
) -> dict[Month, MonthCounts]:
    """Index the collected rows of ``quality.aggregate_rule_outcomes`` by month."""
    return {
        Month(row["year"], row["month"]): MonthCounts(
            *(row[name] for name in MonthCounts._fields)
        )
        for row in outcomes
    }


def counts_to_df(lake: Lake, counts_by_month: CountsByMonth) -> DataFrame:
    return create_local_df(
        lake.spark,
        [
            (month.year, month.month, *counts_by_month[month])
            for month in sorted(counts_by_month)
        ],
        _MONTH_COUNTS_SCHEMA,
    )


def overwrite_quarantine(
    lake: Lake, stage: StagingArea, months: Iterable[Month], rule_set: RuleSet, run: Run
) -> None:
    """Overwrite these months of Quarantine with the staged rejected rows, annotated with the rules they failed."""
    rejected_months = stage.rejected.months()
    failed_df = quality.row_outcomes(
        stage.rejected.read(rejected_months), rule_set.rules
    )
    lake.quarantine.replace(
        well_sized(quality.quarantine_rows(failed_df, run, BRONZE_EVENTS)),
        rejected_months,
    )
    lake.quarantine.clear(set(months) - set(rejected_months))


def reconcile_counts(lake: Lake, counts_by_month: CountsByMonth) -> None:
    """Raise unless the row counts stored in Silver and Quarantine match the expected counts for each month."""
    expected = {
        month: (counts.valid_records, counts.quarantined_records)
        for month, counts in counts_by_month.items()
    }
    validate_row_counts(lake.silver, lake.quarantine, expected)


def validate_row_counts(
    valid_table: MonthlyTable,
    rejected_table: MonthlyTable,
    expected: Mapping[Month, tuple[int, int]],
) -> None:
    """Raise unless both tables have the expected row counts per month. Counts come from the Parquet footers."""
    counts_df = reports.layer_counts(
        valid_table.read(expected), rejected_table.read(expected)
    )
    actual = {
        Month(row.year, row.month): (row.valid_records, row.quarantined_records)
        for row in counts_df.collect()
    }
    for month, expected_counts in expected.items():
        if (actual_counts := actual.get(month, (0, 0))) != expected_counts:
            raise RuntimeError(
                f"{valid_table.folder} and {rejected_table.folder} hold {actual_counts} rows of {month}, not {expected_counts}"
            )


def build_rule_report(
    lake: Lake, counts_by_month: CountsByMonth, rule_set: RuleSet, run: Run
) -> DataFrame:
    """Return one row per month and rule, including skipped rules, coalesced so one task writes one file per month."""
    skipped_labels = [definition.rule_label for definition in rule_set.skipped]
    return quality.dq_run_report(
        counts_to_df(lake, counts_by_month), rule_set.rules, run, skipped_labels
    ).coalesce(1)
