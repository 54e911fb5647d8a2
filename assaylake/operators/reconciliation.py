"""Reconcile the validated layers against Bronze to detect missing, extra or modified rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.functions.months import Month, in_months
from assaylake.schemas import (
    BIGINT,
    EVENTS,
    PARTITION_FIELDS,
    PARTITION_COLUMNS,
    concat_schemas,
    build_schema,
)
from assaylake.sources.frames import create_local_df

_RECONCILIATION_SCHEMA = concat_schemas(
    PARTITION_FIELDS,
    build_schema(
        bronze_rows=BIGINT, stored_rows=BIGINT, missing_rows=BIGINT, surplus_rows=BIGINT
    ),
)


def reconcile_rows(bronze: DataFrame, target: DataFrame) -> DataFrame:
    """Count the missing and extra rows in ``target`` relative to Bronze, per month.

    Matching row counts can hide a replaced row, and a full comparison shuffles the whole lake. Each month
    is therefore checksummed first by summing 64-bit row hashes, and only mismatched months are compared.
    """
    signed_df = bronze.selectExpr(*EVENTS.names, "1 AS sign").union(
        target.selectExpr(*EVENTS.names, "-1")
    )
    # xxhash64 ignores nulls, so also hash a null indicator for each column.
    row_hash = (
        f"xxhash64({', '.join(f'{name}, {name} IS NULL' for name in EVENTS.names)})"
    )
    totals_df = signed_df.groupBy(*PARTITION_COLUMNS).agg(
        F.expr("count_if(sign > 0) AS bronze_rows"),
        F.expr("count_if(sign < 0) AS stored_rows"),
        F.expr(
            f"sum(CAST({row_hash} AS DECIMAL(20)) * sign) <> 0 OR sum(sign) <> 0 AS differs"
        ),
    )
    totals_by_month = {Month(row.year, row.month): row for row in totals_df.collect()}
    diff_df = (
        signed_df.filter(
            in_months(month for month, row in totals_by_month.items() if row.differs)
        )
        .groupBy(*EVENTS.names)
        .agg(F.expr("sum(sign) AS gap"))
        .groupBy(*PARTITION_COLUMNS)
        .agg(F.expr("sum(greatest(gap, 0))"), F.expr("sum(greatest(-gap, 0))"))
    )
    diffs_by_month = {
        Month(year, month): counts for year, month, *counts in diff_df.collect()
    }
    result = [
        (*row[:4], *diffs_by_month.get(month, (0, 0)))
        for month, row in sorted(totals_by_month.items())
    ]
    return create_local_df(bronze.sparkSession, result, _RECONCILIATION_SCHEMA)
