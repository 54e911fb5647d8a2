"""Looking at raw events month by month: samples, column profiles and drift."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, IntegralType

from assaylake.functions.columns import quoted, text_literal
from assaylake.functions.events import is_finite
from assaylake.functions.months import Month, in_months, count_rows_by_month
from assaylake.operators.quality import evaluate_rules
from assaylake.schemas import (
    BIGINT,
    BOOLEAN,
    PARTITION_FIELDS,
    PARTITION_COLUMNS,
    TEXT,
    concat_schemas,
    build_schema,
)
from assaylake.sources.frames import create_local_df

# Each unpivoted value is stored in the column that matches its type; the other columns are null.
VALUE_COLUMNS = {"text": "STRING", "whole": "BIGINT", "number": "DOUBLE"}

DRIFT_COLUMNS = ("event_type", "category_code", "brand", "product_id")

_COMPARISON_SCHEMA = concat_schemas(
    PARTITION_FIELDS,
    build_schema(
        later_year=TEXT, later_month=TEXT, is_later=BOOLEAN, folder_rows=BIGINT
    ),
)


def bronze_sample(events: DataFrame, month: Month, size: int = 10) -> DataFrame:
    """Return up to ``size`` arbitrary rows from one month. There is no sort, so the scan can stop early."""
    return events.filter(in_months([month])).limit(size)


def bronze_profile(events: DataFrame) -> DataFrame:
    """Count rows, null user ids and negative prices per month, as a cross-check independent of the rules."""
    return events.groupBy(*PARTITION_COLUMNS).agg(
        F.expr("count(*) AS total"),
        F.expr("count_if(user_id IS NULL) AS null_user_id"),
        F.expr("count_if(price < 0) AS negative_price"),
    )


def get_value_column(df: DataFrame, name: str) -> str:
    """Return the ``VALUE_COLUMNS`` key that matches the data type of the column ``name``."""
    data_type = df.schema[name].dataType
    if isinstance(data_type, IntegralType):
        return "whole"
    return "number" if isinstance(data_type, FractionalType) else "text"


def value_counts(events: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each value, including null, as ``copies`` per month and ``column_name`` in a single scan."""
    stack_args = []
    for name in columns:
        target_col = get_value_column(events, name)
        stack_args.append(text_literal(name))
        stack_args += [
            f"CAST({quoted(name) if value_col == target_col else 'NULL'} AS {sql_type})"
            for value_col, sql_type in VALUE_COLUMNS.items()
        ]
    stack_sql = f"stack({len(columns)}, {', '.join(stack_args)}) AS (column_name, {', '.join(VALUE_COLUMNS)})"
    unpivoted = events.selectExpr(*PARTITION_COLUMNS, stack_sql)
    return unpivoted.groupBy(*unpivoted.columns).agg(F.expr("count(*) AS copies"))


def column_profile(events: DataFrame) -> DataFrame:
    """Compute null, exact distinct and blank counts, max length and finite min/max per month and column."""
    columns = [name for name in events.columns if name not in PARTITION_COLUMNS]
    is_text = F.col("column_name").isin(
        [name for name in columns if get_value_column(events, name) == "text"]
    )
    is_null = " AND ".join(f"{value_col} IS NULL" for value_col in VALUE_COLUMNS)
    finite_value = F.when(is_finite("number"), F.col("number"))
    return (
        value_counts(events, columns)
        .groupBy(*PARTITION_COLUMNS, "column_name")
        .agg(
            F.expr("sum(copies) AS total"),
            F.expr(f"sum(if({is_null}, copies, 0)) AS null_rows"),
            F.expr(f"count_if(NOT ({is_null})) AS distinct_values"),
            F.when(is_text, F.expr("sum(if(trim(text) = '', copies, 0))")).alias(
                "blank_rows"
            ),
            F.expr("max(length(text)) AS max_length"),
            F.min(finite_value).alias("min_value"),
            F.max(finite_value).alias("max_value"),
        )
    )


def monthly_mix_drift(
    events: DataFrame, columns: Sequence[str] = DRIFT_COLUMNS
) -> DataFrame:
    """Measure the drift in each column's value distribution from the previous non-empty month.

    ``drift`` is the total variation distance: 0 for identical distributions, 1 for disjoint ones.
    Null counts as a distinct value. Each month's counts are joined to the two comparisons that use them.
    """
    row_counts = count_rows_by_month(events)
    comparison_rows = [
        (
            month.year,
            month.month,
            later.year,
            later.month,
            month == later,
            row_counts[month],
        )
        for earlier, later in pairwise(sorted(row_counts))
        for month in (earlier, later)
    ]
    return (
        value_counts(events, columns)
        .join(
            create_local_df(events.sparkSession, comparison_rows, _COMPARISON_SCHEMA),
            PARTITION_COLUMNS,
        )
        .groupBy("later_year", "later_month", "column_name", *VALUE_COLUMNS)
        .agg(
            F.expr("sum(if(is_later, copies / folder_rows, 0)) AS share_now"),
            F.expr("sum(if(is_later, 0, copies / folder_rows)) AS share_before"),
        )
        .groupBy(
            F.expr("later_year AS year"), F.expr("later_month AS month"), "column_name"
        )
        .agg(
            F.expr("sum(abs(share_now - share_before)) / 2 AS drift"),
            F.expr("count_if(share_before = 0) AS new_values"),
            F.expr("count_if(share_now = 0) AS lost_values"),
        )
    )


def file_position() -> Column:
    """Return a row's file name and row index, which distinguish duplicates regardless of scan splits."""
    return F.expr("struct(_metadata.file_name, _metadata.row_index)")


def stratified_sample(
    events: DataFrame, row_id: Column, size: int = 20, seed: int = 0
) -> DataFrame:
    """Sample ``size`` passed and ``size`` failed rows per month, or all rows of a smaller stratum.

    Each row gets a sort key between 0 and 1 by hashing its ``row_id`` with the seed, and the lowest
    keys are selected, so the sample is deterministic across task retries. Rows with high keys are
    filtered out during the scan; the probability that fewer than ``size`` remain is below 1e-25.
    Only two counts per month are broadcast.
    """
    strata = [*PARTITION_COLUMNS, "dq_result"]
    sort_key = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), *PARTITION_COLUMNS, row_id), 11)
        / 2**53
    )
    keyed_events = events.withColumns(
        {"dq_result": evaluate_rules(), "_ticket": sort_key}
    )
    stratum_sizes = keyed_events.groupBy(*strata).agg(
        F.expr("count(*) AS stratum_rows")
    )
    oversample_size = size + 12 * size**0.5 + 100
    sample_rank = F.row_number().over(Window.partitionBy(*strata).orderBy("_ticket"))
    data_cols = [quoted(name) for name in events.columns if name not in strata]
    return (
        keyed_events.join(F.broadcast(stratum_sizes), strata)
        .filter(F.col("_ticket") * F.col("stratum_rows") < oversample_size)
        .select(*strata, sample_rank.alias("draw_no"), "stratum_rows", *data_cols)
        .filter(F.col("draw_no") <= size)
    )
