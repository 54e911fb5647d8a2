"""Monthly data quality job over the lake's Bronze chunks, whether landed by the pipeline or uploaded externally."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.functions.months import Month, count_rows_by_month
from assaylake.operators.quality import Run
from assaylake.operators.rule_sets import RuleSet
from assaylake.operators.rules import Rule
from assaylake.plans import crawl, quality_job, views
from assaylake.schemas import PARTITION_FIELDS, PARTITION_COLUMNS
from assaylake.sources import chunks
from assaylake.sources.chunks import PartitionListing
from assaylake.sources.frames import create_local_df
from assaylake.sources.lake import Lake


def bronze_events(
    lake: Lake, months: Iterable[Month] | None = None, line_break: str | None = None
) -> DataFrame:
    """Read Bronze events: landed months directly from their chunks, and uploaded months through the crawler."""
    return _read_delivery_events(lake, lake.bronze.deliveries(months), line_break)


def _read_delivery_events(
    lake: Lake, deliveries: Mapping[Month, PartitionListing], line_break: str | None
) -> DataFrame:
    if uploaded := {
        month: delivery
        for month, delivery in deliveries.items()
        if delivery.is_uploaded
    }:
        crawl.crawl_deliveries(lake, uploaded, line_break)
    return lake.bronze.read_deliveries(deliveries)


def resolve_deliveries(
    lake: Lake, months: Iterable[Month] | None
) -> dict[Month, PartitionListing]:
    """List the Bronze deliveries for the given months, or for all months. Raises if a requested month has no chunks."""
    months = None if months is None else sorted(set(months))
    deliveries = lake.bronze.deliveries(months)
    if missing_months := [
        str(month) for month in months or () if month not in deliveries
    ]:
        raise ValueError(f"Bronze has no rows for {', '.join(missing_months)}")
    return deliveries


def check_bronze(
    lake: Lake,
    run: Run,
    months: Iterable[Month] | None = None,
    rules: RuleSet | Sequence[Rule] | None = None,
    line_break: str | None = None,
) -> DataFrame:
    """Route every line of the months' chunks to Silver, Quarantine or the malformed lines table. Returns the counts.

    Each chunk is decompressed once, and ``rules`` defaults to the lake's active rule set. Raises before
    writing anything if a month has no chunks, and after writing if a month's stored row count does not
    match its source line count.
    """
    return check_deliveries(
        lake, run, resolve_deliveries(lake, months), rules, line_break
    )


def check_deliveries(
    lake: Lake,
    run: Run,
    deliveries: Mapping[Month, PartitionListing],
    rules: RuleSet | Sequence[Rule] | None = None,
    line_break: str | None = None,
) -> DataFrame:
    """Same as ``check_bronze``, for months whose files have already been listed."""
    chunks.validate_chunk_files(deliveries)
    (landed_months, uploaded_months), summaries = (
        chunks.split_months_by_origin(deliveries),
        [],
    )
    lake.malformed_lines.clear(landed_months)
    for batch in chunks.group_months_by_size(deliveries) or [{}]:
        events = _read_delivery_events(lake, batch, line_break)
        months = list(batch)
        summaries.append(
            quality_job.bronze_to_silver(
                events, lake, run, months, rules, may_be_empty=months
            ).summary()
        )
    if uploaded_months:
        _verify_line_counts(lake, uploaded_months)
    return reduce(DataFrame.union, summaries)


def read_stored_lines(lake: Lake, months: Iterable[Month] | None = None) -> DataFrame:
    """Return the union of Silver, Quarantine and the malformed lines, with ``layer`` identifying the source."""
    months = None if months is None else list(months)
    malformed_df = lake.malformed_lines.read(months).select(
        *PARTITION_COLUMNS,
        F.lit("malformed").alias("layer"),
        F.col("line_text").alias("raw_line"),
    )
    return (
        quality_job.read_stored_layers(lake, months)
        .drop("raw_line")
        .unionByName(malformed_df, allowMissingColumns=True)
    )


def values_by_header_name(lake: Lake) -> DataFrame:
    """Count non-null values per month and crawled header name in the registered Silver and Quarantine tables."""
    views.register_layers(lake, "silver", "quarantine")
    column_mapping = {
        name: column for name, column in crawl.column_names(lake).items() if name
    }
    non_null_counts = F.array(*map(F.count, column_mapping.values())).cast(
        "array<bigint>"
    )
    totals_df = create_local_df(
        lake.spark,
        [(month.year, month.month) for month in lake.bronze.months()],
        PARTITION_FIELDS,
    )
    for layer in ("silver", "quarantine"):
        layer_df = lake.spark.table(lake.layers[layer].name)
        layer_df = layer_df.withColumns(
            {
                column: F.lit(None)
                for column in column_mapping.values()
                if column not in layer_df.columns
            }
        )
        totals_df = totals_df.join(
            layer_df.groupBy(*PARTITION_COLUMNS).agg(non_null_counts.alias(layer)),
            PARTITION_COLUMNS,
            "left",
        )
    header_names = F.posexplode(
        F.lit(list(column_mapping)).cast("array<string>")
    ).alias("number", "column_name")
    return totals_df.select("*", header_names).selectExpr(
        *PARTITION_COLUMNS,
        "column_name",
        "coalesce(silver[number], 0) AS silver_values",
        "coalesce(quarantine[number], 0) AS quarantine_values",
    )


def _verify_line_counts(lake: Lake, months: Sequence[Month]) -> None:
    line_counts = crawl.get_line_counts(lake)
    stored_counts = count_rows_by_month(read_stored_lines(lake, months))
    for month in months:
        if stored_counts.get(month, 0) != line_counts[month]:
            raise RuntimeError(
                f"{month} has {line_counts[month]} lines, but {stored_counts.get(month, 0)} rows are stored"
            )
