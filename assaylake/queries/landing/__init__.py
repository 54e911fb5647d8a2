"""Ingestion queries: writing and reading Bronze events, and running the end-to-end pipeline."""

from functools import reduce
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.functions.months import in_months, collect_months
from assaylake.operators.quality import Run
from assaylake.plans import catch_up, chunk_job, crawl, end_to_end, ingest, quality_job
from assaylake.schemas import EVENTS, PARTITION_COLUMNS
from assaylake.sources import lines
from assaylake.sources.chunks import CHUNK_ROWS
from assaylake.sources.inputs import read_input
from assaylake.sources.lake import Lake
from assaylake.sources.scratch import Scratch, materialize


def lake_end_to_end(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest, validate, load, register and verify every month, then return the lake's monthly overview."""
    events = read_input(spark, tables, "bronze_events")
    return end_to_end.run_pipeline(
        Lake.temporary(spark), Run.new("end_to_end"), source=events
    )


def lake_catch_up(spark: SparkSession, tables: str) -> DataFrame:
    """Simulate four scheduled incremental runs and report what each one processed and stored.

    The runs receive the first two months, the remaining months, a redelivery and no new data, in that order.
    """
    events, redelivery = (
        read_input(spark, tables, table)
        for table in ("bronze_events", "bronze_redelivery")
    )
    in_first_batch = in_months(collect_months(events)[:2])
    open_lake = Lake.temporary(spark).reopened
    reports = []
    for run_no, batch in enumerate(
        [
            events.filter(in_first_batch),
            events.filter(~in_first_batch),
            redelivery,
            None,
        ],
        start=1,
    ):
        if batch is not None:
            open_lake().bronze.land(batch)
        processed_months = catch_up.catch_up(open_lake(), Run.new("scheduled"))
        report = end_to_end.build_monthly_overview(open_lake()).select(
            F.lit(run_no).cast("bigint").alias("run_no"),
            *PARTITION_COLUMNS,
            in_months(processed_months).alias("processed"),
            F.col("valid_records").alias("silver_rows"),
            F.col("quarantined_records").alias("quarantine_rows"),
            "monthly_revenue",
        )
        reports.append(materialize(report))
    return reduce(DataFrame.union, reports)


def land_bronze_chunks(
    spark: SparkSession, tables: str, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Round-trip the events through gzip CSV chunks. Values are preserved, except that empty strings become null."""
    lake = Lake.temporary(spark)
    lake.bronze.land(read_input(spark, tables, "bronze_events"), chunk_rows=chunk_rows)
    return lake.bronze.read()


def discover_bronze_schema(spark: SparkSession, tables: str) -> DataFrame:
    """Infer each month's columns and types from the landed chunks to expose schema drift."""
    lake, _ = _restore_lake(read_input(spark, tables, "landing_lines"))
    return crawl.crawl_bronze(lake, line_break="\n")


def read_bronze_csv(spark: SparkSession, tables: str) -> DataFrame:
    """Parse each line of the landed chunks into a typed event or a malformed row, using its own file's header."""
    archive = read_input(spark, tables, "landing_lines")
    lake, chunks = _restore_lake(archive)
    events = ingest.read_landed_events(lake, line_break="\n")
    return (
        events
        if all(chunk.numbered_from_one for chunk in chunks)
        else lines.with_archive_line_numbers(events, archive)
    )


def uploaded_chunks_to_silver(spark: SparkSession, tables: str) -> DataFrame:
    """Run the monthly job on uploaded chunks and return each line as stored: Silver, Quarantine or malformed."""
    lake, _ = _restore_lake(read_input(spark, tables, "landing_lines"))
    chunk_job.check_bronze(lake, Run.new("uploaded"), line_break="\n")
    return chunk_job.read_stored_lines(lake).select(*EVENTS.names, "layer", "raw_line")


def crawled_table_to_silver(spark: SparkSession, tables: str) -> DataFrame:
    """Crawl and validate each month on arrival, then return the Silver and Quarantine values by header name."""
    lake = Lake.temporary(spark)
    with Scratch(spark) as scratch:
        chunks = lines.unpack_archive(
            read_input(spark, tables, "landing_lines"), scratch
        )
        for month, month_chunks in groupby(chunks, lambda chunk: chunk.month):
            lines.move_chunks_to_bronze(list(month_chunks), lake)
            crawl.crawl_bronze(lake, line_break="\n")
            source = spark.table(lake.crawled_events.name)
            quality_job.bronze_to_silver(
                source, lake, Run.new("crawled"), [month], may_be_empty=[month]
            )
    return chunk_job.values_by_header_name(lake)


def _restore_lake(archive: DataFrame) -> tuple[Lake, list[lines.UnpackedChunk]]:
    lake = Lake.temporary(archive.sparkSession)
    with Scratch(lake.spark) as scratch:
        chunks = lines.unpack_archive(archive, scratch)
        lines.move_chunks_to_bronze(chunks, lake)
    return lake, chunks
