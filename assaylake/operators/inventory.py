"""Inventory of tables, partitions and their sizes, derived from an object storage listing.

A data file is ``<layer>/<table>/year=YYYY/month=MM/<name>``, where the name starts with neither
``_`` nor ``.``. Anything else under a table's prefix is a non-data object, such as a marker file or
a leftover from a failed write.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.schemas import PARTITION_COLUMNS

REPORTING_CAP_BYTES = 10_000_000
DEVELOPMENT_CAP_BYTES = 5_000_000_000
SMALL_FILE_BYTES = 1_000_000

TABLE_KEY = ["layer", "table_name"]

_DATA_FILE_PATTERN = r"^[^/]+/[^/]+/year=[0-9]{4}/month=(0[1-9]|1[0-2])/[^/_.][^/]*\z"


def select_table_objects(objects: DataFrame) -> DataFrame:
    """Return the objects under a table prefix, with ``year`` and ``month`` null for non-data objects."""
    return (
        objects.selectExpr(
            "*",
            "split(object_key, '/', 5) AS parts",
            f"object_key RLIKE r'{_DATA_FILE_PATTERN}' AS is_data",
        )
        .filter("size(parts) > 2")
        .selectExpr(
            "parts[0] AS layer",
            "parts[1] AS table_name",
            "if(is_data, right(get(parts, 2), 4), NULL) AS year",
            "if(is_data, right(get(parts, 3), 2), NULL) AS month",
            *objects.columns,
        )
    )


def partition_footprint(
    objects: DataFrame,
    reporting_cap: int = REPORTING_CAP_BYTES,
    development_cap: int = DEVELOPMENT_CAP_BYTES,
    small_file_bytes: int = SMALL_FILE_BYTES,
) -> DataFrame:
    """Compute file counts and sizes per partition, and whether a full scan stays within each cap."""
    return (
        select_table_objects(objects)
        .filter("year IS NOT NULL")
        .groupBy(*TABLE_KEY, *PARTITION_COLUMNS)
        .agg(
            F.expr("count(*) AS file_count"),
            F.expr("sum(size_bytes) AS total_bytes"),
            F.expr("max(size_bytes) AS largest_bytes"),
            F.count_if(F.col("size_bytes") < small_file_bytes).alias("small_files"),
        )
        .withColumns(
            {
                "within_reporting_cap": F.col("total_bytes") <= reporting_cap,
                "within_development_cap": F.col("total_bytes") <= development_cap,
            }
        )
    )


def table_folders(objects: DataFrame) -> DataFrame:
    """Count each partition's files by format. A table's non-data objects share one row with a null month."""
    return (
        select_table_objects(objects)
        .groupBy(*TABLE_KEY, *PARTITION_COLUMNS)
        .agg(
            F.expr("count(*) AS files"),
            F.expr("count_if(endswith(object_key, '.parquet')) AS parquet_files"),
            F.expr(
                "count_if(endswith(object_key, '.csv') OR endswith(object_key, '.csv.gz')) AS csv_files"
            ),
            F.expr("sum(size_bytes) AS total_bytes"),
            F.expr("max(modified_at) AS modified_at"),
        )
    )


def summarise_tables(partition_stats: DataFrame) -> DataFrame:
    """Summarise ``table_folders`` per table: file format, partition range, missing months and non-data objects."""
    month_index_sql = "CAST(year AS BIGINT) * 12 + CAST(month AS BIGINT)"
    data_filter = "FILTER (WHERE year IS NOT NULL)"
    file_format_sql = f"""CASE sum(files) {data_filter} WHEN sum(parquet_files) {data_filter} THEN 'parquet'
                                                WHEN sum(csv_files) {data_filter} THEN 'csv'
                                                ELSE 'mixed' END"""
    return (
        partition_stats.groupBy(*TABLE_KEY)
        .agg(
            F.expr(f"{file_format_sql} AS file_format"),
            F.expr(f"sum(files) {data_filter} AS data_files"),
            F.expr("count(year) AS partition_count"),
            F.expr("min(concat(year, '-', month)) AS first_partition"),
            F.expr("max(concat(year, '-', month)) AS last_partition"),
            F.expr(
                f"max({month_index_sql}) - min({month_index_sql}) + 1 - count(year) AS missing_months"
            ),
            F.expr("sum(if(year IS NULL, files, 0)) AS stray_objects"),
        )
        .filter("partition_count > 0")
    )


def months_to_check(objects: DataFrame) -> DataFrame:
    """Return the quality job's status for each Bronze partition, based on file modification times.

    A partition is ``unchecked`` if it has no Silver or Quarantine file, ``stale`` if a Bronze file
    landed after the latest of those, and ``unreported`` if no rule report was written since the
    latest Bronze file. Otherwise it is ``current``.
    """
    status_sql = """CASE WHEN checked_at IS NULL THEN 'unchecked'
                     WHEN checked_at < landed_at THEN 'stale'
                     WHEN reported_at IS NULL OR reported_at < landed_at THEN 'unreported'
                     ELSE 'current' END"""
    return (
        select_table_objects(objects)
        .filter("year IS NOT NULL")
        .groupBy("table_name", *PARTITION_COLUMNS)
        .agg(
            F.expr("sum(size_bytes) FILTER (WHERE layer = 'bronze') AS bronze_bytes"),
            F.expr("max(modified_at) FILTER (WHERE layer = 'bronze') AS landed_at"),
            F.expr(
                "max(modified_at) FILTER (WHERE layer IN ('silver', 'quarantine')) AS checked_at"
            ),
            F.expr(
                "max(modified_at) FILTER (WHERE layer = 'dq_results') AS reported_at"
            ),
        )
        .filter("landed_at IS NOT NULL")
        .withColumn("status", F.expr(status_sql))
    )
