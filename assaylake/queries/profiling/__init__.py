"""Profiling queries that find problems in the raw events that row-level rules cannot detect."""

from pyspark.sql import DataFrame, SparkSession

from assaylake.functions.months import Month
from assaylake.operators import deliveries, products, profiling, sketches
from assaylake.operators.rules import valid_rows
from assaylake.sources.inputs import read_input


def bronze_sample(
    spark: SparkSession, tables: str, month: Month = Month("2024", "10"), size: int = 10
) -> DataFrame:
    """Return up to ``size`` arbitrary raw rows from one month."""
    return profiling.bronze_sample(
        read_input(spark, tables, "bronze_events"), month, size
    )


def bronze_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Count rows, null user IDs and negative prices per month, independently of the quality rules."""
    return profiling.bronze_profile(read_input(spark, tables, "bronze_events"))


def column_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Profile nulls, blanks, distinct values, maximum string length and price range per month and column."""
    return profiling.column_profile(read_input(spark, tables, "bronze_events"))


def monthly_mix_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Measure month-over-month drift in the distribution of event types, categories, brands and products."""
    return profiling.monthly_mix_drift(read_input(spark, tables, "bronze_events"))


def stratified_review_sample(
    spark: SparkSession, tables: str, size: int = 20, seed: int = 0
) -> DataFrame:
    """Randomly sample equal numbers of passed and failed rows per month for manual review of the rules."""
    return profiling.stratified_sample(
        read_input(spark, tables, "bronze_events"),
        profiling.file_position(),
        size,
        seed,
    )


def daily_health_alerts(spark: SparkSession, tables: str, drop: float = 5) -> DataFrame:
    """Compute the daily health score and flag drops relative to the preceding week."""
    return deliveries.daily_health_alerts(
        read_input(spark, tables, "bronze_events"), drop
    )


def duplicate_event_impact(spark: SparkSession, tables: str) -> DataFrame:
    """Measure how much duplicate events inflate each month's row count and revenue."""
    return deliveries.duplicate_event_impact(
        valid_rows(read_input(spark, tables, "bronze_events"))
    )


def late_arrival_report(spark: SparkSession, tables: str) -> DataFrame:
    """Break down each partition's event count and revenue by event-time month."""
    return deliveries.late_arrivals(
        valid_rows(read_input(spark, tables, "bronze_events"))
    )


def redelivery_diff(spark: SparkSession, tables: str) -> DataFrame:
    """Return the rows that a redelivery would remove and add."""
    events, redelivery = (
        read_input(spark, tables, table)
        for table in ("bronze_events", "bronze_redelivery")
    )
    return deliveries.redelivery_diff(events, redelivery)


def price_outliers(spark: SparkSession, tables: str, factor: float = 10) -> DataFrame:
    """Find valid events priced far from their product's median, e.g. due to a misplaced decimal point."""
    return products.price_outliers(
        valid_rows(read_input(spark, tables, "bronze_events")), factor
    )


def approx_price_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Compute approximate price quantiles per category and event type."""
    return sketches.price_quantiles(
        valid_rows(read_input(spark, tables, "bronze_events"))
    )


def approx_heavy_hitters(spark: SparkSession, tables: str) -> DataFrame:
    """Find the users and products that account for more than 1% of a month's raw rows."""
    return sketches.heavy_hitters(read_input(spark, tables, "bronze_events"))
