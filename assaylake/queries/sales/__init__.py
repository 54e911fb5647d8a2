"""Sales queries by category, brand, product and cohort, over the valid events of all partitions."""

from pyspark.sql import DataFrame, SparkSession

from assaylake.operators import products, sales, sketches
from assaylake.operators.revenue import dated_purchases
from assaylake.operators.rules import valid_rows
from assaylake.plans import publishing
from assaylake.sources.inputs import read_input
from assaylake.sources.lake import Lake


def _read_valid_events(spark: SparkSession, tables: str) -> DataFrame:
    return valid_rows(read_input(spark, tables, "bronze_events"))


def _read_purchases(spark: SparkSession, tables: str) -> DataFrame:
    return dated_purchases(_read_valid_events(spark, tables))


def monthly_distinct_buyers(spark: SparkSession, tables: str) -> DataFrame:
    """Count distinct, new and returning buyers per month, alongside the sum of daily counts, which overcounts."""
    return sales.monthly_distinct_buyers(_read_purchases(spark, tables))


def top_categories_per_day(spark: SparkSession, tables: str, top: int = 3) -> DataFrame:
    """Return each day's best-selling categories and their share of daily revenue."""
    return sales.top_categories_per_day(_read_purchases(spark, tables), top)


def category_tree_revenue(spark: SparkSession, tables: str) -> DataFrame:
    """Roll up monthly revenue and exact distinct buyers at every level of the category hierarchy."""
    return sales.category_tree_revenue(_read_purchases(spark, tables))


def rolling_revenue_and_buyers(spark: SparkSession, tables: str) -> DataFrame:
    """Compute revenue and exact distinct buyers per category over a trailing seven-day window."""
    return sales.rolling_revenue_and_buyers(_read_purchases(spark, tables))


def brand_month_over_month(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each brand's monthly revenue, revenue share and month-over-month change."""
    return sales.brand_month_over_month(_read_purchases(spark, tables))


def buyer_cohort_retention(spark: SparkSession, tables: str) -> DataFrame:
    """Compute weekly retention and revenue for buyer cohorts, grouped by week of first purchase."""
    return sales.buyer_cohort_retention(_read_purchases(spark, tables))


def approx_buyers_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate distinct buyers by month and category using only the stored daily sketches."""
    summaries = publishing.publish_buyer_summaries(
        Lake.temporary(spark), _read_valid_events(spark, tables)
    )
    return sketches.buyers_rollup(summaries.read())


def unknown_category_backfill(spark: SparkSession, tables: str) -> DataFrame:
    """Backfill uncategorised purchases with their product's last known category."""
    return products.backfill_categories(_read_valid_events(spark, tables))


def product_price_history(spark: SparkSession, tables: str) -> DataFrame:
    """Return each product's closing price history as validity intervals (SCD Type 2)."""
    return products.price_history(_read_valid_events(spark, tables))
