"""Session-level shopper behaviour queries, over the valid events of all partitions."""

from pyspark.sql import DataFrame, SparkSession

from assaylake.operators import baskets, graphs, journeys
from assaylake.operators.rules import valid_rows
from assaylake.sources.inputs import read_input


def _read_valid_events(spark: SparkSession, tables: str) -> DataFrame:
    return valid_rows(read_input(spark, tables, "bronze_events"))


def conversion_funnel(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the daily view-to-cart-to-purchase funnel, tracking each product within a session."""
    return journeys.conversion_funnel(_read_valid_events(spark, tables))


def abandoned_carts(spark: SparkSession, tables: str) -> DataFrame:
    """Return the products abandoned in each session's cart, with their price and whether they were bought elsewhere."""
    return journeys.abandoned_carts(_read_valid_events(spark, tables))


def products_bought_together(
    spark: SparkSession, tables: str, min_baskets: int = 2
) -> DataFrame:
    """Return pairs of products purchased in the same session, with their lift."""
    return baskets.products_bought_together(
        _read_valid_events(spark, tables), min_baskets
    )


def linked_user_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Find connected components of users linked by shared sessions, such as a household or shared device."""
    return graphs.linked_user_groups(_read_valid_events(spark, tables))


def product_browse_rank(spark: SparkSession, tables: str) -> DataFrame:
    """Rank products by the browsing transitions between them rather than by raw view counts."""
    return graphs.product_browse_rank(_read_valid_events(spark, tables))
