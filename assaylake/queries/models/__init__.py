"""Model predictions based on the valid events. Each result can be evaluated against held-out events."""

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from assaylake.models import (
    conversion,
    departments,
    forecast,
    recommendations,
    segments,
)
from assaylake.operators.revenue import dated_purchases
from assaylake.operators.rules import valid_rows
from assaylake.sources.inputs import read_input


def _read_valid_events(spark: SparkSession, tables: str) -> DataFrame:
    return valid_rows(read_input(spark, tables, "bronze_events"))


def daily_revenue_forecast(
    spark: SparkSession, tables: str, start: date = date(2025, 1, 18)
) -> DataFrame:
    """Forecast two weeks of daily revenue per department, alongside the actual revenue."""
    return forecast.forecast_revenue(
        dated_purchases(_read_valid_events(spark, tables)), start
    )


def category_imputation_model(spark: SparkSession, tables: str) -> DataFrame:
    """Predict the department of each uncategorised product and of a 20% holdout of categorised products."""
    return departments.impute_departments(_read_valid_events(spark, tables))


def cart_conversion_model(
    spark: SparkSession,
    tables: str,
    cutoff: datetime = datetime(2025, 1, 1, tzinfo=timezone.utc),
) -> DataFrame:
    """Return the in-session conversion probability and actual outcome of each cart at or after the cutoff."""
    return conversion.predict_cart_conversion(_read_valid_events(spark, tables), cutoff)


def product_recommendations(
    spark: SparkSession, tables: str, cutoff: date = date(2025, 1, 1)
) -> DataFrame:
    """Recommend ten products per user, training on the events before the cutoff."""
    return recommendations.recommend_products(_read_valid_events(spark, tables), cutoff)


def buyer_segments(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each buyer to one of five segments by recency, frequency and monetary value (RFM)."""
    return segments.segment_buyers(dated_purchases(_read_valid_events(spark, tables)))
