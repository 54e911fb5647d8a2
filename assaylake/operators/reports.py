"""The three monthly reports. Each is one SQL statement, used both as a view and on DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.schemas import PARTITION_COLUMNS

# total_unique_users counts a buyer once per day and category, so it is not a monthly distinct count.
MONTHLY_REVENUE_AUDIT = """
SELECT year, month,
       sum(total_revenue) AS monthly_revenue,
       sum(purchase_count) AS total_purchases,
       sum(unique_users) AS total_unique_users
FROM {gold}
GROUP BY ALL
"""

# View and cart events also have a price, so this greatly overstates actual revenue.
MONTHLY_REVENUE_ALL_EVENTS = """
SELECT year, month, sum(if(abs(price) < double('inf'), price, 0d)) AS monthly_revenue_all_events
FROM {silver}
GROUP BY ALL
"""

# Both sides of the union read only partition columns, so the counts come from the Parquet footers.
LAYER_COUNTS = """
SELECT year, month,
       count_if(is_valid) AS valid_records,
       count_if(NOT is_valid) AS quarantined_records,
       count(*) AS total_records
FROM (SELECT year, month, true AS is_valid FROM {silver}
      UNION ALL
      SELECT year, month, false FROM {quarantine})
GROUP BY ALL
"""

_MONTHLY_HEALTH_SCORES = f"""
SELECT *, round(valid_records * 100d / total_records, 6) AS data_health_score
FROM ({LAYER_COUNTS})
"""

DATA_HEALTH_SCORE = _MONTHLY_HEALTH_SCORES + "WHERE valid_records > 0"


def monthly_revenue_audit(gold: DataFrame) -> DataFrame:
    """Sum Gold's purchase revenue, purchase counts and daily unique buyers by month."""
    return gold.sparkSession.sql(MONTHLY_REVENUE_AUDIT, gold=gold)


def monthly_revenue_all_events(silver: DataFrame) -> DataFrame:
    """Sum finite prices by month across all event types."""
    return silver.sparkSession.sql(MONTHLY_REVENUE_ALL_EVENTS, silver=silver)


def layer_counts(silver: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Count Silver, Quarantine and total rows per month, using 0 where a layer has no rows for the month."""
    return silver.sparkSession.sql(LAYER_COUNTS, silver=silver, quarantine=quarantine)


def data_health_score(
    silver: DataFrame, quarantine: DataFrame, include_all_failed: bool = False
) -> DataFrame:
    """Compute the percentage of valid rows per month, rounded to six decimal places.

    Months with no valid rows are omitted, or score 0 if ``include_all_failed`` is set.
    """
    query = _MONTHLY_HEALTH_SCORES if include_all_failed else DATA_HEALTH_SCORE
    return silver.sparkSession.sql(query, silver=silver, quarantine=quarantine)


def revenue_overstatement(silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Compute the monthly ratio of the sum of all event prices to purchase revenue."""
    purchase_revenue = monthly_revenue_audit(gold).select(
        *PARTITION_COLUMNS, "monthly_revenue"
    )
    return (
        monthly_revenue_all_events(silver)
        .join(purchase_revenue, PARTITION_COLUMNS, "left")
        .withColumn("monthly_revenue", F.expr("coalesce(monthly_revenue, 0d)"))
        .withColumn(
            "overstatement",
            F.try_divide("monthly_revenue_all_events", "monthly_revenue"),
        )
    )
