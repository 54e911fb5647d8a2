"""Delivery-level quality checks: duplicates, late-arriving rows, redeliveries and daily health alerts."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assaylake.functions.columns import quoted, with_non_null_column
from assaylake.functions.events import event_date, total
from assaylake.functions.months import in_months, format_year_month, collect_months
from assaylake.operators.rules import passes_all_rules
from assaylake.schemas import EVENT_COLUMNS, PARTITION_COLUMNS
from assaylake.sources.scratch import materialize


def duplicate_event_impact(silver: DataFrame) -> DataFrame:
    """Compute the row count and revenue attributable to duplicate events in each month.

    Rows are duplicates if they match on all event columns, and one row in the earliest month counts
    as the original. A row with a unique hash has no duplicates, so it is aggregated into its month
    under a null ``event``. The rest are compared on all event columns, which reduces a heavily
    duplicated event to one row per month. The duplicate hashes are materialized first so that Spark
    can split a skewed hash in the join.
    """
    event_hash = F.xxhash64(*EVENT_COLUMNS)
    partition_key = F.expr("concat(year, month)")
    duplicate_hashes = (
        silver.groupBy(event_hash.alias("_repeated"))
        .count()
        .filter("count > 1")
        .drop("count")
    )
    event = F.when(F.col("_repeated").isNotNull(), F.struct(*EVENT_COLUMNS))
    revenue_sql = "if(event_type = 'purchase', price, 0d)"
    first_partition = F.min(partition_key).over(Window.partitionBy("event"))
    return (
        silver.join(
            materialize(duplicate_hashes), event_hash == F.col("_repeated"), "left"
        )
        .groupBy(event.alias("event"), *PARTITION_COLUMNS)
        .agg(
            F.expr("count(*) AS copies"),
            F.expr(f"sum({revenue_sql}) AS revenue"),
            F.expr(f"max({revenue_sql}) AS paid"),
        )
        .withColumn(
            "seen_earlier",
            F.col("event").isNotNull() & (partition_key > first_partition),
        )
        .selectExpr(
            "*",
            "CASE WHEN event IS NULL THEN 0 WHEN seen_earlier THEN copies ELSE copies - 1 END AS extra",
        )
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            F.expr("sum(copies) AS valid_rows"),
            F.expr("sum(extra) AS extra_rows"),
            F.expr("sum(if(seen_earlier, copies, 0)) AS cross_folder_rows"),
            F.expr("sum(revenue) AS revenue"),
            F.expr("sum(paid * extra) AS extra_revenue"),
        )
    )


def late_arrivals(silver: DataFrame) -> DataFrame:
    """Aggregate each partition's events by event month and report how many months late they arrived."""
    months_late_sql = """if(month BETWEEN '01' AND '12',
        (CAST(year AS INT) - year(event_date)) * 12 + CAST(month AS INT) - month(event_date), NULL)"""
    return (
        silver.groupBy(*PARTITION_COLUMNS, event_date().alias("event_date"))
        .agg(
            F.expr("count(*) AS events"),
            F.expr("count_if(event_type = 'purchase') AS purchases"),
            total("price", "event_type = 'purchase'").alias("revenue"),
        )
        .groupBy(
            *PARTITION_COLUMNS,
            F.coalesce(format_year_month("event_date"), F.lit("undated")).alias(
                "event_month"
            ),
            F.expr(f"{months_late_sql} AS months_late"),
        )
        .agg(
            F.expr("sum(events) AS event_count"),
            F.expr("count(event_date) AS event_days"),
            F.expr("sum(purchases) AS purchase_count"),
            F.expr("sum(revenue) AS revenue"),
        )
    )


def redelivery_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the rows whose occurrence count changes in a redelivery, reading only its months from ``old``."""
    replaced = old.filter(in_months(collect_months(new)))
    return (
        replaced.withColumn("_is_new", F.lit(False))
        .unionByName(new.withColumn("_is_new", F.lit(True)))
        .groupBy(*map(quoted, old.columns))
        .agg(
            F.expr("count_if(NOT _is_new) AS old_copies"),
            F.expr("count_if(_is_new) AS new_copies"),
        )
        .filter("old_copies <> new_copies")
    )


def daily_health_alerts(
    events: DataFrame, max_drop: float = 5, baseline_days: int = 7
) -> DataFrame:
    """Compute each day's percentage of valid rows and flag drops below the trailing baseline.

    An alert is raised for a drop of more than ``max_drop`` percentage points. The comparison uses
    the raw counts, so rounding never triggers an alert for a drop of exactly ``max_drop``.
    """
    daily_counts = (
        with_non_null_column(events, "event_date", event_date())
        .groupBy("event_date")
        .agg(
            F.expr("count(*) AS events"), F.count_if(passes_all_rules()).alias("valid")
        )
    )
    alert_sql = f"""100 * (CAST(baseline_valid AS DECIMAL(18)) * total_records
                       - CAST(valid_records AS DECIMAL(18)) * baseline_total)
                > CAST(baseline_total AS DECIMAL(18)) * total_records * {Decimal(str(max_drop)):f}BD"""
    return (
        daily_counts.selectExpr(
            "*", f"explode(sequence(0, {baseline_days})) AS days_later"
        )
        .groupBy(F.expr("date_add(event_date, days_later) AS event_date"))
        .agg(
            F.expr("sum(events) FILTER (WHERE days_later = 0) AS total_records"),
            F.expr("sum(valid) FILTER (WHERE days_later = 0) AS valid_records"),
            F.expr("sum(events) FILTER (WHERE days_later > 0) AS baseline_total"),
            F.expr("sum(valid) FILTER (WHERE days_later > 0) AS baseline_valid"),
        )
        .filter("total_records IS NOT NULL")
        .selectExpr(
            "event_date",
            "total_records",
            "valid_records",
            "valid_records * 100d / total_records AS data_health_score",
            "baseline_valid * 100d / baseline_total AS baseline_score",
            f"coalesce({alert_sql}, false) AS alert",
        )
    )
