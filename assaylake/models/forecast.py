"""Forecast daily revenue per department, as a baseline for validating new Gold loads.

Revenue is noisy and has outliers, while the total purchase count is stable. The model therefore
forecasts total purchases as a level times weekly seasonality, then multiplies by each department's
revenue per shop-wide purchase. All three components are estimated from the full history with
exponentially decaying weights. Medians and an upper cap on each department's daily values make
the forecast robust to promotions and pricing errors.
"""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.functions.events import top_level_category
from assaylake.sources.scratch import materialize

# Decay half-lives in days: the first for the level, the second for seasonality and department shares.
LEVEL_HALF_LIFE = 7.0
HALF_LIFE = 90.0
# Cap a department's daily share at this quantile, computed over its days with at least one purchase.
CEILING_QUANTILE = 0.75


def forecast_revenue(purchases: DataFrame, start: date, days: int = 14) -> DataFrame:
    """Return each department's ``forecast_revenue`` and ``actual_revenue`` for ``days`` days from ``start``.

    Only purchases before ``start`` are used for training.
    """
    daily = materialize(
        purchases.groupBy(
            top_level_category("category_code").alias("department"),
            F.datediff("event_date", F.lit(start)).alias("day"),
        ).agg(F.expr("sum(price) AS revenue"), F.expr("count(*) AS purchases"))
    )
    history = daily.filter("day < 0")
    daily_totals = history.groupBy("day").agg(
        F.expr("sum(purchases) AS shop_purchases")
    )
    purchases_by_day = dict(daily_totals.collect())
    latest_day = max(purchases_by_day, default=0)
    decayed_total = (
        sum(
            count * 0.5 ** ((latest_day - day) / HALF_LIFE)
            for day, count in purchases_by_day.items()
        )
        or 1.0
    )
    weight_sql = f"shop_purchases * pow(0.5d, ({latest_day} - day) / {HALF_LIFE}d) / {decayed_total!r}d"
    share_and_weight = F.expr(
        f"struct(revenue / shop_purchases AS share, {weight_sql} AS weight)"
    )
    return (
        history.join(daily_totals, "day")
        .groupBy("department")
        .agg(F.array_sort(F.collect_list(share_and_weight)).alias("sales"))
        .withColumn(
            "ceiling",
            F.expr(f"sales[int({CEILING_QUANTILE} * (size(sales) - 1))].share"),
        )
        .select(
            "department",
            F.expr(
                "aggregate(sales, 0d, (sum, sale) -> sum + least(sale.share, ceiling) * sale.weight) AS share"
            ),
            F.posexplode(
                F.lit(_forecast_purchase_counts(purchases_by_day, days))
            ).alias("day", "expected"),
        )
        .join(daily, ["department", "day"], "left")
        .select(
            "department",
            F.date_add(F.lit(start), "day").alias("forecast_date"),
            F.expr("share * expected AS forecast_revenue"),
            F.expr("coalesce(revenue, 0d) AS actual_revenue"),
        )
    )


def _forecast_purchase_counts(
    purchases_by_day: dict[int, int], days: int
) -> list[float]:
    """Forecast total purchases for day offsets 0 to ``days - 1`` from the history at negative offsets."""
    if not purchases_by_day:
        return [0.0] * days
    day_offsets = 7 * np.array(sorted({day // 7 for day in purchases_by_day}))[
        :, None
    ] + np.arange(7)
    counts = np.vectorize(lambda day: purchases_by_day.get(day, 0))(day_offsets)
    factors = 7 * counts / counts.sum(axis=1, keepdims=True)
    seasonality = np.array(
        [
            _decay_weighted_median(factors[:, weekday], day_offsets[:, 0], HALF_LIFE)
            for weekday in range(7)
        ]
    )
    if not seasonality.any():
        seasonality = factors.mean(axis=0)
    is_active = seasonality > 0
    level = _decay_weighted_median(
        (counts[:, is_active] / seasonality[is_active]).ravel(),
        day_offsets[:, is_active].ravel(),
        LEVEL_HALF_LIFE,
    )
    return [float(level * seasonality[day % 7]) for day in range(days)]


def _decay_weighted_median(
    values: np.ndarray, day_offsets: np.ndarray, half_life: float
) -> float:
    order = np.argsort(values)
    cumulative_weights = np.cumsum(
        0.5 ** ((day_offsets.max() - day_offsets[order]) / half_life)
    )
    return values[order][
        np.searchsorted(cumulative_weights, cumulative_weights[-1] / 2)
    ]
