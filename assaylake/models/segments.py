"""Buyer segmentation by recency, frequency and monetary value (RFM)."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylake.concurrency import run_concurrently
from assaylake.sources.scratch import Scratch

FEATURES = ("recency_days", "ln(purchase_count)", "ln(1 + revenue)")

_RESTARTS = 4


def segment_buyers(purchases: DataFrame, segments: int = 5, seed: int = 0) -> DataFrame:
    """Return each buyer's recency, purchase count, revenue and ``segment_no``, where 0 is the highest-spending segment.

    Segments come from the lowest-cost of several k-means runs on the standardised features. Buyers
    with identical features are aggregated into one weighted point.
    """
    totals, metrics = Scratch(purchases.sparkSession).keep_and_measure(
        purchases.groupBy("user_id").agg(
            F.expr("max(event_date) AS last_day"),
            F.expr("count(*) AS purchase_count"),
            F.expr("sum(price) AS revenue"),
        ),
        last_day="max(unix_date(last_day))",
    )
    buyers = totals.select(
        "user_id",
        (F.lit(metrics.last_day or 0) - F.unix_date("last_day")).alias("recency_days"),
        "purchase_count",
        "revenue",
    )
    if metrics.last_day is None:
        return buyers.withColumn("segment_no", F.lit(0))
    scaled_features = _standardise_features(buyers)
    centroids = sorted(
        _fit_centroids(buyers, scaled_features, segments, seed),
        key=lambda centroid: -centroid[-1],
    )
    return buyers.withColumn(
        "segment_no", _nearest_centroid(scaled_features, centroids)
    )


def _standardise_features(buyers: DataFrame) -> list[str]:
    """Return SQL that scales each feature to zero mean and unit variance. Constant features become 0."""
    stats = buyers.selectExpr(
        *(
            f"array(avg({feature}), stddev_pop({feature}), max({feature}) - min({feature}))"
            for feature in FEATURES
        )
    ).first()
    return [
        f"(({feature} - {mean!r}d) / {stddev!r}d)" if value_range and stddev else "0d"
        for feature, (mean, stddev, value_range) in zip(FEATURES, stats)
    ]


def _fit_centroids(
    buyers: DataFrame, scaled_features: list[str], segments: int, seed: int
) -> list[list[float]]:
    with Scratch(buyers.sparkSession) as scratch:
        point_counts = buyers.groupBy(
            F.expr(f"array({', '.join(scaled_features)}) AS point")
        ).agg(F.expr("count(*) AS buyers"))
        weighted_points, metrics = scratch.keep_and_measure(
            point_counts, count="count(*)"
        )
        if metrics.count <= segments:
            return [row.point for row in weighted_points.collect()]
        training = weighted_points.withColumn("features", array_to_vector("point"))

        def fit(restart: int) -> KMeansModel:
            kmeans = KMeans(
                k=segments,
                weightCol="buyers",
                maxIter=50,
                tol=0.005,
                solver="row",
                seed=seed + restart,
            )
            return kmeans.fit(training)

        models = run_concurrently(
            buyers.sparkSession,
            *(partial(fit, restart) for restart in range(_RESTARTS)),
        )
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        return [centroid.tolist() for centroid in best_model.clusterCenters()]


def _nearest_centroid(
    scaled_features: list[str], centroids: list[list[float]]
) -> Column:
    distances = [
        " + ".join(
            f"pow({feature} - {coordinate!r}d, 2)"
            for feature, coordinate in zip(scaled_features, centroid)
        )
        for centroid in centroids
    ]
    indexed_distances = ", ".join(
        f"struct({sql} AS distance, {index} AS number)"
        for index, sql in enumerate(distances)
    )
    return F.expr(f"array_min(array({indexed_distances})).number")
