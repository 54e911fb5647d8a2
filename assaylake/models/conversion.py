"""Predict, at add-to-cart time, the probability that the product is purchased in the same session.

The model is a logistic regression on the price, whether the session has an earlier purchase, and
target encodings of the user, product and category computed from the training data.
"""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylake.functions.events import category_or_unknown
from assaylake.operators.hot_keys import skew_join
from assaylake.operators.journeys import SESSION_PRODUCT_KEY, add_epoch_seconds
from assaylake.sources.scratch import materialize

# Smoothing strength per column: the cart count at which a value's own rate and the base rate have equal weight.
HISTORY_PRIORS = {"user_id": 4, "product_id": 10, "category_code": 20}

FEATURES = [
    "log_price",
    "bought_before",
    *(f"{name}_effect" for name in HISTORY_PRIORS),
]


def predict_cart_conversion(silver: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on events before ``cutoff`` and score each (session, product) first added to the cart at or after it."""
    if cutoff.tzinfo is None:
        raise ValueError("the cutoff needs a time zone")
    examples = materialize(_build_examples(silver, int(cutoff.timestamp())))
    cart_count, conversion_count = (
        examples.filter("is_training")
        .agg(F.count("*"), F.count_if("purchased"))
        .first()
    )
    base_rate = (conversion_count + 1) / (cart_count + 2)
    features = materialize(_add_history_features(examples, base_rate))
    probability = (
        _fit(features.filter("is_training"))
        if 0 < conversion_count < cart_count
        else F.lit(base_rate)
    )
    return features.filter("NOT is_training").select(
        *SESSION_PRODUCT_KEY,
        F.expr("timestamp_seconds(second) AS carted_at"),
        "purchased",
        probability.alias("probability"),
    )


def _build_examples(silver: DataFrame, cutoff: int) -> DataFrame:
    """Return one row per (session, product) with a cart event.

    Training labels ignore purchases at or after the cutoff to avoid leakage.
    """
    events = add_epoch_seconds(
        silver.filter("user_session IS NOT NULL AND event_type IN ('cart', 'purchase')")
    )
    first_cart_sql = "min(struct(second, user_id, price, category_code)) FILTER (WHERE event_type = 'cart')"
    carted_products = (
        events.withColumn("category_code", category_or_unknown())
        .groupBy(*SESSION_PRODUCT_KEY)
        .agg(
            F.expr(f"{first_cart_sql} AS cart"),
            F.expr(
                "max(second) FILTER (WHERE event_type = 'purchase') AS last_purchase"
            ),
            F.expr(
                f"max(second) FILTER (WHERE event_type = 'purchase' AND second < {cutoff}) AS last_known_purchase"
            ),
        )
        .filter("cart IS NOT NULL")
        .select("*", "cart.*")
    )
    first_purchases = (
        events.filter("event_type = 'purchase'")
        .groupBy("user_session")
        .agg(F.expr("min(second) AS first_sale"))
    )
    return skew_join(carted_products, first_purchases, ["user_session"]).selectExpr(
        *SESSION_PRODUCT_KEY,
        "second",
        "user_id",
        "category_code",
        f"second < {cutoff} AS is_training",
        f"coalesce(if(second < {cutoff}, last_known_purchase, last_purchase) >= second, false) AS purchased",
        "ln(1 + price) AS log_price",
        "if(first_sale < second, 1d, 0d) AS bought_before",
    )


def _add_history_features(examples: DataFrame, base_rate: float) -> DataFrame:
    """Target-encode each ``HISTORY_PRIORS`` column as smoothed log odds, using leave-one-out for training rows."""
    training = examples.filter("is_training")
    for column, prior in HISTORY_PRIORS.items():
        label_counts = training.groupBy(column).agg(
            F.expr("count_if(purchased) AS won"),
            F.expr("count_if(NOT purchased) AS lost"),
        )
        positives = f"coalesce(won, 0) - if(is_training AND purchased, 1, 0) + {prior * base_rate!r}d"
        negatives = f"coalesce(lost, 0) - if(is_training AND NOT purchased, 1, 0) + {prior * (1 - base_rate)!r}d"
        examples = skew_join(examples, label_counts, [column]).withColumn(
            f"{column}_effect", F.expr(f"ln(({positives}) / ({negatives}))")
        )
        examples = examples.drop("won", "lost")
    return examples


def _fit(training: DataFrame) -> Column:
    """Fit the model and return its probability as a SQL expression, so scoring stays in whole-stage codegen."""
    dataset = training.select(
        array_to_vector(F.array(*FEATURES)).alias("features"),
        F.expr("double(purchased) AS label"),
    )
    model = LogisticRegression(regParam=0.01, maxIter=50, tol=1e-9).fit(dataset)
    terms = [
        f"{float(weight)!r}d * {feature}"
        for weight, feature in zip(model.coefficients.toArray(), FEATURES)
    ]
    return F.expr(f"1 / (1 + exp(-({model.intercept!r}d + {' + '.join(terms)})))")
