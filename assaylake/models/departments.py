"""Impute the department of products that have no category in any event.

Each product belongs to three kinds of context: brand, session and price bucket. Each context votes
with the departments of its labelled products, and the three kinds are combined as independent
evidence, as in naive Bayes. Votes are aggregated per context, which avoids a self-join on products.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.functions.events import UNKNOWN_CATEGORY, top_level_category
from assaylake.operators.hot_keys import skew_join
from assaylake.sources.scratch import materialize

# Context kind -> (SQL expression for an event's context value, evidence weight).
CONTEXTS = {
    "brand": ("nullif(brand, '')", 1.0),
    "session": ("nullif(user_session, '')", 1.0),
    "price": ("CAST(floor(log2(1 + price)) AS STRING)", 0.5),
}

# Smoothing strength: the overall department distribution counts as this many votes per context kind.
_PRIOR_VOTES = 0.3


def get_known_departments(silver: DataFrame) -> DataFrame:
    """Return each product's most frequent department, or null if it has none. Ties go to the first in sort order."""
    department = F.when(
        ~F.col("category_code").isin("", UNKNOWN_CATEGORY),
        top_level_category("category_code"),
    )
    return (
        silver.withColumn("department", department)
        .groupBy("product_id", "department")
        .agg(F.expr("count(department) AS events"))
        .groupBy("product_id")
        .agg(F.expr("min(struct(-events, department)).department AS known_department"))
    )


def impute_departments(silver: DataFrame, hold_out_every: int = 5) -> DataFrame:
    """Return a ``predicted_department`` and its ``confidence`` for each product with no known department.

    Products whose ID is divisible by ``hold_out_every`` form a holdout set. They are excluded from
    training and also predicted, so accuracy can be measured from the result.
    """
    products = materialize(get_known_departments(silver))
    is_training = F.expr(
        f"known_department IS NOT NULL AND product_id % {hold_out_every} <> 0"
    )
    labels = products.filter(is_training).selectExpr(
        "product_id", "known_department AS department"
    )
    label_counts = labels.groupBy("department").count()
    priors = label_counts.select(
        "department",
        (F.col("count") / label_counts.select(F.sum("count")).scalar()).alias("prior"),
    )
    majority_class = priors.orderBy(F.desc("prior"), "department").first() or (
        None,
        0.0,
    )

    stack_args = ", ".join(
        f"'{kind}', {value_sql}" for kind, (value_sql, _) in CONTEXTS.items()
    )
    product_contexts = materialize(
        silver.selectExpr(
            "product_id", f"stack({len(CONTEXTS)}, {stack_args}) AS (kind, context)"
        )
        .filter("context IS NOT NULL")
        .distinct()
    )
    targets = products.filter(~is_training)
    predictions = _select_top_predictions(
        _compute_votes(product_contexts, labels, targets), priors
    )
    return targets.join(predictions, "product_id", "left").select(
        "product_id",
        "known_department",
        F.coalesce("department", F.lit(majority_class[0]).cast("string")).alias(
            "predicted_department"
        ),
        F.coalesce("confidence", F.lit(majority_class[1])).alias("confidence"),
    )


def _compute_votes(
    product_contexts: DataFrame, labels: DataFrame, targets: DataFrame
) -> DataFrame:
    """Sum the votes per target product, context kind and department.

    A context with n labelled products contributes n / (n + 1) votes, split in proportion to their departments.
    """
    context_key = ["kind", "context"]
    label_counts = (
        product_contexts.join(labels, "product_id")
        .groupBy(*context_key, "department")
        .agg(F.expr("count(*) AS products"))
    )
    label_distributions = label_counts.groupBy(*context_key).agg(
        F.expr("collect_list(struct(department, products)) AS ballot"),
        F.expr("sum(products) + 1 AS divisor"),
    )
    return (
        skew_join(
            product_contexts.join(targets, "product_id", "left_semi"),
            label_distributions,
            context_key,
            "inner",
        )
        .selectExpr("product_id", "kind", "divisor", "inline(ballot)")
        .groupBy("product_id", "kind", "department")
        .agg(F.expr("sum(products / divisor) AS votes"))
    )


def _select_top_predictions(votes: DataFrame, priors: DataFrame) -> DataFrame:
    """Return each product's highest-scoring department among those with votes, and its confidence.

    Departments without votes keep their prior, so normalisation does not need a row for them.
    """
    weight_entries = ", ".join(
        f"'{kind}', {weight}d" for kind, (_, weight) in CONTEXTS.items()
    )
    evidence_sql = (
        f"map({weight_entries})[kind] * ln(1 + votes / ({_PRIOR_VOTES}d * prior))"
    )
    return (
        votes.join(priors, "department")
        .groupBy("product_id", "department", "prior")
        .agg(F.expr(f"prior * exp(sum({evidence_sql})) AS odds"))
        .groupBy("product_id")
        .agg(
            F.expr(
                "min(struct(-round(ln(odds), 9), department)).department AS department"
            ),
            F.expr("least(max(odds) / (sum(odds) + 1 - sum(prior)), 1d) AS confidence"),
        )
    )
