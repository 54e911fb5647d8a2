"""Publish de-identified tables to the Gold layer, which analysts can read."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.functions.columns import quoted
from assaylake.functions.months import Month, derive_partition_columns
from assaylake.functions.tokens import hmac_sha256
from assaylake.operators import products, revenue, sketches
from assaylake.schemas import PARTITION_COLUMNS, SENSITIVE_COLUMNS
from assaylake.sources.lake import Lake
from assaylake.sources.monthly import MonthlyTable, well_sized

ANALYST_COLUMNS = (
    "event_date",
    "product_id",
    "view_count",
    "cart_count",
    "removal_count",
    "purchase_count",
    "revenue",
    "unique_shoppers",
    "unique_buyers",
)
MASKED_COLUMNS = (
    "event_time",
    "event_type",
    "product_id",
    "category_code",
    "brand",
    "price",
    "user_token",
    "session_token",
)


def _reject_sensitive_columns(allowed_columns: Sequence[str]) -> None:
    if sensitive := [
        column for column in allowed_columns if column.lower() in SENSITIVE_COLUMNS
    ]:
        raise ValueError(
            f"sensitive columns cannot be published: {', '.join(sensitive)}"
        )


def publish_masked_events(
    lake: Lake,
    secret: str,
    months: Iterable[Month] | None = None,
    allowed_columns: Sequence[str] = MASKED_COLUMNS,
) -> MonthlyTable:
    """Publish ``months`` of Silver, or all of it, with user and session ids replaced by HMAC tokens.

    Other months are unchanged. Tokens are deterministic for a given secret, so joins and distinct counts
    still work, but the token of a known id cannot be computed without the secret. No shuffle is needed.
    """
    _reject_sensitive_columns(allowed_columns)
    tokens = {
        "user_token": hmac_sha256(
            lake.spark, secret, F.expr("concat('user:', CAST(user_id AS STRING))")
        ),
        "session_token": hmac_sha256(
            lake.spark, secret, F.expr("concat('session:', user_session)")
        ),
    }
    months = None if months is None else list(months)
    masked = (
        lake.silver.read(months)
        .withColumns(tokens)
        .select(*map(quoted, allowed_columns), *PARTITION_COLUMNS)
    )
    table = lake.table("gold", "masked_events", masked.schema)
    if months is None:
        table.replace_all(masked)
    else:
        table.create()
        table.replace(masked, months)
    return table


def publish_allowed_columns(
    lake: Lake, name: str, df: DataFrame, allowed_columns: Sequence[str]
) -> MonthlyTable:
    """Overwrite a Gold table with the ``allowed_columns`` of ``df``, partitioned by the month of ``event_date``.

    The allowlist keeps new upstream columns private until they are explicitly added to it.
    """
    _reject_sensitive_columns(allowed_columns)
    partition_columns = [
        value.alias(column)
        for column, value in derive_partition_columns("event_date").items()
    ]
    published = df.select(*map(quoted, allowed_columns), *partition_columns)
    table = lake.table("gold", name, published.schema)
    table.replace_all(well_sized(published))
    return table


def publish_analyst_extract(
    lake: Lake, silver: DataFrame, columns: Sequence[str] = ANALYST_COLUMNS
) -> MonthlyTable:
    """Publish each product's daily activity for analysts without access to Silver."""
    return publish_allowed_columns(
        lake, "product_activity", products.product_activity(silver), columns
    )


def publish_buyer_summaries(lake: Lake, silver: DataFrame) -> MonthlyTable:
    """Publish the daily buyer sketches, from which distinct buyers of any period can be estimated."""
    buyer_sketches = sketches.buyer_summaries(revenue.dated_purchases(silver))
    return publish_allowed_columns(
        lake, "buyer_summaries", buyer_sketches, buyer_sketches.columns
    )
