"""Expressions for extracting dates, timestamps, prices and categories from raw event columns.

Results are independent of the session time zone, and malformed timestamps yield null whether or not
ANSI mode is enabled.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
UNKNOWN_CATEGORY = "unknown"

_DATE_PATTERN = "^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r" ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9] UTC\z"


def event_date() -> Column:
    """Parse the first ten characters of ``event_time`` as a ``yyyy-MM-dd`` date, or return null if invalid."""
    return F.expr(
        f"CASE WHEN event_time RLIKE r'{_DATE_PATTERN}' THEN try_cast(left(event_time, 10) AS DATE) END"
    )


def event_epoch_seconds() -> Column:
    """Return ``event_time`` as epoch seconds, or null unless it is exactly a valid ``yyyy-MM-dd HH:mm:ss UTC``."""
    timestamp_sql = "try_cast(event_time AS TIMESTAMP_LTZ)"
    return F.expr(
        f"CASE WHEN event_time RLIKE r'{_TIMESTAMP_PATTERN}' THEN unix_seconds({timestamp_sql}) END"
    )


def time_bucket(epoch_seconds: str, width: int) -> Column:
    """Return the index of the ``width``-second bucket containing ``epoch_seconds``. Also correct before 1970."""
    return F.expr(f"({epoch_seconds} - pmod({epoch_seconds}, {width})) DIV {width}")


def utc_date(epoch_seconds: str) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(
        time_bucket(epoch_seconds, SECONDS_PER_DAY).cast("int")
    )


def category_or_unknown() -> Column:
    """Return ``category_code`` with nulls replaced by a placeholder, so that it can be used in a key."""
    return F.expr(f"coalesce(category_code, '{UNKNOWN_CATEGORY}')")


def top_level_category(category: Column | str) -> Column:
    """Return the first segment of a dot-separated category path."""
    return F.substring_index(category, ".", 1)


def is_finite(number: str) -> Column:
    """Check that a number is neither NaN nor infinite. Spark orders NaN above infinity, so one bound covers both."""
    return F.expr(f"abs({number}) < double('inf')")


def total(amount: Column | str, condition: Column | str | None = None) -> Column:
    """Sum ``amount`` over the rows matching ``condition``, returning 0 instead of null if there are none."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    if condition is not None:
        amount = F.when(
            F.expr(condition) if isinstance(condition, str) else condition, amount
        )
    return F.coalesce(F.sum(amount), F.lit(0))
