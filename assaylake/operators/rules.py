"""Data quality rules: named single-column conditions that every valid row must satisfy."""

import math
import operator
import sys
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylake.functions.columns import column

EVENT_TYPES = ("view", "cart", "purchase", "remove_from_cart")


@dataclass(frozen=True)
class Rule:
    """A labelled predicate on one column. A row fails the rule if the predicate is false or null."""

    label: str
    column: str
    test: Callable[[Column], Column]

    def condition(self) -> Column:
        """Return the raw, nullable predicate, which Spark can push down when it is used as a filter."""
        return self.test(column(self.column))

    def holds(self) -> Column:
        """Return the predicate with null treated as false."""
        return self.condition().eqNullSafe(True)


def rule_complete(label: str, column_name: str) -> Rule:
    """Require the column to be non-null. Empty strings pass."""
    return Rule(label, column_name, lambda value: value.isNotNull())


def rule_at_least(label: str, column_name: str, minimum: float) -> Rule:
    """Require a finite value of at least ``minimum``. NaN fails because Spark orders it above infinity."""
    # Parquet orders -0.0 below 0.0, so a pushed-down filter on 0.0 would skip files that contain only -0.0.
    lower_bound = -0.0 if minimum == 0 else max(minimum, -sys.float_info.max)
    return Rule(
        label, column_name, lambda value: (value >= lower_bound) & (value < math.inf)
    )


def rule_in_set(label: str, column_name: str, allowed_values: Iterable[str]) -> Rule:
    """Require the column to exactly match one of ``allowed_values``."""
    allowed_values = list(allowed_values)
    return Rule(label, column_name, lambda value: value.isin(allowed_values))


# category_code and brand have no rule, because they are missing from many valid events.
STANDARD_RULES = (
    rule_complete("user_id_complete", "user_id"),
    rule_at_least("price_non_negative", "price", 0),
    rule_complete("event_time_complete", "event_time"),
    rule_complete("event_type_complete", "event_type"),
    rule_complete("product_id_complete", "product_id"),
    rule_in_set("event_type_allowed", "event_type", EVENT_TYPES),
)


def validate_rules(rules: Sequence[Rule], df: DataFrame) -> None:
    """Raise ValueError if a rule references a column missing from ``df`` or has an empty or duplicate label."""
    for rule in rules:
        if rule.column not in df.columns:
            raise ValueError(
                f"rule {rule.label} tests the missing column {rule.column}"
            )
    labels = [rule.label for rule in rules]
    if "" in labels or len(set(labels)) < len(labels):
        raise ValueError(f"every rule needs a label of its own: {labels}")


def passes_all_rules(rules: Sequence[Rule] = STANDARD_RULES) -> Column:
    """Return a predicate that is true if the row satisfies every rule, and false or null otherwise."""
    return (
        reduce(operator.and_, (rule.condition() for rule in rules))
        if rules
        else F.lit(True)
    )


def valid_rows(events: DataFrame, rules: Sequence[Rule] = STANDARD_RULES) -> DataFrame:
    """Return the rows that qualify for Silver, using a filter that supports predicate pushdown."""
    validate_rules(rules, events)
    return events.filter(passes_all_rules(rules))
