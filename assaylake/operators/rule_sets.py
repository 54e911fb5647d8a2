"""Load rule sets from a rule table and dry-run them before they are adopted."""

import json
import math
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterator, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce
from itertools import groupby, islice
from typing import Any

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    IntegralType,
    NumericType,
    StringType,
    StructType,
)

from assaylake.operators.quality import FAILED, PASSED, SKIPPED
from assaylake.operators.rules import (
    Rule,
    rule_at_least,
    rule_complete,
    rule_in_set,
    valid_rows,
)
from assaylake.schemas import BIGINT, INT, QUALITY_RULES, TEXT, build_schema
from assaylake.sources.frames import create_local_df
from assaylake.sources.scratch import materialize

# Rules become part of the query plan. This is the default limit per plan; a set is never split across plans.
MAX_RULES = 10_000

_LONG_LIMIT = 2**63
_PLAN_SCHEMA = build_schema(
    rule_id=BIGINT,
    rule_set=TEXT,
    rule_label=TEXT,
    test_no=INT,
    set_tests=ArrayType(INT),
)


def rule_from_row(definition: Row, schema: StructType) -> Rule | None:
    """Build a rule from a rule table row, or return None if it cannot be applied to ``schema``."""
    label = definition.rule_label
    column_name = definition.column_name
    if column_name not in schema.names:
        return None
    data_type = schema[column_name].dataType
    minimum = definition.min_value
    match definition.rule_kind:
        case "complete":
            return rule_complete(label, column_name)
        case "at_least" if (
            isinstance(data_type, NumericType)
            and minimum is not None
            and not math.isnan(minimum)
        ):
            # An integer bound keeps the comparison exact for IDs that exceed double precision.
            if isinstance(data_type, IntegralType) and abs(minimum) < _LONG_LIMIT:
                minimum = math.ceil(minimum)
            return rule_at_least(label, column_name, minimum)
        case "in_set" if (
            isinstance(data_type, StringType) and definition.allowed_values is not None
        ):
            return rule_in_set(
                label,
                column_name,
                [value for value in definition.allowed_values if value is not None],
            )
    return None


def _batch_rule_sets(rule_table: DataFrame, max_rules: int) -> Iterator[list[Row]]:
    """Yield batches of at most ``max_rules`` rows without splitting a set. An empty table yields one empty batch."""
    batch = []
    for name, rows in groupby(
        rule_table.orderBy("rule_set", "rule_id").toLocalIterator(),
        lambda row: row.rule_set,
    ):
        definitions = _enforce_rule_limit(
            max_rules, name, list(islice(rows, max_rules + 1))
        )
        if len(batch) + len(definitions) > max_rules:
            yield batch
            batch = []
        batch += definitions
    yield batch


def _enforce_rule_limit(max_rules: int, name: str, definitions: list[Row]) -> list[Row]:
    if len(definitions) > max_rules:
        raise ValueError(
            f"the rule set {name} has more than {max_rules} rules; raise max_rules to apply it"
        )
    return definitions


@dataclass(frozen=True)
class RuleSet:
    """A named collection of rules. A set read from a table retains its ``definitions`` and can be serialised.

    The ``skipped`` definitions are determined once, at load time, against the schema in ``columns``.
    """

    name: str | None
    rules: Sequence[Rule]
    skipped: Sequence[Row] = ()
    definitions: Sequence[Row] = ()
    columns: StructType = field(default_factory=StructType)

    @classmethod
    def read(
        cls,
        rule_table: DataFrame,
        name: str,
        schema: StructType,
        max_rules: int = MAX_RULES,
    ) -> "RuleSet":
        """Read the named set from a rule table. Return an empty set if the name is not found."""
        rules_df = (
            rule_table.filter(F.col("rule_set") == name)
            .to(QUALITY_RULES)
            .orderBy("rule_id")
        )
        return cls.defined_by(
            name,
            _enforce_rule_limit(max_rules, name, rules_df.take(max_rules + 1)),
            schema,
        )

    @classmethod
    def defined_by(
        cls, name: str, definitions: Sequence[Row], schema: StructType
    ) -> "RuleSet":
        """Build a set from definitions, appending the rule ID to empty or duplicate labels to disambiguate reports."""
        label_counts = Counter(definition.rule_label for definition in definitions)
        rules = []
        skipped = []
        for definition in definitions:
            if (rule := rule_from_row(definition, schema)) is None:
                skipped.append(definition)
            elif rule.label and label_counts[rule.label] == 1:
                rules.append(rule)
            else:
                rules.append(replace(rule, label=f"{rule.label}#{definition.rule_id}"))
        return cls(name, rules, skipped, definitions, schema)

    @classmethod
    def from_json(cls, data: dict[str, Any]) -> "RuleSet":
        definitions = [Row(**definition) for definition in data["definitions"]]
        return cls.defined_by(
            data["name"], definitions, StructType.fromJson(data["columns"])
        )

    def to_json(self) -> dict[str, Any]:
        if len(self.definitions) != len(self.rules) + len(self.skipped):
            raise ValueError("only a set that was read from a rule table can be stored")
        definitions = [definition.asDict() for definition in self.definitions]
        return {
            "name": self.name,
            "definitions": definitions,
            "columns": self.columns.jsonValue(),
        }

    def is_same_as(self, other: "RuleSet") -> bool:
        """Return whether both sets have the same name and definitions. Compares JSON so that NaN equals NaN."""
        return json.dumps([self.name, self.definitions]) == json.dumps(
            [other.name, other.definitions]
        )

    def with_tested_columns(self, events: DataFrame) -> DataFrame:
        """Add any missing columns that the rules reference as nulls, matching how the lake will read this batch."""
        missing = (
            {rule.column for rule in self.rules}
            .intersection(self.columns.names)
            .difference(events.columns)
        )
        return events.withColumns(
            {
                name: F.lit(None).cast(self.columns[name].dataType)
                for name in sorted(missing)
            }
        )

    def valid_rows(self, events: DataFrame) -> DataFrame:
        return valid_rows(self.with_tested_columns(events), self.rules)


def load_rule_set(
    rule_table: DataFrame, name: str, schema: StructType, max_rules: int = MAX_RULES
) -> list[Rule]:
    """Load a set's rules for a quality job run. Raise ValueError if it is empty or a rule cannot be applied."""
    rule_set = RuleSet.read(rule_table, name, schema, max_rules)
    if rule_set.skipped:
        raise ValueError(
            f"rules {[row.rule_id for row in rule_set.skipped]} of the set {name} cannot be applied"
        )
    if not rule_set.rules:
        raise ValueError(f"there is no rule set {name}")
    return list(rule_set.rules)


def configured_rule_outcomes(
    events: DataFrame, rule_table: DataFrame, max_rules: int = MAX_RULES
) -> DataFrame:
    """Count the rows that fail each rule, that fail only that rule in its set, and that its set would quarantine.

    Each batch of sets takes one scan, which counts rows per combination of failed checks and evaluates
    checks shared between sets only once. All metrics are then summed from that small aggregate.
    """
    outcomes = (
        _evaluate_rule_batch(events, definitions)
        for definitions in _batch_rule_sets(rule_table, max_rules)
    )
    return reduce(lambda acc, df: materialize(acc).union(df), outcomes)


def _evaluate_rule_batch(events: DataFrame, definitions: list[Row]) -> DataFrame:
    index_by_key: dict[Hashable, int] = {}
    checks = []
    index_by_rule = {}
    indices_by_set = defaultdict(list)
    for definition in definitions:
        if rule := rule_from_row(definition, events.schema):
            allowed = tuple(definition.allowed_values or ())
            index = index_by_key.setdefault(
                (definition.rule_kind, rule.column, definition.min_value, allowed),
                len(checks),
            )
            if index == len(checks):
                checks.append(F.when(rule.condition(), -1).otherwise(index))
            index_by_rule[definition.rule_id] = index
            indices_by_set[definition.rule_set].append(index)
    plan_df = create_local_df(
        events.sparkSession,
        [
            (
                row.rule_id,
                row.rule_set,
                row.rule_label,
                index_by_rule.get(row.rule_id),
                indices_by_set[row.rule_set],
            )
            for row in definitions
        ],
        _PLAN_SCHEMA,
    )
    failure_combinations = (
        events.groupBy(
            F.array_remove(F.array(*checks).cast("array<int>"), -1).alias("failed")
        )
        .agg(F.expr("count(*) AS copies"))
        .selectExpr("failed", "copies", "explode(failed) AS failed_no")
    )
    # Avoid double counting: count a combination once per rule, on its first failed check in the rule's set.
    is_first_failure_in_set = (
        "failed_no = array_min(array_intersect(failed, set_tests))"
    )
    return (
        plan_df.selectExpr("*", "explode_outer(array_distinct(set_tests)) AS failed_no")
        .join(failure_combinations, "failed_no", "left")
        .selectExpr(
            *_PLAN_SCHEMA.names,
            f"if({is_first_failure_in_set}, copies, 0) AS copies",
            "array_contains(failed, test_no) AS fails",
            "size(filter(set_tests, test -> array_contains(failed, test))) AS failures_in_set",
        )
        .groupBy("rule_id", "rule_set", "rule_label", "test_no")
        .agg(
            F.expr("sum(if(fails, copies, 0)) AS failed_rows"),
            F.expr(
                "sum(if(fails AND failures_in_set = 1, copies, 0)) AS sole_failures"
            ),
            F.expr("sum(copies) AS set_quarantined"),
        )
        .selectExpr(
            "rule_id",
            "rule_set",
            "rule_label",
            f"CASE WHEN test_no IS NULL THEN '{SKIPPED}' WHEN failed_rows > 0 THEN '{FAILED}' ELSE '{PASSED}' END"
            " AS outcome",
            "if(test_no IS NULL, NULL, failed_rows) AS failed_rows",
            "if(test_no IS NULL, NULL, sole_failures) AS sole_failures",
            "set_quarantined",
        )
    )
