"""Infer candidate quality rules from a trusted month and backtest them on later months.

Every trusted row satisfies every candidate. Only completeness rules reject nulls, so a missing
value is not also reported as a range or format violation.
"""

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from string import ascii_letters, digits

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from assaylake.functions.months import Month, in_months
from assaylake.operators.profiling import value_counts, get_value_column
from assaylake.operators.rules import (
    Rule,
    passes_all_rules,
    rule_at_least,
    rule_complete,
    rule_in_set,
)
from assaylake.schemas import BIGINT, DOUBLE, PARTITION_COLUMNS, TEXT, build_schema
from assaylake.sources.frames import create_local_df
from assaylake.sources.scratch import Scratch

# Suggest allowed values or formats only if cardinality is low and entries have enough rows on average.
MAX_LISTED_VALUES = 20
MAX_LISTED_FORMATS = 3
MIN_ROWS_PER_ENTRY = 20

# Upper bounds are the largest trusted value multiplied by this factor.
HEADROOM_FACTOR = 2

_CANDIDATE_SCHEMA = build_schema(
    rule_label=TEXT,
    column_name=TEXT,
    rule_kind=TEXT,
    min_value=DOUBLE,
    max_value=DOUBLE,
    allowed_values=ArrayType(TEXT),
    pattern=TEXT,
    trusted_rows=BIGINT,
    later_rows=BIGINT,
    failed_rows=BIGINT,
    newly_quarantined=BIGINT,
    first_failed_month=TEXT,
)

# Masks that reduce a string to its format, strictest first: (characters replaced by "9", regex character class).
_FORMAT_MASKS = {
    "digits": (digits, "[0-9]"),
    "words": (digits + ascii_letters, "[0-9A-Za-z]"),
}


@dataclass(frozen=True)
class CandidateRule:
    """A suggested rule and its human-readable parameters."""

    rule: Rule
    kind: str
    min_value: float | None = None
    max_value: float | None = None
    allowed_values: list[str] | None = None
    pattern: str | None = None


def suggest_rules(events: DataFrame, trusted_month: Month) -> DataFrame:
    """Return one row per candidate rule, with the number of rows it would quarantine after ``trusted_month``.

    ``newly_quarantined`` counts the ``failed_rows`` that pass the standard rules, which is the
    incremental impact of adopting the rule.
    """
    candidates, trusted_row_count = infer_candidate_rules(
        events.filter(in_months([trusted_month]))
    )
    year_month = F.concat_ws("-", *PARTITION_COLUMNS)
    passes_standard = passes_all_rules()
    aggregations = [
        F.struct(
            F.count_if(fails),
            F.count_if(fails & passes_standard),
            F.min(F.when(fails, F.col("_month_no"))),
        )
        for fails in (~candidate.rule.holds() for candidate in candidates)
    ]
    later_df = events.filter(year_month > str(trusted_month)).withColumn(
        "_month_no", F.expr("CAST(concat(year, month) AS INT)")
    )
    later_row_count, *outcomes = later_df.agg(F.count("*"), *aggregations).first()
    rows = [
        (
            candidate.rule.label,
            candidate.rule.column,
            candidate.kind,
            candidate.min_value,
            candidate.max_value,
            candidate.allowed_values,
            candidate.pattern,
            trusted_row_count,
            later_row_count,
            failed_count,
            newly_failed_count,
            (
                None
                if first_month is None
                else f"{first_month // 100:04d}-{first_month % 100:02d}"
            ),
        )
        for candidate, (failed_count, newly_failed_count, first_month) in zip(
            candidates, outcomes
        )
    ]
    failed_share = F.try_divide("failed_rows", "later_rows")
    return create_local_df(events.sparkSession, rows, _CANDIDATE_SCHEMA).withColumn(
        "failed_share", failed_share
    )


def infer_candidate_rules(trusted_df: DataFrame) -> tuple[list[CandidateRule], int]:
    """Return candidate rules that every row of ``trusted_df`` satisfies, and its row count, using a single scan."""
    columns = [name for name in trusted_df.columns if name not in PARTITION_COLUMNS]
    with Scratch(trusted_df.sparkSession) as scratch:
        counts_df = scratch.keep(value_counts(trusted_df, columns))
        stats = {
            row.column_name: row for row in _compute_column_stats(counts_df).collect()
        }
        domains = _collect_values_and_formats(counts_df, scratch)
    candidates = [
        candidate
        for name in columns
        if name in stats and stats[name].filled
        for candidate in _suggest_column_rules(
            name, get_value_column(trusted_df, name), stats[name], domains
        )
    ]
    return candidates, max((row.total for row in stats.values()), default=0)


def _compute_column_stats(counts_df: DataFrame) -> DataFrame:
    return counts_df.groupBy("column_name").agg(
        F.expr("sum(copies) AS total"),
        F.expr(
            "sum(if(text IS NULL AND whole IS NULL AND number IS NULL, 0, copies)) AS filled"
        ),
        F.expr("count_if(trim(text) <> text OR text = '') AS untidy"),
        F.expr("max(length(text)) AS longest"),
        F.expr("min(coalesce(number, whole)) AS smallest"),
        F.expr("max(coalesce(number, whole)) AS largest"),
    )


def _collect_values_and_formats(
    counts_df: DataFrame, scratch: Scratch
) -> dict[tuple[str, str], list[str]]:
    """Collect each string column's distinct values and formats, where their cardinality is low enough."""
    stack_args = ["'values', text"] + [
        f"'{name}', translate(text, '{characters}', '{'9' * len(characters)}')"
        for name, (characters, _) in _FORMAT_MASKS.items()
    ]
    entries_df = scratch.keep(
        counts_df.filter("text IS NOT NULL")
        .selectExpr(
            "column_name",
            "copies",
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (view, entry)",
        )
        .groupBy("column_name", "view", "entry")
        .agg(F.expr("sum(copies) AS copies"))
    )
    low_cardinality_df = (
        entries_df.groupBy("column_name", "view")
        .agg(F.expr("count(*) AS entries"), F.expr("sum(copies) AS filled"))
        .filter(
            f"entries <= if(view = 'values', {MAX_LISTED_VALUES}, {MAX_LISTED_FORMATS})"
        )
        .filter(f"filled >= entries * {MIN_ROWS_PER_ENTRY}")
    )
    eligible_df = entries_df.join(
        F.broadcast(low_cardinality_df), ["column_name", "view"], "left_semi"
    )
    domains_df = eligible_df.groupBy("column_name", "view").agg(
        F.expr("array_sort(collect_list(entry))")
    )
    return {(name, view): values for name, view, values in domains_df.collect()}


def _suggest_column_rules(
    name: str, kind: str, stats: Row, domains: dict[tuple[str, str], list[str]]
) -> Iterator[CandidateRule]:
    if stats.filled == stats.total:
        yield CandidateRule(rule_complete(f"{name}_complete", name), "complete")
    if kind != "text":
        yield from _suggest_range_rules(name, kind, stats)
    elif values := domains.get((name, "values")):
        yield CandidateRule(
            _allow_nulls(rule_in_set(f"{name}_allowed", name, values)),
            "in_set",
            allowed_values=values,
        )
    elif mask := next(
        (mask for mask in _FORMAT_MASKS if (name, mask) in domains), None
    ):
        pattern = _formats_to_regex(domains[name, mask], _FORMAT_MASKS[mask][1])
        yield _build_regex_candidate(f"{name}_format", name, pattern)
    else:
        max_length = stats.longest * HEADROOM_FACTOR
        rule = Rule(f"{name}_length", name, lambda value: F.length(value) <= max_length)
        yield CandidateRule(
            _allow_nulls(rule), "max_length", max_value=float(max_length)
        )
        if not stats.untidy:
            yield _build_regex_candidate(
                f"{name}_trimmed", name, r"(?s)^[^ ](.*[^ ])?\z"
            )


def _suggest_range_rules(name: str, kind: str, stats: Row) -> Iterator[CandidateRule]:
    """Suggest bounds for a numeric column. Integer columns get no upper bound, because IDs grow over time."""
    if not (
        math.isfinite(stats.smallest) and math.isfinite(stats.largest * HEADROOM_FACTOR)
    ):
        return
    if stats.smallest >= 0:
        minimum = 1 if kind == "whole" and stats.smallest >= 1 else 0
        rule = rule_at_least(f"{name}_at_least", name, minimum)
        yield CandidateRule(_allow_nulls(rule), "at_least", min_value=float(minimum))
    if kind == "number" and stats.largest > 0:
        maximum = stats.largest * HEADROOM_FACTOR
        yield CandidateRule(
            _allow_nulls(Rule(f"{name}_at_most", name, lambda value: value <= maximum)),
            "at_most",
            max_value=maximum,
        )


def _build_regex_candidate(label: str, name: str, pattern: str) -> CandidateRule:
    return CandidateRule(
        _allow_nulls(Rule(label, name, lambda value: value.rlike(pattern))),
        "matches",
        pattern=pattern,
    )


def _allow_nulls(rule: Rule) -> Rule:
    def is_null_or_valid(value: Column) -> Column:
        return value.isNull() | rule.test(value)

    return Rule(rule.label, rule.column, is_null_or_valid)


def _formats_to_regex(formats: Sequence[str], char_class: str) -> str:
    """Build a regex that matches strings whose masked form is one of ``formats``."""
    alternatives = (
        "".join(
            (
                f"{char_class}{{{len(list(run))}}}"
                if character == "9"
                else re.escape("".join(run))
            )
            for character, run in groupby(fmt)
        )
        for fmt in formats
    )
    return rf"^(?:{'|'.join(alternatives)})\z"
