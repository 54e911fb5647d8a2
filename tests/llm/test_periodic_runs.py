"""Test grammar-based run detection against a brute-force search over all periods, on synthetic repetitive texts."""

import hashlib
import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from assaylake.llm import pair_grammar, periodic_runs, queries
from assaylake.llm.pair_grammar import SEPARATOR
from assaylake.llm.periodic_runs import RunRules
from tests.llm.texts import EDGE_CASE_TEXTS, column, prose, read_table_rows
from tests.support import assert_rows_equal, get_physical_plan


def reference_runs(words: list[bytes], rules: RunRules = RunRules()) -> list[tuple]:
    word_ids = np.unique(words, return_inverse=True)[1]
    period_by_interval = {}
    for period in range(1, len(words) // rules.min_repeats + 1):
        boundaries = np.flatnonzero(
            np.diff(
                word_ids[:-period] == word_ids[period:], prepend=False, append=False
            )
        )
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2] + period
        is_long_enough = lengths >= max(rules.min_words, rules.min_repeats * period)
        for interval in zip(
            starts[is_long_enough].tolist(), lengths[is_long_enough].tolist()
        ):
            period_by_interval.setdefault(interval, period)
    return sorted(
        ((*interval, period) for interval, period in period_by_interval.items()),
        key=lambda run: (run[0], run[2]),
    )


def reference_report(words: list[bytes]) -> tuple:
    runs = reference_runs(words)
    dropped_offsets = {
        offset
        for start, length, period in runs
        for offset in range(start + period, start + length)
    }
    top_run = max(runs, key=lambda run: Fraction(run[1], run[2]), default=None)
    return (
        len(runs),
        *((*top_run, 1000 * top_run[1] // top_run[2]) if top_run else [None] * 4),
        hashlib.sha256(b"".join(b"%d,%d,%d\n" % run for run in runs)).hexdigest(),
        hashlib.sha256(
            b" ".join(
                word
                for offset, word in enumerate(words)
                if offset not in dropped_offsets
            )
        ).hexdigest(),
    )


def apply_rewrite_rule(rule: dict[str, str], iterations: int) -> str:
    text = "a"
    for _ in range(iterations):
        text = "".join(map(rule.get, text))
    return text


repetitive_texts = st.recursive(
    st.text("abc", max_size=4),
    lambda children: st.builds(
        lambda parts, repeats: "".join(parts) * repeats,
        st.lists(children, max_size=3),
        st.integers(1, 5),
    ),
    max_leaves=8,
)


@settings(max_examples=400)
@given(
    st.lists(repetitive_texts, max_size=4),
    st.builds(RunRules, st.integers(1, 8), st.integers(2, 5)),
)
def test_nested_and_overlapping_runs_match_brute_force(letters, rules):
    texts = [" ".join(text).encode() for text in letters]
    assert periodic_runs.find_runs_in_texts(texts, rules) == [
        reference_runs(text.split(), rules) for text in texts
    ]


@pytest.mark.parametrize(
    "letters",
    [
        apply_rewrite_rule({"a": "ab", "b": "a"}, 16),
        apply_rewrite_rule({"a": "ab", "b": "ba"}, 13),
        apply_rewrite_rule({"a": "aaaab", "b": "a"}, 5),
        "".join("a" * size + "b" for size in range(80)),
        "".join(random.Random(1).choices("ab", k=5000)),
    ],
    ids=["Fibonacci", "Thue-Morse", "nested", "growing", "random"],
)
@pytest.mark.parametrize("rules", [RunRules(), RunRules(2, 2)])
def test_highly_repetitive_sequences_match_brute_force(letters, rules):
    text = " ".join(letters).encode()
    assert periodic_runs.find_runs_in_texts([text], rules) == [
        reference_runs(text.split(), rules)
    ]


def test_repeated_segments_share_nonterminals_and_all_occurrences_expand_identically():
    segment = [*np.random.default_rng(0).integers(0, 5, 200), SEPARATOR]
    sequence = np.array([SEPARATOR, *segment * 50])
    rounds = list(pair_grammar.re_pair(sequence))
    assert sum(len(rules.uses) for rules in rounds) < 200 and rounds[
        -1
    ].uses.tolist() == [50]
    for starts, _, ends, counts, offsets in rounds:
        for start, end, offset in zip(
            np.repeat(starts, counts), np.repeat(ends, counts), offsets
        ):
            assert np.array_equal(
                sequence[start:end], sequence[offset : offset + end - start]
            )


def test_most_frequent_pair_is_replaced_before_overlapping_pairs():
    sequence = np.array(
        [SEPARATOR, 0, 1, 2, SEPARATOR, 0, 1, 2, SEPARATOR, 1, 2, SEPARATOR]
    )
    assert next(pair_grammar.re_pair(sequence)).places.tolist() == [2, 6, 9]


def test_handles_very_long_periods_and_runs():
    long_period_text = (prose(1, 5000, 10) + " ") * 4
    long_run_text = "x " + "la " * 400_000
    runs = periodic_runs.find_runs_in_texts(
        [long_period_text.encode(), long_run_text.encode()]
    )
    assert runs == [[(0, 200_000, 50_000)], [(1, 400_000, 1)]]


def test_collapse_runs_preserves_whitespace_in_remaining_text(table):
    texts = {
        1: " Buy\tnow\n" + "cheap  pills " * 4 + "cheap\n\nend ",
        2: "no no no no no",
        3: "ha " * 6,
        4: None,
    }
    collapsed_df = periodic_runs.collapse_runs(table(list(texts.items())))
    assert column(collapsed_df, "text") == texts | {
        1: " Buy\tnow\ncheap  pills\n\nend ",
        3: "ha ",
    }
    assert column(collapsed_df, "runs")[1] == [{"start": 2, "length": 9, "period": 2}]
    assert "Exchange" not in get_physical_plan(collapsed_df)


def test_handles_edge_case_rows(table):
    docs = table(
        [(None, text, "mine", 1) for text in EDGE_CASE_TEXTS * 2],
        "doc_id int, text string, runs string, row int",
    )
    expected = {text: [] for text in EDGE_CASE_TEXTS} | {
        "word " * 50_000: [{"start": 0, "length": 50_000, "period": 1}]
    }
    assert_rows_equal(
        periodic_runs.find_runs(docs),
        [(None, text, expected[text], 1) for text in EDGE_CASE_TEXTS * 2],
    )
    assert periodic_runs.collapse_runs(table([])).isEmpty()
    with pytest.raises(ValueError, match="at least twice"):
        RunRules(min_repeats=1)


def test_report_matches_brute_force_and_breaks_ties_by_earliest_run(
    table, corpus_tables
):
    texts = [row["text"] for row in read_table_rows(corpus_tables, "documents")]
    texts += [
        None,
        "",
        " \n",
        "a\x0bb\x0c\rc\xa0d \x1c",
        "x y " * 6 + "z " * 6,
        "a b " * 4 + "c " * 7,
    ]
    expected = [
        (doc_id, *reference_report((text or "").encode().split()))
        for doc_id, text in enumerate(texts)
    ]
    assert [row[1:5] for row in expected[-2:]] == [(2, 0, 12, 2), (2, 8, 7, 1)]
    assert_rows_equal(
        queries.periodic_run_report(table(list(enumerate(texts)))), expected
    )
