"""Test PII regex and CRF detection against reference implementations and held-out examples. All PII is synthetic."""

import hashlib
import itertools
import random
import re
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from assaylake.llm import crf, personal_data, personal_examples, queries
from assaylake.llm.spans import SPANS_SCHEMA
from tests.llm.texts import EDGE_CASE_TEXTS, read_table_rows
from tests.support import assert_rows_equal, collect_rows


def passes_luhn_check(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


REFERENCE_DETECTORS = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda text, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda text, digits: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text, digits: 12 <= len(digits) <= 19 and passes_luhn_check(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda text, digits: 9 <= len(digits) <= 15),
}


def reference_spans(text: str) -> list[tuple]:
    candidates = (
        (kind, match, is_valid)
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span())
        for kind, match, is_valid in candidates
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


@settings(max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a@._-+ (0é٣",
                "a@b.c",
                "255.",
                "256",
                "1.2.3.4",
                "4111111111111111",
                "000000",
            ]
        )
    )
)
def test_pattern_spans_match_reference_detectors(fragments):
    assert sorted(personal_data.find_pattern_spans("".join(fragments))) == sorted(
        reference_spans("".join(fragments))
    )


def test_crf_decoding_and_marginals_match_path_enumeration():
    rng = np.random.default_rng(0)
    model = crf.LinearChainCRF(
        rng.normal(size=(len(crf.WINDOW_OFFSETS), 6, 3)), rng.normal(size=(3, 3)) * 3
    )
    starts = np.array([2, 7, 9, 17])
    lengths = np.array([3, 0, 6, 1])
    sequences = crf.TokenSequences(
        rng.integers(0, 6, (5, 2)), rng.integers(0, 5, 24), starts, lengths
    )
    emissions, states, (marginals, _) = (
        model.emissions(sequences),
        model.decode(sequences),
        model.expectations(sequences),
    )
    for start, length in [(2, 3), (9, 6), (17, 1)]:
        paths = np.array(list(itertools.product(range(3), repeat=length)))
        scores = emissions[start + np.arange(length), paths].sum(1)
        scores += model.transitions[paths[:, :-1], paths[:, 1:]].sum(1)
        assert list(states[start : start + length]) == list(paths[scores.argmax()])
        assert marginals[start, 0] == pytest.approx(
            np.exp(scores)[paths[:, 0] == 0].sum() / np.exp(scores).sum()
        )


def test_precision_and_recall_on_held_out_examples(tagger):
    rng = random.Random(99)
    examples = [
        personal_examples.example(template, rng)
        for template in re.split(r"[|\n]", personal_examples.PHRASE_TEMPLATES) * 9
    ]
    predicted = {
        (i, span)
        for i, spans in enumerate(tagger.tag([text for text, _ in examples]))
        for span in spans
    }
    expected = {(i, span) for i, (_, spans) in enumerate(examples) for span in spans}
    assert len(predicted & expected) >= 0.9 * len(predicted) and len(
        predicted & expected
    ) >= 0.8 * len(expected)


HELD_OUT_TEMPLATES = """\
Hello, my name is {name}, a|we met Dr. {name} there|a letter from Mrs. {name}|now lives at {address} with
deliver to {address}|she was born on {birthdate} in|DOB: {birthdate}|his SSN is {ident}|id={ident}|fax:{tel}|dial {tel}
wire it to IBAN {account} by|released on {date}|the {title} Award|thanks to {body}|a report by {body}|chapter {number}
limit={number}|built in {year}|release {version} of"""


def test_precision_and_recall_on_unseen_templates(tagger):
    templates = re.split(r"[|\n]", HELD_OUT_TEMPLATES)
    rng = random.Random(7)
    assert not set(templates) & set(
        re.split(r"[|\n]", personal_examples.PHRASE_TEMPLATES)
    )
    examples = [personal_examples.example(template, rng) for template in templates * 30]
    predicted = {
        (i, span)
        for i, spans in enumerate(tagger.tag([text for text, _ in examples]))
        for span in spans
    }
    expected = {(i, span) for i, (_, spans) in enumerate(examples) for span in spans}
    assert len(predicted & expected) >= 0.9 * len(predicted) and len(
        predicted & expected
    ) >= 0.8 * len(expected)


def test_tags_values_in_key_value_pairs_and_ignores_organisation_names(tagger):
    texts = [
        "ssn=123-45-6789",
        "x phone:555-123-4567",
        "Please contact Customer Support.",
        "written by Acme Research",
    ]
    assert tagger.tag(texts) == [[("ident", 4, 15)], [("tel", 8, 20)], [], []]
    records = ['{"ssn":"123-45-6789","n":1}', "?a=1&ssn=123-45-6789&b"]
    assert tagger.tag(records) == [[("ident", 8, 19)], [("ident", 9, 20)]]


@pytest.mark.parametrize("block", [1, 2, 7, 64])
def test_decoded_paths_are_independent_of_block_size(block):
    rng = np.random.default_rng(block)
    model = crf.LinearChainCRF(
        rng.normal(size=(len(crf.WINDOW_OFFSETS), 60, 4)) / 3,
        rng.normal(size=(4, 4)) + 4 * np.eye(4),
    )
    starts = np.array([2, 310, 320, 400])
    lengths = np.array([300, 0, 64, 129])
    sequences = crf.TokenSequences(
        rng.integers(0, 60, (500, 2)), rng.integers(0, 500, 540), starts, lengths
    )
    assert np.array_equal(
        model.decode(sequences, block), model.decode(sequences, block=1_000)
    )


def test_tagging_time_for_one_long_line_is_comparable_to_many_short_lines(tagger):
    def measure_cpu_seconds(separator: str) -> float:
        start_time = time.process_time()
        (spans,) = tagger.tag(
            [
                separator.join(["some plain words " * 7] * 19_000)
                + "and my name is Jane Roe."
            ]
        )
        assert [kind for kind, _, _ in spans] == ["name"]
        return time.process_time() - start_time

    assert measure_cpu_seconds(" ") < 8 * measure_cpu_seconds("\n")


def test_redacts_pattern_matches_and_tagged_spans(table, tagger):
    text = "Hé 😀\nHello, my name is Jane Roe and I live at 12 Maple Street."
    text += " Write to jo@example.com or +1 (316) 555-2121."
    expected = "Hé 😀\nHello, my name is [NAME] and I live at [ADDRESS]. Write to [EMAIL] or [PHONE]."
    clean_text = "Licensed under the Apache License, Version 2.0."
    assert_rows_equal(
        personal_data.redact_personal_data(table([(1, text), (2, clean_text)]), tagger),
        [(1, expected), (2, clean_text)],
    )


def test_handles_edge_case_rows(table, tagger):
    texts = [*(text for text in EDGE_CASE_TEXTS if not (text or "").isdigit()), "x"]
    docs_df = table(
        [(None, text, 1) for text in texts],
        "doc_id bigint, text string, personal_data int",
    )
    assert_rows_equal(
        personal_data.find_personal_data(docs_df, tagger),
        [(None, text, []) for text in texts],
    )
    assert_rows_equal(
        personal_data.redact_personal_data(docs_df, tagger),
        [(None, text, 1) for text in texts],
    )
    assert personal_data.find_personal_data(table([]), tagger).isEmpty()
    assert not list(
        personal_data.find_pattern_spans("9" * 200_000 + "." + "a" * 200_000 + "@")
    )


def test_untrained_tagger_returns_only_pattern_matches(table):
    untrained_tagger = personal_data.train_tagger(
        table([(None, None)], f"text string, spans {SPANS_SCHEMA}")
    )
    assert untrained_tagger.find(["Mr. Roe at a@b.cd"]) == [[("email", 11, 17)]]


def test_corpus_query_matches_brute_force_without_flagging_plain_prose(
    spark, corpus_tables
):
    report = {
        row[0]: row[1:]
        for row in collect_rows(queries.personal_data_report(spark, corpus_tables))
    }
    for row in read_table_rows(corpus_tables, "documents"):
        spans = sorted(reference_spans(row["text"]), key=lambda span: span[1])
        formatted_spans = [":".join(map(str, span)) for span in spans]
        *counts, digest, all_spans = report[row["doc_id"]]
        assert counts == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_DETECTORS
        ]
        assert digest == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        assert set(formatted_spans) <= set(all_spans.split(",")) and (
            re.search("[0-9]", row["text"]) or not all_spans
        )
