"""Test the containment join against a brute-force comparison of all blocks and templates, on synthetic documents."""

import math
import random
import re

import pytest

from assaylake.llm import containment_join, licenses, queries
from assaylake.llm.license_notices import LICENSE_PHRASES, build_standard_templates
from assaylake.sources.scratch import Scratch
from tests.llm.texts import EDGE_CASE_TEXTS, column, prose, read_table_rows
from tests.support import assert_rows_equal, collect_rows, settings

SETS = "set_no int, tokens array<bigint>"
TEMPLATES = "template_no int, needed int, tokens array<bigint>"
GNU_HEADER = """/*
 * Example is free software; you can redistribute it and/or
 * modify it under the terms of the GNU {} Public
 * License as published by the Free Software Foundation; either
 * version {} of the Licence, or (at your option) any later version.
 */"""
EDITED_MIT = """# Permission is hereby granted, free of charge, to anybody obtaining a copy of this program and
# associated documentation files (the "Software"), to deal in the Software without restriction, including
# without limitation the rights to use, copy, modify, publish, distribute, sublicense, and/or sell copies
# of the Software, and to permit persons to whom the Software is furnished to do so."""


def words_of(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def tokens_of(words: list[str]) -> set:
    return {*words, *zip(words, words[1:])}


def reference_report(text: str | None, templates: list[tuple]) -> tuple:
    words, blocks = words_of(text), [[]]
    for line in map(words_of, (text or "").split("\n")):
        blocks[-1].extend(line) if line else blocks.append([])
    phrase_matches = [
        (offset, label)
        for phrase, label in LICENSE_PHRASES.items()
        for offset in range(len(words))
        if words[offset : offset + len(phrase.split())] == phrase.split()
    ]
    phrase_labels = {label for _, label in phrase_matches}
    labels = set(phrase_labels)
    score = float(bool(phrase_matches))
    for block_tokens in map(tokens_of, blocks):
        template_matches = [
            (
                label,
                family or label,
                len(template_tokens & block_tokens) / len(template_tokens),
            )
            for label, family, template_tokens in templates
            if len(template_tokens & block_tokens)
            >= max(
                math.ceil(len(template_tokens) * 4 / 5), min(len(template_tokens), 15)
            )
        ]
        for label, family, containment in template_matches:
            score = max(score, containment)
            if all(
                containment >= other_containment
                for _, other_family, other_containment in template_matches
                if other_family == family
            ):
                labels.add(label)
    first_offset, last_offset = (
        agg((offset for offset, _ in phrase_matches), default=None)
        for agg in (min, max)
    )
    return (
        len(words),
        len(phrase_matches),
        first_offset,
        last_offset,
        ",".join(sorted(phrase_labels)),
        ",".join(sorted(labels)),
        score,
    )


@pytest.mark.parametrize("broadcast_bytes", ["-1", "10m"])
def test_containment_join_returns_exactly_the_pairs_meeting_min_overlap(
    spark, table, broadcast_bytes
):
    rng = random.Random(3)

    def sample_tokens() -> list[int]:
        return list(
            {int(rng.paretovariate(0.6)) % 60 for _ in range(rng.randrange(25))}
        )

    sets = [(set_no, sample_tokens()) for set_no in range(300)]
    templates = [
        (template_no, rng.randint(1, 9), sample_tokens()) for template_no in range(40)
    ]
    expected = [
        (set_no, template_no, overlap)
        for set_no, tokens in sets
        for template_no, min_overlap, template_tokens in templates
        if (overlap := len(set(tokens) & set(template_tokens))) >= min_overlap
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}):
        joined_df = containment_join.containment_join(
            table(sets, SETS), table(templates, TEMPLATES)
        )
    assert_rows_equal(joined_df.select("set_no", "template_no", "overlap"), expected)


def test_prefix_length_and_positional_filters_prune_candidate_pairs(spark, table):
    cases = {
        "match": [4, 5, 6],
        "no prefix token": [1, 5, 6],
        "too short": [4],
        "too late": [2, 3, 4, 5],
    }
    sets = table(
        [*enumerate(cases.values()), *((set_no, [5, 6]) for set_no in range(10, 20))],
        SETS,
    )
    templates = table([(0, 3, [4, 5, 6]), (1, 4, [0, 1, 2, 3])], TEMPLATES)
    with Scratch(spark) as scratch:
        assert collect_rows(
            containment_join.find_candidate_pairs(sets, templates, scratch)
        ) == [(0, 0)]


def test_detects_notices_despite_comment_markers_line_wrapping_and_edits(spark, table):
    cases = [
        (GNU_HEADER.format("General", "2"), ["gpl-2"]),
        (GNU_HEADER.format("General", "3"), ["gpl-3"]),
        (GNU_HEADER.format("Lesser General", "2.1"), ["lgpl-2.1"]),
        (
            GNU_HEADER.format("Affero General", "3")
            + "\n"
            + GNU_HEADER.format("General", "2"),
            ["agpl-3", "gpl-2"],
        ),
        (f"{prose(1)}\n\n{EDITED_MIT}\r\n\r\n{prose(2)}", ["mit"]),
        (
            "GNU General Public License version 2 or GNU General Public License version 3",
            ["gpl-2", "gpl-3"],
        ),
        (
            "Photo: CC BY-SA 4.0. Text: ALL RIGHTS\nRESERVED",
            ["all-rights-reserved", "cc-by-sa"],
        ),
        (
            "All seats are reserved, and the rights of the general public stand under version 3 of the GNU license",
            [],
        ),
        ("all rights\n\nreserved under the\n\nMIT license", ["mit"]),
    ]
    docs = table([(doc_id, text) for doc_id, (text, _) in enumerate(cases)])
    licenses_df = licenses.find_licenses(docs, build_standard_templates(spark))
    assert column(licenses_df, "licenses") == {
        doc_id: labels for doc_id, (_, labels) in enumerate(cases)
    }
    (notice,) = column(licenses_df, "notices")[4]
    assert (notice["first_word"], notice["n_words"]) == (
        54,
        len(words_of(EDITED_MIT)),
    ) and notice["containment"] < 1


def test_handles_edge_case_rows_and_templates(table):
    long_text = "word " * 200_000 + "Freeware cc-by-nc"
    texts = [*EDGE_CASE_TEXTS, "cc by", "nc", long_text, long_text]
    docs = table(
        [(None, text, "mine", 1) for text in texts],
        "doc_id bigint, text string, licenses string, row_no int",
    )
    template_rows = [
        ("free", "freeware"),
        ("free", "freeware"),
        (None, "word"),
        ("blank", " - "),
        ("none", None),
    ]
    templates = table(template_rows, "label string, text string")
    licenses_df = licenses.find_licenses(docs, templates).select(
        "doc_id", "row_no", "n_words", "licenses"
    )
    assert_rows_equal(
        licenses_df,
        [
            (
                None,
                1,
                len(words_of(text)),
                ["cc-by-nc", "free"] if text == long_text else [],
            )
            for text in texts
        ],
    )
    assert licenses.find_licenses(table([]), templates).isEmpty()
    text_only_df = table([(long_text,)], "text string")
    assert collect_rows(
        licenses.find_licenses(text_only_df, templates.limit(0)), "licenses"
    ) == [(["cc-by-nc"],)]


def test_license_report_matches_brute_force(spark, corpus_tables):
    notices = build_standard_templates(spark).collect()
    templates = [
        (label, family, tokens_of(words_of(text))) for label, family, text in notices
    ]
    expected = [
        (row["doc_id"], *reference_report(row["text"], templates))
        for row in read_table_rows(corpus_tables, "documents")
    ]
    assert {"gpl-3", "all-rights-reserved", "mit"} <= {row[6] for row in expected}
    assert_rows_equal(queries.license_report(spark, corpus_tables), expected)
