"""Test deduplication of repeated sentence spans."""

from hypothesis import given, settings
from hypothesis import strategies as st

from assaylake.llm import queries
from assaylake.llm.repeated_spans import (
    WINNOWING_WINDOW,
    RunLengthRules,
    remove_repeated_spans,
    find_sentence_bounds,
)
from tests.llm.texts import EDGE_CASE_TEXTS, column, prose, read_table_rows
from tests.support import assert_rows_equal

PASSAGE = prose(100)


def is_long_enough(
    word_counts: list[int], rules: RunLengthRules = RunLengthRules()
) -> bool:
    return (
        len(word_counts) >= rules.sentences
        and sum(word_counts) >= rules.min_words
        or sum(word_counts) >= rules.enough_words
    )


@settings(max_examples=200)
@given(st.lists(st.integers(1, 25), max_size=12))
def test_shortest_runs_cover_all_qualifying_runs(word_counts):
    runs = RunLengthRules().shortest_runs(word_counts)
    assert all(is_long_enough(word_counts[start:end]) for start, end in runs)
    for start in range(len(word_counts)):
        for end in range(start + 1, len(word_counts) + 1):
            if is_long_enough(word_counts[start:end]):
                covered = {
                    i
                    for run_start, run_end in runs
                    if start <= run_start and run_end <= end
                    for i in range(run_start, run_end)
                }
                assert covered == set(range(start, end))


def test_keeps_first_occurrence_and_preserves_surrounding_text(table):
    a, b, c = (prose(seed, 2) for seed in range(3))
    docs = [
        (3, f"{a} {PASSAGE}\n{b}"),
        (1, f"{PASSAGE} {c}"),
        (2, PASSAGE.upper().replace(" ", "  ")),
        (4, prose(4)),
    ]
    result_df = remove_repeated_spans(table(docs))
    assert column(result_df, "text") == {
        1: f"{PASSAGE} {c}",
        2: "",
        3: f"{a}\n{b}",
        4: prose(4),
    }
    assert column(result_df, "removed_chars") == {
        1: 0,
        2: len(docs[2][1]),
        3: len(PASSAGE) + 1,
        4: 0,
    }


def test_removes_in_document_and_long_sentence_duplicates_but_keeps_runs_below_min_words(
    table,
):
    long_sentence = prose(7, 1, 55)
    boilerplate = "Yes. No. Thanks. All rights reserved."
    docs = [(1, f"{PASSAGE} {PASSAGE}"), (2, f"{boilerplate} {long_sentence}")]
    docs.append((3, f"{boilerplate}\n{prose(8, 1)} {long_sentence}"))
    texts = column(
        remove_repeated_spans(table(docs), RunLengthRules(min_words=15)), "text"
    )
    assert texts == {1: PASSAGE, 2: docs[1][1], 3: f"{boilerplate}\n{prose(8, 1)}"}


def test_deduplicates_three_sentence_runs_regardless_of_word_count(table):
    cjk_text = "".join(f"这是第{number}个句子。" for number in range(14))
    short_sentences = "It rains. We stay. You go. They wait."
    docs_df = table(
        list(
            enumerate(
                [
                    cjk_text,
                    cjk_text,
                    short_sentences,
                    short_sentences,
                    "We stay. You go.",
                ]
            )
        )
    )
    texts = column(remove_repeated_spans(docs_df), "text")
    assert texts == {
        0: cjk_text,
        1: "",
        2: short_sentences,
        3: "",
        4: "We stay. You go.",
    }


def test_max_sentence_length_is_configurable():
    text = prose(1, 1, 100)
    assert len(find_sentence_bounds(text)) > 4 and find_sentence_bounds(
        text, max_words=100
    ) == [0, len(text)]


def test_detects_fifty_word_passage_embedded_in_a_sentence(table):
    passages = [
        f"{prose(n, 1, n)} {prose(n + 50, 1, 50 - n)}" for n in range(1, 50)
    ] + [prose(50, 1, 50)]
    prefixes = [
        (n * 2 + copy, prose(n * 2 + copy + 200, 1, 5 + copy)[:-1])
        for n in range(50)
        for copy in (0, 1)
    ]
    docs_df = table(
        [
            (doc_id, f"{prefix} {passages[doc_id // 2]} and so on")
            for doc_id, prefix in prefixes
        ]
    )
    texts = column(remove_repeated_spans(docs_df), "text")
    for doc_id, prefix in prefixes:
        remaining_words = len(
            texts[doc_id].removeprefix(prefix).removesuffix("and so on").split()
        )
        assert remaining_words <= 30 if doc_id % 2 else remaining_words == 50


def test_detects_unpunctuated_passage_regardless_of_context(table):
    def generate_unpunctuated_text(seed: int, num_words: int) -> str:
        return prose(seed, 1, num_words)[:-1]

    contexts = {
        doc_id: (
            generate_unpunctuated_text(doc_id + 200, 1 + doc_id % 37),
            generate_unpunctuated_text(doc_id + 400, 1 + doc_id % 41),
        )
        for doc_id in range(120)
    }
    docs = {
        doc_id: f"{prefix} {generate_unpunctuated_text(doc_id // 2, 50)} {suffix}"
        for doc_id, (prefix, suffix) in contexts.items()
    }
    texts = column(remove_repeated_spans(table(list(docs.items()))), "text")
    for doc_id, (prefix, suffix) in contexts.items():
        assert texts[doc_id].startswith(prefix) and texts[doc_id].endswith(suffix)
        remaining_words = len(texts[doc_id].split()) - len(f"{prefix} {suffix}".split())
        assert (
            remaining_words <= 2 * WINNOWING_WINDOW
            if doc_id % 2
            else remaining_words == 50
        )


def test_deduplicates_within_text_without_sentence_boundaries(table):
    (text,) = column(
        remove_repeated_spans(table([(1, "word " * 60_000)])), "text"
    ).values()
    assert text.split() == ["word"] * 30


def test_handles_edge_case_rows(table):
    texts = [
        text for text in EDGE_CASE_TEXTS if not (text or "").startswith("word")
    ] + [prose(3, 5_000)]
    rows = [
        *enumerate(texts, 10),
        (1, PASSAGE),
        (1, PASSAGE),
        (1, prose(1)),
        (None, prose(2)),
    ]
    schema = "doc_id long, text string, cuts string, removed_chars int"
    docs_df = table([(*row, "mine", -1) for row in [*rows, (None, PASSAGE)]], schema)
    expected = [(*row, "mine", 0) for row in rows] + [(None, "", "mine", len(PASSAGE))]
    assert_rows_equal(remove_repeated_spans(docs_df), expected)
    assert remove_repeated_spans(table([])).isEmpty()


def test_corpus_query_matches_brute_force(spark, corpus_tables):
    seen, expected = set(), {}
    for row in sorted(
        read_table_rows(corpus_tables, "documents"), key=lambda row: row["doc_id"]
    ):
        bounds = find_sentence_bounds(row["text"])
        sentences = [
            row["text"][start:end].split() for start, end in zip(bounds, bounds[1:])
        ]
        word_counts, removed_indices = list(map(len, sentences)), set()
        for start in range(len(sentences)):
            for end in range(start + 1, min(start + 17, len(sentences)) + 1):
                if is_long_enough(word_counts[start:end]):
                    run_key = str(sentences[start:end]).lower()
                    removed_indices |= (
                        set(range(start, end)) if run_key in seen else set()
                    )
                    seen.add(run_key)
        expected[row["doc_id"]] = [
            word
            for i, words in enumerate(sentences)
            if i not in removed_indices
            for word in words
        ]
    texts = column(queries.deduplicated_passages(spark, corpus_tables), "text")
    assert {doc_id: text.split() for doc_id, text in texts.items()} == expected
