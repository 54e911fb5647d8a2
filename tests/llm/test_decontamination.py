"""Test retrieval against brute-force scoring, and leak detection on synthetic benchmark items."""

import math
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from assaylake.llm import decontamination, queries
from assaylake.llm.wand import InvertedIndex
from assaylake.sources.scratch import get_checkpoint_folder
from tests.llm.texts import EDGE_CASE_TEXTS, column, prose, read_table_rows
from tests.support import assert_rows_equal, get_physical_plan, collect_rows

ITEM_SCHEMA = "item_id bigint, text string"
QUESTION = prose(1, 1, 24)[:-1] + "?"
ANSWER = "Forty two"
LONG_ITEM = prose(2, 40)


@pytest.mark.parametrize("block_size", [1, 3, 32])
def test_block_max_wand_retrieves_exactly_the_items_above_the_threshold(block_size):
    rng = np.random.default_rng(block_size)
    weights = rng.random((40, 300)) ** 4 * (rng.random((40, 300)) < rng.random((40, 1)))
    hashes = rng.integers(0, 2**64, 40, np.uint64)
    terms, items = np.nonzero(weights)
    index = InvertedIndex(hashes[terms], items, weights[terms, items], block_size)
    for _ in range(30):
        query_terms, threshold = (
            rng.choice(40, rng.integers(1, 12), replace=False),
            rng.random() * 2 + 0.01,
        )
        scores = weights[query_terms].sum(axis=0)
        actual = dict(index.search(index.find(hashes[query_terms])[1], threshold))
        assert actual == pytest.approx(
            {item: scores[item] for item in np.flatnonzero(scores >= threshold)}
        )


def test_postings_hold_normalized_bm25_weights(table):
    texts = {1: "a b c a b c d", 2: "A b, c e"}
    item_terms = {
        1: Counter(["abc", "bca", "cab", "abc", "bcd"]),
        2: Counter(["abc", "bce"]),
    }
    postings = column(
        decontamination.index_items(table(list(texts.items()), ITEM_SCHEMA)),
        "postings",
        "item_id",
    )
    for item_id, counts in item_terms.items():
        doc_freq = {
            term: sum(term in other for other in item_terms.values()) for term in counts
        }
        length_norm = 1.2 * (0.25 + 0.75 * counts.total() / 3.5)
        idf = {
            term: math.log(1 + (2.5 - doc_freq[term]) / (doc_freq[term] + 0.5))
            for term in counts
        }
        raw_weights = [
            idf[term] * tf * 2.2 / (tf + length_norm) for term, tf in counts.items()
        ]
        assert sorted(entry["weight"] for entry in postings[item_id]) == pytest.approx(
            sorted(w / sum(raw_weights) for w in raw_weights)
        )


@pytest.mark.parametrize("shard_words", [10**6, 150])
def test_detects_copied_edited_and_question_only_leaks_for_any_shard_count(
    table, shard_words
):
    items = table(
        [*[(1, f"{QUESTION} {ANSWER}")] * 2, (2, LONG_ITEM), (3, None), (4, "the")],
        ITEM_SCHEMA,
    )
    edited_item = " ".join(
        "other" if i % 12 == 5 else word for i, word in enumerate(LONG_ITEM.split())
    )
    texts = [
        f"{prose(3, 700)} {QUESTION.upper()}\n{ANSWER}! {prose(4, 50)}",
        f"{prose(5)} {QUESTION} {prose(6)}",
        f"{prose(7, 31)} {edited_item} {QUESTION} {ANSWER}",
        f"the {ANSWER} {' '.join(QUESTION.split()[:6])} {' '.join(reversed(LONG_ITEM.split()))}",
    ]
    leaks = column(
        decontamination.find_leaks(
            table(list(enumerate(texts))), items, shard_words=shard_words
        ),
        "leaks",
    )
    assert [[leak["item_id"] for leak in leaks[doc_id]] for doc_id in range(4)] == [
        [1],
        [1],
        [1, 2],
        [],
    ]
    assert [tuple(leaks[doc_id][0].values())[2:] for doc_id in (0, 1)] == [
        (1.0, 1.0),
        (1.0, 0.0),
    ]
    assert leaks[0][0]["score"] == pytest.approx(1)


@pytest.mark.parametrize(
    "item, parts",
    [
        ("Why so? Just so. Answer: no way", (4, 5, True)),
        ("Why so? Just so", (2, 2, True)),
        ("One two. Three.", (2, 2, False)),
        ("Why?", (1, 1, True)),
    ],
)
def test_finds_question_and_answer_bounds(item, parts):
    assert decontamination.find_question_answer_bounds(item) == parts


def test_ignores_boilerplate_detects_cjk_leaks_and_reports_short_items(table, caplog):
    boilerplate = "Which of the following statements is true about the"
    cjk_text = "中国最长的河流叫什么名字？长江"
    items = table(
        [
            (1, f"{boilerplate} mitochondria? Answer: ATP"),
            (2, cjk_text),
            (3, "Why? Because"),
            (4, None),
        ],
        ITEM_SCHEMA,
    )
    texts = [
        f"{boilerplate} French Revolution? Answer: none",
        f"{boilerplate} mitochondria?",
        f"今天的题目是{cjk_text}。",
        "中国的河流很多。",
    ]
    leaks_df = decontamination.find_leaks(table(list(enumerate(texts))), items)
    assert column(leaks_df.selectExpr("doc_id", "leaks.item_id"), "item_id") == {
        0: [],
        1: [1],
        2: [2],
        3: [],
    }
    assert (
        collect_rows(decontamination.find_unindexed_items(items), "item_id")
        == [(3,), (4,)]
        and "2 items" in caplog.text
    )


def extract_ngrams(
    words: list[str], n: int, word_index: int | None = None
) -> list[tuple]:
    """Return all word n-grams, or only those that cover ``word_index`` if it is given."""
    words = (
        words
        if word_index is None
        else words[max(word_index - n + 1, 0) : word_index + n]
    )
    return [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]


def reference_leaks(text: str, items: dict[int, str]) -> dict[int, tuple]:
    """Find leaks by scoring and verifying every passage against every item. Assumes items have at most 64 words."""
    item_terms = {
        item_id: Counter(extract_ngrams(decontamination.tokenize_words(item_text), 3))
        for item_id, item_text in items.items()
    }
    doc_freq = Counter(term for counts in item_terms.values() for term in counts)
    words = decontamination.tokenize_words(text)
    avg_length = np.mean([counts.total() for counts in item_terms.values()])
    best_matches = {}
    for item_id, counts in item_terms.items():
        item_words, (question_end, answer_start, has_question) = (
            decontamination.tokenize_words(items[item_id]),
            decontamination.find_question_answer_bounds(items[item_id]),
        )
        idf = {
            term: math.log(
                1 + (len(items) - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5)
            )
            for term in counts
        }
        term_weights = {
            term: idf[term] * tf / (tf + 0.3 + 0.9 * counts.total() / avg_length)
            for term, tf in counts.items()
        }
        word_weights = np.array(
            [
                np.mean(
                    [term_weights[term] for term in extract_ngrams(item_words, 3, i)]
                )
                for i in range(len(item_words))
            ]
        )
        for passage in (
            words[start : start + 130] for start in range(0, len(words), 64)
        ):
            score = sum(
                term_weights.get(term, 0) for term in set(extract_ngrams(passage, 3))
            ) / sum(term_weights.values())
            passage_ngrams, spans = set(extract_ngrams(passage, 4)), (
                slice(question_end),
                slice(answer_start, None),
                slice(None),
            )
            covered = np.array(
                [
                    not passage_ngrams.isdisjoint(extract_ngrams(item_words, 4, i))
                    for i in range(len(item_words))
                ]
            )
            question_coverage, answer_coverage, item_coverage = (
                word_weights[span] @ covered[span] / word_weights[span].sum()
                for span in spans
            )
            is_leak = (
                min(question_coverage, answer_coverage) >= 0.5
                or max(question_coverage, answer_coverage) >= 0.95
                or (not has_question and item_coverage >= 0.5)
            )
            if score >= 0.2 and covered.sum() >= 8 and is_leak:
                best_matches[item_id] = max(
                    best_matches.get(item_id, ()),
                    (round(score, 9), question_coverage, answer_coverage),
                )
    return best_matches


@pytest.mark.parametrize("shard_words", [10**6, 130])
def test_find_leaks_matches_brute_force_without_checkpointing_document_text(
    spark, table, shard_words
):
    rng = random.Random(5)
    boilerplate = prose(30, 1, 9)[:-1]
    separators = ["? Answer:", "?", "."]
    items = {
        i: f"{boilerplate} {prose(i, 1, 10)[:-1]}{separators[i % 3]} {prose(i + 50, 1, 11)}"
        for i in range(12)
    }

    def sample_edited_item() -> str:
        words = rng.choice(list(items.values())).split()[
            rng.choice([0, 0, 7, 14]) : rng.choice([19, 26, 40])
        ]
        return " ".join("other" if rng.random() < 0.04 else word for word in words)

    def get_checkpoint_bytes() -> int:
        checkpoint_dir = Path(get_checkpoint_folder(spark).path.removeprefix("file:"))
        return sum(path.stat().st_size for path in checkpoint_dir.rglob("*.parquet"))

    texts = [
        f"{prose(doc_id + 100, rng.randrange(30))} {sample_edited_item()} {prose(doc_id + 200, 9)} {sample_edited_item()}"
        for doc_id in range(60)
    ]
    docs = table(list(enumerate([*texts, texts[0], rng.randbytes(1 << 20).hex()])))
    bytes_before = get_checkpoint_bytes()
    leaks_df = decontamination.find_leaks(
        docs, table(list(items.items()), ITEM_SCHEMA), shard_words=shard_words
    )
    leaks = column(leaks_df, "leaks")
    assert (
        get_checkpoint_bytes() - bytes_before < 200_000
        and leaks[60] == leaks[0]
        and 30 < sum(map(len, leaks.values())) < 110
    )
    for doc_id, text in enumerate(texts):
        expected = [
            (item_id, *metrics)
            for item_id, metrics in sorted(reference_leaks(text, items).items())
        ]
        assert_rows_equal([tuple(leak.values()) for leak in leaks[doc_id]], expected)


def test_decontaminate_preserves_edge_case_rows_without_a_shuffle(table):
    clean_rows = [(None, text, "mine") for text in [*EDGE_CASE_TEXTS, "x"]]
    docs = table(
        [*clean_rows, (None, LONG_ITEM, "mine")],
        "doc_id bigint, text string, leaks string",
    )
    decontaminated_df = decontamination.decontaminate(
        docs, table([(None, LONG_ITEM)], ITEM_SCHEMA)
    )
    assert "Exchange" not in get_physical_plan(decontaminated_df)
    assert_rows_equal(decontaminated_df, clean_rows)
    assert (
        decontamination.decontaminate(docs, table([], ITEM_SCHEMA)).count()
        == len(clean_rows) + 1
    )
    assert decontamination.decontaminate(
        table([]), table([(1, LONG_ITEM)], ITEM_SCHEMA)
    ).isEmpty()


def test_benchmark_leaks_finds_all_exact_copies_and_requires_ngram_overlap(
    spark, corpus_tables
):
    items = {
        row["item_id"]: row["text"]
        for row in read_table_rows(corpus_tables, "benchmark")
    }
    leaks = column(queries.benchmark_leaks(spark, corpus_tables), "leaks")
    assert any(leaks.values())
    for row in read_table_rows(corpus_tables, "documents"):
        leaked_ids = {leak["item_id"] for leak in leaks[row["doc_id"]]}
        assert {
            item_id for item_id, text in items.items() if text in row["text"]
        } <= leaked_ids
        for words in (items[item_id].split() for item_id in leaked_ids):
            assert any(
                " ".join(words[i : i + 5]) in " ".join(row["text"].split())
                for i in range(len(words) - 4)
            )


def test_scattered_phrases_of_a_short_item_are_not_flagged_when_a_long_item_is_indexed(
    table,
):
    short_item = prose(900, 1, 20)
    long_item = prose(901, 200, 10)
    phrases = [
        " ".join(short_item.split()[start : start + 5]) for start in range(0, 20, 5)
    ]
    scattered_text = " ".join(
        f"{phrase} {prose(seed, 20, 10)}" for seed, phrase in enumerate(phrases, 910)
    )
    docs = table(
        [(1, scattered_text), (2, f"{prose(920, 30)} {long_item} {short_item}")]
    )
    leaks_df = decontamination.find_leaks(
        docs, table([(7, short_item), (8, long_item)], "item_id bigint, text string")
    )
    assert column(leaks_df.selectExpr("doc_id", "leaks.item_id"), "item_id") == {
        1: [],
        2: [7, 8],
    }
