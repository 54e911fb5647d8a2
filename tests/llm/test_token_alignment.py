"""Test word-level token alignment and pointer jumping against a sequential scan of whole-text encodings."""

import hashlib
from collections import Counter
from itertools import accumulate
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from assaylake.llm import queries, token_alignment
from assaylake.llm.vocabularies import load_vocabulary
from assaylake.llm.word_encoding import WordEncoder, encode_each, split_words
from tests.llm.texts import EDGE_CASE_TEXTS, column, prose, read_table_rows
from tests.support import assert_rows_equal, get_physical_plan, collect_rows

A, B = map(load_vocabulary, queries.ALIGNED_VOCABULARIES)
A_BYTES = A.token_bytes.to_pylist()
B_BYTES = B.token_bytes.to_pylist()
TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\r\n",
    "\xa0",
    " ",
    "　",
    "\x85",
    "\x1c",
    "\0",
    "'s",
    "the",
    "ing",
    "12",
    "!",
]
TEXT_FRAGMENTS += ["é", "漢字", "😀", "—", "<s>", "<0x41>", "<|endoftext|>"]


def plain_alignment(text: str | None) -> tuple[list[dict], list[tuple[int, int]]]:
    (a_ids,), (b_ids,), prefixed_bytes = (
        A.encode([text or ""]),
        B.encode([text or ""]),
        f" {text}".encode(),
    )
    a_pieces = [A_BYTES[token_id] for token_id in a_ids]
    b_pieces = [B_BYTES[token_id] for token_id in b_ids]
    if not text or not b"".join(a_pieces) == b"".join(b_pieces) == prefixed_bytes:
        return [], []
    a_byte_to_token, b_byte_to_token = (
        [i for i, piece in enumerate(pieces) for _ in piece]
        for pieces in (a_pieces, b_pieces)
    )
    boundaries = sorted(
        {0} | set(accumulate(map(len, a_pieces))) & set(accumulate(map(len, b_pieces)))
    )
    groups = [
        {
            "a": a_ids[a_byte_to_token[start] : a_byte_to_token[end - 1] + 1],
            "b": b_ids[b_byte_to_token[start] : b_byte_to_token[end - 1] + 1],
        }
        for start, end in zip(boundaries, boundaries[1:])
    ]
    return groups, [
        (a_ids[a], b_ids[b])
        for a, b in sorted(set(zip(a_byte_to_token, b_byte_to_token)))
    ]


def run_alignment(texts: list[bytes], at_spaces: bool, as_text: bool) -> list[dict]:
    chunks = token_alignment.align_texts(texts, WordEncoder(A, B, at_spaces), as_text)
    rows = [row for chunk in chunks for row in chunk.to_pylist()]
    return [
        row | {"links": token_alignment.unpack_links([row["links"]])[0].tolist()}
        for row in rows
    ]


def serialize_groups(groups: list[dict]) -> str:
    return ";".join(
        "|".join(",".join(map(str, ids)) for ids in group.values()) for group in groups
    )


def reference_agreement(links_per_text: list[list]) -> list[tuple]:
    counts = Counter(link for links in links_per_text for link in links)
    max_counts = Counter()
    for (_, b), count in counts.items():
        max_counts[b] = max(max_counts[b], count)
    return [
        (
            len(links),
            sum(counts[link] == max_counts[link[1]] for link in links),
            sum(map(counts.get, links)),
        )
        for links in links_per_text
    ]


def test_tokens_decode_to_original_text_with_leading_space():
    text = "Héllo <s>\n\x7f\xad <|endoftext|> 😀"
    for vocabulary, token_bytes, special_ids in (
        (A, A_BYTES, {50256}),
        (B, B_BYTES, {0, 1, 2}),
    ):
        (ids,) = vocabulary.encode([text])
        assert b"".join(
            token_bytes[token_id] for token_id in ids
        ) == f" {text}".encode() and not special_ids & set(ids)
        assert vocabulary.splits_at_spaces
    with pytest.raises(ValueError, match="not ranks.txt"):
        load_vocabulary("ranks.txt")


@settings(max_examples=200)
@given(st.sets(st.integers(1, 39)), st.sets(st.integers(1, 39)))
@example(set(range(1, 40, 2)), set(range(2, 40, 2)))
def test_pointer_jumping_groups_tokens_by_next_shared_boundary(
    a_boundaries, b_boundaries
):
    shared_boundaries = a_boundaries & b_boundaries
    end_offsets = [
        np.array([*sorted(boundaries), 40])
        for boundaries in (a_boundaries, b_boundaries)
    ]
    for ends, labels in zip(end_offsets, token_alignment.label_groups(*end_offsets)):
        assert labels.tolist() == [
            sum(boundary < end for boundary in shared_boundaries) for end in ends
        ]


@settings(max_examples=500)
@given(
    st.lists(
        st.lists(
            st.sampled_from(TEXT_FRAGMENTS) | st.just(" ") | st.text(max_size=3),
            max_size=12,
        ).map("".join)
    )
)
@example(["one ▁two three", "one three", "", " ", "a ", " a", "▁"])
def test_word_level_alignment_matches_whole_text_alignment(texts):
    encoded = [text.encode() for text in texts]
    word_level_rows = run_alignment(encoded, at_spaces=True, as_text=True)
    whole_text_rows = run_alignment(encoded, at_spaces=False, as_text=False)
    for text, word_level_row, whole_text_row in zip(
        texts, word_level_rows, whole_text_rows, strict=True
    ):
        groups, links = plain_alignment(text)
        sizes = {
            f"n_{side}": sum(len(group[side]) for group in groups) for side in "ab"
        } | {"n_groups": len(groups)}
        assert whole_text_row == sizes | {
            "groups": groups,
            "links": [a << token_alignment.B_ID_BITS | b for a, b in links],
        }
        assert word_level_row == whole_text_row | {"groups": serialize_groups(groups)}


@settings(max_examples=200)
@given(
    st.lists(
        st.lists(
            st.sampled_from([*TEXT_FRAGMENTS, "▁"]) | st.just(" "), max_size=90
        ).map("".join)
    ),
    st.integers(0, 99),
)
def test_word_caching_and_eviction_preserve_token_ids(texts, max_cache_bytes):
    encoder = WordEncoder(A, B, True, max_cache_bytes)
    for text in texts * 2:
        words = split_words([text.encode()], at_spaces=True)[0].dictionary
        for ids, vocabulary in zip(encoder.encode(words), (A, B)):
            assert ids.to_pylist() == encode_each(words, vocabulary).to_pylist()


def test_only_uncached_words_are_tokenized_in_a_single_string():
    encoder = WordEncoder(A, B, at_spaces=True)
    with mock.patch.object(B, "encode", wraps=B.encode) as mock_encode:
        for text in (b"one two one", b"two three one four", b"four two"):
            encoder.encode(split_words([text], at_spaces=True)[0].dictionary)
    assert [call.args[0] for call in mock_encode.call_args_list] == [
        ["one two"],
        ["three four"],
    ]


def test_invalid_utf8_produces_no_tokens():
    aligned = run_alignment([b"good \xff", b"good"], at_spaces=True, as_text=False)
    assert [row["n_groups"] for row in aligned] == [0, 1]


def test_large_batch_is_chunked_and_preserves_row_order():
    texts = [
        b"word" + b" word" * size + (b"\xff" if size % 3 else b"")
        for size in range(100_000, 100_009)
    ]
    chunks = list(
        token_alignment.align_texts(
            texts, WordEncoder(A, B, at_spaces=True), as_text=True
        )
    )
    group_counts = pa.concat_arrays(chunks).field("n_groups").to_pylist()
    assert len(chunks) > 3 and group_counts == [
        0 if size % 3 else size + 1 for size in range(100_000, 100_009)
    ]


@pytest.mark.parametrize(
    "broadcast_links", [0, 20, token_alignment.MAX_BROADCAST_LINKS]
)
def test_edge_case_rows_match_brute_force_regardless_of_broadcast_limit(
    table, broadcast_links
):
    texts = [*EDGE_CASE_TEXTS, "a ▁ b", prose(1), prose(1), prose(2)]
    docs_df = table(
        [(None, text, "mine", 1) for text in texts],
        "doc_id bigint, text string, n_best string, row_no int",
    )
    aligned_df = token_alignment.align_tokens(docs_df, A, B)
    groups, links = zip(*map(plain_alignment, texts))
    assert column(aligned_df, "groups", "text") == dict(
        zip(texts, groups)
    ) and "Exchange" not in get_physical_plan(aligned_df)
    agreement_df = token_alignment.compute_link_agreement(
        aligned_df, token_alignment.count_links(aligned_df), broadcast_links
    )
    expected = [
        (text, 1, *metrics) for text, metrics in zip(texts, reference_agreement(links))
    ]
    assert_rows_equal(
        agreement_df.select("text", "row_no", "n_links", "n_best", "count_sum"),
        expected,
    )


def test_tied_links_are_all_marked_best(table):
    links = [
        a << token_alignment.B_ID_BITS | b
        for a, b in [(1, 7), (1, 7), (2, 7), (2, 7), (3, 7), (3, 8)]
    ]
    (links,) = token_alignment.pack_links(np.array(links), [0, len(links)])
    counts_df = token_alignment.count_links(
        table([(1, links), (2, None)], "doc_id bigint, links binary")
    )
    assert collect_rows(counts_df.drop("link")) == [
        (1, 7, 2, True),
        (2, 7, 2, True),
        (3, 7, 1, False),
        (3, 8, 1, True),
    ]


def test_handles_empty_input(table):
    aligned_df = token_alignment.align_tokens(table([]), A, B)
    assert token_alignment.compute_link_agreement(
        aligned_df, token_alignment.count_links(aligned_df)
    ).isEmpty()


def test_corpus_query_matches_brute_force(spark, corpus_tables):
    docs = read_table_rows(corpus_tables, "documents")
    expected = []
    aligned = [plain_alignment(row["text"]) for row in docs]
    for row, (groups, _), metrics in zip(
        docs, aligned, reference_agreement([links for _, links in aligned])
    ):
        token_counts = [sum(len(group[side]) for group in groups) for side in "ab"]
        digest = (
            hashlib.sha256(serialize_groups(groups).encode()).hexdigest()
            if groups
            else ""
        )
        expected.append((row["doc_id"], *token_counts, len(groups), *metrics, digest))
    assert_rows_equal(queries.alignment_report(spark, corpus_tables), expected)
