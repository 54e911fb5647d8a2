"""Test SimHash fingerprints and near-duplicate groups against brute-force implementations."""

import random
import string

import numpy as np
import pytest
import xxhash

from assaylake.llm import queries, simhash
from assaylake.llm.hamming_trie import find_hamming_edges, find_matching_leaves
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    column,
    prose,
    read_table_rows,
)
from tests.support import collect_rows


def plain_fingerprint(text: str | None) -> int:
    words = WORD_PATTERN.findall(
        (text or "").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )
    )
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> np.uint64(bit) & np.uint64(1)).sum()) > len(hashes)
    )


def groups(nodes, edges) -> set[frozenset]:
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(map(frozenset, component_by_node.values()))


def find_pairs_within_distance(hashes, max_distance: int) -> list[tuple]:
    return [
        (a, b)
        for a in hashes
        for b in hashes
        if a < b and ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def generate_clustered_hashes(
    seed: int, num_clusters: int, cluster_size: int
) -> list[int]:
    rng = random.Random(seed)
    hashes = {0, 1, 2**63, 2**64 - 1}
    for centre in [rng.getrandbits(64) for _ in range(num_clusters)]:
        hashes |= {
            centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
            for _ in range(cluster_size)
        }
    return sorted(hashes)


@pytest.mark.parametrize("budget", [0, 1, 3, 6])
def test_trie_traversal_finds_exactly_the_pairs_within_hamming_distance(budget):
    hashes = generate_clustered_hashes(1, 10, 60)
    root_pair = np.array([[0], [len(hashes)], [0], [len(hashes)], [0]])
    matches = find_matching_leaves(np.array(hashes, np.uint64), root_pair, 0, budget)
    pairs = [
        (hashes[a], hashes[b]) for left, right in matches for a, b in zip(left, right)
    ]
    assert sorted(pairs) == find_pairs_within_distance(hashes, budget)


@pytest.mark.parametrize(
    "distance, task_size", [(3, 1000), (3, 45), (5, 1000), (0, 1000)]
)
def test_connected_components_match_brute_force_regardless_of_task_size(
    table, distance, task_size
):
    hashes = [
        value - 2**64 * (value >= 2**63)
        for value in generate_clustered_hashes(2, 3, 120)
    ]
    edges = collect_rows(
        find_hamming_edges(
            table([(value,) for value in hashes], "value bigint"), distance, task_size
        )
    )
    assert groups(hashes, edges) == groups(
        hashes, find_pairs_within_distance(hashes, distance)
    )


def test_corpus_query_matches_brute_force(spark, corpus_tables):
    fingerprints = {
        row["doc_id"]: plain_fingerprint(row["text"])
        for row in read_table_rows(corpus_tables, "documents")
    }
    edges = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    expected = {
        (doc_id, f"{fingerprints[doc_id]:016x}", min(group))
        for group in groups(fingerprints, edges)
        for doc_id in group
    }
    assert (
        set(collect_rows(queries.near_duplicate_groups(spark, corpus_tables)))
        == expected
    )


def test_edge_case_fingerprints_match_reference_and_blank_texts_share_a_group(table):
    result_df = simhash.find_near_duplicate_groups(
        table(list(enumerate([*EDGE_CASE_TEXTS, "ÉA B", "Éa b"])))
    )
    fingerprints = column(result_df, "fingerprint")
    assert [
        fingerprints[doc_id] % 2**64 for doc_id in range(len(EDGE_CASE_TEXTS))
    ] == list(map(plain_fingerprint, EDGE_CASE_TEXTS))
    components = column(result_df, "component_id")
    assert [
        components[doc_id] for doc_id in (0, 1, 2, 3, len(EDGE_CASE_TEXTS) + 1)
    ] == [0, 0, 0, 3, len(EDGE_CASE_TEXTS)]


def test_keeps_one_row_per_group_with_duplicate_rows_null_ids_and_column_name_collisions(
    table,
):
    a, b, c, d = map(prose, range(4))
    rows = [
        (2, a),
        (1, a.upper()),
        (1, a.upper()),
        (None, a),
        (None, b),
        (None, b),
        (None, c),
        (1, d),
    ]
    docs_df = table(
        [(*row, "mine", 7) for row in rows],
        "doc_id bigint, text string, fingerprint string, row int",
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert set(collect_rows(deduplicated_df)) == {
        (*row, "mine", 7) for row in [(1, a.upper()), (None, b), (None, c), (1, d)]
    }
    assert deduplicated_df.count() == 4


def test_handles_empty_input(table):
    assert simhash.drop_near_duplicates(table([])).isEmpty()
