"""Link 64-bit fingerprints within a small Hamming distance, using a self-join of binary tries.

The join traverses pairs of trie nodes top-down, accumulating the Hamming distance between their
prefixes and pruning a pair as soon as it exceeds the maximum. Two techniques make this scale:

* Fingerprints within ``d`` bits match exactly in one of ``d + 1`` blocks. Each block has its own trie,
  with that block rotated into the leading bits, so traversal starts below it with each node paired with itself.
* Node pairs too large for one task are split in Spark, and the rest are traversed locally within tasks.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.operators.hot_keys import skew_join
from assaylake.sources.scratch import Scratch, materialize

_NODE_PAIR_KEYS = ["rotation", "node_a", "node_b"]
_BITS_PER_SPLIT = 4
_PAIR_BATCH_SIZE = 1 << 15


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, task_size: int = 500_000
) -> DataFrame:
    """Return edges ``a``, ``b`` with the same connected components as the graph of all pairs within ``max_distance`` bits.

    ``fingerprints`` has one bigint column with no duplicates or nulls. Each task returns a spanning
    forest of its matches, so a dense cluster yields a few edges rather than all pairs.
    Node pairs with more than ``task_size`` fingerprints are split rather than collected in one task.
    """
    if not 0 <= max_distance < 32 or task_size < 2:
        raise ValueError("max_distance must be from 0 to 31, and task_size at least 2")
    depth = 64 // (max_distance + 1)
    members = (
        fingerprints.toDF("value")
        .withColumn(
            "rotation",
            F.explode(F.lit([block * depth for block in range(max_distance + 1)])),
        )
        .selectExpr(
            "rotation",
            "shiftleft(value, rotation) | shiftrightunsigned(value, 64 - rotation) AS key",
        )
        .withColumns(
            dict.fromkeys(["node_a", "node_b"], F.shiftrightunsigned("key", 64 - depth))
        )
    )
    edge_dfs = []
    with Scratch(fingerprints.sparkSession) as scratch:
        while True:
            pair_sizes = members.groupBy(*_NODE_PAIR_KEYS).count()
            oversized_pairs, metrics = scratch.keep_and_measure(
                pair_sizes.filter(F.col("count") > task_size), pairs="count(*)"
            )
            small_pair_members = (
                skew_join(members, oversized_pairs, _NODE_PAIR_KEYS, "left_anti")
                if metrics.pairs
                else members
            )
            edge_dfs.append(
                _traverse_node_pairs(small_pair_members, depth, max_distance)
            )
            if not metrics.pairs:
                break
            split_bits = min(_BITS_PER_SPLIT, 64 - depth)
            members = scratch.keep(
                _split_node_pairs(
                    skew_join(members, oversized_pairs, _NODE_PAIR_KEYS, "left_semi"),
                    depth,
                    split_bits,
                    max_distance,
                )
            )
            depth += split_bits
        edges = edge_dfs.pop()
        for edge_df in edge_dfs:
            edges = edges.union(edge_df)
        return materialize(edges)


def _split_node_pairs(
    members: DataFrame, depth: int, split_bits: int, max_distance: int
) -> DataFrame:
    """Descend ``split_bits`` levels, assigning each key to every pair of its own node and a partner within ``max_distance``."""
    partner_expr = f"if(shiftrightunsigned(key, {64 - depth}) = node_a, node_b, node_a)"
    return (
        members.withColumn(
            "branch", F.explode(F.sequence(F.lit(0), F.lit((1 << split_bits) - 1)))
        )
        .selectExpr(
            "rotation",
            "key",
            f"shiftrightunsigned(key, {64 - depth - split_bits}) AS own",
            f"shiftleft({partner_expr}, {split_bits}) | branch AS partner",
        )
        .filter(f"bit_count(own ^ partner) <= {max_distance}")
        .selectExpr(
            "rotation",
            "key",
            "least(own, partner) AS node_a",
            "greatest(own, partner) AS node_b",
        )
    )


def _traverse_node_pairs(
    members: DataFrame, depth: int, max_distance: int
) -> DataFrame:
    def traverse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _find_batch_edges(batch, depth, max_distance)

    in_node_a_expr = f"shiftrightunsigned(key, {64 - depth}) = node_a"
    return (
        members.groupBy(*_NODE_PAIR_KEYS)
        .agg(
            F.expr("collect_list(key) AS keys"),
            F.expr(f"count_if({in_node_a_expr}) AS in_a"),
        )
        .filter("if(node_a = node_b, in_a > 1, in_a > 0 AND in_a < size(keys))")
        .mapInArrow(traverse_batches, "a bigint, b bigint")
    )


def _find_batch_edges(
    batch: pa.RecordBatch, depth: int, max_distance: int
) -> pa.RecordBatch:
    """Find the edges in a batch of node pairs. Sorting makes each node's keys contiguous, so a node is an index range."""
    sizes = batch["keys"].value_lengths().to_numpy().astype(np.int64)
    pair_ids = np.repeat(np.arange(len(sizes)), sizes)
    keys = batch["keys"].flatten().to_numpy().view(np.uint64)
    prefixes = keys >> np.uint64(64 - depth)
    node_a, node_b = (
        batch[name].to_numpy().view(np.uint64) for name in ("node_a", "node_b")
    )
    keys = keys[np.lexsort((keys, prefixes != node_a[pair_ids], pair_ids))]
    ends = np.cumsum(sizes)
    starts = ends - sizes
    a_ends = starts + batch["in_a"].to_numpy()
    distances = np.bitwise_count(node_a ^ node_b)
    pairs = np.stack(
        [starts, a_ends, np.where(node_a == node_b, starts, a_ends), ends, distances]
    )

    roots = np.arange(len(keys))
    for left, right in find_matching_leaves(keys, pairs, depth, max_distance):
        _union_components(roots, left, right)
    non_roots = np.flatnonzero(roots != np.arange(len(keys)))
    rotation = batch["rotation"].to_numpy().astype(np.uint64)[pair_ids[non_roots]]
    endpoints = [
        (key >> rotation) | (key << ((64 - rotation) % 64))
        for key in (keys[non_roots], keys[roots[non_roots]])
    ]
    return pa.record_batch(
        [endpoint.view(np.int64) for endpoint in endpoints], ["a", "b"]
    )


def find_matching_leaves(
    keys: np.ndarray, pairs: np.ndarray, depth: int, max_distance: int
) -> Iterator[tuple]:
    """Yield the indices of keys within ``max_distance`` bits of each other under the given node pairs.

    ``pairs`` has five rows: the start and end of each of the two nodes, and the Hamming distance so far.
    Traversal is depth-first over batches of pairs, so memory use does not depend on the number of pairs.
    """
    stack = [(depth, pairs)]
    while stack:
        depth, pairs = stack.pop()
        if pairs.shape[1] > _PAIR_BATCH_SIZE:
            stack += [(depth, half) for half in np.array_split(pairs, 2, axis=1)]
            continue
        # Nodes with a single key do not branch further, so compute their full Hamming distance directly.
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        left = pairs[0, is_leaf_pair]
        right = pairs[2, is_leaf_pair]
        is_match = (left != right) & (
            np.bitwise_count(keys[left] ^ keys[right]) <= max_distance
        )
        if is_match.any():
            yield left[is_match], right[is_match]
        if not is_leaf_pair.all():
            stack.append(
                (
                    depth + 1,
                    _expand_child_pairs(
                        keys, pairs[:, ~is_leaf_pair], depth, max_distance
                    ),
                )
            )


def _expand_child_pairs(
    keys: np.ndarray, pairs: np.ndarray, depth: int, max_distance: int
) -> np.ndarray:
    a_start, a_end, b_start, b_end, distances = pairs
    a_split = _find_split_points(keys, a_start, a_end, depth)
    b_split = _find_split_points(keys, b_start, b_end, depth)
    children = np.concatenate(
        [
            np.stack([a_start, a_split, b_start, b_split, distances]),
            np.stack([a_split, a_end, b_split, b_end, distances]),
            np.stack([a_start, a_split, b_split, b_end, distances + 1]),
            np.stack([a_split, a_end, b_start, b_split, distances + 1])[
                :, a_start != b_start
            ],
        ],
        axis=1,
    )
    return children[
        :,
        (children[0] < children[1])
        & (children[2] < children[3])
        & (children[4] <= max_distance),
    ]


def _find_split_points(
    keys: np.ndarray, start: np.ndarray, end: np.ndarray, depth: int
) -> np.ndarray:
    """Binary search each node for the first key whose bit at ``depth`` is set."""
    bit_mask = np.uint64(1 << (63 - depth))
    low = start.copy()
    high = end.copy()
    while (active_ranges := np.flatnonzero(low < high)).size:
        middle = (low[active_ranges] + high[active_ranges]) // 2
        is_set = (keys[middle] & bit_mask) != 0
        high[active_ranges[is_set]] = middle[is_set]
        low[active_ranges[~is_set]] = middle[~is_set] + 1
    return low


def _union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the components of each index pair in place, setting every entry of ``roots`` to its component's smallest index."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
