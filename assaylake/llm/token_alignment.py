"""Align the tokens of two tokenizers, for cross-tokenizer distillation or vocabulary replacement.

Two tokens are linked if their byte ranges overlap. A group is a connected component of links: the tokens
between two consecutive boundaries shared by both tokenizers. Groups are found by pointer jumping. Each
distinct word in a batch is aligned once, and per-text results are assembled from those words.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.llm import ragged
from assaylake.llm.batches import (
    iter_byte_slices,
    map_bytes,
    map_bytes_chunked,
    pack_row,
    split_by_size,
    unpack_row,
)
from assaylake.llm.vocabularies import Vocabulary
from assaylake.llm.word_encoding import WordEncoder, split_words
from assaylake.operators.hot_keys import skew_join
from assaylake.sources.scratch import Scratch, materialize

# A link is packed into one integer: the A token id in the high bits and the B token id in this many low bits.
B_ID_BITS = 32

# Maximum number of link counts to broadcast to executors (34 MB).
MAX_BROADCAST_LINKS = 2_000_000

# Larger batches of text or packed links contain more repeated words and links to deduplicate.
_BATCH_BYTES = 4 << 20
_COUNT_BATCH_BYTES = 3 << 20
_GROUPS_SCHEMA = "array<struct<a: array<int>, b: array<int>>>"


def label_groups(
    a_ends: np.ndarray, b_ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-based group label of each A and B token, given their end offsets in the same byte string.

    Each token points to the rightmost token it overlaps on the other side. Two tokens with the same
    end offset would form a cycle, so the B token becomes the root. Each round of pointer jumping
    doubles the distance covered, until every token points to its group's root.
    """
    tokens = np.arange(len(a_ends) + len(b_ends))
    a_to_b = np.searchsorted(b_ends, a_ends) + len(a_ends)
    b_to_a = np.searchsorted(a_ends, b_ends)
    successors = np.concatenate(
        [a_to_b, np.where(a_ends[b_to_a] == b_ends, tokens[len(a_ends) :], b_to_a)]
    )
    while not np.array_equal(next_successors := successors[successors], successors):
        successors = next_successors
    labels = (np.cumsum(successors == tokens) - 1)[successors]
    return labels[: len(a_ends)], labels[len(a_ends) :]


def _align(
    a_ids: pa.ListArray, b_ids: pa.ListArray, vocab_a: Vocabulary, vocab_b: Vocabulary
) -> tuple[pa.ListArray, pa.ListArray]:
    """Return the groups and links of each word. ``a_ids`` and ``b_ids`` must encode the same words."""
    a_flat = a_ids.flatten().to_numpy()
    b_flat = b_ids.flatten().to_numpy()
    a_ends = np.cumsum(pc.binary_length(vocab_a.token_bytes).to_numpy()[a_flat])
    b_ends = np.cumsum(pc.binary_length(vocab_b.token_bytes).to_numpy()[b_flat])
    a_starts, b_starts = (
        ragged.lengths_to_offsets(np.bincount(labels))
        for labels in label_groups(a_ends, b_ends)
    )
    groups = pa.StructArray.from_arrays(
        [
            ragged.to_list_array(a_flat, a_starts),
            ragged.to_list_array(b_flat, b_starts),
        ],
        "ab",
    )
    # An A token overlaps every B token from the one containing its first byte to the one containing its last.
    first_overlaps = np.searchsorted(b_ends, np.append(0, a_ends)[:-1], "right")
    overlap_counts = np.searchsorted(b_ends, a_ends) - first_overlaps + 1
    a_indices, overlap_indices = ragged.element_indices(overlap_counts)
    links = (
        a_flat[a_indices].astype(np.int64) << B_ID_BITS
        | b_flat[first_overlaps[a_indices] + overlap_indices]
    )
    word_starts = a_ids.offsets.to_numpy()
    return (
        ragged.to_list_array(groups, np.searchsorted(a_starts, word_starts)),
        ragged.to_list_array(
            links, ragged.lengths_to_offsets(overlap_counts)[word_starts]
        ),
    )


def _format_groups(groups: pa.ListArray) -> pa.Array:
    sides = (
        pc.binary_join(ids.cast(pa.list_(pa.string())), ",")
        for ids in groups.values.flatten()
    )
    return pc.binary_join(
        pa.ListArray.from_arrays(
            groups.offsets, pc.binary_join_element_wise(*sides, "|")
        ),
        ";",
    )


def pack_links(links: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """Compress each text's links. As a plain array they would be four times the size of the text itself."""
    compress = zstandard.ZstdCompressor(level=1).compress
    return [
        compress(links[start:end]) if end > start else b""
        for start, end in zip(offsets, offsets[1:])
    ]


def unpack_links(values: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Decompress values of the ``links`` column into a flat array of links and the offsets of each value."""
    decompress = zstandard.ZstdDecompressor().decompress
    parts = [decompress(value) if value else b"" for value in values]
    return np.frombuffer(b"".join(parts), np.int64), ragged.lengths_to_offsets(
        [len(part) // 8 for part in parts]
    )


def align_texts(
    texts: list[bytes], encoder: WordEncoder, as_text: bool
) -> Iterator[pa.StructArray]:
    """Yield the output columns of ``align_tokens`` for a batch of texts, in chunks."""
    words, offsets = split_words(texts, encoder.at_spaces)
    a_ids, b_ids = encoder.encode(words.dictionary)
    # Release the encoder's working memory; otherwise Arrow's pool retains it and NumPy cannot reuse it.
    pa.default_memory_pool().release_unused()
    is_valid_word = pc.and_(a_ids.is_valid(), b_ids.is_valid()).to_numpy(False)
    word_indices = words.indices.to_numpy()
    a_ids = a_ids.filter(is_valid_word)
    b_ids = b_ids.filter(is_valid_word)
    filtered_indices = np.cumsum(is_valid_word) - 1
    groups, links = _align(a_ids, b_ids, encoder.a, encoder.b)
    sizes = {
        "n_a": np.diff(a_ids.offsets),
        "n_b": np.diff(b_ids.offsets),
        "n_groups": np.diff(groups.offsets),
    }
    groups = _format_groups(groups) if as_text else groups
    for chunk in split_by_size(np.fromiter(map(len, texts), np.int64)):
        lengths, indices = (
            np.diff(offsets)[chunk],
            word_indices[offsets[chunk.start] : offsets[chunk.stop]],
        )
        is_valid_text = (
            ragged.segment_sums(
                ~is_valid_word[indices], ragged.lengths_to_offsets(lengths)
            )
            == 0
        )
        indices, starts = filtered_indices[
            indices[np.repeat(is_valid_text, lengths)]
        ], ragged.lengths_to_offsets(lengths * is_valid_text)
        columns = {
            name: ragged.segment_sums(per_word[indices], starts)
            for name, per_word in sizes.items()
        }
        text_links = _concat_per_text(links.take(indices), starts)
        columns["groups"] = _concat_per_text(groups.take(indices), starts)
        columns["links"] = pa.array(
            pack_links(text_links.values.to_numpy(), text_links.offsets.to_numpy()),
            pa.binary(),
        )
        yield pa.StructArray.from_arrays(columns.values(), list(columns))


def _concat_per_text(per_word: pa.Array, starts: np.ndarray) -> pa.Array:
    """Concatenate per-word lists or formatted group strings into one value per text."""
    if pa.types.is_list(per_word.type):
        return ragged.to_list_array(
            per_word.flatten(), per_word.offsets.to_numpy()[starts]
        )
    return pc.binary_join(ragged.to_list_array(per_word, starts), ";")


def align_tokens(
    docs: DataFrame, vocab_a: Vocabulary, vocab_b: Vocabulary, as_text: bool = False
) -> DataFrame:
    """Add each text's ordered ``groups`` and ``links``, and the counts ``n_a``, ``n_b`` and ``n_groups``.

    Both tokenizers encode the full text with a leading space and no truncation. Each group holds the token ids
    ``a`` and ``b``; ``as_text`` formats the groups as ``a1,a2|b1;a3|b2,b3`` instead, which is much smaller. Links
    are packed for ``count_links`` and ``compute_link_agreement``; use ``unpack_links`` to read them. A text has
    no tokens if it is null or empty, or if either tokenizer cannot encode it losslessly. Duplicate rows get
    identical results, existing columns with these names are overwritten, and empty input gives empty output.
    """
    encoder = WordEncoder(
        vocab_a,
        vocab_b,
        at_spaces=vocab_a.splits_at_spaces and vocab_b.splits_at_spaces,
    )
    column_types = dict.fromkeys(("n_a", "n_b", "n_groups"), "bigint")
    column_types |= {
        "groups": "string" if as_text else _GROUPS_SCHEMA,
        "links": "binary",
    }
    output_schema = ", ".join(
        f"{name} {data_type}" for name, data_type in column_types.items()
    )
    align_batch = partial(align_texts, encoder=encoder, as_text=as_text)
    rows = pack_row(
        docs,
        map_bytes_chunked(align_batch, "text", output_schema, _BATCH_BYTES).alias(
            "aligned"
        ),
    )
    return unpack_row(rows, **{name: f"aligned.{name}" for name in column_types})


def count_links(aligned: DataFrame) -> DataFrame:
    """Return each distinct ``link`` in a corpus with its ``a_id``, ``b_id``, ``count`` and ``is_best`` flag.

    ``is_best`` marks the most frequent links of each B id, including ties; these form its translation
    table. Counts are pre-aggregated before the shuffle, so frequent links do not become hot keys.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for values in iter_byte_slices(batch["links"], _COUNT_BATCH_BYTES):
                yield pa.record_batch(
                    pc.value_counts(unpack_links(values)[0]).flatten(),
                    ["link", "count"],
                )

    partial_counts = aligned.select("links").mapInArrow(
        count_partition, "link bigint, count bigint"
    )
    with Scratch(aligned.sparkSession) as scratch:
        counts = scratch.keep(
            partial_counts.groupBy("link").agg(F.sum("count").alias("count"))
        ).selectExpr(
            "link",
            f"int(shiftright(link, {B_ID_BITS})) AS a_id",
            f"int(link % {1 << B_ID_BITS}) AS b_id",
            "count",
        )
        max_counts = counts.groupBy("b_id").agg(F.max("count").alias("highest"))
        return materialize(
            skew_join(counts, max_counts, ["b_id"]).selectExpr(
                *counts.columns, "count = highest AS is_best"
            )
        )


def _sum_broadcast_link_stats(values: list[bytes], sent: Broadcast) -> pa.StructArray:
    """Sum each row's link statistics from the sorted broadcast table ``sent``, returning unmatched links in ``others``."""
    (links, offsets), (known_links, *stat_columns) = unpack_links(values), sent.value
    encoded = pa.array(links).dictionary_encode()
    positions = np.searchsorted(known_links, encoded.dictionary)[encoded.indices]
    is_unmatched = known_links[positions] != links
    totals = [
        ragged.segment_sums(np.where(is_unmatched, 0, column[positions]), offsets)
        for column in stat_columns
    ]
    unmatched_links = ragged.to_list_array(
        links[is_unmatched], ragged.lengths_to_offsets(is_unmatched)[offsets]
    )
    return pa.StructArray.from_arrays(
        [np.diff(offsets), *totals, unmatched_links],
        ["n_links", "n_best", "count_sum", "others"],
    )


def compute_link_agreement(
    aligned: DataFrame, counts: DataFrame, broadcast_links: int = MAX_BROADCAST_LINKS
) -> DataFrame:
    """Replace each row's ``links`` with ``n_links``, ``n_best`` and ``count_sum``.

    These measure how typical the alignment is: ``n_best`` is the number of links flagged ``is_best`` in
    ``counts``, and ``count_sum`` sums the counts of all its links, with 0 for unknown links. The ``broadcast_links``
    most frequent links are looked up in a broadcast table. Rarer links fall back to a join, with the same result.
    """
    counts = counts.selectExpr("link", "tinyint(is_best) AS best", "count")
    fits_in_broadcast = counts.count() <= broadcast_links
    frequent_links = (
        counts
        if fits_in_broadcast
        else counts.orderBy(F.desc("count"), "link").limit(broadcast_links)
    )
    # Append a sentinel greater than every link so that binary search always returns a valid index.
    lookup_table = frequent_links.toArrow().sort_by("link")
    lookup_table = pa.concat_tables(
        [lookup_table, pa.table([[2**63 - 1], [0], [0]], schema=lookup_table.schema)]
    )
    broadcast_table = aligned.sparkSession.sparkContext.broadcast(
        [column.to_numpy() for column in lookup_table.columns]
    )
    output_schema = (
        "n_links bigint, n_best bigint, count_sum bigint, others array<bigint>"
    )
    link_stats = map_bytes(
        partial(_sum_broadcast_link_stats, sent=broadcast_table), "links", output_schema
    ).alias("tally")
    rows = aligned.select(F.expr("struct(* EXCEPT (links)) AS row"), link_stats).select(
        "row", "tally.*"
    )
    if not fits_in_broadcast:
        rows = materialize(rows.withColumn("row_no", F.monotonically_increasing_id()))
        rare_stats = skew_join(
            rows.select("row_no", F.explode("others").alias("link")),
            counts,
            ["link"],
            "inner",
        )
        rare_stats = rare_stats.groupBy("row_no").agg(
            F.sum("best").alias("best"), F.sum("count").alias("count")
        )
        rows = rows.join(rare_stats, "row_no", "left").withColumns(
            {
                "n_best": F.expr("n_best + coalesce(best, 0)"),
                "count_sum": F.expr("count_sum + coalesce(count, 0)"),
            }
        )
    return unpack_row(rows, n_links="n_links", n_best="n_best", count_sum="count_sum")
