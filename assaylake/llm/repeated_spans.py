"""Deduplicate repeated passages across a corpus, matched as runs of consecutive sentences.

Each run is hashed, a single aggregation finds the first document for each hash, and the sentences in
later occurrences are removed. Only hashes and offsets are shuffled by content; texts are shuffled once, by id.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.llm.batches import map_texts, pack_row, unpack_row
from assaylake.operators.hot_keys import skew_join
from assaylake.sources.scratch import Scratch, materialize

# A sentence ends at a newline or terminal punctuation, and includes its trailing whitespace.
_SENTENCE_END = re.compile(r"""[.!?…。！？\n](?:(?<=[。！？\n])\s*|["'”’»)\]]*\s+)""")
_WORD = re.compile(r"\S+")
MAX_SENTENCE_WORDS = 30
WINNOWING_WINDOW = 14
_NO_BREAK_SENTINEL = 0xFFFFFFFF
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# A 96-bit hash makes collisions unlikely even across the trillions of runs in a large crawl.
_RUNS_SCHEMA = (
    "array<struct<high: bigint, low: int, start: int, end: int, again: boolean>>"
)


@dataclass(frozen=True)
class RunLengthRules:
    """Length thresholds for treating a repeated run of sentences as a duplicate rather than a coincidence.

    A run qualifies if it has ``sentences`` sentences and ``min_words`` words; raise ``min_words`` to keep
    short stock phrases. Runs with fewer sentences qualify if they have ``enough_words`` words, which catches
    passages of one or two long sentences. Sentences longer than ``max_sentence_words`` are split.
    """

    sentences: int = 3
    min_words: int = 1
    enough_words: int = 20
    max_sentence_words: int = MAX_SENTENCE_WORDS

    def __post_init__(self) -> None:
        if self.max_sentence_words < WINNOWING_WINDOW:
            raise ValueError(
                f"a sentence cannot be broken below {WINNOWING_WINDOW} words"
            )

    def shortest_runs(self, word_counts: Sequence[int]) -> np.ndarray:
        """Return the (start, end) indices of the shortest qualifying runs that start or end at each sentence.

        Together, these cover every longer run.
        """
        word_offsets = np.concatenate([[0], np.cumsum(word_counts, dtype=np.int64)])
        indices = np.arange(len(word_offsets))
        thresholds = np.array([[self.min_words], [self.enough_words]])
        min_words_idx, enough_words_idx = word_offsets.searchsorted(
            word_offsets + thresholds
        )
        ends = np.minimum(
            np.maximum(indices + self.sentences, min_words_idx), enough_words_idx
        )
        min_words_idx, enough_words_idx = (
            word_offsets.searchsorted(word_offsets - thresholds, "right") - 1
        )
        starts = np.maximum(
            np.minimum(indices - self.sentences, min_words_idx), enough_words_idx
        )
        runs = np.concatenate(
            [
                (indices * len(indices) + ends)[ends < len(indices)],
                (starts * len(indices) + indices)[starts >= 0],
            ]
        )
        return np.stack(np.divmod(np.unique(runs), len(indices)), axis=1)


def _find_long_sentence_breaks(words: Sequence[str], max_words: int) -> list[int]:
    """Return the word indices at which to split a long sentence, using winnowing (Schleimer et al., 2003).

    Each window of ``WINNOWING_WINDOW`` bigrams is split inside the bigram with the minimum hash. Bigrams of
    identical words are never selected, so a long stretch of one word is split every ``max_words`` from its end.
    """
    hash_iter = (
        _NO_BREAK_SENTINEL if a == b else xxhash.xxh32_intdigest(f"{a} {b}")
        for a, b in pairwise(words)
    )
    hashes = np.fromiter(hash_iter, np.uint32)
    windows = sliding_window_view(hashes, WINNOWING_WINDOW)
    min_indices = np.unique(windows.argmin(axis=1) + np.arange(len(windows)))
    bounds = [
        0,
        *(min_indices[hashes[min_indices] < _NO_BREAK_SENTINEL] + 1).tolist(),
        len(words),
    ]
    return [
        i
        for start, end in pairwise(bounds)
        for i in reversed(range(end, start, -max_words))
    ][:-1]


def find_sentence_bounds(text: str, max_words: int = MAX_SENTENCE_WORDS) -> list[int]:
    """Return the start offset of each sentence and the end offset of the last, skipping leading whitespace.

    Sentences longer than ``max_words`` are split at content-defined boundaries. An unpunctuated
    passage therefore splits the same way regardless of the surrounding text, except for at most
    ``WINNOWING_WINDOW`` words at either end.
    """
    bounds = [len(text) - len(text.lstrip())]
    for end in [
        *(match.end() for match in _SENTENCE_END.finditer(text, bounds[0])),
        len(text),
    ]:
        if len((sentence := text[bounds[-1] : end]).split()) > max_words:
            word_starts = [
                word.start() for word in _WORD.finditer(text, bounds[-1], end)
            ]
            bounds += [
                word_starts[i]
                for i in _find_long_sentence_breaks(sentence.lower().split(), max_words)
            ]
        if end > bounds[-1]:
            bounds.append(end)
    return bounds


def _hash_sentence_runs(texts: Sequence[str], rules: RunLengthRules) -> pa.ListArray:
    """Hash each text's sentence runs and flag those that already occurred in the same text.

    The sentences of all texts are flattened and processed as one sequence.
    """
    bounds = [find_sentence_bounds(text, rules.max_sentence_words) for text in texts]
    sentences = [
        " ".join(text[a:b].lower().split())
        for text, text_bounds in zip(texts, bounds)
        for a, b in pairwise(text_bounds)
    ]
    digests = np.frombuffer(
        b"".join(map(xxhash.xxh3_128_digest, sentences)), "<u8"
    ).reshape(-1, 2)
    sentence_text_idx = np.repeat(
        np.arange(len(texts)), [len(text_bounds) - 1 for text_bounds in bounds]
    )
    runs = rules.shortest_runs([sentence.count(" ") + 1 for sentence in sentences])
    starts, ends = runs[
        sentence_text_idx[runs[:, 0]] == sentence_text_idx[runs[:, 1] - 1]
    ].T

    hashes = digests[starts]
    for step in range(1, (ends - starts).max(initial=0)):
        active_runs = np.flatnonzero(starts + step < ends)
        hashes[active_runs] = (
            hashes[active_runs] * _HASH_MULTIPLIER + digests[starts[active_runs] + step]
        )
    high = hashes[:, 0].astype(np.int64)
    low = (hashes[:, 1] >> 32).astype(np.int32)
    text_idx = sentence_text_idx[starts]
    order = np.lexsort((low, high, text_idx))
    is_repeat = np.zeros(len(starts), bool)
    is_repeat[order[1:]] = np.all(
        [np.diff(values[order]) == 0 for values in (low, high, text_idx)], axis=0
    )

    # Shift by the text index, since each preceding text has one more boundary than it has sentences.
    offsets = np.fromiter(chain.from_iterable(bounds), np.int32)
    fields = {
        "high": high,
        "low": low,
        "start": offsets[starts + text_idx],
        "end": offsets[ends + text_idx],
        "again": is_repeat,
    }
    run_structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(
        text_idx.searchsorted(np.arange(len(texts) + 1)).astype(np.int32), run_structs
    )


def _remove_spans(text: str, cuts: list[dict]) -> str:
    """Remove the given spans from the text, preserving a span's trailing newline so lines do not merge."""
    parts, cursor = [], 0
    for span in cuts:
        if span["start"] > cursor:
            parts.append(text[cursor : span["start"]])
        if (
            parts
            and span["end"] > cursor
            and text[span["end"] - 1] == "\n"
            and not parts[-1].endswith("\n")
        ):
            parts[-1] = parts[-1].rstrip() + "\n"
        cursor = max(cursor, span["end"])
    suffix = text[cursor:]
    return "".join(parts) + suffix if suffix else "".join(parts).rstrip()


def _remove_spans_batch(texts: pa.Array, cuts: pa.Array) -> pa.Array:
    rows = zip(texts, cuts)
    return pa.array(
        (
            (
                _remove_spans(text.as_py().decode(errors="replace"), spans.as_py())
                if spans.is_valid
                else None
            )
            for text, spans in rows
        ),
        pa.string(),
    )


def remove_repeated_spans(
    docs: DataFrame, rules: RunLengthRules = RunLengthRules()
) -> DataFrame:
    """Remove repeated sentence runs from ``text`` and add a ``removed_chars`` count, keeping every row.

    Runs are compared after normalizing case and whitespace. The first occurrence is kept, ordered by
    ``doc_id`` (nulls last) and then by position in the text. Rows that share an id are not deduplicated
    against each other. Null texts and texts without repeats are returned unchanged; a text that
    consists entirely of repeats becomes empty.
    """
    version = F.xxhash64("text").alias("version")
    run_hashes = map_texts(
        lambda texts: _hash_sentence_runs(texts, rules), "text", _RUNS_SCHEMA
    )
    with Scratch(docs.sparkSession) as scratch:
        # Compute the version in a separate select; alongside the generator, the text would be rehashed for every run.
        versioned_docs = docs.select("doc_id", version, "text")
        runs = scratch.keep(
            versioned_docs.select("doc_id", "version", F.inline(run_hashes))
        )
        shared_runs = (
            runs.filter("NOT again")
            .groupBy("high", "low")
            .agg(F.min("doc_id").alias("first_doc"), F.count("*").alias("holders"))
            .filter("holders > 1 AND first_doc IS NOT NULL")
        )
        duplicate_runs = skew_join(runs, shared_runs, ["high", "low"]).filter(
            "again OR (first_doc IS NOT NULL AND NOT doc_id <=> first_doc)"
        )
        spans_to_remove = materialize(
            duplicate_runs.groupBy("doc_id", "version").agg(
                F.expr("array_sort(collect_set(struct(start, end))) AS cuts")
            )
        )
    rows = skew_join(
        pack_row(docs, "doc_id", version), spans_to_remove, ["doc_id", "version"]
    )
    affected_text = F.when(F.col("cuts").isNotNull(), F.col("row.text").cast("binary"))
    rows = rows.withColumn(
        "rest",
        F.coalesce(
            F.arrow_udf(_remove_spans_batch, "string")(affected_text, "cuts"),
            "row.text",
        ),
    )
    removed_chars = F.expr("if(cuts IS NULL, 0L, length(row.text) - length(rest))")
    return unpack_row(rows, text="rest", removed_chars=removed_chars)
