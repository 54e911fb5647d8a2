"""Detect and collapse periodic runs (consecutively repeated word sequences) in text.

A run is a maximal span in which words one period apart are identical. Runs are typical of
degenerate generated text, keyword stuffing and broken templates. All texts in a batch share one
grammar, so a run that appears in many of them is analysed only once. No shuffle is required.
"""

from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.llm import pair_grammar, ragged
from assaylake.llm.batches import map_bytes, pack_row, unpack_row
from assaylake.llm.pair_grammar import SEPARATOR

# (start, length, period), measured in words.
Run = tuple[int, int, int]
RUNS_SCHEMA = "array<struct<start: bigint, length: bigint, period: bigint>>"

_IS_SPACE = np.array([bytes([byte]).isspace() for byte in range(256)])


@dataclass(frozen=True)
class RunRules:
    """Thresholds for a run: at least ``min_words`` words and ``min_repeats`` repetitions of its smallest period."""

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self) -> None:
        if self.min_repeats < 2:
            raise ValueError("a run holds its period at least twice")


def find_runs_in_texts(
    texts: list[bytes], rules: RunRules = RunRules()
) -> list[list[Run]]:
    """Return the runs in each text, sorted by start and period. Words are split on ASCII whitespace."""
    tokenized = [text.split() for text in texts]
    offsets = ragged.lengths_to_offsets(list(map(len, tokenized)))
    runs_by_text = [[] for _ in texts]
    word_ids = (
        pa.array(list(chain.from_iterable(tokenized)), pa.large_binary())
        .dictionary_encode()
        .indices.to_numpy()
    )
    positions = _find_candidate_regions(word_ids.astype(np.int64), offsets, rules)
    if len(positions) > 1:
        sequence = np.where(positions == SEPARATOR, SEPARATOR, word_ids[positions])
        starts, ends, periods = pair_grammar.find_runs(
            sequence, rules.min_words, rules.min_repeats
        )
        text_ids = np.searchsorted(offsets, positions[starts], "right") - 1
        for text_id, *run in np.column_stack(
            [text_ids, positions[starts] - offsets[text_ids], ends - starts, periods]
        ).tolist():
            runs_by_text[text_id].append(tuple(run))
    return runs_by_text


def _find_candidate_regions(
    word_ids: np.ndarray, offsets: np.ndarray, rules: RunRules
) -> np.ndarray:
    """Return the word positions to build the grammar from, with ``SEPARATOR`` around each candidate region.

    Every bigram in a run recurs once per period, so a run cannot cross a bigram that is too rare
    for that. It cannot cross a text boundary either.
    """
    bigram_ids = (
        pa.array(word_ids[:-1] * len(word_ids) + word_ids[1:])
        .dictionary_encode()
        .indices.to_numpy()
    )
    is_boundary = np.ones(len(word_ids) + 1, bool)
    is_boundary[1:-1] = np.bincount(bigram_ids)[bigram_ids] < rules.min_repeats - 1
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_long_enough = np.diff(boundaries) >= max(rules.min_words, rules.min_repeats)
    starts = boundaries[:-1][is_long_enough]
    lengths = np.diff(boundaries)[is_long_enough]
    region_ids, relative_positions = ragged.element_indices(lengths)
    return np.insert(
        starts[region_ids] + relative_positions,
        ragged.lengths_to_offsets(lengths),
        SEPARATOR,
    )


def remove_repeats(text: bytes, runs: list[Run]) -> bytes:
    """Remove each run's words after its first period, along with the whitespace preceding each word."""
    text_bytes = np.frombuffer(text, np.uint8)
    is_space = np.append(_IS_SPACE[text_bytes], True)
    word_ends = np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1
    keep_mask = np.ones(len(text_bytes), bool)
    for start, length, period in runs:
        keep_mask[word_ends[start + period - 1] : word_ends[start + length - 1]] = False
    return text_bytes[keep_mask].tobytes()


def find_runs(docs: DataFrame, rules: RunRules = RunRules()) -> DataFrame:
    """Add a ``runs`` column, sorted by ``start`` and ``period``, with zero-based word positions.

    There is no limit on text length, run length or period, and overlapping and nested runs are
    included. Null and empty texts have no runs. The result depends only on the text, so duplicate
    rows get identical results. An existing ``runs`` column is replaced, and empty input gives
    empty output.
    """
    runs_col = map_bytes(
        lambda texts: find_runs_in_texts(texts, rules), "text", RUNS_SCHEMA
    )
    return unpack_row(pack_row(docs, runs_col.alias("runs")), runs="runs")


def collapse_runs(docs: DataFrame, rules: RunRules = RunRules()) -> DataFrame:
    """Add ``runs`` as in ``find_runs`` and collapse each run in ``text`` to its first period.

    Positions in ``runs`` refer to the original text. The remaining words keep their spacing. Null
    texts and texts without runs are unchanged.
    """

    def collapse_batch(texts: list[bytes]) -> list[tuple]:
        texts_with_runs = zip(texts, find_runs_in_texts(texts, rules))
        return [
            (runs, remove_repeats(text, runs) if runs else None)
            for text, runs in texts_with_runs
        ]

    packed_df = pack_row(
        docs,
        map_bytes(
            collapse_batch, "text", f"struct<runs: {RUNS_SCHEMA}, text: binary>"
        ).alias("cut"),
    )
    return unpack_row(
        packed_df,
        text=F.coalesce(F.col("cut.text").cast("string"), "row.text"),
        runs="cut.runs",
    )
