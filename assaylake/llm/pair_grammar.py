"""Find the periodic runs of a sequence using its Re-Pair grammar.

Re-Pair (Larsson and Moffat, 1999) replaces frequent pairs of adjacent symbols with nonterminals. Every
run is fully contained in some lowest nonterminal, where it crosses the boundary between the two halves.
Boundary-crossing runs are therefore computed once per nonterminal (following Main and Lorentz, 1984),
copied to each of its occurrences, and merged with the partial runs found in lower nonterminals.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from assaylake.llm import ragged

# Sentinel placed between the segments of a sequence and at both ends. Symbols are non-negative integers.
SEPARATOR = -1


class Runs(NamedTuple):
    starts: np.ndarray
    ends: np.ndarray
    periods: np.ndarray

    def take(self, indices: np.ndarray) -> "Runs":
        return Runs(*(values[indices] for values in self))


class GrammarRules(NamedTuple):
    """The nonterminals created in one round.

    A representative occurrence of each rule spans ``starts`` to ``ends``, and its second half begins at
    ``middles``. ``uses`` holds the occurrence counts and ``places`` their start positions, grouped by rule.
    """

    starts: np.ndarray
    middles: np.ndarray
    ends: np.ndarray
    uses: np.ndarray
    places: np.ndarray


def re_pair(sequence: np.ndarray) -> Iterator[GrammarRules]:
    """Build the grammar in rounds until each segment is reduced to one symbol.

    Each round replaces every repeated pair that is more frequent than the two pairs it overlaps,
    since sequential Re-Pair would process it first. Once no pair repeats, further rounds reduce the
    remaining symbols to binary rules. Ties are broken randomly to keep the grammar shallow.
    """
    symbols, positions, next_symbol = (
        sequence.astype(np.int64),
        np.arange(len(sequence)),
        int(sequence.max()) + 1,
    )
    rng = np.random.default_rng(0)
    while len(
        pair_starts := np.flatnonzero(
            (symbols[:-1] != SEPARATOR) & (symbols[1:] != SEPARATOR)
        )
    ):
        keys = symbols[pair_starts] * next_symbol + symbols[pair_starts + 1]
        _, pair_ids, counts = np.unique(keys, return_inverse=True, return_counts=True)
        ranks = np.where(
            counts >= min(counts.max(), 2),
            counts * len(counts) + rng.permutation(len(counts)),
            0,
        )
        selected = _select_local_best_pairs(pair_starts, ranks[pair_ids], len(symbols))
        pair_starts = pair_starts[selected]
        _, first_indices, rule_ids, rule_counts = np.unique(
            pair_ids[selected],
            return_index=True,
            return_inverse=True,
            return_counts=True,
        )
        bounds = (positions[pair_starts[first_indices] + offset] for offset in range(3))
        yield GrammarRules(
            *bounds, rule_counts, positions[pair_starts[np.argsort(rule_ids)]]
        )
        symbols[pair_starts], next_symbol = next_symbol + rule_ids, next_symbol + len(
            rule_counts
        )
        symbols, positions = np.delete(symbols, pair_starts + 1), np.delete(
            positions, pair_starts + 1
        )


def _select_local_best_pairs(
    pair_starts: np.ndarray, ranks: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of pairs whose rank is a positive local maximum, taking every other self-overlapping pair."""
    rank_by_position = np.zeros(length, np.int64)
    rank_by_position[pair_starts] = ranks
    prev_ranks = rank_by_position[pair_starts - 1]
    next_ranks = rank_by_position[pair_starts + 1]
    tie_starts = np.maximum.accumulate(np.where(ranks != prev_ranks, pair_starts, 0))
    return (
        (ranks > 0)
        & (ranks >= prev_ranks)
        & (ranks >= next_ranks)
        & ((pair_starts - tie_starts) % 2 == 0)
    )


class _LongestCommonExtension:
    """Longest common extension (LCE) index. Substrings of length 1, 2, 4, ... get exact IDs rather than hashes."""

    def __init__(self, sequence: np.ndarray):
        size = len(sequence)
        active_positions = np.flatnonzero(sequence != SEPARATOR)
        self._names = []
        keys = sequence[active_positions]
        while len(active_positions):
            _, first_indices, key_ids, counts = np.unique(
                keys, return_index=True, return_inverse=True, return_counts=True
            )
            substring_ids = np.arange(size, dtype=np.int32)
            substring_ids[active_positions] = active_positions[first_indices][key_ids]
            active_positions = active_positions[counts[key_ids] > 1]
            keys = (
                substring_ids[active_positions].astype(np.int64) * size
                + substring_ids[active_positions + (1 << len(self._names))]
            )
            self._names.append(substring_ids)

    def agreeing(
        self, first: np.ndarray, second: np.ndarray, limits: np.ndarray, backwards: bool
    ) -> np.ndarray:
        """Return the match length from each pair of positions (before them if ``backwards``), capped at ``limits``."""
        lengths = np.zeros(len(first), np.int64)
        for level in reversed(
            range(min(len(self._names), int(limits.max(initial=0)).bit_length()))
        ):
            substring_ids = self._names[level]
            extended_lengths = lengths + (1 << level)
            shift = -extended_lengths if backwards else lengths
            is_match = substring_ids.take(
                first + shift, mode="clip"
            ) == substring_ids.take(second + shift, mode="clip")
            lengths = np.where(
                is_match & (extended_lengths <= limits), extended_lengths, lengths
            )
        return lengths


def find_runs(sequence: np.ndarray, min_length: int, min_repeats: int) -> Runs:
    """Find maximal runs with at least ``min_length`` symbols and ``min_repeats`` repeats of their smallest period.

    Results are sorted by start, then period. ``min_repeats`` must be at least 2.
    """
    lce = _LongestCommonExtension(sequence)
    partial_runs = [Runs(*np.empty((3, 0), np.int64))]
    for rules in re_pair(sequence):
        partial_runs.append(
            _expand_to_occurrences(
                rules,
                *_find_boundary_runs(sequence, rules, lce, min_length, min_repeats),
            )
        )
    return _merge_overlapping_runs(
        Runs(*map(np.concatenate, zip(*partial_runs))), len(sequence)
    )


def _find_boundary_runs(
    sequence: np.ndarray,
    rules: GrammarRules,
    lce: _LongestCommonExtension,
    min_length: int,
    min_repeats: int,
) -> tuple[np.ndarray, Runs]:
    """Find the boundary-crossing runs in one occurrence of each rule, and return their rule IDs and the runs.

    Such a run has a full period on at least one side. It therefore contains two equal symbols one period
    apart, either ending just after the boundary or starting just before it, and is extended from that pair.
    """
    rule_ids, period_indices = ragged.element_indices(
        (rules.ends - rules.starts) // min_repeats
    )
    anchors = np.concatenate(
        [rules.middles[rule_ids] - period_indices - 1, rules.middles[rule_ids] - 1]
    )
    rule_ids = np.tile(rule_ids, 2)
    periods = np.tile(period_indices + 1, 2)
    shifted_anchors = anchors + periods
    in_bounds = np.flatnonzero(
        (anchors >= rules.starts[rule_ids]) & (shifted_anchors < rules.ends[rule_ids])
    )
    matched = in_bounds[
        sequence[anchors[in_bounds]] == sequence[shifted_anchors[in_bounds]]
    ]
    rule_ids = rule_ids[matched]
    periods = periods[matched]
    anchors = anchors[matched]
    shifted_anchors = shifted_anchors[matched]
    starts = anchors - lce.agreeing(
        anchors, shifted_anchors, anchors - rules.starts[rule_ids], backwards=True
    )
    ends = shifted_anchors + lce.agreeing(
        anchors,
        shifted_anchors,
        rules.ends[rule_ids] - shifted_anchors,
        backwards=False,
    )
    valid_indices = np.flatnonzero(
        ends - starts >= np.maximum(min_length, min_repeats * periods)
    )
    # Multiples of a period cover the same interval, so deduplicate and keep the smallest period.
    valid_indices = valid_indices[np.argsort(periods[valid_indices])]
    unique_indices = valid_indices[
        np.unique(
            starts[valid_indices] * len(sequence) + ends[valid_indices],
            return_index=True,
        )[1]
    ]
    return rule_ids[unique_indices], Runs(starts, ends, periods).take(unique_indices)


def _expand_to_occurrences(
    rules: GrammarRules, rule_ids: np.ndarray, runs: Runs
) -> Runs:
    run_ids, occurrence_indices = ragged.element_indices(rules.uses[rule_ids])
    rule_ids, (starts, ends, periods) = rule_ids[run_ids], runs.take(run_ids)
    shifts = (
        rules.places[
            ragged.lengths_to_offsets(rules.uses)[rule_ids] + occurrence_indices
        ]
        - rules.starts[rule_ids]
    )
    return Runs(starts + shifts, ends + shifts, periods)


def _merge_overlapping_runs(partial_runs: Runs, length: int) -> Runs:
    """Merge intervals that have the same period and overlap by at least one full period."""
    starts, ends, periods = partial_runs.take(
        np.lexsort((partial_runs.starts, partial_runs.periods))
    )
    # Offset each period into its own disjoint range so that one running maximum handles all periods.
    period_offsets = periods * length
    prev_max_ends = np.maximum.accumulate(np.append(0, period_offsets + ends))[:-1]
    group_starts = np.flatnonzero(period_offsets + starts + periods > prev_max_ends)
    runs = Runs(
        starts[group_starts],
        np.maximum.reduceat(ends, group_starts),
        periods[group_starts],
    )
    return runs.take(np.lexsort((runs.periods, runs.starts)))
