"""An inverted index that retrieves all items reaching a score threshold with Block-Max WAND (Ding and Suel, 2011)."""

from bisect import bisect_left
from collections.abc import Iterator
from operator import attrgetter

import numpy as np

_FILTER_BITS = 24
_SCORE_TOLERANCE = 1e-9


class _PostingsCursor:
    """A cursor over one term's postings list. ``item`` is infinity once the list is exhausted."""

    def __init__(
        self,
        items: list[int],
        weights: list[float],
        block_maxima: list[float],
        block_size: int,
    ):
        self._items = items
        self._weights = weights
        self._block_maxima = block_maxima
        self._block_size = block_size
        self.maximum = max(block_maxima)
        self._at, self.item = 0, items[0]

    @property
    def weight(self) -> float:
        return self._weights[self._at]

    def advance_to(self, item: float) -> None:
        self._at = bisect_left(self._items, item, self._at)
        self.item = self._items[self._at] if self._at < len(self._items) else np.inf

    def block_at(self, item: int) -> tuple[float, float]:
        """Return the max weight of the block that would contain ``item``, and the first item id past that block."""
        position = bisect_left(self._items, item, self._at)
        if position == len(self._items):
            return 0.0, np.inf
        block = position // self._block_size
        return (
            self._block_maxima[block],
            self._items[min((block + 1) * self._block_size, len(self._items)) - 1] + 1,
        )


class InvertedIndex:
    """Postings lists keyed by 64-bit term hash, split into blocks with precomputed max weights."""

    def __init__(
        self,
        terms: np.ndarray,
        items: np.ndarray,
        weights: np.ndarray,
        block_size: int = 32,
    ):
        order = np.lexsort((items, terms))
        self._items = items[order]
        self._weights = weights[order]
        self._block_size = block_size
        self._terms, starts, lengths = np.unique(
            terms[order], return_index=True, return_counts=True
        )
        self._starts = np.append(starts, len(order))
        block_starts = np.flatnonzero(
            (np.arange(len(order)) - np.repeat(starts, lengths)) % block_size == 0
        )
        self._block_maxima = np.maximum.reduceat(self._weights, block_starts)
        self._first_blocks = np.searchsorted(block_starts, self._starts)
        self.maxima = np.maximum.reduceat(self._weights, starts)
        self._may_hold = np.zeros(1 << _FILTER_BITS, bool)
        self._may_hold[self._terms >> (64 - _FILTER_BITS)] = True

    def find(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions in ``terms`` of the indexed terms, and their term ids."""
        positions = np.flatnonzero(self._may_hold[terms >> (64 - _FILTER_BITS)])
        term_ids = np.searchsorted(self._terms, terms[positions]).clip(
            max=len(self._terms) - 1
        )
        is_indexed = self._terms[term_ids] == terms[positions]
        return positions[is_indexed], term_ids[is_indexed]

    def _cursor(self, term_id: int) -> _PostingsCursor:
        postings = slice(*self._starts[term_id : term_id + 2])
        block_maxima = self._block_maxima[
            slice(*self._first_blocks[term_id : term_id + 2])
        ].tolist()
        return _PostingsCursor(
            self._items[postings].tolist(),
            self._weights[postings].tolist(),
            block_maxima,
            self._block_size,
        )

    def search(
        self, term_ids: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, float]]:
        """Yield ``(item, score)`` for items whose total weight over the distinct ``term_ids`` reaches ``threshold``."""
        cursors = [self._cursor(term_id) for term_id in term_ids]
        threshold = threshold - _SCORE_TOLERANCE
        while True:
            cursors.sort(key=attrgetter("item"))
            pivot, upper_bound = np.inf, 0.0
            for cursor in cursors:
                if (upper_bound := upper_bound + cursor.maximum) >= threshold:
                    pivot = cursor.item
                    break
            if pivot == np.inf:
                return
            active_cursors = [cursor for cursor in cursors if cursor.item <= pivot]
            block_maxima, block_ends = zip(
                *(cursor.block_at(pivot) for cursor in active_cursors)
            )
            if sum(block_maxima) < threshold:
                next_item = min(
                    [
                        *block_ends,
                        *(cursor.item for cursor in cursors[len(active_cursors) :][:1]),
                    ]
                )
            elif active_cursors[0].item < pivot:
                next_item = pivot
            else:
                next_item = pivot + 1
                if (
                    score := sum(cursor.weight for cursor in active_cursors)
                ) >= threshold:
                    yield pivot, score
            for cursor in active_cursors:
                cursor.advance_to(next_item)
