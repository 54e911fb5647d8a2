"""Helpers for ragged arrays: variable-length lists stored as a flat array of values plus offsets."""

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike


def lengths_to_offsets(lengths: ArrayLike) -> np.ndarray:
    """Return the start offset of each list, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def element_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the parent list index and the position within that list for each element of the flat array."""
    parent_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        parent_indices,
        np.arange(len(parent_indices)) - lengths_to_offsets(lengths)[parent_indices],
    )


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each list of integers. Empty lists sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def to_list_array(values: ArrayLike, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))
