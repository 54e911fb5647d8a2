"""Helpers for applying Python functions to a column in size-bounded Arrow batches, preserving the other columns."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Python objects use many times the memory of their source text, so batches are decoded in slices.
SLICE_BYTES = 1 << 20


def split_by_size(sizes: np.ndarray, limit: int = SLICE_BYTES) -> list[slice]:
    """Return contiguous slices whose sizes each sum to roughly ``limit``."""
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(np.cumsum(sizes) // limit)) + 1),
        len(sizes),
    ]
    return list(map(slice, boundaries, boundaries[1:]))


def iter_byte_slices(
    batch: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[list[bytes]]:
    """Yield lists of whole values totalling roughly ``slice_bytes`` each. Nulls become empty bytes."""
    for batch_slice in split_by_size(
        pc.binary_length(batch).fill_null(0).to_numpy(), slice_bytes
    ):
        yield [value or b"" for value in batch[batch_slice].to_pylist()]


def map_bytes(
    func: Callable[[list[bytes]], Sequence], column: Column | str, return_type: str
) -> Column:
    """Apply ``func`` to slices of about 1 MB, producing one ``return_type`` value per row. Nulls become empty bytes."""
    return map_bytes_chunked(
        lambda values: [func(values)], column, return_type, SLICE_BYTES
    )


def map_bytes_chunked(
    func: Callable[[list[bytes]], Iterable[Sequence]],
    column: Column | str,
    return_type: str,
    slice_bytes: int,
) -> Column:
    """Like ``map_bytes``, for a function that benefits from large slices and yields its results in chunks."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for values in iter_byte_slices(batch, slice_bytes):
                yield from (pa.array(chunk, arrow_type) for chunk in func(values))

    input_col = F.col(column) if isinstance(column, str) else column
    return F.arrow_udf(process_batches, spark_type)(input_col.cast("binary"))


def map_texts(
    func: Callable[[list[str]], Sequence], column: Column | str, return_type: str
) -> Column:
    """Like ``map_bytes``, but decode the values to strings first. Invalid UTF-8 is replaced with U+FFFD."""
    return map_bytes(
        lambda values: func([value.decode(errors="replace") for value in values]),
        column,
        return_type,
    )


def make_batch_function(func: Callable) -> Callable[[list], list]:
    """Wrap a scalar function so that it maps over a batch."""
    return lambda values: [func(value) for value in values]


def pack_row(rows: DataFrame, *working_cols: Column | str) -> DataFrame:
    """Nest all columns in a ``row`` struct to avoid name collisions with ``working_cols``."""
    return rows.select(F.struct("*").alias("row"), *working_cols)


def unpack_row(rows: DataFrame, **new_cols: Column | str) -> DataFrame:
    """Flatten the ``row`` struct and add ``new_cols``, replacing columns of the same name in place."""
    new_cols = {
        name: F.col(value) if isinstance(value, str) else value
        for name, value in new_cols.items()
    }
    original_cols = {
        name.lower(): rows["row"][name].alias(name)
        for name in rows.schema["row"].dataType.names
    }
    return rows.select(
        *(
            original_cols
            | {name: value.alias(name) for name, value in new_cols.items()}
        ).values()
    )
