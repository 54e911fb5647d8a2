"""Replay a stored table through a streaming job, to backfill a new lake or test the job."""

import math
from collections.abc import Callable, Sequence
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from assaylake.sources.files import read_file_stream
from assaylake.sources.scratch import Scratch

DEFAULT_NUM_BATCHES = 3

File = TypeVar("File")


def replay(
    df: DataFrame,
    start_query: Callable[[DataFrame], StreamingQuery],
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> None:
    """Write ``df`` to files and stream them, in stored order, through the query started by ``start_query``."""
    with Scratch(df.sparkSession) as scratch:
        staging_dir = scratch.folder / "waiting"
        input_dir = scratch.folder / "inbox"
        df.write.option(
            "maxRecordsPerFile", max(1, math.ceil(df.count() / num_batches))
        ).parquet(staging_dir.path)

        def deliver_files(file_names: Sequence[str]) -> None:
            staging_dir.move_files(file_names, input_dir)

        def start_file_query(files_per_batch: int) -> StreamingQuery:
            return start_query(read_file_stream(input_dir, df.schema, files_per_batch))

        deliver_in_batches(
            sorted(staging_dir.names()), deliver_files, start_file_query, num_batches
        )


def deliver_in_batches(
    files: Sequence[File],
    deliver_files: Callable[[Sequence[File]], None],
    start_query: Callable[[int], StreamingQuery],
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> None:
    """Run a query over ``files``. The last batch is delivered after it stops, forcing a restart from the checkpoint."""
    batch_size = max(1, len(files) // num_batches)
    split_index = min(batch_size * (num_batches - 1), len(files) - 1)
    for new_files, files_per_batch in (
        (files[:split_index], batch_size),
        (files[split_index:], len(files)),
    ):
        if new_files:
            deliver_files(new_files)
            start_query(files_per_batch).awaitTermination()
