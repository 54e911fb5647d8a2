"""Helpers for listing a folder's files and reading them as a stream."""

from collections.abc import Iterable
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from assaylake.schemas import LAKE_OBJECTS
from assaylake.sources.frames import create_empty_df
from assaylake.sources.storage import Folder

# By default, Spark ignores files over a week older than the newest one. Raise the limit so late files are never dropped.
_MAX_FILE_AGE = "36500d"

# Force one file per task: the open cost exceeds the partition size, and the partition count is effectively uncapped.
_FILE_PER_TASK_CONF = {
    "spark.sql.files.openCostInBytes": str(2**40),
    "spark.sql.files.maxPartitionNum": str(2**31 - 1),
}


def list_files(folder: Folder, parts: Iterable[str] | None = None) -> DataFrame:
    """List the files Spark would read under ``folder``, optionally limited to the subfolders in ``parts``.

    Object keys are relative to ``folder``. File contents are not read.
    """
    paths = [
        part.path
        for part in ([folder] if parts is None else (folder / name for name in parts))
        if part.exists()
    ]
    if not paths:
        return create_empty_df(folder.spark, LAKE_OBJECTS)
    files_df = (
        folder.spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(paths)
    )
    object_key = F.substr("path", F.lit(len(folder.qualified()) + 2))
    return files_df.select(object_key, "length", "modificationTime").toDF(
        *LAKE_OBJECTS.names
    )


def with_a_task_per_file(spark: SparkSession) -> SparkSession:
    """Return a new session with the same config that scans at most one file per task. ``spark`` is not modified."""
    new_session = spark.newSession()
    for key, value in (
        spark.conf.getAll | _FILE_PER_TASK_CONF
    ).items() - new_session.conf.getAll.items():
        # A builder can leave application-level configs in a session. Spark rejects them here, and they have no effect.
        with suppress(AnalysisException):
            new_session.conf.set(key, value)
    return new_session


def has_one_task_per_file(spark: SparkSession) -> bool:
    """Return whether the file-per-task configs are in effect. Some platforms lock them."""
    return all(
        spark.conf.get(key, None) == value for key, value in _FILE_PER_TASK_CONF.items()
    )


def read_file_stream(
    inbox: Folder,
    schema: StructType,
    files_per_batch: int,
    file_format: str = "parquet",
    **options: str
) -> DataFrame:
    """Stream each file in ``inbox`` once, using ``schema`` and at most ``files_per_batch`` files per micro-batch."""
    inbox.create()
    reader = inbox.spark.readStream.format(file_format).schema(schema)
    return reader.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE, **options
    ).load(inbox.path)
