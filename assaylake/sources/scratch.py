"""Temporary tables in the cluster's shared checkpoint directory.

Materializing a DataFrame truncates its lineage in a way that survives executor loss, and gives
the planner accurate size statistics. A small result is then broadcast and a large one is
reshuffled, which adaptive query execution needs in order to split a skewed join key.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from types import SimpleNamespace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from assaylake.sources.storage import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_folder(spark: SparkSession) -> Folder:
    """Return the configured checkpoint directory. Only local sessions fall back to a temporary directory."""
    path = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not path:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="assaylake-"))
        path = spark.sparkContext.getCheckpointDir()
    return Folder(spark, path)


class Scratch:
    """A temporary folder for intermediate data.

    It is deleted on leaving a ``with`` block, or otherwise when the application exits.
    """

    def __init__(self, spark: SparkSession, parent: Folder | None = None):
        self.folder = (
            parent or get_checkpoint_folder(spark)
        ) / f"assaylake-{uuid.uuid4().hex}"
        self.folder.create()
        self.folder.file_system.deleteOnExit(self.folder.hadoop_path)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self.release()

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` to Parquet and return a DataFrame that reads the result."""
        path = (self.folder / uuid.uuid4().hex).path
        rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        ).parquet(path)
        return self.folder.spark.read.schema(rows.schema).parquet(path)

    def keep_and_measure(
        self, rows: DataFrame, **aggregates: str
    ) -> tuple[DataFrame, SimpleNamespace]:
        """Materialize ``rows`` and compute SQL aggregates in the same pass, avoiding an extra job for each.

        The metrics are observed in the write stage, where Spark counts only one attempt per task, so
        they remain exact when tasks are retried.
        """
        observation = Observation()
        materialized_df = self.keep(
            rows.observe(
                observation,
                *(F.expr(f"{sql} AS {name}") for name, sql in aggregates.items()),
            )
        )
        return materialized_df, SimpleNamespace(**observation.get)

    @contextmanager
    def released_on_error(self) -> Iterator[None]:
        """Delete the folder if the block raises; otherwise keep its contents for later use."""
        try:
            yield
        except BaseException:
            self.release()
            raise

    def retain(self) -> None:
        """Cancel delete-on-exit so that the folder persists until it is explicitly released."""
        self.folder.file_system.cancelDeleteOnExit(self.folder.hadoop_path)

    def release(self) -> None:
        """Delete the temporary folder."""
        self.retain()
        self.folder.file_system.delete(self.folder.hadoop_path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and persist the result until the application exits."""
    return Scratch(rows.sparkSession).keep(rows)
