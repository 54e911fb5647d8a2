"""Staging for rows that are split into accepted and rejected in one pass before being moved into a table."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from assaylake.schemas import PARTITION_FIELDS, PARTITION_COLUMNS, concat_schemas
from assaylake.sources.monthly import MonthlyTable
from assaylake.sources.storage import Folder

# Partition column that separates accepted rows from rejected rows.
SPLIT_COLUMN = "_side"


class StagingArea:
    """A job's ``accepted`` and ``rejected`` rows, each staged as a table partitioned by month.

    Expensive input, such as gzip, is read only once. The accepted files are then moved into the
    target table unchanged, so only the rejected rows, normally few, are written a second time.
    """

    def __init__(self, folder: Folder, schema: StructType):
        self.folder = folder
        self.schema = concat_schemas(
            StructType(
                [field for field in schema if field.name not in PARTITION_COLUMNS]
            ),
            PARTITION_FIELDS,
        )
        self.accepted = MonthlyTable(folder / f"{SPLIT_COLUMN}=accepted", self.schema)
        self.rejected = MonthlyTable(folder / f"{SPLIT_COLUMN}=rejected", self.schema)
        self._rows_read = 0

    def add(self, df: DataFrame, is_accepted: Column) -> None:
        """Stage ``df`` without a shuffle. Rows where ``is_accepted`` is null are rejected."""
        observation = Observation()
        split_expr = F.when(is_accepted, "accepted").otherwise("rejected")
        writer = (
            df.observe(observation, F.expr("count(*) AS count"))
            .withColumn(SPLIT_COLUMN, split_expr)
            .write.mode("append")
        )
        writer.options(**MonthlyTable.format_options).partitionBy(
            SPLIT_COLUMN, *PARTITION_COLUMNS
        ).parquet(self.folder.path)
        self._rows_read += observation.get["count"]

    def require_all(self, counts: Iterable[int]) -> None:
        """Raise unless ``counts``, taken from the written files, sum to the number of input rows."""
        if (rows_written := sum(counts)) != self._rows_read:
            raise RuntimeError(
                f"{self._rows_read} rows were read, but {rows_written} were written to {self.folder}"
            )
