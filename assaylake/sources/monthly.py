"""A Snappy Parquet table partitioned by ``year=/month=`` and written one whole partition at a time.

Existing rows are only ever replaced through Spark's overwrite mode. This module never deletes a
table path directly, except for the staging copy that a rewrite has just created.
"""

import hashlib
import logging
from collections.abc import Callable, Collection, Iterable, Mapping
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from assaylake.concurrency import run_concurrently
from assaylake.functions.months import (
    Month,
    in_months,
    filter_to_month,
    count_rows_by_month,
)
from assaylake.schemas import (
    PARTITION_FIELDS,
    PARTITION_COLUMNS,
    with_column_comments,
    concat_schemas,
)
from assaylake.sources import catalog
from assaylake.sources.files import list_files
from assaylake.sources.frames import create_empty_df
from assaylake.sources.scratch import Scratch
from assaylake.sources.storage import Folder, Journal

log = logging.getLogger(__name__)

_WRITE_MARKER_FILE = "_written.json"

# Maximum number of months written concurrently when each month has its own Spark job.
MAX_MONTHS_PER_BATCH = 16

# Controls how rows are distributed across write tasks, and therefore across output files.
Layout = Callable[[DataFrame], DataFrame]
Guard = Callable[[], None]


def as_read(rows: DataFrame) -> DataFrame:
    """Keep the input partitioning, which preserves file sizes without a shuffle."""
    return rows


def well_sized(rows: DataFrame) -> DataFrame:
    """Rebalance by partition columns so that a small month becomes one file and AQE splits a large one."""
    return rows.hint("rebalance", *PARTITION_COLUMNS)


class _RewriteState(NamedTuple):
    """State of an in-progress rewrite.

    A ``cleared`` month has been truncated, and some of its new files may already have moved out of the staging copy.
    """

    copy: "MonthlyTable"
    expected: Mapping[Month, int]
    cleared: list[Month]

    def to_json(self) -> dict[str, Any]:
        counts = {str(month): count for month, count in self.expected.items()}
        return {
            "copy": self.copy.folder.name,
            "rows": counts,
            "cleared": list(map(str, self.cleared)),
        }


class MonthlyTable:
    """A lake table partitioned by year and month.

    The schema is persisted, including columns added by schema evolution, so reads never infer a
    schema and rewrites never drop a column. If the table is registered in the catalog, every write
    refreshes its entry. Only one job may write at a time, and ``guard`` can reject any write by
    raising.
    """

    file_format = "parquet"
    format_options: Mapping[str, str] = {"compression": "snappy"}

    def __init__(
        self,
        folder: Folder,
        declared_schema: StructType,
        name: str | None = None,
        guard: Guard | None = None,
    ):
        self.spark = folder.spark
        self.folder = folder
        self.name = name
        self.stages = folder / "_stages"
        self._declared = declared_schema
        self._guard = guard
        self._schemas = Journal(folder / "_schemas")
        self._rewrites = Journal(folder / "_rewrites")
        self._copies = folder / "_copies"

    @property
    def schema(self) -> StructType:
        schema_json = self._schemas.last()
        return StructType.fromJson(schema_json) if schema_json else self._declared

    def create(self) -> None:
        """Create an empty table with the declared schema if it does not exist."""
        if not self.was_created():
            self._schemas.append(self._declared.jsonValue())

    def was_created(self) -> bool:
        return bool(self._schemas.last_number())

    def comment_columns(self, comments: Mapping[str, str]) -> None:
        """Persist column comments in the table schema without touching data files."""
        self._schemas.append(with_column_comments(self.schema, comments).jsonValue())
        self._refresh()

    def register(self) -> None:
        """Register the table and its partitions in the catalog."""
        catalog.register_table(
            self.name,
            self.folder,
            self.schema,
            self.file_format,
            PARTITION_COLUMNS,
            self.format_options,
        )

    def months(self) -> list[Month]:
        """Return the months that contain a data file, in ascending order."""
        partitions = (
            Month(year.removeprefix("year="), month.removeprefix("month="))
            for year in self.folder.names()
            if year.startswith("year=")
            for month in (self.folder / year).names()
            if month.startswith("month=")
        )
        return sorted(month for month in partitions if self.any_file(month))

    def any_file(self, month: Month) -> Folder | None:
        """Return an arbitrary data file from the month's partition, or None if it is empty."""
        folder = self.folder / month.folder
        return next((folder / name for name in folder.names()), None)

    def read(self, months: Iterable[Month] | None = None) -> DataFrame:
        """Read the whole table, or only the given months without listing other partitions.

        Months in an incomplete rewrite are read from their new files, whether staged or already moved in.
        """
        months = None if months is None else sorted(set(months))
        if pending_rewrite := self._unfinished_rewrite():
            stale_months = set(pending_rewrite.expected).difference(
                pending_rewrite.cleared
            )
            return (
                self._scan(months)
                .filter(~in_months(stale_months))
                .union(pending_rewrite.copy.read(months))
            )
        return self._scan(months)

    def files(self) -> DataFrame:
        """List the data files with their sizes and partition values."""
        patterns = {"year": "^year=([0-9]+)/", "month": "/month=([0-9]+)/"}
        partition_exprs = {
            name: F.regexp_extract("object_key", pattern, 1)
            for name, pattern in patterns.items()
        }
        return list_files(self.folder).withColumns(partition_exprs)

    def append(self, rows: DataFrame, max_rows_per_file: int = 0) -> None:
        self._prepare_for(rows)
        self._writer(rows, max_rows_per_file).mode("append").save(self.folder.path)
        self._refresh()

    def append_once(self, rows: DataFrame, token: str) -> None:
        """Append ``rows`` at most once per idempotency ``token``, resuming an interrupted attempt.

        Files are staged and only moved into the table once all of them are written. The emptied
        staging folder is kept to record that the token was processed.
        """
        self._prepare_for(rows)
        staged = MonthlyTable(
            self.folder / "_appends" / hashlib.sha256(token.encode()).hexdigest(),
            rows.schema,
        )
        if not (staged.folder / _WRITE_MARKER_FILE).exists():
            self._writer(rows).mode("overwrite").option(
                "partitionOverwriteMode", "static"
            ).save(staged.folder.path)
            staged.folder.write_json(_WRITE_MARKER_FILE, {"token": token})
        self._move_in(staged)

    def settle_appends(self) -> None:
        """Recover interrupted appends: commit those that were fully staged and discard the rest."""
        self.finish_rewrite()
        appends_dir = self.folder / "_appends"
        statuses = [
            *appends_dir.matches("*/year=*/month=*/part-*"),
            *appends_dir.matches("*/_temporary"),
        ]
        for name in {
            status.getPath().toString().rpartition("/_appends/")[2].partition("/")[0]
            for status in statuses
        }:
            staged = MonthlyTable(appends_dir / name, self.schema)
            if (staged.folder / _WRITE_MARKER_FILE).exists():
                self._move_in(staged)
            else:
                self._empty(staged.folder)

    def replace(
        self, rows: DataFrame, months: Iterable[Month], max_rows_per_file: int = 0
    ) -> None:
        """Overwrite the ``months`` partitions with their matching ``rows``, leaving other partitions untouched.

        Spark commits the new files only after all of them are written, so ``rows`` may be read
        from this table.
        """
        if months := list(months):
            self._prepare_for(rows)
            self._overwrite(rows.filter(in_months(months)), months, max_rows_per_file)
            self._refresh()

    def take_in(self, staged: "MonthlyTable", replacing: Iterable[Month] = ()) -> None:
        """Move in the files of a staged table on the same file system, overwriting the months in ``replacing``.

        No data is read or rewritten. Each file is in one of the two tables at any time, and at most
        one partition is incomplete at a time.
        """
        self._prepare_for(staged.read([]))
        self._move_in(staged, set(replacing))

    def replace_all(self, rows: DataFrame) -> None:
        """Overwrite the table's data and schema with ``rows``, which must be derived from another source."""
        self.finish_rewrite()
        self._overwrite(rows, self.months())
        fields = [
            StructField(field.name, field.dataType)
            for field in rows.schema
            if field.name not in PARTITION_COLUMNS
        ]
        self._schemas.append(
            concat_schemas(StructType(fields), PARTITION_FIELDS).jsonValue()
        )
        self._refresh()

    def clear(self, months: Iterable[Month]) -> None:
        """Truncate the ``months`` partitions."""
        self.finish_rewrite()
        if non_empty_months := [month for month in months if self.any_file(month)]:
            self._overwrite_with_nothing(non_empty_months)
            self._refresh()

    def rewrite(
        self,
        rows: DataFrame,
        expected_counts: Mapping[Month, int],
        layout: Layout | Mapping[Month, Layout] = well_sized,
        max_concurrency: int = MAX_MONTHS_PER_BATCH,
    ) -> None:
        """Rewrite partitions so that a failure at any point cannot lose data.

        The new rows are written once to a staging copy and validated against ``expected_counts``, and the
        files are then moved in. The journal records the staging copy, so readers can use it and the next
        writer can complete the swap.

        ``layout`` is a single layout or one per month. Only ``well_sized`` keeps tasks small enough to sort
        by partition columns. With any other layout, each month is written by its own job, which avoids the sort.
        """
        if not expected_counts:
            return
        self._prepare_for(rows)
        scratch = Scratch(self.spark, self._copies)
        staged = MonthlyTable(scratch.folder, self.schema)
        with scratch.released_on_error():
            if layout is well_sized:
                staged.append(layout(rows.filter(in_months(expected_counts))))
            else:
                layouts = (
                    layout
                    if isinstance(layout, Mapping)
                    else dict.fromkeys(expected_counts, layout)
                )
                staged._append_apart(
                    rows,
                    {month: layouts[month] for month in expected_counts},
                    max_concurrency,
                )
            staged._require_counts(expected_counts)
        scratch.retain()
        state = _RewriteState(staged, expected_counts, cleared=[])
        self._rewrites.append(state.to_json())
        self._swap_in(state)
        scratch.release()

    def finish_rewrite(self) -> None:
        """Complete an interrupted rewrite, if any. Call this first in jobs that read the data they overwrite."""
        if self._guard:
            self._guard()
        if pending_rewrite := self._unfinished_rewrite():
            self._require_counts(pending_rewrite.expected)
            self._swap_in(pending_rewrite)
            log.warning(
                "finished a stopped rewrite of %s; %s is now empty",
                self.folder,
                pending_rewrite.copy.folder,
            )

    def leftover_copies(self) -> list["MonthlyTable"]:
        """Return the staging copies left by interrupted rewrites and the staged splits left by other jobs."""
        split_paths = {
            status.getPath().getParent().toString()
            for status in self.stages.matches("*/*/year=*")
        }
        folders = [self._copies / name for name in self._copies.names()] + [
            Folder(self.spark, path) for path in split_paths
        ]
        return [MonthlyTable(folder, self.schema) for folder in folders]

    def _unfinished_rewrite(self) -> _RewriteState | None:
        if entry := self._rewrites.last():
            expected_counts = {
                Month.parse(month): count for month, count in entry["rows"].items()
            }
            cleared_months = list(map(Month.parse, entry.get("cleared", ())))
            return _RewriteState(
                MonthlyTable(self._copies / entry["copy"], self.schema),
                expected_counts,
                cleared_months,
            )
        return None

    def _append_apart(
        self, rows: DataFrame, layouts: Mapping[Month, Layout], max_concurrency: int
    ) -> None:
        """Append months concurrently, staging each one because concurrent Spark writers cannot share a folder."""

        def append_sequentially(months: list[Month]) -> None:
            for month in months:
                self.append_once(
                    layouts[month](filter_to_month(rows, month)), str(month)
                )

        months = sorted(layouts)
        num_workers = min(len(layouts), max(1, max_concurrency))
        run_concurrently(
            self.spark,
            *(
                partial(append_sequentially, months[i::num_workers])
                for i in range(num_workers)
            ),
        )

    def _swap_in(self, state: _RewriteState) -> None:
        """Swap in the staged files, journaling each month as cleared first so that a retry never deletes new files."""
        for month in sorted(state.expected):
            if month not in state.cleared:
                self._overwrite_with_nothing([month])
                state.cleared.append(month)
                self._rewrites.append(state.to_json())
            self._move_month(state.copy, month)
        self._require_counts(state.expected)
        self._rewrites.append({})
        self._refresh()

    def _require_counts(self, expected_counts: Mapping[Month, int]) -> None:
        actual_counts = count_rows_by_month(self.read(expected_counts))
        for month, count in expected_counts.items():
            if actual_counts.get(month, 0) != count:
                raise RuntimeError(
                    f"{self.folder} holds {actual_counts.get(month, 0)} rows for {month} instead of {count}"
                )

    def _scan(self, months: list[Month] | None) -> DataFrame:
        folders = (
            [self.folder]
            if months is None
            else [self.folder / month.folder for month in months]
        )
        paths = [folder.path for folder in folders if folder.exists()]
        if not paths:
            return create_empty_df(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema)
            .option("basePath", self.folder.path)
            .parquet(*paths)
        )

    def _writer(self, rows: DataFrame, max_rows_per_file: int = 0) -> DataFrameWriter:
        writer = (
            rows.write.format(self.file_format)
            .options(**self.format_options)
            .partitionBy(*PARTITION_COLUMNS)
        )
        return (
            writer.option("maxRecordsPerFile", max_rows_per_file)
            if max_rows_per_file
            else writer
        )

    def _overwrite(
        self, rows: DataFrame, months: Iterable[Month], max_rows_per_file: int = 0
    ) -> None:
        """Run a dynamic partition overwrite, then truncate the months it skipped because they received no rows."""
        old_files = {month: self.any_file(month) for month in months}
        writer = self._writer(rows, max_rows_per_file).mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").save(self.folder.path)
        self._overwrite_with_nothing(
            month
            for month, old_file in old_files.items()
            if old_file and old_file.exists()
        )

    def _overwrite_with_nothing(self, months: Iterable[Month]) -> None:
        for month in months:
            self._empty(self.folder / month.folder)

    def _empty(self, folder: Folder) -> None:
        writer = self._writer(create_empty_df(self.spark, self._declared)).mode(
            "overwrite"
        )
        writer.option("partitionOverwriteMode", "static").save(folder.path)

    def _move_in(
        self, staged: "MonthlyTable", replacing: Collection[Month] = ()
    ) -> None:
        for month in sorted({*staged.months(), *replacing}):
            if month in replacing and self.any_file(month):
                self._overwrite_with_nothing([month])
            self._move_month(staged, month)
        self._refresh()

    def _move_month(self, staged: "MonthlyTable", month: Month) -> None:
        """Move a staged partition into the table, with a single folder rename if the partition is new."""
        source = staged.folder / month.folder
        target = self.folder / month.folder
        if target.exists():
            source.move_files(source.names(), target)
        elif staged.any_file(month):
            year_dir, month_dir = month.folder.split("/")
            (staged.folder / year_dir).move(month_dir, self.folder / year_dir)

    def _prepare_for(self, rows: DataFrame) -> None:
        """Complete any interrupted rewrite, which would later undo this write, and add new columns to the schema."""
        self.finish_rewrite()
        schema = self.schema
        existing_types = {
            field.name.lower(): field.dataType.simpleString() for field in schema
        }
        new_fields = []
        for field in rows.schema:
            if field.name.lower() not in existing_types:
                new_fields.append(StructField(field.name, field.dataType))
            elif existing_types[field.name.lower()] != field.dataType.simpleString():
                raise TypeError(
                    f"{field.name} is {existing_types[field.name.lower()]} in {self.folder}, not {field.dataType}"
                )
        if new_fields:
            data_fields = [
                field for field in schema if field.name not in PARTITION_COLUMNS
            ]
            self._schemas.append(
                concat_schemas(
                    StructType(data_fields + new_fields), PARTITION_FIELDS
                ).jsonValue()
            )

    def _refresh(self) -> None:
        if catalog.is_registered(self.name, self.folder):
            self.register()
