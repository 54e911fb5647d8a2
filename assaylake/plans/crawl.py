"""Crawlers that discover the schemas and partitions of landed or stored data and register them in the catalog."""

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from assaylake.concurrency import run_concurrently
from assaylake.functions.csv_text import WIDENING_TYPES
from assaylake.functions.months import Month
from assaylake.operators import csv_lines, inventory, quality
from assaylake.operators.csv_lines import FIELD_TYPES, MALFORMED
from assaylake.plans.maintenance import RELEASED_FROM
from assaylake.schemas import (
    CRAWLED_COLUMNS,
    EVENT_FIELDS,
    PARTITION_COLUMNS,
    QUARANTINE,
    TEXT,
)
from assaylake.sources import catalog, chunks
from assaylake.sources.chunks import PartitionListing
from assaylake.sources.frames import create_local_df
from assaylake.sources.lake import Lake
from assaylake.sources.lines import ChunkLines, read_lines
from assaylake.sources.monthly import MonthlyTable, well_sized
from assaylake.sources.scratch import Scratch, materialize
from assaylake.sources.stage import SPLIT_COLUMN, StagingArea
from assaylake.sources.storage import Journal

# Exceeding this limit usually means that chunks have no header row, so data values are being read as column names.
MAX_COLUMNS = 5_000

_RESERVED_COLUMNS = (
    *QUARANTINE.names,
    *quality.RULE_LIST_COLUMNS,
    "extras",
    RELEASED_FROM,
    MALFORMED,
    FIELD_TYPES,
    SPLIT_COLUMN,
)


def crawl_bronze(
    lake: Lake,
    line_break: str | None = None,
    months: Iterable[Month] | None = None,
    max_columns: int = MAX_COLUMNS,
) -> DataFrame:
    """Incrementally refresh the registered ``crawled_events`` table from the given months' chunks, or from all.

    A CSV table resolves columns by position, which would misalign values when headers differ. Well-formed
    lines are therefore stored as Parquet and resolved by name; malformed lines are stored in Quarantine.
    Event columns keep their declared types regardless of the values, and extra columns are strings.
    A single listing detects new and changed months, whose lines are decompressed and written once.
    If a month has only gained chunks, only the new chunks are read. Raises if new header names would
    exceed ``max_columns``. Returns each month's columns with their inferred types.
    """
    deliveries = lake.bronze.deliveries(months)
    crawl_deliveries(lake, deliveries, line_break, max_columns)
    return lake.crawled_columns.read(deliveries).select(
        *PARTITION_COLUMNS, "column_name", "data_type", "files", "filled"
    )


def crawl_deliveries(
    lake: Lake,
    deliveries: Mapping[Month, PartitionListing],
    line_break: str | None = None,
    max_columns: int = MAX_COLUMNS,
) -> None:
    """Run the crawl of ``crawl_bronze`` for months whose files have already been listed."""
    chunks.validate_chunk_files(deliveries)
    journal = _journal(lake)
    state = {"columns": {}, "listings": {}, "lines": {}, "newest": {}} | (
        journal.last() or {}
    )

    def fingerprint(delivery: PartitionListing) -> str:
        return f"{line_break!r} {delivery.checksum}"

    def filter_crawled(
        listings: Mapping[Month, PartitionListing],
    ) -> dict[Month, PartitionListing]:
        return {
            month: listing
            for month, listing in listings.items()
            if fingerprint(listing) == state["listings"].get(str(month))
        }

    changed_months = sorted(deliveries.keys() - filter_crawled(deliveries))
    watermarks = {
        month: state["newest"][str(month)]
        for month in changed_months
        if state["newest"].get(str(month)) is not None
    }
    already_crawled = filter_crawled(lake.bronze.deliveries_until(watermarks))
    for batch in chunks.group_months_by_size(
        {month: deliveries[month] for month in changed_months}
    ):
        append_months = {
            month: already_crawled[month] for month in batch if month in already_crawled
        }
        read_passes = read_lines(lake, batch, line_break, without=append_months)
        header_stats = _HeaderStats(read_passes)
        state["columns"] = _add_new_columns(
            state["columns"], header_stats.in_order(), max_columns
        )
        # Checkpoint before writing: after a failure, the column mapping is preserved and these months are fully re-read.
        state["listings"] |= dict.fromkeys(map(str, batch))
        journal.append(state)
        line_counts = _write_crawl_output(
            lake,
            read_passes,
            header_stats,
            state["columns"],
            list(batch),
            list(append_months),
        )
        for month, delivery in batch.items():
            key = str(month)
            state["listings"][key] = fingerprint(delivery)
            state["lines"][key] = line_counts.get(month, 0) + (
                state["lines"][key] if month in append_months else 0
            )
            # The quality job clears the malformed lines of a landed month, so it cannot be crawled incrementally.
            state["newest"][key] = delivery.newest if delivery.is_uploaded else None
        journal.append(state)
    if not catalog.is_registered(lake.crawled_events.name, lake.crawled_events.folder):
        lake.create_databases("bronze")
        lake.crawled_events.register()


def column_names(lake: Lake) -> dict[str, str]:
    """Return the mapping from every header name crawled so far to its table column name."""
    return (_journal(lake).last() or {}).get("columns", {})


def get_line_counts(lake: Lake) -> dict[Month, int]:
    """Return each month's line count, excluding headers, as of its last crawl."""
    return {
        Month.parse(month): count
        for month, count in (_journal(lake).last() or {}).get("lines", {}).items()
    }


def _journal(lake: Lake) -> Journal:
    return Journal(lake.crawled_events.folder / "_crawls")


class _HeaderStats:
    """The file count and lowest column position for each month and header name."""

    def __init__(self, read_passes: Iterable[ChunkLines]):
        self._files, self._places = Counter(), {}
        headers = reduce(
            DataFrame.union, (lines.headers for lines in read_passes)
        ).groupBy("delivered", "names")
        for delivery_month, names, file_count in headers.agg(
            F.expr("count_if(lines_before = 0)")
        ).collect():
            for name in set(names or ()):
                key = (Month.parse(delivery_month), name)
                position = names.index(name)
                self._files[key] += file_count
                self._places[key] = min(position, self._places.get(key, position))

    def in_order(self) -> list[str]:
        return list(
            dict.fromkeys(
                name
                for _, name in sorted(
                    (position, key[1]) for key, position in self._places.items()
                )
            )
        )

    def described(
        self, column_mapping: Mapping[str, str], profiles: Mapping[Month, Row]
    ) -> Iterator[tuple]:
        """Yield the rows of ``crawled_columns``. A column with no values defaults to the string type."""
        for (month, name), file_count in self._files.items():
            non_null_count = (
                profiles[month].filled[column_mapping[name]] if month in profiles else 0
            )
            data_type = WIDENING_TYPES[
                profiles[month].fits[column_mapping[name]] if non_null_count else -1
            ]
            yield name, data_type, file_count, non_null_count, self._places[
                month, name
            ], month.year, month.month


def _add_new_columns(
    column_mapping: Mapping[str, str], header_names: Iterable[str], max_columns: int
) -> dict[str, str]:
    column_mapping = dict(column_mapping)
    for name in (name for name in header_names if name not in column_mapping):
        if len(column_mapping) >= max_columns:
            raise ValueError(
                f"the chunks name more than {max_columns} columns; do they all start with a header?"
            )
        column_mapping[name] = (
            name
            if name in EVENT_FIELDS.names
            else _make_unique_column_name(
                name, [*column_mapping.values(), *_RESERVED_COLUMNS]
            )
        )
    return column_mapping


def _write_crawl_output(
    lake: Lake,
    read_passes: list[ChunkLines],
    header_stats: _HeaderStats,
    column_mapping: Mapping[str, str],
    months: list[Month],
    append_months: list[Month],
) -> dict[Month, int]:
    """Write the months' parsed rows, malformed lines and column metadata. Returns the lines read per month.

    Months in ``append_months`` are appended to; all other months are overwritten.
    """
    event_columns = {field.name: (field.name, field.dataType) for field in EVENT_FIELDS}
    extra_columns = {
        column: (name, TEXT)
        for name, column in column_mapping.items()
        if column not in event_columns
    }
    conformed_dfs = [
        csv_lines.conform_lines(*lines, event_columns | extra_columns)
        for lines in read_passes
    ]
    with Scratch(lake.spark, lake.crawled_events.stages) as scratch:
        stage = StagingArea(scratch.folder, conformed_dfs[0].schema)
        for df in conformed_dfs:
            stage.add(df, df[MALFORMED].isNull())
        rejected_df = stage.rejected.read()
        malformed_df = rejected_df.select(f"{MALFORMED}.*", *PARTITION_COLUMNS)
        if append_months:
            # Deduplicate, because another reader of the new chunks may have stored their malformed lines already.
            malformed_df = malformed_df.unionByName(
                lake.malformed_lines.read(append_months)
            ).distinct()
        profiles, _ = run_concurrently(
            lake.spark,
            csv_lines.profile_columns(stage.accepted.read().union(rejected_df)).collect,
            lambda: lake.malformed_lines.replace(well_sized(malformed_df), months),
        )
        profiles = {Month(row.year, row.month): row for row in profiles}
        stage.require_all(row.lines for row in profiles.values())
        staged_events = MonthlyTable(
            stage.accepted.folder, rejected_df.drop(MALFORMED, FIELD_TYPES).schema
        )
        column_stats_df = create_local_df(
            lake.spark,
            header_stats.described(column_mapping, profiles),
            CRAWLED_COLUMNS,
        )
        if append_months:
            column_stats_df = csv_lines.merge_columns(
                column_stats_df.unionByName(lake.crawled_columns.read(append_months))
            )
        run_concurrently(
            lake.spark,
            lambda: lake.crawled_events.take_in(
                staged_events, replacing=set(months).difference(append_months)
            ),
            lambda: lake.crawled_columns.replace(column_stats_df.coalesce(1), months),
        )
    return {month: row.lines for month, row in profiles.items()}


def _make_unique_column_name(header_name: str, existing_names: Iterable[str]) -> str:
    """Return a unique, catalog-safe name. Catalogs are case-insensitive, so ``Brand`` becomes ``brand_2`` if ``brand`` exists."""
    base_name = re.sub(r"[^a-z0-9_]", "_", header_name.lower()) or "unnamed"
    existing_names = set(existing_names)
    name = base_name
    suffix = 1
    while name in existing_names:
        suffix += 1
        name = f"{base_name}_{suffix}"
    return name


def crawl_listing(lake: Lake, objects: DataFrame) -> DataFrame:
    """Register the partitions in a storage listing as the table ``partitions``, and summarise each table."""
    folders = materialize(inventory.table_folders(objects))
    partitions = folders.filter("year IS NOT NULL")
    location = lake.root / "inventory" / "partitions"
    partitions.write.mode("overwrite").parquet(location.path)
    lake.create_databases("inventory")
    catalog.register_table(
        lake.catalog_name("inventory", "partitions"), location, partitions.schema
    )
    return inventory.summarise_tables(folders)
