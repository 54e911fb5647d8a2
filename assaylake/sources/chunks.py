"""Bronze layer: raw events stored as size-bounded gzip CSV chunks in ``year=/month=`` partitions."""

import re
from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from assaylake.concurrency import run_concurrently
from assaylake.functions.columns import quoted
from assaylake.functions.months import (
    Month,
    in_months,
    in_months_sql,
    collect_months,
    lookup_by_month,
)
from assaylake.schemas import PARTITION_FIELDS, PARTITION_COLUMNS, TEXT, concat_schemas
from assaylake.sources import catalog
from assaylake.sources.files import list_files
from assaylake.sources.frames import create_empty_df
from assaylake.sources.monthly import MonthlyTable
from assaylake.sources.storage import Folder, Journal

# Gzip files are not splittable, so the chunk size determines read parallelism.
CHUNK_ROWS = 3_000_000

# Maximum compressed bytes per batch of months, which limits the work lost when a job is interrupted.
GROUP_BYTES = 16 * 2**30

# Spark includes the same UUID in the name of every file produced by a single write.
_WRITE_ID_PATTERN = re.compile(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}")


@dataclass(frozen=True)
class PartitionListing:
    """Summary of the files in one monthly Bronze partition at listing time.

    ``checksum`` covers the file names, sizes and modification times. ``newest`` is the latest modification
    time in epoch milliseconds. ``is_uploaded`` is true if any file was not written by ``land``, and
    ``stray`` names a file that would not be read as a chunk, if there is one.
    """

    checksum: str
    files: int
    size_bytes: int
    newest: int
    is_uploaded: bool
    stray: str | None


def group_months_by_size(
    listings: Mapping[Month, PartitionListing],
) -> list[dict[Month, PartitionListing]]:
    """Group months, in order, into batches of at most ``GROUP_BYTES``. A larger month gets its own batch."""
    groups, group_bytes = [], 0
    for month, listing in listings.items():
        if not groups or group_bytes + listing.size_bytes > GROUP_BYTES:
            groups.append({})
            group_bytes = 0
        groups[-1][month] = listing
        group_bytes += listing.size_bytes
    return groups


def split_months_by_origin(
    listings: Mapping[Month, PartitionListing],
) -> tuple[list[Month], list[Month]]:
    """Return the months written by ``land`` and the externally uploaded months as two lists."""
    uploaded_months = [
        month for month, listing in listings.items() if listing.is_uploaded
    ]
    return [
        month for month in listings if month not in uploaded_months
    ], uploaded_months


def validate_chunk_files(listings: Mapping[Month, PartitionListing]) -> None:
    for month, listing in listings.items():
        if listing.stray:
            raise ValueError(
                f"{listing.stray} in {month} is no gzip CSV chunk, and its rows would be lost"
            )


class ChunkTable(MonthlyTable):
    """A table of CSV chunks that round-trips every value except empty strings.

    CSV cannot distinguish an empty string from null, so both are read as null. Reads fail on a
    malformed record. Jobs therefore read externally uploaded months from ``crawled``, which holds
    their well-formed lines; see ``assaylake.plans.crawl``.
    """

    file_format = "csv"
    format_options = {
        "compression": "gzip",
        "header": "true",
        "enforceSchema": "false",
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "multiLine": "true",
        "lineSep": "\n",
        "mode": "FAILFAST",
        "columnPruning": "false",
        "emptyValue": "",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }

    def __init__(
        self,
        folder: Folder,
        declared_schema: StructType,
        name: str,
        crawled_table: MonthlyTable,
    ):
        super().__init__(folder, declared_schema, name)
        self.crawled = crawled_table
        self._landings = Journal(folder / "_landings")

    def land(
        self,
        rows: DataFrame,
        months: Iterable[Month] | None = None,
        chunk_rows: int = CHUNK_ROWS,
    ) -> None:
        """Overwrite the partitions for the given months, or for every month in ``rows`` by default.

        Bronze cannot be rebuilt, so requesting a month with no rows raises instead of truncating its partition.
        """
        if chunk_rows < 1:
            raise ValueError("a chunk must hold at least one row")
        if months is not None:
            months = set(months)
            if empty_months := sorted(
                months - set(collect_months(rows.filter(in_months(months))))
            ):
                raise ValueError(
                    f"there are no rows to land for {', '.join(map(str, empty_months))}"
                )
            rows = rows.filter(in_months(months))
        self._prepare_for(rows)
        old_files = {month: self.any_file(month) for month in self.months()}
        self._overwrite(rows, [], chunk_rows)
        landed_months = [
            month
            for month in self.months()
            if month not in old_files or not old_files[month].exists()
        ]
        header = rows.drop(*PARTITION_COLUMNS).columns
        landings = self._landings.last() or {}
        for month in landed_months:
            landings[str(month)] = {
                "write_id": _WRITE_ID_PATTERN.search(self.any_file(month).name)[0],
                "header": header,
            }
        self._landings.append(landings)
        self._refresh()

    def rewrite(self, rows: DataFrame, expected: Mapping[Month, int], *_, **__) -> None:
        raise TypeError(
            "Bronze stays as it was delivered; land a month again to replace it"
        )

    def deliveries(
        self, months: Iterable[Month] | None = None
    ) -> dict[Month, PartitionListing]:
        """List the given months (default: all) in ascending order, using one Spark job and opening no files."""
        return self._sum_up(
            list_files(
                self.folder,
                None if months is None else {month.folder for month in months},
            )
        )

    def deliveries_until(
        self, newest: Mapping[Month, int]
    ) -> dict[Month, PartitionListing]:
        """Like ``deliveries``, but exclude files modified after each month's cutoff in ``newest``.

        If the result matches an earlier listing, files have only been added since. This check needs no stored manifest.
        """
        if not newest:
            return {}
        files = list_files(self.folder, [month.folder for month in newest])
        cutoff = lookup_by_month(newest, F.substring_index("object_key", "/", 2))
        return self._sum_up(files.filter(F.unix_millis("modified_at") <= cutoff))

    def require_unchanged(self, listings: Mapping[Month, PartitionListing]) -> None:
        """Raise if any listed file has been modified or deleted. Newer files are allowed."""
        current = self.deliveries_until(
            {month: listing.newest for month, listing in listings.items()}
        )
        if changed := [
            str(month)
            for month, listing in listings.items()
            if current.get(month) != listing
        ]:
            raise RuntimeError(
                f"the chunks of {', '.join(changed)} changed after they were listed; run the job again"
            )

    def _sum_up(self, files: DataFrame) -> dict[Month, PartitionListing]:
        pattern = r"^year=([0-9]{4})/month=([0-9]{2})/(?s)(.*)"
        files = files.withColumns(
            {
                name: F.regexp_extract("object_key", pattern, idx)
                for idx, name in enumerate([*PARTITION_COLUMNS, "name"], 1)
            }
        ).withColumn(
            "write_id",
            F.regexp_extract("name", f"^part-[^/]*({_WRITE_ID_PATTERN.pattern})", 1),
        )
        summary_df = (
            files.filter("name <> ''")
            .groupBy(*PARTITION_COLUMNS)
            .agg(
                F.expr(
                    "hex(bit_xor(xxhash64(name, size_bytes, modified_at))) AS checksum"
                ),
                F.expr("count(*) AS files"),
                F.expr("sum(size_bytes) AS size_bytes"),
                F.expr("unix_millis(max(modified_at)) AS newest"),
                F.expr(
                    "if(min(write_id) = max(write_id), min(write_id), '') AS write_id"
                ),
                F.expr(
                    r"min(if(name RLIKE r'^[^/]*\.csv\.gz\z', NULL, name)) AS stray"
                ),
            )
        )
        landings = self._landings.last() or {}
        listings = {}
        for row in sorted(summary_df.collect()):
            month = Month(row.year, row.month)
            is_uploaded = row.write_id != landings.get(str(month), {}).get("write_id")
            listings[month] = PartitionListing(
                row.checksum,
                row.files,
                row.size_bytes,
                row.newest,
                is_uploaded,
                row.stray,
            )
        return listings

    def read_deliveries(self, listings: Mapping[Month, PartitionListing]) -> DataFrame:
        """Read landed months directly from their chunks and uploaded months from the crawled table."""
        landed_months, uploaded_months = split_months_by_origin(listings)
        df = self._scan_chunks(landed_months, [])
        return (
            df.unionByName(self.crawled.read(uploaded_months), allowMissingColumns=True)
            if uploaded_months
            else df
        )

    def register(self) -> None:
        """Register all months under one catalog name, with nulls for columns missing from a month.

        CSV tables resolve columns by position, so when headers differ this registers a view over one
        table per header plus the crawled table. The view shows uploaded months as of their last crawl.
        """
        schema, (landed_months, uploaded_months) = self.schema, split_months_by_origin(
            self.deliveries()
        )
        months_by_header = self._by_header(landed_months, landed=True)
        if not uploaded_months and set(months_by_header) <= {
            tuple(schema.names[: -len(PARTITION_FIELDS)])
        }:
            catalog.drop_view(self.spark, self.name)
            super().register()
            return
        self.crawled.register()
        tables = [(self.crawled.name, self.crawled.schema, uploaded_months)]
        for index, (header, table_months) in enumerate(
            months_by_header.items(), start=1
        ):
            name, columns = f"{self.name}_layout_{index}", self._columns_of(header)
            catalog.drop_table(name, self.folder)
            catalog.register_table(
                name,
                self.folder,
                columns,
                self.file_format,
                PARTITION_COLUMNS,
                self.format_options,
            )
            tables.append((name, columns, table_months))
        aliases = {
            field.name.lower(): field.name
            for _, columns, _ in tables
            for field in columns[: -len(PARTITION_FIELDS)]
        }

        def build_select(
            name: str, columns: StructType, table_months: list[Month]
        ) -> str:
            available = {column.lower() for column in columns.names}
            exprs = [
                f"{quoted(key) if key in available else 'NULL'} AS {quoted(alias)}"
                for key, alias in aliases.items()
            ]
            return f"SELECT {', '.join(exprs)}, year, month FROM {name} WHERE {in_months_sql(table_months)}"

        catalog.drop_table(self.name, self.folder)
        catalog.register_view(
            self.spark,
            self.name,
            " UNION ALL ".join(build_select(*table) for table in tables),
        )

    def _refresh(self) -> None:
        is_view = catalog.is_view(self.spark, self.name)
        if catalog.is_registered(
            *(
                (self.crawled.name, self.crawled.folder)
                if is_view
                else (self.name, self.folder)
            )
        ):
            self.register()

    def _scan(self, months: list[Month] | None) -> DataFrame:
        return self._scan_chunks(*split_months_by_origin(self.deliveries(months)))

    def _scan_chunks(
        self, landed_months: list[Month], uploaded_months: list[Month]
    ) -> DataFrame:
        """Read chunks using the declared column types, treating undeclared columns as strings.

        Spark resolves CSV columns by position, so each month is read with a schema built from its own
        header. A chunk whose header differs from its month's raises instead of misaligning values.
        Only landed chunks may contain multiline fields; in uploaded chunks these count as unclosed quotes.
        """
        dfs = [create_empty_df(self.spark, self.schema)]
        for is_landed, months in ((True, landed_months), (False, uploaded_months)):
            options = self.format_options | {
                "basePath": self.folder.path,
                "multiLine": is_landed,
            }
            for header, header_months in self._by_header(months, is_landed).items():
                reader = self.spark.read.options(**options).schema(
                    self._columns_of(header)
                )
                dfs.append(
                    reader.csv(
                        [(self.folder / month.folder).path for month in header_months]
                    )
                )
        return reduce(
            lambda rows, df: rows.unionByName(df, allowMissingColumns=True), dfs
        )

    def _by_header(
        self, months: list[Month], landed: bool
    ) -> dict[tuple[str, ...], list[Month]]:
        """Group months by header, taken from the journal for landed months and from a sample chunk for uploaded ones."""
        sample_chunks = {
            month: chunk for month in months if (chunk := self.any_file(month))
        }
        if landed:
            landings = self._landings.last()
            headers = [tuple(landings[str(month)]["header"]) for month in sample_chunks]
        else:
            headers = run_concurrently(
                self.spark,
                *(partial(self._header, chunk) for chunk in sample_chunks.values()),
            )
        months_by_header = defaultdict(list)
        for month, header in zip(sample_chunks, headers):
            months_by_header[header].append(month)
        return months_by_header

    def _columns_of(self, header: tuple[str, ...]) -> StructType:
        types = {field.name: field.dataType for field in self.schema}
        return concat_schemas(
            StructType([StructField(name, types.get(name, TEXT)) for name in header]),
            PARTITION_FIELDS,
        )

    def _header(self, chunk: Folder) -> tuple[str, ...]:
        return tuple(
            self.spark.read.options(**self.format_options).csv(chunk.path).columns
        )
