"""Read uploaded gzip CSV chunks as numbered lines and extract each file's header.

Each file is read in full by a single task, so a line's position in its task gives its line number. A window
function would give the same result, but would shuffle and sort all of Bronze. Lines are processed in the JVM.
"""

import hashlib
import math
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession, Window
from pyspark.sql import functions as F

from assaylake.concurrency import parallel_for_each
from assaylake.functions.csv_text import split_fields_sql
from assaylake.functions.months import Month, lookup_by_month
from assaylake.operators.hot_keys import add_running_total
from assaylake.schemas import (
    BIGINT,
    PARTITION_FIELDS,
    PARTITION_COLUMNS,
    TEXT,
    concat_schemas,
    build_schema,
)
from assaylake.sources.chunks import PartitionListing
from assaylake.sources.files import (
    read_file_stream,
    has_one_task_per_file,
    with_a_task_per_file,
)
from assaylake.sources.frames import create_local_df
from assaylake.sources.lake import BRONZE_EVENTS, Lake
from assaylake.sources.scratch import Scratch, materialize
from assaylake.sources.storage import Folder

# Maximum number of files whose headers are broadcast at once (about 20 MB). Larger inputs take multiple passes.
FILES_PER_PASS = 50_000

# A gzip file is written and read by a single task, so archived files with more lines than this are restored in parts.
LINES_PER_PART = 500_000

_TEXT_FILE_SCHEMA = concat_schemas(build_schema(value=TEXT), PARTITION_FIELDS)
_FIRST_LINE_SCHEMA = build_schema(chunk=TEXT, delivered=TEXT, header=TEXT)
_CHUNK_PATH_PATTERN = re.compile(
    rf"{BRONZE_EVENTS}/year=[0-9]{{4}}/month=[0-9]{{2}}/[^/]*\.csv\.gz"
)
_LINES_PER_SLOT = 100_000
# The lower 33 bits of ``monotonically_increasing_id`` hold the row index within the task.
_IDS_PER_TASK = 2**33
# Spark skips files whose names start with "_" or ".", so such a chunk is restored under this prefix.
_ESCAPE_PREFIX = "escaped~"
# Later parts of ``a.csv.gz`` are named ``continued~<n>~a.csv.gz``. Each repeats the header and skips the first n data lines.
_CONTINUATION_PREFIX = "continued~"
_BYTE_ORDER_MARK = "\ufeff"


class ChunkLines(NamedTuple):
    """The lines and headers of a set of chunks, as two DataFrames with the join key ``chunk``.

    ``rows`` has each line's ``line_no``, ``line_text`` and partition columns. ``headers`` has each file's
    ``file_path``, delivery month (``delivered``), raw ``header`` and parsed column ``names``.
    Parts of a split file share its ``file_path``, and ``lines_before`` counts the data lines in earlier parts.
    """

    rows: DataFrame
    headers: DataFrame


def read_lines(
    lake: Lake,
    listings: Mapping[Month, PartitionListing],
    line_break: str | None = None,
    without: Mapping[Month, PartitionListing] | None = None,
) -> list[ChunkLines]:
    """Read the listed files as lines, in passes over a bounded number of files. Only headers are held in memory.

    ``without`` holds earlier listings for some months, whose files are skipped without being opened. Files
    added after the listing are also skipped, while a file replaced or deleted since raises an error. Unless
    ``line_break`` is given, LF, CR and CRLF are all treated as line separators.
    """
    if not listings:
        return []
    without, spark, folder = (
        without or {},
        with_a_task_per_file(lake.spark),
        lake.bronze.folder,
    )
    reader = spark.read.schema(_TEXT_FILE_SCHEMA).options(
        basePath=folder.path, **_text_read_options(line_break)
    )
    raw_df = reader.text([(folder / month.folder).path for month in listings])
    text = _with_chunk_path(
        raw_df.filter(_listed_files_filter(listings) & ~_listed_files_filter(without))
    )
    num_unread = sum(listing.files for listing in listings.values()) - sum(
        skipped.files for skipped in without.values()
    )
    num_passes = math.ceil(num_unread / FILES_PER_PASS)
    passes = []
    for i in range(num_passes):
        df, first_lines = _number_lines(
            text.filter(f"pmod(xxhash64(chunk), {num_passes}) = {i}")
            if num_passes > 1
            else text
        )
        headers_df = _build_headers_df(spark, first_lines)
        passes.append(
            ChunkLines(df, materialize(headers_df) if num_passes > 1 else headers_df)
        )
        num_unread -= len(first_lines)
    # A file count mismatch means either empty files or a concurrent modification. Only a new listing can tell which.
    if num_unread:
        lake.bronze.require_unchanged(listings)
    return passes


def _listed_files_filter(listings: Mapping[Month, PartitionListing]) -> Column:
    """Build a predicate on file path and modification time only, so Spark can prune files without opening them."""
    if not listings:
        return F.lit(False)
    partition_path = F.substring_index(
        F.substring_index("_metadata.file_path", "/", -3), "/", 2
    )
    cutoff = lookup_by_month(
        {month: listing.newest for month, listing in listings.items()}, partition_path
    )
    return (F.unix_millis("_metadata.file_modification_time") <= cutoff).eqNullSafe(
        True
    )


def read_text_stream(
    lake: Lake, files_per_batch: int, line_break: str | None = None
) -> DataFrame:
    """Stream each Bronze chunk once as text. Each micro-batch fits in one ``extract_lines_and_headers`` pass."""
    source_folder = Folder(with_a_task_per_file(lake.spark), lake.bronze.folder.path)
    max_files = min(files_per_batch, FILES_PER_PASS)
    return _with_chunk_path(
        read_file_stream(
            source_folder,
            _TEXT_FILE_SCHEMA,
            max_files,
            "text",
            **_text_read_options(line_break),
        )
    )


def extract_lines_and_headers(text: DataFrame) -> ChunkLines:
    """Number the lines of each chunk and collect its first line as the header."""
    df, first_lines = _number_lines(text)
    return ChunkLines(df, _build_headers_df(text.sparkSession, first_lines))


def _build_headers_df(spark: SparkSession, first_lines: list[Sequence]) -> DataFrame:
    stored_name_sql = "url_decode(replace(substring_index(chunk, '/', -1), '+', '%2B'))"
    prefix_pattern = (
        f"'^(?:{_CONTINUATION_PREFIX}([0-9]{{1,18}})~)?(?:{_ESCAPE_PREFIX})?'"
    )
    original_name_sql = f"regexp_replace({stored_name_sql}, {prefix_pattern}, '')"
    return create_local_df(spark, first_lines, _FIRST_LINE_SCHEMA).selectExpr(
        "*",
        f"concat('{BRONZE_EVENTS}/year=', replace(delivered, '-', '/month='), '/', {original_name_sql}) AS file_path",
        f"bigint('0' || regexp_extract({stored_name_sql}, {prefix_pattern}, 1)) AS lines_before",
        f"{split_fields_sql('header')} AS names",
    )


def _number_lines(text: DataFrame) -> tuple[DataFrame, list[Sequence]]:
    return (
        _number_lines_with_limit(text)
        if has_one_task_per_file(text.sparkSession)
        else _number_lines_with_full_scan(text)
    )


def _number_lines_with_limit(text: DataFrame) -> tuple[DataFrame, list[Sequence]]:
    """Number lines and collect headers with a per-task limit, so only the start of each file is decompressed."""
    df = text.withColumn("line_no", F.monotonically_increasing_id() % _IDS_PER_TASK + 1)
    observation = Observation()
    first_lines_sql = "collect_set(if(line_no = 1, struct(chunk, year || '-' || month, line_text), NULL)) AS found"
    # Add an all-null row so Spark does not optimize away the observation when the scan is empty.
    padded_df = df.unionByName(
        text.sparkSession.range(1, numPartitions=1).select(), allowMissingColumns=True
    )
    padded_df.observe(observation, F.expr(first_lines_sql)).limit(1).write.format(
        "noop"
    ).mode("append").save()
    return df, observation.get["found"]


def _number_lines_with_full_scan(text: DataFrame) -> tuple[DataFrame, list[Sequence]]:
    """Produce the same result when files share a task, using a full scan to find each file's first row."""
    df = text.withColumn("row_id", F.monotonically_increasing_id())
    delivery_month = F.expr("collect_set(year || '-' || month)[0]")
    first_rows = (
        df.groupBy("chunk")
        .agg(delivery_month, F.min_by("line_text", "row_id"), F.min("row_id"))
        .collect()
    )
    offsets_df = create_local_df(
        text.sparkSession,
        [(row[0], row[3]) for row in first_rows],
        build_schema(chunk=TEXT, first_id=BIGINT),
    )
    df = df.join(F.broadcast(offsets_df), "chunk").selectExpr(
        *text.columns, "row_id - first_id + 1 AS line_no"
    )
    return df, [row[:3] for row in first_rows]


def _text_read_options(line_break: str | None) -> dict[str, str]:
    return {
        "pathGlobFilter": "*.csv.gz",
        **({"lineSep": line_break} if line_break else {}),
    }


def _with_chunk_path(text: DataFrame) -> DataFrame:
    return text.selectExpr(
        "_metadata.file_path AS chunk", "value AS line_text", *PARTITION_COLUMNS
    )


@dataclass(frozen=True)
class UnpackedChunk:
    """A file or file part restored from an archive and staged for moving into Bronze."""

    file_path: str
    lines_before: int
    holder: Folder
    numbered_from_one: bool

    @property
    def month(self) -> Month:
        return Month(
            *re.search(r"/year=([0-9]+)/month=([0-9]+)/", self.file_path).groups()
        )

    @property
    def stored_name(self) -> str:
        name = self.file_path.rpartition("/")[2]
        escaped_name = (
            _ESCAPE_PREFIX + name
            if name.startswith(("_", ".", _ESCAPE_PREFIX, _CONTINUATION_PREFIX))
            else name
        )
        return (
            f"{_CONTINUATION_PREFIX}{self.lines_before}~{escaped_name}"
            if self.lines_before
            else escaped_name
        )


def unpack_archive(
    archive_df: DataFrame, scratch: Scratch, lines_per_part: int | None = None
) -> list[UnpackedChunk]:
    """Restore gzip files from an archive of ``file_path``, ``line_no`` and ``line_text`` rows.

    A file with more than ``lines_per_part`` data lines (default ``LINES_PER_PART``) is split into parts
    that each repeat the header. This bounds how much a task sorts, compresses or later decompresses,
    even if the archive is skewed toward one file. Readers still report the original path and line numbers.
    """
    size = LINES_PER_PART if lines_per_part is None else lines_per_part
    if size < 1:
        raise ValueError("a part must hold at least one line")
    numbered_from_one = F.expr(
        "min(line_no) = 1 AND max(line_no) = count(*) AS from_one"
    )
    files = sorted(
        archive_df.groupBy("file_path")
        .agg(F.count("*").alias("lines"), numbered_from_one)
        .collect()
    )
    if invalid_paths := [
        file.file_path
        for file in files
        if not _CHUNK_PATH_PATTERN.fullmatch(file.file_path)
    ]:
        raise ValueError(f"not the path of a Bronze chunk: {invalid_paths[0]!r}")
    parts_df = _split_into_parts(archive_df, files, size)
    folder = scratch.folder / "chunks"
    _write_chunks(
        parts_df.withColumn(
            "chunk", F.expr("sha2(file_path, 256) || '-' || lines_before")
        ),
        folder,
    )
    return [
        UnpackedChunk(
            path,
            offset,
            folder / f"chunk={hashlib.sha256(path.encode()).hexdigest()}-{offset}",
            numbered_from_one,
        )
        for path, num_lines, numbered_from_one in files
        for offset in range(0, max(num_lines - 1, 1), size)
    ]


def _split_into_parts(
    archive_df: DataFrame, files: Sequence[Row], size: int
) -> DataFrame:
    """Add each line's part offset as ``lines_before``, replicating the header for every part of its file."""
    large_files = [file for file in files if file.lines - 1 > size]
    if not large_files:
        return archive_df.withColumn("lines_before", F.lit(0))
    counts_df = create_local_df(
        archive_df.sparkSession,
        [file[:2] for file in large_files],
        build_schema(file_path=TEXT, lines=BIGINT),
    )
    has_gaps = not all(file.from_one for file in large_files)
    positions_df = (
        _with_line_positions(archive_df)
        if has_gaps
        else archive_df.withColumn("place", F.col("line_no"))
    )
    offsets_sql = f"""CASE WHEN lines IS NULL THEN array(0L)
                     WHEN place = 1 THEN sequence(0L, lines - 2, {size}L)
                     ELSE array((place - 2) DIV {size} * {size}) END"""
    return positions_df.join(counts_df, "file_path", "left").withColumn(
        "lines_before", F.explode(F.expr(offsets_sql))
    )


def _write_chunks(lines: DataFrame, folder: Folder) -> None:
    # The reader strips one leading byte-order mark (BOM) per file, so double any that is part of the data.
    is_first_line = (
        F.row_number().over(Window.partitionBy("chunk").orderBy("line_no")) == 1
    )
    bom = F.when(
        is_first_line & F.col("line_text").startswith(_BYTE_ORDER_MARK),
        _BYTE_ORDER_MARK,
    ).otherwise("")
    escaped_df = lines.repartition("chunk").withColumn(
        "line_text", F.concat(bom, "line_text")
    )
    sorted_df = escaped_df.sortWithinPartitions("chunk", "line_no").select(
        "chunk", "line_text"
    )
    sorted_df.write.partitionBy("chunk").options(
        compression="gzip", maxRecordsPerFile=0
    ).text(folder.path, lineSep="\n")


def move_chunks_to_bronze(chunks: Sequence[UnpackedChunk], lake: Lake) -> None:
    """Move unpacked chunks into Bronze. Each chunk appears atomically."""

    def move_chunk(chunk: UnpackedChunk) -> None:
        chunk.holder.move(
            next(chunk.holder.names()),
            lake.bronze.folder / chunk.month.folder,
            chunk.stored_name,
        )

    lake.bronze.folder.create()
    parallel_for_each(move_chunk, chunks)


def with_archive_line_numbers(lines: DataFrame, archive_df: DataFrame) -> DataFrame:
    """Replace positional line numbers with the original ones from an archive whose numbering has gaps."""
    positions_df = _with_line_positions(archive_df.select("file_path", "line_no"))
    return (
        lines.withColumnRenamed("line_no", "place")
        .join(positions_df, ["file_path", "place"])
        .select(*lines.columns)
    )


def _with_line_positions(archive_df: DataFrame) -> DataFrame:
    """Add each line's 1-based position within its file as ``place``."""
    bucket = F.expr(f"line_no DIV {_LINES_PER_SLOT}")
    running_count_df = add_running_total(
        archive_df.withColumn("one", F.lit(1)),
        ["file_path"],
        ["line_no"],
        bucket,
        "one",
    )
    return running_count_df.select(
        *archive_df.columns, F.expr("total_before + 1 AS place")
    )
