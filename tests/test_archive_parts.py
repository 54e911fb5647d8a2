"""Tests that large archived files are restored in parts and read back as one file. All lines are synthetic."""

import gzip
from pathlib import Path

import pytest

from assaylake.plans import ingest
from assaylake.queries.directory import discover_queries
from assaylake.queries.plain_sql import load_reference_sql
from assaylake.schemas import LANDING_LINES
from assaylake.sources import lines
from assaylake.sources.frames import create_local_df
from assaylake.sources.scratch import Scratch
from tests.support import OCTOBER, assert_matches_sql, collect_rows


def chunk_path(name: str) -> str:
    return f"bronze/events/{OCTOBER.folder}/{name}.csv.gz"


def restore_archive(
    lake, files: dict[str, dict[int, str]], lines_per_part: int
) -> dict[str, list[str]]:
    """Restore files given as ``{name: {line_no: text}}`` to bronze and return the lines of each stored chunk."""
    rows = [
        (chunk_path(name), line_no, text)
        for name, file_lines in files.items()
        for line_no, text in file_lines.items()
    ]
    archive_df = create_local_df(lake.spark, reversed(rows), LANDING_LINES)
    with Scratch(lake.spark) as scratch:
        lines.move_chunks_to_bronze(
            lines.unpack_archive(archive_df, scratch, lines_per_part), lake
        )
    chunk_files = Path(lake.bronze.folder.path).rglob("*.csv.gz")
    return {
        path.name.removesuffix(".csv.gz"): gzip.decompress(path.read_bytes())
        .decode()
        .split()
        for path in chunk_files
    }


@pytest.mark.parametrize(
    "numbers",
    [range(1, 7), [-5, 0, 3, 4, 250_000, 10**15]],
    ids=["from one", "with gaps"],
)
def test_parts_do_not_exceed_lines_per_part(lake, numbers):
    files = {
        "long": dict(zip(numbers, "habcde")),
        "full": {1: "h", 50: "x", 900: "y"},
        "bare": {1: "h"},
    }
    assert restore_archive(lake, files, lines_per_part=2) == {
        "long": ["h", "a", "b"],
        "continued~2~long": ["h", "c", "d"],
        "continued~4~long": ["h", "e"],
        "full": ["h", "x", "y"],
        "bare": ["h"],
    }


def test_file_named_like_a_part_remains_a_separate_file(lake):
    names = ("a", "continued~1~a", "_hidden")
    assert (
        len(
            restore_archive(
                lake,
                {name: {1: "\ufeffid", 2: "7", 3: "8"} for name in names},
                lines_per_part=1,
            )
        )
        == 6
    )
    rows = collect_rows(
        ingest.read_landed_events(lake, "\n"), "file_path", "line_no", "extras"
    )
    assert sorted(rows) == sorted(
        (chunk_path(name), line_no, [f"\ufeffid={line_no + 5}"])
        for name in names
        for line_no in (2, 3)
    )


def test_rejects_zero_lines_per_part(lake):
    with pytest.raises(ValueError, match="at least one line"):
        restore_archive(lake, {"a": {1: "h"}}, lines_per_part=0)


@pytest.mark.parametrize(
    "area, name",
    [
        ("landing", "read_bronze_csv"),
        ("landing", "discover_bronze_schema"),
        ("landing", "uploaded_chunks_to_silver"),
        ("streams", "stream_landed_files"),
    ],
)
def test_splitting_files_does_not_change_query_results(
    spark, odd_tables, monkeypatch, area, name
):
    monkeypatch.setattr(lines, "LINES_PER_PART", 3)
    assert_matches_sql(
        discover_queries()[name](spark, odd_tables),
        odd_tables,
        load_reference_sql(area, name),
    )
