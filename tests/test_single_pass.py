"""Tests that each chunk is decompressed once and its lines are written once. Uses synthetic data."""

import random
from collections.abc import Callable
from unittest import mock

import pytest

from assaylake.operators import csv_lines
from assaylake.operators.quality import Run
from assaylake.plans import chunk_job, crawl, ingest, maintenance
from assaylake.schemas import EVENT_COLUMNS, EVENTS, TEXT
from assaylake.sources import chunks, lines
from assaylake.sources.stage import StagingArea
from assaylake.streaming import quality_gate
from tests.support import (
    NOVEMBER,
    OCTOBER,
    SEPTEMBER,
    event,
    events,
    get_physical_plan,
    collect_rows,
    settings,
    write_chunk,
)

HEADER = ",".join(EVENT_COLUMNS)
# Random text compresses poorly, so file footers and metadata are negligible in the byte counts.
SESSIONS = [random.Random(seed).randbytes(200).hex() for seed in range(20_000)]


def measure_io_bytes(spark, job: Callable) -> tuple[int, int]:
    """Run the job and return the bytes it read from and wrote to the local file system."""
    statistics = (
        spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics().get(
            "file"
        )
    )
    baseline = [statistics.getLong(metric) for metric in ("bytesRead", "bytesWritten")]
    job()
    return (
        statistics.getLong("bytesRead") - baseline[0],
        statistics.getLong("bytesWritten") - baseline[1],
    )


def test_landed_month_is_decompressed_once_regardless_of_size(spark, lake, monkeypatch):
    lake.bronze.land(
        events(
            spark,
            event(price=None),
            *(event(user_session=session_id) for session_id in SESSIONS),
        ).coalesce(2)
    )
    monkeypatch.setattr(chunks, "GROUP_BYTES", 1)
    bytes_read, bytes_written = measure_io_bytes(
        spark, lambda: chunk_job.check_bronze(lake, Run("run"))
    )
    assert (
        1 <= bytes_read / lake.bronze.folder.size_bytes() < 1.2
        and bytes_written < 1.2 * lake.silver.folder.size_bytes()
    )
    assert (lake.silver.read().count(), lake.quarantine.read().count()) == (
        len(SESSIONS),
        1,
    )


@pytest.mark.parametrize(
    "job, table",
    [
        (crawl.crawl_bronze, "crawled_events"),
        (ingest.read_landed_events, "parsed_lines"),
    ],
)
def test_uploaded_files_are_decompressed_once_without_intermediate_copy(
    spark, lake, job, table
):
    write_chunk(
        lake,
        OCTOBER,
        "a",
        "user_session,coupon",
        "cut",
        *(f"{session_id},SAVE" for session_id in SESSIONS),
    )
    bytes_read, bytes_written = measure_io_bytes(spark, lambda: job(lake))
    assert 1 <= bytes_read / lake.bronze.folder.size_bytes() < 1.2
    assert bytes_written < 1.2 * getattr(lake, table).folder.size_bytes()
    assert collect_rows(lake.malformed_lines.read(), "line_no", "line_text") == [
        (2, "cut")
    ]


@pytest.mark.parametrize("job", ["compact", "erase"])
def test_partition_rewrite_writes_data_once(spark, lake, job):
    to_erase_df = events(spark, event(user_id=1))
    lake.silver.append(
        to_erase_df.union(
            events(spark, *(event(user_session=session_id) for session_id in SESSIONS))
        )
    )
    jobs = {
        "compact": lambda: maintenance.compact(lake.silver),
        "erase": lambda: maintenance.erase_users(lake, to_erase_df),
    }
    _, bytes_written = measure_io_bytes(spark, jobs[job])
    assert 0.9 < bytes_written / lake.silver.folder.size_bytes() < 1.2


def test_line_parsing_avoids_python_udfs_shuffles_and_per_row_header_splits(lake):
    write_chunk(lake, OCTOBER, "a", HEADER, "a,b,1,c,d,2,3,e")
    (line_batch,) = lines.read_lines(lake, lake.bronze.deliveries())
    conformed_df = csv_lines.conform_lines(*line_batch, {"brand": ("brand", TEXT)})
    plan = get_physical_plan(conformed_df)
    assert plan.count("split(") == 1 and not any(
        operator in plan for operator in ("Arrow", "Python", "Exchange hash")
    )
    assert "Generate" not in get_physical_plan(csv_lines.profile_columns(conformed_df))


def test_files_are_listed_once_for_all_months(spark, lake):
    lake.bronze.land(events(spark, event(month="09")))
    for month in (OCTOBER, NOVEMBER):
        write_chunk(lake, month, "a", HEADER, "a,view,1,c,d,2,3,e")
    with mock.patch.object(
        chunks, "list_files", wraps=chunks.list_files
    ) as list_files_spy:
        assert chunk_job.check_bronze(lake, Run("run")).count() == 3
    assert list_files_spy.call_count == 1
    write_chunk(lake, SEPTEMBER, "added", HEADER)
    delivery_summaries = [
        (delivery.files, delivery.is_uploaded)
        for delivery in lake.bronze.deliveries().values()
    ]
    assert delivery_summaries == [(2, True), (1, True), (1, True)]


def test_reads_all_files_when_count_exceeds_files_per_pass(lake, monkeypatch):
    for index in range(5):
        write_chunk(
            lake,
            OCTOBER,
            f"part {index}+%",
            f"extra_{index},user_id",
            f"x,{index}",
            "cut",
        )
    write_chunk(lake, OCTOBER, "empty")
    monkeypatch.setattr(lines, "FILES_PER_PASS", 2)
    profile_df = crawl.crawl_bronze(lake).filter("column_name = 'user_id'")
    assert collect_rows(profile_df, "data_type", "files", "filled") == [
        ("bigint", 5, 5)
    ]
    assert collect_rows(lake.crawled_events.read(), "user_id", "extra_4") == [
        *((user_id, None) for user_id in range(4)),
        (4, "x"),
    ]
    expected_malformed = [
        (f"bronze/events/{OCTOBER.folder}/part {index}+%.csv.gz", 3)
        for index in range(5)
    ]
    assert (
        collect_rows(lake.malformed_lines.read(), "file_path", "line_no")
        == expected_malformed
    )
    assert ingest.read_landed_events(lake).count() == 10


@pytest.mark.parametrize(
    "job",
    [
        lambda lake: chunk_job.check_bronze(lake, Run("run")),
        lambda lake: quality_gate.start_file_ingest(lake).awaitTermination(),
    ],
    ids=["batch", "stream"],
)
def test_files_packed_into_one_task_keep_their_headers_and_line_numbers(
    spark, lake, monkeypatch, job
):
    write_chunk(lake, OCTOBER, "a", "user_id,price", "1,2", "cut a")
    write_chunk(lake, OCTOBER, "b", "price,user_id", "cut b", "4,3", "price,user_id")
    monkeypatch.setattr(lines, "with_a_task_per_file", lambda session: session)
    with settings(
        spark,
        {
            "spark.sql.files.minPartitionNum": "1",
            "spark.sql.files.maxPartitionNum": "1",
        },
    ):
        job(lake)
    assert collect_rows(lake.quarantine.read(), "user_id", "price") == [
        (1, 2.0),
        (3, 4.0),
    ]
    malformed_rows = collect_rows(lake.malformed_lines.read(), "line_no", "line_text")
    assert malformed_rows == [(2, "cut b"), (3, "cut a"), (4, "price,user_id")]


def test_schema_inference_picks_narrowest_type_per_column(lake):
    cases = {
        "product_id": (["-9223372036854775808", "007"], "bigint"),
        "user_id": (["1", "9223372036854775808"], "double"),
        "price": (["1", "4.3e9"], "string"),
        "part": (["", "-0.5"], "double"),
        "padded": (["1", " 2"], "string"),
        "nothing": (["", '""'], "string"),
    }
    write_chunk(
        lake,
        OCTOBER,
        "a",
        ",".join(cases),
        *map(",".join, zip(*(values for values, _ in cases.values()))),
    )
    inferred_types = collect_rows(crawl.crawl_bronze(lake), "column_name", "data_type")
    assert dict(inferred_types) == {
        name: data_type for name, (_, data_type) in cases.items()
    }


def test_max_columns_is_configurable(lake):
    write_chunk(lake, OCTOBER, "a", "a,b,c", "1,2,3")
    with pytest.raises(ValueError, match="more than 2 columns"):
        crawl.crawl_bronze(lake, max_columns=2)
    assert crawl.crawl_bronze(lake, max_columns=3).count() == 3


def test_staging_area_detects_row_count_mismatch(spark, lake):
    staging = StagingArea(lake.root / "stage", EVENTS)
    events_df = events(spark, event(), event(price=None))
    staging.add(events_df, events_df["price"] > 0)
    staging.require_all(
        [staging.accepted.read().count(), staging.rejected.read().count()]
    )
    with pytest.raises(RuntimeError, match="2 rows were read, but 1 were written"):
        staging.require_all([1])
