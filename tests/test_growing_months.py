"""Incrementally crawling a month's new chunks gives the same result as a full crawl. The CSV lines are synthetic."""

import itertools
import os
from pathlib import Path

import pytest

from assaylake.operators.quality import Run
from assaylake.plans import catch_up, crawl, ingest
from assaylake.schemas import EVENT_COLUMNS
from assaylake.sources.lake import Lake
from assaylake.sources.monthly import MonthlyTable
from tests.support import (
    NOVEMBER,
    OCTOBER,
    Stop,
    assert_rows_equal,
    list_data_files,
    collect_rows,
    stopping,
    write_chunk,
)

MTIME_COUNTER = itertools.count(1_700_000_000)
FIRST_CHUNK = ("user_id,price,coupon,size,note", "1,2,,7,", "cut a")
SECOND_CHUNK = (
    "size,user_id,coupon,channel,price,note",
    "XL,2,10,app,2.5,",
    "cut b",
    "cut b",
)


def upload_chunk(
    lake: Lake, name: str, *lines: str, month=OCTOBER, second: int | None = None
) -> Path:
    """Write a chunk with a later mtime than all previous chunks, unless `second` sets the mtime explicitly."""
    path = write_chunk(lake, month, name, *lines)
    second = second or next(MTIME_COUNTER)
    os.utime(path, (second, second))
    return path


def corrupt_chunk(path: Path) -> None:
    """Corrupt a chunk but preserve its size and mtime, so the listing is unchanged and any job that opens it fails."""
    original_stat = path.stat()
    path.write_bytes(bytes(original_stat.st_size))
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def read_crawled_user_ids(lake: Lake) -> list[int]:
    crawl.crawl_bronze(lake.reopened())
    return [
        user_id for (user_id,) in collect_rows(lake.crawled_events.read(), "user_id")
    ]


def test_incremental_crawl_matches_full_crawl(spark, lake):
    old_chunk = upload_chunk(lake, "a", *FIRST_CHUNK)
    crawl.crawl_bronze(lake)
    files_before = list_data_files(lake.crawled_events.folder)
    corrupt_chunk(old_chunk)
    full_crawl_lake = Lake(spark, f"{lake.root}-whole", "crawled_whole")
    upload_chunk(full_crawl_lake, "a", *FIRST_CHUNK)
    for target_lake in (lake, full_crawl_lake):
        upload_chunk(target_lake, "b", *SECOND_CHUNK)
        upload_chunk(target_lake, "c", *FIRST_CHUNK, month=NOVEMBER, second=5)
        crawl.crawl_bronze(target_lake.reopened())
    for table_name in ("crawled_events", "crawled_columns", "malformed_lines"):
        expected_df = getattr(full_crawl_lake, table_name).read()
        assert_rows_equal(
            getattr(lake, table_name).read().select(*expected_df.columns),
            collect_rows(expected_df),
        )
    assert (
        crawl.get_line_counts(lake)
        == crawl.get_line_counts(full_crawl_lake)
        == {OCTOBER: 5, NOVEMBER: 2}
    )
    assert files_before.items() <= list_data_files(lake.crawled_events.folder).items()


@pytest.mark.parametrize(
    "change, users",
    [
        (lambda lake, old_chunk: upload_chunk(lake, "a", "user_id", "9"), [2, 3, 9]),
        (lambda lake, old_chunk: old_chunk.unlink(), [2, 3]),
        (
            lambda lake, old_chunk: upload_chunk(
                lake, "late", "user_id", "9", second=5
            ),
            [1, 2, 3, 9],
        ),
    ],
    ids=["replaced", "removed", "added with an old time"],
)
def test_non_append_change_triggers_full_month_recrawl(lake, change, users):
    old_chunk = upload_chunk(lake, "a", *FIRST_CHUNK)
    _ = upload_chunk(lake, "b", *SECOND_CHUNK)
    crawl.crawl_bronze(lake)
    change(lake, old_chunk)
    upload_chunk(lake, "c", "user_id", "3")
    assert read_crawled_user_ids(lake) == users


def test_retry_after_interrupted_append_does_not_duplicate_rows(lake):
    upload_chunk(lake, "a", *FIRST_CHUNK)
    crawl.crawl_bronze(lake)
    upload_chunk(lake, "b", *SECOND_CHUNK)
    with stopping(MonthlyTable, "take_in", after=True), pytest.raises(Stop):
        crawl.crawl_bronze(lake)
    assert read_crawled_user_ids(lake) == [1, 2] and crawl.get_line_counts(lake) == {
        OCTOBER: 5
    }
    assert collect_rows(
        lake.crawled_columns.read().filter("column_name = 'user_id'"), "files", "filled"
    ) == [(2, 2)]


def test_crawl_does_not_duplicate_malformed_lines_written_by_ingest(lake):
    upload_chunk(lake, "a", *FIRST_CHUNK)
    crawl.crawl_bronze(lake)
    upload_chunk(lake, "b", *SECOND_CHUNK)
    upload_chunk(lake, "empty")
    ingest.read_landed_events(lake)
    assert (
        read_crawled_user_ids(lake) == [1, 2]
        and lake.malformed_lines.read().count() == 3
    )


def test_crawl_ignores_chunks_added_and_rejects_chunks_modified_after_listing(lake):
    upload_chunk(lake, "a", *FIRST_CHUNK)
    deliveries = lake.bronze.deliveries()
    upload_chunk(lake, "b", *SECOND_CHUNK)
    crawl.crawl_deliveries(lake, deliveries)
    assert crawl.get_line_counts(lake) == {OCTOBER: 2}
    deliveries = lake.bronze.deliveries()
    upload_chunk(lake, "b", "user_id", "9")
    with pytest.raises(RuntimeError, match="2024-10 changed after they were listed"):
        crawl.crawl_deliveries(lake, deliveries)
    assert read_crawled_user_ids(lake) == [1, 9]


def test_catch_up_loads_new_chunks_to_gold_without_rereading_old_chunks(lake):
    header = ",".join(EVENT_COLUMNS)
    purchase_template = "2024-10-01 10:00:00 UTC,purchase,1,toys,acme,{},7,s"
    old_chunk = upload_chunk(lake, "a", header, purchase_template.format(10), "cut")
    catch_up.catch_up(lake, Run("first"))
    corrupt_chunk(old_chunk)
    upload_chunk(
        lake, "b", header, purchase_template.format(5), purchase_template.format(-1)
    )
    assert catch_up.catch_up(lake.reopened(), Run("second")) == [OCTOBER]
    assert collect_rows(
        lake.reopened().gold.read(), "total_revenue", "purchase_count", "unique_users"
    ) == [(15.0, 2, 1)]
    assert (lake.quarantine.read().count(), lake.malformed_lines.read().count()) == (
        1,
        1,
    )
