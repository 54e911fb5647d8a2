"""Tests for CSV chunk reads and writes, and for the crawlers. The malformed and third-party lines are synthetic."""

import gzip
import math
from pathlib import Path

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from assaylake.plans import crawl, ingest, views
from assaylake.schemas import EVENT_COLUMNS, EVENTS, LANDING_LINES
from assaylake.sources import lines
from assaylake.sources.frames import create_local_df
from assaylake.sources.inputs import read_input
from assaylake.sources.lake import Lake
from assaylake.sources.scratch import Scratch
from tests.support import (
    OCTOBER,
    SEPTEMBER,
    assert_rows_equal,
    list_data_files,
    event,
    events,
    collect_rows,
    settings,
    write_chunk,
)

EDGE_CASE_STRINGS = [
    '"',
    '""',
    '"a"',
    ",",
    "\\",
    '\\"',
    "\n",
    "\r",
    "\r\n",
    " a ",
    "\t",
    "null",
    "NaN",
    "#",
    "\0",
    "a\0",
    "﻿",
    "😀",
]
texts = (
    st.none()
    | st.text(max_size=8)
    | st.lists(st.sampled_from(EDGE_CASE_STRINGS), max_size=4).map("".join)
)
ids = st.none() | st.integers(-(2**63), 2**63 - 1)
any_event = st.tuples(
    texts, texts, ids, texts, texts, st.none() | st.floats(), ids, texts
)


@given(st.lists(any_event, min_size=20, max_size=60))
@example(
    [
        (text, text, 1, text + text, f"a{text}b", -math.inf, 1, text)
        for text in EDGE_CASE_STRINGS
    ]
)
@example([(None,) * 8, (*EVENT_COLUMNS[:2], *[None] * 6), (*[None] * 7, '"\0')])
def test_values_round_trip_through_bronze(spark, rows):
    bronze = Lake.temporary(spark).bronze
    bronze.land(events(spark, *((*row, "2024", "09") for row in rows)), chunk_rows=7)
    assert_rows_equal(
        bronze.read(),
        [
            (*(None if value == "" else value for value in row), "2024", "09")
            for row in rows
        ],
    )


def test_landing_limits_chunk_size_and_overwrites_only_the_target_month(spark, lake):
    lake.bronze.land(
        events(spark, *[event()] * 10, event(month="09")).coalesce(1), chunk_rows=4
    )
    paths = Path(str(lake.bronze.folder / OCTOBER.folder)).glob("[!.]*.csv.gz")
    october_chunks = [
        gzip.decompress(path.read_bytes()).decode().splitlines() for path in paths
    ]
    assert sorted(map(len, october_chunks)) == [3, 5, 5] and {
        chunk[0] for chunk in october_chunks
    } == {",".join(EVENT_COLUMNS)}
    september_files = list_data_files(lake.bronze.folder / SEPTEMBER.folder)
    lake.bronze.land(
        events(spark, event(price=1.0), event(month="09", price=1.0)), [OCTOBER]
    )
    assert_rows_equal(lake.bronze.read(), [event(price=1.0), event(month="09")])
    assert list_data_files(lake.bronze.folder / SEPTEMBER.folder) == september_files
    assert all(
        OCTOBER.folder in path for path in lake.bronze.read([OCTOBER]).inputFiles()
    )


def test_landing_an_empty_month_raises_and_preserves_existing_files(spark, lake):
    lake.bronze.land(events(spark, event(), event(month="09")))
    files_before = list_data_files(lake.bronze.folder)
    with pytest.raises(ValueError, match="no rows to land for 2024-09"):
        lake.bronze.land(events(spark, event(price=1.0)), [SEPTEMBER, OCTOBER])
    assert list_data_files(lake.bronze.folder) == files_before


def test_extra_column_in_one_month_does_not_shift_other_columns(spark, lake):
    lake.bronze.land(events(spark, event(month="09")))
    write_chunk(lake, OCTOBER, "foreign", "user_id,coupon,price", "7,SAVE,1.5")
    landed_rows = collect_rows(
        lake.bronze.read(), "month", "user_id", "coupon", "price"
    )
    assert landed_rows == [("09", 7, None, 10.0), ("10", 7, "SAVE", 1.5)]
    write_chunk(lake, OCTOBER, "reordered", "price,coupon,user_id", "1.5,SAVE,7")
    with pytest.raises((Py4JJavaError, PySparkException), match="header"):
        lake.bronze.read().collect()


def test_registered_bronze_has_string_partitions_and_picks_up_new_months(spark, lake):
    lake.bronze.land(events(spark, event(month="09", brand='a,"b"\n')))
    views.register_layers(lake, "bronze")
    lake.bronze.land(events(spark, event()))
    assert_rows_equal(
        spark.table(lake.bronze.name), [event(month="09", brand='a,"b"\n'), event()]
    )
    assert collect_rows(spark.sql(f"SHOW PARTITIONS {lake.bronze.name}")) == [
        (SEPTEMBER.folder,),
        (OCTOBER.folder,),
    ]


def test_lines_are_numbered_per_file_regardless_of_input_partitioning(spark, lake):
    for name in ("a", "b", "c"):
        write_chunk(
            lake,
            OCTOBER,
            name,
            *(f"{name}{line_no}" for line_no in range(1, 12)),
            line_break="\r\n",
        )
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionNum": "1",
            "spark.sql.files.minPartitionNum": "1",
        },
    ):
        ((lines_df, headers_df),) = lines.read_lines(lake, lake.bronze.deliveries())
        actual = collect_rows(
            lines_df.join(headers_df, "chunk"),
            "file_path",
            "line_no",
            "line_text",
            "header",
        )
    assert_rows_equal(
        actual,
        [
            (
                f"bronze/events/{OCTOBER.folder}/{name}.csv.gz",
                line_no,
                f"{name}{line_no}",
                f"{name}1",
            )
            for name in "abc"
            for line_no in range(1, 12)
        ],
    )


def test_malformed_lines_are_stored_with_raw_text(lake):
    write_chunk(
        lake,
        OCTOBER,
        "a",
        "user_id,coupon",
        '7,"A,1"',
        '8,"open',
        "user_id,coupon",
        "9",
    )
    for _ in range(2):
        parsed_df = ingest.read_landed_events(lake)
    assert collect_rows(
        parsed_df.filter("NOT malformed"), "line_no", "user_id", "extras"
    ) == [(2, 7, ["coupon=A,1"])]
    malformed_df = lake.malformed_lines.read()
    assert collect_rows(malformed_df, "line_no", "line_text") == [
        (3, '8,"open'),
        (4, "user_id,coupon"),
        (5, "9"),
    ]


def test_unpack_archive_rejects_path_traversal(spark):
    archive_df = create_local_df(
        spark,
        [("bronze/events/year=2024/month=10/../../x.csv.gz", 1, "a")],
        LANDING_LINES,
    )
    with Scratch(spark) as scratch, pytest.raises(
        ValueError, match="not the path of a Bronze chunk"
    ):
        lines.unpack_archive(archive_df, scratch)


def test_crawler_registers_one_table_with_merged_schema(spark, lake):
    write_chunk(lake, SEPTEMBER, "a", "user_id,price,Price,year", "1,2,x,1999")
    write_chunk(lake, OCTOBER, "a", "price,user_id,sales channel", "2.5,,app", "cut")
    crawl.crawl_bronze(lake)
    table_name = lake.catalog_name("bronze", "crawled_events")
    crawled_df = spark.table(table_name)
    extra_dtypes = {"price_2": "string", "sales_channel": "string", "year_2": "string"}
    assert (
        dict(crawled_df.dtypes)
        == {field.name: field.dataType.simpleString() for field in EVENTS}
        | extra_dtypes
    )
    assert collect_rows(
        crawled_df, "month", "user_id", "price", "price_2", "sales_channel"
    ) == [
        ("09", 1, 2.0, "x", None),
        ("10", None, 2.5, None, "app"),
    ]
    assert spark.sql(f"SHOW PARTITIONS {table_name}").count() == 2


def test_recrawl_handles_column_type_change(spark, lake):
    write_chunk(lake, SEPTEMBER, "a", "user_id,discount", "1,2")
    crawl.crawl_bronze(lake)
    write_chunk(lake, OCTOBER, "a", "user_id,discount,channel", "2,half,app")
    crawl.crawl_bronze(lake)
    crawled_df = spark.table(lake.catalog_name("bronze", "crawled_events"))
    assert collect_rows(crawled_df, "user_id", "discount", "channel") == [
        (1, "2", None),
        (2, "half", "app"),
    ]


def test_listing_crawler_registers_partitions(spark, lake, odd_tables):
    crawl.crawl_listing(lake, read_input(spark, odd_tables, "lake_objects"))
    partitions_df = spark.table(lake.catalog_name("inventory", "partitions")).filter(
        F.col("table_name") == "t"
    )
    assert collect_rows(partitions_df, "year", "month", "files") == [
        ("2023", "11", 1),
        ("2024", "01", 2),
    ]
