"""Test the monthly job on chunks uploaded by external tools. The malformed lines are synthetic."""

from pathlib import Path
from unittest import mock

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from assaylake import cli
from assaylake.operators.quality import Run
from assaylake.plans import chunk_job, crawl, ingest, quality_job, views
from assaylake.schemas import EVENT_COLUMNS, LANDING_LINES
from assaylake.sources import chunks, lines
from assaylake.sources.frames import create_local_df
from assaylake.sources.scratch import Scratch
from tests.support import (
    NOVEMBER,
    OCTOBER,
    SEPTEMBER,
    list_data_files,
    event,
    events,
    get_physical_plan,
    collect_rows,
    write_chunk,
)

HEADER = ",".join(EVENT_COLUMNS)
VALID_LINE = "2024-10-05 12:00:00 UTC,purchase,1,toys,acme,10,7,s"
UNCLOSED_QUOTE_LINE = VALID_LINE.replace("acme", '"acme')
NON_NUMERIC_PRICE_LINE = VALID_LINE.replace(",10,", ",free,")
COMMA_IN_PRICE_LINE = VALID_LINE.replace(",10,", ",12,50,")


@pytest.mark.parametrize("command", ["check", "run"])
def test_malformed_upload_causes_no_lost_lines_or_shifted_columns(spark, lake, command):
    write_chunk(
        lake,
        OCTOBER,
        "a",
        HEADER,
        VALID_LINE,
        UNCLOSED_QUOTE_LINE,
        *[VALID_LINE] * 98,
        COMMA_IN_PRICE_LINE,
        NON_NUMERIC_PRICE_LINE,
    )
    write_chunk(
        lake,
        OCTOBER,
        "b",
        "channel,user_id,price,product_id,event_type,event_time",
        "app,8,2,1,view,now",
    )
    write_chunk(lake, NOVEMBER, "header only", HEADER)
    for _ in range(2):
        cli.main([command, "--lake", lake.root.path, "--name", lake.name])
    silver_counts_df = lake.silver.read().groupBy("user_id", "price", "channel").count()
    assert collect_rows(silver_counts_df) == [(7, 10.0, None, 99), (8, 2.0, "app", 1)]
    assert collect_rows(lake.quarantine.read(), "price", "dq_failed_rules") == [
        (None, "[price_non_negative]")
    ]
    assert set(collect_rows(lake.malformed_lines.read(), "line_no", "line_text")) == {
        (3, UNCLOSED_QUOTE_LINE),
        (102, COMMA_IN_PRICE_LINE),
    }
    assert lake.dq_results.read().count() == 2 * 2 * 6


@pytest.mark.parametrize("line", [UNCLOSED_QUOTE_LINE, COMMA_IN_PRICE_LINE])
def test_bronze_reader_raises_on_malformed_record(lake, line):
    write_chunk(lake, OCTOBER, "a", HEADER, VALID_LINE, line, VALID_LINE)
    with pytest.raises((Py4JJavaError, PySparkException), match="MALFORMED"):
        lake.bronze.read().select("user_id").collect()


def test_missing_month_or_non_gzip_file_fails_before_any_write(lake):
    chunk_path = write_chunk(lake, OCTOBER, "a", HEADER, VALID_LINE)
    with pytest.raises(ValueError, match="no rows for 2024-11"):
        chunk_job.check_bronze(lake, Run("run"), [OCTOBER, NOVEMBER])
    chunk_path.with_name("b.csv").write_text(f"{HEADER}\n{VALID_LINE}\n")
    with pytest.raises(ValueError, match="b.csv in 2024-10 is no gzip CSV chunk"):
        chunk_job.check_bronze(lake, Run("run"))
    assert [path.name for path in Path(lake.root.path).iterdir()] == ["bronze"]


def test_row_count_reconciliation_detects_missing_line(lake):
    write_chunk(lake, OCTOBER, "a", HEADER, VALID_LINE, UNCLOSED_QUOTE_LINE)
    crawl.crawl_bronze(lake)
    lake.malformed_lines.clear([OCTOBER])
    with pytest.raises(RuntimeError, match="has 2 lines, but 1 rows are stored"):
        chunk_job.check_bronze(lake, Run("run"))


def test_recrawl_reads_only_changed_months_and_preserves_types_despite_invalid_values(
    spark, lake
):
    write_chunk(lake, SEPTEMBER, "a", HEADER, VALID_LINE)
    write_chunk(lake, OCTOBER, "a", HEADER, VALID_LINE)
    crawl.crawl_bronze(lake)
    september_files = list_data_files(lake.crawled_events.folder / SEPTEMBER.folder)
    write_chunk(lake, OCTOBER, "b", "price,user_id,Sales Channel", "free,4.3e9,app")
    assert (
        crawl.crawl_bronze(lake)
        .filter("column_name = 'price' AND data_type = 'string'")
        .count()
        == 1
    )
    assert (
        list_data_files(lake.crawled_events.folder / SEPTEMBER.folder)
        == september_files
    )
    quality_job.bronze_to_silver(
        spark.table(lake.crawled_events.name), lake, Run("run"), [OCTOBER]
    )
    assert collect_rows(
        lake.quarantine.read(), "price", "user_id", "sales_channel"
    ) == [(None, None, "app")]


def test_registered_bronze_stays_readable_after_schema_drift(spark, lake):
    lake.bronze.land(events(spark, event(month="09")))
    views.register_layers(lake, "bronze")
    lake.bronze.land(events(spark, event()).withColumn("channel", F.lit("app")))
    write_chunk(lake, NOVEMBER, "a", "coupon,price", "SAVE,1", "cut")
    crawl.crawl_bronze(lake, months=[NOVEMBER])
    views.register_layers(lake, "bronze")
    assert collect_rows(
        spark.sql(f"SELECT * FROM {lake.bronze.name}"),
        "month",
        "price",
        "channel",
        "coupon",
    ) == [
        ("09", 10.0, None, None),
        ("10", 10.0, "app", None),
        ("11", 1.0, None, "SAVE"),
    ]
    assert (
        get_physical_plan(
            spark.sql(f"SELECT * FROM {lake.bronze.name} WHERE month = '10'")
        ).count("FileScan")
        == 1
    )


def test_processes_months_in_size_limited_groups(spark, lake, monkeypatch):
    lake.bronze.land(events(spark, event(month="09"), event(), event(month="11")))
    first_group_deliveries = lake.bronze.deliveries([SEPTEMBER, OCTOBER]).values()
    monkeypatch.setattr(
        chunks,
        "GROUP_BYTES",
        sum(delivery.size_bytes for delivery in first_group_deliveries),
    )
    with mock.patch.object(
        quality_job, "bronze_to_silver", wraps=quality_job.bronze_to_silver
    ) as bronze_to_silver_spy:
        assert chunk_job.check_bronze(lake, Run("run")).count() == 3
    assert [call.args[3] for call in bronze_to_silver_spy.call_args_list] == [
        [SEPTEMBER, OCTOBER],
        [NOVEMBER],
    ]


def test_unpack_archive_preserves_hidden_file_names_and_byte_order_mark(spark, lake):
    paths = [
        f"bronze/events/{OCTOBER.folder}/{name}.csv.gz"
        for name in ("_x", ".y", "escaped~z")
    ]
    archive_rows = [
        (path, line_no, text)
        for path in paths
        for line_no, text in ((1, "﻿user_id"), (2, "7"))
    ]
    with Scratch(spark) as scratch:
        lines.move_chunks_to_bronze(
            lines.unpack_archive(
                create_local_df(spark, archive_rows, LANDING_LINES), scratch
            ),
            lake,
        )
    actual_rows = collect_rows(
        ingest.read_landed_events(lake, "\n"), "file_path", "extras"
    )
    assert sorted(actual_rows) == sorted((path, ["﻿user_id=7"]) for path in paths)
