"""Tests for erasure, compaction, repair and publishing, including crash recovery at critical steps."""

import hmac
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from assaylake.operators import repair, reports
from assaylake.operators.quality import Run
from assaylake.plans import gold_loads, maintenance, publishing, quality_job
from assaylake.sources.monthly import MonthlyTable
from assaylake.sources.storage import Folder, Journal
from tests.support import (
    NOVEMBER,
    OCTOBER,
    SEPTEMBER,
    Stop,
    assert_rows_equal,
    format_event_time,
    list_data_files,
    event,
    events,
    collect_rows,
    stopping,
    read_all_user_ids,
)


def make_erasure_requests(spark, *user_ids):
    return events(spark, *(event(user_id=user_id) for user_id in user_ids)).select(
        "user_id"
    )


@pytest.mark.parametrize("broadcast_users", [0, 100])
def test_erasure_deletes_all_user_rows_and_rewrites_only_affected_months(
    spark, lake, monkeypatch, broadcast_users
):
    monkeypatch.setattr(maintenance, "BROADCAST_USERS", broadcast_users)
    bronze_df = events(
        spark,
        event(month="09", user_id=2),
        event(user_id=1),
        event(user_id=2),
        event(user_id=None),
        event(user_id=1, price=None),
        event(month="11", user_id=1),
    ).withColumn("channel", F.lit("app"))
    quality_job.bronze_to_silver(bronze_df, lake, Run("run"))
    gold_loads.restate_months(lake, lake.silver.read(), [SEPTEMBER, OCTOBER, NOVEMBER])
    september_files = list_data_files(lake.silver.folder / SEPTEMBER.folder)
    requests_df = make_erasure_requests(spark, 1, 1, None, 404)
    assert collect_rows(maintenance.erase_users(lake.reopened(), requests_df)) == [
        ("2024", "10", 1, 1),
        ("2024", "11", 1, 0),
    ]
    assert read_all_user_ids(lake.root) == {2, None}
    assert collect_rows(lake.silver.read(), "month", "channel") == [
        ("09", "app"),
        ("10", "app"),
    ]
    assert list_data_files(lake.silver.folder / SEPTEMBER.folder) == september_files
    all_files = list_data_files(lake.root)
    assert (
        maintenance.erase_users(lake, requests_df).isEmpty()
        and list_data_files(lake.root) == all_files
    )


@pytest.fixture
def fragmented(spark, lake):
    rows = [
        event(month=month, user_id=user_id)
        for month in ("09", "10")
        for user_id in range(6)
    ] + [event(month="11")]
    lake.silver.append(events(spark, *rows), max_rows_per_file=1)
    return rows


def test_compaction_rewrites_only_fragmented_months(lake, fragmented):
    november_files = list_data_files(lake.silver.folder / NOVEMBER.folder)
    assert collect_rows(
        maintenance.compact(lake.silver), "month", "files_before", "files_after"
    ) == [
        ("09", 6, 1),
        ("10", 6, 1),
        ("11", 1, 1),
    ]
    assert_rows_equal(lake.silver.read(), fragmented)
    assert len(list(Path(str(lake.silver.folder)).rglob("*.parquet"))) == 3
    assert list_data_files(lake.silver.folder / NOVEMBER.folder) == november_files


def test_compaction_respects_target_file_size(lake, fragmented):
    month_bytes = (
        lake.silver.files().filter("month = '10'").agg(F.sum("size_bytes")).first()[0]
    )
    file_counts = dict(
        collect_rows(
            maintenance.compact(lake.silver, month_bytes // 2 + 100),
            "month",
            "files_after",
        )
    )
    assert file_counts == {"09": 2, "10": 2, "11": 1}
    assert_rows_equal(lake.silver.read(), fragmented)


def test_rewrite_with_row_count_mismatch_preserves_existing_files(lake, fragmented):
    files_before = list_data_files(lake.silver.folder)
    with pytest.raises(RuntimeError, match="5 rows for 2024-10 instead of 6"):
        lake.silver.rewrite(lake.silver.read().filter("user_id > 0"), {OCTOBER: 6})
    assert list_data_files(lake.silver.folder) == files_before
    assert_rows_equal(lake.silver.read(), fragmented)


@pytest.fixture
def stopped_compaction(lake, fragmented, monkeypatch):
    """Interrupt compaction mid-swap, after a month's old files are deleted but before its new files are moved in."""

    def truncate_month_and_fail(table, *_):
        table._overwrite_with_nothing([OCTOBER])
        raise Stop

    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(MonthlyTable, "_swap_in", truncate_month_and_fail)
        maintenance.compact(lake.silver)


def test_interrupted_compaction_loses_no_rows(lake, fragmented, stopped_compaction):
    assert_rows_equal(lake.reopened().silver.read(), fragmented)
    maintenance.compact(lake.reopened().silver)
    assert_rows_equal(lake.silver.read(), fragmented)
    assert len(list_data_files(lake.silver.folder)) == 3


@pytest.mark.parametrize(
    "owner, step, on_call",
    [
        (MonthlyTable, "_empty", 1),
        (MonthlyTable, "_empty", 2),
        (Journal, "append", 2),
        (Folder, "move_files", 2),
    ],
)
def test_rows_are_read_exactly_once_after_interrupted_swap(
    lake, fragmented, owner, step, on_call
):
    with stopping(owner, step, on_call, after=True), pytest.raises(Stop):
        maintenance.compact(lake.silver)
    assert_rows_equal(lake.reopened().silver.read(), fragmented)
    lake.reopened().silver.finish_rewrite()
    assert_rows_equal(lake.silver.read(), fragmented)
    assert len(list(Path(str(lake.silver.folder)).rglob("*.parquet"))) == 3


def test_month_is_fully_readable_after_partial_file_move(lake, fragmented, monkeypatch):
    def move_one_file_and_fail(source, names, destination):
        source.move(next(names), destination)
        raise Stop

    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(Folder, "move_files", move_one_file_and_fail)
        lake.silver.rewrite(
            lake.silver.read(),
            {SEPTEMBER: 6, OCTOBER: 6},
            lambda df: df.repartition(8, "user_id"),
        )
    assert len(list_data_files(lake.silver.folder / SEPTEMBER.folder)) == 1
    assert_rows_equal(lake.reopened().silver.read(), fragmented)
    lake.reopened().silver.finish_rewrite()
    assert_rows_equal(lake.silver.read(), fragmented)
    assert len(list_data_files(lake.silver.folder / SEPTEMBER.folder)) > 1


def test_compaction_rejects_bronze_table(spark, lake):
    lake.bronze.land(events(spark, event(), event()), chunk_rows=1)
    with pytest.raises(TypeError, match="as it was delivered"):
        maintenance.compact(lake.bronze)


def test_interrupted_compaction_does_not_overwrite_later_append(
    spark, lake, fragmented, stopped_compaction
):
    lake.reopened().silver.append(events(spark, event(user_id=99)))
    maintenance.compact(lake.reopened().silver)
    assert_rows_equal(lake.silver.read(), [*fragmented, event(user_id=99)])


def test_erasure_covers_staged_files_of_interrupted_compaction(
    spark, lake, stopped_compaction
):
    assert collect_rows(
        maintenance.erase_users(lake, make_erasure_requests(spark, 1)), "silver_erased"
    ) == [(1,), (1,)]
    assert 1 not in read_all_user_ids(lake.root)


@pytest.fixture
def quarantined(spark, lake):
    """Quarantine four rows. Session b has no originally valid row, so its released row must not be used to repair the other."""
    bronze_df = events(
        spark,
        event(user_session="a", month="09"),
        event(user_session="a", user_id=None),
        event(user_session="a", user_id=None),
        event(user_session="b", event_type=" View"),
        event(user_session="b", user_id=None, event_type="CART"),
    )
    quality_job.bronze_to_silver(bronze_df, lake, Run("run"))


def assert_three_released(lake):
    assert collect_rows(
        reports.layer_counts(lake.silver.read(), lake.quarantine.read())
    ) == [
        ("2024", "09", 1, 0, 1),
        ("2024", "10", 3, 1, 4),
    ]
    assert collect_rows(lake.quarantine.read(), "event_type", "user_id") == [
        ("CART", None)
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, 100])
def test_quarantine_replay_is_idempotent(
    lake, quarantined, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(repair, "BROADCAST_BYTES", broadcast_bytes)
    assert maintenance.replay_quarantine(lake).filter("released").count() == 3
    assert maintenance.replay_quarantine(lake.reopened()).filter("released").isEmpty()
    assert_three_released(lake)


@pytest.mark.parametrize("step", ["rewrite", "_swap_in"])
def test_replay_interrupted_between_writes_does_not_duplicate_rows(
    lake, quarantined, step
):
    with stopping(MonthlyTable, step), pytest.raises(Stop):
        maintenance.replay_quarantine(lake)
    maintenance.replay_quarantine(lake.reopened())
    assert_three_released(lake)


def test_replay_empties_quarantine_month_when_all_rows_are_released(spark, lake):
    quality_job.bronze_to_silver(
        events(spark, event(event_type="View")), lake, Run("run")
    )
    maintenance.replay_quarantine(lake)
    assert lake.quarantine.months() == [] and collect_rows(
        lake.silver.read(), "event_type"
    ) == [("view",)]


def test_extract_publishes_only_allowlisted_columns_partitioned_by_event_month(
    spark, lake
):
    publishing.publish_analyst_extract(
        lake,
        events(spark, event(event_time=format_event_time("11-01"))),
        ["event_date", "revenue"],
    )
    september_df = events(spark, event(event_time=format_event_time("09-30")))
    table = publishing.publish_analyst_extract(
        lake, september_df, ["event_date", "revenue"]
    )
    assert table.read().columns == ["event_date", "revenue", "year", "month"]
    assert table.months() == [SEPTEMBER] and "/gold/" in table.folder.path


def test_extract_drops_columns_removed_from_allowlist(spark, lake):
    publishing.publish_analyst_extract(lake, events(spark, event()))
    table = publishing.publish_analyst_extract(
        lake, events(spark, event()), ["product_id"]
    )
    assert collect_rows(table.read()) == [(1, "2024", "10")]


@pytest.mark.parametrize("column", ["user_id", "User_Session"])
def test_extract_rejects_sensitive_columns(spark, lake, column):
    with pytest.raises(ValueError, match="sensitive"):
        publishing.publish_analyst_extract(
            lake, events(spark, event()), ["event_date", column]
        )
    assert not lake.root.exists()


@pytest.mark.parametrize("rewrite", ["erase", "compact"])
def test_quarantine_rewrite_between_replays_does_not_duplicate_rows(
    spark, lake, quarantined, rewrite
):
    other_user_df = events(spark, event(user_id=99, price=None))
    lake.quarantine.append(other_user_df)
    with stopping(MonthlyTable, "rewrite"), pytest.raises(Stop):
        maintenance.replay_quarantine(lake)
    if rewrite == "compact":
        maintenance.compact(lake.quarantine)
        maintenance.replay_quarantine(lake.reopened())
    maintenance.erase_users(lake, other_user_df)
    maintenance.replay_quarantine(lake.reopened())
    assert_three_released(lake)


@pytest.mark.parametrize(
    "owner, step", [(MonthlyTable, "_move_in"), (Folder, "write_json")]
)
def test_erasure_covers_staged_files_of_interrupted_append(spark, lake, owner, step):
    with stopping(owner, step), pytest.raises(Stop):
        lake.silver.append_once(
            events(spark, event(user_id=1), event(user_id=2)), "batch"
        )
    maintenance.erase_users(lake, make_erasure_requests(spark, 1))
    assert 1 not in read_all_user_ids(lake.root)
    lake.silver.append_once(events(spark, event(user_id=2)), "batch")
    assert collect_rows(lake.silver.read(), "user_id") == [(2,)]


def test_interrupted_erasure_preserves_rows_of_other_users(spark, lake, fragmented):
    with stopping(MonthlyTable, "_swap_in"), pytest.raises(Stop):
        maintenance.erase_users(lake, make_erasure_requests(spark, 1))
    maintenance.erase_users(lake.reopened(), make_erasure_requests(spark, 1))
    assert_rows_equal(lake.silver.read(), [row for row in fragmented if row[6] != 1])
    assert 1 not in read_all_user_ids(lake.root)


def test_compaction_skips_months_near_target_file_count(lake, fragmented):
    files_before = list_data_files(lake.silver.folder)
    month_bytes = (
        lake.silver.files().filter("month = '10'").agg(F.sum("size_bytes")).first()[0]
    )
    maintenance.compact(lake.silver, month_bytes // 5 + 10)
    assert list_data_files(lake.silver.folder) == files_before


# Dummy secrets; the second is longer than the SHA-256 block size.
@pytest.mark.parametrize("secret", ["clé", "long " * 20])
def test_masking_uses_hmac_tokens_and_overwrites_only_the_target_month(
    spark, lake, secret
):
    def compute_token(message: str) -> str:
        return hmac.new(secret.encode(), message.encode(), "sha256").hexdigest()

    lake.silver.append(
        events(
            spark,
            event(month="09", user_session=""),
            event(user_id=-3, user_session=None),
        )
    )
    september_files = list_data_files(
        publishing.publish_masked_events(lake, secret).folder / SEPTEMBER.folder
    )
    table = publishing.publish_masked_events(lake, secret, [OCTOBER])
    assert collect_rows(table.read(), "month", "user_token", "session_token") == [
        ("09", compute_token("user:7"), compute_token("session:")),
        ("10", compute_token("user:-3"), None),
    ]
    assert list_data_files(
        table.folder / SEPTEMBER.folder
    ) == september_files and not read_all_user_ids(table.folder)
    assert not any(
        secret.encode() in path.read_bytes()
        for path in Path(lake.root.path).rglob("*")
        if path.is_file()
    )
    with pytest.raises(ValueError, match="not empty"):
        publishing.publish_masked_events(lake, "")
