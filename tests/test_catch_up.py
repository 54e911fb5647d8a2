"""Tests that the scheduled catch-up run detects which months to process. All uploaded lines are synthetic."""

import os
from pathlib import Path

import pytest

from assaylake import cli
from assaylake.operators.quality import Run
from assaylake.plans import end_to_end, gold_loads, quality_job
from assaylake.plans.catch_up import DeliveryCheckpoint, catch_up
from assaylake.sources.versioned import VersionedTable
from tests.support import (
    NOVEMBER,
    OCTOBER,
    SEPTEMBER,
    Stop,
    format_event_time,
    event,
    events,
    collect_rows,
    stopping,
    write_chunk,
)

HEADER = "event_time,event_type,product_id,price,user_id"
TWO_MONTH_EVENTS = [
    event(month="09", event_time=format_event_time("09-01")),
    event(),
    event(price=-1.0),
]


def get_file_mtimes(lake) -> dict:
    return {
        path: path.stat().st_mtime_ns
        for path in Path(lake.root.path).rglob("*")
        if path.is_file()
    }


def read_revenue_view(lake) -> list[tuple]:
    return collect_rows(
        lake.spark.table(lake.catalog_name("gold", "monthly_revenue_audit")),
        "month",
        "monthly_revenue",
    )


def test_reads_only_new_or_changed_months_and_writes_nothing_when_up_to_date(
    spark, lake
):
    end_to_end.run_pipeline(
        lake, Run("by hand"), source=events(spark, *TWO_MONTH_EVENTS)
    )
    # Corrupt September's chunk while preserving its size and modification time.
    september_chunk = Path(lake.bronze.any_file(SEPTEMBER).path)
    original_stat = september_chunk.stat()
    september_chunk.write_bytes(b"x" * original_stat.st_size)
    os.utime(september_chunk, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))

    lake.bronze.land(events(spark, event(price=4.0)))
    write_chunk(
        lake, NOVEMBER, "a", HEADER, f"{format_event_time('11-02')},purchase,1,2,7"
    )
    assert catch_up(lake.reopened(), Run("nightly")) == [OCTOBER, NOVEMBER]
    write_chunk(
        lake,
        NOVEMBER,
        "b",
        HEADER,
        f"{format_event_time('11-02')},purchase,1,3,7",
        "cut",
    )
    assert catch_up(lake.reopened(), Run("nightly")) == [NOVEMBER]
    assert (
        read_revenue_view(lake) == [("09", 10.0), ("10", 4.0), ("11", 5.0)]
        and lake.quarantine.read().isEmpty()
    )

    mtimes_before = get_file_mtimes(lake)
    assert (
        catch_up(lake.reopened(), Run("nightly")) == []
        and get_file_mtimes(lake) == mtimes_before
    )


@pytest.mark.parametrize(
    "owner, method",
    [
        (quality_job.QualityCheck, "write_quarantine"),
        (gold_loads, "load_months"),
        (DeliveryCheckpoint, "mark_done"),
    ],
)
def test_next_run_recovers_from_crash_without_duplicates(spark, lake, owner, method):
    lake.bronze.land(events(spark, *TWO_MONTH_EVENTS))
    with stopping(owner, method), pytest.raises(Stop):
        catch_up(lake, Run("stopped"))
    assert catch_up(lake.reopened(), Run("next")) == [SEPTEMBER, OCTOBER]
    assert collect_rows(quality_job.layer_inventory(lake)) == [
        ("2024", "09", 1, 0, 10.0, 6),
        ("2024", "10", 1, 1, 10.0, 6),
    ]
    assert lake.gold.sources_after(0) == ["2024-09", "2024-10"]


def test_reloads_redelivered_month_after_crash_between_snapshots(
    spark, lake, monkeypatch
):
    def commit_first_then_crash(table, loads):
        monkeypatch.undo()
        table.commit(loads[:1])
        raise Stop

    lake.bronze.land(events(spark, *TWO_MONTH_EVENTS))
    monkeypatch.setattr(VersionedTable, "commit", commit_first_then_crash)
    with pytest.raises(Stop):
        catch_up(lake, Run("stopped"))
    lake.bronze.land(
        events(
            spark, event(month="09", event_time=format_event_time("09-01"), price=3.0)
        )
    )
    catch_up(lake.reopened(), Run("next"))
    assert lake.gold.sources_after(0) == ["2024-09", "2024-10", "2024-09"]
    assert read_revenue_view(lake) == [("09", 3.0), ("10", 10.0)]


def test_late_safe_mode_persists_across_cli_runs(spark, lake):
    command = ["catch-up", "--lake", lake.root.path, "--name", lake.name]
    cli.main(command)
    lake.bronze.land(events(spark, event()))
    cli.main([*command, "--late-safe"])
    lake.bronze.land(events(spark, event(month="11", price=1.0)))
    cli.main(command)
    assert read_revenue_view(lake) == [("10", 11.0)]
