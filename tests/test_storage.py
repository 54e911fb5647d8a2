"""Tests for journals, scratch space and concurrent job execution."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from assaylake.concurrency import run_concurrently
from assaylake.functions.columns import text_literal
from assaylake.functions.months import Month
from assaylake.sources.scratch import Scratch, get_checkpoint_folder
from assaylake.sources.storage import Folder, Journal
from tests.support import event, events


def test_journal_returns_latest_entry_and_rejects_overwrites(spark, tmp_path):
    folder = Folder(spark, str(tmp_path / "journal"))
    assert Journal(folder).last() is None
    for number in range(1, 12):
        Journal(folder).append({"number": number, "text": "é"})
        assert Journal(folder).last() == {"number": number, "text": "é"}
    with pytest.raises(FileExistsError):
        Journal(folder).write(3, {})
    assert spark.read.json(folder.path).count() == 11


def test_scratch_uses_checkpoint_dir_and_deletes_only_its_own_folder(spark):
    other_scratch = Scratch(spark)
    with Scratch(spark) as scratch:
        materialized_df, metrics = scratch.keep_and_measure(
            spark.range(5), highest="max(id)"
        )
        assert (materialized_df.count(), metrics.highest) == (5, 4)
        assert scratch.folder.path.startswith(get_checkpoint_folder(spark).path + "/")
    assert not scratch.folder.exists() and other_scratch.folder.exists()


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf=SimpleNamespace(get=lambda key, default: default),
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(cluster_session)


def test_append_once_is_idempotent_per_token(spark, lake):
    for token in ("a", "b", "a"):
        lake.silver.append_once(events(spark, event(), event(month="11")), token)
    assert lake.silver.read().count() == 4
    assert len(list(Path(lake.silver.folder.path).rglob("*.parquet"))) == 4


@pytest.mark.parametrize(
    "text", ["2024-1", "24-10", "2024", "2024-10' OR '1", "../..-10"]
)
def test_month_parse_requires_yyyy_mm_format(text):
    with pytest.raises(ValueError, match="four and two digits"):
        Month.parse(text)


def test_concurrent_journal_reads_return_same_latest_entry(spark, tmp_path):
    folder = Folder(spark, str(tmp_path / "journal"))
    Journal(folder).append({"only": "entry"})
    shared_journal = Journal(folder)
    assert (
        run_concurrently(spark, *[shared_journal.last] * 8) == [{"only": "entry"}] * 8
    )


@pytest.mark.parametrize(
    "text", ["it's", "back\\slash\\", "${spark.app.name}", "\\u0024", "two\nlines %_"]
)
def test_text_literal_escapes_special_characters(spark, text):
    assert spark.sql(f"SELECT {text_literal(text)}").first()[0] == text


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    completed_counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark,
            lambda: 1 / 0,
            lambda: completed_counts.append(spark.range(3).count()),
        )
    assert completed_counts == [3] and run_concurrently(
        spark, lambda: "a", lambda: "b"
    ) == ["a", "b"]
