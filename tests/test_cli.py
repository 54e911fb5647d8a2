"""End-to-end tests for the command-line interface."""

import uuid

import pytest
from pyspark.sql import functions as F

from assaylake import cli
from assaylake.operators.quality import Run
from assaylake.plans import end_to_end, gold_loads
from assaylake.schemas import QUALITY_RULES
from assaylake.sources.frames import create_local_df
from tests.support import OCTOBER, format_event_time, event, events, collect_rows


@pytest.fixture
def run(spark, lake, tmp_path):
    """Return a function that runs a CLI command against the test lake and reads its output, if any."""

    def run_command(*args: str):
        output_path = tmp_path / uuid.uuid4().hex
        cli.main(
            [
                *args,
                "--lake",
                lake.root.path,
                "--name",
                lake.name,
                "--output",
                str(output_path),
            ]
        )
        return spark.read.parquet(str(output_path)) if output_path.exists() else None

    return run_command


@pytest.fixture
def source(spark, tmp_path) -> str:
    rows = [
        event(month="09", event_time=format_event_time("09-01")),
        event(),
        event(user_id=8),
        event(event_type="PURCHASE"),
    ]
    events_df = events(spark, *rows).withColumn("channel", F.lit("app"))
    events_df.write.partitionBy("year", "month").parquet(str(tmp_path / "in"))
    return str(tmp_path / "in")


def test_run_command_executes_full_pipeline(spark, lake, run, source):
    assert collect_rows(run("run", "--source", source, "--months", "2024-09")) == [
        ("2024", "09", 1, 0, 1, 10.0, 1)
    ]
    assert collect_rows(run("run", "--source", source, "--months", "2024-10"))[1] == (
        "2024",
        "10",
        2,
        1,
        1,
        20.0,
        2,
    )
    assert collect_rows(spark.table(lake.silver.name).groupBy("channel").count()) == [
        ("app", 3)
    ]
    health_sql = (
        f"SELECT month, data_health_score FROM {lake.name}_gold.data_health_score"
    )
    assert collect_rows(run("sql", health_sql)) == [("09", 100.0), ("10", 66.666667)]
    assert run("dictionary").filter("has_comment").count() == 5
    assert set(collect_rows(run("audit-gold"), "violations")) == {(0,)}


def test_jobs_run_as_individual_commands(spark, lake, run, source, tmp_path):
    run("land", "--source", source, "--chunk-rows", "2")
    assert collect_rows(
        run("check", "--months", "2024-10", "--run-id", "r1"), "valid_records"
    ) == [(2,)]
    assert collect_rows(run("pending"), "month", "status") == [("09", "unchecked")]
    assert collect_rows(run("check", "--run-id", "r1"), "month") == [("09",)]
    assert collect_rows(run("reconcile")) == [
        ("2024", "09", 1, 1, 0, 0),
        ("2024", "10", 3, 3, 0, 0),
    ]
    assert collect_rows(run("load-gold"), "source") == [("2024-09",), ("2024-10",)]
    assert collect_rows(run("repair")) == [("2024", "10", True, 1)]
    run("load-gold", "--months", "2024-10")
    assert collect_rows(run("gold"), "purchase_count") == [(1,), (3,)]
    assert collect_rows(run("gold", "--snapshot", "2"), "purchase_count") == [
        (1,),
        (2,),
    ]
    run("rollback", "--snapshot", "1")
    assert collect_rows(run("expire", "--keep", "1"), "snapshot_no", "total_rows") == [
        (4, 1)
    ]
    assert collect_rows(run("compact"), "files_after") == [(1,), (1,)]
    events(spark, event(user_id=8)).write.parquet(str(tmp_path / "requests"))
    assert collect_rows(run("erase", "--requests", str(tmp_path / "requests"))) == [
        ("2024", "10", 1, 0)
    ]
    run("publish")
    gold_tables_df = (
        run("footprint")
        .filter("layer = 'gold' AND within_reporting_cap")
        .select("table_name")
        .distinct()
    )
    assert collect_rows(gold_tables_df) == [
        ("buyer_summaries",),
        ("daily_revenue_summary_versions",),
        ("product_activity",),
    ]


def test_stream_command_runs_quality_gate(spark, lake, run, tmp_path):
    events(spark, event(), event(price=None)).write.parquet(str(tmp_path / "inbox"))
    run("stream", "quality-gate", "--inbox", str(tmp_path / "inbox"))
    assert (lake.silver.read().count(), lake.quarantine.read().count()) == (1, 1)


def test_stream_resumes_after_snapshot_expiration(spark, lake, run, tmp_path):
    inbox = str(tmp_path / "inbox")
    for time_of_day in ("12:00:00", "12:20:00", "12:40:00"):
        events(
            spark, event(event_time=format_event_time("10-05", time_of_day))
        ).write.mode("append").parquet(inbox)
        run("stream", "visits", "--inbox", inbox)
        run("expire", "--versioned-table", "visits", "--keep", "1")
    assert collect_rows(lake.visits.versions.read(), "event_count") == [(3,)]


def test_runs_and_lists_built_in_queries(spark, shop_tables, capsys):
    cli.main(["query", "bronze_profile", "--tables", shop_tables])
    assert "negative_price" in capsys.readouterr().out
    cli.main(["queries"])
    assert "bronze_profile" in capsys.readouterr().out


def test_verification_detects_missing_and_modified_rows(spark, lake):
    end_to_end.run_pipeline(
        lake, Run("run"), source=events(spark, event(), event(price=-1.0))
    )
    lake.quarantine.clear([OCTOBER])
    with pytest.raises(RuntimeError, match="do not match the run's report"):
        end_to_end.verify_counts(lake, Run("run"), [OCTOBER])
    lake.gold.upsert(lake.gold.read().withColumn("total_revenue", F.lit(9.0)), "edit")
    with pytest.raises(RuntimeError, match="does not match the valid rows"):
        end_to_end.verify_gold(lake, [OCTOBER])


def test_verification_detects_quarantined_row_loaded_under_new_gold_key(spark, lake):
    end_to_end.run_pipeline(
        lake,
        Run("run"),
        source=events(spark, event(), event(price=-5.0, category_code="new")),
    )
    gold_loads.load_months(lake.gold, lake.quarantine.read())
    with pytest.raises(RuntimeError, match="does not match the valid rows.*new"):
        end_to_end.verify_gold(lake, [OCTOBER])
    end_to_end.run_pipeline(
        lake, Run("rerun"), source=events(spark, event(category_code="redelivered"))
    )


def test_adopt_command_applies_rule_set(spark, lake, run, source, tmp_path):
    run("check", "--source", source)
    rules_df = create_local_df(
        spark, [(1, "loose", "user", "complete", "user_id", None, None)], QUALITY_RULES
    )
    rules_df.write.parquet(str(tmp_path / "rules"))
    moved_counts_df = run(
        "adopt", "--rule-table", str(tmp_path / "rules"), "--rule-set", "loose"
    )
    assert collect_rows(moved_counts_df, "month", "released") == [("09", 0), ("10", 1)]
    assert collect_rows(lake.silver.read().groupBy("channel").count()) == [("app", 4)]


def test_queries_snapshots_by_name_and_publishes_masked_events(
    spark, lake, run, source, tmp_path
):
    run("run", "--source", source)
    snapshot_sql = f"SELECT month FROM {lake.gold.name}_at_1"
    assert collect_rows(run("sql", snapshot_sql, "--snapshots", "1,2")) == [("09",)]
    # Dummy secret, used only in this test.
    (tmp_path / "secret").write_text("made-up\n")
    run(
        "publish-masked",
        "--secret-file",
        str(tmp_path / "secret"),
        "--months",
        "2024-10",
    )
    assert (
        spark.read.parquet(f"{lake.root}/gold/masked_events")
        .select("user_token")
        .distinct()
        .count()
        == 2
    )
