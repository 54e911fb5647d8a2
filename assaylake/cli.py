"""Command-line interface with one subcommand per job. Run it as ``python -m assaylake`` or with spark-submit."""

import argparse
import logging
from collections.abc import Callable, Sequence
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from assaylake import schemas
from assaylake.functions.months import Month, in_months
from assaylake.operators import access, inventory, reconciliation, revenue, rule_sets
from assaylake.operators.quality import Run
from assaylake.operators.rule_sets import RuleSet
from assaylake.plans import (
    adoption,
    chunk_job,
    crawl,
    end_to_end,
    gold_loads,
    maintenance,
    publishing,
    quality_job,
    views,
)
from assaylake.plans.catch_up import catch_up as take_new_months
from assaylake.queries.directory import discover_queries
from assaylake.session import build_session
from assaylake.sources import catalog
from assaylake.sources.chunks import CHUNK_ROWS
from assaylake.sources.files import read_file_stream, list_files
from assaylake.sources.frames import create_local_df
from assaylake.sources.inputs import read_parquet
from assaylake.sources.lake import Lake
from assaylake.sources.storage import Folder
from assaylake.streaming import (
    access_alerts,
    aggregates,
    deduplicate,
    journeys,
    quality_gate,
)

log = logging.getLogger(__name__)

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], DataFrame | None]

STREAMING_JOBS = {
    "quality-gate": quality_gate.start_quality_gate,
    "gold": aggregates.start_gold_upsert,
    "hourly-health": aggregates.start_hourly_health,
    "deduplicate": deduplicate.start_deduplication,
    "visits": journeys.start_visits,
    "cart-matches": journeys.start_cart_matches,
}

_OPTIONS: dict[str, dict[str, Any]] = {
    "--lake": {"required": True, "help": "the lake's root folder or URI"},
    "--name": {
        "default": "lake",
        "help": "prefix of the lake's databases in the catalog",
    },
    "--months": {
        "nargs": "+",
        "type": Month.parse,
        "metavar": "YYYY-MM",
        "help": "by default, all that are there",
    },
    "--source": {
        "help": "events, as a catalog table or a Parquet path; by default the lake's own Bronze"
    },
    "--job-name": {"default": "assaylake", "help": "the start of the generated run id"},
    "--run-id": {"help": "give a stopped run's id to complete it"},
    "--rule-table": {
        "help": "take the rules from this table instead of using the set in force"
    },
    "--rule-set": {"default": "standard", "help": "the set to take from --rule-table"},
    "--chunk-rows": {
        "type": int,
        "default": CHUNK_ROWS,
        "help": "most rows in one CSV chunk",
    },
    "--max-columns": {
        "type": int,
        "default": crawl.MAX_COLUMNS,
        "help": "most header names over all chunks",
    },
    "--max-rules": {
        "type": int,
        "default": rule_sets.MAX_RULES,
        "help": "most rules in the set",
    },
    "--late-safe": {
        "action": "store_true",
        "help": "add late purchases to their day instead of replacing it",
    },
    "--snapshot": {"type": int, "help": "a snapshot number from the history"},
    "--snapshots": {
        "type": lambda numbers: [int(number) for number in numbers.split(",")],
        "default": [],
        "help": "snapshots, such as 1,3, to offer as views named daily_revenue_summary_at_<number>",
    },
    "--secret-file": {
        "required": True,
        "help": "a local file that holds the key of the tokens",
    },
    "--keep": {
        "type": int,
        "required": True,
        "help": "how many of the newest snapshots stay readable",
    },
    "--versioned-table": {
        "default": "gold",
        "choices": ["gold", "visits", "cart_matches", "hourly_health", "denial_alerts"],
    },
    "--table": {
        "default": "silver",
        "choices": [
            "silver",
            "quarantine",
            "dq_results",
            "unique_events",
            "purchase_times",
            "denied_requests",
        ],
    },
    "--requests": {
        "required": True,
        "help": "a catalog table or Parquet path with a user_id column",
    },
    "--policies": {
        "required": True,
        "help": "the role policies, as a catalog table or Parquet path",
    },
    "--target-mb": {
        "type": int,
        "default": maintenance.TARGET_FILE_BYTES // 2**20,
        "help": "wanted file size",
    },
    "--inbox": {"required": True, "help": "the folder in which Parquet files arrive"},
    "--every": {
        "help": "keep running at this interval, such as '1 minute'; by default stop once caught up"
    },
    "--files-per-batch": {"type": int, "default": 1_000},
    "--tables": {"required": True, "help": "the folder of the input tables"},
    "job": {"choices": list(STREAMING_JOBS)},
    "query": {
        "choices": sorted(discover_queries()),
        "metavar": "QUERY",
        "help": "the name of a ready-made query",
    },
    "statement": {"help": "SQL over the lake's tables and views"},
}
_LAKE_OPTIONS = ("--lake", "--name")
_RULE_OPTIONS = ("--rule-table", "--rule-set", "--max-rules")
_RUN_OPTIONS = ("--months", "--source", "--job-name", "--run-id", *_RULE_OPTIONS)
_STREAM_OPTIONS = ("--every", "--files-per-batch")

_COMMANDS: dict[str, tuple[Command, Sequence[str], Sequence[str]]] = {}


def command(
    *options: str, required: Sequence[str] = ()
) -> Callable[[Command], Command]:
    """Register the decorated function as a subcommand of the same name, with the given options."""

    def register(func: Command) -> Command:
        _COMMANDS[func.__name__.replace("_", "-")] = (func, options, required)
        return func

    return register


@command(*_LAKE_OPTIONS, *_RUN_OPTIONS, "--chunk-rows")
def run(spark: SparkSession, args: Arguments) -> DataFrame:
    """Land and validate events, load Gold, register the reports and verify the result."""
    source_df = _read_table(spark, args.source) if args.source else None
    rules = _rules(spark, args, source_df)
    return end_to_end.run_pipeline(
        _lake(spark, args), _run(args), args.months, source_df, rules, args.chunk_rows
    )


@command(*_LAKE_OPTIONS, "--job-name", "--late-safe")
def catch_up(spark: SparkSession, args: Arguments) -> DataFrame:
    """Process new or redelivered Bronze months through to Gold, and resume any interrupted run."""
    lake = _lake(spark, args)
    months = take_new_months(lake, Run.new(args.job_name), args.late_safe)
    return end_to_end.build_monthly_overview(lake).withColumn(
        "processed", in_months(months)
    )


@command(*_LAKE_OPTIONS, "--months", "--source", "--chunk-rows", required=["--source"])
def land(spark: SparkSession, args: Arguments) -> None:
    """Write events to Bronze as gzip CSV chunks, overwriting their month partitions."""
    _lake(spark, args).bronze.land(
        _read_table(spark, args.source), args.months, args.chunk_rows
    )


@command(*_LAKE_OPTIONS, "--months", "--max-columns")
def crawl_bronze(spark: SparkSession, args: Arguments) -> DataFrame:
    """Infer each month's schema from the Bronze chunks."""
    return crawl.crawl_bronze(
        _lake(spark, args), months=args.months, max_columns=args.max_columns
    )


@command(*_LAKE_OPTIONS, *_RUN_OPTIONS)
def check(spark: SparkSession, args: Arguments) -> DataFrame:
    """Validate months against the rules, and write Silver, Quarantine and the data quality report."""
    lake = _lake(spark, args)
    if not args.source:
        return chunk_job.check_bronze(
            lake, _run(args), args.months, _rules(spark, args, None)
        )
    df = _read_table(spark, args.source)
    return quality_job.bronze_to_silver(
        df, lake, _run(args), args.months, _rules(spark, args, df)
    ).summary()


@command(
    *_LAKE_OPTIONS,
    *_RULE_OPTIONS,
    "--job-name",
    "--run-id",
    required=["--rule-table", "--rule-set"],
)
def adopt(spark: SparkSession, args: Arguments) -> DataFrame:
    """Activate a rule set: move stored rows between Silver and Quarantine, and correct Gold."""
    lake = _lake(spark, args)
    rules_df = _read_table(spark, args.rule_table)
    return adoption.adopt_rule_set(
        lake, rules_df, args.rule_set, _run(args), max_rules=args.max_rules
    )


@command(*_LAKE_OPTIONS)
def adopted_rules(spark: SparkSession, args: Arguments) -> DataFrame:
    """List the rules of the active rule set and of previous rule sets."""
    return _lake(spark, args).rule_book.history()


@command(*_LAKE_OPTIONS, "--months", "--late-safe")
def load_gold(spark: SparkSession, args: Arguments) -> DataFrame:
    """Upsert months of Silver into Gold."""
    lake = _load_recovered_lake(spark, args)
    gold = gold_loads.create_gold(lake)
    silver_df = lake.silver.read(args.months)
    if args.late_safe:
        gold_loads.restate_months(
            lake,
            silver_df,
            args.months or {*lake.silver.months(), *lake.buyer_days.months()},
        )
    else:
        gold_loads.load_months(gold, silver_df)
    return gold.history()


@command(*_LAKE_OPTIONS, "--snapshot")
def gold(spark: SparkSession, args: Arguments) -> DataFrame:
    """Read the current Gold table, or time travel to a snapshot."""
    return _lake(spark, args).gold.read(args.snapshot)


@command(*_LAKE_OPTIONS)
def history(spark: SparkSession, args: Arguments) -> DataFrame:
    """List Gold's snapshots."""
    return _lake(spark, args).gold.history()


@command(*_LAKE_OPTIONS, "--snapshot", required=["--snapshot"])
def rollback(spark: SparkSession, args: Arguments) -> DataFrame:
    """Roll Gold back to an earlier snapshot."""
    _lake(spark, args).gold.rollback(args.snapshot)
    return history(spark, args)


@command(*_LAKE_OPTIONS, "--keep", "--versioned-table")
def expire(spark: SparkSession, args: Arguments) -> DataFrame:
    """Expire old snapshots of Gold or a streaming output table, and free their storage."""
    table = getattr(_lake(spark, args), args.versioned_table)
    table.expire(args.keep)
    return table.history()


@command(*_LAKE_OPTIONS)
def audit_gold(spark: SparkSession, args: Arguments) -> DataFrame:
    """Count the Gold rows that are invalid, missing, overwritten or stale."""
    lake = _lake(spark, args)
    return revenue.check_gold_invariants(
        lake.gold.read(), lake.silver.read(), lake.dq_results.months()
    )


@command(*_LAKE_OPTIONS, "--months")
def reconcile(spark: SparkSession, args: Arguments) -> DataFrame:
    """Reconcile Silver and Quarantine against Bronze at row level."""
    lake = _lake(spark, args)
    bronze_df = chunk_job.bronze_events(lake, args.months)
    return reconciliation.reconcile_rows(
        bronze_df, quality_job.read_stored_layers(lake, args.months)
    )


@command(*_LAKE_OPTIONS)
def dictionary(spark: SparkSession, args: Arguments) -> DataFrame:
    """Describe Gold's columns."""
    lake = _lake(spark, args)
    views.register_layers(lake, "gold")
    return catalog.build_data_dictionary(spark, lake.gold.versions.name)


@command(*_LAKE_OPTIONS)
def footprint(spark: SparkSession, args: Arguments) -> DataFrame:
    """Report each partition's file count and size against the scan limits."""
    return inventory.partition_footprint(list_files(_lake(spark, args).root))


@command(*_LAKE_OPTIONS)
def pending(spark: SparkSession, args: Arguments) -> DataFrame:
    """List the Bronze months that are unvalidated or were redelivered after validation."""
    return inventory.months_to_check(list_files(_lake(spark, args).root)).filter(
        "status <> 'current'"
    )


@command(*_LAKE_OPTIONS, "--snapshots", "statement")
def sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Register the lake's tables and views, and run a SQL statement."""
    lake = _lake(spark, args)
    views.register_lake(lake)
    views.register_snapshots(lake, args.snapshots)
    return spark.sql(args.statement)


@command(*_LAKE_OPTIONS, *_RULE_OPTIONS)
def repair(spark: SparkSession, args: Arguments) -> DataFrame:
    """Repair quarantined events, and release those that then pass validation."""
    lake = _lake(spark, args)
    repaired_df = maintenance.replay_quarantine(
        lake, _rules(spark, args, lake.quarantine.read())
    )
    return repaired_df.groupBy(*schemas.PARTITION_COLUMNS, "released").count()


@command(*_LAKE_OPTIONS, "--requests")
def erase(spark: SparkSession, args: Arguments) -> DataFrame:
    """Delete the events of users who requested erasure."""
    return maintenance.erase_users(
        _lake(spark, args), _read_table(spark, args.requests)
    )


@command(*_LAKE_OPTIONS, "--target-mb", "--table")
def compact(spark: SparkSession, args: Arguments) -> DataFrame:
    """Compact the small files of Silver or another table that streaming jobs append to."""
    return maintenance.compact(
        getattr(_load_recovered_lake(spark, args), args.table), args.target_mb * 2**20
    )


@command(*_LAKE_OPTIONS)
def publish(spark: SparkSession, args: Arguments) -> None:
    """Publish the product table and the buyer sketches for analysts."""
    lake = _load_recovered_lake(spark, args)
    publishing.publish_analyst_extract(lake, lake.silver.read())
    publishing.publish_buyer_summaries(lake, lake.silver.read())


@command(*_LAKE_OPTIONS, "--months", "--secret-file")
def publish_masked(spark: SparkSession, args: Arguments) -> None:
    """Publish valid events for analysts, with user and session IDs replaced by keyed tokens."""
    secret = Path(args.secret_file).read_text(encoding="utf-8").removesuffix("\n")
    publishing.publish_masked_events(
        _load_recovered_lake(spark, args), secret, args.months
    )


@command("job", *_LAKE_OPTIONS, "--inbox", *_STREAM_OPTIONS)
def stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job on the event files that arrive in a directory."""
    events_df = read_file_stream(
        Folder(spark, args.inbox), schemas.EVENTS, args.files_per_batch
    )
    STREAMING_JOBS[args.job](
        events_df, _lake(spark, args), every=args.every
    ).awaitTermination()


@command(*_LAKE_OPTIONS, *_STREAM_OPTIONS, *_RULE_OPTIONS)
def watch_bronze(spark: SparkSession, args: Arguments) -> None:
    """Validate CSV chunks as they land in Bronze, routing rows to Silver or Quarantine."""
    lake = _lake(spark, args)
    rules = _rules(spark, args, None)
    quality_gate.start_file_ingest(
        lake, args.files_per_batch, rules, args.every
    ).awaitTermination()


@command(*_LAKE_OPTIONS, "--inbox", "--policies", *_STREAM_OPTIONS)
def watch_access(spark: SparkSession, args: Arguments) -> None:
    """Raise denial alerts from the access log files that arrive in a directory."""
    requests_df = read_file_stream(
        Folder(spark, args.inbox), schemas.ACCESS_REQUESTS, args.files_per_batch
    )
    lake = _lake(spark, args)
    grants = access.load_grants(
        _read_table(spark, args.policies), lake.root / "audit" / "policy_problems"
    )
    access_alerts.start_denial_alerts(
        requests_df, grants, lake, every=args.every
    ).awaitTermination()


@command("query", "--tables")
def query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a predefined query on a directory of input tables."""
    return discover_queries()[args.query](spark, args.tables)


@command()
def queries(spark: SparkSession, args: Arguments) -> DataFrame:
    """List the predefined queries."""
    rows = [
        (name, func.__doc__.splitlines()[0])
        for name, func in discover_queries().items()
    ]
    return create_local_df(
        spark, rows, schemas.build_schema(query=schemas.TEXT, returns=schemas.TEXT)
    )


def _lake(spark: SparkSession, args: Arguments) -> Lake:
    return Lake(spark, args.lake, args.name)


def _load_recovered_lake(spark: SparkSession, args: Arguments) -> Lake:
    """Return the lake after completing any interrupted rule set adoption, for jobs that depend on Silver."""
    lake = _lake(spark, args)
    adoption.resume_adoption(lake)
    return lake


def _run(args: Arguments) -> Run:
    current_run = Run(args.run_id) if args.run_id else Run.new(args.job_name)
    log.info("run id: %s", current_run.id)
    return current_run


def _read_table(spark: SparkSession, name_or_path: str) -> DataFrame:
    return (
        read_parquet(spark, name_or_path)
        if "/" in name_or_path
        else spark.table(name_or_path)
    )


def _rules(
    spark: SparkSession, args: Arguments, events_df: DataFrame | None
) -> RuleSet | None:
    if not args.rule_table:
        return None
    schema = _lake(spark, args).bronze.schema if events_df is None else events_df.schema
    rules = rule_sets.load_rule_set(
        _read_table(spark, args.rule_table), args.rule_set, schema, args.max_rules
    )
    return RuleSet(args.rule_set, rules)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="assaylake", description="Run the jobs of an event lake."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (func, options, required) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=func.__doc__, description=func.__doc__
        )
        for option in options:
            subparser.add_argument(
                option,
                **_OPTIONS[option] | ({"required": True} if option in required else {}),
            )
        subparser.add_argument(
            "--output",
            help="write the result to this new Parquet folder instead of showing it",
        )
        subparser.add_argument(
            "--show", type=int, default=100, help="how many rows of the result to show"
        )
        subparser.set_defaults(command=func)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"assaylake {args.command.__name__}"
    )
    result_df = args.command(spark, args)
    if result_df is not None and args.output:
        result_df.write.parquet(args.output)
    elif result_df is not None:
        result_df.show(args.show, truncate=False)
