"""Data lake layout: the storage path and catalog name of each table."""

import re
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from assaylake import schemas
from assaylake.sources import catalog
from assaylake.sources.chunks import ChunkTable
from assaylake.sources.monthly import Guard, MonthlyTable
from assaylake.sources.rule_book import RuleSetRegistry
from assaylake.sources.scratch import Scratch
from assaylake.sources.storage import Folder
from assaylake.sources.versioned import VersionedTable

BRONZE_EVENTS = "bronze/events"


class Lake:
    """The tables of a data lake, stored under one root as ``<layer>/<table>``.

    Access is granted per folder and per database, so each layer has its own folder and database. For
    example, ``silver/events`` in a lake named ``shop`` is ``shop_silver.events`` in the catalog.
    """

    def __init__(
        self, spark: SparkSession, root: str, name: str = "lake", guarded: bool = True
    ):
        if not re.fullmatch(r"[a-z][a-z0-9_]*", name):
            raise ValueError(
                f"a lake's name is made of lower-case letters, digits and underscores: {name!r}"
            )
        self.spark = spark
        self.root = Folder(spark, root)
        self.name = name

        # While a rule set migration is incomplete, Silver and Quarantine reject all other writes.
        self.rule_book = RuleSetRegistry(self.root / "_rule_sets")
        guard = self.rule_book.require_settled if guarded else None

        # Crawler output: typed rows from the well-formed lines of uploaded chunks, and each month's discovered columns.
        self.crawled_events = self.table("bronze", "crawled_events", schemas.EVENTS)
        self.crawled_columns = self.table(
            "bronze", "crawled_columns", schemas.CRAWLED_COLUMNS
        )
        self.bronze = ChunkTable(
            self.root / BRONZE_EVENTS,
            schemas.EVENTS,
            self.catalog_name("bronze", "events"),
            self.crawled_events,
        )
        self.silver = self.table("silver", "events", schemas.EVENTS, guard)
        self.quarantine = self.table("quarantine", "events", schemas.QUARANTINE, guard)
        self.dq_results = self.table("dq_results", "events", schemas.DQ_RESULTS)
        gold_schema = schemas.with_column_comments(schemas.GOLD, schemas.GOLD_COMMENTS)
        self.gold = self.versioned_table(
            "gold", "daily_revenue_summary", gold_schema, schemas.GOLD_KEY
        )
        self.layers: dict[str, MonthlyTable | VersionedTable] = {
            "bronze": self.bronze,
            "silver": self.silver,
            "quarantine": self.quarantine,
            "dq_results": self.dq_results,
            "gold": self.gold,
        }

        # Each delivery's purchases by day, category and buyer, used to recompute Gold when data arrives late.
        self.buyer_days = self.table("silver", "buyer_days", schemas.BUYER_DAYS)

        # Parsing results for externally uploaded chunks: all lines, malformed lines and per-file counts.
        self.parsed_lines = self.table("bronze", "parsed_lines", schemas.PARSED_LINES)
        self.malformed_lines = self.table(
            "quarantine", "malformed_lines", schemas.MALFORMED_LINES
        )
        self.file_ledger = self.table("dq_results", "landed_files", schemas.FILE_LEDGER)

        # Streaming output tables, partitioned by event time rather than arrival time.
        self.unique_events = self.table(
            "silver", "unique_events", schemas.UNIQUE_EVENTS
        )
        self.visits = self.versioned_table(
            "silver", "visits", schemas.VISITS, ["user_id", "visit_start"]
        )
        self.purchase_times = self.table(
            "silver", "purchase_times", schemas.PURCHASE_TIMES
        )
        self.cart_matches = self.versioned_table(
            "silver",
            "cart_matches",
            schemas.CART_MATCHES,
            ["user_id", "product_id", "carted_at"],
        )
        self.hourly_health = self.versioned_table(
            "dq_results",
            "hourly_health",
            schemas.HOURLY_HEALTH,
            ["is_timed", "hour_start"],
        )
        self.denied_requests = self.table(
            "audit", "denied_requests", schemas.DENIED_REQUESTS
        )
        self.denial_alerts = self.versioned_table(
            "audit",
            "denial_alerts",
            schemas.DENIAL_ALERTS,
            ["principal_id", "hour_start"],
        )

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in shared scratch space that lasts for the lifetime of the application."""
        root = Scratch(spark).folder.path
        return cls(spark, root, f"scratch_{root[-12:]}")

    def reopened(self) -> "Lake":
        """Return a fresh instance of this lake, as a new job would open it."""
        return Lake(self.spark, self.root.path, self.name)

    def unguarded(self) -> "Lake":
        """Return an instance of this lake without the write guard, for use by the in-progress rule set migration."""
        return Lake(self.spark, self.root.path, self.name, guarded=False)

    def derived_tables_naming_users(self) -> list[MonthlyTable]:
        """Return the tables containing user IDs, other than the Bronze, Silver and Quarantine event tables."""
        version_tables = [self.visits.versions, self.cart_matches.versions]
        return [
            self.buyer_days,
            self.unique_events,
            self.purchase_times,
            *version_tables,
        ]

    def catalog_name(self, layer: str, table: str) -> str:
        return f"{self.name}_{layer}.{table}"

    def create_databases(self, *layers: str) -> None:
        for layer in layers:
            catalog.create_database(
                f"{self.name}_{layer}", self.root / "_databases" / layer
            )

    def table(
        self, layer: str, table: str, schema: StructType, guard: Guard | None = None
    ) -> MonthlyTable:
        return MonthlyTable(
            self.root / layer / table, schema, self.catalog_name(layer, table), guard
        )

    def versioned_table(
        self, layer: str, table: str, schema: StructType, keys: Sequence[str]
    ) -> VersionedTable:
        return VersionedTable(
            self.root / layer, table, schema, keys, self.catalog_name(layer, table)
        )

    def stream_checkpoint(self, stream_name: str) -> Folder:
        """Return the checkpoint location for a streaming query that writes to this lake."""
        return self.root / "_checkpoints" / stream_name
