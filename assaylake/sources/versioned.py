"""A keyed, merge-on-read table with time travel, built from two plain tables.

``<table>_versions`` is append-only. Each load appends only the rows it inserts, updates or
deletes, tagged with its load ID. ``<table>_snapshots`` is the commit log, with one entry per
completed load, written last. Reads join the two and keep the latest version of each key, so rows
from an uncommitted load are never visible.
"""

import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from assaylake.functions.months import Month
from assaylake.operators import merge
from assaylake.operators.merge import (
    CHANGE_TYPE_COLUMN,
    DELETE,
    INSERT,
    LOAD_NO_COLUMN,
    UPDATE,
)
from assaylake.schemas import (
    BIGINT,
    DATE,
    PARTITION_FIELDS,
    PARTITION_COLUMNS,
    TEXT,
    TIMESTAMP,
    concat_schemas,
    build_schema,
)
from assaylake.sources import catalog
from assaylake.sources.frames import create_empty_df
from assaylake.sources.monthly import MonthlyTable, well_sized
from assaylake.sources.scratch import Scratch
from assaylake.sources.storage import Folder, Journal

SNAPSHOT_SCHEMA = build_schema(
    snapshot_no=BIGINT,
    committed_at=TIMESTAMP,
    operation=TEXT,
    source=TEXT,
    load_id=TEXT,
    inserted_rows=BIGINT,
    replaced_rows=BIGINT,
    deleted_rows=BIGINT,
    total_rows=BIGINT,
)

# SQL functions that convert dates and timestamps to and from epoch values, independent of the session time zone.
_EPOCH_CONVERSIONS = {
    DATE: ("unix_date", "date_from_unix_date"),
    TIMESTAMP: ("unix_micros", "timestamp_micros"),
}

_SNAPSHOT_STATE_SQL = """
SELECT {columns}
FROM (
    SELECT v.*, row_number() OVER (PARTITION BY {identity} ORDER BY s.snapshot_no DESC) AS _age
    FROM {versions} v JOIN (SELECT load_id, snapshot_no FROM {snapshots}) s ON v._load_id = s.load_id
)
WHERE _age = 1 AND _change <> 'delete'
"""


class SnapshotError(LookupError):
    """Raised when the requested snapshot was never committed or has expired."""


@dataclass(frozen=True)
class PendingLoad:
    """A staged load whose rows are written but not visible until it is committed as ``snapshot_no``."""

    snapshot_no: int
    source: str
    load_id: str
    inserted_rows: int
    replaced_rows: int
    deleted_rows: int


class VersionedTable:
    """A table that supports upserts, deletes, time travel, rollback and snapshot expiration.

    Only one job may write at a time. A second writer that started from the same snapshot fails on commit.
    """

    def __init__(
        self,
        layer_dir: Folder,
        table: str,
        schema: StructType,
        keys: Sequence[str],
        name: str | None = None,
    ):
        self.spark = layer_dir.spark
        self.name = name
        self.keys = list(keys)
        self.columns = schema.names
        self.values = [
            column
            for column in schema.names
            if column not in (*keys, *PARTITION_COLUMNS)
        ]
        versions_schema = concat_schemas(
            schema[: -len(PARTITION_FIELDS)],
            build_schema(_load_id=TEXT, _change=TEXT),
            PARTITION_FIELDS,
        )
        self.versions = MonthlyTable(
            layer_dir / f"{table}_versions",
            versions_schema,
            name and f"{name}_versions",
        )
        self._snapshots = Journal(layer_dir / f"{table}_snapshots")
        self._expiries = Journal(self._snapshots.folder / "_expiries")
        self._identity = [*PARTITION_COLUMNS, *self.keys]

    def create(self) -> None:
        """Create an empty table with the declared schema if it does not exist."""
        self.versions.create()

    def exists(self) -> bool:
        """Return whether the table has been created or loaded. Catalog registration alone does not count."""
        return self.versions.was_created() or bool(self.latest())

    def register(self) -> None:
        """Register the versions and snapshots tables, plus a view of the current rows under the table's name."""
        self.versions.register()
        catalog.register_table(
            f"{self.name}_snapshots", self._snapshots.folder, SNAPSHOT_SCHEMA, "json"
        )
        query = self._state_query(self.versions.name, f"{self.name}_snapshots")
        catalog.register_view(self.spark, self.name, query)

    def register_snapshot(self, snapshot_no: int) -> str:
        """Register a view pinned to a snapshot and return its name. The view is valid until the snapshot expires."""
        view_name = f"{self.name}_at_{self._readable(snapshot_no)}"
        if not self.spark.catalog.tableExists(self.name):
            self.register()
        commits_sql = (
            f"(SELECT * FROM {self.name}_snapshots WHERE snapshot_no <= {snapshot_no})"
        )
        catalog.register_view(
            self.spark, view_name, self._state_query(self.versions.name, commits_sql)
        )
        return view_name

    def comment_columns(self, comments: Mapping[str, str]) -> None:
        """Persist column comments, and update the catalog if the table is registered."""
        self.versions.comment_columns(comments)
        if catalog.is_registered(self.versions.name, self.versions.folder):
            self.register()

    def latest(self) -> int:
        """Return the current snapshot number, or 0 before the first commit."""
        return self._snapshots.last_number()

    def oldest(self) -> int:
        """Return the number of the oldest unexpired snapshot."""
        return (self._expiries.last() or {"oldest": 1})["oldest"]

    def last_source(self) -> str | None:
        """Return the source of the current snapshot, if any."""
        return (self._snapshots.last() or {}).get("source")

    def sources_after(self, snapshot_no: int) -> list[str]:
        """Return the source of each snapshot committed after ``snapshot_no``."""
        return [
            self._snapshots.entry(entry_no)["source"]
            for entry_no in range(snapshot_no + 1, self.latest() + 1)
        ]

    def history(self) -> DataFrame:
        """Return the unexpired snapshots in commit order, with their change counts."""
        retained_df = self._commits(self.latest()).filter(
            f"snapshot_no >= {self.oldest()}"
        )
        return retained_df.drop("load_id").orderBy("snapshot_no")

    def read(
        self,
        snapshot_no: int | None = None,
        among: DataFrame | None = None,
        scan_filter: Column | None = None,
    ) -> DataFrame:
        """Read the table as of a snapshot, by default the current one. The result is isolated from later commits.

        ``among`` is semi-joined on a subset of the key columns, and ``scan_filter`` is a predicate on
        key columns that is pushed down to the scan. Both drop other keys before the versions are
        shuffled, which joining on the result would not do.
        """
        snapshot_no = (
            self.latest() if snapshot_no is None else self._readable(snapshot_no)
        )
        if not snapshot_no:
            return create_empty_df(self.spark, self.versions.schema).select(
                *self.columns
            )
        versions_df = (
            self.versions.read()
            if scan_filter is None
            else self.versions.read().filter(scan_filter)
        )
        if among is not None:
            versions_df = versions_df.join(among, among.columns, "left_semi")
        query = self._state_query("{versions}", "{snapshots}")
        return self.spark.sql(
            query, versions=versions_df, snapshots=self._commits(snapshot_no)
        )

    def keys_written_after(self, snapshot_no: int) -> DataFrame:
        """Return the current keys whose latest version was committed after ``snapshot_no``."""
        changes_df = self._numbered_versions("inner").filter(
            f"snapshot_no > {snapshot_no}"
        )
        latest_df = changes_df.groupBy(*self._identity).agg(
            F.max_by(CHANGE_TYPE_COLUMN, "snapshot_no").alias(CHANGE_TYPE_COLUMN)
        )
        return latest_df.filter(f"{CHANGE_TYPE_COLUMN} <> '{DELETE}'").select(
            *self.keys
        )

    def change_feed(self) -> DataFrame:
        """Return the rows changed by each snapshot, with their ``change_type`` and previous values in ``old``.

        Once snapshots have expired, the feed starts after the oldest retained one, whose prior state is gone.
        """
        key_window = Window.partitionBy(*self._identity).orderBy("snapshot_no")
        oldest = self.oldest()
        return (
            self._numbered_versions("inner")
            .withColumn(
                "old",
                F.when(
                    F.col(CHANGE_TYPE_COLUMN) != INSERT,
                    F.lag(F.struct(*self.values)).over(key_window),
                ),
            )
            .filter(f"snapshot_no > {oldest if oldest > 1 else 0}")
            .select(
                "snapshot_no",
                F.col(CHANGE_TYPE_COLUMN).alias("change_type"),
                *self.columns,
                "old",
            )
        )

    def stage_upserts(
        self, df: DataFrame, sources: Sequence[str], scan_filter: Column | None = None
    ) -> list[PendingLoad]:
        """Stage a sequence of upserts without committing them.

        A row's ``_load_no`` is the index of its source in ``sources``. All sources are written in one
        Spark job, and those without rows produce no load. ``df`` is read twice, because only the
        versions of its own keys are fetched; ``scan_filter`` can narrow that scan.
        """
        base_snapshot = self._begin()
        existing_df = self.read(
            base_snapshot or None, df.select(*self.keys), scan_filter
        )
        return self._stage(
            merge.compute_upsert_changes(existing_df, df, self.keys),
            sources,
            base_snapshot,
        )

    def upsert(self, df: DataFrame, source: str) -> int | None:
        """Insert new keys and update existing ones. Returns the new snapshot number, if any.

        If a key column is a date or timestamp, its range in ``df`` is pushed down to the scan for data skipping.
        """
        time_key = next(
            (key for key in self.keys if df.schema[key].dataType in _EPOCH_CONVERSIONS),
            None,
        )
        to_epoch, from_epoch = (
            _EPOCH_CONVERSIONS[df.schema[time_key].dataType] if time_key else ("", "")
        )
        epoch_sql = f"{to_epoch}({time_key})" if time_key else "NULL"
        with Scratch(self.spark) as scratch:
            df, bounds = scratch.keep_and_measure(
                df, first=f"min({epoch_sql})", last=f"max({epoch_sql})"
            )
            range_sql = f"{time_key} BETWEEN {from_epoch}({bounds.first}) AND {from_epoch}({bounds.last})"
            load_df = df.withColumn(LOAD_NO_COLUMN, F.lit(0))
            return self.commit(
                self.stage_upserts(
                    load_df,
                    [source],
                    None if bounds.first is None else F.expr(range_sql),
                )
            )

    def apply(
        self,
        compute_changes: Callable[[DataFrame], DataFrame],
        source: str,
        among: DataFrame | None = None,
    ) -> int | None:
        """Commit the result of ``compute_changes`` on the current rows, optionally limited to the keys in ``among``."""
        base_snapshot = self._begin()
        changes_df = compute_changes(
            self.read(base_snapshot or None, among)
        ).withColumn(LOAD_NO_COLUMN, F.lit(0))
        return self.commit(self._stage(changes_df, [source], base_snapshot))

    def commit(
        self, loads: Sequence[PendingLoad], operation: str = "overwrite"
    ) -> int | None:
        """Commit each staged load as its own snapshot. Returns the last snapshot number, if any."""
        for load in loads:
            previous = (
                self._snapshots.entry(load.snapshot_no - 1)
                if load.snapshot_no > 1
                else {}
            )
            now = datetime.now(timezone.utc).isoformat(timespec="microseconds")
            entry = {
                **asdict(load),
                "operation": operation,
                "committed_at": max(now, previous.get("committed_at", now)),
                "total_rows": previous.get("total_rows", 0)
                + load.inserted_rows
                - load.deleted_rows,
            }
            self._snapshots.write(load.snapshot_no, entry)
        if self.name and self.spark.catalog.tableExists(f"{self.name}_snapshots"):
            self.spark.catalog.refreshTable(f"{self.name}_snapshots")
        return loads[-1].snapshot_no if loads else None

    def rollback(self, snapshot_no: int) -> int:
        """Restore an earlier snapshot by committing it as a new one. Rolled-back snapshots remain readable."""
        base_snapshot = self._begin()
        target_df = self.read(snapshot_no)
        source = f"snapshot {snapshot_no}"
        changes_df = merge.compute_sync_changes(
            self.read(base_snapshot), target_df, self._identity
        ).withColumn(LOAD_NO_COLUMN, F.lit(0))
        loads = self._stage(changes_df, [source], base_snapshot) or [
            PendingLoad(base_snapshot + 1, source, uuid.uuid4().hex, 0, 0, 0)
        ]
        return self.commit(loads, "rollback")

    def expire(self, retain_last: int) -> int:
        """Expire all but the latest ``retain_last`` snapshots and rewrite partitions with unreferenced versions.

        Rows from uncommitted loads are also removed. Returns the number of row versions dropped.
        """
        if retain_last < 1:
            raise ValueError("the current snapshot must be kept")
        self.versions.finish_rewrite()
        oldest = max(self.latest() - retain_last + 1, self.oldest())
        if oldest > self.oldest():
            self._expire_commits(oldest)
        key_window = Window.partitionBy(*self._identity).orderBy("snapshot_no")
        versions_df = (
            self._numbered_versions("left")
            .withColumn("_superseded_in", F.lead("snapshot_no").over(key_window))
            .withColumn(
                "_needed",
                F.expr(
                    f"""snapshot_no IS NOT NULL AND (snapshot_no > {oldest}
                        OR {CHANGE_TYPE_COLUMN} <> '{DELETE}' AND coalesce(_superseded_in > {oldest}, true))"""
                ),
            )
        )
        counts_df = versions_df.groupBy(*PARTITION_COLUMNS).agg(
            F.count_if("_needed"), F.expr("count_if(NOT _needed)")
        )
        rewrite_counts = {
            Month(year, month): (retained, dropped)
            for year, month, retained, dropped in counts_df.collect()
            if dropped
        }
        retained_df = versions_df.filter("_needed").select(*self.versions.schema.names)
        self.versions.rewrite(
            retained_df,
            {month: retained for month, (retained, _) in rewrite_counts.items()},
        )
        return sum(dropped for _, dropped in rewrite_counts.values())

    def _expire_commits(self, oldest: int) -> None:
        """Compact the expired commits into one Parquet table so that reads no longer open a file per commit."""
        compacted_name = f"before_{oldest}_{uuid.uuid4().hex}"
        self._commits(oldest - 1).hint("rebalance").write.parquet(
            (self._expiries.folder / compacted_name).path
        )
        self._expiries.append({"oldest": oldest, "folded": compacted_name})
        database, _, table = (self.name or "").partition(".")
        if database and self.spark.catalog.databaseExists(database):
            for _, view, _ in self.spark.sql(
                f"SHOW VIEWS IN {database} LIKE '{table}_at_*'"
            ).collect():
                if (suffix := view.rpartition("_")[2]).isdigit() and int(
                    suffix
                ) < oldest:
                    catalog.drop_view(self.spark, f"{database}.{view}")

    def _readable(self, snapshot_no: int) -> int:
        if not 1 <= snapshot_no <= self.latest():
            raise SnapshotError(
                f"there is no snapshot {snapshot_no}; the latest is {self.latest()}"
            )
        if snapshot_no < self.oldest():
            raise SnapshotError(
                f"snapshot {snapshot_no} has expired; the oldest kept is {self.oldest()}"
            )
        return snapshot_no

    def _begin(self) -> int:
        """Complete any interrupted rewrite and return the base snapshot number for a new load."""
        self.versions.finish_rewrite()
        return self.latest()

    def _state_query(self, versions: str, snapshots: str) -> str:
        columns = ", ".join(self.columns)
        key_columns = ", ".join(self._identity)
        return _SNAPSHOT_STATE_SQL.format(
            columns=columns,
            identity=key_columns,
            versions=versions,
            snapshots=snapshots,
        )

    def _commits(self, max_snapshot_no: int) -> DataFrame:
        if not max_snapshot_no:
            return create_empty_df(self.spark, SNAPSHOT_SCHEMA)
        reader = self.spark.read.schema(SNAPSHOT_SCHEMA).option("mode", "FAILFAST")
        expiry = self._expiries.last() or {}
        if "folded" not in expiry:
            return reader.json(self._snapshots.folder.path).filter(
                f"snapshot_no <= {max_snapshot_no}"
            )
        retained_df = reader.json(
            [
                self._snapshots.path(entry_no)
                for entry_no in range(expiry["oldest"], max_snapshot_no + 1)
            ]
        )
        return retained_df.union(
            reader.parquet((self._expiries.folder / expiry["folded"]).path)
        )

    def _numbered_versions(self, join_type: str) -> DataFrame:
        commits_df = self._commits(self.latest()).selectExpr(
            "load_id AS _load_id", "snapshot_no"
        )
        return self.versions.read().join(commits_df, "_load_id", join_type)

    def _stage(
        self, changes_df: DataFrame, sources: Sequence[str], base_snapshot: int
    ) -> list[PendingLoad]:
        if not sources:
            return []
        attempt_id = uuid.uuid4().hex
        change_types = (INSERT, UPDATE, DELETE)
        count_exprs = [
            F.expr(
                f"count_if({LOAD_NO_COLUMN} = {load_no} AND {CHANGE_TYPE_COLUMN} = '{change_type}') AS {change_type}_{load_no}"
            )
            for load_no in range(len(sources))
            for change_type in change_types
        ]
        # Counts observed in the write stage are exact because Spark counts only one attempt per task there.
        observation = Observation()
        observed_df = well_sized(changes_df).observe(observation, *count_exprs)
        self.versions.append(
            observed_df.selectExpr(
                *self.columns,
                f"concat('{attempt_id}-', {LOAD_NO_COLUMN}) AS _load_id",
                CHANGE_TYPE_COLUMN,
            )
        )
        loads = []
        for load_no, source in enumerate(sources):
            counts = [
                observation.get[f"{change_type}_{load_no}"]
                for change_type in change_types
            ]
            if any(counts):
                loads.append(
                    PendingLoad(
                        base_snapshot + len(loads) + 1,
                        source,
                        f"{attempt_id}-{load_no}",
                        *counts,
                    )
                )
        return loads
