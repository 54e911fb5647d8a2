"""Scheduled incremental load that detects new or changed months in Bronze and processes them through to Gold."""

import logging
from collections.abc import Mapping
from typing import Any

from assaylake.functions.months import Month
from assaylake.operators.quality import Run
from assaylake.plans import adoption, chunk_job, gold_loads, views
from assaylake.sources.chunks import PartitionListing
from assaylake.sources.lake import Lake
from assaylake.sources.storage import Journal

log = logging.getLogger(__name__)


class DeliveryCheckpoint:
    """Tracks the last delivery loaded into Gold for each month, and the deliveries in progress."""

    def __init__(self, lake: Lake):
        self._lake = lake
        self._journal = Journal(lake.root / "_deliveries")

    def outstanding(
        self, deliveries: Mapping[Month, PartitionListing]
    ) -> dict[Month, PartitionListing]:
        """Return the deliveries that have not been loaded into Gold yet."""
        loaded_checksums = self._state()["done"]
        return {
            month: delivery
            for month, delivery in deliveries.items()
            if delivery.checksum != loaded_checksums.get(str(month))
        }

    def under_way(self) -> dict[str, Any] | None:
        return self._state().get("under_way")

    def begin(
        self, run: Run, deliveries: Mapping[Month, PartitionListing], late_safe: bool
    ) -> dict[str, Any]:
        """Start a batch. Its run id includes the journal entry number, so a reused id never marks new chunks as validated."""
        batch = {
            "run_id": f"{run.id}.{self._journal.last_number() + 1}",
            "checksums": _checksums_by_month(deliveries),
            "snapshot_before": self._lake.gold.latest(),
            "late_safe": late_safe,
        }
        self._journal.append(self._state() | {"under_way": batch})
        return batch

    def mark_done(
        self, deliveries: Mapping[Month, PartitionListing], ends_run: bool = False
    ) -> None:
        state = self._state()
        state["done"] |= _checksums_by_month(deliveries)
        self._journal.append(state | ({"under_way": None} if ends_run else {}))

    def _state(self) -> dict[str, Any]:
        return self._journal.last() or {"done": {}}


def _checksums_by_month(deliveries: Mapping[Month, PartitionListing]) -> dict[str, str]:
    return {str(month): delivery.checksum for month, delivery in deliveries.items()}


def catch_up(
    lake: Lake, run: Run, late_safe: bool = False, line_break: str | None = None
) -> list[Month]:
    """Validate, load and return the months whose chunks were added or replaced since their last load into Gold.

    Changes are detected from a single listing of Bronze, and no rows of other months are read. An interrupted
    run is resumed first, under its original run id, without duplicating any month's report or snapshot.
    Once a lake has been loaded with ``late_safe``, it stays in that mode. Nothing is written if it is up to date.
    """
    adoption.resume_adoption(lake)
    checkpoint = DeliveryCheckpoint(lake)
    pending = checkpoint.outstanding(lake.bronze.deliveries())
    if interrupted_batch := checkpoint.under_way():
        resumable_months = [
            month
            for month in pending
            if pending[month].checksum == interrupted_batch["checksums"].get(str(month))
        ]
        _process_deliveries(
            lake,
            checkpoint,
            interrupted_batch,
            {month: pending[month] for month in resumable_months},
            line_break,
        )
    if remaining := checkpoint.outstanding(pending):
        batch = checkpoint.begin(
            run, remaining, late_safe or gold_loads.is_late_safe(lake)
        )
        _process_deliveries(lake, checkpoint, batch, remaining, line_break)
    if pending or not views.all_views_registered(lake):
        views.register_lake(lake)
    log.info("took %s through to Gold", ", ".join(map(str, pending)) or "no month")
    return list(pending)


def _process_deliveries(
    lake: Lake,
    checkpoint: DeliveryCheckpoint,
    batch: Mapping[str, Any],
    deliveries: Mapping[Month, PartitionListing],
    line_break: str | None,
) -> None:
    if deliveries:
        chunk_job.check_deliveries(
            lake, Run(batch["run_id"]), deliveries, line_break=line_break
        )
        gold = gold_loads.create_gold(lake)
        if batch["late_safe"]:
            gold_loads.restate_months(lake, lake.silver.read(deliveries), deliveries)
        else:
            loaded_months = gold.sources_after(batch["snapshot_before"])
            gold_loads.load_months(
                gold,
                lake.silver.read(
                    month for month in deliveries if str(month) not in loaded_months
                ),
            )
    checkpoint.mark_done(deliveries, ends_run=True)
