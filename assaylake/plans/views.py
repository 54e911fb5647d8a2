"""Register the lake's tables and the three monthly report views in the catalog for SQL access."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from assaylake.operators import reports
from assaylake.sources import catalog
from assaylake.sources.lake import Lake

# Each view's query and the layers that it reads. Only the first is usable with Gold-only access.
VIEWS = {
    "monthly_revenue_audit": (reports.MONTHLY_REVENUE_AUDIT, ("gold",)),
    "data_health_score": (reports.DATA_HEALTH_SCORE, ("silver", "quarantine")),
    "monthly_revenue_all_events": (reports.MONTHLY_REVENUE_ALL_EVENTS, ("silver",)),
}


def register_layers(lake: Lake, *layers: str) -> None:
    """Register the main table of each given layer, with its partitions."""
    lake.create_databases(*layers)
    for layer in layers:
        lake.layers[layer].register()


def register_view(lake: Lake, view: str) -> str:
    """Register one report view and the tables that it reads. Returns the view's name in the catalog."""
    register_layers(lake, *VIEWS[view][1])
    lake.create_databases("gold")
    return _create_view(lake, view)


def register_snapshots(lake: Lake, snapshot_numbers: Iterable[int]) -> dict[int, str]:
    """Register Gold and a time-travel view for each given snapshot. Returns the view names by snapshot number."""
    register_layers(lake, "gold")
    return {number: lake.gold.register_snapshot(number) for number in snapshot_numbers}


def compute_restatements(lake: Lake, snapshot_numbers: Iterable[int]) -> DataFrame:
    """Return Gold's row count and revenue per snapshot and month, with the current revenue of the same keys."""
    snapshot_views = register_snapshots(lake, snapshot_numbers)
    selects = [
        f"SELECT {number}L AS snapshot_no, * FROM {view}"
        for number, view in snapshot_views.items()
    ]
    snapshots_sql = (
        " UNION ALL ".join(selects)
        or f"SELECT 0L AS snapshot_no, * FROM {lake.gold.name} WHERE false"
    )
    return lake.spark.sql(
        f"""SELECT snapshot_no, old.year, old.month, count(*) AS gold_rows,
                   sum(old.total_revenue) AS revenue_then, sum(new.total_revenue) AS revenue_now
            FROM ({snapshots_sql}) old LEFT JOIN {lake.gold.name} new USING (event_date, category_code)
            GROUP BY snapshot_no, old.year, old.month"""
    )


def register_lake(lake: Lake) -> list[str]:
    """Register every layer and every report view. Returns the view names."""
    register_layers(lake, *lake.layers)
    return [_create_view(lake, view) for view in VIEWS]


def all_views_registered(lake: Lake) -> bool:
    """Return whether every report view exists in the session catalog."""
    return all(
        lake.spark.catalog.tableExists(lake.catalog_name("gold", view))
        for view in VIEWS
    )


def _create_view(lake: Lake, view: str) -> str:
    name, (query, layers) = lake.catalog_name("gold", view), VIEWS[view]
    catalog.register_view(
        lake.spark,
        name,
        query.format(**{layer: lake.layers[layer].name for layer in layers}),
    )
    return name
