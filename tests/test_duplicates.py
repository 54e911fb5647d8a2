"""Tests for counting duplicate event deliveries."""

import pytest
from pyspark.sql import functions as F

from assaylake.operators.deliveries import duplicate_event_impact
from assaylake.schemas import EVENTS
from tests.support import assert_rows_equal, event, events, get_physical_plan, settings

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def generate_purchases(spark, user_id_expr: str):
    """Generate 20,000 purchases that differ only in ``user_id``, given as a SQL expression over ``id``."""
    columns = dict(zip(EVENTS.names, map(F.lit, event()))) | {
        "user_id": F.expr(user_id_expr)
    }
    return spark.range(0, 20_000, 1, 8).withColumns(columns).drop("id")


def get_child_plan_node(node):
    return (
        node.plan()
        if node.nodeName().endswith("QueryStage")
        else node.children().head()
    )


@pytest.mark.parametrize(
    "joins", [{}, NO_BROADCAST_CONF], ids=["broadcast", "shuffled"]
)
def test_duplicates_match_on_all_columns_and_original_is_in_earliest_partition(
    spark, joins
):
    missing_fields = {
        "category_code": None,
        "brand": None,
        "user_session": None,
        "event_time": "n/a",
    }
    rows = [
        *[
            event(month="09"),
            event(month="09"),
            event(),
            event(),
            event(year="2025", month="01"),
        ],
        *[
            event(price=3.0, **missing_fields),
            event(price=3.0, **missing_fields),
            event(price=3.0, month="11", **missing_fields),
        ],
        *[
            event(price=0.0),
            event(price=-0.0, month="11"),
            event(event_type="view"),
            event(event_type="view"),
        ],
        # These two rows produce a hash collision because the hash skips nulls.
        *[
            event(category_code=None, brand="x"),
            event(category_code="x", brand=None, month="11"),
        ],
        *[
            event(user_id=1, month="09"),
            event(user_id=2, month="12"),
            event(user_id=3, month="12", price=5.0),
        ],
    ]
    with settings(spark, joins):
        assert_rows_equal(
            duplicate_event_impact(events(spark, *rows)),
            [
                ("2024", "09", 3, 1, 0, 30.0, 10.0),
                ("2024", "10", 8, 4, 2, 36.0, 23.0),
                ("2024", "11", 3, 2, 2, 13.0, 3.0),
                ("2024", "12", 2, 0, 0, 15.0, 0.0),
                ("2025", "01", 1, 1, 1, 10.0, 10.0),
            ],
        )


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(duplicate_event_impact(events(spark)), [])


def test_unique_events_are_aggregated_to_one_row_before_window(spark):
    impact_df = duplicate_event_impact(generate_purchases(spark, "greatest(id, 1)"))
    assert_rows_equal(
        impact_df.collect(), [("2024", "10", 20_000, 1, 0, 200_000.0, 10.0)]
    )
    node = impact_df._jdf.queryExecution().executedPlan().executedPlan()
    while node.nodeName() != "Window":
        node = get_child_plan_node(node)
    while not node.metrics().contains("numOutputRows"):
        node = get_child_plan_node(node)
    assert node.metrics().apply("numOutputRows").value() == 2


def test_heavily_duplicated_event_uses_skew_join(spark):
    skew_join_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    with settings(spark, NO_BROADCAST_CONF | skew_join_conf):
        impact_df = duplicate_event_impact(
            generate_purchases(spark, "if(id % 1000 = 0, id, 1)")
        )
        assert_rows_equal(
            impact_df.collect(),
            [("2024", "10", 20_000, 19_979, 0, 200_000.0, 199_790.0)],
        )
    assert "skew=true" in get_physical_plan(impact_df)
