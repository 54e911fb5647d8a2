"""Tests for access control auditing and the reporting of invalid policies. All policies are synthetic."""

import json
import logging
from datetime import date, datetime, timezone

from hypothesis import given
from hypothesis import strategies as st

from assaylake.operators import access
from assaylake.schemas import ACCESS_POLICIES, ACCESS_REQUESTS, LAKE_OBJECTS
from assaylake.sources.frames import create_local_df
from assaylake.sources.inputs import read_input
from tests.support import assert_rows_equal, collect_rows

STATEMENTS = {
    "analyst": [
        {
            "Effect": "Allow",
            "Action": ["data:get", "data:list"],
            "Resource": ["lake", "gold/*"],
        },
        {
            "Effect": "Deny",
            "Action": "catalog:*",
            "Resource": ["database/silver", "table/silver/*"],
        },
        {"Effect": "Deny", "Action": "data:*", "Resource": "silver/*"},
    ],
    "loader": [
        {"Effect": "Allow", "Action": "data:get", "Resource": "bronze/*"},
        {"Effect": "Allow", "Action": "data:*", "Resource": ["silver/*", "gold/*"]},
    ],
}
DECISIONS = [
    ("analyst", "data:get", "gold/a", "allowed"),
    ("analyst", "data:get", "silver/a", "denied"),
    ("analyst", "catalog:get_table", "database/silver", "denied"),
    ("analyst", "data:put", "gold/a", "not_granted"),
    ("analyst", "data:get", "quarantine/a", "not_granted"),
    ("analyst", "data:get", "Gold/a", "not_granted"),
    ("analyst", "data:list", "lakes", "not_granted"),
    ("analyst", None, "silver/a", "not_granted"),
    ("loader", "data:get", "bronze/a", "allowed"),
    ("loader", "data:put", "bronze/a", "not_granted"),
    ("loader", "data:delete", "silver/a", "allowed"),
    (None, "data:get", "gold/a", "not_granted"),
]


def test_analyst_is_allowed_gold_and_denied_silver(spark):
    policies = [
        (n, role, json.dumps({"Statement": STATEMENTS[role]}))
        for n, role in enumerate(STATEMENTS)
    ]
    request_time = datetime(2024, 10, 1, 12, tzinfo=timezone.utc)
    requests = [
        (n, request_time, 1, *request) for n, (*request, _) in enumerate(DECISIONS)
    ]
    grants_df = access.load_grants(create_local_df(spark, policies, ACCESS_POLICIES))
    audit_df = access.access_audit(
        create_local_df(spark, requests * 2, ACCESS_REQUESTS), grants_df
    )
    assert_rows_equal(audit_df.drop("request_id"), DECISIONS)


def test_ignored_documents_and_statements_are_reported(spark, odd_tables, caplog):
    policies_df = read_input(spark, odd_tables, "access_policies")
    assert dict(
        collect_rows(access.policy_problems(policies_df).groupBy("problem").count())
    ) == {
        "unreadable document": 6,
        "incomplete statement": 4,
        "unknown effect": 2,
        "no role": 1,
    }
    with caplog.at_level(logging.WARNING):
        access.load_grants(policies_df)
    assert "ignored policy 8: unreadable document" in caplog.text
    assert "ignored statement 2 of policy 4: unknown effect" in caplog.text


def make_allow_grants(spark, *resources: str):
    document = json.dumps(
        {
            "Statement": [
                {"Effect": "Allow", "Action": "data:*", "Resource": list(resources)}
            ]
        }
    )
    return access.policy_grants(
        create_local_df(spark, [(1, "role", document)], ACCESS_POLICIES)
    )


def make_read_requests(spark, *resources: str):
    request_time = datetime(2024, 10, 1, 12, tzinfo=timezone.utc)
    requests = [
        (request_id, request_time, 1, "role", "data:get", key)
        for request_id, key in enumerate(resources)
    ]
    return create_local_df(spark, requests, ACCESS_REQUESTS)


def test_stored_report_lists_every_ignored_policy(spark, lake):
    access.load_grants(
        create_local_df(
            spark, [(n, "role", "{cut") for n in range(25)], ACCESS_POLICIES
        ),
        lake.root,
    )
    assert sorted(collect_rows(spark.read.parquet(lake.root.path), "policy_id")) == [
        (n,) for n in range(25)
    ]


def test_least_privilege_grants_are_scoped_to_table_unless_already_narrower(spark):
    grants_df = make_allow_grants(
        spark, "gold/*", "gold/a/1*", "silver/events/year=2024/*", "lake"
    )
    requests_df = make_read_requests(
        spark,
        "gold/a/1",
        "gold/a/2",
        "silver/events/year=2024/x",
        "silver/events/year=2025/x",
        "lake",
    )
    assert collect_rows(
        access.derive_least_privilege_grants(requests_df, grants_df),
        "action_pattern",
        "resource_pattern",
        "request_count",
    ) == [
        ("data:get", "gold/a/*", 2),
        ("data:get", "lake", 1),
        ("data:get", "silver/events/year=2024/*", 1),
    ]


paths = st.lists(st.sampled_from(["a", "a/", "a/a/", "*"]), min_size=1, max_size=4).map(
    "".join
)


@given(st.lists(paths, min_size=8), st.lists(paths, min_size=40))
def test_least_privilege_grants_never_exceed_existing_grants(
    spark, patterns, resources
):
    def matches(pattern: str, resource: str) -> bool:
        return (
            resource.startswith(pattern[:-1])
            if pattern.endswith("*")
            else resource == pattern
        )

    derived_df = access.derive_least_privilege_grants(
        make_read_requests(spark, *resources), make_allow_grants(spark, *patterns)
    )
    derived_patterns = [
        pattern for (pattern,) in collect_rows(derived_df, "resource_pattern")
    ]
    for resource in [
        *resources,
        *(pattern.removesuffix("*") + "new" for pattern in derived_patterns),
    ]:
        is_allowed = any(matches(pattern, resource) for pattern in patterns)
        assert (
            any(matches(pattern, resource) for pattern in derived_patterns)
            <= is_allowed
        )
        assert (
            resource not in resources
            or any(matches(pattern, resource) for pattern in derived_patterns)
            == is_allowed
        )


def test_scanned_bytes_deduplicates_requests_but_counts_repeated_object_reads(spark):
    requests_df = make_read_requests(
        spark, "gold/a", "gold/a", "gold/unlisted", "silver/a"
    )
    objects_df = create_local_df(
        spark, [(key, 6, None) for key in ("gold/a", "silver/a")], LAKE_OBJECTS
    )
    audit_df = access.scanned_bytes(
        requests_df.union(requests_df),
        make_allow_grants(spark, "gold/*"),
        objects_df,
        11,
        12,
    )
    assert collect_rows(audit_df) == [
        (1, "role", date(2024, 10, 1), 3, 1, 12, False, True)
    ]
