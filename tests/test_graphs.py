"""Tests for linked user groups and product browse rank against brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from assaylake.operators import graphs
from assaylake.queries import shoppers
from assaylake.queries.plain_sql import prepend_shared_ctes
from assaylake.schemas import BIGINT, build_schema
from assaylake.sources.frames import create_local_df
from tests.support import assert_rows_equal, event, events, collect_rows, run_sql


def reference_connected_components(edges) -> list[set]:
    components = []
    for edge in edges:
        overlapping = [component for component in components if component & set(edge)]
        components = [
            component for component in components if not component & set(edge)
        ] + [set(edge).union(*overlapping)]
    return components


@pytest.mark.parametrize("tables", ["shop_tables", "odd_tables"])
def test_linked_user_groups(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    users_by_session = defaultdict(set)
    session_users_sql = prepend_shared_ctes(
        "SELECT DISTINCT user_session, user_id FROM valid"
    )
    for session, user in collect_rows(run_sql(tables_dir, session_users_sql)):
        users_by_session[session or user].add(user)
    groups = reference_connected_components(
        {frozenset(users) for users in users_by_session.values()}
    )
    assert_rows_equal(
        shoppers.linked_user_groups(spark, tables_dir),
        [(u, min(g), len(g)) for g in groups for u in g],
    )


def test_connected_components_converges_quickly_on_long_chain_and_star(
    spark, monkeypatch
):
    chain = random.Random(0).sample(range(-500, 500), 1000)
    edges = [
        *pairwise(chain),
        *((9000, leaf) for leaf in range(2000, 2100)),
        (7000, 7000),
        (chain[1], chain[0]),
    ]
    convergence_checks = []
    original_is_stars = graphs._is_stars
    monkeypatch.setattr(
        graphs,
        "_is_stars",
        lambda edges_df: convergence_checks.append(1) or original_is_stars(edges_df),
    )
    components_df = graphs.connected_components(
        create_local_df(spark, edges, build_schema(a=BIGINT, b=BIGINT))
    )
    assert_rows_equal(
        components_df,
        [
            (node, min(g))
            for g in reference_connected_components(edges)
            for node in g
            if node != min(g)
        ],
    )
    assert len(convergence_checks) <= 12


def reference_pagerank(views) -> list[tuple]:
    session_paths = defaultdict(list)
    for session, _, product in sorted(views):
        session_paths[session].append(product)
    edges = Counter(
        edge
        for path in session_paths.values()
        for edge in pairwise(path)
        if edge[0] != edge[1]
    )
    out_weights = Counter(source for source, _ in edges.elements())
    nodes = {product for _, _, product in views}
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(20):
        contributions = dict.fromkeys(
            nodes, sum(scores[node] for node in nodes - set(out_weights)) / len(nodes)
        )
        for (source, target), weight in edges.items():
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return list(scores.items())


@pytest.mark.parametrize("tables", ["shop_tables", "odd_tables"])
def test_product_browse_rank(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    views_sql = "SELECT user_session, instant, product_id FROM timed WHERE event_type = 'view' AND user_session IS NOT NULL"
    result = collect_rows(shoppers.product_browse_rank(spark, tables_dir))
    assert_rows_equal(
        result,
        reference_pagerank(
            collect_rows(run_sql(tables_dir, prepend_shared_ctes(views_sql)))
        ),
    )
    assert sum(score for _, score in result) == pytest.approx(1)


def test_browse_rank_is_uniform_without_transitions(spark):
    views = [
        event(event_type="view", product_id=product, user_session=str(product))
        for product in range(4)
    ]
    assert_rows_equal(
        graphs.product_browse_rank(events(spark, *views, *views)),
        [(product, 0.25) for product in range(4)],
    )
