"""Graph algorithms on session data: connected components of users and PageRank of viewed products.

Both algorithms iterate a join and an aggregation, checkpointing their state to shared scratch
storage. This keeps query plans short and limits recomputation after an executor loss to the current step.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.operators.hot_keys import add_previous_value, skew_join
from assaylake.operators.journeys import add_epoch_seconds
from assaylake.sources.scratch import Scratch, materialize

_ITERATIONS_PER_CHECKPOINT = 5


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``member`` to the smallest id in its component, its ``root``. Roots get no row of their own.

    ``links`` has two id columns. This is the alternating large-star and small-star algorithm of Kiveris
    et al., "Connected Components in MapReduce and Beyond" (2014): the edge count never grows,
    and a chain of n ids converges in about log n iterations.
    """
    spark = links.sparkSession
    scratch = Scratch(spark)
    pairs = links.toDF("a", "b").filter("a <> b")
    edges = scratch.keep(
        pairs.selectExpr("greatest(a, b) AS member", "least(a, b) AS root").distinct()
    )
    while not _is_stars(edges):
        previous_scratch = scratch
        scratch = Scratch(spark)
        edges = scratch.keep(_small_star(_large_star(edges)))
        previous_scratch.release()
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("member").agg(F.min("root").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    root_min_neighbours = _min_neighbours(edges).withColumnRenamed("member", "root")
    return skew_join(edges, root_min_neighbours, ["root"]).selectExpr(
        "member", "coalesce(smallest, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = skew_join(edges, _min_neighbours(edges), ["member"], "inner")
    return joined.selectExpr(
        "if(root = smallest, member, root) AS member", "smallest AS root"
    ).distinct()


def _is_stars(edges: DataFrame) -> bool:
    """Check for convergence: every member has exactly one root, and no root is also a member."""
    return (
        edges.selectExpr("stack(2, member, true, root, false) AS (node, is_member)")
        .groupBy("node")
        .agg(F.expr("count_if(is_member) AS roots"), F.expr("count(*) AS links"))
        .filter("roots > 0 AND links > 1")
        .isEmpty()
    )


def linked_user_groups(silver: DataFrame) -> DataFrame:
    """Group users connected by shared sessions, returning each user's group id and group size.

    The group id is the smallest user id in the group. Users are linked to the smallest user id in
    their session rather than pairwise, so the edge count grows linearly with the row count. Null
    and empty sessions create no edges.
    """
    memberships = materialize(
        silver.selectExpr(
            "nullif(user_session, '') AS user_session", "user_id"
        ).distinct()
    )
    session_users = memberships.filter("user_session IS NOT NULL")
    shared_sessions = (
        session_users.groupBy("user_session")
        .agg(F.expr("min(user_id) AS first_user"), F.expr("count(*) AS users"))
        .filter("users > 1")
    )
    links = skew_join(session_users, shared_sessions, ["user_session"], "inner")
    components = connected_components(links.select("user_id", "first_user"))
    group_sizes = components.groupBy(F.expr("root AS group_id")).agg(
        F.expr("count(*) + 1 AS group_size")
    )
    users = (
        memberships.select("user_id")
        .distinct()
        .join(components.withColumnRenamed("member", "user_id"), "user_id", "left")
        .selectExpr("user_id", "coalesce(root, user_id) AS group_id")
    )
    return skew_join(users, group_sizes, ["group_id"]).withColumn(
        "group_size", F.expr("coalesce(group_size, 1)")
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each ``node``'s PageRank ``score`` over a fixed number of iterations from uniform scores.

    ``edges`` has ``source``, ``target`` and ``weight``. A dangling node distributes its score evenly
    across all nodes. The uniform contribution to every node is stored once, on a virtual node with
    a null id, so each iteration is one join and one sum with no global total to collect in between.
    """
    node_count = nodes.count()
    if not node_count:
        return nodes.selectExpr("node", "0d AS score")
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("spent"))
    edge_transitions = skew_join(edges, out_weights, ["source"]).select(
        "source", "target", (damping * F.col("weight") / F.col("spent")).alias("share")
    )
    teleport_transitions = skew_join(
        nodes.selectExpr("node AS source"), out_weights, ["source"]
    ).select(
        "source",
        (
            F.when(F.col("spent").isNull(), 1.0).otherwise(1 - damping) / node_count
        ).alias("share"),
    )
    with Scratch(nodes.sparkSession) as scratch:
        node_transitions = scratch.keep(
            edge_transitions.unionByName(teleport_transitions, allowMissingColumns=True)
        )
        virtual_transitions = node_transitions.groupBy("target").agg(
            F.sum("share").alias("share")
        )
        transitions = scratch.keep(
            node_transitions.unionByName(virtual_transitions, allowMissingColumns=True)
        )
        ranks = transitions.filter("source IS NULL AND target IS NULL").select(
            "source", F.lit(1 / node_count).alias("amount")
        )
        for iteration in range(1, iterations + 1):
            ranks = (
                skew_join(transitions, ranks, ["source"], "inner")
                .groupBy(F.expr("target AS source"))
                .agg(F.expr("sum(share * amount) AS amount"))
            )
            if iteration % _ITERATIONS_PER_CHECKPOINT == 0 and iteration < iterations:
                ranks = scratch.keep(ranks)
        ranks = materialize(ranks)
    base_score = ranks.filter("source IS NULL").select("amount").scalar()
    return nodes.join(ranks.withColumnRenamed("source", "node"), "node", "left").select(
        "node", (F.expr("coalesce(amount, 0d)") + base_score).alias("score")
    )


def product_browse_rank(
    silver: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score viewed products by PageRank over the transitions between consecutive views in a session."""
    views = add_epoch_seconds(
        silver.filter("event_type = 'view' AND user_session IS NOT NULL")
    )
    transitions = materialize(
        add_previous_value(views, ["user_session"], "product_id")
        .groupBy(F.expr("previous AS source"), F.expr("product_id AS target"))
        .agg(F.expr("count(*) AS weight"))
    )
    nodes = transitions.selectExpr("target AS node").distinct()
    return page_rank(
        nodes, transitions.filter("source <> target"), iterations, damping
    ).toDF("product_id", "score")
