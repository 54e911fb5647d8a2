"""Repair quarantined events where the correct value is unambiguous."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.operators.rules import STANDARD_RULES, Rule, passes_all_rules
from assaylake.sources.scratch import Scratch

# Maximum total size of session IDs to broadcast as a pre-filter. Above it, all sessions are aggregated.
BROADCAST_BYTES = 32 * 2**20


def repair_events(
    quarantined_df: DataFrame,
    trusted_df: DataFrame,
    scratch: Scratch,
    rules: Sequence[Rule] = STANDARD_RULES,
) -> DataFrame:
    """Normalise ``event_type``, fill a missing ``user_id`` from its session, and revalidate each row.

    The event type is trimmed and lower-cased (ASCII only). A user ID is filled only if the session has
    exactly one distinct user ID in ``trusted_df``. Adds the ``user_repaired`` and ``released`` columns.
    """
    sessions_to_repair, metrics = scratch.keep_and_measure(
        quarantined_df.filter("user_id IS NULL AND user_session <> ''")
        .select("user_session")
        .distinct(),
        size="coalesce(sum(octet_length(user_session)), 0)",
    )
    if metrics.size <= BROADCAST_BYTES:
        trusted_df = trusted_df.join(
            F.broadcast(sessions_to_repair), "user_session", "left_semi"
        )
    single_user_sessions = scratch.keep(
        trusted_df.filter("user_session <> ''")
        .groupBy(F.expr("user_session AS _session"))
        .agg(F.expr("min(user_id) AS _user"), F.expr("max(user_id) AS _other_user"))
        .filter("_user = _other_user")
        .drop("_other_user")
    )
    return (
        quarantined_df.join(
            single_user_sessions, F.expr("user_session = _session"), "left"
        )
        .withColumns(
            {
                "event_type": F.translate(
                    F.trim("event_type"), ascii_uppercase, ascii_lowercase
                ),
                "user_id": F.expr("coalesce(user_id, _user)"),
                "user_repaired": F.expr("user_id IS NULL AND _user IS NOT NULL"),
            }
        )
        .withColumn("released", passes_all_rules(rules).eqNullSafe(True))
        .drop("_session", "_user")
    )
