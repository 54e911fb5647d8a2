"""Parse role policies into a grants table, and audit requests and stored objects against it.

These functions only report; the platform enforces the policies. Patterns are case-sensitive and match
exactly, except that a trailing ``*`` matches any suffix. A matching Deny overrides every Allow.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylake.functions.columns import text_literal
from assaylake.functions.events import total, utc_date
from assaylake.operators.hot_keys import skew_join
from assaylake.operators.inventory import DEVELOPMENT_CAP_BYTES, REPORTING_CAP_BYTES
from assaylake.sources.scratch import Scratch, materialize
from assaylake.sources.storage import Folder

log = logging.getLogger(__name__)

ALLOW, DENY = "Allow", "Deny"
GRANT_COLUMNS = ["role_name", "action_pattern", "resource_pattern"]
READ_ACTION = "data:get"


def parse_policy_statements(policies: DataFrame) -> DataFrame:
    """Return one row per policy statement, with the validation error, if any, in ``problem``.

    An unparseable document produces a single row with a null ``statement_no``.
    """
    # The JSON parser stops after the first value. Wrap the document in a two-element array to detect trailing text.
    document_sql = (
        "try_cast(try_parse_json(concat('[', policy_json, ',0]')) AS ARRAY<VARIANT>)"
    )
    problem_sql = f"""CASE WHEN statement_no IS NULL THEN 'unreadable document'
                       WHEN role_name IS NULL THEN 'no role'
                       WHEN effect IS NULL OR actions IS NULL OR resources IS NULL THEN 'incomplete statement'
                       WHEN effect NOT IN ('{ALLOW}', '{DENY}') THEN 'unknown effect' END"""
    return (
        policies.selectExpr("policy_id", "role_name", f"{document_sql} AS parts")
        .selectExpr(
            "policy_id",
            "role_name",
            "if(size(parts) = 2, try_variant_get(parts[0], '$.Statement', 'ARRAY<VARIANT>'), NULL) AS statements",
        )
        .filter("statements IS NULL OR size(statements) > 0")
        .selectExpr(
            "policy_id",
            "role_name",
            "posexplode_outer(statements) AS (position, statement)",
        )
        .selectExpr(
            "policy_id",
            "role_name",
            "position + 1 AS statement_no",
            "try_variant_get(statement, '$.Effect', 'STRING') AS effect",
            f"{_patterns('Action')} AS actions",
            f"{_patterns('Resource')} AS resources",
        )
        .withColumn("problem", F.expr(problem_sql))
    )


def _patterns(field_name: str) -> str:
    """Return SQL for a statement field's string values as an array, or null if it is not a string or an array."""
    value_sql = f"try_variant_get(statement, '$.{field_name}', 'VARIANT')"
    return f"""transform(
        filter(if(schema_of_variant({value_sql}) = 'STRING', array({value_sql}), try_cast({value_sql} AS ARRAY<VARIANT>)),
               entry -> schema_of_variant(entry) = 'STRING'),
        entry -> CAST(entry AS STRING))"""


def policy_problems(policies: DataFrame) -> DataFrame:
    """Return the invalid documents and statements, with the reason each is ignored."""
    invalid_statements = parse_policy_statements(policies).filter("problem IS NOT NULL")
    return invalid_statements.select(
        "policy_id", "role_name", "statement_no", "problem"
    )


def policy_grants(policies: DataFrame) -> DataFrame:
    """Return each distinct (role, effect, action pattern, resource pattern) and how many policies contain it."""
    return (
        parse_policy_statements(policies)
        .filter("problem IS NULL")
        .withColumn("action_pattern", F.explode("actions"))
        .withColumn("resource_pattern", F.explode("resources"))
        .groupBy("role_name", "effect", "action_pattern", "resource_pattern")
        .agg(F.expr("count(DISTINCT policy_id) AS policy_count"))
    )


def load_grants(policies: DataFrame, report: Folder | None = None) -> DataFrame:
    """Return the grants, materialized so that the join planner has accurate size statistics.

    Ignoring a Deny widens access, so it must not happen silently. Every ignored document and statement
    is logged and appended, with the check timestamp, to the ``report`` table (in scratch space by default).
    """
    report = report or Scratch(policies.sparkSession).folder / "policy_problems"
    problems = policy_problems(policies)
    problems.withColumn("checked_at", F.current_timestamp()).write.mode(
        "append"
    ).parquet(report.path)
    problem_count = 0
    for problem_count, row in enumerate(problems.toLocalIterator(), start=1):
        location = (
            f"statement {row.statement_no} of policy" if row.statement_no else "policy"
        )
        log.warning("ignored %s %s: %s", location, row.policy_id, row.problem)
    if problem_count:
        log.warning(
            "%d documents and statements were ignored; they are stored in %s",
            problem_count,
            report,
        )
    return materialize(policy_grants(policies))


def _pattern_match_sql(pattern: str, text: str) -> str:
    prefix = f"left({pattern}, length({pattern}) - 1)"
    return f"if(endswith({pattern}, '*'), startswith({text}, {prefix}), {text} = {pattern})"


def _grant_matches_request() -> Column:
    action_matches = _pattern_match_sql("action_pattern", "action_name")
    resource_matches = _pattern_match_sql("resource_pattern", "resource_name")
    return F.expr(
        f"granted_role = role_name AND {action_matches} AND {resource_matches}"
    )


def _select_grants_for_join(grants: DataFrame, *effects: str) -> DataFrame:
    filtered_grants = grants.filter(F.col("effect").isin(*effects))
    return filtered_grants.selectExpr(
        "role_name AS granted_role", "effect", "action_pattern", "resource_pattern"
    )


def access_audit(requests: DataFrame, grants: DataFrame) -> DataFrame:
    """Label each distinct request ``denied``, ``allowed`` or ``not_granted``.

    A single shuffle both aggregates the matching grants and deduplicates redelivered requests.
    """
    decision_sql = f"""CASE WHEN bool_or(effect = '{DENY}') THEN 'denied'
                        WHEN bool_or(effect = '{ALLOW}') THEN 'allowed'
                        ELSE 'not_granted' END AS decision"""
    return (
        requests.join(
            _select_grants_for_join(grants, ALLOW, DENY),
            _grant_matches_request(),
            "left",
        )
        .groupBy("request_id", "role_name", "action_name", "resource_name")
        .agg(F.expr(decision_sql))
    )


def denied_requests(requests: DataFrame, grants: DataFrame) -> DataFrame:
    """Return the requests that match an explicit Deny. Requests that only lack a grant are excluded."""
    return requests.join(
        _select_grants_for_join(grants, DENY), _grant_matches_request(), "left_semi"
    )


def denial_alerts(denied: DataFrame, threshold: int = 3) -> DataFrame:
    """Return each (principal, UTC hour) with at least ``threshold`` distinct denied requests."""
    return (
        denied.filter("principal_id IS NOT NULL")
        .groupBy("principal_id", request_hour().alias("hour_start"), "resource_name")
        .agg(
            F.expr("count(DISTINCT request_id) AS requests"),
            F.expr("min(requested_at) AS first_at"),
            F.expr("max(requested_at) AS last_at"),
        )
        .groupBy("principal_id", "hour_start")
        .agg(
            F.expr("sum(requests) AS denied_requests"),
            F.expr("count(resource_name) AS resource_count"),
            F.expr("min(first_at) AS first_at"),
            F.expr("max(last_at) AS last_at"),
        )
        .filter(F.col("denied_requests") >= threshold)
    )


def request_hour() -> Column:
    """Truncate ``requested_at`` to the UTC hour, regardless of the session time zone."""
    return F.expr(
        "timestamp_seconds(unix_seconds(requested_at) - pmod(unix_seconds(requested_at), 3600))"
    )


def grant_usage(requests: DataFrame, grants: DataFrame) -> DataFrame:
    """Return the allowed request count, distinct principal count and last-used time for each Allow grant."""
    allow_grants = _select_grants_for_join(grants, ALLOW)
    usage = (
        requests.join(
            _select_grants_for_join(grants, DENY), _grant_matches_request(), "left_anti"
        )
        .join(allow_grants, _grant_matches_request())
        .groupBy(*GRANT_COLUMNS, "principal_id")
        .agg(
            F.expr("count(DISTINCT request_id) AS requests"),
            F.expr("max(requested_at) AS last_used_at"),
        )
        .groupBy(*GRANT_COLUMNS)
        .agg(
            F.expr("sum(requests) AS request_count"),
            F.expr("count(principal_id) AS principal_count"),
            F.expr("max(last_used_at) AS last_used_at"),
        )
    )
    return (
        grants.filter(F.col("effect") == ALLOW)
        .select(*GRANT_COLUMNS)
        .join(usage, GRANT_COLUMNS, "left")
        .fillna(0, ["request_count", "principal_count"])
        .withColumn("unused", F.expr("request_count = 0"))
    )


def _narrower_pattern_sql(proposed: str, granted: str) -> str:
    """Return SQL for the narrower of two patterns that are known to match the same string."""
    prefix = f"if(endswith({proposed}, '*'), left({proposed}, length({proposed}) - 1), {proposed})"
    is_within_grant = f"NOT endswith({proposed}, '*') OR endswith({granted}, '*') AND {_pattern_match_sql(granted, prefix)}"
    return f"if({is_within_grant}, {proposed}, {granted})"


def derive_least_privilege_grants(requests: DataFrame, grants: DataFrame) -> DataFrame:
    """Return grants that cover all allowed requests, each scoped to at most one table folder.

    The result is a proposal for reducing each role's permissions, so no grant is broader than the role's
    existing Allow. An Allow that is already narrower than the folder is kept unchanged. The role's Deny
    statements must stay in place.
    """
    folder_sql = """if(resource_name RLIKE '^[^/]*/[^/]*/' AND NOT startswith(resource_name, 'table/'),
                   concat(substring_index(resource_name, '/', 2), '/*'), resource_name)"""
    # If several Allow grants match a request, use the one that gives the broadest proposed pattern.
    specificity_sql = (
        "if(endswith(resource, '*'), length(resource) - 1, length(resource) + 1)"
    )
    return (
        requests.join(
            _select_grants_for_join(grants, DENY), _grant_matches_request(), "left_anti"
        )
        .join(_select_grants_for_join(grants, ALLOW), _grant_matches_request())
        .withColumn("folder", F.expr(folder_sql))
        .withColumn(
            "resource", F.expr(_narrower_pattern_sql("folder", "resource_pattern"))
        )
        .withColumn(
            "action", F.expr(_narrower_pattern_sql("action_name", "action_pattern"))
        )
        .groupBy("request_id", "role_name", "requested_at")
        .agg(
            F.expr(
                f"min(struct({specificity_sql} AS fixed_chars, resource, action)) AS draft"
            )
        )
        .groupBy(
            "role_name",
            F.expr("draft.action AS action_pattern"),
            F.expr("draft.resource AS resource_pattern"),
        )
        .agg(
            F.expr("count(*) AS request_count"),
            F.expr("max(requested_at) AS last_used_at"),
        )
    )


def scanned_bytes(
    requests: DataFrame,
    grants: DataFrame,
    objects: DataFrame,
    reporting_cap: int = REPORTING_CAP_BYTES,
    development_cap: int = DEVELOPMENT_CAP_BYTES,
) -> DataFrame:
    """Sum the bytes scanned by allowed reads per principal, role and UTC day, and check both scan caps.

    Each read counts as the full object size, or zero if the object is not in the listing. Reads are
    pre-aggregated before the join, so a hot object contributes only one row per principal, role and day.
    """
    group_keys = ["principal_id", "role_name", "read_date"]
    reads = (
        requests.filter(F.col("action_name") == READ_ACTION)
        .join(
            _select_grants_for_join(grants, DENY), _grant_matches_request(), "left_anti"
        )
        .join(
            _select_grants_for_join(grants, ALLOW),
            _grant_matches_request(),
            "left_semi",
        )
        .withColumn("read_date", utc_date("unix_seconds(requested_at)"))
        .groupBy(*group_keys, F.expr("resource_name AS object_key"))
        .agg(F.expr("count(DISTINCT request_id) AS reads"))
    )
    return (
        skew_join(reads, objects.select("object_key", "size_bytes"), ["object_key"])
        .groupBy(*group_keys)
        .agg(
            total("reads").alias("read_count"),
            total("reads", "size_bytes IS NULL").alias("unlisted_reads"),
            total(F.expr("reads * size_bytes")).alias("scanned_bytes"),
        )
        .withColumn("within_reporting_cap", F.col("scanned_bytes") <= reporting_cap)
        .withColumn("within_development_cap", F.col("scanned_bytes") <= development_cap)
    )


def role_layer_exposure(
    objects: DataFrame, roles: DataFrame, grants: DataFrame, action: str = READ_ACTION
) -> DataFrame:
    """Return the readable objects, denied objects and readable bytes per role and layer.

    Objects that share a key prefix longer than the longest pattern get the same decision, so they are
    pre-aggregated. Each group's prefix is then truncated to every distinct pattern length, which turns
    prefix matching into an equi-join and avoids a cross join of objects and roles.
    """
    grant_prefixes = (
        grants.filter(_pattern_match_sql("action_pattern", text_literal(action)))
        .selectExpr(
            "role_name",
            "effect",
            "endswith(resource_pattern, '*') AS is_prefix",
            "resource_pattern AS stem",
        )
        .withColumn("stem", F.expr("if(is_prefix, left(stem, length(stem) - 1), stem)"))
    )
    prefix_lengths = grant_prefixes.select(F.expr("collect_set(length(stem))")).scalar()
    max_prefix_length = grant_prefixes.select(
        F.expr("coalesce(max(length(stem)), 0)")
    ).scalar()
    object_groups = materialize(
        objects.select(
            F.expr("substring_index(object_key, '/', 1) AS layer"),
            F.left("object_key", max_prefix_length + 1).alias("start"),
            "size_bytes",
        )
        .groupBy("layer", "start")
        .agg(F.expr("count(*) AS objects"), F.expr("sum(size_bytes) AS bytes"))
    )
    exposure = (
        object_groups.withColumn("lengths", prefix_lengths)
        .selectExpr(*object_groups.columns, "explode(lengths) AS stem_length")
        .filter("stem_length <= length(start)")
        .join(
            grant_prefixes,
            F.expr("stem = left(start, stem_length) AND (is_prefix OR stem = start)"),
        )
        .groupBy("role_name", *object_groups.columns)
        .agg(F.expr(f"bool_or(effect = '{DENY}') AS is_denied"))
        .groupBy("role_name", "layer")
        .agg(
            total("objects", "NOT is_denied").alias("readable_objects"),
            total("objects", "is_denied").alias("denied_objects"),
            total("bytes", "NOT is_denied").alias("readable_bytes"),
        )
    )
    role_names = roles.select(F.collect_set("role_name")).scalar()
    return (
        object_groups.groupBy("layer")
        .agg(F.expr("sum(objects) AS object_count"))
        .withColumn("roles", role_names)
        .selectExpr("explode(roles) AS role_name", "layer", "object_count")
        .join(exposure, ["role_name", "layer"], "left")
        .fillna(0, ["readable_objects", "denied_objects", "readable_bytes"])
    )
