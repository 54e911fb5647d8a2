"""Governance queries: access control, storage inventory, data privacy and lake maintenance."""

from pyspark.sql import DataFrame, SparkSession

from assaylake.operators import access, inventory
from assaylake.operators.rules import valid_rows
from assaylake.plans import crawl, maintenance, publishing, quality_job
from assaylake.queries.quality import checked_lake
from assaylake.schemas import PARTITION_COLUMNS
from assaylake.sources.inputs import read_input
from assaylake.sources.lake import Lake


def policy_grants(spark: SparkSession, tables: str) -> DataFrame:
    """Flatten the role policies into one row per role, effect, action and resource."""
    return access.load_grants(read_input(spark, tables, "access_policies"))


def access_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Classify each logged access request as allowed, denied or not granted."""
    return access.access_audit(
        read_input(spark, tables, "access_requests"), policy_grants(spark, tables)
    )


def scan_cap_audit(
    spark: SparkSession,
    tables: str,
    reporting_cap: int = inventory.REPORTING_CAP_BYTES,
    development_cap: int = inventory.DEVELOPMENT_CAP_BYTES,
) -> DataFrame:
    """Compare the bytes scanned per principal, role and day with the scan caps."""
    requests, objects = (
        read_input(spark, tables, table)
        for table in ("access_requests", "lake_objects")
    )
    return access.scanned_bytes(
        requests, policy_grants(spark, tables), objects, reporting_cap, development_cap
    )


def policy_problems(spark: SparkSession, tables: str) -> DataFrame:
    """List ignored policy documents and statements with the reason. An ignored Deny widens access."""
    return access.policy_problems(read_input(spark, tables, "access_policies"))


def unused_grants(spark: SparkSession, tables: str) -> DataFrame:
    """Report the usage of each grant to identify permissions that can be revoked."""
    return access.grant_usage(
        read_input(spark, tables, "access_requests"), policy_grants(spark, tables)
    )


def least_privilege_grants(spark: SparkSession, tables: str) -> DataFrame:
    """Propose table-level grants, based on actual usage, to replace each role's broad grants."""
    return access.derive_least_privilege_grants(
        read_input(spark, tables, "access_requests"), policy_grants(spark, tables)
    )


def role_layer_exposure(spark: SparkSession, tables: str) -> DataFrame:
    """Report how much of each layer each role can read. Analysts should have access to Gold but not Silver."""
    roles = read_input(spark, tables, "access_policies").select("role_name")
    return access.role_layer_exposure(
        read_input(spark, tables, "lake_objects"), roles, policy_grants(spark, tables)
    )


def publish_analyst_extract(spark: SparkSession, tables: str) -> DataFrame:
    """Publish and return the product table for analysts, with users exposed only as aggregate counts."""
    silver = valid_rows(read_input(spark, tables, "bronze_events"))
    return (
        publishing.publish_analyst_extract(Lake.temporary(spark), silver)
        .read()
        .drop(*PARTITION_COLUMNS)
    )


def publish_masked_events(
    spark: SparkSession, tables: str, secret: str = "example-secret"
) -> DataFrame:
    """Publish and return the valid events for analysts, with user and session IDs replaced by keyed tokens."""
    return publishing.publish_masked_events(
        checked_lake(read_input(spark, tables, "bronze_events")), secret
    ).read()


def erase_users(spark: SparkSession, tables: str) -> DataFrame:
    """Apply erasure requests to Silver and Quarantine and return deleted and remaining row counts per month."""
    lake = checked_lake(read_input(spark, tables, "bronze_events"))
    erased_counts = maintenance.erase_users(
        lake, read_input(spark, tables, "erasure_requests")
    )
    return erased_counts.join(
        quality_job.layer_totals(lake), PARTITION_COLUMNS, "full"
    ).fillna(0)


def discover_lake_tables(spark: SparkSession, tables: str) -> DataFrame:
    """Discover tables in a storage listing, with their formats, month ranges, gaps and unexpected files."""
    return crawl.crawl_listing(
        Lake.temporary(spark), read_input(spark, tables, "lake_objects")
    )


def months_to_check(spark: SparkSession, tables: str) -> DataFrame:
    """Build the quality job's work queue, marking Bronze partitions as unchecked, stale, unreported or current."""
    return inventory.months_to_check(read_input(spark, tables, "lake_objects"))


def partition_footprint(
    spark: SparkSession,
    tables: str,
    reporting_cap: int = inventory.REPORTING_CAP_BYTES,
    development_cap: int = inventory.DEVELOPMENT_CAP_BYTES,
    small_file: int = inventory.SMALL_FILE_BYTES,
) -> DataFrame:
    """Report file count and size per partition, compared with the reporting and development scan caps."""
    objects = read_input(spark, tables, "lake_objects")
    return inventory.partition_footprint(
        objects, reporting_cap, development_cap, small_file
    )
