"""Readers for Parquet tables outside the lake, such as the inputs to the predefined queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from assaylake import schemas

SCHEMAS = {
    "bronze_events": schemas.EVENTS,
    "bronze_redelivery": schemas.EVENTS,
    "landing_lines": schemas.LANDING_LINES,
    "gold_existing": schemas.GOLD,
    "quality_rules": schemas.QUALITY_RULES,
    "access_policies": schemas.ACCESS_POLICIES,
    "access_requests": schemas.ACCESS_REQUESTS,
    "lake_objects": schemas.LAKE_OBJECTS,
    "erasure_requests": schemas.ERASURE_REQUESTS,
}


def read_input(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read ``<folder>/<table>.parquet`` with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{folder}/{table}.parquet")


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a table with an inferred schema. Year and month are strings, so ``month=09`` keeps its leading zero."""
    inferred = spark.read.parquet(path).schema
    fields = [
        (
            schemas.PARTITION_FIELDS[field.name]
            if field.name in schemas.PARTITION_COLUMNS
            else field
        )
        for field in inferred
    ]
    return spark.read.schema(StructType(fields)).parquet(path)
