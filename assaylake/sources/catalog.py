"""Register tables and views in the Spark catalog and inspect their metadata.

The only tables created or altered here are external, so nothing in this module can cause data loss.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from assaylake.functions.columns import quoted, text_literal
from assaylake.schemas import BOOLEAN, INT, TEXT, build_schema
from assaylake.sources.frames import create_local_df
from assaylake.sources.storage import Folder

DATA_DICTIONARY_SCHEMA = build_schema(
    column_name=TEXT,
    column_no=INT,
    data_type=TEXT,
    is_partition=BOOLEAN,
    has_comment=BOOLEAN,
    column_comment=TEXT,
)


def create_database(name: str, location: Folder) -> None:
    """Create a database if it does not exist. ``location`` stays empty because every table is external."""
    location.spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {text_literal(location.qualified())}"
    )


def register_table(
    name: str,
    folder: Folder,
    schema: StructType,
    file_format: str = "parquet",
    partition_columns: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
) -> None:
    """Register a folder as an external table, or sync an existing table's columns, comments and partitions."""
    spark = folder.spark
    if spark.catalog.tableExists(name):
        if not is_registered(name, folder):
            raise ValueError(
                f"{name} is already registered, and not as an external table over {folder}"
            )
        _update_columns(spark, name, schema)
    if not spark.catalog.tableExists(name):
        folder.create()
        columns_ddl = ", ".join(map(_column_definition, schema))
        options_ddl = ", ".join(
            f"{text_literal(key)} {text_literal(value)}"
            for key, value in (options or {}).items()
        )
        spark.sql(
            f"CREATE TABLE {name} ({columns_ddl}) USING {file_format}"
            + (f" OPTIONS ({options_ddl})" if options_ddl else "")
            + (
                f" PARTITIONED BY ({', '.join(partition_columns)})"
                if partition_columns
                else ""
            )
            + f" LOCATION {text_literal(folder.qualified())}"
        )
    if partition_columns:
        spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)


def is_registered(name: str | None, folder: Folder) -> bool:
    """Return whether ``name`` is registered as an external table located at ``folder``."""
    if not (name and folder.spark.catalog.tableExists(name)):
        return False
    details = {
        row.col_name: row.data_type
        for row in folder.spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    }
    is_external = details.get("Type") == "EXTERNAL"
    return (
        is_external
        and Folder(folder.spark, details["Location"]).qualified() == folder.qualified()
    )


def register_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or replace a view. The view is not materialized, so it reflects all later writes."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")


def is_view(spark: SparkSession, name: str) -> bool:
    return (
        spark.catalog.tableExists(name)
        and spark.catalog.getTable(name).tableType == "VIEW"
    )


def drop_view(spark: SparkSession, name: str) -> None:
    if is_view(spark, name):
        spark.sql(f"DROP VIEW {name}")


def drop_table(name: str, folder: Folder) -> None:
    """Drop the table from the catalog if it is an external table located at ``folder``. Data files are kept."""
    if is_registered(name, folder):
        folder.spark.sql(f"DROP TABLE {name}")


def build_data_dictionary(spark: SparkSession, name: str) -> DataFrame:
    """List a table's columns, types and comments, excluding internal columns prefixed with ``_``."""
    columns = [
        column
        for column in spark.catalog.listColumns(name)
        if not column.name.startswith("_")
    ]
    rows = [
        (
            column.name,
            position,
            column.dataType,
            column.isPartition,
            bool(column.description),
            column.description,
        )
        for position, column in enumerate(columns, start=1)
    ]
    return create_local_df(spark, rows, DATA_DICTIONARY_SCHEMA)


def _column_definition(field: StructField) -> str:
    comment = field.metadata.get("comment")
    return f"{quoted(field.name)} {field.dataType.simpleString()}" + (
        f" COMMENT {text_literal(comment)}" if comment else ""
    )


def _update_columns(spark: SparkSession, name: str, schema: StructType) -> None:
    """Add new columns and update column comments to match ``schema``.

    ALTER TABLE cannot drop a column or change its type, so in those cases the table is dropped for the
    caller to recreate.
    """
    current_schema = spark.table(name).schema
    target_types = {field.name: field.dataType.simpleString() for field in schema}
    if any(
        target_types.get(field.name) != field.dataType.simpleString()
        for field in current_schema
    ):
        spark.sql(f"DROP TABLE {name}")
        return
    current_comments = {
        field.name: field.metadata.get("comment") for field in current_schema
    }
    for field in schema:
        comment = field.metadata.get("comment")
        if field.name not in current_comments:
            spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({_column_definition(field)})")
        elif comment and comment != current_comments[field.name]:
            spark.sql(
                f"ALTER TABLE {name} ALTER COLUMN {quoted(field.name)} COMMENT {text_literal(comment)}"
            )
