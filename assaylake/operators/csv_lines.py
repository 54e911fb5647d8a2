"""Parse numbered CSV lines into typed rows, handling schema drift between files and malformed lines.

A line is malformed if it repeats its file's header, has a stray or unclosed quote, or has a different
field count from the header. Columns are resolved by name, using the first match if a name is duplicated.

The functions take ``lines`` and the ``headers`` of their files, joined on the ``chunk`` column.
Column positions are resolved once per header, so each line only needs to look up its fields by index.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from assaylake.functions.columns import quoted, text_literal
from assaylake.functions.csv_text import (
    WIDENING_TYPES,
    split_fields_sql,
    infer_type_index_sql,
    parse_field_sql,
)
from assaylake.schemas import (
    CRAWLED_COLUMNS,
    EVENT_COLUMNS,
    EVENT_FIELDS,
    PARTITION_COLUMNS,
)

# Columns added by ``conform_lines``: a malformed line's text and source, and each field's narrowest type for valid lines.
MALFORMED = "_malformed"
FIELD_TYPES = "_field_types"


def _split_fields(
    lines: DataFrame, headers: DataFrame, column_names: Iterable[str]
) -> DataFrame:
    """Add a ``fields`` array (null for malformed lines) and a raw ``text_<n>`` value for the n-th of ``column_names``."""
    position_columns = {
        f"place_{index}": F.expr(
            f"int(array_position(names, {text_literal(name)})) - 1"
        )
        for index, name in enumerate(column_names)
    }
    return (
        lines.join(
            F.broadcast(
                headers.withColumns(
                    {"width": F.array_size("names"), **position_columns}
                )
            ),
            "chunk",
            "left",
        )
        .withColumn(
            "line_no", F.expr("if(line_no > 1, lines_before + line_no, line_no)")
        )
        .withColumn("fields", F.expr(split_fields_sql("line_text")))
        .withColumn(
            "fields",
            F.expr(
                """CASE WHEN header IS NULL THEN raise_error(concat('no header was read from ', chunk))
                           WHEN size(fields) = width AND line_text <> header THEN fields END"""
            ),
        )
        .withColumns(
            {
                f"text_{index}": F.get("fields", position)
                for index, position in enumerate(position_columns)
            }
        )
    )


def parse_events(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Parse each line into an event. Malformed and header lines are flagged ``malformed`` and keep their ``line_text``.

    ``extras`` holds the non-empty fields of columns outside the event schema as ``name=value``, in header order.
    """
    known_columns_sql = ", ".join(map(text_literal, EVENT_COLUMNS))
    extra_columns_sql = f"filter(transform(names, (name, place) -> struct(name, place)), other -> other.name NOT IN ({known_columns_sql}))"
    extras_sql = "array_compact(transform(further, other -> other.name || '=' || nullif(get(fields, other.place), '')))"
    return _split_fields(
        lines, headers.withColumn("further", F.expr(extra_columns_sql)), EVENT_COLUMNS
    ).selectExpr(
        "file_path",
        "line_no",
        "fields IS NULL AS malformed",
        *(
            f"{parse_field_sql(f'text_{index}', field.dataType)} AS {field.name}"
            for index, field in enumerate(EVENT_FIELDS)
        ),
        *PARTITION_COLUMNS,
        f"coalesce({extras_sql}, array()) AS extras",
        "if(fields IS NULL, line_text, NULL) AS line_text",
    )


def conform_lines(
    lines: DataFrame, headers: DataFrame, columns: Mapping[str, tuple[str, DataType]]
) -> DataFrame:
    """Parse each data line into ``columns``, a mapping of output column to (header name, data type)."""
    raw_columns = {column: f"text_{index}" for index, column in enumerate(columns)}
    field_types_sql = ", ".join(
        f"{infer_type_index_sql(raw_column)} AS {quoted(column)}"
        for column, raw_column in raw_columns.items()
    )
    return _split_fields(
        lines.filter("line_no > 1"), headers, (name for name, _ in columns.values())
    ).selectExpr(
        *(
            f"{parse_field_sql(raw_columns[column], data_type)} AS {quoted(column)}"
            for column, (_, data_type) in columns.items()
        ),
        f"if(fields IS NULL, struct(file_path, line_no, line_text), NULL) AS {MALFORMED}",
        f"struct({field_types_sql}) AS {FIELD_TYPES}",
        *PARTITION_COLUMNS,
    )


def profile_columns(conformed: DataFrame) -> DataFrame:
    """Return each month's line count, plus each column's non-empty count (``filled``) and widest type (``fits``).

    This needs only two aggregates per column over the integer type indexes, with no reparsing or exploding of fields.
    """
    type_indexes = {
        column: F.col(FIELD_TYPES)[column]
        for column in conformed.schema[FIELD_TYPES].dataType.names
    }
    return conformed.groupBy(*PARTITION_COLUMNS).agg(
        F.count("*").alias("lines"),
        F.struct(
            *(
                F.count(type_index).alias(column)
                for column, type_index in type_indexes.items()
            )
        ).alias("filled"),
        F.struct(
            *(
                F.max(type_index).alias(column)
                for column, type_index in type_indexes.items()
            )
        ).alias("fits"),
    )


def merge_columns(column_profiles: DataFrame) -> DataFrame:
    """Merge profiles of subsets of a month's files into one ``CRAWLED_COLUMNS`` row per month and column name."""
    types = F.lit(list(WIDENING_TYPES))
    widest_type_index = F.max(
        F.when(F.col("filled") > 0, F.array_position(types, F.col("data_type")))
    ).cast("int")
    merged = column_profiles.groupBy("column_name", *PARTITION_COLUMNS).agg(
        F.element_at(types, F.coalesce(widest_type_index, F.lit(-1))).alias(
            "data_type"
        ),
        F.sum("files").alias("files"),
        F.sum("filled").alias("filled"),
        F.min("position").alias("position"),
    )
    return merged.select(*CRAWLED_COLUMNS.names)
