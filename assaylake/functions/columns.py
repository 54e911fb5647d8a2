"""Helpers for quoting SQL identifiers and literals, and for adding columns that are expensive to compute."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier. The name may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column with exactly this name."""
    return F.col(quoted(name))


def text_literal(text: str) -> str:
    """Quote text as a SQL string literal, escaping ``$`` to prevent ``${name}`` variable substitution."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def with_non_null_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add ``value`` as the column ``name`` and drop the rows where it is null.

    Predicate pushdown inlines a regular column's expression into the filter, so Spark evaluates it twice.
    Producing the column with a generator (``explode``) prevents that.
    """
    return df.withColumn(name, F.explode(F.array(value))).filter(
        column(name).isNotNull()
    )
