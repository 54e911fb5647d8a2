"""SQL expressions for strict CSV line splitting and numeric parsing.

Spark's CSV reader silently repairs stray quotes and binds fields by position, so corrupt data would
reach Silver as plausible values. These expressions return null for any malformed input.
"""

from pyspark.sql.types import DataType, DoubleType, LongType

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD_PATTERN = '"(?:[^"]++|"")*+"|[^",]*+'
_INTEGER_PATTERN = r"^-?[0-9]+\z"
_DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"

# Candidate types for schema inference, narrowest first. Each accepts all values of the preceding types.
WIDENING_TYPES = ("bigint", "double", "string")


def split_fields_sql(line: str) -> str:
    """Return SQL that splits a line into unquoted, untrimmed fields. A stray or unclosed quote yields null."""
    return f"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, ',')
        WHEN {line} RLIKE r'^(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\\z' THEN transform(
            regexp_extract_all(concat({line}, ','), r'({_FIELD_PATTERN}),', 1),
            field -> if(startswith(field, '"'), replace(substr(field, 2, length(field) - 2), '""', '"'), field))
        END"""


def parse_field_sql(text: str, data_type: DataType) -> str:
    """Return SQL that parses a field as ``data_type``. Empty strings and unsupported number formats yield null."""
    if data_type == LongType():
        return f"CASE WHEN {text} RLIKE r'{_INTEGER_PATTERN}' THEN try_cast({text} AS BIGINT) END"
    if data_type == DoubleType():
        return f"CASE WHEN {text} RLIKE r'{_DECIMAL_PATTERN}' THEN CAST({text} AS DOUBLE) END"
    return f"nullif({text}, '')"


def infer_type_index_sql(text: str) -> str:
    """Return SQL for the ``WIDENING_TYPES`` index of the narrowest type that fits a field, or null if it is empty."""
    # Numbers start with a minus sign or a digit, so checking the first character skips the regex for most strings.
    return f"""CASE
        WHEN {text} IS NULL OR {text} = '' THEN NULL
        WHEN {text} >= ':' OR NOT {text} RLIKE r'{_DECIMAL_PATTERN}' THEN 2
        WHEN contains({text}, '.') OR try_cast({text} AS BIGINT) IS NULL THEN 1
        ELSE 0 END"""
