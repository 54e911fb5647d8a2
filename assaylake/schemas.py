"""Schemas for every table that the lake reads or writes."""

from collections.abc import Mapping

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def concat_schemas(*schemas: StructType) -> StructType:
    """Concatenate the fields of several schemas in order."""
    return StructType([field for schema in schemas for field in schema.fields])


def with_column_comments(schema: StructType, comments: Mapping[str, str]) -> StructType:
    """Return the schema with the given column comments, which Spark persists in Parquet files and the catalog."""
    if unknown_columns := sorted(set(comments) - set(schema.names)):
        raise ValueError(f"there is no column {', '.join(unknown_columns)} to comment")
    commented = {
        name: StructField(
            name, schema[name].dataType, True, {"comment": comments[name]}
        )
        for name in comments
    }
    return StructType([commented.get(field.name, field) for field in schema])


# Year and month are strings so that "09" keeps its leading zero in partition paths and query results.
PARTITION_FIELDS = build_schema(year=TEXT, month=TEXT)
PARTITION_COLUMNS = PARTITION_FIELDS.names

EVENT_FIELDS = build_schema(
    event_time=TEXT,
    event_type=TEXT,
    product_id=BIGINT,
    category_code=TEXT,
    brand=TEXT,
    price=DOUBLE,
    user_id=BIGINT,
    user_session=TEXT,
)
EVENT_COLUMNS = EVENT_FIELDS.names
EVENTS = concat_schemas(EVENT_FIELDS, PARTITION_FIELDS)

# PII columns that identify a user and must be excluded from all data that analysts can read.
SENSITIVE_COLUMNS = ("user_id", "user_session")

QUARANTINE = concat_schemas(
    EVENT_FIELDS,
    build_schema(
        dq_result=TEXT,
        dq_failed_rules=TEXT,
        dq_timestamp=TEXT,
        dq_source_path=TEXT,
        dq_job_run_id=TEXT,
    ),
    PARTITION_FIELDS,
)

AUDIT_COLUMNS = [name for name in QUARANTINE.names if name not in EVENTS.names]

DQ_RESULTS = concat_schemas(
    build_schema(
        rule_label=TEXT,
        outcome=TEXT,
        failed_rows=BIGINT,
        run_id=TEXT,
        run_year=TEXT,
        run_month=TEXT,
        run_timestamp=TEXT,
        total_records=BIGINT,
        valid_records=BIGINT,
        quarantined_records=BIGINT,
        data_health_score=DOUBLE,
    ),
    PARTITION_FIELDS,
)

GOLD = concat_schemas(
    build_schema(
        event_date=DATE,
        category_code=TEXT,
        total_revenue=DOUBLE,
        purchase_count=BIGINT,
        unique_users=BIGINT,
    ),
    PARTITION_FIELDS,
)
GOLD_KEY = ["event_date", "category_code"]
GOLD_MEASURES = ["total_revenue", "purchase_count", "unique_users"]
GOLD_COMMENTS = {
    "event_date": "Day of the purchases, as written at the start of event_time.",
    "category_code": "Dotted category path. Purchases without one are filed under 'unknown'.",
    "total_revenue": "What the day's valid purchases in the category cost in total, unrounded.",
    "purchase_count": "How many valid purchase rows were delivered, repeats included.",
    "unique_users": "How many different shoppers bought. Does not add up across days or categories.",
}

BUYER_DAYS = concat_schemas(
    build_schema(
        event_date=DATE,
        category_code=TEXT,
        user_id=BIGINT,
        total_revenue=DOUBLE,
        purchase_count=BIGINT,
    ),
    PARTITION_FIELDS,
)

LANDING_LINES = build_schema(file_path=TEXT, line_no=BIGINT, line_text=TEXT)
MALFORMED_LINES = concat_schemas(LANDING_LINES, PARTITION_FIELDS)
CRAWLED_COLUMNS = concat_schemas(
    build_schema(
        column_name=TEXT, data_type=TEXT, files=BIGINT, filled=BIGINT, position=INT
    ),
    PARTITION_FIELDS,
)
PARSED_LINES = concat_schemas(
    build_schema(file_path=TEXT, line_no=BIGINT, malformed=BOOLEAN),
    EVENT_FIELDS,
    build_schema(extras=ArrayType(TEXT), line_text=TEXT),
    PARTITION_FIELDS,
)
FILE_LEDGER = concat_schemas(
    build_schema(
        file_path=TEXT,
        malformed_lines=BIGINT,
        valid_rows=BIGINT,
        quarantined_rows=BIGINT,
    ),
    PARTITION_FIELDS,
)

UNIQUE_EVENTS = concat_schemas(
    EVENT_FIELDS, build_schema(event_date=DATE), PARTITION_FIELDS
)

HOURLY_HEALTH = concat_schemas(
    build_schema(
        is_timed=BOOLEAN,
        hour_start=TIMESTAMP,
        total_records=BIGINT,
        valid_records=BIGINT,
        null_user_id=BIGINT,
        negative_price=BIGINT,
        data_health_score=DOUBLE,
        revenue=DOUBLE,
    ),
    PARTITION_FIELDS,
)

VISITS = concat_schemas(
    build_schema(
        user_id=BIGINT,
        visit_start=TIMESTAMP,
        visit_end=TIMESTAMP,
        event_count=BIGINT,
        purchase_count=BIGINT,
        revenue=DOUBLE,
    ),
    PARTITION_FIELDS,
)

PURCHASE_TIMES = concat_schemas(
    build_schema(user_id=BIGINT, product_id=BIGINT, second=BIGINT), PARTITION_FIELDS
)
CART_MATCHES = concat_schemas(
    build_schema(
        user_id=BIGINT,
        product_id=BIGINT,
        carted_at=TIMESTAMP,
        purchased_at=TIMESTAMP,
        seconds_to_purchase=BIGINT,
    ),
    PARTITION_FIELDS,
)

QUALITY_RULES = build_schema(
    rule_id=BIGINT,
    rule_set=TEXT,
    rule_label=TEXT,
    rule_kind=TEXT,
    column_name=TEXT,
    min_value=DOUBLE,
    allowed_values=ArrayType(TEXT),
)

ACCESS_POLICIES = build_schema(policy_id=BIGINT, role_name=TEXT, policy_json=TEXT)

ACCESS_REQUESTS = build_schema(
    request_id=BIGINT,
    requested_at=TIMESTAMP,
    principal_id=BIGINT,
    role_name=TEXT,
    action_name=TEXT,
    resource_name=TEXT,
)
DENIED_REQUESTS = concat_schemas(ACCESS_REQUESTS, PARTITION_FIELDS)
DENIAL_ALERTS = concat_schemas(
    build_schema(
        principal_id=BIGINT,
        hour_start=TIMESTAMP,
        denied_requests=BIGINT,
        resource_count=BIGINT,
        first_at=TIMESTAMP,
        last_at=TIMESTAMP,
    ),
    PARTITION_FIELDS,
)

LAKE_OBJECTS = build_schema(object_key=TEXT, size_bytes=BIGINT, modified_at=TIMESTAMP)

ERASURE_REQUESTS = build_schema(
    erasure_id=BIGINT, user_id=BIGINT, requested_at=TIMESTAMP
)
