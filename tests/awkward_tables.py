"""Small input tables covering edge cases: ties, nulls, duplicates, hot keys and malformed text.

All data is synthetic, including the policies and the deliberately corrupted lines.
"""

import json
import math
import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from assaylake.sources.inputs import SCHEMAS

PARTITIONS = [
    ("2024", "09"),
    ("2024", "10"),
    ("2024", "11"),
    ("2025", "01"),
    ("2025", "13"),
]
DAYS = [
    "2024-09-30",
    "2024-10-01",
    "2024-10-02",
    "2024-10-08",
    "2024-10-31",
    "2024-11-01",
    "2024-12-31",
    "2025-01-01",
]
DAYS += ["2025-01-19", "2024-02-29", "1969-12-31"]
TIMES_OF_DAY = [
    "00:00:00",
    "00:30:00",
    "01:00:00",
    "01:00:01",
    "01:30:02",
    "12:00:00",
    "23:29:59",
    "23:59:59",
]
BAD_TIMES = [
    None,
    "",
    "n/a",
    "2024-11-31 10:00:00 UTC",
    "2024-10-01",
    "2024-10-01T10:00:00Z",
    "2024-1-1 10:00:00 UTC",
]
BAD_TIMES += [
    "2024-10-01 24:00:00 UTC",
    "2024-10-01 10:00:60 UTC",
    "2024-10-01 10:00:00 UTC\n",
    " 2024-10-01",
]
BAD_TIMES += ["0000-01-01 10:00:00 UTC", "２０２４-10-01 10:00:00 UTC"]
EVENT_TYPES = ["view"] * 4 + ["cart"] * 3 + ["purchase"] * 4 + ["remove_from_cart"]
BAD_EVENT_TYPES = [None, "", "Purchase", " view ", "CART", "\tview", "refund", "VİEW"]
CATEGORIES = [
    None,
    None,
    "unknown",
    "",
    "a",
    "a.b",
    "a.b.c",
    "a..c",
    ".",
    "A.b",
    "a ",
    "é.😀",
    "é.￿",
    "all",
]
BRANDS = [
    None,
    "",
    "  ",
    "unknown",
    "null",
    'say "hi", ok',
    "back\\",
    "two\nlines",
    "cr\rlf\r\n",
    " é ",
    "#x",
]
BRANDS += ["x" * 3000]
PRICES = [0.0, -0.0, 0.01, 1.0, 2.5, 2.5, 2.5, 10.0, 25.0, 250.0, 0.125, 1e7]
BAD_PRICES = [None, math.nan, math.inf, -math.inf, -0.01, -5.0]
IDS = [1, 1, 1, 2, 3, 5, 10, 0, -4, 2**63 - 1, -(2**63), 2**53 + 1]

HEADER = (
    "event_time,event_type,product_id,category_code,brand,price,user_id,user_session"
)
VALID_LINE = "2024-10-01 10:00:00 UTC,view,1,a.b,acme,2.5,7,s"
CHUNKS = {
    "year=2024/month=09/plain": [
        HEADER,
        VALID_LINE,
        VALID_LINE,
        HEADER,
        "",
        ",,,,,,,",
        't,"view",-007,"a,""b""", x ,-0,"7",""',
        "t,view,9223372036854775807,,,12.,9223372036854775808,s",
        "t,view,+1,,,4.3e9,1.0,s",
        f"t,purchase,1,,{'x' * 9000},{'9' * 400},1,s",
        't,view,1,a"b,,1,1,s',
        't,view,1,"a"b,,1,1,s',
        't,view,1,"open,,1,1,s',
        't,view,1, "a",,1,1,s',
        VALID_LINE + ",",
        "t,view,1",
        '"event_time",event_type,product_id,category_code,brand,price,user_id,user_session',
    ],
    "year=2024/month=09/two words+100% é": [
        'user_id,price,"odd, name",price,Brand,year,event_type,product_id,event_time,note,note',
        "7,1.5,x,2,B,1999,cart,3,t,first,second",
        "8,,,free,,,cart,3,t,,second",
        '9,2,"' + '""' * 3000 + '",,,,refund,3,t,,',
    ],
    "year=2024/month=10/header only": ["user_id,discount"],
    "year=2024/month=10/one column": ["user_id", "5", "", "6,7"],
    "year=2025/month=01/broken header": ['user_id,"price', "1,2"],
}


def write(output_dir: Path, seed: int = 1, num_events: int = 1500) -> str:
    """Write all input tables to ``output_dir``."""
    rng = random.Random(seed)
    bronze_rows = _generate_events(rng, num_events, PARTITIONS)
    redelivered_rows = [
        row for row in bronze_rows if row[-1] == "11" and rng.random() < 0.9
    ]
    redelivered_rows += _generate_events(rng, 40, [("2024", "11"), ("2025", "04")])
    tables = {
        "bronze_events": bronze_rows + [(None,) * 8 + ("2025", "03")] * 2,
        "bronze_redelivery": [*redelivered_rows, (None,) * 8 + PARTITIONS[0]],
        "landing_lines": _generate_landing_lines(rng),
        "gold_existing": _build_gold_rows(),
        "quality_rules": _rules(),
        "access_policies": _build_access_policies(),
        "access_requests": _generate_access_requests(rng),
        "lake_objects": _build_lake_objects(),
        "erasure_requests": [
            (request_id, user_id, _timestamp_at_offset(0))
            for request_id, user_id in enumerate([1, 1, None, 404, -4])
        ],
    }
    return write_tables(output_dir, tables)


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write the given tables as Parquet. Input tables that are not provided are written empty."""
    for name, schema in SCHEMAS.items():
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(schema)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def _generate_events(
    rng: random.Random, count: int, partitions: list[tuple[str, str]]
) -> list[tuple]:
    def sample_value(valid_values: list, invalid_values: list):
        return rng.choice(invalid_values if rng.random() < 0.06 else valid_values)

    rows = []
    for _ in range(count):
        user_id = rng.choice([*IDS, *range(20, 30)])
        rows.append(
            (
                sample_value(
                    [f"{rng.choice(DAYS)} {rng.choice(TIMES_OF_DAY)} UTC"], BAD_TIMES
                ),
                sample_value(EVENT_TYPES, BAD_EVENT_TYPES),
                sample_value(IDS, [None]),
                rng.choice(CATEGORIES),
                rng.choice(BRANDS),
                sample_value(PRICES, BAD_PRICES),
                sample_value([user_id], [None]),
                sample_value(
                    [
                        f"of {user_id}",
                        f"of {user_id}",
                        f"of {user_id} too",
                        "kiosk" if user_id < 3 else f"{user_id}",
                    ],
                    [None, ""],
                ),
                *rng.choice(partitions),
            )
        )
    duplicates = rng.choices(rows, k=count // 10) + [rows[0]] * (count // 5)
    rows += [
        row[:8] + (row[8:] if rng.random() < 0.5 else rng.choice(partitions))
        for row in duplicates
    ]
    rng.shuffle(rows)
    return rows


def _generate_landing_lines(rng: random.Random) -> list[tuple]:
    """Generate shuffled landing lines. The second chunk's line numbers start above 1 and have gaps."""
    rows = [
        (
            f"bronze/events/{name}.csv.gz",
            70_000 * line_index + 3 if chunk_index == 1 else line_index + 1,
            line,
        )
        for chunk_index, (name, lines) in enumerate(CHUNKS.items())
        for line_index, line in enumerate(lines)
    ]
    rng.shuffle(rows)
    return rows


def _build_gold_rows() -> list[tuple]:
    return [
        (date(2023, 10, 1), "a", 5.0, 1, 2, "2023", "10"),
        (date(2023, 12, 1), "a", None, 1, 1, "2023", "12"),
        (date(2024, 9, 30), "unknown", 90.0, 9, 4, "2024", "08"),
        (date(2024, 10, 1), "a.b", None, 1, 1, "2024", "11"),
        (date(2024, 10, 20), "gone", 3.0, 1, 1, "2024", "10"),
        (date(2025, 3, 1), "gone", 3.0, 1, 1, "2025", "03"),
    ]


def _rules() -> list[tuple]:
    rules = [
        ("a", "complete", "user_id", None, None),
        ("a", "complete", "user_id", 3.0, ["unused"]),
        ("a", "at_least", "price", -math.inf, None),
        ("a", "in_set", "event_type", None, ["view", None, "cart"]),
        ("b", "at_least", "price", math.inf, None),
        ("b", "complete", "year", None, None),
        ("c", "at_least", "product_id", 1.5, None),
        ("c", "at_least", "user_id", -1e30, None),
        ("c", "in_set", "month", None, ["10", "11", "09"]),
        ("d", "in_set", "brand", None, []),
        ("d", "in_set", "brand", None, [None]),
        ("e", "at_least", "price", math.nan, None),
        ("e", "at_least", "brand", 1.0, None),
        ("e", "in_set", "price", None, ["1"]),
        ("e", "in_set", "brand", None, None),
        ("e", "Complete", "price", None, None),
        ("e", "complete", "Price", None, None),
    ]
    return [
        (rule_id, rule_set, "label", *rest)
        for rule_id, (rule_set, *rest) in enumerate(rules)
    ]


def _build_access_policies() -> list[tuple]:
    def build_policy(*statements) -> str:
        return json.dumps({"Statement": list(statements)})

    def build_statement(effect, action, resource) -> dict:
        return {"Resource": resource, "Action": action, "Effect": effect}

    allow_all_policy = build_policy(build_statement("Allow", "*", "*"))
    policies = [
        (
            "analyst",
            build_policy(
                build_statement(
                    "Allow", ["data:get", "data:get"], ["gold/*", "gold/t*", "lake"]
                )
            ),
        ),
        (
            "analyst",
            build_policy(
                build_statement("Allow", "data:get", "gold/*"),
                build_statement("Deny", "data:*", "silver/*"),
            ),
        ),
        (
            "analyst",
            build_policy(
                build_statement("Deny", "*", "gold/t/year=2024/month=01/b.csv")
            ),
        ),
        ("admin", allow_all_policy),
        (
            "admin",
            build_policy(
                build_statement("Deny", "data:put", "*"),
                build_statement("deny", "*", "*"),
            ),
        ),
        (
            "literal",
            build_policy(
                build_statement(
                    "Allow",
                    "data:get",
                    ["g_ld/*", "gold/%", "gold/*/x", "gold/**", "", 'é"\\*'],
                )
            ),
        ),
        (
            "partial",
            build_policy(
                build_statement("Allow", "*", None),
                {"Effect": "Deny"},
                build_statement("Allow", [], "*"),
                None,
                5,
            ),
        ),
        (
            "partial",
            build_policy(
                build_statement("Allow", ["data:get", None, 7], ["si*"]),
                build_statement(["Allow"], "*", "*"),
            ),
        ),
        ("broken", allow_all_policy[:-1]),
        ("broken", allow_all_policy + " trailing"),
        ("broken", allow_all_policy + "}"),
        ("broken", allow_all_policy.replace('"', "'")),
        ("broken", allow_all_policy.replace("Statement", "statement")),
        ("broken", None),
        ("empty", build_policy()),
        (None, allow_all_policy),
    ]
    return [(policy_id, *policy) for policy_id, policy in enumerate(policies)]


def _timestamp_at_offset(seconds: float) -> datetime:
    return datetime(2024, 10, 31, 23, tzinfo=timezone.utc) + timedelta(seconds=seconds)


def _generate_access_requests(rng: random.Random) -> list[tuple]:
    resources = [
        "gold/t",
        "gold/",
        "gold",
        "gold/*x",
        "gold/*/x",
        "silver/a",
        "silver/b",
        "",
        'é"\\x',
        None,
    ]
    rows = [
        (
            request_id,
            _timestamp_at_offset(rng.choice([0, 0.5, 3599.999, 3600, 7300, 90_000])),
            rng.choice([1, 1, 2, 3, None]),
            rng.choice(
                [
                    "analyst",
                    "analyst",
                    "admin",
                    "literal",
                    "partial",
                    "broken",
                    "Analyst",
                    None,
                ]
            ),
            rng.choice(["data:get", "data:get", "data:put", "data:", "DATA:GET", None]),
            rng.choice(resources),
        )
        for request_id in range(600)
    ]
    return rows + rng.choices(rows, k=100)


def _build_lake_objects() -> list[tuple]:
    keys = [
        "gold/t/year=2024/month=01/a.parquet",
        "gold/t/year=2024/month=01/b.csv",
        "gold/t/year=2023/month=11/two words\n.parquet",
        "gold/t/year=2024/month=01/_SUCCESS",
        "gold/t/year=2024/month=13/a.parquet",
        "gold/t/year=2024/month=1/a.parquet",
        "gold/t/year=2024/month=01/deeper/a.parquet",
        "gold/t/year=2024/month=01/",
        "gold/t/",
        "gold/t",
        "gold/t2/year=2024/month=12/a.csv.gz",
        "gold/t2/year=2025/month=01/a.csv",
        "gold//year=2024/month=01/a.parquet",
        "silver/e/year=2024/month=01/a.parquet",
        *(f"bronze/e/year=2024/month={month:02d}/a.csv.gz" for month in range(1, 5)),
        "quarantine/e/year=2024/month=03/a.parquet",
        "dq_results/e/year=2024/month=03/a.parquet",
        "silver/e/year=2024/month=02/a.parquet",
        "silver/e/year=2024/month=02/.a.parquet.crc",
        "silver/strays/x",
        "/rooted/x",
        "lake",
        "",
    ]
    sizes = [0, 10_000_000, 999_999, 1_000_000, 5_000_000_001]
    return [
        (key, sizes[index % len(sizes)], _timestamp_at_offset(index))
        for index, key in enumerate(keys)
    ]
