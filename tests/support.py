"""Test helpers for building small inputs and comparing results."""

import gzip
import itertools
import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from assaylake.functions.months import Month
from assaylake.schemas import EVENTS
from assaylake.sources.frames import create_local_df
from assaylake.sources.inputs import SCHEMAS
from assaylake.sources.lake import Lake
from assaylake.sources.storage import Folder

SEPTEMBER = Month("2024", "09")
OCTOBER = Month("2024", "10")
NOVEMBER = Month("2024", "11")

_VALID_PURCHASE = {
    "event_time": "2024-10-05 12:00:00 UTC",
    "event_type": "purchase",
    "product_id": 1,
    "category_code": "toys",
    "brand": "acme",
    "price": 10.0,
    "user_id": 7,
    "user_session": "s",
    "year": "2024",
    "month": "10",
}


def event(**changes) -> tuple:
    """Return a valid purchase row dated 2024-10-05 in that month's partition, with ``changes`` applied."""
    assert set(changes) <= set(_VALID_PURCHASE)
    return tuple({**_VALID_PURCHASE, **changes}.values())


def format_event_time(month_day: str, time_of_day: str = "12:00:00") -> str:
    """Return an ``event_time`` string for a day in 2024, given as ``MM-dd``."""
    return f"2024-{month_day} {time_of_day} UTC"


def events(spark: SparkSession, *rows: tuple) -> DataFrame:
    return create_local_df(spark, rows, EVENTS)


def collect_rows(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (default: all) as sorted tuples. Timestamps are returned as naive UTC."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    column_values = [
        _to_python_values(table[name]) for name in columns or table.column_names
    ]
    return sorted(zip(*column_values), key=_row_sort_key)


def _to_python_values(column: pa.ChunkedArray) -> list:
    return (
        column.cast(pa.timestamp("us"))
        if pa.types.is_timestamp(column.type)
        else column
    ).to_pylist()


def _row_sort_key(row: Sequence) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        (math.isnan(value), 0 if math.isnan(value) else value)
        for value in row
        if isinstance(value, float)
    ]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match, including duplicates, ignoring order and floating-point rounding error."""
    actual = (
        collect_rows(actual)
        if isinstance(actual, DataFrame)
        else sorted(actual, key=_row_sort_key)
    )
    expected = sorted(expected, key=_row_sort_key)
    for got, want in zip(actual, expected):
        assert len(got) == len(want) and all(
            map(_values_match, got, want)
        ), f"got {got}, expected {want}"
    assert len(actual) == len(expected)


def run_sql(tables_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{tables_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(
    result_df: DataFrame, tables_dir: str, sql: str, ignored_columns: Sequence[str] = ()
) -> None:
    """Assert that the result has the same schema and rows as the SQL query, excluding ``ignored_columns``."""
    actual = result_df.drop(*ignored_columns).toArrow()
    expected = run_sql(tables_dir, sql)
    assert [(field.name, _normalize_type(field.type)) for field in actual.schema] == [
        (field.name, _normalize_type(field.type)) for field in expected.schema
    ]
    assert_rows_equal(collect_rows(actual), collect_rows(expected))


def _normalize_type(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list of {data_type.value_type}"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def parse_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text)


def list_data_files(folder: Folder | Path) -> dict[str, int]:
    """Map each file that Spark would read under a local folder to its modification time."""
    root = Path(str(folder))
    files = (path for path in root.rglob("*") if path.is_file())
    return {
        str(path.relative_to(root)): path.stat().st_mtime_ns
        for path in files
        if not any(part.startswith(("_", ".")) for part in path.relative_to(root).parts)
    }


def read_all_user_ids(folder: Folder) -> set:
    """Return the user IDs from all Parquet files under a local folder, including hidden files."""
    files = (
        path
        for path in Path(str(folder)).rglob("*.parquet")
        if "user_id" in pq.read_schema(path).names
    )
    return {
        user_id
        for path in files
        for user_id in pq.ParquetFile(path).read()["user_id"].to_pylist()
    }


def write_chunk(
    lake: Lake, month: Month, name: str, *lines: str, line_break: str = "\n"
) -> Path:
    """Write a gzipped CSV chunk directly to bronze, simulating an upstream system."""
    path = Path(str(lake.bronze.folder / month.folder)) / f"{name}.csv.gz"
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        gzip.compress("".join(line + line_break for line in lines).encode())
    )
    return path


class Stop(Exception):
    """Simulates an application crash partway through a job."""


@contextmanager
def stopping(
    owner: type, method: str, on_call: int = 1, after: bool = False
) -> Iterator[None]:
    """Patch a method to raise ``Stop`` on call number ``on_call``, before or after running the original."""
    original = getattr(owner, method)
    call_counter = itertools.count(1)

    def failing_wrapper(*args, **kwargs):
        if next(call_counter) != on_call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise Stop

    with mock.patch.object(owner, method, failing_wrapper):
        yield


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
