"""Helpers for (year, month) partitions, the lake's unit of storage and processing."""

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import date
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True, order=True)
class Month:
    """A table partition. It identifies where rows are stored, which may differ from their event time."""

    year: str
    month: str

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}", str(self)):
            raise ValueError(
                f"a month is written as four and two digits, not as {str(self)!r}"
            )

    def __str__(self) -> str:
        return f"{self.year}-{self.month}"

    @classmethod
    def parse(cls, text: str) -> "Month":
        """Parse a ``yyyy-MM`` string such as ``2024-10``."""
        year, _, month = text.partition("-")
        return cls(year, month)

    @property
    def folder(self) -> str:
        return f"year={self.year}/month={self.month}"


def in_months(months: Iterable[Month]) -> Column:
    """Return a predicate for the given months that supports partition and Parquet row group pruning."""
    return F.expr(in_months_sql(months))


def filter_to_month(rows: DataFrame, month: Month) -> DataFrame:
    """Filter to one partition and set its partition columns to literals, so that writes need no sort.

    In a partitioned write, each task buffers and sorts all its rows by the partition columns unless they are constant.
    """
    return rows.filter(in_months([month])).withColumns(
        {"year": F.lit(month.year), "month": F.lit(month.month)}
    )


def in_months_sql(months: Iterable[Month]) -> str:
    """Return the ``in_months`` predicate as a SQL string."""
    year_predicates = [
        f"(year = '{year}' AND month IN ({', '.join(repr(month.month) for month in group)}))"
        for year, group in groupby(sorted(set(months)), key=lambda month: month.year)
    ]
    return " OR ".join(year_predicates) or "false"


def lookup_by_month(values: Mapping[Month, int], partition_path: Column) -> Column:
    """Look up the value for a ``year=YYYY/month=MM`` partition path, or return null if it has none."""
    entries = (
        F.lit(part) for month, value in values.items() for part in (month.folder, value)
    )
    return F.create_map(*entries).cast("map<string, bigint>")[partition_path]


def in_dates(days: Iterable[str]) -> Column:
    """Return an ``event_date`` predicate for the given ``yyyy-MM-dd`` days that supports Parquet row group pruning."""
    date_literals = ", ".join(
        f"DATE'{date.fromisoformat(day)}'" for day in sorted(days)
    )
    return F.expr(f"event_date IN ({date_literals})" if date_literals else "false")


def collect_months(rows: DataFrame) -> list[Month]:
    """Collect the non-empty partitions in ascending order. The result is bounded by the number of calendar months."""
    return sorted(
        Month(*row) for row in rows.select("year", "month").distinct().collect()
    )


def count_rows_by_month(rows: DataFrame) -> dict[Month, int]:
    """Return the row count of each partition."""
    return {
        Month(year, month): count
        for year, month, count in rows.groupBy("year", "month").count().collect()
    }


def derive_partition_columns(day: str) -> dict[str, Column]:
    """Derive the ``year`` and ``month`` partition columns from a date. A null date maps to 0000/00."""
    return {
        "year": F.expr(f"lpad(CAST(coalesce(year({day}), 0) AS STRING), 4, '0')"),
        "month": F.expr(f"lpad(CAST(coalesce(month({day}), 0) AS STRING), 2, '0')"),
    }


def filed_under(rows: DataFrame, day: Column) -> DataFrame:
    """Add the ``year`` and ``month`` partition columns derived from the date expression ``day``."""
    return (
        rows.withColumn("_day", day)
        .withColumns(derive_partition_columns("_day"))
        .drop("_day")
    )


def format_year_month(day: str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.expr(f"left(CAST({day} AS STRING), 7)")
