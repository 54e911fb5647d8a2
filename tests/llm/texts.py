"""Synthetic test text and helpers for collecting results."""

import random
import re

import pyarrow.parquet as pq
from pyspark.sql import DataFrame

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t",
    "x",
    "É ü ß 😀",
    "a\x0bb\x0cc\rd",
    "word " * 50_000,
    "9" * 100_000,
    "a@" * 20_000,
]


def prose(seed: int, sentences: int = 6, words: int = 9) -> str:
    """Generate deterministic sentences of random words that are unlikely to overlap between seeds."""
    rng = random.Random(seed)
    word_lists = (
        [("".join(rng.choices("bcfgkmpvz", k=6))) for _ in range(words)]
        for _ in range(sentences)
    )
    return " ".join(" ".join(sentence).capitalize() + "." for sentence in word_lists)


def column(df: DataFrame, value_col: str, key_col: str = "doc_id") -> dict:
    return {
        row[key_col]: row[value_col]
        for row in df.select(key_col, value_col).toArrow().to_pylist()
    }


def read_table_rows(tables_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{table_name}.parquet").to_pylist()
