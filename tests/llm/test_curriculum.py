"""Test source targets against SQL and hand-computed values, and training positions against schedule integrals."""

from collections import Counter
from importlib.resources import files

import duckdb
import numpy as np
import pytest

from assaylake import llm
from assaylake.llm import curriculum, queries
from tests.llm.texts import EDGE_CASE_TEXTS, WORD_PATTERN, column
from tests.support import assert_rows_equal, get_physical_plan, collect_rows, settings

DOC_SIZE_SCHEMA = "doc_id bigint, source string, size bigint"
SCHEDULE_SCHEMA = "source string, weights array<double>"


def test_curriculum_mix_matches_sql_meets_targets_and_is_deterministic(
    spark, corpus_tables
):
    mix_df = queries.curriculum_mix(spark, corpus_tables)
    assert "Python" not in get_physical_plan(
        mix_df
    ) and "rangepartitioning(first_position" in get_physical_plan(mix_df)
    with duckdb.connect() as connection:
        connection.read_parquet(f"{corpus_tables}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(
            (files(llm) / "source_targets.sql").read_text()
        ).fetchall()
    rows = collect_rows(
        mix_df, "doc_id", "size", "source_size", "target", "taken", "source"
    )
    assert_rows_equal([row[:4] for row in rows], expected)
    sampled_words = Counter()
    for _, size, _, target, n_words, source in rows:
        assert 0 <= n_words <= 2 * size
        sampled_words[source, target] += n_words
    assert all(
        abs(n_words - target) < 1 for (_, target), n_words in sampled_words.items()
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert column(queries.curriculum_mix(spark, corpus_tables), "taken") == {
            row[0]: row[4] for row in rows
        }


def test_sources_are_indexed_in_code_point_order_across_partitions(spark, table):
    names = sorted(
        [f"host{i}" for i in range(500)] + ["", "Z", "é", "\uffff", "😀"]
    ) + [None]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        indexed_df = curriculum.index_sources(
            table([(name,) for name in names[::-1] * 2], "source string")
        )
        assert (
            "SinglePartition" not in get_physical_plan(indexed_df)
            and len(indexed_df.inputFiles()) > 1
        )
        assert_rows_equal(indexed_df, [(name, i) for i, name in enumerate(names)])


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(table):
    docs = table(
        [(1, "a", 10), (2, "b", 100), (3, None, 890), (4, "unlisted", 0)],
        DOC_SIZE_SCHEMA,
    )
    schedules = table(
        [("a", [5.0]), ("b", [0.1, 0.1]), (None, [1.0, None, 1.0])], SCHEDULE_SCHEMA
    )
    assert column(
        curriculum.schedule_documents(docs, schedules, 1.5, 2), "target"
    ) == pytest.approx({1: 20, 2: 200, 3: 1280, 4: 0})


def test_source_mix_follows_schedules_throughout_training(table):
    docs = table(
        [(doc_id, "early" if doc_id % 2 else "late", 10) for doc_id in range(2_000)],
        DOC_SIZE_SCHEMA,
    )
    schedules = table(
        [("early", [2.0, 0.0]), ("late", [0.0, 1.0, 2.0])], SCHEDULE_SCHEMA
    )
    ordered_rows = curriculum.build_training_order(
        curriculum.schedule_documents(docs, schedules)
    ).collect()
    assert [row.position for row in ordered_rows] == sorted(
        row.position for row in ordered_rows
    )
    for progress in (0.1, 0.5, 0.8):
        source_counts = Counter(
            row.source for row in ordered_rows if row.position <= progress
        )
        assert (
            abs(source_counts["late"] - 1_000 * progress**2) <= 1
            and abs(source_counts.total() - 2_000 * progress) <= 2
        )


def test_training_order_matches_sequential_sampling_and_numerical_integration(table):
    docs = table(
        [(doc_id, "abc"[doc_id % 7 % 3], doc_id % 11) for doc_id in range(200)],
        DOC_SIZE_SCHEMA,
    )
    rows_by_hash = sorted(
        collect_rows(docs.selectExpr("xxhash64(0, doc_id, size) AS draw", "*"))
    )
    ordered_df = curriculum.build_training_order(queries.scheduled_mix(docs))
    actual = collect_rows(
        ordered_df, "doc_id", "epoch", "taken", "position", "source", "target"
    )
    grid, expected = np.linspace(0, 1, 20_001), {}
    for source, weights in zip("abc", queries.SCHEDULES):
        rates = np.interp(grid, [0, 0.5, 1], weights)
        integral = np.append(0, np.cumsum(rates[1:] + rates[:-1]))
        target = next(int(row[5] + 1e-6) for row in actual if row[4] == source)
        total_taken = 0
        for epoch in range(queries.MAX_EPOCHS):
            for _, doc_id, doc_source, size in rows_by_hash:
                if doc_source == source and (taken := min(size, target - total_taken)):
                    expected[doc_id, epoch, taken] = np.interp(
                        (total_taken + taken / 2) / target,
                        integral / integral[-1],
                        grid,
                    )
                    total_taken += taken
    assert {row[:3]: row[3] for row in actual} == pytest.approx(expected, abs=1e-6)


def test_mix_documents_sorts_by_position_and_breaks_ties_by_source(table):
    docs = table(
        [(doc_id, "ab"[doc_id % 2], "one two") for doc_id in range(40)],
        "doc_id bigint, source string, text string",
    )
    schedules = table([("a", [1.0]), ("b", [1.0])], SCHEDULE_SCHEMA)
    ordered_rows = curriculum.mix_documents(
        docs, lambda sizes_df: curriculum.schedule_documents(sizes_df, schedules)
    ).collect()
    expected = [((2 * i + 1) / 40, source) for i in range(20) for source in "ab"]
    assert [(row.position, row.source) for row in ordered_rows] == expected


def test_handles_edge_case_rows(table):
    sizes_df = table(list(enumerate(EDGE_CASE_TEXTS))).withColumn(
        "size", curriculum.word_count("text")
    )
    assert column(sizes_df, "size") == {
        doc_id: len(WORD_PATTERN.findall(text or ""))
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    }
    rows = [(1, "a", 4), (1, "a", 4), (None, "a", 4), (2, "a", None), (3, "b", 0)]
    docs = table(
        [(*row, "mine", "mine") for row in rows],
        f"{DOC_SIZE_SCHEMA}, target string, draw string",
    )
    ordered_df = curriculum.build_training_order(queries.scheduled_mix(docs))
    assert Counter(collect_rows(ordered_df, "epoch", "taken", "target", "draw")) == {
        (0, 4, 18.0, "mine"): 3,
        (1, 4, 18.0, "mine"): 1,
        (1, 2, 18.0, "mine"): 1,
    }
    assert curriculum.build_training_order(
        queries.scheduled_mix(table([], DOC_SIZE_SCHEMA))
    ).isEmpty()
