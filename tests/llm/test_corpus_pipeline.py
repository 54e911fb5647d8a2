"""End-to-end and per-stage tests of the corpus pipeline, on a small synthetic corpus with one case per stage."""

import pytest

import corpus_pipeline
from assaylake.llm import queries, secret_scan
from assaylake.llm.queries import TABLE_SCHEMAS
from tests.llm.texts import prose
from tests.support import get_physical_plan, collect_rows

BENCHMARK_ITEM = prose(500, 3)
CLEAN_TEXTS = {doc_id: prose(doc_id) for doc_id in range(1, 9)}
TEXTS = CLEAN_TEXTS | {
    20: f"{prose(20)} You are a stupid idiot.",
    21: CLEAN_TEXTS[1].upper(),
    22: f"{prose(22)} {BENCHMARK_ITEM}",
    23: f"{prose(23)} jo@example.com",
    24: None,
    25: "",
}


@pytest.fixture(scope="module")
def tables(table, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    documents = [(doc_id, text, None, "web", None) for doc_id, text in TEXTS.items()]
    rows_by_table = {
        "documents": documents + documents[:1],
        "labels": [(2, 1, 0), (3, None, None)],
        "benchmark": [(1, BENCHMARK_ITEM)],
    }
    for name, rows in rows_by_table.items():
        table(rows, TABLE_SCHEMAS[name]).write.parquet(
            str(corpus_dir / f"{name}.parquet")
        )
    return str(corpus_dir)


def test_pipeline_applies_every_stage(spark, tables):
    ordered_rows = corpus_pipeline.run(spark, tables).collect()
    assert {row.doc_id: row.text for row in ordered_rows} == CLEAN_TEXTS | {
        23: f"{prose(23)} [EMAIL]"
    }
    assert [row.position for row in ordered_rows] == sorted(
        row.position for row in ordered_rows
    )
    assert sum(row.taken for row in ordered_rows) == int(1.5 * (9 * 54 + 1))
    assert all(row.n_chars == len(row.text) for row in ordered_rows)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_preserves_schema_on_empty_input(spark, table, tables, name, stage):
    docs = table([], TABLE_SCHEMAS["documents"] + ", row int, score int")
    result_df = stage(spark, docs, tables)
    assert result_df.isEmpty() and result_df.dtypes[: len(docs.columns)] == docs.dtypes
    assert name == "mixing" or result_df.columns == docs.columns


LONG_TEXT = prose(600, 20_000)
EDGE_CASE_ROWS = [
    (1, CLEAN_TEXTS[1]),
    (1, CLEAN_TEXTS[1]),
    (None, CLEAN_TEXTS[2]),
    (3, None),
    (4, ""),
]
EDGE_CASE_ROWS.append((5, f"{LONG_TEXT} {BENCHMARK_ITEM} You idiot. jo@example.com"))


@pytest.mark.parametrize(
    "name, kept",
    [
        ("toxicity", [1, 1, 3, 4, None]),
        ("near_duplicates", [1, 3, 5, None]),
        ("decontamination", [1, 1, 3, 4, None]),
        ("personal_data", [1, 1, 3, 4, 5, None]),
        ("mixing", [1, 1, 5, None]),
    ],
)
def test_stage_handles_nulls_duplicates_long_text_and_column_name_collisions(
    spark, table, tables, name, kept
):
    colliding_columns = [
        "row",
        "score",
        "leaks",
        "fingerprint",
        "personal_data",
        "uses",
        "key",
        "part",
    ]
    rows = [
        (doc_id, text, None, None, None, *colliding_columns)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    docs = table(
        rows,
        ", ".join(
            [
                TABLE_SCHEMAS["documents"],
                *(f"{column} string" for column in colliding_columns),
            ]
        ),
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, tables)
    actual = collect_rows(
        result_df.filter("epoch = 0") if name == "mixing" else result_df,
        "doc_id",
        "text",
        *colliding_columns,
    )
    assert [row[0] for row in actual] == kept and {row[2:] for row in actual} == {
        tuple(colliding_columns)
    }
    for text in (text for doc_id, text, *_ in actual if doc_id == 5):
        assert text.startswith(LONG_TEXT) and text.endswith("[EMAIL]") == (
            name == "personal_data"
        )


def test_masking_removes_secrets_and_mixing_counts_words_once(spark, corpus_tables):
    docs = queries.read_table(spark, corpus_tables, "documents")
    masked_df = corpus_pipeline.mask_personal_data(spark, docs, corpus_tables)
    count_before, count_after = (
        secret_scan.find_secrets(df).filter("size(secrets) > 0").count()
        for df in (docs, masked_df)
    )
    assert count_before > 0 == count_after
    plan = get_physical_plan(corpus_pipeline.mix_sources(spark, docs, corpus_tables))
    assert (
        "regexp" not in plan
        and "rangepartitioning" not in plan
        and plan.count("documents.parquet") == 1
    )
