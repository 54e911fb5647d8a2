"""Test that skewed groups are spread across tasks and that lost shuffle outputs do not change results."""

from pyspark.sql import functions as F

from assaylake.llm import curriculum, queries, simhash
from assaylake.llm.repeated_spans import remove_repeated_spans
from tests.llm.texts import prose
from tests.support import collect_rows, settings
from tests.test_lost_executors import lost_shuffles

__all__ = ["lost_shuffles"]

NUM_DUPLICATES = 1_000


def build_duplicate_heavy_corpus(table):
    """Build a corpus where a third of the documents are identical and another third end with that same text."""
    shared_text = prose(1, 3)
    texts = [shared_text] * NUM_DUPLICATES + [
        f"{prose(seed, 9)} {shared_text}" for seed in range(2, NUM_DUPLICATES + 2)
    ]
    texts += [prose(seed) for seed in range(5 * NUM_DUPLICATES, 6 * NUM_DUPLICATES)]
    return table(list(enumerate(texts))).repartition(4)


def test_near_duplicate_removal_tolerates_lost_shuffle_outputs(table, lost_shuffles):
    deduplicated_df = simhash.drop_near_duplicates(build_duplicate_heavy_corpus(table))
    assert (
        sorted(collect_rows(deduplicated_df, "doc_id"))
        == [(doc_id,) for doc_id in (0, *range(NUM_DUPLICATES, 3 * NUM_DUPLICATES))]
        and lost_shuffles
    )


def test_repeated_span_removal_tolerates_lost_shuffle_outputs(table, lost_shuffles):
    modified_df = remove_repeated_spans(build_duplicate_heavy_corpus(table)).filter(
        "removed_chars > 0"
    )
    assert (
        sorted(collect_rows(modified_df, "doc_id"))
        == [(doc_id,) for doc_id in range(1, 2 * NUM_DUPLICATES)]
        and lost_shuffles
    )


def test_scheduling_spreads_skewed_source_across_tasks(spark):
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", "if(id < 10, 'rare', 'hot') AS source", "1 + id % 7 AS size"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        scheduled_df = queries.scheduled_mix(docs)
        rows_per_task = [
            count
            for (count,) in collect_rows(
                scheduled_df.groupBy(F.spark_partition_id()).count(), "count"
            )
        ]
        assert (
            curriculum.build_training_order(scheduled_df).agg(F.sum("taken")).first()[0]
            == 1.5 * 79_997 // 1
        )
    assert max(rows_per_task) < 2 * 20_000 / 8
