"""Pipeline that turns raw documents into an ordered training mix.

Each stage consumes the full output of the previous one. Intermediate results are written as Parquet to the
shared checkpoint directory and read back, so losing an executor recomputes at most the current stage.

Every stage processes texts of any length without truncation, returns an empty result for empty input, and
passes extra columns through regardless of name, except for the columns it is documented to set.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.llm import (
    curriculum,
    decontamination,
    personal_data,
    queries,
    secret_scan,
    simhash,
    toxicity,
)
from assaylake.llm.personal_examples import generate_labelled_examples
from assaylake.sources.scratch import Scratch


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return toxicity.drop_toxic(docs, queries.train_toxicity_model(docs, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest id from each near-duplicate cluster, even if that row is duplicated.

    Null, empty and other texts without words form a single cluster.
    """
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that leak a benchmark item anywhere in their text.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return decontamination.decontaminate(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal data and credentials, and recompute ``n_chars``. No rows are dropped.

    Null texts stay null. Overlapping matches use the placeholder of the earliest one; personal data wins ties.
    """
    tagger = personal_data.train_tagger(generate_labelled_examples(spark))
    masked_df = personal_data.redact_personal_data(
        docs, tagger, also_find=secret_scan.Scanner().scan
    )
    return masked_df.withColumn("n_chars", F.length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per occurrence of a document in training, ordered by position, then source and id.

    Sets ``size``, ``source_size``, ``target``, ``epoch``, ``taken`` and ``position``. Null texts and texts without
    words are excluded, a null source is treated as its own source, and duplicate rows count as separate documents.
    """
    return curriculum.mix_documents(docs, queries.scheduled_mix)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, deleting each checkpoint once the next is written."""
    docs = queries.read_table(spark, sf_dir, "documents")
    checkpoint = None
    for _, stage in STAGES[:-1]:
        previous_checkpoint = checkpoint
        checkpoint = Scratch(spark)
        docs = checkpoint.keep(stage(spark, docs, sf_dir))
        if previous_checkpoint:
            previous_checkpoint.release()
    _, last_stage = STAGES[-1]
    return last_stage(spark, docs, sf_dir)
