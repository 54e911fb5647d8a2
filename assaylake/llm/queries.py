"""Predefined corpus queries. Each takes a SparkSession and an input directory, and processes a full table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.llm import (
    curriculum,
    decontamination,
    licenses,
    main_text,
    periodic_runs,
    personal_data,
    quality_thresholds,
    repeated_spans,
    secret_scan,
    simhash,
    spans,
    token_alignment,
    toxicity,
    warc,
)
from assaylake.llm.license_notices import build_standard_templates
from assaylake.llm.personal_examples import generate_labelled_examples
from assaylake.llm.vocabularies import load_vocabulary
from assaylake.sources.scratch import materialize

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}

# Sampling weights at the start, middle and end of training, with means of 5, 2 and 1. The largest
# weight decays over time and the smallest ramps up towards the end.
SCHEDULES = [[6.5, 5.0, 3.5], [2.0, 2.0, 2.0], [0.5, 1.0, 1.5]]
BUDGET_SHARE = 1.5
MAX_EPOCHS = 2

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

ALIGNED_VOCABULARIES = ("byte_bpe_50k.json", "piece_bpe_32k.model")


def read_table(spark: SparkSession, tables_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        f"{tables_dir}/{table_name}.parquet"
    )


def is_held_out() -> Column:
    """Return whether a document is in the one-third holdout split excluded from toxicity training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def train_toxicity_model(docs: DataFrame, tables_dir: str) -> toxicity.ToxicityModel:
    return toxicity.train_model(
        docs, read_table(docs.sparkSession, tables_dir, "labels").filter(~is_held_out())
    )


def scheduled_mix(sized: DataFrame) -> DataFrame:
    """Schedule documents, assigning ``SCHEDULES`` round-robin to sources sorted by code point, nulls last."""
    schedule_idx = (F.col("number") % len(SCHEDULES)).cast("int")
    schedules_df = curriculum.index_sources(sized).withColumn(
        "weights", F.lit(SCHEDULES)[schedule_idx]
    )
    return curriculum.schedule_documents(sized, schedules_df, BUDGET_SHARE, MAX_EPOCHS)


def _build_span_report(
    docs: DataFrame, col_name: str, base_kinds: tuple[str, ...]
) -> DataFrame:
    spans_col = F.col(col_name)
    return docs.select(
        "doc_id",
        *(
            F.size(spans.filter_by_kind(spans_col, kind))
            .cast("bigint")
            .alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(
            spans.format_spans(spans.filter_by_kind(spans_col, *base_kinds)), 256
        ).alias("base_sha256"),
        spans.format_spans(spans_col).alias("spans"),
    )


def deduplicated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove sentence sequences that occur earlier in the corpus, and report how much each document lost."""
    return repeated_spans.remove_repeated_spans(
        read_table(spark, tables_dir, "documents").select("doc_id", "text")
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag documents contaminated with benchmark items, and list the matched items, scores and overlaps."""
    docs = read_table(spark, tables_dir, "documents")
    benchmark_df = read_table(spark, tables_dir, "benchmark")
    return decontamination.find_leaks(
        docs.select("doc_id", "text"), benchmark_df
    ).selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "cast(size(leaks) AS bigint) AS n_items",
        "leaks",
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest ID in its connected component (Hamming distance <= 3)."""
    groups_df = simhash.find_near_duplicate_groups(
        read_table(spark, tables_dir, "documents")
    )
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages_df = main_text.extract_main_text(read_table(spark, tables_dir, "pages"))
    return pages_df.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def archive_derivatives(spark: SparkSession, archive_path: str) -> DataFrame:
    """Derive a metadata record and a plain-text record for each response in a WARC file or directory."""
    return warc.derive_records(warc.read_archive(spark, archive_path))


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of the regex matches, plus all detected spans."""
    tagger = personal_data.train_tagger(generate_labelled_examples(spark))
    pii_df = personal_data.find_personal_data(
        read_table(spark, tables_dir, "documents"), tagger
    )
    return _build_span_report(pii_df, "personal_data", personal_data.REGEX_PII_KINDS)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check each document against two fixed quality rules and the cutoffs calibrated for its language."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "lang", "text")
    stats_df = materialize(quality_thresholds.add_text_stats(docs).drop("text"))
    cutoffs_df = quality_thresholds.calibrate(
        stats_df, read_table(spark, tables_dir, "labels"), "lang"
    )
    base_failed_expr = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    return quality_thresholds.apply_cutoffs(stats_df, cutoffs_df, "lang").selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        f"{base_failed_expr} AS base_failed",
        f"NOT ({base_failed_expr}) AND size(failed_rules) = 0 AS kept",
        "array_join(failed_rules, ',') AS failed_rules",
    )


def curriculum_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the number of words used from each document, ordered by first position in the training schedule."""
    docs = read_table(spark, tables_dir, "documents")
    doc_sizes_df = materialize(
        docs.select("doc_id", "source", curriculum.word_count("text").alias("size"))
    )
    mix_df = scheduled_mix(doc_sizes_df).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "aggregate(uses, 0L, (total, use) -> total + use.taken) AS taken",
        "source",
        "get(uses, 0).position AS first_position",
        "uses.position AS positions",
    )
    return mix_df.orderBy(F.asc_nulls_last("first_position"), "doc_id")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each document's toxicity, using insults learned from the labelled documents outside the holdout split."""
    docs = read_table(spark, tables_dir, "documents")
    return toxicity.score_toxicity(docs, train_toxicity_model(docs, tables_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        "hostile_clauses",
    )


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report credentials per document: counts and a digest of the generic kinds, plus all detected spans."""
    generic_kinds = tuple(detector.kind for detector in secret_scan.GENERIC_DETECTORS)
    return _build_span_report(
        secret_scan.find_secrets(read_table(spark, tables_dir, "documents")),
        "secrets",
        generic_kinds,
    )


def license_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each document's licences, detected by fixed phrase or by notice. The score is that of the best match."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return licenses.find_licenses(docs, build_standard_templates(spark)).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(phrases)) AS n_base",
        "array_min(phrases.word) AS first_word",
        "array_max(phrases.word) AS last_word",
        "array_join(sort_array(array_distinct(phrases.label)), ',') AS base_labels",
        "array_join(licenses, ',') AS labels",
        "greatest(double(size(phrases) > 0), array_max(notices.containment)) AS score",
    )


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Report each document's run count, most repeated run, and digests of its runs and collapsed text."""
    # Runs are sorted by start and period, and ties go to the first run.
    max_repeats_expr = (
        "if(run.length * best.period > best.length * run.period, run, best)"
    )
    serialized_runs_expr = r"concat_ws('', transform(runs, run -> concat(concat_ws(',', run.start, run.length, run.period), '\n')))"
    normalized_text_expr = (
        r"trim(regexp_replace(coalesce(text, ''), r'\s{2,}|[\x09-\x0D]', ' '))"
    )
    return (
        periodic_runs.collapse_runs(docs.select("doc_id", "text"))
        .withColumn(
            "top",
            F.expr(f"aggregate(runs, get(runs, 0), (best, run) -> {max_repeats_expr})"),
        )
        .selectExpr(
            "doc_id",
            "bigint(size(runs)) AS n_runs",
            "top.*",
            "1000 * top.length DIV top.period AS exponent_milli",
            f"sha2({serialized_runs_expr}, 256) AS runs_sha256",
            f"sha2({normalized_text_expr}, 256) AS collapsed_sha256",
        )
    )


def alignment_report(
    spark: SparkSession, tables_dir: str, vocabulary_dir: str | None = None
) -> DataFrame:
    """Align two public tokenizers on each document, and report how common its token links are in the corpus."""
    vocab_a, vocab_b = (
        load_vocabulary(name, vocabulary_dir) for name in ALIGNED_VOCABULARIES
    )
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    summary_cols = "doc_id", "n_a", "n_b", "n_groups"
    aligned_df = token_alignment.align_tokens(docs, vocab_a, vocab_b, as_text=True)
    aligned_df = materialize(
        aligned_df.select(
            *summary_cols, "links", F.sha2("groups", 256).alias("groups_sha256")
        )
    )
    agreement_df = token_alignment.compute_link_agreement(
        aligned_df, token_alignment.count_links(aligned_df)
    )
    return agreement_df.select(
        *summary_cols,
        "n_links",
        "n_best",
        "count_sum",
        F.expr("if(n_groups > 0, groups_sha256, '') AS groups_sha256"),
    )
