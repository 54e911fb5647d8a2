"""Mix data sources to target weights that vary over training, using only native Spark expressions.

A source's schedule lists its weights at evenly spaced points, with linear interpolation between them.
The total integral determines the source's token budget, and the cumulative integral gives the tokens
required by each point. A document is positioned where that requirement matches its token offset.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylake.llm.batches import pack_row, unpack_row
from assaylake.operators.hot_keys import skew_join, add_running_total
from assaylake.sources.scratch import Scratch, materialize

# Split each source into 2 ** 12 buckets, so that a dominant source is still distributed across all tasks.
_SLOT_BITS = 12
# About 30 MB of text per partition for each epoch.
_WORDS_PER_PARTITION = 5_000_000


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "bigint"
    )


def compute_source_sizes(docs: DataFrame) -> DataFrame:
    """Sum the document ``size`` for each ``source``, including the null source."""
    return docs.groupBy("source").agg(F.sum(_non_negative_size()).alias("source_size"))


def index_sources(docs: DataFrame) -> DataFrame:
    """Assign each ``source`` a zero-based ``number``, in code point order with null last.

    Sources can be high-cardinality (e.g. web hosts), so they are numbered within range partitions that only exchange counts.
    """
    sort_order = F.asc_nulls_last("source")
    partitioned = docs.select("source").distinct().repartitionByRange(sort_order)
    partitioned = materialize(
        partitioned.select(
            "source", F.spark_partition_id().alias("part"), F.lit(1).alias("one")
        )
    )
    numbered = add_running_total(
        partitioned, ["one"], [sort_order], F.col("part"), "one"
    )
    return numbered.select("source", F.col("total_before").alias("number"))


def _non_negative_size() -> Column:
    return F.expr("greatest(cast(size AS bigint), 0L)")


def _row_digest() -> Column:
    return F.expr("unhex(left(sha2(to_json(struct(*)), 256), 32))")


def plan_sources(
    sizes: DataFrame, schedules: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Return each source in ``sizes`` with its ``weights``, their cumulative integral ``due``, and its token ``target``.

    ``schedules`` has a ``source`` and an array of ``weights``. A single weight is a constant schedule,
    and null or negative weights count as 0. A source with no schedule gets a target of 0, and one with
    several uses the greatest array. The budget, ``budget_share`` times the total size, is allocated in
    proportion to mean weight. Targets are capped at ``max_epochs`` times the source size, and the
    excess is redistributed until no target exceeds its cap.
    """
    cleaned_weights = F.expr(
        "transform(weights, w -> greatest(nanvl(cast(w AS double), 0d), 0d))"
    )
    source_weights = schedules.groupBy("source").agg(
        F.max(cleaned_weights).alias("weights")
    )
    sources = materialize(
        skew_join(sizes, source_weights, ["source"])
        .withColumn(
            "weights",
            F.expr(
                "if(size(weights) > 1, weights, array_repeat(coalesce(get(weights, 0), 0d), 2))"
            ),
        )
        .withColumn(
            "due",
            F.expr(
                "aggregate(sequence(1, size(weights) - 1), array(0d),"
                " (due, i) -> array_append(due, due[i - 1] + (weights[i - 1] + weights[i]) / 2))"
            ),
        )
        .withColumn("weight", F.expr("element_at(due, -1) / (size(weights) - 1)"))
        .withColumn("ceiling", F.col("source_size") * float(max_epochs))
    )
    target = F.least(
        "ceiling", F.col("weight") * _solve_tokens_per_weight(sources, budget_share)
    )
    return sources.select(
        "source", "source_size", "weights", "due", target.alias("target")
    )


def _solve_tokens_per_weight(sources: DataFrame, budget_share: float) -> float:
    """Solve for tokens per unit weight by water-filling until no more sources are capped. Each iteration is one small aggregation."""
    tokens_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = (F.col("weight") > 0) & (
            F.col("ceiling") <= F.col("weight") * tokens_per_weight
        )
        total_size, num_capped, capped_tokens, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, F.col("ceiling")).otherwise(0.0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return tokens_per_weight
        tokens_per_weight = max(
            tokens_per_weight,
            (budget_share * total_size - capped_tokens) / uncapped_weight,
        )
        prev_num_capped = num_capped


def _scheduled_position(fraction: Column) -> Column:
    """Return the training position, from 0 to 1, at which a source reaches ``fraction`` of its target.

    The weight is linear within each schedule segment, so its integral is quadratic. The root is
    computed with the form of the quadratic formula that stays exact when the weight is constant.
    """
    cumulative_weights = F.col("due")
    weights = F.col("weights")
    target_area = fraction * F.element_at(cumulative_weights, -1)
    segment = F.size(F.filter(cumulative_weights, lambda area: area < target_area)) - 1
    remaining_area = target_area - cumulative_weights[segment]
    start_weight = weights[segment]
    slope = weights[segment + 1] - weights[segment]
    segment_offset = (
        2
        * remaining_area
        / (
            start_weight
            + F.sqrt(
                F.greatest(
                    start_weight * start_weight + 2 * slope * remaining_area, F.lit(0.0)
                )
            )
        )
    )
    return (segment + segment_offset) / (F.size(weights) - 1)


def schedule_documents(
    docs: DataFrame,
    schedules: DataFrame,
    budget_share: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Annotate each row with its ``source_size``, its source's ``target`` and its ``uses`` in training.

    ``docs`` has ``doc_id``, ``source`` and a ``size`` in tokens; a null size counts as 0. Each source is
    read in a seeded random order and repeated until it meets its target. Each entry in ``uses`` has the
    ``epoch``, the number of tokens ``taken`` and the training ``position``, from 0 to 1. Documents are
    used whole, except that a source's last use is truncated to the remaining target. Documents of size 0
    are never used. Duplicate rows count as separate documents, and null is treated as a regular source.
    """
    plan = materialize(
        plan_sources(compute_source_sizes(docs), schedules, budget_share, max_epochs)
    )
    rows = pack_row(
        docs,
        "source",
        "doc_id",
        F.to_json(F.array("source")).alias("source_key"),
        _non_negative_size().alias("tokens"),
        F.xxhash64(
            F.lit(seed),
            "doc_id",
            _non_negative_size(),
            F.when(F.col("doc_id").isNull(), _row_digest()),
        ).alias("draw"),
    )
    bucket = F.shiftright("draw", 64 - _SLOT_BITS)
    rows = skew_join(
        add_running_total(rows, ["source_key"], ["draw", "doc_id"], bucket, "tokens"),
        plan,
        ["source"],
    )
    target_tokens = F.floor(F.col("target") + 1e-6)

    def token_offset(epoch: Column) -> Column:
        return epoch * F.col("source_size") + F.col("total_before")

    def build_use(epoch: Column) -> Column:
        tokens_taken = F.least("tokens", target_tokens - token_offset(epoch))
        position = _scheduled_position(
            (token_offset(epoch) + tokens_taken / 2) / target_tokens
        )
        return F.struct(
            epoch.alias("epoch"),
            tokens_taken.alias("taken"),
            position.alias("position"),
        )

    epochs = F.sequence(F.lit(0), F.lit(max(math.ceil(max_epochs) - 1, 0)))
    uses = F.transform(
        F.filter(
            epochs,
            lambda epoch: (F.col("tokens") > 0) & (token_offset(epoch) < target_tokens),
        ),
        build_use,
    )
    return unpack_row(rows, source_size="source_size", target="target", uses=uses)


def build_training_order(scheduled: DataFrame) -> DataFrame:
    """Explode ``uses`` into rows with ``epoch``, ``taken`` and ``position``, globally sorted by position, source and ID."""
    fields = {name: F.col("uses")[name] for name in ("epoch", "taken", "position")}
    rows = (
        scheduled.withColumn("uses", F.explode("uses")).withColumns(fields).drop("uses")
    )
    return rows.orderBy("position", "source", "doc_id")


def mix_documents(
    docs: DataFrame, schedule_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return full rows ordered as in ``build_training_order``, with ``size`` in words, ``source_size`` and ``target``.

    ``schedule_fn`` applies ``schedule_documents`` to a DataFrame of document sizes. Words are counted once,
    and all scheduling, including range partitioning, runs on that narrow projection. The text is reread
    only to shuffle it to its output partition. Added columns overwrite existing columns of the same name.
    """
    spark = docs.sparkSession
    row_key = _row_digest().alias("key")
    sort_cols = ["position", "source", "doc_id", "key"]
    with Scratch(spark) as scratch:
        sizes = scratch.keep(
            docs.select("doc_id", "source", row_key, word_count("text").alias("size"))
        )
        has_duplicates = not sizes.groupBy("key").count().filter("count > 1").isEmpty()
        partitioned = build_training_order(
            scratch.keep(schedule_fn(sizes))
        ).repartitionByRange(_estimate_num_partitions(sizes), *sort_cols)
        partitioned = partitioned.withColumn("part", F.spark_partition_id())
        uses, metrics = Scratch(spark).keep_and_measure(
            partitioned, parts="coalesce(max(part), 0) + 1"
        )
    rows = (
        pack_row(docs, row_key).dropDuplicates(["key"])
        if has_duplicates
        else pack_row(docs, row_key)
    )
    sorted_rows = (
        skew_join(uses, rows, ["key"], "inner")
        .repartitionById(metrics.parts, "part")
        .sortWithinPartitions(*sort_cols)
    )
    return unpack_row(
        sorted_rows,
        **{
            name: name
            for name in ("size", "source_size", "target", "epoch", "taken", "position")
        },
    )


def _estimate_num_partitions(sizes: DataFrame) -> int:
    """Estimate the partition count from the total word count, since the narrow rows do not reflect the output size."""
    (total_words,) = sizes.agg(F.sum("size")).first()
    return max(
        math.ceil((total_words or 0) / _WORDS_PER_PARTITION),
        sizes.sparkSession.sparkContext.defaultParallelism,
    )
