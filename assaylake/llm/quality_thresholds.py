"""Calibrate quality-filter cutoffs with a statistical guarantee, using "Learn then Test" (Angelopoulos et al., 2021).

The training split of the labelled documents is used to build a sequence of increasingly strict
cutoff sets. On the holdout split, each stratum tests them in order with an exact binomial test and
stops at the first that might reject too many good documents. Fixed-sequence testing needs no
multiple-testing correction across sets; a Bonferroni correction is applied across strata.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylake.llm.batches import make_batch_function, map_texts, pack_row, unpack_row
from assaylake.operators.hot_keys import skew_join
from assaylake.sources.scratch import materialize

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_upper_words",
)
_NON_SYMBOL_BYTES = bytes(set(range(256)) - set(b"#*$%&|<>"))


@dataclass(frozen=True)
class Signal:
    """A ratio of two counts that is high for low-quality text, with candidate cutoffs from lenient to strict."""

    numerator: str
    denominator: str
    cutoffs: tuple[float, ...]

    def ratio(self) -> Column:
        return F.coalesce(F.try_divide(self.numerator, self.denominator), F.lit(0.0))


_RATIO_CUTOFFS = (0.8, 0.6, 0.5, 0.4, 0.3, 0.2, 0.1)
SIGNALS = {
    "symbols": Signal("n_symbols", "n_words", (1.0, 0.5, 0.3, 0.2, 0.1, 0.05)),
    "duplicate_lines": Signal("n_dup_lines", "n_lines", _RATIO_CUTOFFS),
    "repeated_words": Signal("n_repeat_words", "n_words", _RATIO_CUTOFFS),
    "upper_case": Signal("n_upper_words", "n_words", _RATIO_CUTOFFS),
    "word_length": Signal("word_chars", "n_words", (30.0, 20.0, 15.0, 12.0, 10.0, 8.0)),
}


@dataclass(frozen=True)
class FalseRejectionBound:
    """Guarantee that, with probability ``1 - error``, no stratum's false rejection rate exceeds ``max_false_rejection``.

    The bound applies to texts from the same distribution as the labelled data. ``holdout_share`` is
    the fraction of labelled texts reserved for the hypothesis tests.
    """

    max_false_rejection: float = 0.05
    error: float = 0.05
    holdout_share: float = 0.7
    signals: Mapping[str, Signal] = field(default_factory=lambda: SIGNALS)


def _count_text_stats(text: str) -> tuple[int, ...]:
    text_bytes = text.encode()
    words = text_bytes.split()
    lines = [line for line in text_bytes.split(b"\n") if line.strip()]
    trigrams = list(zip(words, islice(words, 1, None), islice(words, 2, None)))
    n_repeat_words = 0
    if len(trigram_counts := Counter(trigrams)) < len(trigrams):
        is_repeated = (
            np.fromiter(
                map(trigram_counts.__getitem__, trigrams), np.int64, len(trigrams)
            )
            > 1
        )
        n_repeat_words = np.count_nonzero(np.convolve(is_repeated, np.ones(3)))
    return (
        len(words),
        len(text) - len(text_bytes) + sum(map(len, words)),
        len(text_bytes.translate(None, _NON_SYMBOL_BYTES)),
        len(lines) - len(set(lines)),
        n_repeat_words,
        len(lines),
        sum(map(bytes.isupper, words)),
    )


def add_text_stats(docs: DataFrame) -> DataFrame:
    """Add the ``COUNT_COLUMNS`` statistics (all 0 for null text) and a ``text_hash`` column.

    Words are split on ASCII whitespace and blank lines are ignored. ``n_symbols`` counts
    ``#*$%&|<>``, ``n_dup_lines`` counts lines that duplicate an earlier one, and ``n_repeat_words``
    counts words in any trigram that occurs more than once in the text.
    """
    counts_col = map_texts(
        make_batch_function(_count_text_stats),
        "text",
        f"struct<{', '.join(f'{name}: bigint' for name in COUNT_COLUMNS)}>",
    )
    packed_df = pack_row(
        docs, counts_col.alias("counts"), F.xxhash64("text").alias("text_hash")
    )
    return unpack_row(
        packed_df,
        **{name: f"counts.{name}" for name in COUNT_COLUMNS},
        text_hash="text_hash",
    )


def binomial_p_values(
    failures: np.ndarray, trials: int, failure_rate: float
) -> np.ndarray:
    """Return the exact binomial CDF, ``P(X <= k)``, for each count ``k`` in ``failures``."""
    counts = np.arange(1, min(int(failures.max(initial=0)), trials) + 1)
    log_ratios = (
        np.log((trials - counts + 1) / counts)
        + np.log(failure_rate)
        - np.log1p(-failure_rate)
    )
    log_pmf = trials * np.log1p(-failure_rate) + np.concatenate(
        [[0.0], np.cumsum(log_ratios)]
    )
    return np.exp(np.logaddexp.accumulate(log_pmf))[failures]


def build_cutoff_sequence(
    levels_passed: np.ndarray,
    good_counts: np.ndarray,
    bad_counts: np.ndarray,
    max_levels: Sequence[int],
) -> list[list[int]]:
    """Greedily build a sequence of increasingly strict cutoff sets, starting with no cutoffs.

    Each set has one level per signal: the number of its cutoffs that a document must pass. Each row
    of ``levels_passed`` gives the levels reached by a group of documents, and ``good_counts`` and
    ``bad_counts`` give that group's label counts. Each step tightens the signal that rejects the
    most bad documents per good document rejected.
    """
    sequence = [[0] * len(max_levels)]
    while True:
        is_accepted = (levels_passed >= sequence[-1]).all(axis=1)
        candidates = []
        for signal_idx, max_level in enumerate(max_levels):
            for level in range(sequence[-1][signal_idx] + 1, max_level + 1):
                is_rejected = is_accepted & (levels_passed[:, signal_idx] < level)
                candidates.append(
                    (
                        bad_counts[is_rejected].sum()
                        / (good_counts[is_rejected].sum() + 1),
                        -level,
                        signal_idx,
                    )
                )
        gain, level, signal_idx = max(candidates, default=(0, 0, 0))
        if not gain:
            return sequence
        sequence.append(
            [*sequence[-1][:signal_idx], -level, *sequence[-1][signal_idx + 1 :]]
        )


def _select_cutoff_step(
    good_counts: list[int],
    bad_counts: list[int],
    bound: FalseRejectionBound,
    n_strata: int,
) -> tuple[int, int, int, float]:
    """Select the earliest step with the fewest holdout errors among those that pass the fixed-sequence test.

    The counts are indexed by the step that first rejects a document; the last entry counts documents
    that are never rejected.
    """
    good_rejected = np.cumsum(good_counts[:-1])
    bad_rejected = np.cumsum(bad_counts[:-1])
    p_values = binomial_p_values(
        good_rejected, sum(good_counts), bound.max_false_rejection
    )
    p_values[0] = 0.0
    passed = np.logical_and.accumulate(p_values <= bound.error / n_strata)
    step = int(np.argmin((good_rejected - bad_rejected)[passed]))
    return step, sum(good_counts), int(good_rejected[step]), float(p_values[step])


def calibrate(
    stats_df: DataFrame,
    labels_df: DataFrame,
    stratum_col: str,
    bound: FalseRejectionBound = FalseRejectionBound(),
) -> DataFrame:
    """Return one row per labelled ``stratum`` with its ``cutoffs`` by signal and the supporting test statistics.

    ``labels_df`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad; other values are ignored).
    Labels are not sampled. Identical texts are deduplicated because they are not independent
    evidence, and count as good if any copy is good. Null is treated as its own stratum. A stratum
    with too few good texts to pass any test gets no cutoffs.
    """
    signals = list(bound.signals.values())
    levels_passed = F.array(
        *(
            sum((s.ratio() <= cutoff).cast("int") for cutoff in s.cutoffs)
            for s in signals
        )
    )
    valid_labels_df = (
        labels_df.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("quality").alias("quality"))
    )
    is_held_out = (
        F.pmod(F.xxhash64("text_hash"), F.lit(1000)) < 1000 * bound.holdout_share
    )
    label_counts_df = materialize(
        stats_df.select(
            "doc_id",
            F.col(stratum_col).alias("stratum"),
            "text_hash",
            levels_passed.alias("slack"),
        )
        .join(valid_labels_df, "doc_id")
        .groupBy("stratum", "text_hash", "slack")
        .agg(F.max("quality").alias("quality"))
        .groupBy("stratum", is_held_out.alias("held_out"), "slack")
        .agg(
            F.expr("count_if(quality = 1) AS good"),
            F.expr("count_if(quality = 0) AS bad"),
        )
    )
    # Safe to collect: at most one row per combination of cutoffs, regardless of corpus size.
    train_rows = (
        label_counts_df.filter("NOT held_out")
        .groupBy("slack")
        .agg(F.sum("good"), F.sum("bad"))
        .collect()
    )
    cutoff_sequence = build_cutoff_sequence(
        np.array([row[0] for row in train_rows]).reshape(-1, len(signals)),
        *(np.array([row[col_idx] for row in train_rows]) for col_idx in (1, 2)),
        [len(signal.cutoffs) for signal in signals],
    )
    holdout_df = label_counts_df.filter("held_out")
    n_strata = max(holdout_df.select("stratum").distinct().count(), 1)
    steps_passed = sum(
        F.forall(
            F.zip_with(
                "slack", F.lit(levels), lambda actual, required: actual >= required
            ),
            lambda ok: ok,
        ).cast("int")
        for levels in cutoff_sequence
    )
    step_counts = holdout_df.withColumn("step", steps_passed).groupBy("stratum")
    step_counts = step_counts.agg(
        *(
            F.array(
                *(
                    F.expr(f"sum(if(step = {step}, {label}, 0))")
                    for step in range(len(cutoff_sequence) + 1)
                )
            ).alias(label)
            for label in ("good", "bad")
        )
    )

    def select_cutoffs(good_counts: pa.Array, bad_counts: pa.Array) -> pa.Array:
        rows = []
        for counts in zip(good_counts.to_pylist(), bad_counts.to_pylist()):
            step, good_texts, good_rejected, p_value = _select_cutoff_step(
                *counts, bound, n_strata
            )
            signal_levels = zip(bound.signals.items(), cutoff_sequence[step])
            rows.append(
                (
                    [
                        (name, s.cutoffs[level - 1])
                        for (name, s), level in signal_levels
                        if level
                    ],
                    good_texts,
                    good_rejected,
                    p_value,
                )
            )
        fields = {
            "good_texts": pa.int64(),
            "good_rejected": pa.int64(),
            "p_value": pa.float64(),
        }
        return pa.array(
            rows, pa.struct({"cutoffs": pa.map_(pa.string(), pa.float64()), **fields})
        )

    result_schema = "struct<cutoffs: map<string, double>, good_texts: bigint, good_rejected: bigint, p_value: double>"
    result_df = step_counts.select(
        "stratum",
        F.arrow_udf(select_cutoffs, result_schema)("good", "bad").alias("found"),
    )
    return materialize(result_df.select("stratum", "found.*"))


def apply_cutoffs(
    stats_df: DataFrame,
    cutoffs_df: DataFrame,
    stratum_col: str,
    signals: Mapping[str, Signal] = SIGNALS,
) -> DataFrame:
    """Add ``failed_rules``: the signals that exceed the cutoffs of the row's stratum, or empty if it has none."""
    ratios = [signal.ratio().alias(name) for name, signal in signals.items()]
    packed_df = pack_row(
        stats_df, F.col(stratum_col).alias("stratum"), F.struct(*ratios).alias("ratios")
    )
    failed_rules = [
        F.when(F.col("ratios")[name] > F.try_element_at("cutoffs", F.lit(name)), name)
        for name in signals
    ]
    packed_df = skew_join(
        packed_df, cutoffs_df.select("stratum", "cutoffs"), ["stratum"]
    )
    return unpack_row(packed_df, failed_rules=F.array_compact(F.array(*failed_rules)))
