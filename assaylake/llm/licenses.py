"""Detect license notices in text, including re-wrapped, commented-out or slightly edited ones.

A paragraph ends at a line with no words, and a passage ends at the first such line that follows the
end of a sentence. A notice that is double-spaced or split by a page break thus stays in one passage.
Each paragraph and passage forms one block, or several overlapping blocks if it is long. Blocks are
tokenized into word unigrams and bigrams, and an exact set-similarity join finds every block that
contains enough of a template's tokens. The input is scanned only once.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assaylake.llm import ragged
from assaylake.llm.batches import make_batch_function, map_bytes, pack_row, unpack_row
from assaylake.llm.containment_join import containment_join
from assaylake.llm.license_notices import LICENSE_PHRASES
from assaylake.sources.scratch import Scratch, materialize

# Lowercases A-Z and maps every ASCII byte other than letters, digits and line feed to a space.
_NORMALIZATION_TABLE = re.sub(rb"[^a-z0-9\n\x80-\xff]", b" ", bytes(range(256)).lower())
# Same as above, but maps sentence-ending punctuation to a period.
_NORMALIZATION_TABLE_WITH_PERIODS = bytes(
    ord(".") if byte in b".!?" else normalized
    for byte, normalized in enumerate(_NORMALIZATION_TABLE)
)
_PARAGRAPH_END = re.compile(rb"\n *\n")
_PASSAGE_END = re.compile(rb"\. *\n[ .]*\n")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Tasks prefilter tokens with a Bloom filter of 2 ** 23 bits (1 MB regardless of the number of templates).
_BLOOM_HASH_BITS = 23

_SCAN_SCHEMA = """n_words bigint, phrases array<struct<word: bigint, label: string>>,
    blocks array<struct<first_word: bigint, n_words: bigint, passage: bigint, joined: boolean, tokens: array<bigint>>>
"""


@dataclass(frozen=True)
class ContainmentThresholds:
    """Thresholds for matching a block against a template.

    A block must contain at least a ``threshold`` fraction of the template's tokens, and at least
    ``min_tokens`` of them (all of them if there are fewer). With the defaults, a notice of up to eight
    words must therefore appear in full within one paragraph, since one word could change the license.

    Long paragraphs and passages are split into sliding windows of ``2 * reach`` words with 50% overlap.
    Any span of ``reach`` words then fits in one block, while words scattered across a long document do
    not add up to a match. ``reach`` is raised to at least twice the length of the longest template paragraph.
    """

    threshold: float = 0.8
    min_tokens: int = 15
    reach: int = 200

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("the containment threshold lies above 0, and at most at 1")
        if self.reach < 1:
            raise ValueError("the reach is at least one word")


def _hash_unigrams_and_bigrams(words: list[bytes]) -> np.ndarray:
    """Return interleaved token hashes, with unigrams at even indices and bigrams at odd indices."""
    unigrams = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    tokens = np.repeat(unigrams, 2)[:-1]
    tokens[1::2] = unigrams[:-1] * _HASH_MULTIPLIER + unigrams[1:]
    return tokens


def _tokenize_paragraphs(text: bytes) -> list[tuple[int, np.ndarray]]:
    paragraphs = map(
        bytes.split, _PARAGRAPH_END.split(text.translate(_NORMALIZATION_TABLE))
    )
    return [
        (len(words), np.unique(_hash_unigrams_and_bigrams(words)).view(np.int64))
        for words in paragraphs
        if words
    ]


def _tokenize_templates(
    templates: DataFrame, containment: ContainmentThresholds
) -> DataFrame:
    """Return one row per template paragraph. Paragraphs of the same text share ``digest`` and ``whole_size``."""
    family_expr = (
        "coalesce(family, label)" if "family" in templates.columns else "label"
    )
    min_overlap_expr = f"ceil(size(tokens) * {containment.threshold}d - 1e-9)"
    paragraphs_col = map_bytes(
        make_batch_function(_tokenize_paragraphs),
        "text",
        "array<struct<words: bigint, tokens: array<bigint>>>",
    )
    return (
        templates.filter("label IS NOT NULL")
        .selectExpr("label", f"{family_expr} AS family", "text")
        .distinct()
        .select(
            "label",
            "family",
            F.sha2("text", 256).alias("digest"),
            paragraphs_col.alias("parts"),
        )
        .withColumn("whole_size", F.expr("size(flatten(parts.tokens))"))
        .selectExpr("* EXCEPT (parts)", "inline(parts)")
        .selectExpr(
            "*",
            "size(tokens) AS size",
            f"greatest({min_overlap_expr}, least(size(tokens), {containment.min_tokens}), 1) AS needed",
            "monotonically_increasing_id() AS template_no",
        )
    )


def _build_bloom_filter(templates: DataFrame) -> np.ndarray:
    """Build a single-hash Bloom filter of the template tokens, indexed by each token's leading bits."""
    slots = templates.selectExpr("explode(tokens) AS token").selectExpr(
        f"token >>> {64 - _BLOOM_HASH_BITS} AS slot"
    )
    bitmasks_df = slots.groupBy(F.expr("slot >> 6")).agg(
        F.expr("bit_or(1L << int(slot & 63))")
    )
    indices, bitmasks = (column.to_numpy() for column in bitmasks_df.toArrow().columns)
    bloom_filter = np.zeros(1 << _BLOOM_HASH_BITS - 6, np.int64)
    bloom_filter[indices] = bitmasks
    return bloom_filter.view(np.uint64)


class _TokenizedBatch:
    """The concatenated words of a batch of texts, with paragraph, passage and text offsets."""

    def __init__(self, texts: list[bytes]):
        passages = [
            _PASSAGE_END.split(text.translate(_NORMALIZATION_TABLE_WITH_PERIODS))
            for text in texts
        ]
        passage_paragraphs = [
            _PARAGRAPH_END.split(passage.replace(b".", b" "))
            for passage in chain.from_iterable(passages)
        ]
        paragraphs = [
            paragraph.split() for paragraph in chain.from_iterable(passage_paragraphs)
        ]
        self.words = list(chain.from_iterable(paragraphs))
        self.tokens = _hash_unigrams_and_bigrams(self.words)
        self.paragraph_starts = ragged.lengths_to_offsets(list(map(len, paragraphs)))
        self.passage_starts = self.paragraph_starts[
            ragged.lengths_to_offsets(list(map(len, passage_paragraphs)))
        ]
        self.text_starts = self.passage_starts[
            ragged.lengths_to_offsets(list(map(len, passages)))
        ]

    def phrase_places(self, phrases: Mapping[str, str]) -> list[list[tuple[int, str]]]:
        matches = [[] for _ in self.text_starts[1:]]
        for phrase, label in phrases.items():
            if phrase_words := phrase.encode().translate(_NORMALIZATION_TABLE).split():
                positions = np.flatnonzero(
                    self.tokens[::2] == xxhash.xxh3_64_intdigest(phrase_words[0])
                )
                for position, text_id in zip(
                    positions, np.searchsorted(self.text_starts, positions, "right") - 1
                ):
                    if (
                        self.words[
                            position : min(
                                position + len(phrase_words),
                                self.text_starts[text_id + 1],
                            )
                        ]
                        == phrase_words
                    ):
                        matches[text_id].append(
                            (int(position - self.text_starts[text_id]), label)
                        )
        return list(map(sorted, matches))

    def blocks(self, reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each block's start, end and whether it comes from a multi-paragraph passage, sorted by start."""
        paragraphs = np.unique(self.paragraph_starts)
        passages = np.unique(self.passage_starts)
        is_multi_paragraph = np.diff(np.searchsorted(paragraphs, passages)) > 1
        starts = np.append(paragraphs[:-1], passages[:-1][is_multi_paragraph])
        ends = np.append(paragraphs[1:], passages[1:][is_multi_paragraph])
        span_ids, window_indices = ragged.element_indices(
            np.maximum((ends - starts - 1) // reach, 1)
        )
        starts = starts[span_ids] + window_indices * reach
        order = np.argsort(starts, kind="stable")
        starts, span_ids = starts[order], span_ids[order]
        return (
            starts,
            np.minimum(starts + 2 * reach, ends[span_ids]),
            span_ids >= len(paragraphs) - 1,
        )

    def token_sets(self, sieve: np.ndarray, reach: int) -> pa.ListArray:
        """Return each text's blocks with their distinct tokens that pass the Bloom filter, omitting blocks with none."""
        (starts, ends, joined), slots = (
            self.blocks(reach),
            self.tokens >> 64 - _BLOOM_HASH_BITS,
        )
        positions = np.flatnonzero(sieve[slots >> 6] >> (slots & 63) & 1)
        vocab, token_ids = np.unique(self.tokens[positions], return_inverse=True)
        first_indices = np.searchsorted(positions, 2 * starts)
        block_ids, offsets = ragged.element_indices(
            np.searchsorted(positions, 2 * ends - 1) - first_indices
        )
        block_token_keys = np.unique(
            block_ids * len(vocab) + token_ids[first_indices[block_ids] + offsets]
        )
        block_ids, token_ids = np.divmod(block_token_keys, max(len(vocab), 1))
        nonempty_ids, sizes = np.unique(block_ids, return_counts=True)
        starts, ends = starts[nonempty_ids], ends[nonempty_ids]
        text_start, passage_start = (
            bounds[np.searchsorted(bounds, starts, "right") - 1]
            for bounds in (self.text_starts, self.passage_starts)
        )
        columns = {
            "first_word": starts - text_start,
            "n_words": ends - starts,
            "passage": passage_start - text_start,
            "joined": joined[nonempty_ids],
            "tokens": ragged.to_list_array(
                vocab[token_ids].view(np.int64), ragged.lengths_to_offsets(sizes)
            ),
        }
        blocks = pa.StructArray.from_arrays(columns.values(), list(columns))
        return ragged.to_list_array(blocks, np.searchsorted(starts, self.text_starts))


def _scan(
    texts: list[bytes], phrases: Mapping[str, str], sieve: np.ndarray, reach: int
) -> pa.StructArray:
    batch = _TokenizedBatch(texts)
    phrase_matches = pa.array(
        batch.phrase_places(phrases),
        pa.list_(pa.struct({"word": pa.int64(), "label": pa.string()})),
    )
    columns = {
        "n_words": np.diff(batch.text_starts),
        "phrases": phrase_matches,
        "blocks": batch.token_sets(sieve, reach),
    }
    return pa.StructArray.from_arrays(columns.values(), list(columns))


def _aggregate_notices(
    matches: DataFrame, containment: ContainmentThresholds
) -> DataFrame:
    """Aggregate (block, template paragraph) matches into ``notices`` per row, using a single shuffle.

    ``scope`` is the passage for single-paragraph templates and the whole text for longer ones.
    """
    group_keys = ["row_no", "scope", "label", "family", "digest", "whole_size"]
    max_containment = F.max("containment").over(
        Window.partitionBy("row_no", "scope", "family")
    )
    notice_expr = "struct(best.first_word, best.n_words, label, -best.rank AS containment, is_closest)"
    return (
        matches.filter(f"size > {containment.min_tokens} OR NOT joined")
        .withColumn("scope", F.expr("if(size = whole_size, passage, -1)"))
        .repartition("row_no")
        .groupBy(*group_keys, "template_no")
        .agg(F.expr("min(struct(-overlap AS rank, n_words, first_word)) AS best"))
        .groupBy(*group_keys)
        .agg(
            F.expr("min(best.first_word) AS first_word"),
            F.expr(
                "max(best.first_word + best.n_words) - min(best.first_word) AS n_words"
            ),
            F.expr("sum(-best.rank) / whole_size AS containment"),
        )
        .filter(F.col("containment") >= containment.threshold - 1e-9)
        .withColumn("is_closest", F.col("containment") == max_containment)
        .groupBy("row_no", "scope", "label")
        .agg(
            F.expr("min(struct(-containment AS rank, n_words, first_word)) AS best"),
            F.bool_or("is_closest").alias("is_closest"),
        )
        .groupBy("row_no")
        .agg(F.expr(f"sort_array(collect_list({notice_expr})) AS notices"))
    )


def find_licenses(
    docs: DataFrame,
    templates: DataFrame,
    containment: ContainmentThresholds = ContainmentThresholds(),
    phrases: Mapping[str, str] = LICENSE_PHRASES,
    keep_text: bool = False,
) -> DataFrame:
    """Add ``n_words``, ``phrases``, ``notices`` and ``licenses`` columns, replacing any with the same names.

    ``phrases`` lists the zero-based start index (``word``) and ``label`` of each phrase match.
    ``notices`` holds the best-matching block per passage and label, with ties broken by shortest and then
    earliest. Each has ``first_word``, ``n_words``, ``containment`` and ``is_closest``, which flags the best
    match in the template's family. ``licenses`` holds the sorted labels of the phrases and closest
    notices. ``text`` is dropped unless ``keep_text`` is set, which requires materializing a copy of it.

    ``templates`` has ``label``, ``text`` and an optional ``family`` that groups licenses with near-identical
    notices. Matches that tie within a family are all flagged as closest. Multi-paragraph templates, such
    as a full license, are matched paragraph by paragraph and yield one notice spanning the matched blocks
    if their combined containment meets the threshold. Templates with no label or no words never match,
    nor do null or empty texts. Texts are never truncated, duplicate rows are preserved and get identical
    results, and empty input produces empty output.
    """
    with Scratch(docs.sparkSession) as scratch:
        templates = scratch.keep(_tokenize_templates(templates, containment))
        (max_words,) = templates.agg(F.max("words")).first()
        bloom_filter = _build_bloom_filter(templates)
        reach = max(containment.reach, 2 * (max_words or 0))
        scan_col = map_bytes(
            partial(_scan, phrases=dict(phrases), sieve=bloom_filter, reach=reach),
            "text",
            _SCAN_SCHEMA,
        )
        scanned_df = pack_row(
            docs,
            scan_col.alias("scan"),
            F.monotonically_increasing_id().alias("row_no"),
        )
        row_col = (
            F.col("row") if keep_text else F.col("row").withField("text", F.lit(""))
        )
        scanned_df = materialize(
            scanned_df.select(row_col.alias("row"), "row_no", "scan.*")
        )
        blocks = scanned_df.selectExpr("row_no", "inline(blocks)")
        matches = containment_join(
            blocks.withColumn("set_no", F.struct("row_no", "first_word", "joined")),
            templates,
        )
    scanned_df = scanned_df.join(
        _aggregate_notices(matches, containment), "row_no", "left"
    )
    scanned_df = scanned_df.withColumn("notices", F.coalesce("notices", F.array()))
    labels = F.expr(
        "sort_array(array_union(phrases.label, filter(notices, notice -> notice.is_closest).label))"
    )
    result_df = unpack_row(
        scanned_df,
        n_words="n_words",
        phrases="phrases",
        notices="notices",
        licenses=labels,
    )
    return result_df if keep_text else result_df.drop("text")
