"""Detect test items that have leaked into training documents.

Items are indexed by word trigrams with BM25 weights. Each passage of each document is used as a
query: block-max WAND retrieves all items that score above a threshold, and a word-level comparison
then verifies how much of the question and of the answer the passage contains.
The corpus is never copied, and is only shuffled if both the index and its matches are very large.
"""

import logging
import math
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylake.llm.batches import make_batch_function, map_texts, pack_row, unpack_row
from assaylake.llm.wand import InvertedIndex
from assaylake.operators.hot_keys import skew_join
from assaylake.sources.scratch import Scratch, materialize

log = logging.getLogger(__name__)

TERM_NGRAM_SIZE = 3
# Standard BM25 parameters: term frequency saturation and length normalisation.
K1, B = 1.2, 0.75
_MIN_STRIDE = 64
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_WORD = re.compile(r"\w+")
# Scripts written without spaces: Thai, Lao, Burmese, Khmer, kana and Chinese characters.
_UNSPACED_SCRIPT_CHAR = re.compile(
    "[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U000323af]"
)
# Question/answer delimiters in priority order: an answer label, a question mark, a sentence end.
_LABEL, _QUESTION_MARK, _SENTENCE_END = map(
    re.compile, (r"(?i)(?:\b(?:answer|a)|答案)\s*[:：]", "[?？]", r"[.!\n]\s|[。！]")
)
_LEAK_SCHEMA = (
    "item_id: {}, score: double, question_overlap: double, answer_overlap: double"
)


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for deciding whether a passage leaks a test item.

    The passage must reach ``min_score`` as a fraction of the item's BM25 score against itself. Overlap is
    the fraction of words covered by shared n-grams of length ``run_words``, weighted by their rarity among
    the items. Both question and answer must reach ``min_overlap``, or either must reach ``whole_overlap``,
    so boilerplate question wording is not flagged. For an item that is not a question, an overall overlap
    of ``min_overlap`` is also sufficient. The match must cover at least ``min_words`` words, or the whole
    item, so a short answer on its own is not flagged either.
    """

    min_score: float = 0.2
    min_overlap: float = 0.5
    whole_overlap: float = 0.95
    run_words: int = 4
    min_words: int = 8


def tokenize_words(text: str) -> list[str]:
    """Split text into lowercase words, dropping whitespace and punctuation. Unspaced scripts are split per character."""
    return _WORD.findall(
        (
            text if text.isascii() else _UNSPACED_SCRIPT_CHAR.sub(r" \g<0> ", text)
        ).lower()
    )


def word_hashes(text: str) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, tokenize_words(text)), np.uint64)


def hash_ngrams(words: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return one hash for each n-gram of ``ngram_size`` words."""
    num_ngrams = max(len(words) - ngram_size + 1, 0)
    hashes = words[:num_ngrams]
    for offset in range(1, ngram_size):
        hashes = hashes * _HASH_MULTIPLIER + words[offset : offset + num_ngrams]
    return hashes


def find_question_answer_bounds(text: str) -> tuple[int, int, bool]:
    """Return the word offsets of the question end and answer start, and whether the item is a question.

    An answer label belongs to neither part. If no delimiter is found, the whole text is the question.
    """
    num_words = len(tokenize_words(text))
    for delimiter in (_LABEL, _QUESTION_MARK, _SENTENCE_END):
        for match in reversed(list(delimiter.finditer(text))):
            question_end, answer_start = (
                len(tokenize_words(text[:offset])) for offset in match.span()
            )
            if 0 < question_end and answer_start < num_words:
                return (
                    question_end,
                    answer_start,
                    delimiter is not _SENTENCE_END or bool(_QUESTION_MARK.search(text)),
                )
    return num_words, num_words, bool(_QUESTION_MARK.search(text))


def _parse_item(text: str) -> tuple:
    words = word_hashes(text)
    return (
        words.view(np.int64),
        hash_ngrams(words, TERM_NGRAM_SIZE).view(np.int64),
        *find_question_answer_bounds(text),
    )


def find_unindexed_items(items: DataFrame) -> DataFrame:
    """Return the items shorter than one n-gram, which are not indexed because they are indistinguishable from ordinary text."""
    return items.filter(
        map_texts(
            make_batch_function(
                lambda text: len(tokenize_words(text)) < TERM_NGRAM_SIZE
            ),
            "text",
            "boolean",
        )
    )


def index_items(items: DataFrame) -> DataFrame:
    """Return the distinct items with their ``words`` and ``postings``, with BM25 weights normalised to sum to 1 per item.

    Logs a warning with the number of items too short to index, if any (see ``find_unindexed_items``).
    """
    item_schema = "words array<bigint>, terms array<bigint>, asked int, answered int, asks boolean"
    parsed = map_texts(make_batch_function(_parse_item), "text", item_schema)
    with Scratch(items.sparkSession) as scratch:
        parsed = (
            items.select("item_id", "text")
            .distinct()
            .select("item_id", "text", parsed.alias("item"))
        )
        keyed_items, stats = scratch.keep_and_measure(
            parsed.selectExpr(
                "item_id", "sha2(to_json(struct(item_id, text)), 256) AS key", "item.*"
            ),
            items="count_if(size(terms) > 0)",
            unindexed="count_if(size(terms) = 0)",
            mean_length="coalesce(avg(nullif(size(terms), 0)), 1d)",
        )
        if stats.unindexed:
            log.warning(
                "%d items are too short to be sought; unindexed_items lists them",
                stats.unindexed,
            )
        term_freqs = keyed_items.selectExpr(
            "key", "size(terms) AS length", "explode(terms) AS term"
        )
        term_freqs = term_freqs.groupBy("key", "length", "term").agg(
            F.count("*").alias("tf")
        )
        doc_freqs = term_freqs.groupBy("term").agg(F.count("*").alias("df"))
        idf = F.log1p((stats.items - F.col("df") + 0.5) / (F.col("df") + 0.5))
        tf = (
            F.col("tf")
            * (K1 + 1)
            / (F.col("tf") + K1 * (1 - B + B * F.col("length") / stats.mean_length))
        )
        postings = (
            skew_join(term_freqs, doc_freqs, ["term"], "inner")
            .withColumn("weight", idf * tf)
            .groupBy("key")
            .agg(
                F.expr("sort_array(collect_list(struct(term, weight))) AS postings"),
                F.expr("sum(weight) AS total"),
            )
            .selectExpr(
                "key",
                "transform(postings, p -> struct(p.term, p.weight / total AS weight)) AS postings",
            )
        )
        return materialize(keyed_items.drop("terms").join(postings, "key"))


class _IndexShard:
    """An in-memory index of items of similar length, used to retrieve and verify matches within a task.

    Passages are two strides long, so any copy of an item is fully contained in at least one passage.
    """

    def __init__(self, items: pa.Table, stride: int, rules: LeakRules):
        self._items = items
        self._stride = stride
        self._rules = rules
        postings = items["postings"].combine_chunks()
        terms, weights = (values.to_numpy() for values in postings.flatten().flatten())
        self._index = InvertedIndex(
            terms.view(np.uint64), pc.list_parent_indices(postings).to_numpy(), weights
        )

    def leaks(self, words: np.ndarray) -> list[tuple]:
        best_matches = {}
        for start, term_ids in self._promising_passages(words):
            passage = words[start : start + 2 * self._stride + TERM_NGRAM_SIZE - 1]
            for item_index, score in self._index.search(
                term_ids, self._rules.min_score
            ):
                if overlaps := self._verify(item_index, passage):
                    best_matches[item_index] = max(
                        best_matches.get(item_index, ()), (round(score, 9), *overlaps)
                    )
        return [
            (self._items["item_id"][item_index].as_py(), *match)
            for item_index, match in best_matches.items()
        ]

    def _promising_passages(
        self, words: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the start offset and term IDs of each passage whose score upper bound allows a WAND pivot."""
        positions, term_ids = self._index.find(hash_ngrams(words, TERM_NGRAM_SIZE))
        if len(positions):
            stride_ids = positions // self._stride
            upper_bounds = np.bincount(
                stride_ids, self._index.maxima[term_ids], stride_ids[-1] + 2
            )
            for stride_id in np.flatnonzero(
                upper_bounds[:-1] + upper_bounds[1:]
                >= self._rules.min_score * (1 - 1e-6)
            ):
                yield stride_id * self._stride, np.unique(
                    term_ids[
                        slice(*np.searchsorted(stride_ids, [stride_id, stride_id + 2]))
                    ]
                )

    def _verify(
        self, item_index: int, passage: np.ndarray
    ) -> tuple[float, float | None] | None:
        rules = self._rules
        words = self._items["words"][item_index].values.to_numpy().view(np.uint64)
        ngram_size = min(rules.run_words, len(words))
        covered = (
            np.convolve(
                np.isin(
                    hash_ngrams(words, ngram_size), hash_ngrams(passage, ngram_size)
                ),
                np.ones(ngram_size),
            )
            > 0
        )
        if covered.sum() < min(rules.min_words, len(words)):
            return None
        question_end, answer_start, is_question = (
            self._items[name][item_index].as_py()
            for name in ("asked", "answered", "asks")
        )
        word_weights = self._rarity(item_index, words)
        spans = [
            slice(question_end),
            *[slice(answer_start, None)] * (answer_start < len(words)),
        ]
        overlaps = [
            float(np.average(covered[span], weights=word_weights[span]))
            for span in spans
        ]
        is_leak = (
            max(overlaps) >= rules.whole_overlap
            or (len(overlaps) == 2 and min(overlaps) >= rules.min_overlap)
            or (
                not is_question
                and np.average(covered, weights=word_weights) >= rules.min_overlap
            )
        )
        return (*overlaps, None)[:2] if is_leak else None

    def _rarity(self, item_index: int, words: np.ndarray) -> np.ndarray:
        """For each word, return the mean BM25 weight of the n-grams that contain it."""
        terms, weights = (
            values.to_numpy()
            for values in self._items["postings"][item_index].values.flatten()
        )
        ngram_weights = weights[
            terms.searchsorted(hash_ngrams(words, TERM_NGRAM_SIZE).view(np.int64))
        ]
        window = np.ones(TERM_NGRAM_SIZE)
        return np.convolve(ngram_weights, window) / np.convolve(
            np.ones(len(ngram_weights)), window
        )


def _shard_by_length(items: pa.Table, rules: LeakRules) -> list[_IndexShard]:
    """Bucket items by length into power-of-two strides, so long items do not widen the passages used for short ones."""
    lengths = pc.list_value_length(items["words"]).to_numpy().clip(min=_MIN_STRIDE)
    strides = 1 << np.ceil(np.log2(lengths)).astype(np.int64)
    return [
        _IndexShard(items.filter(strides == stride), int(stride), rules)
        for stride in np.unique(strides)
    ]


def _make_search_function(
    items: Broadcast, rules: LeakRules
) -> Callable[[list[str]], list]:
    shards = None

    def search(texts: list[str]) -> list:
        nonlocal shards
        shards = shards or _shard_by_length(items.value, rules)
        return [
            [leak for shard in shards for leak in shard.leaks(words)]
            for words in map(word_hashes, texts)
        ]

    return search


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    rules: LeakRules = LeakRules(),
    shard_words: int = 2_000_000,
) -> DataFrame:
    """Add a ``leaks`` column with the best passage's score and question/answer overlaps for each leaked ``item_id``.

    ``items`` has an ``item_id`` and a ``text``. The answer is the text after the last "Answer:" or question
    mark, falling back to the last sentence; the answer overlap is null if there is no answer. Score ties
    between passages are broken by higher overlap. Null and empty texts have no leaks, and identical texts
    have identical leaks. The index is split by total size into broadcast shards of about ``shard_words``
    words. Each shard requires one scan of the corpus, and only the matches are stored, keyed by a hash
    of the document text. The number of shards does not affect the result.
    """
    spark = docs.sparkSession
    index = index_items(items)
    (total_words,) = index.selectExpr("coalesce(sum(size(words)), 0)").first()
    leaks_type = f"array<struct<{_LEAK_SCHEMA.format(items.schema['item_id'].dataType.simpleString())}>>"
    num_shards = max(math.ceil(total_words / shard_words), 1)
    digest = F.sha2("text", 256).alias("digest")

    def broadcast_shard(shard_id: int) -> tuple[Broadcast, Column]:
        shard = index.filter(
            F.pmod(F.xxhash64("key"), F.lit(num_shards)) == shard_id
        ).drop("key")
        broadcast = spark.sparkContext.broadcast(shard.toArrow())
        return broadcast, map_texts(
            _make_search_function(broadcast, rules), "text", leaks_type
        )

    if num_shards == 1:
        return unpack_row(
            pack_row(docs, broadcast_shard(0)[1].alias("leaks")),
            leaks=F.array_sort("leaks"),
        )
    with Scratch(spark) as scratch:
        shard_matches = []
        for broadcast, leaks_col in map(broadcast_shard, range(1, num_shards)):
            shard_matches.append(
                scratch.keep(
                    docs.select(digest, F.explode(leaks_col).alias("leak")).distinct()
                )
            )
            broadcast.unpersist()
        matches_by_digest = reduce(DataFrame.union, shard_matches).groupBy("digest")
        previous_leaks = materialize(
            matches_by_digest.agg(F.expr("collect_list(leak) AS earlier"))
        )
    rows = skew_join(
        pack_row(docs, digest, broadcast_shard(0)[1].alias("leaks")),
        previous_leaks,
        ["digest"],
    )
    return unpack_row(
        rows, leaks=F.expr("array_sort(concat(leaks, coalesce(earlier, array())))")
    )


def decontaminate(
    docs: DataFrame, items: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Drop rows that leak a test item, leaving the rest unchanged. All rows are kept if no item can be indexed."""
    return unpack_row(
        find_leaks(pack_row(docs, "text"), items, rules).filter(F.size("leaks") == 0)
    )
