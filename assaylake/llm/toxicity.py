"""Clause-level toxicity scoring.

The grammar in ``clause_grammar`` assigns a weight to each clause containing an insult or a threat.
The insult lexicon and its weights come from a small English seed list and from labelled documents,
which extend it with words and stems from any other language or slang.
"""

import heapq
import math
import re
from bisect import bisect
from collections.abc import Hashable, Iterable, Iterator, Mapping
from typing import NamedTuple

import ahocorasick
import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.llm import clause_grammar as grammar
from assaylake.llm.batches import make_batch_function, map_texts, pack_row, unpack_row
from assaylake.operators.hot_keys import skew_join
from assaylake.sources.scratch import Scratch

THRESHOLD = 0.7

# Maps each word or stem to its weight.
Lexicon = Mapping[str, float]
_STRONG, _MILD = 4, 2

# English seed insults. The mild ones also have benign uses. A trailing * marks a stem (prefix match).
SEED_INSULTS = {
    **dict.fromkeys(
        "asshole* bastard* bitch* cretin* dumbass* idiot* imbecile* moron* scum scumbag*".split(),
        _STRONG,
    ),
    **dict.fromkeys(
        "clown disgusting dumb fool garbage jerk loser losers pathetic pig stupid trash ugly useless vermin"
        " worthless".split(),
        _MILD,
    ),
}
# English words and punctuation that define clause structure, by grammar symbol.
FUNCTION_WORDS = {
    grammar.TARGET: "you you're youre your yours u ur he she him her them he's she's they're",
    grammar.SELF: "yourself yourselves urself",
    grammar.SPEAKER: "i we i've we've",
    grammar.NEGATION: "not never nobody neither nor hardly isn't aren't wasn't weren't ain't don't won't wouldn't",
    grammar.REPORT: "said says wrote writes told claimed claims called shouted yelled posted quoted tweeted according",
    grammar.INTENT: "will i'll we'll gonna going should must deserve deserves hope want",
    grammar.URGE: "and go just now please so then",
    grammar.VIOLENCE: "beat burn choke destroy die hang hurt kill killed murder punch shoot shot stab strangle",
    grammar.QUOTE: '" “ ” « »',
    grammar.PAUSE: ", :",
    grammar.END: ". ! ? ; but",
}
_WORD_TO_SYMBOL = {
    word: symbol for symbol, words in FUNCTION_WORDS.items() for word in words.split()
}
_WORD = re.compile(r"\w+")
_TOKEN = re.compile(r"""\w+(?:'\w+)?|[.!?;,:"“”«»]""")
# A newline ends a clause only after a sentence or before a blank line. Any other newline is just line wrapping.
_PARAGRAPH_END = re.compile(r"""\n(?:(?<=[.!?]\n)|(?<=[.!?]["”» \r]\n)|[^\S\n]*\n)""")

_STEM_LENGTHS = (3, 10)
# Each distinct matching word in a toxic document adds one to a stem's support, up to this cap.
_SUPPORT_PER_DOCUMENT = 3
_FITTING_PASSES = 20
_PRIOR_VARIANCE = 16.0
# Grid search values for the target weight and decay factor, evaluated on the labelled documents.
_TARGET_WEIGHT_GRID = grammar.TARGET_WEIGHT + np.arange(-4, 5) / 2
_DECAY_GRID = (0.0, 0.5, 0.8, 0.95)


class ToxicityModel(NamedTuple):
    """The insult lexicon, the extra weight for targeting a person, and the decay factor for untargeted clauses.

    Untargeted clauses are ranked by weight and discounted by ``fading ** rank``, starting at rank 0.
    By default only the strongest counts, so repeated benign uses of a word like "garbage" never add up to abuse.
    """

    lexicon: Lexicon = SEED_INSULTS
    target_weight: float = grammar.TARGET_WEIGHT
    fading: float = _DECAY_GRID[0]


class EvidenceThresholds(NamedTuple):
    """Minimum precision (toxic share of uses) and support (toxic minus non-toxic uses) to learn an insult."""

    min_precision: float = 0.6
    min_support: int = 4


class _Candidate(NamedTuple):
    """A candidate entry, with its example indices (``places``) and distinct matches per example (``words``)."""

    entry: str
    toxic_uses: int
    places: np.ndarray
    words: np.ndarray


def _extract_minhash_and_words(text: str) -> tuple[int, list[str]]:
    """Return the MinHash of the text's 5-word shingles (near-duplicates usually share it) and its distinct words."""
    words = _WORD.findall(text.lower())
    shingles = map(
        " ".join, zip(*(words[offset:] for offset in range(min(5, len(words)))))
    )
    return min(map(xxhash.xxh3_64_intdigest, shingles), default=0) >> 1, list(
        set(words)
    )


def train_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    thresholds: EvidenceThresholds = EvidenceThresholds(),
) -> ToxicityModel:
    """Learn the lexicon and clause weights from up to ``max_examples`` labelled documents, sampled by id hash.

    ``labels`` has ``doc_id`` and ``toxic`` (1 or 0). Other values are ignored, and a duplicate id is toxic
    if any of its rows is. Near-duplicate documents count once, since they add no evidence. Spark counts every
    word and stem in the sample, and those found mostly in toxic documents become candidates for a greedy
    set cover. With no labels, returns the English seed lexicon with the default weights.
    """
    valid_labels = (
        labels.filter("toxic IN (0, 1) AND doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    sampled_labels = valid_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    features = map_texts(
        make_batch_function(_extract_minhash_and_words),
        "text",
        "struct<family: bigint, words: array<string>>",
    )
    with Scratch(docs.sparkSession) as scratch:
        sample = docs.select("doc_id", "text").join(
            F.broadcast(sampled_labels), "doc_id"
        )
        sample = scratch.keep(
            sample.withColumn("read", features).select(
                "doc_id", "toxic", "text", "read.*"
            )
        )
        deduped_labels = sample.groupBy("family", "toxic").agg(
            F.min("doc_id").alias("doc_id")
        )
        deduped_labels = scratch.keep(deduped_labels.drop("family").distinct())
        examples = sample.join(F.broadcast(deduped_labels), "doc_id", "left_semi")
        label_table = deduped_labels.toArrow().sort_by("doc_id")
        doc_ids = label_table["doc_id"].to_numpy()
        is_toxic = label_table["toxic"].to_numpy() == 1
        selected = list(
            _select_by_greedy_cover(
                _iter_candidates(examples, doc_ids, thresholds, scratch),
                is_toxic,
                thresholds,
            )
        )
        weights = _fit_lexicon_weights(selected, is_toxic)
        learned_lexicon = {
            entry: min(round(2 * weight) / 2, max(grammar.INSULT_WEIGHTS))
            for entry, weight in weights.items()
        }
        return _fit_clause_params(
            examples,
            {
                entry: weight
                for entry, weight in (SEED_INSULTS | learned_lexicon).items()
                if weight > 0
            },
        )


def _iter_candidates(
    examples: DataFrame,
    doc_ids: np.ndarray,
    thresholds: EvidenceThresholds,
    scratch: Scratch,
) -> Iterator[_Candidate]:
    """Yield the seeds, then all qualifying entries by descending toxic count, fetching one partition at a time."""
    doc_words = examples.select("doc_id", "toxic", F.explode("words").alias("word"))
    word_counts = doc_words.groupBy("word").agg(
        F.expr("count_if(toxic = 1) AS toxic_uses"), F.expr("count(*) AS all_uses")
    )
    min_length, max_length = _STEM_LENGTHS
    stems_sql = f"transform(sequence({min_length}, {max_length}), n -> left(word, n) || if(length(word) < {min_length}, '', '*'))"
    entries = scratch.keep(word_counts).selectExpr(
        "*", f"explode(array_union(array(word), {stems_sql})) AS entry"
    )
    is_seed = F.col("entry").isin(*SEED_INSULTS)
    qualified = (
        entries.groupBy("entry")
        .agg(
            F.sum("toxic_uses").alias("toxic_uses"), F.sum("all_uses").alias("all_uses")
        )
        .filter(
            is_seed
            | F.expr(
                f"toxic_uses >= greatest({thresholds.min_support}, {thresholds.min_precision} * all_uses)"
            )
        )
    )
    entry_words = scratch.keep(
        skew_join(
            entries.select("word", "entry"), scratch.keep(qualified), ["entry"], "inner"
        )
    )
    postings = scratch.keep(
        skew_join(doc_words, entry_words, ["word"], "inner")
        .groupBy("entry", "toxic_uses", "doc_id")
        .agg(F.count("*").alias("words"))
        .groupBy("entry", "toxic_uses")
        .agg(F.collect_list(F.struct("doc_id", "words")).alias("holders"))
    )
    sorted_postings = postings.orderBy(is_seed.desc(), F.desc("toxic_uses"), "entry")
    for row in sorted_postings.select(
        "entry", "toxic_uses", "holders.doc_id", "holders.words"
    ).toLocalIterator():
        yield _Candidate(
            row.entry,
            row.toxic_uses,
            np.searchsorted(doc_ids, row.doc_id),
            np.array(row.words),
        )


def _select_by_greedy_cover(
    candidates: Iterable[_Candidate],
    is_toxic: np.ndarray,
    thresholds: EvidenceThresholds,
) -> Iterator[_Candidate]:
    """Yield the seeds, then repeatedly the entry with the highest support among uncovered toxic documents.

    This avoids learning a benign word from a passage that several toxic texts share: their insult has
    higher support and covers them first. An entry's support is bounded by its toxic count, so stronger
    entries are selected before weaker ones are read, and most candidates are dropped without being queued.
    """
    uncovered, heap = is_toxic.copy(), []

    def compute_support(candidate: _Candidate) -> int:
        indices = candidate.places
        word_counts = candidate.words.clip(max=_SUPPORT_PER_DOCUMENT)
        return (
            word_counts[uncovered[indices]].sum()
            - word_counts[~is_toxic[indices]].sum()
            if uncovered[indices].sum() > 1
            else 0
        )

    def enqueue(candidate: _Candidate) -> None:
        if (support := compute_support(candidate)) >= thresholds.min_support:
            heapq.heappush(heap, (-support, -len(candidate.entry), candidate))

    def pop_best(above: int) -> Iterator[_Candidate]:
        """Select lazily: support never increases, so a top entry whose recomputed support is unchanged is the best."""
        while heap and -heap[0][0] > above:
            neg_support, _, best = heapq.heappop(heap)
            if compute_support(best) == -neg_support:
                uncovered[best.places] = False
                yield best
            else:
                enqueue(best)

    for candidate in candidates:
        if candidate.entry in SEED_INSULTS:
            if is_toxic[candidate.places].mean() >= thresholds.min_precision:
                uncovered[candidate.places] = False
            yield candidate
        else:
            yield from pop_best(above=candidate.toxic_uses)
            enqueue(candidate)
    yield from pop_best(above=0)


def _fit_lexicon_weights(
    candidates: list[_Candidate], is_toxic: np.ndarray
) -> dict[str, float]:
    """Fit entry weights by logistic regression on match counts, using coordinate-wise Newton steps.

    A Gaussian prior keeps rare entries close to their seed weight, or to the mild weight if they are not seeds.
    """
    postings = {
        candidate.entry: (candidate.places, candidate.words) for candidate in candidates
    }
    priors = {entry: float(SEED_INSULTS.get(entry, _MILD)) for entry in postings}
    weights = dict(priors)
    log_odds = np.full(len(is_toxic), grammar.PRIOR_LOG_ODDS)
    for entry, (indices, word_counts) in postings.items():
        log_odds[indices] += weights[entry] * word_counts
    for _ in range(_FITTING_PASSES):
        for entry, (indices, word_counts) in postings.items():
            probs = (1 + np.tanh(log_odds[indices] / 2)) / 2
            gradient = (is_toxic[indices] - probs) @ word_counts + (
                priors[entry] - weights[entry]
            ) / _PRIOR_VARIANCE
            step = float(
                np.clip(
                    gradient
                    / (probs * (1 - probs) @ word_counts**2 + 1 / _PRIOR_VARIANCE),
                    -1,
                    1,
                )
            )
            weights[entry] += step
            log_odds[indices] += step * word_counts
    return weights


def _fit_clause_params(examples: DataFrame, lexicon: Lexicon) -> ToxicityModel:
    """Grid search the target weight and decay for the lowest log loss, favouring the defaults on weak evidence."""
    scorer = Scorer(ToxicityModel(lexicon))
    default_model = ToxicityModel()

    def extract_features(text: str) -> list[float]:
        clauses = scorer.clauses(text)
        return [
            sum(is_targeted for _, is_targeted in clauses),
            *(_log_odds(clauses, decay) for decay in _DECAY_GRID),
        ]

    features = examples.select(
        "toxic",
        map_texts(make_batch_function(extract_features), "text", "array<double>").alias(
            "evidence"
        ),
    )
    features = features.groupBy("toxic", "evidence").count().toArrow()
    signs = 2 * features["toxic"].to_numpy() - 1
    counts = features["count"].to_numpy()
    num_targeted, *log_odds_by_decay = (
        np.array(features["evidence"].to_pylist()).reshape(-1, len(_DECAY_GRID) + 1).T
    )
    losses = {
        (weight, decay): counts
        @ np.logaddexp(
            0,
            -signs * (log_odds + num_targeted * (weight - default_model.target_weight)),
        )
        + (weight - default_model.target_weight) ** 2 / 2
        for weight in _TARGET_WEIGHT_GRID.tolist()
        for decay, log_odds in zip(_DECAY_GRID, log_odds_by_decay)
    }
    return ToxicityModel(lexicon, *min(losses, key=losses.get))


def _log_odds(clauses: list[tuple[float, bool]], decay: float) -> float:
    untargeted = sorted(
        (weight for weight, is_targeted in clauses if not is_targeted), reverse=True
    )
    decayed_sum = sum(weight * decay**rank for rank, weight in enumerate(untargeted))
    return (
        grammar.PRIOR_LOG_ODDS
        + decayed_sum
        + sum(weight for weight, is_targeted in clauses if is_targeted)
    )


class Scorer:
    """Scores text with the clause grammar, using an Aho-Corasick prefilter to skip paragraphs that cannot match."""

    def __init__(self, model: ToxicityModel = ToxicityModel()):
        self._grammar = grammar.build_clause_grammar(model.target_weight)
        self._fading = model.fading
        self._entries = ahocorasick.Automaton()
        entry_to_symbol = dict.fromkeys(
            FUNCTION_WORDS[grammar.VIOLENCE].split(), grammar.VIOLENCE
        ) | dict(model.lexicon)
        for keyword in {entry.rstrip("*") for entry in entry_to_symbol}:
            self._entries.add_word(
                keyword,
                (
                    len(keyword),
                    entry_to_symbol.get(keyword),
                    entry_to_symbol.get(f"{keyword}*"),
                ),
            )
        self._entries.make_automaton()

    def _attacks(self, text: str) -> dict[int, Hashable]:
        """Map the start offset of each insult and violent verb to its symbol, using the longest match."""
        matches = {}
        for last_index, (length, word_symbol, stem_symbol) in self._entries.iter(text):
            start = last_index + 1 - length
            if not (start and _WORD.match(text, start - 1, start)):
                if symbol := (
                    stem_symbol
                    if _WORD.match(text, last_index + 1, last_index + 2)
                    else word_symbol or stem_symbol
                ):
                    matches[start] = symbol
        return matches

    def clauses(self, text: str) -> list[tuple[float, bool]]:
        """Return the weight of each matched clause and whether it targets a person."""
        text = text.lower().replace("’", "'")
        attacks, matched_clauses = self._attacks(text), []
        boundaries = (
            [0, *(match.end() for match in _PARAGRAPH_END.finditer(text)), len(text)]
            if attacks
            else []
        )
        for index in sorted({bisect(boundaries, offset) for offset in attacks}):
            tokens = _TOKEN.finditer(text, boundaries[index - 1], boundaries[index])
            symbols = [
                attacks.get(token.start())
                or _WORD_TO_SYMBOL.get(token[0], grammar.WORD)
                for token in tokens
            ]
            matched_clauses += self._grammar.clauses(symbols)
        return matched_clauses

    def score(self, text: str) -> tuple[float, int]:
        """Return the toxicity probability given all matched clauses, and the number of those clauses."""
        clauses = self.clauses(text)
        return 1 / (1 + math.exp(-_log_odds(clauses, self._fading))), len(clauses)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Add a ``score`` from 0 to 1 and a ``hostile_clauses`` count to each row. Only ``text`` is read.

    Texts with no hostile clause, including empty and null ones, get the prior score of about 0.02.
    """
    scored = map_texts(
        make_batch_function(Scorer(model).score),
        "text",
        "struct<score: double, clauses: int>",
    )
    return unpack_row(
        pack_row(docs, scored.alias("scored")),
        score="scored.score",
        hostile_clauses="scored.clauses",
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel = ToxicityModel(),
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    return unpack_row(
        score_toxicity(pack_row(docs, "text"), model).filter(F.col("score") < threshold)
    )
