"""Detect and redact personal data (PII) in text.

Regular expressions match PII with a fixed format. A conditional random field (CRF) over word shapes
tags PII that is only recognisable by shape and context, such as names, street addresses and dates
of birth.
"""

import re
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.llm import crf
from assaylake.llm.batches import map_texts
from assaylake.llm.spans import SPANS_SCHEMA, Span, in_order, mask_spans

REGEX_PII_KINDS = ("email", "ip", "card", "phone")
# _EMAIL and _IP consume the leading characters even if the rest does not match. This gives the same
# matches as the naive patterns, without rescanning a long prefix from each of its characters.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
_IP = re.compile(r"[0-9]+(\.[0-9]+\.[0-9]+\.[0-9]+)?")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")

# Tokens are split on whitespace. Lines that may contain key-value pairs are also split after a colon or
# equals sign that follows a word or quote, after an ampersand, and after a comma that follows a quote.
_PLAIN_TOKEN = re.compile(r"\S+")
_KEY_VALUE_TOKEN = re.compile(
    r"""\S(?:[^\s:=&,]++|(?<![^\W\d]|["'])[:=]|(?<!["']),)*+[:=&,]?"""
)
_OPENING = "\"'“‘«<[{"
_CLOSING = "\"'”’»>]}.,;:=&!?"
_WORD_CACHE_SIZE = 400_000


def _passes_luhn(digits: list[str]) -> bool:
    doubled = (2 * int(digit) for digit in digits[-2::-2])
    return (
        sum(map(int, digits[::-2])) + sum(value - 9 * (value > 9) for value in doubled)
    ) % 10 == 0


def _is_octet(part: str) -> bool:
    return len(digits := part.lstrip("0")) <= 3 and int(digits or 0) <= 255


def find_pattern_spans(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping regex matches of each PII kind that pass its validation."""
    if "@" in text:
        yield from (
            ("email", *match.span()) for match in _EMAIL.finditer(text) if match[1]
        )
    if first_digit := _DIGIT.search(text):
        for match in _IP.finditer(text, first_digit.start()):
            if match[1] and all(map(_is_octet, match[0].split("."))):
                yield "ip", *match.span()
        for match in _CARD.finditer(text, first_digit.start()):
            if 12 <= len(digits := _DIGIT.findall(match[0])) <= 19 and _passes_luhn(
                digits
            ):
                yield "card", *match.span()
        yield from (
            ("phone", *m.span())
            for m in _PHONE.finditer(text)
            if 9 <= len(_DIGIT.findall(m[0])) <= 15
        )


def word_shape(word: str) -> str:
    """Return the word shape, e.g. ``Xx`` for a capitalised word or ``(999)`` for an area code.

    Consecutive digits are capped at 12; any other repeated character class collapses to one character.
    """
    if word.isalpha() and word.islower():
        return "x"
    char_classes = (
        "9" if c.isdigit() else "X" if c.isupper() else "x" if c.isalpha() else c
        for c in word
    )
    run_lengths = (
        (char_class, len(list(run))) for char_class, run in groupby(char_classes)
    )
    return "".join(
        char_class * (min(length, 12) if char_class == "9" else 1)
        for char_class, length in run_lengths
    )


def _select_token_pattern(line: str) -> re.Pattern:
    return _KEY_VALUE_TOKEN if ":" in line or "=" in line else _PLAIN_TOKEN


def _extract_token_features(token: str) -> tuple[str, str, str]:
    """Return a token's features: word shape, first trailing punctuation mark and lowercased word (the cue)."""
    word = token.rstrip(_CLOSING)
    trailing_punct = token[len(word) : len(word) + 1]
    word = word.lstrip(_OPENING)
    return (
        f"shape {word_shape(word)}",
        f"ending {trailing_punct.replace('=', ':')}",
        f"cue {word.lower()}",
    )


def _iter_tokens(text: str) -> Iterator[re.Match]:
    for line in re.finditer(".+", text):
        yield from _select_token_pattern(line[0]).finditer(text, *line.span())


class _TokenFeatureIndex(dict):
    """Cached mapping from token to ID. Tokens with the same features share an ID, and 0 is reserved for padding."""

    def __init__(self, vocabulary: dict[str, int]):
        self._vocabulary = vocabulary
        self._numbers = {(3, 3, 3): 0}

    def __missing__(self, token: str) -> int:
        if len(self) >= _WORD_CACHE_SIZE:
            self.clear()
        feature_ids = tuple(
            map(self._vocabulary.get, _extract_token_features(token), (0, 1, 2))
        )
        token_id = self[token] = self._numbers.setdefault(
            feature_ids, len(self._numbers)
        )
        return token_id

    def chains(self, lines: Sequence[str]) -> crf.TokenSequences:
        padding = [0] * crf.PADDING
        get_token_id = self.__getitem__
        token_ids, ends = list(padding), [crf.PADDING]
        for line in lines:
            pattern = _select_token_pattern(line)
            token_ids += map(
                get_token_id,
                line.split() if pattern is _PLAIN_TOKEN else pattern.findall(line),
            )
            token_ids += padding
            ends.append(len(token_ids))
        offsets = np.array(ends)
        return crf.TokenSequences(
            np.array(list(self._numbers)),
            np.array(token_ids),
            offsets[:-1],
            np.diff(offsets) - crf.PADDING,
        )


class Tagger:
    """CRF tagger that labels each token in a line with a PII kind or as non-PII.

    PII is far rarer in a real corpus than in the training examples. To compensate, ``non_pii_bias``
    is added to every token's score for the non-PII label.
    """

    def __init__(
        self, examples: Sequence[tuple[str, Sequence[Span]]], non_pii_bias: float = 0.75
    ):
        self.kinds = sorted({kind for _, spans in examples for kind, _, _ in spans})
        # Drop rare words, which the model would memorise as PII values instead of learning as context cues.
        feature_counts = Counter(
            name
            for text, _ in examples
            for token in _iter_tokens(text)
            for name in _extract_token_features(token[0])
        )
        frequent_features = sorted(
            name
            for name, count in feature_counts.items()
            if count >= (8 if name.startswith("cue") else 2)
        )
        # IDs 0 to 2 are reserved for an unknown shape, ending and cue, and 3 for padding.
        self._vocabulary = {
            name: feature_id for feature_id, name in enumerate(frequent_features, 4)
        }
        self._token_kinds = None
        lines = [line for text, _ in examples for line in text.split("\n")]
        sequences = _TokenFeatureIndex(self._vocabulary).chains(lines)
        labels = np.zeros(len(sequences.kinds), np.int64)
        labels[sequences.kinds > 0] = [
            self._state_of(token, spans)
            for text, spans in examples
            for token in _iter_tokens(text)
        ]
        self._model = crf.train(
            sequences, labels, len(self.kinds) + 1, len(self._vocabulary) + 4
        )
        self._model.weights[crf.WINDOW_OFFSETS.index(0), :, 0] += non_pii_bias / len(
            sequences.attributes[0]
        )

    def _state_of(self, token: re.Match, spans: Sequence[Span]) -> int:
        overlapping_kinds = (
            kind
            for kind, start, end in spans
            if start < token.end() and token.start() < end
        )
        return next((self.kinds.index(kind) + 1 for kind in overlapping_kinds), 0)

    def tag(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the CRF spans for each text. All lines are decoded in one batch, regardless of length."""
        if self._token_kinds is None:
            self._token_kinds = _TokenFeatureIndex(self._vocabulary)
        lines = "\n".join(texts).split("\n")
        sequences = self._token_kinds.chains(lines)
        states = self._model.decode(sequences)
        spans_by_text = [[] for _ in texts]
        line_offsets = np.cumsum([0, *(len(line) + 1 for line in lines)])
        text_offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
        for line_idx in np.unique(
            np.searchsorted(sequences.starts, np.flatnonzero(states), "right") - 1
        ):
            text_idx = (
                np.searchsorted(text_offsets, line_offsets[line_idx], "right") - 1
            )
            offset = int(line_offsets[line_idx] - text_offsets[text_idx])
            labelled_tokens = zip(
                _iter_tokens(lines[line_idx]), states[sequences.starts[line_idx] :]
            )
            for state, group in groupby(labelled_tokens, key=lambda pair: pair[1]):
                if state:
                    tokens = [token for token, _ in group]
                    start = tokens[0].end() - len(tokens[0][0].lstrip(_OPENING))
                    end = tokens[-1].start() + len(tokens[-1][0].rstrip(_CLOSING))
                    spans_by_text[text_idx] += (
                        [(self.kinds[state - 1], offset + start, offset + end)]
                        if start < end
                        else []
                    )
        return spans_by_text

    def find(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return each text's regex spans, plus any CRF spans that they do not fully cover."""
        spans_by_text = []
        for text, crf_spans in zip(texts, self.tag(texts)):
            regex_spans = list(find_pattern_spans(text))
            if regex_spans and crf_spans:
                is_covered = np.zeros(len(text), bool)
                for _, start, end in regex_spans:
                    is_covered[start:end] = True
                crf_spans = [
                    span
                    for span in crf_spans
                    if not is_covered[span[1] : span[2]].all()
                ]
            spans_by_text.append(
                in_order(regex_spans + crf_spans, [*REGEX_PII_KINDS, *self.kinds])
            )
        return spans_by_text


def train_tagger(labelled_df: DataFrame, max_examples: int = 5_000) -> Tagger:
    """Train a tagger on a sample of up to ``max_examples`` short passages with ``text`` and ``spans`` columns.

    Null texts are skipped and null spans are treated as empty. A tagger trained on no examples tags nothing.
    """
    valid_df = labelled_df.filter("text IS NOT NULL").select(
        "text", F.array_compact("spans").alias("spans")
    )
    sampled_rows = (
        valid_df.orderBy(F.xxhash64("text"), "spans").limit(max_examples).collect()
    )
    return Tagger(
        [
            (text, [tuple(span) for span in spans or [] if None not in span])
            for text, spans in sampled_rows
        ]
    )


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add a ``personal_data`` column of spans, sorted by start and then by kind, with regex kinds first.

    The regexes match ``email``, ``ip`` (octets up to 255), ``card`` (12 to 19 digits that pass the
    Luhn check) and ``phone`` (a plus sign and 9 to 15 digits). The CRF only adds spans to these.
    """
    return docs.withColumn(
        "personal_data", map_texts(tagger.find, "text", SPANS_SCHEMA)
    )


def redact_personal_data(
    docs: DataFrame,
    tagger: Tagger,
    also_find: Callable[[str], list[Span]] = lambda text: [],
) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``. Nulls are preserved.

    Spans from ``also_find`` are masked in the same pass, so one detector's masking cannot break the other's matches.
    """

    def redact_batch(texts: list[str]) -> list[str]:
        texts_with_spans = zip(texts, tagger.find(texts))
        return [
            mask_spans(text, sorted(spans + also_find(text), key=itemgetter(1)))
            for text, spans in texts_with_spans
        ]

    return docs.withColumn(
        "text",
        F.when(F.col("text").isNotNull(), map_texts(redact_batch, "text", "string")),
    )
