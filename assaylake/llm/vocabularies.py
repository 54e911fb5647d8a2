"""Published tokenizers behind one interface: texts to ids, and ids to the bytes that they stand for.

A file is read where the job starts and travels with the tasks, so executors need no copy of it.
"""

import json
import os
import re
from abc import ABC, abstractmethod
from functools import cached_property
from pathlib import Path

import pyarrow as pa
import sentencepiece
import tokenizers

# The bytes that a byte-level vocabulary writes as themselves. It writes the others, in order, from U+0100 on.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_SPACE_MARK = "▁"

# The bytes with which white space starts in UTF-8, Unicode's included.
WHITESPACE_LEAD_BYTES = bytes([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_SPACE_BEFORE_WORD = re.compile(rb"[^ ] (?![%b])" % re.escape(WHITESPACE_LEAD_BYTES))


class Vocabulary(ABC):
    def __init__(self, path: str | Path):
        self._content = Path(path).read_bytes()

    def __getstate__(self) -> dict:
        return {"_content": self._content}

    @abstractmethod
    def encode(self, texts: list[str]) -> list[list[int]]:
        """The ids of a space followed by each text. The strings of special tokens are plain text."""

    @property
    @abstractmethod
    def token_bytes(self) -> pa.Array:
        """What each id stands for."""

    @property
    def splits_at_spaces(self) -> bool:
        """Whether a single space between two words always starts a token, so that words can be encoded apart."""
        return not any(map(_SPACE_BEFORE_WORD.search, self.token_bytes.to_pylist()))


class ByteLevelVocabulary(Vocabulary):
    """A byte-level BPE in the JSON format of the ``tokenizers`` library."""

    @cached_property
    def _tokenizer(self) -> tokenizers.Tokenizer:
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_buffer(self._content)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: list[str]) -> list[list[int]]:
        encoded = self._tokenizer.encode_batch_fast(
            [" " + text for text in texts], add_special_tokens=False
        )
        return [encoding.ids for encoding in encoded]

    @cached_property
    def token_bytes(self) -> pa.Array:
        hidden = (byte for byte in range(256) if byte not in _PRINTABLE)
        shown_as = dict(enumerate(hidden, start=0x100))
        entries = {
            number: entry for entry, number in self._tokenizer.get_vocab().items()
        }
        spelled = (
            entries.get(number, "").translate(shown_as)
            for number in range(max(entries) + 1)
        )
        return pa.array(
            [entry.encode("latin-1", "replace") for entry in spelled], pa.large_binary()
        )

    @cached_property
    def splits_at_spaces(self) -> bool:
        settings = json.loads(self._content)
        splitter = settings["pre_tokenizer"] or {}
        is_standard = splitter.get("type") == "ByteLevel" and splitter.get(
            "use_regex", True
        )
        return is_standard and not settings["normalizer"] and super().splits_at_spaces


class PieceVocabulary(Vocabulary):
    """A SentencePiece model, which puts the space before a text itself."""

    @cached_property
    def _model(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self._content)

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self._model.encode(texts, num_threads=1)

    @cached_property
    def token_bytes(self) -> pa.Array:
        def decode(number: int) -> bytes:
            piece = self._model.id_to_piece(number)
            if self._model.is_byte(number):
                return bytes.fromhex(piece[3:5])
            return piece.replace(_SPACE_MARK, " ").encode()

        return pa.array(map(decode, range(self._model.vocab_size())), pa.large_binary())


def load_vocabulary(name: str, folder: str | None = None) -> Vocabulary:
    """A ``.json`` or ``.model`` file in a local folder, by default the one that ``TOKENIZER_DIR`` names."""
    kinds = {".json": ByteLevelVocabulary, ".model": PieceVocabulary}
    path = Path(name)
    if path.suffix not in kinds:
        raise ValueError(f"a vocabulary is a {' or '.join(kinds)} file, not {name}")
    return kinds[path.suffix](
        path
        if path.is_absolute()
        else Path(folder or os.environ["TOKENIZER_DIR"], path)
    )
