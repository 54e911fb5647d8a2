"""Encode texts word by word, producing the same token ids as encoding each text whole.

Tokenization dominates alignment time, so only the distinct words of a batch that miss the task's
cache are tokenized, and many of them are concatenated into each input string.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from assaylake.llm import ragged
from assaylake.llm.batches import iter_byte_slices
from assaylake.llm.vocabularies import WHITESPACE_LEAD_BYTES, Vocabulary

# Per-task limit on the total bytes of cached words. With their token ids, memory use is about six times this.
MAX_CACHE_BYTES = 3 << 20

_WORDS_PER_LINE = 32
_BYTES_PER_CALL = 1 << 17
_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_IS_SPACE_LEAD_BYTE = np.isin(np.arange(256), list(WHITESPACE_LEAD_BYTES))


def split_words(
    texts: list[bytes], at_spaces: bool
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Prepend a space to each non-empty text and, if ``at_spaces``, split it before single spaces.

    Returns the dictionary-encoded words and each text's offset into them.
    """
    content = np.frombuffer(b"".join(b" " + text for text in texts if text), np.uint8)
    text_starts = ragged.lengths_to_offsets([len(text) + bool(text) for text in texts])
    is_boundary = (
        _word_start_mask(content) if at_spaces else np.zeros(len(content) + 1, bool)
    )
    is_boundary[text_starts] = True
    offsets = np.flatnonzero(is_boundary)
    return _pieces(content, offsets).dictionary_encode(), np.searchsorted(
        offsets, text_starts
    )


def _word_start_mask(content: np.ndarray) -> np.ndarray:
    """Return a mask over all byte offsets, including the end, that marks single spaces between words."""
    mask = np.zeros(len(content) + 1, bool)
    space_offsets = np.flatnonzero(content[1:-1] == ord(" ")) + 1
    mask[
        space_offsets[
            (content[space_offsets - 1] != ord(" "))
            & ~_IS_SPACE_LEAD_BYTE[content[space_offsets + 1]]
        ]
    ] = True
    return mask


def _pieces(content: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(content)],
    )


def _byte_lengths(values: pa.Array) -> np.ndarray:
    return pc.binary_length(values).to_numpy()


def _interleave(is_first: np.ndarray, first: pa.Array, second: pa.Array) -> pa.Array:
    """Merge two arrays, taking the next value from ``first`` where ``is_first`` is true, else from ``second``."""
    indices = (
        np.where(is_first, np.cumsum(is_first), len(first) + np.cumsum(~is_first)) - 1
    )
    return pa.concat_arrays([first, second]).take(indices)


def encode_each(words: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Return the token ids of each space-prefixed word, or null where they do not round-trip to the same bytes."""
    batches = (
        [word[1:].decode(errors="replace") for word in batch]
        for batch in iter_byte_slices(words, _BYTES_PER_CALL)
    )
    ids = pa.chunked_array(
        [
            pa.array(vocabulary.encode(batch), _TOKEN_IDS_TYPE)
            for batch in batches
            if batch
        ],
        _TOKEN_IDS_TYPE,
    ).combine_chunks()
    decoded_tokens = pa.ListArray.from_arrays(
        ids.offsets, vocabulary.token_bytes.take(ids.values)
    )
    is_mismatch = pc.not_equal(
        pc.binary_join(decoded_tokens, pa.scalar(b"", pa.large_binary())), words
    )
    return pa.ListArray.from_arrays(ids.offsets, ids.values, mask=is_mismatch)


def encode_in_lines(words: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Like ``encode_each``, but tokenize a line of words at a time. The vocabulary must split at spaces.

    A line's token ids are assigned to its words by byte offset. Only lines that fail to round-trip
    are re-encoded word by word.
    """
    lengths = _byte_lengths(words)
    joined = pc.binary_join(
        ragged.to_list_array(words, np.array([0, len(words)])),
        pa.scalar(b"", pa.large_binary()),
    )
    content = np.frombuffer(joined[0].as_py(), np.uint8)
    word_starts = ragged.lengths_to_offsets(lengths)
    is_line_start = ~_word_start_mask(content)[word_starts]
    is_line_start[::_WORDS_PER_LINE] = True
    ids_by_line = encode_each(_pieces(content, word_starts[is_line_start]), vocabulary)
    is_encoded = np.repeat(
        ids_by_line.is_valid().to_numpy(False), np.diff(np.flatnonzero(is_line_start))
    )
    ids = ids_by_line.flatten().to_numpy()
    token_starts = ragged.lengths_to_offsets(_byte_lengths(vocabulary.token_bytes)[ids])
    ids_by_word = ragged.to_list_array(
        ids,
        np.searchsorted(token_starts, ragged.lengths_to_offsets(lengths[is_encoded])),
    )
    return _interleave(
        is_encoded, ids_by_word, encode_each(words.filter(~is_encoded), vocabulary)
    )


class WordEncoder:
    """Encodes batches of distinct words with two vocabularies, keeping the results in an LRU cache."""

    def __init__(
        self,
        a: Vocabulary,
        b: Vocabulary,
        at_spaces: bool,
        max_cache_bytes: int = MAX_CACHE_BYTES,
    ):
        self.a = a
        self.b = b
        self.at_spaces = at_spaces
        self._remembered_bytes = max_cache_bytes
        self._known = pa.array(
            [],
            pa.struct(
                {"word": pa.large_binary(), "a": _TOKEN_IDS_TYPE, "b": _TOKEN_IDS_TYPE}
            ),
        )

    def encode(self, words: pa.Array) -> tuple[pa.ListArray, pa.ListArray]:
        """Return the ``encode_each`` result for each of the two vocabularies."""
        batch_indices = pc.index_in(self._known.field("word"), words)
        cache_indices = np.full(len(words), -1)
        cache_indices[batch_indices.drop_null().to_numpy()] = np.flatnonzero(
            batch_indices.is_valid().to_numpy(False)
        )
        is_cached = cache_indices >= 0
        encode = encode_in_lines if self.at_spaces else encode_each
        misses = words.filter(~is_cached)
        encoded = pa.StructArray.from_arrays(
            [misses, encode(misses, self.a), encode(misses, self.b)],
            type=self._known.type,
        )
        batch = _interleave(
            is_cached, self._known.take(cache_indices[is_cached]), encoded
        )
        lru_entries = pa.concat_arrays(
            [batch, self._known.filter(batch_indices.is_null())]
        )
        self._known = lru_entries.filter(
            np.cumsum(_byte_lengths(lru_entries.field("word")))
            <= self._remembered_bytes
        )
        return batch.field("a"), batch.field("b")
