"""Split texts into dictionary-encoded words, so each distinct word is processed only once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linkmail.functions.text import UNICODE_SPACES
from linkmail.llm.arrays import (
    flatten_bytes,
    to_list_array,
    iter_slices_by_size,
    to_string_array,
)

ASCII_SPACES = b" \t\n\v\f\r"
CACHE_BYTES = 48 * 2**20
NEW_WORD_BYTES = 2**18

# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_MULTIBYTE_SPACE_BYTES = sorted(
    {space.encode()[-2] for space in UNICODE_SPACES if not space.isascii()}
)


def is_ascii_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def word_end_mask(data: np.ndarray, spaces: bytes = ASCII_SPACES) -> np.ndarray:
    """Return a mask of the ``spaces`` bytes that follow a character known not to be whitespace."""
    is_word_end = np.zeros(len(data) + 1, bool)
    for space in spaces:
        is_word_end[1:-1] |= data[1:] == space
    is_word_end[1:] &= data > 0x20
    ends_after_multibyte = np.flatnonzero(is_word_end[1:] & (data >= 0x80)) + 1
    is_word_end[
        ends_after_multibyte[
            np.isin(data[ends_after_multibyte - 2], _MULTIBYTE_SPACE_BYTES)
        ]
    ] = False
    return is_word_end


def find_punctuation_after_letters(data: np.ndarray, punctuation: bytes) -> np.ndarray:
    """Return the positions where a ``punctuation`` byte follows an ASCII letter."""
    prev_positions = np.flatnonzero(
        np.logical_or.reduce([data[1:] == mark for mark in punctuation])
    )
    lowercased = data[prev_positions] | 0x20
    return prev_positions[(lowercased >= ord("a")) & (lowercased <= ord("z"))] + 1


@dataclass(frozen=True)
class Words:
    """Texts as sequences of words. Words keep their leading whitespace, so the split is lossless."""

    distinct: pa.StringArray
    numbers: np.ndarray  # index of each occurrence in ``distinct``
    byte_offsets: np.ndarray  # offset of each occurrence in the concatenated texts
    text_offsets: np.ndarray  # offset of each text in the sequence of occurrences

    @classmethod
    def of(
        cls, texts: pa.Array, spaces: bytes = ASCII_SPACES, punctuation: bytes = b""
    ) -> Words:
        """Split texts at ``spaces``, and between an ASCII letter and following ``punctuation``."""
        data, offsets = flatten_bytes(texts)
        boundaries = word_end_mask(data, spaces)
        boundaries[find_punctuation_after_letters(data, punctuation)] = True
        boundaries[offsets] = True
        boundaries = np.flatnonzero(boundaries)
        encoded = to_string_array(data, boundaries).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            boundaries,
            np.searchsorted(boundaries, offsets),
        )


class WordCache:
    """Cache of token ids per word, for tokenizers whose tokens never span two words.

    The cache is cleared when it exceeds ``CACHE_BYTES``.
    """

    def __init__(self, spaces: bytes, punctuation: bytes = b""):
        self._spaces, self._marks = spaces, punctuation
        self._clear()

    def encode(
        self, texts: pa.Array, encode_words: Callable[[pa.StringArray], pa.ListArray]
    ) -> pa.ListArray:
        """Return the token ids of each text, calling ``encode_words`` only for cache misses."""
        if self._words.nbytes + self._ids.nbytes > CACHE_BYTES:
            self._clear()
        words = Words.of(texts, self._spaces, self._marks)
        matches = pc.index_in(self._words, words.distinct)
        cache_indices = np.full(len(words.distinct), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()

        is_new = cache_indices < 0
        new_words = words.distinct.filter(is_new)
        cache_indices[is_new] = len(self._words) + np.arange(len(new_words))
        new_ids = [
            encode_words(new_words[word_slice])
            for word_slice in iter_slices_by_size(new_words, NEW_WORD_BYTES)
        ]
        self._ids = pa.concat_arrays([self._ids, *new_ids])
        self._words = pa.concat_arrays([self._words, new_words])

        ids_per_word = self._ids.take(cache_indices).take(words.numbers)
        return to_list_array(
            ids_per_word.values, ids_per_word.offsets.to_numpy()[words.text_offsets]
        )

    def _clear(self) -> None:
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))
