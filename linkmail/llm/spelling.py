"""Character-level features for language identification: Unicode scripts and hashed n-grams."""

from __future__ import annotations

import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linkmail.llm.arrays import (
    flatten_bytes,
    counts_to_offsets,
    offsets_to_parent_indices,
)

# The main Unicode blocks of each script. Letters outside these blocks fall back to "other".
SCRIPT_RANGES = {
    "other": [(0x0000, sys.maxunicode)],
    "latin": [(0x0041, 0x02AF), (0x1E00, 0x1EFF), (0xFB00, 0xFB06), (0xFF21, 0xFF5A)],
    "greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x0400, 0x052F)],
    "armenian": [(0x0530, 0x058F)],
    "hebrew": [(0x0590, 0x05FF)],
    "arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "devanagari": [(0x0900, 0x097F)],
    "bengali": [(0x0980, 0x09FF)],
    "tamil": [(0x0B80, 0x0BFF)],
    "thai": [(0x0E00, 0x0E7F)],
    "georgian": [(0x10A0, 0x10FF)],
    "hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "ethiopic": [(0x1200, 0x139F)],
    "kana": [(0x3040, 0x30FF)],
    "han": [(0x3400, 0x9FFF), (0x20000, 0x323AF)],
}
# Script ids start at 1; 0 is reserved for non-letters.
NUM_SCRIPTS = len(SCRIPT_RANGES) + 1
FEATURE_BITS = 18
MAX_NGRAM_ORDER = 4

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class CharSequence:
    """Words as a flat array of lowercase code points, with a zero after each run of letters."""

    letters: np.ndarray
    word: np.ndarray  # word index of each position
    n_words: int

    @classmethod
    def of(cls, words: pa.StringArray) -> CharSequence:
        padded_words = pc.binary_join_element_wise(pc.utf8_lower(words), "", " ")
        text = flatten_bytes(padded_words)[0].tobytes().decode()
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        is_letter = _build_script_table()[code_points] > 0
        keep_mask = is_letter | np.roll(is_letter, 1)
        word_indices = offsets_to_parent_indices(
            counts_to_offsets(pc.utf8_length(padded_words).to_numpy())
        )
        return cls(
            (code_points * is_letter)[keep_mask], word_indices[keep_mask], len(words)
        )

    def letters_by_script(self) -> np.ndarray:
        """Return letter counts as a matrix with one row per word and one column per script."""
        flat_indices = self.word * NUM_SCRIPTS + _build_script_table()[self.letters]
        counts = np.bincount(
            flat_indices[self.letters > 0], minlength=self.n_words * NUM_SCRIPTS
        )
        return counts.reshape(self.n_words, NUM_SCRIPTS).astype(np.float32)

    def ngrams(self) -> list[np.ndarray]:
        """Return the hashed n-gram feature at each position, as one array per order from 1 to 4.

        The feature is 0 where the n-gram would span two words.
        """
        chars = self.letters
        prev_chars = np.roll(chars, 1)
        next_chars = np.roll(chars, -1)
        next2_chars = np.roll(chars, -2)
        unigrams = _extend_hash(np.uint32(1), chars)
        bigrams = _extend_hash(_extend_hash(np.uint32(2), prev_chars), chars)
        trigrams = _extend_hash(bigrams, next_chars)
        fourgrams = _extend_hash(trigrams, next2_chars)
        is_letter = chars > 0
        valid_masks = [is_letter, True, is_letter, is_letter & (next_chars > 0)]
        shift = np.uint32(32 - FEATURE_BITS)
        return [
            (hashes >> shift) * mask
            for hashes, mask in zip(
                (unigrams, bigrams, trigrams, fourgrams), valid_masks
            )
        ]


def _extend_hash(hashes: np.ndarray, code_points: np.ndarray) -> np.ndarray:
    mixed = (hashes ^ (code_points << np.uint32(8))) * _HASH_MULTIPLIER
    return (mixed ^ (mixed >> np.uint32(15))) * _HASH_MULTIPLIER


@cache
def _build_script_table() -> np.ndarray:
    table = np.zeros(sys.maxunicode + 1, np.uint8)
    for script_id, ranges in enumerate(SCRIPT_RANGES.values(), start=1):
        for first, last in ranges:
            table[first : last + 1] = script_id
    return table * np.char.isalpha(np.arange(len(table), dtype="<u4").view("<U1"))
