"""Build a tokenisation lattice for a batch of words with a suffix array, and decode a path."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import cache
from itertools import islice

import numpy as np
import pyarrow as pa

from linkmail.llm.arrays import flatten_bytes, concat_ranges, is_char_start

NO_PIECE = -1
# Too few segments need more steps than this for vectorization to be worth its overhead.
MAX_VECTORIZED_STEPS = 512


class PieceIndex:
    """Vocabulary pieces stored as sorted keys for binary search."""

    def __init__(self, ids_by_text: Mapping[str, int]):
        texts, ids = zip(
            *sorted((text.encode(), piece_id) for text, piece_id in ids_by_text.items())
        )
        self.ids = np.array(ids, np.int32)
        self.lengths = np.array(list(map(len, texts)), np.int32)
        self.depth = int(self.lengths.max()) + 1
        # UTF-8 never contains 0xFF, so all suffixes starting with a piece lie between these bounds.
        self.lower = np.array(texts, f"S{self.depth}")
        self.upper = np.array([text + b"\xff" for text in texts], f"S{self.depth}")

    def occurrences(
        self, data: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and piece id of every vocabulary match in UTF-8 text."""
        positions = np.flatnonzero(is_char_start(data)).astype(np.int32)
        padded = np.pad(data, (0, self.depth))
        suffixes = np.ndarray(len(data), self.lower.dtype, padded, strides=(1,))[
            positions
        ]
        order = np.argsort(suffixes)
        suffix_array = positions[order]
        suffixes = suffixes[order]

        first_match = np.searchsorted(suffixes, self.lower)
        counts = np.searchsorted(suffixes, self.upper) - first_match
        starts = suffix_array[concat_ranges(first_match, counts)]
        return (
            starts,
            starts + np.repeat(self.lengths, counts),
            np.repeat(self.ids, counts),
        )


@dataclass(frozen=True)
class Lattice:
    """A graph over byte positions with one edge per occurrence of a piece inside a word.

    A *cut* is a position that no edge spans. Every path passes through all cuts, so the segments
    between them are independent. Edges are sorted by depth (the end offset within their segment),
    so one vectorized step relaxes the edges of the same depth across all segments.
    """

    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray
    is_cut: np.ndarray
    step_offsets: np.ndarray

    @classmethod
    def of(cls, words: pa.StringArray, index: PieceIndex) -> Lattice:
        data, offsets = flatten_bytes(words)
        start, end, piece = index.occurrences(data)
        within_word = (
            end <= np.repeat(offsets[1:].astype(np.int32), np.diff(offsets))[start]
        )
        start = start[within_word]
        end = end[within_word]
        piece = piece[within_word]

        num_nodes = len(data) + 1
        coverage_delta = np.bincount(start + 1, minlength=num_nodes) - np.bincount(
            end, minlength=num_nodes
        )
        is_cut = np.cumsum(coverage_delta) == 0
        last_cut = np.maximum.accumulate(is_cut * np.arange(num_nodes, dtype=np.int32))
        depth = end - last_cut[start]
        order = np.argsort(
            depth.astype(np.min_scalar_type(depth.max(initial=0))), kind="stable"
        )
        step_offsets = np.unique(np.cumsum(np.bincount(depth)))
        return cls(start[order], end[order], piece[order], is_cut, step_offsets)

    def highest_scoring_path(self, scores: np.ndarray) -> np.ndarray:
        """Return the Viterbi path (highest total score); ties go to the longer last piece."""
        best_score = np.full(len(self.is_cut), -np.inf)
        best_start = np.arange(len(self.is_cut), dtype=np.int32)
        backpointers = np.full(len(self.is_cut), -1)
        for edges, start, end, piece in self._steps():
            path_score = (
                np.where(self.is_cut[start], 0, best_score[start]) + scores[piece]
            )
            np.maximum.at(best_score, end, path_score)
            is_best = path_score == best_score[end]
            np.minimum.at(best_start, end[is_best], start[is_best])
            is_best &= start == best_start[end]
            backpointers[end[is_best]] = edges[is_best]
        return self._trace(backpointers)

    def agreeing_path(
        self, may_follow: Callable[[np.ndarray, np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Return the path whose adjacent pieces all satisfy ``may_follow``. It must be unique."""
        backpointers = np.full(len(self.is_cut), -1)
        for edges, start, end, piece in islice(self._steps(), MAX_VECTORIZED_STEPS):
            is_valid = self.is_cut[start]
            interior = np.flatnonzero(~is_valid)
            is_valid[interior] = may_follow(
                self.piece[backpointers[start[interior]]], piece[interior]
            )
            backpointers[end[is_valid]] = edges[is_valid]

        cached_may_follow = cache(
            lambda left, right: may_follow(np.array([left]), np.array([right]))[0]
        )
        start, end, piece, backpointer_view = map(
            memoryview, (self.start, self.end, self.piece, backpointers)
        )
        for edge in range(
            self.step_offsets[: MAX_VECTORIZED_STEPS + 1].max(initial=0), len(piece)
        ):
            if cached_may_follow(piece[backpointer_view[start[edge]]], piece[edge]):
                backpointer_view[end[edge]] = edge
        return self._trace(backpointers)

    def uncovered(self) -> np.ndarray:
        """Return the positions of the bytes not covered by any piece."""
        has_edge = np.bincount(self.start, minlength=len(self.is_cut)) > 0
        return np.flatnonzero((self.is_cut & ~has_edge)[:-1])

    def _steps(self) -> Iterator[tuple[np.ndarray, ...]]:
        for first, stop in zip(
            self.step_offsets[:-1].tolist(), self.step_offsets[1:].tolist()
        ):
            step = slice(first, stop)
            yield np.arange(first, stop), self.start[step], self.end[step], self.piece[
                step
            ]

    def _trace(self, backpointers: np.ndarray) -> np.ndarray:
        """Backtrack and return the id of the piece starting at each byte, or ``NO_PIECE``."""
        path = np.full(len(self.is_cut) - 1, NO_PIECE, np.int32)
        edges = backpointers[self.is_cut & (backpointers >= 0)]
        while len(edges):
            start = self.start[edges]
            path[start] = self.piece[edges]
            edges = backpointers[start[~self.is_cut[start]]]
            edges = edges[edges >= 0]
        return path
