"""Determine which pieces of a BPE vocabulary can be adjacent in an encoding.

BPE doesn't maximise a sum of scores, so the highest-scoring lattice path need not match its output.
However, a sequence of pieces is the BPE encoding of its text if and only if every adjacent pair,
encoded in isolation, yields the same two pieces (Berglund and van der Merwe, "Formalizing BPE
tokenization", NCMA 2023). This constraint only involves adjacent edges, so it can be enforced
during edge relaxation.
"""

from collections.abc import Mapping
from functools import cached_property

import numpy as np

NO_MERGE_PRIORITY = np.float32(np.inf)
MEMO_BITS = 21


class MergeOrder:
    """Each piece's merge history: the merge priority and the first and last part at every step."""

    def __init__(self, ids_by_text: Mapping[str, int], scores: np.ndarray):
        self._size = len(scores)
        priorities = {
            text: -float(scores[piece_id]) for text, piece_id in ids_by_text.items()
        }
        shape = (len(scores), max(map(len, ids_by_text)))
        self._next_merge = np.full(shape, NO_MERGE_PRIORITY)
        self._first_part = np.zeros(shape, np.int32)
        self._last_part = np.zeros(shape, np.int32)
        self.reachable: dict[str, int] = {}
        merges = {self._size**2: NO_MERGE_PRIORITY}
        for text, piece_id in ids_by_text.items():
            for split in range(1, len(text)):
                if text[:split] in priorities and text[split:] in priorities:
                    pair_key = (
                        ids_by_text[text[:split]] * self._size
                        + ids_by_text[text[split:]]
                    )
                    merges[pair_key] = priorities[text]
            if history := _trace_merges(text, priorities):
                self.reachable[text] = piece_id
                first_parts, last_parts, next_priorities = zip(*history)
                self._first_part[piece_id, : len(history)] = [
                    ids_by_text[part] for part in first_parts
                ]
                self._last_part[piece_id, : len(history)] = [
                    ids_by_text[part] for part in last_parts
                ]
                self._next_merge[piece_id, : len(history)] = next_priorities
        self._pairs = np.array(sorted(merges))
        self._pair_priority = np.array(
            [merges[pair_key] for pair_key in sorted(merges)], np.float32
        )

    def may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check, for each pair of ids, whether BPE encodes their joined text as the same pair."""
        pair_keys = left.astype(np.int64) * self._size + right
        slots = (pair_keys * 0x2545F4914F6CDD1D >> 32) & (2**MEMO_BITS - 1)
        entries = self._memo[slots]
        cache_misses = np.flatnonzero(entries >> 1 != pair_keys)
        if len(cache_misses):
            new_keys, inverse = np.unique(pair_keys[cache_misses], return_inverse=True)
            entries[cache_misses] = (
                new_keys << 1 | self._replay(*np.divmod(new_keys, self._size))
            )[inverse]
            self._memo[slots[cache_misses]] = entries[cache_misses]
        return (entries & 1).astype(bool)

    @cached_property
    def _memo(self) -> np.ndarray:
        """Direct-mapped cache of recent pair keys, each with its result in the lowest bit."""
        return np.full(2**MEMO_BITS, -1)

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Interleave both pieces' merges; return True where no cross-boundary merge comes first."""
        is_compatible = np.ones(len(left), bool)
        pending = np.arange(len(left))
        max_steps = self._next_merge.shape[1]
        left_cursor = left * max_steps
        right_cursor = right * max_steps
        while len(pending):
            left_priority = self._next_merge.take(left_cursor)
            right_priority = self._next_merge.take(right_cursor)
            boundary_key = self._last_part.take(left_cursor) * np.int64(self._size)
            boundary_key += self._first_part.take(right_cursor)
            index = np.searchsorted(self._pairs, boundary_key)
            boundary_priority = np.where(
                self._pairs[index] == boundary_key,
                self._pair_priority[index],
                NO_MERGE_PRIORITY,
            )
            # Priority ties go to the leftmost merge.
            crosses_boundary = (boundary_priority < left_priority) & (
                boundary_priority <= right_priority
            )
            is_compatible[pending[crosses_boundary]] = False
            is_active = ~crosses_boundary & (
                np.minimum(left_priority, right_priority) < NO_MERGE_PRIORITY
            )
            left_cursor = (left_cursor + (left_priority <= right_priority))[is_active]
            right_cursor = (right_cursor + (left_priority > right_priority))[is_active]
            pending = pending[is_active]
        return is_compatible


def _trace_merges(
    text: str, priorities: Mapping[str, float]
) -> list[tuple[str, str, float]]:
    """Return ``(first part, last part, next merge priority)`` for each step of BPE on ``text``.

    The list is empty if BPE never merges ``text`` into a single piece.
    """
    parts, history = list(text), []
    if not all(part in priorities for part in parts):
        return []
    while len(parts) > 1:
        pair_priorities = [
            priorities.get(a + b, np.inf) for a, b in zip(parts, parts[1:])
        ]
        if (best_priority := min(pair_priorities)) == np.inf:
            return []
        history.append((parts[0], parts[-1], best_priority))
        index = pair_priorities.index(best_priority)
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return [*history, (text, text, np.inf)]
