"""Viterbi decoding of word sequences, with a fixed penalty for each label transition."""

from typing import NamedTuple

import numpy as np

LANE_WORDS = 128


class Spans(NamedTuple):
    """Ordered runs of consecutive words with the same label. Together they cover all words."""

    first: np.ndarray
    last: np.ndarray
    label: np.ndarray


def decode_best_spans(
    scores: np.ndarray, text_offsets: np.ndarray, penalty: float
) -> Spans:
    """Decode a batch of texts; ``scores`` has one row per label and one column per word.

    Ties are broken in favour of keeping the current label, then the lowest label.
    """
    has_words = np.diff(text_offsets) > 0
    is_text_start = np.zeros(scores.shape[1], bool)
    is_text_start[text_offsets[:-1][has_words]] = True
    path_scores = _forward_pass(scores, is_text_start, np.float32(penalty))

    # When a label trails the top label by more than the penalty, its best path at the next word
    # is a transition from the top label.
    is_span_start = is_text_start | np.roll(path_scores < -penalty, 1, axis=1)
    positions = np.arange(len(is_text_start), dtype=np.int32)
    span_starts = np.maximum.accumulate(is_span_start * positions, axis=1)

    span_batches = [np.zeros((3, 0), np.int64)]
    last = text_offsets[1:][has_words] - 1
    while len(last):
        label = path_scores[:, last].argmax(axis=0)
        first = span_starts[label, last]
        span_batches.append(np.stack([first, last, label]))
        last = first[~is_text_start[first]] - 1
    spans = np.concatenate(span_batches, axis=1)
    return Spans(*spans[:, np.argsort(spans[0])])


def _forward_pass(
    scores: np.ndarray, is_text_start: np.ndarray, penalty: np.float32
) -> np.ndarray:
    """Return each label's best path score at each word, relative to the best over all labels.

    Iterating once per word of the longest text would be slow. Instead, the words are split into
    short chunks (lanes) that are vectorised together, and a lane is recomputed until its initial
    state stops changing. The state quickly becomes independent of earlier words, so this almost
    always converges in two passes, and the result is exact.
    """
    n_labels, n_words = scores.shape
    n_lanes = -(-n_words // LANE_WORDS)
    padding = (0, n_lanes * LANE_WORDS - n_words)
    scores_by_step = np.pad(scores, ((0, 0), padding)).reshape(
        n_labels, n_lanes, LANE_WORDS
    )
    scores_by_step = np.ascontiguousarray(scores_by_step.transpose(2, 0, 1))
    is_continuation = np.ascontiguousarray(
        ~np.pad(is_text_start, padding).reshape(n_lanes, LANE_WORDS).T
    )

    path_scores = np.empty_like(scores_by_step)
    initial_states = np.zeros((n_labels, n_lanes), scores.dtype)
    stale_lanes = np.arange(n_lanes)
    while len(stale_lanes):
        state = initial_states.take(stale_lanes, axis=1)
        lane_scores = scores_by_step.take(stale_lanes, axis=2)
        for step_scores, continuation_mask in zip(
            lane_scores, is_continuation.take(stale_lanes, axis=1)
        ):
            step_scores += np.maximum(state, -penalty) * continuation_mask
            step_scores -= step_scores.max(axis=0)
            state = step_scores
        path_scores[:, :, stale_lanes] = lane_scores
        final_states = path_scores[-1, :, :-1]
        stale_lanes = 1 + np.flatnonzero(
            (final_states != initial_states[:, 1:]).any(axis=0)
        )
        initial_states[:, 1:] = final_states
    return path_scores.transpose(1, 2, 0).reshape(n_labels, -1)[:, :n_words]
