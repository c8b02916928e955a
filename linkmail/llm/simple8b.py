"""Simple-8b encoding of token ids (Anh and Moffat, "Index compression using 64-bit words", 2010).

The top four bits of each little-endian 64-bit word are a selector giving the count and bit width of
the values in the 60-bit payload, packed lowest bits first. Ids are encoded in word-aligned blocks;
the last word of a block may be zero-padded. Blocks are independent, so any block can be decoded
from its offset, and encoding is vectorised across all blocks of a batch.

One large id would force a wide selector on its neighbours. An id of ``ESCAPE`` or more is therefore
replaced by that marker, and ``id - ESCAPE`` is stored in a second stream with the same encoding.
"""

from typing import NamedTuple

import numpy as np

from linkmail.llm.arrays import concat_ranges, counts_to_offsets

# Values per word and bits per value, indexed by selector.
SELECTOR_COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
SELECTOR_BIT_WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
PAYLOAD_BITS = 60
WORD_DTYPE = np.dtype("<u8")
ESCAPE = 2**15 - 1


class PackedStream(NamedTuple):
    words: np.ndarray
    block_offsets: (
        np.ndarray
    )  # index of each block's first word, followed by the total word count


def encode(
    ids: np.ndarray, block_sizes: np.ndarray
) -> tuple[PackedStream, PackedStream]:
    """Encode unsigned 32-bit ids into main and escape streams, in blocks of the given sizes."""
    value_offsets = counts_to_offsets(block_sizes)
    escape_positions = np.flatnonzero(ids >= ESCAPE)
    return (
        pack(np.minimum(ids, ESCAPE), value_offsets),
        pack(
            ids[escape_positions] - ESCAPE,
            np.searchsorted(escape_positions, value_offsets),
        ),
    )


def decode(
    main_stream: PackedStream, escape_stream: PackedStream, block_sizes: np.ndarray
) -> np.ndarray:
    """Decode the streams produced by :func:`encode` back into ids."""
    value_offsets = counts_to_offsets(block_sizes)
    ids = unpack(main_stream, value_offsets)
    escape_positions = np.flatnonzero(ids == ESCAPE)
    ids[escape_positions] += unpack(
        escape_stream, np.searchsorted(escape_positions, value_offsets)
    )
    return ids


def pack(values: np.ndarray, value_offsets: np.ndarray) -> PackedStream:
    """Greedily pack ``values`` into words. ``value_offsets`` delimit blocks, which may be empty."""
    remaining = np.repeat(value_offsets[1:].astype(np.int32), np.diff(value_offsets))
    remaining -= np.arange(len(values), dtype=np.int32)
    best_selectors = _choose_densest_selectors(values, remaining)

    is_word_start = np.zeros(len(values), bool)
    cursors = value_offsets[:-1][np.diff(value_offsets) > 0]
    while len(cursors):
        is_word_start[cursors] = True
        consumed = SELECTOR_COUNTS[best_selectors[cursors]]
        cursors = (cursors + consumed)[consumed < remaining[cursors]]
    starts = np.flatnonzero(is_word_start)

    selectors = best_selectors[starts]
    words = selectors.astype(WORD_DTYPE) << np.uint64(PAYLOAD_BITS)
    for word_indices, count, width in _group_by_selector(selectors):
        group_starts = starts[word_indices]
        payload = words[word_indices]
        group_remaining = remaining[group_starts]
        for slot in range(count):
            value = values.take(group_starts + slot, mode="clip") * (
                slot < group_remaining
            )
            payload |= value.astype(WORD_DTYPE) << np.uint64(slot * width)
        words[word_indices] = payload
    return PackedStream(words, np.searchsorted(starts, value_offsets))


def unpack(stream: PackedStream, value_offsets: np.ndarray) -> np.ndarray:
    """Invert :func:`pack`. Raise ``ValueError`` if the words don't match the block sizes."""
    selectors = (stream.words >> np.uint64(PAYLOAD_BITS)).astype(np.uint8)
    value_counts = SELECTOR_COUNTS[selectors]
    padding = np.diff(counts_to_offsets(value_counts)[stream.block_offsets]) - np.diff(
        value_offsets
    )
    is_padded = padding > 0
    value_counts[stream.block_offsets[1:][is_padded] - 1] -= padding[is_padded]
    if (padding < 0).any() or (value_counts < 1).any():
        raise ValueError("The coded words don't hold the stated number of ids.")

    starts = counts_to_offsets(value_counts)
    values = np.zeros(starts[-1] + 1, np.uint32)
    for word_indices, count, width in _group_by_selector(selectors):
        group_starts = starts[word_indices]
        group_counts = value_counts[word_indices]
        payload = stream.words[word_indices]
        for slot in range(count):
            value = (payload >> np.uint64(slot * width)) & np.uint64(2**width - 1)
            values[np.where(slot < group_counts, group_starts + slot, -1)] = value
    return values[:-1]


def split_into_blocks(
    lengths: np.ndarray, block_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split sequences into blocks. Return the block sizes and each sequence's offset into them."""
    block_counts = -(-lengths // block_size)
    remaining = (
        np.repeat(lengths, block_counts) - concat_ranges(0, block_counts) * block_size
    )
    return np.minimum(remaining, block_size), counts_to_offsets(block_counts)


def _choose_densest_selectors(values: np.ndarray, remaining: np.ndarray) -> np.ndarray:
    """Return, for each start position, the selector that packs the most values from its block.

    If a selector fits, so does every wider one, so it is enough to count those that fit.
    """
    bit_lengths = np.zeros(len(values) + SELECTOR_COUNTS[0], np.uint8)
    bit_lengths[: len(values)] = np.frexp(values)[1]
    lookahead = np.minimum(remaining, SELECTOR_COUNTS[0]).astype(np.uint8)
    max_bits = np.zeros(len(values), np.uint8)
    best_selectors = np.full(len(values), len(SELECTOR_COUNTS), np.uint8)
    scanned_slots = 0
    for count, width in zip(
        SELECTOR_COUNTS[::-1].tolist(), SELECTOR_BIT_WIDTHS[::-1].tolist()
    ):
        for slot in range(scanned_slots, count):
            np.maximum(
                max_bits,
                bit_lengths[slot : slot + len(values)] * (slot < lookahead),
                out=max_bits,
            )
        scanned_slots = count
        fits = max_bits <= width
        if not fits.any():
            break
        best_selectors -= fits
    return best_selectors


def _group_by_selector(selectors: np.ndarray):
    """Yield ``(word_indices, count, width)`` for each selector in use with a non-zero bit width."""
    for selector in np.flatnonzero(
        np.bincount(selectors, minlength=len(SELECTOR_BIT_WIDTHS)) * SELECTOR_BIT_WIDTHS
    ):
        yield np.flatnonzero(selectors == selector), int(
            SELECTOR_COUNTS[selector]
        ), int(SELECTOR_BIT_WIDTHS[selector])
