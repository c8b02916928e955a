"""Helpers for ragged arrays stored as flat values plus offsets (zero-copy in Arrow and NumPy)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Token ids are serialized between tasks as binary of this dtype, far cheaper than Spark arrays.
ID_DTYPE = np.dtype("<u4")


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, with the total length as the last element."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each flat value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and zero-based value offsets of a string or binary array."""
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    large_values = values.cast(pa.large_binary())
    _, offsets, data = large_values.buffers()
    offsets = np.frombuffer(
        offsets, np.int64, len(large_values) + 1, 8 * large_values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from the raw bytes of each segment of ``values``."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    return to_binary_array(data, offsets).view(pa.string())


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and zero-based offsets of a list array that has no nulls."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(), offsets - offsets[0]


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def is_char_start(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that start a code point."""
    return (data & 0xC0) != 0x80


def byte_to_char_positions(data: np.ndarray, byte_positions: np.ndarray) -> np.ndarray:
    """Convert byte positions in UTF-8 text to code point positions."""
    return byte_positions - np.searchsorted(
        np.flatnonzero(~is_char_start(data)), byte_positions
    )


def iter_slices_by_size(values: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield consecutive slices of a string or list array, each of at most ``max_bytes``.

    A single value that exceeds the limit gets its own slice.
    """
    if pa.types.is_list(values.type):
        offsets = (
            values.offsets.to_numpy().astype(np.int64)
            * values.type.value_type.byte_width
        )
    else:
        _, offsets = flatten_bytes(values)
    start = 0
    while start < len(values):
        max_stop = np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1
        stop = max(int(max_stop), start + 1)
        yield slice(start, stop)
        start = stop
