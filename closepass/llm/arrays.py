"""Shared executor-side helpers for handling Arrow batches as flat NumPy arrays and finding runs of equal values."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a sequence into slices whose total size, excluding the last item, is less than ``limit``."""
    starts = np.cumsum(sizes, dtype=np.int64) - sizes
    return (
        slice(start, stop)
        for start, stop in pairwise([*run_starts(starts // limit), len(sizes)])
    )


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], limit: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``limit`` bytes of a string or binary column."""
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(), limit
        ):
            yield batch[row_slice]


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the ``n + 1`` boundary offsets of ``n`` values, which must be non-null."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap ``data`` as an Arrow binary array without copying it. ``offsets`` are in elements, not bytes."""
    buffers = [
        None,
        pa.py_buffer((offsets * data.itemsize).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of each word in UTF-8 text."""
    in_word = np.zeros(len(data) + 2, bool)
    in_word[1:-1] = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    return boundaries[::2], boundaries[1::2]


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's group index and position within its group, given ``counts[i]`` items in group ``i``."""
    group_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        group_indices,
        np.arange(len(group_indices)) - sizes_to_offsets(counts)[group_indices],
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    starts = run_starts(values)
    return starts, np.diff(starts, append=len(values))


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """Compute a stable argsort of integers below 2**32, several times faster than NumPy's built-in."""
    packed_keys = values.astype(np.uint64) << 32 | np.arange(
        len(values), dtype=np.uint64
    )
    packed_keys.sort()
    return (packed_keys & 0xFFFFFFFF).view(np.int64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values
