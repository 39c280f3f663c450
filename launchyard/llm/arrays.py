"""NumPy helpers for Spark tasks. Ragged lists are stored as one flat array plus `offsets`."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike

# The constants of the SplitMix64 generator.
_STEP = 0x9E3779B97F4A7C15
_FIRST_FACTOR = 0xBF58476D1CE4E5B9
_SECOND_FACTOR = 0x94D049BB133111EB

# Small enough for a chunk to stay in the CPU cache through all mixing steps.
_HASH_CHUNK_SIZE = 1 << 14


def pair_hash(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Hash each ordered pair of unsigned 64-bit integers."""
    hashes = first * np.uint64(_STEP)
    hashes += second
    for start in range(0, len(hashes), _HASH_CHUNK_SIZE):
        chunk = hashes[start : start + _HASH_CHUNK_SIZE]
        chunk ^= chunk >> 30
        chunk *= np.uint64(_FIRST_FACTOR)
        chunk ^= chunk >> 27
        chunk *= np.uint64(_SECOND_FACTOR)
        chunk ^= chunk >> 31
    return hashes


def unpack(
    column: pa.Array | pa.ChunkedArray, dtype: DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string column into flat values and offsets. Nulls become empty lists."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.chunk(0) if column.num_chunks == 1 else column.combine_chunks()
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack numeric lists into a binary column to avoid per-element serialization in Spark."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data]
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets).cast(pa.int32()), values)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of each value's parent list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def count_true(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values in each list."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each list as a float."""
    return np.bincount(parent_indices(offsets), values, len(offsets) - 1).astype(float)


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run-length encode an array, returning the run values and offsets."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    offsets = np.flatnonzero(is_boundary)
    return values.take(offsets[:-1]), offsets


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return unsigned 64-bit hashes in ascending order, with their original indices.

    A plain sort is much faster than `argsort`, so the indices are packed into the low bits.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed = hashes & ~index_mask
    packed |= np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    packed &= index_mask
    order = packed.view(np.int64)
    hashes = hashes.take(order)
    if (hashes[1:] < hashes[:-1]).any():
        # Some hashes differ only in the low bits. A stable sort is fast on nearly sorted input.
        permutation = np.argsort(hashes, kind="stable")
        return hashes[permutation], order[permutation]
    return hashes, order


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode an array into distinct values, in first-seen order, and indices."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(pa.array(values), pa.array(value_set)).to_numpy(
        zero_copy_only=False
    )


def is_repeated(values: np.ndarray) -> np.ndarray:
    """Return a mask of duplicated values, including their first occurrences."""
    sorted_values = np.sort(values)
    return is_in(values, sorted_values[1:][sorted_values[1:] == sorted_values[:-1]])


def covered(start_mask: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the positions covered by a window of `length` from any flagged start."""
    mask, width = start_mask.copy(), 1
    while width < length:
        step = min(width, length - width)
        mask[step:] |= mask[:-step].copy()
        width += step
    return mask
