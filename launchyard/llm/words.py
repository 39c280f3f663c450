"""Vectorized word splitting and hashing for batches of texts."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from launchyard.llm.arrays import (
    sizes_to_offsets,
    parent_indices,
    pack,
    pair_hash,
    unpack,
)

# Byte translation tables. Lowercasing affects ASCII letters only.
IDENTITY_TABLE = bytes(range(256))
LOWERCASE_TABLE = IDENTITY_TABLE.lower()

WHITESPACE = b" \t\n\v\f\r"

# Masks for the low 0 to 8 bytes of a uint64, and the maximum word length for vectorized hashing.
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_LONG_WORD_BYTES = 48


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def hash_values(values: pa.Array) -> np.ndarray:
    """Return the 64-bit hash of each value in a binary column."""
    items = values.to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, items), np.uint64, len(items))


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash the window of `length` hashes starting at each position, wrapping around at the end."""
    window_size = 1
    while window_size < length:
        step = min(window_size, length - window_size)
        hashes = pair_hash(hashes, np.roll(hashes, -step))
        window_size += step
    return hashes


class Words:
    """The words of a batch of texts as flat arrays, after applying `translation_table`.

    Text i has the bytes `data[bounds[i]:bounds[i + 1]]` and the words from `offsets[i]` up to
    `offsets[i + 1]`. Word j begins at byte offset `starts[j]`.
    """

    def __init__(
        self,
        texts: pa.Array | pa.ChunkedArray,
        translation_table: bytes = IDENTITY_TABLE,
    ):
        data, self.bounds = unpack(texts, np.uint8)
        self._bytes = data.tobytes()
        if translation_table != IDENTITY_TABLE:
            self._bytes = self._bytes.translate(translation_table)
        self.data = np.frombuffer(self._bytes, np.uint8)
        self.in_word = ~is_space(self.data)
        # Whether each byte belongs to the same word as the previous byte.
        self._joined = np.zeros(len(data) + 1, bool)
        self._joined[1:-1] = self.in_word[1:] & self.in_word[:-1]
        self._joined[self.bounds] = False
        self.starts = np.flatnonzero(self.in_word & ~self._joined[:-1])
        self.offsets = np.searchsorted(self.starts, self.bounds)
        self.counts = np.diff(self.offsets)
        self._flags: dict[bytes, np.ndarray] = {}

    @cached_property
    def lengths(self) -> np.ndarray:
        """The number of bytes in each word."""
        return np.flatnonzero(self.in_word & ~self._joined[1:]) + 1 - self.starts

    @cached_property
    def values(self) -> pa.Array:
        word_bytes = np.frombuffer(self._bytes.translate(None, WHITESPACE), np.uint8)
        return pack(word_bytes, sizes_to_offsets(self.lengths))

    @cached_property
    def vocabulary(self) -> tuple[pa.Array, np.ndarray]:
        """The dictionary of distinct words, and each word's index into it."""
        encoded = self.values.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    @cached_property
    def hashes(self) -> np.ndarray:
        distinct_words, word_ids = self.vocabulary
        return hash_values(distinct_words)[word_ids]

    @cached_property
    def fingerprints(self) -> np.ndarray:
        """An alternative per-word hash, cheaper than `hashes` when `vocabulary` is not needed."""
        uint64_view = np.ndarray(
            len(self.data), "<u8", self._bytes + bytes(8), strides=(1,)
        )
        starts, lengths = self.starts, self.lengths

        def read_uint64(word_indices: np.ndarray | slice, offset: int) -> np.ndarray:
            mask = _PREFIX_BYTE_MASKS.take(lengths[word_indices] - offset, mode="clip")
            return uint64_view[starts[word_indices] + offset] & mask

        hashes = pair_hash(lengths.astype(np.uint64), read_uint64(slice(None), 0))
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            hashes[pending] = pair_hash(hashes[pending], read_uint64(pending, offset))
            pending = pending[lengths[pending] > offset + 8]
        spans = zip(starts[pending].tolist(), lengths[pending].tolist())
        digests = (
            xxhash.xxh3_64_intdigest(self._bytes[pos : pos + size])
            for pos, size in spans
        )
        hashes[pending] = np.fromiter(digests, np.uint64, len(pending))
        return hashes

    @cached_property
    def texts(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return parent_indices(self.offsets)

    def flags(self, flag_table: bytes) -> np.ndarray:
        """Return the bitwise OR of each word's byte flags. The table must map whitespace to 0."""
        if flag_table not in self._flags:
            byte_flags = np.frombuffer(self._bytes.translate(flag_table), np.uint8)
            self._flags[flag_table] = np.bitwise_or.reduceat(byte_flags, self.starts)
        return self._flags[flag_table]

    def fits(self, length: int) -> np.ndarray:
        """Return a mask of the words that start a `length`-word window within their own text."""
        return np.arange(len(self.starts)) <= np.repeat(
            self.offsets[1:] - length, self.counts
        )

    def windows(self, length: int, seed: int = 0) -> np.ndarray:
        """Hash the `length`-word window starting at each word. Valid only where `fits` is true."""
        return window_hashes(pair_hash(self.hashes, seed), length)
