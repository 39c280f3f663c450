"""Remove passages that already occur in an earlier document, using level-wise window doubling.

A window can only be repeated if both of its halves are. So short windows are counted first, and
only the repeated ones are extended to twice their length, until the target length is reached or
no candidates remain. The halves may overlap in the last step: 4, 8, 13.

Texts are shuffled once, into blocks. At each level a block sends its candidates' fingerprints to
the shards that own them, which respond with the repeated ones. A block sends each fingerprint at
most twice, and shards stream their input, so even a passage in every document overloads no task.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from launchyard.llm import arrays
from launchyard.llm.batching import (
    Batches,
    coalesce_batches,
    total_text_bytes,
    select_texts,
)
from launchyard.llm.copies import number_duplicates
from launchyard.llm.words import Words

_REQUEST_SCHEMA = "shard bigint, block bigint, keys binary, ids binary"
_RESPONSE_SCHEMA = "shard bigint, block bigint, keys binary"
_RESULT_SCHEMA = (
    "doc_id bigint, text string, n_words bigint,"
    " removed array<struct<first_word bigint, n_words bigint>>"
)

_MAX_DOC_ID = np.iinfo(np.int64).max


def window_lengths(initial: int, target: int) -> list[int]:
    lengths = [min(initial, target)]
    while lengths[-1] < target:
        lengths.append(min(2 * lengths[-1], target))
    return lengths


def remove_repeated_passages(
    docs: DataFrame,
    *,
    window: int = 50,
    first_window: int = 4,
    block_bytes: int = 4 * 1024 * 1024,
) -> DataFrame:
    """Return one `(doc_id, text, n_words, removed)` row per `(doc_id, text)` row.

    A word is removed if it is in a run of `window` words that also occurs in a document with a
    lower id. Windows are taken from the original input and compared by 64-bit fingerprint, within
    shards of about a million. `text` holds the remaining words with their trailing whitespace.
    `removed` lists the removed `(first_word, n_words)` spans. `n_words` is the input word count.

    A null text becomes empty. Rows with the same id are not deduplicated against each other, and
    null ids sort last. Other columns are ignored. Empty input gives empty output.
    """
    if min(window, first_window) < 1:
        raise ValueError("A window must have at least one word.")
    spark = docs.sparkSession
    texts = number_duplicates(select_texts(docs))
    shards = max(
        total_text_bytes(texts) // block_bytes, spark.sparkContext.defaultParallelism
    )

    def apply_with_responses(
        func: Callable[[pa.Table, pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        # Every level partitions the texts identically, so Spark reuses the first shuffle.
        blocks = texts.withColumn(
            "block", pmod(xxhash64("doc_id", "copy"), lit(shards))
        )
        cogrouped = blocks.groupBy("block").cogroup(responses.groupBy("block"))
        return cogrouped.applyInArrow(lambda block, heard: func(block, heard), schema)

    responses, half = spark.createDataFrame([], _RESPONSE_SCHEMA).where("false"), None
    for length in window_lengths(first_window, window):
        request_fn = (
            _build_first_occurrence_requests
            if length == window
            else _build_repeat_requests
        )
        find_duplicates, key_type = (
            (_find_later_occurrences, np.uint64)
            if length == window
            else (_find_repeated_keys, np.uint32)
        )
        requests = apply_with_responses(
            partial(request_fn, half=half, length=length, shards=shards),
            _REQUEST_SCHEMA,
        )
        responses, half = (
            _process_requests(requests, find_duplicates, key_type, 4 * block_bytes),
            length,
        )
    return apply_with_responses(
        partial(_remove_duplicate_windows, length=window), _RESULT_SCHEMA
    )


def _short_window_keys(words: Words, length: int, shards: int) -> np.ndarray:
    """Return each window's shard and 32-bit key, packed into one integer.

    A hash collision only keeps a candidate for one more level.
    """
    hashes = words.windows(length)
    return ((hashes >> 32) * shards >> 32 << 32) | (hashes & 0xFFFFFFFF)


def _find_candidate_windows(
    block: pa.Table, heard: pa.Table, half: int | None, length: int, shards: int
) -> tuple[Words, np.ndarray]:
    """Return a block's words and a mask of those that start a candidate window.

    A window is a candidate if the previous level's responses (`heard`) report both its first and
    its last `half` words as repeated.
    """
    # A block with no remaining candidates is skipped at later levels.
    words = Words(block["text"] if half is None or len(heard) else block["text"][:0])
    if half is None:
        return words, words.fits(length)
    keys, offsets = arrays.unpack(heard["keys"], np.uint32)
    shard_ids = np.repeat(heard["shard"].to_numpy().astype(np.uint64), np.diff(offsets))
    repeated = arrays.is_in(
        _short_window_keys(words, half, shards), shard_ids << 32 | keys
    )
    return words, words.fits(length) & repeated & np.roll(repeated, half - length)


def _build_repeat_requests(
    block: pa.Table, heard: pa.Table, half: int | None, length: int, shards: int
) -> pa.Table:
    words, is_candidate = _find_candidate_windows(block, heard, half, length, shards)
    keys = np.sort(_short_window_keys(words, length, shards)[is_candidate])
    keys = np.append(keys[:2], keys[2:][keys[2:] != keys[:-2]])
    return _build_requests(block, keys >> 32, keys.astype(np.uint32))


def _build_first_occurrence_requests(
    block: pa.Table, heard: pa.Table, half: int | None, length: int, shards: int
) -> pa.Table:
    words, is_candidate = _find_candidate_windows(block, heard, half, length, shards)
    keys, inverse = arrays.distinct(words.windows(length)[is_candidate])
    min_ids = _min_id_per_key(
        _ids(block)[words.texts[is_candidate]], inverse, len(keys)
    )
    shard_ids = np.empty(len(keys), np.uint64)
    shard_ids[inverse] = words.windows(length, seed=1)[is_candidate] % shards
    order = np.argsort(shard_ids, kind="stable")
    return _build_requests(block, shard_ids[order], keys[order], min_ids[order])


def _build_requests(
    block: pa.Table,
    shard_ids: np.ndarray,
    keys: np.ndarray,
    ids: np.ndarray | None = None,
) -> pa.Table:
    shard, offsets = arrays.find_runs(shard_ids)
    return pa.table(
        {
            "shard": shard.astype(np.int64),
            "block": pa.repeat(block["block"][0], len(shard)),
            "keys": arrays.pack(keys, offsets),
            "ids": (
                pa.nulls(len(shard), pa.binary())
                if ids is None
                else arrays.pack(ids, offsets)
            ),
        }
    )


def _find_repeated_keys(
    keys: np.ndarray, _: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of entries with a duplicate key, and the index of one entry per key."""
    unique_keys, inverse = arrays.distinct(keys)
    unique_idx = np.empty(len(unique_keys), np.int64)
    unique_idx[inverse] = np.arange(len(keys))
    return np.bincount(inverse)[inverse] > 1, unique_idx


def _find_later_occurrences(
    keys: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of entries whose key also occurs with a lower id, and its complement."""
    unique_keys, inverse = arrays.distinct(keys)
    is_later = ids > _min_id_per_key(ids, inverse, len(unique_keys))[inverse]
    return is_later, ~is_later


def _process_requests(
    requests: DataFrame,
    find_duplicates: Callable,
    key_type: DTypeLike,
    buffer_bytes: int,
) -> DataFrame:
    """Respond to each block with the keys that `find_duplicates` flags.

    `find_duplicates` also selects the entries to retain as state for later batches.
    """

    def process_shard(batches: Batches) -> Batches:
        keys = np.empty(0, key_type)
        ids = np.empty(0, np.int64)
        block_ids = np.empty(0, np.int64)
        for batch in coalesce_batches(batches, buffer_bytes):
            new_keys, offsets = arrays.unpack(batch["keys"], key_type)
            keys = np.append(keys, new_keys)
            ids = np.append(ids, arrays.unpack(batch["ids"], np.int64)[0])
            block_ids = np.append(
                block_ids, np.repeat(batch["block"].to_numpy(), np.diff(offsets))
            )
            is_duplicate, retained = find_duplicates(keys, ids)
            block, block_offsets = arrays.find_runs(block_ids[is_duplicate])
            shard = pa.repeat(batch["shard"][0], len(block))
            yield pa.record_batch(
                {
                    "shard": shard,
                    "block": block,
                    "keys": arrays.pack(keys[is_duplicate], block_offsets),
                }
            )
            keys = keys[retained]
            block_ids = block_ids[retained]
            ids = ids[retained] if len(ids) else ids

    return requests.groupBy("shard").applyInArrow(process_shard, _RESPONSE_SCHEMA)


def _ids(block: pa.Table) -> np.ndarray:
    return block["doc_id"].fill_null(_MAX_DOC_ID).to_numpy()


def _min_id_per_key(ids: np.ndarray, key_idx: np.ndarray, n_keys: int) -> np.ndarray:
    min_ids = np.full(n_keys, _MAX_DOC_ID)
    np.minimum.at(min_ids, key_idx, ids)
    return min_ids


def _remove_duplicate_windows(
    block: pa.Table, heard: pa.Table, length: int
) -> pa.Table:
    """Remove windows that also occur in a document with a lower id, in this block or another."""
    words = Words(block["text"])
    keys = words.windows(length)
    is_valid = words.fits(length)
    is_duplicate = is_valid & arrays.is_in(
        keys, arrays.unpack(heard["keys"], np.uint64)[0]
    )
    local_repeats = np.flatnonzero(is_valid & arrays.is_repeated(keys))
    is_duplicate[local_repeats] |= _find_later_occurrences(
        keys[local_repeats], _ids(block)[words.texts[local_repeats]]
    )[0]

    removed = np.flatnonzero(arrays.covered(is_duplicate, length))
    # This value is constant within a span, and increases after a retained word or at a new text.
    _, run_offsets = arrays.find_runs(
        removed - np.arange(len(removed)) + words.texts[removed]
    )
    first_word = removed[run_offsets[:-1]]
    sizes = np.diff(run_offsets)
    text_idx = words.texts[first_word]
    spans = pa.StructArray.from_arrays(
        [first_word - words.offsets[text_idx], sizes], ["first_word", "n_words"]
    )

    next_word_starts = np.append(words.starts, len(words.data))[first_word + sizes]
    starts = words.starts[first_word]
    ends = np.minimum(next_word_starts, words.bounds[text_idx + 1])
    segment_sizes = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(words.data)
    )
    keep_mask = np.repeat(np.arange(len(segment_sizes)) % 2 == 0, segment_sizes)
    span_offsets = np.searchsorted(first_word, words.offsets)
    bounds = words.bounds - arrays.sizes_to_offsets(ends - starts)[span_offsets]
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "text": arrays.pack(words.data[keep_mask], bounds).view(pa.string()),
            "n_words": words.counts,
            "removed": arrays.to_list_array(spans, span_offsets),
        }
    )
