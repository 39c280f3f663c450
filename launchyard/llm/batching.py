"""Arrow batching helpers for vectorized text processing with bounded memory."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, octet_length
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from launchyard.llm.arrays import find_runs
from launchyard.llm.words import Words

Batches = Iterator[pa.RecordBatch]

# Intermediate arrays use about 30 times the size of the input text.
SLICE_BYTES = 2 * 1024 * 1024

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_SIZE = "6m"

_REUSED_BYTES = 30 * 1024 * 1024


def limit_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size for the rest of the session, unless it is already configured.

    Every task holds several copies of a batch off-heap, and Spark's default batches reach tens of
    megabytes on text data. The setting does not affect results.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_SIZE)


@cache
def prepare_worker() -> None:
    """Tune this Python worker for many short tasks. This does not affect results.

    Garbage collection runs after every task, so freeze existing objects to avoid rescanning the
    imported modules. The C allocator only reuses memory for sizes it has previously freed, so
    allocate and free a large array up front. Otherwise most arrays would need new pages from the OS.
    """
    gc.freeze()
    np.empty(_REUSED_BYTES, np.uint8)


def release_memory() -> None:
    """Release unused memory so the worker does not retain its peak usage through later stages."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def select_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select only `doc_id`, `text` and the given columns, to avoid column name collisions."""
    return docs.select(
        col("doc_id").cast("bigint"), col("text").cast("string"), *extra_cols
    )


def total_text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def slice_by_bytes(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a column into row slices, each no larger than `target_bytes` plus one text."""
    cumulative_bytes = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    return (
        slice(*bounds)
        for bounds in pairwise(find_runs(cumulative_bytes // target_bytes)[1].tolist())
    )


def coalesce_batches(batches: Batches, target_bytes: int) -> Iterator[pa.Table]:
    """Combine small batches into tables of about `target_bytes`."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def map_texts(
    docs: DataFrame, compute_columns: Callable[[pa.RecordBatch], Sequence], schema: str
) -> DataFrame:
    """Map row slices, sized by their `text` bytes, to the columns of `schema` without a shuffle."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Batches) -> Batches:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"]):
                yield pa.record_batch(
                    list(compute_columns(batch[row_slice])), schema=arrow_schema
                )
            release_memory()

    limit_batch_size(docs.sparkSession)
    return docs.mapInArrow(map_batches, schema)


def word_count(text: Column) -> Column:
    """Count the words in a text, returning 0 for null."""

    @arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        counts = np.zeros(len(texts), np.int64)
        for row_slice in slice_by_bytes(texts):
            counts[row_slice] = Words(texts[row_slice]).counts
        return pa.array(counts)

    return count(text.cast("string"))
