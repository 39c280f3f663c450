"""Count the n-grams of a corpus and join them to a model of any size.

Texts are tokenized into words and stored as blocks of arrays. Hashes are shuffled between the
blocks and the shards of a table as packed arrays, so a hot key costs one entry per block. Nothing
is collected or broadcast, and the shard count scales with the size of the corpus and the table.

The hashes of a corpus are several times its size, so large counts and joins run in sequential
passes, called waves. Only one wave's shuffle files are on disk at a time. Results do not depend on
the number of waves.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial, reduce
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, monotonically_increasing_id, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from launchyard.llm.arrays import (
    distinct,
    to_list_array,
    sizes_to_offsets,
    parent_indices,
    pack,
    pair_hash,
    find_runs,
    sort_hashes,
    unpack,
)
from launchyard.llm.batching import (
    Batches,
    coalesce_batches,
    limit_batch_size,
    prepare_worker,
    release_memory,
    slice_by_bytes,
    total_text_bytes,
)
from launchyard.session import overriding
from launchyard.sources.folders import ScratchDir

# Arrays by name. `places` has one element per token; `rows`, if present, has one struct per text.
Block = dict[str, np.ndarray | pa.StructArray]
KeyExtractor = Callable[[Block], np.ndarray]
_Pairs = dict[str, np.ndarray]

_STORED = "tokens bigint, arrays binary"
_ENTRIES = "shard bigint, keys binary, numbers binary"
_SHARD = f"{_ENTRIES}, rows binary"
_ANSWERS = "shard bigint, block bigint, found binary, numbers binary"
# The pairs in a row share one tag, so only their other columns are shuffled as arrays.
_SENT = {"prefix": np.uint64, "suffix": np.uint64, "count": np.uint32}
_PAIR = {"tag": np.uint64} | _SENT

_KEYS_PER_SHARD = 750_000
_ASKING_TOKENS_PER_SHARD = 125_000
_LEAST_TASK_KEYS = 50_000
_KEYS_PER_TASK = 2_000_000
_COUNTED_TOKENS_PER_TASK = 6_000_000
_HELD_BYTES = 12 * 1024 * 1024
_LEAST_WAVE_TOKENS = 2_000_000
_BYTES_PER_TOKEN = 6
_TOKENS_PER_READER = 4_000_000
_TOKENS_PER_TABLE_READER = 12_000_000

# Block arrays whose values are mostly small.
_SMALL_NUMBERS = ("places", "symbols", "slots")

_FREE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
# Makes Spark sort a task's rows by bucket only if the task encounters a second bucket.
_NO_SORT_FOR_ONE_BUCKET = {"spark.sql.maxConcurrentOutputFileWriters": "2"}
# Rows can be a megabyte each, and by default Parquet buffers a hundred of them before flushing.
_SMALL_ROW_GROUPS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "2",
}
# Skip statistics and dictionaries: no read filters by value range, and packed arrays never repeat.
_PLAIN = {
    "parquet.column.statistics.enabled": "false",
    "parquet.size.statistics.enabled": "false",
}
_PLAIN |= {
    f"parquet.enable.dictionary#{name}": "false"
    for name in ("arrays", "keys", "numbers")
}
_ZSTD = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}
_FILES = _SMALL_ROW_GROUPS | _PLAIN | _ZSTD


def store(rows: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Materialize like `ScratchDir.keep`, but tuned for large rows and with shuffle cleanup."""
    path = scratch.path(uuid4().hex)
    with overriding(rows.sparkSession, _FREE_SHUFFLES):
        rows.write.options(**_FILES).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _store_in_buckets(
    rows: DataFrame, scratch: ScratchDir, key: str, buckets: int
) -> DataFrame:
    """Materialize like `store`, but bucketed so that grouping by `key` needs no shuffle.

    Expects `rows` to be partitioned by `key` into `buckets` partitions.
    """
    spark = rows.sparkSession
    writer = rows.write.bucketBy(buckets, key).options(**_FILES)
    # Spark only buckets named tables. The files and the DataFrame stay valid after the drop.
    table_name = f"launchyard_{key}s_{uuid4().hex}"
    try:
        with overriding(spark, _FREE_SHUFFLES):
            writer.saveAsTable(
                table_name, "parquet", "append", path=scratch.path(table_name)
            )
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def filter_to_wave(rows: DataFrame, key: str, wave: int, num_waves: int) -> DataFrame:
    """Return the rows whose `key` hashes to the given wave."""
    return rows.where(pmod(xxhash64(key), num_waves) == wave)


@dataclass(frozen=True)
class Shards:
    """A lookup table of `width` values per hash, as sorted arrays for `count` equal hash ranges.

    The rows are stored in `buckets`, so lookups do not reshuffle them. Every wave reads the whole
    table, so the values are dictionary-encoded.
    """

    rows: DataFrame
    width: int
    count: int
    buckets: int

    @classmethod
    def of(
        cls, table: DataFrame, num_tokens: int, scratch: ScratchDir, size: int = 0
    ) -> Shards:
        """Shard a table of `key` and numeric columns, for lookups of `num_tokens` at a time.

        A key's values may be spread over several rows, with nulls in the other columns. `size` is
        the row count, which is computed if omitted and only affects partitioning.
        """
        spark = table.sparkSession
        size = size or table.count()
        value_cols = [name for name in table.columns if name != "key"]
        num_shards = max(
            _num_shards(spark, size), num_tokens // _ASKING_TOKENS_PER_SHARD
        )
        num_buckets = _num_tasks(spark, num_tokens + size)
        width = len(value_cols)

        def partition_by_shard(batches: Batches) -> Batches:
            for chunk in coalesce_batches(batches, _HELD_BYTES):
                keys, order = sort_hashes(chunk["key"].to_numpy().view(np.uint64))
                values = np.column_stack(
                    [chunk[c].to_numpy() for c in value_cols]
                ).take(order, 0)
                shard_ids, offsets = _split_by_shard(keys, num_shards)
                packed = [
                    shard_ids,
                    pack(keys, offsets),
                    pack(values.ravel(), offsets * width),
                ]
                yield pa.record_batch(packed, ["shard", "keys", "numbers"])
            release_memory()

        def sort_shard(unsorted: pa.Table) -> pa.Table:
            keys, order = sort_hashes(unpack(unsorted["keys"], np.uint64)[0])
            keys, offsets = find_runs(keys)
            columns = (
                unpack(unsorted["numbers"], float)[0]
                .reshape(-1, width)
                .take(order, 0)
                .T
            )
            values = np.column_stack(
                [np.fmax.reduceat(column, offsets[:-1]) for column in columns]
            )
            encoded = pack(
                values.ravel(), np.arange(len(offsets)) * width
            ).dictionary_encode()
            arrays = (
                keys,
                unpack(encoded.dictionary, float)[0],
                encoded.indices.to_numpy(),
            )
            packed = (pack(array, np.array([0, len(array)])) for array in arrays)
            return pa.table(
                [unsorted["shard"][:1], *packed], ["shard", "keys", "numbers", "rows"]
            )

        entries = table.selectExpr(
            "key", *(f"double({name}) AS {name}" for name in value_cols)
        )
        entries = entries.dropna("all", subset=value_cols).mapInArrow(
            partition_by_shard, _ENTRIES
        )
        df = _grouped(entries, "shard", num_buckets).applyInArrow(sort_shard, _SHARD)
        return cls(
            _store_in_buckets(df, scratch, "shard", num_buckets),
            width,
            num_shards,
            num_buckets,
        )


@dataclass(frozen=True)
class _Corpus(ABC):
    """A DataFrame that tasks read as blocks, along with its total token count."""

    rows: DataFrame
    tokens: int

    @abstractmethod
    def _reader(self) -> Callable[[Batches], Iterator[Block]]:
        """Return a function that converts a task's record batches to blocks."""

    @abstractmethod
    def _for_waves(self, num_waves: int) -> DataFrame:
        """Coalesce the rows, since each task does only a fraction of its work per wave."""

    def waves(self, max_waves: int) -> int:
        return max(1, min(max_waves, self.tokens // _LEAST_WAVE_TOKENS))

    def in_few_tasks(self, df: DataFrame) -> DataFrame:
        """Coalesce counts or results based on corpus size, however many waves wrote them."""
        return _coalesce_partitions(df, self.tokens / _TOKENS_PER_TABLE_READER)

    def count(
        self,
        extract_pairs: Callable[[Block], Sequence],
        scratch: ScratchDir,
        at_least: int = 1,
        *,
        without: Sequence[str] = (),
        most_waves: int = 3,
    ) -> DataFrame:
        """Aggregate the `(tag, prefix, suffix, count)` arrays from `extract_pairs` over all blocks.

        Each pair whose count reaches `at_least` gets a row with those columns and its `pair_hash`
        as `key`. Rarer pairs are summarized in null-key rows that give the number of `pairs` per
        `tag` and `count`. Columns listed in `without` are omitted, and omitting `pairs` also omits
        the summary rows. Each wave counts a subset of the keys.
        """

        def extract_wave_pairs(block: Block, wave: int, num_waves: int) -> Sequence:
            pairs = _columns_to_pairs(extract_pairs(block))
            if num_waves == 1:
                return list(pairs.values())
            keys = pair_hash(pairs["prefix"], pairs["suffix"])
            indices = np.flatnonzero(keys.astype(np.uint16) % num_waves == wave)
            return [column[indices] for column in pairs.values()]

        return self.count_shares(
            extract_wave_pairs,
            scratch,
            at_least,
            without=without,
            most_waves=most_waves,
        )

    def count_shares(
        self,
        extract_pairs: Callable[[Block, int, int], Sequence],
        scratch: ScratchDir,
        at_least: int = 1,
        *,
        without: Sequence[str] = (),
        most_waves: int = 3,
    ) -> DataFrame:
        """Like `count`, but `extract_pairs(block, wave, num_waves)` returns only one wave's pairs.

        All occurrences of a pair must belong to the same wave.
        """
        spark = self.rows.sparkSession
        num_waves = self.waves(most_waves)
        read = self._reader()
        num_shards = _num_shards(spark, self.tokens // num_waves)
        num_tasks = _num_tasks(
            spark, self.tokens // num_waves, _COUNTED_TOKENS_PER_TASK
        )
        pair_cols = [name for name in _PAIR if name != "tag" or name not in without]
        output_cols = [name for name in ("key", *_PAIR, "pairs") if name not in without]

        def pre_aggregate(wave: int, batches: Batches) -> Batches:
            prepare_worker()
            pair_batches = (
                _pair_batch(extract_pairs(block, wave, num_waves), pair_cols)
                for block in read(batches)
            )
            for chunk in coalesce_batches(pair_batches, _HELD_BYTES):
                for tag, tag_pairs in _group_by_tag(chunk):
                    keys, pairs = _aggregate_pairs(tag_pairs)
                    shard_ids, offsets = _split_by_shard(keys, num_shards)
                    packed = {
                        n: pack(np.asarray(pairs[n], dtype), offsets)
                        for n, dtype in _SENT.items()
                    }
                    yield pa.record_batch(
                        {"shard": shard_ids, "tag": np.full_like(shard_ids, tag)}
                        | packed
                    )
            release_memory()

        def merge_counts(batches: Batches) -> Batches:
            chunks = map(_unpack_pairs, coalesce_batches(batches, 2 * _HELD_BYTES))
            pairs = next(chunks)
            for chunk in chunks:
                pairs = {
                    name: np.append(c, chunk[name])
                    for name, c in _aggregate_pairs(pairs)[1].items()
                }
            keys, first_indices, counts = _sum_counts_by_key(pairs)
            frequent = np.flatnonzero(counts >= at_least)
            output = _take_pairs(pairs, first_indices[frequent], counts[frequent]) | {
                "key": keys[frequent]
            }
            output = {name: column.view(np.int64) for name, column in output.items()}
            yield pa.record_batch(output | {"pairs": np.ones_like(frequent)}).select(
                output_cols
            )
            if "pairs" in output_cols:
                for count in np.unique(counts[counts < at_least]):
                    rare_tags = pairs["tag"].take(
                        first_indices.compress(counts == count)
                    )
                    tags, num_pairs = np.unique_counts(rare_tags)
                    summary = {
                        "tag": tags,
                        "count": np.full_like(tags, count),
                        "pairs": num_pairs,
                    }
                    nulls = pa.nulls(len(tags), pa.int64())
                    yield pa.record_batch(
                        {name: summary.get(name, nulls) for name in output_cols}
                    )

        partial_schema = ", ".join(
            ["shard bigint, tag bigint", *(f"{name} binary" for name in _SENT)]
        )
        output_schema = ", ".join(f"{name} bigint" for name in output_cols)
        df = self._for_waves(num_waves)

        def count_wave(wave: int) -> DataFrame:
            partial_counts = _grouped(
                df.mapInArrow(partial(pre_aggregate, wave), partial_schema),
                "shard",
                num_tasks,
            )
            return store(
                partial_counts.applyInArrow(merge_counts, output_schema), scratch
            )

        return reduce(DataFrame.union, map(count_wave, range(num_waves)))


@dataclass(frozen=True)
class Blocks(_Corpus):
    """A corpus materialized as one row per block, along with its total token count.

    If the blocks are stored in `buckets`, a join shuffles the lookup results but not the blocks.
    """

    buckets: int | None = None

    @classmethod
    def of(
        cls,
        texts: DataFrame,
        block_of: Callable[[pa.RecordBatch], Block],
        scratch: ScratchDir,
    ) -> Blocks:
        """Build and store a block for each slice of a DataFrame with a `text` column.

        A block built for a single lookup may include precomputed `keys`. They are stored in a
        separate column that is sent only to the shards, and the block keeps `slots`, their indices
        into the lookup results.
        """

        def serialize_blocks(batches: Batches) -> Batches:
            for block in _build_blocks(block_of, batches):
                packed_keys = pa.nulls(1, pa.binary())
                if "keys" in block:
                    keys, block["slots"] = np.unique_inverse(block.pop("keys"))
                    packed_keys = pack(keys, np.array([0, len(keys)]))
                yield pa.record_batch(
                    [*_serialize_block(block), packed_keys],
                    ["tokens", "arrays", "keys"],
                )
            release_memory()

        limit_batch_size(texts.sparkSession)
        df = texts.mapInArrow(serialize_blocks, f"{_STORED}, keys binary")
        df = store(df.withColumn("block", monotonically_increasing_id()), scratch)
        return cls(df, df.agg(F.sum("tokens")).first()[0] or 0)

    @classmethod
    def together(cls, parts: Sequence[Blocks]) -> Blocks:
        """Union several sets of blocks for counting. Each set must still be joined separately."""
        df = reduce(DataFrame.union, (part.rows for part in parts))
        # Block ids collide across sets. Without ids, Spark splits the scan by size, not by bucket.
        without_ids = df.withColumn("block", lit(None).cast("bigint"))
        return cls(without_ids, sum(part.tokens for part in parts))

    def join(
        self,
        table: DataFrame | Shards,
        extract_keys: KeyExtractor | None,
        build_columns: Callable[[Block, np.ndarray], Sequence],
        schema: str,
        scratch: ScratchDir,
        most_waves: int = 6,
        keep: Callable[[DataFrame, ScratchDir], DataFrame] | None = None,
    ) -> DataFrame:
        """Look up each block's hashes in a table with one row per `key` and numeric value columns.

        `build_columns` receives the block and, for each value column, the value for every hash (NaN
        if missing). It returns the columns of `schema`, to which `block` is appended.
        `extract_keys` is None for blocks with precomputed keys. Each wave joins a subset of the
        blocks to the whole table and writes its result with `keep`, which defaults to `store`.
        """
        spark = self.rows.sparkSession
        num_waves = self.waves(most_waves)
        if not isinstance(table, Shards):
            with ScratchDir(spark) as shard_dir:
                table = Shards.of(table, self.tokens // num_waves, shard_dir)
                return self.join(
                    table,
                    extract_keys,
                    build_columns,
                    schema,
                    scratch,
                    most_waves,
                    keep,
                )
        width = table.width
        num_shards = table.count
        num_tasks = table.buckets
        schema = StructType.fromDDL(f"{schema}, block bigint")
        arrow_schema = to_arrow_schema(schema)

        def build_requests(batches: Batches) -> Batches:
            prepare_worker()
            for block_id, keys in _iter_block_keys(batches, extract_keys):
                shard_ids, offsets = _split_by_shard(keys, num_shards)
                columns = [
                    shard_ids,
                    np.full(len(shard_ids), block_id),
                    pack(keys, offsets),
                ]
                yield pa.record_batch(columns, ["shard", "block", "keys"])
            release_memory()

        def probe_shard(requests: pa.Table, shard: pa.Table) -> pa.Table:
            keys, offsets = unpack(requests["keys"], np.uint64)
            indices, is_found = _search_sorted_hashes(
                unpack(shard["keys"], np.uint64)[0], keys
            )
            matches = np.flatnonzero(is_found)
            dictionary = unpack(shard["numbers"], float)[0].reshape(-1, width)
            codes = unpack(shard["rows"], np.int32)[0].take(indices.take(matches))
            values = dictionary.take(codes, axis=0)
            value_offsets = np.searchsorted(matches, offsets)
            packed = pack(is_found.view(np.uint8), offsets), pack(
                values.ravel(), value_offsets * width
            )
            columns = [requests["shard"], requests["block"], *packed]
            return pa.table(columns, ["shard", "block", "found", "numbers"])

        def build_output(serialized: pa.Table, results: pa.Table) -> pa.Table:
            ((block_id, block),) = _deserialize_blocks(serialized.to_batches())
            # Only the sort order of the keys matters here, and their slots sort the same way.
            keys = (
                extract_keys(block)
                if extract_keys
                else block["slots"].astype(np.uint64)
            )
            columns = list(
                build_columns(block, _expand_lookup_results(keys, results, width))
            )
            return pa.table(
                [*columns, np.full(len(columns[0]), block_id)], schema=arrow_schema
            )

        def join_wave(rows: DataFrame) -> DataFrame:
            key_source = rows.select("block", "arrays" if extract_keys else "keys")
            requests = key_source.mapInArrow(
                build_requests, "shard bigint, block bigint, keys binary"
            )
            cogrouped = _grouped(requests, "shard", num_tasks).cogroup(
                table.rows.groupBy("shard")
            )
            results = _grouped(
                cogrouped.applyInArrow(probe_shard, _ANSWERS),
                "block",
                self.buckets or num_tasks,
            )
            arrays = rows.select("block", "arrays")
            blocks = (
                arrays.groupBy("block")
                if self.buckets
                else _grouped(arrays, "block", num_tasks)
            )
            return (keep or store)(
                blocks.cogroup(results).applyInArrow(build_output, schema), scratch
            )

        # A block id has its partition id in the high bits and its row index in the low bits.
        wave_key = f"(shiftright(block, 33) + block % {1 << 33})"
        df = self.rows if self.buckets else self._for_waves(num_waves)
        wave_dfs = (
            df.where(f"{wave_key} % {num_waves} = {wave}") for wave in range(num_waves)
        )
        return reduce(DataFrame.union, map(join_wave, wave_dfs))

    def _reader(self) -> Callable[[Batches], Iterator[Block]]:
        return lambda batches: (block for _, block in _deserialize_blocks(batches))

    def _for_waves(self, num_waves: int) -> DataFrame:
        return _coalesce_partitions(
            self.rows, self.rows.rdd.getNumPartitions() / num_waves
        )


@dataclass(frozen=True)
class Texts(_Corpus):
    """A corpus of `text` rows whose blocks are rebuilt on each use and never all stored at once.

    The rows are read once per wave. `tokens` is an estimate, used only to size the work.
    """

    block_of: Callable[[pa.RecordBatch], Block]

    @classmethod
    def of(cls, rows: DataFrame, block_of: Callable[[pa.RecordBatch], Block]) -> Texts:
        limit_batch_size(rows.sparkSession)
        return cls(rows, total_text_bytes(rows) // _BYTES_PER_TOKEN, block_of)

    def recode(
        self,
        table: DataFrame,
        with_keys: Callable[[Block], Block],
        block_of: Callable[[Block, np.ndarray], Block],
        stack: ExitStack,
        most_waves: int = 6,
    ) -> list[tuple[Blocks, ScratchDir]]:
        """Like `Blocks.join`, but map each block to a new one and store the results bucketed.

        `with_keys` reduces a block to the `keys` to look up and the arrays that `block_of` needs.
        Each wave writes a set of blocks to its own scratch directory, which is deleted no later
        than when `stack` closes.
        """
        spark = self.rows.sparkSession
        num_waves = self.waves(most_waves)
        build_source_block = self.block_of

        def recode_block(block: Block, values: np.ndarray) -> tuple[list, list]:
            return _serialize_block(block_of(block, values))

        def recode_wave(rows: DataFrame, shards: Shards) -> tuple[Blocks, ScratchDir]:
            output_dir = stack.enter_context(ScratchDir(spark))
            store_bucketed = partial(
                _store_in_buckets, key="block", buckets=shards.buckets
            )
            with ScratchDir(spark) as staging_dir, overriding(
                spark, _NO_SORT_FOR_ONE_BUCKET
            ):
                source = Blocks.of(
                    rows,
                    lambda batch: with_keys(build_source_block(batch)),
                    staging_dir,
                )
                recoded = source.join(
                    shards,
                    None,
                    recode_block,
                    _STORED,
                    output_dir,
                    most_waves=1,
                    keep=store_bucketed,
                )
            return Blocks(recoded, source.tokens, shards.buckets), output_dir

        with ScratchDir(spark) as shard_dir:
            df = self._for_waves(num_waves)
            shards = Shards.of(table, self.tokens // num_waves, shard_dir)
            return [
                recode_wave(filter_to_wave(df, "text", wave, num_waves), shards)
                for wave in range(num_waves)
            ]

    def _reader(self) -> Callable[[Batches], Iterator[Block]]:
        return partial(_build_blocks, self.block_of)

    def _for_waves(self, num_waves: int) -> DataFrame:
        return _coalesce_partitions(
            self.rows, self.tokens / (num_waves * _TOKENS_PER_READER)
        )


def _build_blocks(
    block_of: Callable[[pa.RecordBatch], Block], batches: Batches
) -> Iterator[Block]:
    return (
        block_of(batch[rows])
        for batch in batches
        for rows in slice_by_bytes(batch["text"])
    )


def _coalesce_partitions(rows: DataFrame, tasks: float) -> DataFrame:
    """Coalesce to at most `tasks` partitions, rounded up to a multiple of the core count."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.coalesce(num_cores * max(math.ceil(tasks / num_cores), 1))


def _num_shards(spark: SparkSession, keys: int) -> int:
    return max(keys // _KEYS_PER_SHARD, spark.sparkContext.defaultParallelism)


def _num_tasks(spark: SparkSession, keys: int, each: int = _KEYS_PER_TASK) -> int:
    """Return the task count for a number of keys. Python startup makes tiny tasks too costly."""
    num_cores = spark.sparkContext.defaultParallelism
    return max(math.ceil(keys / each), min(keys // _LEAST_TASK_KEYS, num_cores), 1)


def _grouped(rows: DataFrame, key: str, tasks: int) -> GroupedData:
    return rows.repartition(tasks, key).groupBy(key)


def _serialize_block(block: Block) -> tuple[list, list]:
    block = block | {
        name: _split_byte_planes(block[name])
        for name in _SMALL_NUMBERS
        if name in block
    }
    batch = pa.record_batch(
        {name: to_list_array(a, np.array([0, len(a)])) for name, a in block.items()}
    )
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return [len(block["places"])], [sink.getvalue().to_pybytes()]


def _deserialize_blocks(batches: Batches) -> Iterator[tuple[int, Block]]:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    for batch in batches:
        for block_id, serialized in zip(batch["block"].to_pylist(), batch["arrays"]):
            row = pa.ipc.open_stream(
                serialized.as_buffer(), options=options
            ).read_next_batch()
            named_arrays = ((name, row[name].flatten()) for name in row.schema.names)
            block = {
                name: a if name == "rows" else a.to_numpy() for name, a in named_arrays
            }
            decoded = {
                name: _merge_byte_planes(block[name])
                for name in _SMALL_NUMBERS
                if name in block
            }
            yield block_id, block | decoded


def _iter_block_keys(
    batches: Batches, extract_keys: KeyExtractor | None
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each block's id and sorted distinct keys, from `extract_keys` or the `keys` column."""
    if extract_keys:
        return (
            (block_id, find_runs(np.sort(extract_keys(block)))[0])
            for block_id, block in _deserialize_blocks(batches)
        )
    rows = (batch.slice(i, 1) for batch in batches for i in range(len(batch)))
    return (
        (row["block"][0].as_py(), unpack(row["keys"], np.uint64)[0]) for row in rows
    )


def _split_byte_planes(values: np.ndarray) -> np.ndarray:
    """Byte-shuffle the values for better compression: all first bytes, then all second, etc."""
    return (
        values.view(np.uint8).reshape(-1, values.itemsize).T.ravel().view(values.dtype)
    )


def _merge_byte_planes(split: np.ndarray) -> np.ndarray:
    planes = split.view(np.uint8).reshape(split.itemsize, -1)
    for size in (2, 4, 8)[: split.itemsize.bit_length() - 1]:
        low = planes[::2]
        planes = planes[1::2].astype(f"<u{size}")
        planes <<= 4 * size
        planes |= low
    return planes[0].view(split.dtype)


def _columns_to_pairs(columns: Sequence) -> _Pairs:
    return dict(
        zip(_PAIR, np.broadcast_arrays(*map(np.asarray, columns, _PAIR.values())))
    )


def _pair_batch(columns: Sequence, names: Iterable[str]) -> pa.RecordBatch:
    pairs = _columns_to_pairs(columns)
    return pa.record_batch({name: np.ascontiguousarray(pairs[name]) for name in names})


def _group_by_tag(table: pa.Table) -> Iterator[tuple[int, _Pairs]]:
    """Yield each tag with the remaining columns of its pairs. Untagged pairs get tag 0."""
    pairs = {name: table[name].to_numpy() for name in _SENT}
    if "tag" not in table.column_names:
        yield 0, pairs
        return
    tags, tag_codes = distinct(table["tag"].to_numpy().view(np.int64))
    order = np.argsort(tag_codes.astype(np.min_scalar_type(len(tags))), kind="stable")
    for tag, indices in zip(
        tags.tolist(), np.split(order, np.cumsum(np.bincount(tag_codes)))
    ):
        yield tag, {name: column.take(indices) for name, column in pairs.items()}


def _unpack_pairs(tallies: pa.Table) -> _Pairs:
    arrays = {name: unpack(tallies[name], dtype) for name, dtype in _SENT.items()}
    tags = np.repeat(tallies["tag"].to_numpy(), np.diff(arrays["count"][1]))
    return {"tag": tags} | {name: values for name, (values, _) in arrays.items()}


def _sum_counts_by_key(pairs: _Pairs) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct pair keys, an index where each occurs, and their total counts."""
    keys, order = sort_hashes(pair_hash(pairs["prefix"], pairs["suffix"]))
    keys, offsets = find_runs(keys)
    return (
        keys,
        order.take(offsets[:-1]),
        np.diff(sizes_to_offsets(pairs["count"].take(order)).take(offsets)),
    )


def _take_pairs(pairs: _Pairs, places: np.ndarray, counts: np.ndarray) -> _Pairs:
    return {
        name: counts if name == "count" else pairs[name].take(places) for name in pairs
    }


def _aggregate_pairs(pairs: _Pairs) -> tuple[np.ndarray, _Pairs]:
    """Sum the counts of duplicate pairs, and return the sorted distinct keys and their columns."""
    keys, first_indices, counts = _sum_counts_by_key(pairs)
    return keys, _take_pairs(pairs, first_indices, counts)


def _expand_lookup_results(
    keys: np.ndarray, results: pa.Table, width: int
) -> np.ndarray:
    """Expand the shards' results for the distinct keys to one value per column and input key."""
    keys, order = sort_hashes(keys)
    dense_ranks = np.zeros(len(keys), np.int64)
    np.cumsum(keys[1:] != keys[:-1], out=dense_ranks[1:])
    results = results.sort_by("shard")
    is_found, _ = unpack(results["found"], bool)
    # Row 0 is a NaN sentinel shared by all unmatched keys.
    values = np.append(np.full(width, np.nan), unpack(results["numbers"], float)[0])
    row_indices = np.empty(len(keys), np.int32)
    row_indices[order] = (np.cumsum(is_found, dtype=np.int32) * is_found).take(
        dense_ranks
    )
    return values.reshape(-1, width).take(row_indices, axis=0).T


def _split_by_shard(keys: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the shard ids and offsets for sorted hashes. Shards cover equal hash ranges."""
    return find_runs(((keys >> 32) * np.uint64(shards) >> 32).view(np.int64))


def _search_sorted_hashes(
    sorted_hashes: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's index in `sorted_hashes`, and a mask of the keys that were found.

    Hashes are uniformly distributed, so the high bits locate most keys without a binary search.
    """
    if not len(sorted_hashes):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    low, high = sorted_hashes[0], sorted_hashes[-1]
    shift = max(int(high - low).bit_length() - len(sorted_hashes).bit_length() - 1, 0)
    starts = sizes_to_offsets(
        np.bincount((sorted_hashes - low >> shift).view(np.int64))
    )
    clipped = keys.clip(low, high)
    indices = starts.take((clipped - low >> shift).view(np.int64))
    indices += sorted_hashes.take(indices) < clipped
    unresolved = np.flatnonzero(sorted_hashes.take(indices) < clipped)
    indices[unresolved] = np.searchsorted(sorted_hashes, clipped[unresolved])
    return indices, sorted_hashes.take(indices) == keys
