"""Pack documents into training sequences with an island-model grouping genetic algorithm.

Pieces are hash-partitioned into lots of bounded size, which are packed independently. Each lot has
several islands, which Spark evolves as separate groups. Between epochs, a shuffle migrates each
island's best packing to the next island in a ring topology.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from launchyard.llm.arrays import (
    sizes_to_offsets,
    parent_indices,
    pack,
    find_runs,
    unpack,
)
from launchyard.llm.batching import (
    Batches,
    limit_batch_size,
    release_memory,
    slice_by_bytes,
    select_texts,
)
from launchyard.llm.carrying import nest_input_columns, restore_input_columns
from launchyard.llm.grouping_genetics import Island
from launchyard.llm.tokenizing import Encoder, read_tokenizer
from launchyard.operators.picking import first_per_key
from launchyard.session import get_shuffle_partitions
from launchyard.sources.folders import ScratchDir

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_PACKINGS_SCHEMA = "lot bigint, island bigint, sizes binary, packing binary, bins bigint, evenness bigint"


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm settings. An island stops early once it reaches the lower bound on bins."""

    lot_pieces: int = 8192
    islands: int = 3
    population: int = 6
    epochs: int = 3
    children_per_epoch: int = 30
    seed: int = 0


def split_into_pieces(
    docs: DataFrame,
    capacity: int,
    *,
    tokenizer_path: str | None = None,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each text, append `eos_id`, and return `(doc_id, piece, start, length, ids)` rows.

    Only documents with more than `capacity` tokens are split. The first piece may be shorter, and
    the rest are full. `start` is the piece's token offset in the document, and `ids` holds its
    token ids as little-endian 32-bit integers. A null text yields only `eos_id`. Every row is a
    document, including duplicates and rows with a null id. Other columns are ignored. Empty input
    gives empty output.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        {"file": read_tokenizer(tokenizer_path)}
    )

    def tokenize_and_split(batches: Batches) -> Batches:
        # Workers reuse broadcast values across tasks, so an encoder stored here keeps its cache.
        state = tokenizer_bc.value
        encoder = state["encoder"] = state.get("encoder") or Encoder(state["file"])
        for batch in batches:
            for rows in slice_by_bytes(batch["text"]):
                ids, offsets = encoder.encode(batch["text"][rows])
                ids = np.insert(ids, offsets[1:], eos_id)
                sizes = np.diff(offsets) + 1
                piece_offsets = sizes_to_offsets(-(-sizes // capacity))
                doc_idx = parent_indices(piece_offsets)
                piece_idx = np.arange(len(doc_idx)) - piece_offsets[doc_idx]
                length = np.where(
                    piece_idx == 0, (sizes[doc_idx] - 1) % capacity + 1, capacity
                )
                token_offsets = sizes_to_offsets(length)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows].take(doc_idx),
                        "piece": piece_idx.astype(np.int32),
                        "start": token_offsets[:-1] - sizes_to_offsets(sizes)[doc_idx],
                        "length": length,
                        "ids": pack(ids, token_offsets),
                    }
                )
                release_memory()

    limit_batch_size(docs.sparkSession)
    texts = select_texts(docs).withColumn("text", make_valid_utf8("text"))
    return texts.mapInArrow(tokenize_and_split, _PIECES_SCHEMA)


def pack_pieces(
    pieces: DataFrame, capacity: int, config: EvolutionConfig = EvolutionConfig()
) -> DataFrame:
    """Bin-pack rows by `length`, adding a `sequence_id` and an `offset`, contiguous from 0.

    No sequence exceeds `capacity`, and no lot uses more sequences than best-fit decreasing would.
    The search uses only the lengths. Duplicate rows are packed separately, and existing
    `sequence_id` and `offset` columns are overwritten. Empty input gives empty output.
    """
    rows = nest_input_columns(
        pieces, length=col("length").cast("int"), row=monotonically_increasing_id()
    )
    rows = ScratchDir(pieces.sparkSession).keep(rows)
    n_short, n_invalid = rows.selectExpr(
        f"count_if(length < {capacity})",
        f"count_if((length BETWEEN 1 AND {capacity}) IS NOT TRUE)",
    ).first()
    if n_invalid:
        raise ValueError(f"{n_invalid} pieces have no length from 1 to {capacity}.")
    lot_id = pmod(xxhash64("row"), lit(max(1, math.ceil(n_short / config.lot_pieces))))
    short_pieces = rows.where(f"length < {capacity}")
    lots = short_pieces.select(lot_id.alias("lot"), "row", "length")

    packings = lots.groupBy("lot").applyInArrow(
        lambda lot: _init_islands(lot, config), _PACKINGS_SCHEMA
    )
    for epoch in range(config.epochs):
        packings = _run_epoch(packings, capacity, config, epoch)
    best = first_per_key(
        packings.drop("sizes", "island"), ["lot"], ["bins", "evenness", "packing"]
    )
    assignments = (
        lots.groupBy("lot")
        .cogroup(best.groupBy("lot"))
        .applyInArrow(
            _assign_bin_offsets, "row bigint, sequence_id bigint, offset bigint"
        )
    )
    full_pieces = rows.where(f"length = {capacity}").selectExpr(
        "*", "row AS sequence_id", "0L AS offset"
    )
    return restore_input_columns(
        short_pieces.join(assignments, "row").unionByName(full_pieces),
        "sequence_id",
        "offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Combine packed `split_into_pieces` output into sequences.

    Returns one `(sequence_id, ids, doc_ids, offsets)` row per sequence.
    """
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def _sort_by_length_desc(lot: pa.Table) -> pa.Table:
    return lot.sort_by([("length", "descending"), ("row", "ascending")])


def _init_islands(lot: pa.Table, config: EvolutionConfig) -> pa.Table:
    """Return one row per island of a lot, with the piece sizes and an empty packing."""
    sizes = _sort_by_length_desc(lot)["length"].to_numpy().tobytes()
    return _packing_rows(
        lot, list(range(config.islands)), sizes, [(b"", 0, 0)] * config.islands
    )


def _run_epoch(
    packings: DataFrame, capacity: int, config: EvolutionConfig, epoch: int
) -> DataFrame:
    # The rows are few but expensive to process, so Spark must not coalesce their partitions.
    islands = packings.repartition(
        get_shuffle_partitions(packings.sparkSession), "lot", "island"
    )
    return islands.groupBy("lot", "island").applyInArrow(
        lambda group: _evolve_island(group, capacity, config, epoch), _PACKINGS_SCHEMA
    )


def _evolve_island(
    group: pa.Table, capacity: int, config: EvolutionConfig, epoch: int
) -> pa.Table:
    """Evolve one island for an epoch, and migrate a copy of its best packing to the next island."""
    lot_id, island_id, sizes = (
        group[name][0].as_py() for name in ("lot", "island", "sizes")
    )
    rng = np.random.default_rng([config.seed, lot_id, island_id, epoch])
    island = Island(np.frombuffer(sizes, np.int32), capacity, rng)
    # Row order is nondeterministic, so sort to make a retried task give the same result.
    incoming = unpack(group.sort_by("packing")["packing"], np.int32)[0].reshape(
        -1, len(sizes) // 4
    )
    packings = list(incoming) or island.founders(config.population)
    packings = island.evolve(packings, config.population, config.children_per_epoch)
    rows = [
        (packing.astype(np.int32).tobytes(), *island.cost(packing))
        for packing in packings
    ]
    target_islands = [(island_id + 1) % config.islands] + [island_id] * len(rows)
    return _packing_rows(group, target_islands, sizes, rows[:1] + rows)


def _packing_rows(
    group: pa.Table, islands: list[int], sizes: bytes, rows: list[tuple]
) -> pa.Table:
    columns = (
        pa.repeat(group["lot"][0], len(rows)),
        islands,
        [sizes] * len(rows),
        *zip(*rows),
    )
    return pa.table(
        list(map(pa.array, columns)),
        [f.split()[0] for f in _PACKINGS_SCHEMA.split(",")],
    )


def _assign_bin_offsets(lot: pa.Table, best: pa.Table) -> pa.Table:
    """Use each bin's first row id as its `sequence_id`, and give its pieces contiguous offsets."""
    packing = unpack(best["packing"], np.int32)[0]
    order = np.argsort(packing, kind="stable")
    lot = _sort_by_length_desc(lot).take(order)
    _, bin_offsets = find_runs(packing[order])
    bin_starts = bin_offsets[parent_indices(bin_offsets)]
    token_offsets = sizes_to_offsets(lot["length"].to_numpy())
    row_ids = lot["row"].to_numpy()
    offsets = token_offsets[:-1] - token_offsets[bin_starts]
    return pa.table(
        {"row": row_ids, "sequence_id": row_ids[bin_starts], "offset": offsets}
    )
