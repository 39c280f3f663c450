"""Sharding that preserves the corpus's source mixture, by proportional stratified interleaving."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from launchyard.llm.carrying import nest_input_columns, restore_input_columns
from launchyard.operators.ordered import add_row_numbers
from launchyard.operators.skew import lookup
from launchyard.sources.folders import ScratchDir


def assign_shards(df: DataFrame, shards: int, *, seed: int = 0) -> DataFrame:
    """Add a zero-based `shard` and `slot` (position in the shard) to each `(doc_id, source)` row.

    Rows are randomly ranked within each source, then globally sorted by rank divided by source
    size. This spreads every source evenly across the ordering, which is split into equal ranges.
    Shard sizes differ by at most one row, and any range of slots preserves the source proportions.

    Both row numberings are distributed, so a source can be of any size. A null source is its own
    stratum, and every row gets a unique slot, including duplicates and rows with null ids. Existing
    `shard` and `slot` columns are overwritten. Empty input gives an empty result.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    scratch = ScratchDir(df.sparkSession)
    doc_id = col("doc_id")
    keyed_df = nest_input_columns(
        df,
        stratum=struct("source"),
        draw=xxhash64(lit(seed), doc_id),
        doc_id=doc_id,
        # Tie-breaker that lets a large run of duplicate rows be split across partitions.
        split=spark_partition_id(),
    )
    ranked_df = add_row_numbers(
        keyed_df, ["stratum", "draw", "doc_id", "split"], "rank", scratch
    )
    strata_df = scratch.keep(
        ranked_df.groupBy("stratum").agg(
            F.min("rank").alias("first"), count("*").alias("size")
        )
    )
    # A per-source offset stops small sources from all clustering at the same positions.
    offset = pmod(xxhash64(lit(seed), "stratum"), lit(2**32)) / 2**32
    fractions_df = lookup(
        ranked_df, strata_df, ["stratum"], "inner", spread_by="rank"
    ).select(
        "carried",
        "rank",
        ((expr("rank - first") + offset) / col("size")).alias("fraction"),
    )
    ordered_df = add_row_numbers(
        fractions_df, ["fraction", "rank"], "place", scratch, after=-1
    )
    total = strata_df.agg(F.sum("size")).first()[0] or 1
    sharded_df = ordered_df.withColumn(
        "shard", expr(f"int(place * {shards} div {total}L)")
    ).withColumn(
        "slot", expr(f"place - (shard * {total}L + {shards - 1}) div {shards}")
    )
    return restore_input_columns(sharded_df, "shard", "slot")


def write_shards(df: DataFrame, output_dir: str, shards: int, *, seed: int = 0) -> None:
    """Write Parquet files to a new directory, with one `shard=N` partition per shard.

    Reading a shard's files in filename order returns its rows sorted by slot.
    """
    sort_columns = ["shard", "slot"]
    sharded_df = assign_shards(df, shards, seed=seed).repartitionByRange(*sort_columns)
    sharded_df.sortWithinPartitions(*sort_columns).write.parquet(
        output_dir, partitionBy="shard"
    )
