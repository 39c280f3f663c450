"""Mix sources to target weights using capped water-filling and seeded resampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expr,
    isnull,
    least,
    lit,
    shiftright,
    struct,
    when,
    xxhash64,
)

from launchyard.llm.batching import limit_batch_size, word_count
from launchyard.llm.carrying import nest_input_columns, restore_input_columns
from launchyard.llm.copies import number_duplicates
from launchyard.operators.ordered import add_row_numbers
from launchyard.operators.skew import lookup
from launchyard.sources.folders import ScratchDir

# Word counts are summed in 2 ** 12 hash ranges per source, so only one range per source is sorted.
_RANGE_BITS = 12


def _source_key() -> Column:
    """Wrap `source` in a struct to get a null-safe join key."""
    return struct(col("source").cast("string").alias("source")).alias("key")


def round_robin_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return `(source, weight)`, assigning weights round-robin in code point order, nulls last."""
    sources = docs.select(col("source").cast("string")).distinct()
    sources = sources.withColumn("last", isnull("source"))
    ranked = add_row_numbers(
        sources, ["last", "source"], "rank", ScratchDir(docs.sparkSession), after=-1
    )
    weights = array(*(lit(float(weight)) for weight in cycle))
    return ranked.select(
        "source", weights[(ranked.rank % len(cycle)).cast("int")].alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Annotate each `(doc_id, text, source)` row with the number of times it appears in the mix.

    `budget` times the total word count is split across sources by `weights`, a `(source, weight)`
    table. Each source is capped at `max_epochs` times its own word count, and the excess is
    redistributed by weight. A source is repeated for as many full epochs as fit its target. More
    documents are then sampled in seeded random order, to within half a document of the target.

    Adds `size` (word count), `source_size`, `target`, `copies` and `taken` (size times copies),
    replacing columns of the same names. A null text has no words, and null is treated as a separate
    source. Sources without a positive weight are not sampled. Rows are sampled individually,
    including duplicates and rows without an ID. Empty input produces empty output.
    """
    plan = _build_mix_plan(docs, weights, budget, max_epochs, seed)
    annotated = plan.withColumn("taken", expr("size * copies"))
    return restore_input_columns(
        annotated, "size", "source_size", "target", "taken", "copies"
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Return each input row unchanged, repeated as many times as `plan_mix` specifies."""
    plan = _build_mix_plan(docs, weights, budget, max_epochs, seed)
    return restore_input_columns(
        plan.selectExpr("carried", "explode(array_repeat(0, int(copies)))")
    )


def allocate_capped_targets(sources: DataFrame, total: float) -> DataFrame:
    """Add each source's `target`: its share of `total` by `weight`, limited to its `cap`.

    Each iteration clamps the sources that reach their cap and raises the fill level for the rest.
    If the caps sum to less than `total`, every weighted source is allocated its cap.
    """
    fill_level, prev_num_capped = 0.0, None
    while True:
        is_capped = col("cap") <= col("weight") * fill_level
        num_capped, capped_total, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, sources.cap)),
            F.sum(when(~is_capped, sources.weight)),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.withColumn(
                "target", least(sources.cap, sources.weight * fill_level)
            )
        fill_level = max(fill_level, (total - (capped_total or 0)) / uncapped_weight)
        prev_num_capped = num_capped


def _build_mix_plan(
    docs: DataFrame, weights: DataFrame, budget: float, max_epochs: float, seed: int
) -> DataFrame:
    limit_batch_size(docs.sparkSession)
    scratch = ScratchDir(docs.sparkSession)
    text_hash = xxhash64(col("text").cast("string"))
    rows = nest_input_columns(
        docs, key=_source_key(), doc_id=col("doc_id"), version=text_hash
    )
    rows = number_duplicates(rows, "key", "version").select(
        "carried",
        "key",
        word_count(col("carried.text")).alias("size"),
        xxhash64(lit(seed), "doc_id", "copy").alias("draw"),
    )
    doc_sizes = scratch.keep(rows.select("key", "size", "draw"))
    source_weights = (
        weights.where("weight > 0")
        .groupBy(_source_key())
        .agg(F.sum("weight").alias("given"))
    )
    sources = scratch.keep(
        doc_sizes.groupBy("key")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "key", "left")
        .selectExpr("key", "source_size", "double(coalesce(given, 0)) AS weight")
        .withColumn("cap", col("source_size") * float(max_epochs))
    )
    total = budget * (sources.agg(F.sum("source_size")).first()[0] or 0)
    targets = allocate_capped_targets(sources, total).withColumn(
        "epochs", expr("coalesce(floor(try_divide(target, source_size)), 0)")
    )
    plan = scratch.keep(
        targets.join(_partial_epoch_cutoffs(doc_sizes, targets, scratch), "key", "left")
    )
    return lookup(
        rows, plan, ["key"], spread_by="draw", keys_from=doc_sizes
    ).withColumn("copies", expr("epochs + IF(draw <= last_draw, 1, 0)"))


def _partial_epoch_cutoffs(
    doc_sizes: DataFrame, targets: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Return `(key, last_draw)`, the inclusive sampling cutoff for each source's partial epoch."""
    low_bits = 64 - _RANGE_BITS
    bucketed = doc_sizes.withColumn("range", shiftright("draw", low_bits))
    cutoff_ranges = scratch.keep(
        bucketed.groupBy("key", "range")
        .agg(F.sum("size").alias("words"))
        .withColumn(
            "upto", F.sum("words").over(Window.partitionBy("key").orderBy("range"))
        )
        .join(targets.selectExpr("key", "target - epochs * source_size AS rest"), "key")
        .where("upto - words < rest AND rest <= upto")
        .selectExpr("key", "range", "rest - (upto - words) AS rest")
    )
    range_window = Window.partitionBy("key", "range").orderBy("draw")
    prev_range_end = f"try_subtract(shiftleft(range, {low_bits}), 1)"
    return (
        lookup(bucketed, cutoff_ranges, ["key", "range"], "inner", spread_by="draw")
        .groupBy("key", "range", "rest", "draw")
        .agg(F.sum("size").alias("words"))
        .withColumn("upto", F.sum("words").over(range_window))
        .groupBy("key")
        .agg(
            expr(
                f"max(IF(upto - words / 2 <= rest, draw, {prev_range_end})) AS last_draw"
            )
        )
    )
