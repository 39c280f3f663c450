"""Graph traversal and connected components in a logarithmic number of iterations."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from launchyard.operators.skew import lookup
from launchyard.sources.folders import ScratchDir

_WALK_SCHEMA = "node bigint, reached bigint, hops bigint, stopped boolean"

# A block holds at most 2 ** 16 nodes, regardless of graph topology.
BLOCK_BITS = 16


def _traverse_block(block: pa.Table) -> pa.Table:
    """Advance each walk by pointer jumping for as long as it stays within the block."""
    block = block.sort_by("node")
    node, reached, hops, stopped = (
        block[name].to_numpy().copy() for name in ("node", "reached", "hops", "stopped")
    )
    for _ in range(len(node).bit_length()):
        reached_idx = np.searchsorted(node, reached).clip(max=len(node) - 1)
        active = ~stopped & (node[reached_idx] == reached)
        next_idx = reached_idx[active]
        hops[active] += hops[next_idx]
        reached[active], stopped[active] = reached[next_idx], stopped[next_idx]
    return pa.table(
        {"node": node, "reached": reached, "hops": hops, "stopped": stopped}
    )


def find_terminal_nodes(
    edges: DataFrame, scratch: ScratchDir, block_bits: int = BLOCK_BITS
) -> DataFrame:
    """Follow `(node, target)` edges to their terminal nodes and return `(node, last, hops)`.

    Each node must appear once, and its target must be another node, itself, or null. `last` and
    `hops` are null if the walk enters a cycle. Edges between nearby ids are traversed locally in
    each task, one block at a time. Only nodes where walks enter another block then need
    distributed pointer jumping, in which each iteration doubles the length of every walk.
    """
    initial_walks = edges.selectExpr(
        "node",
        "coalesce(target, node) AS reached",
        "bigint(target IS NOT NULL) AS hops",
        "target IS NULL AS stopped",
        f"shiftright(node, {block_bits}) AS block",
    )
    walks = scratch.keep(
        initial_walks.groupBy("block").applyInArrow(_traverse_block, _WALK_SCHEMA)
    )
    active_walks = walks.where("NOT stopped")
    if not active_walks.isEmpty():
        boundary_walks = walks.join(
            active_walks.selectExpr("reached AS node").distinct(), "node"
        )
        walks = _extend(walks, _resolve_by_pointer_jumping(boundary_walks, scratch))
    return walks.selectExpr(
        "node", "IF(stopped, reached, NULL) AS last", "IF(stopped, hops, NULL) AS hops"
    )


def _resolve_by_pointer_jumping(walks: DataFrame, scratch: ScratchDir) -> DataFrame:
    walks = scratch.keep(walks)
    prev_active_count = None
    # Each iteration terminates at least one walk, unless all remaining walks are stuck in cycles.
    while (active_count := walks.where("NOT stopped").count()) not in (
        0,
        prev_active_count,
    ):
        walks = scratch.keep(_extend(walks, walks))
        prev_active_count = active_count
    return walks


def _extend(walks: DataFrame, next_walks: DataFrame) -> DataFrame:
    """Extend each active walk with the walk in `next_walks` that starts at its current node."""
    segments = next_walks.selectExpr(
        "node AS reached", "struct(reached, hops, stopped) AS leg"
    )
    joined = lookup(
        walks.where("NOT stopped"), segments, ["reached"], "inner", spread_by="node"
    )
    extended = joined.selectExpr(
        "node", "leg.reached", "hops + leg.hops AS hops", "leg.stopped"
    )
    return walks.where("stopped").unionByName(extended)


def connected_components(edges: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Return `(node, component)` for `(a, b)` edges, labelling components by minimum node id.

    Each node points to its lowest neighbour, the resulting trees are contracted to their roots, and
    the contracted graph is solved recursively. Every two rounds at least halve the node count.
    """
    oriented = edges.where("a <> b").selectExpr(
        "greatest(a, b) AS a", "least(a, b) AS b"
    )
    edges = scratch.keep(oriented.distinct())
    if edges.isEmpty():
        return edges.toDF("node", "component").where("false")
    endpoints = edges.selectExpr("stack(2, a, b, b, NULL) AS (node, target)")
    parents = endpoints.groupBy("node").agg(F.min("target").alias("target"))
    roots = find_terminal_nodes(parents, scratch).selectExpr(
        "node", "last AS component"
    )
    contracted = _relabel(
        _relabel(edges, "a", roots, spread_by="b"), "b", roots, spread_by="a"
    )
    return _relabel(
        roots, "component", connected_components(contracted, scratch), spread_by="node"
    )


def _relabel(
    df: DataFrame, column: str, components: DataFrame, spread_by: str
) -> DataFrame:
    """Replace node ids in `column` with their component ids, leaving unmatched ids unchanged."""
    joined = lookup(df, components.toDF(column, "label"), [column], spread_by=spread_by)
    return joined.withColumn(column, coalesce("label", column)).select(*df.columns)
