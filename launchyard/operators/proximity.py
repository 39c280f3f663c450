"""Grid-based single-linkage clustering that avoids comparing all pairs of points.

Space is divided into cells small enough that all points in a cell are within the radius of each
other. Clustering then reduces to finding *connected* cells: nearby cells with at least one pair of
points, one from each cell, within the radius.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, floor

from launchyard.operators.graph import connected_components
from launchyard.operators.skew import lookup
from launchyard.sources.folders import ScratchDir

_AXES = ("x", "y", "z")
# Cell side as a fraction of the radius, chosen so the diagonal is just under the radius. Connected
# cells are then at most two cells apart on each axis; each pair is checked in one direction only.
_CELL_SIDE = 0.577
_NEIGHBOUR_OFFSETS = [
    offset for offset in itertools.product(range(-2, 3), repeat=3) if offset > (0, 0, 0)
]
# Each refinement splits a box four ways per axis. The last level is the limit of double precision.
_SPLIT_FACTOR = 4
_MAX_REFINEMENT_LEVEL = 24


def proximity_clusters(
    points: DataFrame, radius: float, scratch: ScratchDir
) -> DataFrame:
    """Return `(id, cluster)` for `(id, x, y, z)` points, labelling clusters by minimum id."""
    cell_size = radius * _CELL_SIDE
    cells = scratch.keep(_compute_bounding_boxes(points, cell_size))
    edges = _find_connected_cells(points, cells, cell_size, radius, scratch)
    cell_clusters = cells.join(
        connected_components(edges, scratch), "node", "left"
    ).selectExpr("key", "coalesce(component, node) AS cluster")
    point_cells = points.select("id", _cell_key(cell_size).alias("key"))
    return lookup(
        point_cells, scratch.keep(cell_clusters), ["key"], "inner", spread_by="id"
    ).drop("key")


def _cell_key(cell_size: float) -> Column:
    return array(*(floor(col(axis) / cell_size) for axis in _AXES))


def _compute_bounding_boxes(points: DataFrame, cell_size: float) -> DataFrame:
    """Return each non-empty cell's `key`, `node` (minimum id) and `box` (bounds and one point)."""
    low = ", ".join(f"min({axis}) AS {axis}" for axis in _AXES)
    high = ", ".join(f"max({axis}) AS {axis}" for axis in _AXES)
    point = ", ".join(f"min_by({axis}, id) AS {axis}" for axis in _AXES)
    box = f"struct(struct({low}) AS low, struct({high}) AS high, struct({point}) AS point)"
    return points.groupBy(_cell_key(cell_size).alias("key")).agg(
        F.min("id").alias("node"), expr(box).alias("box")
    )


def _is_within_radius(radius: float, axis_distance_template: str) -> Column:
    squares = (f"pow({axis_distance_template.format(axis)}, 2)" for axis in _AXES)
    return expr(" + ".join(squares)) <= radius**2


def _find_connected_cells(
    points: DataFrame,
    cells: DataFrame,
    cell_size: float,
    radius: float,
    scratch: ScratchDir,
) -> DataFrame:
    """Return `(a, b)` edges between connected cells.

    A pair of boxes is pruned if their bounds are too far apart, and accepted if their
    representative points are within the radius. Remaining pairs are subdivided until resolved.
    """
    gap_template = (
        "greatest(box_a.low.{0} - box_b.high.{0}, box_b.low.{0} - box_a.high.{0}, 0)"
    )
    is_candidate = _is_within_radius(radius, gap_template)
    is_connected = _is_within_radius(radius, "box_a.point.{0} - box_b.point.{0}")

    pairs = _find_candidate_cell_pairs(cells)
    edges = None
    for level in range(1, _MAX_REFINEMENT_LEVEL + 1):
        candidates = scratch.keep(
            pairs.where(is_candidate).select(
                "a", "b", "key_a", "key_b", is_connected.alias("touches")
            )
        )
        new_edges = candidates.where("touches").select("a", "b")
        edges = new_edges if edges is None else edges.union(new_edges)
        unresolved = candidates.join(new_edges, ["a", "b"], "left_anti").drop("touches")
        if unresolved.isEmpty():
            break
        subcells = _compute_bounding_boxes(points, cell_size / _SPLIT_FACTOR**level)
        pairs = _split(_split(unresolved, subcells, "a"), subcells, "b")
    return edges


def _find_candidate_cell_pairs(cells: DataFrame) -> DataFrame:
    offsets = ", ".join(f"array{offset}" for offset in _NEIGHBOUR_OFFSETS)
    return (
        cells.selectExpr("*", f"explode(array({offsets})) AS step")
        .selectExpr(
            "node AS a",
            "key AS key_a",
            "box AS box_a",
            "zip_with(key, step, (place, move) -> place + move) AS key_b",
        )
        .join(cells.selectExpr("node AS b", "key AS key_b", "box AS box_b"), "key_b")
    )


def _split(pairs: DataFrame, subcells: DataFrame, side: str) -> DataFrame:
    """Replace the cell on one side of each pair with its non-empty subcells (at most 64)."""
    key = f"key_{side}"
    by_parent = subcells.selectExpr(
        f"transform(key, place -> (place - pmod(place, {_SPLIT_FACTOR})) div {_SPLIT_FACTOR}) AS {key}",
        "key AS part",
        f"box AS box_{side}",
    )
    return pairs.join(by_parent, key).drop(key).withColumnRenamed("part", key)
