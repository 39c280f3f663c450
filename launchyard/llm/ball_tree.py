"""Exact top-k search by inner product, with ball trees and branch and bound (Ram and Gray, 2012).

Candidates are hash-partitioned into shards, with one tree each, and queries into blocks. Shards
are searched in waves of increasing size. Each query's kth best result so far is its pruning
threshold for all shards in the next wave. Nothing is broadcast, and a task holds one tree and one
block at a time.
"""

from __future__ import annotations

import io
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    transform,
    when,
    xxhash64,
)

from launchyard.llm.batching import Batches, limit_batch_size
from launchyard.sources.folders import ScratchDir

_LEAF_SIZE = 256
# Each wave multiplies the cumulative number of searched shards by this factor.
_WAVE_GROWTH_FACTOR = 8
# Allows for floating-point error in a bound, relative to the magnitude of its terms.
_BOUND_TOLERANCE = 1e-9

_NO_SCORE = np.iinfo(np.int64).min
_NO_ID = np.iinfo(np.int64).max
_HITS_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


def quantize(vector: Column, scale: int) -> Column:
    """Map each component to floor(scale * x); null if any is null or non-finite, or for null input."""
    doubles = vector.cast("array<double>")
    all_finite = forall(doubles, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return when(all_finite, transform(doubles, lambda x: floor(x * scale)))


@dataclass(frozen=True)
class BallTree:
    """An array-backed balanced tree. Node n has children 2n + 1 and 2n + 2, and the vectors from
    `spans[n, 0]` up to `spans[n, 1]`, all of which lie within `radii[n]` of `centres[n]`.
    """

    ids: np.ndarray
    vectors: np.ndarray
    spans: np.ndarray
    centres: np.ndarray
    radii: np.ndarray
    lowest_ids: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, vectors: np.ndarray, leaf_size: int = _LEAF_SIZE
    ) -> BallTree:
        """Build the tree, splitting each node at the median along an axis between distant pivots."""
        num_internal_nodes = 2 ** max(0, (len(ids) // leaf_size).bit_length() - 1) - 1
        order = np.argsort(ids)
        spans = [(0, len(ids))]
        balls = []
        for node in range(2 * num_internal_nodes + 1):
            start, end = spans[node]
            members = order[start:end]
            points = vectors[members].astype(float)
            centre = points.mean(axis=0)
            distances = np.linalg.norm(points - centre, axis=1)
            balls.append((centre, distances.max(), ids[members].min()))
            if node < num_internal_nodes:
                left_pivot = points[distances.argmax()]
                right_pivot = points[
                    np.linalg.norm(points - left_pivot, axis=1).argmax()
                ]
                order[start:end] = members[
                    np.argsort(points @ (right_pivot - left_pivot), kind="stable")
                ]
                spans += [(start, (start + end) // 2), ((start + end) // 2, end)]
        return cls(
            ids[order], vectors[order], np.array(spans), *map(np.array, zip(*balls))
        )


class TreeSearch:
    """A vectorized search of one tree for a block of queries.

    Row q of `scores` and `ids` holds the top k results of query q, initialized to k copies of its
    pruning threshold (its kth best result in other shards). `compared` counts inner products.
    """

    def __init__(self, tree: BallTree, queries: pa.Table, k: int):
        self._tree, self._k = tree, k
        self._query_ids = queries["query_id"].to_numpy()
        self._queries = _to_matrix(queries["vector"], tree.vectors.shape[1])
        self._points = self._queries.astype(float)
        self._norms = np.linalg.norm(self._points, axis=1)
        self._longest = np.linalg.norm(tree.centres[0]) + tree.radii[0]
        max_score = self._norms.max() * self._longest
        if max_score >= 2**63:
            raise OverflowError(
                "The inner products of these vectors may not fit 64 bits."
            )
        # Float multiplication is much faster, and is exact for integers in this range.
        self._exact_type = np.float64 if max_score < 2**52 else np.int64
        self._bar_ids = queries["bar_id"].fill_null(_NO_ID).to_numpy()[:, None]
        self._bar_scores = queries["bar_score"].fill_null(_NO_SCORE).to_numpy()[:, None]
        self.ids, self.scores = self._bar_ids.repeat(k, 1), self._bar_scores.repeat(
            k, 1
        )
        self.compared = 0

    def run(self) -> pa.RecordBatch:
        """Search the tree and return the results that beat each query's pruning threshold."""
        query_indices = np.arange(len(self._queries))
        self._visit(0, query_indices, self._bounds(0, query_indices))
        is_new = (self.ids != self._bar_ids) | (self.scores != self._bar_scores)
        query_ids = self._query_ids[np.nonzero(is_new)[0]]
        return pa.record_batch(
            {
                "query_id": query_ids,
                "vec_id": self.ids[is_new],
                "score": self.scores[is_new],
            }
        )

    def _bounds(self, node: int, query_indices: np.ndarray) -> np.ndarray:
        """Return an upper bound on each query's score against any vector in the node."""
        radius = self._tree.radii[node] + _BOUND_TOLERANCE * self._longest
        return (
            self._points[query_indices] @ self._tree.centres[node]
            + self._norms[query_indices] * radius
        )

    def _visit(self, node: int, query_indices: np.ndarray, bounds: np.ndarray) -> None:
        bounds = np.floor(bounds)
        kth_scores = self.scores[query_indices, -1]
        wins_ties = self._tree.lowest_ids[node] < self.ids[query_indices, -1]
        query_indices = query_indices[
            (bounds > kth_scores) | ((bounds == kth_scores) & wins_ties)
        ]
        if not len(query_indices):
            return
        left, right = 2 * node + 1, 2 * node + 2
        if left >= len(self._tree.spans):
            self._scan(node, query_indices)
            return
        # Each query visits the child with the higher bound first.
        left_bounds = self._bounds(left, query_indices)
        right_bounds = self._bounds(right, query_indices)
        left_first = left_bounds >= right_bounds
        self._visit(left, query_indices[left_first], left_bounds[left_first])
        self._visit(right, query_indices, right_bounds)
        self._visit(left, query_indices[~left_first], left_bounds[~left_first])

    def _scan(self, leaf: int, query_indices: np.ndarray) -> None:
        members = slice(*self._tree.spans[leaf])
        ids = self._tree.ids[members]
        vectors = self._tree.vectors[members].astype(self._exact_type)
        scores = (
            self._queries[query_indices].astype(self._exact_type) @ vectors.T
        ).astype(np.int64)
        self.compared += scores.size
        rows, columns = np.nonzero(scores >= self.scores[query_indices, -1:])
        not_self_match = ids[columns] != self._query_ids[query_indices[rows]]
        rows = rows[not_self_match]
        columns = columns[not_self_match]

        updated_queries = query_indices[np.unique(rows)]
        all_queries = np.append(updated_queries.repeat(self._k), query_indices[rows])
        all_scores = np.append(self.scores[updated_queries], scores[rows, columns])
        all_ids = np.append(self.ids[updated_queries], ids[columns])
        order = np.lexsort((all_ids, ~all_scores, all_queries))
        top_k = order[
            np.searchsorted(all_queries[order], updated_queries)[:, None]
            + np.arange(self._k)
        ]
        self.scores[updated_queries], self.ids[updated_queries] = (
            all_scores[top_k],
            all_ids[top_k],
        )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    shard_rows: int = 8192,
    block_rows: int = 2048,
) -> DataFrame:
    """Return `(query_id, rank, vec_id, score)` for up to `k` top candidates per query.

    Both DataFrames need a `vec_id` and an integer `vector`, e.g. from `quantize`. The score is the
    exact inner product, with ties broken by lowest id. A query never matches its own id. Vectors
    of different lengths are zero-padded. Rows with a null id, vector or component are dropped, and
    rows are deduplicated by id, keeping the lexicographically smallest vector. Other columns are
    ignored, and the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    spark = candidates.sparkSession
    limit_batch_size(spark)
    scratch = ScratchDir(spark)
    candidates, num_shards = _partition_vectors(
        candidates, "shard", shard_rows, scratch
    )
    queries, num_blocks = _partition_vectors(queries, "block", block_rows, scratch)
    queries = queries.withColumnRenamed("vec_id", "query_id")
    trees = scratch.keep(
        candidates.groupBy("shard").applyInArrow(
            _build_serialized_tree, "shard bigint, tree binary"
        )
    )

    def search(batches: Batches) -> Batches:
        for batch in batches:
            for serialized_tree, block in zip(batch["tree"], batch["queries"]):
                tree = BallTree(**np.load(io.BytesIO(serialized_tree.as_py())))
                yield TreeSearch(
                    tree, pa.Table.from_struct_array(block.values), k
                ).run()

    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    top_k = spark.createDataFrame([], f"{_HITS_SCHEMA}, rank int").where("false")
    start_shard = 0
    while start_shard < num_shards:
        end_shard = min(num_shards, max(1, start_shard * _WAVE_GROWTH_FACTOR))
        thresholds = top_k.where(f"rank = {k}").selectExpr(
            "query_id", "score AS bar_score", "vec_id AS bar_id"
        )
        wave_trees = trees.where(col("shard").between(start_shard, end_shard - 1))
        wave_trees = wave_trees.withColumn(
            "block", expr(f"explode(sequence(0L, {num_blocks - 1}L))")
        )
        hits = (
            queries.join(thresholds, "query_id", "left")
            .groupBy("block")
            .agg(
                expr(
                    "collect_list(struct(query_id, vector, bar_score, bar_id)) AS queries"
                )
            )
            .withColumn(
                "shard", expr(f"explode(sequence({start_shard}L, {end_shard - 1}L))")
            )
            # Spark's size estimates ignore the exploded rows, so prevent it broadcasting either side.
            .join(wave_trees.hint("merge"), ["shard", "block"])
            .mapInArrow(search, _HITS_SCHEMA)
        )
        all_hits = hits.unionByName(top_k.drop("rank"))
        ranked = all_hits.withColumn("rank", row_number().over(rank_window))
        top_k = scratch.keep(ranked.where(f"rank <= {k}"))
        start_shard = end_shard
    return top_k.select("query_id", "rank", "vec_id", "score")


def _partition_vectors(
    df: DataFrame, partition_col: str, target_rows: int, scratch: ScratchDir
) -> tuple[DataFrame, int]:
    """Return valid vectors hashed into partitions of about `target_rows`, and the partition count."""
    typed_vectors = df.select(
        col("vec_id").cast("bigint"), col("vector").cast("array<bigint>")
    )
    valid_vectors = typed_vectors.where(
        "vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    )
    valid_vectors = scratch.keep(
        valid_vectors.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    )
    num_partitions = max(1, math.ceil(valid_vectors.count() / target_rows))
    return (
        valid_vectors.withColumn(
            partition_col, pmod(xxhash64("vec_id"), lit(num_partitions))
        ),
        num_partitions,
    )


def _to_matrix(vectors: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Stack vectors as rows, zero-padded or truncated to `width` (default: the maximum length)."""
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(lengths.max(), width or 0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :width]


def _build_serialized_tree(shard: pa.Table) -> pa.Table:
    vectors = _to_matrix(shard["vector"])
    min_dtype = np.min_scalar_type(
        min(vectors.min(initial=-1), ~vectors.max(initial=0))
    )
    buffer = io.BytesIO()
    np.savez(
        buffer,
        **vars(BallTree.build(shard["vec_id"].to_numpy(), vectors.astype(min_dtype))),
    )
    return pa.table({"shard": shard["shard"][:1], "tree": [buffer.getvalue()]})
