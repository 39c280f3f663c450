"""Tests for ball tree search against a brute-force reference."""

import math
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from launchyard.llm import jobs
from launchyard.llm.ball_tree import BallTree, TreeSearch, top_inner_products
from tests.support.compare import assert_rows

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_knn(queries, vectors, k):
    expected = []
    for query_id, query in queries:
        scores = [
            (-sum(map(int.__mul__, query, v)), n) for n, v in vectors if n != query_id
        ]
        expected += [
            (query_id, r, n, -s) for r, (s, n) in enumerate(sorted(scores)[:k], 1)
        ]
    return expected


def test_nearest_embeddings_ignores_invalid_vectors(spark, sample_dir, write_table):
    table = pq.read_table(f"{sample_dir}/embeddings.parquet")
    rows = list(zip(table["vec_id"].to_pylist(), table["embedding"].to_pylist()))
    vectors = [(n, [math.floor(256 * x) for x in vector]) for n, vector in rows]
    invalid_vectors = [
        None,
        *([9.0] * 63 + [x] for x in (None, math.nan, math.inf, -math.inf)),
    ]
    rows += [(10_000 + 50 * n, vector) for n, vector in enumerate(invalid_vectors)]
    data_dir = write_table(rows, "vec_id bigint, embedding array<float>", "embeddings")
    expected = brute_force_knn([row for row in vectors if row[0] % 50 == 0], vectors, 5)
    assert_rows(jobs.nearest_embeddings(spark, data_dir), expected)


@pytest.mark.parametrize("shard_rows", [60, 5000])
def test_handles_ties_and_skew_across_shard_sizes(documents, shard_rows):
    rng = random.Random(0)
    vectors = [
        (n - 9, [2, 1, -2] if n % 3 == 0 else [rng.randint(-3, 3) for _ in range(3)])
        for n in range(2100)
    ]
    queries = [*vectors[::70], (5000, [0, 0, 0])]
    result_df = top_inner_products(
        documents(queries, VECTOR_SCHEMA),
        documents(vectors, VECTOR_SCHEMA),
        4,
        shard_rows=shard_rows,
        block_rows=12,
    )
    assert_rows(result_df, brute_force_knn(queries, vectors, 4))


def test_handles_ragged_large_duplicate_and_fewer_than_k_vectors(documents):
    vectors = [(1, [2**30 + 1, 3]), (2, [2**30 + 3]), (3, []), (4, [-1, 0, 7])]
    df = documents(
        [*vectors, vectors[0], (None, [5]), (5, None), (6, [1, None])], VECTOR_SCHEMA
    )
    assert_rows(top_inner_products(df, df, 9), brute_force_knn(vectors, vectors, 9))
    empty_df = documents([], VECTOR_SCHEMA)
    assert top_inner_products(df, empty_df, 1).count() == 0
    assert top_inner_products(empty_df, df, 1).count() == 0


def test_bounds_and_shared_threshold_prune_most_comparisons():
    vectors = np.random.default_rng(0).integers(-999, 999, (4096, 3))
    tree = BallTree.build(np.arange(4096), vectors, leaf_size=16)

    def count_comparisons(threshold):
        thresholds = pa.array([threshold], pa.int64())
        query = {
            "query_id": [-1],
            "vector": [[5, -3, 2]],
            "bar_score": thresholds,
            "bar_id": thresholds,
        }
        search = TreeSearch(tree, pa.table(query), 5)
        search.run()
        return search.compared

    assert count_comparisons(10**6) == 0 < count_comparisons(None) < 400
