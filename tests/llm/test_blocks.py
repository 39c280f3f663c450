"""Tests that counts and joins over hashes are exact and avoid unnecessary work."""

from collections import Counter

import numpy as np
import pytest

from launchyard.llm import arrays, blocks
from launchyard.llm.blocks import Blocks
from launchyard.session import overriding
from tests.support.compare import assert_rows

TEXTS = ["1 1 2 3", "1 2 4", "1 2 5 6 7 8 9"]
COUNTS = Counter(int(word) for text in TEXTS for word in text.split())


@pytest.fixture
def numbers(documents, scratch):
    def build_block(batch):
        return {
            "places": np.array(" ".join(batch["text"].to_pylist()).split(), np.uint64)
        }

    return Blocks.of(documents(enumerate(TEXTS)).select("text"), build_block, scratch)


@pytest.mark.parametrize("count", [0, 1, 2, 256, 5_000])
def test_sort_hashes_orders_nearly_equal_hashes_exactly(count):
    # Synthetic hashes, many of which are equal or differ only in their highest or lowest bits.
    high, low = np.random.default_rng(0).integers(0, 256, (2, count), np.uint64)
    hashes = high << 56 | low
    sorted_hashes, order = arrays.sort_hashes(hashes)
    assert sorted_hashes.tolist() == sorted(hashes.tolist())
    assert order.tolist() == np.argsort(hashes, kind="stable").tolist()


def test_aggregates_rare_pairs_only_when_totals_are_requested(numbers, scratch):
    def count_pairs(*without):
        return numbers.count(
            lambda block: (7, 0, block["places"], 1), scratch, 3, without=without
        )

    grouped = count_pairs().groupBy("tag", "suffix", "count")
    assert_rows(grouped.sum("pairs"), [(7, 1, 4, 1), (7, 2, 3, 1), (7, None, 1, 7)])
    assert_rows(count_pairs("tag", "pairs").select("suffix", "count"), [(1, 4), (2, 3)])


def test_small_count_uses_one_task_without_aqe_coalescing(spark, numbers, scratch):
    with overriding(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        counts_df = numbers.count(lambda block: (7, 0, block["places"], 1), scratch)
    assert_rows(counts_df.select("suffix", "count"), list(COUNTS.items()))
    assert len(counts_df.inputFiles()) == 1


def test_join_avoids_lookup_shuffle_and_leaves_catalog_unchanged(
    spark, numbers, scratch, monkeypatch
):
    original_store = blocks.store
    plans = []
    tables_before = spark.catalog.listTables()

    def store_spy(df, scratch):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_store(df, scratch)

    monkeypatch.setattr(blocks, "store", store_spy)
    joined_df = numbers.join(
        spark.range(1, 6).selectExpr("id AS key", "id / 2 AS half"),
        lambda block: block["places"],
        lambda block, values: (
            block["places"].view(np.int64),
            np.nan_to_num(values[0]),
        ),
        "number bigint, half double",
        scratch,
    )
    assert_rows(
        joined_df.drop("block"),
        [(n, n / 2 if n < 6 else 0.0) for n in COUNTS.elements()],
    )
    # Only the hashes, their lookup results and the blocks are shuffled.
    assert plans[-1].count("Exchange") == 3
    assert spark.catalog.listTables() == tables_before
