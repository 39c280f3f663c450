"""Tests for the generic operators against brute force, on groups that span many partitions."""

import itertools
import random
import statistics

import pytest
from pyspark.sql.functions import col, spark_partition_id
from launchyard.operators.ordered import (
    exact_median,
    add_row_numbers,
    compute_streaks,
    lag_distinct_values,
)
from launchyard.operators.periods import periods
from launchyard.operators.sieve import deduplicate_wide_rows, split_by_key_bitmap
from launchyard.operators.skew import build_hot_key_predicate, find_hot_keys, lookup
from launchyard.session import overriding
from tests.support.compare import assert_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


def random_skewed_group(rng):
    return rng.choice([0, 0, 0, None, rng.randrange(40)])


def test_row_numbers_are_ordered_and_contiguous(spark, scratch):
    keys = [-(2**63), *random.Random(0).sample(range(10**6), 3000), 2**63 - 1]
    df = spark.createDataFrame([(key,) for key in keys], "key bigint")
    numbered_df = add_row_numbers(df, ["key"], "n", scratch, after=70)
    assert_rows(numbered_df.select("n", "key"), enumerate(sorted(keys), 71))


def test_lag_distinct_values_crosses_partition_boundaries(spark, scratch):
    rng = random.Random(1)
    rows = [(random_skewed_group(rng), rng.randrange(2000)) for _ in range(3000)]
    expected = []
    for group in {group for group, _ in rows}:
        values = sorted({value for key, value in rows if key == group})
        expected += [(group, *pair) for pair in itertools.pairwise([None, *values])]
    df = spark.createDataFrame(rows, "g int, v int")
    assert_rows(lag_distinct_values(df, "g", "v", scratch), expected)


def test_medians_are_exact(spark):
    rng = random.Random(2)
    pools = [
        [0.0],
        [0.0, 1e-6],
        [1.0, 1.001, 1.002],
        [1.0, 1e9],
        [n / 7 for n in range(5000)],
    ]
    groups = [
        rng.choices(pool, k=size) for pool in pools for size in (1, 2, 3, 4, 100, 101)
    ]
    rows = [
        (group, value)
        for group, values in enumerate(groups)
        for value in [*values, None]
    ]
    medians_df = exact_median(spark.createDataFrame(rows, "g int, v double"), "g", "v")
    assert_rows(medians_df, enumerate(map(statistics.median, groups)))


@pytest.mark.parametrize("miss_rate", [0, 0.002, 0.3, 1])
def test_streaks_span_entire_partitions(spark, miss_rate):
    rng = random.Random(3)
    rows = [
        (random_skewed_group(rng), n // 900, n, rng.random() >= miss_rate)
        for n in range(2000)
    ]
    expected = []
    for group in {row[0] for row in rows}:
        group_rows = [row for row in rows if row[0] == group]
        run_lengths = list(
            map(len, "".join("+" if row[3] else " " for row in group_rows).split(" "))
        )
        expected.append(
            (
                group,
                len(group_rows),
                group_rows[0][1],
                group_rows[-1][1],
                max(run_lengths),
                run_lengths[-1],
            )
        )
    df = spark.createDataFrame(
        rng.sample(rows, len(rows)), "g int, t int, n int, hit boolean"
    )
    assert_rows(compute_streaks(df, "g", ["t", "n"], col("hit")), expected)


@pytest.mark.parametrize("change_rate", [0, 0.003, 0.6])
def test_hot_key_periods_are_merged_across_partitions(spark, scratch, change_rate):
    rng = random.Random(4)
    state = 0
    rows = []
    expected = []
    for valid_from in range(2000):
        state ^= rng.random() < change_rate
        rows.append((rng.choice([0, 0, 1, rng.randrange(30)]), state, valid_from))
    for key in {row[0] for row in rows}:
        key_rows = (row for row in rows if row[0] == key)
        starts = [
            next(run) for _, run in itertools.groupby(key_rows, lambda row: row[1])
        ]
        ends = [start[2] for start in starts[1:]] + [None]
        expected += [
            (*start, n, end) for n, (start, end) in enumerate(zip(starts, ends), 1)
        ]
    df = spark.createDataFrame(rows, "key int, state int, valid_from int")
    assert_rows(periods(df, ["key"], col("key") < 2, scratch), expected)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 7 and another third have a null key."""
    return spark.range(30_000).selectExpr(
        "id", "element_at(array(7, NULL, id), int(id % 3 + 1)) k"
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, skewed, how):
    lookup_df = spark.range(1, 20_000, 2).selectExpr("id AS k", "-id AS value")
    salted_df = lookup(skewed, lookup_df, ["k"], how, spread_by="id")
    assert_rows(salted_df, skewed.join(lookup_df, "k", how).collect())


def test_lookup_distributes_hot_keys_across_partitions(spark, skewed):
    joined_df = lookup(skewed, spark.range(30_000).toDF("k"), ["k"], spread_by="id")
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 1.6 * statistics.mean(partition_sizes)


def test_uniform_keys_are_not_salted(spark):
    assert build_hot_key_predicate(spark.range(10_000), ["id"]) is None


def test_hot_key_threshold_depends_on_partition_count(spark):
    df = spark.range(0, 100_000, 1, 2).selectExpr("IF(id < 20, -1, id) AS key")
    conf = {
        "spark.sql.shuffle.partitions": "20000",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
    }
    with overriding(spark, conf):
        assert list(find_hot_keys(df, ["key"]).values()) == [pytest.approx(4)]


@pytest.mark.parametrize(
    "limit, most_let_through", [("10MB", 110), ("256b", 2000), ("-1", 10_000)]
)
def test_bitmap_filter_has_no_false_negatives_at_any_size(
    spark, limit, most_let_through
):
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        split_dfs = split_by_key_bitmap(
            spark.range(10_000), spark.range(0, 10_000, 100), ["id"]
        )
        candidate_ids, unmatched_ids = (
            [row.id for row in df.collect()] for df in split_dfs
        )
    assert sorted(candidate_ids + unmatched_ids) == [*range(10_000)]
    assert {*range(0, 10_000, 100)} <= {*candidate_ids} and len(
        candidate_ids
    ) <= most_let_through


def test_deduplication_shuffles_only_duplicate_keys(spark):
    df = spark.range(0, 1002, 1, 3).selectExpr(
        "id % 1000 AS key", "id", "id div 334 AS read_by"
    )
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": "10MB"}):
        deduplicated_df = deduplicate_wide_rows(df, ["key"], ["id"])
        actual = deduplicated_df.withColumn("held_by", spark_partition_id()).collect()
    assert sorted(row.id for row in actual) == [*range(2, 1002)]
    assert {row.key for row in actual if row.held_by != row.read_by} == {0, 1}


@pytest.mark.parametrize("wanted", ["false", "key IS NULL", "key = 1"])
def test_bitmap_split_reuses_broadcast_and_preserves_null_and_duplicate_keys(
    spark, wanted
):
    df = spark.range(6).selectExpr("id", "nullif(id % 3, 0) AS key")
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        candidates_df, unmatched_df = split_by_key_bitmap(df, df.where(wanted), ["key"])
    assert sorted(candidates_df.collect()) == sorted(df.where(wanted).collect())
    union_df = candidates_df.union(unmatched_df)
    assert sorted(union_df.collect()) == sorted(df.collect())
    final_plan = (
        union_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert final_plan.count("+- BroadcastExchange") <= 1
