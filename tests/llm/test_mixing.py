"""Tests for source mixing targets and sampled word counts against a water-filling reference."""

import random
from collections import Counter, defaultdict
from itertools import cycle

import pytest

from launchyard.llm import jobs, mixing
from launchyard.llm.mixing import round_robin_weights, mix_sources, plan_mix
from tests.llm.corpora import words
from tests.support.compare import assert_rows


def reference_targets(sizes, weights, total, max_epochs):
    targets, uncapped = {}, set(sizes)
    while uncapped:
        level = (total - sum(targets.values())) / sum(weights[s] for s in uncapped)
        over_cap = {s for s in uncapped if level * weights[s] > max_epochs * sizes[s]}
        if not over_cap:
            return targets | {s: level * weights[s] for s in uncapped}
        targets |= {s: max_epochs * sizes[s] for s in over_cap}
        uncapped -= over_cap
    return targets


def assert_meets_targets(plan, targets, max_epochs):
    by_source = defaultdict(list)
    for row in plan:
        by_source[row.source].append(row)
    for source, rows in by_source.items():
        sizes = [row.size for row in rows]
        copies = [row.copies for row in rows]
        assert {row.source_size for row in rows} == {sum(sizes)}
        assert [row.target for row in rows] == pytest.approx(
            [targets[source]] * len(rows)
        )
        assert (
            abs(sum(row.taken for row in rows) - targets[source])
            <= max(sizes) / 2 + 1e-6
        )
        assert max(copies) <= min(min(copies) + 1, max_epochs)


def test_source_mix_meets_capped_targets(spark, corpus):
    data_dir, rows = corpus
    sizes = Counter()
    for row in rows:
        sizes[row["source"]] += len(words(row["text"]))
    weights = dict(zip(sorted(sizes, key=lambda s: (s is None, s)), cycle([5, 2, 1])))
    plan = jobs.source_mix(spark, data_dir).collect()
    assert sorted(row[:2] for row in plan) == [
        (r["doc_id"], len(words(r["text"]))) for r in rows
    ]
    assert_meets_targets(
        plan, reference_targets(sizes, weights, 1.5 * sizes.total(), 2), 2
    )


def test_mix_matches_plan_regardless_of_partitioning(
    spark, documents, as_if_large, monkeypatch
):
    monkeypatch.setattr(mixing, "_RANGE_BITS", 2)
    rng = random.Random(0)
    rows = [(n, "w " * rng.randint(0, 9), "en", rng.choice("aabc")) for n in range(400)]
    docs_df = documents(
        [*rows, (400, None, "en", "wordless"), (401, "w", "en", "unweighted")]
    )
    weights = {"a": 1.0, "b": 9.0, "c": 0.2, "wordless": 1.0, "unweighted": 0.0}
    weights_df = spark.createDataFrame(
        list(weights.items())[:-1], "source string, weight double"
    )
    plan = plan_mix(docs_df, weights_df, max_epochs=3).collect()
    sizes = {row.source: row.source_size for row in plan}
    assert_meets_targets(
        plan, reference_targets(sizes, weights, sum(sizes.values()), 3), 3
    )
    mixed_df = mix_sources(docs_df.repartition(5), weights_df, max_epochs=3)
    assert mixed_df.dtypes == docs_df.dtypes
    assert_rows(
        mixed_df.select("doc_id"),
        [(row.doc_id,) for row in plan for _ in range(row.copies)],
    )


def test_excess_budget_repeats_every_row_max_epochs_times(documents):
    docs_df = documents([(1, "a b"), (1, "a b"), (None, "c")])
    mixed_df = mix_sources(
        docs_df, round_robin_weights(docs_df, [1]), budget=10, max_epochs=2
    )
    assert_rows(mixed_df.select("doc_id"), [(1,)] * 4 + [(None,)] * 2)


def test_sources_with_duplicate_or_null_ids_meet_targets(documents):
    rows = [(1, "a b", "en", "repeated")] * 100 + [
        (None, "c d", "en", "nameless")
    ] * 100
    docs_df = documents(rows)
    plan = plan_mix(
        docs_df, round_robin_weights(docs_df, [1]), budget=1.5, max_epochs=2
    ).collect()
    assert len(plan) == len(rows)
    assert_meets_targets(plan, {"repeated": 300, "nameless": 300}, 2)


def test_empty_input_returns_no_rows(spark, write_table):
    assert jobs.source_mix(spark, write_table([])).count() == 0
