"""Test that shards are balanced, have contiguous slots and are stratified by source."""

import re
import zlib
from collections import Counter

import pyarrow.parquet as pq

from launchyard.llm import jobs
from launchyard.llm.sharding import assign_shards, write_shards
from tests.support.compare import assert_rows, to_multiset


def assert_even_and_mixed(assignments, shards):
    counts = Counter(row.shard for row in assignments)
    sizes = [counts[shard] for shard in range(shards)]
    assert max(sizes) - min(sizes) <= 1
    slots = [(shard, slot) for shard in range(shards) for slot in range(sizes[shard])]
    assert sorted((row.shard, row.slot) for row in assignments) == slots
    source_counts = Counter((row.source, row.shard) for row in assignments)
    for source, total in Counter(row.source for row in assignments).items():
        assert all(
            abs(source_counts[source, shard] - total / shards) <= 2.5
            for shard in range(shards)
        )


def test_assigns_slot_and_checksum_to_every_document(spark, corpus, capsys):
    data_dir, rows = corpus
    sharded_df = jobs.stratified_shards(spark, data_dir)
    assignments = sharded_df.collect()
    assert_even_and_mixed(assignments, 8)
    texts = {row["doc_id"]: (row["text"] or "").encode() for row in rows}
    expected = [
        (n, len(text) + 1, zlib.crc32(text), "rows") for n, text in texts.items()
    ]
    assert to_multiset(row[:4] for row in assignments) == to_multiset(expected)
    sharded_df.explain()
    assert not re.search("Python|Arrow|Pandas|SinglePartition", capsys.readouterr().out)


def test_assignment_depends_on_seed_not_partitioning(documents, as_if_large):
    docs = documents((n, None, None, "abbccc"[n % 6]) for n in range(200))
    baseline, repartitioned, reseeded = (
        assign_shards(df, 7, seed=seed)
        .select("doc_id", "source", "shard", "slot")
        .collect()
        for df, seed in [(docs, 0), (docs.repartition(5), 0), (docs, 1)]
    )
    assert_even_and_mixed(reseeded, 7)
    assert to_multiset(baseline) == to_multiset(repartitioned) != to_multiset(reseeded)


def test_handles_duplicates_null_ids_and_more_shards_than_rows(documents):
    sharded_df = assign_shards(documents([(1,)] * 3 + [(None,)] * 2), 8)
    assert_even_and_mixed(sharded_df.collect(), 8)
    assert_rows(
        sharded_df.select("doc_id", "rank"), [(1, "mine")] * 3 + [(None, "mine")] * 2
    )
    assert assign_shards(documents([]), 8).count() == 0


def test_writes_shards_in_slot_order(documents, tmp_path):
    docs = documents((n, f"text {n}", None, "ab"[n % 2]) for n in range(50))
    write_shards(docs.select("doc_id", "text", "source"), str(tmp_path / "out"), 2)
    rows = [
        row
        for file in sorted(tmp_path.glob("out/shard=*/*.parquet"))
        for row in pq.read_table(file).to_pylist()
    ]
    assert [row["slot"] for row in rows] == [*range(25)] * 2
    assert {row["text"] for row in rows} == {f"text {n}" for n in range(50)}
