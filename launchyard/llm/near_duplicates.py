"""Near-duplicate clustering with min-max hashing (Ji et al., 2013) and exact Jaccard verification.

1. Each permutation of the shingle hashes gives two signature values, its minimum and its maximum.
   Documents whose signatures match in a band share an LSH bucket. Identical sets are deduplicated.
2. Documents are grouped into families by the lowest id they share a bucket with, and compared
   within these neighbourhoods. Large ones are split into overlapping chunks, so even a huge
   cluster is merged in linear time.
3. In buckets that still span several components, documents that could still match are compared
   exhaustively in tiles (pairs of chunks). No candidate is skipped, regardless of bucket size.

A task holds at most two chunks, and returns a spanning forest rather than every matching pair.
"""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, xxhash64

from launchyard.llm.arrays import (
    count_true,
    distinct,
    to_list_array,
    sizes_to_offsets,
    pair_hash,
)
from launchyard.llm.batching import map_texts, select_texts
from launchyard.llm.carrying import nest_input_columns, restore_input_columns
from launchyard.llm.words import LOWERCASE_TABLE, Words
from launchyard.operators.graph import connected_components
from launchyard.operators.picking import first_per_key
from launchyard.operators.sieve import split_by_key_bitmap
from launchyard.operators.skew import lookup
from launchyard.sources.folders import ScratchDir

_PERMUTATIONS_PER_BAND = 3
# Bounds on the target number of documents per chunk, regardless of document length. Tiles use
# larger chunks than neighbourhoods, since a document is replicated to one tile per other chunk.
_MIN_PER_CHUNK = 8
_MAX_NEIGHBOURS = 100
_MAX_TILE_SIDE = 2000


def shingle_sets(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, and the set offsets."""
    words = Words(texts, LOWERCASE_TABLE)
    hashes = words.windows(length)
    is_valid = words.fits(length)
    for text_idx in np.flatnonzero((words.counts > 0) & (words.counts < length)):
        start, end = words.offsets[text_idx : text_idx + 2]
        hashes[start], is_valid[start] = (
            xxhash.xxh3_64_intdigest(words.hashes[start:end]),
            True,
        )
    hashes = hashes[is_valid]
    offsets = sizes_to_offsets(count_true(is_valid, words.offsets))
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    return hashes[is_first[:-1]], sizes_to_offsets(count_true(is_first[:-1], offsets))


def min_max_signatures(
    shingles: np.ndarray, offsets: np.ndarray, permutations: int, seed: int
) -> np.ndarray:
    """Return one row per set with its min and max under each permutation, or zeros if it is empty.

    The probability that two sets match in a given column equals their Jaccard similarity.
    """
    factors, shifts = np.random.default_rng(seed).integers(
        0, 2**32, (2, permutations), np.uint32
    )
    non_empty = np.flatnonzero(np.diff(offsets))
    values = shingles.astype(np.uint32)
    starts = offsets[non_empty]
    permuted = np.empty_like(values)
    signatures = np.zeros((len(offsets) - 1, 2 * permutations), np.uint32)
    for i in range(permutations):
        np.multiply(values, factors[i] | 1, out=permuted)
        permuted += shifts[i]
        signatures[non_empty, 2 * i] = np.minimum.reduceat(permuted, starts)
        signatures[non_empty, 2 * i + 1] = np.maximum.reduceat(permuted, starts)
    return signatures


def bands_needed(percent: int, miss_rate: float) -> int:
    """Return the fewest bands with a false negative rate at the threshold within `miss_rate`."""
    match_prob = (percent / 100) ** (2 * _PERMUTATIONS_PER_BAND)
    return (
        1
        if match_prob == 1
        else math.ceil(math.log(miss_rate) / math.log1p(-match_prob))
    )


def find_near_duplicates(
    docs: DataFrame,
    *,
    percent: int = 80,
    shingle_words: int = 5,
    miss_rate: float = 1e-6,
    chunk_shingles: int = 2**18,
    seed: int = 0,
) -> DataFrame:
    """Return one `(doc_id, n_shingles, component_id, kept)` row per `(doc_id, text)` document.

    Each document is represented by its distinct shingles, with A to Z lowercased. A text shorter
    than a shingle counts as one shingle. A null or blank text has none and matches nothing. Two
    sets match if their Jaccard similarity is at least `percent`; banding misses a match with a
    probability of about `miss_rate` at the threshold, and far less above it. `component_id` is the
    lowest id in the connected component, and that document is marked `kept`.

    Rows with the same id are deduplicated to the one with the lowest text hash. A row with a null
    id matches nothing and is kept. Other columns are ignored. Empty input gives empty output.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be from 1 to 100.")
    spark = docs.sparkSession
    texts = select_texts(docs).withColumn("version", xxhash64("text"))
    with ScratchDir(spark) as scratch:
        sketches = scratch.keep(
            _compute_sketches(
                texts, shingle_words, bands_needed(percent, miss_rate), seed
            )
        )
        non_empty = _deduplicate_by_id(sketches).where("n_shingles > 0")
        nodes = scratch.keep(first_per_key(non_empty, ["digest"], ["doc_id"]))
        members = _shared_buckets(nodes, scratch)
        candidates = nodes.join(members.select("doc_id").distinct(), "doc_id")
        candidates = scratch.keep(candidates.select("doc_id", "version"))
        sets = scratch.keep(_candidate_shingle_sets(texts, candidates, shingle_words))
        components = _ComponentBuilder(
            sets, percent, chunk_shingles, scratch
        ).components(members)
        digest_labels = nodes.join(components, "doc_id", "left").selectExpr(
            "digest", "coalesce(label, doc_id) AS label"
        )
        unique_docs, digest_labels = _deduplicate_by_id(
            sketches.drop("bands")
        ), scratch.keep(digest_labels)
        labelled = lookup(
            unique_docs,
            digest_labels,
            ["digest"],
            spread_by="doc_id",
            keys_from=sketches,
        )
        result = labelled.unionByName(
            sketches.where("doc_id IS NULL"), True
        ).selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(label, doc_id) AS component_id",
            "coalesce(label = doc_id, true) AS kept",
        )
        return ScratchDir(spark).keep(result)


def drop_near_duplicates(docs: DataFrame, **options: float) -> DataFrame:
    """Return the row that `find_near_duplicates` keeps from each cluster, with all its columns."""
    duplicate_ids = (
        find_near_duplicates(docs, **options).where("NOT kept").select("doc_id")
    )
    version = xxhash64(col("text").cast("string"))
    rows = nest_input_columns(
        docs, doc_id=col("doc_id").cast("bigint"), version=version
    )
    multi_row_ids = rows.groupBy("doc_id").count().where("count > 1").select("doc_id")
    candidates, unaffected = split_by_key_bitmap(
        rows, duplicate_ids.union(multi_row_ids), ["doc_id"]
    )
    retained = _deduplicate_by_id(candidates).join(duplicate_ids, "doc_id", "left_anti")
    return restore_input_columns(
        unaffected.unionByName(retained).unionByName(candidates.where("doc_id IS NULL"))
    )


def _deduplicate_by_id(df: DataFrame) -> DataFrame:
    return first_per_key(df.where("doc_id IS NOT NULL"), ["doc_id"], ["version"])


def _compute_sketches(
    texts: DataFrame, shingle_words: int, n_bands: int, seed: int
) -> DataFrame:
    """Compute each row's shingle count, shingle set digest, and LSH bucket in every band."""

    def compute_columns(batch: pa.RecordBatch) -> tuple:
        shingles, offsets = shingle_sets(batch["text"], shingle_words)
        digests = [
            xxhash.xxh3_128_digest(shingles[a:b]) for a, b in pairwise(offsets.tolist())
        ]
        signatures = min_max_signatures(
            shingles, offsets, n_bands * _PERMUTATIONS_PER_BAND, seed
        )
        buckets = np.tile(np.arange(n_bands, dtype=np.uint64), len(batch))
        for values in signatures.reshape(len(buckets), -1).T:
            buckets = pair_hash(buckets, values)
        buckets = to_list_array(
            buckets.view(np.int64), np.arange(len(batch) + 1) * n_bands
        )
        return batch["doc_id"], batch["version"], np.diff(offsets), digests, buckets

    schema = "doc_id bigint, version bigint, n_shingles bigint, digest binary, bands array<bigint>"
    return map_texts(texts, compute_columns, schema)


def _shared_buckets(nodes: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Return `(bucket, doc_id, n_shingles, lowest)` for buckets with more than one member."""
    members = nodes.selectExpr("explode(bands) AS bucket", "doc_id", "n_shingles")
    buckets = members.groupBy("bucket").agg(
        F.min("doc_id").alias("lowest"), count("*").alias("members")
    )
    shared = scratch.keep(buckets.where("members > 1").drop("members"))
    return scratch.keep(
        lookup(members, shared, ["bucket"], "inner", spread_by="doc_id")
    )


def _candidate_shingle_sets(
    texts: DataFrame, candidates: DataFrame, shingle_words: int
) -> DataFrame:
    """Return `(doc_id, shingles)` for candidates only, since sets are larger than their texts."""

    def compute_columns(batch: pa.RecordBatch) -> tuple:
        shingles, offsets = shingle_sets(batch["text"], shingle_words)
        return batch["doc_id"], to_list_array(shingles.view(np.int64), offsets)

    join_keys = ["doc_id", "version"]
    prefiltered, _ = split_by_key_bitmap(texts, candidates, join_keys)
    candidate_texts = prefiltered.dropDuplicates(join_keys).join(
        candidates, join_keys, "left_semi"
    )
    return map_texts(
        candidate_texts, compute_columns, "doc_id bigint, shingles array<bigint>"
    )


def _spanning_links(tile: pa.Table, percent: int) -> pa.Table:
    """Return the `(a, b)` edges of a spanning forest over labels matched by the tile's probes."""
    sets = tile["shingles"].combine_chunks()
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    offsets = sizes_to_offsets(sizes)
    shingles, inverse = distinct(sets.flatten().to_numpy())
    labels = tile["label"].to_numpy().copy()
    edges = []
    for probe in np.flatnonzero(tile["probe"].to_numpy()):
        if (labels == labels[probe]).all():
            break
        in_probe = np.zeros(len(shingles), bool)
        in_probe[inverse[offsets[probe] : offsets[probe + 1]]] = True
        overlap = np.add.reduceat(in_probe.take(inverse), offsets[:-1], dtype=np.int64)
        is_match = 100 * overlap >= percent * (sizes + sizes[probe] - overlap)
        min_label, *other_labels = np.unique(labels[is_match])
        edges += [(label, min_label) for label in other_labels]
        labels[np.isin(labels, other_labels)] = min_label
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"])


class _ComponentBuilder:
    """Builds connected components, identified by `label`, from verified matches in LSH buckets."""

    def __init__(
        self, sets: DataFrame, percent: int, chunk_shingles: int, scratch: ScratchDir
    ):
        self._sets = sets
        self._percent = percent
        self._scratch = scratch
        self._chunk_shingles = chunk_shingles

    def components(self, members: DataFrame) -> DataFrame:
        """Return `(doc_id, label)` for all members of shared buckets."""
        materialize = self._scratch.keep
        docs = members.groupBy("doc_id", "n_shingles").agg(
            F.min("lowest").alias("family")
        )
        docs = materialize(docs.withColumn("label", col("doc_id")))
        labels = self._merge(docs.select("doc_id", "label"), self._neighbourhoods(docs))
        unresolved = self._unsettled(members.join(labels, "doc_id"))
        if not unresolved.isEmpty():
            unresolved = self._unsettled(
                unresolved.join(self._able_to_link(unresolved), "doc_id")
            )
        return (
            labels
            if unresolved.isEmpty()
            else self._merge(labels, self._tiles(unresolved))
        )

    def _neighbourhoods(self, docs: DataFrame) -> DataFrame:
        """Assign each document to up to two chunks of its family, so that the chunks overlap."""
        roots = docs.join(docs.selectExpr("family AS doc_id").distinct(), "doc_id")
        members = docs.unionByName(roots.withColumn("family", col("doc_id"))).distinct()
        chunk_ids = "array(pmod(xxhash64(doc_id, 1), chunks), pmod(xxhash64(doc_id, 2), chunks))"
        return self._with_chunk_counts(
            members, _MAX_NEIGHBOURS, chunks="true"
        ).selectExpr(
            "family",
            f"explode(array_distinct({chunk_ids})) AS tile",
            "doc_id",
            "label",
            "true AS probe",
        )

    def _unsettled(self, members: DataFrame) -> DataFrame:
        """Return members of multi-label buckets. `family` is the bucket's most frequent label."""
        members = self._scratch.keep(
            members.select("bucket", "doc_id", "n_shingles", "label")
        )
        buckets = (
            members.groupBy("bucket", "label")
            .count()
            .groupBy("bucket")
            .agg(
                expr("min_by(label, (-count, label)) AS family"),
                expr("count(*) AS labels"),
            )
        )
        mixed = self._scratch.keep(buckets.where("labels > 1").drop("labels"))
        return self._scratch.keep(
            lookup(members, mixed, ["bucket"], "inner", spread_by="doc_id")
        )

    def _able_to_link(self, unresolved: DataFrame) -> DataFrame:
        """Return the ids of documents that share enough shingles with other components to match.

        This exact bound prunes, in linear time, the large buckets caused by a common passage.
        """
        docs = unresolved.select("doc_id", "n_shingles", "label").distinct()
        docs = self._scratch.keep(docs.join(self._sets, "doc_id"))
        exploded = docs.withColumn("shingle", explode("shingles")).drop("shingles")
        shingle_flags = exploded.groupBy("shingle").agg(
            expr("min(label) < max(label) AS shared")
        )
        shared = self._scratch.keep(shingle_flags.where("shared").select("shingle"))
        return (
            lookup(exploded, shared, ["shingle"], "left_semi", spread_by="doc_id")
            .groupBy("doc_id", "n_shingles")
            .count()
            .where(f"100 * count >= {self._percent} * n_shingles")
            .select("doc_id")
        )

    def _tiles(self, unresolved: DataFrame) -> DataFrame:
        """Assign tiles that pair each document outside its family's component with all others."""
        docs = unresolved.select("family", "doc_id", "n_shingles", "label").distinct()
        own_chunk = (
            "IF(label = family, outside + pmod(draw, inside), pmod(draw, outside))"
        )
        paired_chunks = "sequence(0L, outside - 1 + IF(label = family, 0, inside))"
        conditions = {"inside": "label = family", "outside": "label <> family"}
        return (
            self._with_chunk_counts(docs, _MAX_TILE_SIDE, **conditions)
            .withColumn("draw", xxhash64("doc_id"))
            .selectExpr(
                "*", f"{own_chunk} AS own", f"explode({paired_chunks}) AS other"
            )
            .selectExpr(
                "family",
                "least(own, other) * (inside + outside) + greatest(own, other) AS tile",
                "doc_id",
                "label",
                "own <= other AS probe",
            )
        )

    def _with_chunk_counts(
        self, docs: DataFrame, max_per_chunk: int, **conditions: str
    ) -> DataFrame:
        """Add a column per condition with the chunk count for the family's matching documents."""
        docs = self._scratch.keep(docs)
        chunk_fraction = (
            f"greatest(n_shingles / {self._chunk_shingles}, 1 / {max_per_chunk})"
        )
        chunk_fraction = f"least({chunk_fraction}, 1 / {_MIN_PER_CHUNK})"
        count_exprs = [
            expr(f"ceil(sum(IF({condition}, {chunk_fraction}, 0))) AS {name}")
            for name, condition in conditions.items()
        ]
        chunk_counts = self._scratch.keep(docs.groupBy("family").agg(*count_exprs))
        return lookup(docs, chunk_counts, ["family"], spread_by="doc_id")

    def _merge(self, labels: DataFrame, tile_assignments: DataFrame) -> DataFrame:
        """Compare the documents in each tile, and merge connected labels into the lowest one."""
        percent = self._percent
        edges = (
            tile_assignments.join(self._sets, "doc_id")
            .groupBy("family", "tile")
            .applyInArrow(
                lambda tile: _spanning_links(tile, percent), "a bigint, b bigint"
            )
        )
        label_map = self._scratch.keep(
            connected_components(edges, self._scratch).toDF("label", "new")
        )
        merged = lookup(labels, label_map, ["label"], spread_by="doc_id")
        return self._scratch.keep(
            merged.selectExpr("doc_id", "coalesce(new, label) AS label")
        )
