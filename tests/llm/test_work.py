"""Test that quality evaluation minimizes hashing, shuffles and writes without changing results."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from launchyard.llm import blocks, kneser_ney, quality
from launchyard.llm import words as word_arrays
from launchyard.llm.arrays import pair_hash
from launchyard.llm.words import Words
from tests.llm.corpora import generate_prose, words

TEXTS = [generate_prose(random.Random(n), 300) for n in range(20)] + ["", "one"]
LANGS = pa.array(["en", None] * 11)


@pytest.fixture(scope="module")
def coded():
    indexed = kneser_ney._index_words(Words(pa.array(TEXTS)), LANGS)
    ranks = np.arange(len(kneser_ney._word_keys(indexed))) + kneser_ney.END + 1.0
    return kneser_ney._encode_block(1, indexed, np.array([np.ones_like(ranks), ranks]))


@pytest.mark.parametrize("order", [2, 3, 4])
def test_each_ngram_belongs_to_one_wave_and_matches_lookup_key(coded, order):
    pairs = [kneser_ney._ngram_pairs(order, coded, wave, 7) for wave in range(7)]
    wave_counts = [
        Counter(pair_hash(prefix, suffix).tolist()) for _, prefix, suffix, _ in pairs
    ]
    expected = Counter(kneser_ney._ngram_keys(coded, order)[-1].tolist())
    assert sum(wave_counts, Counter()) == expected
    assert sum(map(len, wave_counts)) == len(expected)
    assert max(map(len, wave_counts)) < len(expected) / 5


def test_hashing_is_vectorized_for_typical_word_lengths(monkeypatch):
    original_digest = word_arrays.xxhash.xxh3_64_intdigest
    hashed_values = []

    def digest_spy(value):
        hashed_values.append(value)
        return original_digest(value)

    monkeypatch.setattr(word_arrays.xxhash, "xxh3_64_intdigest", digest_spy)
    tokenized = Words(pa.array(TEXTS))
    kneser_ney._index_words(tokenized, LANGS)
    quality._compute_metrics(pa.array(TEXTS), tokenized)
    assert set(hashed_values) == {b"en", b""}


def test_fingerprints_match_only_for_identical_words():
    # Synthetic words of varying length that differ by one byte or by trailing null bytes.
    vocabulary = {
        f"{'a' * n}{c}{'a' * m}" for n in range(60) for m in (0, 1, 9) for c in "ab\0é"
    }
    texts = [
        " ".join(sorted(vocabulary)),
        None,
        "\n".join(sorted(vocabulary, reverse=True)),
        "a",
    ]
    fingerprints = Words(pa.array(texts)).fingerprints.tolist()
    pairs = set(
        zip((word for text in texts for word in words(text)), fingerprints, strict=True)
    )
    assert len(pairs) == len(set(fingerprints)) == len(vocabulary)


@pytest.mark.parametrize(
    "table", [[], [5], [0, 2**64 - 1], [*range(3, 90, 3), 2**63, 2**63 + 2]]
)
def test_hash_search_handles_skewed_keys(table):
    keys = [*range(100), *range(2**63 - 1, 2**63 + 4), 2**64 - 1]
    indices, is_found = blocks._search_sorted_hashes(
        np.array(table, np.uint64), np.array(keys, np.uint64)
    )
    assert is_found.tolist() == [key in table for key in keys]
    assert [table[index] for index in indices[is_found]] == table


def test_fitting_does_not_store_ngrams_twice(documents, monkeypatch):
    original_store, row_counts = kneser_ney.store, []

    def store_spy(df, scratch):
        stored_df = original_store(df, scratch)
        row_counts.append(stored_df.count())
        return stored_df

    monkeypatch.setattr(kneser_ney, "store", store_spy)
    docs = documents((n, text, "en") for n, text in enumerate(TEXTS))
    kneser_ney.fit_kneser_ney(docs, min_count=1)
    *intermediate_sizes, model_size = row_counts
    assert sum(intermediate_sizes) < model_size


def test_scoring_does_not_shuffle_encoded_texts(spark, documents, monkeypatch):
    original_store = blocks.store
    plans = []
    tables_before = spark.catalog.listTables()

    def store_spy(df, scratch):
        if "perplexity" in df.columns:
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_store(df, scratch)

    monkeypatch.setattr(blocks, "store", store_spy)
    monkeypatch.setattr(blocks, "_LEAST_TASK_KEYS", 1_000)
    rows = [(n, text, "en") for n, text in enumerate(TEXTS)]
    edge_cases = [
        rows[0],
        (None, TEXTS[0], "en"),
        (98, None, "en"),
        (99, TEXTS[1], None),
    ]
    scored = quality.evaluate_quality(documents(rows + edge_cases)).collect()
    assert Counter(row.doc_id for row in scored) == Counter(
        row[0] for row in rows + edge_cases
    )
    assert len({row.perplexity for row in scored if row.doc_id in (0, None)}) == 1
    assert (
        len({row.perplexity for row in scored if row.doc_id in (TEXTS.index(""), 98)})
        == 1
    )
    # Only the hash keys and their lookup results are shuffled.
    assert {plan.count("Exchange") for plan in plans} == {2}
    assert spark.catalog.listTables() == tables_before


def test_word_hashes_are_not_reshuffled_with_their_block(documents, monkeypatch):
    original_grouped = blocks._grouped
    shuffle_bytes = []

    def grouped_spy(df, key, tasks):
        if "arrays" in df.columns:
            shuffle_bytes.append(df.toArrow().nbytes)
        return original_grouped(df, key, tasks)

    monkeypatch.setattr(blocks, "_grouped", grouped_spy)
    vocabulary = [f"w{n}" for n in range(20_000)]
    kneser_ney.fit_kneser_ney(documents([(1, " ".join(vocabulary), "en")]), order=1)
    assert 0 < sum(shuffle_bytes) < len(vocabulary) * np.dtype(np.uint64).itemsize / 2
