"""Tests for near-duplicate detection against brute-force pairwise comparison."""

import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from launchyard.llm import jobs, near_duplicates
from launchyard.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicates,
    min_max_signatures,
    shingle_sets,
)
from tests.llm.corpora import apply_random_edits, lower, generate_prose, words
from tests.support.compare import assert_rows


def shingles(text):
    tokens = words(lower(text))
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}


def brute_force_near_duplicates(texts, threshold_pct):
    sets = {doc_id: shingles(text) for doc_id, text in texts}
    labels, inverted_index = {doc_id: doc_id for doc_id in sets}, defaultdict(list)
    for doc_id, doc_shingles in sets.items():
        for other_id, overlap in Counter(
            n for shingle in doc_shingles for n in inverted_index[shingle]
        ).items():
            if 100 * overlap >= threshold_pct * (
                len(doc_shingles) + len(sets[other_id]) - overlap
            ):
                low, high = sorted((labels[doc_id], labels[other_id]))
                labels = {
                    n: low if label == high else label for n, label in labels.items()
                }
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    return [(n, len(sets[n]), labels[n], labels[n] == n) for n in sets]


def numbered_words(start, end):
    return " ".join(f"n{n}" for n in range(start, end))


def test_connected_components_match_brute_force(spark, corpus):
    data_dir, rows = corpus
    expected = brute_force_near_duplicates(
        [(row["doc_id"], row["text"]) for row in rows], 85
    )
    assert_rows(jobs.near_duplicates(spark, data_dir), expected)


@pytest.mark.parametrize("neighbourhoods", [True, False])
def test_clusters_spanning_many_chunks_stay_connected(
    documents, monkeypatch, neighbourhoods
):
    rng = random.Random(1)
    base_text = generate_prose(rng, 150)
    texts = [apply_random_edits(rng, base_text, rng.randint(1, 3)) for _ in range(120)]
    # A transitive chain with disjoint ends, a pair exactly at the threshold, and one just below it.
    texts += [numbered_words(6 * step, 6 * step + 100) for step in range(40)]
    texts += [numbered_words(1000, 1024), numbered_words(1000, 1021)]
    texts += [numbered_words(2000, 2023), numbered_words(2000, 2020)]
    rng.shuffle(texts)
    if not neighbourhoods:
        original_method = near_duplicates._ComponentBuilder._neighbourhoods
        monkeypatch.setattr(
            near_duplicates._ComponentBuilder,
            "_neighbourhoods",
            lambda *args: original_method(*args).where("false"),
        )
    result_df = find_near_duplicates(
        documents(enumerate(texts)), percent=85, chunk_shingles=2000
    )
    assert_rows(result_df, brute_force_near_duplicates(enumerate(texts), 85))


def test_min_and_max_hashes_both_estimate_jaccard_similarity():
    sets = shingle_sets(pa.array([numbered_words(0, 404), numbered_words(100, 504)]), 5)
    signature_a, signature_b = min_max_signatures(*sets, permutations=4000, seed=0)
    for offset in (0, 1):
        assert (signature_a == signature_b)[offset::2].mean() == pytest.approx(
            300 / 500, abs=0.03
        )


def test_keeps_one_row_per_cluster_and_preserves_columns(documents):
    text = numbered_words(0, 99)
    docs_df = documents(
        [
            (4, text),
            (4, text),
            (7, text + " more"),
            (None, text),
            (8, None),
            (9, ""),
            (9, ""),
        ]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_rows(
        deduplicated_df.select("doc_id", "kept"), [(n, "mine") for n in (4, None, 8, 9)]
    )


def test_empty_input_returns_no_rows(documents):
    assert find_near_duplicates(documents([])).count() == 0
