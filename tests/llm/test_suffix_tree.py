"""Test suffix tree counts, probabilities and context selection."""

import math
import random
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from launchyard.llm import jobs, suffix_tree
from launchyard.llm.suffix_tree import fit_suffix_tree, score_texts
from tests.llm.corpora import lower, words
from tests.support.compare import assert_rows


def test_counts_and_base_scores_match_reference(spark, corpus):
    data_dir, rows = corpus
    tokens = {row["doc_id"]: [*words(lower(row["text"])), None] for row in rows}
    held_out = {n for n in tokens if zlib.crc32(str(n).encode()) % 7 == 2}
    counts = Counter(token for n in tokens.keys() - held_out for token in tokens[n])
    normalizer = counts.total() + len(counts) + 1
    scored = jobs.language_model_scores(spark, data_dir).collect()
    assert sorted(row.doc_id for row in scored) == list(tokens)
    for row in scored:
        freqs = [counts[token] for token in tokens[row.doc_id]]
        assert row[1:5] == (
            row.doc_id in held_out,
            len(freqs),
            sum(map(bool, freqs)),
            counts.total(),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((c + 1) / normalizer) for c in freqs)
        )
        assert -math.inf < row.score < 0
    assert sum(row.score - row.base_score for row in scored if row.held_out) > 0


def generate_markov_chain(rng, length):
    """Generate random text in which only the word after 'x' depends on the word two back."""
    tokens = ["a", "a"]
    while len(tokens) < length:
        forced_token = {("a", "x"): "p", ("b", "x"): "q"}.get(tuple(tokens[-2:]))
        tokens.append(forced_token or rng.choice("abxpq"))
    return " ".join(tokens[2:])


@pytest.fixture(scope="module")
def tree(documents):
    rng = random.Random(0)
    texts = [generate_markov_chain(rng, 300) for _ in range(60)] + ["rare"]
    return fit_suffix_tree(documents(enumerate(texts)))


def test_retains_only_informative_contexts(tree):
    assert [level.where("retained").count() for level in tree.levels[2:]] == [0, 0]
    assert 2 <= tree.levels[1].where("retained").count() <= 5


def test_predicts_from_longest_retained_context(documents, tree):
    texts = ["a x p", "a x q", "b x p", "b x q"]
    scored = score_texts(documents(enumerate(texts)), tree).collect()
    scores = {texts[row.doc_id]: row.score for row in scored}
    assert scores["a x p"] > scores["a x q"] + 2
    assert scores["b x q"] > scores["b x p"] + 2


def test_next_token_probabilities_sum_to_one(tree):
    rows = [row for level in tree.levels for row in level.collect()]
    count, escape, gain = (
        Counter({row.key % 2**64: row[name] for row in rows})
        for name in ("count", "escape", "gain")
    )
    normalizer = tree.tokens + tree.different_tokens + 1
    for history in ["a", "x", "a x", "q b x", "rare x", "x x x"]:
        pos, total = len(words(history)), 0
        # The empty string covers the end-of-sequence token.
        for word in [*"abxpq", "rare", "unseen", ""]:
            block = suffix_tree._tokenize(pa.array([f"{history} {word}"]))
            keys = [
                level.tolist()
                for level in suffix_tree._sequence_hashes(block, len(tree.levels))
            ]
            log_ratio = sum(escape[k[pos - 1]] for k in keys[:pos]) + sum(
                gain[k[pos]] for k in keys
            )
            total += (count[keys[0][pos]] + 1) / normalizer * 10**log_ratio
        assert total == pytest.approx(1)


def test_retains_rare_context_in_large_unrelated_corpus(documents):
    tree = fit_suffix_tree(
        documents(enumerate(["north star"] * 5 + ["z " * 100_000] * 60))
    )
    (scored,) = score_texts(documents([(1, "north star")]), tree).collect()
    first_token_prob = (5 + 1) / (tree.tokens + tree.different_tokens + 1)
    assert scored.score == pytest.approx(
        math.log10(first_token_prob * ((5 - 0.75) / 5) ** 2)
    )


def test_scores_duplicate_rows_and_null_ids_independently(documents, tree):
    docs = documents([(1, "rare b"), (1, "rare b"), (1, "new"), (None, None)])
    counts_df = score_texts(docs, tree).select("doc_id", "n_tokens", "n_known")
    assert_rows(counts_df, [(1, 3, 3), (1, 3, 3), (1, 2, 1), (None, 1, 1)])


def test_handles_empty_model_and_empty_input(documents):
    empty_tree = fit_suffix_tree(documents([]))
    assert_rows(score_texts(documents([(1, "a b")]), empty_tree), [(1, 3, 0, 0.0, 0.0)])
    assert score_texts(documents([]), empty_tree).count() == 0
