"""Test the quality rules and language model against reference implementations and labels."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from launchyard.llm import jobs, kneser_ney
from launchyard.llm.arrays import pair_hash
from launchyard.llm.kneser_ney import END, SHAPES, START, fit_kneser_ney
from launchyard.llm.quality import drop_low_quality, evaluate_quality
from launchyard.llm.words import Words
from tests.llm.corpora import generate_prose, words
from tests.support.compare import assert_rows


def reference_quality_metrics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    repeated = len(
        {i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(5)}
    )
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        repeated,
        len(tokens) < 10 or 100 * repeated > 20 * len(tokens),
    )


def test_quality_metrics_match_reference(spark, corpus):
    data_dir, rows = corpus
    quality_df = jobs.quality_verdicts(spark, data_dir)
    expected = [
        (row["doc_id"], *reference_quality_metrics(row["text"])) for row in rows
    ]
    assert_rows(quality_df.select(quality_df.columns[:7]), expected)
    assert quality_df.where("kept IS NULL OR kept AND base_failed").isEmpty()


def test_predictions_agree_with_held_out_labels(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    passed_df = jobs.quality_verdicts(spark, sample_dir).where("NOT base_failed")
    labeled_df = passed_df.join(labels_df, "doc_id")
    keep_rate = dict(
        labeled_df.selectExpr("quality", "int(kept)")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert keep_rate[1] > 0.98 and keep_rate[0] < 0.3


def test_rejects_junk_and_keeps_prose_at_every_length(documents):
    rng = random.Random(4)
    lengths = [16, 30, 60, 120, 300]
    clean = [generate_prose(rng, length) for length in [300] * 100 + lengths * 4]
    # Synthetic junk: symbol spam, tables and repeated words.
    junk = [
        " ".join(
            pattern.format(word)
            for word in words(generate_prose(rng, length // len(words(pattern))))
        )
        for pattern in ("{}###", "{} |", "{0} {0}")
        for length in lengths
    ]
    quality_df = evaluate_quality(
        documents((n, text, "en") for n, text in enumerate(clean + junk))
    )
    expected = [(n, False, n < len(clean)) for n in range(len(clean + junk))]
    assert_rows(quality_df.select("doc_id", "base_failed", "kept"), expected)


def reference_kneser_ney(sequences, vocab_size):
    """Return the bigram probability function of an interpolated modified Kneser-Ney model."""

    def smooth(counts):
        n = Counter(counts.values())
        y = n[1] / (n[1] + 2 * n[2])
        discounts = [0] + [k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)]
        totals = defaultdict(int)
        backoff_mass = defaultdict(float)
        for ngram, count in counts.items():
            totals[ngram[:-1]] += count
            backoff_mass[ngram[:-1]] += discounts[min(count, 3)]
        return (
            lambda ngram, lower_prob: (
                counts[ngram]
                - discounts[min(counts[ngram], 3)]
                + backoff_mass[ngram[:-1]] * lower_prob
            )
            / totals[ngram[:-1]]
        )

    pairs = Counter(
        pair for symbols in sequences for pair in zip([START, *symbols], symbols)
    )
    bigram = smooth(pairs)
    unigram = smooth(Counter(pair[1:] for pair in pairs))
    return lambda previous, symbol: bigram(
        (previous, symbol), unigram((symbol,), 1 / vocab_size)
    )


@pytest.mark.parametrize("count", [30, 600])
def test_perplexity_matches_reference_per_language(documents, count):
    rng = random.Random(0)
    texts = {
        lang: [generate_prose(rng, 80, lang) for _ in range(count)]
        for lang in ("de", "fr")
    }
    docs = documents(
        (n, text, lang) for lang in texts for n, text in enumerate(texts[lang])
    )
    model = fit_kneser_ney(docs, order=2, min_count=1)
    scored_df = model.perplexities(
        docs.select("doc_id", "text", "lang"),
        lambda batch, _: (batch["doc_id"], batch["lang"]),
        "doc_id bigint, lang string",
    )
    actual = sorted(scored_df.collect())
    for lang, lang_texts in texts.items():
        sequences = [[*words(text), END] for text in lang_texts]
        probability = reference_kneser_ney(
            sequences, len(set().union(*sequences)) + SHAPES
        )
        expected = [
            math.exp(
                -np.mean([math.log(probability(*pair)) for pair in zip([START, *s], s)])
            )
            for s in sequences
        ]
        assert [row.perplexity for row in actual if row.lang == lang] == pytest.approx(
            expected
        )


def test_pruned_model_probabilities_sum_to_one(documents):
    texts = [generate_prose(random.Random(n), 200) for n in range(40)]
    model = fit_kneser_ney(documents((0, t, "en") for t in texts))
    vocabulary, ngrams = (
        t.toPandas().set_index("key") for t in (model.vocabulary, model.grams)
    )

    def lookup(table, keys):
        return table.reindex(keys.view(np.int64)).to_numpy(float).T

    for lang in ("en", None):
        tokenized = Words(pa.array([" ".join(texts)]))
        indexed = kneser_ney._index_words(tokenized, pa.array([lang], pa.string()))
        counts = lookup(vocabulary, kneser_ney._word_keys(indexed))
        encoded = kneser_ney._encode_block(model.min_count, indexed, counts)
        shapes = pair_hash(
            encoded["language"].repeat(SHAPES), np.arange(SHAPES, dtype=np.uint64)
        )
        symbols = np.append(
            encoded["symbols"], np.setdiff1d(shapes, encoded["symbols"])
        )
        next_indices = range(END, len(symbols))
        for length in range(1, 40):
            block = {
                "language": encoded["language"].repeat(len(next_indices)),
                "offsets": np.arange(len(next_indices) + 1) * (length + 1),
                "places": np.concatenate(
                    [[*encoded["places"][:length], n] for n in next_indices]
                ),
                "symbols": symbols,
            }
            keys = np.concatenate(
                [block["language"], *kneser_ney._ngram_keys(block, model.order)]
            )
            probabilities = kneser_ney._probabilities(
                block["offsets"], lookup(ngrams, keys)
            )
            assert probabilities[block["offsets"][1:] - 1].sum() == pytest.approx(1)


def test_gibberish_exceeds_upper_perplexity_bound(documents):
    rng = random.Random(3)
    clean = [(n, generate_prose(rng, 300), "en") for n in range(100)]
    # Synthetic junk: prose with its words replaced by random letters.
    noise = re.sub(
        "[a-j]+",
        lambda _: "".join(rng.choices("klmnopqrstuv", k=7)),
        generate_prose(rng, 300),
    )
    rejected_df = evaluate_quality(documents([*clean, (-1, noise, "en")])).where(
        "NOT kept"
    )
    assert_rows(rejected_df.selectExpr("doc_id", "perplexity > upper"), [(-1, True)])


def test_applies_both_perplexity_bounds_per_row_with_duplicate_and_null_ids(documents):
    rng = random.Random(2)
    clean = [
        (n, generate_prose(rng, 300, lang or "x"), lang)
        for n, lang in enumerate(["de", None] * 60)
    ]
    # Synthetic junk: text in the wrong language, and a table.
    noise = (1, generate_prose(rng, 300, "x"), "de")
    table = (None, " | ".join(str(rng.getrandbits(20)) for _ in range(300)), "de")
    expected = [*clean, *[clean[0]] * 40, (None, *clean[2][1:])]
    docs = documents(
        [*expected, noise, table, (5, None, "de"), (6, "too short", "lone")]
    )
    model = fit_kneser_ney(docs)
    outliers_df = evaluate_quality(docs, model).where("NOT kept AND NOT base_failed")
    assert_rows(
        outliers_df.selectExpr("doc_id", "perplexity > upper"),
        [(1, True), (None, False)],
    )
    filtered_df = drop_low_quality(docs, model)
    assert filtered_df.dtypes == docs.dtypes
    assert_rows(filtered_df.select("doc_id", "text", "lang"), expected)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_corpus_without_words(documents, rows):
    quality_df = evaluate_quality(documents(rows)).select("doc_id", "kept")
    assert_rows(quality_df, [(doc_id, False) for doc_id, _ in rows])


def test_language_count_includes_every_rare_symbol_in_aggregated_rows(spark):
    symbols_df = spark.sql(
        "FROM VALUES (7, 5, 1), (7, 2, 3) AS t(tag, count, pairs) SELECT *"
    )
    languages_df = kneser_ney._zero_order_ngrams(
        symbols_df, spark.sql("SELECT 7 AS tag, 1 AS size")
    )
    assert_rows(languages_df.select("key", "count"), [(7, 11)])
