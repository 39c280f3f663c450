"""Training and scoring for a word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996).

The root is the add-one smoothed unigram distribution over the whole vocabulary. Each pass over the
corpus adds a level. A context is retained if its next-word distribution diverges from that of its
suffix. A retained context has its own discounted probabilities for frequent next words, and backs
off to its suffix for the remaining probability mass.

An n-gram is frequent if it reaches a fixed minimum count, regardless of corpus size. All levels
remain DataFrames that are joined to the texts' n-gram hashes, so the tree's size is unbounded.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from launchyard.llm.arrays import (
    count_true,
    sizes_to_offsets,
    parent_indices,
    pair_hash,
    segment_sums,
)
from launchyard.llm.batching import select_texts
from launchyard.llm.blocks import Block, Blocks, store
from launchyard.llm.words import LOWERCASE_TABLE, Words, hash_values
from launchyard.sources.folders import ScratchDir

# Sentinel word hash for the end-of-text token.
END = 0

# Sentinel prefix hash for unigrams.
_ROOT = 1
_DISCOUNT = 0.75


@dataclass(frozen=True)
class SuffixTree:
    """A fitted model with one table per n-gram order. The first holds the full vocabulary.

    - `key`: the n-gram's hash;
    - `count`: occurrences in the training texts;
    - `retained`: whether the n-gram is a context in the tree;
    - `escape`: as a context, the log10 backoff weight on its suffix's probability of other words;
    - `gain`: log10 ratio of the last word's probability given the prefix to its backoff estimate.

    `escape` and `gain` are 0 unless the corresponding context is retained. A word's log10
    probability in its longest retained context is therefore its log10 probability at the root, plus
    the escapes of the n-grams ending just before it, plus the gains of those ending with it.
    """

    tokens: int
    different_tokens: int
    levels: list[DataFrame]

    @property
    def vocabulary(self) -> DataFrame:
        return self.levels[0].select("key", "count")


def fit_suffix_tree(
    docs: DataFrame, *, max_depth: int = 3, min_count: int = 5, penalty: float = 0.5
) -> SuffixTree:
    """Fit a tree on `text`, tokenized into ASCII-lowercased words plus an end-of-text token.

    Contexts have up to `max_depth` words. A context is retained if its count times its
    Kullback-Leibler divergence from its suffix exceeds `penalty` * ln(tokens) per frequent next
    word, which by default is the Bayesian information criterion. Suffixes of retained contexts are
    also retained. A null text yields only the end-of-text token, duplicate rows are each counted,
    and empty input gives an empty model.
    """
    spark = docs.sparkSession
    texts = docs.select(col("text").cast("string"))
    with ScratchDir(spark) as scratch:
        with ScratchDir(spark) as work_dir:
            blocks = Blocks.of(texts, lambda batch: _tokenize(batch["text"]), work_dir)
            counts = _count(blocks, max_depth, min_count, scratch)
        n_tokens = blocks.tokens
        vocab_size = counts[0].count()
        model_dir = ScratchDir(spark)
        levels = _estimate_levels(counts, n_tokens, vocab_size, penalty, scratch)
        return SuffixTree(
            n_tokens, vocab_size, [store(level, model_dir) for level in levels]
        )


def score_texts(docs: DataFrame, tree: SuffixTree) -> DataFrame:
    """Return `(doc_id, n_tokens, n_known, base_score, score)` for each `(doc_id, text)` row.

    `score` is the log10 probability of the text, with each token predicted from its longest
    retained context. `base_score` uses only the root distribution, and `n_known` counts the tokens
    seen in training. A null text yields only the end-of-text token. Null and duplicate ids pass
    through, other columns are ignored, and empty input gives an empty result.
    """
    spark, max_n = docs.sparkSession, len(tree.levels)
    log_total = math.log10(tree.tokens + tree.different_tokens + 1)

    def build_block(batch: pa.RecordBatch) -> Block:
        return _tokenize(batch["text"]) | {
            "rows": batch.select(["doc_id"]).to_struct_array()
        }

    def get_join_keys(block: Block) -> np.ndarray:
        word_keys = _word_keys(block)
        masks = _valid_sequence_mask(block, max_n)
        ngram_keys = (
            keys[mask]
            for keys, mask in zip(_sequence_hashes(block, max_n)[1:], masks[1:])
        )
        return np.concatenate([~word_keys, word_keys, *ngram_keys])

    def score_block(block: Block, joined_values: np.ndarray) -> tuple:
        offsets = block["offsets"]
        word_ids = block["places"]
        vocab_size = len(block["words"])
        values = np.where(np.isnan(joined_values[0]), 0, joined_values[0])
        sizes = np.diff(offsets)
        counts, word_deltas, ngram_deltas = np.split(
            values, [vocab_size, 2 * vocab_size]
        )
        base_score = (
            segment_sums(np.log10(counts + 1)[word_ids], offsets) - sizes * log_total
        )
        masks = _valid_sequence_mask(block, max_n)
        doc_index = np.broadcast_to(parent_indices(offsets), masks.shape)[masks]
        score = base_score + np.bincount(
            doc_index, np.append(word_deltas[word_ids], ngram_deltas)
        )
        n_known = count_true((counts > 0)[word_ids], offsets)
        return *block["rows"].flatten(), sizes, n_known, base_score, score

    # Only unigrams need counts. Storing those under bitwise-inverted keys keeps one value per key.
    deltas_df = reduce(DataFrame.union, tree.levels).selectExpr(
        "key", "escape + gain AS number"
    )
    lookup_df = deltas_df.where("number != 0").union(
        tree.vocabulary.selectExpr("~key", "double(count)")
    )
    schema = "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
    with ScratchDir(spark) as work_dir:
        blocks = Blocks.of(select_texts(docs), build_block, work_dir)
        return blocks.join(
            lookup_df, get_join_keys, score_block, schema, ScratchDir(spark)
        ).drop("block")


def _tokenize(texts: pa.Array) -> Block:
    words = Words(texts, LOWERCASE_TABLE)
    distinct_words, word_ids = words.vocabulary
    return {
        "words": np.append(hash_values(distinct_words), np.uint64(END)),
        "places": np.insert(word_ids, words.offsets[1:], len(distinct_words)),
        "offsets": sizes_to_offsets(words.counts + 1),
    }


def _word_keys(block: Block) -> np.ndarray:
    return pair_hash(np.full_like(block["words"], _ROOT), block["words"])


def _sequence_hashes(block: Block, max_n: int) -> list[np.ndarray]:
    """For each order, hash the n-gram ending at each token. Valid only if it is within one text."""
    keys = [_word_keys(block)[block["places"]]]
    while len(keys) < max_n:
        keys.append(pair_hash(np.roll(keys[-1], 1), keys[-1]))
    return keys


def _valid_sequence_mask(block: Block, max_n: int) -> np.ndarray:
    """For each order, return a mask of the tokens that end an n-gram within their own text."""
    offsets = block["offsets"]
    position_in_text = np.arange(offsets[-1]) - np.repeat(
        offsets[:-1], np.diff(offsets)
    )
    return position_in_text >= np.arange(max_n)[:, None]


def _word_pairs(block: Block) -> tuple:
    return 0, _ROOT, block["words"], np.bincount(block["places"])


def _sequence_pairs(depth: int, block: Block) -> tuple:
    """Return the prefix and suffix hashes of every n-gram of order `depth + 1`."""
    hashes = _sequence_hashes(block, depth)[-1]
    ends = np.flatnonzero(_valid_sequence_mask(block, depth + 1)[-1])
    return 0, hashes[ends - 1], hashes[ends], 1


def _count(
    blocks: Blocks, max_depth: int, min_count: int, scratch: ScratchDir
) -> list[DataFrame]:
    """Count all unigrams, then the frequent n-grams of each higher order.

    Higher-order rows also have their prefix's count as `seen`, and their suffix's `count` and
    `seen` as `suffix_count` and `suffix_seen`.
    """
    count_ngrams = partial(blocks.count, at_least=min_count, without=["tag", "pairs"])
    unused_columns = ["tag", "prefix", "suffix", "pairs"]
    counts = [blocks.count(_word_pairs, scratch, without=unused_columns, most_waves=1)]
    prev_level = (
        counts[0].where(f"count >= {min_count}").withColumn("seen", lit(blocks.tokens))
    )
    for depth in range(1, max_depth + 1):
        suffixes = prev_level.select("key", "count", "seen").toDF(
            "suffix", "suffix_count", "suffix_seen"
        )
        prefixes = prev_level.selectExpr("key AS prefix", "count AS seen")
        with ScratchDir(blocks.rows.sparkSession) as work_dir:
            level = count_ngrams(partial(_sequence_pairs, depth), work_dir)
            prev_level = store(
                level.join(suffixes, "suffix").join(prefixes, "prefix"), scratch
            )
        counts.append(prev_level)
    return counts


def _kl_divergence_term(rate: str, suffix_rate: str) -> str:
    """Build the SQL for one Kullback-Leibler divergence term. A rate that rounds to 0 adds 0."""
    epsilon = f"{np.finfo(float).eps}D"
    return f"({rate}) * ln(greatest({rate}, {epsilon}) / greatest({suffix_rate}, {epsilon}))"


def _transition_probabilities(level: DataFrame, suffix_smooth_expr: str) -> DataFrame:
    """Add raw and smoothed P(last word | prefix) for each n-gram and for its suffix."""
    return level.selectExpr(
        "*",
        "count / seen AS rate",
        f"(count - {_DISCOUNT}D) / seen AS smooth",
        "suffix_count / suffix_seen AS suffix_rate",
        f"{suffix_smooth_expr} AS suffix_smooth",
    )


def _context_stats(transitions_df: DataFrame, penalty_per_word: float) -> DataFrame:
    """Return `(key, escape, diverges)` for each n-gram prefix."""
    # Infrequent next words are pooled into one outcome, which can only understate the divergence.
    tail_term = _kl_divergence_term("1 - sum(count) / seen", "1 - sum(suffix_rate)")
    divergence = f"sum({_kl_divergence_term('rate', 'suffix_rate')}) + {tail_term}"
    stats_df = transitions_df.groupBy(col("prefix").alias("key"), "seen").agg(
        expr("log10((1 - sum(smooth)) / (1 - sum(suffix_smooth))) AS escape"),
        expr(f"seen * ({divergence}) > {penalty_per_word!r}D * count(*) AS diverges"),
    )
    return stats_df.drop("seen")


def _estimate_levels(
    counts: list[DataFrame],
    n_tokens: int,
    vocab_size: int,
    penalty: float,
    scratch: ScratchDir,
) -> list[DataFrame]:
    """Estimate the levels of the tree from the unigram and frequent n-gram counts."""
    root_expr = f"(suffix_count + 1) / {n_tokens + vocab_size + 1}"
    discounted_expr = f"(suffix_count - {_DISCOUNT}D) / suffix_seen"
    transitions = [
        _transition_probabilities(level, discounted_expr if n else root_expr)
        for n, level in enumerate(counts[1:])
    ]

    columns = (
        "key",
        "count",
        "escape IS NOT NULL AS retained",
        "coalesce(escape, 0D) AS escape",
    )
    levels = []
    retained = counts[0].selectExpr("key", "0D AS escape").limit(0)
    for level in reversed(transitions):
        suffixes = level.join(retained, "key").selectExpr(
            "suffix AS key", "true AS needed"
        )
        contexts = _context_stats(level, penalty * math.log(max(n_tokens, 1)))
        contexts = contexts.join(suffixes.distinct(), "key", "left").where(
            "diverges OR needed"
        )
        contexts = store(contexts.select("key", "escape"), scratch)
        levels.append(
            level.join(retained, "key", "left")
            .join(contexts.toDF("prefix", "escaped"), "prefix", "left")
            .where("escape IS NOT NULL OR escaped IS NOT NULL")
            .selectExpr(
                *columns,
                "coalesce(log10(smooth / suffix_smooth) - escaped, 0D) AS gain",
            )
        )
        retained = contexts
    levels.append(
        counts[0].join(retained, "key", "left").selectExpr(*columns, "0D AS gain")
    )
    return levels[::-1]
