"""Per-language modified Kneser-Ney word n-gram model (Chen and Goodman, 1998).

Spark counts the n-grams of all documents and estimates the model. The model is stored in tables
that are joined to the hashed texts, so its size is unbounded. The only threshold is `min_count`:

- A word below the threshold is predicted in two steps: first its shape given the context, then the
  word among the rare words of that shape, using add-one smoothing.
- An n-gram below the threshold is pruned and its full count is added to the next lower order, as
  in revised Kneser pruning (Siivola et al., 2007).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit

from launchyard.llm.arrays import (
    distinct,
    sizes_to_offsets,
    parent_indices,
    pair_hash,
    find_runs,
    sort_hashes,
    segment_sums,
)
from launchyard.llm.blocks import Block, Blocks, Shards, Texts, filter_to_wave, store
from launchyard.llm.words import Words, hash_values
from launchyard.operators.ordered import add_row_numbers
from launchyard.session import overriding
from launchyard.sources.folders import ScratchDir

# A word's shape is a bitmask of the byte classes it contains. Other bytes count as plain letters.
_KINDS = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:!?'\"()-",
    b"#$%&*+/<=>@[\\]^_`{|}~",
)
_SHAPE_OF_BYTE = np.array(
    [
        sum(1 << n for n, byte_class in enumerate(_KINDS) if byte in byte_class)
        for byte in range(256)
    ],
    np.uint8,
)

# A symbol is a start or end marker, a word's rank (numbered after the markers), or a shape's hash.
# Storing ranks instead of word hashes halves the size of the encoded texts.
START, END = 0, 1
SHAPES = 2 ** len(_KINDS)
HAS_SYMBOLS = _SHAPE_OF_BYTE[ord("#")]

# N-grams are tagged with their language hash, unless they consist only of start markers.
_PADDING, _NULL_LANGUAGE = 0, 1

# Discounts for counts of 1, 2 and 3+, used when the counts of counts yield no valid estimates.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# A context's total and backoff weight, from its raw count and the sums over its continuations.
_AS_CONTEXT = ("count - lost AS total", "1 - given / (count - lost) AS backoff")

# Maximum number of waves for estimating one order and for scoring one set of blocks.
# The first set gets one extra wave, because later sets can reuse the space it frees.
_ESTIMATING_WAVES, _SCORING_WAVES = 2, 2

# Lets Spark use a shuffled hash join to avoid sorting, but only if every partition fits this limit.
_HASH_JOINS = {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m"}

# Odd multiplier that spreads small integers across the range of a byte.
_SCATTER = np.uint8(157)

ColumnExtractor = Callable[[pa.RecordBatch, Words], Sequence]
_Parts = list[tuple[Blocks, ScratchDir]]


@dataclass(frozen=True)
class KneserNey:
    """A fitted model, stored as two tables with one row per hash `key`.

    `vocabulary` holds each word's `count` and, for each shape, the add-one total of its rare words.
    Frequent words also have a `symbol`.
    `grams` holds each n-gram's discounted count as `weight`. For use as a context, it also holds
    the `total` that normalizes the weights of its continuations, and the remaining `backoff` mass.
    Each language is stored as a zero-order n-gram whose weight is the uniform probability.
    """

    order: int
    min_count: int
    vocabulary: DataFrame
    grams: DataFrame

    def perplexities(
        self, texts: DataFrame, columns_of: ColumnExtractor, schema: str
    ) -> DataFrame:
        """Return the `schema` columns followed by two perplexities for each `(text, lang)` row.

        `perplexity` is measured under the model, and `own` under the text's own symbol frequencies.
        `columns_of` computes the other columns from a batch of rows and its words.
        """
        with ScratchDir(texts.sparkSession) as scratch, ExitStack() as stack:
            indexed = Texts.of(texts, partial(_index_batch_with_columns, columns_of))
            encoded = _encode_corpus(indexed, self.vocabulary, self.min_count, stack)
            return _perplexities(
                encoded, _shard_ngrams(self.grams, encoded, scratch), self.order, schema
            )


def fit_kneser_ney(
    docs: DataFrame,
    *,
    order: int = 3,
    min_count: int = 3,
    scratch: ScratchDir | None = None,
) -> KneserNey:
    """Fit a model on all `(text, lang)` rows.

    Words and n-grams need `min_count` occurrences, which prevents memorizing the corpus. Each
    language is modeled independently. Null is treated as a separate language, and a language with
    no rows gets a uniform model. The model is valid for the lifetime of `scratch` or, if that is
    omitted, until the application ends.
    """
    _validate_settings(order, min_count)
    texts = docs.select(col("text").cast("string"), col("lang").cast("string"))
    indexed = Texts.of(texts, _index_batch)
    model_dir = scratch or ScratchDir(docs.sparkSession)
    with ScratchDir(docs.sparkSession) as work_dir, ExitStack() as stack:
        vocabulary, vocab_sizes = _fit_vocabulary(indexed, min_count, model_dir)
        encoded = _encode_corpus(indexed, vocabulary, min_count, stack)
        entries, _ = _fit_ngrams(
            _union_parts(encoded), vocab_sizes, order, min_count, work_dir
        )
        grams = store(entries, model_dir)
    return KneserNey(order, min_count, vocabulary, grams)


def fit_and_score(
    texts: DataFrame,
    columns_of: ColumnExtractor,
    schema: str,
    *,
    order: int = 3,
    min_count: int = 3,
) -> DataFrame:
    """Fit a model as in `fit_kneser_ney` and return the `perplexities` of the same texts.

    The texts are encoded once for both steps, and each part of the model is deleted after use.
    """
    _validate_settings(order, min_count)
    spark = texts.sparkSession
    indexed = Texts.of(texts.select("text", "lang"), _index_batch)
    with ScratchDir(spark) as scratch, ExitStack() as stack:
        with ScratchDir(spark) as work_dir:
            vocabulary, vocab_sizes = _fit_vocabulary(indexed, min_count, work_dir)
            vocab_sizes = store(vocab_sizes, scratch)
            indexed = replace(
                indexed,
                rows=texts,
                block_of=partial(_index_batch_with_columns, columns_of),
            )
            encoded = _encode_corpus(indexed, vocabulary, min_count, stack)
        with ScratchDir(spark) as work_dir:
            entries, num_ngrams = _fit_ngrams(
                _union_parts(encoded), vocab_sizes, order, min_count, work_dir
            )
            grams = _shard_ngrams(entries, encoded, scratch, num_ngrams)
        return _perplexities(encoded, grams, order, schema)


def word_shapes(words: Words) -> np.ndarray:
    """Return each word's shape as an integer less than `SHAPES`."""
    return words.flags(_SHAPE_OF_BYTE.tobytes())


def _validate_settings(order: int, min_count: int) -> None:
    if order < 1 or min_count < 1:
        raise ValueError("order and min_count must be at least 1.")


def _index_words(words: Words, langs: pa.Array) -> Block:
    """Dictionary-encode words per language: distinct words, their shapes, and per-token indices."""
    lang_hashes = hash_values(langs.fill_null("").cast(pa.binary()))
    language = np.where(
        langs.is_null().to_numpy(zero_copy_only=False), _NULL_LANGUAGE, lang_hashes
    )
    tags = np.repeat(language, words.counts)
    hashes, sort_order = sort_hashes(pair_hash(tags, words.fingerprints))
    hashes, run_offsets = find_runs(hashes)
    word_indices = np.empty(len(sort_order), np.int32)
    first_positions = sort_order.take(run_offsets[:-1])
    word_indices[sort_order] = parent_indices(run_offsets)
    tags = tags.take(first_positions)
    shapes, shape_indices = distinct(
        pair_hash(tags, word_shapes(words).take(first_positions))
    )
    shape_tags = np.empty_like(shapes)
    shape_tags[shape_indices] = tags
    return {
        "language": language,
        "offsets": words.offsets,
        "places": word_indices,
        "words": hashes,
        "shape_of": shape_indices.astype(np.min_scalar_type(len(shapes))),
        "shapes": shapes,
        "tags": shape_tags,
    }


def _index_batch(batch: pa.RecordBatch) -> Block:
    return _index_words(Words(batch["text"]), batch["lang"])


def _index_batch_with_columns(
    columns_of: ColumnExtractor, batch: pa.RecordBatch
) -> Block:
    words = Words(batch["text"])
    rows = pa.record_batch({str(n): c for n, c in enumerate(columns_of(batch, words))})
    return _index_words(words, batch["lang"]) | {"rows": rows.to_struct_array()}


def _word_pairs(block: Block) -> tuple:
    tags, shapes = (block[name].take(block["shape_of"]) for name in ("tags", "shapes"))
    return tags, shapes, block["words"], np.bincount(block["places"])


def _word_keys(block: Block) -> np.ndarray:
    shapes = block["shapes"]
    return np.append(pair_hash(shapes.take(block["shape_of"]), block["words"]), shapes)


def _with_word_keys(block: Block) -> Block:
    """Add lookup keys to the block and sort its words by key, so that slots compress well."""
    keys = _word_keys(block)
    shape_indices = block["shape_of"]
    word_keys, sort_order = sort_hashes(keys[: len(shape_indices)])
    new_indices = np.empty(len(sort_order), np.int32)
    new_indices[sort_order] = np.arange(len(sort_order))
    return {name: block[name] for name in block if name not in ("words", "tags")} | {
        "keys": np.append(word_keys, keys[len(shape_indices) :]),
        "places": new_indices.take(block["places"]),
        "shape_of": shape_indices.take(sort_order),
    }


def _encode_block(least: int, block: Block, found: np.ndarray) -> Block:
    """Encode each text as symbols between markers, with its rare words' surprisal given shape."""
    (count, rank), (totals, _) = np.split(
        np.fmax(found, 0), [len(block["shape_of"])], axis=1
    )
    shapes = block["shapes"].take(block["shape_of"])
    total = totals.take(block["shape_of"])
    is_rare, offsets = count < least, block["offsets"]
    symbols, symbol_indices = np.unique_inverse(
        np.where(is_rare, shapes, rank.astype(np.uint64))
    )
    surprisal = np.where(is_rare, np.log(total.clip(1) / (count + 1)), 0)
    with_end_markers = np.insert(
        (symbol_indices + END + 1).astype(np.int32)[block["places"]], offsets[1:], END
    )
    return {name: block[name] for name in ("language", "rows") if name in block} | {
        "offsets": sizes_to_offsets(np.diff(offsets) + 2),
        "places": np.insert(
            with_end_markers, sizes_to_offsets(np.diff(offsets) + 1)[:-1], START
        ),
        "symbols": np.append(np.array([START, END], np.uint64), symbols),
        "surprise": segment_sums(surprisal[block["places"]], offsets),
    }


def _fit_vocabulary(
    indexed: Texts, least: int, scratch: ScratchDir
) -> tuple[DataFrame, DataFrame]:
    """Return the vocabulary and the number of frequent words per language `tag`."""
    words = indexed.count(
        _word_pairs, scratch, without=["suffix", "pairs"], most_waves=1
    )
    frequent = words.where(f"count >= {least}")
    rare = words.where(f"count < {least}")
    shapes = rare.groupBy(col("prefix").alias("key")).agg(
        expr("sum(count + 1) + 1 AS count")
    )
    unranked = rare.select("key", "count").union(store(shapes, scratch))
    ranked = frequent.selectExpr("key", "count", "-count AS rarity")
    ranked = add_row_numbers(
        ranked, ["rarity", "key"], "symbol", scratch, after=END
    ).drop("rarity")
    vocab_sizes = frequent.groupBy("tag").agg(expr("count(*) AS size"))
    return ranked.unionByName(unranked, allowMissingColumns=True), vocab_sizes


def _encode_corpus(
    indexed: Texts, vocabulary: DataFrame, least: int, stack: ExitStack
) -> _Parts:
    return indexed.recode(
        vocabulary, _with_word_keys, partial(_encode_block, least), stack
    )


def _union_parts(encoded: _Parts) -> Blocks:
    return Blocks.together([part for part, _ in encoded])


def _previous_values(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Lag the values by one symbol within each text, padding with the start marker's value."""
    previous = np.roll(values, 1)
    previous[offsets[:-1]] = values[offsets[:-1]]
    return previous


def _symbol_languages(block: Block) -> np.ndarray:
    return np.repeat(block["language"], np.diff(block["offsets"]))


def _ngram_ids(block: Block, order: int) -> list[np.ndarray]:
    """Return, per order, the ID of the n-gram ending at each symbol, as used in longer n-grams.

    The ID equals the key, except for unigrams. Unigram IDs are offsets from the language hash, so
    that tables containing them compress well.
    """
    ids = [_symbol_languages(block) + (block["symbols"] + 1).take(block["places"])]
    while len(ids) < order:
        ids.append(pair_hash(_previous_values(ids[-1], block["offsets"]), ids[-1]))
    return ids


def _ngram_keys(block: Block, order: int) -> list[np.ndarray]:
    """Return, per order, the hash of the n-gram ending at each symbol."""
    unigram_ids, *higher_order_ids = _ngram_ids(block, order)
    return [pair_hash(_symbol_languages(block), unigram_ids), *higher_order_ids]


def _symbol_pairs(block: Block) -> tuple:
    """Return each text's markers and the block's other symbols, with their languages and counts."""
    symbol_indices = block["places"]
    offsets = block["offsets"]
    symbol_positions = np.empty(len(block["symbols"]), np.int32)
    symbol_positions[symbol_indices] = np.arange(len(symbol_indices), dtype=np.int32)
    positions = np.concatenate(
        [offsets[:-1], offsets[1:] - 1, symbol_positions[END + 1 :]]
    )
    language = _symbol_languages(block)[positions]
    selected_indices = symbol_indices[positions]
    counts = np.where(
        selected_indices > END, np.bincount(symbol_indices)[selected_indices], 1
    )
    tags = np.where(selected_indices == START, _PADDING, language)
    return (
        tags,
        language,
        language + (block["symbols"] + 1).take(selected_indices),
        counts,
    )


def _ngram_pairs(order: int, block: Block, wave: int, waves: int) -> tuple:
    """Return one wave's n-grams of order 2 or higher, each as its context and lower-order suffix.

    A one-byte hash of its symbols assigns each n-gram to a wave, so other waves skip the full hash.
    """
    symbol_indices = block["places"]
    offsets = block["offsets"]
    symbols = block["symbols"] + 1
    buckets = symbol_bytes = (symbols.astype(np.uint8) * _SCATTER).take(symbol_indices)
    for _ in range(order - 1):
        buckets = _previous_values(buckets, offsets) * _SCATTER + symbol_bytes
    positions = np.flatnonzero(buckets * np.uint16(waves) >> 8 == wave)
    ngrams_per_text = np.diff(np.searchsorted(positions, offsets))
    text_starts = np.repeat(offsets[:-1], ngrams_per_text)
    language = np.repeat(block["language"], ngrams_per_text)
    lagged_positions = (
        np.maximum(positions - lag, text_starts) for lag in reversed(range(order))
    )
    ids = [
        language + symbols.take(symbol_indices.take(pos)) for pos in lagged_positions
    ]
    while len(ids) > 2:
        ids = [pair_hash(*pair) for pair in pairwise(ids)]
    return np.where(positions == text_starts, _PADDING, language), *ids, 1


def _probabilities(offsets: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Compute each symbol's probability. `found` holds the language entries, then each order's."""
    sizes = np.diff(offsets)
    (uniform, *context), grams = np.split(found, [len(sizes)], axis=1)
    probs = np.repeat(np.nan_to_num(uniform, nan=1 / (SHAPES + 1)), sizes)
    total, backoff = (np.repeat(column, sizes) for column in context)
    # A symbol's context ends at the previous position. Results for start markers are overwritten.
    for weight, *context in np.split(grams, grams.shape[1] // len(probs), axis=1):
        probs[1:] *= np.fmin(backoff[:-1], 1)
        probs[1:] += np.fmax(weight[1:] / total[:-1], 0)
        total, backoff = context
    probs[offsets[:-1]] = 1
    return probs


def _score_block(block: Block, found: np.ndarray) -> tuple:
    offsets = block["offsets"]
    symbol_indices = block["places"]
    sizes = np.diff(offsets) - 1
    surprisal = block["surprise"] + segment_sums(
        -np.log(_probabilities(offsets, found)), offsets
    )

    # Sum the end marker first, then symbols in order of appearance, for deterministic rounding.
    sort_keys = np.full(len(block["symbols"]), len(symbol_indices))
    np.minimum.at(sort_keys, symbol_indices, np.arange(len(symbol_indices)))
    sort_keys[END] = 0
    packed_keys, run_offsets = find_runs(
        np.sort(
            (parent_indices(offsets) << 32 | sort_keys[symbol_indices])[
                symbol_indices != START
            ]
        )
    )
    text_indices = packed_keys >> 32
    counts = np.diff(run_offsets)
    empirical_surprisal = np.bincount(
        text_indices, counts * np.log(sizes[text_indices] / counts)
    )
    return (
        *block["rows"].flatten(),
        np.exp(surprisal / sizes),
        np.exp(empirical_surprisal / sizes),
    )


def _shard_ngrams(
    grams: DataFrame, encoded: _Parts, scratch: ScratchDir, size: int = 0
) -> Shards:
    tokens_per_wave = max(
        part.tokens // part.waves(_SCORING_WAVES) for part, _ in encoded
    )
    return Shards.of(grams, tokens_per_wave, scratch, size)


def _perplexities(encoded: _Parts, grams: Shards, order: int, schema: str) -> DataFrame:
    def get_join_keys(block: Block) -> np.ndarray:
        return np.concatenate([block["language"], *_ngram_keys(block, order)])

    schema = f"{schema}, perplexity double, own double"
    output_dir = ScratchDir(grams.rows.sparkSession)
    scored = []
    for part, part_dir in encoded:
        with part_dir:
            waves = _SCORING_WAVES if scored else _SCORING_WAVES + 1
            scored.append(
                part.join(grams, get_join_keys, _score_block, schema, output_dir, waves)
            )
    return (
        _union_parts(encoded)
        .in_few_tasks(reduce(DataFrame.union, scored))
        .drop("block")
    )


def _fit_ngrams(
    encoded: Blocks, vocab_sizes: DataFrame, order: int, least: int, scratch: ScratchDir
) -> tuple[DataFrame, int]:
    """Estimate `(key, weight, total, backoff)` for languages and n-grams with count >= `least`.

    Each order needs one join with the next higher order's sums, after which its raw counts are
    deleted. Also returns the number of retained n-grams, which is cheaper to get before weighting.
    """
    counts_by_order = {}
    waves = encoded.waves(_ESTIMATING_WAVES)
    is_frequent = f"count >= {least}"
    with ExitStack() as stack:
        count_dirs = {
            n: stack.enter_context(ScratchDir(vocab_sizes.sparkSession))
            for n in range(1, order)
        }
        # Longer n-grams repeat less within a task, so they need more waves and more space.
        # Count them early, while only the small unigram table is stored.
        for n in (1, *range(order, 1, -1)):
            counts_by_order[n] = _count_ngrams(
                encoded, n, least, count_dirs.get(n, scratch)
            )
        languages = store(_zero_order_ngrams(counts_by_order[1], vocab_sizes), scratch)
        longest = (
            counts_by_order[order].where(is_frequent).withColumn("seen", col("count"))
        )
        fitted, num_ngrams = [
            _apply_discounts(longest, counts_by_order[order], least, scratch)
        ], longest.count()
        for n in reversed(range(1, order)):
            with count_dirs[n]:
                tables = counts_by_order[n].where(
                    is_frequent
                ), _lower_order_contributions(fitted[-1], least)
                grams = _store_in_waves(
                    _adjust_counts, tables, "name", min(n, waves), scratch
                )
                grams = encoded.in_few_tasks(grams).withColumn("pairs", lit(1))
                rare, num_ngrams = (
                    counts_by_order[n].where(f"NOT {is_frequent}"),
                    num_ngrams + grams.count(),
                )
                fitted.append(
                    _apply_discounts(
                        grams, _union_by_name([grams, rare]), least, scratch
                    )
                )
    continuation_sums = _sum_by_name(_context_contributions(fitted[-1]))
    languages = languages.join(continuation_sums, "name", "left").selectExpr(
        "key", "weight", *_AS_CONTEXT
    )
    entries = _union_by_name([store(languages, scratch), *fitted])
    return entries.select("key", "weight", "total", "backoff"), num_ngrams


def _count_ngrams(
    encoded: Blocks, order: int, least: int, scratch: ScratchDir
) -> DataFrame:
    """Count the n-grams of one order and add `name`, the ID that longer n-grams refer to."""
    if order == 1:
        counts = encoded.count(_symbol_pairs, scratch, least, most_waves=1)
    else:
        extract_pairs = partial(_ngram_pairs, order)
        counts = encoded.count_shares(
            extract_pairs, scratch, least, most_waves=3 * order - 2
        )
    return encoded.in_few_tasks(counts).withColumn(
        "name", col("key" if order > 1 else "suffix")
    )


def _zero_order_ngrams(symbols: DataFrame, vocab_sizes: DataFrame) -> DataFrame:
    """Return one zero-order n-gram per language, with its uniform probability as the weight."""
    predicted = symbols.where(f"tag != {_PADDING}")
    token_counts = predicted.groupBy("tag").agg(expr("sum(count * pairs) AS count"))
    return token_counts.join(vocab_sizes, "tag", "left").selectExpr(
        "tag AS key",
        "tag AS name",
        "count",
        f"1 / (coalesce(size, 0) + {SHAPES + 1}) AS weight",
    )


def _context_contributions(grams: DataFrame) -> DataFrame:
    """Return each n-gram's count `lost` to longer n-grams and weight `given`, keyed by context."""
    predicted = grams.where(f"tag != {_PADDING}")
    return predicted.selectExpr(
        "prefix AS name", "seen - count AS lost", "weight AS given"
    )


def _lower_order_contributions(grams: DataFrame, least: int) -> DataFrame:
    """Return each n-gram's contributions to its context and suffix in the next lower order.

    A retained n-gram adds one to its suffix's continuation count. A pruned one adds its full count.
    """
    suffix_contributions = grams.where(f"tag != {_PADDING}").selectExpr(
        "suffix AS name", f"seen - IF(count >= {least}, 1, count) AS held"
    )
    return _union_by_name([_context_contributions(grams), suffix_contributions])


def _adjust_counts(grams: DataFrame, passed: DataFrame) -> DataFrame:
    """Compute each n-gram's raw count `seen`, `count` net of longer n-grams, total and backoff."""
    count_exprs = ("count AS seen", "count - coalesce(held, 0) AS count")
    joined = grams.join(_sum_by_name(passed), "name", "left")
    return joined.selectExpr(
        "key", "tag", "prefix", "suffix", *_AS_CONTEXT, *count_exprs
    )


def _apply_discounts(
    grams: DataFrame, order_counts: DataFrame, least: int, scratch: ScratchDir
) -> DataFrame:
    """Add each n-gram's `weight` (null if pruned), with discounts estimated over its whole order."""
    # Small enough to broadcast: one row per language.
    discounts = store(
        _estimate_discounts(order_counts.where(f"tag != {_PADDING}")), scratch
    )
    return grams.join(broadcast(discounts), "tag", "left").withColumn(
        "weight",
        expr(
            f"IF(count >= {least}, count - discounts[int(least(count, 3)) - 1], NULL)"
        ),
    )


def _sum_by_name(rows: DataFrame) -> DataFrame:
    return rows.groupBy("name").agg(
        *(F.sum(c).alias(c) for c in rows.columns if c != "name")
    )


def _union_by_name(tables: Sequence[DataFrame]) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tables)


def _store_in_waves(
    transform: Callable[..., DataFrame],
    tables: Sequence[DataFrame],
    key: str,
    waves: int,
    scratch: ScratchDir,
) -> DataFrame:
    """Store `transform(*tables)`, which groups or joins by `key`, one subset of keys at a time."""
    parts = (
        transform(*(filter_to_wave(df, key, wave, waves) for df in tables))
        for wave in range(waves)
    )
    with overriding(tables[0].sparkSession, _HASH_JOINS):
        return reduce(DataFrame.union, [store(part, scratch) for part in parts])


def _estimate_discounts(grams: DataFrame) -> DataFrame:
    """Estimate each language's three discounts from how many n-grams have counts of 1 to 4."""
    counts_of_counts = [
        expr(f"sum(IF(count = {k}, pairs, 0)) AS n{k}") for k in (1, 2, 3, 4)
    ]
    estimates = [
        f"{k} - {k + 1} * try_divide(n1, n1 + 2 * n2) * try_divide(n{k + 1}, n{k}) AS d{k}"
        for k in (1, 2, 3)
    ]
    is_valid = " AND ".join(f"d{k} > 0 AND d{k} < {k}" for k in (1, 2, 3))
    fallback = ", ".join(f"{discount}D" for discount in _FALLBACK_DISCOUNTS)
    return (
        grams.groupBy("tag")
        .agg(*counts_of_counts)
        .selectExpr("tag", *estimates)
        .selectExpr(
            "tag", f"IF({is_valid}, array(d1, d2, d3), array({fallback})) AS discounts"
        )
    )
