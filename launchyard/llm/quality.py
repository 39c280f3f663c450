"""Quality filtering with repetition and symbol counts, followed by per-language perplexity bounds.

Text above its language's upper bound is noise. Text below the lower bound, such as menus, tables
and spam, is too predictable to be prose, unless the model has just memorized it from duplicates.

A table or spam made of rare words is both noisy and predictable, and can fall within the bounds.
So a text's word forms, such as containing symbols or repeating the previous word, must also be
typical of its language.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct, xxhash64

from launchyard.llm import arrays
from launchyard.llm.batching import select_texts
from launchyard.llm.carrying import nest_input_columns, restore_input_columns
from launchyard.llm.kneser_ney import HAS_SYMBOLS, KneserNey, fit_and_score, word_shapes
from launchyard.llm.words import Words, window_hashes
from launchyard.operators.sieve import split_by_key_bitmap
from launchyard.operators.skew import lookup
from launchyard.sources.folders import ScratchDir

_SYMBOLS = b"#*$%&|<>"
_IS_SYMBOL = bytes(byte in _SYMBOLS for byte in range(256))
_REPEAT_WINDOW = 5
_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
_VERDICT_COLUMNS = (
    "base_failed",
    "kept",
    "perplexity",
    "lower",
    "upper",
    "monotonous",
    "odd_forms",
)

# A word's form encodes whether it contains symbols and whether it repeats the previous word. Case,
# digits and punctuation are ignored, as a few names and numbers would make a short text an outlier.
_NUM_WORD_FORMS = 4

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349


def evaluate_quality(
    docs: DataFrame,
    model: KneserNey | None = None,
    *,
    min_words: int = 10,
    max_repeat_percent: int = 20,
    deviations: float = 4.5,
    min_bound_factor: float = 2.0,
    max_widening: float = 2.0,
    monotony_factor: float = 1.5,
) -> DataFrame:
    """Return quality metrics and verdicts for each `(doc_id, text, lang)` row.

    - `word_chars`: code points in words. `n_symbols`: occurrences of the characters `#*$%&|<>`.
    - `n_dup_lines`: non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: words in five-word windows that occur more than once in the text.
    - `base_failed`: the text has too few words, or too many of them are repeated.
    - `perplexity`: scored by `model`, which by default is fitted on all of `docs`.
    - `lower`, `upper`: the language's perplexity bounds. They lie `deviations` robust standard
      deviations from the median, and at least a factor of `min_bound_factor` from it. The deviation
      is scaled by up to `max_widening` for shorter than typical texts, whose perplexity is noisier.
      Duplicates are counted once, so that they cannot narrow the bounds.
    - `monotonous`: the text's perplexity under its own word frequencies is more than a factor of
      `monotony_factor` below the language median, which is scaled down for short texts. The lower
      bound applies only in this case, so duplicated prose is kept.
    - `odd_forms`: the text's perplexity under its language's word form frequencies exceeds an
      upper bound computed in the same way.
    - `kept`: the text passes the base rules and both perplexity checks.

    A null text is treated as empty and fails. A null language gets its own bounds, and a language
    in which all texts fail gets none. Null and duplicate ids pass through; `content`, a hash of
    text and language, distinguishes such rows. Other columns are ignored. Empty input gives empty
    output. `docs` is read several times, so persist it first if it is expensive to compute.
    """
    texts = select_texts(docs, col("lang").cast("string"))

    def compute_columns(batch: pa.RecordBatch, words: Words) -> tuple:
        passthrough = batch.select(["doc_id", "lang", "content"]).columns
        return (
            *passthrough,
            *_compute_metrics(batch["text"], words),
            _count_word_forms(words),
        )

    metric_fields = ", ".join(f"{name} bigint" for name in _METRIC_COLUMNS)
    schema = f"doc_id bigint, lang string, content bigint, {metric_fields}, forms array<bigint>"
    scratch = ScratchDir(docs.sparkSession)
    texts = texts.withColumn("content", xxhash64("text", "lang"))
    base_failed = f"n_words < {min_words} OR 100 * n_repeat_words > {max_repeat_percent} * n_words"
    scored = (model.perplexities if model else fit_and_score)(
        texts, compute_columns, schema
    )
    # Wrap the language in a struct to get a null-safe join key.
    metrics = scored.selectExpr(
        "*", f"{base_failed} AS base_failed", "struct(lang) AS language"
    )
    surprisals = scratch.keep(_word_form_surprisals(metrics.where("NOT base_failed")))
    total_surprisal = (
        "aggregate(zip_with(forms, costs, (n, each) -> n * each), 0D, (a, b) -> a + b)"
    )
    metrics = lookup(metrics, surprisals, ["language"], spread_by="doc_id").withColumn(
        "oddness", expr(f"{total_surprisal} / greatest(n_words, 1)")
    )
    language_stats = scratch.keep(_perplexity_stats(metrics.where("NOT base_failed")))
    widening = f"least({max_widening}, sqrt(greatest(1, usual_words / (n_words + 1))))"
    margin, form_margin = (
        f"greatest({deviations} * {stddev_col} * {widening}, {math.log(min_bound_factor)})"
        for stddev_col in ("spread", "form_spread")
    )
    expected_self_perplexity = (
        "pow(usual_own, least(1, try_divide(ln(n_words + 1), ln(usual_words))))"
    )
    in_bounds = "perplexity <= upper AND (perplexity >= lower OR NOT monotonous)"
    return (
        lookup(metrics, language_stats, ["language"], spread_by="doc_id")
        .selectExpr(
            "*", f"exp(middle - {margin}) AS lower", f"exp(middle + {margin}) AS upper"
        )
        .withColumn(
            "monotonous", expr(f"own * {monotony_factor} < {expected_self_perplexity}")
        )
        .withColumn("odd_forms", expr(f"oddness > form_middle + {form_margin}"))
        .withColumn("kept", expr(f"NOT base_failed AND {in_bounds} AND NOT odd_forms"))
        .select("doc_id", *_METRIC_COLUMNS, *_VERDICT_COLUMNS, "content")
    )


def drop_low_quality(
    docs: DataFrame, model: KneserNey | None = None, **thresholds: float
) -> DataFrame:
    """Return the rows that `evaluate_quality` keeps, with all their columns."""
    key_cols = ["doc_id", "content"]
    rejected = (
        evaluate_quality(docs, model, **thresholds)
        .where("NOT kept")
        .select(struct(*key_cols))
    )
    rejected = ScratchDir(docs.sparkSession).keep(rejected.toDF("key").distinct())
    content_hash = xxhash64(col("text").cast("string"), col("lang").cast("string"))
    doc_id = col("doc_id").cast("bigint")
    rows = nest_input_columns(
        docs, key=struct(doc_id.alias("doc_id"), content_hash.alias("content"))
    )
    candidates, unaffected = split_by_key_bitmap(rows, rejected, ["key"])
    return restore_input_columns(
        unaffected.unionByName(candidates.join(rejected, "key", "left_anti"))
    )


def _word_form_surprisals(valid_docs: DataFrame) -> DataFrame:
    """Compute word form surprisals per language with add-one smoothing, ignoring duplicates."""
    counts = ", ".join(f"sum(forms[{form}]) + 1" for form in range(_NUM_WORD_FORMS))
    return (
        valid_docs.select("language", "content", "n_words", "forms")
        .distinct()
        .groupBy("language")
        .agg(
            expr(f"array({counts}) AS counts"),
            expr(f"sum(n_words) + {_NUM_WORD_FORMS} AS total"),
        )
        .selectExpr("language", "transform(counts, n -> ln(total / n)) AS costs")
    )


def _perplexity_stats(valid_docs: DataFrame) -> DataFrame:
    """Compute the medians and robust standard deviations of each language's log perplexities."""
    return (
        valid_docs.select("language", "n_words", "perplexity", "own", "oddness")
        .distinct()
        .groupBy("language")
        .agg(
            # Rounding leaves a few thousand distinct values, so exact quantiles use little memory.
            expr(
                "percentile(round(ln(perplexity), 3), array(0.25, 0.5, 0.75)) AS quartiles"
            ),
            expr(
                "percentile(round(oddness, 3), array(0.25, 0.5, 0.75)) AS form_quartiles"
            ),
            expr("exp(median(round(ln(n_words + 1), 2))) AS usual_words"),
            expr("exp(median(round(ln(own), 2))) AS usual_own"),
        )
        .selectExpr(
            "language",
            "usual_words",
            "usual_own",
            "quartiles[1] AS middle",
            f"(quartiles[2] - quartiles[0]) / {_NORMAL_IQR} AS spread",
            "form_quartiles[1] AS form_middle",
            f"(form_quartiles[2] - form_quartiles[0]) / {_NORMAL_IQR} AS form_spread",
        )
    )


def _compute_metrics(texts: pa.Array, words: Words) -> tuple[np.ndarray, ...]:
    """Return one array per column in `_METRIC_COLUMNS`."""
    is_continuation_byte = (words.data & 0xC0) == 0x80
    excluded_bytes = arrays.count_true(
        ~words.in_word | is_continuation_byte, words.bounds
    )
    is_symbol = np.frombuffer(words.data.tobytes().translate(_IS_SYMBOL), bool)
    text_word_hashes = arrays.pair_hash(
        words.fingerprints, words.texts.astype(np.uint64)
    )
    windows = window_hashes(text_word_hashes, _REPEAT_WINDOW)
    repeated = words.fits(_REPEAT_WINDOW)
    repeated[repeated] = arrays.is_repeated(windows[repeated])
    return (
        words.counts,
        np.diff(words.bounds) - excluded_bytes,
        arrays.count_true(is_symbol, words.bounds),
        _count_duplicate_lines(texts),
        arrays.count_true(arrays.covered(repeated, _REPEAT_WINDOW), words.offsets),
    )


def _count_word_forms(words: Words) -> pa.Array:
    """Count the words of each form in each text."""
    hashes, text_idx = words.fingerprints, words.texts
    forms = text_idx * _NUM_WORD_FORMS + ((word_shapes(words) & HAS_SYMBOLS) > 0)
    forms[1:][(hashes[1:] == hashes[:-1]) & (text_idx[1:] == text_idx[:-1])] += 2
    offsets = np.arange(len(words.offsets)) * _NUM_WORD_FORMS
    return arrays.to_list_array(np.bincount(forms, minlength=offsets[-1]), offsets)


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    split = pc.split_pattern(texts, "\n")
    lines = pc.list_flatten(split)
    text_idx = pc.list_parent_indices(split)
    has_word = pc.not_equal(pc.ascii_ltrim_whitespace(lines), "")
    line_ids = lines.filter(has_word).dictionary_encode().indices.to_numpy()
    pairs = np.sort(text_idx.filter(has_word).to_numpy() << 32 | line_ids)
    return np.bincount(pairs[1:][pairs[1:] == pairs[:-1]] >> 32, minlength=len(texts))
