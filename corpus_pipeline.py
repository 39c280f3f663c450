"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All stages
except the last preserve their input columns. Every stage treats null text as empty, treats a null
language or source as a separate group, and returns an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit

from launchyard.llm.jobs import (
    MIX_SETTINGS,
    SEQUENCE_TOKENS,
    SOURCE_WEIGHTS,
    read_documents,
)
from launchyard.llm.mixing import round_robin_weights, mix_sources
from launchyard.llm.near_duplicates import drop_near_duplicates
from launchyard.llm.packing import split_into_pieces, pack_pieces
from launchyard.llm.quality import drop_low_quality
from launchyard.llm.secret_examples import generate_synthetic_findings
from launchyard.llm.secrets import fit_secret_filter, redact_secrets
from launchyard.sources.folders import ScratchDir


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive, or outside their language's perplexity range."""
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest ID per near-duplicate cluster, and all rows with a null ID."""
    return drop_near_duplicates(docs, percent=80, shingle_words=5)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and adjust `n_chars` by the change in text length."""
    text_length = coalesce(length("text"), lit(0))
    docs = docs.withColumn("n_chars", col("n_chars") - text_length)
    redacted_df = redact_secrets(
        docs, fit_secret_filter(generate_synthetic_findings(spark))
    )
    return redacted_df.withColumn("n_chars", col("n_chars") + text_length)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Repeats keep their `doc_id`."""
    return mix_sources(docs, round_robin_weights(docs, SOURCE_WEIGHTS), **MIX_SETTINGS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and position in a packed sequence."""
    return pack_pieces(split_into_pieces(docs, SEQUENCE_TOKENS), SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("secret_scan", mask_secrets),
    ("source_mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result to shared storage."""
    scratch = ScratchDir(spark)
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, sf_dir))
    return docs
