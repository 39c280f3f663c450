"""Jobs that run the operators with production settings on the full tables in a data directory.

The directory contains `documents.parquet` (doc_id, text, lang, source, n_chars) and
`embeddings.parquet` (vec_id, embedding). Each job returns row-level results, with hashes in place
of texts and token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, lit, regexp_replace, sha2, trim

from launchyard.llm.ball_tree import quantize, top_inner_products
from launchyard.llm.licenses import scan_licenses
from launchyard.llm.mixing import round_robin_weights, plan_mix
from launchyard.llm.near_duplicates import find_near_duplicates
from launchyard.llm.packing import split_into_pieces, pack_pieces
from launchyard.llm.quality import evaluate_quality
from launchyard.llm.repeated_passages import remove_repeated_passages
from launchyard.llm.secret_examples import generate_synthetic_findings
from launchyard.llm.secrets import fit_secret_filter, scan_secrets
from launchyard.llm.sharding import assign_shards
from launchyard.llm.suffix_tree import fit_suffix_tree, score_texts

SOURCE_WEIGHTS = (5, 2, 1)
MIX_SETTINGS = {"budget": 1.5, "max_epochs": 2}
SEQUENCE_TOKENS = 2048


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def near_duplicates(spark: SparkSession, data_dir: str, percent: int = 85) -> DataFrame:
    """Cluster documents by five-word shingle similarity, and keep the first in each cluster."""
    return find_near_duplicates(read_documents(spark, data_dir), percent=percent)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a suffix tree model trained on six sevenths of them."""
    docs = read_documents(spark, data_dir)
    held_out = expr("crc32(string(doc_id)) % 7 <=> 2")
    tree = fit_suffix_tree(docs.where(~held_out))
    return score_texts(docs, tree).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(tree.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document adds to a data mix capped at two epochs per source."""
    docs = read_documents(spark, data_dir).select("doc_id", "text", "source")
    mix_plan = plan_mix(docs, round_robin_weights(docs, SOURCE_WEIGHTS), **MIX_SETTINGS)
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List and classify each document's candidate secrets, and hash its redacted text."""
    docs = read_documents(spark, data_dir).select("doc_id", "text", "source")
    return scan_secrets(
        docs, fit_secret_filter(generate_synthetic_findings(spark))
    ).selectExpr(
        "doc_id",
        "bigint(size(candidates)) AS n_candidates",
        "bigint(size(filter(candidates, found -> found.is_secret))) AS n_secrets",
        "candidates",
        "sha2(text, 256) AS redacted_sha256",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split documents into pieces and bin-pack them into the fewest training sequences found."""
    pieces = split_into_pieces(read_documents(spark, data_dir), SEQUENCE_TOKENS)
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def stratified_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Assign all documents to shards with equal row counts, stratified by source."""
    digests = read_documents(spark, data_dir).selectExpr(
        "doc_id",
        "source",
        "octet_length(coalesce(text, '')) + 1L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
    )
    return assign_shards(digests, shards).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "source",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Find the top `k` neighbors by inner product for every fiftieth embedding."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select(
        "vec_id", quantize(col("embedding"), 256).alias("vector")
    )
    return top_inner_products(vectors.where("vec_id % 50 = 0"), vectors, k)


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with its license phrases and notices, scored by maximum coverage."""
    scanned = scan_licenses(read_documents(spark, data_dir))
    return scanned.withColumn(
        "phrases", expr("filter(findings, f -> f.is_phrase)")
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(phrases)) AS n_base",
        "array_min(phrases.first_word) AS first_word",
        "array_max(phrases.first_word) AS last_word",
        "array_join(array_sort(array_distinct(phrases.label)), ',') AS base_labels",
        "array_join(array_sort(array_distinct(findings.label)), ',') AS labels",
        "coalesce(array_max(findings.coverage), 0D) AS score",
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, window: int = 13
) -> DataFrame:
    """Remove passages that appear in an earlier document, and hash the remaining text."""
    deduplicated = remove_repeated_passages(
        read_documents(spark, data_dir), window=window
    )
    # Match every whitespace run except a single space, which needs no replacement.
    normalized_text = trim(regexp_replace("text", r"[\t-\r][ \t-\r]*| [ \t-\r]+", " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        expr("aggregate(removed.n_words, 0L, (total, n) -> total + n) AS n_removed"),
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics, and keep documents that pass the rules and their perplexity band."""
    return evaluate_quality(read_documents(spark, data_dir)).drop("content")
