"""Naive Bayes classification of mission type from name, orbit and description.

The model is a table of weights by term and type, and missions are scored by joining to it, so it
scales to any number of terms and types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    lit,
    lower,
    pmod,
    regexp_extract_all,
)

from launchyard.functions.outcomes import sum_counts
from launchyard.model import MISSIONS
from launchyard.operators.skew import lookup
from launchyard.sources.folders import ScratchDir
from launchyard.sources.tables import repartition_if_few_splits, read_table
from launchyard.sources.warehouse import Warehouse

TYPED_MISSIONS = MISSIONS.extended(
    "typed_missions", type_is_predicted="boolean", predicted_type="string"
)

_NUM_FOLDS = 5
# Minimum log-likelihood ratio, relative to chance, to select a term as a feature for a type.
_MIN_EVIDENCE = 3


def _extract_terms(missions: DataFrame) -> DataFrame:
    text = lower(concat_ws(" ", "mission_name", "mission_description"))
    words = array_distinct(regexp_extract_all(text, lit(r"[\p{L}\p{N}]+"), 0))
    terms = array_append(words, concat_ws(":", lit("orbit"), "orbit_name"))
    term = explode(terms).alias("term")
    return repartition_if_few_splits(missions).select(
        "mission_id", "fold", "type", term
    )


def _out_of_fold_counts(df: DataFrame, *key: str) -> DataFrame:
    """For each fold and key, return the `count` of labelled rows in all other folds."""
    counts = df.where("type IS NOT NULL").groupBy("fold", *key).count()
    other_folds = expr(f"explode(array_remove(sequence(0, {_NUM_FOLDS - 1}), fold))")
    return (
        counts.withColumn("fold", other_folds)
        .groupBy("fold", *key)
        .agg(*sum_counts("count"))
    )


def _compute_term_weights(
    terms: DataFrame, priors: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Return `(fold, term, votes)` with the term's log-odds weight for each associated type.

    Uninformative terms, which include most common words, are dropped.
    """
    term_type_counts = scratch.keep(_out_of_fold_counts(terms, "term", "type"))
    term_counts = term_type_counts.groupBy("fold", "term").agg(
        F.sum("count").alias("uses")
    )
    # Additive smoothing: one pseudocount, distributed by the priors, keeps the odds finite.
    weight = "ln((count + prior) / (uses - count + 1 - prior) * (1 - prior) / prior)"
    return (
        lookup(term_type_counts, priors, ["fold", "type"], spread_by="term")
        .join(term_counts, ["fold", "term"])
        .withColumn("chance", expr("uses * prior"))
        .where("count > chance")
        .where(f"count * ln(count / chance) - count + chance >= {_MIN_EVIDENCE}")
        .groupBy("fold", "term")
        .agg(expr(f"collect_list(struct(type, prior, {weight} AS weight)) AS votes"))
    )


def predict_types(missions: DataFrame) -> DataFrame:
    """Add an out-of-fold `predicted_type`, so no mission is scored by a model trained on it.

    Missions with no informative terms fall back to the most frequent type. All missions do if the
    model fails to beat that baseline on held-out data.
    """
    scratch = ScratchDir(missions.sparkSession)
    with_folds = missions.withColumn(
        "fold", pmod(F.hash("mission_id"), lit(_NUM_FOLDS))
    )
    fold_type_counts = _out_of_fold_counts(with_folds, "type")
    fold_totals = fold_type_counts.groupBy("fold").agg(F.sum("count").alias("total"))
    priors = fold_type_counts.join(fold_totals, "fold").selectExpr(
        "fold", "type", "count / total AS prior"
    )
    terms = scratch.keep(_extract_terms(with_folds))
    weights = scratch.keep(_compute_term_weights(terms, scratch.keep(priors), scratch))
    predictions = scratch.keep(
        lookup(terms, weights, ["fold", "term"], "inner", spread_by="mission_id")
        .selectExpr("mission_id", "type AS known", "inline(votes)")
        .groupBy("mission_id", "known", "type", "prior")
        .agg(expr("round(ln(prior) + sum(weight), 9) AS score"))
        .groupBy("mission_id", "known")
        .agg(expr("min_by(type, (-score, type)) AS guess"))
    )
    type_counts = missions.where("type IS NOT NULL").groupBy("type").count()
    majority_type, majority_count = type_counts.selectExpr(
        "min_by(type, (-count, type))", "max(count)"
    ).first()
    if predictions.where("guess = known").count() <= (majority_count or 0):
        predictions = predictions.where("false")
    predicted_type = coalesce("guess", lit(majority_type)).alias("predicted_type")
    return missions.join(predictions, "mission_id", "left").select(
        *missions.columns, predicted_type
    )


def classify_mission_type(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Impute missing mission types with a classifier trained on the labelled missions.

    The result is written to the `typed_missions` table. Labelled missions also get a prediction, so
    comparing `known_type` with `predicted_type` estimates the accuracy.
    """
    predictions = predict_types(read_table(spark, data_dir, MISSIONS))
    imputed = predictions.withColumns(
        {
            "type": coalesce("type", "predicted_type"),
            "type_is_predicted": col("type").isNull(),
        }
    )
    typed_missions = Warehouse(spark, warehouse_dir).replace(
        TYPED_MISSIONS, imputed.select(*TYPED_MISSIONS.columns)
    )
    return typed_missions.selectExpr(
        "mission_id",
        "IF(type_is_predicted, NULL, type) AS known_type",
        "predicted_type",
    )
