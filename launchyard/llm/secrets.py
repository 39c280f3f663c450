"""Secret detection and redaction: regexes find candidates and a random forest classifies them.

The forest is trained with MLlib and converted to arrays. Inference then runs in the same pass as
candidate detection, so texts are never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from launchyard.llm.batching import Batches, limit_batch_size
from launchyard.llm.carrying import nest_input_columns, restore_input_columns
from launchyard.llm.secret_candidates import (
    CANDIDATE_PATTERN,
    RUN_PATTERN,
    Finding,
    candidate_spans,
    features,
    extract_finding,
)
from launchyard.sources.folders import ScratchDir

_SCAN_RESULT_SCHEMA = (
    "struct<candidates array<struct<start bigint, length bigint, probability double,"
    " is_secret boolean>>, redacted string>"
)


@dataclass(frozen=True)
class Forest:
    """A random forest as flat node arrays. A row goes `left` if its `feature` is <= `threshold`.

    Both children of a leaf point to the leaf itself, and `share` is its fraction of secrets.
    """

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    share: np.ndarray

    @classmethod
    def of(cls, spark: SparkSession, model: RandomForestClassificationModel) -> Forest:
        """Convert an MLlib model by saving it and reading back its node table."""
        with ScratchDir(spark) as scratch:
            model.save(scratch.path("forest"))
            df = spark.read.parquet(scratch.path("forest/data")).select(
                "treeID", "nodeData.*"
            )
            nodes = df.selectExpr(
                "treeID AS tree",
                "id",
                "greatest(split.featureIndex, 0) AS feature",
                "coalesce(get(split.leftCategoriesOrThreshold, 0), 0) AS threshold",
                "IF(leftChild < 0, 0, leftChild - id) AS to_left",
                "IF(rightChild < 0, 0, rightChild - id) AS to_right",
                "1 - impurityStats[0] / aggregate(impurityStats, 0D, (a, b) -> a + b) AS share",
            ).toArrow()
        nodes = nodes.sort_by([("tree", "ascending"), ("id", "ascending")])
        _, ids, feature, threshold, to_left, to_right, probs = (
            c.to_numpy() for c in nodes.columns
        )
        index = np.arange(len(ids))
        return cls(
            index[ids == 0],
            feature,
            threshold,
            index + to_left,
            index + to_right,
            probs,
        )

    def probabilities(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return each feature row's probability of being a secret, averaged over the trees."""
        nodes = np.tile(self.roots, (len(feature_matrix), 1))
        while (self.left[nodes] != nodes).any():
            values = np.take_along_axis(feature_matrix, self.feature[nodes], axis=1)
            nodes = np.where(
                values <= self.threshold[nodes], self.left[nodes], self.right[nodes]
            )
        return self.share[nodes].mean(axis=1)


def fit_secret_filter(
    findings: DataFrame, *, trees: int = 40, depth: int = 10, seed: int = 0
) -> Forest:
    """Train a random forest on all labelled findings `(value, before, after, path, is_secret)`.

    Null strings are treated as empty, and unlabelled findings are dropped.
    """

    def extract_features(batches: Batches) -> Batches:
        for batch in batches:
            batch_findings = (
                Finding(**row) for row in batch.select(Finding._fields).to_pylist()
            )
            vectors = [np.array(features(finding), float) for finding in batch_findings]
            yield pa.record_batch({"features": vectors, "label": batch["label"]})

    labelled_df = findings.where("is_secret IS NOT NULL").selectExpr(
        *(f"coalesce(string({name}), '') AS {name}" for name in Finding._fields),
        "double(is_secret) AS label",
    )
    features_df = labelled_df.mapInArrow(
        extract_features, "features array<double>, label double"
    )
    with ScratchDir(findings.sparkSession) as scratch:
        train_df = scratch.keep(features_df).withColumn(
            "features", array_to_vector(col("features"))
        )
        model = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed).fit(
            train_df
        )
    return Forest.of(findings.sparkSession, model)


def scan_secrets(
    docs: DataFrame,
    forest: Forest,
    *,
    path_column: str = "source",
    threshold: float = 0.5,
    mask: str = "<SECRET>",
) -> DataFrame:
    """Replace each secret in `text` with `mask`, and add or overwrite a `candidates` column.

    `candidates` lists each candidate's `start` and `length` in code points of the input text, its
    `probability` and whether that reaches `threshold`. Null texts and texts without secrets are
    unchanged, and a null path is treated as empty. Rows are scanned independently, regardless of
    their ids. Empty input gives an empty result.
    """
    result_type = DataType.fromDDL(_SCAN_RESULT_SCHEMA)
    arrow_type = to_arrow_type(result_type)

    def scan_text(text: str, path: str) -> tuple[list[tuple], str | None]:
        spans = list(candidate_spans(text))
        if not spans:
            return [], None
        vectors = np.array(
            [features(extract_finding(text, *span, path)) for span in spans], float
        )
        candidates, segments, prev_end = [], [], 0
        for (start, end), probability in zip(
            spans, forest.probabilities(vectors).tolist()
        ):
            candidates.append(
                (start, end - start, probability, probability >= threshold)
            )
            if probability >= threshold:
                segments.append(text[prev_end:start])
                prev_end = end
        return candidates, mask.join([*segments, text[prev_end:]]) if segments else None

    @arrow_udf(result_type)
    def scan(texts: pa.Array, paths: pa.Array) -> pa.Array:
        results = [([], None)] * len(texts)
        has_match = pc.match_substring_regex(
            texts, f"{CANDIDATE_PATTERN}|{RUN_PATTERN}"
        )
        for i in pc.indices_nonzero(has_match).to_pylist():
            results[i] = scan_text(texts[i].as_py(), paths[i].as_py() or "")
        return pa.array(results, arrow_type)

    limit_batch_size(docs.sparkSession)
    text, path = (col(name).cast("string") for name in ("text", path_column))
    df = nest_input_columns(
        docs, text=text, scanned=scan(make_valid_utf8(text), make_valid_utf8(path))
    )
    redacted = col("carried").withField("text", coalesce("scanned.redacted", "text"))
    return restore_input_columns(
        df.select(redacted.alias("carried"), "scanned.candidates"), "candidates"
    )


def redact_secrets(
    docs: DataFrame,
    forest: Forest,
    *,
    path_column: str = "source",
    **options: float | str,
) -> DataFrame:
    """Redact `text` with `scan_secrets` and return only the input columns."""
    nested_df = nest_input_columns(docs, text=col("text"), path=col(path_column))
    scanned_df = scan_secrets(nested_df, forest, path_column="path", **options)
    return restore_input_columns(
        scanned_df.withColumn("carried", col("carried").withField("text", col("text")))
    )
