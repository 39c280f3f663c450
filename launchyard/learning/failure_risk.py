"""Launch failure prediction using only features known before launch."""

from __future__ import annotations

from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, when, year

from launchyard.functions.outcomes import is_completed, is_failed, launch_year
from launchyard.operators.star import TableReader, enrich_launches
from launchyard.sources.folders import ScratchDir
from launchyard.sources.tables import read_table
from launchyard.sources.warehouse import Warehouse

MODEL_NAME = "failure_risk_model"

_CATEGORICAL_FEATURES = ["rocket_family", "type", "country_code"]
_NUM_HASH_FEATURES = 2**14
# L2 (ridge) penalty, to avoid overfitting families and countries with few launches.
_REG_PARAM = 0.03


def build_launch_features(reader: TableReader, first_scored_year: int) -> DataFrame:
    """Return features and the `failed` label (null until completion) for launches with a date.

    `era` is the offset in decades from the end of the training period. It is capped at 0 to avoid
    extrapolating the historical trend.
    """
    era = least(year("launch_time") - first_scored_year, lit(0)) / 10
    failed = when(is_completed(), is_failed())
    dated_launches = enrich_launches(reader, _CATEGORICAL_FEATURES).where(
        "launch_time IS NOT NULL"
    )
    return dated_launches.select(
        "launch_id",
        launch_year(),
        *_CATEGORICAL_FEATURES,
        era.alias("era"),
        failed.alias("failed"),
    )


def train(launches: DataFrame) -> PipelineModel:
    """Fit a logistic regression to the completed launches from `build_launch_features`.

    Launches are pre-aggregated by features and label, so the solver iterates over count-weighted
    rows instead of individual launches.
    """
    spark = launches.sparkSession
    observed_counts = (
        launches.dropna(subset="failed")
        .groupBy(*_CATEGORICAL_FEATURES, "era", "failed")
        .count()
    )
    # Laplace smoothing: one extra observation per class keeps the fit finite if a class is absent.
    pseudocounts = spark.sql(
        "SELECT 0D AS era, explode(array(true, false)) AS failed, 1L AS count"
    )
    hasher = FeatureHasher(
        inputCols=[*_CATEGORICAL_FEATURES, "era"],
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
    )
    regression = LogisticRegression(weightCol="count", regParam=_REG_PARAM, tol=1e-3)
    with ScratchDir(spark) as scratch:
        smoothed_counts = scratch.keep(
            observed_counts.unionByName(pseudocounts, allowMissingColumns=True)
        )
        training_data = hasher.transform(
            smoothed_counts.withColumn("label", col("failed").cast("double"))
        )
        return PipelineModel([hasher, regression.fit(training_data)])


def score(model: PipelineModel, launches: DataFrame) -> DataFrame:
    """Return `(launch_id, failed, failure_probability)` for rows from `build_launch_features`."""
    # Round for reproducibility: further digits depend on task completion order.
    probability = F.round(vector_to_array(col("probability"))[1], 6).alias(
        "failure_probability"
    )
    return model.transform(launches).select("launch_id", "failed", probability)


def load_model(warehouse: Warehouse) -> PipelineModel:
    """Load the latest model that `predict_launch_failure` saved to the warehouse."""
    return PipelineModel.load(warehouse.versions(MODEL_NAME).current())


def predict_launch_failure(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    first_scored_year: int = 2016,
) -> DataFrame:
    """Predict failure probability for launches from a given year on, training on earlier ones.

    The model uses rocket family, mission type, country and era, and is saved for later scoring.
    """
    launches = build_launch_features(
        partial(read_table, spark, data_dir), first_scored_year
    )
    model = train(launches.where(col("year") < first_scored_year))
    with Warehouse(spark, warehouse_dir).versions(
        MODEL_NAME
    ).next_version() as model_dir:
        model.save(model_dir)
    return score(model, launches.where(col("year") >= first_scored_year))
