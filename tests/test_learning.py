"""Tests for the models, using exact fits where they exist and holdout accuracy otherwise."""

import math
import random
from collections import Counter
from datetime import datetime
from functools import partial

import numpy as np
import pyarrow.parquet as pq
import pytest

from launchyard.learning.failure_odds import failure_trend_model, fit_log_odds
from launchyard.learning.failure_risk import (
    build_launch_features,
    predict_launch_failure,
    load_model,
    score,
)
from launchyard.learning.mission_types import TYPED_MISSIONS, classify_mission_type
from launchyard.model import MISSIONS
from launchyard.sources.tables import read_table
from tests.support.compare import assert_rows, connect_duckdb, collect_tuples


def test_fits_two_years_exactly_at_extreme_odds():
    intercept, slope = fit_log_odds(
        np.array([-3.0, 2.0]), np.array([10, 10**9]), np.array([9, 1])
    )
    assert intercept - 3 * slope == pytest.approx(math.log(9))
    assert intercept + 2 * slope == pytest.approx(-math.log(10**9 - 1))


@pytest.mark.parametrize(
    "failures", [[0, 0, 0], [5, 5, 5], [5, 2, 0], [0, 0, 5], [0, 3, 5]]
)
def test_fit_returns_none_for_separable_outcomes(failures):
    assert fit_log_odds(np.arange(3.0), np.full(3, 5), np.array(failures)) is None


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_per_country_fit_has_zero_likelihood_gradient(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    with connect_duckdb(data_dir) as connection:
        country_outcomes = connection.sql(
            """SELECT country_code, list([(year(launch_time) - 2000) / 10, (status_id <> 3)::int])
               FROM launches JOIN locations USING (location_id)
               WHERE status_id IN (3, 4, 7) AND launch_time IS NOT NULL GROUP BY 1"""
        ).fetchall()
    fits = {
        row[0]: row[1:] for row in collect_tuples(failure_trend_model(spark, data_dir))
    }
    assert len(fits) == len(country_outcomes)
    for country, outcomes in country_outcomes:
        x, failed = np.array(outcomes).T
        count, failures, odds_ratio, base_rate = fits[country]
        assert (count, failures) == (len(x), failed.sum())
        pairwise_diffs = x[failed == 1][:, None] - x[failed == 0]
        assert (base_rate is not None) == (
            (pairwise_diffs > 0).any() and (pairwise_diffs < 0).any()
        )
        if base_rate is not None:
            odds = base_rate / (1 - base_rate) * odds_ratio**x
            residuals = failed - odds / (1 + odds)
            assert [residuals.sum(), residuals @ x] == pytest.approx([0, 0], abs=1e-7)


def area_under_curve(scores, labels):
    num_positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2
    return u_statistic / (num_positives * (len(labels) - num_positives))


def test_failure_model_beats_family_baseline_and_can_be_reloaded(
    spark, sample_dir, warehouse
):
    scored_df = predict_launch_failure(spark, sample_dir, warehouse.root)
    features_df = build_launch_features(partial(read_table, spark, sample_dir), 2016)
    labeled_pdf = features_df.where("failed IS NOT NULL").toPandas()
    train_pdf = labeled_pdf[labeled_pdf.year < 2016]
    holdout_pdf = labeled_pdf.merge(scored_df.drop("failed").toPandas(), on="launch_id")
    baseline = holdout_pdf.rocket_family.map(
        train_pdf.groupby("rocket_family").failed.mean()
    )

    assert len(holdout_pdf) == (labeled_pdf.year >= 2016).sum() > 1000
    assert area_under_curve(
        holdout_pdf.failure_probability, holdout_pdf.failed
    ) > area_under_curve(baseline.fillna(train_pdf.failed.mean()), holdout_pdf.failed)
    assert holdout_pdf.failure_probability.mean() == pytest.approx(
        holdout_pdf.failed.mean(), abs=0.03
    )
    assert_rows(
        score(load_model(warehouse), features_df.where("year >= 2016")),
        scored_df.collect(),
    )


def make_launch(year, launch_id, status_id):
    launch_time = datetime(year, 1, 1)
    return {
        "launch_id": launch_id,
        "launch_time": launch_time,
        "rocket_id": 1,
        "status_id": status_id,
    }


@pytest.mark.parametrize("past_statuses", [[], [3, 3], [4], [3, 3, 7, 1]])
def test_failure_scores_have_no_label_leakage(spark, data, past_statuses):
    train_rows = [
        make_launch(2015 - n, -n, status) for n, status in enumerate(past_statuses)
    ]
    scores = []
    for status, failed in [(7, True), (None, None)]:
        (row,) = predict_launch_failure(
            spark,
            data(
                launches=[*train_rows, make_launch(2016, 1, status), {"launch_id": 2}]
            ),
        ).collect()
        assert row.failed is failed and 0 < row.failure_probability < 1
        scores.append(row.failure_probability)
    assert scores[0] == pytest.approx(scores[1])


def accuracy(predictions_df):
    return predictions_df.selectExpr("avg(int(known_type = predicted_type))").first()[0]


def test_classifier_learns_and_imputes_mission_types(spark, sample_dir, warehouse):
    assert accuracy(classify_mission_type(spark, sample_dir, warehouse.root)) > 0.87
    missions_df = read_table(spark, sample_dir, MISSIONS)
    imputed_df = warehouse.read(TYPED_MISSIONS)
    labeled_df = imputed_df.where("NOT type_is_predicted").select(*MISSIONS.columns)
    assert_rows(labeled_df, missions_df.where("type IS NOT NULL").collect())
    assert (
        imputed_df.join(missions_df, "type", "left_semi").count() == missions_df.count()
    )


@pytest.mark.parametrize("shuffled", [False, True])
def test_classifier_meets_min_accuracy_on_1000_real_or_shuffled_labels(
    spark, sample_dir, data, shuffled
):
    missions = pq.read_table(f"{sample_dir}/missions.parquet").to_pylist()
    missions = [mission for mission in missions if mission["type"]][:1000]
    labels = [mission["type"] for mission in missions]
    if shuffled:
        random.Random(0).shuffle(labels)
    data_dir = data(
        missions=[mission | {"type": label} for mission, label in zip(missions, labels)]
    )
    min_accuracy = max(Counter(labels).values()) / len(labels) if shuffled else 0.85
    assert accuracy(classify_mission_type(spark, data_dir)) >= min_accuracy


def test_classifier_supports_many_classes(spark, data):
    missions = [
        {
            "mission_id": n,
            "type": f"T{n % 400}",
            "mission_description": f"Flight of kind{n % 400}",
        }
        for n in range(2400)
    ]
    assert accuracy(classify_mission_type(spark, data(missions=missions))) > 0.98


def test_mission_predictions_are_out_of_sample(spark, data):
    # Labels are random and each description is unique, so only memorization could beat chance.
    rng = random.Random(0)
    missions = [
        {
            "mission_id": n,
            "type": rng.choice(["Relay", "relay "]),
            "mission_description": " ".join(
                "".join(rng.choices("abcdef", k=9)) for _ in range(9)
            ),
        }
        for n in range(300)
    ]
    assert accuracy(classify_mission_type(spark, data(missions=missions))) < 0.62


@pytest.mark.parametrize(
    "types",
    [
        [],
        [None],
        ["Only"] * 20 + [None],
        [*"ABCDEFGH"] * 3 + [None],
        ["Most"] * 200 + ["One"],
    ],
)
def test_classifier_handles_missions_without_text(spark, data, types):
    data_dir = data(
        missions=[{"mission_id": n, "type": label} for n, label in enumerate(types)]
    )
    rows = classify_mission_type(spark, data_dir).orderBy("mission_id").collect()
    assert [row.known_type for row in rows] == types
    assert {row.predicted_type for row in rows} <= (set(types) - {None} or {None})
