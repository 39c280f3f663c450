"""Per-country logistic regression of launch failure odds over time."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from launchyard.model import LAUNCHES, LOCATIONS
from launchyard.reports.countries import count_launches_by_country_year
from launchyard.sources.tables import read_tables

_BASE_YEAR = 2000
_FIT_SCHEMA = (
    "country_code string, launches bigint, failures bigint,"
    " odds_ratio_per_decade double, failure_probability_2000 double"
)
_MAX_STEPS = 500
_TOLERANCE = 1e-11
# The line search rejects a step only if the loss rises by more than floating-point error.
_ROUNDING_TOLERANCE = 1e-12


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_log_odds(
    x: np.ndarray, trials: np.ndarray, failures: np.ndarray
) -> tuple[float, float] | None:
    """Fit the maximum-likelihood intercept and slope of the failure log odds by Newton's method.

    Return None if no finite fit exists, i.e. when a threshold on `x` separates the outcomes.
    """
    failure_x = x[failures > 0]
    success_x = x[failures < trials]
    if not (len(failure_x) and len(success_x)):
        return None
    if failure_x.min() >= success_x.max() or success_x.min() >= failure_x.max():
        return None
    x_mean = np.average(x, weights=trials)
    design = np.column_stack([np.ones_like(x), x - x_mean])

    def loss(coefficients: np.ndarray) -> float:
        log_odds = design @ coefficients
        return failures @ np.logaddexp(0, -log_odds) + (
            trials - failures
        ) @ np.logaddexp(0, log_odds)

    beta = np.array([np.log(failures.sum() / (trials - failures).sum()), 0.0])
    for _ in range(_MAX_STEPS):
        log_odds = design @ beta
        p, q = _sigmoid(log_odds), _sigmoid(-log_odds)
        hessian = design.T @ (design * (trials * p * q)[:, None])
        step = np.linalg.solve(
            hessian, design.T @ (failures * q - (trials - failures) * p)
        )
        # Damp the step to avoid overshooting to where the likelihood is too flat to converge.
        step /= max(1, np.max(np.abs(design @ step) / (2 + np.abs(log_odds) / 2)))
        while loss(beta + step) > loss(beta) * (1 + _ROUNDING_TOLERANCE):
            step /= 2
        beta += step
        if np.abs(step).max() < _TOLERANCE:
            break
    return beta[0] - beta[1] * x_mean, beta[1]


def _fit_country(years: pa.Table) -> pa.Table:
    trials = years["country_launches"].to_numpy()
    failures = years["failures"].to_numpy()
    beta = fit_log_odds((years["year"].to_numpy() - _BASE_YEAR) / 10, trials, failures)
    return pa.table(
        {
            "country_code": years["country_code"][:1],
            "launches": [trials.sum()],
            "failures": [failures.sum()],
            "odds_ratio_per_decade": pa.array([beta and np.exp(beta[1])], pa.float64()),
            "failure_probability_2000": pa.array(
                [beta and _sigmoid(beta[0])], pa.float64()
            ),
        }
    )


def failure_trend_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each country's trend in failure odds; an odds ratio below 1 indicates improvement.

    Yearly counts are sufficient statistics for the logistic regression, so each country's group
    has one row per year regardless of its number of launches.
    """
    yearly_counts = count_launches_by_country_year(
        *read_tables(spark, data_dir, LAUNCHES, LOCATIONS)
    )
    dated_counts = yearly_counts.where("year IS NOT NULL")
    return dated_counts.groupBy("country_code").applyInArrow(_fit_country, _FIT_SCHEMA)
