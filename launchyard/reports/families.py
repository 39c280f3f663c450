"""Launch counts and reliability by rocket family."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, desc, expr

from launchyard.functions.outcomes import (
    is_completed,
    is_successful,
    outcome_counts,
    sum_counts,
    truncated_percent,
)
from launchyard.model import LAUNCHES, ROCKETS
from launchyard.operators.ordered import compute_streaks
from launchyard.operators.skew import lookup
from launchyard.reports.shares import top_with_share
from launchyard.sources.tables import read_tables


def count_outcomes_by_rocket(launches: DataFrame) -> DataFrame:
    """Pre-aggregate outcomes per rocket, so frequently launched rockets do not skew the join."""
    return launches.groupBy("rocket_id").agg(*outcome_counts())


def family_stats(outcomes: DataFrame) -> DataFrame:
    """Sum outcome counts per `rocket_family`, with a total and a truncated success percentage."""
    return (
        outcomes.groupBy("rocket_family")
        .agg(
            expr("sum(successful_launches + failed_launches) AS total_launches"),
            *sum_counts("successful_launches", "failed_launches"),
        )
        .withColumn(
            "success_rate", truncated_percent("successful_launches", "total_launches")
        )
    )


def _read_family_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    launches, rockets = read_tables(spark, data_dir, LAUNCHES, ROCKETS)
    return family_stats(count_outcomes_by_rocket(launches).join(rockets, "rocket_id"))


def rocket_family_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each rocket family's completed, successful and failed launches, highest total first."""
    stats = _read_family_stats(spark, data_dir)
    return stats.orderBy(desc("total_launches"), asc_nulls_last("rocket_family"))


def top_rocket_families(
    spark: SparkSession, data_dir: str, places: int = 3
) -> DataFrame:
    """Return the top rocket families by completed launches, with their shares of the total."""
    totals = _read_family_stats(spark, data_dir).select(
        "rocket_family", "total_launches"
    )
    nonzero_totals = totals.where("total_launches > 0")
    return top_with_share(nonzero_totals, "rocket_family", places).drop(
        "cumulative_share"
    )


def family_success_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each family's first and last launch times and longest and current success streaks."""
    launches, rockets = read_tables(spark, data_dir, LAUNCHES, ROCKETS)
    completed = launches.where(is_completed() & col("launch_time").isNotNull())
    families = rockets.select("rocket_id", "rocket_family")
    enriched = lookup(
        completed, families, ["rocket_id"], "inner", spread_by="launch_id"
    )
    streaks = compute_streaks(
        enriched, "rocket_family", ["launch_time", "launch_id"], is_successful()
    )
    return streaks.selectExpr(
        "rocket_family",
        "first AS first_launch_time",
        "last AS last_launch_time",
        "rows AS total_launches",
        "longest AS longest_streak",
        "current AS current_streak",
    )
