"""Launch counts and outcomes by year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, count, count_if, desc, expr

from launchyard.functions.outcomes import (
    is_completed,
    is_failed,
    is_successful,
    launch_year,
    truncated_percent,
)
from launchyard.model import LAUNCHES, STATUSES
from launchyard.operators.skew import lookup
from launchyard.sources.tables import read_table, read_tables

_ROLLING_WINDOW_YEARS = 5


def launches_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful launches per year, highest count first."""
    return (
        read_table(spark, data_dir, LAUNCHES)
        .where(is_successful())
        .groupBy(launch_year())
        .agg(count("*").alias("total_launches"))
        .orderBy(desc("total_launches"), asc_nulls_last("year"))
    )


def success_rate_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each year's truncated success percentage over launches with any known status."""
    launches, statuses = read_tables(spark, data_dir, LAUNCHES, STATUSES)
    return (
        lookup(launches, statuses, ["status_id"], "left_semi", spread_by="launch_id")
        .groupBy(launch_year())
        .agg(count_if(is_successful()).alias("successes"), count("*").alias("launches"))
        .select(
            "year",
            truncated_percent("successes", "launches").alias("success_percentage"),
        )
        .orderBy(asc_nulls_last("year"))
    )


def failure_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly failure rate, its year-over-year trend and the five-year rolling rate."""
    yearly_counts = (
        read_table(spark, data_dir, LAUNCHES)
        .where(is_completed() & col("launch_time").isNotNull())
        .groupBy(launch_year())
        .agg(count("*").alias("completed"), count_if(is_failed()).alias("failed"))
    )
    # Explode each year into its rolling windows; `age` is the offset from the window's last year.
    rolling_stats = (
        yearly_counts.selectExpr(
            "*", f"explode(sequence(0, {_ROLLING_WINDOW_YEARS - 1})) AS age"
        )
        .groupBy(expr("year + age AS year"))
        .agg(
            expr("sum(completed) FILTER (WHERE age = 0) AS completed_launches"),
            expr("sum(failed) FILTER (WHERE age = 0) AS failed_launches"),
            expr(
                "sum(completed::decimal(19, 0)) FILTER (WHERE age = 1) AS completed_before"
            ),
            expr("sum(failed::decimal(19, 0)) FILTER (WHERE age = 1) AS failed_before"),
            expr("sum(failed) / sum(completed) AS failure_rate_5y"),
        )
    )
    # Cross-multiply to compare the two rates without floating-point error.
    change = "failed_launches * completed_before - failed_before * completed_launches"
    direction = f"CASE sign({change}) WHEN 1 THEN 'up' WHEN -1 THEN 'down' WHEN 0 THEN 'flat' END"
    return (
        rolling_stats.where("completed_launches > 0")
        .orderBy("year")
        .selectExpr(
            "year",
            "completed_launches",
            "failed_launches",
            "failed_launches / completed_launches AS failure_rate",
            "failure_rate_5y",
            f"{direction} AS direction",
        )
    )
