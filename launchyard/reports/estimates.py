"""Approximate reports using fixed-size sketches, built in one pass without shuffling launches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, hll_sketch_agg, percentile_approx

from launchyard.functions.clock import seconds_between
from launchyard.functions.outcomes import is_completed, launch_year
from launchyard.model import LAUNCHES, ROCKETS, Table
from launchyard.operators.skew import frequent_values
from launchyard.sources.folders import ScratchDir
from launchyard.sources.tables import read_table, read_tables
from launchyard.sources.warehouse import Warehouse

FLEET_SKETCHES = Table.of(
    "fleet_sketches", year="int", launches="bigint", rockets="binary", missions="binary"
)

# 2 ** 14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_REGISTER_BITS = 14
# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2_000


def estimate_total_fleet_size(sketches: DataFrame) -> DataFrame:
    """Merge any subset of `fleet_sketches` rows into one estimate, without rescanning launches."""
    return sketches.selectExpr(
        "coalesce(sum(launches), 0) AS launches",
        "hll_sketch_estimate(hll_union_agg(rockets)) AS approx_rockets",
        "hll_sketch_estimate(hll_union_agg(missions)) AS approx_missions",
    )


def approx_fleet_size(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct rockets and missions launched per year and overall.

    The yearly sketches are written to the `fleet_sketches` table, so `estimate_total_fleet_size`
    can merge them for any other range of years.
    """
    yearly_sketches = (
        read_table(spark, data_dir, LAUNCHES)
        .where(is_completed())
        .groupBy(launch_year())
        .agg(
            count("*").alias("launches"),
            hll_sketch_agg("rocket_id", _REGISTER_BITS).alias("rockets"),
            hll_sketch_agg("mission_id", _REGISTER_BITS).alias("missions"),
        )
    )
    sketches = Warehouse(spark, warehouse_dir).replace(FLEET_SKETCHES, yearly_sketches)
    overall = estimate_total_fleet_size(sketches).selectExpr(
        "true AS all_years", "int(NULL) AS year", "*"
    )
    return sketches.selectExpr(
        "false AS all_years",
        "year",
        "launches",
        "hll_sketch_estimate(rockets) AS approx_rockets",
        "hll_sketch_estimate(missions) AS approx_missions",
    ).unionByName(overall)


def approx_update_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the lag from launch time to the last feed update, per status."""
    lag = expr(seconds_between("launch_time", "last_updated_api"))
    return (
        read_table(spark, data_dir, LAUNCHES)
        .where("launch_time IS NOT NULL AND last_updated_api IS NOT NULL")
        .groupBy("status_id")
        .agg(
            count("*").alias("launches"),
            percentile_approx(lag, [0.5, 0.9, 0.99], _QUANTILE_ACCURACY).alias("lags"),
        )
        .selectExpr(
            "status_id",
            "launches",
            "lags[0] AS p50_seconds",
            "lags[1] AS p90_seconds",
            "lags[2] AS p99_seconds",
        )
    )


def frequent_rockets(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find the rockets that account for at least `share` of all launches (1% by default)."""
    launches, rockets = read_tables(spark, data_dir, LAUNCHES, ROCKETS)
    heavy_hitters = frequent_values(
        launches, col("rocket_id"), share, tolerance=share / 10
    )
    # Materialize this small result so Spark knows its size and can avoid shuffling `rockets`.
    approx_counts = ScratchDir(spark).keep(
        heavy_hitters.toDF("rocket_id", "approx_launches")
    )
    matched_rockets = rockets.join(approx_counts, "rocket_id", "left_semi")
    return approx_counts.join(matched_rockets, "rocket_id", "left").select(
        "rocket_id", "rocket_name", "approx_launches"
    )
