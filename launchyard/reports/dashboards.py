"""Denormalized and pre-aggregated tables for analysts and dashboards."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, grouping, lit

from launchyard.functions.outcomes import (
    is_completed,
    is_successful,
    launch_year,
    outcome_counts,
    sum_counts,
    truncated_percent,
)
from launchyard.model import LAUNCHES, MISSIONS, Table
from launchyard.operators.star import enrich_launches
from launchyard.sources.tables import read_table, read_tables
from launchyard.sources.warehouse import Warehouse

LAUNCH_DETAILS = Table.of(
    "launch_details",
    launch_id="bigint",
    launch_name="string",
    launch_time="timestamp_ntz",
    year="int",
    rocket_name="string",
    rocket_family="string",
    rocket_variant="string",
    mission_name="string",
    mission_type="string",
    orbit_name="string",
    location_name="string",
    country_code="string",
    pad_name="string",
    status_name="string",
)


def launch_details(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Denormalize the star schema into the `launch_details` table, with one row per launch."""
    attributes = [
        "type" if name == "mission_type" else name
        for name in LAUNCH_DETAILS.columns[4:]
    ]
    enriched = enrich_launches(partial(read_table, spark, data_dir), attributes)
    enriched = enriched.withColumns(
        {"year": launch_year(), "mission_type": col("type")}
    )
    warehouse = Warehouse(spark, warehouse_dir)
    return warehouse.replace(LAUNCH_DETAILS, enriched.select(*LAUNCH_DETAILS.columns))


def launch_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate outcomes by year, country and rocket family, including all subtotals.

    Launches are pre-aggregated so that the cube does not expand each launch into eight rows.
    """
    cube_cols = {
        "by_year": "year",
        "by_country": "country_code",
        "by_family": "rocket_family",
    }
    count_cols = ["launches", "successful_launches", "failed_launches"]
    base_counts = (
        enrich_launches(
            partial(read_table, spark, data_dir), ["country_code", "rocket_family"]
        )
        .groupBy(launch_year(), "country_code", "rocket_family")
        .agg(count("*").alias("launches"), *outcome_counts())
    )
    grouping_flags = [
        (grouping(column) == 0).alias(flag) for flag, column in cube_cols.items()
    ]
    cube = base_counts.cube(*cube_cols.values()).agg(
        *grouping_flags, *sum_counts(*count_cols)
    )
    return cube.select(*cube_cols, *cube_cols.values(), *count_cols)


def mission_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize completed launches by decade, mission type and orbit, with success rates."""
    launches, missions = read_tables(spark, data_dir, LAUNCHES, MISSIONS)
    mission_counts = (
        launches.where(is_completed())
        .groupBy(
            expr("year(launch_time) - pmod(year(launch_time), 10) AS decade"),
            "mission_id",
        )
        .agg(
            count("*").alias("total_launches"),
            count_if(is_successful()).alias("successes"),
        )
    )
    decade_total = F.sum("total_launches").over(Window.partitionBy("decade"))
    return (
        mission_counts.join(
            missions.withColumn("stored", lit(True)), "mission_id", "left"
        )
        .groupBy("decade", "type", "orbit_name")
        .agg(
            *sum_counts("successes", "total_launches"),
            count("stored").alias("missions"),
        )
        .withColumn("success_rate", truncated_percent("successes", "total_launches"))
        .withColumn("decade_share", col("total_launches") / decade_total)
        .drop("successes")
    )
