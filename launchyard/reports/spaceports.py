"""Reports on launch locations, pads and their geographic distribution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, desc, floor, lit, when

from launchyard.functions.clock import seconds_between
from launchyard.functions.globe import (
    chord_km,
    has_valid_coordinates,
    cartesian_coordinates,
)
from launchyard.functions.outcomes import is_completed, is_failed, sum_counts
from launchyard.model import LAUNCHES, LOCATIONS, PADS
from launchyard.operators.ordered import exact_median, lag_distinct_values
from launchyard.operators.proximity import proximity_clusters
from launchyard.operators.skew import lookup
from launchyard.reports.shares import top_with_share
from launchyard.sources.folders import ScratchDir
from launchyard.sources.tables import read_tables


def _count_launches_by_location(launches: DataFrame, locations: DataFrame) -> DataFrame:
    counts = launches.groupBy("location_id").agg(count("*").alias("total_launches"))
    return locations.select("location_id", "location_name").join(counts, "location_id")


def popular_spaceports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count launches per location regardless of status, highest count first."""
    counts = _count_launches_by_location(
        *read_tables(spark, data_dir, LAUNCHES, LOCATIONS)
    )
    return counts.orderBy(desc("total_launches"), "location_id")


def top_spaceports_share(
    spark: SparkSession, data_dir: str, places: int = 5
) -> DataFrame:
    """Return the top locations by launch count, with their individual and cumulative shares."""
    counts = _count_launches_by_location(
        *read_tables(spark, data_dir, LAUNCHES, LOCATIONS)
    )
    return top_with_share(counts, "location_id", places)


def pad_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum, median and maximum time between consecutive launches at each pad."""
    launches, pads = read_tables(spark, data_dir, LAUNCHES, PADS)
    completed = launches.where(is_completed()).where(
        "launch_time IS NOT NULL AND pad_id IS NOT NULL"
    )
    lagged = lag_distinct_values(completed, "pad_id", "launch_time", ScratchDir(spark))
    gaps = lagged.selectExpr(
        "pad_id", f"{seconds_between('previous', 'launch_time')} AS gap"
    )
    gap_stats = gaps.groupBy("pad_id").agg(
        count("*").alias("launch_times"),
        F.min("gap").alias("least"),
        F.max("gap").alias("most"),
    )
    return (
        gap_stats.join(exact_median(gaps, "pad_id", "gap"), "pad_id", "left")
        .join(pads, "pad_id")
        .selectExpr(
            "pad_id",
            "pad_name",
            "launch_times",
            "least AS min_gap_seconds",
            "median AS median_gap_seconds",
            "most AS max_gap_seconds",
        )
    )


def launch_map_grid(spark: SparkSession, data_dir: str, degrees: int = 5) -> DataFrame:
    """Count launches per grid cell; those without valid pad coordinates are grouped in one row."""
    launches, pads = read_tables(spark, data_dir, LAUNCHES, PADS)

    def bin_coordinate(coordinate: str) -> Column:
        lower_bound = floor(col(coordinate).cast("double") / degrees) * degrees
        return when(has_valid_coordinates(), lower_bound.cast("int")).alias(
            f"cell_{coordinate}"
        )

    return (
        launches.groupBy("pad_id")
        .agg(
            count("*").alias("launches"), count_if(is_failed()).alias("failed_launches")
        )
        .join(pads, "pad_id", "left")
        .groupBy(bin_coordinate("latitude"), bin_coordinate("longitude"))
        .agg(*sum_counts("launches", "failed_launches"), count("pad_id").alias("pads"))
    )


def spaceport_clusters(
    spark: SparkSession, data_dir: str, radius_km: float = 10.0
) -> DataFrame:
    """Cluster pads into physical spaceports and count each cluster's pads and launches.

    Clusters are connected components of pads linked within `radius_km`, regardless of
    `location_id`. A pad without valid coordinates forms a singleton cluster.
    """
    launches, pads = read_tables(spark, data_dir, LAUNCHES, PADS)
    scratch = ScratchDir(spark)
    points = pads.where(has_valid_coordinates()).select(
        col("pad_id").alias("id"), *cartesian_coordinates()
    )
    clustered = proximity_clusters(points, chord_km(radius_km), scratch)
    singletons = pads.where(~has_valid_coordinates()).selectExpr(
        "pad_id AS id", "pad_id AS cluster"
    )
    members = clustered.unionByName(singletons).selectExpr(
        "id AS pad_id", "cluster AS cluster_id"
    )
    cluster_stats = (
        members.join(launches.groupBy("pad_id").count(), "pad_id", "left")
        .groupBy("cluster_id")
        .agg(
            count("*").alias("cluster_pads"),
            coalesce(F.sum("count"), lit(0)).alias("cluster_launches"),
        )
    )
    return lookup(
        members, scratch.keep(cluster_stats), ["cluster_id"], spread_by="pad_id"
    ).select("pad_id", *cluster_stats.columns)
