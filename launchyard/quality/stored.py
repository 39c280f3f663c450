"""Data quality checks on the stored star schema."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from launchyard.functions.conversions import is_too_long
from launchyard.functions.outcomes import is_completed
from launchyard.model import DIMENSIONS, LAUNCHES, LOCATIONS, PADS, STAR_TABLES, Table
from launchyard.operators.skew import lookup
from launchyard.operators.star import union_with_table_name, union_all
from launchyard.sources.tables import read_table, read_tables


def check_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate constraints in each of the six tables.

    `null_keys` and `surplus_rows` are primary key violations; the latter counts duplicates beyond
    the first row per key. `overlong_rows` counts rows that exceed a column's length limit.
    All three are zero for a valid table.
    """

    def count_violations(table: Table) -> DataFrame:
        too_long_expr = " OR ".join(
            is_too_long(f, f.name) for f in table.fields if f.limit
        )
        key_counts = (
            read_table(spark, data_dir, table)
            .groupBy(col(table.key).alias("key"))
            .agg(expr("count(*) AS n"), expr(f"count_if({too_long_expr}) AS overlong"))
        )
        return key_counts.selectExpr(
            "sum(n) AS row_count",
            "sum(n) FILTER (WHERE key IS NULL) AS null_keys",
            "sum(n - 1) FILTER (WHERE key IS NOT NULL) AS surplus_rows",
            "sum(overlong) AS overlong_rows",
        )

    return union_with_table_name(
        {table: count_violations(table) for table in STAR_TABLES}
    ).fillna(0)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find launches that reference a missing rocket, mission, location, pad or status."""
    read = partial(read_table, spark, data_dir)
    launches = read(LAUNCHES)

    def find_orphans(dimension: Table) -> DataFrame:
        key = dimension.key
        keyed_launches = launches.where(f"{key} IS NOT NULL")
        dimension_keys = read(dimension).select(key)
        return lookup(
            keyed_launches, dimension_keys, [key], "left_anti", spread_by="launch_id"
        ).selectExpr("launch_id", f"'{key}' AS column_name", f"{key} AS key_value")

    return union_all(map(find_orphans, DIMENSIONS))


def unused_dimension_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List dimension rows that no launch references, such as those from partially loaded pages."""
    read = partial(read_table, spark, data_dir)
    launches = read(LAUNCHES)

    def find_unused_rows(dimension: Table) -> DataFrame:
        key = dimension.key
        unused = read(dimension).join(launches.select(key).distinct(), key, "left_anti")
        return unused.selectExpr(
            f"{key} AS key_value", f"{key.removesuffix('_id')}_name AS name"
        )

    return union_with_table_name(
        {dimension: find_unused_rows(dimension) for dimension in DIMENSIONS}
    )


def check_pad_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count launches whose location differs from their pad's, which no key constraint prevents."""
    launches, pads, locations = read_tables(spark, data_dir, LAUNCHES, PADS, LOCATIONS)
    pad_usage = launches.groupBy(
        "pad_id", col("location_id").alias("launch_location_id")
    ).agg(count("*").alias("launches"), F.min("launch_id").alias("first_launch_id"))
    known_locations = locations.selectExpr("location_id", "true AS known")
    return (
        pad_usage.join(pads.join(known_locations, "location_id", "left"), "pad_id")
        .where("launch_location_id IS DISTINCT FROM location_id")
        .selectExpr(
            "pad_id",
            "launch_location_id",
            "location_id AS pad_location_id",
            "known IS NOT NULL AS pad_location_known",
            "launches",
            "first_launch_id",
        )
    )


def check_location_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each location's launch count from the feed with its stored completed launches."""
    launches, locations = read_tables(spark, data_dir, LAUNCHES, LOCATIONS)
    loaded_counts = launches.where(is_completed()).groupBy("location_id").count()
    return locations.join(loaded_counts, "location_id", "left").selectExpr(
        "location_id",
        "total_launch_count AS claimed_launches",
        "coalesce(count, 0) AS loaded_launches",
        "coalesce(count, 0) - total_launch_count AS difference",
    )
