"""Upsert and deduplicate existing rows, which the insert-only loads never modify."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, count, expr, lit, struct

from launchyard.feed.records import newest_versions, get_valid_records
from launchyard.model import (
    LAUNCH_NATURAL_KEY,
    LAUNCH_RECORDS,
    LAUNCHES,
    LOCATIONS,
    REMOVED_RECORDS,
    SOURCE_SEQ,
    SOURCE_STAMP,
)
from launchyard.operators.batches import absent_from
from launchyard.operators.picking import last_per_key
from launchyard.operators.skew import lookup
from launchyard.plans.entities import (
    get_max_launch_id,
    build_launch_facts,
    assign_sequential_launch_ids,
    get_source_lineage,
)
from launchyard.sources.folders import ScratchDir
from launchyard.sources.tables import read_table
from launchyard.sources.warehouse import Warehouse


def upsert_locations(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert locations using the names and counters from the last record for each location."""
    warehouse = Warehouse(spark, warehouse_dir, seed=data_dir)
    attributes_expr = f"struct({', '.join(LOCATIONS.columns[1:])})"
    records = get_valid_records(read_table(spark, data_dir, LAUNCH_RECORDS))
    incoming = records.selectExpr("location_id", "seq", f"{attributes_expr} AS latest")
    latest = last_per_key(incoming, ["location_id"], ["seq"])
    existing = warehouse.read_traced(LOCATIONS)
    existing = existing.selectExpr(
        "location_id", SOURCE_SEQ, f"{attributes_expr} AS stored"
    )
    action_expr = """CASE WHEN stored IS NULL THEN 'inserted'
                     WHEN latest <> stored THEN 'updated'
                     ELSE 'unchanged' END"""
    merged = (
        existing.join(latest, "location_id", "full")
        .withColumn("merged", coalesce("latest", "stored"))
        .selectExpr("location_id", "merged.*", SOURCE_SEQ, f"{action_expr} AS action")
    )
    return warehouse.replace(LOCATIONS, merged).drop(SOURCE_SEQ)


def upsert_launches(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update launches with newer values, such as outcomes and launch dates, and insert new ones.

    A launch's latest record overwrites each of its existing rows with an older update timestamp.
    Append tracking is unaffected: no record is marked as loaded, and loaded records stay marked.
    """
    warehouse = Warehouse(spark, warehouse_dir, seed=data_dir)
    existing = warehouse.read_traced(LAUNCHES)
    records = get_valid_records(read_table(spark, data_dir, LAUNCH_RECORDS))
    with ScratchDir(spark) as scratch:
        versions = records.select("seq", *LAUNCHES.columns[1:])
        latest = scratch.keep(build_launch_facts(newest_versions(versions)))
        existing_keys = existing.select(*LAUNCH_NATURAL_KEY).distinct()
        new_launches = absent_from(latest, existing_keys, LAUNCH_NATURAL_KEY, scratch)
        inserted = assign_sequential_launch_ids(
            new_launches, scratch, after=get_max_launch_id(existing)
        )
        merged = _apply_newer_records(existing, latest).unionByName(
            inserted.drop(SOURCE_SEQ).withColumn("action", lit("inserted")),
            allowMissingColumns=True,
        )
        return warehouse.replace(LAUNCHES, merged).drop(SOURCE_SEQ, SOURCE_STAMP)


def _apply_newer_records(existing: DataFrame, latest: DataFrame) -> DataFrame:
    update_columns = [
        column for column in LAUNCHES.columns[1:] if column not in LAUNCH_NATURAL_KEY
    ]
    incoming = latest.select(
        *LAUNCH_NATURAL_KEY, struct(*update_columns).alias("record")
    )
    # Array comparison orders nulls first, which also handles launches with no matching record.
    is_newer = "array(record.last_updated_api) > array(last_updated_api)"
    return lookup(
        existing, incoming, LAUNCH_NATURAL_KEY, spread_by="launch_id"
    ).selectExpr(
        *(
            (
                f"IF({is_newer}, record.{column}, {column}) AS {column}"
                if column in update_columns
                else column
            )
            for column in LAUNCHES.columns
        ),
        SOURCE_SEQ,
        f"coalesce({SOURCE_STAMP}, IF({is_newer}, last_updated_db, NULL)) AS {SOURCE_STAMP}",
        f"IF({is_newer}, 'updated', 'unchanged') AS action",
    )


def remove_duplicate_launches(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Keep only the most recently updated row of each launch, since duplicates inflate reports.

    Rows with a null name or rocket id cannot be matched, so they are always kept. The lineage of
    removed rows is saved so that appending their batch again does not reinsert them.
    """
    warehouse = Warehouse(spark, warehouse_dir, seed=data_dir)
    fallback_key = expr("IF(launch_name IS NULL OR rocket_id IS NULL, launch_id, NULL)")
    existing = warehouse.read_traced(LAUNCHES)
    deduplicated = last_per_key(
        existing.withColumn("own_id", fallback_key),
        [*LAUNCH_NATURAL_KEY, "own_id"],
        ["last_updated_api", "launch_id"],
        copies=count("*"),
    ).drop("own_id")
    with warehouse.replacing() as write:
        write({LAUNCHES: deduplicated})
        written = spark.read.schema(deduplicated.schema).parquet(write.drafts[LAUNCHES])
        removed_lineage = get_source_lineage(
            existing.join(written, "launch_id", "left_anti")
        )
        write({REMOVED_RECORDS: warehouse.read(REMOVED_RECORDS).union(removed_lineage)})
    return written.drop(SOURCE_SEQ, SOURCE_STAMP)
