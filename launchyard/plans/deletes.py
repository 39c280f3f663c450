"""Delete dimension rows while preserving referential integrity."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from launchyard.model import (
    DELETE_REQUESTS,
    LAUNCHES,
    LOCATIONS,
    MISSIONS,
    PADS,
    ROCKETS,
    STATUSES,
    Table,
)
from launchyard.operators.skew import lookup
from launchyard.operators.star import (
    count_keys,
    unpivot_dimension_keys,
    read_dimension_keys,
)
from launchyard.session import run_concurrently
from launchyard.sources.folders import ScratchDir
from launchyard.sources.tables import read_table
from launchyard.sources.warehouse import Warehouse

# These tables follow ON DELETE RESTRICT. A launch's mission is optional, so missions use SET NULL.
DELETE_RESTRICTED_TABLES = (ROCKETS, PADS, LOCATIONS, STATUSES)


def delete_missions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Delete the requested missions, keeping their launches with `mission_id` set to null.

    Launches are rewritten first, so a failure between the writes leaves no dangling foreign keys.
    """
    warehouse = Warehouse(spark, warehouse_dir, seed=data_dir)
    launches = warehouse.read_traced(LAUNCHES)
    missions = warehouse.read_traced(MISSIONS)
    requested_ids = (
        read_table(spark, data_dir, DELETE_REQUESTS).select("mission_id").distinct()
    )
    with ScratchDir(spark) as scratch:
        ids_to_delete = scratch.keep(
            requested_ids.join(missions, "mission_id", "left_semi")
        )
        delete_flags = ids_to_delete.withColumn("cleared", lit(True))
        updated_launches = (
            lookup(launches, delete_flags, ["mission_id"], spread_by="launch_id")
            .withColumn("mission_id", expr("IF(cleared, NULL, mission_id)"))
            .selectExpr(*launches.columns, "cleared IS NOT NULL AS cleared")
        )
        launches = warehouse.replace(LAUNCHES, updated_launches)
        missions = warehouse.replace(
            MISSIONS, missions.join(ids_to_delete, "mission_id", "left_anti")
        )
    mission_names = missions.select("mission_id", "mission_name")
    return lookup(
        launches, mission_names, ["mission_id"], spread_by="launch_id"
    ).select("launch_id", "mission_id", "mission_name", "cleared")


def delete_restricted(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Delete the requested rockets, pads, locations and statuses that no launch references."""
    warehouse = Warehouse(spark, warehouse_dir, seed=data_dir)
    counts = count_keys(
        requests=read_table(spark, data_dir, DELETE_REQUESTS).select(
            unpivot_dimension_keys(DELETE_RESTRICTED_TABLES)
        ),
        referring_launches=warehouse.read(LAUNCHES).select(
            unpivot_dimension_keys(DELETE_RESTRICTED_TABLES)
        ),
        stored=read_dimension_keys(warehouse.read, DELETE_RESTRICTED_TABLES),
    )
    outcome = """CASE WHEN stored = 0 THEN 'not_found'
                      WHEN referring_launches > 0 THEN 'refused'
                      ELSE 'deleted' END"""
    requested_keys = counts.where("requests > 0 AND key_value IS NOT NULL")
    decisions = ScratchDir(spark).keep(
        requested_keys.withColumn("outcome", expr(outcome)).drop("stored")
    )
    run_concurrently(
        spark,
        [
            partial(_delete, warehouse, table, decisions)
            for table in DELETE_RESTRICTED_TABLES
        ],
    )
    return decisions


def _delete(warehouse: Warehouse, table: Table, decisions: DataFrame) -> None:
    deletions = decisions.where(f"outcome = 'deleted' AND table_name = '{table.name}'")
    keys_df = deletions.selectExpr(f"key_value AS {table.key}")
    warehouse.replace(
        table, warehouse.read_traced(table).join(keys_df, table.key, "left_anti")
    )
