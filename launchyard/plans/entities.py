"""Build the rows of a single star schema table from converted records and load that table."""

from __future__ import annotations

from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from launchyard.model import (
    LAUNCH_RECORDS,
    LAUNCHES,
    LOCATIONS,
    MISSIONS,
    PADS,
    REMOVED_RECORDS,
    ROCKETS,
    SOURCE_SEQ,
    SOURCE_STAMP,
    STATUSES,
    Table,
)
from launchyard.operators.batches import absent_from
from launchyard.operators.ordered import add_row_numbers
from launchyard.operators.picking import first_per_key
from launchyard.plans.screening import keep_rejected_records, validate_raw_records
from launchyard.session import run_concurrently
from launchyard.sources.folders import ScratchDir
from launchyard.sources.tables import empty_table, read_table
from launchyard.sources.warehouse import Warehouse

Mode = Literal["replace", "append"]


def build_dimension_rows(records: DataFrame, dimension: Table) -> DataFrame:
    """Return one dimension row per key, with all values from the first record with that key."""
    candidates = records.selectExpr(*dimension.columns, f"seq AS {SOURCE_SEQ}")
    return first_per_key(
        candidates.dropna(subset=dimension.key), [dimension.key], [SOURCE_SEQ]
    )


def build_launch_facts(records: DataFrame) -> DataFrame:
    """Project records to launch fact rows, without assigning a `launch_id`."""
    return records.selectExpr(*LAUNCHES.columns[1:], f"seq AS {SOURCE_SEQ}")


def get_source_lineage(launches: DataFrame) -> DataFrame:
    """Return the source record's ordinal and load timestamp for each launch that has lineage."""
    timestamp_expr = f"coalesce({SOURCE_STAMP}, last_updated_db) AS {SOURCE_STAMP}"
    return launches.where(f"{SOURCE_SEQ} IS NOT NULL").selectExpr(
        SOURCE_SEQ, timestamp_expr
    )


def get_unloaded_launches(records: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return a fact row for each record not yet loaded, even if it duplicates an existing launch.

    Ordinals restart with each crawl, so a record is identified by its ordinal and fetch timestamp.
    This also allows launches that predate the batch to be filtered out before the join.
    """
    loaded = get_source_lineage(warehouse.read_traced(LAUNCHES)).union(
        warehouse.read(REMOVED_RECORDS)
    )
    batch_start = records.agg(F.min("last_updated_db")).scalar()
    loaded_keys = loaded.where(col(SOURCE_STAMP) >= batch_start).toDF(
        SOURCE_SEQ, "last_updated_db"
    )
    return (
        build_launch_facts(records)
        .distinct()
        .join(loaded_keys, loaded_keys.columns, "left_anti")
    )


def build_empty_tables(warehouse: Warehouse, *tables: Table) -> dict[Table, DataFrame]:
    """Map each given table that exists in the warehouse to an empty DataFrame, to truncate it."""
    return {t: empty_table(warehouse.spark, t) for t in tables if warehouse.folder(t)}


def build_launches_with_ordinal_ids(records: DataFrame) -> DataFrame:
    """Build launches keyed by record ordinal, so ids do not depend on how a crawl is batched."""
    return build_launch_facts(records).selectExpr(f"{SOURCE_SEQ} AS launch_id", "*")


def assign_sequential_launch_ids(
    facts: DataFrame, scratch: ScratchDir, after: int = 0
) -> DataFrame:
    """Assign consecutive launch ids in arrival order, starting at `after` + 1."""
    numbered = add_row_numbers(facts, [SOURCE_SEQ], "launch_id", scratch, after)
    return numbered.select(*LAUNCHES.columns, SOURCE_SEQ)


def get_max_launch_id(launches: DataFrame) -> int:
    return launches.agg(F.max("launch_id")).first()[0] or 0


def replace_table(
    warehouse: Warehouse, table: Table, records: DataFrame, scratch: ScratchDir
) -> None:
    """Overwrite a star schema table with the rows derived from the records."""
    if table is not LAUNCHES:
        warehouse.replace(table, build_dimension_rows(records, table))
        return
    launches = assign_sequential_launch_ids(
        build_launch_facts(records).distinct(), scratch
    )
    with warehouse.replacing() as write:
        write({LAUNCHES: launches, **build_empty_tables(warehouse, REMOVED_RECORDS)})


def get_rows_to_insert(
    warehouse: Warehouse, table: Table, records: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Return the dimension or fact rows from the records that are not yet in the table."""
    existing = warehouse.read_traced(table)
    if table is LAUNCHES:
        new_launches = get_unloaded_launches(records, warehouse)
        return assign_sequential_launch_ids(
            new_launches, scratch, after=get_max_launch_id(existing)
        )
    return absent_from(
        build_dimension_rows(records, table), existing, [table.key], scratch
    )


def add_to_table(
    warehouse: Warehouse, table: Table, records: DataFrame, scratch: ScratchDir
) -> None:
    """Append the result of `get_rows_to_insert`. Existing rows are never updated."""
    warehouse.append(table, get_rows_to_insert(warehouse, table, records, scratch))


def load_table(
    warehouse: Warehouse, table: Table, data_dir: str, mode: Mode
) -> DataFrame:
    """Load one star schema table from the raw records in `data_dir` and return all of its rows.

    If a page has any invalid record, all of its records are skipped and saved to
    `rejected_records`. `mode` selects whether to overwrite the table or append to it.
    """
    write = {"replace": replace_table, "append": add_to_table}[mode]
    spark = warehouse.spark
    with ScratchDir(spark) as scratch:
        accepted, rejected = validate_raw_records(
            read_table(spark, data_dir, LAUNCH_RECORDS), scratch
        )
        run_concurrently(
            spark,
            [
                partial(write, warehouse, table, accepted, scratch),
                partial(keep_rejected_records, warehouse, rejected),
            ],
        )
    return warehouse.read(table)


def load_rockets(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    mode: Mode = "replace",
) -> DataFrame:
    """Load the rocket dimension, keeping the first row seen for each rocket."""
    return load_table(Warehouse(spark, warehouse_dir), ROCKETS, data_dir, mode)


def load_missions(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    mode: Mode = "replace",
) -> DataFrame:
    """Load the mission dimension, keeping the first row seen for each non-null mission id."""
    return load_table(Warehouse(spark, warehouse_dir), MISSIONS, data_dir, mode)


def load_locations(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    mode: Mode = "replace",
) -> DataFrame:
    """Load the location dimension from the nested pad data, keeping the first row per location."""
    return load_table(Warehouse(spark, warehouse_dir), LOCATIONS, data_dir, mode)


def load_pads(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    mode: Mode = "replace",
) -> DataFrame:
    """Load the pad dimension, with numeric coordinates, keeping the first row seen for each pad."""
    return load_table(Warehouse(spark, warehouse_dir), PADS, data_dir, mode)


def load_statuses(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    mode: Mode = "replace",
) -> DataFrame:
    """Load the status lookup table, keeping the first row seen for each status."""
    return load_table(Warehouse(spark, warehouse_dir), STATUSES, data_dir, mode)


def load_launches(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    mode: Mode = "replace",
) -> DataFrame:
    """Load the launch fact table: ids in arrival order, five foreign keys and a load timestamp."""
    return load_table(Warehouse(spark, warehouse_dir), LAUNCHES, data_dir, mode)


def insert_if_absent(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run an insert-only merge of incoming rockets: add new ids and never update existing rows."""
    warehouse = Warehouse(spark, warehouse_dir, seed=data_dir)
    existing_ids = warehouse.read(ROCKETS).selectExpr("rocket_id", "false AS inserted")
    merged = load_table(warehouse, ROCKETS, data_dir, "append")
    return merged.join(existing_ids, "rocket_id", "left").fillna({"inserted": True})
