"""Enforce key and length constraints on star schema tables written without validation."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from launchyard.functions.conversions import is_too_long
from launchyard.model import (
    DIMENSIONS,
    LAUNCHES,
    REMOVED_RECORDS,
    STAR_TABLES,
    UNCHECKED_TABLES,
    Table,
)
from launchyard.operators.skew import lookup
from launchyard.operators.star import union_with_table_name
from launchyard.plans.entities import build_empty_tables
from launchyard.plans.paged import LATE_ROWS, PAGE_LOG
from launchyard.session import run_concurrently
from launchyard.sources.folders import ScratchDir
from launchyard.sources.tables import read_table
from launchyard.sources.warehouse import Warehouse

QUARANTINE = {
    t: UNCHECKED_TABLES[t].extended(f"quarantined_{t.name}", outcome="string")
    for t in STAR_TABLES
}

_KEPT_PREDICATE = "outcome = 'kept'"


def evaluate_constraints(
    df: DataFrame, table: Table, parents: Mapping[Table, DataFrame], scratch: ScratchDir
) -> DataFrame:
    """Add each row's validation `outcome`, as if the rows were inserted in `row_no` order.

    `parents` holds the validation results of the referenced tables. The checks run on a key-only
    projection and find each key's first row by aggregation, so hot keys do not cause skew.
    """
    too_long = " OR ".join(
        is_too_long(field, field.name) for field in table.fields if field.limit
    )
    violation = f"CASE WHEN {table.key} IS NULL THEN 'null_key' WHEN {too_long} THEN 'too_long' END"
    keys_df = df.selectExpr(
        "row_no", table.key, *(p.key for p in parents), f"{violation} AS fault"
    )
    for parent, parent_df in parents.items():
        parent_keys = parent_df.where(_KEPT_PREDICATE).selectExpr(
            parent.key, "true AS is_known"
        )
        fk_violation = (
            f"IF({parent.key} IS NOT NULL AND is_known IS NULL, 'unknown_key', NULL)"
        )
        keys_df = (
            lookup(keys_df, parent_keys, [parent.key], spread_by="row_no", keys_from=df)
            .withColumn("fault", expr(f"coalesce(fault, {fk_violation})"))
            .drop(parent.key, "is_known")
        )
    # Each invalid row forms its own group, so only valid rows are deduplicated.
    grouped = keys_df.groupBy(
        table.key, "fault", expr("IF(fault IS NULL, NULL, row_no)")
    )
    outcomes = grouped.agg(F.min("row_no").alias("row_no")).selectExpr(
        "row_no", "coalesce(fault, 'kept') AS outcome"
    )
    return scratch.keep(
        df.join(outcomes, "row_no", "left").fillna({"outcome": "repeated_key"})
    )


def enforce_constraints(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build a valid star schema from the six `unchecked_` tables and return each row's outcome.

    A row is rejected for a null primary key ('null_key'), a length violation ('too_long'), a
    foreign key violation ('unknown_key'), or a key already used by an earlier valid row
    ('repeated_key'). Rejected rows are written unchanged to the matching `quarantined_` table.
    Valid rows overwrite the warehouse's star schema tables.
    """
    scratch = ScratchDir(spark)

    def validate(table: Table, parents: Mapping[Table, DataFrame]) -> DataFrame:
        return evaluate_constraints(
            read_table(spark, data_dir, UNCHECKED_TABLES[table]),
            table,
            parents,
            scratch,
        )

    results = dict(
        zip(
            DIMENSIONS,
            run_concurrently(spark, [partial(validate, t, {}) for t in DIMENSIONS]),
        )
    )
    results[LAUNCHES] = validate(LAUNCHES, dict(results))
    warehouse = Warehouse(spark, warehouse_dir)
    with warehouse.replacing() as write:
        write(
            build_empty_tables(
                warehouse, PAGE_LOG, REMOVED_RECORDS, *LATE_ROWS.values()
            )
        )
        for tables in (DIMENSIONS, [LAUNCHES]):
            valid_dfs = {
                t: results[t].where(_KEPT_PREDICATE).select(*t.columns) for t in tables
            }
            write(
                valid_dfs
                | {
                    QUARANTINE[t]: results[t].where(f"NOT {_KEPT_PREDICATE}")
                    for t in tables
                }
            )
    return union_with_table_name(
        {
            t: results[t].selectExpr("row_no", f"{t.key} AS key_value", "outcome")
            for t in STAR_TABLES
        }
    )
