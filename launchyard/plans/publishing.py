"""Register a warehouse's tables and views in the SQL catalog under a given database name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from launchyard.model import LAUNCH_RECORDS, STAR_TABLES
from launchyard.operators.star import union_all
from launchyard.plans.append import append_records
from launchyard.plans.views import VIEWS, owner_of, publish_all
from launchyard.sources.folders import ScratchDir, exists
from launchyard.sources.tables import read_table, table_path
from launchyard.sources.warehouse import Warehouse


def publish_warehouse(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    database: str = "launchyard",
) -> DataFrame:
    """Publish the six tables and two views in a database that reflects all subsequent loads.

    Any `launch_records` in `data_dir` are then appended. Returns each object's row count and each
    view's completed launch count, queried before and after the append. These eight objects are
    replaced even if another warehouse published them. Nothing else in the database is modified.
    """
    warehouse = owner_of(spark, data_dir, warehouse_dir, database)
    scratch = ScratchDir(spark)
    publish_all(warehouse)
    metrics_before = scratch.keep(_compute_publish_metrics(warehouse, "before"))
    if exists(spark, table_path(spark, data_dir, LAUNCH_RECORDS)):
        append_records(warehouse, read_table(spark, data_dir, LAUNCH_RECORDS))
    return metrics_before.join(
        scratch.keep(_compute_publish_metrics(warehouse, "after")), "object_name"
    ).select(
        "object_name", "rows_before", "rows_after", "launches_before", "launches_after"
    )


def _compute_publish_metrics(warehouse: Warehouse, suffix: str) -> DataFrame:
    launch_count_exprs = {table.name: "bigint(NULL)" for table in STAR_TABLES}
    launch_count_exprs |= {
        view.name: "coalesce(sum(total_launches), 0)" for view in VIEWS
    }
    return union_all(
        warehouse.spark.table(warehouse.name_of(name)).selectExpr(
            f"'{name}' AS object_name",
            f"count(*) AS rows_{suffix}",
            f"{expr} launches_{suffix}",
        )
        for name, expr in launch_count_exprs.items()
    )
