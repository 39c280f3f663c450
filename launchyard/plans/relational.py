"""Load the star schema over JDBC into a relational database that enforces key constraints."""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import AbstractContextManager, nullcontext
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from launchyard.model import DIMENSIONS, LAUNCH_RECORDS, LAUNCHES, STAR_TABLES
from launchyard.operators.star import enrich_launches, union_all
from launchyard.plans.append import append_records
from launchyard.plans.refresh import NAMING_ATTRIBUTES, refresh
from launchyard.plans.relational_views import FAMILY_STATS_VIEW, VIEW_QUERIES
from launchyard.session import run_concurrently
from launchyard.sources.database import Database, trial_database
from launchyard.sources.folders import ScratchDir
from launchyard.sources.tables import empty_table, repartition_if_few_splits, read_table
from launchyard.sources.warehouse import Warehouse

JDBC_CONF_PREFIX = "spark.launchyard.jdbc."


def open_database(
    spark: SparkSession, jdbc_options: Mapping[str, str] | None
) -> AbstractContextManager[Database]:
    """Open a database using `jdbc_options`, or else the session's `spark.launchyard.jdbc.*` config.

    If neither is set, fall back to a temporary in-memory database, which requires local mode.
    """
    options = jdbc_options or {
        name.removeprefix(JDBC_CONF_PREFIX): value
        for name, value in spark.conf.getAll.items()
        if name.startswith(JDBC_CONF_PREFIX)
    }
    return nullcontext(Database(spark, options)) if options else trial_database(spark)


def define_views(database: Database) -> None:
    for view, query in VIEW_QUERIES.items():
        database.define_view(view, query)


def copy_to_database(warehouse: Warehouse, database: Database) -> None:
    """Insert warehouse rows missing from the database, loading dimensions before the fact table."""
    database.create_missing_tables()
    run_concurrently(
        warehouse.spark,
        [
            partial(database.insert_new, table, warehouse.read(table))
            for table in DIMENSIONS
        ],
    )
    database.insert_new(LAUNCHES, repartition_if_few_splits(warehouse.read(LAUNCHES)))


def database_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    jdbc_options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Idempotently load raw records into a relational database and return a summary of its tables.

    Records are first validated and assigned launch ids in the warehouse, so use the same
    `warehouse_dir` for every batch loaded into a database. A batch is rejected if its ids conflict
    with other launches in the database. Without JDBC settings, an in-memory database is used.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    with open_database(spark, jdbc_options) as database:
        append_records(warehouse, read_table(spark, data_dir, LAUNCH_RECORDS))
        copy_to_database(warehouse, database)
        return database.summarise_tables()


def database_views(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    jdbc_options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load records as `database_load` does, then create and read both report views.

    Returns the union of the two views, with the country or the rocket family as `label`.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    with open_database(spark, jdbc_options) as database:
        append_records(warehouse, read_table(spark, data_dir, LAUNCH_RECORDS))
        copy_to_database(warehouse, database)
        define_views(database)
        combined = union_all(
            database.read_view(view)
            .withColumnsRenamed({"leading_country": "label", "rocket_family": "label"})
            .withColumn("view_name", lit(view.name))
            for view in VIEW_QUERIES
        )
        columns = ["view_name", "year", "label", *FAMILY_STATS_VIEW.columns[1:]]
        return ScratchDir(spark).keep(combined.select(*columns))


def feed_to_database(
    spark: SparkSession,
    source: str,
    warehouse_dir: str | None = None,
    jdbc_options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Rebuild a relational database and both views from landed pages, and return its launches.

    The crawl is first backed up, validated and loaded into the warehouse with sequential launch
    ids, so the database tables are dropped only once their replacements are ready. An empty feed
    is a no-op. Later batches can be appended with `database_load` and the same `warehouse_dir`.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    with open_database(spark, jdbc_options) as database:
        if not refresh(warehouse, source, serial_ids=True):
            return enrich_launches(partial(empty_table, spark), NAMING_ATTRIBUTES)
        for view in VIEW_QUERIES:
            database.drop_view(view)
        database.drop_tables()
        copy_to_database(warehouse, database)
        define_views(database)
        scratch = ScratchDir(spark)
        output_columns = {*LAUNCHES.columns, *NAMING_ATTRIBUTES}
        tables = (
            database.read(t).select([c for c in t.columns if c in output_columns])
            for t in STAR_TABLES
        )
        materialized = run_concurrently(
            spark, [partial(scratch.keep, df) for df in tables]
        )
    return enrich_launches(dict(zip(STAR_TABLES, materialized)).get, NAMING_ATTRIBUTES)
