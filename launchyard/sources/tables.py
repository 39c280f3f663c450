"""Read input tables from a warehouse or a directory of `<name>.parquet` files or folders."""

from __future__ import annotations

import math
import re

from pyspark.sql import DataFrame, SparkSession

from launchyard.model import Table
from launchyard.sources.folders import Version, VersionedFolder

# Micro-batch input size per core: enough to keep every core busy for several tasks.
_BATCH_BYTES_PER_CORE = 512 * 1024 * 1024

# By default a file stream ignores files that are a week older than the newest one it has seen.
LATE_FILE_OPTIONS = {"maxFileAge": "36500d"}


def table_path(spark: SparkSession, data_dir: str, table: Table) -> str:
    current_path = VersionedFolder(spark, f"{data_dir}/{table.name}").current()
    return current_path or f"{data_dir}/{table.name}.parquet"


def read_parquet(spark: SparkSession, table: Table, *paths: str) -> DataFrame:
    """Read only the table's columns, even from partitioned folders, without schema inference."""
    df = spark.read.schema(table.schema).parquet(*paths)
    return df if df.columns == table.columns else df.select(*table.columns)


def get_changelog(spark: SparkSession, path: str) -> VersionedFolder:
    """Return the changelog that stores the table's incremental rows until its next full rewrite."""
    return VersionedFolder(spark, f"{path}/_changes")


def list_changes_before(
    spark: SparkSession, path: str, before: float = math.inf
) -> list[Version]:
    return [
        change
        for change in get_changelog(spark, path).history()
        if change.number < before
    ]


def read_stored(spark: SparkSession, table: Table, path: str) -> DataFrame:
    """Read the table at `path`, merging in any changelog entries (merge-on-read)."""
    change_paths = (
        [change.path for change in list_changes_before(spark, path)]
        if table.merge
        else []
    )
    df = read_parquet(spark, table, path, *change_paths)
    return table.merge(df).select(*table.columns) if change_paths else df


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return read_stored(spark, table, table_path(spark, data_dir, table))


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    """Read several tables, in the order given."""
    return [read_table(spark, data_dir, table) for table in tables]


def stream_table(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read the table at `path` as a stream of its existing and newly added files."""
    batch_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    reader = spark.readStream.schema(table.schema).option(
        "maxBytesPerTrigger", batch_bytes
    )
    parent, _, name = path.rpartition("/")
    # A literal streaming source path must be a directory, but a glob can also match a single file.
    return reader.options(**LATE_FILE_OPTIONS).parquet(f"{parent}/{{{name}}}")


def empty_table(spark: SparkSession, table: Table) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    columns = ", ".join(
        f"CAST(NULL AS {field.type}) AS {field.name}" for field in table.fields
    )
    return spark.sql(f"SELECT {columns} WHERE false")


def has_few_splits(scan: DataFrame) -> bool:
    """Return whether a scan would leave at least half of the cores idle."""
    return (
        scan.rdd.getNumPartitions() * 2
        <= scan.sparkSession.sparkContext.defaultParallelism
    )


def repartition_if_few_splits(scan: DataFrame) -> DataFrame:
    """Repartition a scan only if it has too few splits to parallelize expensive per-row work."""
    parallelism = scan.sparkSession.sparkContext.defaultParallelism
    return scan.repartition(parallelism) if has_few_splits(scan) else scan


def broadcast_limit(spark: SparkSession) -> int:
    """Return the session's auto-broadcast join threshold in bytes; negative if disabled."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", threshold).groups()
    return int(number) * 1024 ** " kmgtp".index(unit)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the session's broadcast threshold."""
    # PySpark has no public API for the size estimate.
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return estimated_bytes <= broadcast_limit(df.sparkSession)
