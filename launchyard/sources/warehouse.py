"""The warehouse: Parquet tables under one root folder, registered in the Spark catalog."""

from __future__ import annotations

import secrets
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from launchyard.model import (
    LAUNCHES,
    REMOVED_RECORDS,
    SOURCE_SEQ,
    SOURCE_STAMP,
    STAR_TABLES,
    Table,
)
from launchyard.session import run_concurrently
from launchyard.sources.catalog import CatalogDatabase
from launchyard.sources.folders import (
    ScratchDir,
    VersionedFolder,
    VersionSet,
    exists,
    list_names,
    qualify_path,
    touch,
)
from launchyard.sources.tables import empty_table, read_stored, table_path

# Contains a marker file for each database name the warehouse has been published under.
_DATABASES = "_databases"


class StagedReplacement:
    """Staged versions of several warehouse folders, invisible to readers until committed."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self.versions = VersionSet(spark, root)
        self.drafts: dict[Table, str] = {}

    def __call__(self, table_dfs: Mapping[Table, DataFrame]) -> None:
        """Write tables to their staging paths concurrently."""
        self.drafts |= {table: self.versions.draft(table.name) for table in table_dfs}
        writes = [
            partial(table_dfs[table].write.parquet, self.drafts[table])
            for table in table_dfs
        ]
        run_concurrently(self._spark, writes)


class Warehouse:
    """Reads, replaces and appends to the tables under `root`.

    All state is on the file system, so a new session can resume with or without a metastore.
    If no root is given, the warehouse uses a scratch directory for the application's lifetime.

    The six star schema tables are also registered as external tables in `database`, which by
    default is named after the folder. The warehouse tracks every database it has been published
    to, and subsequent writes update all of them.

    `seed` is a read-only data directory containing the initial star schema tables. Seeded tables
    are copy-on-write: each is copied under the root when it is first modified.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        seed: str | None = None,
        database: str | None = None,
    ):
        self.spark = spark
        self.root = qualify_path(spark, root or ScratchDir(spark).path("warehouse"))
        self._catalog = CatalogDatabase(spark, self.root, database)
        self.database = self._catalog.name
        self._is_named = database is not None
        self._seed = seed and qualify_path(spark, seed)

    def versions(self, name: str) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.root}/{name}")

    def folder(self, table: Table) -> str | None:
        """Return the table's current location, or None if it was never written."""
        current_path = self.versions(table.name).current()
        if (
            current_path
            or not self._seed
            or table not in (*STAR_TABLES, REMOVED_RECORDS)
        ):
            return current_path
        seed_path = table_path(self.spark, self._seed, table)
        return seed_path if exists(self.spark, seed_path) else None

    def read(self, table: Table) -> DataFrame:
        """Return a table snapshot, unaffected by later writes; empty if it was never written."""
        return self._read(self.folder(table), table)

    def read_traced(self, table: Table) -> DataFrame:
        """Read the table with lineage columns identifying each row's source record, where known."""
        lineage_columns = {SOURCE_SEQ: "bigint"}
        if table is LAUNCHES:
            lineage_columns[SOURCE_STAMP] = "timestamp_ntz"
        return self._read(
            self.folder(table), table.extended(table.name, **lineage_columns)
        )

    def replace(
        self,
        table: Table,
        rows: DataFrame,
        *,
        partition_by: str | None = None,
        verify: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Overwrite the table with `rows` and return a DataFrame that reads the written data.

        `rows` may be derived from the table itself. Audit columns outside the table schema are
        stored and returned, but hidden from other readers. If `verify` raises on the written data,
        the new version is not committed.
        """
        staging_path = self.versions(table.name).draft()
        rows.write.parquet(staging_path, partitionBy=partition_by)
        written_df = self.spark.read.schema(rows.schema).parquet(staging_path)
        if verify:
            verify(written_df)
        self.versions(table.name).complete(staging_path)
        self._announce({table: staging_path})
        return written_df

    @contextmanager
    def replacing(self) -> Iterator[StagedReplacement]:
        """Yield a callable that stages tables, then commit them all if the block succeeds."""
        replacement = StagedReplacement(self.spark, self.root)
        yield replacement
        self.switch_to(replacement)

    def switch_to(self, replacement: StagedReplacement) -> None:
        """Atomically commit all staged versions with a single marker, then update the catalog."""
        replacement.versions.complete()
        self._announce(replacement.drafts)

    def append(self, table: Table, rows: DataFrame) -> None:
        """Append rows as new files, creating the table if it does not exist."""
        folder = self.versions(table.name).current()
        if folder is None:
            self.replace(
                table, rows.unionByName(self.read(table), allowMissingColumns=True)
            )
            return
        # With the default attempt ID, the commit would also publish files left by a killed append.
        write_options = {"mapreduce.job.application.attempt.id": secrets.randbits(31)}
        rows.write.options(**write_options).parquet(folder, mode="append")
        self._announce({table: folder})

    def name_of(self, name: str) -> str:
        """Return the qualified SQL name of a table or view in this warehouse."""
        return self._catalog.name_of(name)

    def register(self, table: Table) -> str:
        """Register the current version of a star schema table and return its catalog name."""
        if self._is_named:
            touch(self.spark, f"{self.root}/{_DATABASES}/{self.database}")
        if self.folder(table) is None:
            self.replace(table, empty_table(self.spark, table))
        self._catalog.point(table, self.folder(table))
        return self.name_of(table.name)

    def _read(self, folder: str | None, table: Table) -> DataFrame:
        if folder is None:
            return empty_table(self.spark, table)
        return read_stored(self.spark, table, folder)

    def _announce(self, table_paths: Mapping[Table, str]) -> None:
        """Update the catalog entries of changed star schema tables in every published database."""
        changed_tables = [table for table in table_paths if table in STAR_TABLES]
        database_names = (
            [None, *list_names(self.spark, f"{self.root}/{_DATABASES}")]
            if changed_tables
            else []
        )
        for name in database_names:
            database = CatalogDatabase(self.spark, self.root, name)
            for table in changed_tables:
                database.point(table, table_paths[table], only_if_held=name is not None)
