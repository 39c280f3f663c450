"""Micro-batch stream execution and warehouse tables with exactly-once upserts."""

from __future__ import annotations

import math
from collections.abc import Callable
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from launchyard.model import Table
from launchyard.operators.sieve import split_by_key_bitmap
from launchyard.sources.folders import Version, exists, path_digest
from launchyard.sources.tables import (
    list_changes_before,
    get_changelog,
    empty_table,
    read_parquet,
    stream_table,
    table_path,
)
from launchyard.sources.warehouse import Warehouse

# Compaction interval, in batches, for tables that grow with the feed.
REWRITE_EVERY = 32

_POLL_SECONDS = 1


class StreamJob:
    """A streaming job over one source path, checkpointed in the warehouse under the job's name.

    By default, a run ends once all available input is processed. If `every` is a trigger interval
    such as '5 minutes', the job polls for new input until its query is stopped.
    """

    def __init__(
        self, warehouse: Warehouse, name: str, source_path: str, every: str | None
    ):
        spark = warehouse.spark
        checkpoint_root = f"{warehouse.root}/_progress/{name}"
        self._progress = f"{checkpoint_root}/{path_digest(spark, source_path)}"
        self._keeps_running = bool(every)
        self._trigger = {"processingTime": every} if every else {"availableNow": True}
        # A rewritten source table has a new path and all new files, so it would be double-counted.
        if exists(spark, checkpoint_root) and not exists(spark, self._progress):
            raise ValueError(
                f"{name} has followed another source than {source_path}. Use a new folder."
            )

    def run(
        self,
        stream_df: DataFrame,
        on_batch: Callable[[DataFrame, int], None],
        on_idle: Callable[[], None] | None = None,
    ) -> None:
        """Run the query, calling `on_batch` with each micro-batch and its batch ID.

        `on_idle` is called repeatedly while the query waits for its next trigger.
        """
        callback_lock = Lock()

        def on_batch_with_lock(batch_df: DataFrame, batch_id: int) -> None:
            with callback_lock:
                on_batch(batch_df, batch_id)

        writer = stream_df.writeStream.foreachBatch(on_batch_with_lock).trigger(
            **self._trigger
        )
        query = writer.start(checkpointLocation=self._progress)
        try:
            while not query.awaitTermination(_POLL_SECONDS):
                if (
                    on_idle
                    and self._keeps_running
                    and not query.status["isTriggerActive"]
                ):
                    with callback_lock:
                        on_idle()
        finally:
            query.stop()


def create_table_stream_job(
    warehouse: Warehouse, name: str, data_dir: str, table: Table, every: str | None
) -> tuple[StreamJob, DataFrame]:
    """Return a job and a streaming DataFrame for one table in `data_dir`."""
    path = table_path(warehouse.spark, data_dir, table)
    return StreamJob(warehouse, name, path, every), stream_table(
        warehouse.spark, path, table
    )


class LiveTable:
    """A warehouse table into which each micro-batch is merged exactly once.

    Writes are versioned by batch ID, so a batch that Spark replays after a restart is detected
    and skipped.

    Every `rewrite_every` batches, the table is compacted into a new snapshot. Other batches only
    append their rows to a changelog, which avoids rewriting a large table on every batch.
    Warehouse readers merge the changelog on read, so each batch is visible immediately.
    """

    def __init__(self, warehouse: Warehouse, table: Table, rewrite_every: int = 1):
        self._spark = warehouse.spark
        self._versions = warehouse.versions(table.name)
        self._table = table
        self._rewrite_every = rewrite_every

    def rows_before(self, batch_id: int) -> DataFrame:
        """Return the rows written by earlier batches, unmerged so callers can filter first."""
        return self._rows(self._parts(batch_id))

    def upsert(self, batch_id: int, df: DataFrame) -> None:
        versions = self._parts()
        if versions and versions[0].number > batch_id:
            raise RuntimeError(
                f"{self._table.name} is ahead of the stream's saved progress."
            )
        if versions and versions[0].number == batch_id:
            return
        df = df.select(*self._table.columns)
        if 0 < len(versions) < self._rewrite_every:
            target = get_changelog(self._spark, versions[-1].path)
        else:
            target = self._versions
            df = df.unionByName(self._rows(versions))
        with target.next_version(batch_id) as output_dir:
            self._table.merge(df).write.parquet(output_dir)

    def _parts(self, before_batch_id: float = math.inf) -> list[Version]:
        """List the latest snapshot and its changes before `before_batch_id`, newest first."""
        for snapshot in self._versions.history():
            if snapshot.number < before_batch_id:
                return [
                    *list_changes_before(self._spark, snapshot.path, before_batch_id),
                    snapshot,
                ]
        return []

    def _rows(self, versions: list[Version]) -> DataFrame:
        if not versions:
            return empty_table(self._spark, self._table)
        return read_parquet(
            self._spark, self._table, *(version.path for version in versions)
        )


class StreamDeduplicator(LiveTable):
    """Tracks processed sequence or page numbers so that late duplicates can be dropped."""

    def __init__(self, warehouse: Warehouse, name: str, key_column: str):
        table = Table.of(name, **{key_column: "bigint"}).merged_by(lambda df: df)
        super().__init__(warehouse, table, REWRITE_EVERY)
        self._column = key_column

    def unseen(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Return the rows whose key did not appear in an earlier batch.

        Keys mostly increase across batches, so filtering on their range skips most stored files.
        """
        key_range = df.agg(F.min(self._column), F.max(self._column)).first()
        in_range_df = self.rows_before(batch_id).where(
            col(self._column).between(*key_range)
        )
        candidates_df, _ = split_by_key_bitmap(in_range_df, df, [self._column])
        return df.join(candidates_df, self._column, "left_anti")
