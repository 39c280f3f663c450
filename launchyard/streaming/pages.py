"""Streaming ingestion and monitoring of crawled pages."""

from __future__ import annotations

import time
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from launchyard.feed.pages import validate_pages
from launchyard.functions.clock import start_of_hour
from launchyard.functions.outcomes import sum_counts
from launchyard.model import FEED_PAGES, Table
from launchyard.operators.star import enrich_launches
from launchyard.plans.append import SAMPLE_ATTRIBUTES
from launchyard.plans.paged import PAGE_LOG, load_pages, settle_late_rows, unfinished
from launchyard.plans.views import publish_views
from launchyard.session import overriding, run_concurrently
from launchyard.sources.folders import ScratchDir
from launchyard.sources.page_files import (
    get_latest_fetches,
    list_page_files,
    open_page_files,
    get_batch_pages,
    stream_page_files,
)
from launchyard.sources.tables import has_few_splits, read_table
from launchyard.sources.warehouse import Warehouse
from launchyard.streaming.runner import (
    LiveTable,
    StreamDeduplicator,
    StreamJob,
    create_table_stream_job,
)

_HEALTH_COUNTS = ["pages", "unreadable_pages", "records", "faulty_records"]
FEED_HEALTH = Table.of(
    "live_feed_health",
    hour_start="timestamp_ntz",
    **dict.fromkeys(_HEALTH_COUNTS, "bigint"),
).merged_by(lambda df: df.groupBy("hour_start").agg(*sum_counts(*_HEALTH_COUNTS)))

# About 10 GB of JSON.
PAGES_PER_BATCH = 100_000

# Spark re-lists each batch's files in a separate job, by default with one task per file.
_LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# How often a long-running stream rescans for files that Spark's file source skips.
_SWEEP_SECONDS = 3600


class _Ingestion:
    """State and callbacks for a single ingestion run over a landing directory."""

    def __init__(self, warehouse: Warehouse, landing_dir: str):
        self._warehouse = warehouse
        self._landing_dir = landing_dir
        self._is_settled = False
        self._sweep()

    def load_batch(self, files: DataFrame, _: int) -> None:
        pages = get_batch_pages(files, self._landing_dir)
        if self._passed_over is not None:
            pages = pages.union(self._passed_over)
        self._load(get_latest_fetches(pages))

    def catch_up(self) -> None:
        """Load skipped files not yet included in a batch, then reconcile late-arriving rows."""
        if time.monotonic() - self._swept_at > _SWEEP_SECONDS:
            self._sweep()
        if self._passed_over is not None:
            self._load(self._passed_over)
        if not self._is_settled:
            settle_late_rows(self._warehouse)
            self._is_settled = True

    def _load(self, pages: DataFrame) -> None:
        load_pages(self._warehouse, pages)
        self._passed_over, self._is_settled = None, False

    def _sweep(self) -> None:
        """Scan for empty files and refetched pages, which the file stream may skip."""
        warehouse = self._warehouse
        pending_files = unfinished(
            warehouse, list_page_files(warehouse.spark, self._landing_dir)
        )
        logged_pages = (
            warehouse.read(PAGE_LOG)
            .selectExpr("page_no", "true AS is_known")
            .distinct()
        )
        skipped_files = pending_files.join(logged_pages, "page_no", "left").where(
            "size = 0 OR is_known"
        )
        pages = open_page_files(skipped_files, self._landing_dir).select(
            *FEED_PAGES.columns
        )
        self._passed_over = None if pages.select("page_no").isEmpty() else pages
        self._swept_at = time.monotonic()


def ingest_pages(
    warehouse: Warehouse, landing_dir: str, every: str | None, pages_per_batch: int
) -> None:
    """Load a folder's page files in micro-batches, resuming from the checkpoint."""
    spark = warehouse.spark
    job = StreamJob(warehouse, "ingest", landing_dir, every)
    ingestion = _Ingestion(warehouse, landing_dir)
    with overriding(
        spark, {_LISTING_PARALLELISM_CONF: str(spark.sparkContext.defaultParallelism)}
    ):
        stream = stream_page_files(spark, landing_dir, pages_per_batch)
        job.run(stream, ingestion.load_batch, ingestion.catch_up)
    ingestion.catch_up()


def stream_ingest(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    every: str | None = None,
    pages_per_batch: int = PAGES_PER_BATCH,
) -> DataFrame:
    """Load page files into the star schema as they arrive, and return all launches loaded so far.

    The tables match a full refresh despite restarts, duplicates or out-of-order pages. Dimension
    rows from late-arriving pages are reconciled as soon as the stream catches up. Empty files and
    pages refetched under the same file name are picked up by a scan at startup and then hourly.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    if every:
        # With a trigger interval the stream runs indefinitely, so publish the views up front.
        publish_views(warehouse)
    ingest_pages(warehouse, landing_dir, every, pages_per_batch)
    publish_views(warehouse)
    return enrich_launches(warehouse.read, SAMPLE_ATTRIBUTES)


def stream_feed_health(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track a running crawl's hourly counts of pages, unreadable pages, records and faulty records.

    Each page is reduced to a few counts before deduplication. Duplicate or late pages can arrive
    at any time, so every processed page number is stored in a table rather than in memory.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    health_table = LiveTable(warehouse, FEED_HEALTH)
    deduplicator = StreamDeduplicator(warehouse, f"{FEED_HEALTH.name}_seen", "page_no")

    def process_batch(page_metrics: DataFrame, batch_id: int) -> None:
        with ScratchDir(spark) as scratch:
            new_metrics = deduplicator.unseen(
                batch_id, scratch.keep(page_metrics.dropDuplicates(["page_no"]))
            )
            run_concurrently(
                spark,
                [
                    partial(table.upsert, batch_id, new_metrics)
                    for table in (deduplicator, health_table)
                ],
            )

    job, pages = create_table_stream_job(
        warehouse, FEED_HEALTH.name, data_dir, FEED_PAGES, every
    )
    if has_few_splits(read_table(spark, data_dir, FEED_PAGES)):
        pages = pages.repartition(spark.sparkContext.defaultParallelism)
    page_metrics = validate_pages(pages).selectExpr(
        "page_no",
        f"{start_of_hour('fetched_at')} AS hour_start",
        "1L AS pages",
        "bigint(records IS NULL) AS unreadable_pages",
        "coalesce(records, 0L) AS records",
        "coalesce(faulty_records, 0L) AS faulty_records",
    )
    job.run(page_metrics, process_batch)
    return warehouse.read(FEED_HEALTH)
